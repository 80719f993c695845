"""Run one windtally job from the command line and write its result.

    python -m windtally JOB TABLES_DIR OUTPUT [--format parquet|csv|json] [--master local[8]]
    python -m windtally --list
    python -m windtally live --root FOLDER [--server HOST:PORT] [--topic NAME | --landed FOLDER] [--result-url URL]

``TABLES_DIR`` holds the stored tables; the result is written to ``OUTPUT``,
which must not exist yet.  ``gateway_report_page`` can also be written as the plain
text report with ``--format text``.  ``live`` runs the processor until it is stopped, and goes on
where it was when it is started again with the same ``--root``.
"""

from __future__ import annotations

import argparse
import inspect

from windtally.operators.results import write_report
from windtally.plans import jobs, streams
from windtally.policy import WindowPolicy
from windtally.session import build_session, use_utc
from windtally.sources.http import DEFAULT_RESULT_URL
from windtally.streaming.decode import topic_stream
from windtally.streaming.live import DEFAULT_SERVERS, DEFAULT_TOPIC, LiveProcessor


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "folder"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and rest_optional:
                found[name] = fn
    return found


def parser() -> argparse.ArgumentParser:
    found = argparse.ArgumentParser(prog="python -m windtally", description=__doc__.splitlines()[0])
    found.add_argument("job", nargs="?", help="a job from --list, or live")
    found.add_argument("tables_dir", nargs="?")
    found.add_argument("output", nargs="?")
    found.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "text"])
    found.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    found.add_argument("--list", action="store_true", help="list the jobs and exit")
    timing = found.add_argument_group("timing, for jobs that window entries")
    timing.add_argument("--window-s", type=int, help="window length in seconds (60)")
    timing.add_argument("--lateness-s", type=int, help="seconds that entries may come after their window (180)")
    timing.add_argument("--early-fraction", type=float, help="part of the window after which an early total is published (0.2)")
    timing.add_argument("--late-fraction", type=float, help="part of the window after which a late correction is published (0.9)")
    live = found.add_argument_group("the live processor")
    live.add_argument("--root", help="shared folder of its tables and checkpoint")
    live.add_argument("--server", default=DEFAULT_SERVERS, help="Kafka bootstrap servers")
    live.add_argument("--topic", default=DEFAULT_TOPIC, help="Kafka topic of the entries")
    live.add_argument("--landed", help="read the topic from Parquet files in this folder instead of Kafka")
    live.add_argument("--result-url", default=DEFAULT_RESULT_URL, help="where revisions are posted")
    return found


def policy_of(args: argparse.Namespace) -> WindowPolicy | None:
    """The policy that the timing options give; none when no option is set."""
    names = ("window_s", "lateness_s", "early_fraction", "late_fraction")
    given = {name: value for name in names if (value := getattr(args, name)) is not None}
    return WindowPolicy.from_seconds(**given) if given else None


def run_live(args: argparse.Namespace) -> None:
    spark = build_session(args.master, app_name="windtally-live")
    use_utc(spark)
    job = LiveProcessor(args.root.rstrip("/"), policy_of(args) or WindowPolicy(), args.result_url)
    query = job.start(topic_stream(spark, args.landed)) if args.landed else job.start_on_kafka(spark, args.server, args.topic)
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    options = parser()
    args = options.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job == "live":
        if not args.root:
            options.error("live needs --root")
        run_live(args)
        return
    if args.job not in registry or not args.tables_dir or not args.output:
        options.error("give a job from --list, a tables folder and an output path")
    policy = policy_of(args)
    if policy and "policy" not in inspect.signature(registry[args.job]).parameters:
        options.error(f"{args.job} takes no window policy")
    spark = build_session(args.master, app_name=f"windtally-{args.job}")
    result = registry[args.job](spark, args.tables_dir, **({"policy": policy} if policy else {}))
    if args.format == "text":
        if args.job != "gateway_report_page":
            options.error("--format text writes the report page only")
        write_report(result, args.output)
    else:
        result.write.format(args.format).save(args.output)


if __name__ == "__main__":
    main()
