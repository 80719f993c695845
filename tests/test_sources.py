"""Sources and sinks that need no service: table schemas and landed streams."""

from __future__ import annotations

from windtally.sources import tables


def test_tables_read_with_fixed_schemas(spark, small):
    for name, schema in tables.SCHEMAS.items():
        assert tables.read_table(spark, small, name).schema == schema


def test_checkpoint_root_falls_back_to_the_context_checkpoint_folder(spark, monkeypatch):
    from windtally.session import checkpoint_root, run_folder

    real_get = spark.conf.get
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: None if key == "spark.checkpoint.dir" else real_get(key, default))
    root = checkpoint_root(spark)
    assert root and root == checkpoint_root(spark)
    assert run_folder(spark, "job").startswith(f"{root}/windtally/job/")


def test_each_timing_option_works_alone():
    from windtally.__main__ import parser, policy_of

    options = lambda *given: policy_of(parser().parse_args(["backfill_revisions", "in", "out", *given]))
    assert options() is None
    assert options("--lateness-s", "60").lateness_ms == 60_000 and options("--lateness-s", "60").window_ms == 60_000
    assert options("--window-s", "90", "--early-fraction", "0.25").early_ms == 22_000
    assert options("--late-fraction", "0.5").late_ms == 30_000
