"""Batch jobs over the stored tables.

Each job takes a session and the folder holding the tables
(``arrived_entries.parquet``, ``topic_records.parquet``,
``entry_bodies.parquet``, ``result_posts.parquet``,
``delivery_attempts.parquet``, ``landed_entries.parquet``) and returns a lazy
DataFrame; nothing is collected.  Jobs set the session time zone to UTC so
that timestamps and labels read the same on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import audits, capacity, deliveries, entries, results, revisions, rewrites, windows
from windtally.policy import COMPARED_POLICIES, DEFAULT_POLICY, HOURLY_POLICY, WindowPolicy
from windtally.session import run_folder, use_utc
from windtally.sources.result_table import ResultTable
from windtally.streaming.sinks import BatchTable
from windtally.streaming.upsert import apply_posts, current_results
from windtally.sources.http import DEFAULT_RESULT_URL, Poster, http_transport, post_results
from windtally.sources import tables

# Instant at which totals_as_of reconstructs what consumers saw (epoch ms).
AS_OF_MS = 1718000000000


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.arrived_entries(spark, folder)


def window_assignment(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each stored entry's window start, end and result label."""
    return windows.assign_windows(_entries(spark, folder), policy)


def arrival_classes(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Each stored entry judged on time, late or dropped by its arrival."""
    return windows.classify_arrivals(_entries(spark, folder), policy).select(
        "seq", "city", "label", "class"
    )


def dropped_entries(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Entries that arrived past their window's lateness limit."""
    return windows.dropped_entries(_entries(spark, folder), policy)


def window_totals(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Total distance per city and one-minute window, by the stream's lateness rule (not stored)."""
    return windows.window_totals(_entries(spark, folder), policy)


def backfill_into(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Backfill one-minute window totals into the result table at ``table_path``, replacing their days."""
    table = ResultTable(table_path)
    table.replace_all(window_totals(spark, folder))
    return table.read(spark)


def backfill_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one-minute window totals into a new result table and return the table."""
    return backfill_into(spark, folder, run_folder(spark, "backfill_window_totals"))


def hourly_window_totals(spark: SparkSession, folder: str, policy: WindowPolicy = HOURLY_POLICY) -> DataFrame:
    """Window totals under the hourly policy."""
    return windows.window_totals(_entries(spark, folder), policy)


def grouped_entries(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """The bag of counted entries per city and window."""
    return windows.grouped_entries(_entries(spark, folder), policy)


def window_totals_int32(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Widened window totals next to their 32-bit wrapped form."""
    return windows.window_totals_int32(_entries(spark, folder), policy)


def totals_as_of(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Window totals from what had arrived by a fixed past instant, and whether each was settled."""
    return windows.totals_as_of(_entries(spark, folder), AS_OF_MS, policy)


def late_adjustment_by_window(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """How much of each window's total came from late entries."""
    return windows.late_adjustment(_entries(spark, folder), policy)


def on_time_totals(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """The total each window publishes when it closes."""
    return windows.on_time_totals(_entries(spark, folder), policy)


def arrival_class_counts(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per city: entries on time, late and dropped, and the distance dropped."""
    return windows.arrival_class_counts(_entries(spark, folder), policy)


def lateness_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and distance admitted under several allowed-lateness settings."""
    return windows.lateness_sweep(_entries(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Late entries per city in 10-second buckets of how late they arrived."""
    return windows.late_arrival_profile(_entries(spark, folder), policy)


def daily_city_totals(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per city and day: windows with a total and their summed distance."""
    return windows.daily_city_totals(windows.window_totals(_entries(spark, folder), policy))


def event_time_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Event and arrival instants of each stored entry."""
    return audits.event_time_assignment(_entries(spark, folder))


def future_dated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose claimed time lies after their arrival."""
    return audits.future_dated_entries(_entries(spark, folder))


def repeated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entry contents sent more than once."""
    return audits.repeated_entries(_entries(spark, folder))


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """City keys that differ only in case, surrounding white space or Unicode form."""
    return audits.city_spelling_variants(_entries(spark, folder))


def busiest_windows(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """The twenty city windows with the most counted entries."""
    return audits.busiest_windows(_entries(spark, folder), policy, 20)


def top_cities_by_distance(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """The ten cities with the largest counted distance."""
    return audits.top_cities_by_distance(_entries(spark, folder), policy, 10)


def delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate arrival-delay percentiles per city."""
    return audits.delay_quantiles(_entries(spark, folder))


def active_cities_per_hour_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and approximate distinct cities per arrival hour."""
    return audits.active_cities_per_hour(_entries(spark, folder))


def normalize_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed request bodies bound to typed entries by the gateway's rules."""
    use_utc(spark)
    return entries.normalize_entries(tables.entry_bodies(spark, folder))


def normalize_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed request bodies the gateway cannot bind."""
    use_utc(spark)
    return entries.normalize_rejects(tables.entry_bodies(spark, folder))


def decode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records decoded by the processor's strict rules."""
    use_utc(spark)
    return entries.decode_entries(tables.topic_records(spark, folder))


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records the processor cannot decode."""
    use_utc(spark)
    return entries.decode_rejects(tables.topic_records(spark, folder))


def encode_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Stored entries as canonical JSON text."""
    return entries.encode_entries(_entries(spark, folder))


def topic_record_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed topic record's payload text and arrival."""
    use_utc(spark)
    return entries.record_arrivals(tables.topic_records(spark, folder))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of the landed topic per partition."""
    use_utc(spark)
    return entries.topic_offset_gaps(tables.read_table(spark, folder, "topic_records"))


def binding_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Topic payloads the gateway's and the processor's rules bind differently."""
    use_utc(spark)
    return entries.binding_disagreements(tables.topic_records(spark, folder))


def result_payloads(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Backfilled window totals as result endpoint bodies."""
    return entries.result_payloads(windows.window_totals(_entries(spark, folder), policy))


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.result_posts(spark, folder)


def upsert_posts_into(spark: SparkSession, folder: str, table_path: str, batch_id: int = 0) -> DataFrame:
    """Apply the stored result posts as one batch to the keyed result table at ``table_path``."""
    table = BatchTable(table_path, ["city", "time"], "post_id")
    apply_posts(_posts(spark, folder), table, batch_id)
    return current_results(spark, table)


def gateway_result_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The latest received result per city and window label, kept in a new keyed result table."""
    return upsert_posts_into(spark, folder, run_folder(spark, "gateway_result_upsert"))


def result_times(spark: SparkSession, folder: str) -> DataFrame:
    """The report's time axis and how many city keys each time has."""
    return results.result_times(_posts(spark, folder))


def pivot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Latest results pivoted to one column per listed city, in time order."""
    return results.pivot_report(results.latest_results(_posts(spark, folder))).orderBy("time")


def dense_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every result time crossed with every listed city."""
    return results.dense_grid(results.latest_results(_posts(spark, folder)))


def iso_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each result time's ISO-8601 UTC report label."""
    return results.iso_time_labels(_posts(spark, folder))


def gateway_report_page(spark: SparkSession, folder: str) -> DataFrame:
    """Write the plain-text report as one file of a fresh run folder; returns its numbered lines, header first."""
    run = run_folder(spark, "gateway_report_page")
    results.pivot_report(results.latest_results(_posts(spark, folder))).write.parquet(f"{run}/pivot")
    lines = results.report_lines(spark.read.parquet(f"{run}/pivot"))
    results.write_report(lines, f"{run}/page")
    return lines


def stale_overwrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where a stale revision overwrote a larger one."""
    return results.stale_overwrite_audit(_posts(spark, folder))


def repeated_result_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Per city, posts that repeat their key's previous post unchanged."""
    return results.repeated_result_posts(_posts(spark, folder))


def misaligned_result_times(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose time is not a one-minute window label."""
    return results.misaligned_result_times(_posts(spark, folder))


def result_post_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per key the sequence of distances received."""
    return results.result_post_history(_posts(spark, folder))


def result_reconciliation(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Keys where received results and recomputed totals disagree."""
    latest = results.latest_results(_posts(spark, folder))
    totals = windows.window_totals(tables.arrived_entries(spark, folder), policy)
    return results.result_reconciliation(latest, totals)


def backfill_report(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """The per-city report built straight from backfilled window totals."""
    totals = windows.window_totals(_entries(spark, folder), policy)
    return results.pivot_report(totals).orderBy("time")


def write_report_page(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the gateway's report page from the result posts as one text file at a new path."""
    results.write_report(gateway_report_page(spark, folder), out_path)


def backfill_revisions(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Every early, on-time and late revision the live stream would publish."""
    return revisions.window_revisions(_entries(spark, folder), policy)


def hourly_revisions(spark: SparkSession, folder: str, policy: WindowPolicy = HOURLY_POLICY) -> DataFrame:
    """Revisions under the hourly policy."""
    return revisions.window_revisions(_entries(spark, folder), policy)


def early_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The speculative totals published before windows close."""
    return revisions.revisions_of_timing(backfill_revisions(spark, folder), revisions.EARLY)


def late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected totals published after windows close."""
    return revisions.revisions_of_timing(backfill_revisions(spark, folder), revisions.LATE)


def revision_latency_profile(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per timing: revisions and how long after their pane's opening entry they fire."""
    return revisions.latency_profile(_entries(spark, folder), policy)


def revision_firing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: revisions of each timing and the longest settle time."""
    return revisions.firing_summary(backfill_revisions(spark, folder))


def revisions_replace_not_add(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Upsert every revision into a result table as a replacement, the early ones first; returns the table."""
    run = run_folder(spark, "revisions_replace_not_add")
    revisions.window_revisions(_entries(spark, folder), policy).write.parquet(f"{run}/revisions")
    fired, table = spark.read.parquet(f"{run}/revisions"), BatchTable(f"{run}/results")
    for batch_id, timing in enumerate((revisions.EARLY, revisions.ON_TIME, revisions.LATE)):
        table.write(revisions.apply_revisions(fired.where(F.col("timing") == timing)), batch_id)
    return table.read(spark).groupBy("city", "time").agg(
        F.max_by("distance", "batch_id").alias("distance"), F.sum("revisions").alias("revisions")
    )


def http_result_delivery(
    spark: SparkSession, folder: str, url: str = DEFAULT_RESULT_URL, policy: WindowPolicy = DEFAULT_POLICY,
    transport: Callable[[str], Poster] = http_transport,
) -> DataFrame:
    """Decode the topic, rebuild every revision and POST each one once; returns the stored outcomes."""
    use_utc(spark)
    decoded = entries.decode_entries(tables.topic_records(spark, folder))
    run = run_folder(spark, "http_result_delivery")
    post_results(revisions.window_revisions(decoded, policy), url, transport).write.parquet(run)
    return spark.read.parquet(run)


def delivery_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions and result keys by outcome at the endpoint, to decide which revisions to resend."""
    use_utc(spark)
    return deliveries.outcome_summary(tables.read_table(spark, folder, "delivery_attempts"))


def revision_resend_queue(spark: SparkSession, folder: str) -> DataFrame:
    """City windows whose total at the gateway is missing or outdated, with the post that mends each."""
    use_utc(spark)
    return deliveries.resend_queue(tables.read_table(spark, folder, "delivery_attempts"))


def unpublished_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that the gateway accepted but that never reached the topic, to publish them again."""
    use_utc(spark)
    accepted = entries.normalize_entries(tables.entry_bodies(spark, folder), "received_at")
    published = entries.decode_entries(tables.topic_records(spark, folder))
    return deliveries.unpublished_entries(accepted, published)


def new_city_keys_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """City keys by the UTC day they first arrived on, to watch keyed state grow."""
    return audits.new_city_keys(_entries(spark, folder))


def window_policy_comparison(
    spark: SparkSession, folder: str, policies: Sequence[WindowPolicy] = COMPARED_POLICIES
) -> DataFrame:
    """Revisions posted and entries dropped under each of several window policies."""
    return revisions.compare_policies(_entries(spark, folder), policies)


def held_state_peaks(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per arrival hour the most city windows and entries that the processor holds at once."""
    return capacity.held_state_peaks(_entries(spark, folder), policy)


def late_read_losses(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """City windows whose published totals miss entries that were read too late, with the total to backfill."""
    use_utc(spark)
    return capacity.late_read_losses(tables.read_table(spark, folder, "landed_entries"), policy)


def revision_rewrites(spark: SparkSession, folder: str, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per city window its revisions and how often they were corrected after they had been told."""
    use_utc(spark)
    return rewrites.revision_rewrites(tables.read_table(spark, folder, "landed_entries"), policy)
