"""The keyed result table and the per-city report built from it.

Results arrive as cumulative revisions, so a consumer keeps, per
``(city, time)``, the one received last and never adds revisions up.  The
report is a time axis of every received result time (any city, listed or
not), one column per listed city, 0 where a city has no result at a time.
Times with no result get no row.

Latest-per-key is a ``max_by`` over the receipt order, a partially
aggregated shuffle with fixed-width buffers; the pivot is a conditional
aggregate per time, so no cross join and no per-city pass is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.text import header_line, report_line
from windtally.functions.timecols import iso_label

# Cities shown as report columns, in column order.
REPORT_CITIES = ("Vorlinda", "Keszow", "Trandel")

# Width of the buckets the report's line numbering is counted in: one day.
LINE_BUCKET_MS = 86_400_000


def latest_results(posts: DataFrame, order: str = "post_id") -> DataFrame:
    """Per exact ``(city, time)`` the distance of the post last in ``order``.

    The last write wins even when it is smaller than an earlier one; the
    result is the same however the posts are split into batches, and
    replaying posts changes nothing.
    """
    return posts.groupBy("city", "time").agg(
        F.max_by("distance", order).alias("distance"),
        F.max(order).alias(order),
    )


def result_times(posts: DataFrame) -> DataFrame:
    """Every distinct result time and how many city keys (null counting as one) have it."""
    keys = posts.select("time", "city").distinct()
    return keys.groupBy("time").agg(F.count(F.lit(1)).alias("cities"))


def pivot_report(latest: DataFrame, cities: Sequence[str] = REPORT_CITIES) -> DataFrame:
    """One row per result time, one BIGINT column per listed city, 0 where missing.

    A conditional sum per listed city over all results at a time: times only
    unlisted cities have still get a row of zeros.
    """
    zero = F.lit(0).cast("bigint")
    cols = [
        F.coalesce(
            F.sum(F.when(F.col("city") == F.lit(c), F.col("distance").cast("bigint"))), zero
        ).alias(c)
        for c in cities
    ]
    return latest.groupBy("time").agg(*cols)


def dense_grid(latest: DataFrame, cities: Sequence[str] = REPORT_CITIES) -> DataFrame:
    """Every result time with every listed city: latest distance or 0.

    Built from the pivot by unpivoting its fixed city columns, which gives
    the grid of times by listed cities without a join.
    """
    pivot = pivot_report(latest, cities)
    cells = F.array(*[F.struct(F.lit(c).alias("city"), F.col(c).alias("distance")) for c in cities])
    return pivot.select("time", F.explode(cells).alias("c")).select("time", "c.city", "c.distance")


def iso_time_labels(posts: DataFrame) -> DataFrame:
    """Each distinct result time with its ISO-8601 UTC report label."""
    return posts.select("time").distinct().withColumn("label", iso_label("time"))


def number_in_order(df: DataFrame, order: str, bucket: int, start: int = 1) -> DataFrame:
    """Add ``line_no``: the 0-based rank of ``order`` plus ``start``, without a one-task sort.

    Rows are counted per bucket of ``bucket`` units of ``order``; a running
    sum over the (few) bucket counts gives each bucket's first number, and
    rows are numbered inside their bucket.  Every step is partitioned, so no
    single task sees all rows.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket)))
    counts = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_first",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", F.coalesce("_first", F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(order))
    return (
        bucketed.join(offsets, "_bucket")
        .withColumn("line_no", (F.col("_first") + within - 1 + F.lit(start)).cast("bigint"))
        .drop("_bucket", "_first")
    )


def report_lines(pivot: DataFrame, cities: Sequence[str] = REPORT_CITIES) -> DataFrame:
    """The report as text lines: header at line 0, then one line per time in time order."""
    spark = pivot.sparkSession
    body = number_in_order(pivot, "time", LINE_BUCKET_MS, start=1).select(
        "line_no", report_line(iso_label("time"), [F.col(c) for c in cities]).alias("line")
    )
    header = spark.range(1).select(F.lit(0).cast("bigint").alias("line_no"), header_line(cities).alias("line"))
    return header.unionByName(body)


def write_report(lines: DataFrame, path: str) -> None:
    """Write the report as one text file, header first and lines in order.

    The report has one line per result time, so its size follows the time
    span covered, not the data volume; one task sorts and writes them.  ``path``
    must not exist yet: an existing report is never replaced.
    """
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(path)


def stale_overwrite_audit(posts: DataFrame, order: str = "post_id") -> DataFrame:
    """Keys whose last-received distance is below a distance received earlier."""
    return (
        posts.groupBy("city", "time")
        .agg(
            F.max_by("distance", order).alias("last_distance"),
            F.max("distance").alias("max_distance"),
            F.count(F.lit(1)).alias("posts"),
            F.max(order).alias("last_post_id"),
        )
        .where(F.col("last_distance") < F.col("max_distance"))
    )


def repeated_result_posts(posts: DataFrame, order: str = "post_id") -> DataFrame:
    """Per city: posts, posts repeating the key's previous distance unchanged, and keys."""
    prev = F.lag("distance").over(Window.partitionBy("city", "time").orderBy(order))
    per_key = (
        posts.select("city", "time", "distance", order)
        .withColumn("repeat", F.when(prev == F.col("distance"), 1).otherwise(0))
        .groupBy("city", "time")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("repeat").alias("repeats"))
    )
    return per_key.groupBy("city").agg(
        F.sum("posts").alias("posts"),
        F.sum("repeats").cast("bigint").alias("repeats"),
        F.count(F.lit(1)).alias("keys"),
    )


def misaligned_result_times(posts: DataFrame, window_ms: int = 60_000) -> DataFrame:
    """Posts whose time is not the last millisecond of a window."""
    offset = F.pmod(F.col("time") + 1, F.lit(window_ms).cast("bigint"))
    return posts.where(offset != 0).select(
        "post_id", "city", "time", "distance", offset.alias("offset_ms")
    )


def result_post_history(posts: DataFrame, order: str = "post_id") -> DataFrame:
    """Per key the distances received in receipt order, and the first and last receipt times."""
    return posts.groupBy("city", "time").agg(
        F.sort_array(F.collect_list(F.struct(order, "distance"))).getField("distance").alias("distances"),
        F.min_by("received_at", order).alias("first_received"),
        F.max_by("received_at", order).alias("last_received"),
    )


def result_reconciliation(latest: DataFrame, totals: DataFrame) -> DataFrame:
    """Keys where the received result and the recomputed total differ or one is missing.

    A full outer match on ``(city, time)`` written as a union of both sides
    followed by one aggregation: grouping treats a null city as an ordinary
    key (no null-safe join rewrite), and the aggregation reuses the
    partitioning both inputs already have instead of shuffling twice more.
    """
    none = F.lit(None).cast("bigint")
    sides = latest.select(
        "city", "time", F.col("distance").alias("received"), none.alias("recomputed"),
        F.lit(True).alias("has_received"), F.lit(False).alias("has_recomputed"),
    ).unionByName(
        totals.select(
            "city", "time", none.alias("received"), F.col("distance").alias("recomputed"),
            F.lit(False).alias("has_received"), F.lit(True).alias("has_recomputed"),
        )
    )
    matched = sides.groupBy("city", "time").agg(
        F.max("received").alias("received"),
        F.max("recomputed").alias("recomputed"),
        F.max("has_received").alias("has_received"),
        F.max("has_recomputed").alias("has_recomputed"),
    )
    return matched.where(
        ~F.col("has_received") | ~F.col("has_recomputed") | (F.col("received") != F.col("recomputed"))
    ).select(
        "city",
        "time",
        "received",
        "recomputed",
        (F.col("recomputed") - F.col("received")).alias("delta"),
    )


LATEST_RESULTS_SQL = """
SELECT city, time, arg_max(distance, post_id) AS distance, max(post_id) AS post_id
FROM result_posts GROUP BY city, time
"""

RESULT_TIMES_SQL = """
SELECT time, count(*) AS cities FROM (SELECT DISTINCT time, city FROM result_posts) GROUP BY time
"""

PIVOT_REPORT_SQL = """
WITH l AS (""" + LATEST_RESULTS_SQL + """)
SELECT time,
       CAST(coalesce(sum(distance) FILTER (WHERE city = 'Vorlinda'), 0) AS BIGINT) AS Vorlinda,
       CAST(coalesce(sum(distance) FILTER (WHERE city = 'Keszow'), 0) AS BIGINT) AS Keszow,
       CAST(coalesce(sum(distance) FILTER (WHERE city = 'Trandel'), 0) AS BIGINT) AS Trandel
FROM l GROUP BY time
"""

DENSE_GRID_SQL = """
WITH p AS (""" + PIVOT_REPORT_SQL + """)
SELECT time, 'Vorlinda' AS city, Vorlinda AS distance FROM p
UNION ALL SELECT time, 'Keszow', Keszow FROM p
UNION ALL SELECT time, 'Trandel', Trandel FROM p
"""

ISO_LABEL_SQL_EXPR = """CASE WHEN time % 1000 <> 0
            THEN strftime(make_timestamp(time * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z'
            WHEN time % 60000 <> 0 THEN strftime(make_timestamp(time * 1000), '%Y-%m-%dT%H:%M:%S') || 'Z'
            ELSE strftime(make_timestamp(time * 1000), '%Y-%m-%dT%H:%M') || 'Z' END"""

ISO_TIME_LABELS_SQL = """
SELECT time, """ + ISO_LABEL_SQL_EXPR + """ AS label FROM (SELECT DISTINCT time FROM result_posts)
"""

REPORT_PAGE_SQL = """
WITH p AS (""" + PIVOT_REPORT_SQL + """)
SELECT CAST(0 AS BIGINT) AS line_no,
       printf('%-30s %15s %15s %15s', 'Czas', 'Vorlinda', 'Keszow', 'Trandel') AS line
UNION ALL
SELECT row_number() OVER (ORDER BY time) AS line_no,
       printf('%-30s %15s %15s %15s', """ + ISO_LABEL_SQL_EXPR + """, Vorlinda::VARCHAR, Keszow::VARCHAR, Trandel::VARCHAR)
FROM p
"""

STALE_OVERWRITE_AUDIT_SQL = """
SELECT city, time, arg_max(distance, post_id) AS last_distance, max(distance) AS max_distance,
       count(*) AS posts, max(post_id) AS last_post_id
FROM result_posts GROUP BY city, time HAVING arg_max(distance, post_id) < max(distance)
"""

REPEATED_RESULT_POSTS_SQL = """
WITH p AS (SELECT city, time, distance,
                  lag(distance) OVER (PARTITION BY city, time ORDER BY post_id) AS prev
           FROM result_posts)
SELECT city, count(*) AS posts, count(*) FILTER (WHERE prev = distance) AS repeats,
       count(DISTINCT time) AS keys
FROM p GROUP BY city
"""

MISALIGNED_RESULT_TIMES_SQL = """
SELECT post_id, city, time, distance, ((time + 1) % 60000 + 60000) % 60000 AS offset_ms
FROM result_posts WHERE ((time + 1) % 60000 + 60000) % 60000 <> 0
"""

RESULT_POST_HISTORY_SQL = """
SELECT city, time, list(distance ORDER BY post_id) AS distances,
       arg_min(received_at, post_id) AS first_received, arg_max(received_at, post_id) AS last_received
FROM result_posts GROUP BY city, time
"""

# Totals recomputed from stored entries, for the reconciliation and the backfilled report.
_TOTALS_SQL = """
SELECT city, time - ((time % 60000) + 60000) % 60000 + 59999 AS time, CAST(sum(distance) AS BIGINT) AS distance
FROM arrived_entries
WHERE arrival < time - ((time % 60000) + 60000) % 60000 + 60000 + 180000
GROUP BY ALL
"""

RESULT_RECONCILIATION_SQL = """
WITH r AS (""" + LATEST_RESULTS_SQL + """), t AS (""" + _TOTALS_SQL + """)
SELECT CASE WHEN r.time IS NOT NULL THEN r.city ELSE t.city END AS city,
       coalesce(r.time, t.time) AS time, r.distance AS received, t.distance AS recomputed,
       t.distance - r.distance AS delta
FROM r FULL OUTER JOIN t ON r.city IS NOT DISTINCT FROM t.city AND r.time = t.time
WHERE r.time IS NULL OR t.time IS NULL OR r.distance <> t.distance
"""

BACKFILL_REPORT_SQL = """
WITH l AS (""" + _TOTALS_SQL + """)
SELECT time,
       CAST(coalesce(sum(distance) FILTER (WHERE city = 'Vorlinda'), 0) AS BIGINT) AS Vorlinda,
       CAST(coalesce(sum(distance) FILTER (WHERE city = 'Keszow'), 0) AS BIGINT) AS Keszow,
       CAST(coalesce(sum(distance) FILTER (WHERE city = 'Trandel'), 0) AS BIGINT) AS Trandel
FROM l GROUP BY time
"""
