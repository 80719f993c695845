"""Secrets in texts, single ones and those that only their neighbours give away.

Some strings are secrets by their form alone.  Others, such as a 40-character key
or the address of a service, are everywhere in harmless text, and are reported only
where a complementary part stands close by.  Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windtally.llm.rows import table

# Kinds that are reported wherever they stand: pattern, group to measure, and its least length.
BASE = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Weak kinds, reported only within SCOPE characters of a part of the kinds named.
WEAK = {
    "key": (r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])", ["access"]),
    "endpoint": (r"\b(?:https?|jdbc|amqps?|redis|mongodb|postgres(?:ql)?|mysql)[a-z:+]*://[^\s\"'<>]+", ["access", "assign"]),
}
SCOPE = 400


def matches(text: Column, order: int, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern`` from the left: order, nth, gap (characters since the match before), size, and the group's size."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    lengths = F.arrays_zip(*[F.transform(x, F.length).alias(n) for x, n in (
        (F.split(text, pattern, -1), "gap"), (whole, "size"), (measured, "measured"))])
    found = F.transform(lengths, lambda m, nth: F.struct(
        F.lit(order).alias("order"), nth.alias("nth"), m["gap"].alias("gap"), m["size"].alias("size"), m["measured"].alias("measured")))
    none = F.array().cast("array<struct<order:int,nth:int,gap:int,size:int,measured:int>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda m: m["size"].isNotNull())).otherwise(none)


def secret_spans(docs: DataFrame) -> DataFrame:
    """For each row its doc_id and ``secrets``: kind, start and end (code points, end exclusive), by start.

    Matches of one kind don't overlap and are taken from the left; those shorter
    than the kind's least length are dropped.  A weak kind needs a complementary
    part within SCOPE characters.  Null and empty texts have no secrets.
    """
    kinds = [*BASE, *WEAK]
    name = F.element_at(F.array(*map(F.lit, kinds)), F.col("order") + 1)
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = [matches(text, i, pattern, group) for i, (pattern, group, _) in enumerate(BASE.values())]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", F.concat(*strong).alias("strong"))
    weak = [matches(text, len(BASE) + i, pattern) for i, (pattern, _) in enumerate(WEAK.values())]
    parts = F.when(F.size("strong") > 0, F.concat("strong", *weak))  # a weak part needs a strong one
    each = rows.select("row", "doc_id", F.explode_outer(parts).alias("part")).select("row", "doc_id", "part.*")

    same_kind = Window.partitionBy("row", "order").orderBy("nth")
    end = F.sum(F.col("gap").cast("bigint") + F.col("size")).over(same_kind)
    placed = each.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    least = F.element_at(F.array(*[F.lit(n) for _, _, n in BASE.values()], *[F.lit(0) for _ in WEAK]), F.col("order") + 1)
    placed = placed.withColumn("long", F.col("measured") >= least)

    in_text = Window.partitionBy("row").orderBy("start", "order")
    before, after = in_text.rowsBetween(Window.unboundedPreceding, 0), in_text.rowsBetween(0, Window.unboundedFollowing)
    linked = F.lit(False)
    for i, (_, partners) in enumerate(WEAK.values()):
        partner = F.col("long") & F.col("order").isin([kinds.index(p) for p in partners])
        near = (F.col("start") - F.max(F.when(partner, F.col("end"))).over(before) <= SCOPE) | (
            F.min(F.when(partner, F.col("start"))).over(after) - F.col("end") <= SCOPE)
        linked = linked | ((F.col("order") == len(BASE) + i) & F.coalesce(near, F.lit(False)))
    told = placed.withColumn("told", F.col("long") & ((F.col("order") < len(BASE)) | linked))
    secret = F.when(F.col("told"), F.struct("start", "order", name.alias("kind"), "end"))
    found = told.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(secret)).alias("secrets"))
    return found.select("doc_id", F.transform("secrets", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, and the spans as text."""
    found = secret_spans(table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
