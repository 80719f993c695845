"""Token totals by source, language and tokenizer version, kept up to date from changes.

A change is a signed count: an insert adds a document's tokens, a delete takes
them away, and a revision does both.  Each batch of changes is summed by group and
appended to the rollup, and a commit record makes it count.  Committing a batch
again changes nothing, so a failed or repeated job can simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windtally.llm.rows import annotate
from windtally.llm.tokens import VOCABULARY, encoder, tokenizer_folder

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch string, attempt string"
COMMITS = "batch string, attempt string"


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """doc_id, source, lang, tokenizer and tokens of each document; a null text has none."""
    folder = tokenizer_folder(tokenizer_dir)
    count = lambda texts: [[len(encoder(folder, vocabulary)(text)) for text in texts]]
    counted = annotate(docs, ["doc_id", "source", "lang"], StructType.fromDDL("tokens bigint"), count)
    return counted.withColumn("tokenizer", F.lit(vocabulary))


def signed(counts: DataFrame, sign: int) -> DataFrame:
    """Changes that add (1) or take away (-1) the counted documents; a revision is the old count at -1 and the new at 1."""
    return counts.select(*GROUP, F.lit(sign).cast("bigint").alias("documents"), (sign * F.col("tokens")).alias("tokens"))


def create_rollup(spark: SparkSession, path: str) -> None:
    """An empty rollup at ``path``; one that exists stays as it is."""
    spark.createDataFrame([], DELTAS).write.mode("ignore").parquet(f"{path}/deltas")
    spark.createDataFrame([], COMMITS).write.mode("ignore").parquet(f"{path}/commits")


def commit_batch(changes: DataFrame, path: str, batch: str) -> None:
    """Add a batch of signed changes under its name, unless that name was committed before.

    An attempt that fails half way leaves rows without a commit record, which
    never count; of attempts committed at the same time, one counts.
    """
    spark, attempt = changes.sparkSession, uuid.uuid4().hex
    if not spark.read.schema(COMMITS).parquet(f"{path}/commits").where(F.col("batch") == batch).isEmpty():
        return
    sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(attempt)}).write.mode("append").parquet(f"{path}/deltas")
    spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current documents and tokens of each group (source, lang, tokenizer; nulls form groups too); empty groups go."""
    commits = spark.read.schema(COMMITS).parquet(f"{path}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    deltas = spark.read.schema(DELTAS).parquet(f"{path}/deltas").join(commits, ["batch", "attempt"], "left_semi")
    totals = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")
