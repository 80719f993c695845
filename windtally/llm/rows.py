"""Steps shared by the corpus operators: Arrow mapping over texts, stored results, row selection."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windtally.session import run_folder

SLICE_BYTES = 16 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, so that later steps don't redo it."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text each; a longer text stands alone."""
    start = held = 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(texts):
        yield start, len(texts)


def annotate(
    df: DataFrame, keep: list[str], added: StructType, function: Callable[[list[bytes]], list], text: str = "text"
) -> DataFrame:
    """The columns ``keep`` and those that ``function`` computes from the UTF-8 bytes of each text.

    ``function`` gets a list of texts (a null as an empty one) and returns one
    list or array per added column.  It sees whole texts, in slices of bounded size.
    """
    schema = StructType([df.schema[c] for c in keep] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.binary()).fill_null(b"")
            for start, end in slices(texts):
                new = function(texts.slice(start, end - start).to_pylist())
                old = [batch.column(i).slice(start, end - start) for i in range(len(keep))]
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(new, list(arrow)[len(keep):])]
                yield pa.RecordBatch.from_arrays(
                    [x.cast(f.type) for x, f in zip(old + arrays, arrow)], schema=arrow
                )

    source = df.select(*keep, F.col(text).cast("string").alias("__text"))
    return source.mapInArrow(run, schema)


def text_digest(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def rows_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text are in ``kept`` (doc_id, text_sha256), all columns as they are.

    Rows that repeat both doc_id and text count as one row, and the first of them stays.
    """
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), name(F.col("doc_id")).alias("id"), text_digest().alias("sha"))
    keys = kept.select(name(F.col("doc_id")).alias("id"), F.col("text_sha256").alias("sha"))
    return rows.join(keys, ["id", "sha"], "left_semi").dropDuplicates(["id", "sha"]).select("row.*")
