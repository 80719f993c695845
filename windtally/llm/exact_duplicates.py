"""Exact duplicates by content-defined chunks.

A rolling hash of the last bytes decides where a text is cut, so equal passages
give equal chunks wherever they stand.  A chunk's identifier is its SHA-256
digest.  The ordered list of identifiers, the recipe, stands for the text in
every comparison, so the texts themselves never move between machines.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windtally.llm.rows import annotate, rows_of, stored, table

WINDOW_BYTES = 16
LEAST_CHUNK = 512
CUT_MASK = np.uint32((1 << 11) - 1)
CHUNK_ID_BYTES = 32


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the chunks of ``text``: content-defined, at least LEAST_CHUNK bytes apart but for the last."""
    if len(text) <= LEAST_CHUNK:
        return [len(text)] if text else []
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32) + np.uint32(1)
    rolled = np.zeros(len(data) - WINDOW_BYTES + 1, dtype=np.uint32)
    for i in range(WINDOW_BYTES):
        rolled *= np.uint32(0x9E3779B1)
        rolled += data[i : i + len(rolled)]
    marks = np.flatnonzero((rolled >> np.uint32(16)) & CUT_MASK == 0) + WINDOW_BYTES
    ends, last = [], 0
    while (i := int(np.searchsorted(marks, last + LEAST_CHUNK))) < len(marks) and marks[i] < len(text):
        last = int(marks[i])
        ends.append(last)
    return [*ends, len(text)]


def chunks(text: bytes) -> list[bytes]:
    ends = chunk_ends(text)
    return [text[start:end] for start, end in zip([0, *ends], ends)]


def recipes(docs: DataFrame) -> DataFrame:
    """doc_id, recipe (the chunk identifiers, joined) and text_sha256; a null text counts as an empty one."""

    def recipe(texts: list[bytes]) -> list[list]:
        return [
            [b"".join(hashlib.sha256(chunk).digest() for chunk in chunks(text)) for text in texts],
            [hashlib.sha256(text).hexdigest() for text in texts],
        ]

    return annotate(docs, ["doc_id"], StructType.fromDDL("recipe binary, text_sha256 string"), recipe)


def chunk_store(docs: DataFrame) -> DataFrame:
    """Every distinct chunk once: chunk_id, content, and the number of its uses; recipes rebuild the texts from it."""

    def split(texts: list[bytes]) -> list[list]:
        return [[[{"chunk_id": hashlib.sha256(c).digest(), "content": c} for c in chunks(text)] for text in texts]]

    parts = annotate(docs, [], StructType.fromDDL("parts array<struct<chunk_id:binary,content:binary>>"), split)
    return parts.select(F.inline("parts")).groupBy("chunk_id").agg(
        F.first("content").alias("content"), F.count("*").alias("uses")
    )


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each row, the copy that stays: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts, the row with the largest doc_id stays.  Rows without a doc_id
    stay only where no equal text has one; keep_id is then null.  Rows that repeat
    a doc_id and its text are all marked alike.
    """
    found = stored(recipes(docs), "exact-duplicates")
    groups = found.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(groups, "exact-duplicates")  # a join of two plain tables, so that Spark can split a large group
    return found.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns as they are."""
    return rows_of(docs, duplicate_groups(docs).where("kept"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents and the one that stays of each."""
    return duplicate_groups(table(spark, tables_dir, "documents"))
