"""Benchmark passages in training documents.

Each shard of documents gets a full-text index of its words, which is searched
for every window of 13 consecutive words of the benchmark items.  Only words that
the benchmark uses are indexed: any other word ends a possible match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windtally.llm.fm_index import FmIndex
from windtally.llm.rows import annotate, table
from windtally.llm.words import character_spans, numbered, words

WINDOW_WORDS = 13
HIT_SHARE = 20  # a document is contaminated if at least one word in this many is hit
BLOCK_BYTES = 32 << 20


@dataclass
class Windows:
    """The distinct windows of some benchmark items, and which items hold each (pairs of window and item)."""

    vocabulary: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: list[str]


def benchmark_windows(items: list[tuple[str, bytes]]) -> Windows:
    """Windows of the items (id, text); an item of fewer words than a window is one, without words none."""
    vocabulary: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[int]] = {}
    for i, (_, text) in enumerate(items):
        ids = tuple(vocabulary.setdefault(word, len(vocabulary) + 1) for word in words(text))
        for start in range(max(1, len(ids) - WINDOW_WORDS + 1) if ids else 0):
            owners.setdefault(ids[start : start + WINDOW_WORDS], set()).add(i)
    phrases = np.zeros((len(owners), WINDOW_WORDS), dtype=np.int64)
    for row, window in zip(phrases, owners):
        row[: len(window)] = window
    pairs = [(w, i) for w, held in enumerate(owners.values()) for i in sorted(held)]
    return Windows(
        vocabulary, phrases, np.array([len(w) for w in owners], dtype=np.int64),
        np.array(pairs, dtype=np.int64).reshape(-1, 2), [name for name, _ in items],
    )


def find_windows(texts: list[bytes], sought: Windows) -> list[list]:
    """For each text: its number of words, the word ranges hit, their code-point ranges, and the items found."""
    ids = [numbered(words(text), sought.vocabulary) for text in texts]
    counts = np.array([len(x) for x in ids])
    starts = np.concatenate([[0], np.cumsum(counts + 1)])  # one word of none after each text
    shard = np.concatenate([np.append(x, 0) for x in ids])
    hits, items = [[] for _ in texts], [[] for _ in texts]
    if len(sought.lengths):
        found, places = FmIndex(shard, int(sought.lengths.min())).search(sought.phrases, sought.lengths)
        change = np.zeros(len(shard) + 1, dtype=np.int64)
        np.add.at(change, places, 1)
        np.add.at(change, places + sought.lengths[found], -1)
        edges = np.diff(np.concatenate([[0], np.cumsum(change) > 0]).astype(np.int8))
        firsts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        for text, first, end in zip(np.searchsorted(starts, firsts, "right") - 1, firsts, ends):
            hits[text].append((int(first - starts[text]), int(end - starts[text])))
        held = np.unique(np.stack([np.searchsorted(starts, places, "right") - 1, found], axis=1), axis=0)
        low = np.searchsorted(sought.owners[:, 0], held[:, 1])
        high = np.searchsorted(sought.owners[:, 0], held[:, 1], "right")
        for text, i, j in zip(held[:, 0], low, high):
            items[text] += [sought.items[k] for k in sought.owners[i:j, 1]]
    return [
        counts,
        [[{"first": first, "end": end} for first, end in spans] for spans in hits],
        [character_spans(text, spans) for text, spans in zip(texts, hits)],
        [sorted(set(found)) for found in items],
    ]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with n_words, n_hit, items, contaminated and spans of each document.

    ``items`` are the sorted ids of the items found, as strings (a null id as an
    empty one), and ``spans`` the code-point ranges to cut out.  A document is
    contaminated if a twentieth of its words or more are hit.  Null and empty
    texts have no words.  A large benchmark is searched in blocks of bounded size.
    """
    benchmark = benchmark.where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    name = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    found = docs.select(*keep, F.col("text").alias("__searched"))
    for block in range(blocks):
        rows = benchmark.where(own == block).select(name, F.col("text").cast("binary")).collect()
        sought = docs.sparkSession.sparkContext.broadcast(benchmark_windows([(r[0], bytes(r[1])) for r in rows]))
        added = StructType.fromDDL(
            f"words_{block} bigint, hits_{block} array<struct<first:bigint,end:bigint>>, "
            f"spans_{block} array<struct<start:bigint,end:bigint>>, items_{block} array<string>"
        )
        held = found.columns if block < blocks - 1 else [c for c in found.columns if c != "__searched"]
        found = annotate(found, held, added, lambda texts, sought=sought: find_windows(texts, sought.value), "__searched")
    merged = lambda column: F.flatten(F.array(*[F.col(f"{column}_{block}") for block in range(blocks)]))
    n_hit = F.aggregate(
        F.array_sort(merged("hits")),
        F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("end")),
        lambda done, span: F.struct(
            (done["hit"] + F.greatest(F.lit(0), span["end"] - F.greatest(done["end"], span["first"]))).alias("hit"),
            F.greatest(done["end"], span["end"]).alias("end"),
        ),
        lambda done: done["hit"],
    )
    return found.select(
        *keep, F.col("words_0").alias("n_words"), n_hit.alias("n_hit"),
        F.array_sort(F.array_distinct(merged("items"))).alias("items"), F.array_sort(merged("spans")).alias("spans"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents, all columns as they are."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return benchmark_hits(rows, benchmark, ["row"]).where("not contaminated").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark windows in all documents."""
    found = benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans",
    )
