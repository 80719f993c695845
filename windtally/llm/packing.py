"""Packing of documents into training sequences of a fixed length.

A document's ids, closed by id 0, are cut at multiples of the sequence length.
First-fit decreasing then places the pieces, with a tournament tree over the
bins' free room that finds the first bin with enough of it in logarithmic time.
Pieces are dealt at random into groups of bounded size, packed independently of
each other, so the work spreads over the cluster whatever the documents are.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windtally.llm.rows import annotate, stored, table
from windtally.llm.tokens import encoder, tokenizer_folder

SEQUENCE_TOKENS = 1024
GROUP_PIECES = 50_000
END_OF_DOCUMENT = 0


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, in the order given; every length is at most ``room``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [room] * (2 * leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins.append(node - leaves)
        offsets.append(room - free[node])
        free[node] -= length
        while node > 1:
            node //= 2
            left, right = free[2 * node], free[2 * node + 1]
            free[node] = left if left > right else right
    return bins, offsets


def token_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """The pieces of each document: doc_id, start, length, ids_crc32, doc_tokens, and the ids if asked for.

    A null or empty text is the single id 0, one piece.
    """
    folder = tokenizer_folder(tokenizer_dir)
    added = "pieces array<struct<start:bigint,length:bigint,ids_crc32:bigint" + ",ids:binary" * with_ids + ">>, doc_tokens bigint"

    def cut(texts: list[bytes]) -> list[list]:
        encode, pieces, totals = encoder(folder), [], []
        for text in texts:
            ids = np.append(encode(text), END_OF_DOCUMENT).astype("<u4")
            found = []
            for start in range(0, len(ids), length):
                raw = ids[start : start + length].tobytes()
                piece = {"start": start, "length": len(raw) // 4, "ids_crc32": zlib.crc32(raw)}
                found.append(piece | {"ids": raw} if with_ids else piece)
            pieces.append(found)
            totals.append(len(ids))
        return [pieces, totals]

    cuts = annotate(docs, ["doc_id"], StructType.fromDDL(added), cut)
    return cuts.select("doc_id", F.inline("pieces"), "doc_tokens")


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with the sequence and offset of each; other columns stay.

    ``pieces`` should be stored, since it is counted first.  Sequences are
    numbered without repeats, not without gaps.  Equal pieces may change places.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    schema = StructType(pieces.schema.fields + StructType.fromDDL("sequence_id bigint, offset bigint").fields)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [frame for frame in frames if len(frame)]
        if held:
            group = pd.concat(held, ignore_index=True)
            order = ["length", "doc_id", "start"]
            group = group.sort_values(order, ascending=[False, True, True], ignore_index=True)
            bins, offsets = first_fit(group["length"].tolist(), length)
            first = TaskContext.get().partitionId() << 32
            yield group.assign(sequence_id=np.array(bins, dtype=np.int64) + first, offset=offsets)

    return pieces.repartition(groups).mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes: one row per piece (see token_pieces and pack)."""
    return pack(stored(token_pieces(docs, tokenizer_dir), "packing"))


def sequences(placed: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The id sequences themselves, from pieces placed with their ids: sequence_id, ids, tokens.

    ``ids`` holds little-endian 32-bit ids, padded with 0 to ``length`` unless the
    sequence's own length is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("tokens"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    is_power = F.col("tokens").bitwiseAND(F.col("tokens") - 1) == 0
    padded = F.when(is_power, ids).otherwise(F.rpad(ids, 4 * length, F.lit(b"\0")))
    return joined.select("sequence_id", padded.alias("ids"), "tokens")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    return pack_documents(table(spark, tables_dir, "documents"))
