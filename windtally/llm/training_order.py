"""Token sequences stored in training order, for reads that go straight through and resume anywhere.

Documents, each closed by id 0, are joined and cut into sequences of equal length.
A keyed Feistel permutation gives every sequence its slot in the global order,
without a sort over random numbers or a stored shuffle: the same key gives the same
stored sequences the same order again.  Documents read in other partitions are cut into
other sequences, so a training run reads the shards stored for it.  Shards hold consecutive slots at a fixed stride, so slot s stands at
byte ``(s - first_slot) * stride`` of its shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.llm.rows import stored, table
from windtally.llm.tokens import encoder, tokenizer_folder

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 2048
ROUNDS = 6
ORDER_KEY = 20240601


def slots(positions: np.ndarray, count: int, key: int = ORDER_KEY) -> np.ndarray:
    """The slot of each position below ``count``: a permutation of them all, fixed by the key.

    The Feistel network permutes a range whose size is a power of four; where it
    leads outside ``count``, it is walked on until it comes back inside.
    """
    half = max(1, math.ceil(max(1, count - 1).bit_length() / 2))
    mask, found = np.uint64((1 << half) - 1), positions.astype(np.uint64)
    outside = np.arange(len(found))
    while len(outside):
        left, right = found[outside] >> np.uint64(half), found[outside] & mask
        for turn in range(ROUNDS):
            mix = (right + np.uint64((key + turn * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
            mix = (mix ^ (mix >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
            left, right = right, left ^ (mix >> np.uint64(64 - half))
        found[outside] = left << np.uint64(half) | right
        outside = outside[found[outside] >= count]
    return found.astype(np.int64)


def token_sequences(docs: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """part, place and ids (little-endian, 16 bits each) of sequences cut from the joined documents of each partition.

    Only the last sequence of a partition is padded, with 0.  A null text is the single id 0.
    """
    folder = tokenizer_folder(tokenizer_dir)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place, held = encoder(folder), TaskContext.get().partitionId(), 0, bytearray()
        size = 2 * length

        def full() -> pa.RecordBatch:
            nonlocal place
            ready = [bytes(held[i : i + size]) for i in range(0, len(held) - size + 1, size)]
            del held[: size * len(ready)]
            places = range(place, place + len(ready))
            place += len(ready)
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part] * len(ready), pa.int32()), "place": pa.array(places, pa.int64()), "ids": pa.array(ready, pa.binary())}
            )

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                held += np.append(encode(text.as_py() or b""), 0).astype("<u2").tobytes()
                if len(held) > 4 << 20:
                    yield full()
        held += bytes(-len(held) % size)
        yield full()

    return docs.select(F.col("text").cast("string")).mapInArrow(cut, "part int, place bigint, ids binary")


def in_training_order(sequences: DataFrame, key: int = ORDER_KEY, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Shards of the stored ``sequences``: shard, first_slot, n_sequences, stride (bytes) and payload.

    Write them with Spark to any store; sequences_from reads them back from any slot.
    """
    sizes = dict(sequences.groupBy("part").count().collect())  # one row for each task that cut sequences
    parts = sorted(sizes)
    starts = dict(zip(parts, accumulate([0] + [sizes[part] for part in parts])))
    count = sum(sizes.values())

    @F.pandas_udf("bigint")
    def slot(part: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(slots(part.map(starts).to_numpy() + place.to_numpy(), count, key))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, held = 0, []

        def shard() -> pa.RecordBatch:
            row = {"shard": first // shard_sequences, "first_slot": first, "n_sequences": len(held), "stride": len(held[0])}
            return pa.RecordBatch.from_pylist([row | {"payload": b"".join(held)}])

        for batch in batches:
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if held and at % shard_sequences == 0:
                    yield shard()
                    held = []
                first = first if held else at
                held.append(ids)
        if held:
            yield shard()

    shards = max(1, math.ceil(count / shard_sequences))
    placed = sequences.select(slot("part", "place").alias("slot"), "ids")
    ordered = placed.repartitionById(shards, (F.col("slot") / shard_sequences).cast("int")).sortWithinPartitions("slot")
    return ordered.mapInArrow(join, "shard bigint, first_slot bigint, n_sequences bigint, stride bigint, payload binary")


def sequences_from(shards: DataFrame, slot: int = 0, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """slot and ids of the stored sequences from ``slot`` on.

    ``shard_sequences`` is the most that a shard holds; the scan skips row groups whose shards all end before ``slot``.
    """
    left = shards.where(F.col("first_slot") > F.lit(slot - shard_sequences).cast("bigint"))
    each = left.select("first_slot", "stride", "payload", F.posexplode(F.sequence(F.lit(1), F.col("n_sequences"))).alias("i", "nth"))
    ids = F.substring("payload", (F.col("i") * F.col("stride") + 1).cast("int"), F.col("stride").cast("int"))
    return each.select((F.col("first_slot") + F.col("i")).alias("slot"), ids.alias("ids")).where(F.col("slot") >= slot)


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences in training order, one row per shard."""
    return in_training_order(stored(token_sequences(table(spark, tables_dir, "documents")), "training-order"))
