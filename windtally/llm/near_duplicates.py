"""Near-duplicate documents by SuperMinHash signatures.

Each distinct shingle gives every signature slot a rank of its own permutation
plus a random fraction, and a slot keeps the least value.  Since a shingle never
gives two slots the same rank, the signature varies less than one of independent
hashes, and once every slot is below the next rank, later ranks can't change it.

Bands of equal slots put documents into buckets, buckets into candidate clusters,
and within clusters the links are confirmed on the full shingle sets.  Copies
with equal sets are one node throughout, and only links that join documents not
yet connected leave a task, so large groups never grow into all their pairs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windtally.llm.components import components
from windtally.llm.rows import annotate, rows_of, stored, table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
SLOTS = 257  # a prime, so that any start and step visit every slot
BANDS, BAND_SLOTS = 36, 7
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 1_000_000
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD],
               dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * ODD[3]
    values = (values ^ (values >> np.uint64(29))) * ODD[4]
    return values ^ (values >> np.uint64(32))


def shingles(text: bytes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are parted by ASCII white space, letters A-Z in lower case.  A text of
    fewer words than a shingle gives one; a text without words gives none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = min(len(hashes), SHINGLE_WORDS)
    joined = np.full(len(hashes) - count + 1, count, dtype=np.uint64)
    for i in range(count):
        joined = mixed(joined * ODD[0] + hashes[i : i + len(joined)])
    return np.unique(joined)


def signature(items: np.ndarray) -> np.ndarray:
    """The SuperMinHash signature of a non-empty set of 64-bit hashes."""
    slots = np.full(SLOTS, np.inf)
    first = (mixed(items ^ ODD[0]) % np.uint64(SLOTS)).astype(np.int64)
    step = (mixed(items ^ ODD[1]) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    at_once, rank = max(1, 6 * SLOTS // len(items)), 0
    while rank < min(SLOTS, slots.max()):
        ranks = np.arange(rank, min(SLOTS, rank + at_once))[:, None]
        parts = mixed(items + ranks.astype(np.uint64) * ODD[2]) >> np.uint64(11)
        np.minimum.at(slots, (first + ranks * step) % SLOTS, ranks + parts * 2.0**-53)
        rank += len(ranks)
    return slots


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One hash for each band of slots; equal hashes of one band mean equal slots."""
    bands = slots[: BANDS * BAND_SLOTS].view(np.uint64).reshape(BANDS, BAND_SLOTS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_SLOTS):
        keys = mixed(keys * ODD[0] + bands[:, i])
    return keys.view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (equal for equal shingle sets, null without shingles), bands, text_sha256."""

    def sign(texts: list[bytes]) -> list[list]:
        sets = [shingles(text) for text in texts]
        return [
            [len(s) for s in sets],
            [hashlib.sha256(s.tobytes()).digest()[:16] if len(s) else None for s in sets],
            [band_keys(signature(s)) if len(s) else None for s in sets],
            [hashlib.sha256(text).hexdigest() for text in texts],
        ]

    added = "n_shingles bigint, set_id binary, bands array<bigint>, text_sha256 string"
    return annotate(docs, ["doc_id"], StructType.fromDDL(added), sign)


def linked_in_block(block: pd.DataFrame, percent: int = THRESHOLD_PERCENT) -> pd.DataFrame:
    """Links that join the documents of a block (node, shingles), confirmed on whole sets.

    Intersection sizes come from products of the document-by-shingle table, over
    the shingles that two or more documents hold.  Each connected group gives the
    links of a star rather than all its pairs.
    """
    nodes = block["node"].to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[columns] > 1
    owners, columns = owners[shared], (np.cumsum(uses > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 2048):
        low, high = np.searchsorted(columns, [start, start + 2048])
        part = np.zeros((len(sets), 2048), dtype=np.float32)
        part[owners[low:high], columns[low:high] - start] = 1
        both += part @ part.T
    both = both.astype(np.int64)  # 100 times a large size would be rounded
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    left, found = np.ones(len(sets), dtype=bool), []
    for seed in np.argsort(nodes, kind="stable"):
        if left[seed]:
            group = np.arange(len(sets)) == seed
            edge = group
            while edge.any():
                left &= ~edge
                edge = linked[edge].any(axis=0) & left
                group = group | edge
            found += [(nodes[i], nodes[seed]) for i in np.flatnonzero(group) if i != seed]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def dealt(nodes: DataFrame, by: list[str], turn: int = 0) -> DataFrame:
    """``nodes`` with ``part``, which splits those of equal ``by`` into blocks of bounded size, and their number ``parts``."""
    parts = nodes.groupBy(*by).agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)
    ).cast("int").alias("parts"))
    return nodes.join(parts, by).withColumn("part", F.pmod(F.xxhash64("node", F.lit(turn)), "parts").cast("int"))


def links_within(blocks: DataFrame, by: list[str], percent: int) -> DataFrame:
    """Links (a, b) that join the documents (node, shingles) of each block, a block being the rows of equal ``by``."""
    return blocks.groupBy(*by).applyInPandas(lambda block: linked_in_block(block, percent), "a bigint, b bigint")


def grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the ``group`` that the links put each into, named by its smallest node."""
    return nodes.join(components(links), "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")


def links_across(sets: DataFrame, nodes: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """``links`` and those missing between the blocks of large clusters, whose documents are ``nodes``.

    The first documents of the groups found so far are compared with each other,
    round by round, which soon joins a large group of near copies into one.  Where a
    cluster still holds several groups, their documents are then compared with those
    of the other groups, but never again within a large group.
    """
    found = grouped(nodes, links)
    before, turn = nodes.count(), 1
    while True:
        heads = stored(dealt(found.where("node = group"), ["cluster"], turn), "near-duplicates")
        count, most = heads.agg(F.count("*"), F.max("parts")).first()
        if 10 * count > 9 * before:  # a round that joins little isn't worth another
            break
        blocks = sets.join(heads.select("node", "cluster", "part").hint("merge"), "node")
        links = stored(links.union(links_within(blocks, ["cluster", "part"], percent)), "near-duplicates")
        found, before, turn = grouped(nodes, links), count, turn + 1
        if most == 1:
            break

    found = stored(found, "near-duplicates")
    torn = found.groupBy("cluster").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    left = found.join(torn, "cluster", "left_semi")  # clusters that are one group by now have no more links to give
    # Large groups have blocks of their own; the documents of small ones share blocks.
    sizes = dealt(left, ["group"]).withColumn("home", F.when(F.col("parts") > 1, F.col("group").cast("string")).otherwise(""))
    placed = stored(dealt(sizes.drop("part", "parts"), ["cluster", "home"]).select(
        "node", "cluster", F.struct("home", "part").alias("block")), "near-duplicates")
    blocks = placed.select("cluster", "block").distinct()
    pairs = blocks.withColumnRenamed("block", "i").join(blocks.withColumnRenamed("block", "j"), "cluster").where(
        "i <= j and (i.home = '' or i.home != j.home)")
    sides = pairs.select("cluster", F.struct("i", "j").alias("pair"), F.explode(F.array_distinct(F.array("i", "j"))).alias("block"))
    sides = sides.groupBy("cluster", "block").agg(F.collect_list("pair").alias("pairs"))
    compared = sets.join(placed.join(sides, ["cluster", "block"]).hint("merge"), "node").select("node", "shingles", "cluster", F.inline("pairs"))
    return links.union(links_within(compared, ["cluster", "i", "j"], percent))


def near_duplicate_groups(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """For each row its group: doc_id, n_shingles, component_id, kept, text_sha256.

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent``/100; component_id is the smallest doc_id that links reach,
    and that document is kept.  A text without words is linked with nothing.  Rows
    without a doc_id are linked with nothing and kept, with a null component_id.
    Rows that share a doc_id are one document.

    A pair at a similarity of 0.85 misses every bucket with a chance of about 1 in
    a million; more similar pairs, less often.
    """
    signed = stored(signatures(docs), "near-duplicates")
    known = signed.where("set_id is not null and doc_id is not null")
    same = stored(known.groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").alias("node"), "n_shingles", "bands")).alias("first")
    ).select("set_id", "first.*"), "near-duplicates")

    buckets = same.select("node", F.explode("bands").alias("bucket"))
    heads = buckets.groupBy("bucket").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head != last")
    near = components(buckets.join(heads, "bucket").select(F.col("node").alias("a"), F.col("head").alias("b")))
    near = near.withColumnRenamed("component", "cluster").join(same.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node")
    near = stored(dealt(near, ["cluster"]), "near-duplicates")

    members = near.select(F.col("node").alias("doc_id"), "cluster", "part", "parts")
    whole = docs.select("doc_id", "text").join(members.hint("merge"), "doc_id")  # members grow with the documents
    hold = StructType.fromDDL("shingles binary")
    whole = annotate(whole, members.columns, hold, lambda texts: [[shingles(t).tobytes() for t in texts]])
    whole = stored(whole.withColumnRenamed("doc_id", "node"), "near-duplicates")
    links = stored(links_within(whole, ["cluster", "part"], percent), "near-duplicates")
    large = near.where("parts > 1").select("node", "cluster", "n_shingles")
    if not large.isEmpty():
        links = links_across(whole.where("parts > 1").select("node", "shingles"), large, links, percent)
    groups = components(links)

    nodes = same.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    return signed.join(nodes, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        "text_sha256",
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, all columns as they are."""
    return rows_of(docs, near_duplicate_groups(docs).where("kept"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    found = near_duplicate_groups(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
