"""Hard negatives for contrastive training, by exact search.

For an anchor, a hard negative of one of its positives is a vector of another label that
scores nearly as high as the positive, but not higher.

Anchors are dealt into slices and clustered there; all vectors are dealt into blocks.  For each
cluster of a slice, a block's vectors are sorted once by an upper bound of their score with any
member: their length times the cosine of the least angle that a member can have with them.  All
members walk that shared list, and each stops where the bound shows that nothing better follows.
The best of all blocks are then merged.  Positives are searched first, and negatives below them.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.llm.rows import stored

SLICE_ROWS, BLOCK_ROWS = 20_000, 50_000
CLUSTER_ROWS = 64
FIRST_STEP = 256  # vectors scored before the first look at the bounds; every step doubles

_FOUND = "anchor_id bigint, positive_id bigint, ceiling bigint, other_id bigint, score bigint"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if most < 2.0**53:  # doubles hold every sum exactly
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None], lengths


def cluster(vectors: np.ndarray, count: int, rounds: int = 5) -> np.ndarray:
    """A cluster number for each vector: spherical k-means from evenly spread starting points."""
    units, _ = _directions(vectors)
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _directions(sums)[0]
    return nearest


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` entries of each row: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -scores, rows))
    _, starts, sizes = np.unique(rows[order], return_index=True, return_counts=True)
    return order[np.arange(len(order)) - np.repeat(starts, sizes) < most]


def walk(
    anchors: np.ndarray, wanted: dict[str, np.ndarray], vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray,
    most: int, same_label: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each search, the first ``most`` vectors whose score is between its floor and ceiling.

    ``wanted`` holds one entry per search: ``row`` (its anchor), ``id``, ``label``, ``floor`` and ``ceiling``.
    Returns search numbers, places in ``vectors`` and scores.
    """
    units, lengths = _directions(anchors)
    centre = _directions(units.sum(axis=0, keepdims=True))[0][0]
    spread = np.arccos(np.clip(units @ centre, -1, 1)).max()
    others, sizes = _directions(vectors)
    angle = np.arccos(np.clip(others @ centre, -1, 1))
    # A little more than the true bound, since angles are rounded.
    bound = sizes * (np.cos(np.clip(angle - spread, 0, None)) + 1e-6)
    order = np.argsort(-bound)
    reach = lengths[wanted["row"]]

    found = (np.empty(0, dtype=np.int64),) * 3
    need = wanted["floor"].astype(np.float64)
    active, at, step = np.arange(len(need)), 0, FIRST_STEP
    while at < len(order) and len(active):
        here = order[at : at + step]
        rows, back = np.unique(wanted["row"][active], return_inverse=True)
        scores = _scores(anchors[rows], vectors[here])[back]
        fits = (labels[here] == wanted["label"][active, None]) == same_label
        fits &= (ids[here] != wanted["id"][active, None]) & (scores <= wanted["ceiling"][active, None]) & (scores >= need[active, None])
        search, place = np.nonzero(fits)
        found = tuple(np.concatenate(both) for both in zip(found, (active[search], here[place], scores[search, place])))
        kept = _first(found[0], found[2], ids[found[1]], most)
        found = tuple(part[kept] for part in found)
        full, starts, held = np.unique(found[0], return_index=True, return_counts=True)
        full, last = full[held == most], (starts + held - 1)[held == most]
        need[full] = np.maximum(need[full], found[2][last])
        at, step = at + len(here), 2 * step
        if at < len(order):
            active = active[reach[active] * bound[order[at]] >= need[active]]
    return found


def _search(anchors: pa.Table, vectors: pa.Table, most: int, same_label: bool) -> pa.Table:
    """Searches of one slice of anchors in one block of vectors."""
    columns = [[] for _ in range(5)]
    if len(anchors) and len(vectors):
        clusters = anchors["cluster"].to_numpy()
        queries, block = _matrix(anchors["vector"]), _matrix(vectors["vector"])
        ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
        per_search = {name: anchors[name].to_numpy() for name in ("vec_id", "label", "positive_id", "floor", "ceiling")}
        for number in np.unique(clusters):
            own = np.flatnonzero(clusters == number)
            anchor_ids, first, row = np.unique(per_search["vec_id"][own], return_index=True, return_inverse=True)
            held = {name: values[own] for name, values in per_search.items()}
            search, place, score = walk(
                queries[own[first]], held | {"row": row, "id": held["vec_id"]}, block, ids, labels, most, same_label
            )
            for column, values in zip(columns, (
                anchor_ids[row[search]], held["positive_id"][search], held["ceiling"][search], ids[place], score,
            )):
                column.append(values)
    names = [part.split()[0] for part in _FOUND.split(", ")]
    return pa.table({name: pa.array(np.concatenate(c) if c else [], pa.int64()) for name, c in zip(names, columns)})


def _clustered(anchors: pa.Table) -> pa.Table:
    vectors = _matrix(anchors["vector"])
    return anchors.append_column("cluster", pa.array(cluster(vectors, math.ceil(len(vectors) / CLUSTER_ROWS)), pa.int64()))


def _best(anchors: DataFrame, vectors: DataFrame, blocks: int, slices: int, most: int, same_label: bool) -> DataFrame:
    """The first ``most`` results of each search over all blocks, with their rank from 1."""
    to_all = lambda name, count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    keys = ["slice", "block", "size"]
    pairs = anchors.select("*", to_all("block", blocks)).groupBy(*keys).cogroup(
        vectors.select("*", to_all("slice", slices)).groupBy(*keys)
    )
    found = pairs.applyInArrow(partial(_search, most=most, same_label=same_label), _FOUND)
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down; null for a vector with a null or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, floor_percent: int = 80, scale: int = 256
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors are scaled to whole numbers, so that
    scores are exact and ties are real; they go by smaller vec_id.  An anchor's positives are its first
    ``positives`` other vectors of the same label.  A positive's hard negatives are the first ``negatives``
    vectors of other labels that score at most as high as it and at least ``floor_percent`` of that.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take no part.  Of rows
    with the same vec_id, one counts, the least by label and vector.  Vectors of another length than an
    anchor's have no score with it.  Every pair of an anchor and a vector that the bounds leave open is scored,
    so the work grows with their product.
    """
    usable = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        whole_numbers(F.col("embedding"), scale).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("vec_id is not null and label is not null and vector is not null")
    one = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
    rows = stored(one.select("vec_id", "row.*", F.size("row.vector").alias("size")), "hard-negatives")
    count, anchor_count = rows.agg(F.count("*"), F.count(F.when(F.col("is_anchor"), 1))).first()
    blocks, slices = max(1, math.ceil(count / BLOCK_ROWS)), max(1, math.ceil(anchor_count / SLICE_ROWS))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    candidates = rows.select("vec_id", "label", "vector", "size", dealt(blocks).alias("block"))

    anchors = rows.where("is_anchor").select("vec_id", "label", "vector", "size", dealt(slices).alias("slice"))
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in anchors.schema)}, cluster bigint"
    anchors = stored(anchors.groupBy("slice", "size").applyInArrow(_clustered, schema), "hard-negatives")
    any_score = anchors.select(
        "*", F.lit(0).cast("bigint").alias("positive_id"),
        F.lit(-(2**63)).cast("bigint").alias("floor"), F.lit(2**63 - 1).cast("bigint").alias("ceiling"),
    )
    near = stored(_best(any_score, candidates, blocks, slices, positives, True), "hard-negatives")
    # No score lies between the floor and the ceiling of a positive with a negative score.
    below = near.where("score >= 0").select(
        F.col("anchor_id").alias("vec_id"), F.col("other_id").alias("positive_id"),
        F.ceil(F.col("score").cast("decimal(20,0)") * floor_percent / 100).cast("bigint").alias("floor"),
        F.col("score").alias("ceiling"),
    )
    found = _best(anchors.join(below, "vec_id"), candidates, blocks, slices, negatives, False)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"),
        F.col("ceiling").alias("positive_score"), F.col("score").alias("negative_score"),
    )
