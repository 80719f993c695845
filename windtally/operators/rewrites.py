"""How often revisions were corrected after they had been told.

An entry counts by its arrival, but it can be read much later than it arrived.  If a
window's revision was told by then, the entry may move it or change its total, and the
revision goes out again.  Many corrections mean that the topic lands far out of order.

Each window's entries are pre-summed per landing and arrival, sorted by landing, and
replayed in one pass that holds the arrivals of one window at a time: two numbers
for each distinct millisecond in which one of its entries arrived and landed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windtally.operators.revisions import record_batch
from windtally.operators.windows import counted_entries
from windtally.policy import DEFAULT_POLICY, WindowPolicy

_COUNTS = "city string, time bigint, revisions bigint, corrections bigint"
# Windows whose counts are handed on together.
_WINDOWS_A_BATCH = 10_000


def window_firings(arrivals: np.ndarray, totals: np.ndarray, end: int, policy: WindowPolicy) -> np.ndarray:
    """Instant and cumulative total of each revision of a window, one a row, from its totals in order of arrival."""
    cumulative, firings, seen = np.cumsum(totals), [], 0
    owes_on_time = arrivals[0] < end
    while seen < len(arrivals):
        opened = int(arrivals[seen])
        if opened < end:
            at = min(opened + max(policy.early_ms, 1), end)
        else:
            if owes_on_time:
                firings.append((end, cumulative[seen - 1]))
            at = min(opened + max(policy.late_ms, 1), end + policy.lateness_ms)
            owes_on_time = False
        seen = int(np.searchsorted(arrivals, at))
        firings.append((at, cumulative[seen - 1]))
        owes_on_time &= at != end
    if owes_on_time:
        firings.append((end, cumulative[-1]))
    return np.array(firings, dtype=np.int64)


def _replayed(rows: Iterator[tuple], end: int, policy: WindowPolicy) -> tuple[int, int]:
    """Revisions of a window and corrections to them, from rows of city, window_end, landed, arrival, total in order."""
    arrivals = totals = np.empty(0, dtype=np.int64)
    firings, corrections = np.empty((0, 2), dtype=np.int64), 0
    for landed, landing in groupby(rows, key=itemgetter(2)):
        new = np.array([row[3:] for row in landing], dtype=np.int64)
        places = np.searchsorted(arrivals, new[:, 0])
        arrivals, totals = np.insert(arrivals, places, new[:, 0]), np.insert(totals, places, new[:, 1])
        told = firings[firings[:, 0] < landed]
        firings = window_firings(arrivals, totals, end, policy)
        # More arrivals never give fewer revisions, so each one told still has its successor.
        corrections += int((told != firings[: len(told)]).any(axis=1).sum())
    return len(firings), corrections


def _count_corrections(batches: Iterator[pa.RecordBatch], policy: WindowPolicy, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    counts = []
    for (city, end), window in groupby(rows, key=itemgetter(0, 1)):
        counts.append((city, end - 1, *_replayed(window, end, policy)))
        if len(counts) == _WINDOWS_A_BATCH:
            yield record_batch(counts, schema)
            counts = []
    if counts:
        yield record_batch(counts, schema)


def revision_rewrites(landed: DataFrame, policy: WindowPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per city window: its revisions, and how many times a landing changed one that was told before.

    A revision is told once a landing later than its firing has been read.  A landing
    corrects it by giving the revision in its place another instant or total.
    """
    columns = ["city", "window_end", "landed", "arrival"]
    sums = (
        counted_entries(landed.select("city", "time", "distance", "arrival", "landed"), policy)
        .groupBy(*columns)
        .agg(F.sum(F.col("distance").cast("bigint")).alias("total"))
    )
    in_order = sums.repartition("city", "window_end").sortWithinPartitions(*columns)
    schema = StructType.fromDDL(_COUNTS)
    return in_order.mapInArrow(partial(_count_corrections, policy=policy, schema=to_arrow_schema(schema)), schema)
