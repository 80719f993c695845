"""Streaming stages: batch splits and restarts give the same tables as the batch jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from windtally.operators import revisions
from windtally.plans import jobs
from windtally.sources import tables


def land(source: str, folder: str, order: str, parts: int, extra: pa.Table | None = None) -> list[str]:
    """Split a stored table into ``parts`` files in ``order``; returns them in landing order."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(order, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        if extra is not None and i == parts - 1:
            chunk = pa.concat_tables([chunk, extra.cast(chunk.schema)])
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def stage_files(paths: list[str], landing: str, upto: int) -> None:
    """Make the first ``upto`` files visible in ``landing`` (as if they had just arrived)."""
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = f"{landing}/{os.path.basename(p)}"
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture()
def topic_files(small, scratch):
    source = tables.table_path(small, "topic_records")
    # Made up for the test: the first 40 records landed a second time in a later file.
    copies = pq.read_table(source).slice(0, 40)
    return land(source, f"{scratch}/topic-files", "timestamp", 4, copies)


@pytest.fixture()
def entry_files(small, scratch):
    """Stored entries landed in arrival order over twelve files."""
    return land(tables.table_path(small, "arrived_entries"), f"{scratch}/entry-files", "arrival", 12)


def test_a_streamed_firing_is_told_without_its_windows_further_state():
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    from windtally.policy import DEFAULT_POLICY
    from windtally.streaming import revisions as stage

    def take_up(rows, now, batch_id):
        schema = StructType.fromDDL(f"{stage._OPEN}, arrival bigint")
        batch = pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
        told = stage._take_up(iter([batch]), now, batch_id, DEFAULT_POLICY, to_arrow_schema(StructType.fromDDL(stage._TOLD)))
        return [{k: v for k, v in row.items() if v is not None} for part in told for row in part.to_pylist()]

    first = take_up([{"city": "A", "end": 60_000, "arrival": 1_000, "total": 5}], 20_000, 0)
    fired = {"kind": "fired", "pane_index": 0, "fired_at": 13_000, "city": "A", "end": 60_000, "total": 5, "opened": 1_000, "since": 0}
    assert first[0] == fired
    assert first[1]["kind"] == "open" and first[1]["owes_on_time"] and first[1]["settled"] == 13_000
    stored = {k: v for k, v in first[1].items() if k != "kind"}
    later = take_up([stored, {"city": "A", "end": 60_000, "arrival": 30_000, "total": 2}], 70_000, 1)
    assert [(r.get("fired_at"), r["total"], r["since"]) for r in later] == [(42_000, 7, 0), (60_000, 7, 0), (None, 7, 0)]
    late = take_up([stored, {"city": "A", "end": 60_000, "arrival": 12_999, "total": 2}], 70_000, 1)
    assert [r["kind"] for r in late] == ["disordered"]
