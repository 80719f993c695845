"""Corpus operators against brute-force versions and exact round trips, over odd documents too."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from windtally.llm import decontamination, exact_duplicates, licenses, near_duplicates, packing, training_order
from windtally.llm.components import components
from windtally.llm.fm_index import FmIndex
from windtally.llm.rows import stored
from windtally.llm.token_rollups import commit_batch, create_rollup, signed, token_counts, token_totals


def ids_of(text: str | None) -> np.ndarray:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")


def test_packing_places_every_token_once(docs, texts):
    pieces = stored(packing.token_pieces(docs, with_ids=True), "test")
    placed = packing.pack(pieces, group_pieces=20).collect()
    by_doc = defaultdict(list)
    for p in placed:
        by_doc[p.doc_id].append(p)
    for doc_id, text in dict(texts).items():
        ids, copies = ids_of(text), [i for i, _ in texts].count(doc_id)
        found = sorted((p.start, p.length, p.ids_crc32, p.doc_tokens) for p in by_doc[doc_id])
        expected = [(s, len(ids[s : s + 1024]), zlib.crc32(ids[s : s + 1024].tobytes()), len(ids)) for s in range(0, len(ids), 1024)]
        assert found == sorted(expected * copies)
    sequences = defaultdict(list)
    for p in placed:
        sequences[p.sequence_id].append((p.offset, p.length, bytes(p.ids)))
    for parts in sequences.values():
        ends = [0, *[offset + length for offset, length, _ in sorted(parts)]]
        assert [offset for offset, *_ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    whole = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packing.pack(pieces, group_pieces=20)).collect()}
    assert sum(len(ids) // 4 for ids in whole.values()) >= sum(p.length for p in placed)
    assert all(len(ids) == 4096 or (len(ids) // 4).bit_count() == 1 for ids in whole.values())


@given(st.lists(st.integers(1, 100), max_size=60))
def test_first_fit_takes_the_first_bin_with_room(lengths):
    room, expected = [], []
    for length in lengths:
        at = next((i for i, free in enumerate(room) if free >= length), len(room))
        room += [100] * (at == len(room))
        expected.append((at, 100 - room[at]))
        room[at] -= length
    assert list(zip(*packing.first_fit(lengths, 100))) == expected


def test_rollup_counts_each_batch_once(spark, docs, scratch):
    counts = stored(token_counts(docs.selectExpr("doc_id", "text", "'web' AS source", "string(null) AS lang")), "test")
    create_rollup(spark, scratch + "/rollup")
    for sign, batch in ((1, "load"), (1, "load"), (-1, "removal")):
        commit_batch(signed(counts if sign > 0 else counts.where("doc_id = 9"), sign), scratch + "/rollup", batch)
    left = counts.where("doc_id is distinct from 9").agg({"tokens": "sum", "*": "count"}).first()
    total = token_totals(spark, scratch + "/rollup").first()
    assert (total.source, total.lang, total.documents, total.tokens) == ("web", None, left["count(1)"], left["sum(tokens)"])


def test_exact_duplicates_and_chunk_recipes(docs, texts):
    groups = {(r.doc_id, r.text_sha256): r for r in exact_duplicates.duplicate_groups(docs).collect()}
    for r in groups.values():
        same = [i for i, t in texts if (t or "") == next(t or "" for i, t in texts if i == r.doc_id)]
        largest = max((i for i in same if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (largest, len(same), r.doc_id == largest)
    content = {bytes(r.chunk_id): bytes(r.content) for r in exact_duplicates.chunk_store(docs).collect()}
    rebuilt = [
        b"".join(content[bytes(r.recipe[i : i + 32])] for i in range(0, len(r.recipe), 32)).decode()
        for r in exact_duplicates.recipes(docs).collect()
    ]
    assert Counter(rebuilt) == Counter(t or "" for _, t in texts)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_docs", [near_duplicates.BLOCK_DOCS, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_docs):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block_docs)  # small blocks make the chain a large cluster
    # A chain of copies, each changed a little more, beside unrelated texts and one-word changes.
    rows, text = [], prose(7, 400).split()
    for i in range(40):
        text = [*text]
        text[(i * 37) % 400] = f"edit{i}"
        rows.append((i, " ".join(text)))
    for i in range(20):  # close copies of one text, and texts that share less of it
        rows += [(300 + i, prose(8, 400) + f" end{i}"), (400 + i, prose(8, 400) + " " + prose(400 + i, 60 + i))]
    rows += [(100 + i, prose(100 + i, 60)) for i in range(30)] + [(200, rows[3][1]), (201, ""), (202, None), (203, "one two"), (204, "one two")]
    sets, component = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    component[i] = component[j] = min(component[i], component[j])
        if all(component[component[i]] == component[i] for i in component):
            break
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_components_around_busy_nodes(spark):
    """Two nodes with thousands of links each, joined by one link, beside many pairs and a repeated link."""
    hubs = [(5000, i) for i in range(2000, 4500)] + [(1, 10_000 + i) for i in range(2500)] + [(4499, 12_499)]
    pairs = [(20_001 + 2 * i, 20_000 + 2 * i) for i in range(1500)]
    links = spark.createDataFrame(hubs + pairs + pairs[:9] + [(7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(links).collect()}
    expected = {node: 1 for link in hubs for node in link} | {node: pair[1] for pair in pairs for node in pair}
    assert found == expected


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (101, 100), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=80), st.lists(st.lists(st.integers(1, 4), min_size=2, max_size=5), min_size=1, max_size=8))
def test_index_finds_every_occurrence(text, phrases):
    lengths = np.array([len(p) for p in phrases])
    padded = np.array([p + [0] * (5 - len(p)) for p in phrases])
    found, places = FmIndex(np.array(text, dtype=np.int64), int(lengths.min())).search(padded, lengths)
    expected = [(k, i) for k, p in enumerate(phrases) for i in range(len(text)) if text[i : i + len(p)] == p]
    assert sorted(zip(found.tolist(), places.tolist())) == expected


def test_benchmark_passages_are_found_and_cut_out(spark, docs):
    item, short = prose(50, 30), "only four words here"
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "")], "item_id bigint, text string")
    text = f"Before, {' '.join(item.split()[5:25]).upper()} after. Only four WORDS here!"
    more = spark.createDataFrame([(77, text)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_hits(more.unionByName(docs.select("doc_id", "text")), benchmark, ["doc_id"]).collect()}
    hit = found.pop(77)
    assert (hit.n_words, hit.n_hit, hit["items"], hit.contaminated) == (26, 24, ["1", "2"], True)
    assert [text[s.start : s.end] for s in hit.spans] == [" ".join(item.split()[5:25]).upper(), "Only four WORDS here"]
    assert not any(r.n_hit for r in found.values()) and found[4].n_words == found[5].n_words == 0


@pytest.mark.parametrize("count", [1, 2, 3, 17, 1000, 4097])
def test_training_order_is_a_permutation(count):
    order = training_order.slots(np.arange(count), count)
    assert sorted(order.tolist()) == list(range(count))
    assert count < 17 or order.tolist() != list(range(count))


def test_shards_hold_all_tokens_and_resume(docs, texts):
    shards = stored(training_order.in_training_order(stored(training_order.token_sequences(docs), "test"), shard_sequences=16), "test")
    read = {r.slot: bytes(r.ids) for r in training_order.sequences_from(shards).collect()}
    tokens = Counter(t for ids in read.values() for t in np.frombuffer(ids, "<u2").tolist() if t)
    assert sorted(read) == list(range(len(read))) and {len(ids) for ids in read.values()} == {2048}
    assert tokens == Counter(t for _, text in texts for t in ids_of(text).tolist() if t)
    assert {r.slot: bytes(r.ids) for r in training_order.sequences_from(shards, 21).collect()} == {s: i for s, i in read.items() if s >= 21}


def test_altered_licence_notice(spark, docs):
    text = "Intro words. Licensed under the great Apache License, Version 2.0. Released under the MIT licence."
    more = spark.createDataFrame([(77, text)], "doc_id bigint, text string")
    found = {r.doc_id: r.licences for r in licenses.license_notices(more.unionByName(docs.select("doc_id", "text"))).collect()}
    first, *rest = found.pop(77)
    assert (first.licence, first.coverage, text[first.start : first.end]) == ("Apache-2.0", 1.0, text[13:65])
    assert [r.licence for r in rest] in ([], ["MIT"]) and not any(found.values())


def test_short_notice_between_words_of_other_notices():
    index = licenses.NoticeIndex(licenses.NOTICES)
    for _, notice in licenses.NOTICES:
        text = f"For all of this software {notice} All rights reserved. {notice}"
        at = text.index(" All rights reserved. " + notice) + 1
        found = [(r["start"], r["end"]) for r in index.find(text.encode()) if r["licence"] == "LicenseRef-All-Rights-Reserved"]
        assert (at, at + len("All rights reserved")) in found


def test_stages_keep_columns_and_take_empty_tables(spark, docs, texts):
    benchmark = spark.createDataFrame([(1, prose(50, 30))], "item_id bigint, text string")
    stages = (
        exact_duplicates.without_duplicates, near_duplicates.without_near_duplicates,
        lambda d: decontamination.without_contaminated(d, benchmark),
    )
    for stage, left in zip(stages, (len({t or "" for _, t in texts}), 10, len(texts))):
        kept = stage(docs)
        assert kept.schema == docs.schema and stage(docs.where("false")).count() == 0
        assert kept.count() == left, stage
    assert packing.pack_documents(docs.where("false")).count() == 0
