"""Licence notices in documents, also altered or shortened ones.

Winnowed fingerprints of the notices' parts form an inverted index.  Places of a document that
share fingerprints with a part are candidates, and a banded alignment of the part with the
words there tells how much of it stands there, and where.  Parts of one notice that follow
each other are reported as one.  The time taken grows in proportion to the text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windtally.llm.license_notices import NOTICES
from windtally.llm.rows import annotate, table
from windtally.llm.words import character_spans, numbered, words

GRAM_WORDS, WINDOW = 3, 2  # any GRAM_WORDS + WINDOW - 1 words in common with a part meet one of its fingerprints
BAND = 6  # words that a part may have gained or lost before any of its places
LEAST_COVERAGE = 0.7
MARKS_PER_HIT = 16  # a candidate shares one fingerprint for every so many that its part has, one at least
GAP_WORDS = 20  # words that may stand between two parts of one notice, such as a name or an address
STEP_CANDIDATES = 20_000


def grams(numbers: np.ndarray) -> np.ndarray:
    """A hash of each group of GRAM_WORDS words."""
    found = np.zeros(max(0, len(numbers) - GRAM_WORDS + 1), dtype=np.uint64)
    for i in range(GRAM_WORDS):
        found = (found + numbers[i : i + len(found)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(31)
    return found


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """The places kept: in each window of hashes the least one, the last of equal ones."""
    if not len(hashes):
        return np.empty(0, dtype=np.int64)
    width = min(WINDOW, len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    return np.unique(np.arange(len(windows)) + width - 1 - np.argmin(windows[:, ::-1], axis=1))


def align(part: np.ndarray, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each offset, the most words of ``part`` found in order within BAND of it, and the first and last place used.

    Of equally good alignments, the one that starts last counts, and of those the one that ends first.
    """
    band = BAND if len(part) > GRAM_WORDS else 0  # a single word group stands just where it was found
    width, low = 2 * band + 1, (1 << 16) - 1
    # Matched words, the first place, and the last one counted down, in one number: larger is better.
    best = np.zeros((len(offsets), width + 1), dtype=np.int64)
    places = offsets[:, None] - band + np.arange(width)
    for i, word in enumerate(part.tolist()):
        at = places + i
        hit = (at >= 0) & (at < len(text)) & (text[np.clip(at, 0, len(text) - 1)] == word)
        here = i + np.arange(width)
        before = best[:, :width]
        taken = (before | low) - here + (1 << 32)
        taken = np.where(before == 0, (1 << 32) + (here << 16) + low - here, taken)
        row = np.maximum(np.where(hit, taken, before), best[:, 1:])
        best[:, :width] = np.maximum.accumulate(row, axis=1)
    found = best.max(axis=1)
    start = offsets - band
    return found >> 32, start + ((found >> 16) & low), start + low - (found & low)


class NoticeIndex:
    """The notices' parts as word numbers, and the inverted index of their fingerprints."""

    def __init__(self, notices: list[tuple[str, str]]) -> None:
        self.names = [name for name, _ in notices]
        parts = [(notice, words(line.encode())) for notice, (_, text) in enumerate(notices) for line in text.split("\n")]
        self.vocabulary = {word: i + 1 for i, word in enumerate(sorted({w for _, part in parts for w in part}))}
        self.notice_of = [notice for notice, _ in parts]
        self.parts = [numbered(part, self.vocabulary) for _, part in parts]
        self.notice_words = np.bincount(self.notice_of, weights=[len(part) for part in self.parts]).tolist()
        kept = [(grams(part), winnowed(grams(part))) for part in self.parts]
        marks = np.concatenate([hashes[places] for hashes, places in kept])
        order = np.argsort(marks, kind="stable")
        self.marks = marks[order]
        self.mark_part = np.repeat(np.arange(len(kept)), [len(places) for _, places in kept])[order]
        self.mark_place = np.concatenate([places for _, places in kept])[order]
        self.least_hits = [max(1, len(places) // MARKS_PER_HIT) for _, places in kept]

    def candidates(self, numbers: np.ndarray) -> list[tuple[int, np.ndarray]]:
        """For each part, the offsets at which it may stand: those that share enough fingerprints within BAND."""
        hashes = grams(numbers)
        starts, ends = (np.searchsorted(self.marks, hashes, side) for side in ("left", "right"))
        met = np.flatnonzero(ends > starts)
        sizes = (ends - starts)[met]
        entry = np.repeat(starts[met] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        part, offset = self.mark_part[entry], np.repeat(met, sizes) - self.mark_place[entry]
        found = []
        for number in np.unique(part):
            hits = np.sort(offset[part == number])
            near = np.searchsorted(hits, hits + BAND, "right") - np.searchsorted(hits, hits - BAND, "left")
            found.append((int(number), np.unique(hits[near >= self.least_hits[number]])))
        return found

    def placed_parts(self, numbers: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Parts that stand in the text, by place: start, end, part, words found.  Of overlapping ones, that with most words."""
        found = []
        for part, offsets in self.candidates(numbers):
            for at in range(0, len(offsets), STEP_CANDIDATES):
                matched, first, last = align(self.parts[part], numbers, offsets[at : at + STEP_CANDIDATES])
                good = matched >= LEAST_COVERAGE * len(self.parts[part])
                found.append(np.stack([matched, first, last + 1, np.full_like(matched, part)])[:, good])
        if not found:
            return []
        matched, first, end, part = np.unique(np.concatenate(found, axis=1), axis=1)
        sizes = np.array([len(words) for words in self.parts])[part]
        taken, kept = np.zeros(len(numbers), dtype=bool), []
        for i in np.lexsort((part, first, sizes, -matched)).tolist():  # of equal ones, the part with fewer words
            if not taken[first[i] : end[i]].any():
                taken[first[i] : end[i]] = True
                kept.append((int(first[i]), int(end[i]), int(part[i]), int(matched[i])))
        return sorted(kept)

    def find(self, text: bytes) -> list[dict]:
        """Notices in a text: licence, coverage (share of the whole notice's words), start and end."""
        joined: list[list[int]] = []  # start, end, last part, words found
        for start, end, part, matched in self.placed_parts(numbered(words(text), self.vocabulary)):
            last = joined[-1] if joined else None
            if last and self.notice_of[last[2]] == self.notice_of[part] and last[2] < part and start - last[1] <= GAP_WORDS:
                last[1:] = end, part, last[3] + matched
            else:
                joined.append([start, end, part, matched])
        places = character_spans(text, [(start, end) for start, end, *_ in joined])
        return [
            {"licence": self.names[self.notice_of[part]], "coverage": matched / self.notice_words[self.notice_of[part]]} | place
            for (_, _, part, matched), place in zip(joined, places)
        ]


@lru_cache(maxsize=4)
def notice_index(notices: tuple[tuple[str, str], ...]) -> NoticeIndex:
    return NoticeIndex(list(notices))


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """doc_id and ``licences``, the notices in each text by place: licence, coverage (share of the notice's words), start, end.

    A part (a line) of a notice counts as found when LEAST_COVERAGE of its words stand there in order, so a notice
    of which only some parts are given has a low coverage.  Null and empty texts have none; long texts are read
    whole.  Places are code points, end exclusive.
    """
    known = tuple(notices)
    added = StructType.fromDDL("licences array<struct<licence:string,coverage:double,start:bigint,end:bigint>>")
    return annotate(docs, ["doc_id"], added, lambda texts: [[notice_index(known).find(text) for text in texts]])


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(table(spark, tables_dir, "documents"))
