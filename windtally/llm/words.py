"""Words of texts as numbers of a small vocabulary."""

from __future__ import annotations

import re
from itertools import repeat

import numpy as np

# Letters, digits and everything beyond ASCII, in UTF-8; texts are lower-cased first (A-Z only).
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


def numbered(found: list[bytes], vocabulary: dict[bytes, int]) -> np.ndarray:
    """The number of each word, 0 for words outside the vocabulary (its numbers start at 1)."""
    return np.fromiter(map(vocabulary.get, found, repeat(0)), dtype=np.int64, count=len(found))


def runs(numbers: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of at least ``least`` numbers other than 0."""
    known = np.concatenate([[0], numbers > 0, [0]]).astype(np.int8)
    edges = np.diff(known)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    long = ends - starts >= least
    return starts[long], ends[long]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, exclusive."""
    sizes = ends - starts
    return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


def character_spans(text: bytes, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges (end exclusive) as code-point ranges of the text, in order."""
    if not spans:
        return []
    places = [match.span() for match in WORD.finditer(text.lower())]
    found, at, characters = [], 0, 0
    for first, end in spans:
        bounds = []
        for byte in (places[first][0], places[end - 1][1]):
            characters += len(text[at:byte].decode("utf-8", "replace"))
            at = byte
            bounds.append(characters)
        found.append({"start": bounds[0], "end": bounds[1]})
    return found
