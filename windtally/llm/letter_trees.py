"""K-d trees over the letter counts of words, searched for words one edit away.

An edit puts in, takes out or swaps one letter, so it raises at most one letter's count by one
and lowers at most one.  A box of letter counts that needs more than that holds no near word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DIMENSIONS = 32
LEAF_WORDS = 8
STEP_QUERIES = 2048

# A 16-bit checksum of the counts: most words of a leaf are ruled out by it, before their counts are compared.
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 16, DIMENSIONS).astype(np.uint16)

# a-z have a count each; the accented letters share the other six.
_LETTER = np.array([c - 97 if 97 <= c <= 122 else 26 + c % 6 for c in range(256)])


def letters_of(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row each; all are below U+0100."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), len(words[0]) if words else 0)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Counts by letter, a row for each word; counts above 120 stay there, which no edit can turn into a larger step."""
    counts = np.zeros((len(letters), DIMENSIONS), dtype=np.int8)
    for column in letters.T:
        at = (np.arange(len(letters)), _LETTER[column])
        counts[at] = np.minimum(counts[at], 119) + 1
    return counts


def _checksums(counts: np.ndarray) -> np.ndarray:
    return (counts.astype(np.uint16) * _WEIGHTS).sum(axis=1, dtype=np.uint16)


def _possible_changes(more: int, fewer: int) -> np.ndarray:
    """Which checksum differences at most one letter more (if any may be) and one less can make."""
    up, down = (np.append(_WEIGHTS * np.uint16(allowed), np.uint16(0)) for allowed in (more, fewer))
    possible = np.zeros(1 << 16, dtype=bool)
    possible[np.subtract.outer(up, down)] = True
    return possible


class LetterTree:
    """A k-d tree, split where the counts differ most until ``leaf_words`` or fewer words are left, or equal ones."""

    def __init__(self, counts: np.ndarray, leaf_words: int = LEAF_WORDS) -> None:
        self.counts = counts
        nodes, leaves = [], []  # a node: dimension, its range so far, cut, left, right; leaves count down from -1
        low, high = counts.min(axis=0, initial=0), counts.max(axis=0, initial=0)
        waiting = [(np.arange(len(counts)), low, high, -1, 0)]
        while waiting:
            rows, low, high, parent, side = waiting.pop()
            held = counts[rows]
            varied = held.var(axis=0) if len(rows) > leaf_words else np.zeros(1)
            if not varied.any():
                number = ~len(leaves)
                leaves.append(rows)
            else:
                split = int(varied.argmax())
                cut, number = int(held[:, split].mean()), len(nodes)
                nodes.append([split, low[split], high[split], cut, 0, 0])
                left, right = high.copy(), low.copy()
                left[split], right[split] = cut, cut + 1
                is_left = held[:, split] <= cut
                waiting += [(rows[is_left], low, left, number, 4), (rows[~is_left], right, high, number, 5)]
            if parent >= 0:
                nodes[parent][side] = number
        self.nodes = np.array(nodes, dtype=np.int64).reshape(-1, 6)
        self.rows = np.concatenate(leaves)
        self.checksums = _checksums(counts)[self.rows]
        self.sizes = np.array([len(leaf) for leaf in leaves])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def leaves(self, queries: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, leaf) where the leaf's box has a point with at most ``more`` letters more and ``fewer`` letters less."""
        query = np.arange(len(queries))
        node = np.full(len(queries), 0 if len(self.nodes) else -1)
        added, taken = np.zeros((2, len(queries)), dtype=np.int64)
        found = []
        while len(query):
            done = node < 0
            found.append((query[done], ~node[done]))
            query, node, added, taken = (part[~done] for part in (query, node, added, taken))
            split, low, high, cut, left, right = self.nodes[node].T
            own = queries[query, split].astype(np.int64)
            fewer_left = taken + np.maximum(own - cut, 0) - np.maximum(own - high, 0)
            more_right = added + np.maximum(cut + 1 - own, 0) - np.maximum(low - own, 0)
            is_left, is_right = fewer_left <= fewer, more_right <= more
            query = np.concatenate([query[is_left], query[is_right]])
            node = np.concatenate([left[is_left], right[is_right]])
            added = np.concatenate([added[is_left], more_right[is_right]])
            taken = np.concatenate([fewer_left[is_left], taken[is_right]])
        return tuple(np.concatenate(parts) for parts in zip(*found)) if found else (query, node)

    def near(self, queries: np.ndarray, more: int, fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, word of the tree) whose counts differ by no more than that (0 or 1 each), in bounded portions."""
        possible, checksums = _possible_changes(more, fewer), _checksums(queries)
        for start in range(0, len(queries), STEP_QUERIES):
            query, leaf = self.leaves(queries[start : start + STEP_QUERIES], more, fewer)
            sizes = self.sizes[leaf]
            query = np.repeat(query + start, sizes)
            places = np.repeat(self.starts[leaf] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(query))
            likely = possible[self.checksums[places] - checksums[query]]
            query, word = query[likely], self.rows[places[likely]]
            change = self.counts[word] - queries[query]
            fits = (np.maximum(change, 0).sum(axis=1) <= more) & (np.maximum(-change, 0).sum(axis=1) <= fewer)
            yield query[fits], word[fits]


def one_edit_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """For each row, whether one edit turns the letters of ``longer`` into those of ``shorter``.

    Both have the same length, or ``shorter`` has one letter less.  Equal words are no edit apart.
    """
    common = shorter.shape[1]
    if longer.shape[1] == common:
        return (longer != shorter).sum(axis=1) == 1
    # Equal up to some letter, and from there on when that letter is left out.
    same_start = np.logical_and.accumulate(longer[:, :common] == shorter, axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate(longer[:, :0:-1] == shorter[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= common
