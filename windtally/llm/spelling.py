"""Spelling variants: rare words that are one edit away from a much more frequent one.

Words are compared by length pair.  The words of one length form k-d trees over their letter
counts, and words of the same length or one letter more search them: one edit changes few
letter counts, so most boxes are left out, and only words with nearly the same letters are
compared letter by letter.

A length with many words is spread over cells, the leaves of a shallow tree grown from a bounded
sample of its words.  Every word is indexed in its own cell and searches each cell that can
hold a near word, so the cells change where the work is done, not its result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windtally.llm.letter_trees import LetterTree, letter_counts, letters_of, one_edit_apart
from windtally.llm.rows import slices, stored

LEAST_LETTERS, LEAST_COUNT = 7, 2
FORM_RATIO = 10
CELL_WORDS, CELL_BYTES = 50_000, 32 << 20
SAMPLED_WORDS = 2_000  # for each cell; a length is sampled to find its cells, never to leave words out
HELD_WORDS = 200_000  # distinct words that a task counts before it hands them on

_COUNTS = "word string, n bigint"


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each word of ``least_letters`` or more letters stands in the texts: word, n.

    Words are whole runs of a-z and U+00C0 to U+00FF, after A-Z are lower-cased.  Null texts have none.
    """
    # The second byte of a letter from U+00C0 to U+00FF in UTF-8 follows 0xC3.
    word = regex.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}+" % least_letters)
    schema = to_arrow_schema(StructType.fromDDL(_COUNTS))

    def as_batch(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([*counts], pa.binary()).cast(pa.string()), pa.array([*counts.values()], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            texts = batch.column(0).cast(pa.binary()).fill_null(b"")
            for start, end in slices(texts):
                for text in texts.slice(start, end - start).to_pylist():
                    counts.update(word.findall(text.lower()))
                if len(counts) >= HELD_WORDS:
                    yield as_batch(counts)
                    counts = Counter()
        yield as_batch(counts)

    return docs.select(F.col("text").cast("string")).mapInArrow(count, _COUNTS).groupBy("word").agg(F.sum("n").alias("n"))


def _cell_trees(words: DataFrame) -> dict[int, LetterTree]:
    """For each length with more words than a cell takes, a tree whose leaves are its cells."""
    trees = {}
    for length, count in words.groupBy("length").count().where(
        F.col("count") > F.least(F.lit(CELL_WORDS), F.lit(CELL_BYTES) / F.col("length"))
    ).collect():
        cells = math.ceil(count / min(CELL_WORDS, CELL_BYTES / length))
        of_length = words.where(F.col("length") == length)
        size = min(cells * SAMPLED_WORDS, CELL_WORDS, CELL_BYTES // length)
        # The hash picks the same words in every run.
        sample = of_length.where(F.pmod(F.xxhash64("word"), F.lit(count)) < size).select("word").limit(2 * size).collect()
        if sample:
            counts = letter_counts(letters_of(sorted(row.word for row in sample)))
            trees[length] = LetterTree(counts, max(1, len(sample) // cells))
    return trees


def _cells(trees: dict[int, LetterTree], length: int, counts: np.ndarray, more: int, fewer: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, cell) for words that search, or stand in, the cells of words of ``length``."""
    if length in trees:
        return trees[length].leaves(counts, more, fewer)
    return np.arange(len(counts)), np.zeros(len(counts), dtype=np.int64)


def _home(trees: dict[int, LetterTree], length: int, counts: np.ndarray) -> np.ndarray:
    """The one cell in which each word is indexed."""
    if length not in trees:
        return np.zeros(len(counts), dtype=np.int64)
    tree = trees[length]
    node = np.full(len(counts), 0 if len(tree.nodes) else -1)
    while (inner := node >= 0).any():
        split, _, _, cut, left, right = tree.nodes[node[inner]].T
        node[inner] = np.where(counts[np.flatnonzero(inner), split] <= cut, left, right)
    return ~node


def _deal(frames: Iterator[pd.DataFrame], trees: dict[int, LetterTree]) -> Iterator[pd.DataFrame]:
    """Each word once in its own cell, and again in every other cell that may hold a near word."""
    for frame in frames:
        for length, group in frame.groupby("length"):
            group = group.reset_index(drop=True)
            counts = letter_counts(letters_of(group["word"].tolist()))
            home = _home(trees, length, counts)
            yield group[["word", "n"]].assign(of_length=length, cell=home, is_home=True)
            for of_length, more in ((length, 1), (length - 1, 0)):
                word, cell = _cells(trees, of_length, counts, more, 1)
                if of_length == length:
                    away = cell != home[word]
                    word, cell = word[away], cell[away]
                yield group.loc[word, ["word", "n"]].assign(of_length=of_length, cell=cell, is_home=False)


def _near_words(cell: pd.DataFrame) -> pd.DataFrame:
    """For each word that belongs to a cell or has near words there: how many, and the first of them by count."""
    cell = cell.sort_values("word", ignore_index=True)  # so that places are in code-point order
    n, lengths, is_home = cell["n"].to_numpy(), cell["word"].str.len().to_numpy(), cell["is_home"].to_numpy()
    lefts, rights = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    own = np.flatnonzero(is_home)
    if len(own):
        length = lengths[own[0]]
        own_letters = letters_of(cell["word"][own].tolist())
        tree = LetterTree(letter_counts(own_letters))
        for more_letters in (0, 1):
            asked = np.flatnonzero(lengths == length + more_letters)
            letters = letters_of(cell["word"][asked].tolist())
            for query, word in tree.near(letter_counts(letters), 1 - more_letters, 1):
                near = one_edit_apart(letters[query], own_letters[word])
                lefts.append(asked[query[near]])
                rights.append(own[word[near]])
                if more_letters:  # words of the same length find each other from both sides
                    lefts.append(rights[-1])
                    rights.append(lefts[-2])
    left, right = np.concatenate(lefts), np.concatenate(rights)
    order = np.lexsort((right, -n[right], left))
    found, first = np.unique(left[order], return_index=True)
    best = np.full(len(cell), -1)
    best[found] = right[order][first]
    told = np.flatnonzero(is_home | (best >= 0))
    near = best[told]
    return pd.DataFrame({
        "word": cell["word"].to_numpy()[told],
        "n": n[told],
        "n_near": np.bincount(left, minlength=len(cell))[told],
        "near": np.where(near >= 0, cell["word"].to_numpy()[near], None),
        "near_n": pd.array(np.where(near >= 0, n[near], 0), dtype="Int64").astype(object),
    })


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` (with word and form) and their root, the last form that the forms lead to.

    Each step doubles how many forms are followed.  A form is more frequent than its word, so the steps end.
    """
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        links = stored(links, "spelling")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            break
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(counts: DataFrame, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n for each word that stands ``least_count`` times or more.

    ``counts`` has each word once with its count n; words consist of letters below U+0100.  ``n_near`` is the
    number of words one edit away.  ``form`` is the most frequent of them (of equal ones the first in code-point
    order) if it is at least ``ratio`` times as frequent as the word, else null; ``form_n`` is its count.
    ``root`` is where the forms lead in the end, the word itself if it has none.  Null and empty words are left out.
    """
    words = stored(counts.where((F.col("n") >= least_count) & (F.col("word") != "")).select("word", "n", F.length("word").alias("length")), "spelling")
    dealt = words.mapInPandas(partial(_deal, trees=_cell_trees(words)), "word string, n bigint, of_length int, cell bigint, is_home boolean")
    by_cell = dealt.groupBy("of_length", "cell").applyInPandas(_near_words, "word string, n bigint, n_near bigint, near string, near_n bigint")
    first = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("order"), "near")))
    near = by_cell.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), first.alias("first"))
    form_n = -F.col("first.order")
    is_form = form_n >= ratio * F.col("n")
    found = stored(near.select("word", F.when(is_form, F.col("first.near")).alias("form"), "n", "n_near", F.when(is_form, form_n).alias("form_n")), "spelling")
    return _with_roots(found).select("word", "form", "root", "n", "n_near", "form_n")
