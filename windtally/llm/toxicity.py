"""Toxicity scores from a learned lexicon that also catches misspelled terms.

A bounded sample of labelled documents gives the terms that mark toxic ones:
words, and stems where endings vary.  How far a hit can be trusted depends on its
kind, right or misspelled, plain or inside a quotation, and is learned from the
same documents.  Every document is then scored by the worst passage of its whole
text, so that harmless text around abuse doesn't hide it.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windtally.llm.lexicon import Automaton, compile_terms, find_terms
from windtally.llm.rows import annotate, stored, table

SAMPLE_DOCS = 12_000
LEAST_DOCS = 3  # labelled toxic documents that a term must explain
TERMS_A_DOC = 3  # terms sought for each toxic document
ORDINARY_DOCS = 2  # labelled clean documents that show a word to be no misspelling
LEAST_RATIO = 8  # how much more often a term must stand among the words of toxic documents
STEM_LETTERS = range(4, 8)
QUOTES = "\"“”„«»"
CONTEXT = 80  # characters around a hit in which a quotation may open and close
EXPECTED_TRUST = (1.0, 0.7, 0.3, 0.2)  # right, misspelled, then both inside a quotation
MOST_TOXIC = 0.12  # share of toxic documents taken for granted at most; labelled ones often hold more than the corpus
TOXIC_FROM = 0.3
PASSAGE_WORDS = 100
WORD = re.compile(r"[^\W_]+")


@dataclass
class Scorer:
    """``evidence`` of each term in log odds a hit, the share of it that each kind of hit keeps, the
    odds lost with every word of a passage, since a toxic one would have shown more hits in it, and the ``ordinary``
    words that only look like misspelled terms."""

    automaton: Automaton
    evidence: np.ndarray
    trust: np.ndarray
    lost_a_word: float
    prior: float
    ordinary: frozenset[str]

    def score(self, text: bytes) -> tuple[float, int]:
        """The chance that the worst passage of a text is toxic, and the number of hits in the whole text."""
        hits, places, words = found_terms(text, self.automaton, self.ordinary)
        worst = worst_passage([self.evidence[term] * self.trust[kind] for term, kind, _ in hits], places)
        odds = self.prior - self.lost_a_word * min(words, PASSAGE_WORDS) + worst
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))), len(hits)


def worst_passage(evidence: list[float], places: list[int]) -> float:
    """The most evidence within PASSAGE_WORDS words; ``places`` are the numbers of the words that gave it, in order."""
    most = held = 0.0
    first = 0
    for found, place in zip(evidence, places):
        held += found
        while places[first] <= place - PASSAGE_WORDS:
            held -= evidence[first]
            first += 1
        most = max(most, held)
    return most


def chosen_terms(holders: dict[str, set[int]], ratios: dict[str, float]) -> list[str]:
    """Terms that together explain the toxic documents holding them, the most telling first."""
    explained: dict[int, int] = defaultdict(int)
    open_ = {term: set(docs) for term, docs in holders.items()}
    picked = []
    while open_ := {term: docs for term, docs in open_.items() if len(docs) >= LEAST_DOCS}:
        best = max(open_, key=lambda t: (len(open_[t]) * math.log(ratios[t]), not t.endswith("*"), len(t), t))
        picked.append(best)
        for doc in open_.pop(best):
            explained[doc] += 1
        full = {doc for doc, times in explained.items() if times >= TERMS_A_DOC}
        stem = best.rstrip("*")
        open_ = {
            term: docs - full for term, docs in open_.items()
            if not (best.endswith("*") and term.startswith(stem) or term.endswith("*") and stem.startswith(term[:-1]))
        }
    return picked


def quoted(text: str, at: int) -> bool:
    """Whether a quotation opens shortly before ``at`` and closes shortly after."""
    before, after = text[max(0, at - CONTEXT) : at], text[at : at + CONTEXT]
    return sum(before.count(q) for q in QUOTES) % 2 == 1 and any(q in after for q in QUOTES)


def found_terms(
    text: bytes, automaton: Automaton, ordinary: frozenset[str] = frozenset()
) -> tuple[list[tuple[int, int, str]], list[int], int]:
    """Each hit as its term, kind (see EXPECTED_TRUST) and word, the numbers of the words hit, and how many words the text has.

    Of a word repeated over and over, as in junk text, one hit counts.  ``ordinary`` words are no misspellings.
    """
    string = text.decode("utf-8", "replace")
    reports, places, words = find_terms(string, automaton)
    hits, kept = [], []
    for report, at, following in zip(reports, places, [*places[1:], len(string)]):
        word = WORD.match(string, at).group().lower()
        if not (report % 2 and word in ordinary) and not string.startswith(string[at:following], following):
            hits.append((report // 2, report % 2 + 2 * quoted(string, at), word))
            kept.append(at)
    starts = [word.start() for word in WORD.finditer(string)] if hits else []
    return hits, np.searchsorted(starts, kept).tolist(), words


def fitted_cut(odds: np.ndarray, toxic: np.ndarray, share: float, least: float) -> float:
    """The odds above ``least`` from which texts count as toxic at the least cost, if ``share`` of all texts are toxic.

    Costs are those for which a chance of TOXIC_FROM is the right limit; its odds stay where no others do better.
    """
    usual = log_odds(TOXIC_FROM)
    if toxic.all() or not toxic.any():
        return usual
    values = np.unique(odds)
    cuts = np.append((values[1:] + values[:-1]) / 2, usual)
    cuts = cuts[cuts > least]
    bad, good = np.sort(odds[toxic]), np.sort(odds[~toxic])
    missed = np.searchsorted(bad, cuts) / len(bad)
    flagged = 1 - np.searchsorted(good, cuts) / len(good)
    cost = (1 - TOXIC_FROM) * share * missed + TOXIC_FROM * (1 - share) * flagged
    return float(cuts[np.lexsort([np.abs(cuts - usual), cost.round(9)])[0]])


def log_odds(chance: float) -> float:
    return math.log(chance / (1 - chance))


def fit(docs: DataFrame, labels: DataFrame) -> Scorer:
    """A scorer from ``labels`` (doc_id, toxic); at most about SAMPLE_DOCS of them, by hash of the doc_id."""
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, SAMPLE_DOCS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    text = F.coalesce("text", F.lit("")).alias("text")
    sample = stored(docs.join(F.broadcast(chosen), "doc_id").select(text, "toxic"), "toxicity")  # bounded by SAMPLE_DOCS
    toxic, total = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()

    own_words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    words = sample.select("toxic", F.xxhash64("text").alias("doc"), F.explode(own_words).alias("word"))
    counts = words.where("length(word) > 2").groupBy("word").agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("uses"))
    stem = lambda n: F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
    forms = F.array_compact(F.array("word", *map(stem, STEM_LETTERS)))
    counts = stored(counts, "toxicity")
    toxic_words, all_words = (x or 0 for x in counts.agg(F.sum("in_toxic"), F.sum("uses")).first())
    scale = (all_words - toxic_words + 1) / (toxic_words + 1)
    by_term = counts.select(F.explode(forms).alias("term"), "in_toxic", "uses").groupBy("term").agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("uses").alias("uses")
    ).withColumn("ratio", (F.col("in_toxic") + 0.5) / (F.col("uses") - F.col("in_toxic") + 2) * scale)
    telling = by_term.where((F.col("in_toxic") >= LEAST_DOCS) & (F.col("ratio") >= LEAST_RATIO))
    held = words.where("toxic = 1").select("doc", F.explode(forms).alias("term")).join(telling, "term")
    rows = {row["term"]: row for row in held.groupBy("term", "in_toxic", "uses", "ratio").agg(F.collect_set("doc").alias("docs")).collect()}
    terms = chosen_terms({t: set(row["docs"]) for t, row in rows.items()}, {t: row["ratio"] for t, row in rows.items()})
    # The words below a stem stay as terms with its evidence, since only whole words are also found misspelled.
    below = {
        word: stem for stem in terms if stem.endswith("*")
        for word in sorted(rows) if not word.endswith("*") and word.startswith(stem[:-1])
    }
    automaton = compile_terms([*terms, *below])

    def kinds(texts: list[bytes]) -> list[list]:
        return [[[{"kind": k, "word": w} for k, w in sorted({hit[1:] for hit in found_terms(text, automaton)[0]})] for text in texts]]

    seen = annotate(sample, ["toxic"], StructType.fromDDL("kinds array<struct<kind:int,word:string>>"), kinds)
    seen = seen.select("toxic", F.inline("kinds")).groupBy("kind", "word").agg(F.sum("toxic"), F.count("*")).collect()
    clean: dict[str, int] = defaultdict(int)
    for kind, word, in_toxic, uses in seen:
        clean[word] += (uses - in_toxic) * (kind % 2)
    ordinary = frozenset(word for word, uses in clean.items() if uses >= ORDINARY_DOCS)
    held_by = {kind: (0, 0) for kind in range(len(EXPECTED_TRUST))}
    for kind, word, in_toxic, uses in seen:
        if not (kind % 2 and word in ordinary):
            held_by[kind] = held_by[kind][0] + in_toxic, held_by[kind][1] + uses
    shares = [  # as if five words had shown the expected share
        (held_by[kind][0] + 5 * expected) / (held_by[kind][1] + 5)
        for kind, expected in enumerate(EXPECTED_TRUST)
    ]
    hits = sum(rows[t]["in_toxic"] for t in terms) / (toxic_words + 1), sum(rows[t]["uses"] - rows[t]["in_toxic"] for t in terms) / (all_words - toxic_words + 1)
    prior = min(math.log((toxic + 0.5) / (total - toxic + 0.5)), log_odds(MOST_TOXIC))
    scorer = Scorer(
        automaton, np.log([rows[t]["ratio"] for t in [*terms, *below.values()]]), np.minimum(1, np.array(shares) / shares[0]),
        max(0.0, hits[0] - hits[1]), prior, ordinary,
    )
    rated = [(log_odds(row["score"]), row["toxic"] == 1) for row in score(sample, scorer, ["toxic"]).collect()]
    odds, marks = np.array([x for x, _ in rated]), np.array([x for _, x in rated], dtype=bool)
    return replace(scorer, prior=prior + log_odds(TOXIC_FROM) - fitted_cut(odds, marks, 1 / (1 + math.exp(-prior)), prior))


def score(docs: DataFrame, scorer: Scorer, keep: list[str]) -> DataFrame:
    """The columns ``keep`` with ``score`` (0 to 1) and the number of hits; null and empty texts get the prior."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def rate(texts: list[bytes]) -> list[list]:
        return [list(column) for column in zip(*(shared.value.score(text) for text in texts))]

    return annotate(docs, keep, StructType.fromDDL("score double, n_hits int"), rate)


def in_training_folds() -> Column:
    """True for the three of four documents whose labels may be learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) != 2


def fit_on_tables(spark: SparkSession, tables_dir: str) -> Scorer:
    """A scorer from the stored labels, held-out documents left aside."""
    labels = table(spark, tables_dir, "labels").where(in_training_folds())
    return fit(table(spark, tables_dir, "documents"), labels)


def without_toxic(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``docs`` without those scored TOXIC_FROM or more, all columns as they are."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score(rows, scorer, ["row"]).where(F.col("score") < TOXIC_FROM).select("row.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score and predicted."""
    docs = table(spark, tables_dir, "documents")
    scored = score(docs, fit_on_tables(spark, tables_dir), ["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(~in_training_folds(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "n_hits",
    )
