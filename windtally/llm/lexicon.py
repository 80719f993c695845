"""A lexicon of terms compiled into one automaton that also accepts misspellings."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

FUZZY_LETTERS = 5  # shorter terms must be spelled right
ENDED, OTHER = 0, 1


@dataclass
class Automaton:
    """Transitions by state and letter class; what a state reports once its word ends, or at once for a stem.

    A report is twice the term's number, plus 1 for a misspelling; -1 is none.
    State 0 is dead and state 1 the start.
    """

    letters: str
    moves: np.ndarray
    at_end: np.ndarray
    at_once: np.ndarray


def compile_terms(terms: list[str]) -> Automaton:
    """The automaton of ``terms``; one that ends in ``*`` is a stem that any ending may follow.

    It is the product of the terms' trie with a Levenshtein automaton of distance
    1, made deterministic: a state is the set of trie nodes reached, each with the
    edits spent.
    """
    trie: list[dict[str, int]] = [{}]
    words: dict[int, int] = {}
    stems: dict[int, int] = {}
    fuzzy = {0}
    for number, term in enumerate(terms):
        node = 0
        for letter in term.rstrip("*"):
            if letter not in trie[node]:
                trie[node][letter] = len(trie)
                trie.append({})
            node = trie[node][letter]
            if not term.endswith("*") and len(term) >= FUZZY_LETTERS:
                fuzzy.add(node)
        (stems if term.endswith("*") else words)[node] = number
    letters = "".join(sorted({letter for node in trie for letter in node}))

    def closed(nodes: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        skipped = {(child, 1) for node, edits in nodes if not edits for child in trie[node].values() if child in fuzzy}
        return frozenset(nodes | skipped)

    def moved(state: frozenset[tuple[int, int]], letter: str) -> frozenset[tuple[int, int]]:
        to = set()
        for node, edits in state:
            if letter in trie[node] and (not edits or trie[node][letter] in fuzzy):
                to.add((trie[node][letter], edits))
            if not edits and node in fuzzy:
                to.add((node, 1))
                to |= {(child, 1) for child in trie[node].values() if child in fuzzy}
        return closed(to)

    start = closed({(0, 0)})
    states, queue, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
    for state in queue:
        row = [0]
        for letter in ["", *letters]:
            to = moved(state, letter) if state else state
            if to not in states:
                states[to] = len(states)
                queue.append(to)
            row.append(states[to])
        rows.append(row)
    at_end, at_once = np.full(len(queue), -1), np.full(len(queue), -1)
    for i, state in enumerate(queue):
        for node, edits in sorted(state, key=lambda x: -x[1]):
            if node in words and (not edits or node in fuzzy):
                at_end[i] = 2 * words[node] + edits
            if node in stems and not edits:
                at_once[i] = 2 * stems[node]
    return Automaton(letters, np.array(rows, dtype=np.int32), at_end, at_once)


@lru_cache(maxsize=1)
def letter_classes(letters: str) -> np.ndarray:
    """The class of every code point: ENDED outside words, OTHER, or the letter's own; upper case as lower case."""
    classes = np.zeros(0x110000, dtype=np.uint16)
    own = {letter: i + 2 for i, letter in enumerate(letters)}
    for code in range(0x110000):
        character = chr(code)
        if character.isalnum():
            classes[code] = own.get(character.lower(), OTHER)
    return classes


def find_terms(text: str, automaton: Automaton) -> tuple[list[int], list[int], int]:
    """Reports, the positions of the words that gave them, and the number of words in the text.

    A word gives one report, of a term spelled right if there is one.  The automaton runs from all words at once, a letter at a time.
    """
    classes = np.append(letter_classes(automaton.letters)[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)], ENDED)
    inside = classes != ENDED
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    count, at, states = len(starts), starts, np.ones(len(starts), dtype=np.int32)
    reports, places = [], []
    while len(at):
        letters = classes[at]
        done = letters == ENDED
        for now, table in ((done, automaton.at_end), (~done, automaton.at_once)):
            found = table[states[now]]
            reports.append(found[found >= 0])
            places.append(starts[now][found >= 0])
        states = automaton.moves[states, letters]
        on = states > 0
        at, states, starts = at[on] + 1, states[on], starts[on]
    if not sum(map(len, reports)):
        return [], [], count
    found, where = np.concatenate(reports), np.concatenate(places)
    order = np.lexsort([found, found % 2, where])
    places, first = np.unique(where[order], return_index=True)
    return found[order][first].tolist(), places.tolist(), count
