"""Byte-level BPE by dynamic programming over byte prefixes.

Every prefix of a piece of text has exactly one token that can end its encoding: the one
that, joined to the encoding of the bytes before it, no merge would have crossed.  Keeping
that token for each prefix gives the ids by walking back from the end.  More bytes extend
the table as it stands, and an edit changes it only near the edit.

The ids are those that merging by ranks gives.  Letters, digits and spaces are told apart
as the regex package does, which may know newer characters than another tokenizer library.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windtally.llm.rows import annotate, table
from windtally.llm.tokens import SPLIT_PATTERN, tokenizer_folder

VOCABULARY = "byte_bpe_multi_50k"
PIECE = regex.compile(SPLIT_PATTERN)
CACHED_PIECES, CACHED_LENGTH = 500_000, 64
CACHED_PAIRS = 1 << 20


class Vocabulary:
    """Tokens with their ranks, and which of them can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.parts = {token: self._parts(token) for token in self.tokens}
        self.adjoin = lru_cache(maxsize=CACHED_PAIRS)(self._adjoin)
        # Every token that merges can make, by its bytes; -1 for bytes that only begin tokens.
        self.beginnings = {token[:end]: -1 for token in ranks for end in range(1, len(token))}
        self.beginnings |= {token: rank for token, rank in ranks.items() if len(token) == 1 or self.parts[rank]}

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte or a token that no merges lead to."""
        held = [bytes([byte]) for byte in self.tokens[token]]
        while len(held) > 2:
            rank, at = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(held, held[1:])))
            if rank >= token:
                return None
            held[at : at + 2] = [held[at] + held[at + 1]]
        return (self.ranks[held[0]], self.ranks[held[1]]) if len(held) == 2 else None

    def _adjoin(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border between two tokens.

        Undoes the merges at the border, latest first.  At each step, the two tokens that
        touch the border must not merge earlier than the merge just undone; of equal
        merges, the leftmost comes first.
        """
        before = float("inf")
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], before) < before:
                return False
            left_parts, right_parts = self.parts[left], self.parts[right]
            if left_parts and (not right_parts or left > right):
                before, left = left, left_parts[1]
            elif right_parts:
                before, right = right + 1, right_parts[0]
            else:
                return True


class Prefixes:
    """The last token of each byte prefix of one piece, kept up to date through appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        self.replace(len(self.data), len(self.data), more)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of the bytes from ``start`` to ``end``."""
        known, longest = self.vocabulary, self.vocabulary.longest
        beginnings, adjoin = known.beginnings.get, known.adjoin
        old, moved = self.last, len(new) - (end - start)
        data = self.data[:start] + new + self.data[end:]
        last, size, edited = old[: start + 1] + [-1] * (len(data) - start), len(data), start + len(new)
        same = 0  # prefixes in a row, all behind the edit, that still end in the same token
        for at in range(max(0, start + 1 - longest), size):
            if at > edited:
                same = same + 1 if last[at] == old[at - moved] else 0
                if same > longest:
                    last[at:] = old[at - moved :]
                    break
            before = last[at]
            for stop in range(at + 1, size + 1):
                token = beginnings(data[at:stop])
                if token is None:
                    break
                if token >= 0 > last[stop] and (not at or adjoin(before, token)):
                    last[stop] = token
        self.data, self.last = data, last

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class _Pieces(dict):
    """Ids by piece of text; pieces not held yet are encoded, and kept while there is room."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        ids = (whole,) if whole is not None else tuple(Prefixes(self.vocabulary, data).ids())
        if len(data) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class Codec:
    """Whole texts to ids and back."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.vocabulary = Vocabulary(ranks)
        self.pieces = _Pieces(self.vocabulary)

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``, each match of the split pattern encoded by itself."""
        return [*chain.from_iterable(map(self.pieces.__getitem__, PIECE.findall(text)))]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(folder: str, vocabulary: str = VOCABULARY) -> Codec:
    """The codec of a rank file, loaded once per Python process."""
    with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """doc_id and ``ids``, the little-endian 32-bit ids of each whole text; none for a null or empty text."""
    folder = tokenizer_folder(tokenizer_dir)

    def encode(texts: list[bytes]) -> list[list]:
        found = codec(folder, vocabulary)
        return [[np.array(found.encode(text.decode("utf-8", "replace")), dtype="<u4").tobytes() for text in texts]]

    return annotate(docs, ["doc_id"], StructType.fromDDL("ids binary"), encode)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """doc_id and ``text`` from the ids of each document; bytes that are no UTF-8 become replacement characters."""
    folder = tokenizer_folder(tokenizer_dir)

    def decode(found: list[bytes]) -> list[list]:
        return [[codec(folder, vocabulary).decode(np.frombuffer(ids, "<u4").tolist()).decode("utf-8", "replace") for ids in found]]

    return annotate(encoded, ["doc_id"], StructType.fromDDL("text string"), decode, "ids")


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by commas) and decoded_sha256 (of the bytes decoded from them)."""
    folder = tokenizer_folder(tokenizer_dir)

    def digest(texts: list[bytes]) -> list[list]:
        found, rows = codec(folder, vocabulary), []
        for text in texts:
            ids = found.encode(text.decode("utf-8", "replace"))
            listed = ",".join(map(str, ids)).encode()
            rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(found.decode(ids)).hexdigest()))
        return [*zip(*rows)]

    return annotate(docs, ["doc_id"], StructType.fromDDL("n_tokens bigint, ids_sha256 string, decoded_sha256 string"), digest)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents, encoded and decoded again."""
    return round_trip(table(spark, tables_dir, "documents"))
