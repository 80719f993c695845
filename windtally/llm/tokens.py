"""Token ids of texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

VOCABULARY = "byte_bpe_50k"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Latin text, where the two tokenizer libraries agree on what a letter and a space are.
LATIN = re.compile("[\t\n\r -~¡-ɏ‐-‧]*")


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or else the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=4)
def encoder(folder: str, vocabulary: str = VOCABULARY) -> Callable[[bytes], np.ndarray]:
    """A function from UTF-8 text to its ids (uint32), loaded once per Python process.

    The ids are those that ``<vocabulary>.json`` gives as it stands, with no special tokens added;
    the string of a special token in a text gives that token's id.  Latin text without such
    strings takes the faster rank file of the same vocabulary; any other text takes the JSON file itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(vocabulary, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    exact = Tokenizer.from_file(os.path.join(folder, f"{vocabulary}.json"))
    special = [token.content for token in exact.get_added_tokens_decoder().values()]

    def encode(text: bytes) -> np.ndarray:
        string = text.decode("utf-8", "replace")
        if LATIN.fullmatch(string) and not any(token in string for token in special):
            return fast.encode_to_numpy(string, disallowed_special=())
        return np.array(exact.encode(string, add_special_tokens=False).ids, dtype=np.uint32)

    return encode
