"""Documents made up for the tests, odd ones included."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone window garden letter music silver winter summer orange table paper cloud forest engine".split()
# Columns beside the documents' own, named like those that the operators use inside.
COLUMNS = "doc_id bigint, text string, row string, id string, sha string, kept string, score string, component string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 300)
    near = base.replace(base.split()[150], "changed", 1)
    return [
        (1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, "Three short words"), (8, "three SHORT words"),
        (9, prose(2, 40_000)), (10, "x" * 100_000), (11, prose(3, 200)), (11, prose(3, 200)), (None, prose(4, 100)),
        (12, "naïve 漢字 <|endoftext|>   🙂"), (13, base),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, *"abcdef") for i, t in texts], COLUMNS)
