"""Small document tables that the tests build; all texts in them are made up."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence_words(seed: int, n: int) -> list[str]:
    """Made-up words that follow from the seed."""
    r = random.Random(seed)
    return ["".join(r.choice("bdfklmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(n)]


@pytest.fixture
def table(spark):
    """A function that turns (doc_id, text) pairs into a documents table."""

    def build(rows, lang="en", source="a"):
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], COLUMNS)

    return build


@pytest.fixture
def odd_rows():
    """NULL, empty, blank, tiny, very long and repeated texts."""
    long = " ".join(sentence_words(5, 60_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "two words."), (6, long), (7, "same text here"), (8, "same text here"), (8, "same text here")]
