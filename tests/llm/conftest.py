from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "an", "sul", "do", "ri", "be", "nu", "fo", "gar"]


@pytest.fixture(scope="session")
def prose():
    """Invented prose: a function from a seed and a number of words to text."""

    def write(seed: int, words: int) -> str:
        rng = random.Random(seed)
        text = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
        return " ".join(text[:40]) + "\n" + " ".join(text[40:])

    return write


@pytest.fixture(scope="session")
def odd_documents(spark, prose):
    """A function that makes documents of the given texts, after rows that are odd: nulls, blanks, repeats and a clashing column."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, length int, part long, score string"

    def make(texts: list[str | None]):
        odd = [(None, "no id", None, None), (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, "b"), (4, "x", "en", None), (5, "é😀" * 3000, "en", "a")]
        rows = [(i, t, l, s, 0, 7, 8, "9") for i, t, l, s in odd] + [(10 + i, t, "en", "a", 0, 7, 8, "9") for i, t in enumerate(texts)]
        return spark.createDataFrame([*rows, rows[4]], schema)

    return make
