"""Small tables for the corpus operators, made up for the tests."""

from __future__ import annotations

import pytest

LONG = " ".join(f"w{i % 997}" for i in range(30_000))


def sentence(seed: int, n: int) -> str:
    return " ".join(f"t{(seed * 7919 + i * i * 31 + i * seed) % 5003}" for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every column, empty and very long texts, repeated rows and ids, and columns with clashing names."""
    base = sentence(1, 120)
    near = base.split()
    near[60] = "changed"
    rows = [(1, base, "en", "a"), (2, " ".join(near), "en", "a"), (3, base, "fr", None), (3, base, "fr", None), (4, None, None, "b"), (5, "", "en", "b"),
            (6, " \t\n ", "de", "b"), (7, LONG, "en", "a"), (8, "one two", None, None), (9, "ONE  two", "en", "c"), (None, sentence(2, 80), "en", "c"),
            (10, sentence(3, 50) + "\n" + base[:300] + "\nÉtude 🙂 ﬁn <|endoftext|>", "fr", "c"), (3, "another text with the same id", "en", "a")]
    return spark.createDataFrame([(*r, 0, "x", 1.5) for r in rows], "doc_id long, text string, lang string, source string, id int, body string, size double").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
