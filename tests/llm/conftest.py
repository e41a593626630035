"""Small document tables. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest



DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


def doc(doc_id: int | None, text: str | None, source: str | None = "a") -> tuple:
    return doc_id, text, "en", source, len(text or ""), "an extra column whose name clashes"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, copies and white space, in one table."""
    rows = [doc(i, prose(i, 30 + i * 7), "abc"[i % 3]) for i in range(40)]
    rows += [doc(40, None), doc(41, ""), doc(42, " \n\t "), doc(43, prose(1, 37), None), doc(44, "word"), doc(45, "x" * 50_000)]
    rows += [doc(46, prose(9, 20_000), "a"), doc(47, "two  spaces\n and　wide ones ", None), doc(48, "Ünï çødé 漢字 text"), doc(49, None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
