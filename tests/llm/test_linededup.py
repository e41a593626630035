"""Repeated lines against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from adpulse.llm import linededup
from tests.llm.conftest import DOCS, doc, prose

SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def by_hand(docs: list[tuple[int | None, str | None]], min_docs: int = 5, min_chars: int = 40) -> list[tuple]:
    split = [(i, (t or "").split("\n")) for i, t in docs]
    holders = defaultdict(list)
    for i, lines in split:
        for k in {key(line) for line in lines}:
            holders[k].append(i)
    out = []
    for i, lines in split:
        def stays(line):
            ids = holders[key(line)]
            last = max((x for x in ids if x is not None), default=None)
            return len(key(line)) < min_chars or len(ids) < min_docs or i == last

        kept = [line for line in lines if stays(line)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def random_docs(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    shared = [prose(seed * 100 + i, 14).capitalize() for i in range(12)] + ["É" * 39, "É" * 40, "ÉA" * 20, "x" * 40]
    docs = []
    for i in range(150):
        lines = [rng.choice(shared[: rng.choice([1, 4, 16])]) if rng.random() < 0.5 else prose(rng.randrange(10**6), 9) for _ in range(rng.randint(0, 12))]
        lines = [rng.choice(["", " ", "\t\r"]) + (line.upper() if rng.random() < 0.1 else line) + rng.choice(["", " \x0b"]) for line in lines]
        docs.append((i * 3 - 50, "\n".join(lines)))
    return docs


@pytest.mark.parametrize("batches", [1, 3, 5])
def test_lines_drop_as_counted_by_hand(spark, batches):
    docs = random_docs(batches)
    docs += [(900, None), (901, ""), (902, "\n\n"), (900, docs[7][1]), (903, docs[7][1]), (903, docs[7][1]), (None, docs[9][1]), (None, docs[9][1])]
    table = spark.createDataFrame([doc(i, t) for i, t in docs], DOCS).withColumnRenamed("size", "at")
    got = linededup.without_repeated_lines(table, batches=batches).collect()
    order = str
    assert sorted((tuple(r) for r in got), key=order) == sorted(by_hand(docs), key=order)
    assert sum(r["n_dropped"] for r in got) > 100


def test_no_lines(no_docs):
    assert linededup.without_repeated_lines(no_docs).collect() == []


def test_batches_in_any_order_find_the_same_lines(spark):
    # Made-up hashes: key 1 in six documents, key 2 in four, key 3 in five of one batch.
    rows = [[(i, 1, 1) for i in (4, 9)] + [(i, 3, 3) for i in range(5)], [(i, 1, 1) for i in (1, 20)] + [(i, 2, 2) for i in range(3)],
            [(i, 1, 1) for i in (30, 2)] + [(7, 2, 2)]]
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2]):
        runs = linededup.LineRuns(spark, 5)
        for i in order:
            runs.add(spark.createDataFrame(rows[i], "doc_id long, key long, check long"))
        assert {(r["key"], r["last"]) for r in runs.repeated().collect()} == {(1, 30), (3, 4)}
