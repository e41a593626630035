"""Token alignment against whole-text encoding. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adpulse.llm.alignment import PIECES, align_tokens
from adpulse.llm.tokens import byte_letters, vocabulary_file
from tests.llm.conftest import DOCS, doc, prose


def by_hand(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(vocabulary_file()), SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    a.encode_special_tokens = True
    to_byte = {c: i for i, c in byte_letters().items()}
    found = []
    for text in texts:
        groups = []
        if text:
            a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            a_bytes = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in a_ids]
            b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                i = j = done_a = done_b = 0
                x, y = [], []
                while i < len(a_ids) or j < len(b_ids):
                    if done_a <= done_b and i < len(a_ids):
                        x.append(a_ids[i])
                        done_a, i = done_a + len(a_bytes[i]), i + 1
                    else:
                        y.append(b_ids[j])
                        done_b, j = done_b + len(b_bytes[j]), j + 1
                    if done_a == done_b:
                        groups.append((x, y))
                        x, y = [], []
        found.append((groups, [(x[-1], y[-1]) for x, y in groups]))
    counts = Counter(link for _, links in found for link in links)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(best.get(y, 0), n)
    out = []
    for groups, links in found:
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    signs = list("ab Z19.,'\n\t  éÖ×漢　 \x1c½²_<|>-́") + ["'s", "'ll", "<|endoftext|>", "<s>", "<0x41>", "  ", "\n\n", " \n", "can't", "\U0001f600", "the", " of", "ing"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 16))) for _ in range(3000)]
    return texts + [None, "", " ", "  ", "a▁b", "x" * 3000, prose(1, 5000), prose(1, 5000)] + [prose(i, 60) for i in range(30)]


def test_alignment_equals_that_of_whole_texts(spark):
    texts = odd_texts()
    table = spark.createDataFrame([doc(i, t) for i, t in enumerate(texts)], DOCS).withColumnRenamed("size", "links").repartition(5)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokens(table).collect()}
    want = by_hand(texts)
    wrong = [(texts[i], got[i], want[i]) for i in range(len(texts)) if got[i] != want[i]]
    assert not wrong, wrong[:3]
    assert got[texts.index("a▁b")] == (0, 0, 0, 0, 0, 0, "")


def test_aligning_nothing(spark, no_docs):
    assert align_tokens(no_docs).collect() == []
    rows = [doc(None, "one two"), doc(1, "one two"), doc(1, "one two"), doc(2, None)]
    got = align_tokens(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["n_links"], r["count_sum"]) for r in got) == [(0, 2, 6), (1, 2, 6), (1, 2, 6), (2, 0, 0)]
