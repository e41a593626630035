"""Each operator against a plain version of itself, on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import covertree, licenses, mixing, packing, phrases, sharding, simhash, surrogates, tokenfile, toxicity
from adpulse.llm.components import connected_components
from adpulse.llm.tokens import TokenCoder, split_parts, vocabulary_file
from tests.llm.conftest import DOCS, doc, prose


def groups(links: list[tuple[int, int]], nodes: list[int]) -> dict[int, int]:
    """Smallest node that each node reaches."""
    low = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            least = min(low[a], low[b])
            moved |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def encoded(text: str | None) -> list[int]:
    return Tokenizer.from_file(vocabulary_file()).encode(text or "", add_special_tokens=False).ids


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 200), (200, 150), (7, 7), (300, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = groups(links, [n for pair in links for n in pair])
    assert {r["node"]: r["component"] for r in found} == want and len(found) == len(want)


def test_no_components(spark):
    assert connected_components(spark.createDataFrame([(5, 5), (None, 1)], "a long, b long")).count() == 0


# Mixing

def test_mix_reaches_targets(odd_docs):
    rows = mixing.words_taken(odd_docs, block_words=64).collect()
    assert len(rows) == odd_docs.count()
    sizes = {r["doc_id"]: len(re.findall(mixing.WORD, r["text"] or "")) for r in odd_docs.collect()}
    per_source, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r["size"] == sizes[r["doc_id"]] and 0 <= r["taken"] <= 3 * r["size"]
        per_source[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    free, left = dict(weights), sum(sizes.values())
    want = {}
    while over := [s for s, w in free.items() if left * w / sum(free.values()) > 3 * per_source[s]]:
        for s in over:
            want[s] = 3 * per_source[s]
        left -= sum(want[s] for s in over)
        free = {s: w for s, w in free.items() if s not in over}
    want |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for s in want:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 1


def test_mix_schedule_is_even_and_repeatable(odd_docs):
    pieces, sizes = mixing.mix_sources(odd_docs, block_words=64)
    rows = sorted(pieces.collect())
    assert rows == sorted(mixing.mix_sources(odd_docs, block_words=64)[0].collect())
    by_slot = {r["slot"]: r["source_no"] for r in rows}
    n = len(by_slot)
    assert sorted(by_slot) == list(range(n))
    for source in set(by_slot.values()):
        share = sum(s == source for s in by_slot.values()) / n
        so_far = np.cumsum([by_slot[i] == source for i in range(n)])
        assert abs(so_far - share * np.arange(1, n + 1)).max() < 5


def test_mix_of_nothing(no_docs):
    assert mixing.words_taken(no_docs).count() == 0


# SimHash

def plain_fingerprint(text: str | None) -> int:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(mixing.WORD, text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups(spark, odd_docs):
    near = [doc(100 + i, prose(39, 303) + " end" * (i % 4)) for i in range(30)] + [doc(200, prose(39, 303).upper())]
    docs = odd_docs.unionByName(spark.createDataFrame(near, DOCS))
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.where("doc_id <> 46").collect()}
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs.where("doc_id <> 46")).collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == prints
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    assert {i: r["component_id"] for i, r in found.items()} == groups(links, list(prints))


def test_links_between_fingerprints(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 62, 40).tolist()
    prints = {x ^ sum(1 << int(b) for b in rng.choice(62, n, replace=False)) for x in base for n in (0, 1, 2, 3, 4)}
    nodes = dict(enumerate(sorted(prints)))
    links = simhash.near_links(spark.createDataFrame([(i, p) for i, p in nodes.items()], "node long, fingerprint long"))
    want = [(a, b) for a in nodes for b in nodes if a < b and (nodes[a] ^ nodes[b]).bit_count() <= 2]
    found = [(r["a"], r["b"]) for r in links.collect()]
    assert groups(found, list(nodes)) == groups(want, list(nodes))


def test_simhash_of_nothing(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0


# Token ids

@pytest.mark.parametrize("ids", [[], [7], [50256] * 200, list(range(1000)), [5] * 127 + [4_000_000_000], np.random.default_rng(1).zipf(1.3, 5000) % 50000])
def test_blocks_round_trip(ids):
    ids = np.array(ids, dtype="<u4")
    starts, data = tokenfile.pack_ids(ids)
    assert (tokenfile.unpack_ids(starts, data)[: len(ids)] == ids).all()
    for i, start in enumerate(starts.tolist()):
        part = ids[i * tokenfile.BLOCK : (i + 1) * tokenfile.BLOCK]
        assert (tokenfile.unpack_ids(np.array([start]), data)[: len(part)] == part).all()


def test_token_file(spark, odd_docs, scratch):
    path = f"{scratch}/tokens"
    tokenfile.write_tokens(odd_docs, path, end_id=2, segment_ids=5000)
    starts = {(r["part"], r["segment"]): r["first"] for r in tokenfile.segment_starts(spark, path).collect()}
    assert len(starts) > 3
    found = {r["doc_id"]: (starts[r["part"], r["segment"]] + r["offset"], bytes(r["tokens"])) for r in tokenfile.read_tokens(spark, path).collect()}
    start = 0
    for row in sorted(odd_docs.collect(), key=lambda r: r["doc_id"]):
        ids = encoded(row["text"]) + [2]
        assert found[row["doc_id"]] == (start, np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_empty_token_file(spark, no_docs, scratch):
    tokenfile.write_tokens(no_docs, f"{scratch}/tokens", end_id=2)
    assert tokenfile.read_tokens(spark, f"{scratch}/tokens").count() == 0


def test_packing_keeps_every_id_once(odd_docs):
    pieces = packing.pack_documents(odd_docs, end_id=0).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for row in odd_docs.collect():
        parts = sorted(by_doc[row["doc_id"]], key=lambda p: p["start"])
        assert b"".join(p["tokens"] for p in parts) == np.array(encoded(row["text"]) + [0], dtype="<u4").tobytes()
        assert [p["start"] for p in parts] == np.cumsum([0] + [len(p["tokens"]) // 4 for p in parts])[:-1].tolist()
    used = 0
    for parts in by_sequence.values():
        end = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += len(p["tokens"]) // 4
        assert end <= 1024
        used += end
    tasks = len({s >> 40 for s in by_sequence})
    assert len(by_sequence) * 1024 - used < 1024 * tasks


def test_packing_balances_cost():
    lengths = np.random.default_rng(5).integers(1, 900, 400)
    cost = defaultdict(float)
    for _, _, n, sequence, _ in packing.balance(lengths, 1024):
        cost[sequence] += n + n * n / 1024
    assert np.std(list(cost.values())) < 0.25 * np.mean(list(cost.values()))


def test_packing_nothing(no_docs):
    assert packing.pack_documents(no_docs, end_id=0).count() == 0


# Phrase fingerprints

def test_splices(odd_docs):
    found = {r["doc_id"]: r for r in phrases.splice_resistance(odd_docs).collect()}
    rows = sorted(((r["doc_id"], r["text"] or "") for r in odd_docs.collect()), reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        r = found[doc_id]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = map(phrases.signature, (text, edited, following))
        assert (r["fingerprint"], r["edited_fingerprint"]) == (a.hex(), b.hex())
        assert (r["near_edited"], r["near_next"]) == (phrases.likeness(a, b), phrases.likeness(a, c))


def test_phrase_likeness_follows_phrase_overlap():
    a, b = prose(1, 400), prose(1, 400)[:1200] + prose(2, 200)
    x, y = phrases.phrases(a), phrases.phrases(b)
    assert phrases.likeness(phrases.signature(a), phrases.signature(b)) == pytest.approx(len(x & y) / len(x | y), abs=0.15)
    assert phrases.phrases("a b a b a b c") == {"a", "b", "a b", "a b c"}


def test_phrases_of_nothing(no_docs, spark):
    assert phrases.splice_resistance(no_docs).count() == 0
    one = phrases.splice_resistance(spark.createDataFrame([doc(3, "one text only")], DOCS)).collect()
    assert [r["near_next"] for r in one] == [1.0]


# Shards

@pytest.mark.parametrize("shards", [1, 7, 40])
def test_shards_are_even_and_gapless(odd_docs, shards):
    rows = sharding.assign_shards(odd_docs.select("doc_id", "lang"), "doc_id", shards).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == odd_docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[s]) for s in range(shards)]
    assert max(counts) - min(counts) <= 1


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    a, b = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(rows, "doc_id", n).collect()} for n in (10, 11))
    assert sum(a[i] != b[i] for i in a) < 4000 * 0.35


def test_shards_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, i) for i in range(30)] + [(1, 1)] * 30, "doc_id long, v long")
    found = sharding.assign_shards(rows, "doc_id", 4).groupBy("shard").count().collect()
    assert [r["count"] for r in found] == [15] * 4
    assert sharding.assign_shards(rows.limit(0), "doc_id", 4).count() == 0


# Embeddings

def test_near_vectors(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(60, 16))
    rows = [(b + rng.normal(size=16) * s).tolist() for b in base for s in (0, 0.05, 0.1, 0.3)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[4]], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    found = covertree.near_vectors(spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id long, embedding array<double>, node string"), centres=20, block=50)
    found = {r["vec_id"]: r for r in found.collect()}
    good = [i for i, r in enumerate(rows) if r and None not in r and np.isfinite(r).all() and any(r)]
    unit = {i: np.array(rows[i]) / np.linalg.norm(rows[i]) for i in good}
    links = [(a, b) for a in good for b in good if a != b and unit[a] @ unit[b] >= 0.95]
    counts = {i: sum(a == i for a, _ in links) for i in range(len(rows))}
    assert {i: r["n_links"] for i, r in found.items()} == counts
    want = groups(links, list(range(len(rows))))
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert all(r["kept"] == (want[i] == i) for i, r in found.items())


def test_nearly_equal_vectors_in_the_sample_are_linked(spark):
    rng = np.random.default_rng(4)
    one, other = rng.normal(size=(2, 16)).astype("f4")
    rows = [one, one * np.float32(3), other] + [other * np.float32(1 + i / 7) for i in range(1, 30)]
    vectors = [(i, r.tolist()) for i, r in enumerate(rows)]
    found = covertree.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == {i: (1, 0) if i < 2 else (29, 2) for i in range(32)}


def test_single_precision_vectors_are_sent_as_stored(spark, monkeypatch):
    kinds, stored = {}, covertree.stored
    monkeypatch.setattr(covertree, "stored", lambda df, name: kinds.update({name: dict(df.dtypes)}) or stored(df, name))
    rng = np.random.default_rng(6)
    rows = [(b + rng.normal(size=12) * s).astype("f4").tolist() for b in rng.normal(size=(9, 12)) for s in (0, 0.05, 0.2)]
    rows += [rows[0][:5], rows[0][:5] + [0.0] * 7, [3.0], None, [], [None] * 12, [float("inf")] * 12]
    vectors = [*enumerate(rows), (4, rows[4]), (4, rows[9]), (None, rows[0])]
    found = []
    for kind in ("float", "double"):
        frame = spark.createDataFrame(vectors, f"vec_id long, embedding array<{kind}>")
        found.append(sorted(map(str, covertree.near_vectors(frame, centres=8, block=6).collect())))
        assert kinds["vectors"]["vector"] == kinds["vector-leaves"]["vector"] == f"array<{kind}>"
    assert found[0] == found[1] and len(found[0]) == len(vectors)


def test_cover_tree_prunes():
    rng = np.random.default_rng(2)
    points = np.concatenate([c + rng.normal(size=(10, 8)) * 0.01 for c in np.eye(8)])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, pairs = covertree.near_leaves(covertree.cover_tree(points), points, np.zeros(80), 0.3)
    assert sorted(order) == list(range(80)) and 80 * 10 // 2 <= len(pairs) <= 80 * 10


def test_no_vectors(spark):
    assert covertree.near_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).first()["kept"]


# Private data

def private(spark, texts: list[str | None]) -> list[str | None]:
    docs = spark.createDataFrame([doc(i, t) for i, t in enumerate(texts)], DOCS)
    out = surrogates.replace_private(docs, "a key")
    assert out.columns == docs.columns
    return [r["text"] for r in out.orderBy("doc_id").collect()]


def test_private_data_is_replaced_in_kind(spark):
    # All of these people, numbers and keys are made up.
    texts = [
        "Write to ann.b7@mail3.example.com, or call +1 (743) 555-3824 now.",
        "ANN.B7@mail3.example.com has 743-555-3824 and 10.20.30.40.",
        'card 4785380592391139 and 4785-3805-9239-1139, token = "11acdfb36bb72224148e6160f674b4be45601bff" end',
        "Frau Anna Schmidt met Mr. Paul Schmidt and Mr. Schmidt. Госпожа Анна Петрова",
        "Nothing here: 1234567890123456, 3.14, version 1.2.3, a@b", None, "",
    ]
    new = private(spark, texts)
    assert new[4:] == texts[4:]
    for old in ("ann.b7", "555-3824", "10.20.30.40", "4785", "11acdf", "Schmidt", "Петрова", "Paul"):
        assert not any(old.lower() in (t or "").lower() for t in new), old
    shapes = [
        r"Write to [a-z]{3}\.[a-z]\d@[a-z]+\.example\.com, or call \+1 \((\d{3})\) (\d{3}-\d{4}) now\.",
        r"[a-z]{3}\.[a-z]\d@[a-z]+\.example\.com has (\d{3})-(\d{3}-\d{4}) and \d+\.\d+\.\d+\.\d+\.",
        r'card (\d{16}) and (\d{4}-){3}\d{4}, token = "[0-9a-f]{40}" end',
        r"Frau (\w+) (\w+) met Mr\. (\w+) (\w+) and Mr\. (\w+)\. Госпожа [а-яёА-ЯЁ]+ [а-яёА-ЯЁ]+",
    ]
    a, b, c, d = (re.fullmatch(s, t) for s, t in zip(shapes, new))
    assert a.groups() == b.groups()
    assert re.findall(r"\S+@\S+?com", new[0]) == re.findall(r"\S+@\S+?com", new[1])
    assert new[2].split()[3].replace("-", "").rstrip(",") == c[1]
    assert d[2] == d[4] == d[5] and d[1] in surrogates.GIVEN["latin-f"] and d[3] in surrogates.GIVEN["latin-m"]


def test_names_of_all_forms_and_without_title(spark):
    # All of these people are made up.
    texts = [
        "Mr. Paul Schmidt called. Paul Schmidt said that Schmidt's car and PAUL are here; Schmidtchen too.",
        "Mr. McDonald, Mrs. O'Brien, Ms. Ann Smith-Jones and Mr. SCHMIDT. O’Brien left. Smith-Jones stayed.",
        "Paul Schmidt is not known here. Mail x1y2@mail3.example.com",
    ]
    new = private(spark, texts)
    a = re.fullmatch(r"Mr\. (\w+) (\w+) called\. (\w+) (\w+) said that (\w+)'s car and (\w+) are here; Schmidtchen too\.", new[0])
    assert a[1] == a[3] == a[6] != "Paul" and a[2] == a[4] == a[5] != "Schmidt"
    b = re.fullmatch(r"Mr\. (\w+), Mrs\. (\w+), Ms\. (\w+) (\w+) and Mr\. (\w+)\. (\w+) left\. (\w+) stayed\.", new[1])
    assert b[2] == b[6] and b[4] == b[7] and b[5] == a[2]
    assert not re.search("Donald|Brien|Smith|Jones|Ann", new[1]) and new[2].startswith("Paul Schmidt is not known here.")


def test_distinct_people_stay_distinct(spark):
    names = sorted({prose(i, 1).capitalize() + "x" for i in range(400)})
    new = private(spark, [f"Miss {n}" for n in names])
    assert len(set(new)) == len(names) and not set(new) & {f"Miss {n}" for n in names}


# Licences

def test_licenses_come_from_notice_or_nearest_directory(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT Licence."), (2, "a/b/x.txt", "plain"), (3, "a/b/c/COPYING", "Some words.\nLicensed under CC BY-NC 4.0."),
        (4, "a/b/c/d/y.txt", None), (5, "a/b/z.txt", "Text first. Licensed under the Apache License, Version 2.0."),
        (6, "other/w.txt", "We talk about a license for fishing."), (7, None, "x"), (8, "a/b/v.txt", "Licensed under CC BY-SA 4.0."),
    ]
    found = licenses.file_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r["doc_id"]: (r["license"], r["found_in"]) for r in found.collect()} == {
        1: ("MIT", "file"), 2: ("MIT", "a"), 3: ("CC-BY-NC-4.0", "file"), 4: ("CC-BY-NC-4.0", "a/b/c"), 5: ("Apache-2.0", "file"),
        6: (None, None), 7: (None, None), 8: ("CC-BY-SA-4.0", "file"),
    }


def test_standard_headers_and_texts(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in (Path(licenses.__file__).parent / "license_texts").iterdir()}
    gnu = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
int x;"""
    commented = "".join(f"# {line}\n" for line in texts["BSD-3-Clause"].replace("<owner>", "Some Owner").splitlines())
    cases = [(name, text.replace("<year>", "2020")) for name, text in texts.items()] + [
        ("GPL-3.0", "".join(f"# {line}\n" for line in gnu.splitlines()) + "import os\n"), ("GPL-3.0", f"About this tool.\n\n{gnu}\n\nMore about it."),
        ("GPL-2.0", gnu.replace("version 3", "version 2")), ("AGPL-3.0", gnu.replace("GNU General", "GNU Affero General")), ("MPL-2.0", mozilla),
        ("BSD-3-Clause", commented + "import os\n" + "print(os.name)\n" * 200), ("MIT", "// SPDX-License-Identifier: MIT\nint x;"),
        ("GPL-2.0 WITH Classpath-exception-2.0", "/* SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0 */"),
        ("GPL-3.0", "Some words. This work is licensed under the GNU General\nPublic License, version 3. More words."),
        (None, "Permission to fish needs a license. " + prose(5, 400)),
    ]
    rows = [(i, f"{i}/LICENSE", text) for i, (_, text) in enumerate(cases)] + [(1000 + i, f"{i}/x.txt", "plain") for i in range(len(cases))]
    found = {r["doc_id"]: r["license"] for r in licenses.file_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()}
    assert [(found[i], found[1000 + i]) for i in range(len(cases))] == [(name, name) for name, _ in cases]


# Toxicity

@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(i, 60) + (" you blathering numskull" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text"))


def test_disguised_words_are_restored(model):
    scorer = toxicity.TextScorer(model)
    for text in ("numskull", "Numskull!", "nums.kull", "num5kull", "nuuuumskull", "n u m s k u l l", "n-u-m-s-k-u-1-1", "numsku||"):
        assert scorer.score(f"some {text} here") > 0.5, text
    for text in ("", None, prose(1001, 80), "call 555 1234 at 10.0.0.1", "%%% *** $$$"):
        assert scorer.score(text) < 0.5, text


def test_letters_are_counted_in_all_texts(spark):
    texts = ["Two words, tWo", None, "", "été 漢字a w0rd", "\n9 two"]
    want = defaultdict(int)
    for word in re.findall(r"[^\W\d_]+", " ".join(t or "" for t in texts).lower()):
        for i in range(2, len(word) + 3):
            run = f"  {word} "[i - 2 : i + 1]
            if not re.search("[漢字]", run):
                want[run] += 1
                want[run[:2]] += 1
    assert toxicity.count_letters(spark.createDataFrame([doc(i, t) for i, t in enumerate(texts)], DOCS)) == want


def test_disguised_words_are_found_anywhere_in_a_long_word(model):
    scorer = toxicity.TextScorer(model)
    for text in ("https://example.com/a-long-path/of-many-parts/and-more/num5kull", "short-num5kull", "they,num5kull", "x" * 60 + "/num5kull",
                 "-".join(["well"] * 30) + "-num5kull", "num5kull,and-more" * 40):
        assert scorer.score(text) > 0.5, text
        assert scorer.score(text.replace("num5kull", "numb3rs")) < 0.5, text


def test_spaced_and_stretched_words_are_restored(model):
    scorer = toxicity.TextScorer(model)
    for text in ("a n u m s k u l l", "n u m $ k u ! l", "num sku ll", "nums kull", "n" + "u" * 60 + "mskull", "n" + "-" * 60 + "umskull", "i n * m s k u l l"):
        assert scorer.score(f"you are {text} here") > 0.5, text
    for text in ("a b c d e f g", "1 2 3 4 5 6 7 8 9", "x" * 100, prose(1002, 400), "https://example.com/" + "path/" * 50):
        assert scorer.score(text) < 0.5, text


def test_toxicity_column(spark, model, odd_docs):
    scores = odd_docs.select(toxicity.toxicity(F.col("text"), model).alias("s")).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r["s"] < 0.5 for r in scores)


def test_no_labels(spark, no_docs):
    empty = toxicity.fit_toxicity(no_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.TextScorer(empty).score("any text") == 0


def test_masked_secrets_and_full_number_spaces_end(spark):
    # Made-up texts: a masked password, and secrets of one digit whose ten forms are all taken.
    texts = ["Set password: ********", "password=:::::::::: and token = ----------"] + [f"secret: {i}********" for i in range(10)]
    table = spark.createDataFrame([doc(i, t) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["text"] for r in surrogates.replace_private(table, "key").collect()}
    assert [got[0], got[1]] == texts[:2]
    changed = [got[i] for i in range(2, 12)]
    assert len(set(changed)) == 10 and not set(changed) & set(texts)


def test_plans_for_private_data_stay_small(spark, odd_docs):
    plan = surrogates.replace_private(odd_docs, "a key")._jdf.queryExecution().optimizedPlan().toString()
    assert len(plan) < 100_000


def test_many_shards_are_even(spark):
    rows = spark.range(20_003).withColumnRenamed("id", "doc_id")
    for shards, nodes in ((5_000, 64), (1_000, 1)):
        found = sharding.assign_shards(rows, "doc_id", shards, nodes).groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last")).collect()
        assert len(found) == shards and {r["n"] for r in found} == {20_003 // shards, 20_003 // shards + 1}
        assert all(r["last"] == r["n"] - 1 for r in found)


def test_groups_encoded_in_parts_have_the_same_ids():
    # Made-up words, more than are kept, so that some are met again after they were dropped.
    texts = pa.array([" ".join(f"w{i * j % 997}é it's\n{i}" for j in range(40)) for i in range(60)] + ["", None])
    whole = list(TokenCoder(vocabulary_file()).encode([texts], 20_000))
    parts = list(TokenCoder(vocabulary_file(), kept=50).encode([texts], 20_000, 3_000))
    assert len(whole) == len(parts) > 1
    assert all(a.tolist() == b.tolist() for one, other in zip(whole, parts) for a, b in zip(one, other))


@pytest.mark.parametrize("plain", [False, True])
def test_odd_texts_have_the_ids_of_whole_ones(plain):
    # Made-up mixtures of letters, signs and white space that a vocabulary parts in different ways.
    signs = [*"  \n\n\t\r\v\f\x1c\x85\xa0\u2003\u3000''’×÷éßыҊ\u0301中ʔª½7!-.\x00😀", "s", "re", "Ll", "42", "<|endoftext|>"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(vocabulary_file())
    tokenizer.encode_special_tokens = plain
    want = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    groups = list(TokenCoder(vocabulary_file(), plain=plain, kept=500).encode([pa.array(texts)], 10_000))
    ids, lengths = (np.concatenate(x) for x in zip(*groups))
    assert lengths.tolist() == list(map(len, want)) and ids.tolist() == [i for found in want for i in found]


def test_words_share_their_parts_whatever_signs_they_have():
    texts = pa.array(["so word, word. word!\nSo word", "", " word7"], pa.large_string())
    parts, counts = split_parts(texts, np.zeros(3, dtype=bool))
    assert parts.to_pylist() == ["so", " word", ",", " word", ".", " word", "!", "\n", "So", " word", " word", "7"]
    assert counts.tolist() == [10, 0, 2]
