"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import DOCS, doc, prose


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    copy, alone, nameless = (prose(i, 80) for i in (1, 2, 3))
    rows = [doc(3, copy), doc(5, copy), doc(5, alone), doc(None, copy), doc(None, nameless), doc(None, nameless), doc(7, prose(4, 80)), doc(7, prose(4, 80))]
    kept = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == spark.createDataFrame([], DOCS).columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(3, copy), (5, alone), (0, nameless), (7, prose(4, 80))])


def test_mix_keeps_every_source_and_its_order(spark):
    # "long" holds one text and may give less than half of it; a column has a name that the stage might use.
    rows = [doc(i, prose(i, 50), "a") for i in range(60)] + [doc(100 + i, prose(i, 50), "b") for i in range(60)] + [doc(200, prose(3, 9000), "long")]
    table = spark.createDataFrame(rows, DOCS).withColumnRenamed("size", "copies").withColumn("slot", F.lit("clashes"))
    mixed = corpus_pipeline.mixed(spark, table, "")
    assert mixed.columns == table.columns
    got = [r["source"] for r in mixed.collect()]
    assert set(got) == {"a", "b", "long"}
    half = Counter(got[: len(got) // 2])
    assert abs(half["a"] / len(got) * 2 - Counter(got)["a"] / len(got)) < 0.1


def test_whole_run(spark, tmp_path):
    # Made-up documents: every fifth insults, some are copies, one names a person and a number.
    rows = [(i, prose(i % 90, 60) + (" you blathering numskull" if i % 5 == 0 else "")) for i in range(200)]
    rows += [(300, "Mr. Paul Schmidt called 555-123-4567. " + prose(300, 50)), (301, None), (302, "")]
    table = spark.createDataFrame([doc(i, t, "ab"[i % 2]) for i, t in rows], DOCS).withColumnRenamed("size", "copies")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    clean = corpus_pipeline.without_toxic(spark, table, str(tmp_path))
    assert {r["doc_id"] for r in clean.collect()} == {i for i, _ in rows if i >= 200 or i % 5}
    private = corpus_pipeline.without_private_data(spark, table, str(tmp_path)).where("doc_id = 300").first()
    assert "Schmidt" not in private["text"] and "4567" not in private["text"] and private["n_chars"] == len(private["text"])

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} <= {i for i, _ in rows if i >= 200 or i % 5} and len({r["doc_id"] for r in pieces}) > 50
    filled = Counter()
    for r in pieces:
        filled[r["sequence_id"]] += len(r["tokens"]) // 4
    assert max(filled.values()) <= 1024
