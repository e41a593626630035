"""From raw documents to packed training sequences, one stored stage after the other.

Every stage takes the session, the documents that the stage before kept, and the
folder of tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import mixing, packing, queries, simhash, surrogates, toxicity
from adpulse.llm.store import stored
from adpulse.sources.workspace import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = queries.toxicity_model(spark, sf_dir)
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group, that with the smallest id; rows without id come last.

    Ids may repeat or be null, so every row is told apart by a number of its own.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"), "_row")
    groups = stored(rows.select("_row", order.alias("order")).join(found, "_row"), "document-groups")
    kept = groups.groupBy("component_id").agg(F.min("order").alias("order")).select("order._row")
    dropped = groups.select("_row").join(kept, "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets; ``n_chars`` follows the new text."""
    clean = surrogates.replace_private(docs, queries.SURROGATE_KEY)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target weights.

    A document appears as often as the mix takes it, rounded to whole texts, and
    documents are stored in the order of the mix.
    """
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 token ids, one row per piece."""
    return packing.pack_documents(docs, end_id=0)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("private data", without_private_data),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
