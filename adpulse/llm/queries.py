"""The operators over stored tables: each takes a session and the folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import alignment, covertree, linededup, mixing, packing, phrases, sharding, simhash, surrogates, tokenfile, toxicity, whitening
from adpulse.sources.workspace import run_folder

SHARDS = 40
#: Key of the surrogates; a caller who shares results passes a key of their own.
SURROGATE_KEY = "corpus-surrogates"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with sources weighing 5, 2 and 1 in turn takes of each document."""
    return mixing.words_taken(_table(spark, folder, "documents"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of three-word shingles per document, linked at two bits or fewer."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into a token file and report what it holds of each."""
    path = run_folder(spark, "token-file")
    tokenfile.write_tokens(_table(spark, folder, "documents"), path, end_id=2)
    read = tokenfile.read_tokens(spark, path).select(
        "part", "segment", "doc_id", "offset", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )
    return read.join(tokenfile.segment_starts(spark, path), ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids and report every piece."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), end_id=0)
    return pieces.select(
        "doc_id", "start", F.floor(F.octet_length("tokens") / 4).alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "cost",
    )


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return surrogates.replace_private(_table(spark, folder, "documents"), SURROGATE_KEY)


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Phrase fingerprints of all documents, tried against a half-replaced text and the next document."""
    return phrases.splice_resistance(_table(spark, folder, "documents"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """A model fitted on the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth."""
    scored = _table(spark, folder, "documents").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), toxicity_model(spark, folder)).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all documents over shards that differ by one row at most."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    rows = _table(spark, folder, "documents").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings linked at a cosine of 0.95 or more."""
    return covertree.near_vectors(_table(spark, folder, "embeddings"))


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the long lines that five or more documents share."""
    kept = linededup.without_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings whitened along their eight strongest components.

    A deviation too large for a long is null.
    """
    found = whitening.whitened_components(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of two public vocabularies aligned in every document."""
    return alignment.align_tokens(_table(spark, folder, "documents"))
