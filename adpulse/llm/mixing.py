"""Mixing sources to target weights along a low-discrepancy schedule."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.store import stored, with_running_total

WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = 0.6180339887498949
_CHUNKS = 1024
_CELLS = 1024


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """How many words each source gives to a mix as large as all sources together.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last,
    weigh ``weights`` in turn. No source gives more than ``most`` times its own
    size; what it cannot give goes to the others by weight. Returns ``source``,
    ``source_no``, ``source_size`` and ``target``: one row per source.

    Sources fill up in order of size for weight, so the first one that stays
    below its bound fixes the level for all that follow.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = (
        named.withColumn("source_no", number)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("bound", F.col("source_size") * most)
    )
    fill = Window.orderBy(F.col("bound") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("bound").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(everything) - before) / F.sum("weight").over(
        fill.rowsBetween(0, Window.unboundedFollowing)
    )
    levels = weighed.withColumn("level", level).withColumn(
        "free_level", F.when(F.col("bound") >= F.col("level") * F.col("weight"), F.col("level"))
    )
    first_free = F.first("free_level", ignorenulls=True).over(
        fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    target = F.least(F.col("bound").cast("double"), first_free * F.col("weight"))
    return levels.select("source", "source_no", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def _times(i: Column, step: int, n: int) -> Column:
    """``i * step mod n`` without leaving 64 bits, for n below 2**40."""
    high, low = F.shiftrightunsigned(i, 20), i.bitwiseAND((1 << 20) - 1)
    return ((high * step % n) * (1 << 20) + low * step) % n


def slot_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Which source fills each slot of the mix, and the slot's rank in its source.

    Slot i lies at the i-th point of a golden-ratio lattice over the cumulative
    slot counts of the sources, so every stretch of the mix holds the sources
    in nearly the target proportions, and each source gets exactly its count.
    Returns ``slot``, ``source_no`` and ``rank`` (from 0).
    """
    counted = sources.select("source_no", F.ceil(F.floor("target") / block_words).cast("long").alias("slots"))
    first = F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots")
    spans = counted.where("slots > 0").withColumn("first", first)
    total = spans.agg(F.sum("slots")).first()[0] or 0
    step = max(1, round(total * _GOLDEN))
    while total and gcd(step, total) != 1:
        step += 1
    width = max(1, -(-total // _CELLS))
    cells = F.sequence(F.floor(F.col("first") / width), F.floor((F.col("first") + F.col("slots") - 1) / width))
    points = sources.sparkSession.range(total).select(F.col("id").alias("slot"), _times(F.col("id"), step, max(1, total)).alias("point"))
    placed = (
        points.withColumn("cell", F.floor(F.col("point") / width))
        .join(spans.withColumn("cell", F.explode(cells)), "cell")
        .where("point >= first AND point < first + slots")
        .select("slot", "source_no", F.shiftrightunsigned("slot", 16).alias("chunk"))
    )
    return with_running_total(placed, "source_no", "chunk", ["slot"], F.lit(1), "rank").select("slot", "source_no", "rank")


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, block_words: int = 1024, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``) to target weights.

    Each source's documents, shuffled by a keyed hash of their id, form one
    stream of words that starts over when it ends. The stream is cut into blocks
    of ``block_words`` words, and the block of rank r fills the source's r-th
    slot; the last block ends at the source's target. Returns two tables:

    - ``pieces``: ``slot``, ``source_no``, ``doc_id``, ``pass`` (how often the
      stream had started over), ``first_word`` and ``words`` of the document.
      Read in order of slot, they are the mix.
    - ``sizes``: ``doc_id``, ``source``, ``size``, ``source_no``,
      ``source_size``, ``target``, also for documents that the mix leaves out.

    Rows that repeat a doc_id within a source count as one document of their
    joint size. A null source is a source of its own, a null text has no words.
    An empty table gives two empty tables. Reruns give the same rows.
    """
    counted = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = stored(source_targets(counted, weights, most), "mix-targets")
    joined = counted.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    named = targets.withColumnRenamed("source", "_source")
    sizes = joined.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    ticket = F.xxhash64(F.lit(seed), "doc_id")
    shuffled = sizes.where("size > 0").withColumn("ticket", ticket).withColumn("chunk", F.shiftrightunsigned("ticket", 64 - _CHUNKS.bit_length() + 1))
    stream = with_running_total(shuffled, "source_no", "chunk", ["ticket", "doc_id"], F.col("size"), "at")
    wanted = F.floor("target")
    runs = (
        stream.where(F.col("at") < wanted)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.floor((wanted - 1 - F.col("at")) / F.col("source_size")))))
        .withColumn("start", F.col("at") + F.col("pass") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), wanted))
        .withColumn("rank", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))))
    )
    begin = F.greatest("start", F.col("rank") * block_words)
    words = F.least("end", (F.col("rank") + 1) * block_words) - begin
    pieces = runs.join(slot_schedule(targets, block_words), ["source_no", "rank"]).select(
        "slot", "source_no", "doc_id", "pass", (begin - F.col("start")).alias("first_word"), words.alias("words")
    )
    return pieces, sizes


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document and source: how many words the mix takes, repeats counted."""
    pieces, sizes = mix_sources(docs, **options)
    taken = pieces.groupBy(F.col("source_no").alias("_source_no"), F.col("doc_id").alias("_doc_id")).agg(F.sum("words").alias("taken"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("source_no") == F.col("_source_no"))
    return sizes.join(taken, same, "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as whole texts in the order of the mix, as often as it takes them.

    A pass over a source's words takes a document if it takes at least half of
    its words; a source that would give none gives the one it takes most of.
    Files follow the slots that documents begin in, so that any part of them
    holds the sources in nearly the target proportions.
    """
    pieces, sizes = mix_sources(docs, **options)
    passes = pieces.groupBy("source_no", "doc_id", "pass").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    same = passes["doc_id"].eqNullSafe(sizes["doc_id"]) & (passes["source_no"] == sizes["source_no"])
    passes = stored(passes.join(sizes.select("doc_id", "source_no", "source", "size"), same).select(passes["*"], "source", "size"), "mix-passes")
    whole = F.col("words") * 2 >= F.col("size")
    most = passes.groupBy("source_no").agg(
        F.max(whole).alias("any"), F.max_by(F.struct("doc_id", "source", "slot"), F.struct("words", -F.col("slot"))).alias("taken")
    )
    taken = passes.where(whole).select("doc_id", "source", "slot").unionByName(most.where("NOT any").select("taken.*"))
    rows = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).alias("row")
    same = F.col("row.doc_id").eqNullSafe(F.col("taken.doc_id")) & F.col("row.source").eqNullSafe(F.col("taken.source"))
    ordered = rows.join(taken.alias("taken"), same).select("doc", "slot").repartitionByRange("slot").sortWithinPartitions("slot")
    return ordered.select("doc.*")
