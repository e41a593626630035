"""Dropping lines that many documents share, by levelled runs of line hashes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.store import stored
from adpulse.sources.workspace import run_folder

#: White space stripped from both ends of a line before lines are compared.
SPACE = " \t\n\x0b\x0c\r"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: At most so many lines are common enough to be joined by a broadcast.
_HOT_LINES = 4096
_KEY = ["key", "check"]


def line_key(line: Column) -> Column:
    """What is compared of a line: ends stripped, A to Z in lower case."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _CAPITALS, _SMALL))


class LineRuns:
    """How many documents hold each line, kept as runs sorted by line hash.

    Each batch of documents adds one run. When a level has ``fanout`` runs they
    are merged into one of the next level, so a line is rewritten only once a
    level, and there are few runs to look into however many batches came. Runs
    are bucketed by hash: a new batch is merged against them without moving them.

    A line already known to be in ``min_docs`` documents, one of them later than
    all of the new batch, can change no decision any more: the batch is
    anti-joined with those lines before it adds its run. Batches may come in any
    order, but the latest documents first keep the runs smallest.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 2):
        self._spark, self._min_docs, self._fanout = spark, min_docs, fanout
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[list[str]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row per document and distinct line (``doc_id``, ``key``, ``check``)."""
        fresh = lines.groupBy(*_KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))
        # Lines this common in the batch are always counted, so that hot ones are known in the end.
        common = fresh["docs"] * _HOT_LINES >= F.lit(lines.count())
        for run in [run for level in self._levels for run in level]:
            settled = self._spark.table(run).where(F.col("docs") >= self._min_docs).alias("run")
            same = (fresh["key"] == F.col("run.key")) & (fresh["check"] == F.col("run.check"))
            later = F.col("run.last") >= F.coalesce(fresh["last"], F.col("run.last"))
            fresh = fresh.join(settled, same & later & ~common, "left_anti")
        self._place(self._write(fresh), 0)

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        path = run_folder(self._spark, name)
        run.write.bucketBy(self._buckets, *_KEY).sortBy(*_KEY).option("path", path).format("parquet").saveAsTable(name)
        return name

    def _place(self, run: str, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(run)
        if len(self._levels[level]) == self._fanout:
            merged = self._write(self._merged(self._levels[level]))
            self._forget(self._levels[level])
            self._levels[level] = []
            self._place(merged, level + 1)

    def _merged(self, runs: list[str]) -> DataFrame:
        """All rows of some runs, one per line: merge joins of sorted buckets, without a shuffle."""
        rows = self._spark.table(runs[0])
        for run in runs[1:]:
            docs = F.coalesce("a.docs", F.lit(0)) + F.coalesce("b.docs", F.lit(0))
            both = rows.alias("a").join(self._spark.table(run).alias("b"), _KEY, "full")
            rows = both.select(*_KEY, docs.alias("docs"), F.greatest("a.last", "b.last").alias("last"))
        return rows

    def _forget(self, runs: list[str]) -> None:
        """Take merged runs out of the catalog; their files stay."""
        for run in runs:
            self._spark.sql(f"DROP TABLE {run}")

    def repeated(self) -> DataFrame:
        """``key``, ``check``, ``docs`` and ``last`` (largest doc_id) of each line in ``min_docs`` documents or more.

        ``docs`` is the true count less what was left out by anti-joins.
        """
        runs = [run for level in self._levels for run in level]
        found = stored(self._merged(runs).where(F.col("docs") >= self._min_docs), "repeated-lines")
        self._forget(runs)
        self._levels = []
        return found


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line of ``min_chars`` or more; ``first`` marks one of equal lines in a document."""
    hashed = F.transform(F.split("text", "\n", -1), lambda line, at: F.struct(line_key(line).alias("line"), at.alias("at")))
    long = F.filter(hashed, lambda x: F.char_length(x["line"]) >= min_chars)
    keys = F.transform(long, lambda x: F.struct(F.xxhash64(x["line"]).alias("key"), F.xxhash64(F.lit(1), x["line"]).alias("check"), x["at"]))
    ordered = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.sort_array(keys).alias("lines"))

    def marked(x: Column, i: Column) -> Column:
        before = F.get("lines", i - 1)
        first = (i == 0) | (before["key"] != x["key"]) | (before["check"] != x["check"])
        return F.struct(x["key"], x["check"], x["at"], first.alias("first"))

    return ordered.select("doc_id", "text_key", F.inline(F.transform("lines", marked)).alias("key", "check", "at", "first"))


def without_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """Drop long lines that many documents share from all of them but the last.

    Texts are split at newlines. A line counts by what ``line_key`` leaves of it.
    Lines of at least ``min_chars`` characters found in at least ``min_docs``
    documents stay only in the largest doc_id that holds them. Returns ``doc_id``,
    ``text`` (the other lines), ``n_lines`` (before) and ``n_dropped``.

    Lines are compared by 128 bits of hash. Documents go through ``LineRuns`` in
    ``batches``, the largest ids first. A null or empty text is one empty line.
    Each row is a document of its own, also where ids or whole rows repeat; null
    ids come before all others, and where all ids are null nothing is dropped.
    An empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    parts = [i / batches for i in range(1, batches)]
    edges = docs.agg(F.percentile_approx("doc_id", parts).alias("edges")).first()["edges"] or []
    batch = sum((F.coalesce(F.col("doc_id") <= F.lit(edge), F.lit(True)).cast("int") for edge in edges), F.lit(0))
    lines = stored(_long_lines(docs, min_chars).withColumn("batch", batch), "long-lines")
    runs = LineRuns(spark, min_docs)
    for i in range(len(edges) + 1):
        runs.add(lines.where((F.col("batch") == i) & F.col("first")))
    repeated = runs.repeated()
    # No more than _HOT_LINES rows can hold such a share of all of them.
    total = repeated.agg(F.sum("docs")).first()[0] or 0
    hot = F.col("docs") * _HOT_LINES >= total
    stale = ~F.col("doc_id").eqNullSafe(F.coalesce("last", "doc_id"))
    keep = ["doc_id", "text_key", "at", "last"]
    spread = lines.join(F.broadcast(repeated.where(hot)), _KEY, "left")
    common = spread.where(F.col("docs").isNotNull()).select(keep)
    others = spread.where(F.col("docs").isNull()).drop("docs", "last").join(repeated.where(~hot), _KEY).select(keep)
    dropped = common.unionByName(others).where(stale).groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("at")).alias("gone"))

    text = docs.withColumn("text_key", F.xxhash64("text")).alias("text")
    same = F.col("text.doc_id").eqNullSafe(F.col("gone.doc_id")) & (F.col("text.text_key") == F.col("gone.text_key"))
    rows = text.join(dropped.alias("gone"), same, "left").select("text.doc_id", "text", "gone", F.split("text", "\n", -1).alias("lines"))

    def between(i: Column) -> Column:
        """The lines after the drop before ``i``, up to drop ``i``."""
        start = F.when(i == 0, 0).otherwise(F.get("gone", i - 1) + 1)
        return F.slice("lines", start + 1, F.coalesce(F.get("gone", i), F.size("lines")) - start)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("gone")), between)), "\n")
    return rows.select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
