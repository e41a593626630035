"""Small files whose names say how far a job has come."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def highest_number(spark: SparkSession, folder: str, pattern: str) -> int:
    """The highest number that ``pattern`` finds in the names of files below ``folder``, -1 without any."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    number = F.regexp_extract("path", pattern, 1)
    found = files.where(number != "").agg(F.max(number.cast("long"))).first()[0]
    return -1 if found is None else found


def write_marker(spark: SparkSession, folder: str) -> None:
    """Leave one small file in ``folder``, for ``highest_number`` to find."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(folder)


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Highest batch id that the stream of ``checkpoint`` has committed, -1 before the first.

    Batches commit in order, and Spark deletes the entries of old ones, so
    only the highest entry of the checkpoint's commit log counts."""
    return highest_number(spark, f"{checkpoint.rstrip('/')}/commits", "/commits/([0-9]+)$")
