"""File readers and writers: click CSV, inferred CSV, Parquet history and
Parquet outputs that replace what a folder held."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Click CSV export: ad, time text 'yyyy-MM-dd HH:mm:ss' (UTC), user, address,
# country; every column may be empty.
CLICK_CSV = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("click_timestamp", T.TimestampType()),
    T.StructField("user", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("country", T.StringType()),
])
CLICK_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_UTC_CSV = {"header": "true", "timestampFormat": CLICK_CSV_TIME_FORMAT, "timeZone": "UTC", "mode": "PERMISSIVE"}


def stream_path(path: str) -> str:
    """A path the file stream source accepts whether it names one file or a
    folder: the last character becomes a one-character glob."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_clicks_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed click CSV with the declared click schema (no inference)."""
    return spark.read.schema(CLICK_CSV).options(**_UTC_CSV).csv(path)


def stream_clicks_csv(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files dropped into ``folder`` as a click stream; by default
    each micro-batch takes every file that has arrived."""
    reader = spark.readStream.schema(CLICK_CSV).options(**_UTC_CSV)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(stream_path(folder))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV whose column types are inferred by a pass over the data."""
    return spark.read.options(header="true", inferSchema="true", samplingRatio="1.0").csv(path)


def read_history(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet folder of past events."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table read with its declared schema. A table that was never
    written (a stream that has not run a batch yet) reads as empty, and an
    empty partitioned table needs no files to know its columns."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder was written to the end: Spark leaves a
    ``_SUCCESS`` marker only after the last file is committed."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` so that a rerun leaves no old rows."""
    if partition_by:
        _partitioned(df, partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only those partitions of the table at ``path`` that ``df`` has rows for."""
    _partitioned(df, partition_by).option("partitionOverwriteMode", "dynamic").parquet(path)


def _partitioned(df: DataFrame, columns: list[str]) -> DataFrameWriter:
    """Writer of rows gathered by partition: few files for each, several for a large one."""
    together = df.hint("rebalance", *[F.col(c) for c in columns])
    return together.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*columns)


def write_capped_parquet(df: DataFrame, path: str, max_records: int = 100) -> None:
    """Replace the table at ``path`` with no file holding more than
    ``max_records`` rows. The cap applies per writing task, so the number of
    files depends on partitioning; the rows per file never exceed the cap."""
    if max_records < 1:
        raise ValueError("max_records must be at least 1")
    df.write.mode("overwrite").option("maxRecordsPerFile", max_records).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed CSV; times as UTC 'yyyy-MM-dd HH:mm:ss'.
    Leading and trailing spaces are kept (the writer trims them by default)."""
    (
        df.write.mode("overwrite").options(**_UTC_CSV)
        .options(ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )
