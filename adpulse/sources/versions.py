"""Tables that are replaced while others read them.

Every refresh writes a new version into a folder of its own. A marker is left
once the version is whole, and readers take the newest marked version: they
find all rows of one version at any moment, also while a refresh runs or after
one broke off. The version before it stays readable, so a query that began on
it can end on it. Older ones are written over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.sources.markers import highest_number

#: The current version, the one before it, and one being written.
_SLOTS = 3


class VersionedTable:
    """A table at ``path`` with the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self._spark, self._path, self._schema = spark, path.rstrip("/"), schema

    def current(self) -> int:
        """Number of the newest whole version, -1 before the first."""
        return highest_number(self._spark, f"{self._path}/published", "/version=([0-9]+)/part-")

    def stage(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version without showing it to readers.

        A version that broke off has the same number and is written over. Only
        one job may refresh a table at a time."""
        version = self.current() + 1
        rows.select(*self._schema.names).write.mode("overwrite").parquet(self._folder(version))
        return version

    def publish(self, rows: DataFrame) -> int:
        """Replace what readers find by ``rows``; returns the version's number."""
        version = self.stage(rows)
        marker = self._spark.range(1).coalesce(1).withColumn("version", F.lit(version))
        marker.write.mode("overwrite").partitionBy("version").parquet(f"{self._path}/published/slot={version % _SLOTS}")
        return version

    def read(self, back: int = 0) -> DataFrame:
        """The current version, or with ``back=1`` the one before it; empty where there is none."""
        if back not in (0, 1):
            raise ValueError("only the current version and the one before it are kept")
        version = self.current() - back
        if version < 0:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder(version))

    def _folder(self, version: int) -> str:
        return f"{self._path}/rows/slot={version % _SLOTS}"
