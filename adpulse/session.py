"""Session settings for running the jobs on a large cluster.

``apply_scale_defaults`` fills in settings the jobs rely on at scale, but
only those not already given at launch (spark-submit ``--conf`` or
spark-defaults), so a cluster's own tuning always wins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SCALE_DEFAULTS = {
    # Re-plan at run time from measured sizes: coalesce small shuffle
    # partitions, split skewed join partitions, broadcast small sides.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Larger scan splits: the logs are wide and read column by column.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Keep streaming state (window counts, deduplication keys, join buffers)
    # off the JVM heap and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_scale_defaults(spark: SparkSession, overrides: dict[str, str] | None = None) -> dict[str, str]:
    """Set each default the launch configuration leaves out; returns what
    was set. The state store provider only applies to streams started on a
    new checkpoint."""
    launched = spark.sparkContext.getConf()
    wanted = dict(SCALE_DEFAULTS)
    wanted.update(overrides or {})
    applied = {}
    for key, value in wanted.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
