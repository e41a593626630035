"""Stored intermediate tables and running totals that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.sources.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps then start from files that outlive any executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_total(df: DataFrame, group: str, chunk: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``group``.

    Rows are ordered by ``chunk``, then ``order``. Each (group, chunk) is summed
    on its own and starts from the total of the chunks before it, so a group
    that holds most of the rows still spreads over many tasks. ``group`` and
    ``chunk`` must not be null.
    """
    totals = df.groupBy(group, chunk).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(group, chunk, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(bases, [group, chunk])
        .withColumn(name, F.col("_base") + F.col("_inside"))
        .drop("_base", "_inside")
    )
