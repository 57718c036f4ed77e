"""Ranks over a whole table without ordering it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_time(df: DataFrame, time_col: str, key_col: str, rank_col: str) -> DataFrame:
    """Append ``rank_col``: the row's 1-based position by ``time_col``, ties by ``key_col``.

    Rows are numbered within their hour, and the rows of all earlier hours are added.  Only one small
    row for each hour passes through a single task.  Neither column may be null.
    """
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time_col))
    timed = df.withColumn("_hour", hour)
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = timed.groupBy("_hour").agg(F.count("*").alias("_rows"))
    hours = hours.select("_hour", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_hour").orderBy(time_col, key_col))
    return timed.withColumn("_within", within).join(hours, "_hour").withColumn(rank_col, F.col("_before") + F.col("_within")).drop("_hour", "_before", "_within")


def latest_earlier(df: DataFrame, keys: Sequence[str], order: str, value: str, name: str, block: int = 4096) -> DataFrame:
    """Append ``name``: the ``value`` of the nearest row before this one that has any, among rows with equal ``keys``.

    ``order`` is a whole number; rows that share it don't see each other.  Rows are searched within blocks
    of ``order``, and each block's last value is handed on to later ones, so that the rows of a key that
    very many share are spread over tasks.  Keys may not be null.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / block))
    within = Window.partitionBy(*keys, "_block").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocked.groupBy(*keys, "_block").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("_last"))
    blocks = blocks.withColumn("_handed", F.last("_last", ignorenulls=True).over(earlier)).drop("_last")
    found = blocked.withColumn("_found", F.last(value, ignorenulls=True).over(within)).join(blocks, [*keys, "_block"])
    return found.withColumn(name, F.coalesce("_found", "_handed")).drop("_block", "_found", "_handed")
