"""Exact quantiles of columns with any number of distinct values.

A sketch first gives two bounds around each quantile.  Then the values between them are counted one by one
and those below only added up, so no task holds more than a sliver of the values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 1_000_000  # the sketch errs by less than one rank in so many
MARGIN = 1e-5  # distance of the bounds from the quantile, as a share of all ranks
FEW_ROWS = 1_000_000  # up to here the margin is less than a few ranks, and all values are counted


def exact_quantiles(df: DataFrame, value: str, shares: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """``*by, quantiles, observed``: the quantiles of ``value``, interpolated linearly at p (n - 1), and its number.

    Nulls and NaN are left out.  Without ``by`` there is always one row, with no quantiles if nothing is observed.
    """
    observed = df.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*by, F.col(value).cast("double").alias("v"))
    edges = [edge for p in shares for edge in (max(p - MARGIN, 0.0), min(p + MARGIN, 1.0))]
    rough = observed.groupBy(*by).agg(F.count("*").alias("n"), F.percentile_approx("v", edges, ACCURACY).alias("edges"))
    rough = rough.select(*(F.col(c).alias(f"_{c}") for c in by), "n", "edges")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by]
    bounded = observed.join(rough, reduce(and_, same)) if by else observed.crossJoin(F.broadcast(rough))

    def placed(number: int):
        low, high = F.col("edges")[2 * number], F.col("edges")[2 * number + 1]
        every = F.col("n") <= FEW_ROWS
        near = F.when(every | F.col("v").between(low, high), F.col("v"))  # null stands for all values below
        return F.struct(F.lit(number).alias("share"), near.alias("near"), (every | (F.col("v") <= high)).alias("wanted"))

    counted = bounded.select(*by, "n", F.explode(F.array(*map(placed, range(len(shares)))))).select(*by, "n", "col.*").where("wanted")
    counted = counted.groupBy(*by, "n", "share", "near").agg(F.count("*").alias("rows"))
    reached = F.sum("rows").over(Window.partitionBy(*by, "share").orderBy(F.col("near").asc_nulls_first()))
    rank = F.element_at(F.array(*map(F.lit, shares)), F.col("share") + 1) * (F.col("n") - 1)
    ranked = counted.withColumns({"reached": reached, "rank": rank})
    ends = ranked.groupBy(*by, "n", "share", "rank").agg(
        F.min(F.when(F.col("reached") > F.floor("rank"), F.col("near"))).alias("lower"),
        F.min(F.when(F.col("reached") > F.ceil("rank"), F.col("near"))).alias("upper"),
    )
    quantile = F.col("lower") + (F.col("upper") - F.col("lower")) * (F.col("rank") - F.floor("rank"))
    found = ends.groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("share", quantile.alias("value")))).alias("found"), F.max("n").alias("n"))
    return found.select(*by, F.col("found.value").alias("quantiles"), F.coalesce("n", F.lit(0)).alias("observed"))
