"""Days on which a daily figure moved to a new level that lasted.

Spark counts the tickets and averages their times by day; only these daily series, whose length is the
number of days, are then cut into stretches of steady level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS, PENALTY = 7, 3.0
SHIFT_SCHEMA = "category string, measure string, shift_day date, level_before double, level_after double"


def steady_stretches(values: np.ndarray, min_days: int = MIN_DAYS) -> list[int]:
    """Where to cut a series so that squared distances from each stretch's mean, and a price for each stretch, are least.

    The price grows with the noise, taken from the differences between neighbours, and with the length.
    Returns the first place of every stretch.  Of equally good cuts the fewest are made.
    """
    size = len(values)
    if size < 2 * min_days:
        return [0]
    values = values - values.mean()
    price = PENALTY * np.mean(np.diff(values) ** 2) / 2 * np.log(size)
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values**2))
    tolerance = 1e-9 * max(squares[-1], 1e-300)
    total, stretches, origin = np.full(size + 1, np.inf), np.zeros(size + 1, int), np.zeros(size + 1, int)
    total[0] = 0.0
    for end in range(min_days, size + 1):
        begin = np.arange(end - min_days + 1)
        inside = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost = total[begin] + inside + price
        good = np.flatnonzero(cost <= cost.min() + tolerance)
        chosen = good[np.argmin(stretches[good])]
        total[end], stretches[end], origin[end] = cost[chosen], stretches[chosen] + 1, chosen
    cuts, end = [], size
    while end:
        end = int(origin[end])
        cuts.append(end)
    return cuts[::-1]


def level_shifts(tickets: DataFrame) -> DataFrame:
    """Lasting shifts in each category's tickets a day and mean resolution time, with the levels around them."""
    daily = tickets.where("created_at IS NOT NULL").groupBy("category", F.to_date("created_at").alias("day"))
    daily = daily.agg(F.count("*").cast("double").alias("tickets"), F.avg("resolution_time_hrs").alias("resolution_time_hrs"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = daily.select("category").distinct().crossJoin(F.broadcast(span))  # one row
    calendar = calendar.select(F.col("category").alias("of"), F.explode(F.sequence("first", "last")).alias("date"))
    filled = calendar.join(daily, F.col("of").eqNullSafe(F.col("category")) & (F.col("date") == F.col("day")), "left")
    measures = F.map_from_arrays(F.array(F.lit("tickets"), F.lit("resolution_time_hrs")), F.array(F.coalesce("tickets", F.lit(0.0)), "resolution_time_hrs"))
    series = filled.select(F.col("of").alias("category"), "date", F.explode(measures).alias("measure", "value")).where("value IS NOT NULL")

    def cut(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("date")
        values = rows["value"].to_numpy()
        begins = steady_stretches(values)
        levels = [values[a:b].mean() for a, b in zip(begins, [*begins[1:], len(values)])]
        found = rows.take(pa.array(begins[1:], pa.int64()))
        columns = [found["category"], found["measure"], found["date"], pa.array(levels[:-1], pa.float64()), pa.array(levels[1:], pa.float64())]
        return pa.table(columns, names=["category", "measure", "shift_day", "level_before", "level_after"])

    return series.groupBy("category", "measure").applyInArrow(cut, SHIFT_SCHEMA)
