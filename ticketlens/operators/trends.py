"""Time series and distributions: daily and weekly volumes, daily backlog, percentiles.

Calendars are built from the data's own date range (``sequence`` over one aggregate row), so
their size is bounded by the number of days, never by the number of tickets.  Running totals
run over per-day aggregates, one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, TicketConfig
from ticketlens.functions.quantiles import exact_quantiles
from ticketlens.functions.rounding import mean_half_away
from ticketlens.operators.sql_common import mean, q
from ticketlens.operators.metrics import is_resolved, is_unresolved


LONGEST_HOURS = 10_000_000.0  # over a thousand years: longer ones would leave the range of timestamps


def daily_ticket_volume(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Tickets created per calendar day and category, with how many are resolved and unresolved now."""
    return (
        tickets.withColumn("day", F.to_date("created_at"))
        .groupBy("day", "category")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(is_resolved(config)).alias("resolved"),
            F.count_if(is_unresolved(config)).alias("unresolved"),
        )
    )


def weekly_rating_trend(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rated tickets, rounded mean rating and low ratings per Monday-to-Sunday week of creation."""
    rating = F.col("customer_rating")
    return (
        tickets.filter(rating.isNotNull())
        .withColumn("week_start", F.to_date(F.date_trunc("week", "created_at")))
        .groupBy("week_start")
        .agg(
            F.count(rating).alias("rated_ticket_count"),
            mean_half_away(rating, 4).alias("average_customer_rating"),
            F.count_if(rating < config.low_rating_below).alias("low_ratings"),
        )
    )


def agent_daily_scorecard(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per agent and creation day: volume, resolved, unresolved, mean response and rating, low ratings."""
    rating = F.col("customer_rating")
    return (
        tickets.withColumn("day", F.to_date("created_at"))
        .groupBy("agent_id", "day")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(is_resolved(config)).alias("resolved"),
            F.count_if(is_unresolved(config)).alias("unresolved"),
            mean_half_away(F.col("response_time_hrs"), 2).alias("average_response_time_hrs"),
            mean_half_away(rating, 4).alias("average_customer_rating"),
            F.count_if(rating < config.low_rating_below).alias("low_ratings"),
        )
    )


def backlog_by_day(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open tickets at the end of each day from the first creation date to the date of the latest creation time.

    A ticket opens at ``created_at`` and, when resolved with a known non-negative resolution
    time, closes ``resolution_time_hrs`` later; a close at or before midnight counts for that
    day.  Each ticket contributes +1 on its creation day and -1 on the first day it is closed
    by midnight; a running sum over days gives the backlog.
    """
    status, hours = F.col("status"), F.col("resolution_time_hrs")
    unresolved = status.isin(*config.unresolved_statuses)
    closes = (status == config.resolved_status) & hours.isNotNull() & (hours >= 0)
    created_day = F.to_date("created_at")
    closed_at = F.timestamp_add("MICROSECOND", F.round(F.least(hours, F.lit(LONGEST_HOURS)) * 3_600_000_000.0).cast("bigint"), F.col("created_at"))
    # The last day whose closing midnight is at or after the close instant.
    close_day = F.greatest(created_day, F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), closed_at)))
    counted = tickets.filter(F.coalesce(unresolved | closes, F.lit(False))).select(
        created_day.alias("created_day"), F.when(closes, close_day).alias("close_day")
    )
    still_open_that_day = F.col("close_day").isNull() | (F.col("close_day") > F.col("created_day"))
    opened = counted.groupBy(F.col("created_day").alias("day")).agg(
        F.count(F.lit(1)).alias("opened"), F.count_if(still_open_that_day).alias("created")
    )
    closed = (
        counted.filter(F.col("close_day").isNotNull())
        .groupBy(F.col("close_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    calendar = tickets.agg(
        F.min(F.to_date("created_at")).alias("first"), F.max(F.to_date("created_at")).alias("last")
    ).select(F.explode(F.sequence("first", "last")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per calendar day reaches this window, never one per ticket.
    daily = (
        calendar.join(opened, "day", "left")
        .join(closed, "day", "left")
        .na.fill(0, ["opened", "created", "closed"])
    )
    return daily.select(
        "day",
        F.sum(F.col("opened") - F.col("closed")).over(running).cast("bigint").alias("open_tickets"),
        F.col("created").cast("bigint").alias("created"),
    )


def percentiles_by(tickets: DataFrame, key: str, value: str, fractions: dict[str, float]) -> DataFrame:
    """Exact percentiles (linear interpolation at p(n-1)) of the non-NULL ``value`` per ``key``."""
    found = exact_quantiles(tickets, value, list(fractions.values()), [key])
    return found.select(key, *[F.get("quantiles", i).alias(n) for i, n in enumerate(fractions)], F.col("observed").alias("_n"))


def resolution_percentiles_by_priority(tickets: DataFrame) -> DataFrame:
    out = percentiles_by(tickets, "priority", "resolution_time_hrs", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.withColumnRenamed("_n", "resolved_ticket_count")


def approx_percentiles_by(
    tickets: DataFrame, key: str | None, value: str, fractions: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles (rank error about 1/accuracy) and the exact count of ``value``."""
    names = list(fractions)
    observed = tickets.filter(F.col(value).isNotNull())
    aggs = [
        F.percentile_approx(value, [fractions[n] for n in names], accuracy).alias("_p"),
        F.count(value).alias("_n"),
    ]
    agg = observed.groupBy(key).agg(*aggs) if key else observed.agg(*aggs)
    keys = [key] if key else []
    return agg.select(*keys, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)], F.col("_n"))


def approx_median_resolution_time(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    out = approx_percentiles_by(tickets, None, "resolution_time_hrs", {"median_resolution_time_hrs": 0.5}, accuracy)
    return out.withColumnRenamed("_n", "resolved_ticket_count")


def approx_resolution_percentiles_by_agent(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    out = approx_percentiles_by(tickets, "agent_id", "resolution_time_hrs", {"p50": 0.5, "p90": 0.9}, accuracy)
    return out.withColumnRenamed("_n", "resolved_ticket_count")


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)


_C = DEFAULT_CONFIG
_UNRESOLVED = f"status IN ({q(_C.unresolved_statuses)})"

DAILY_TICKET_VOLUME_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, category, count(*) AS tickets,
       count(*) FILTER (WHERE status = '{_C.resolved_status}') AS resolved,
       count(*) FILTER (WHERE {_UNRESOLVED}) AS unresolved
FROM ticket_store GROUP BY 1, 2"""

WEEKLY_RATING_TREND_SQL = f"""
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(customer_rating) AS rated_ticket_count,
       {mean("customer_rating", 4)} AS average_customer_rating,
       count(*) FILTER (WHERE customer_rating < {_C.low_rating_below}) AS low_ratings
FROM ticket_store WHERE customer_rating IS NOT NULL GROUP BY 1"""

AGENT_DAILY_SCORECARD_SQL = f"""
SELECT agent_id, CAST(created_at AS DATE) AS day, count(*) AS tickets,
       count(*) FILTER (WHERE status = '{_C.resolved_status}') AS resolved,
       count(*) FILTER (WHERE {_UNRESOLVED}) AS unresolved,
       {mean("response_time_hrs", 2)} AS average_response_time_hrs,
       {mean("customer_rating", 4)} AS average_customer_rating,
       count(*) FILTER (WHERE customer_rating < {_C.low_rating_below}) AS low_ratings
FROM ticket_store GROUP BY 1, 2"""

# Brute force: every day against every counted ticket, with the open interval tested directly.
BACKLOG_BY_DAY_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM range(
    (SELECT CAST(min(created_at) AS DATE) FROM ticket_store),
    (SELECT CAST(max(created_at) AS DATE) FROM ticket_store) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
counted AS (
  SELECT created_at,
         CASE WHEN status = '{_C.resolved_status}'
              THEN created_at + to_microseconds(CAST(round(resolution_time_hrs * 3600000000.0) AS BIGINT)) END AS closed_at
  FROM ticket_store
  WHERE {_UNRESOLVED} OR (status = '{_C.resolved_status}' AND resolution_time_hrs >= 0))
SELECT day,
       count(c.created_at) AS open_tickets,
       count(c.created_at) FILTER (WHERE CAST(c.created_at AS DATE) = day) AS created
FROM days LEFT JOIN counted c
  ON c.created_at < day + INTERVAL 1 DAY AND (c.closed_at IS NULL OR c.closed_at > day + INTERVAL 1 DAY)
GROUP BY day"""

RESOLUTION_PERCENTILES_BY_PRIORITY_SQL = """
SELECT priority, quantile_cont(resolution_time_hrs, 0.5) AS p50, quantile_cont(resolution_time_hrs, 0.9) AS p90,
       quantile_cont(resolution_time_hrs, 0.99) AS p99, count(resolution_time_hrs) AS resolved_ticket_count
FROM ticket_store WHERE resolution_time_hrs IS NOT NULL GROUP BY priority"""
