"""Counts, averages and scorecards over stored tickets.

Each metric is one hash aggregation: partial aggregates are built in every map task and only one
row per group crosses the shuffle, so a hot agent (a shared triage queue) costs no more than any
other.  Averages skip NULLs and are exact decimal means rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, TicketConfig
from ticketlens.functions.quantiles import exact_quantiles
from ticketlens.functions.rounding import mean_half_away, round_binary
from ticketlens.operators.sql_common import FEATURED, fixed, mean, q


def is_unresolved(config: TicketConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.col("status").isin(*config.unresolved_statuses), F.lit(False))


def is_resolved(config: TicketConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(F.col("status") == config.resolved_status, F.lit(False))


def total_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.agg(F.count(F.lit(1)).alias("total_tickets"))


def count_by(tickets: DataFrame, key: str) -> DataFrame:
    """Tickets per distinct value of ``key``: columns ``key, count``."""
    return tickets.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def count_by_agent(tickets: DataFrame) -> DataFrame:
    return count_by(tickets, "agent_id")


def unresolved_by(tickets: DataFrame, key: str, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open or Escalated tickets per value of ``key``; values with none are left out."""
    return count_by(tickets.filter(is_unresolved(config)), key)


def unresolved_by_agent(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    return unresolved_by(tickets, "agent_id", config)


def mean_by(tickets: DataFrame, key: str, value: str, digits: int, mean_name: str, count_name: str) -> DataFrame:
    """Rounded mean and count of the non-NULL ``value`` per ``key``; groups without values are left out."""
    return (
        tickets.filter(F.col(value).isNotNull())
        .groupBy(key)
        .agg(mean_half_away(F.col(value), digits).alias(mean_name), F.count(value).alias(count_name))
    )


def response_time_by_agent(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "agent_id", "response_time_hrs", 2, "average_response_time_hrs", "observed_count")


def resolution_time_by_agent(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "agent_id", "resolution_time_hrs", 2, "average_resolution_time_hrs", "resolved_ticket_count")


def rating_by_agent(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "agent_id", "customer_rating", 4, "average_rating", "rated_ticket_count")


def lowest_rated_agent(tickets: DataFrame) -> DataFrame:
    """The agent with the lowest rounded average rating, ties by agent id; empty when nothing is rated."""
    return rating_by_agent(tickets).orderBy("average_rating", "agent_id").limit(1)


def agent_performance(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Scorecard per agent; every agent is kept, averages are NULL where nothing is observed."""
    return tickets.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.count_if(is_resolved(config)).alias("resolved_tickets"),
        F.count_if(is_unresolved(config)).alias("unresolved_tickets"),
        mean_half_away(F.col("response_time_hrs"), 2).alias("average_response_time"),
        mean_half_away(F.col("resolution_time_hrs"), 2).alias("average_resolution_time"),
        mean_half_away(F.col("customer_rating"), 4).alias("average_customer_rating"),
        F.count("customer_rating").alias("rated_ticket_count"),
    )


def critical_not_resolved_count(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Critical tickets whose status is anything but Resolved (unknown statuses included)."""
    cond = (F.col("priority") == config.critical_priority) & ~F.col("status").eqNullSafe(config.resolved_status)
    return tickets.agg(F.count_if(cond).alias("count"))


def priority_category_matrix(featured: DataFrame) -> DataFrame:
    """Volume, backlog and mean resolution time per priority-category pair."""
    return featured.groupBy("priority_category").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if("is_unresolved").alias("unresolved"),
        mean_half_away(F.col("resolution_time_hrs"), 2).alias("average_resolution_time_hrs"),
        F.count("resolution_time_hrs").alias("resolved_ticket_count"),
    )


def response_bucket_distribution(featured: DataFrame) -> DataFrame:
    """Tickets per response-time bucket and per resolution-time bucket, in one scan."""
    kinds = F.array(
        F.struct(F.lit("response").alias("kind"), F.col("response_time_bucket").alias("bucket")),
        F.struct(F.lit("resolution").alias("kind"), F.col("resolution_time_bucket").alias("bucket")),
    )
    return (
        featured.select(F.inline(kinds))
        .filter(F.col("bucket").isNotNull())
        .groupBy("kind", "bucket")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def backlog_age_by_priority(featured: DataFrame) -> DataFrame:
    """Per priority with unresolved tickets: count, over-SLA count, oldest and mean unresolved age.

    The mean is taken from the exact sum of ages in microseconds, so it does not depend on the
    order in which partitions are added up.
    """
    micros = F.round(F.col("unresolved_age_hours") * F.lit(3_600_000_000.0)).cast("decimal(38,0)")
    return (
        featured.filter("is_unresolved")
        .groupBy("priority")
        .agg(
            F.count(F.lit(1)).alias("unresolved"),
            F.count_if("is_unresolved_over_24h").alias("over_24h"),
            F.max("unresolved_age_hours").alias("max_age_hours"),
            (F.sum(micros).cast("double") / F.count(F.lit(1)) / F.lit(3_600_000_000.0)).alias("avg_age_hours"),
        )
    )


def agent_status_cube(tickets: DataFrame) -> DataFrame:
    """Ticket counts for every subset of (agent, priority, status), with a grand total even when empty."""
    keys = ["agent_id", "priority", "status"]
    partial = (
        tickets.cube(*keys)
        .agg(F.count(F.lit(1)).alias("tickets"), F.grouping_id().alias("_gid"))
        .filter(F.col("_gid") != 7)
        .drop("_gid")
    )
    total = tickets.agg(F.count(F.lit(1)).alias("tickets")).select(
        *[F.lit(None).cast("string").alias(k) for k in keys], "tickets"
    )
    return partial.unionByName(total)


# ---------------------------------------------------------------- single metrics
# Each is one aggregation; the composite reports compute several of them in one pass.


def count_by_status(tickets: DataFrame) -> DataFrame:
    return count_by(tickets, "status")


def count_by_priority(tickets: DataFrame) -> DataFrame:
    return count_by(tickets, "priority")


def count_by_category(tickets: DataFrame) -> DataFrame:
    return count_by(tickets, "category")


def _count_where(tickets: DataFrame, cond: Column) -> DataFrame:
    return tickets.agg(F.count_if(cond).alias("count"))


def unresolved_count(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Open or Escalated tickets."""
    return _count_where(tickets, is_unresolved(config))


def unresolved_by_priority(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    return unresolved_by(tickets, "priority", config)


def unresolved_by_category(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    return unresolved_by(tickets, "category", config)


def critical_unresolved_count(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Critical tickets that are Open or Escalated (an unknown status does not count)."""
    return _count_where(tickets, is_unresolved(config) & (F.col("priority") == config.critical_priority))


def high_priority_unresolved_count(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """High or Critical tickets that are Open or Escalated, of any age."""
    return _count_where(tickets, is_unresolved(config) & F.col("priority").isin(*config.high_priorities))


def unresolved_over_24h_count(featured: DataFrame) -> DataFrame:
    return _count_where(featured, F.col("is_unresolved_over_24h"))


def overall_mean(tickets: DataFrame, value: str, digits: int, mean_name: str, count_name: str) -> DataFrame:
    """Rounded mean and count of the non-NULL ``value``; ``(NULL, 0)`` when nothing is observed."""
    return tickets.agg(mean_half_away(F.col(value), digits).alias(mean_name), F.count(value).alias(count_name))


def overall_median(tickets: DataFrame, value: str, median_name: str, count_name: str) -> DataFrame:
    """Exact interpolated median, rounded to 2 decimals by its binary value, and the count."""
    found = exact_quantiles(tickets, value, [0.5])
    return found.select(round_binary(F.get("quantiles", 0), 2).alias(median_name), F.col("observed").alias(count_name))


def avg_response_time(tickets: DataFrame) -> DataFrame:
    return overall_mean(tickets, "response_time_hrs", 2, "average_response_time_hrs", "observed_count")


def median_response_time(tickets: DataFrame) -> DataFrame:
    return overall_median(tickets, "response_time_hrs", "median_response_time_hrs", "observed_count")


def response_time_by_priority(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "priority", "response_time_hrs", 2, "average_response_time_hrs", "observed_count")


def response_time_by_category(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "category", "response_time_hrs", 2, "average_response_time_hrs", "observed_count")


def avg_resolution_time(tickets: DataFrame) -> DataFrame:
    return overall_mean(tickets, "resolution_time_hrs", 2, "average_resolution_time_hrs", "resolved_ticket_count")


def median_resolution_time(tickets: DataFrame) -> DataFrame:
    return overall_median(tickets, "resolution_time_hrs", "median_resolution_time_hrs", "resolved_ticket_count")


def resolution_time_by_priority(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "priority", "resolution_time_hrs", 2, "average_resolution_time_hrs", "resolved_ticket_count")


def resolution_time_by_category(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "category", "resolution_time_hrs", 2, "average_resolution_time_hrs", "resolved_ticket_count")


def avg_rating(tickets: DataFrame) -> DataFrame:
    return overall_mean(tickets, "customer_rating", 4, "average_customer_rating", "rated_ticket_count")


def rating_distribution(tickets: DataFrame) -> DataFrame:
    """Rated tickets per rating rounded half away from zero to a whole number; no clamping or filling."""
    rating = F.col("customer_rating")
    return (
        tickets.filter(rating.isNotNull())
        .groupBy(F.round(rating, 0).cast("bigint").alias("rating"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def rating_by_priority(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "priority", "customer_rating", 4, "average_rating", "rated_ticket_count")


def rating_by_category(tickets: DataFrame) -> DataFrame:
    return mean_by(tickets, "category", "customer_rating", 4, "average_rating", "rated_ticket_count")


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)


_C = DEFAULT_CONFIG
_UNRESOLVED = f"status IN ({q(_C.unresolved_statuses)})"

COUNT_BY_AGENT_SQL = "SELECT agent_id, count(*) AS count FROM ticket_store GROUP BY agent_id"

UNRESOLVED_BY_AGENT_SQL = f"SELECT agent_id, count(*) AS count FROM ticket_store WHERE {_UNRESOLVED} GROUP BY agent_id"

RESPONSE_TIME_BY_AGENT_SQL = f"""
SELECT agent_id, {mean("response_time_hrs", 2)} AS average_response_time_hrs, count(response_time_hrs) AS observed_count
FROM ticket_store WHERE response_time_hrs IS NOT NULL GROUP BY agent_id"""

RESOLUTION_TIME_BY_AGENT_SQL = f"""
SELECT agent_id, {mean("resolution_time_hrs", 2)} AS average_resolution_time_hrs,
       count(resolution_time_hrs) AS resolved_ticket_count
FROM ticket_store WHERE resolution_time_hrs IS NOT NULL GROUP BY agent_id"""

RATING_BY_AGENT_SQL = f"""
SELECT agent_id, {mean("customer_rating", 4)} AS average_rating, count(customer_rating) AS rated_ticket_count
FROM ticket_store WHERE customer_rating IS NOT NULL GROUP BY agent_id"""

LOWEST_RATED_AGENT_SQL = f"SELECT * FROM ({RATING_BY_AGENT_SQL}) ORDER BY average_rating, agent_id LIMIT 1"

AGENT_PERFORMANCE_SQL = f"""
SELECT agent_id, count(*) AS total_tickets,
       count(*) FILTER (WHERE status = '{_C.resolved_status}') AS resolved_tickets,
       count(*) FILTER (WHERE {_UNRESOLVED}) AS unresolved_tickets,
       {mean("response_time_hrs", 2)} AS average_response_time,
       {mean("resolution_time_hrs", 2)} AS average_resolution_time,
       {mean("customer_rating", 4)} AS average_customer_rating,
       count(customer_rating) AS rated_ticket_count
FROM ticket_store GROUP BY agent_id"""

CRITICAL_NOT_RESOLVED_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE priority = '{_C.critical_priority}' AND status IS DISTINCT FROM '{_C.resolved_status}') AS count
FROM ticket_store"""

AGENT_STATUS_CUBE_SQL = """
SELECT agent_id, priority, status, count(*) AS tickets FROM ticket_store GROUP BY CUBE (agent_id, priority, status)"""

PRIORITY_CATEGORY_MATRIX_SQL = f"""
SELECT priority_category, count(*) AS tickets, count(*) FILTER (WHERE is_unresolved) AS unresolved,
       {mean("resolution_time_hrs", 2)} AS average_resolution_time_hrs,
       count(resolution_time_hrs) AS resolved_ticket_count
FROM ({FEATURED}) GROUP BY priority_category"""

RESPONSE_BUCKET_DISTRIBUTION_SQL = f"""
SELECT 'response' AS kind, response_time_bucket AS bucket, count(*) AS tickets FROM ({FEATURED})
WHERE response_time_bucket IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'resolution', resolution_time_bucket, count(*) FROM ({FEATURED})
WHERE resolution_time_bucket IS NOT NULL GROUP BY 2"""

BACKLOG_AGE_BY_PRIORITY_SQL = f"""
SELECT priority, count(*) AS unresolved, count(*) FILTER (WHERE is_unresolved_over_24h) AS over_24h,
       max(unresolved_age_hours) AS max_age_hours,
       CAST(sum(CAST(round(unresolved_age_hours * 3600000000.0) AS HUGEINT)) AS DOUBLE) / count(*) / 3600000000.0 AS avg_age_hours
FROM ({FEATURED}) WHERE is_unresolved GROUP BY priority"""


def _count_by_sql(key: str) -> str:
    return f"SELECT {key}, count(*) AS count FROM ticket_store GROUP BY {key}"


def _mean_by_sql(key: str, value: str, digits: int, mean_name: str, count_name: str) -> str:
    return f"""SELECT {key}, {mean(value, digits)} AS {mean_name}, count({value}) AS {count_name}
FROM ticket_store WHERE {value} IS NOT NULL GROUP BY {key}"""


def _overall_sql(value: str, digits: int, mean_name: str, count_name: str) -> str:
    return f"SELECT {mean(value, digits)} AS {mean_name}, count({value}) AS {count_name} FROM ticket_store"


def _median_sql(value: str, median_name: str, count_name: str) -> str:
    return f"SELECT {fixed(f'quantile_cont({value}, 0.5)', 2)} AS {median_name}, count({value}) AS {count_name} FROM ticket_store"


TOTAL_TICKETS_SQL = "SELECT count(*) AS total_tickets FROM ticket_store"
COUNT_BY_STATUS_SQL = _count_by_sql("status")
COUNT_BY_PRIORITY_SQL = _count_by_sql("priority")
COUNT_BY_CATEGORY_SQL = _count_by_sql("category")
UNRESOLVED_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {_UNRESOLVED}) AS count FROM ticket_store"
UNRESOLVED_BY_PRIORITY_SQL = f"SELECT priority, count(*) AS count FROM ticket_store WHERE {_UNRESOLVED} GROUP BY priority"
UNRESOLVED_BY_CATEGORY_SQL = f"SELECT category, count(*) AS count FROM ticket_store WHERE {_UNRESOLVED} GROUP BY category"
CRITICAL_UNRESOLVED_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {_UNRESOLVED} AND priority = '{_C.critical_priority}') AS count FROM ticket_store"""
HIGH_PRIORITY_UNRESOLVED_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {_UNRESOLVED} AND priority IN ({q(_C.high_priorities)})) AS count FROM ticket_store"""
UNRESOLVED_OVER_24H_COUNT_SQL = f"SELECT count(*) FILTER (WHERE is_unresolved_over_24h) AS count FROM ({FEATURED})"
AVG_RESPONSE_TIME_SQL = _overall_sql("response_time_hrs", 2, "average_response_time_hrs", "observed_count")
MEDIAN_RESPONSE_TIME_SQL = _median_sql("response_time_hrs", "median_response_time_hrs", "observed_count")
RESPONSE_TIME_BY_PRIORITY_SQL = _mean_by_sql("priority", "response_time_hrs", 2, "average_response_time_hrs", "observed_count")
RESPONSE_TIME_BY_CATEGORY_SQL = _mean_by_sql("category", "response_time_hrs", 2, "average_response_time_hrs", "observed_count")
AVG_RESOLUTION_TIME_SQL = _overall_sql("resolution_time_hrs", 2, "average_resolution_time_hrs", "resolved_ticket_count")
MEDIAN_RESOLUTION_TIME_SQL = _median_sql("resolution_time_hrs", "median_resolution_time_hrs", "resolved_ticket_count")
RESOLUTION_TIME_BY_PRIORITY_SQL = _mean_by_sql(
    "priority", "resolution_time_hrs", 2, "average_resolution_time_hrs", "resolved_ticket_count"
)
RESOLUTION_TIME_BY_CATEGORY_SQL = _mean_by_sql(
    "category", "resolution_time_hrs", 2, "average_resolution_time_hrs", "resolved_ticket_count"
)
AVG_RATING_SQL = _overall_sql("customer_rating", 4, "average_customer_rating", "rated_ticket_count")
RATING_DISTRIBUTION_SQL = """
SELECT CAST(round(customer_rating) AS BIGINT) AS rating, count(*) AS count
FROM ticket_store WHERE customer_rating IS NOT NULL GROUP BY 1"""
RATING_BY_PRIORITY_SQL = _mean_by_sql("priority", "customer_rating", 4, "average_rating", "rated_ticket_count")
RATING_BY_CATEGORY_SQL = _mean_by_sql("category", "customer_rating", 4, "average_rating", "rated_ticket_count")
