"""Composite reports as flat ``(section, group_value, metric, value)`` rows.

A report's grouped sections are computed together with ``GROUPING SETS`` (one scan, one
shuffle of partial aggregates), and its ungrouped section with a global aggregate, which
always yields one row, so an empty table still reports zero counts and NULL averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, TicketConfig
from ticketlens.functions.quantiles import exact_quantiles
from ticketlens.functions.rounding import mean_half_away, round_binary
from ticketlens.operators.metrics import LOWEST_RATED_AGENT_SQL, lowest_rated_agent
from ticketlens.operators.sql_common import FEATURED, fixed, mean, q

REPORT_COLUMNS = ("section", "group_value", "metric", "value")


def _row(section: str, group_value: Column, metric: str, value: Column) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        group_value.cast("string").alias("group_value"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
    )


def ungrouped_section(df: DataFrame, section: str, metrics: Sequence[tuple[str, Column]]) -> DataFrame:
    """One global aggregate, melted to one row per metric with a NULL group."""
    agg = df.agg(*[expr.alias(name) for name, expr in metrics])
    rows = F.array(*[_row(section, F.lit(None), name, F.col(name)) for name, _ in metrics])
    return agg.select(F.inline(rows))


def grouped_sections(
    df: DataFrame,
    sections: Sequence[tuple[str, str]],
    metrics: Sequence[tuple[str, Column]],
) -> DataFrame:
    """Several single-key breakdowns in one grouping-sets aggregation.

    ``sections`` pairs a section name with its key column; every section gets every metric.
    """
    keys = [key for _, key in sections]
    width = len(keys)
    agg = df.groupingSets([[F.col(k)] for k in keys], *keys).agg(
        *[expr.alias(name) for name, expr in metrics], F.grouping_id().alias("_gid")
    )
    section_of = F.lit(None).cast("string")
    group_of = F.lit(None).cast("string")
    for i, (section, key) in enumerate(sections):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        section_of = F.when(F.col("_gid") == gid, F.lit(section)).otherwise(section_of)
        group_of = F.when(F.col("_gid") == gid, F.col(key).cast("string")).otherwise(group_of)
    rows = F.array(*[_row("", F.lit(None), name, F.col(name)) for name, _ in metrics])
    return (
        agg.withColumn("_section", section_of)
        .withColumn("_group", group_of)
        .select("_section", "_group", F.inline(rows))
        .select(F.col("_section").alias("section"), F.col("_group").alias("group_value"), "metric", "value")
    )


def ticket_summary(tickets: DataFrame) -> DataFrame:
    """Total, counts by status, priority and category, and the three averages."""
    overall = [
        ("total", [("total_tickets", F.count(F.lit(1)))]),
        (
            "response_time",
            [
                ("average_response_time_hrs", mean_half_away(F.col("response_time_hrs"), 2)),
                ("observed_count", F.count("response_time_hrs")),
            ],
        ),
        (
            "resolution_time",
            [
                ("average_resolution_time_hrs", mean_half_away(F.col("resolution_time_hrs"), 2)),
                ("resolved_ticket_count", F.count("resolution_time_hrs")),
            ],
        ),
        (
            "customer_rating",
            [
                ("average_customer_rating", mean_half_away(F.col("customer_rating"), 4)),
                ("rated_ticket_count", F.count("customer_rating")),
            ],
        ),
    ]
    flat = [(f"{section}.{name}", expr) for section, metrics in overall for name, expr in metrics]
    agg = tickets.agg(*[expr.alias(name) for name, expr in flat])
    rows = F.array(
        *[_row(section, F.lit(None), name, F.col(f"`{section}.{name}`")) for section, metrics in overall for name, _ in metrics]
    )
    totals = agg.select(F.inline(rows))
    by = grouped_sections(
        tickets,
        [("by_status", "status"), ("by_priority", "priority"), ("by_category", "category")],
        [("count", F.count(F.lit(1)))],
    )
    return totals.unionByName(by)


def dashboard_summary(featured: DataFrame) -> DataFrame:
    """The ticket summary plus headline backlog counts; unknown statuses count as resolved here."""
    headline = featured.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_unresolved").alias("unresolved"),
        F.count_if("is_critical_unresolved").alias("critical"),
    ).select(
        F.inline(
            F.array(
                _row("headline", F.lit(None), "unresolved_tickets", F.col("unresolved")),
                _row("headline", F.lit(None), "critical_unresolved", F.col("critical")),
                _row("headline", F.lit(None), "resolved_tickets", F.col("total") - F.col("unresolved")),
            )
        )
    )
    return ticket_summary(featured).unionByName(headline)


def unresolved_analysis(featured: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Backlog totals and its split by priority and category."""
    totals = ungrouped_section(
        featured,
        "totals",
        [
            ("total_unresolved", F.count_if("is_unresolved")),
            ("critical_unresolved", F.count_if("is_critical_unresolved")),
            (
                "high_priority_unresolved",
                F.count_if(F.col("is_unresolved") & F.col("priority").isin(*config.high_priorities)),
            ),
            ("unresolved_older_than_24h", F.count_if("is_unresolved_over_24h")),
        ],
    )
    by = grouped_sections(
        featured.filter("is_unresolved"),
        [("unresolved_by_priority", "priority"), ("unresolved_by_category", "category")],
        [("count", F.count(F.lit(1)))],
    )
    return totals.unionByName(by)


def _duration_analysis(tickets: DataFrame, value: str, kind: str, count_name: str) -> DataFrame:
    observed = tickets.filter(F.col(value).isNotNull())
    median = exact_quantiles(observed, value, [0.5]).select(F.get("quantiles", 0).alias("_median"))  # one row
    overall = ungrouped_section(
        observed.crossJoin(F.broadcast(median)),
        "overall",
        [
            (f"overall_average_{kind}_time_hrs", mean_half_away(F.col(value), 2)),
            (f"overall_median_{kind}_time_hrs", round_binary(F.max("_median"), 2)),
            (count_name, F.count(value)),
        ],
    )
    by = grouped_sections(
        observed,
        [(f"{kind}_time_by_priority", "priority"), (f"{kind}_time_by_category", "category")],
        [(f"average_{kind}_time_hrs", mean_half_away(F.col(value), 2)), (count_name, F.count(value))],
    )
    return overall.unionByName(by)


def resolution_time_analysis(tickets: DataFrame) -> DataFrame:
    """Overall mean and exact median of resolution times, and means by priority and category."""
    return _duration_analysis(tickets, "resolution_time_hrs", "resolution", "resolved_ticket_count")


def response_time_analysis(tickets: DataFrame) -> DataFrame:
    """Overall mean and exact median of first-response times, and means by priority and category."""
    return _duration_analysis(tickets, "response_time_hrs", "response", "observed_count")


def rating_analysis(tickets: DataFrame) -> DataFrame:
    """Average, distribution, averages by category and priority, and the lowest-rated agent."""
    rated = tickets.filter(F.col("customer_rating").isNotNull())
    overall = ungrouped_section(
        rated,
        "overall",
        [
            ("average_customer_rating", mean_half_away(F.col("customer_rating"), 4)),
            ("rated_ticket_count", F.count("customer_rating")),
        ],
    )
    stars = rated.withColumn("_stars", F.round("customer_rating", 0).cast("bigint").cast("string"))
    distribution = grouped_sections(stars, [("rating_distribution", "_stars")], [("count", F.count(F.lit(1)))])
    by = grouped_sections(
        rated,
        [("rating_by_category", "category"), ("rating_by_priority", "priority")],
        [("average_rating", mean_half_away(F.col("customer_rating"), 4)), ("rated_ticket_count", F.count("customer_rating"))],
    )
    lowest = lowest_rated_agent(rated).select(
        F.inline(
            F.array(
                _row("lowest_average_rating_agent", F.col("agent_id"), "average_rating", F.col("average_rating")),
                _row("lowest_average_rating_agent", F.col("agent_id"), "rated_ticket_count", F.col("rated_ticket_count")),
            )
        )
    )
    return overall.unionByName(distribution).unionByName(by).unionByName(lowest)


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)


def _sql(section: str, group: str | None, metric: str, value: str, source: str, tail: str = "") -> str:
    g = "CAST(NULL AS VARCHAR)" if group is None else f"CAST({group} AS VARCHAR)"
    return f"SELECT '{section}' AS section, {g} AS group_value, '{metric}' AS metric, CAST({value} AS DOUBLE) AS value FROM ({source}) {tail}"


def _union(*parts: str) -> str:
    return "\nUNION ALL\n".join(parts)


_STORE = "SELECT * FROM ticket_store"


def _by(section: str, key: str, metric: str, value: str, source: str, where: str = "") -> str:
    return _sql(section, key, metric, value, source, f"{where} GROUP BY {key}")


TICKET_SUMMARY_SQL = _union(
    _sql("total", None, "total_tickets", "count(*)", _STORE),
    _by("by_status", "status", "count", "count(*)", _STORE),
    _by("by_priority", "priority", "count", "count(*)", _STORE),
    _by("by_category", "category", "count", "count(*)", _STORE),
    _sql("response_time", None, "average_response_time_hrs", mean("response_time_hrs", 2), _STORE),
    _sql("response_time", None, "observed_count", "count(response_time_hrs)", _STORE),
    _sql("resolution_time", None, "average_resolution_time_hrs", mean("resolution_time_hrs", 2), _STORE),
    _sql("resolution_time", None, "resolved_ticket_count", "count(resolution_time_hrs)", _STORE),
    _sql("customer_rating", None, "average_customer_rating", mean("customer_rating", 4), _STORE),
    _sql("customer_rating", None, "rated_ticket_count", "count(customer_rating)", _STORE),
)

DASHBOARD_SUMMARY_SQL = _union(
    TICKET_SUMMARY_SQL,
    _sql("headline", None, "unresolved_tickets", "count(*) FILTER (WHERE is_unresolved)", FEATURED),
    _sql("headline", None, "critical_unresolved", "count(*) FILTER (WHERE is_critical_unresolved)", FEATURED),
    _sql("headline", None, "resolved_tickets", "count(*) - count(*) FILTER (WHERE is_unresolved)", FEATURED),
)

_HIGH = f"priority IN ({q(DEFAULT_CONFIG.high_priorities)})"

UNRESOLVED_ANALYSIS_SQL = _union(
    _sql("totals", None, "total_unresolved", "count(*) FILTER (WHERE is_unresolved)", FEATURED),
    _sql("totals", None, "critical_unresolved", "count(*) FILTER (WHERE is_critical_unresolved)", FEATURED),
    _sql("totals", None, "high_priority_unresolved", f"count(*) FILTER (WHERE is_unresolved AND {_HIGH})", FEATURED),
    _sql("totals", None, "unresolved_older_than_24h", "count(*) FILTER (WHERE is_unresolved_over_24h)", FEATURED),
    _by("unresolved_by_priority", "priority", "count", "count(*)", FEATURED, "WHERE is_unresolved"),
    _by("unresolved_by_category", "category", "count", "count(*)", FEATURED, "WHERE is_unresolved"),
)


def _duration_sql(x: str, kind: str, count_name: str) -> str:
    src = f"SELECT * FROM ticket_store WHERE {x} IS NOT NULL"
    avg_name = f"average_{kind}_time_hrs"
    return _union(
        _sql("overall", None, f"overall_average_{kind}_time_hrs", mean(x, 2), src),
        _sql("overall", None, f"overall_median_{kind}_time_hrs", fixed(f"quantile_cont({x}, 0.5)", 2), src),
        _sql("overall", None, count_name, f"count({x})", src),
        _by(f"{kind}_time_by_priority", "priority", avg_name, mean(x, 2), src),
        _by(f"{kind}_time_by_priority", "priority", count_name, f"count({x})", src),
        _by(f"{kind}_time_by_category", "category", avg_name, mean(x, 2), src),
        _by(f"{kind}_time_by_category", "category", count_name, f"count({x})", src),
    )


RESOLUTION_TIME_ANALYSIS_SQL = _duration_sql("resolution_time_hrs", "resolution", "resolved_ticket_count")
RESPONSE_TIME_ANALYSIS_SQL = _duration_sql("response_time_hrs", "response", "observed_count")

_RATED = "SELECT * FROM ticket_store WHERE customer_rating IS NOT NULL"

RATING_ANALYSIS_SQL = _union(
    _sql("overall", None, "average_customer_rating", mean("customer_rating", 4), _RATED),
    _sql("overall", None, "rated_ticket_count", "count(customer_rating)", _RATED),
    _sql("rating_distribution", "CAST(round(customer_rating) AS BIGINT)", "count", "count(*)", _RATED,
         "GROUP BY CAST(round(customer_rating) AS BIGINT)"),
    _by("rating_by_category", "category", "average_rating", mean("customer_rating", 4), _RATED),
    _by("rating_by_category", "category", "rated_ticket_count", "count(customer_rating)", _RATED),
    _by("rating_by_priority", "priority", "average_rating", mean("customer_rating", 4), _RATED),
    _by("rating_by_priority", "priority", "rated_ticket_count", "count(customer_rating)", _RATED),
    _sql("lowest_average_rating_agent", "agent_id", "average_rating", "average_rating", LOWEST_RATED_AGENT_SQL),
    _sql("lowest_average_rating_agent", "agent_id", "rated_ticket_count", "rated_ticket_count", LOWEST_RATED_AGENT_SQL),
)
