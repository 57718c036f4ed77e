"""The sixteen derived ticket columns: resolution state, priority, SLA age, rating and buckets.

All columns are computed in one projection, so the derivation stays inside one whole-stage
codegen span and never shuffles ticket rows.  Ages are measured against a reference time ``R``:
the caller's, else the largest ``created_at`` of the input as a scalar subquery.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, FEATURE_COLUMNS, REQUIRED_COLUMNS, TicketConfig
from ticketlens.operators.sql_common import FEATURED

_MICROS_PER_HOUR = 3_600_000_000.0


def reference_time(df: DataFrame, at: _dt.datetime | None = None) -> Column:
    """``R`` as a column: the given time, else the largest ``created_at`` of ``df``."""
    if at is not None:
        return F.lit(at.isoformat(" ")).cast("timestamp_ntz")  # as text, so no time zone shifts it
    return df.select(F.max("created_at")).scalar()


def bucket(col: Column, edges: tuple[float, ...], labels: tuple[str, ...]) -> Column:
    """Left-closed bins; values below the first edge (negatives too) get the first label; NULL stays NULL."""
    expr = F.when(col < edges[0], labels[0])
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(col < edge, label)
    return expr.when(col >= edges[-1], labels[-1])


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def ticket_features(
    df: DataFrame,
    at: _dt.datetime | None = None,
    config: TicketConfig = DEFAULT_CONFIG,
    ref: Column | None = None,
) -> DataFrame:
    """Append the sixteen features to typed ticket rows; other columns pass through."""
    r = ref if ref is not None else reference_time(df, at)
    status, priority = F.col("status"), F.col("priority")
    resolution, rating = F.col("resolution_time_hrs"), F.col("customer_rating")
    levels = F.create_map(*[x for name, level in config.priority_levels for x in (F.lit(name), F.lit(level))])

    age = F.timestamp_diff("MICROSECOND", F.col("created_at"), r) / F.lit(_MICROS_PER_HOUR)
    age = F.when(age < 0, F.lit(0.0)).otherwise(age)

    is_unresolved = _flag(status.isin(*config.unresolved_statuses))
    is_critical = _flag(priority == config.critical_priority)
    features = {
        "is_resolved": _flag(status == config.resolved_status),
        "is_unresolved": is_unresolved,
        "is_high_priority": _flag(priority.isin(*config.high_priorities)),
        "is_critical": is_critical,
        "priority_level": F.try_element_at(levels, priority).cast("int"),
        "response_time_bucket": bucket(F.col("response_time_hrs"), config.response_edges, config.response_labels),
        "resolution_time_bucket": bucket(resolution, config.resolution_edges, config.resolution_labels),
        "ticket_age_hours": age,
        "unresolved_age_hours": F.when(is_unresolved, age),
        "is_unresolved_over_24h": _flag(is_unresolved & (age > config.sla_hours)),
        "is_critical_unresolved": is_critical & is_unresolved,
        "has_customer_rating": rating.isNotNull(),
        "low_customer_rating": _flag(rating < config.low_rating_below),
        "has_resolution_time": resolution.isNotNull(),
        "long_resolution": _flag(resolution > config.long_resolution_hours),
        "priority_category": F.concat(priority, F.lit("_"), F.col("category")),
    }
    return df.withColumns(features)


def featured_tickets(df: DataFrame, at: _dt.datetime | None = None, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 26 stored columns, in stored order."""
    return ticket_features(df, at, config).select(*REQUIRED_COLUMNS, *FEATURE_COLUMNS)


# Oracle SQL (DuckDB test oracle): the 26 stored columns of every ticket.
TICKET_FEATURES_SQL = FEATURED
