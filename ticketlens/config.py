"""Domains, bins and thresholds of the help-desk model.

Every operator takes a :class:`TicketConfig` so a team can override a domain or a
threshold without touching code.  The defaults are the help desk's own rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten columns every export must carry, in the stored table's order.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "ticket_id",
    "created_at",
    "category",
    "priority",
    "status",
    "response_time_hrs",
    "resolution_time_hrs",
    "agent_id",
    "customer_rating",
    "issue_summary",
)

# Optional export column that passes through parsing and cleaning but is never stored.
EXTRA_COLUMNS: tuple[str, ...] = ("channel",)

# Text columns of a parsed export line (whitespace normalisation applies to these).
STRING_COLUMNS: tuple[str, ...] = (
    "ticket_id",
    "category",
    "priority",
    "status",
    "agent_id",
    "issue_summary",
    "channel",
)

# Parsed columns and their types.
TIMESTAMP_COLUMNS: tuple[str, ...] = ("created_at",)
NUMERIC_COLUMNS: tuple[str, ...] = ("response_time_hrs", "resolution_time_hrs", "customer_rating")

# The sixteen derived columns, in stored order.
FEATURE_COLUMNS: tuple[str, ...] = (
    "is_resolved",
    "is_unresolved",
    "is_high_priority",
    "is_critical",
    "priority_level",
    "response_time_bucket",
    "resolution_time_bucket",
    "ticket_age_hours",
    "unresolved_age_hours",
    "is_unresolved_over_24h",
    "is_critical_unresolved",
    "has_customer_rating",
    "low_customer_rating",
    "has_resolution_time",
    "long_resolution",
    "priority_category",
)

STORED_COLUMNS: tuple[str, ...] = REQUIRED_COLUMNS + FEATURE_COLUMNS


@dataclass(frozen=True)
class TicketConfig:
    """Business rules of the help desk."""

    # Canonical values; matching is case-sensitive after cleaning.
    categories: tuple[str, ...] = ("General", "Billing", "Technical")
    priorities: tuple[str, ...] = ("Low", "Medium", "High", "Critical")
    statuses: tuple[str, ...] = ("Resolved", "Open", "Escalated")
    resolved_status: str = "Resolved"
    unresolved_statuses: tuple[str, ...] = ("Open", "Escalated")
    high_priorities: tuple[str, ...] = ("High", "Critical")
    critical_priority: str = "Critical"
    # Priority levels, Low to Critical.
    priority_levels: tuple[tuple[str, int], ...] = (("Low", 1), ("Medium", 2), ("High", 3), ("Critical", 4))
    # Left-closed bucket edges (hours) and their labels.
    response_edges: tuple[float, ...] = (1.0, 4.0, 12.0, 24.0)
    response_labels: tuple[str, ...] = ("<1h", "1-4h", "4-12h", "12-24h", ">24h")
    resolution_edges: tuple[float, ...] = (4.0, 12.0, 24.0, 48.0)
    resolution_labels: tuple[str, ...] = ("<4h", "4-12h", "12-24h", "24-48h", ">48h")
    # SLA and rule thresholds.
    sla_hours: float = 24.0
    long_resolution_hours: float = 48.0
    low_rating_below: float = 3.0
    rating_min: float = 1.0
    rating_max: float = 5.0
    iqr_factor: float = 1.5
    iqr_min_sample: int = 4
    required_columns: tuple[str, ...] = field(default=REQUIRED_COLUMNS)

    @property
    def canonical_values(self) -> dict[str, tuple[str, ...]]:
        return {"category": self.categories, "priority": self.priorities, "status": self.statuses}


DEFAULT_CONFIG = TicketConfig()
