"""Ticket lookup, filtered search with paging, and the oldest-backlog lists.

Searches are built as ``Column`` expressions straight from a filter dictionary: values are
always literals, so a filter value can never become code.  Sorted pages always end with
``ticket_id`` as a tie-break, and a bounded ``orderBy().limit()`` plans as a per-partition
top-k (``TakeOrderedAndProject``) instead of a global sort.  A page can start after a given row, which
costs the same for every page; an offset has to sort all rows that it skips.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketlens.config import DEFAULT_CONFIG, STORED_COLUMNS, TicketConfig
from ticketlens.operators.sql_common import FEATURED, q

OPERATORS = ("eq", "ne", "gt", "gte", "lt", "lte", "like", "in", "isnull")

TRUTH_VALUES = {"1": True, "true": True, "t": True, "yes": True, "0": False, "false": False, "f": False, "no": False}

BACKLOG_COLUMNS = (
    "ticket_id",
    "priority",
    "status",
    "created_at",
    "ticket_age_hours",
    "unresolved_age_hours",
    "agent_id",
    "issue_summary",
)


def limited(df: DataFrame, limit: int | None) -> DataFrame:
    """A negative or missing limit means no limit."""
    return df if limit is None or limit < 0 else df.limit(limit)


def tickets_where(featured: DataFrame, column: str, value: Any, limit: int | None = 100) -> DataFrame:
    """Tickets whose ``column`` equals ``value`` exactly, by ticket id; NULL matches nothing."""
    if value is None:
        return featured.limit(0)
    return limited(featured.filter(F.col(column) == F.lit(value)).orderBy("ticket_id"), limit)


def ticket_by_id(featured: DataFrame, ticket_id: str | None) -> DataFrame:
    if ticket_id is None:
        return featured.limit(0)
    return featured.filter(F.col("ticket_id") == F.lit(ticket_id)).limit(1)


def backlog_over_sla(
    featured: DataFrame,
    priorities: Iterable[str] | None = None,
    limit: int | None = 100,
    columns: Sequence[str] = BACKLOG_COLUMNS,
    config: TicketConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Unresolved tickets older than the SLA, oldest first, optionally of some priorities."""
    cond = F.col("is_unresolved") & (F.col("ticket_age_hours") > config.sla_hours)
    if priorities is not None:
        cond = cond & F.col("priority").isin(*priorities)
    ordered = featured.filter(cond).orderBy(F.col("ticket_age_hours").desc(), F.col("ticket_id").asc())
    return limited(ordered, limit).select(*columns)


class SearchError(ValueError):
    """Raised for an unknown column, operator or sort key."""


def _literal(value: Any, dtype: T.DataType) -> Column:
    """A literal to compare with a column of type ``dtype``.

    Numbers keep their fractions beside whole-number columns, and times keep their clock reading in
    every time zone.  Text that is no number, time or truth value becomes null, which matches nothing.
    """
    if isinstance(dtype, T.BooleanType):
        if isinstance(value, str):
            return F.lit(TRUTH_VALUES.get(value.strip().lower())).cast("boolean")
        return F.lit(bool(value))
    if isinstance(dtype, T.NumericType):
        return F.lit(str(value) if isinstance(value, str) else float(value)).try_cast("double")
    return F.lit(str(value)).try_cast(dtype)


def filter_condition(column: Column, op: str, value: Any, dtype: T.DataType) -> Column:
    if op == "eq":
        return column.isNull() if value is None else column == _literal(value, dtype)
    if op == "ne":
        return column.isNotNull() if value is None else column != _literal(value, dtype)
    if op in ("gt", "gte", "lt", "lte"):
        if value is None:
            return F.lit(False)
        lit = _literal(value, dtype)
        return {"gt": column > lit, "gte": column >= lit, "lt": column < lit, "lte": column <= lit}[op]
    if op == "like":
        if value is None:
            return F.lit(False)
        text = column if isinstance(dtype, T.StringType) else column.cast("string")
        # Backslash has no escaping meaning in the pattern language offered to callers.
        pattern = str(value).replace("\\", "\\\\")
        return F.coalesce(text.ilike(pattern), F.lit(False))
    if op == "in":
        known = [v for v in value if v is not None] if isinstance(value, (list, tuple, set, frozenset)) else []
        return column.isin(*[_literal(v, dtype) for v in known]) if known else F.lit(False)
    if op == "isnull":
        return column.isNull() if value else column.isNotNull()
    raise SearchError(f"unknown filter operator: {op}")


def _after(column: Column, last: Any, last_id: str, descending: bool, dtype: T.DataType) -> Column:
    """Rows behind the one with the sort value ``last`` and the id ``last_id``; nulls are the smallest values."""
    later_id = F.col("ticket_id") > F.lit(last_id)
    if last is None:
        return column.isNull() & later_id if descending else column.isNotNull() | later_id
    value = _literal(last, dtype)
    further = (column < value) | column.isNull() if descending else column > value
    return further | ((column == value) & later_id)


def ticket_search(
    featured: DataFrame,
    filters: Mapping[str, Any] | None = None,
    columns: Sequence[str] | None = None,
    order_by: str | None = None,
    descending: bool = False,
    limit: int = 100,
    offset: int = 0,
    allowed: Sequence[str] = STORED_COLUMNS,
    after: tuple[Any, str] | None = None,
) -> DataFrame:
    """AND-ed filters, one sort key (ties by ticket id), paging and projection.

    ``after`` continues behind the last row of the page before, given by its sort value and its ticket id.
    It becomes a filter of the scan, so late pages cost no more than the first.

    Raises :class:`SearchError` for an unknown column, operator or sort key before any work.
    """
    types = {f.name: f.dataType for f in featured.schema.fields}
    known = [c for c in allowed if c in types]
    cond: Column = F.lit(True)
    for key, value in (filters or {}).items():
        name, _, op = key.partition("__")
        op = op or "eq"
        if name not in known:
            raise SearchError(f"unknown filter column: {name}")
        if op not in OPERATORS:
            raise SearchError(f"unknown filter operator: {op}")
        cond = cond & filter_condition(F.col(name), op, value, types[name])
    projection = list(columns) if columns else known
    for c in projection:
        if c not in known:
            raise SearchError(f"unknown column: {c}")
    sort_key = order_by or "ticket_id"
    if sort_key not in known:
        raise SearchError(f"unknown sort key: {sort_key}")
    first = F.col(sort_key).desc_nulls_last() if descending else F.col(sort_key).asc_nulls_first()
    ordering = [first] if sort_key == "ticket_id" else [first, F.col("ticket_id").asc()]
    if after is not None and sort_key == "ticket_id":
        cond = cond & (F.col("ticket_id") < F.lit(after[1]) if descending else F.col("ticket_id") > F.lit(after[1]))
    elif after is not None:
        cond = cond & _after(F.col(sort_key), *after, descending, types[sort_key])
    page = featured.filter(cond).orderBy(*ordering).offset(max(int(offset), 0)).limit(max(int(limit), 1))
    return page.select(*projection)


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)
# The default parameters of the registered lookup jobs.

TICKETS_BY_AGENT_SQL = f"SELECT * FROM ({FEATURED}) WHERE agent_id = 'AGT-100' ORDER BY ticket_id LIMIT 100"
TICKETS_BY_PRIORITY_SQL = f"SELECT * FROM ({FEATURED}) WHERE priority = 'Critical' ORDER BY ticket_id LIMIT 100"
TICKETS_BY_STATUS_SQL = f"SELECT * FROM ({FEATURED}) WHERE status = 'Escalated' ORDER BY ticket_id LIMIT 100"
TICKET_BY_ID_SQL = f"SELECT * FROM ({FEATURED}) WHERE ticket_id = (SELECT min(ticket_id) FROM ticket_store)"
TICKET_SEARCH_SQL = f"""
SELECT * FROM ({FEATURED})
ORDER BY ticket_id LIMIT 100"""

_BACKLOG = ", ".join(BACKLOG_COLUMNS)
_OVER = f"is_unresolved AND ticket_age_hours > {DEFAULT_CONFIG.sla_hours}"
UNRESOLVED_OVER_24H_SQL = f"SELECT {_BACKLOG} FROM ({FEATURED}) WHERE {_OVER} ORDER BY ticket_age_hours DESC, ticket_id LIMIT 100"
CRITICAL_UNRESOLVED_OVER_24H_SQL = f"""
SELECT {_BACKLOG} FROM ({FEATURED}) WHERE {_OVER} AND priority = '{DEFAULT_CONFIG.critical_priority}'
ORDER BY ticket_age_hours DESC, ticket_id LIMIT 100"""
HIGH_PRIORITY_UNRESOLVED_OVER_24H_SQL = f"""
SELECT {", ".join(c for c in BACKLOG_COLUMNS if c != "unresolved_age_hours")} FROM ({FEATURED})
WHERE {_OVER} AND priority IN ({q(DEFAULT_CONFIG.high_priorities)})
ORDER BY ticket_age_hours DESC, ticket_id LIMIT 50"""
