"""Cleaning of parsed export lines: whitespace, categorical case, first line per ticket.

"First" means file order, (``exported_at``, ``file_name``, ``line_no``), never an arbitrary row.
The keep-first step is a ``row_number`` window over ``ticket_id``; Spark runs a partial
group-limit before the shuffle, so each map task sends at most one row per ticket and a hot id
(for example the group of missing ids) cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, STRING_COLUMNS, TicketConfig
from ticketlens.functions.text import collapse_whitespace, strip_whitespace
from ticketlens.sources.exports import ORDER_COLUMNS
from ticketlens.operators.sql_common import CASING_ONLY, CLEANED, LINE_COLUMNS, PARSED, WHITESPACE_ONLY, first_per_id


def normalize_whitespace(df: DataFrame) -> DataFrame:
    """Strip white space around every text field; collapse runs inside ``issue_summary``."""
    changes = {}
    for c in STRING_COLUMNS:
        if c in df.columns:
            changes[c] = collapse_whitespace(F.col(c)) if c == "issue_summary" else strip_whitespace(F.col(c))
    return df.withColumns(changes)


def canonical_case(col: F.Column, values: tuple[str, ...]) -> F.Column:
    """Replace a value by its canonical spelling when it matches one ignoring case."""
    lookup = F.create_map(*[x for v in values for x in (F.lit(v.lower()), F.lit(v))])
    stripped = strip_whitespace(col)
    return F.coalesce(F.try_element_at(lookup, F.lower(stripped)), stripped)


def normalize_casing(df: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Canonical case for category, priority and status; unknown values stay, stripped."""
    return df.withColumns({c: canonical_case(F.col(c), v) for c, v in config.canonical_values.items()})


def normalize(df: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    return normalize_casing(normalize_whitespace(df), config)


def keep_first(df: DataFrame, key: str = "ticket_id", order: tuple[str, ...] = ORDER_COLUMNS, last: bool = False) -> DataFrame:
    """One row per ``key`` (NULL keys form one group): its first, or last, row in ``order``."""
    ordering = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*ordering))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep the first line of each exact ``ticket_id`` in file order."""
    return keep_first(df)


def clean(df: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whitespace, then casing, then first line per ticket; padding-only differences collapse."""
    return keep_first(normalize(df, config))


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)

NORMALIZE_WHITESPACE_SQL = f"SELECT {LINE_COLUMNS} FROM ({WHITESPACE_ONLY})"
NORMALIZE_CASING_SQL = f"SELECT {LINE_COLUMNS} FROM ({CASING_ONLY})"
DEDUPLICATE_TICKETS_SQL = f"SELECT {LINE_COLUMNS} FROM ({first_per_id(PARSED)})"
CLEAN_TICKETS_SQL = f"SELECT {LINE_COLUMNS} FROM ({CLEANED})"
