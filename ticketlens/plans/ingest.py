"""Loading CSV exports into the ticket table.

The load runs: accept files (required columns, at least one line) -> typed parse -> normalise
whitespace and case -> keep the first line per ticket in file order -> derive the features ->
check the table's constraints -> publish.  The cleaned rows are persisted because the age
baseline (their largest ``created_at``), the report, the constraint check and the write all read
them.

``ticket_ingest`` returns the rows a load would write and does nothing else; ``load_exports``
runs the whole load with its side effects and returns what happened.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, REQUIRED_COLUMNS, TicketConfig
from ticketlens.operators.cleaning import clean, normalize
from ticketlens.operators.features import featured_tickets
from ticketlens.operators.parse import parse_diagnostics, typed_parse
from ticketlens.operators.validation import (
    cleaned_validation_report,
    load_constraint_violations,
    quarantine_reasons,
)
from ticketlens.sources import store
from ticketlens.operators import sql_common as S
from ticketlens.operators.validation import LOAD_CONSTRAINT_VIOLATIONS_SQL
from ticketlens.sources.exports import accepted_lines, complete_headers, missing_columns, rejected_files


class LoadRefused(RuntimeError):
    """A load that would break the table's constraints; nothing was written."""


@dataclass
class LoadResult:
    rows_written: int
    rejected_files: DataFrame
    diagnostics: DataFrame
    validation: DataFrame


def parsed_exports(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Typed lines of accepted files, with ``exported_at`` for file order."""
    return typed_parse(accepted_lines(files, rows, config))


def cleaned_exports(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """First line per cleaned ticket id in file order, with file position and channel."""
    return clean(parsed_exports(files, rows, config), config)


def ticket_ingest(
    files: DataFrame, rows: DataFrame, at: _dt.datetime | None = None, config: TicketConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The 26-column rows a full load writes: cleaned tickets with features against ``at``."""
    return featured_tickets(cleaned_exports(files, rows, config), at, config)


def _describe(violations: DataFrame, limit: int = 20) -> str:
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("n")).orderBy("rule").collect()
    sample = violations.orderBy("file_name", "line_no", "rule").limit(limit).collect()
    summary = ", ".join(f"{r['rule']}: {r['n']}" for r in counts)
    lines = "; ".join(f"{r['file_name']}:{r['line_no']} {r['rule']}" for r in sample)
    return f"load refused ({summary}); first violations: {lines}"


def load_exports(
    files: DataFrame,
    rows: DataFrame,
    table: str,
    mode: str = "replace",
    at: _dt.datetime | None = None,
    config: TicketConfig = DEFAULT_CONFIG,
) -> LoadResult:
    """Run a whole load into ``table``; raise :class:`LoadRefused` (writing nothing) on any violation.

    ``mode`` is ``"replace"`` (the table becomes exactly these tickets) or ``"append"`` (the
    tickets are added; any id already stored refuses the batch).
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown load mode: {mode}")
    spark = files.sparkSession
    lines = accepted_lines(files, rows, config)
    parsed = typed_parse(lines)
    normalized = normalize(parsed, config)
    cleaned = clean(parsed, config).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        diagnostics = parse_diagnostics(lines, complete_headers(files, config))
        report = cleaned_validation_report(normalized, cleaned, config)
        stored_ids = None
        if mode == "append" and store.table_exists(spark, table):
            stored_ids = store.read_tickets(spark, table).select("ticket_id")
        violations = load_constraint_violations(cleaned, stored_ids, config)
        if not violations.isEmpty():
            raise LoadRefused(_describe(violations))
        if mode == "replace":
            written = store.replace_table(featured_tickets(cleaned, at, config), table)
        else:
            written = store.append_table(featured_tickets(cleaned, at, config), table)
        return LoadResult(written, rejected_files(files, rows, config), diagnostics, report)
    finally:
        cleaned.unpersist()


def quarantine_table(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every export line that cannot load, once per reason (see ``quarantine_reasons``)."""
    # A file with a line to judge isn't empty, so its header alone decides.
    checked = files.select("file_name", (F.size(missing_columns(config)) == 0).alias("accepted"))
    scanned = rows.join(checked, "file_name", "left").withColumn(
        "accepted", F.coalesce(F.col("accepted"), F.lit(False))
    )
    return quarantine_reasons(scanned, config)


def load_with_quarantine(
    files: DataFrame,
    rows: DataFrame,
    table: str,
    quarantine_path: str,
    at: _dt.datetime | None = None,
    config: TicketConfig = DEFAULT_CONFIG,
) -> LoadResult:
    """Write the quarantine table to the new folder ``quarantine_path``, then replace ``table``
    with the tickets of the remaining lines."""
    quarantine = quarantine_table(files, rows, config)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    spark = files.sparkSession
    bad = spark.read.parquet(quarantine_path).select("file_name", "line_no").distinct()
    good_rows = rows.join(bad, ["file_name", "line_no"], "left_anti")
    return load_exports(files, good_rows, table, "replace", at, config)


def appended_table(
    stored: DataFrame, cleaned: DataFrame, violations: DataFrame
) -> DataFrame:
    """The ticket table after an append: stored rows plus the batch, or unchanged when refused."""
    base = stored.select(*REQUIRED_COLUMNS)
    if not violations.isEmpty():
        return base
    return base.unionByName(cleaned.select(*REQUIRED_COLUMNS))


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)

TICKET_INGEST_SQL = S.features_from(S.CLEANED)

TICKET_INGEST_APPEND_SQL = f"""
SELECT {S.BASE_COLUMNS} FROM ticket_store
UNION ALL
SELECT {S.BASE_COLUMNS} FROM ({S.CLEANED}) WHERE NOT EXISTS (SELECT 1 FROM ({LOAD_CONSTRAINT_VIOLATIONS_SQL}))"""
