"""Bringing the ticket table up to date, from a folder of CSV files or from new exports.

Both jobs set aside what cannot be stored, with the reasons, and replace the table in one step.  What
they report lies in a new folder that the caller names, one Parquet table for each report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, FEATURE_COLUMNS, REQUIRED_COLUMNS, TicketConfig
from ticketlens.operators import sql_common as S
from ticketlens.operators.anomalies import RECORD_COLUMNS, anomaly_records
from ticketlens.operators.cleaning import keep_first, normalize
from ticketlens.operators.features import featured_tickets, ticket_features
from ticketlens.operators.merge import TICKET_UPSERT_SQL, export_vs_store_changes, latest_versions, ticket_upsert, upsert_candidates
from ticketlens.operators.parse import typed_parse
from ticketlens.operators.reports import dashboard_summary
from ticketlens.operators.validation import cleaned_validation_report, load_constraint_violations
from ticketlens.plans.ingest import parsed_exports
from ticketlens.sources import store
from ticketlens.sources.csv_files import csv_file_report, csv_lines, read_csv_folder


def _publish(df: DataFrame, reports: str, name: str) -> DataFrame:
    path = f"{reports.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def csv_ingest(received: DataFrame, at: _dt.datetime | None = None, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The rows that a load of raw CSV files stores: the first loadable record of each ticket, with features."""
    lines = normalize(typed_parse(csv_lines(received)), config)
    return featured_tickets(keep_first(upsert_candidates(lines, config)), at, config)


def load_csv_folder(
    spark: SparkSession, folder: str, table: str, reports: str, at: _dt.datetime | None = None, config: TicketConfig = DEFAULT_CONFIG
) -> int:
    """Replace ``table`` with the tickets in the CSV files of ``folder``; returns the stored row count.

    ``reports`` gets ``files`` (every file with its status), ``lines`` (the cleaned lines as read),
    ``set_aside`` (records that cannot be stored, once for each reason) and ``validation`` (counters over
    the stored tickets).
    """
    received = read_csv_folder(spark, folder)
    _publish(csv_file_report(received), reports, "files")
    lines = _publish(normalize(typed_parse(csv_lines(received)), config), reports, "lines")
    _publish(load_constraint_violations(lines, config=config), reports, "set_aside")
    loadable = upsert_candidates(lines, config)
    kept = keep_first(loadable)
    _publish(cleaned_validation_report(loadable, kept, config), reports, "validation")
    return store.replace_table(featured_tickets(kept, at, config), table)


def refreshed_tickets(
    stored: DataFrame, normalized: DataFrame, at: _dt.datetime | None = None, config: TicketConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stored tickets merged with their newest exported versions, all aged against one reference time."""
    return featured_tickets(ticket_upsert(stored, normalized, config), at, config)


def refresh_table(
    files: DataFrame, rows: DataFrame, table: str, reports: str, at: _dt.datetime | None = None, config: TicketConfig = DEFAULT_CONFIG
) -> dict[str, int]:
    """Merge new exports into ``table`` and publish what follows from the new state.

    Returns how many tickets were inserted, updated and sent again unchanged.  ``reports`` gets
    ``set_aside`` (lines that cannot be stored, once for each reason), ``merged`` (the merged tickets),
    ``anomalies`` and ``dashboard``.  Applying the same exports again changes nothing.
    """
    spark = files.sparkSession
    stored = store.read_tickets(spark, table)
    if "loaded_at" not in stored.columns:
        stored = stored.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    normalized = normalize(parsed_exports(files, rows, config), config)
    _publish(load_constraint_violations(normalized, config=config), reports, "set_aside")
    changes = export_vs_store_changes(stored, latest_versions(normalized, config)).groupBy("change").count()
    counts = {"insert": 0, "update": 0, "same": 0} | {r["change"]: r["count"] for r in changes.collect()}
    merged = _publish(ticket_upsert(stored, normalized, config), reports, "merged")
    store.replace_table(ticket_features(merged, at, config).select(*REQUIRED_COLUMNS, *FEATURE_COLUMNS, "loaded_at"), table)
    current = store.read_tickets(spark, table)
    _publish(anomaly_records(current, config).select(*RECORD_COLUMNS), reports, "anomalies")
    _publish(dashboard_summary(current), reports, "dashboard")
    return counts


# Reference SQL: the merged tickets with their features.
NIGHTLY_REFRESH_SQL = S.features_from(TICKET_UPSERT_SQL)
