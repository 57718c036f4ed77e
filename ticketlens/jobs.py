"""Runnable jobs: each takes a Spark session and the folder holding the tables.

The folder holds ``export_files.parquet`` (one row per received CSV export), ``export_rows.parquet``
(one row per data line, every field as raw text), ``ticket_store.parquet`` (the stored ticket
table) and ``export_csv_files.parquet`` (raw CSV files with their bytes).  Every job reads whole tables and returns a DataFrame.  Most run nothing until it is used;
``ticket_by_id`` without an id, ``ticket_ingest_append`` and the models run Spark jobs when called.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, REQUIRED_COLUMNS
from ticketlens.operators import agents, anomalies, cleaning, features, history, issues, merge, metrics, models, patterns, reports, search
from ticketlens.operators import service_levels, shifts, similar, tool_log, trends, validation
from ticketlens.operators.parse import parse_diagnostics as _parse_diagnostics
from ticketlens.operators.parse import typed_columns
from ticketlens.plans import ingest, refresh
from ticketlens.sources import csv_files, exports
from ticketlens.sources.store import read_tickets

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- inputs


def store(spark: SparkSession, folder: str) -> DataFrame:
    return read_tickets(spark, f"{folder}/ticket_store.parquet").select(*REQUIRED_COLUMNS)


def dated_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tickets with ``loaded_at``, which is null where a load did not record it."""
    stored = read_tickets(spark, f"{folder}/ticket_store.parquet")
    loaded_at = F.col("loaded_at") if "loaded_at" in stored.columns else F.lit(None).cast("timestamp_ntz").alias("loaded_at")
    return stored.select(*REQUIRED_COLUMNS, loaded_at)


def featured_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tickets with their features, aged against the table's largest ``created_at``."""
    return features.ticket_features(store(spark, folder))


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_export_files(spark, f"{folder}/export_files.parquet")


def export_rows(spark: SparkSession, folder: str) -> DataFrame:
    return exports.read_export_rows(spark, f"{folder}/export_rows.parquet")


def csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Received CSV files with their bytes, as a table."""
    return spark.read.parquet(f"{folder}/export_csv_files.parquet")


def parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed lines of accepted files, with ``exported_at`` kept for file order."""
    return ingest.parsed_exports(export_files(spark, folder), export_rows(spark, folder))


def normalized(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize(parsed(spark, folder))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean(parsed(spark, folder))


def anomaly_records(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.anomaly_records(featured_store(spark, folder))


# ---------------------------------------------------------------- export intake


def export_scan(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export_scan(export_files(spark, folder), export_rows(spark, folder))


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    return exports.required_columns_check(export_files(spark, folder), export_rows(spark, folder))


def typed_parse(spark: SparkSession, folder: str) -> DataFrame:
    return typed_columns(parsed(spark, folder))


def parse_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    files, rows = export_files(spark, folder), export_rows(spark, folder)
    return _parse_diagnostics(exports.accepted_lines(files, rows), exports.complete_headers(files))


def export_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return validation.export_file_quality(export_files(spark, folder), export_rows(spark, folder))


# ---------------------------------------------------------------- cleaning and validation


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    return typed_columns(cleaning.normalize_whitespace(parsed(spark, folder)))


def normalize_casing(spark: SparkSession, folder: str) -> DataFrame:
    return typed_columns(cleaning.normalize_casing(parsed(spark, folder)))


def deduplicate_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return typed_columns(cleaning.deduplicate(parsed(spark, folder)))


def clean_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return typed_columns(cleaned(spark, folder))


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return validation.duplicate_counts(normalized(spark, folder))


def conflicting_ids(spark: SparkSession, folder: str) -> DataFrame:
    return validation.conflicting_ids(normalized(spark, folder))


def conflict_details(spark: SparkSession, folder: str) -> DataFrame:
    return validation.conflict_details(normalized(spark, folder))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return validation.validation_report(parsed(spark, folder))


def cleaned_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    lines = normalized(spark, folder)
    return validation.cleaned_validation_report(lines, cleaning.keep_first(lines))


def load_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    return validation.load_constraint_violations(cleaned(spark, folder), store(spark, folder).select("ticket_id"))


def invalid_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.quarantine_table(export_files(spark, folder), export_rows(spark, folder))


# ---------------------------------------------------------------- loading and merging


def ticket_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ticket_ingest(export_files(spark, folder), export_rows(spark, folder))


def ticket_ingest_append(spark: SparkSession, folder: str) -> DataFrame:
    batch = cleaned(spark, folder)
    stored = store(spark, folder)
    violations = validation.load_constraint_violations(batch, stored.select("ticket_id"))
    return ingest.appended_table(stored, batch, violations)


def ticket_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return merge.ticket_upsert(dated_store(spark, folder), normalized(spark, folder))


def export_vs_store_changes(spark: SparkSession, folder: str) -> DataFrame:
    winners = merge.latest_versions(normalized(spark, folder))
    return merge.export_vs_store_changes(store(spark, folder), winners)


def csv_file_report(spark: SparkSession, folder: str) -> DataFrame:
    return csv_files.csv_file_report(csv_exports(spark, folder))


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.csv_ingest(csv_exports(spark, folder))


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refreshed_tickets(dated_store(spark, folder), normalized(spark, folder))


def ticket_history(spark: SparkSession, folder: str) -> DataFrame:
    return history.ticket_history(merge.upsert_candidates(normalized(spark, folder)))


def reopened_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return history.reopened_tickets(merge.upsert_candidates(normalized(spark, folder)))


def dashboard_history(spark: SparkSession, folder: str) -> DataFrame:
    accepted = exports.accepted_files(export_files(spark, folder), export_rows(spark, folder))
    return history.dashboard_history(dated_store(spark, folder), merge.upsert_candidates(normalized(spark, folder)), accepted)


# ---------------------------------------------------------------- features and lookups


def ticket_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.featured_tickets(store(spark, folder))


def stored_with_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 26 stored columns: typed ticket columns and their features, in stored order."""
    return features.featured_tickets(store(spark, folder))


def tickets_by_agent(spark: SparkSession, folder: str, agent_id: str = "AGT-100", limit: int = 100) -> DataFrame:
    return search.tickets_where(stored_with_features(spark, folder), "agent_id", agent_id, limit)


def tickets_by_priority(spark: SparkSession, folder: str, priority: str = "Critical", limit: int = 100) -> DataFrame:
    return search.tickets_where(stored_with_features(spark, folder), "priority", priority, limit)


def tickets_by_status(spark: SparkSession, folder: str, status: str = "Escalated", limit: int = 100) -> DataFrame:
    return search.tickets_where(stored_with_features(spark, folder), "status", status, limit)


def ticket_by_id(spark: SparkSession, folder: str, ticket_id: str | None = None) -> DataFrame:
    featured = stored_with_features(spark, folder)
    if ticket_id is None:
        # Without an id, look up the table's first ticket id: one row of a top-1 query.
        first = store(spark, folder).agg(F.min("ticket_id")).first()[0]
        ticket_id = first
    return search.ticket_by_id(featured, ticket_id)


def ticket_search(
    spark: SparkSession,
    folder: str,
    filters: dict | None = None,
    columns: list[str] | None = None,
    order_by: str | None = None,
    descending: bool = False,
    limit: int = 100,
    offset: int = 0,
    after: tuple | None = None,
) -> DataFrame:
    return search.ticket_search(stored_with_features(spark, folder), filters, columns, order_by, descending, limit, offset, after=after)


def unresolved_over_24h(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    return search.backlog_over_sla(featured_store(spark, folder), None, limit)


def critical_unresolved_over_24h(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    return search.backlog_over_sla(featured_store(spark, folder), [DEFAULT_CONFIG.critical_priority], limit)


def high_priority_unresolved_over_24h(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    columns = [c for c in search.BACKLOG_COLUMNS if c != "unresolved_age_hours"]
    return search.backlog_over_sla(featured_store(spark, folder), DEFAULT_CONFIG.high_priorities, limit, columns)


# ---------------------------------------------------------------- metrics


def count_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.count_by_agent(store(spark, folder))


def unresolved_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unresolved_by_agent(store(spark, folder))


def response_time_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.response_time_by_agent(store(spark, folder))


def resolution_time_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.resolution_time_by_agent(store(spark, folder))


def rating_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rating_by_agent(store(spark, folder))


def lowest_rated_agent(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.lowest_rated_agent(store(spark, folder))


def sla_first_response_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return service_levels.sla_first_response_by_agent(store(spark, folder))


def resolution_chance_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return service_levels.resolution_chance_by_priority(store(spark, folder))


def agent_performance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.agent_performance(store(spark, folder))


def critical_not_resolved_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.critical_not_resolved_count(store(spark, folder))


def agent_daily_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return trends.agent_daily_scorecard(store(spark, folder))


def agent_status_cube(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.agent_status_cube(store(spark, folder))


def priority_category_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.priority_category_matrix(featured_store(spark, folder))


def response_bucket_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.response_bucket_distribution(featured_store(spark, folder))


def backlog_age_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.backlog_age_by_priority(featured_store(spark, folder))


def daily_ticket_volume(spark: SparkSession, folder: str) -> DataFrame:
    return trends.daily_ticket_volume(store(spark, folder))


def weekly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekly_rating_trend(store(spark, folder))


def backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return trends.backlog_by_day(store(spark, folder))


def resolution_percentiles_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return trends.resolution_percentiles_by_priority(store(spark, folder))


def approx_median_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_median_resolution_time(store(spark, folder))


def approx_resolution_percentiles_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_resolution_percentiles_by_agent(store(spark, folder))


def approx_iqr_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.approx_iqr_thresholds(store(spark, folder), "resolution_time_hrs")


# ---------------------------------------------------------------- reports


def ticket_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ticket_summary(store(spark, folder))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dashboard_summary(featured_store(spark, folder))


def unresolved_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unresolved_analysis(featured_store(spark, folder))


def resolution_time_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_time_analysis(store(spark, folder))


def response_time_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.response_time_analysis(store(spark, folder))


def rating_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rating_analysis(store(spark, folder))


# ---------------------------------------------------------------- anomalies


def anomaly_detection(spark: SparkSession, folder: str) -> DataFrame:
    return anomaly_records(spark, folder).select(*anomalies.RECORD_COLUMNS)


def anomaly_digest(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.anomaly_digest(anomaly_records(spark, folder))


def anomalies_by_severity(spark: SparkSession, folder: str, severity: str = "all") -> DataFrame:
    return anomalies.anomalies_by_severity(anomaly_records(spark, folder), severity)


def anomaly_counts_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.anomaly_counts_by_agent(anomaly_records(spark, folder))


def iqr_anomalies_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.iqr_anomalies_by_priority(store(spark, folder))


def response_time_iqr_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.response_time_iqr_anomalies(store(spark, folder))


def approx_flagged_ticket_count(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.approx_flagged_ticket_count(anomaly_records(spark, folder))


# ---------------------------------------------------------------- learned estimates


def resolution_time_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted hours to resolution of every Open or Escalated stored ticket; logs the holdout's errors."""
    result = models.resolution_time_model(store(spark, folder))
    log.info("resolution time model: %s", result.metrics)
    return result.predictions


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted category of cleaned export tickets whose category is missing or unknown; logs the holdout's accuracy."""
    result = models.category_classifier(store(spark, folder), cleaned(spark, folder))
    log.info("category classifier: %s", result.metrics)
    return result.predictions


# ---------------------------------------------------------------- single metrics and anomaly parts


def total_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.total_tickets(store(spark, folder))


def count_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.count_by_status(store(spark, folder))


def count_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.count_by_priority(store(spark, folder))


def count_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.count_by_category(store(spark, folder))


def unresolved_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unresolved_count(store(spark, folder))


def unresolved_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unresolved_by_priority(store(spark, folder))


def unresolved_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unresolved_by_category(store(spark, folder))


def critical_unresolved_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.critical_unresolved_count(store(spark, folder))


def high_priority_unresolved_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.high_priority_unresolved_count(store(spark, folder))


def unresolved_over_24h_count(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.unresolved_over_24h_count(featured_store(spark, folder))


def avg_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_response_time(store(spark, folder))


def median_response_time(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.median_response_time(store(spark, folder))


def response_time_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.response_time_by_priority(store(spark, folder))


def response_time_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.response_time_by_category(store(spark, folder))


def avg_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_resolution_time(store(spark, folder))


def median_resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.median_resolution_time(store(spark, folder))


def resolution_time_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.resolution_time_by_priority(store(spark, folder))


def resolution_time_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.resolution_time_by_category(store(spark, folder))


def avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.avg_rating(store(spark, folder))


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rating_distribution(store(spark, folder))


def rating_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rating_by_priority(store(spark, folder))


def rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.rating_by_category(store(spark, folder))


def business_rule_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.business_rule_anomalies(featured_store(spark, folder)).select(*anomalies.RECORD_COLUMNS)


def statistical_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.statistical_anomalies(featured_store(spark, folder)).select(*anomalies.RECORD_COLUMNS)


def iqr_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.iqr_thresholds(store(spark, folder), "resolution_time_hrs")


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.anomaly_summary(anomaly_records(spark, folder))


def anomalies_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return anomalies.anomalies_by_type(anomaly_records(spark, folder))


# ---------------------------------------------------------------- insights


def similar_resolved_tickets(spark: SparkSession, folder: str) -> DataFrame:
    return similar.similar_resolved_tickets(store(spark, folder))


def tool_call_log(spark: SparkSession, folder: str) -> DataFrame:
    return tool_log.tool_call_log(spark.read.parquet(f"{folder}/tool_calls.parquet"))


def fair_agent_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return agents.fair_agent_ranking(store(spark, folder))


def agent_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    return agents.agent_peak_load(store(spark, folder))


def emerging_issues(spark: SparkSession, folder: str) -> DataFrame:
    return issues.emerging_issues(store(spark, folder))


def late_response_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.late_response_patterns(store(spark, folder))


def level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.level_shifts(store(spark, folder))
