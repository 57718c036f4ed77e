"""Loading exports into a ticket table: replace, append, refusal and quarantine."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ticketlens import jobs
from ticketlens.config import REQUIRED_COLUMNS
from ticketlens.plans import ingest, refresh
from ticketlens.sources import store

FILES_SCHEMA = "file_name string, exported_at timestamp_ntz, source string, header array<string>, declared_rows bigint"
ROWS_SCHEMA = (
    "file_name string, line_no bigint, ticket_id string, created_at string, category string, priority string, "
    "status string, response_time_hrs string, resolution_time_hrs string, agent_id string, customer_rating string, "
    "issue_summary string, channel string"
)
HEADER = list(REQUIRED_COLUMNS)


def _line(file_name, line_no, tid, **kw):
    base = dict(
        created_at="2024-01-01 10:00", category="General", priority="Low", status="Open", response_time_hrs="1.0",
        resolution_time_hrs="", agent_id="AGT-101", customer_rating="", issue_summary="text", channel=None,
    )
    base.update(kw)
    return (file_name, line_no, tid, base["created_at"], base["category"], base["priority"], base["status"],
            base["response_time_hrs"], base["resolution_time_hrs"], base["agent_id"], base["customer_rating"],
            base["issue_summary"], base["channel"])


def _exports(spark, lines, files=None):
    files = files or [
        ("a.csv", dt.datetime(2024, 2, 1), "desk", HEADER, None),
        ("b.csv", dt.datetime(2024, 3, 1), "desk", HEADER + ["channel"], 2),
        ("c.csv", dt.datetime(2024, 3, 2), "desk", [c for c in HEADER if c != "agent_id"], 1),
    ]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, ROWS_SCHEMA)


def test_replace_then_refused_load_keeps_old_table(spark, scratch):
    table = os.path.join(scratch, "tickets_replace")
    files, rows = _exports(
        spark,
        [_line("a.csv", 1, "TKT-1"), _line("a.csv", 2, " tkt-2 ", category=" billing "), _line("b.csv", 1, "TKT-1", status="Resolved"),
         _line("c.csv", 1, "TKT-3")],
    )
    result = ingest.load_exports(files, rows, table)
    assert result.rows_written == 2
    assert [(r["file_name"], r["missing_columns"]) for r in result.rejected_files.collect()] == [("c.csv", ["agent_id"])]
    stored = store.read_tickets(spark, table)
    assert sorted(stored.columns) == sorted(ingest.ticket_ingest(files, rows).columns)
    assert {r["ticket_id"]: r["status"] for r in stored.collect()} == {"TKT-1": "Open", "tkt-2": "Open"}

    bad_files, bad_rows = _exports(spark, [_line("a.csv", 1, "TKT-9", created_at="not a date")])
    with pytest.raises(ingest.LoadRefused, match="null_created_at"):
        ingest.load_exports(bad_files, bad_rows, table)
    assert sorted(r["ticket_id"] for r in store.read_tickets(spark, table).collect()) == ["TKT-1", "tkt-2"]


def test_append_refuses_stored_keys(spark, scratch):
    table = os.path.join(scratch, "tickets_append")
    files, rows = _exports(spark, [_line("a.csv", 1, "TKT-1")])
    ingest.load_exports(files, rows, table)
    more_files, more_rows = _exports(spark, [_line("a.csv", 1, "TKT-2"), _line("a.csv", 2, "TKT-3")])
    assert ingest.load_exports(more_files, more_rows, table, mode="append").rows_written == 2
    again_files, again_rows = _exports(spark, [_line("a.csv", 1, "TKT-4"), _line("a.csv", 2, "TKT-1")])
    with pytest.raises(ingest.LoadRefused, match="already_stored"):
        ingest.load_exports(again_files, again_rows, table, mode="append")
    assert sorted(r["ticket_id"] for r in store.read_tickets(spark, table).collect()) == ["TKT-1", "TKT-2", "TKT-3"]
    with pytest.raises(ValueError):
        ingest.load_exports(files, rows, table, mode="upsert")


def test_quarantine_leaves_bad_lines_out(spark, scratch):
    table = os.path.join(scratch, "tickets_quarantine")
    quarantine = os.path.join(scratch, "quarantine")
    files, rows = _exports(
        spark,
        [
            _line("a.csv", 1, "TKT-1"),
            _line("a.csv", 2, "TKT-2", created_at="30/01/2024 10:00", response_time_hrs="n/a"),
            _line("a.csv", 3, "TKT-3", priority="Urgent"),
            _line("c.csv", 1, "TKT-4"),
        ],
    )
    ingest.load_with_quarantine(files, rows, table, quarantine)
    reasons = sorted((r["line_no"], r["reason"]) for r in spark.read.parquet(quarantine).collect())
    assert reasons == [
        (1, "file_rejected"),
        (2, "bad_created_at"),
        (2, "bad_response_time_hrs"),
        (2, "null_created_at"),
        (2, "null_response_time_hrs"),
        (3, "unknown_priority"),
    ]
    assert [r["ticket_id"] for r in store.read_tickets(spark, table).collect()] == ["TKT-1"]


def test_appended_table_is_unchanged_when_refused(spark):
    stored = spark.createDataFrame([("TKT-1",)], "ticket_id string")
    for c in REQUIRED_COLUMNS[1:]:
        stored = stored.withColumn(c, F.lit(None).cast("string"))
    violations = spark.createDataFrame([("f", 1, "TKT-1", "already_stored")], "file_name string, line_no bigint, ticket_id string, rule string")
    assert ingest.appended_table(stored, stored, violations).count() == 1
    assert ingest.appended_table(stored, stored, violations.limit(0)).count() == 2


def test_first_append_creates_the_table_and_jobs_read_it(spark, tmp_path):
    table = f"{tmp_path}/ticket_store.parquet"
    assert ingest.load_exports(*_exports(spark, [_line("a.csv", 1, "TKT-5")]), table, "append").rows_written == 1
    assert ingest.load_exports(*_exports(spark, [_line("a.csv", 1, "TKT-6")]), table, "append").rows_written == 1
    assert [tuple(r) for r in jobs.count_by_agent(spark, str(tmp_path)).collect()] == [("AGT-101", 2)]


def test_append_to_plain_parquet_keeps_its_rows(spark, tmp_path, data_dir):
    table = f"{tmp_path}/ticket_store.parquet"
    before = spark.read.parquet(f"{data_dir}/sf0.001/ticket_store.parquet")
    before.write.parquet(table)
    ingest.load_exports(*_exports(spark, [_line("a.csv", 1, "TKT-new")]), table, "append")
    assert jobs.total_tickets(spark, str(tmp_path)).first()[0] == before.count() + 1
    with pytest.raises(ingest.LoadRefused):
        ingest.load_exports(*_exports(spark, [_line("a.csv", 1, "TKT-new")]), table, "append")
    assert jobs.ticket_by_id(spark, str(tmp_path), "TKT-new").count() == 1


def test_refresh_merges_exports_and_publishes_the_new_state(spark, tmp_path):
    table = f"{tmp_path}/ticket_store.parquet"
    old = [_line("a.csv", 1, "TKT-1"), _line("a.csv", 2, "TKT-2"), _line("a.csv", 3, "TKT-3", priority="Critical")]
    ingest.load_exports(*_exports(spark, old), table)
    new = _exports(spark, [
        _line("b.csv", 1, "TKT-2", status="Resolved", resolution_time_hrs="3"),
        _line("b.csv", 2, "TKT-3", priority="critical "),
        _line("b.csv", 3, "TKT-4", created_at="2024-01-05 10:00"),
        _line("b.csv", 4, "TKT-5", priority="Urgent"),
    ])
    assert refresh.refresh_table(*new, table, f"{tmp_path}/first") == {"insert": 1, "update": 1, "same": 1}
    state = sorted(tuple(r) for r in store.read_tickets(spark, table).select("ticket_id", "status", "ticket_age_hours").collect())
    assert state == [("TKT-1", "Open", 96.0), ("TKT-2", "Resolved", 96.0), ("TKT-3", "Open", 96.0), ("TKT-4", "Open", 0.0)]
    assert [r["rule"] for r in spark.read.parquet(f"{tmp_path}/first/set_aside").collect()] == ["unknown_priority"]
    assert {r["ticket_id"] for r in spark.read.parquet(f"{tmp_path}/first/anomalies").collect()} == {"TKT-3"}
    dashboard = spark.read.parquet(f"{tmp_path}/first/dashboard")
    assert dashboard.exceptAll(jobs.dashboard_summary(spark, str(tmp_path))).isEmpty()

    assert refresh.refresh_table(*new, table, f"{tmp_path}/again") == {"insert": 0, "update": 0, "same": 3}
    assert sorted(tuple(r) for r in store.read_tickets(spark, table).select("ticket_id", "status", "ticket_age_hours").collect()) == state
