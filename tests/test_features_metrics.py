"""Derived columns, rounding and the aggregates on small handmade ticket tables."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ticketlens.functions.rounding import mean_half_away, round_binary
from ticketlens.operators import metrics, reports, trends
from ticketlens.operators.features import featured_tickets

SCHEMA = (
    "ticket_id string, created_at timestamp_ntz, category string, priority string, status string, "
    "response_time_hrs double, resolution_time_hrs double, agent_id string, customer_rating double, issue_summary string"
)
R = dt.datetime(2025, 10, 7, 5, 20)


def tickets(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _t(tid, age_h, cat, prio, status, resp, res, rating, agent="AGT-101"):
    return (tid, R - dt.timedelta(hours=age_h), cat, prio, status, resp, res, agent, rating, "text")


def test_features_around_the_service_limit(spark):
    statuses, ages = ("Escalated", "Resolved", "Open"), (0, 24, 24.25, 500)
    made = [_t(f"{s}-{a}", a, "Technical", "Critical", s, 3.0, 7.5 if s == "Resolved" else None, a / 125) for s in statuses for a in ages]
    for row in featured_tickets(tickets(spark, made)).collect():
        status, age = row["ticket_id"].split("-")
        waiting, age = status != "Resolved", float(age)
        assert row["ticket_age_hours"] == age and row["unresolved_age_hours"] == (age if waiting else None)
        assert row["is_unresolved_over_24h"] == (waiting and age > 24)
        assert row["is_critical_unresolved"] == waiting and row["has_resolution_time"] != waiting
        assert row["low_customer_rating"] == (age / 125 < 3)
        assert (row["priority_level"], row["priority_category"], row["response_time_bucket"]) == (4, "Critical_Technical", "1-4h")


def test_a_given_time_does_not_shift_with_the_process_time_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        row = featured_tickets(tickets(spark, [_t("T", 10, "General", "Low", "Open", 1.0, None, None)]), R)
        assert row.select("ticket_age_hours").first()[0] == row.select(F.timestamp_diff("SECOND", "created_at", F.lit(str(R)).cast("timestamp_ntz")) / 3600).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_means_of_very_large_and_very_fine_values(spark):
    df = spark.createDataFrame([(1, 1e20), (1, 1e20), (2, 0.0049999999), (3, 1e-12), (3, 3.0)], "k int, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_half_away(F.col("v"), 2).alias("m")).collect()}
    assert got == {1: 1e20, 2: 0.0, 3: 1.5}


def test_bucket_edges_are_left_closed(spark):
    resp = [0.0, 0.99, 1.0, 4.0, 12.0, 24.0, 30.0, -2.0]
    res = [0.0, 3.9, 4.0, 12.0, 24.0, 48.0, 72.0, None]
    df = tickets(spark, [_t(f"T{i}", 1, "General", "Low", "Resolved", a, b, None) for i, (a, b) in enumerate(zip(resp, res))])
    rows = sorted(featured_tickets(df).collect(), key=lambda r: int(r["ticket_id"][1:]))
    assert [r["response_time_bucket"] for r in rows] == ["<1h", "<1h", "1-4h", "4-12h", "12-24h", ">24h", ">24h", "<1h"]
    assert [r["resolution_time_bucket"] for r in rows] == ["<4h", "<4h", "4-12h", "12-24h", "24-48h", ">48h", ">48h", None]
    assert [r["long_resolution"] for r in rows] == [False] * 6 + [True, False]


def test_reference_time_and_unknown_values(spark):
    df = tickets(
        spark,
        [
            ("A", dt.datetime(2024, 1, 1, 10), "General", "Low", "Pending", 1.0, None, "X", None, "s"),
            ("B", dt.datetime(2024, 1, 5, 10), "Sales", "Urgent", "Open", 1.0, None, "X", None, "s"),
        ],
    )
    rows = {r["ticket_id"]: r for r in featured_tickets(df).collect()}
    assert rows["A"]["ticket_age_hours"] == pytest.approx(96) and rows["B"]["ticket_age_hours"] == 0
    assert not rows["A"]["is_resolved"] and not rows["A"]["is_unresolved"]
    assert rows["B"]["priority_level"] is None and not rows["B"]["is_high_priority"]
    later = {r["ticket_id"]: r for r in featured_tickets(df, dt.datetime(2024, 1, 6, 10)).collect()}
    assert later["A"]["ticket_age_hours"] == pytest.approx(120) and later["B"]["ticket_age_hours"] == pytest.approx(24)
    for r in rows.values():
        assert all(r[c] is not None for c in ("is_resolved", "has_customer_rating", "long_resolution", "low_customer_rating"))


def test_mean_rounds_exact_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 1.01), (2, -1.0), (2, -1.01), (3, None), (4, 2.675), (4, 2.675)], "k int, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_half_away(F.col("v"), 2).alias("m")).collect()}
    assert got == {1: 1.01, 2: -1.01, 3: None, 4: 2.68}


def test_binary_rounding_follows_the_double(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (150.57625,), (0.125,)], "v double")
    got = [r[0] for r in df.select(round_binary(F.col("v"), 2)).collect()]
    assert got == [round(1.005, 2), round(2.675, 2), round(150.57625, 2), round(0.125, 2)]
    got4 = [r[0] for r in df.select(round_binary(F.col("v"), 4)).collect()]
    assert got4 == [round(1.005, 4), round(2.675, 4), round(150.57625, 4), round(0.125, 4)]


def test_breakdowns_sum_to_totals(spark, data_dir):
    from ticketlens import jobs

    folder = f"{data_dir}/sf0.001"
    summary = jobs.ticket_summary(spark, folder).toPandas()
    total = summary.query("section == 'total'")["value"].iloc[0]
    for section in ("by_status", "by_priority", "by_category"):
        assert summary.query("section == @section")["value"].sum() == total
    per_agent = jobs.count_by_agent(spark, folder).agg(F.sum("count")).first()[0]
    assert per_agent == total
    dash = jobs.dashboard_summary(spark, folder).toPandas().set_index("metric")["value"]
    assert dash["resolved_tickets"] + dash["unresolved_tickets"] == dash["total_tickets"]


def test_empty_table_reports(spark):
    empty = tickets(spark, [])
    summary = {(r["section"], r["metric"]): r["value"] for r in reports.ticket_summary(empty).collect()}
    assert summary[("total", "total_tickets")] == 0
    assert summary[("response_time", "average_response_time_hrs")] is None
    assert metrics.lowest_rated_agent(empty).count() == 0
    cube = metrics.agent_status_cube(empty).collect()
    assert [tuple(r) for r in cube] == [(None, None, None, 0)]
    analysis = {r["metric"]: r["value"] for r in reports.resolution_time_analysis(empty).collect()}
    assert analysis == {
        "overall_average_resolution_time_hrs": None,
        "overall_median_resolution_time_hrs": None,
        "resolved_ticket_count": 0,
    }


def test_backlog_by_day_matches_brute_force(spark):
    base = dt.datetime(2024, 1, 1, 0, 0)
    rows = [
        ("A", base + dt.timedelta(hours=10), "General", "Low", "Open", 1.0, None, "X", None, "s"),
        ("B", base + dt.timedelta(hours=20), "General", "Low", "Resolved", 1.0, 4.0, "X", None, "s"),  # closes at midnight
        ("C", base + dt.timedelta(hours=30), "General", "Low", "Resolved", 1.0, 0.0, "X", None, "s"),
        ("D", base + dt.timedelta(hours=40), "General", "Low", "Resolved", 1.0, None, "X", None, "s"),  # ignored
        ("E", base + dt.timedelta(hours=50), "General", "Low", "Pending", 1.0, None, "X", None, "s"),  # ignored
        ("F", base + dt.timedelta(hours=60), "General", "Low", "Resolved", 1.0, 100.0, "X", None, "s"),
        ("G", base + dt.timedelta(hours=70), "General", "Low", "Resolved", 1.0, -3.0, "X", None, "s"),  # ignored
    ]
    got = [tuple(r) for r in trends.backlog_by_day(tickets(spark, rows)).orderBy("day").collect()]
    days = [base.date() + dt.timedelta(days=i) for i in range(3)]
    expected = []
    for d in days:
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
        open_ids = []
        for tid, created, _, _, status, _, res, *_ in rows:
            if status in ("Open", "Escalated"):
                close = None
            elif status == "Resolved" and res is not None and res >= 0:
                close = created + dt.timedelta(hours=res)
            else:
                continue
            if created < end and (close is None or close > end):
                open_ids.append((tid, created.date() == d))
        expected.append((d, len(open_ids), sum(1 for _, today in open_ids if today)))
    assert got == expected
