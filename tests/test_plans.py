"""Plan shapes that matter at scale: no Python in the hot path, partial limits and aggregates
before shuffles, top-k without a global sort, filters and column pruning at the scan."""

from __future__ import annotations

import pytest

from ticketlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_tickets", "ticket_upsert", "agent_performance", "anomaly_detection", "ticket_summary", "conflict_details"],
)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_keep_first_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.clean_tickets(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_aggregates_are_partial_before_the_shuffle(spark, data_dir):
    assert "partial_count" in _plan(jobs.count_by_agent(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize(
    ("name", "scans"),
    [("export_file_quality", 2), ("invalid_row_quarantine", 2), ("load_constraint_violations", 3), ("cleaned_validation_report", 4)],
)
def test_tables_are_not_read_again_for_every_count(spark, data_dir, name, scans):
    assert _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).count("FileScan parquet") == scans


def test_top_k_has_no_global_sort(spark, data_dir):
    df = jobs.unresolved_over_24h(spark, f"{data_dir}/sf0.001")
    assert "TakeOrderedAndProject" in _plan(df)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    df = jobs.tickets_by_priority(spark, f"{data_dir}/sf0.001").select("ticket_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(priority), EqualTo(priority,Critical)]" in plan
    scan = jobs.count_by_agent(spark, f"{data_dir}/sf0.001")
    assert "ReadSchema: struct<agent_id:string>" in _plan(scan)
