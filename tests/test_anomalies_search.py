"""IQR thresholds, anomaly rules, search filters and the approximate operators."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens import jobs
from ticketlens.operators import search
from ticketlens.operators.features import featured_tickets
from ticketlens.functions.ordering import rank_by_time

SCHEMA = (
    "ticket_id string, created_at timestamp_ntz, category string, priority string, status string, "
    "response_time_hrs double, resolution_time_hrs double, agent_id string, customer_rating double, issue_summary string"
)
R = dt.datetime(2025, 10, 7, 5, 20)


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v double")


def test_search_filters(spark, data_dir):
    featured = jobs.stored_with_features(spark, f"{data_dir}/sf0.001")
    pdf = featured.toPandas()

    def ids(**kw):
        return [r["ticket_id"] for r in search.ticket_search(featured, limit=10**6, **kw).collect()]

    high = ids(filters={"priority": "High"})
    assert high == sorted(pdf.loc[pdf.priority == "High", "ticket_id"])
    assert ids(filters={"priority__ne": "High"}) == sorted(pdf.loc[pdf.priority != "High", "ticket_id"])
    assert ids(filters={"resolution_time_hrs__gte": 48}) == sorted(pdf.loc[pdf.resolution_time_hrs >= 48, "ticket_id"])
    assert ids(filters={"resolution_time_hrs__isnull": True}) == sorted(pdf.loc[pdf.resolution_time_hrs.isna(), "ticket_id"])
    assert ids(filters={"resolution_time_hrs": None}) == sorted(pdf.loc[pdf.resolution_time_hrs.isna(), "ticket_id"])
    assert ids(filters={"priority__in": []}) == []
    assert ids(filters={"priority__in": "High"}) == []
    assert ids(filters={"is_unresolved": 1}) == sorted(pdf.loc[pdf.is_unresolved, "ticket_id"])
    like = ids(filters={"agent_id__like": "agt-1_0"})
    assert like == sorted(pdf.loc[pdf.agent_id.str.fullmatch(r"AGT-1.0"), "ticket_id"])
    # A value that looks like SQL is a literal and matches nothing (made up for the test).
    assert ids(filters={"ticket_id": "x' OR '1'='1"}) == []
    page = search.ticket_search(featured, order_by="created_at", descending=True, limit=5, offset=3, columns=["ticket_id"])
    expected = pdf.sort_values(["created_at", "ticket_id"], ascending=[False, True]).ticket_id.tolist()[3:8]
    assert [r[0] for r in page.collect()] == expected
    assert search.ticket_search(featured, limit=-5).count() == 1
    assert ids(filters={"priority_level": 2.5}) == ids(filters={"priority_level": "many"}) == []
    assert ids(filters={"priority_level__gte": 2.5}) == sorted(pdf.loc[pdf.priority_level >= 3, "ticket_id"])
    assert ids(filters={"priority_level__in": [2.5, "3"]}) == sorted(pdf.loc[pdf.priority_level == 3, "ticket_id"])
    middle = pdf.created_at.sort_values().iloc[len(pdf) // 2].to_pydatetime()
    assert ids(filters={"created_at__lt": middle}) == sorted(pdf.loc[pdf.created_at < middle, "ticket_id"])


@pytest.mark.parametrize(
    "kwargs",
    [dict(filters={"nope": 1}), dict(filters={"priority__between": 1}), dict(columns=["nope"]), dict(order_by="nope")],
)
def test_search_rejects_unknown_names(spark, data_dir, kwargs):
    featured = jobs.stored_with_features(spark, f"{data_dir}/sf0.001")
    with pytest.raises(search.SearchError):
        search.ticket_search(featured, **kwargs)


def test_lookup_limits(spark, data_dir):
    featured = jobs.stored_with_features(spark, f"{data_dir}/sf0.001")
    everyone = featured.filter(F.col("agent_id") == "AGT-100").count()
    assert search.tickets_where(featured, "agent_id", "AGT-100", -1).count() == everyone
    assert search.tickets_where(featured, "agent_id", None).count() == 0
    assert search.ticket_by_id(featured, "absent").count() == 0


def test_rank_by_time_matches_sorted_positions(spark):
    rows = [(f"f{i:03d}", dt.datetime(2024, 1, 1) + dt.timedelta(minutes=(i * 37) % 101)) for i in range(101)]
    df = spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz").repartition(7)
    ranked = {r["file_name"]: r["rank"] for r in rank_by_time(df, "exported_at", "file_name", "rank").collect()}
    expected = {name: i + 1 for i, (name, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert ranked == expected


def _rank_ok(values, v, p, e):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= math.floor((p - e) * n) and above >= math.floor((1 - p - e) * n)


def test_approximate_percentiles_respect_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    store = jobs.store(spark, folder).toPandas()
    values = store.resolution_time_hrs.dropna().tolist()
    med = jobs.approx_median_resolution_time(spark, folder).first()
    assert med["resolved_ticket_count"] == len(values) and _rank_ok(values, med[0], 0.5, 0.01)
    th = jobs.approx_iqr_thresholds(spark, folder).first()
    assert th["sample_size"] == len(values)
    assert _rank_ok(values, th["q1"], 0.25, 0.001) and _rank_ok(values, th["q3"], 0.75, 0.001)
    per_agent = jobs.approx_resolution_percentiles_by_agent(spark, folder).collect()
    groups = store.dropna(subset=["resolution_time_hrs"]).groupby("agent_id").resolution_time_hrs.apply(list)
    assert len(per_agent) == len(groups)
    for r in per_agent:
        vals = groups[r["agent_id"]]
        assert r["resolved_ticket_count"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5, 0.01) and _rank_ok(vals, r["p90"], 0.9, 0.01)


def test_approximate_flagged_count_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    records = jobs.anomaly_records(spark, folder)
    exact = records.filter(F.col("ticket_id") != "").select("ticket_id").distinct().count()
    got = jobs.approx_flagged_ticket_count(spark, folder).first()
    assert abs(got["flagged_tickets"] - exact) <= 0.02 * exact
    assert got["records"] == records.count()
