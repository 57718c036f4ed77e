"""Held-out quality and output shape of the two learned estimates."""

from __future__ import annotations

from pyspark.sql import functions as F

from ticketlens import jobs
from ticketlens.operators import models


def test_resolution_model_beats_median_on_holdout(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    store = jobs.store(spark, folder)
    result = models.resolution_time_model(store)
    assert result.metrics["holdout_rows"] > 0
    assert result.metrics["holdout_error"] <= 0.92 * result.metrics["baseline_error"]
    open_ids = store.filter(F.col("status").isin("Open", "Escalated")).select("ticket_id")
    predictions = result.predictions
    assert predictions.count() == open_ids.count() == predictions.select("ticket_id").distinct().count()
    assert predictions.filter(F.col("predicted_resolution_hrs").isNull() | (F.col("predicted_resolution_hrs") < 0)).count() == 0


def test_category_classifier_beats_majority_on_holdout(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    cleaned = jobs.cleaned(spark, folder)
    result = models.category_classifier(jobs.store(spark, folder), cleaned)
    assert result.metrics["holdout_accuracy"] >= result.metrics["majority_share"] + 0.15
    wanted = cleaned.filter(
        F.col("ticket_id").isNotNull() & (F.col("category").isNull() | ~F.col("category").isin("General", "Billing", "Technical"))
    )
    got = result.predictions
    assert got.count() == wanted.count() == got.select("ticket_id").distinct().count()
    assert {r[0] for r in got.select("predicted_category").distinct().collect()} <= {"General", "Billing", "Technical"}


def test_summary_text_ignores_case_and_padding(spark):
    df = spark.createDataFrame([("  Printer\tJAM ",), ("printer jam",)], "s string")
    assert {r[0] for r in df.select(models.summary_text(F.col("s"))).collect()} == {"printer jam"}


def test_the_median_is_not_gathered_in_one_task(spark, data_dir, monkeypatch):
    store = jobs.store(spark, f"{data_dir}/sf0.001")
    labels = store.where("status = 'Resolved' AND resolution_time_hrs >= 0 AND response_time_hrs IS NOT NULL").withColumn("label", F.log1p("resolution_time_hrs"))
    median = labels.where("ticket_id NOT LIKE '%0'").agg(F.percentile("label", 0.5)).first()[0]
    expected = labels.where("ticket_id LIKE '%0'").agg(F.avg(F.abs(F.col("label") - median))).first()[0]
    monkeypatch.setattr(models.F, "percentile", None)  # it holds all distinct values in one task
    assert abs(models.resolution_time_model(store, max_iter=1).metrics["baseline_error"] - expected) < 1e-9
