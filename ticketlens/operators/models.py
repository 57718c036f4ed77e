"""Learned estimates: resolution time of open tickets, and the category of uncategorised tickets.

Both are Spark ML pipelines, trained and applied on the cluster.  Rows are split into training
and holdout by the last digit of ``ticket_id`` (ids ending in 0 are held out), which is stable
across runs and needs no random sample.  Quality is measured on the holdout and returned with
the predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, TicketConfig
from ticketlens.functions.quantiles import exact_quantiles
from ticketlens.functions.text import collapse_whitespace


def is_holdout() -> Column:
    return F.col("ticket_id").endswith("0")


@dataclass
class ModelResult:
    predictions: DataFrame
    metrics: dict[str, float]


# ---------------------------------------------------------------- resolution time


def _resolution_features() -> list:
    cats = ["priority", "category", "agent_id", "status"]
    prepare = SQLTransformer(
        statement=(
            "SELECT *, ln(1 + greatest(response_time_hrs, 0)) AS log_response, "
            "CAST(hour(created_at) AS DOUBLE) AS hour_of_day, CAST(dayofweek(created_at) AS DOUBLE) AS day_of_week "
            "FROM __THIS__"
        )
    )
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in cats] + ["log_response", "hour_of_day", "day_of_week"],
        outputCol="features",
        handleInvalid="keep",
    )
    return [prepare, *indexers, encoder, assembler]


def resolution_time_model(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG, max_iter: int = 15) -> ModelResult:
    """Predict hours to resolution for every Open or Escalated ticket.

    The model learns ln(1 + hours) with absolute loss (the holdout metric is the mean absolute
    difference of ln(1 + hours)), from priority, category, agent, status, response time and
    creation hour and weekday.  Metrics: ``holdout_error``, ``baseline_error`` (predicting the
    training median for all) and ``holdout_rows``.
    """
    usable = tickets.filter(
        (F.col("status") == config.resolved_status)
        & F.col("resolution_time_hrs").isNotNull()
        & (F.col("resolution_time_hrs") >= 0)
        & F.col("response_time_hrs").isNotNull()
    ).withColumn("label", F.log1p("resolution_time_hrs"))
    training = usable.filter(~is_holdout())
    holdout = usable.filter(is_holdout())
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=max_iter, maxDepth=4, seed=7)
    model = Pipeline(stages=[*_resolution_features(), gbt]).fit(training)

    found = exact_quantiles(training, "label", [0.5]).first()["quantiles"]
    median = found[0] if found else None
    scored = model.transform(holdout)
    errors = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("label"))).alias("baseline"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    metrics = {"holdout_error": errors["model"], "baseline_error": errors["baseline"], "holdout_rows": float(errors["rows"])}

    open_tickets = tickets.filter(F.col("status").isin(*config.unresolved_statuses)).withColumn(
        "response_time_hrs", F.coalesce(F.col("response_time_hrs"), F.lit(0.0))
    )
    predictions = model.transform(open_tickets).select(
        "ticket_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_resolution_hrs")
    )
    return ModelResult(predictions, metrics)


# ---------------------------------------------------------------- category from summary


def summary_text(col: Column) -> Column:
    """Summaries compare without case or surrounding and repeated white space."""
    return F.lower(collapse_whitespace(F.coalesce(col, F.lit(""))))


def _category_pipeline(features: int) -> Pipeline:
    tokens = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}]+", minTokenLength=1)
    bigrams = NGram(n=2, inputCol="words", outputCol="bigrams")
    combine = SQLTransformer(statement="SELECT *, concat(words, bigrams) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    label = StringIndexer(inputCol="category", outputCol="label")
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=15, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[tokens, bigrams, combine, tf, idf, label, classifier])


def category_classifier(
    stored: DataFrame, to_label: DataFrame, config: TicketConfig = DEFAULT_CONFIG, features: int = 1 << 16
) -> ModelResult:
    """Learn category from the issue summary of stored tickets and label the tickets given.

    ``to_label`` holds cleaned export tickets; those with a non-NULL id whose category is NULL or
    not canonical get ``predicted_category``.  Metrics: ``holdout_accuracy``, ``majority_share``
    (share of the most common training category) and ``holdout_rows``.
    """
    known = stored.filter(F.col("category").isin(*config.categories)).select(
        "ticket_id", "category", summary_text(F.col("issue_summary")).alias("text")
    )
    training = known.filter(~is_holdout())
    holdout = known.filter(is_holdout())
    model = _category_pipeline(features).fit(training)
    labels = model.stages[-2].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)

    scored = to_name.transform(model.transform(holdout))
    accuracy = scored.agg(
        F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    counts = training.groupBy("category").count().agg(F.max("count"), F.sum("count")).first()
    metrics = {
        "holdout_accuracy": accuracy["accuracy"],
        "majority_share": counts[0] / counts[1],
        "holdout_rows": float(accuracy["rows"]),
    }

    unlabeled = to_label.filter(
        F.col("ticket_id").isNotNull() & (F.col("category").isNull() | ~F.col("category").isin(*config.categories))
    ).select("ticket_id", summary_text(F.col("issue_summary")).alias("text"), F.lit(None).cast("string").alias("category"))
    # The label indexer is only needed for training; scoring runs the feature stages and the classifier.
    scored_new = unlabeled
    for stage in model.stages:
        if stage is not model.stages[-2]:
            scored_new = stage.transform(scored_new)
    predictions = to_name.transform(scored_new).select("ticket_id", "predicted_category")
    return ModelResult(predictions, metrics)
