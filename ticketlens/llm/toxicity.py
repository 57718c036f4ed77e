"""Toxic text, learned from confirmed toxic documents and unlabelled ones.

Unlabelled text contains toxic documents too, so it can't serve as clean examples.  The risk of
calling clean text toxic is therefore estimated on unlabelled text and corrected by the share of
toxic documents; where the corrected estimate turns negative, the model has begun to overfit, and
the step goes the other way.

A text is as toxic as its worst stretch, so clean text around a toxic passage doesn't hide it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.labelled import example_texts, fold
from ticketlens.llm.storage import table

TOXIC_EXAMPLES, UNLABELLED_EXAMPLES = 2000, 4000  # documents learned from
GRAM_BYTES, TABLE_BITS = 5, 18
TELLING_GRAMS = 512  # byte groups with a weight, at most: those that most exceed their share of texts in toxic examples
SURE = 4.0  # standard deviations by which they exceed it, so that chance doesn't pick any
STRETCH = 800  # byte groups scored together
BLOCK = 1 << 20  # stretches compared at once
STEPS, RATE = 300, 2.0
FOLDS, HELD_OUT, THRESHOLD = 3, 1, 0.7
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def byte_grams(text: str | None) -> np.ndarray:
    """Hashed groups of neighbouring bytes, in the text's order, without regard to case."""
    data = LOWER[np.frombuffer((text or "").encode(), np.uint8)].astype(np.uint32)
    size = max(0, len(data) - GRAM_BYTES + 1)
    grams = np.zeros(size, np.uint32)
    for k in range(GRAM_BYTES):
        grams = grams * np.uint32(0x01000193) ^ data[k : k + size]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)


@dataclass
class ToxicityModel:
    """A logistic model of the mean weight of the byte groups in a text's worst stretch."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, toxic: list[str], unlabelled: list[str], prior: float) -> ToxicityModel:
        """Learn from whole texts first, then from the stretch of each text that this model finds worst."""
        model = cls(np.zeros(1 << TABLE_BITS, np.float32), float(np.log(max(prior, 1e-3) / (1 - min(prior, 0.999)))))
        if not toxic or not unlabelled:
            return model
        texts = toxic + unlabelled
        model = model.fitted(map(byte_grams, texts), len(toxic), prior)
        return model.fitted((model.worst_stretch(byte_grams(t)) for t in texts), len(toxic), prior)

    def fitted(self, texts: Iterable[np.ndarray], n_toxic: int, prior: float) -> ToxicityModel:
        """Minimise the non-negative positive-unlabelled risk with Adam; ``prior`` is the share of toxic texts.

        The first ``n_toxic`` texts are the toxic examples.
        """
        model = ToxicityModel(np.zeros_like(self.weights), self.bias)
        parts = [np.unique(grams, return_counts=True) for grams in texts]
        n_unlabelled = len(parts) - n_toxic
        rows = np.repeat(np.arange(len(parts)), [len(g) for g, _ in parts])
        grams = np.concatenate([g for g, _ in parts])
        shares = np.concatenate([c / max(1, c.sum()) for _, c in parts]).astype(np.float32)
        in_toxic = np.bincount(grams[rows < n_toxic], minlength=1 << TABLE_BITS) / n_toxic
        in_any = np.bincount(grams[rows >= n_toxic], minlength=1 << TABLE_BITS) / n_unlabelled
        surplus = (in_toxic - in_any) * np.sqrt(n_toxic / (in_any + 1 / n_unlabelled))  # in standard deviations
        chosen = np.zeros(1 << TABLE_BITS, bool)
        chosen[np.argsort(-surplus, kind="stable")[:TELLING_GRAMS]] = True
        chosen &= surplus > SURE
        rows, grams, shares = (x[chosen[grams]] for x in (rows, grams, shares))
        is_toxic = np.arange(len(parts)) < n_toxic
        mean, square, bias_mean, bias_square = np.zeros_like(model.weights), np.zeros_like(model.weights), 0.0, 0.0
        for step in range(1, STEPS + 1):
            score = np.bincount(rows, model.weights[grams] * shares, len(parts)) + model.bias
            chance = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
            clean_risk = np.logaddexp(0, score)
            corrected = clean_risk[~is_toxic].mean() - prior * clean_risk[is_toxic].mean()
            # Slopes of the risk of missing toxic text, and of the corrected risk of accusing clean text.
            missed = np.where(is_toxic, prior * (chance - 1) / n_toxic, 0)
            accused = np.where(is_toxic, -prior * chance / n_toxic, chance / n_unlabelled)
            slope = missed + accused if corrected >= 0 else -accused
            by_gram = np.bincount(grams, slope[rows] * shares, len(model.weights))
            mean, square = 0.9 * mean + 0.1 * by_gram, 0.99 * square + 0.01 * by_gram**2
            bias_mean, bias_square = 0.9 * bias_mean + 0.1 * slope.sum(), 0.99 * bias_square + 0.01 * slope.sum() ** 2
            a, b = 1 - 0.9**step, 1 - 0.99**step
            model.weights -= (20 * RATE * (mean / a) / (np.sqrt(square / b) + 1e-7)).astype(np.float32)
            model.bias -= 0.1 * RATE * (bias_mean / a) / (np.sqrt(bias_square / b) + 1e-7)
        return model

    def worst_stretch(self, grams: np.ndarray) -> np.ndarray:
        """The ``STRETCH`` neighbouring byte groups with the greatest weight; all of them in a shorter text."""
        if len(grams) <= STRETCH:
            return grams
        most, start = -np.inf, 0
        for first in range(0, len(grams) - STRETCH + 1, BLOCK):
            sums = np.append(0.0, np.cumsum(self.weights[grams[first : first + BLOCK + STRETCH - 1]], dtype=np.float64))
            totals = sums[STRETCH:] - sums[:-STRETCH]
            if totals.max() > most:
                most, start = totals.max(), first + int(totals.argmax())
        return grams[start : start + STRETCH]

    def score(self, text: str | None) -> float:
        """Chance from 0 to 1 that the text is toxic; for an empty text, that of the bias alone."""
        grams = self.worst_stretch(byte_grams(text))
        value = self.bias + (float(self.weights[grams].mean()) if len(grams) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(value, -50, 50))))


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on bounded samples outside the held-out fold; other labels only give the share of toxic documents."""
    usable = labels.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    toxic = example_texts(docs, usable.where("toxic = 1"), TOXIC_EXAMPLES)
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    unlabelled = example_texts(docs, docs.where(fold(F.col("doc_id"), FOLDS) != HELD_OUT), UNLABELLED_EXAMPLES)
    return ToxicityModel.fit(toxic["text"].tolist(), unlabelled["text"].tolist(), float(prior))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of each whole text; the broadcast model has a fixed size."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return score(text)


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = table(spark, sf_dir, "documents")
    model = learned_toxicity(docs, table(spark, sf_dir, "labels"))
    held_out = (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out")
    scored = docs.select("doc_id", held_out, toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
