"""Text quality by the votes of the nearest labelled documents.

Texts are described by pairs of neighbouring characters, folded into classes, and by repeated words, and projected to a
latent space found by singular value decomposition of a labelled sample.  Executors describe the sample,
so the driver gets no texts.  The sample's vectors are broadcast; every document is compared with all of them in blocks, and its nearest neighbours vote
with their labels, weighted by cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ticketlens.llm.labelled import examples, fold
from ticketlens.llm.storage import table

EXAMPLES_PER_LABEL = 1500  # labelled documents learned from, for each label
DIMENSIONS, NEIGHBOURS = 64, 15
SPARE_DIMENSIONS, ROUNDS = 32, 20  # more directions than needed, and passes until they settle
BLOCK = 512  # documents compared at once
FOLDS, THRESHOLD = 5, 0.3
CLASSES = 64


def _character_classes() -> np.ndarray:
    """Class of each byte: letters by themselves, capitals in four classes, digits and other bytes in groups."""
    classes = np.full(256, 63, np.uint16)
    for byte in range(128):
        char = chr(byte)
        if char.islower():
            classes[byte] = byte - ord("a")
        elif char.isupper():
            classes[byte] = 26 + byte % 4
        elif char.isdigit():
            classes[byte] = 30
        elif char == "\n":
            classes[byte] = 31
        elif char.isspace():
            classes[byte] = 32
        else:
            classes[byte] = 33 + byte % 29
    return classes


CLASS_OF = _character_classes()


def text_terms(text: str | None) -> np.ndarray:
    """Square roots of the shares of character-class pairs, and of the share of words that repeat the one before."""
    data = (text or "").encode()
    classes = CLASS_OF[np.frombuffer(data, np.uint8)]
    counts = np.bincount(classes[:-1] * CLASSES + classes[1:], minlength=CLASSES * CLASSES + 1)
    words = data.split()
    shares = counts / max(1, counts.sum())
    shares[-1] = sum(map(eq, words, words[1:])) / max(1, len(words))
    return np.sqrt(shares).astype(np.float32)


@F.pandas_udf(BinaryType())
def packed_terms(texts: pd.Series) -> pd.Series:
    """The terms of each text that are not zero: their numbers, then their values."""

    def pack(text: str | None) -> bytes:
        terms = text_terms(text)
        places = np.flatnonzero(terms)
        return places.astype("<u2").tobytes() + terms[places].astype("<f4").tobytes()

    return texts.map(pack)


def unpacked_terms(packed: list[bytes]) -> np.ndarray:
    """One row of terms for each packed text."""
    terms = np.zeros((len(packed), CLASSES * CLASSES + 1), np.float32)
    for row, data in zip(terms, packed):
        split = len(data) // 3
        row[np.frombuffer(data[:split], "<u2")] = np.frombuffer(data[split:], "<f4")
    return terms


def leading_directions(rows: np.ndarray) -> np.ndarray:
    """The ``DIMENSIONS`` strongest right singular vectors, found by multiplying a small random basis again and again."""
    size = min(DIMENSIONS + SPARE_DIMENSIONS, *rows.shape)
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], size)).astype(np.float32)
    for _ in range(ROUNDS):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
    return basis @ turned[:DIMENSIONS].T


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """Latent vectors of labelled texts; scores are the similarity-weighted share of label 1 among neighbours."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[int]) -> NeighbourVote:
        return cls.fit_terms(np.stack([text_terms(t) for t in texts]) if texts else np.zeros((0, 1)), labels)

    @classmethod
    def fit_terms(cls, terms: np.ndarray, labels: list[int]) -> NeighbourVote:
        """Fit on one row of terms for each label; the rows are changed in place."""
        if not len(terms):
            return cls(np.zeros(1), np.zeros((1, 1)), np.zeros((0, 1)), np.zeros(0))
        weights = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + 1
        terms *= weights
        projection = leading_directions(terms)
        return cls(weights, projection, _unit(terms @ projection), np.array(labels, np.float32))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """One score a text from 0 to 1; 0.5 without any labelled example."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        scores = []
        for at in range(0, len(texts), BLOCK):
            terms = np.stack([text_terms(t) for t in texts[at : at + BLOCK]])
            cosines = _unit((terms * self.weights) @ self.projection) @ self.vectors.T
            count = min(NEIGHBOURS, len(self.labels))
            near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
            votes = np.maximum(np.take_along_axis(cosines, near, 1), 1e-6)
            scores.append((votes * self.labels[near]).sum(1) / votes.sum(1))
        return np.concatenate(scores) if scores else np.zeros(0)


def learned_quality(docs: DataFrame, labels: DataFrame) -> NeighbourVote:
    """Fit on at most ``EXAMPLES_PER_LABEL`` documents of each label outside the held-out fold."""
    usable = labels.where(fold(F.col("doc_id"), FOLDS) != 0)
    packed, labelled = [], []
    for label in (0, 1):
        sample = examples(docs, usable.where(F.col("quality") == label), EXAMPLES_PER_LABEL).select("doc_id", packed_terms("text").alias("terms"))
        rows = sample.toPandas().sort_values("doc_id").head(EXAMPLES_PER_LABEL)
        packed += rows["terms"].tolist()
        labelled += [label] * len(rows)
    return NeighbourVote.fit_terms(unpacked_terms(packed), labelled)


def quality_score(text: Column, model: NeighbourVote) -> Column:
    """Score of each whole text; the broadcast model has a fixed number of vectors."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()), dtype="float64")

    return score(text)


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision for every document; null and empty texts are scored like any other."""
    docs = table(spark, sf_dir, "documents")
    model = learned_quality(docs, table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
