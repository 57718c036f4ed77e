"""Bounded samples of labelled documents to learn from, apart from rows held out for testing."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_EXAMPLE = 100_000  # characters; longer texts are scored like all others but not learned from


def fold(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: the CRC-32 of its id as text, modulo ``folds``; null ids are in fold 0."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def examples(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``doc_id, text`` of the documents with ``size`` of the ids in ``wanted``, chosen by a hash of the id."""
    ids = wanted.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, LONGEST_EXAMPLE))
    return texts.join(F.broadcast(ids), "doc_id", "left_semi")


def example_texts(docs: DataFrame, wanted: DataFrame, size: int) -> pd.DataFrame:
    """At most ``size`` examples, brought to the driver with texts of at most ``LONGEST_EXAMPLE`` characters."""
    return examples(docs, wanted, size).toPandas().sort_values("doc_id").head(size)
