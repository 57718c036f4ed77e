"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints are cut into segments so few that two close ones differ in at most one bit of some
segment.  Every fingerprint looks up the segment values at most one bit away from its own; the
matches are verified on all 64 bits.  Equal fingerprints are merged before the search, so copies
cost nothing there, and linked fingerprints are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.storage import saved, shared_folder, table

SEED = 42
SHINGLE_WORDS, MAX_BITS = 3, 3


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the word shingles, repeats included; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words.  A text with fewer words
    than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[last:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of segments of which one differs in at most one bit between linked fingerprints."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct ``fingerprint`` values that differ in 1 to ``max_bits`` bits.

    A fingerprint has a fixed number of values around it, which bounds its pairs at any input size.
    """
    own, near = [], []
    for number, (shift, width) in enumerate(_segments(max_bits)):
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))
        flips = [0, *(1 << bit for bit in range(width))]
        flips = [flip - (1 << 64) if flip >> 63 else flip for flip in flips]
        own.append(F.struct(F.lit(number).alias("segment"), value.alias("value")))
        near += [F.struct(F.lit(number).alias("segment"), value.bitwiseXOR(F.lit(flip)).alias("value")) for flip in flips]
    held = fingerprints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*own)).alias("key"))
    sought = fingerprints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*near)).alias("key"))
    return (
        sought.select("a", "key.*")
        .join(held.select("b", "key.*"), ["segment", "value"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for all nodes of the links ``(a, b)``; the component is its smallest node.

    Each round takes the smallest label of the neighbours and then that label's own label, so the
    number of rounds grows with the logarithm of a chain's length.  Every round is checkpointed.
    """
    shared_folder(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = labels.select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer"))
        nearer = labels.join(offered, "node").select(
            "node", F.least("component", "offer").alias("near"), F.col("component").alias("before")
        )
        jumps = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = nearer.join(jumps, "near").select("node", F.least("near", "far").alias("component"), "before").checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component < before").isEmpty():
            return labels


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; the component
    id is the smallest doc_id reachable over such links.  Null and empty texts share fingerprint 0.
    """
    hashed = saved(docs.select("doc_id", simhash_of(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    distinct = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-values")
    a = distinct.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("a_id"))
    b = distinct.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("b_id"))
    links = close_pairs(distinct, max_bits).join(a, "a").join(b, "b").select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    joined = distinct.join(components(links).withColumnRenamed("node", "first_id"), "first_id", "left")
    groups = joined.select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
