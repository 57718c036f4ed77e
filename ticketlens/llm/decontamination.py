"""Benchmark items that occur inside documents, found by MinHash sketches and verified exactly.

A document of thousands of words resembles no item of thirty, so whole-set resemblance says nothing.
The search is one-sided instead: an item's sketch holds its smallest shingle hashes, and a document
is a candidate if it contains one of them.  Items are partitioned by their number of shingles, and
each partition has a sketch just long enough that an item contained to the demanded share must have
a sketch entry in the document.  Candidates are verified on all shingles of the item.  Items shorter than
a shingle are one themselves, and documents are also searched for groups of as many words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.storage import table

SHINGLE_WORDS, MIN_CONTAINMENT = 5, 0.8
BLOCK_ENTRIES = 500_000  # sketch entries, of two numbers each, that one pass over the documents broadcasts


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingle_hashes(text: Column, lengths: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """Distinct 64-bit hashes of the groups of as many consecutive words as ``lengths`` say."""

    def hashes(found: Column, length: int) -> Column:
        starts = F.slice(F.sequence(F.lit(0), F.size(found)), F.lit(1), F.greatest(F.size(found) - length + 1, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(found, i + k) for k in range(length))))

    # The words are bound once by the outer lambda; each shingle then reads them by position.
    return F.transform(F.array(words_of(text)), lambda found: F.array_distinct(F.concat(*(hashes(found, n) for n in lengths))))[0]


def contained_items(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, containment`` where a document holds at least that share of an item's shingles.

    ``items`` has ``item_id`` and ``text``; items without words match nothing, and rows with equal
    keys count once at their highest containment.  An item of fewer words than a shingle has to occur
    as it is.  Only sketch entries are broadcast, in blocks of bounded size with one pass over the
    documents each; the shingles of items, however long, are joined to the candidates.
    """
    length = F.size(words_of(F.col("text")))
    lengths = items.select(length.alias("words")).distinct()
    short = sorted(row.words for row in lengths.where(F.col("words").between(1, SHINGLE_WORDS - 1)).collect())
    whole = F.when(length >= SHINGLE_WORDS, shingle_hashes(F.col("text")))
    for words in short:
        whole = whole.when(length == words, shingle_hashes(F.col("text"), (words,)))
    items = items.select("item_id", whole.alias("item_shingles")).where(F.size("item_shingles") > 0)
    items = items.withColumn("item", F.xxhash64("item_id", "item_shingles")).dropDuplicates(["item"])
    # An item of n shingles may miss n - ceil(share * n) of them, so one sketch entry more must occur.
    count = F.size("item_shingles")
    entries = count - F.ceil(count * min_containment - 1e-9).cast("int") + 1
    total = items.agg(F.sum(entries)).first()[0] or 0
    blocks = total // BLOCK_ENTRIES + 1
    sketches = items.select("item", F.explode(F.slice(F.sort_array("item_shingles"), F.lit(1), entries)).alias("hash"))

    held = docs.select("doc_id", shingle_hashes(F.col("text"), (*short, SHINGLE_WORDS)).alias("shingles"))
    sought = held.select("doc_id", "shingles", F.explode("shingles").alias("hash"))

    def search(block: int) -> DataFrame:
        part = sketches.where(F.pmod("hash", F.lit(blocks)) == block)
        return sought.join(F.broadcast(part), "hash").select("doc_id", "shingles", "item")

    share = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    found = reduce(DataFrame.unionAll, map(search, range(blocks))).join(items, "item").select("doc_id", "item_id", share.alias("containment"))
    return found.where(F.col("containment") >= min_containment).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with a benchmark item inside it, the item, and the share of the item found."""
    return contained_items(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
