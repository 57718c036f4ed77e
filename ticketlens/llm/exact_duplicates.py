"""Exact duplicates of texts, looked up in a minimal perfect hash over the texts seen before.

The digests of earlier texts are split into shards of bounded size.  Each shard has a perfect hash that
gives every digest a slot of its own, without gaps; the slot holds the whole digest and says which row
was kept.  A new text whose digest is in its slot repeats an earlier one.  All others are grouped
among themselves.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.storage import saved, table

SHARD_TEXTS = 20_000  # distinct texts expected in a shard
LARGE_GROUPS = 1000  # a group with more than one in so many rows is large, so there are fewer than that
DIGEST_BYTES = 32


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each stretch of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def digest_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    return np.frombuffer(b"".join(column.to_pylist()), "<u8").reshape(-1, DIGEST_BYTES // 8)


class PerfectHash(NamedTuple):
    """Gives each of n digests its own slot from 0 to n - 1.

    A level marks the places that exactly one digest falls on; the others go on to the next, smaller
    level.  A digest's slot is the number of marks before its own.
    """

    sizes: list[int]
    marks: np.ndarray

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (digests[:, 0] + np.uint64(level) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        """Build for distinct digests."""
        sizes, marks = [], [np.zeros(0, bool)]
        while len(digests):
            sizes.append(2 * len(digests))
            places = cls._places(digests, len(sizes), sizes[-1])
            marks.append(np.bincount(places, minlength=sizes[-1]) == 1)
            digests = digests[~marks[-1][places]]
        return cls(sizes, np.concatenate(marks))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest.  One that the hash wasn't built for gets any slot, or -1."""
        slots, before, begin = np.full(len(digests), -1), np.cumsum(self.marks) - 1, 0
        for level, size in enumerate(self.sizes, 1):
            at = begin + self._places(digests, level, size)
            found = (slots < 0) & self.marks[at]
            slots[found] = before[at[found]]
            begin += size
        return slots


INDEX_SCHEMA = "shard long, sizes array<long>, marks binary, digests binary, keep array<struct<unnamed:boolean,doc_id:long,line:long>>"
GROUP_SCHEMA = "digest binary, keep struct<unnamed:boolean,doc_id:long,line:long>, copies long"


def text_index(groups: DataFrame, shards: int) -> DataFrame:
    """One row a shard for ``groups(digest, keep)`` with distinct digests: the hash, and its slots' contents."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        digests = digest_rows(rows["digest"])
        hashed = PerfectHash.of(digests)
        order = np.argsort(hashed.slots(digests))
        columns = [[key[0].as_py()], [hashed.sizes], [np.packbits(hashed.marks).tobytes()], [digests[order].tobytes()], [rows["keep"].take(order).to_pylist()]]
        return pa.table(columns, schema=INDEX_ARROW)

    keyed = groups.select(F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"), "digest", "keep")
    return keyed.groupBy("shard").applyInArrow(build, INDEX_SCHEMA)


KEEP_ARROW = pa.struct([("unnamed", pa.bool_()), ("doc_id", pa.int64()), ("line", pa.int64())])
INDEX_ARROW = pa.schema(
    [("shard", pa.int64()), ("sizes", pa.list_(pa.int64())), ("marks", pa.binary()), ("digests", pa.binary()), ("keep", pa.list_(KEEP_ARROW))]
)


def looked_up(groups: DataFrame, index: DataFrame, shards: int, parts: int = 1) -> DataFrame:
    """``groups(digest, keep, copies)`` with the kept row of the index where that holds the same digest.

    Each shard is looked up by ``parts`` tasks, so that many new texts can be held against few old ones.
    """

    def find(slots: pa.Table, rows: pa.Table) -> pa.Table:
        keep = rows["keep"].combine_chunks()
        if slots.num_rows and rows.num_rows:
            held = slots.to_pylist()[0]
            known, sought = np.frombuffer(held["digests"], "<u8").reshape(-1, DIGEST_BYTES // 8), digest_rows(rows["digest"])
            marks = np.unpackbits(np.frombuffer(held["marks"], np.uint8), count=sum(held["sizes"])).astype(bool)
            slot = PerfectHash(held["sizes"], marks).slots(sought)
            same = (slot >= 0) & (known[slot] == sought).all(1)
            kept = [held["keep"][s] if hit else own for s, hit, own in zip(slot.tolist(), same.tolist(), keep.to_pylist())]
            keep = pa.array(kept, KEEP_ARROW)
        return pa.table({"digest": rows["digest"], "keep": keep, "copies": rows["copies"]})

    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    part = F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(parts)).alias("part")
    sought = groups.select(shard, part, "digest", "keep", "copies").groupBy("shard", "part")
    held = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select("shard", F.col("part").cast("long"), "sizes", "marks", "digests", "keep")
    return held.groupBy("shard", "part").cogroup(sought).applyInArrow(find, GROUP_SCHEMA)


def exact_copies(docs: DataFrame, seen: Column) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``docs(doc_id, text, ...)``.

    Texts are equal when only the amount and kind of white space differs; null and empty ones are equal
    too.  One row of each group of equal texts is ``kept``: the smallest doc_id among the rows for which
    ``seen`` is true, or among the others if none is.  Rows without an id come after all others, and
    of rows that share one the first in the table is kept.  No rows give no rows.
    """
    named = docs.select("doc_id", F.coalesce(seen, F.lit(False)).alias("seen"), text_digest(F.col("text")).alias("digest"))
    rows = saved(named.withColumn("line", F.monotonically_increasing_id()), "digests")
    keep = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "line")).alias("keep")
    groups = saved(rows.groupBy("seen", "digest").agg(keep, F.count("*").alias("copies")), "groups")
    old, new = groups.where("seen"), groups.where("NOT seen")
    texts = old.count()
    shards = texts // SHARD_TEXTS + 1
    found = looked_up(new, text_index(old, shards), shards, new.count() // (shards * SHARD_TEXTS) + 1)
    merged = old.select("digest", "keep", "copies").unionByName(found)
    # Where a new group was found in the index, both of its rows name the same kept row.
    merged = saved(merged.groupBy("digest").agg(F.first("keep").alias("keep"), F.sum("copies").alias("group_size")), "merged")

    # Rows of large groups stay where they are; those groups are few, whatever the table's size.
    large = F.col("group_size") * LARGE_GROUPS > rows.count()
    few = F.broadcast(merged.where(large))
    others = rows.join(few.select("digest"), "digest", "left_anti")
    joined = rows.join(few, "digest").unionByName(others.join(merged.where(~large), "digest"))
    kept = (F.col("keep.line") == F.col("line")).alias("kept")
    return joined.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept, "digest")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for each one; the half with the lower ids counts as seen before."""
    docs = table(spark, sf_dir, "documents")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    copies = exact_copies(docs, F.col("doc_id") <= F.lit(middle))
    return copies.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
