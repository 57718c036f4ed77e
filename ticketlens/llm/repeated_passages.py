"""Removal of word passages that occur more than once in a corpus.

A window is a run of consecutive words.  Its minimiser is the smallest hash among the short word
groups inside it, so equal windows have equal minimisers and meet in the same bucket.  Consecutive
windows mostly share their minimiser; they travel there together as one packed string, which moves
each word about three times instead of once per window.  In the bucket, sorting brings equal windows
together, and their words are compared before they count as equal.

Word groups that stand in very many different surroundings, such as a license line, would fill one
bucket.  They are counted first, and a window uses one of them only if it has no other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ticketlens.llm.slices import text_slices
from ticketlens.llm.storage import table

WINDOW_WORDS, GROUP_WORDS = 35, 5
SLICE_BYTES = 4 << 20  # text scanned at once
BLOCK = 1 << 16  # characters hashed at once
BUCKET_BYTES = 4 << 20  # text expected in a bucket
CROWDED = 2000  # surroundings from which a word group is avoided as a minimiser, at least
MOST_CROWDED = 1_000_000  # word groups avoided, at most
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64, for one block of characters."""
    base = 0x100000001B3
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(BLOCK - 1, b, np.uint64))) for b in (base, pow(base, -1, 1 << 64)))


def word_hashes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word of ``joined``, where one space follows every word.

    A word's characters, weighted by powers of a number, are summed and shifted back to the first power.  Sums
    run on from block to block, so only one block of them is held, and a word may span several.
    """
    power, inverse = _powers()
    sums, unshift = np.empty(len(ends), np.uint64), np.empty(len(starts), np.uint64)
    shift, back, total = power[:1], inverse[:1], np.uint64(0)
    for at in range(0, len(joined), BLOCK):
        upto = np.cumsum(joined[at : at + BLOCK] * power[: len(joined) - at]) * shift + total
        here = slice(*np.searchsorted(ends, (at, at + BLOCK)))
        sums[here] = upto[ends[here] - at]
        here = slice(*np.searchsorted(starts, (at, at + BLOCK)))
        unshift[here] = inverse[starts[here] - at] * back
        shift, back, total = shift * power[1] * power[-1:], back * inverse[1] * inverse[-1:], upto[-1]
    return _mixed(np.diff(sums, prepend=np.uint64(0)) * unshift)


class Words(NamedTuple):
    """The words of several texts: joined by single spaces, with offsets, text numbers and hashes."""

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Words:
        data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        space = (data == 32) | (data - np.uint8(9) < 5)
        last = np.flatnonzero(~space[:-1] & space[1:])
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), last, "right")
        keep = ~space
        keep[1:] |= keep[:-1]
        joined = np.where(space, np.uint8(32), data)[keep]
        ends = np.flatnonzero(joined == 32)
        starts = np.append(0, ends[:-1] + 1)[: len(ends)]
        return cls(joined.tobytes(), starts, ends, owner, word_hashes(joined, starts, ends))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _rolling(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` values, by doubling; the result is ``length - 1`` shorter."""
    out, done, rolled = None, 0, values
    size = 1
    while True:
        if length & size:
            out = rolled if out is None else _mixed(out[: len(values) - done - size + 1] * MIX + rolled[done:][: len(values) - done - size + 1])
            done += size
        if done == length:
            return out
        rolled = _mixed(rolled[:-size] * MIX + rolled[size:])
        size *= 2


def _rolling_min(values: np.ndarray, length: int) -> np.ndarray:
    size = 1
    while size * 2 <= length:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    rest = length - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def minimiser_runs(texts: Sequence[str | None], window: int, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Runs of windows with the same minimiser: that, the text's number, the run's first word there, its words."""
    words = Words.of([(t or "").encode() for t in texts])
    if len(words.starts) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), []
    group = min(GROUP_WORDS, window)
    groups = _rolling(words.hashes, group) >> np.uint64(1)
    if len(crowded):
        at = np.minimum(np.searchsorted(crowded, groups), len(crowded) - 1)
        groups |= (crowded[at] == groups).astype(np.uint64) << np.uint64(63)
    least = _rolling_min(groups, window - group + 1)
    owner = words.owner[: len(least)]
    inside = owner == words.owner[window - 1 :]
    changes = np.ones(len(least), bool)
    changes[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    edges = np.append(np.flatnonzero(changes), len(least))
    starts, lasts = edges[:-1], edges[1:] + window - 2
    starts, lasts = starts[inside[starts]], lasts[inside[starts]]
    packed = [words.joined[a:b] for a, b in zip(words.starts[starts].tolist(), words.ends[lasts].tolist())]
    first = np.searchsorted(words.owner, owner[starts])
    return least[starts] & np.uint64((1 << 63) - 1), owner[starts], starts - first, packed


def repeated_windows(passages: list[bytes], copies: np.ndarray, window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per distinct passage the word spans covered by windows that occur at least twice.

    ``copies`` says how often each passage occurs.  Windows are grouped by hash and then compared
    with the text of the first of their group; groups that differ are separated by their texts.
    """
    words = Words.of(passages)
    starts = np.flatnonzero(words.owner[: 1 - window or None] == words.owner[window - 1 :])
    owner = words.owner[starts]
    hashes = _rolling(words.hashes, window)[starts]
    order = np.argsort(hashes, kind="stable")
    firsts = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1]))
    numbers = np.diff(np.append(firsts, len(order)))
    repeated = np.zeros(len(owner), bool)
    repeated[order] = np.repeat(np.add.reduceat(copies[owner][order], firsts) > 1, numbers)
    several = np.repeat(numbers > 1, numbers)
    members, leaders = order[several], order[np.repeat(firsts, numbers)[several]]
    begin, end = words.starts[starts], words.ends[starts + window - 1]
    text = words.joined
    pairs = zip(*(x.tolist() for x in (begin[members], end[members], begin[leaders], end[leaders])))
    differ = np.fromiter((text[a:b] != text[c:d] for a, b, c, d in pairs), bool, len(members))
    if differ.any():
        unsure = members[np.isin(leaders, leaders[differ])]
        found: dict[bytes, int] = defaultdict(int)
        texts = [text[begin[i] : end[i]] for i in unsure]
        for i, t in zip(unsure, texts):
            found[t] += int(copies[owner[i]])
        repeated[unsure] = [found[t] > 1 for t in texts]
    hit = np.flatnonzero(repeated)
    fresh = np.append(True, (np.diff(starts[hit]) > 1) | (np.diff(owner[hit]) > 0))[: len(hit)]
    opening, closing = hit[fresh], hit[np.append(fresh[1:], True)[: len(hit)]]
    base = np.searchsorted(words.owner, owner[opening])
    begins, stops = starts[opening] - base, starts[closing] - base + window
    cuts = np.searchsorted(owner[opening], np.arange(len(passages) + 1))
    return [(begins[a:b], stops[a:b]) for a, b in zip(cuts, cuts[1:])]


BUCKET_SCHEMA = "bucket long, packed binary, packed_size long, passage array<int>, doc_id array<long>, start array<int>"


def _packed_runs(docs: DataFrame, window: int, crowded: np.ndarray, buckets: int) -> DataFrame:
    """Runs of windows by bucket, each distinct passage of a slice once and all compressed together."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            least, owner, start, texts = minimiser_runs(part.column("text").to_pylist(), window, crowded)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            bucket = (_mixed(least) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.append(np.flatnonzero(np.append(True, np.diff(bucket[order]) > 0)), len(order)) if len(order) else [0]
            rows = []
            for a, b in zip(edges, edges[1:]):
                mine = order[a:b]
                distinct: dict[bytes, int] = defaultdict(lambda: len(distinct))
                passage = [distinct[texts[i]] for i in mine.tolist()]
                packed = b"\n".join(distinct)
                rows.append((int(bucket[mine[0]]), pa.compress(packed, "zstd", asbytes=True), len(packed), passage, ids[owner[mine]], start[mine]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), BUCKET_TYPES)], ["bucket", "packed", "packed_size", "passage", "doc_id", "start"]
                )

    return docs.mapInArrow(pack, BUCKET_SCHEMA)


BUCKET_TYPES = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
SPAN_SCHEMA = "doc_id long, begins array<int>, ends array<int>"


def _crowded_groups(docs: DataFrame, window: int) -> np.ndarray:
    """Word groups that are minimisers in more than ``CROWDED`` surroundings, counted over all texts.

    Which groups are avoided only changes the sizes of buckets, never which windows meet.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            least, _, _, texts = minimiser_runs(part.column("text").to_pylist(), window, np.zeros(0, np.uint64))
            different = np.fromiter({hash((m, t)): i for i, (m, t) in enumerate(zip(least.tolist(), texts))}.values(), int)
            value, number = np.unique(least[different], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.astype(np.int64)), pa.array(number)], ["least", "number"])

    counted = docs.mapInArrow(count, "least long, number long").groupBy("least").agg(F.sum("number").alias("number"))
    found = counted.where(F.col("number") > CROWDED).orderBy(F.desc("number"), "least").limit(MOST_CROWDED).select("least").toPandas()["least"]
    return np.sort(found.to_numpy(np.int64).astype(np.uint64))


def _key(doc_id: Column) -> Column:
    """Rows without an id are looked up under one that no document has."""
    return F.coalesce(doc_id, F.lit(-(1 << 63)))


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, begins, ends``: the word ranges of each document covered by windows that occur elsewhere too."""
    docs = docs.select(_key(docs["doc_id"]).alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 3 * size // BUCKET_BYTES + 1

    def find(rows: pa.Table) -> pa.Table:
        distinct: dict[bytes, int] = defaultdict(lambda: len(distinct))
        passages = []
        for row in zip(*(rows.column(c).to_pylist() for c in ("packed", "packed_size"))):
            texts = pa.decompress(row[0], row[1], "zstd", asbytes=True).split(b"\n")
            passages.append(np.array([distinct[t] for t in texts]))
        lists = {c: [x.values.to_numpy() for x in rows.column(c)] for c in ("passage", "doc_id", "start")}
        passage = np.concatenate([own[p] for own, p in zip(passages, lists["passage"])])
        ids, start = np.concatenate(lists["doc_id"]), np.concatenate(lists["start"])
        spans = repeated_windows(list(distinct), np.bincount(passage, minlength=len(distinct)), window)
        hit = np.flatnonzero(np.array([len(a) > 0 for a, _ in spans])[passage])
        return pa.table(
            {
                "doc_id": pa.array(ids[hit]),
                "begins": pa.array([spans[passage[i]][0] + start[i] for i in hit], pa.list_(pa.int32())),
                "ends": pa.array([spans[passage[i]][1] + start[i] for i in hit], pa.list_(pa.int32())),
            }
        )

    runs = _packed_runs(docs, window, _crowded_groups(docs, window), buckets)
    found = runs.groupBy("bucket").applyInArrow(find, SPAN_SCHEMA)
    return found.groupBy("doc_id").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("begins", "ends")))


def kept_words(text: str | None, begins: Sequence[int] | None, ends: Sequence[int] | None) -> tuple[int, int, str]:
    """Number of words, of removed words, and the other words joined by one space."""
    words = (text or "").encode().split()
    if begins is None:
        return len(words), 0, b" ".join(words).decode()
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, np.minimum(begins, len(words)), 1)
    np.add.at(steps, np.minimum(ends, len(words)), -1)
    kept = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


@F.pandas_udf(StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())]))
def without_spans(texts: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """``kept_words`` of each row."""
    return pd.DataFrame(map(kept_words, texts, begins, ends), columns=["n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept`` to ``docs(doc_id, text, ...)``.

    Every word covered by a window whose words also start anywhere else goes, whichever copy it is
    in.  Null texts have no words; texts shorter than a window stay, with single spaces.  Rows that
    share an id, or have none, lose the positions that are repeated in any of them.  Columns of
    ``docs`` with the names of new ones are replaced.
    """
    spans = repeated_spans(docs, window).toDF("_repeated_id", "_begins", "_ends")
    joined = docs.join(spans, _key(docs["doc_id"]) == F.col("_repeated_id"), "left")
    others = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    return joined.withColumn("_cut", without_spans(docs["text"], "_begins", "_ends")).select(*others, "_cut.*")


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and the digest of what remains of every document without its repeated passages."""
    kept = without_repeated_passages(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
