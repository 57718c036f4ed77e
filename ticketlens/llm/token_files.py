"""Token-id files in a word-aligned integer coding.

A 64-bit word holds a selector and as many ids as fit at the width it names: sixty of one bit down
to three of twenty.  Ids that need more bits leave a zero in their place and stand in a separate
list of escapes.  Every block of 256 ids begins at a known word, so blocks are coded and decoded
side by side with array operations.

A file is a Parquet row group of such segments: each holds some whole documents, in ascending order
of doc_id, and the segments of all files follow one another by ``shard`` and ``segment``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticketlens.llm.slices import text_slices
from ticketlens.llm.storage import saved, table
from ticketlens.llm.tokens import END_ID, text_encoder, tokenizer_file

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])  # ids in a word, by selector
WIDTHS = 60 // COUNTS  # bits of each
LIMITS = np.uint64(1) << WIDTHS[:-1].astype(np.uint64)  # first id too wide for each selector but the last
BLOCK = 256
SEGMENT_BYTES = 1 << 20  # text whose ids share a segment


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, first word of each block, and positions and values of the escapes of unsigned 64-bit ids."""
    escapes = np.flatnonzero(ids >> np.uint64(WIDTHS[-1]))
    values = ids.astype(np.uint64)
    wide = values[escapes]
    values[escapes] = 0
    blocks, row = -(-len(values) // BLOCK), BLOCK + COUNTS[0]  # a row has room for a last word to run over its end
    grid = np.zeros((blocks, row), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(values)] = values
    grid[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    # The widest of the next ids, by position, for ever longer runs; a run that fits a selector's width may take it.
    widest = np.searchsorted(LIMITS, grid, "right").astype(np.uint8)
    choice, run = np.full((blocks, row), len(COUNTS) - 1, np.uint8), 1
    for selector in range(len(COUNTS) - 1, -1, -1):
        while run < COUNTS[selector]:
            step = min(run, COUNTS[selector] - run)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            run += step
        np.copyto(choice, selector, where=widest <= selector)
    ids_at, chosen = grid.reshape(-1), choice.reshape(-1)
    first = np.arange(blocks) * row
    at, ends, steps = first, first + np.minimum(BLOCK, len(values) - np.arange(blocks) * BLOCK), [first]
    while len(at):  # one word of every unfinished block
        at = at + COUNTS[chosen[at]]
        at, ends = at[at < ends], ends[at < ends]
        steps.append(at)
    at = np.sort(np.concatenate(steps))
    selectors = chosen[at]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selectors):
        mine, place = np.flatnonzero(selectors == s), np.arange(COUNTS[s])
        held = ids_at[at[mine][:, None] + place] << (place * WIDTHS[s]).astype(np.uint64)
        words[mine] |= np.bitwise_or.reduce(held, axis=1)
    return words, np.searchsorted(at, first), escapes, wide


def unpack_ids(words: np.ndarray, starts: np.ndarray, escapes: np.ndarray, wide: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that ``pack_ids`` packed."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
    at = before - before[starts[block]] + block * BLOCK if len(words) else before
    ids = np.zeros(len(starts) * BLOCK + COUNTS[0], np.uint64)
    # A block's last word may run over its end.
    room = (block + 1) * BLOCK - at
    for s in np.unique(selectors):
        mine = np.flatnonzero(selectors == s)
        count, width = np.arange(COUNTS[s]), np.uint64(WIDTHS[s])
        held = (words[mine][:, None] >> (count.astype(np.uint64) * width)) & np.uint64((1 << int(width)) - 1)
        inside = count < room[mine][:, None]
        ids[(at[mine][:, None] + count)[inside]] = held[inside]
    ids = ids[:size]
    ids[escapes] = wide
    return ids


FILE_SCHEMA = (
    "shard int, segment long, doc_ids array<long>, lengths array<int>, "
    "words binary, blocks array<int>, escapes array<int>, wide array<long>"
)
FILE_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), *[pa.list_(pa.int32())] * 2, pa.list_(pa.int64())]
FILE_COLUMNS = [column.split()[0] for column in FILE_SCHEMA.split(", ")]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``docs(doc_id, text)`` in ascending order of doc_id; the files as a DataFrame.

    Each text's ids are followed by ``end_id``.  A null text counts as empty; documents with equal
    ids keep all their rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for number, part in enumerate(text_slices(batches, limit=SEGMENT_BYTES)):
            ids = [encoder.encode(t) + end for t in part.column("text").to_pylist()]
            words, starts, escapes, wide = pack_ids(np.frombuffer(b"".join(ids), "<u4").astype(np.uint64))
            row = [TaskContext.get().partitionId(), number, part.column("doc_id").to_pylist(), [len(x) // 4 for x in ids], words.tobytes(), starts, escapes, wide.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, FILE_TYPES)], FILE_COLUMNS)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(encode, FILE_SCHEMA), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, ids``: every document's ids as little-endian unsigned 32-bit integers, and the ids before it."""
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = files.select("shard", "segment", size.alias("size"))
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))  # one row for each task that wrote
    shards = shards.select("shard", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "segment", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("inside"))
    starts = starts.join(shards, "shard").select("shard", "segment", (F.col("inside") + F.col("shard_start")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                starts, escapes, wide = (np.array(row[c], np.int64) for c in ("blocks", "escapes", "wide"))
                ids = unpack_ids(np.frombuffer(row["words"], np.uint64), starts, escapes, wide.astype(np.uint64), int(lengths.sum()))
                data, ends = ids.astype("<u4").tobytes(), np.cumsum(lengths)
                texts = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(ends - lengths + row["start"]), pa.array(texts, pa.binary())], ["doc_id", "start", "ids"]
                )

    return files.join(starts, ["shard", "segment"]).mapInArrow(decode, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Position, number and checksum of every document's token ids, as read back from the files."""
    read = read_token_files(write_token_files(table(spark, sf_dir, "documents"), tokenizer_file()))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
