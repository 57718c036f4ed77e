"""Training sequences filled with documents that are alike.

Whole windows are cut from the front of long documents.  What remains of all documents is ordered by
rare terms, so that documents which share them stand side by side, and cut into shards of bounded
size.  A shard indexes its documents by token.  The first unused document seeds a sequence; BM25
returns its nearest unused neighbours, and they fill the window in that order, the last one cut where
the window ends.  Its rest seeds the next sequence, so only a shard's last sequence has padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.slices import text_slices
from ticketlens.llm.storage import saved, table
from ticketlens.llm.tokens import END_ID, text_encoder, tokenizer_file

WINDOW_TOKENS, SHARD_DOCUMENTS = 2048, 400
SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # BM25's k1 and b
PLACING_TERMS = 4  # terms that decide a document's place in the order
TASK_BITS = 40  # sequence ids keep the number within a task in the low bits

ENCODED_SCHEMA = "doc_id long, doc_tokens long, full_crc32 array<long>, rest binary, terms binary, times binary"
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def encoded_documents(docs: DataFrame, tokenizer_path: str, window: int, end_id: int) -> DataFrame:
    """Checksums of the whole windows of each document, the ids after them, and the distinct ids of the whole text with counts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for part in text_slices(batches):
            ids = [encoder.encode(t) + end for t in part.column("text").to_pylist()]
            cuts = [len(x) // (4 * window) * 4 * window for x in ids]
            full = [[zlib.crc32(x[at : at + 4 * window]) for at in range(0, cut, 4 * window)] for x, cut in zip(ids, cuts)]
            rests = [x[c:] for x, c in zip(ids, cuts)]
            counted = [np.unique(np.frombuffer(x, "<u4"), return_counts=True) for x in ids]
            terms, times = ([c[k].astype("<u4").tobytes() for c in counted] for k in (0, 1))
            columns = [part.column("doc_id"), pa.array([len(x) // 4 for x in ids]), pa.array(full, pa.list_(pa.int64()))]
            columns += [pa.array(x, pa.binary()) for x in (rests, terms, times)]
            yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in ENCODED_SCHEMA.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED_SCHEMA)


def token_rarity(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """BM25's inverse document frequency by token id, over all documents, which ids they share, and their mean length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<u4"))
            found = np.pad(found, (0, max(0, len(seen) - len(found))))
            found[: len(seen)] += seen
        token = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(found[token])], ["token", "documents"])

    counted = encoded.select("terms").mapInArrow(count, "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents"))
    documents, length = encoded.agg(F.count("*"), F.avg("doc_tokens")).first()
    rows = counted.toPandas()  # at most one row for each entry of the vocabulary
    frequency = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1)
    frequency[rows["token"].to_numpy(np.int64)] = rows["documents"].to_numpy()
    return np.log1p((documents - frequency + 0.5) / (frequency + 0.5)).astype(np.float32), frequency > 1, float(length or 1)


def placing_ranks(rarity: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A random rank for each token id, lower for rare ones; ids of a single document come last.

    Two documents have the same lowest-ranked term with a chance that is the weight of the terms they
    share among all terms of both, however many other documents there are.
    """
    draws = np.random.default_rng(0).exponential(size=len(rarity)) / np.maximum(rarity, 1e-6) ** 2
    return np.where(common, draws, np.inf).argsort(kind="stable").argsort(kind="stable").astype(np.uint32)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows in tables of ``SHARD_DOCUMENTS``; the last may have fewer."""
    held, size = [], 0
    for batch in batches:
        while size + batch.num_rows >= SHARD_DOCUMENTS:
            taken = SHARD_DOCUMENTS - size
            yield pa.Table.from_batches([*held, batch.slice(0, taken)])
            batch, held, size = batch.slice(taken), [], 0
        held, size = [*held, batch], size + batch.num_rows
    if size:
        yield pa.Table.from_batches(held)


class ShardIndex:
    """An inverted index from token to the documents of a shard with their BM25 weights."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]], rarity: np.ndarray, mean_length: float):
        """``parts`` holds the distinct tokens of each document and how often they occur in it."""
        sizes = np.array([len(p[0]) for p in parts])
        tokens, times = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        documents = np.repeat(np.arange(len(parts)), sizes)
        lengths = np.repeat([p[1].sum() for p in parts], sizes)
        weights = rarity[tokens] * times * (SATURATION + 1) / (times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / mean_length))
        order = np.argsort(tokens, kind="stable")
        self.size, self.documents, self.weights = len(parts), documents[order], weights[order]
        listed, begins, self.counts = np.unique(tokens[order], return_index=True, return_counts=True)
        self.begins = begins
        self.terms = np.split(np.searchsorted(listed, tokens), np.cumsum(sizes)[:-1])

    def scores(self, document: int) -> np.ndarray:
        """BM25 score of every document for the tokens of one."""
        terms = self.terms[document]
        counts = self.counts[terms]
        ends = np.cumsum(counts)
        at = np.arange(ends[-1]) + np.repeat(self.begins[terms] - ends + counts, counts)
        return np.bincount(self.documents[at], self.weights[at], self.size)


def filled_windows(lengths: np.ndarray, index: ShardIndex, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (document, start, length); every token of the documents is in exactly one."""
    used, left = np.zeros(len(lengths), np.int64), lengths > 0
    seed = 0
    while left.any():
        if not left[seed]:
            seed = int(left.argmax())
        pieces, room, document = [], window, seed
        ranked = iter(())
        while room:
            length = min(room, int(lengths[document] - used[document]))
            pieces.append((document, int(used[document]), length))
            used[document] += length
            room -= length
            left[document] = used[document] < lengths[document]
            if len(pieces) == 1 and room:
                others = np.flatnonzero(left)
                ranked = iter(others[np.argsort(-index.scores(seed)[others], kind="stable")].tolist())
            following = next(ranked, None) if room else document
            if following is None:
                break
            document = following
        seed = document
        yield pieces


def packed_sequences(docs: DataFrame, tokenizer_path: str, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of ``docs(doc_id, text)`` with their place in sequences of at most ``window`` tokens.

    Each text's ids are followed by ``end_id``; a null text counts as empty.  Copies of a text stand
    side by side, and a group of any size is cut into shards like the rest.
    """
    encoded = saved(encoded_documents(docs, tokenizer_path, window, end_id), "encoded")
    rarity, common, mean_length = token_rarity(encoded)
    # One number each for every entry of the vocabulary.
    shared = docs.sparkSession.sparkContext.broadcast((rarity, placing_ranks(rarity, common)))

    @F.pandas_udf("binary")
    def place(terms: pd.Series) -> pd.Series:
        ranks = shared.value[1]
        return terms.map(lambda x: np.sort(ranks[np.frombuffer(x, "<u4")])[:PLACING_TERMS].astype(">u4").tobytes())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << TASK_BITS
        for shard in shards(batches):
            pieces = []
            ids, totals = shard["doc_id"].to_pylist(), shard["doc_tokens"].to_pylist()
            for doc_id, tokens, full in zip(ids, totals, shard["full_crc32"].to_pylist()):
                for number, crc in enumerate(full):
                    pieces.append((doc_id, number * window, window, crc, tokens, sequence, 0))
                    sequence += 1
            rests, terms, times = ([np.frombuffer(x, "<u4") for x in shard[c].to_pylist()] for c in ("rest", "terms", "times"))
            lengths = np.array([len(x) for x in rests])
            for filled in filled_windows(lengths, ShardIndex(list(zip(terms, times)), shared.value[0], mean_length), window):
                offset = 0
                for document, start, length in filled:
                    crc = zlib.crc32(rests[document][start : start + length].tobytes())
                    pieces.append((ids[document], totals[document] - int(lengths[document]) + start, length, crc, totals[document], sequence, offset))
                    offset += length
                sequence += 1
            columns = [pa.array(column, pa.int64()) for column in zip(*pieces)]
            yield pa.RecordBatch.from_arrays(columns, [column.split()[0] for column in PIECE_SCHEMA.split(", ")])

    order = ["place", "content", "doc_id"]
    placed = encoded.withColumns({"place": place("terms"), "content": F.xxhash64("full_crc32", "rest")})
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("place", "content").mapInArrow(pack, PIECE_SCHEMA)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_sequences(table(spark, sf_dir, "documents"), tokenizer_file())
