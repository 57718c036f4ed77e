"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a period, repeated at least ``MIN_REPEATS`` times, that can't be made
longer.  Every run holds a Lyndon word, one smaller than all its own endings, as its root, and the root is
the longest Lyndon word at its place for the usual or the inverted order of words.  So each place has
two candidates, which are extended to both sides by longest common extensions: these come from suffix
trees of the words and of their reversal.

Most text has no runs.  The trees are only built where a group of words occurs twice in a document,
which every run needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.repeated_passages import Words, kept_words
from ticketlens.llm.slices import text_slices

MIN_WORDS, MIN_REPEATS = 24, 3
SLICE_BYTES = 4 << 20  # text scanned at once
BASE = 0x9E3779B97F4A7C15


class SuffixTree:
    """Ukkonen's tree of a sequence of numbers from 0 on, with constant-time longest common extensions."""

    def __init__(self, text: list[int]):
        self.text = [*text, -1]  # the end is smaller than every word
        self._grow()
        self.ranks, between = self._tour(inverted=False)
        # The walk from one leaf to another turns at their lowest common ancestor, the least deep node on the way.
        self.lowest = [np.array(between, np.int32)]
        while (step := 1 << (len(self.lowest) - 1)) * 2 <= len(between):
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[:-step], last[step:]))

    def _grow(self) -> None:
        """Add the numbers one by one; ``children`` is None for a leaf, and leaves are made in the order of their suffixes."""
        text, size = self.text, len(self.text)
        begin, end, link, children = [0], [0], [0], [{}]
        node = edge = length = waiting = 0  # the place reached, and the suffixes not yet in the tree
        for at, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                child = children[node].get(text[edge])
                if child is None:
                    children[node][text[edge]] = len(begin)
                    begin.append(at), end.append(size), link.append(0), children.append(None)
                    if unlinked:
                        link[unlinked], unlinked = node, 0
                else:
                    span = end[child] - begin[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    split = begin[child] + length
                    if text[split] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    middle = len(begin)
                    begin += (begin[child], at)
                    end += (split, size)
                    link += (0, 0)
                    children += ({text[split]: child, word: middle + 1}, None)
                    children[node][text[edge]] = middle
                    begin[child] = split
                    if unlinked:
                        link[unlinked] = middle
                    unlinked = middle
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, at - waiting + 1
        self.begin, self.end, self.children = begin, end, children

    def _tour(self, inverted: bool) -> tuple[np.ndarray, list[int]]:
        """Rank of each suffix in the order of the walk, and the least depth between neighbouring leaves."""
        begin, end, children, size = self.begin, self.end, self.children, len(self.text)
        leaves, between, least = [], [], size
        waiting = [(0, 0)]
        while waiting:
            node, above = waiting.pop()
            if above < least:
                least = above
            below = children[node]
            if below is None:
                leaves.append(begin[node] - above)
                between.append(least)
                least = size
                continue
            depth = above + end[node] - begin[node]
            order = sorted(below, reverse=not inverted)
            if inverted and order[0] == -1:
                order.append(order.pop(0))  # the end comes last onto the stack, so first in the walk
            waiting += [(below[word], depth) for word in order]
        ranks = np.empty(size, np.int64)
        ranks[leaves] = np.arange(size)
        return ranks, between

    def inverted_ranks(self) -> np.ndarray:
        """Ranks when larger words come first; an ending still comes before what it begins."""
        return self._tour(inverted=True)[0]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes at ``a`` and ``b``, which differ."""
        low, high = np.sort([self.ranks[a], self.ranks[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(a), np.int64)
        for number in np.unique(level):
            here = level == number
            table = self.lowest[number]
            found[here] = np.minimum(table[low[here] + 1], table[high[here] + 1 - (1 << int(number))])
        return found


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For each place the next one with a smaller rank; the last rank is the smallest of all."""
    following, open_places = np.zeros(len(ranks), np.int64), []
    for place, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            following[open_places.pop()] = place
        open_places.append(place)
    return following[:-1]


def runs_of(text: list[int], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of start, length and period of all runs in a sequence of numbers from 0 on, by start and period."""
    size = len(text)
    if size < min_words:
        return np.zeros((0, 3), np.int64)
    forward, backward = SuffixTree(text), SuffixTree(text[::-1])
    found = []
    for ranks in (forward.ranks, forward.inverted_ranks()):
        begin, end = np.arange(size), _next_smaller(ranks.tolist())
        left = backward.common(size - begin, size - end)
        right = forward.common(begin, end)
        found.append(np.stack([begin - left, left + end - begin + right, end - begin], axis=1))
    rows = np.concatenate(found)
    rows = rows[rows[:, 1] >= np.maximum(min_words, min_repeats * rows[:, 2])]
    return np.unique(rows[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _recurring(words: Words, group: int) -> np.ndarray:
    """Which words lie in a group of ``group`` words that occurs at least twice in its text."""
    covered = np.zeros(len(words.starts) + 1, np.int64)
    if len(words.starts) < group:
        return covered[:-1] > 0
    power = np.cumprod(np.full(len(words.hashes), BASE, np.uint64))
    inverse = np.cumprod(np.full(len(words.hashes), pow(BASE, -1, 1 << 64), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(words.hashes * power))
    groups = (sums[group:] - sums[:-group]) * inverse[: len(sums) - group]
    owner = words.owner[: len(groups)]
    inside = np.flatnonzero(owner == words.owner[group - 1 :])
    if not len(inside):
        return covered[:-1] > 0
    keys = (groups[inside] ^ (groups[inside] >> np.uint64(31))) + owner[inside].astype(np.uint64) * np.uint64(BASE)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = inside[order[np.append(same, False) | np.append(False, same)]]
    covered[again] += 1
    covered[again + group] -= 1  # each group begins at another word, so no place is named twice
    return np.cumsum(covered[:-1]) > 0


def text_runs(texts: list[str | None], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[np.ndarray]:
    """``runs_of`` the words of each text; null counts as empty."""
    words = Words.of([(t or "").encode() for t in texts])
    found: list[list[np.ndarray]] = [[] for _ in texts]
    # A run's words without its first or last period make up such a group or a longer one, and together all of it.
    wanted = _recurring(words, min_words - min_words // min_repeats)
    edges = np.ones(len(wanted), bool)
    edges[1:] = (wanted[1:] != wanted[:-1]) | (words.owner[1:] != words.owner[:-1])
    begins = np.flatnonzero(edges)
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(wanted)]):
        if wanted[begin]:
            numbers: dict[bytes, int] = {}
            spans = zip(words.starts[begin:end].tolist(), words.ends[begin:end].tolist())
            runs = runs_of([numbers.setdefault(words.joined[a:b], len(numbers)) for a, b in spans], min_words, min_repeats)
            owner = words.owner[begin]
            runs[:, 0] += begin - np.searchsorted(words.owner, owner)
            found[owner].append(runs)
    return [np.concatenate(f) if f else np.zeros((0, 3), np.int64) for f in found]


RUN_SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs(doc_id, text, ...)``.

    ``runs`` lists each run of at least ``min_words`` words and ``min_repeats`` periods by start, counted in
    words from 0, and period.  ``collapsed`` is the text with single spaces and without the words of any run
    that follow its first period.  Null, empty and blank texts have no runs and collapse to ''.  Each row
    is treated alone, so repeated rows and ids, or missing ones, change nothing; no rows give no rows.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            texts = part.column("text").to_pylist()
            runs = text_runs(texts, min_words, min_repeats)
            collapsed = [kept_words(t, r[:, 0] + r[:, 2], r[:, :2].sum(1))[2] if len(r) else kept_words(t, None, None)[2] for t, r in zip(texts, runs)]
            flat = np.concatenate(runs)
            structs = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            columns = [part.column("doc_id"), pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(find, RUN_SCHEMA)


def strongest_run(runs: Column) -> Column:
    """The run repeated most often, compared exactly; of equal ones the first.  Null without runs."""
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    return F.aggregate(
        runs, none, lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Short form of ``periodic_runs``: number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
