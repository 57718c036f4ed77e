"""Periodic runs, exact duplicates and the dataset manifest against plain versions of themselves.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketlens.llm import exact_duplicates, manifest, periodic_runs

SCHEMA = "doc_id long, source string, text string, runs string, keep_id string, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words: list[int], min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    text, found = np.array(words), []
    for period in range(1, len(words) // min_repeats + 1):
        same = np.concatenate([[0], (text[period:] == text[:-period]).astype(int), [0]])
        edges = np.flatnonzero(np.diff(same)).tolist()
        for start, stop in zip(edges[::2], edges[1::2]):
            length = stop - start + period
            run = text[start : start + length]
            smaller = any((run[q:] == run[:-q]).all() for q in range(1, period))
            if length >= max(min_words, min_repeats * period) and not smaller:
                found.append((start, length, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_words(source: random.Random) -> list[int]:
    """Few different words, mostly repeating from some place on."""
    words = [source.randrange(source.choice([1, 2, 3, 5])) for _ in range(source.randint(0, 70))]
    if words and source.random() < 0.7:
        start = source.randrange(len(words))
        period = 1 + (len(words) - start) // source.randint(2, 8)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("min_words, min_repeats", [(24, 3), (6, 3), (4, 2)])
def test_runs_match_a_plain_search(min_words, min_repeats):
    source = random.Random(min_words)
    cases = [random_words(source) for _ in range(400)]
    expected = [plain_runs(c, min_words, min_repeats) for c in cases]
    assert sum(map(len, expected)) > 50
    assert [[tuple(r) for r in periodic_runs.runs_of(c, min_words, min_repeats).tolist()] for c in cases] == expected
    texts = [" \n".join(f"é{w}" for w in c) for c in cases]
    assert [[tuple(r) for r in runs.tolist()] for runs in periodic_runs.text_runs(texts, min_words, min_repeats)] == expected


def test_suffix_trees_give_common_extensions():
    source = random.Random(4)
    for _ in range(50):
        text = [source.randrange(3) for _ in range(40)]
        tree = periodic_runs.SuffixTree(text)
        assert np.argsort(tree.ranks).tolist() == sorted(range(41), key=lambda i: [*text[i:], -1])
        assert np.argsort(tree.inverted_ranks()).tolist() == sorted(range(41), key=lambda i: [*(-w for w in text[i:]), -9])
        a, b = (np.array(x) for x in zip(*[(i, j) for i in range(41) for j in range(41) if i != j]))
        common = [next(k for k in range(42) if text[i + k : i + k + 1] != text[j + k : j + k + 1] or i + k >= 40 or j + k >= 40) for i, j in zip(a, b)]
        assert tree.common(a, b).tolist() == common


def test_runs_of_documents(spark):
    line = "to be or not " * 7 + "at all " + "no " * 30 + "end"
    rows = [(1, "s", line, "x", "x", "x"), (1, "s", line, "x", "x", "x"), (None, None, None, None, None, None), (2, "s", " \n", "x", "x", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = periodic_runs.periodic_runs(docs).orderBy("doc_id").collect()
    assert [(r.doc_id, len(r.runs), r.collapsed) for r in found] == [(None, 0, ""), (1, 2, "to be or not at all no end"), (1, 2, "to be or not at all no end"), (2, 0, "")]
    short = periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).where("doc_id = 1").first()
    assert tuple(short)[1:7] == (2, 30, 30, 1, 30000, sha("0,28,4\n30,30,1\n"))
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_perfect_hashes_have_a_slot_for_each_digest():
    source = np.random.default_rng(2)
    for size in (0, 1, 2, 3, 50, 5000):
        digests = source.integers(0, 1 << 63, (size, 4), dtype=np.uint64)
        hashed = exact_duplicates.PerfectHash.of(digests)
        assert sorted(hashed.slots(digests).tolist()) == list(range(size))
        strangers = hashed.slots(source.integers(0, 1 << 63, (100, 4), dtype=np.uint64))
        assert ((strangers >= -1) & (strangers < max(size, 1))).all()


def duplicate_cases() -> list[tuple]:
    source = random.Random(8)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a b", " a b", *(f"text {i}" for i in range(40))]
    ids = [None, None, 7, 7, *range(200)]
    return [(i, "s", source.choice(texts), "x", "x", "x") for i in ids]


@pytest.mark.parametrize("seen", ["doc_id <= 100", "false", "true", "doc_id % 2 = 1"])
def test_exact_copies_match_a_plain_search(spark, monkeypatch, seen):
    monkeypatch.setattr(exact_duplicates, "SHARD_TEXTS", 5)  # several shards, each looked up by several tasks
    monkeypatch.setattr(exact_duplicates, "LARGE_GROUPS", 20)
    rows = duplicate_cases()
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = defaultdict(list)
    for doc_id, _, text, *_ in rows:
        old = {"false": False, "true": True, "doc_id <= 100": (doc_id or 999) <= 100 or doc_id == 0, "doc_id % 2 = 1": (doc_id or 0) % 2 == 1}[seen]
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append((not old, doc_id is None, doc_id or 0, doc_id))
    expected = sorted((str(r[3]), str(min(g)[3]), len(g), sha(t)) for t, g in groups.items() for r in g)
    found = exact_duplicates.exact_copies(docs, F.expr(seen)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.digest.hex()) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_no_documents_have_no_copies(spark):
    assert exact_duplicates.exact_copies(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def plain_tree(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree, and the siblings of each leaf."""
    proofs, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), 3)
        for place, leaves in enumerate(below):
            run = digests[place // 3 * 3 : place // 3 * 3 + 3]
            for leaf in leaves:
                proofs[leaf].append(("".join(run[: place % 3]), "".join(run[place % 3 + 1 :])))
        digests, below = [sha("".join(digests[a : a + 3])) for a in runs], [sum(below[a : a + 3], []) for a in runs]
    return digests[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 300, "a": 1, "é": 10, "z": 2}, {"b": 245, **{f"s{i:03}": 1 for i in range(250)}}])
def test_manifests_match_a_plain_tree(spark, sizes):
    leaves = [(i, source, sha(f"{source}{i}"), "x") for source, size in sizes.items() for i in range(size)]
    table = spark.createDataFrame(random.Random(1).sample(leaves, len(leaves)), "doc_id long, source string, leaf string, root string")
    trees = {source: plain_tree([leaf[2] for leaf in leaves if leaf[1] == source]) for source in sizes}
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    root, above = plain_tree([trees[s][0] for s in names])
    expected = {(i, s): (trees[s][0], root, trees[s][1][i] + above[names.index(s)]) for i, s, *_ in leaves}
    found = manifest.merkle_manifest(table).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("siblings"))).collect()
    assert {(r.doc_id, r.source): (r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in found} == expected and len(found) == len(leaves)
    assert {r.folded for r in found} == {root}


def test_manifests_of_odd_rows(spark):
    rows = [(None, None, "a"), (None, None, "a"), (3, "s", None), (3, "s", "b")]
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    leaves = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("leaf", leaf)
    found = manifest.merkle_manifest(leaves).withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("siblings"))).collect()
    assert {r.leaf for r in found} == {sha("--1:a"), sha("1:31:s-"), sha("1:31:s1:b")}
    assert len(found) == 4 and all(r.folded == r.root for r in found)
    assert manifest.merkle_manifest(leaves.limit(0)).count() == 0
