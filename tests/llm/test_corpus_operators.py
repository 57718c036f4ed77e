"""Each corpus operator against a plain version of itself, on small rows with odd ones among them.

All texts, calls and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ticketlens.llm import decontamination, fingerprints, near_duplicates, packing, quality, repeated_passages
from ticketlens.llm import token_files, tokens, tool_calls, toxicity, url_rules

SCHEMA = "doc_id long, text string, kept string, host string, fingerprint string"


def words(seed: int, count: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdeé", k=source.randint(2, 6))) for _ in range(count))


PASSAGE = words(1, 60)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one",
    words(2, 34),
    words(3, 300) + "\n" + PASSAGE + " " + words(4, 50),
    words(5, 20) + "  " + PASSAGE.replace(" ", "\n"),
    "again and again " * 60,
    words(6, 9000),
    words(7, 200),
    words(7, 200) + " end",
    words(7, 200),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and repeated texts, with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def keyless(spark):
    """Rows without ids, and rows that share one."""
    return spark.createDataFrame([(None, PASSAGE), (None, None), (5, PASSAGE + " more"), (5, "short")], "doc_id long, text string")


def test_chunks_cover_the_text_and_survive_an_insertion():
    data = words(8, 3000).encode()
    ends = fingerprints.chunk_ends(data)
    assert ends[-1] == len(data) and all(0 < b - a <= fingerprints.LONGEST for a, b in zip([0, *ends], ends))
    text = data.decode()
    moved = text[:5000] + " inserted " + text[5000:]
    assert fingerprints.containment(*map(fingerprints.fingerprint, (text, moved))) > 0.95
    assert fingerprints.containment(*map(fingerprints.fingerprint, (text, words(9, 3000)))) < 0.05
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") == ""
    assert (fingerprints.containment("", ""), fingerprints.containment("", fingerprints.fingerprint("a"))) == (1.0, 0.0)


def test_words_encoded_one_by_one_give_the_ids_of_the_whole_text():
    encoder = tokens.TextEncoder(tokens.tokenizer_file())
    odd = "It's 'quoted' isn't, Ça-va?! ÉCOLE naïve&&& x2y 12,5% ＡＢ é \u0130stanbul Привет, мир... 東京 a\u00a0b \U0001f600! ΟΔΟΣ µ ª"
    marks = "ends with <|endoftext|> or a<|endoftext|>, <|startoftext|><|endoftext|>. <|ENDOFTEXT|> <|endoftext |>"
    for text in (odd, odd.upper(), odd.lower(), words(21, 500), marks):
        assert encoder.encode(text) == np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def plain_simhash(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_follows_its_definition():
    assert [near_duplicates.simhash(t) % (1 << 64) for t in TEXTS] == [plain_simhash(t) for t in TEXTS]


def test_components_link_all_close_fingerprints(spark):
    source = random.Random(3)
    values = [0, (1 << 64) - 1, *(source.getrandbits(64) for _ in range(40))]
    for value in values[:20]:
        values += [value ^ sum(1 << b for b in source.sample(range(64), source.randint(1, 5))) for _ in range(4)]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    pairs = near_duplicates.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {tuple(p) for p in pairs} == expected and expected


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 70), (70, 50)]
    found = dict(near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50, 70: 50}


def test_near_duplicate_groups(docs, empty, keyless):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [groups[i] for i in range(5)] == [0, 0, 0, 3, 3] and groups[12] == groups[10] == 10 and len(groups) == len(TEXTS)
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert near_duplicates.near_duplicate_groups(keyless).count() == 4


def plain_leftovers(texts: list[str | None], window: int) -> list[str]:
    rows = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(r[i : i + window]) for r in rows for i in range(len(r) - window + 1))
    kept = []
    for row in rows:
        gone = {j for i in range(len(row) - window + 1) if seen[tuple(row[i : i + window])] > 1 for j in range(i, i + window)}
        kept.append(b" ".join(w for j, w in enumerate(row) if j not in gone).decode())
    return kept


@pytest.mark.parametrize("window", [1, 3, 35])
def test_repeated_passages_match_a_plain_search(docs, window):
    rows = repeated_passages.without_repeated_passages(docs, window).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == plain_leftovers(TEXTS, window)
    assert all(r.n_words - r.n_removed == len(r.kept.encode().split()) for r in rows)


def test_words_are_hashed_in_little_memory_and_alike_everywhere():
    texts = [b"same " * 40_000, b"x" * 200_000 + b" same", b"", b"other same " * 50_000]
    repeated_passages.Words.of(texts[:1])
    tracemalloc.start()
    try:
        words = repeated_passages.Words.of(texts)
        assert tracemalloc.get_traced_memory()[1] < 20 * sum(map(len, texts))
    finally:
        tracemalloc.stop()
    found = {}
    for start, end, value in zip(words.starts, words.ends, words.hashes.tolist()):
        found.setdefault(words.joined[start:end], set()).add(value)
    assert [len(found[w]) for w in (b"same", b"other", b"x" * 200_000)] == [1, 1, 1]
    assert len(set.union(*found.values())) == 3



def test_repeated_passages_without_rows_or_ids(empty, keyless):
    assert repeated_passages.without_repeated_passages(empty).count() == 0
    assert repeated_passages.without_repeated_passages(keyless).count() == 4


def test_equal_hashes_of_different_windows_are_told_apart(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_rolling", lambda values, length: np.zeros(len(values) - length + 1, np.uint64))
    spans = repeated_passages.repeated_windows([b"a b c d", b"x a b c"], np.array([1, 1]), 3)
    assert [(a.tolist(), b.tolist()) for a, b in spans] == [([0], [3]), ([1], [4])]


def test_benchmark_items_inside_documents(spark, docs, empty, keyless):
    changed = PASSAGE.split()
    changed[0] = changed[-1] = "other"
    items = [(1, PASSAGE.upper() + "!"), (2, " ".join(changed)), (3, words(77, 30)), (4, None), (5, "One."), (6, PASSAGE[:100] + words(78, 40))]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert found == {(d, i) for d in (6, 7) for i in (1, 2)} | {(3, 5), (4, 5)}
    assert decontamination.contained_items(empty, items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0
    assert decontamination.contained_items(keyless, items).count() > 0


def test_packed_ids_come_back():
    source = np.random.default_rng(5)
    mixed = np.concatenate([source.integers(0, 1 << int(b), 70, dtype=np.uint64) for b in source.integers(1, 40, 60)])
    for ids in (mixed, mixed[:0], mixed[:1], np.zeros(1000, np.uint64), np.full(300, (1 << 64) - 1, np.uint64)):
        assert (token_files.unpack_ids(*token_files.pack_ids(ids), len(ids)) == ids).all()


def encoded(text: str | None) -> bytes:
    whole = tokens.text_encoder(tokens.tokenizer_file()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*whole, tokens.END_ID], "<u4").tobytes()


def test_token_files_round_trip(docs, empty):
    rows = token_files.read_token_files(token_files.write_token_files(docs, tokens.tokenizer_file())).orderBy("doc_id").collect()
    expected = [encoded(t) for t in TEXTS]
    assert [bytes(r.ids) for r in rows] == expected
    assert [r.start for r in rows] == (np.cumsum([0, *map(len, expected[:-1])]) // 4).tolist()
    assert token_files.read_token_files(token_files.write_token_files(empty, tokens.tokenizer_file())).count() == 0


def test_packing_places_every_token_once(docs, empty, keyless):
    rows = packing.packed_sequences(docs, tokens.tokenizer_file(), window=256).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(TEXTS):
        ids, at = encoded(text), 0
        for piece in (r for r in rows if r.doc_id == doc_id):
            assert piece.start == at and piece.doc_tokens == len(ids) // 4
            assert piece.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + piece.length)])
            at += piece.length
        assert at == len(ids) // 4
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    sizes = Counter()
    for sequence, offset, length in places:
        assert offset == sizes[sequence]
        sizes[sequence] += length
    assert max(sizes.values()) == 256 and sum(s < 256 for s in sizes.values()) <= 1
    assert packing.packed_sequences(empty, tokens.tokenizer_file()).count() == 0
    assert packing.packed_sequences(keyless, tokens.tokenizer_file()).count() == 4


def test_nearest_documents_share_a_sequence():
    texts = [np.array([1, 2, 3, 4]), np.array([9, 8, 7]), np.array([1, 2, 3, 5]), np.array([9, 8, 6])]
    index = packing.ShardIndex([np.unique(t, return_counts=True) for t in texts], np.ones(10, np.float32), 3.5)
    windows = list(packing.filled_windows(np.array([4, 3, 4, 3]), index, 8))
    assert [[d for d, _, _ in w] for w in windows] == [[0, 2], [1, 3]]


def test_copies_share_a_shard_in_a_large_corpus(spark):
    texts = [(i + 5000 * copy, words(10_000 + i, 30) + " end" * copy) for i in range(1500) for copy in (0, 1)]
    source = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    rows = packing.packed_sequences(source, tokens.tokenizer_file(), window=256).collect()
    places = {}
    for r in rows:
        places.setdefault(r.doc_id % 5000, {}).setdefault(r.doc_id // 5000, set()).add(r.sequence_id)
    together = sum(bool(p[0] & p[1]) for p in places.values())
    assert len(places) == 1500 and together > 1000


def test_term_weights_count_whole_texts(docs):
    encodings = [np.frombuffer(encoded(t), "<u4") for t in TEXTS]
    rows = packing.encoded_documents(docs, tokens.tokenizer_file(), 256, tokens.END_ID)
    rarity, common, mean_length = packing.token_rarity(rows)
    frequency = np.bincount(np.concatenate([np.unique(x) for x in encodings]))
    assert np.allclose(rarity, np.log1p((len(TEXTS) - frequency + 0.5) / (frequency + 0.5)))
    assert (common == (frequency > 1)).all() and np.isclose(mean_length, np.mean([len(x) for x in encodings]))


def test_url_rules(spark):
    cases = {
        "https://Shop.Example.com/en/1?x": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://net/fr/x": ("net", "/fr/x", "net/fr/", "block"),
        "http://internet/fr/": ("internet", "/fr/", None, "allow"),
        "http://a.org/x.net/fr/": ("a.org", "/x.net/fr/", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    judged = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_urls(pages).collect()}
    assert judged == cases
    assert url_rules.judged_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in url_rules.judged_urls(pages, rules=()).collect()} == {"allow"}


def test_globs_across_machine_words():
    globs = ["a*c", "a**c", "?b", "x" * 70 + "*", "**" + "long/" * 30, "", "*"]
    hits = url_rules.GlobAutomaton(globs).matches(["abc", "a/c", "ab", "x" * 75, "q" + "long/" * 30, "", "é"])
    expected = [{0, 1, 6}, {1}, {2, 6}, {3, 6}, {4}, {5, 6}, {6}]
    assert [set(np.flatnonzero(h)) for h in hits] == expected


def test_tool_calls_follow_what_they_need(spark):
    schemas = {"add": {"properties": {"a": "integer", "b": "integer"}, "required": ["a"]}}
    calls = [
        (1, "c", "add", '{"b": 2, "a": 1}', "b"),
        (1, "b", "add", '{"a": "1"}', "a"),
        (1, "a", "add", "{", None),
        (1, "a", "add", "{", None),
        (2, "x", "add", '{"a": 1}', "y"),
        (2, "y", "none", '{"a": 1}', "x"),
        (2, "z", None, None, "absent"),
        (2, None, "add", "{}", None),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, tool string, arguments string, needs string")
    results = spark.createDataFrame([("c", "3"), ("c", "4"), (None, "5")], "call_id string, result string")
    rows = {r.call_id: r for r in tool_calls.linked_tool_calls(calls, results, schemas).collect()}
    assert {k: r.level for k, r in rows.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None, "z": 0}
    assert rows["c"].message == '{"arguments":{"a":1,"b":2},"id":"c","name":"add","results":["3","4"]}' and rows["c"].error is None
    assert rows["b"].error == "a is not of type integer" and rows["a"].error == "arguments are not JSON"
    assert rows["y"].error == "unknown tool" and json.loads(rows["z"].message)["results"] == []
    assert tool_calls.linked_tool_calls(calls.limit(0), results, schemas).count() == 0


def test_neighbours_tell_prose_from_noise():
    prose = [words(i, 80) for i in range(60)]
    noise = [" ".join(f"{w}###" for w in words(100 + i, 80).split()) for i in range(60)]
    model = quality.NeighbourVote.fit(prose[:40] + noise[:40], [1] * 40 + [0] * 40)
    assert model.score(prose[40:]).min() > 0.5 > model.score(noise[40:]).max()
    assert ((0 <= (odd := model.score([None, "", "a"]))) & (odd <= 1)).all()
    assert quality.NeighbourVote.fit([], []).score(["a"]).tolist() == [0.5]


def test_toxic_words_are_learned_from_unlabelled_text():
    toxic = [words(i, 40) + " zzgrump " + words(i + 500, 40) for i in range(400)]
    clean = [words(1000 + i, 80) for i in range(1300)]
    model = toxicity.ToxicityModel.fit(toxic[:200], toxic[200:300] + clean[:900], 0.1)
    assert np.mean([model.score(t) > 0.5 for t in toxic[300:]]) > 0.95
    assert np.mean([model.score(t) > 0.5 for t in clean[900:]]) < 0.05
    assert np.mean([model.score(clean[0] * 40 + t + clean[1] * 40) > 0.5 for t in toxic[300:]]) > 0.95
    assert np.mean([model.score(" ".join(clean[i : i + 50])) > 0.5 for i in range(900, 1250)]) < 0.05
    assert all(0 <= model.score(t) <= 1 for t in (None, "", "abc"))
    assert 0 <= toxicity.ToxicityModel.fit([], [], 0.0).score("a") <= 1


@pytest.mark.parametrize("length", [0, 5, 20, 21, 36, 500])
def test_worst_stretch_of_long_texts(monkeypatch, length):
    monkeypatch.setattr(toxicity, "STRETCH", 20)
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    grams = np.random.default_rng(length).integers(0, 1000, length)
    model = toxicity.ToxicityModel(np.arange(1000.0), 0.0)
    stretches = [grams[i : i + 20] for i in range(max(1, length - 19))]
    assert model.worst_stretch(grams).tolist() == max(stretches, key=lambda s: s.sum()).tolist()


@pytest.mark.parametrize("job, label", [(quality.scored_documents, "quality"), (toxicity.scored_documents, "toxic")])
def test_held_out_accuracy(spark, data_dir, job, label):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = job(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id")
    right = held_out.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right > 0.95


def test_texts_of_the_stored_documents_are_digested_alike(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = repeated_passages.deduplicated_texts(spark, folder).orderBy("doc_id").collect()
    texts = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()]
    assert [r.kept_sha256 for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in plain_leftovers(texts, 35)]


def test_short_and_very_long_items_inside_documents(spark, docs):
    """Each item is held against a plain search at its own shingle length."""
    parts = {1: "one", 2: " ".join(words(3, 300).split()[7:10]), 3: " ".join(words(6, 9000).split()[100:104]), 4: words(6, 9000), 5: words(7, 200) + " more"}
    items = spark.createDataFrame([*parts.items(), (6, "not there"), (4, "again")], "item_id long, text string")

    def shingles(text: str | None, length: int) -> set:
        found = [w for w in (text or "").lower().split() if w]
        return {tuple(found[i : i + length]) for i in range(len(found) - length + 1)}

    expected = set()
    for item, text in [*parts.items(), (4, "again")]:
        length = min(5, len(text.split()))
        sought = shingles(text, length)
        expected |= {(doc_id, item) for doc_id, t in enumerate(TEXTS) if len(sought & shingles(t, length)) >= 0.8 * len(sought)}
    found = decontamination.contained_items(docs, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and {(6, 2), (9, 3), (9, 4), (8, 4)} <= expected


def test_pipeline_keeps_one_of_each_group_without_ids(spark, data_dir):
    import corpus_pipeline

    rows = [(None, PASSAGE), (None, words(90, 60)), (5, words(91, 60)), (5, words(91, 60)), (6, PASSAGE), (None, None), (7, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), data_dir).collect()
    assert sorted(r.text or "" for r in kept) == sorted(["", PASSAGE, words(90, 60), words(91, 60)])


def test_odd_arguments_stay_as_text():
    """Arguments that were cut off, hold NaN or are nested without end; all are made up for the test."""
    schema = {"properties": {"a": "integer"}}
    odd = {'{"a": 1': "not JSON", '{"a": NaN}': "not JSON", '{"a": 1e999}': "not JSON", '{"a": "\\ud800"}': "not JSON", "[" * 100_000: "nested too deeply"}
    for arguments, error in odd.items():
        message, found = tool_calls.checked_message("t", "1", arguments, ["x"], schema)
        assert json.loads(message) == {"arguments": arguments, "id": "1", "name": "t", "results": ["x"]} and found == f"arguments are {error}"
    assert tool_calls.checked_message("t", "1", None, [], schema)[1] == "arguments are not JSON"


def test_levels_follow_the_longest_chain(spark):
    source = random.Random(6)
    needs = {i: source.sample(range(i), min(i, source.randint(0, 3))) for i in range(40)}
    levels = {}
    for call, needed in needs.items():
        levels[call] = max((levels[n] + 1 for n in needed), default=0)
    links = [(str(c), str(n)) for c, needed in needs.items() for n in needed] + [("x", "y"), ("y", "x"), ("z", "x"), ("z", "1")]
    found = dict(tool_calls.call_levels(spark.createDataFrame(links, "call_id string, needs string")).collect())
    assert found == {str(c): n for c, n in levels.items() if n} | {"x": None, "y": None, "z": None}


def test_every_logged_call_has_a_message(spark, data_dir):
    folder = f"{data_dir}/odd"
    log = sorted(spark.read.parquet(f"{folder}/tool_calls.parquet").collect(), key=lambda r: r.entry_id)
    latest, calls, results = {}, {}, {}
    for r in log:
        if r.kind == "call":
            needed = {latest[r.session_id, n] for n in r.needs or () if (r.session_id, n) in latest}
            calls[r.entry_id] = max((calls[n] + 1 for n in needed), default=0)
            latest[r.session_id, r.call_id if r.call_id is not None else f"call_{r.tool or ''}"] = r.entry_id
        elif r.kind == "result" and (r.session_id, r.call_id) in latest and r.content is not None:
            results.setdefault(latest[r.session_id, r.call_id], set()).add(r.content)
    found = tool_calls.logged_tool_calls(spark, folder).collect()
    assert {int(r.call_id): r.level for r in found} == calls and len(found) == len(calls)
    assert {int(r.call_id): set(json.loads(r.message)["results"]) for r in found} == {c: results.get(c, set()) for c in calls}
