"""Resolved tickets whose issue reads like that of an unresolved one.

Tickets with the same words are merged first, so the search is between sets of words.  It is exact and
runs in two steps:

* Near sets.  Two sets that differ by at most one word on either side are equal once that word is left
  out, so each set is filed under itself and under itself without each of its words.  All sets of one
  size under a key are equally similar to another set there, so four of them stand for all.
* Other sets.  What the first step found says how similar a further match must be to count.  The more
  similar two sets are, the rarer is the rarest word they share, so only a few of each set's rarest
  words are looked up in an index.  Sets that can't find anything better any more are left out.  The sets
  under a word are compared in blocks of bounded size.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, TicketConfig
from ticketlens.operators.sql_common import q
from ticketlens.sources.scratch import materialized

MATCHES, MIN_SIMILARITY = 3, 0.5
COMMON_SHARE = 1000  # a word in more than one of so many sets counts as common; there can't be many of them
BLOCK_SETS = 4000  # sets with a word that one task compares, on either side
LARGE_GROUPS = 1000  # a set of words that more than one in so many tickets has is joined where its tickets are


def issue_words(summary: Column) -> Column:
    """Distinct runs of letters and digits in lower case, in order."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(summary), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))))


def _numbered(keys: list[str], order: list) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``sets(words, ...)`` with ``ranked``: the words by rising number of sets that have them.

    Only common words are counted apart, and these are few enough to broadcast; all others come before them.
    """
    words = sets.select("text", F.explode("words").alias("word"))
    total = sets.count()
    common = words.groupBy("word").agg(F.count("*").alias("found")).where(F.col("found") * COMMON_SHARE > total)
    ranked = words.join(F.broadcast(common), "word", "left").groupBy("text")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "word"))).alias("ranked"))
    return sets.join(ranked.select("text", F.col("ranked.word").alias("ranked")), "text")


def _filed(sets: DataFrame) -> DataFrame:
    """One row for each set and key: the set's text, and its text without each of its words."""
    without = F.transform("words", lambda word: F.array_join(F.array_remove("words", word), " "))
    return sets.withColumn("key", F.explode(F.concat(F.array("text"), without)))


def _near_pairs(sought: DataFrame, held: DataFrame) -> DataFrame:
    """``text, other, similarity, ids`` of the sets that share a key."""
    other = held.select("key", F.col("text").alias("other"), F.col("words").alias("other_words"), "ids")
    shared = F.size(F.array_intersect("words", "other_words"))
    found = sought.join(other, "key").withColumn("similarity", shared / (F.size("words") + F.size("other_words") - shared))
    return found.where(F.col("similarity") >= MIN_SIMILARITY).dropDuplicates(["text", "other"])


def _compared(sought: pa.Table, held: pa.Table) -> pa.Table:
    """The best sets of one block for each set of another, if they are more similar than ``least``."""
    places = defaultdict(list)
    for place, words in enumerate(held["words"].to_pylist()):
        for word in words:
            places[word].append(place)
    index = {word: np.array(found) for word, found in places.items()}
    sizes, none = np.array([len(words) for words in held["words"].to_pylist()]), np.zeros(0, np.int64)
    rows, others, similarities = [none], [none], [np.zeros(0)]
    for row, (words, least) in enumerate(zip(sought["words"].to_pylist(), sought["least"].to_pylist())):
        shared = np.bincount(np.concatenate([none, *(index.get(word, none) for word in words)]), minlength=held.num_rows)
        similarity = shared / (len(words) + sizes - shared)
        good = np.flatnonzero(similarity >= MIN_SIMILARITY if least is None else similarity > least)
        best = good[np.argsort(-similarity[good], kind="stable")[:MATCHES]]
        rows.append(np.full(len(best), row)), others.append(best), similarities.append(similarity[best])
    mine, other = np.concatenate(rows), np.concatenate(others)
    columns = [sought["text"].take(mine), held["text"].take(other), pa.array(np.concatenate(similarities)), held["ids"].take(other)]
    return pa.table(columns, names=["text", "other", "similarity", "ids"])


def _indexed_pairs(sought: DataFrame, held: DataFrame) -> DataFrame:
    """The most similar sets among those that share a ``word``; words of many sets are split into a grid of blocks."""
    counts = sought.groupBy("word").agg(F.count("*").alias("a")).join(held.groupBy("word").agg(F.count("*").alias("b")), "word")
    blocks = counts.select("word", *(F.floor(F.col(c) / BLOCK_SETS).alias(f"{c}_last") for c in "ab")).where("a_last + b_last > 0")

    def dealt(sets: DataFrame, own: str, other: str) -> DataFrame:
        last = {c: F.coalesce(f"{c}_last", F.lit(0)) for c in "ab"}
        placed = sets.join(blocks, "word", "left").withColumn(own, F.pmod(F.xxhash64("text"), last[own] + 1))
        placed = placed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), last[other])))
        return placed.toDF(*placed.columns)  # both sides come from the same table, so their columns need names of their own

    left = dealt(sought.select("word", "text", "words", "least"), "a", "b").groupBy("word", "a", "b")
    right = dealt(held.select("word", "text", "words", "ids"), "b", "a").groupBy("word", "a", "b")
    found = left.cogroup(right).applyInArrow(_compared, "text string, other string, similarity double, ids array<string>")
    return found.dropDuplicates(["text", "other"])


def _best(pairs: DataFrame) -> DataFrame:
    """``text, best``: the most similar tickets of each set, at most ``MATCHES``.  Each set holds one at least."""
    few = pairs.withColumn("_place", _numbered(["text"], [F.desc("similarity"), "other"])).where(F.col("_place") <= MATCHES)
    ordered = F.sort_array(F.collect_list(F.struct("similarity", "other", "ids")), asc=False)
    tickets = F.flatten(F.transform(ordered, lambda m: F.transform(m["ids"], lambda i: F.struct(m["similarity"].alias("similarity"), i.alias("id")))))
    return few.groupBy("text").agg(F.slice(tickets, 1, MATCHES).alias("best"))


def similar_sets(sought: DataFrame, held: DataFrame) -> DataFrame:
    """``text, best`` for the sets ``sought(text, words, ranked)`` with a match among ``held(text, words, ranked, ids)``."""
    size = F.size("words")
    filed = _filed(held).withColumn("_place", _numbered(["key", "size"], ["text"])).where(F.col("_place") <= MATCHES + 1)
    near = materialized(_best(_near_pairs(_filed(sought), filed)), "near-issues")

    least = F.when(F.size("best") == MATCHES, F.element_at("best", -1)["similarity"])
    rest = sought.join(near, "text", "left").withColumn("least", least)
    # Any other set differs by two words on one side, which leaves a similarity of n / (n + 2) at most.
    rest = rest.where(F.col("least").isNull() | (F.col("least") < size / (size + 2)))
    # To be more similar than that, or at least half alike, a set must share more than this many words.
    enough = F.when(F.col("least").isNull(), F.ceil(size * MIN_SIMILARITY) - 1).otherwise(F.floor(size * F.col("least") + 1e-9))
    rest = rest.withColumn("word", F.explode(F.slice("ranked", F.lit(1), (size - enough).cast("int"))))
    index = held.withColumn("word", F.explode(F.slice("ranked", F.lit(1), (size - F.ceil(size * MIN_SIMILARITY) + 1).cast("int"))))
    others = _best(_indexed_pairs(rest, index))

    both = near.unionByName(others).select("text", F.explode("best").alias("match")).select("text", "match.*").distinct()
    both = both.withColumn("rank", _numbered(["text"], [F.desc("similarity"), "id"])).where(F.col("rank") <= MATCHES)
    return both.groupBy("text").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "similarity"))).alias("best"))


def similar_resolved_tickets(stored: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The three resolved tickets most like each unresolved one, at least half alike.

    Similarity is the number of words in both issues over the number in either.  Tickets without words
    or matches have no row.  Which of equally similar tickets are listed is left open.
    """
    tickets = stored.select("ticket_id", "status", issue_words(F.col("issue_summary")).alias("words")).where(F.size("words") > 0)
    tickets = materialized(tickets.withColumn("text", F.array_join("words", " ")), "issues")
    waiting = tickets.where(F.col("status").isin(*config.unresolved_statuses))
    solved = tickets.where(F.col("status") == config.resolved_status)
    few = solved.withColumn("_place", _numbered(["text"], ["ticket_id"])).where(F.col("_place") <= MATCHES)
    held = few.groupBy("text").agg(F.first("words").alias("words"), F.collect_list("ticket_id").alias("ids"))
    sought = waiting.groupBy("text").agg(F.first("words").alias("words"), F.count("*").alias("tickets"))
    sets = materialized(_rarest_first(sought.join(held.drop("words"), "text", "full").withColumn("words", F.split("text", " "))), "issue-sets")
    sets = sets.withColumn("size", F.size("words"))
    found = similar_sets(sets.where("tickets > 0").drop("ids"), sets.where("ids IS NOT NULL"))
    found = materialized(found.join(sets.select("text", "tickets"), "text"), "issue-matches")

    # Tickets that share their words with very many others stay where they are.
    large = F.broadcast(found.where(F.col("tickets") * LARGE_GROUPS > waiting.count()))
    others = waiting.join(large.select("text"), "text", "left_anti").join(found, "text")
    rows = waiting.join(large, "text").unionByName(others).select("ticket_id", F.explode("best").alias("match"))
    return rows.select("ticket_id", "match.rank", F.col("match.id").alias("similar_ticket_id"), "match.similarity")


# ---------------------------------------------------------------- reference SQL (a plain comparison of all pairs)
# The listed tickets are open where several are equally similar, so this states each rank's similarity only.

_WORDS = r"list_distinct(regexp_extract_all(lower(issue_summary), '[\p{L}\p{N}]+'))"
SIMILARITY_BY_RANK_SQL = f"""
WITH t AS (SELECT ticket_id, status, {_WORDS} AS w FROM ticket_store),
pairs AS (
  SELECT a.ticket_id, len(list_intersect(a.w, b.w)) AS shared, len(a.w) + len(b.w) - shared AS either
  FROM t a JOIN t b ON a.status IN ({q(DEFAULT_CONFIG.unresolved_statuses)}) AND b.status = '{DEFAULT_CONFIG.resolved_status}'
  WHERE len(a.w) > 0 AND len(b.w) > 0)
SELECT ticket_id, row_number() OVER (PARTITION BY ticket_id ORDER BY shared / either DESC) AS rank, shared / either AS similarity
FROM pairs WHERE 2 * shared >= either QUALIFY rank <= {MATCHES}"""
