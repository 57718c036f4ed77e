"""A Merkle manifest: one root digest for a dataset, and a proof for each row that it belongs to it.

The rows of each source form a tree, in which every few neighbouring digests are hashed into one; the
sources' own roots form another tree above them.  The digests of a level stand side by side in one
hexadecimal string, cut into aligned blocks, so no task ever holds the level of a large source.  In a
block, substrings of fixed width are hashed into the next level, and the substrings on both sides of
a digest are its siblings.  The blocks' top digests are the rows of the next round.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.storage import saved

FANOUT, BLOCK_LEVELS, DIGEST = 3, 5, 64  # digests hashed together, levels of a block, hexadecimal digits
BLOCK = FANOUT**BLOCK_LEVELS


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values: each its length in bytes, a colon and its text; a null is a hyphen."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes(tree, digest, row, ...)`` with each node's place ``at`` in its tree and the tree's size ``total``.

    Rows are sorted by range; only one small row for each tree and partition is counted up in order.
    """
    keys = ["tree", *order, "digest"]
    ranged = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = saved(ranged.select("tree", "digest", "row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")), "nodes")
    tree = Window.partitionBy("tree")
    parts = ranged.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("lines"))
    parts = parts.select(
        "tree",
        "part",
        (F.sum("lines").over(tree.orderBy("part")) - F.col("lines") - F.col("first")).alias("shift"),
        F.sum("lines").over(tree).alias("total"),
    )
    return ranged.join(parts, ["tree", "part"]).select("tree", (F.col("line") + F.col("shift")).alias("at"), "total", "digest", "row")


def _next_level(level: Column) -> Column:
    """Digests of each run of ``FANOUT`` digests in a level's string; the last run may have fewer."""
    width = FANOUT * DIGEST
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(F.substring(level, run * width + 1, F.lit(width)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes with the strings of all their levels, up to the block's or the tree's top."""
    members = F.sort_array(F.collect_list(F.struct("at", "digest", "row")))
    blocks = nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("members"), F.first("total").alias("total"))
    depth = reduce(add, ((F.col("total") > FANOUT**k).cast("int") for k in range(BLOCK_LEVELS)))
    rounds = F.slice(F.array(*map(F.lit, range(BLOCK_LEVELS))), F.lit(1), depth)
    bottom = F.array(F.array_join("members.digest", ""))
    levels = F.aggregate(rounds, bottom, lambda done, _: F.concat(done, F.array(_next_level(F.element_at(done, -1)))))
    return blocks.withColumn("levels", levels)


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those blocks' top digests, and so on until each tree is one block."""
    layers = [saved(_blocks(nodes), "manifest")]
    while not layers[-1].where(F.col("total") > BLOCK).isEmpty():
        tops = layers[-1].select(
            "tree",
            F.col("block").alias("at"),
            F.ceil(F.col("total") / BLOCK).alias("total"),
            F.element_at("levels", -1).alias("digest"),
            F.lit(None).cast("int").alias("row"),
        )
        layers.append(saved(_blocks(tops), "manifest"))
    return layers


def _siblings(levels: Column, at: Column) -> Column:
    """Digests to the left and right of a node in its run, and of the nodes above it, up to the block's top."""
    widths = F.slice(F.array(*(F.lit(FANOUT**k) for k in range(BLOCK_LEVELS))), F.lit(1), F.size(levels) - 1)

    def beside(width: Column, number: Column) -> Column:
        place = F.floor(at % BLOCK / width).cast("int")
        level, inside = F.get(levels, number), place % FANOUT
        left = F.substring(level, (place - inside) * DIGEST + 1, inside * DIGEST)
        right = F.substring(level, (place + 1) * DIGEST + 1, (FANOUT - 1 - inside) * DIGEST)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(widths, beside)


def _descended(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Nodes of the lowest layer with all their siblings; ``above`` has those of each tree, as its block 0."""
    for layer in reversed(layers):
        blocks = layer.join(above, ["tree", "block"]).withColumn("member", F.explode("members"))
        siblings = F.concat(_siblings(F.col("levels"), F.col("member.at")), F.col("siblings"))
        nodes = blocks.select("tree", "member.*", "subroot", "root", siblings.alias("siblings"))
        above = nodes.select("tree", F.col("at").alias("block"), "subroot", "root", "siblings")
    return nodes


def merkle_manifest(leaves: DataFrame) -> DataFrame:
    """Add ``subroot``, ``root`` and ``siblings`` to ``leaves(source, doc_id, leaf, ...)``.

    Leaves stand in the order of their doc_id within each source, and sources in the byte order of
    their names; nulls come first, and rows that share an id are ordered by their digests.
    ``siblings`` is the row's proof: the digests left and right of it, level by level up to the root.
    A row alone in its source is that source's subroot, and a dataset of one source has its subroot
    as root.  No rows give no rows.  Columns of ``leaves`` named like new ones are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "siblings")]
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    nodes = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), F.struct(*kept).alias("row"))
    layers = _layers(_placed(nodes, "doc_id"))
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.element_at("levels", -1).alias("digest"))
    sources = _layers(_placed(subroots.withColumn("row", F.struct("name")), "name"))
    root = sources[-1].select(
        "tree", "block", F.lit("").alias("subroot"), F.element_at("levels", -1).alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("siblings")
    )
    proven = _descended(sources, root).select(F.col("row.name").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("digest").alias("subroot"), "root", "siblings")
    return _descended(layers, proven).select("row.*", "subroot", "root", "siblings")


def sibling_digests(siblings: Column) -> Column:
    """All digests of a proof in one string, from the row's own level to the root's, left to right."""
    return F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), "")


def folded_root(leaf: Column, siblings: Column) -> Column:
    """The root that a row's digest leads to with its proof; another than the manifest's if the row has changed."""
    return F.aggregate(siblings, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
