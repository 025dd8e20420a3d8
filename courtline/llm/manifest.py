"""A Merkle manifest of a document table: one digest for the whole, and a proof for every row.

Each row's fields are hashed into a leaf. Per source, leaves stand in the order
of their doc_id, and every ``fan_out`` neighbours are hashed into their parent
until one node is left; the sources' last nodes are joined into the root in the
same way. A level is built by equijoins of its nodes with computed sibling
places: the node in slot zero asks for the nodes in the slots after it and
emits the parent. No source passes through one task, however large it is.

A changed copy of a table can then be checked row by row: its leaf and the
stored digests of its siblings must lead to the root.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.tables import never_null, stored
from courtline.operators.ordering import number_in_order

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """The tables of a manifest.

    ``leaves(doc_id, copy, tree, place, leaf)`` has one row a document;
    ``levels``, from the lowest, have the digests below each inner node:
    (tree, place, digests); ``trees(tree, subroot, root, top)`` has one row a
    source, with the steps from its last node to the root.
    """

    leaves: DataFrame
    levels: list[DataFrame]
    trees: DataFrame
    fan_out: int


def hashed(text: Column) -> Column:
    """Lowercase hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(fields: tuple[str, ...]) -> Column:
    """The digest of a row: each field as its number of bytes, a colon and its value, or ``-`` for null."""
    values = [F.col(name).cast("string") for name in fields]
    return hashed(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)))


def placed(rows: DataFrame, within: str, order: list[str], name: str) -> DataFrame:
    """Add each row's place from 0 in ``order`` among the rows with the same ``within``."""
    everywhere = stored(number_in_order(rows, [F.col(c) for c in (within, *order)], "__at"), "ordered")
    first = everywhere.groupBy(F.col(within).alias("__within")).agg(F.min("__at").alias("__first"))
    return (
        everywhere.join(first, F.col(within) == F.col("__within"))
        .withColumn(name, F.col("__at") - F.col("__first"))
        .drop("__at", "__first", "__within")
    )


def document_leaves(docs: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """doc_id, copy, tree (the source as a key) and leaf of each row; ``copy`` tells rows with one doc_id apart."""
    leaves = docs.select("doc_id", never_null("doc_id").alias("id"), never_null("source").alias("tree"), leaf_digest(fields).alias("leaf"))
    return placed(stored(leaves, "leaves"), "id", ["tree", "leaf"], "copy")


def tree_levels(nodes: DataFrame, fan_out: int) -> tuple[list[DataFrame], DataFrame]:
    """Build one tree for each value of ``nodes(tree, place, digest)``.

    Returns the levels from the lowest, each with the digests below its nodes,
    (tree, place, digests), and the last node of each tree, (tree, digest).
    """
    sizes = stored(nodes.groupBy("tree").agg(F.count("*").alias("nodes")), "tree-sizes")
    left = sizes.agg(F.max("nodes")).first()[0] or 0
    nodes = nodes.join(sizes, "tree").select("tree", "place", "nodes", "digest")
    levels, last = [], nodes.where("nodes = 1").select("tree", "digest")
    while left > 1:
        nodes = nodes.where("nodes > 1")
        slot_zero = nodes.where(F.col("place") % fan_out == 0)
        slots = F.explode(F.sequence(F.lit(0), F.lit(fan_out - 1))).alias("slot")
        siblings = slot_zero.select("tree", F.col("place").alias("zero"), "nodes", slots)
        siblings = siblings.withColumn("place", F.col("zero") + F.col("slot"))
        met = siblings.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
        below = F.transform(F.array_sort(F.collect_list(F.struct("slot", "digest"))), lambda s: s["digest"])
        level = met.groupBy("tree", "zero", "nodes").agg(below.alias("digests"))
        level = level.select(
            "tree",
            F.expr(f"zero div {fan_out}").alias("place"),
            F.expr(f"(nodes + {fan_out - 1}) div {fan_out}").alias("nodes"),
            "digests",
            hashed(F.array_join("digests", "")).alias("digest"),
        )
        nodes = stored(level, f"level-{len(levels)}")
        levels.append(nodes.select("tree", "place", "digests"))
        last = last.unionByName(nodes.where("nodes = 1").select("tree", "digest"))
        left = -(-left // fan_out)
    return levels, last


def with_steps(nodes: DataFrame, levels: list[DataFrame], fan_out: int) -> DataFrame:
    """Add the way up to ``nodes(tree, place, ...)``: ``steps``, from the lowest level to the tree's last node.

    A step has the slot of the node that is led up and the digests of all nodes of its run.
    """
    run = F.expr(f"place div {fan_out}").alias("place")
    step = F.struct((F.col("place") % fan_out).cast("int").alias("slot"), F.col("up.digests").alias("digests"))
    none = F.array().cast("array<struct<slot: int, digests: array<string>>>")

    def led(rows: DataFrame, above: DataFrame) -> DataFrame:
        up = above.select(F.col("tree").alias("__tree"), F.col("place").alias("__run"), F.struct("digests", "steps").alias("up"))
        on = (F.col("tree") == F.col("__tree")) & (run == F.col("__run"))
        steps = F.when(F.col("up").isNull(), none).otherwise(F.concat(F.array(step), F.col("up.steps")))
        return rows.join(up, on, "left").withColumn("steps", steps).drop("up", "__tree", "__run")

    if not levels:
        return nodes.withColumn("steps", none)
    above = levels[-1].withColumn("steps", none)
    for level in reversed(levels[:-1]):
        above = led(level, above)
    return led(nodes, above)


def merkle_manifest(docs: DataFrame, fan_out: int = 16, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The manifest of ``docs``, which has doc_id, source and all other ``fields``.

    A null field differs from an empty one, a null source is a source of its own
    and comes first, and rows with equal doc_id are ordered by source and digest.
    A source of one row has that row's leaf as its last node. Columns that are
    not among ``fields`` are not covered. An empty table has no root.
    """
    leaves = document_leaves(docs, fields)
    leaves = stored(placed(leaves, "tree", ["doc_id", "leaf"], "place"), "placed")
    levels, last = tree_levels(leaves.select("tree", "place", F.col("leaf").alias("digest")), fan_out)
    subroots = stored(last.select(F.lit("").alias("all"), F.col("tree").alias("source"), "digest"), "subroots")
    subroots = stored(placed(subroots, "all", ["source"], "place").withColumnRenamed("all", "tree"), "placed-subroots")
    top, root = tree_levels(subroots.select("tree", "place", "digest"), fan_out)
    trees = with_steps(subroots, top, fan_out).join(root.select("tree", F.col("digest").alias("root")), "tree")
    trees = trees.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("steps").alias("top"))
    return Manifest(leaves, levels, stored(trees, "trees"), fan_out)


def siblings_digest(steps: Column) -> Column:
    """The digest of all siblings on the way to the root, level by level and from left to right."""
    others = F.transform(steps, lambda s: F.array_join(F.filter(s["digests"], lambda _, i: i != s["slot"]), ""))
    return hashed(F.array_join(others, ""))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with the siblings on its way."""

    def parent(own: Column, step: Column) -> Column:
        before = F.slice(step["digests"], F.lit(1), step["slot"])
        after = F.slice(step["digests"], step["slot"] + 2, F.size(step["digests"]))
        return hashed(F.concat(F.array_join(before, ""), own, F.array_join(after, "")))

    return F.aggregate(steps, leaf, parent)


def verified_documents(manifest: Manifest, received: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check a copy of the documents, ``received``, against the manifest of the originals.

    Returns one row for each document of the manifest: doc_id, leaf, subroot,
    root, proof_sha256 (the digest of all siblings on its way), folded_root (the
    root that the received row leads to) and verified, whether that is the root.

    A document that was not received has a null folded_root and is not verified;
    received rows unknown to the manifest are left out. Rows that share a doc_id
    are matched in the order of their sources and digests.
    """
    copies = document_leaves(received, fields).select("id", "copy", F.col("leaf").alias("received"))
    rows = manifest.leaves.join(copies, ["id", "copy"], "left").select("doc_id", "tree", "place", "leaf", "received")
    rows = with_steps(rows, manifest.levels, manifest.fan_out).join(manifest.trees, "tree")
    steps = F.concat("steps", "top")
    rows = rows.select(
        "doc_id", "leaf", "subroot", "root",
        siblings_digest(steps).alias("proof_sha256"),
        F.when(F.col("received").isNotNull(), folded(F.col("received"), steps)).alias("folded_root"),
    )
    return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
