"""A hash-tree manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of each group (a language, say) are the leaves of a tree in which two neighbours at a time
become one digest; the roots of the groups form another tree.  Only every few levels are written.  To
prove a row, the levels in between are computed again from the written digests below them, one small
subtree at a time, give their siblings and are dropped.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.operators.joins import join_null_safe
from agrolens.session import stored

_NODE = "tree long, place long, height int, digest string"
# monotonically_increasing_id holds the partition above these bits and the row within it below them.
_ROW_BITS = 33


class Manifest(NamedTuple):
    """``leaves``: key, group, tree, place, height and digest of every row; ``groups``: group, tree, subroot.

    ``levels`` are the written levels of all groups' trees and ``top`` those of the tree over their roots.
    """
    leaves: DataFrame
    groups: DataFrame
    levels: list[DataFrame]
    top: list[DataFrame]
    every: int


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and itself, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def subtree(nodes: list[str], height: int) -> list[list[str]]:
    """``nodes`` and the levels above them; the last node of a level may stand alone."""
    levels = [nodes]
    for _ in range(height):
        last = levels[-1]
        levels.append([_digest("".join(last[i:i + 2])) for i in range(0, len(last), 2)])
    return levels


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` written in the given order, nulls first, with their ``position`` in it from 0."""
    keys = [F.col(c).asc_nulls_first() for c in order]
    laid = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", _ROW_BITS)
    # One row per partition, so one task can add them up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = laid.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return laid.withColumn("part", part).join(before, "part").withColumn(
        "position", F.col("before") + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1)).drop("part", "before", "at")


def _height(n: Column) -> Column:
    """Levels above ``n`` leaves until one node remains."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0).cast("int")


def _parents(nodes: DataFrame, every: int) -> DataFrame:
    """The nodes ``every`` levels up, or the roots of trees that end before."""
    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        height = int(rows["height"].iloc[0])
        above = subtree(rows.sort_values("place")["digest"].tolist(), min(every, height))[-1]
        return pd.DataFrame({"tree": rows["tree"].iloc[0], "place": rows["place"].iloc[0] >> every,
                             "height": max(0, height - every), "digest": above})

    return nodes.groupBy("tree", F.shiftright("place", every)).applyInPandas(fold, _NODE)


def _written_levels(nodes: DataFrame, every: int) -> list[DataFrame]:
    levels = [nodes]
    highest = nodes.agg(F.max("height")).first()[0] or 0
    for _ in range(0, highest, every):
        levels.append(stored(_parents(levels[-1].select("tree", "place", "height", "digest"), every)))
    return levels


def build_manifest(rows: DataFrame, key: str, group: str, digest: Column, every: int = 8) -> Manifest:
    """Writes the manifest of ``rows``; ``every`` is the number of levels from one written level to the next.

    Leaves ascend by ``key`` within their ``group``, and groups by name; null comes first in both.  Rows that
    share a key ascend by digest, and repeated rows are a leaf each.  Other columns matter only through
    ``digest``.  No rows give a manifest without leaves and root.
    """
    leaves = _numbered(rows.select(F.col(key).alias("key"), F.col(group).alias("group"), digest.alias("digest")), "group", "key", "digest")
    groups = leaves.groupBy("group").agg(F.min("position").alias("start"), F.count("*").alias("n"))
    groups = _numbered(groups, "group").withColumnRenamed("position", "tree")
    placed = join_null_safe(leaves, groups, ["group"]).select(
        "key", "group", "tree", (F.col("position") - F.col("start")).alias("place"), _height(F.col("n")).alias("height"), "digest")
    levels = _written_levels(stored(placed), every)
    roots = levels[-1].select("tree", F.col("digest").alias("subroot"))
    n = groups.count()
    top = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), _height(F.lit(n)).alias("height"),
                       F.col("subroot").alias("digest"))
    named = groups.select("group", "tree", _height(F.col("n")).alias("levels")).join(roots, "tree")
    return Manifest(levels[0], named, levels, _written_levels(top, every), every)


def _proved(nodes: DataFrame, above: DataFrame, every: int) -> DataFrame:
    """``nodes`` with ``proof``: their siblings up to the written level above, then the proof found there."""
    columns = nodes.columns

    def siblings(rows: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = subtree(rows["digest"].tolist(), min(every, int(rows["height"].iloc[0])))[:-1]
        further = list(parent["proof"].iloc[0])
        # An odd last node has no sibling.
        own = [[level[other] if (other := i >> up ^ 1) < len(level) else "" for up, level in enumerate(levels)] for i in range(len(rows))]
        return rows[columns].assign(proof=[p + further for p in own])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*nodes.dtypes, ("proof", "array<string>")])
    grouped = nodes.groupBy("tree", F.shiftright("place", every).alias("block"))
    return grouped.cogroup(above.groupBy("tree", F.col("place").alias("block"))).applyInPandas(siblings, schema)


def row_proofs(manifest: Manifest, *more: str) -> DataFrame:
    """Every leaf with ``subroot``, ``root``, ``path`` and ``proof``, and the columns ``more`` of the leaves.

    ``proof`` has the sibling on each level up to the root, empty where there is none; bit n of ``path`` says
    whether it comes before the node on level n.
    """
    peak = manifest.top[-1].first()
    above = manifest.top[-1].withColumn("proof", F.array().cast("array<string>"))
    for nodes in reversed(manifest.top[:-1]):
        above = _proved(nodes, above, manifest.every)
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "proof")
    for nodes in reversed(manifest.levels[1:-1]):
        above = _proved(nodes, above, manifest.every)
    # As text a key stays exact on its way through pandas, next to nulls too.
    leaves = manifest.leaves.withColumn("key", F.col("key").cast("string"))
    proved = _proved(leaves, above, manifest.every) if len(manifest.levels) > 1 else leaves.join(above, ["tree", "place"])
    # A tree of n levels uses the lowest n bits; the tree over the groups goes on with the group's number.
    path = F.col("place") + F.col("tree") * F.pow(F.lit(2), F.col("levels")).cast("long")
    return proved.join(manifest.groups.select("tree", "levels", "subroot"), "tree").select(
        F.col("key").cast(manifest.leaves.schema["key"].dataType).alias("key"), "group", F.col("digest").alias("leaf"), "subroot",
        F.lit(peak and peak["digest"]).cast("string").alias("root"), path.alias("path"), "proof", *more)


def folded_root(leaf: Column, path: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``; null without a leaf."""
    start = F.struct(leaf.alias("digest"), path.alias("path"))

    def up(node: Column, sibling: Column) -> Column:
        pair = F.when(node["path"] % 2 == 0, F.concat(node["digest"], sibling)).otherwise(F.concat(sibling, node["digest"]))
        return F.struct(F.sha2(pair, 256).alias("digest"), F.shiftright(node["path"], 1).alias("path"))

    return F.aggregate(proof, start, up)["digest"]


def check_delivery(manifest: Manifest, delivered: DataFrame, key: str, digest: Column) -> DataFrame:
    """The proofs of all rows with ``folded_root``, computed from the delivered row, and whether it is the root.

    A row that is missing from ``delivered`` has no folded root and isn't verified.  Of several delivered
    rows with its key, the one with its digest counts, else that with the smallest digest.
    """
    found = delivered.select(F.col(key).alias("key"), digest.alias("leaf")).distinct()
    first = found.groupBy("key").agg(F.min("leaf").alias("other"))
    # Digests meet before the proofs, which are many times longer, are made.
    leaves = join_null_safe(manifest.leaves, first, ["key"], "left")
    same = found.select("key", F.col("leaf").alias("digest"), F.lit(True).alias("same"))
    leaves = join_null_safe(leaves, same, ["key", "digest"], "left") \
        .withColumn("found", F.when(F.col("same"), F.col("digest")).otherwise(F.col("other"))).drop("same", "other")
    proofs = row_proofs(manifest._replace(leaves=leaves), "found")
    checked = proofs.withColumn("folded_root", folded_root(F.col("found"), F.col("path"), F.col("proof")))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("found")
