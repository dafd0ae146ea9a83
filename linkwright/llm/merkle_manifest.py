"""Merkle manifest: one hash for a whole table, with a short proof for every row.

A row's leaf is the SHA-256 of its columns, each written as its length in bytes
and its value.  The leaves of a group (a source of documents, say) are numbered
in the order of their ids, and every run of three neighbours becomes one parent,
until one node is left: the group's own root.  The groups' roots, in the order of
the groups, make the root of the manifest in the same way.

Each level is a table of nodes.  A node finds its siblings by equijoins with that
same table: its place in the run and a shift give their numbers.  Then the first
node of every run emits the parent.  So a level is three times smaller than the
one below, no run or group is ever gathered in one task, and a group may hold any
share of the rows.  Once a level has no more than NODES_PER_TASK nodes, one task
joins it and all levels above it in the same way.

A row's proof is the siblings on its way to the root.  They are handed down from
the top, so that only the lowest level carries a row per document.

Null values are told apart from empty ones.  Rows of one id are ordered by their
hashes, so repeated rows give the same manifest in any order.  An empty table has
no rows and no root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwright.session import checkpoint, shuffle_partitions

RUN = 3
NODES_PER_TASK = 50_000
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(columns: list[Column]) -> Column:
    """The hash of a row: per column its length in UTF-8 bytes, a colon and the value; a dash for null."""
    values = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the ``size`` of the group.

    Rows are range-partitioned and sorted.  A group's share of each partition is
    one run of numbers, and a short table of those runs turns them into places.
    """
    by = [group, *order]
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *by).sortWithinPartitions(*by)
    ranged = checkpoint(ranged.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)))
    runs = ranged.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    own = Window.partitionBy(group)
    before = F.coalesce(F.sum("_n").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(group, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(own).alias("size"))
    return ranged.join(runs, [group, "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Each node with the hashes ``before`` and ``after`` it in its run, joined to one text each."""
    others, shifts = nodes.selectExpr("branch as _branch", "place as _place", "node as _node"), range(1, RUN)
    for shift in shifts:
        sibling = f"place - place % {RUN} + (place % {RUN} + {shift}) % {RUN}"
        nodes = nodes.join(others.withColumnRenamed("_node", f"_sibling{shift}").hint("merge"), F.expr(f"branch = _branch and {sibling} = _place"), "left")
        nodes = nodes.drop("_branch", "_place")
    # A shift past the end of the run comes round to the nodes before this one; either way they are in order.
    side = lambda test: F.expr("concat(" + ", ".join(f"if(place % {RUN} + {shift} {test} {RUN}, ifnull(_sibling{shift}, ''), '')" for shift in shifts) + ")")
    return nodes.withColumns({"before": side(">="), "after": side("<")}).drop(*[f"_sibling{shift}" for shift in shifts])


def last_levels(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The path and root of each node of a small level, from the same joins in memory."""
    level, tree = pd.concat([pd.DataFrame(columns=["branch", "place", "size", "node"]), *frames]), []
    while len(level):
        branch, place, size, node = (level[c].to_numpy() for c in ("branch", "place", "size", "node"))
        slot, known = place % RUN, pd.Series(node, index=[branch, place])
        before, after = np.full(len(level), "", object), np.full(len(level), "", object)
        for shift in range(1, RUN):
            sibling = known.reindex([branch, place - slot + (slot + shift) % RUN]).fillna("").to_numpy()
            before, after = before + np.where(slot + shift >= RUN, sibling, ""), after + np.where(slot + shift < RUN, sibling, "")
        tree.append((branch, place, size, node, before, after))
        first = np.flatnonzero((size > 1) & (slot == 0))
        parents = [sha256((node[i] + after[i]).encode()).hexdigest() for i in first]
        level = pd.DataFrame({"branch": branch[first], "place": place[first] // RUN, "size": -(-size[first] // RUN), "node": parents})
    above: dict = {}
    for level in reversed(tree):
        own = {}
        for branch, place, size, node, before, after in zip(*level):
            path, root = above[branch, place // RUN] if size > 1 else ([], node)
            own[branch, place] = ([{"before": before, "after": after}, *path] if size > 1 else path, root)
        above = own
    if above:
        yield pd.DataFrame([(*key, *value) for key, value in above.items()], columns=["_branch", "_place", "_path", "_root"])


def climb(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` with the ``path`` of each to the ``root`` of its branch, and the root of each branch (branch, root).

    ``leaves`` has a ``branch``, the ``place`` of each node in it, its ``size`` and the hash ``node``.
    """
    tree, nodes, unfinished = [], leaves, f"size > {RUN} and place % {RUN} = 0"
    while nodes.count() > NODES_PER_TASK:
        tree.append(checkpoint(with_siblings(nodes)).withColumn("root", F.expr(f"case when size = 1 then node when size <= {RUN} then sha2(concat(before, node, after), 256) end")))
        nodes = tree[-1].where(unfinished).selectExpr("branch", f"place div {RUN} as place", f"(size + {RUN - 1}) div {RUN} as size", "sha2(concat(node, after), 256) as node")
    above = checkpoint(nodes.select("branch", "place", "size", "node").coalesce(1).mapInPandas(last_levels, f"_branch string, _place bigint, _path {PATH}, _root string"))
    roots = above.where("_place = 0").selectExpr("_branch as branch", "_root as root")
    if not tree:
        joined = leaves.join(above, F.expr("branch = _branch and place = _place"))
        return joined.withColumnsRenamed({"_path": "path", "_root": "root"}).drop("_branch", "_place"), roots
    for level in reversed(tree):
        roots = roots.unionAll(level.where("place = 0 and root is not null").select("branch", "root"))
        found = level.join(above, F.expr(f"branch = _branch and place div {RUN} = _place and size > {RUN}"), "left").drop("_branch", "_place")
        found = found.withColumns({"path": F.expr(f"cast(concat(if(size > 1, array(struct(before, after)), array()), ifnull(_path, array())) as {PATH})"),
                                   "root": F.coalesce("root", "_root")}).drop("before", "after", "_path", "_root")
        above = found.selectExpr("branch as _branch", "place as _place", "path as _path", "root as _root")
    return found, roots


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["before"], node, level["after"]))


def manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source", carry: dict[str, Column] | None = None) -> DataFrame:
    """Per row of ``docs``: its id as ``doc_id``, ``leaf``, the ``subroot`` of its group, the ``root`` of all and its ``path``.

    ``columns`` are what a leaf covers.  ``carry`` names further columns of the result, computed from ``docs``.
    """
    more = carry or {}
    # Null comes first, then groups in the order of their bytes.
    branch = F.coalesce(F.concat(F.lit("+"), F.col(group_col).cast("string")), F.lit(""))
    leaves = checkpoint(docs.select(branch.alias("branch"), F.col(id_col).alias("doc_id"), leaf_hash([F.col(c) for c in columns]).alias("node"),
                                    *[value.alias(name) for name, value in more.items()]))
    rows, subroots = climb(numbered(leaves, "branch", ["doc_id", "node"]))
    groups = subroots.select(F.lit("").alias("branch"), F.col("branch").alias("group"), F.col("root").alias("node"))
    tops, _ = climb(numbered(groups, "branch", ["group"]))
    tops = tops.select(F.col("group").alias("branch"), F.col("path").alias("top"), F.col("root").alias("_root"))
    rows = rows.withColumnRenamed("root", "subroot").join(tops, "branch")
    return rows.select("doc_id", F.col("node").alias("leaf"), "subroot", F.col("_root").alias("root"), F.concat("path", "top").alias("path"), *more)


def proof_digest(path: Column) -> Column:
    """One hash for a proof: all siblings on the path, from the leaf to the root."""
    return digest(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def verified(rows: DataFrame, received: str = "received") -> DataFrame:
    """Rows of :func:`manifest` with ``folded_root``, the root that the leaf in column ``received`` leads to, and whether it is the ``root``."""
    return rows.withColumn("folded_root", folded(F.col(received), F.col("path"))).withColumn("verified", F.col("folded_root") == F.col("root"))
