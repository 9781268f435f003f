"""Merkle manifest of a table: digests that prove each row belongs to it.

Every row is a leaf.  The leaves of a group, in order, are hashed in runs of two
up to the group's root, and the roots of all groups up to the table's.  A row's
proof holds the digests beside its way to the top: whoever has the row, the proof
and the root can tell whether the row was changed.

Trees are rolled up as nested structs.  The binary digits of a leaf's position are
columns, and each step groups the lowest digit away, nesting the nodes it joins in
their parent.  A block of ``BLOCK`` leaves is one shuffle and one row, whose proofs
a transform unfolds and an explode emits.  The tops of the blocks are leaves of
the next tree, until one block holds them all; that table is smaller by the factor
``BLOCK`` each time, and its proofs are appended to those of the blocks below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitrace.llm.components import materialise
from lexitrace.operators.running import positions

DIGITS = 8
BLOCK = 1 << DIGITS
STEPS = "array<struct<before: string, after: string>>"


def sha256(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts' joined UTF-8 bytes."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, ``-`` for null."""

    def field(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return sha256(*map(field, columns))


def fold(leaf: Column, steps: Column) -> Column:
    """Root that follows from a leaf's digest and its proof."""
    return F.aggregate(steps, leaf, lambda digest, step: sha256(step["before"], digest, step["after"]))


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf up, each run from left to right."""
    return sha256(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""))


def _roll_up(leaves: DataFrame) -> DataFrame:
    """One row per ``tree`` and ``block`` of ``leaves`` with its top ``node``."""
    digits = [F.shiftright("position", i).bitwiseAND(1).cast("int").alias(f"digit{i}") for i in range(DIGITS)]
    block = F.shiftright("position", DIGITS).alias("block")
    # All steps group by more than the columns the rows are dealt by: no further shuffle.
    nodes = leaves.select("tree", "size", block, *digits, F.struct("digest", "leaf").alias("node")).repartition("tree", "block")
    for level in range(DIGITS):
        above = ["tree", "size", "block", *[f"digit{i}" for i in range(level + 1, DIGITS)]]
        runs = nodes.groupBy(*above).agg(F.sort_array(F.collect_list(F.struct(f"digit{level}", "node"))).alias("run"))
        digests = F.transform("run", lambda child: child["node"]["digest"])
        # A tree ends at its first single node; below it, a run of one is hashed as well.
        hashed = F.col("size") > (1 << level)
        children = F.transform("run", lambda child, i: F.struct(
            F.array_join(F.slice("digests", F.lit(1), i), "").alias("before"),
            F.array_join(F.slice("digests", i + 2, F.size("digests")), "").alias("after"),
            child["node"].alias("node"),
        ))
        digest = F.when(hashed, sha256(F.array_join("digests", ""))).otherwise(F.get("digests", F.lit(0)))
        node = F.struct(digest.alias("digest"), hashed.alias("hashed"), children.alias("children"))
        nodes = runs.withColumn("digests", digests).select(*above, node.alias("node"))
    return nodes


def _unfold(node: Column, level: int = DIGITS) -> Column:
    """``leaf`` and ``steps``, from the leaf up, of every leaf under a node."""
    if level == 0:
        return F.array(F.struct(node["leaf"].alias("leaf"), F.array().cast(STEPS).alias("steps")))

    def extended(child: Column) -> Column:
        step = F.array(F.struct(child["before"].alias("before"), child["after"].alias("after")))
        return F.transform(_unfold(child["node"], level - 1), lambda below: F.struct(
            below["leaf"].alias("leaf"),
            F.when(node["hashed"], F.concat(below["steps"], step)).otherwise(below["steps"]).alias("steps"),
        ))

    return F.flatten(F.transform(node["children"], extended))


def prove(leaves: DataFrame) -> DataFrame:
    """Proof and root of every leaf of one or more trees.

    ``leaves`` has ``tree`` (not null; a struct may hold a null), ``position`` in the
    tree from 0, ``size`` of the tree, ``digest`` and ``leaf``, a value to hand on.
    Returns ``tree``, ``leaf``, ``steps`` (the digests ``before`` and ``after`` at each
    level, none for a single leaf) and ``root``.
    """
    blocks = materialise(_roll_up(leaves))
    proofs = blocks.select("tree", "block", F.col("node.digest").alias("root"), F.explode(_unfold(F.col("node"))).alias("proof"))
    inside = proofs.select("tree", "block", "proof.leaf", "proof.steps", "root")
    if blocks.where(F.col("size") > BLOCK).isEmpty():
        return inside.drop("block")
    tops = blocks.select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), "node.digest", F.col("block").alias("leaf")
    )
    above = prove(tops).select("tree", F.col("leaf").alias("block"), F.col("steps").alias("more"), F.col("root").alias("top"))
    return inside.join(above, ["tree", "block"]).select(
        "tree", "leaf", F.concat("steps", "more").alias("steps"), F.col("top").alias("root")
    )


def manifest(rows: DataFrame, group: str, order: str, digest: Column, claimed: Column | None = None) -> DataFrame:
    """Digests and proof of every row of ``rows``.

    ``digest`` is the digest of a row, ``claimed`` that of the row as somebody else
    holds it (by default the same).  Leaves of a ``group`` are sorted by ``order`` and
    then by digest, so repeated rows have a place each; the groups' roots are sorted by
    ``group``.  Nulls come first and form a group of their own.  An empty table gives
    no rows.  Columns that the arguments do not name are not read.

    Returns ``group`` and ``order`` under their names, ``leaf``, ``claimed``, ``subroot``,
    ``root`` and ``steps``.  A claimed row is genuine if ``fold(claimed, steps)`` is the root.
    """
    given = rows.select(
        F.struct(F.col(group).alias("group")).alias("tree"),
        F.col(order).alias("order"),
        digest.alias("digest"),
        (digest if claimed is None else claimed).alias("claimed"),
    )
    leaves = positions(given, ["tree"], ["order", "digest"]).withColumn("leaf", F.struct("position", "order", "digest", "claimed"))
    proven = materialise(prove(leaves))
    subroots = proven.where("leaf.position = 0").select(F.col("tree").alias("leaf"), F.col("root").alias("digest"))
    tops = prove(positions(subroots, [], ["leaf"]).withColumn("tree", F.struct(F.lit(0))))
    above = tops.select(F.col("leaf").alias("tree"), F.col("steps").alias("more"), F.col("root").alias("top"))
    return proven.join(above, "tree").select(
        F.col("tree.group").alias(group),
        F.col("leaf.order").alias(order),
        F.col("leaf.digest").alias("leaf"),
        F.col("leaf.claimed").alias("claimed"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("steps", "more").alias("steps"),
    )
