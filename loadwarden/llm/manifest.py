"""A Merkle tree over a table of documents, and the siblings that prove each document.

A leaf is the digest of a document's columns.  The leaves of a source, in order of
their ids, are hashed in runs of ``FANOUT`` until one digest is left, the source's
subroot; the subroots, in order of their sources, are hashed in the same way to the root.

Conditional aggregates spread the children of a parent into one column for each slot.
All of these columns together give the parent's digest, and all but a child's own give
its siblings.  So a level of the tree is one aggregation of a third of the rows before, and
the way down is one join for each level; no source is gathered anywhere.

A document is checked by hashing it again and folding the digest with its siblings::

    now = documents.select("doc_id", leaf_digest().alias("now"))
    manifest.join(now, "doc_id").where(folded_root("now") != F.col("root"))   # what has changed

Nulls are told apart from empty texts, and a null id or source stands before all others.
Rows may repeat; each has a leaf of its own.  An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwarden.operators.sequence import running_total
from loadwarden.session import checkpoint_root

FANOUT = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns: tuple = LEAF_COLUMNS, **changed: Column) -> Column:
    """SHA-256 of the columns: ``-`` for a null, else the length in bytes, ``:`` and the value.

    ``changed`` gives other contents for some of the columns.
    """
    values = [changed.get(c, F.col(c)).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: str, siblings: str = "siblings") -> Column:
    """The root that a leaf's digest leads to with the siblings of its place."""
    return F.aggregate(siblings, F.col(leaf), lambda own, level: F.sha2(F.concat(level["before"], own, level["after"]), 256))


def proof_digest(siblings: str = "siblings") -> Column:
    """SHA-256 of all siblings from the leaf up to the root, each level from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _levels(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The levels above ``nodes`` (``tree``, ``node`` from 0, ``child`` with a ``digest``), and each tree's last digest."""
    last = nodes.agg(F.max("node")).first()[0] or 0
    levels = []
    while last > 0:
        slots = [F.max(F.when(F.col("node") % fanout == k, F.col("child"))).alias(f"slot_{k}") for k in range(fanout)]
        wide = nodes.groupBy("tree", F.expr(f"node div {fanout}").alias("parent")).agg(*slots).withColumnRenamed("parent", "node")
        level = wide.withColumn("lone", (F.col("node") == 0) & F.col("slot_1").isNull()).checkpoint()
        levels.append(level)
        together = F.sha2(_digests(range(fanout)), 256)
        nodes = level.select("tree", "node", F.struct(F.when(F.col("lone"), F.col("slot_0.digest")).otherwise(together).alias("digest")).alias("child"))
        last //= fanout
    return levels, nodes.select("tree", F.col("child.digest").alias("digest"))


def _digests(slots) -> Column:
    return F.concat(F.lit(""), *[F.coalesce(F.col(f"slot_{k}.digest"), F.lit("")) for k in slots])


def _descend(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``child`` of every lowest node, with ``siblings`` and the other columns of ``above`` (one row for each ``tree``)."""
    carried = [c for c in above.columns if c not in ("tree", "siblings")]
    paths = above.withColumn("node", F.lit(0).cast("bigint"))
    for level in reversed(levels):
        known = paths.withColumnRenamed("tree", "_tree").withColumnRenamed("node", "_node")
        joined = level.join(known, level["tree"].eqNullSafe(F.col("_tree")) & (level["node"] == F.col("_node")))
        children = [
            F.struct(
                (F.col("node") * fanout + k).alias("node"),
                F.col(f"slot_{k}").alias("child"),
                F.struct(_digests(range(k)).alias("before"), _digests(range(k + 1, fanout)).alias("after")).alias("own"),
            )
            for k in range(fanout)
        ]
        spread = joined.select("tree", "lone", F.col("siblings").alias("_above"), *carried, F.inline(F.array(*children))).where("child is not null")
        siblings = F.when(F.col("lone"), F.col("_above")).otherwise(F.concat(F.array("own"), "_above"))
        paths = spread.select("tree", "node", "child", siblings.alias("siblings"), *carried)
    return paths


def build_manifest(
    docs: DataFrame, columns: tuple = LEAF_COLUMNS, id_column: str = "doc_id", group: str = "source", fanout: int = FANOUT, **kept: Column
) -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot``, ``root``, ``siblings`` and the columns named in ``kept``.

    ``siblings`` has, for each level from the leaf up, the digests ``before`` and
    ``after`` the document's own branch.  Rows with equal ids are in order of their digests.
    """
    checkpoint_root(docs.sparkSession)
    child = F.struct(leaf_digest(columns).alias("digest"), F.col(id_column).alias("id"), *[value.alias(name) for name, value in kept.items()])
    leaves = running_total(
        docs.select(F.col(group).alias("tree"), child.alias("child")), [F.col("child.id"), F.col("child.digest")], group_by=("tree",), out="nth"
    )
    leaves = leaves.select("tree", (F.col("nth") - 1).alias("node"), "child")
    levels, subroots = _levels(leaves, fanout)
    subroots = subroots.checkpoint()
    ordered = running_total(subroots, ["tree"], out="nth")
    forest = ordered.select(F.lit(0).alias("tree"), (F.col("nth") - 1).alias("node"), F.struct("digest", F.col("tree").alias("of")).alias("child")).checkpoint()
    upper, top = _levels(forest, fanout)
    root = top.first()
    none = F.array().cast("array<struct<before: string, after: string>>")
    crown = top.select("tree", none.alias("siblings"))
    placed = _descend(upper, crown, fanout) if upper else forest.withColumn("siblings", none)
    above = placed.select(F.col("child.of").alias("tree"), "siblings", F.col("child.digest").alias("subroot")).checkpoint()
    if levels:
        proofs = _descend(levels, above, fanout)
    else:
        known = above.withColumnRenamed("tree", "_tree")
        proofs = leaves.join(known, F.col("tree").eqNullSafe(F.col("_tree")))
    return proofs.select(
        F.col("child.id").alias(id_column),
        F.col("child.digest").alias("leaf"),
        "subroot",
        F.lit(root["digest"] if root else None).cast("string").alias("root"),
        "siblings",
        *[F.col(f"child.{name}").alias(name) for name in kept],
    )
