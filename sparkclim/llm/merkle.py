"""Merkle manifests of a dataset: a root that fixes every row, and a proof for each row.

Each tree holds the rows of one group in a fixed order, and one more tree holds
the roots of all groups. Rows are cut into aligned blocks that a task hashes
whole. The blocks then swap subtree roots, in rounds as in a butterfly network:
in each round a block hears from its counterparts in the neighbouring subtrees
and hashes their common parent itself. After the last round every block knows
the root and its own way up, without a second pass from the root down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkclim.llm.stored import stored

#: Most leaves of a block; blocks hold a power of the fanout.
BLOCK_LEAVES = 4096
STEPS = "array<struct<left:string,right:string>>"


def sha(*texts: Column) -> Column:
    """Lowercase hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(*fields: str | Column) -> Column:
    """Digest of a row's fields. Each is written as its length in bytes, a colon and its value, or as ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return sha(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the manifest's if the row has changed."""
    return F.aggregate(proof, leaf, lambda node, step: sha(step["left"], node, step["right"]))


def proof_text(proof: Column) -> Column:
    """All sibling digests of a proof in one text, level by level, each level from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def climb(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """Digests of a block level by level, up to ``levels`` above the leaves or, if None, to a single node."""
    rows = [leaves]
    while len(rows[-1]) > 1 if levels is None else len(rows) <= levels:
        last = rows[-1]
        rows.append([sha256("".join(last[i:i + fanout]).encode()).hexdigest() for i in range(0, len(last), fanout)])
    return rows


def numbered(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0 (``at``) and add the tree's ``last`` number.

    Rows are sorted over all tasks; only the size of each task's part of a tree is added up in one place.
    """
    order = ["tree", "rank", "leaf"]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed.withColumn("task", F.shiftright("at", 33)), "leaves")
    parts = placed.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "task", (F.col("first") - before).alias("shift"), (F.sum("n").over(whole) - 1).alias("last"))
    return placed.join(parts, ["tree", "task"]).withColumn("at", F.col("at") - F.col("shift")).drop("task", "shift")


def exchange(nodes: DataFrame, fanout: int, unit: int) -> DataFrame:
    """One round: blocks whose subtrees of ``unit`` blocks have one parent swap these subtrees' roots.

    Where the last subtree is cut short, its last block also speaks for the
    blocks it lacks. Trees that have reached their root stay as they are.
    """
    apart = F.col("last") >= unit
    digit = F.floor(F.col("as_block") / unit) % fanout
    spoken = F.when(apart & (F.col("block") == F.col("last")), F.floor(F.col("block") / unit) * unit + unit - 1).otherwise(F.col("block"))
    sent = nodes.withColumn("as_block", F.explode(F.sequence("block", spoken))).withColumn("digit", digit)
    to = F.when(apart, F.transform(F.sequence(F.lit(0), F.lit(fanout - 1)), lambda d: F.col("as_block") + (d - F.col("digit")) * unit))
    own = F.when(F.col("to") == F.col("block"), F.struct("digit", "node", "last", "proof"))
    heard = (
        sent.withColumn("to", F.explode(F.coalesce(to, F.array("block")))).where("to <= last")
        .groupBy("tree", F.col("to").alias("block"))
        .agg(F.max(own).alias("own"), F.sort_array(F.collect_list(F.struct("digit", "node"))).alias("run"))
    )

    def beside(test) -> Column:
        return F.array_join(F.filter("run", test)["node"], "")

    step = F.struct(beside(lambda n: n["digit"] < F.col("own.digit")).alias("left"), beside(lambda n: n["digit"] > F.col("own.digit")).alias("right"))
    apart = F.col("own.last") >= unit
    return heard.select(
        "tree", "block", "own.last",
        F.when(apart, sha(F.array_join("run.node", ""))).otherwise(F.col("own.node")).alias("node"),
        F.when(apart, F.concat("own.proof", F.array(step))).otherwise(F.col("own.proof")).alias("proof"),
    )


def trees(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """Proofs of ``tree, rank, leaf, row`` in trees of their own: these columns with ``root`` and ``proof``, and ``tree, root``."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK_LEAVES:
        levels += 1
    size = fanout ** levels
    placed = numbered(leaves).withColumn("block", F.floor(F.col("at") / size)).withColumn("last", F.floor(F.col("last") / size))

    def digests(table: pa.Table) -> tuple[list[int], list[list[str]]]:
        order = table.column("at").to_numpy().argsort()
        hashes = table.column("leaf").take(pa.array(order)).to_pylist()
        return order, climb(hashes, fanout, levels if table.column("last")[0].as_py() else None)

    def subtree(table: pa.Table) -> pa.Table:
        _, rows = digests(table)
        return pa.table({**{c: table.column(c)[:1] for c in ("tree", "block", "last")}, "node": [rows[-1][0]]})

    nodes = placed.select("tree", "block", "last", "at", "leaf").groupBy("tree", "block").applyInArrow(
        subtree, "tree string, block long, last long, node string"
    )
    nodes = stored(nodes.withColumn("proof", F.array().cast(STEPS)), "subtrees")
    unit, most = 1, nodes.agg(F.max("last")).first()[0] or 0
    while unit <= most:
        nodes = exchange(nodes, fanout, unit)
        unit *= fanout
    nodes = stored(nodes, "roots")

    def proofs(table: pa.Table, above: pa.Table) -> pa.Table:
        order, rows = digests(table)
        table, upper, found = table.take(pa.array(order)), above.column("proof")[0].as_py(), []
        for at in range(table.num_rows):
            steps = []
            for row in rows[:-1]:
                start = at - at % fanout
                steps.append({"left": "".join(row[start:at]), "right": "".join(row[at + 1:start + fanout])})
                at //= fanout
            found.append(steps + upper)
        root = pa.array(above.column("node").to_pylist() * table.num_rows)
        kept = table.select(["tree", "rank", "leaf", "row"])
        return kept.append_column("root", root).append_column("proof", pa.array(found, type=step_type))

    step_type = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    schema = StructType(leaves.select("tree", "rank", "leaf", "row").schema.fields + nodes.select(F.col("node").alias("root"), "proof").schema.fields)
    proven = placed.groupBy("tree", "block").cogroup(nodes.groupBy("tree", "block")).applyInArrow(proofs, schema)
    return proven, nodes.where("block = 0").select("tree", F.col("node").alias("root"))


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf", fanout: int = 2) -> DataFrame:
    """Add to each row ``subroot``, the root of its group's tree, the ``root`` of the dataset, and its ``proof``.

    A group's leaves ascend by ``order`` (null first, equal ones by digest), and
    every ``fanout`` consecutive nodes have one parent; the last run may hold
    fewer. Group roots ascend by group (null first) and form the top tree in the same way.
    A step of the proof holds the digests to the ``left`` and ``right`` of the node in its run.

    Rows that repeat a digest are leaves of their own. An empty table gives no
    rows. Columns named like new ones are replaced. All columns of ``rows``
    travel with their leaf, so select the few that are needed.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("rank"), F.col(leaf).alias("leaf"), F.struct(*kept).alias("row"))
    proven, roots = trees(stored(leaves, "digests"), fanout)
    tops = roots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), F.col("root").alias("leaf"), F.struct("tree").alias("row"))
    top = trees(tops, fanout)[0].select("row.tree", F.col("root").alias("top"), F.col("proof").alias("above"))
    return proven.join(stored(top, "group-proofs"), "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "above").alias("proof")
    )
