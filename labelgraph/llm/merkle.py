"""A manifest of hash trees that proves each row's place in a dataset.

Rows are leaves in ascending order, with one binary tree for each part of the
dataset and one more over the parts' roots. A tree's leaves are cut into
aligned blocks, and each block hashes its own subtree. Blocks then swap roots
in groups of ``FANOUT``, and each works out all the group's ancestors for itself. In
the next round a group has one block of each of ``FANOUT`` such groups. So every
block ends up with its path to the root, and no pass leads back down.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelgraph.llm.columns import attach
from labelgraph.operators.running import exclusive_running_sum
from labelgraph.session import materialize, new_scratch_folder

#: Levels of a tree within a block of leaves, and those that one exchange covers.
BLOCK_LEVELS = 12
EXCHANGE_LEVELS = 8
FANOUT = 1 << EXCHANGE_LEVELS

#: A step of a proof is the sibling's digest after the side it is on; a node without sibling has an empty step.
LEFT, RIGHT = "<", ">"


def row_digest(*values: Column) -> Column:
    """SHA-256 in lowercase hex of values, each written as its length in bytes, a colon and its text, or ``-`` for null."""
    text = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(one).cast("string"), F.lit(":"), one), F.lit("-"))
                             for one in text]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and a proof lead to. It differs from the true one if the row was changed."""
    def parent(node: Column, step: Column) -> Column:
        sibling = F.substr(step, F.lit(2))
        return F.sha2(F.when(F.startswith(step, F.lit(LEFT)), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(proof, leaf, parent)


def climb(nodes: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """The ancestor of ``nodes`` and the steps from each to it; at least ``levels`` of them, even from a single node."""
    steps: list[list[str]] = [[] for _ in nodes]
    level = 0
    while len(nodes) > 1 or level < levels:
        for i, own in enumerate(steps):
            at = i >> level
            own.append("" if at ^ 1 >= len(nodes) else (LEFT if at & 1 else RIGHT) + nodes[at ^ 1])
        nodes = [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        level += 1
    return nodes[0], steps


def number_leaves(rows: DataFrame, order: list[str], block_levels: int) -> DataFrame:
    """``rows`` with ``position`` among those of the same ``tree``, from 0, and ``block``; written once."""
    numbered = exclusive_running_sum(rows.withColumn("one", F.lit(1)), ["tree"], order, "one", "position").drop("one")
    return materialize(numbered.withColumn("block", F.shiftright("position", block_levels)),
                       new_scratch_folder(rows.sparkSession, "leaves"))


def block_paths(leaves: DataFrame, block_levels: int, exchange_levels: int) -> DataFrame:
    """``(tree, block, node, path)``: each block's steps to the root of its tree, and that root as ``node``."""

    def block_root(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        # The first block is full, or it is the whole tree.
        root, _ = climb(table.sort_by("position")["leaf"].to_pylist(), block_levels if key[1].as_py() else 0)
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "node": [root]})

    def exchange(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        root, steps = climb(table["node"].to_pylist(), exchange_levels if key[1].as_py() else 0)
        paths = pa.array([[*old, *new] for old, new in zip(table["path"].to_pylist(), steps, strict=True)], pa.list_(pa.string()))
        return pa.table({"tree": table["tree"], "block": table["block"], "node": [root] * len(table), "path": paths,
                         "stands_in": table["stands_in"]})

    spark = leaves.sparkSession
    write = lambda blocks: materialize(blocks, new_scratch_folder(spark, "tree-blocks"))
    roots = leaves.select("tree", "block", "position", "leaf").groupBy("tree", "block").applyInArrow(
        block_root, "tree string, block bigint, node string")
    blocks = write(roots.withColumn("path", F.array().cast("array<string>")))
    last = blocks.agg(F.max("block")).first()[0] or 0
    known = 0  # levels above the blocks whose root each block knows
    while last >> known:
        # A tree's last subtree may lack the block that a group needs of it. The last one stands in, as they share the root.
        ends = blocks.groupBy("tree").agg(F.max(F.struct("block", "node")).alias("last")).select("tree", "last.*")
        missing = F.sequence(F.col("block") + 1, F.col("block").bitwiseOR(F.lit((1 << known) - 1)))
        stand_ins = (ends.where(F.col("block").bitwiseAND(F.lit((1 << known) - 1)) != (1 << known) - 1)
                     .select("tree", F.explode(missing).alias("block"), "node",
                             F.array().cast("array<string>").alias("path"), F.lit(True).alias("stands_in")))
        groups = blocks.withColumn("stands_in", F.lit(False)).unionByName(stand_ins).groupBy(
            "tree", F.shiftright("block", known + exchange_levels).alias("group"),
            F.col("block").bitwiseAND(F.lit((1 << known) - 1)).alias("place"))
        swapped = groups.applyInArrow(exchange, "tree string, block bigint, node string, path array<string>, stands_in boolean")
        blocks = write(swapped.where(~F.col("stands_in")).drop("stands_in"))
        known += exchange_levels
    return blocks


def leaf_proofs(leaves: DataFrame, blocks: DataFrame, block_levels: int) -> DataFrame:
    """``leaves`` with the other columns of their block, and in ``path`` all steps from the leaf on."""
    carried = [field for field in blocks.schema if field.name not in ("tree", "block", "path")]

    def finish(key: tuple[pa.Scalar, ...], own: pa.Table, block: pa.Table) -> pa.Table:
        own = own.sort_by("position")
        _, steps = climb(own["leaf"].to_pylist(), block_levels if key[1].as_py() else 0)
        path = block["path"][0].as_py()
        for field in carried:
            own = own.append_column(field.name, pa.chunked_array([pa.repeat(block[field.name][0], len(own))]))
        return own.append_column("path", pa.array([[*step, *path] for step in steps], pa.list_(pa.string())))

    schema = StructType([*leaves.schema, *carried, blocks.schema["path"]])
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(finish, schema)


def merkle_manifest(rows: DataFrame, tree: Column, order: str, leaf: Column, carry: tuple[str, ...] = (),
                    block_levels: int = BLOCK_LEVELS, exchange_levels: int = EXCHANGE_LEVELS) -> DataFrame:
    """``(order, *carry, leaf, subroot, root, proof)`` for every one of ``rows``.

    ``leaf`` is the row's digest (see :func:`row_digest`). Rows with the same
    ``tree``, null included, form a tree, in ascending ``order``. While there are
    several nodes, every two neighbours become the SHA-256 of their hex digests,
    and a last one without neighbour that of its own. What remains is the
    ``subroot``. The subroots, by their tree's name (null first, then by bytes),
    form one more tree with the ``root`` of the dataset.

    ``proof`` lists the siblings from the leaf to ``root``, for :func:`folded_root`.
    A null in ``order`` comes first, and rows that are equal in it follow each
    other by digest. An empty table has no rows and no root.
    """
    name = F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit(""))  # null sorts first and joins
    leaves = number_leaves(rows.select(name.alias("tree"), order, *carry, leaf.alias("leaf")), [order, "leaf"], block_levels)
    blocks = block_paths(leaves, block_levels, exchange_levels)

    subroots = (blocks.groupBy("tree").agg(F.count("*").alias("n_blocks"), F.first("node").alias("leaf"))
                .select(F.lit("").alias("tree"), F.col("tree").alias("name"), "n_blocks", "leaf"))
    trees = number_leaves(subroots, ["name"], block_levels)
    trees = leaf_proofs(trees, block_paths(trees, block_levels, exchange_levels), block_levels).select(
        F.col("name").alias("tree"), "n_blocks", F.col("node").alias("root"), F.col("path").alias("upper"))
    trees = materialize(trees, new_scratch_folder(rows.sparkSession, "tree-proofs"))
    whole = attach(blocks, trees, "tree", "n_blocks").select(
        "tree", "block", F.col("node").alias("subroot"), "root", F.concat("path", "upper").alias("path"))
    return leaf_proofs(leaves, whole, block_levels).select(order, *carry, "leaf", "subroot", "root", F.col("path").alias("proof"))
