"""A Merkle tree over a dataset, with a proof for every row.

Each group of rows (a language, say) is a tree of its own; the trees' roots are
the leaves of one more tree, whose root stands for the whole dataset. A parent is
the hash of up to ``FANOUT`` consecutive children. With the siblings on the way to
the root, anybody who holds one row can check that it belongs to the dataset.

Leaves are cut into superblocks of ``FANOUT ** BLOCK_LEVELS`` consecutive ones.
Going up, each superblock is reduced to a single node in its own task, and the
nodes left are cut into superblocks again. Going down, every superblock meets the
outer nodes that its proofs need in a cogroup, which joins both parts of each
proof and folds it. No task sees more than one superblock.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.positions import with_positions
from pricepanel.llm.texts import stored
from pricepanel.session import broadcast_if_small

FANOUT = 8
BLOCK_LEVELS = 4


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def field_digest(*columns: str | Column) -> Column:
    """The hash of a row's fields: each as ``-`` if null, else its length in UTF-8 bytes,
    a colon and its value, so that no two different rows look the same."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def block_levels(size: int, most: int) -> int:
    """How many levels a superblock adds to a tree that has ``size`` nodes at its bottom."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def reduce_block(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a superblock level by level, the given ones first."""
    tree = [nodes]
    for _ in range(levels):
        below = tree[-1]
        tree.append([digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return tree


def siblings(tree: list[list[str]], i: int) -> list[tuple[str, str]]:
    """The digests left and right of node ``i`` and of its ancestors, from the bottom up."""
    path = []
    for level in tree[:-1]:
        start = i - i % FANOUT
        path.append(("".join(level[start:i]), "".join(level[i + 1 : start + FANOUT])))
        i //= FANOUT
    return path


def fold(node: str, path: list[tuple[str, str]]) -> str:
    """The root that a node and its siblings give."""
    for left, right in path:
        node = digest(left + node + right)
    return node


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``place`` within their tree and the tree's ``size``."""
    placed = with_positions(nodes, "tree", *order)
    trees = placed.groupBy(F.col("tree").alias("_tree")).agg(F.min("position").alias("_first"), F.count("*").alias("size"))
    return (
        placed.join(broadcast_if_small(trees), F.col("tree").eqNullSafe(F.col("_tree")))
        .withColumn("place", F.col("position") - F.col("_first"))
        .drop("position", "_first", "_tree")
    )


def _block(levels: int) -> Column:
    return F.floor(F.col("place") / FANOUT**levels)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """Every superblock's topmost node, as a node of the next level up."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        size = int(block["size"].iloc[0])
        top = reduce_block(block["node"].tolist(), block_levels(size, levels))[-1]
        return pd.DataFrame({
            "tree": block["tree"].iloc[:1], "place": [int(block["place"].iloc[0]) // FANOUT**levels],
            "size": [-(-size // FANOUT**levels)], "node": top,
        })

    wanted = nodes.select("tree", "place", "size", "node")
    return wanted.groupBy("tree", _block(levels)).applyInPandas(reduce, "tree string, place long, size long, node string")


def _outer(nodes: DataFrame, above: DataFrame | None, levels: int) -> DataFrame:
    """``tree``, ``place``, ``top`` (its tree's root) and ``path`` up to it, for every node.

    ``above`` holds the same of the superblocks' topmost nodes.
    """

    def extend(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        tree = reduce_block(block["node"].tolist(), block_levels(int(block["size"].iloc[0]), levels))
        upper = [] if outer.empty else [(s["left"], s["right"]) for s in outer["path"].iloc[0]]
        paths = [siblings(tree, i) + upper for i in range(len(block))]
        return pd.DataFrame({
            "tree": block["tree"], "place": block["place"],
            "top": tree[-1][0] if outer.empty else outer["top"].iloc[0],
            "path": [[{"left": a, "right": b} for a, b in path] for path in paths],
        })

    schema = "tree string, place long, top string, path array<struct<left: string, right: string>>"
    if above is None:
        above = nodes.sparkSession.createDataFrame([], schema)
    blocks = nodes.select("tree", "place", "size", "node").groupBy("tree", _block(levels).alias("block"))
    return blocks.cogroup(above.withColumn("block", F.col("place")).groupBy("tree", "block")).applyInPandas(extend, schema)


def _levels(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes at the bottom of every level of superblocks, up to each tree's root."""
    steps = [leaves]
    while steps[-1].where(F.col("size") > 1).limit(1).count():
        steps.append(stored(_tops(steps[-1], levels), "merkle-nodes"))
    return steps


def _paths(steps: list[DataFrame], levels: int) -> DataFrame | None:
    """The outer nodes that the proofs of the lowest level need."""
    above = None
    for nodes in reversed(steps[1:]):
        above = stored(_outer(nodes, above, levels), "merkle-paths")
    return above


def prove(
    rows: DataFrame, tree: str, key: str, leaf: str, held: str | None = None, with_proof: bool = True, levels: int = BLOCK_LEVELS
) -> DataFrame:
    """The root of the dataset and, for every row, the proof that it belongs to it.

    Rows with the same ``tree`` (text, may be null) form a tree, in ascending order
    of ``key``, null first, and then of ``leaf``, a row's digest. Trees follow each
    other in order of their names' bytes, null first. ``held`` names the digest that
    a holder of the row computes; by default it is the leaf.

    Returns ``key``, ``leaf``, ``subroot`` (of the row's tree), ``root``,
    ``proof_sha256`` (of all siblings, from the bottom up and left to right),
    ``folded_root`` (what the held digest and the siblings give), ``verified``
    (whether that is the root) and, unless ``with_proof`` is false, ``proof``: the
    siblings left and right of every node on the way up. Without rows there is no result.
    ``levels`` is the height of a superblock.
    """
    given = rows.select(
        F.col(tree).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.col(held or leaf).alias("held")
    )
    # Written first: finding the bounds of a sort reads its input once more.
    leaves = stored(_numbered(stored(given, "digests"), "key", "node"), "merkle-leaves")
    steps = _levels(leaves, levels)
    subroots = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    names = stored(_numbered(subroots, "name"), "merkle-subroots")
    top = stored(_outer(names, _paths(_levels(names, levels), levels), levels), "merkle-top")
    # The way from each tree's root to the dataset's continues the way within the tree.
    crown = top.join(names.select("place", "name", F.col("node").alias("subroot")), "place")
    crown = crown.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("block"), "subroot", "top", "path")
    inner = _paths(steps, levels)
    outer = crown.select("tree", "block", "subroot", "top", F.array().cast("array<struct<left:string,right:string>>").alias("inner"), "path")
    if inner is not None:
        same = F.col("tree").eqNullSafe(F.col("_tree"))
        ways = inner.select(F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.col("path").alias("_inner"))
        outer = outer.join(ways, same).select("tree", F.col("_block").alias("block"), "subroot", "top", F.col("_inner").alias("inner"), "path")

    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        within = reduce_block(block["node"].tolist(), block_levels(int(block["size"].iloc[0]), levels))
        way = outer.iloc[0]
        upper = [(s["left"], s["right"]) for s in [*way["inner"], *way["path"]]]
        paths = [siblings(within, i) + upper for i in range(len(block))]
        found = pd.DataFrame({
            "key": block["key"], "leaf": block["node"], "subroot": way["subroot"], "root": way["top"],
            "proof_sha256": [digest("".join(a + b for a, b in path)) for path in paths],
            "folded_root": [fold(node, path) for node, path in zip(block["held"], paths)],
        })
        found["verified"] = found["folded_root"] == found["root"]
        if with_proof:
            found["proof"] = [[{"left": a, "right": b} for a, b in path] for path in paths]
        return found

    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    schema += ", proof array<struct<left: string, right: string>>" * with_proof
    # As text, because pandas would turn whole numbers beside nulls into floats.
    blocks = leaves.withColumn("key", F.col("key").cast("string")).groupBy("tree", _block(levels).alias("block"))
    proved = blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema)
    return proved.withColumn("key", F.col("key").cast(given.schema["key"].dataType)).withColumnRenamed("key", key)
