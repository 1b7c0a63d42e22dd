"""Merkle manifest of a dataset: a digest for every row, one root over all, and a proof for each row.

Rows are leaves.  The leaves of a group stand in order; every two neighbours become the digest of
both, and so on up to the group's root.  The groups' roots become the dataset's root in the same way.

A tree is cut into aligned blocks of ``2**height`` nodes, which tasks work on independently.  The
blocks' roots are the nodes of the next tree above, and the way from each block up to the root is
handed down again.  Within a block the tree is persistent: a changed leaf makes a new version that
copies only the leaf's ancestors and shares all other nodes.  The version's root then continues
upwards along the way of its block.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from sheaf.llm.shared_tables import stored
from sheaf.operators.ordering import rank_in_group


def row_digest(*columns: Column | str) -> Column:
    """Lowercase hex SHA-256 of the columns' texts, each after its byte count and a colon; ``-`` stands for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def joined(*digests: str) -> str:
    """Digest of digests."""
    return sha256("".join(digests).encode()).hexdigest()


class Node(NamedTuple):
    """A node that never changes; ``right`` is None where its run has one node only."""

    digest: str
    left: Node | None = None
    right: Node | None = None


def parent(left: Node, right: Node | None) -> Node:
    return Node(joined(left.digest, right.digest) if right else joined(left.digest), left, right)


def tree(leaves: list[str], least: int = 0) -> tuple[Node, int]:
    """Root and height over the leaves; a part of a larger tree reaches up ``least`` levels."""
    nodes, height = [Node(leaf) for leaf in leaves], 0
    while len(nodes) > 1 or height < least:
        nodes = [parent(nodes[i], nodes[i + 1] if i + 1 < len(nodes) else None) for i in range(0, len(nodes), 2)]
        height += 1
    return nodes[0], height


def way_up(node: Node, height: int, leaf: int) -> list[str]:
    """Siblings from ``leaf`` up to ``node``: L or R for their side and the digest, or "" where there is none."""
    way = []
    for level in reversed(range(height)):
        if leaf >> level & 1:
            way.append("L" + node.left.digest)
            node = node.right
        else:
            way.append("R" + node.right.digest if node.right else "")
            node = node.left
    return way[::-1]


def version(node: Node, height: int, leaf: int, value: str) -> Node:
    """The tree with ``value`` at ``leaf``: it copies the leaf's ancestors and shares all other nodes."""
    if not height:
        return Node(value)
    if leaf >> (height - 1) & 1:
        return parent(node.left, version(node.right, height - 1, leaf, value))
    return parent(version(node.left, height - 1, leaf, value), node.right)


def climbed(value: str, way: list[str]) -> str:
    """The root that ``value`` gives at the end of ``way``."""
    for step in way:
        value = joined(step[1:], value) if step[:1] == "L" else joined(value, step[1:])
    return value


def _with_ways(nodes: DataFrame, height: int, above_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with the ``subroot`` of their tree, the ``root`` over all, their ``way`` there and their ``folded`` root.

    ``nodes`` have a ``tree``, a ``place`` in it from 0, a ``node`` digest and its ``changed``
    digest or null.  ``above_roots`` gives the ways of the trees' own roots.  Each call handles
    one level of blocks and leaves the blocks' roots to the next.
    """
    block = F.shiftright("place", height)

    def block_root(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """The root of one block, both as a whole tree and as a part of a larger one."""
        leaves = rows.sort_by("place")["node"].to_pylist()
        return pa.table({"tree": [key[0]], "place": [key[1]], "alone": [tree(leaves)[0].digest], "part": [tree(leaves, height)[0].digest]})

    roots = stored(
        nodes.select("tree", "place", "node").groupBy("tree", block.alias("block"))
        .applyInArrow(block_root, "tree string, place long, alone string, part string"),
        "block-roots",
    )
    blocks = roots.join(roots.groupBy("tree").agg((F.count(F.lit(1)) == 1).alias("whole")), "tree").select(
        "tree", "place", F.when(F.col("whole"), F.col("alone")).otherwise(F.col("part")).alias("node"),
        F.lit(None).cast("string").alias("changed"), "whole",
    )
    above = above_roots(blocks) if blocks.where(~F.col("whole")).isEmpty() else _with_ways(blocks, height, above_roots)
    above = stored(above.select("tree", "place", "whole", "subroot", "root", "way"), "block-ways")

    def hand_down(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        (block,) = above.to_pylist()
        top, levels = tree(rows["node"].to_pylist(), 0 if block["whole"] else height)
        ways = [way_up(top, levels, i) + block["way"] for i in range(len(rows))]
        folded = [
            climbed(node, way) if changed is None else climbed(version(top, levels, i, changed).digest, block["way"])
            for i, (node, changed, way) in enumerate(zip(rows["node"].to_pylist(), rows["changed"].to_pylist(), ways))
        ]
        found = {"subroot": [block["subroot"]] * len(rows), "root": [block["root"]] * len(rows), "way": ways, "folded": folded}
        for name, values in found.items():
            rows = rows.append_column(name, pa.array(values, pa.list_(pa.string()) if name == "way" else pa.string()))
        return rows

    schema = StructType(list(nodes.schema.fields))
    for name in ("subroot", "root"):
        schema = schema.add(name, StringType())
    schema = schema.add("way", ArrayType(StringType())).add("folded", StringType())
    return nodes.groupBy("tree", block).cogroup(above.groupBy("tree", "place")).applyInArrow(hand_down, schema)


def _over_groups(subroots: DataFrame, height: int) -> DataFrame:
    """Ways of the groups' roots through the tree over them all."""

    def top(root: DataFrame) -> DataFrame:
        return root.withColumns({"subroot": F.col("node"), "root": F.col("node"), "way": F.array().cast("array<string>")})

    ranked = rank_in_group(subroots.select(F.lit("").alias("all"), "tree", "node", "changed", "whole"), ["all"], ["tree"], "position")
    nodes = ranked.select(
        F.col("all").alias("tree"), (F.col("position") - 1).alias("place"), "node", "changed", F.col("tree").alias("group"), "whole"
    )
    found = _with_ways(stored(nodes, "group-roots"), height, top)
    return found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "whole", F.col("node").alias("subroot"), "root", "way")


def manifest(
    rows: DataFrame, group: str, order: str, leaf: Column, changed: Column | None = None, height: int = 12
) -> DataFrame:
    """One row per row of ``rows``, with its place in the Merkle tree of the whole dataset.

    ``leaf`` is the digest of a row (see ``row_digest``).  Leaves stand by ``order`` within their
    ``group``, and groups by their text, null first.  ``changed`` may give the digest that a row has
    now, or null where it is as it was.  A task folds ``2**height`` nodes at a time.

    Returns ``order``'s column; ``leaf``; ``subroot``, the group's root; ``root``; ``way``, the siblings
    from the leaf up to the root, each as L or R for its side and its digest, or "" where a node has
    none; and ``folded``, the root over the row as it is now, all others unchanged.  Rows of equal
    order stand by their leaves, so repeated rows give equal trees in any order; null orders come
    first.  An empty table gives no rows, and other columns of ``rows`` play no part.
    """
    # A letter before the group's text tells null from an empty one and sorts it first.
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("g"), rows[group].cast("string")), F.lit("")).alias("tree"),
        rows[order].alias("item"), leaf.alias("node"), (changed if changed is not None else F.lit(None)).cast("string").alias("changed"),
    )
    ranked = rank_in_group(stored(leaves, "leaves"), ["tree"], ["item", "node", "changed"], "position")
    nodes = stored(ranked.select("tree", (F.col("position") - 1).alias("place"), "node", "changed", "item"), "ranked-leaves")
    if nodes.isEmpty():
        found = nodes.selectExpr("*", "node AS subroot", "node AS root", "array(node) AS way", "node AS folded")
    else:
        found = _with_ways(nodes, height, lambda subroots: _over_groups(subroots, height))
    return found.select(F.col("item").alias(order), F.col("node").alias("leaf"), "subroot", "root", "way", "folded")
