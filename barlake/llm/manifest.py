"""A Merkle tree over a dataset's rows, with a proof for every row.

Every row is a leaf. The leaves of each group form a binary tree, and the groups'
roots form one more, whose root stands for the whole dataset. Only every
``STEP``-th level is stored. Between two stored levels lie aligned subtrees with at
most ``2 ** STEP`` nodes at the bottom: building hashes each of them and keeps its
top; a proof builds it once more from the stored nodes below, takes the siblings
it needs and lets the rest go.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.sources.workspace import reliable_checkpoint

STEP = 8
# monotonically_increasing_id counts rows of a partition in its lower bits.
_ROW_BITS = 33
_NODES = "tree string, pos bigint, node string, height int"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of the fields as text, each with its length in bytes, or ``-`` for
    a null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def siblings(path: Column) -> Column:
    """The digests of a path in order, as one text."""
    return F.array_join(F.transform(path, lambda s: F.substring(s, 2, 64)), "")


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``. Equal to the dataset's root
    only if the leaf is what the tree was built from."""

    def up(node: Column, s: Column) -> Column:
        other = F.substring(s, 2, 64)
        return F.sha2(F.when(s.startswith("<"), F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(path, leaf, up)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``pos``, their place from 0 on within their ``tree`` by
    ``order``, and ``height``, the levels above the tree's leaves. Stored in the
    shared folder.

    Rows are sorted in ranges, so a tree of any size is spread over many tasks; only
    the ranges' row counts are added up."""
    columns = rows.columns
    rows = reliable_checkpoint(rows.withColumn("_tie", F.monotonically_increasing_id()))
    keys = ["tree", *order, "_tie"]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    ranges = reliable_checkpoint(ranges.select(*columns, "_row", F.shiftright("_row", _ROW_BITS).alias("_part")))
    counts = ranges.groupBy("tree", "_part").agg(F.count("_row").alias("_rows"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before, last = F.sum("_rows").over(tree.orderBy("_part")) - F.col("_rows"), F.sum("_rows").over(tree) - 1
    height = F.when(last > 0, F.length(F.bin(last))).otherwise(0)
    counts = counts.select("tree", "_part", (before - F.col("_first")).alias("_shift"), height.alias("height"))
    found = ranges.join(counts, ["tree", "_part"])
    return found.select(*columns, (F.col("_row") + F.col("_shift")).alias("pos"), "height")


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _subtree(nodes: pa.Table) -> tuple[list[list[str]], int]:
    """The levels of one subtree from its sorted bottom up, and the levels that
    the tree has above it."""
    height = nodes["height"][0].as_py()
    levels = [nodes["node"].to_pylist()]
    for _ in range(min(height, STEP)):
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels, max(height - STEP, 0)


def _top(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("pos")
    levels, height = _subtree(nodes)
    top = {"tree": nodes["tree"][0].as_py(), "pos": nodes["pos"][0].as_py() >> STEP, "node": levels[-1][0], "height": height}
    return pa.Table.from_pylist([top], pa.schema([("tree", pa.string()), ("pos", pa.int64()), ("node", pa.string()), ("height", pa.int32())]))


def _paths(nodes: pa.Table, top: pa.Table) -> pa.Table:
    """``nodes`` with their paths and their tree's root, given those of their
    subtree's top."""
    nodes = nodes.sort_by("pos")
    levels, _ = _subtree(nodes)
    paths = [[] for _ in levels[0]]
    for step, level in enumerate(levels[:-1]):
        before, after = ["<" + n for n in level], [">" + n for n in level] + [">"]
        for at, path in enumerate(paths):
            at >>= step
            path.append(before[at - 1] if at % 2 else after[at + 1])
    above = top["path"][0].as_py()
    nodes = nodes.drop_columns(["block", "height"]).append_column("root", pa.array([top["root"][0].as_py()] * len(paths)))
    return nodes.append_column("path", pa.array([p + above for p in paths], pa.list_(pa.string())))


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Every ``STEP``-th level of all trees up to their roots, stored in the shared
    folder. ``leaves`` and the levels have ``tree, pos, node, height``, the height
    being the levels above the node."""
    levels = [leaves]
    while not levels[-1].where("height > 0").isEmpty():
        subtrees = levels[-1].select("tree", "pos", "node", "height").groupBy("tree", F.shiftright("pos", STEP))
        levels.append(reliable_checkpoint(subtrees.applyInArrow(_top, _NODES)))
    return levels


def with_paths(levels: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The leaves with their tree's ``root`` and the ``path`` from each to the end
    of its root's own path. ``roots`` has ``tree, root, path``. Other columns of the
    leaves stay."""
    above = roots.select("tree", F.lit(0).cast("bigint").alias("block"), "root", "path")
    for level in reversed(levels[:-1] or levels):
        nodes = level.withColumn("block", F.shiftright("pos", STEP))
        kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in level.schema if f.name != "height")
        pairs = nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
        found = pairs.applyInArrow(_paths, f"{kept}, root string, path array<string>")
        above = found.select("tree", F.col("pos").alias("block"), "root", "path")
    return found


def dataset_proofs(
    rows: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "lang", carry: dict[str, Column] | None = None
) -> DataFrame:
    """One row ``(id_col, leaf, subroot, root, path)`` per row of ``rows``, and the
    columns ``carry`` names.

    A leaf is the digest of ``fields``. Leaves of a group stand by id, nulls first,
    groups by their UTF-8 bytes, the null group first. While a level has more than
    one node, every two neighbours are hashed into one, a last single one by itself.
    ``path`` holds the siblings from the leaf to the root: ``<`` and the digest of
    one that stands before, ``>`` and that of one after, ``>`` alone where there is
    none. See ``fold`` and ``siblings``.

    Null and empty fields give different leaves. Repeated rows are leaves of their
    own; rows of one id stand by leaf. An empty table gives no rows.
    """
    carry = carry or {}
    names = {name: f"carried_{i}" for i, name in enumerate(carry)}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"),
        F.col(id_col).alias("id"),
        leaf_digest(*map(F.col, fields)).alias("node"),
        *[c.alias(names[name]) for name, c in carry.items()],
    )
    levels = stored_levels(numbered(leaves, ["id", "node"]))
    groups = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    tops = stored_levels(numbered(groups, ["group"]))
    root = tops[-1].select("node").first()
    end = rows.sparkSession.createDataFrame([("", *root, [])] if root else [], "tree string, root string, path array<string>")
    subroots = with_paths(tops, end).select(F.col("group").alias("tree"), F.col("node").alias("root"), "path")
    found = with_paths(levels, reliable_checkpoint(subroots))
    return found.select(
        F.col("id").alias(id_col),
        F.col("node").alias("leaf"),
        F.col("root").alias("subroot"),
        F.lit(root and root[0]).alias("root"),
        "path",
        *[F.col(column).alias(name) for name, column in names.items()],
    )
