"""Shards of nearly equal bytes by Karmarkar-Karp differencing.

Rows of equal text form a group that stays in one shard. The differencing
method starts with every group in a partition of its own and repeatedly
combines the two partitions whose fullest and emptiest shards lie furthest
apart, the fullest of one with the emptiest of the other. What remains is one
partition with a small spread.

Groups are dealt into cells by hash and each cell is differenced in a task of
its own; the cells' partitions are then combined in the same way, a few hundred
in a task, until one is left. Only a group
too large for one shard is divided, row by row, since shards could not be equal
otherwise.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.ranks import position_in_group
from barlake.sources.workspace import reliable_checkpoint

SHARDS = 24
#: Groups that one task combines, on average.
CELL = 20_000
#: Cells that one task combines.
CELLS_AT_ONCE = 500
# Bytes a row takes beside its text.
ROW_BYTES = 8

#: Total bytes of each shard, ascending, and what is in it: nothing, the number
#: of a group, or a pair of such contents.
Partition = tuple[list[int], list]


def difference(partitions: list[Partition]) -> Partition:
    """Combine partitions of the same number of shards into one."""
    heap = [(p[0][0] - p[0][-1], i, p) for i, p in enumerate(partitions)]
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, (sizes, contents) = heapq.heappop(heap)
        spread, _, (others, more) = heap[0]
        merged = sorted(
            ((a + b, i) for i, (a, b) in enumerate(zip(sizes, reversed(others)))),
        )
        more = more[::-1]
        joined = [contents[i] if more[i] is None else more[i] if contents[i] is None else (contents[i], more[i]) for _, i in merged]
        sizes = [size for size, _ in merged]
        heapq.heapreplace(heap, (sizes[0] - sizes[-1], number, (sizes, joined)))
        number += 1
    return heap[0][2]


def numbers_in(content: object) -> list[int]:
    """The groups in one shard's content."""
    found, open_parts = [], [content]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, tuple):
            open_parts += part
        elif part is not None:
            found.append(part)
    return found


def _place(partition: Partition, count: int) -> np.ndarray:
    shard = np.zeros(count, np.int32)
    for i, content in enumerate(partition[1]):
        shard[numbers_in(content)] = i
    return shard


def _difference_cell(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def place(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["size", "group", "piece"])
        empty, nothing = [0] * (shards - 1), [None] * (shards - 1)
        whole = difference([([*empty, s], [*nothing, i]) for i, s in enumerate(groups["size"].tolist())])
        return groups.assign(part=_place(whole, len(groups)))

    return place


def _difference_cells(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def place(parts: pd.DataFrame) -> pd.DataFrame:
        """Up to ``shards`` rows a cell."""
        parts = parts.sort_values(["cell", "size", "part"]).reset_index(drop=True)
        partitions = []
        for _, rows in parts.groupby("cell"):
            missing = shards - len(rows)
            partitions.append(([0] * missing + rows["size"].tolist(), [None] * missing + rows.index.tolist()))
        return parts.assign(shard=_place(difference(partitions), len(parts)))

    return place


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``size`` (UTF-8 bytes of the
    text and ``ROW_BYTES``), ``text_crc32``, ``shard`` (from 0) and ``slot``
    (from 0 without gaps in each shard).

    A null text has no bytes and no checksum; all null texts form a group.
    Repeated rows are placed as often as they occur. An empty table gives no
    rows.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + ROW_BYTES
    digest = F.coalesce(F.md5(F.col(text_col).cast("binary")), F.lit("null"))
    rows = docs.select(F.col(id_col).alias("id"), size.alias("size"), F.crc32(F.col(text_col).cast("binary")).alias("crc"), digest.alias("group"))
    rows = reliable_checkpoint(rows.withColumn("row", F.monotonically_increasing_id()))
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("group")).first()
    fair = max(1, total // shards)
    large = groups.where(F.col("size") > fair).select("group", F.ceil(F.col("size") * 16 / fair).cast("int").alias("pieces"))
    # A group above the fair share is one of fewer than ``shards``.
    told_apart = F.when(F.col("id").isNull(), F.xxhash64("row")).otherwise(F.xxhash64("id"))
    piece = F.coalesce(F.pmod(told_apart, "pieces").cast("int"), F.lit(0))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn("piece", piece).drop("pieces", "row")
    cells = -(-count // CELL) or 1
    cell = F.pmod(F.xxhash64("group", "piece"), F.lit(cells)).cast("int")
    pieces = rows.groupBy("group", "piece").agg(F.sum("size").alias("size")).withColumn("cell", cell)
    placed = reliable_checkpoint(
        pieces.groupBy("cell").applyInPandas(_difference_cell(shards), "group string, piece int, size bigint, cell int, part int")
    )
    while cells > 1:
        cells = -(-cells // CELLS_AT_ONCE)
        parts = placed.groupBy("cell", "part").agg(F.sum("size").alias("size")).withColumn("into", F.pmod("cell", F.lit(cells)))
        parts = parts.groupBy("into").applyInPandas(_difference_cells(shards), "cell int, part int, size bigint, into int, shard int")
        placed = reliable_checkpoint(
            placed.join(parts.drop("size"), ["cell", "part"]).select(
                "group", "piece", "size", F.col("into").alias("cell"), F.col("shard").alias("part")
            )
        )
    where = placed.select("group", "piece", F.col("part").alias("shard"))
    placed_rows = reliable_checkpoint(rows.join(where, ["group", "piece"]))
    numbered = position_in_group(placed_rows, ["shard"], F.xxhash64("id", "group"), "slot")
    return numbered.select(F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")


def place_documents(docs: DataFrame, shards: int = SHARDS, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with two more columns, ``shard`` and ``slot``. Each row has
    a place of its own, whether ids are null, repeated or missing. An empty table stays
    empty."""
    # Row numbers could differ if they were made anew for each use.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"), F.struct("*").alias("doc"))
    rows = reliable_checkpoint(rows)
    placed = assign_shards(rows, shards, "row", "text").select("row", "shard", "slot")
    return rows.join(placed, "row").select("doc.*", "shard", "slot")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Store the result of ``place_documents`` under ``folder``, one ``shard=`` folder
    per shard, rows in slot order within each file."""
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
