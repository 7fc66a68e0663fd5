"""Row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts a group is cut into by the hash of its order column.
PARTS = 256


def position_in_group(rows: DataFrame, keys: list[str], order: Column, name: str, parts: int = PARTS) -> DataFrame:
    """``rows`` with a column ``name``: 0, 1, 2 ... within each group of equal
    ``keys``. The order follows a hash of the 64-bit ``order`` and is the same
    in every run.

    A group is numbered in ``parts`` parts, each after the count of those before
    it, so one that holds most rows is spread over many tasks. ``keys`` must not
    be null.
    """
    rows = rows.withColumn("_order", order).withColumn("_part", F.pmod(F.xxhash64("_order"), F.lit(parts)))
    counts = rows.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy("_order")) - 1
    numbered = rows.withColumn("_within", within).join(counts, [*keys, "_part"])
    return numbered.withColumn(name, F.col("_before") + F.col("_within")).drop("_order", "_part", "_within", "_before")
