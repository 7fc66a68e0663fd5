"""Compare published silver with what the newest snapshots should give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.cleaning import SILVER_ORDER, clean_bars, parse_snapshots


class SilverMismatchError(ValueError):
    """Silver lacks rows it should have, or has others."""


def silver_audit(silver: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per symbol, how many rows of ``silver`` match the cleaned rows of its
    newest snapshot, how many are missing and how many are surplus.

    Repeated rows count as often as they occur; NULL equals NULL and NaN equals
    NaN. ``changed_dates`` counts the dates with both a missing and a surplus
    row. A symbol that never landed has a NULL run_date.
    Columns: Symbol, run_date, matching, missing, surplus, changed_dates."""
    newest = snapshots.groupBy("symbol").agg(F.max("run_date").alias("run_date"))
    latest = snapshots.join(newest, ["symbol", "run_date"], "left_semi")
    expected = clean_bars(parse_snapshots(latest, keep=("symbol",))).withColumn("_side", F.lit(1))
    both = expected.unionByName(silver.select(*SILVER_ORDER).withColumn("_side", F.lit(0)))
    rows = both.groupBy(*SILVER_ORDER).agg(F.sum("_side").alias("_due"), F.sum(1 - F.col("_side")).alias("_present"))
    matching = F.least("_due", "_present")
    dates = rows.groupBy("Symbol", "Date").agg(
        F.sum(matching).alias("matching"),
        F.sum(F.col("_due") - matching).alias("missing"),
        F.sum(F.col("_present") - matching).alias("surplus"),
    )
    changed = F.col("Date").isNotNull() & (F.col("missing") > 0) & (F.col("surplus") > 0)
    counts = ("matching", "missing", "surplus")
    symbols = dates.groupBy("Symbol").agg(*[F.sum(c).alias(c) for c in counts], F.count_if(changed).alias("changed_dates"))
    # A snapshot whose elements were all dropped has a row too.
    audit = symbols.join(newest.withColumnRenamed("symbol", "Symbol"), "Symbol", "full")
    return audit.select("Symbol", "run_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in (*counts, "changed_dates")])


def require_match(audit: DataFrame, shown: int = 20) -> None:
    """Raise if a symbol has missing or surplus rows, naming the first
    ``shown`` of them."""
    wrong = audit.where("missing > 0 OR surplus > 0")
    names = [str(r.Symbol) for r in wrong.orderBy("Symbol").limit(shown).collect()]
    if names:
        raise SilverMismatchError(f"silver differs from the newest snapshots for {wrong.count()} symbols: {', '.join(names)}")
