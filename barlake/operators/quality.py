"""The eighteen silver assertions.

A check selects violating rows and passes when there are none. A predicate
that is NULL is not a violation, except in the not-null checks. NaN compares
above every number, as in Spark SQL, and counts as a bad price.

All counts come from one scan. With the unique-key check, an aggregation on
(Symbol, Date) takes each key's row count and per-key violation counts
(partial aggregation collapses repeated rows before the shuffle), then a
global aggregation sums them and counts the keys on two or more rows. Row
checks alone are one global aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.operators.cleaning import SILVER_ORDER

ORDER_CHECKS = {
    "high_ge_low": ("High", ">=", "Low"),
    "high_ge_open": ("High", ">=", "Open"),
    "high_ge_close": ("High", ">=", "Close"),
    "low_le_open": ("Low", "<=", "Open"),
    "low_le_close": ("Low", "<=", "Close"),
}
NOT_NULL_CHECKS = {f"not_null_{c}": c for c in SILVER_ORDER}
POSITIVE_CHECKS = {f"positive_{c}": c for c in ("Open", "High", "Low", "Close")}
VOLUME_CHECK = "volume_non_negative"
UNIQUE_CHECK = "unique_date_symbol"

# Report order.
CHECK_NAMES = (
    UNIQUE_CHECK,
    *ORDER_CHECKS,
    *NOT_NULL_CHECKS,
    *POSITIVE_CHECKS,
    VOLUME_CHECK,
)


def row_violations() -> dict[str, Column]:
    """Per-row violation predicates of the seventeen row checks; each is true
    only for a violating row, never NULL."""
    out: dict[str, Column] = {}
    for name, (a, op, b) in ORDER_CHECKS.items():
        holds = F.col(a) >= F.col(b) if op == ">=" else F.col(a) <= F.col(b)
        out[name] = F.coalesce(~holds, F.lit(False))
    for name, c in NOT_NULL_CHECKS.items():
        out[name] = F.col(c).isNull()
    for name, c in POSITIVE_CHECKS.items():
        out[name] = F.coalesce((F.col(c) <= 0) | F.isnan(c), F.lit(False))
    out[VOLUME_CHECK] = F.coalesce(F.col("Volume") < 0, F.lit(False))
    return out


def _counts(silver: DataFrame, names: tuple[str, ...]) -> DataFrame:
    # One row: violations per check in ``names``.
    preds = row_violations()
    row_names = [n for n in names if n != UNIQUE_CHECK]
    if UNIQUE_CHECK not in names:
        # Row checks alone need no key grouping: one global aggregation whose
        # partial counts are combined per map task.
        return silver.agg(*[F.count_if(preds[n]).alias(n) for n in row_names])
    per_key = silver.groupBy("Symbol", "Date").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(preds[n]).alias(n) for n in row_names],
    )
    totals = [F.sum(n).alias(n) for n in row_names]
    if UNIQUE_CHECK in names:
        totals.append(F.count_if(F.col("_rows") > 1).alias(UNIQUE_CHECK))
    return per_key.agg(*totals)


def check_counts(silver: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """One row per check in ``names``: check, violations (bigint)."""
    wide = _counts(silver, names)
    long = wide.unpivot([], list(names), "check", "violations")
    return long.select("check", F.coalesce(F.col("violations").cast("long"), F.lit(0).cast("long")).alias("violations"))


def check_unique_key(silver: DataFrame) -> DataFrame:
    """Every (Symbol, Date) key on two or more rows, NULL dates grouping
    together. Columns: Symbol, Date, rows."""
    return (
        silver.groupBy("Symbol", "Date")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def check_ohlc_consistency(silver: DataFrame) -> DataFrame:
    return check_counts(silver, tuple(ORDER_CHECKS))


def check_not_null(silver: DataFrame) -> DataFrame:
    return check_counts(silver, tuple(NOT_NULL_CHECKS))


def check_positive_prices(silver: DataFrame) -> DataFrame:
    return check_counts(silver, tuple(POSITIVE_CHECKS))


def check_volume_range(silver: DataFrame) -> DataFrame:
    return check_counts(silver, (VOLUME_CHECK,))


def quality_report(silver: DataFrame) -> DataFrame:
    """All eighteen assertions: check, violations, passed."""
    counts = check_counts(silver, CHECK_NAMES)
    return counts.withColumn("passed", F.col("violations") == 0)


def quality_violations(silver: DataFrame) -> DataFrame:
    """Every silver row breaking at least one assertion, with ``failed``, the
    names of the broken assertions in report order. Identical rows each give
    a row.

    Repeated keys are found by aggregation (map-side combine) and joined back
    with null-safe key equality; Spark sizes that join at run time, and a hot
    key's rows are split by skew handling rather than sent to one task.
    """
    repeated = check_unique_key(silver).select(
        F.col("Symbol").alias("_s"), F.col("Date").alias("_d"), F.lit(True).alias("_repeated")
    )
    joined = silver.join(
        repeated,
        silver["Symbol"].eqNullSafe(repeated["_s"]) & silver["Date"].eqNullSafe(repeated["_d"]),
        "left",
    )
    preds = row_violations()
    preds[UNIQUE_CHECK] = F.coalesce(F.col("_repeated"), F.lit(False))
    failed = F.array_compact(F.array(*[F.when(preds[n], F.lit(n)) for n in CHECK_NAMES]))
    return joined.select(*SILVER_ORDER, failed.alias("failed")).where(F.size("failed") > 0)
