"""Keyed bars: the precondition of every gold model.

Silver is meant to hold one row per (Symbol, Date) but does not always:
identical rows repeat, and some keys carry conflicting bars. Gold models
count an identical row once and drop every row of a key whose rows still
disagree, so that a bar is never chosen arbitrarily. NULL dates are dropped
too, since they would sort first and feed the previous-close lag.

The check is a hash aggregation on (Symbol, Date) with map-side combine:
copies collapse before the shuffle, so even a key repeated millions of times
costs one row per map task. Each column's min, max and non-NULL count decide
whether a key's rows agree; all buffers are fixed-width, so the plan stays a
hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BAR_VALUES = ("Open", "High", "Low", "Close", "Volume")
KEY = ("Symbol", "Date")


def unique_bars(bars: DataFrame, values: tuple[str, ...] = BAR_VALUES, key: tuple[str, ...] = KEY) -> DataFrame:
    """One row per ``key``, (Symbol, Date), whose rows agree; NULL dates removed.

    Output columns: ``key`` and ``values`` in that order.
    """
    # Most keys stand on one row, whose maxima repeat its minima and whose counts are
    # all 1. Kept together in that order, they shrink to little when shuffled.
    aggs = [F.min(c).alias(f"_min_{c}") for c in values]
    aggs += [F.max(c).alias(f"_max_{c}") for c in values]
    aggs += [F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_n_{c}") for c in values]]
    grouped = bars.where(F.col("Date").isNotNull()).groupBy(*key).agg(*aggs)
    agree = F.lit(True)
    for c in values:
        n = F.col(f"_n_{c}")
        same = (n == F.col("_rows")) & F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}"))
        agree = agree & ((n == 0) | same)
    return grouped.where(agree).select(*key, *[F.col(f"_min_{c}").alias(c) for c in values])


def by_symbol_date(*copy: str) -> Window:
    """Each symbol's bars in date order. ``copy`` are columns that tell copies of one
    history apart."""
    return Window.partitionBy("Symbol", *copy).orderBy("Date")


def whole_symbol() -> Window:
    """All bars of a symbol. It shares ``by_symbol_date``'s ordering so both
    evaluate in one window operator after one sort."""
    return by_symbol_date().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def usable_closes(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Keyed bars whose close is finite and above 0, with that close as a whole
    number ``Units`` of the symbol's smallest decimal place, ``10 ** -Places``.

    Sums and comparisons of ``Units`` are exact on the closes' shortest decimal
    text. It is NULL for a close that would take more than 34 digits, as when a
    symbol's closes span 17 orders of magnitude. Columns: Symbol, Date, Close, Units,
    Places."""
    k = bars if keyed else unique_bars(bars)
    k = k.where((F.col("Close") > 0) & (F.col("Close") < float("inf"))).select("Symbol", "Date", "Close")
    text = F.split(F.col("Close").cast("string"), "E")
    digits, power = text[0], F.coalesce(F.get(text, F.lit(1)).cast("int"), F.lit(0))
    places = F.length(F.substring_index(F.regexp_replace(digits, r"\.0$", "."), ".", -1)) - power
    k = k.withColumn("Places", F.max(places).over(whole_symbol()))
    units = F.concat(digits, F.lit("E"), (power + F.col("Places")).cast("string"))
    return k.select("Symbol", "Date", "Close", units.try_cast("decimal(34,0)").alias("Units"), "Places")


def from_units(units: Column) -> Column:
    """The double nearest to a number of a symbol's ``Units``."""
    return F.concat(units.cast("string"), F.lit("E"), (-F.col("Places")).cast("string")).cast("double")
