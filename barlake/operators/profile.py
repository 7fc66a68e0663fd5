"""Per-symbol trading profile for the quote card: liquidity and drawdown.

Both read keyed bars (``unique_bars``) and follow the summary's plan: one
window pass over each symbol's bars in date order, then one aggregation on
Symbol that reuses the window's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import horizon_cutoff
from barlake.operators.bars import unique_bars
from barlake.operators.sessions import symbol_exchanges
from barlake.operators.summary import RANGE_HORIZON, period_returns, with_latest_date

VOLUME_WINDOWS = (20, 60)


def volume_profile(bars: DataFrame, windows: tuple[int, ...] = VOLUME_WINDOWS, keyed: bool = False) -> DataFrame:
    """Mean volume over each symbol's last ``n`` bars for every ``n`` in
    ``windows`` (NULL volumes skipped), as of its latest bar. Columns: Symbol,
    Latest_Date, Avg_Volume_<n>..."""
    e = with_latest_date(bars, keyed)
    return e.groupBy("Symbol").agg(
        F.max("Latest_Date").alias("Latest_Date"),
        *[F.avg(F.when(_recent(n), F.col("Volume"))).alias(f"Avg_Volume_{n}") for n in windows],
    )


def _recent(n: int):
    # True for the last n bars of a symbol.
    return F.col("_i") > F.col("_n") - F.lit(n)


def max_drawdown_52w(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Deepest fall of the close from its running peak within the calendar
    year ending at each symbol's latest bar: the least ``close / peak - 1``,
    the peak taken over that year's bars up to each bar. 0 when the close
    never falls; NULL when every peak is 0. Columns: Symbol, Max_Drawdown_52W."""
    e = with_latest_date(bars if keyed else unique_bars(bars), keyed=True)
    year = e.where(F.col("Date") >= horizon_cutoff("Latest_Date", RANGE_HORIZON))
    peak = F.max("Close").over(Window.partitionBy("Symbol").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0))
    fall = year.select("Symbol", (F.try_divide(F.col("Close"), peak) - F.lit(1.0)).alias("_fall"))
    return fall.groupBy("Symbol").agg(F.min("_fall").alias("Max_Drawdown_52W"))


def relative_strength(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Each symbol's 3- and 12-month return against the median return of the
    symbols of its exchange over the same horizon (exact median, interpolated
    between the middle two for an even count; symbols without the return are
    left out of the median). Columns: Symbol, suffix, return_3m, median_3m,
    relative_3m, return_1y, median_1y, relative_1y.

    Each exchange's group holds one row per symbol, so the exact median's
    buffer is bounded by the ticker list, not by the bars."""
    r = period_returns(bars).select("Symbol", "return_3m", "return_1y").join(symbol_exchanges(universe), "Symbol")
    medians = r.groupBy("suffix").agg(
        F.percentile("return_3m", 0.5).alias("median_3m"), F.percentile("return_1y", 0.5).alias("median_1y")
    )
    j = r.join(medians, "suffix")
    return j.select(
        "Symbol",
        "suffix",
        "return_3m",
        "median_3m",
        (F.col("return_3m") - F.col("median_3m")).alias("relative_3m"),
        "return_1y",
        "median_1y",
        (F.col("return_1y") - F.col("median_1y")).alias("relative_1y"),
    )
