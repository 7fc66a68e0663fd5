"""Rolling statistics over each symbol's last k bars.

Windows count bars, not days, and are partial at the start of a history: the
first bars average what is available. They are always computed over a
symbol's full history; filter dates afterwards, never before.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.prices import PERIODS_PER_YEAR, annualize, log_return
from barlake.operators.bars import by_symbol_date, unique_bars

MOVING_AVERAGE_LENGTHS = (7, 21)
VOLATILITY_RETURNS = 30
# Weight that a day's variance keeps on the next day.
EWMA_DECAY = 0.94


def _keyed(bars: DataFrame, keyed: bool) -> DataFrame:
    return bars if keyed else unique_bars(bars)


def moving_average_column(length: int, copy: tuple[str, ...] = ()):
    """Mean close of the current bar and the ``length - 1`` bars before it."""
    return F.avg("Close").over(by_symbol_date(*copy).rowsBetween(-(length - 1), 0))


def moving_averages(
    bars: DataFrame, lengths: tuple[int, ...] = MOVING_AVERAGE_LENGTHS, keyed: bool = False, copy: tuple[str, ...] = ()
) -> DataFrame:
    """Gold ``moving_average``: every bar's close with one average per length.
    Columns: Symbol, Date, Close, Moving_Average_<length>..., then ``copy``, the columns
    that tell copies of one history apart."""
    k = _keyed(bars, keyed)
    return k.select(
        "Symbol",
        "Date",
        "Close",
        *[moving_average_column(n, copy).alias(f"Moving_Average_{n}") for n in lengths],
        *copy,
    )


def _with_log_return(k: DataFrame) -> DataFrame:
    w = by_symbol_date()
    return k.select(
        "Symbol",
        "Date",
        log_return(F.col("Close"), F.lag("Close").over(w)).alias("Log_Return"),
        (F.row_number().over(w) > 1).alias("_has_previous"),
    )


def rolling_deviation(
    bars: DataFrame, returns: int = VOLATILITY_RETURNS, keyed: bool = False
) -> DataFrame:
    """Sample standard deviation of the last ``returns`` log returns at every
    bar after the first; NULL below two values. Columns: Symbol, Date,
    Rolling_StdDev."""
    r = _with_log_return(_keyed(bars, keyed))
    dev = F.stddev_samp("Log_Return").over(by_symbol_date().rowsBetween(-(returns - 1), 0))
    return r.select("Symbol", "Date", dev.alias("Rolling_StdDev"), "_has_previous").where("_has_previous").drop(
        "_has_previous"
    )


def rolling_volatility(
    bars: DataFrame,
    returns: int = VOLATILITY_RETURNS,
    periods_per_year: int = PERIODS_PER_YEAR,
    keyed: bool = False,
) -> DataFrame:
    """Annualised volatility at every bar after the first: the rolling sample
    deviation times the square root of ``periods_per_year``. Columns: Symbol,
    Date, Volatility."""
    d = rolling_deviation(bars, returns, keyed)
    return d.select("Symbol", "Date", annualize("Rolling_StdDev", periods_per_year).alias("Volatility"))


def ewma_volatility(
    bars: DataFrame, decay: float = EWMA_DECAY, periods_per_year: int = PERIODS_PER_YEAR, keyed: bool = False
) -> DataFrame:
    """Annualised volatility that weighs recent returns more, at every bar after the
    first. The variance starts with the first squared log return; each later one ``r``
    makes it ``decay * variance + (1 - decay) * r * r``. A missing return leaves it as
    it is. Columns: Symbol, Date, Volatility.

    The recurrence is a sum of squares whose weights grow by ``1 / decay`` a bar,
    scaled back at the end. It is taken in stretches over which they grow up to 1e100,
    so they never overflow; of earlier stretches the last one is carried on, and what came
    before weighs 1e-100 of it. All terms are positive, so nothing cancels out."""
    stretch = max(1, int(100 * math.log(10) / -math.log(decay)))
    r = _with_log_return(_keyed(bars, keyed)).where("_has_previous")
    w = by_symbol_date()
    seen = F.count("Log_Return").over(w)
    r = r.withColumns({"_n": seen, "_square": F.col("Log_Return") ** 2})
    r = r.withColumns({"_stretch": F.floor((F.col("_n") - 1) / stretch), "_at": F.pmod(F.col("_n") - 1, F.lit(stretch))})
    share = F.when(F.col("_n") == 1, 1.0).otherwise(1 - decay)
    weighted = F.when(F.col("Log_Return").isNotNull(), share * F.col("_square") * F.pow(F.lit(decay), -F.col("_at")))
    within = Window.partitionBy("Symbol", "_stretch").orderBy("Date")
    r = r.withColumn("_own", F.sum(weighted).over(within) * F.pow(F.lit(decay), F.col("_at")))
    # Rows of one stretch are peers and see the last value of the one before.
    last = F.max_by("_own", "Date").over(Window.partitionBy("Symbol").orderBy("_stretch").rangeBetween(-1, -1))
    carried = F.coalesce(last * F.pow(F.lit(decay), F.col("_at") + 1), F.lit(0.0))
    return r.select("Symbol", "Date", annualize(F.sqrt(F.col("_own") + carried), periods_per_year).alias("Volatility"))
