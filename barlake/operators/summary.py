"""Per-symbol summary: latest bar, period returns, 52-week range, volatility.

Per symbol, take the bars 1..n in date order with closes c[i] and L the date of
bar n. The summary holds the fields of bar n, the simple return of bar n, the
return of c[n] against the last close dated on or before each horizon's cutoff
(a backward as-of lookup with no staleness limit), the greatest and least close
dated on or after L minus 12 months, and the annualised sample deviation of the
last 30 log returns.

Plan: one window pass over each symbol's bars in date order attaches L, the
bar number, the bar count and the previous close (one sort, one window
operator); one ``groupBy("Symbol")`` then takes every figure with conditional
aggregates and ``max_by``. The aggregation reuses the window's partitioning, so
after keying the bars the whole summary adds a single shuffle, and no join.
The partial figures (latest bar, anchors, range, metrics) are projections of
that one aggregate; Catalyst prunes what a projection does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import HORIZONS, horizon_cutoff
from barlake.functions.prices import PERIODS_PER_YEAR, annualize, log_return, simple_return
from barlake.operators.bars import by_symbol_date, unique_bars, whole_symbol
from barlake.operators.rolling import VOLATILITY_RETURNS, rolling_volatility

SUMMARY_COLUMNS = (
    "Symbol",
    "Latest_Date",
    "Latest_High",
    "Latest_Low",
    "Latest_Open",
    "Latest_Close",
    "Latest_Volume",
    "return_1d",
    *[f"return_{h}" for h in HORIZONS],
    "High_52W",
    "Low_52W",
    "Volatility",
)

RANGE_HORIZON = "1y"


def _keyed(bars: DataFrame, keyed: bool) -> DataFrame:
    return bars if keyed else unique_bars(bars)


def with_latest_date(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Keyed bars with ``Latest_Date``, each symbol's own greatest Date, plus
    the bar number ``_i``, the bar count ``_n`` and ``Previous_Close``."""
    k = _keyed(bars, keyed)
    w, whole = by_symbol_date(), whole_symbol()
    return k.select(
        *k.columns,
        F.max("Date").over(whole).alias("Latest_Date"),
        F.row_number().over(w).alias("_i"),
        F.count(F.lit(1)).over(whole).alias("_n"),
        F.lag("Close").over(w).alias("Previous_Close"),
    )


def summary_frame(
    bars: DataFrame,
    keyed: bool = False,
    volatility_returns: int = VOLATILITY_RETURNS,
    periods_per_year: int = PERIODS_PER_YEAR,
) -> DataFrame:
    """One row per symbol with every summary figure and its intermediates:
    the latest bar, ``price_<h>`` and ``anchor_date_<h>`` per horizon, the
    52-week range, ``return_1d`` and ``Volatility``."""
    e = with_latest_date(bars, keyed)
    date, close, latest = F.col("Date"), F.col("Close"), F.col("Latest_Date")
    last = F.col("_i") == F.col("_n")
    aggs = [F.max(latest).alias("Latest_Date")]
    for field in ("High", "Low", "Open", "Close", "Volume"):
        aggs.append(F.max(F.when(last, F.col(field))).alias(f"Latest_{field}"))
    aggs.append(F.max(F.when(last, simple_return(close, "Previous_Close"))).alias("return_1d"))
    for h in HORIZONS:
        on_or_before = F.when(date <= horizon_cutoff(latest, h), date)
        aggs.append(F.max(on_or_before).alias(f"anchor_date_{h}"))
        aggs.append(F.max_by(close, on_or_before).alias(f"price_{h}"))
    in_range = date >= horizon_cutoff(latest, RANGE_HORIZON)
    aggs.append(F.max(F.when(in_range, close)).alias("High_52W"))
    aggs.append(F.min(F.when(in_range, close)).alias("Low_52W"))
    recent = F.col("_i") > F.col("_n") - F.lit(volatility_returns)
    lr = log_return(close, "Previous_Close")
    aggs.append(annualize(F.stddev_samp(F.when(recent, lr)), periods_per_year).alias("Volatility"))
    g = e.groupBy("Symbol").agg(*aggs)
    returns = [simple_return("Latest_Close", f"price_{h}").alias(f"return_{h}") for h in HORIZONS]
    return g.select("*", *returns)


def ohlcv_summary(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Gold ``ohlcv_summary``: one row per symbol, columns ``SUMMARY_COLUMNS``."""
    return summary_frame(bars, keyed).select(*SUMMARY_COLUMNS)


def summary_as_of(bars: DataFrame, as_of) -> DataFrame:
    """Point-in-time summary from the bars dated on or before ``as_of`` only.

    The date filter comes first, so a conflicting key after ``as_of`` does not
    remove an earlier bar; it reaches the Parquet scan as a pushed filter.
    """
    return ohlcv_summary(bars.where(F.col("Date") <= F.lit(as_of).cast("date")))


def latest_date(bars: DataFrame) -> DataFrame:
    """Each symbol's greatest non-NULL Date. Repeated rows make no difference,
    so silver is aggregated as it is. Columns: Symbol, Latest_Date."""
    return bars.where(F.col("Date").isNotNull()).groupBy("Symbol").agg(F.max("Date").alias("Latest_Date"))


def attach_latest_date(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Every keyed bar with its symbol's latest date. Columns: Symbol, Date,
    Close, Latest_Date."""
    return with_latest_date(bars, keyed).select("Symbol", "Date", "Close", "Latest_Date")


def calendar_cutoffs(bars: DataFrame) -> DataFrame:
    """Each symbol's latest date and the cutoff of every horizon. Columns:
    Symbol, Latest_Date, cutoff_1w ... cutoff_5y."""
    latest = latest_date(bars)
    return latest.select(
        "Symbol",
        "Latest_Date",
        *[horizon_cutoff("Latest_Date", h).alias(f"cutoff_{h}") for h in HORIZONS],
    )


def latest_bar(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """The whole bar at each symbol's latest date, prefixed ``Latest_``."""
    return summary_frame(bars, keyed).select(
        "Symbol", "Latest_Date", "Latest_High", "Latest_Low", "Latest_Open", "Latest_Close", "Latest_Volume"
    )


def latest_metrics(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Daily return and annualised volatility at each symbol's latest bar.
    Columns: Symbol, Latest_Date, return_1d, Volatility."""
    return summary_frame(bars, keyed).select("Symbol", "Latest_Date", "return_1d", "Volatility")


def pivot_anchor_prices(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """The six horizon anchor closes as columns price_1w ... price_5y."""
    return summary_frame(bars, keyed).select("Symbol", *[f"price_{h}" for h in HORIZONS])


def period_returns(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Cumulative return of the latest close over each horizon."""
    return summary_frame(bars, keyed).select("Symbol", *[f"return_{h}" for h in HORIZONS])


def high_low_52w(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Greatest and least close over the calendar year ending at each
    symbol's latest bar (closes, never highs or lows)."""
    return summary_frame(bars, keyed).select("Symbol", "High_52W", "Low_52W")


def top1_per_symbol(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """One row per symbol and horizon that has a bar on or before the cutoff:
    the anchor bar's date and close. Columns: Symbol, horizon, Anchor_Date,
    Anchor_Close."""
    f = summary_frame(bars, keyed)
    rows = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon"),
                F.col(f"anchor_date_{h}").alias("Anchor_Date"),
                F.col(f"price_{h}").alias("Anchor_Close"),
            )
            for h in HORIZONS
        ]
    )
    return (
        f.select("Symbol", F.inline(rows))
        .where(F.col("Anchor_Date").isNotNull())
        .select("Symbol", "horizon", "Anchor_Date", "Anchor_Close")
    )


def _horizon_rows(bars: DataFrame, keyed: bool) -> DataFrame:
    # One row per bar and horizon whose cutoff the bar is on or before.
    e = with_latest_date(bars, keyed)
    cut = F.array(
        *[F.struct(F.lit(h).alias("horizon"), horizon_cutoff("Latest_Date", h).alias("cutoff")) for h in HORIZONS]
    )
    return (
        e.select("Symbol", "Date", "Close", F.inline(cut))
        .where(F.col("Date") <= F.col("cutoff"))
        .drop("cutoff")
    )


def rank_before_cutoff(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Per symbol and horizon, the bars on or before the cutoff ranked newest
    first (``rn`` 1 is the anchor). Columns: Symbol, horizon, Date, Close, rn."""
    r = _horizon_rows(bars, keyed)
    w = Window.partitionBy("Symbol", "horizon").orderBy(F.col("Date").desc())
    return r.select("Symbol", "horizon", "Date", "Close", F.row_number().over(w).alias("rn"))


def trailing_year(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """Each symbol's bars dated on or after its latest date minus 12 calendar
    months. Columns: Symbol, Date, Close, Latest_Date."""
    e = with_latest_date(bars, keyed)
    return e.where(F.col("Date") >= horizon_cutoff("Latest_Date", RANGE_HORIZON)).select(
        "Symbol", "Date", "Close", "Latest_Date"
    )


def assemble_summary(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """The summary assembled from its parts with joins on Symbol: the anchor
    closes, the metrics at the latest bar, the latest bar itself and the
    52-week range, each computed on its own.

    It gives the same rows as ``ohlcv_summary``, which fuses the parts into
    one aggregation; this form keeps each part separately reusable and
    checks the fused plan. Columns: ``SUMMARY_COLUMNS``.
    """
    k = _keyed(bars, keyed)
    latest = latest_date(k)
    bar = k.join(latest.withColumnRenamed("Latest_Date", "Date"), ["Symbol", "Date"]).select(
        "Symbol",
        F.col("Date").alias("Latest_Date"),
        *[F.col(c).alias(f"Latest_{c}") for c in ("High", "Low", "Open", "Close", "Volume")],
    )
    vol = rolling_volatility(k, keyed=True)
    daily = k.select("Symbol", "Date", simple_return("Close", F.lag("Close").over(by_symbol_date())).alias("return_1d"))
    metrics = latest.join(
        daily.join(vol, ["Symbol", "Date"], "left").withColumnRenamed("Date", "Latest_Date"),
        ["Symbol", "Latest_Date"],
        "left",
    ).select("Symbol", "return_1d", "Volatility")
    top = top1_per_symbol(k, keyed=True)
    anchors = top.groupBy("Symbol").pivot("horizon", list(HORIZONS)).agg(F.first("Anchor_Close"))
    year = trailing_year(k, keyed=True).groupBy("Symbol").agg(
        F.max("Close").alias("High_52W"), F.min("Close").alias("Low_52W")
    )
    joined = bar.join(metrics, "Symbol", "left").join(anchors, "Symbol", "left").join(year, "Symbol", "left")
    returns = [simple_return("Latest_Close", F.col(f"`{h}`")).alias(f"return_{h}") for h in HORIZONS]
    return joined.select(
        *SUMMARY_COLUMNS[:8], *returns, "High_52W", "Low_52W", "Volatility"
    )
