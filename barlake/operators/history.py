"""Long-range views of a symbol's history: calendar bars, returns since listing,
prices adjusted for splits and dividends, and histories mended from older snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.calendar import HORIZONS, horizon_cutoff
from barlake.functions.payload import PRICE_FIELDS
from barlake.functions.prices import simple_return
from barlake.operators.bars import unique_bars
from barlake.operators.cleaning import parse_snapshots
from barlake.sources.tables import broadcast_if_small


def weekly_monthly_bars(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """One bar per symbol and week (from Monday) or calendar month with a bar.

    NaN highs and lows are left out unless a period has nothing else; negative
    volumes are left out, and a period without another has a NULL volume.
    Columns: Symbol, span, Start, Open, High, Low, Close, Volume, bars."""
    k = bars if keyed else unique_bars(bars)
    spans = F.array(
        *[F.struct(F.lit(s).alias("span"), F.trunc("Date", s).alias("Start")) for s in ("week", "month")]
    )
    number = {c: F.when(~F.isnan(c), F.col(c)) for c in ("High", "Low")}
    return (
        k.select("*", F.inline(spans))
        .groupBy("Symbol", "span", "Start")
        .agg(
            F.min_by("Open", "Date").alias("Open"),
            F.coalesce(F.max(number["High"]), F.max("High")).alias("High"),
            F.coalesce(F.min(number["Low"]), F.min("Low")).alias("Low"),
            F.max_by("Close", "Date").alias("Close"),
            F.sum(F.when(F.col("Volume") >= 0, F.col("Volume"))).alias("Volume"),
            F.count(F.lit(1)).alias("bars"),
        )
    )


def returns_since_listing(bars: DataFrame, keyed: bool = False) -> DataFrame:
    """The return since the first bar of every symbol whose history is shorter
    than some summary horizon, and the labels of those horizons.
    Columns: Symbol, First_Date, Latest_Date, short_horizons,
    Return_Since_First (NULL after a first close of 0)."""
    k = bars if keyed else unique_bars(bars)
    ends = k.groupBy("Symbol").agg(
        F.min("Date").alias("First_Date"),
        F.max("Date").alias("Latest_Date"),
        F.min_by("Close", "Date").alias("_first"),
        F.max_by("Close", "Date").alias("_last"),
    )
    # No bar is on or before a cutoff that the first bar comes after.
    short = [F.when(F.col("First_Date") > horizon_cutoff("Latest_Date", h), F.lit(h)) for h in HORIZONS]
    return ends.select(
        "Symbol",
        "First_Date",
        "Latest_Date",
        F.array_compact(F.array(*short)).alias("short_horizons"),
        simple_return("_last", "_first").alias("Return_Since_First"),
    ).where(F.size("short_horizons") > 0)


def fill_short_horizons(summary: DataFrame, since_listing: DataFrame) -> DataFrame:
    """``summary`` with each symbol's return since its first bar in place of the
    returns its history is too short for."""
    listing = since_listing.select("Symbol", "short_horizons", "Return_Since_First")
    filled = {
        f"return_{h}": F.when(F.array_contains("short_horizons", h), F.col("Return_Since_First")).otherwise(F.col(f"return_{h}"))
        for h in HORIZONS
    }
    return summary.join(listing, "Symbol", "left").withColumns(filled).select(*summary.columns)


def latest_events(snapshots: DataFrame) -> DataFrame:
    """Dividends and splits of each symbol's newest snapshot, one row per date:
    the greatest finite amounts above 0, else a dividend of 0 and a split of 1.
    Columns: Symbol, Date, dividend, split."""
    newest = snapshots.groupBy("symbol").agg(F.max("run_date").alias("run_date"))
    # Older payloads are never parsed, and none is shuffled unless there are very many symbols.
    latest = snapshots.join(broadcast_if_small(newest), ["symbol", "run_date"], "left_semi")

    def amount(c: str) -> F.Column:
        return F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c))

    parsed = parse_snapshots(latest, keep=("symbol",))
    events = parsed.select("symbol", "Date", amount("Dividends").alias("d"), amount("Stock_Splits").alias("s"))
    events = events.where("Date IS NOT NULL AND (d IS NOT NULL OR s IS NOT NULL)")
    return events.groupBy(F.col("symbol").alias("Symbol"), "Date").agg(
        F.coalesce(F.max("d"), F.lit(0.0)).alias("dividend"), F.coalesce(F.max("s"), F.lit(1.0)).alias("split")
    )


def split_adjusted_history(traded: DataFrame, events: DataFrame) -> DataFrame:
    """Traded bars with prices adjusted for every later event (``latest_events``).

    An event divides earlier prices by its split and takes its dividend off
    them in proportion to the last close before it; a dividend not below that
    close, or without one, counts as 0. Volumes stay as traded.
    Columns: Symbol, Date, Open, High, Low, Close, Volume, Factor."""
    prices = [F.col(c.lower()).alias(c) for c in PRICE_FIELDS]
    bars = traded.select(F.col("symbol").alias("Symbol"), F.col("session").alias("Date"), *prices, "volume", F.lit(True).alias("_bar"))
    rows = bars.unionByName(events.withColumn("_bar", F.lit(False)), allowMissingColumns=True)
    # An event comes before the bar of its own day: it leaves that bar as it is.
    before = Window.partitionBy("Symbol").orderBy("Date", "_bar")
    later = Window.partitionBy("Symbol").orderBy(F.desc("Date"), F.desc("_bar")).rowsBetween(Window.unboundedPreceding, 0)
    last_close = F.last(F.when(F.col("_bar"), F.col("Close")), ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, 0))
    paid = (F.col("_close") > F.col("dividend")) & (F.col("_close") < float("inf"))
    step = (1 - F.when(paid, F.col("dividend") / F.col("_close")).otherwise(0.0)) / F.col("split")
    factors = rows.withColumn("_close", last_close).withColumn("_step", F.when(F.col("_bar"), 1.0).otherwise(step))
    adjusted = factors.withColumn("Factor", F.product("_step").over(later)).where("_bar")
    return adjusted.select(
        "Symbol", "Date", *[(F.col(c) * F.col("Factor")).alias(c) for c in PRICE_FIELDS], F.col("volume").alias("Volume"), "Factor"
    )


def mended_history(snapshots: DataFrame) -> DataFrame:
    """Every date that any snapshot of a symbol has, from the newest snapshot with it.

    Vendors restate whole histories after splits and dividends, so an older snapshot
    may be on another price level. Its bars are multiplied by ``Factor``: the newest
    snapshot's close divided by the older one's on the last earlier date that both have,
    else on the first later one, else 1. Bars of the newest snapshot stay as landed.

    Elements without a date or with a price that is not finite or not above 0 do not
    count, nor do dates on which a snapshot disagrees with itself. No snapshot is joined
    with another: windows over a date, then over a snapshot, carry the closes across.
    Columns: Symbol, Date, Open, High, Low, Close, Volume, source_run_date, Factor."""
    newest = snapshots.groupBy(F.col("symbol").alias("Symbol")).agg(F.max("run_date").alias("_newest"))
    landed = parse_snapshots(snapshots, keep=("symbol", "run_date")).withColumnRenamed("symbol", "Symbol")
    for price in PRICE_FIELDS:
        landed = landed.where((F.col(price) > 0) & (F.col(price) < float("inf")))
    bars = unique_bars(landed, key=("Symbol", "run_date", "Date")).join(newest, "Symbol")
    of_date = Window.partitionBy("Symbol", "Date")
    newest_close = F.max(F.when(F.col("run_date") == F.col("_newest"), F.col("Close"))).over(of_date)
    bars = bars.select("*", F.max("run_date").over(of_date).alias("source_run_date"), (newest_close / F.col("Close")).alias("_level"))
    # A bar that the newest snapshot lacks has no level of its own.
    order = Window.partitionBy("Symbol", "run_date").orderBy("Date")
    before = F.last("_level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("_level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    factor = F.when(F.col("run_date") == F.col("_newest"), 1.0).otherwise(F.coalesce(before, first, F.lit(1.0)))
    kept = bars.withColumn("Factor", factor).where("run_date = source_run_date")
    return kept.select("Symbol", "Date", *[(F.col(c) * F.col("Factor")).alias(c) for c in PRICE_FIELDS], "Volume", "source_run_date", "Factor")
