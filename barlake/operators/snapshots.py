"""Checks over the ticker universe and the landed snapshots.

The universe lists tickers with the dates they were added and removed. A
ticker is listed on day D when ``added_on <= D`` and it is not removed by D.
Its symbol (text before the first dot, trimmed) names its bronze folder, so
two tickers with one symbol would overwrite each other's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.payload import json_number, strict_date
from barlake.functions.symbols import ticker_symbol


def _day(d):
    return F.lit(d).cast("date")


def normalize_symbol(universe: DataFrame) -> DataFrame:
    """Every universe row with its symbol. Columns: ticker, symbol."""
    return universe.select("ticker", ticker_symbol("ticker").alias("symbol"))


def listed_symbols(universe: DataFrame, day) -> DataFrame:
    """Distinct symbols of the tickers listed on ``day``. Column: symbol."""
    d = _day(day)
    listed = universe.where((F.col("added_on") <= d) & (F.col("removed_on").isNull() | (F.col("removed_on") > d)))
    return listed.select(ticker_symbol("ticker").alias("symbol")).distinct()


def ticker_collisions(universe: DataFrame) -> DataFrame:
    """Symbols reached by two or more distinct trimmed tickers, with those
    tickers sorted. Columns: symbol, tickers.

    A symbol has at most one ticker per exchange and share class, so the
    collected list is small by construction."""
    t = universe.select(F.trim("ticker").alias("ticker")).distinct()
    per_symbol = t.groupBy(ticker_symbol("ticker", trim=False).alias("symbol")).agg(
        F.count(F.lit(1)).alias("_n"), F.array_sort(F.collect_list("ticker")).alias("tickers")
    )
    return per_symbol.where(F.col("_n") > 1).select("symbol", "tickers")


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """Elements per (symbol, run_date). Columns: symbol, run_date, elements."""
    return snapshots.groupBy("symbol", "run_date").agg(F.count(F.lit(1)).alias("elements"))


def latest_snapshot_per_symbol(snapshots: DataFrame, day) -> DataFrame:
    """Each landed symbol's newest run date on or before ``day``, that
    snapshot's element count and how many snapshots it has by then.
    Columns: symbol, run_date, elements, snapshots."""
    sizes = snapshot_sizes(snapshots.where(F.col("run_date") <= _day(day)))
    return sizes.groupBy("symbol").agg(
        F.max("run_date").alias("run_date"),
        F.max_by("elements", "run_date").alias("elements"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def missing_snapshots(universe: DataFrame, snapshots: DataFrame, day) -> DataFrame:
    """Symbols listed on ``day`` with no snapshot landed that day, with their
    newest earlier run date (NULL if none). Columns: symbol, last_run_date."""
    d = _day(day)
    listed = listed_symbols(universe, day)
    landed = snapshots.where(F.col("run_date") == d).select("symbol").distinct()
    missing = listed.join(landed, "symbol", "left_anti")
    earlier = (
        snapshots.where(F.col("run_date") < d)
        .groupBy("symbol")
        .agg(F.max("run_date").alias("last_run_date"))
    )
    return missing.join(earlier, "symbol", "left").select("symbol", "last_run_date")


def symbols_without_silver(universe: DataFrame, silver: DataFrame, day) -> DataFrame:
    """Symbols listed on ``day`` with no silver row (``listed_only``) and
    silver symbols not listed (``silver_only``). Columns: symbol, side."""
    listed = listed_symbols(universe, day).select("symbol", F.lit(True).alias("_listed"))
    stored = (
        silver.select(F.col("Symbol").alias("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
        .select("symbol", F.lit(True).alias("_stored"))
    )
    both = listed.join(stored, "symbol", "full")
    side = F.when(F.col("_stored").isNull(), F.lit("listed_only")).when(F.col("_listed").isNull(), F.lit("silver_only"))
    return both.select("symbol", side.alias("side")).where(F.col("side").isNotNull())


def _usable_closes(snapshots: DataFrame) -> DataFrame:
    # Elements with a Date and a numeric, non-NaN close. The parse runs in a
    # one-row generator so later filters never re-parse the text.
    parsed = F.from_json("payload", "Date string, Close double", {"allowNonNumericNumbers": "true"})
    one = F.struct(parsed.alias("_j"), F.col("payload").alias("_text"))
    raw = snapshots.select("symbol", "run_date", F.inline(F.array(one)))
    close = json_number(F.col("_j.Close"), F.col("_text"), "Close")
    typed = raw.select("symbol", "run_date", strict_date(F.col("_j.Date")).alias("Date"), close.alias("close"))
    return typed.where(F.col("Date").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close"))


def snapshot_restatements(snapshots: DataFrame) -> DataFrame:
    """Bars that changed between a symbol's consecutive snapshots.

    For each symbol and consecutive run dates old < new, bars are matched by
    Date: ``restated`` when both hold the Date with different closes,
    ``added`` when only the new one holds it and it is not after the old
    snapshot's last Date. Elements without a Date or a numeric close are
    ignored; a Date whose elements disagree within one snapshot is skipped.
    Columns: symbol, Date, old_run_date, new_run_date, kind, old_close,
    new_close.
    """
    bars = _usable_closes(snapshots).groupBy("symbol", "run_date", "Date").agg(
        F.min("close").alias("_lo"), F.max("close").alias("_hi")
    )
    # Every snapshot takes part in the pairing, even one with no usable bar;
    # its run dates come from the key columns, without parsing again.
    last = bars.groupBy("symbol", "run_date").agg(F.max("Date").alias("_last"))
    runs = snapshots.select("symbol", "run_date").distinct().join(last, ["symbol", "run_date"], "left")
    by_run = Window.partitionBy("symbol").orderBy("run_date")
    pairs = runs.select(
        "symbol", "run_date", F.lag("run_date").over(by_run).alias("old_run_date"), F.lag("_last").over(by_run).alias("_old_last")
    )
    # The Date's bar in the snapshot before that has one; it is the old bar if
    # that snapshot is the one just before.
    before = Window.partitionBy("symbol", "Date").orderBy("run_date")
    close = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
    seen = bars.select(
        "symbol", "run_date", "Date", close.alias("new_close"), F.lag("run_date").over(before).alias("_seen"),
        F.lag(close).over(before).alias("old_close"),
    )
    in_old = F.coalesce(F.col("_seen") == F.col("old_run_date"), F.lit(False))
    restated = in_old & (F.col("old_close") != F.col("new_close"))
    added = ~in_old & F.col("new_close").isNotNull() & (F.col("Date") <= F.col("_old_last"))
    kind = F.when(restated, F.lit("restated")).when(added, F.lit("added"))
    return (
        seen.join(pairs, ["symbol", "run_date"])
        .select(
            "symbol", "Date", "old_run_date", F.col("run_date").alias("new_run_date"), kind.alias("kind"),
            F.when(restated, F.col("old_close")).alias("old_close"), "new_close",
        )
        .where(F.col("kind").isNotNull())
    )


def snapshot_closes(snapshots: DataFrame) -> DataFrame:
    """One close per (symbol, run_date, Date): elements with a Date and a
    numeric, non-NaN close; a Date whose elements disagree is dropped.
    Columns: symbol, run_date, Date, close."""
    g = _usable_closes(snapshots).groupBy("symbol", "run_date", "Date").agg(
        F.min("close").alias("_lo"), F.max("close").alias("_hi")
    )
    return g.where(F.col("_lo") == F.col("_hi")).select("symbol", "run_date", "Date", F.col("_lo").alias("close"))


def restatement_impact(snapshots: DataFrame) -> DataFrame:
    """How much each snapshot moved the one before it, per symbol and pair of
    consecutive run dates: ``restated``, bars in both with different closes;
    ``returns_changed``, bars in both whose daily return (against the previous
    bar of the same snapshot) differs, NULL included; ``max_return_change``,
    the largest absolute change of a return defined in both (NULL if none).
    Pairs sharing no bar report zeros. Columns: symbol, old_run_date,
    new_run_date, restated, returns_changed, max_return_change."""
    closes = snapshot_closes(snapshots)
    w = Window.partitionBy("symbol", "run_date").orderBy("Date")
    prev = F.lag("close").over(w)
    rets = closes.select("symbol", "run_date", "Date", "close", F.try_divide(F.col("close") - prev, prev).alias("ret"))
    runs = snapshots.select("symbol", "run_date").distinct()
    rw = Window.partitionBy("symbol").orderBy("run_date")
    pairs = runs.select(
        "symbol", F.lag("run_date").over(rw).alias("old_run_date"), F.col("run_date").alias("new_run_date")
    ).where(F.col("old_run_date").isNotNull())
    # A Date's bar in the last snapshot that has one; it is in the old snapshot if that
    # is the one just before.
    before = Window.partitionBy("symbol", "Date").orderBy("run_date")
    seen = rets.select(
        "symbol", F.col("run_date").alias("new_run_date"), F.lag("run_date").over(before).alias("old_run_date"),
        F.col("close").alias("_nc"), F.lag("close").over(before).alias("_oc"),
        F.col("ret").alias("_nr"), F.lag("ret").over(before).alias("_or"),
    )
    per_pair = seen.where(F.col("old_run_date").isNotNull()).groupBy("symbol", "old_run_date", "new_run_date").agg(
        F.count_if(F.col("_nc") != F.col("_oc")).alias("restated"),
        F.count_if(~F.col("_nr").eqNullSafe(F.col("_or"))).alias("returns_changed"),
        F.max(F.abs(F.col("_nr") - F.col("_or"))).alias("max_return_change"),
    )
    out = pairs.join(per_pair, ["symbol", "old_run_date", "new_run_date"], "left")
    return out.select(
        "symbol",
        "old_run_date",
        "new_run_date",
        F.coalesce("restated", F.lit(0).cast("long")).alias("restated"),
        F.coalesce("returns_changed", F.lit(0).cast("long")).alias("returns_changed"),
        "max_return_change",
    )
