"""What a new snapshot changes in the gold tables, and from which date on.

A snapshot repeats nearly the whole history of the one before it. Up to a symbol's
first changed bar its returns and averages stay as they are, so only the rows from
there on are new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.prices import log_return, simple_return
from barlake.operators.bars import by_symbol_date, unique_bars
from barlake.operators.cleaning import clean_bars, parse_snapshots
from barlake.operators.rolling import moving_averages


def newest_two(snapshots: DataFrame, run_date: dt.date) -> DataFrame:
    """The keyed bars of every symbol landed on ``run_date``: those of that snapshot
    (``is_new``) and those of its last one before. Other snapshots' payloads are not
    parsed. Columns: Symbol, is_new, Date and the bar's values."""
    day = F.lit(run_date).cast("date")
    runs = snapshots.where(F.col("run_date") <= day).select("symbol", "run_date").distinct()
    before = F.max(F.when(F.col("run_date") < day, F.col("run_date")))
    pairs = runs.groupBy("symbol").agg(F.max("run_date").alias("_last"), before.alias("_before")).where(F.col("_last") == day)
    runs = pairs.select("symbol", F.explode(F.array("_last", "_before")).alias("run_date"))
    elements = parse_snapshots(snapshots.join(runs, ["symbol", "run_date"], "left_semi"), keep=("symbol", "run_date"))
    bars = clean_bars(elements, carry=("run_date",)).withColumn("is_new", F.col("run_date") == day)
    # Each snapshot is keyed on its own.
    keyed = unique_bars(bars.withColumn("Symbol", F.struct("Symbol", "is_new")))
    return keyed.select("Symbol.*", *keyed.columns[1:])


def first_changes(bars: DataFrame) -> DataFrame:
    """The least date of each symbol that only one of its two snapshots has, or whose
    closes differ. ``bars`` are those of ``newest_two``. Columns: Symbol,
    First_Changed_Date."""
    new, old = (F.max(F.when(F.col("is_new") == side, F.col("Close"))) for side in (True, False))
    sides = bars.groupBy("Symbol", "Date").agg(new.alias("_new"), old.alias("_old"))
    changed = sides.where(~F.col("_new").eqNullSafe(F.col("_old")))
    return changed.groupBy("Symbol").agg(F.min("Date").alias("First_Changed_Date"))


def gold_from_changed_date(bars: DataFrame, since: DataFrame) -> DataFrame:
    """The new snapshot's rows of both gold tables from each symbol's first changed
    date on; none for symbols without a change. Columns: Symbol, Date,
    First_Changed_Date, Close, the moving averages, Previous_Close, Daily_Return and
    Log_Return, the last three NULL for a symbol's first bar."""
    new = bars.where("is_new").join(since.select("Symbol"), "Symbol", "left_semi")
    rows = moving_averages(new, keyed=True).withColumn("Previous_Close", F.lag("Close").over(by_symbol_date()))
    rows = rows.withColumns({"Daily_Return": simple_return("Close", "Previous_Close"), "Log_Return": log_return("Close", "Previous_Close")})
    rows = rows.join(since, "Symbol").where(F.col("Date") >= F.col("First_Changed_Date"))
    return rows.select("Symbol", "Date", "First_Changed_Date", *[c for c in rows.columns if c not in ("Symbol", "Date", "First_Changed_Date")])
