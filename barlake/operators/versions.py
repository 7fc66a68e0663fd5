"""One versioned history in place of the whole histories that every run lands.

A landed snapshot repeats nearly all bars of the one before it. The versioned
history keeps each distinct bar once, with the first and last run date of every
unbroken stretch of its symbol's snapshots that hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.cleaning import clean_bars, parse_snapshots

VERSION_COLUMNS = ("Symbol", "Date", "Open", "High", "Low", "Close", "Volume")


def snapshot_runs(snapshots: DataFrame) -> DataFrame:
    """Each symbol's run dates, also those of which cleaning keeps no bar.
    Columns: Symbol, run_date."""
    return snapshots.select(F.col("symbol").alias("Symbol"), "run_date").distinct()


def bar_versions(snapshots: DataFrame) -> DataFrame:
    """The cleaned bars of all snapshots, one row per distinct bar and stretch.

    Bars are shuffled once, by symbol and date; every later step keeps to that
    partitioning. Columns: those of silver from Symbol on, first_run_date,
    last_run_date, is_current."""
    order = Window.partitionBy("Symbol").orderBy("run_date")
    runs = snapshot_runs(snapshots).select(
        "Symbol", "run_date", F.row_number().over(order).alias("n"), F.lead("run_date").over(order).isNull().alias("newest")
    )
    bars = clean_bars(parse_snapshots(snapshots, keep=("symbol", "run_date")), carry=("run_date",))
    held = bars.join(runs, ["Symbol", "run_date"]).repartition("Symbol", "Date")
    # One sort serves both steps, and only it holds many rows in memory.
    of_bar = Window.partitionBy(*VERSION_COLUMNS).orderBy("n")
    all_of_bar = of_bar.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = held.select(
        *VERSION_COLUMNS,
        "n",
        F.col("run_date").alias("first_run_date"),
        F.lag("n").over(of_bar).alias("n_before"),
        F.lag("run_date").over(of_bar).alias("run_before"),
        F.max("run_date").over(all_of_bar).alias("last_run"),
        F.max("newest").over(all_of_bar).alias("reaches_newest"),
    )
    # A repeat within a snapshot has the number of the row before it and starts nothing.
    starts = rows.where(F.col("n_before").isNull() | (F.col("n_before") < F.col("n") - 1))
    # A stretch ends with the row before the next stretch's first.
    end = F.lead("run_before").over(of_bar)
    return starts.select(
        *VERSION_COLUMNS,
        "first_run_date",
        F.coalesce(end, "last_run").alias("last_run_date"),
        (end.isNull() & F.col("reaches_newest")).alias("is_current"),
    )


def restore_snapshot(versions: DataFrame, runs: DataFrame, run_date) -> DataFrame:
    """The distinct cleaned bars that the symbols landed on ``run_date`` had in
    that day's snapshots. ``runs``: ``snapshot_runs``."""
    day = F.lit(run_date).cast("date")
    landed = runs.where(F.col("run_date") == day).select("Symbol")
    held = versions.where((F.col("first_run_date") <= day) & (F.col("last_run_date") >= day))
    return held.join(landed, "Symbol", "left_semi").select(*VERSION_COLUMNS)
