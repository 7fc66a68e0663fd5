"""Replay landed run dates into one lasting lake.

The lake keeps ``tables/through=<run date>``, silver and the gold tables as they
are after that run date, and ``run_log``. A call works on all its run dates at
once: what silver holds after each follows from the sizes of the snapshots, and
only the last state is stored. Its log is written after them, in one file, and
names the tables to continue from; then the lake's readers are switched to them. A
call that stops before leaves the earlier tables in use, and the next one replaces
what it left behind.

Tables of earlier calls stay for readers that still use them. All but the
newest can be removed at any time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators.bars import unique_bars
from barlake.operators.cleaning import clean_bars, parse_snapshots
from barlake.operators.versions import snapshot_runs
from barlake.plans.pipeline import gold_build
from barlake.sources import lake
from barlake.sources.workspace import reliable_checkpoint

LOG_SCHEMA = "run_date date, landed_symbols bigint, silver_symbols bigint, silver_bars bigint, summary_rows bigint"


def run_log(spark: SparkSession, lake_root: str) -> DataFrame:
    """One row per run date the lake has seen; none for a new lake."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{lake_root}/run_log").drop("through")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def newest_tables(spark: SparkSession, lake_root: str) -> str | None:
    """The folder of the lake's current ``silver`` and ``gold``."""
    through = run_log(spark, lake_root).agg(F.max("run_date")).first()[0]
    return through and f"{lake_root}/tables/through={through}"


def _after_each_run(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """The run log of ``runs`` (Symbol, run_date), each of which replaces its
    symbol's bars by those of ``bars`` with its run date."""
    keys = ["Symbol", "run_date"]
    sizes = bars.groupBy(*keys).agg(F.count(F.lit(1)).alias("bars"))
    # A symbol has a summary row if a bar of it can be keyed, here for each run.
    keyed = unique_bars(bars.withColumn("Symbol", F.struct(*keys))).select("Symbol.*").distinct()
    states = runs.join(sizes, keys, "left").join(keyed.withColumn("summary", F.lit(1)), keys, "left").fillna(0)
    states = states.withColumn("symbols", (F.col("bars") > 0).cast("int"))
    before = Window.partitionBy("Symbol").orderBy("run_date")
    counts = ("symbols", "bars", "summary")
    changes = states.select("run_date", *[(F.col(c) - F.lag(c, 1, 0).over(before)).alias(c) for c in counts])
    days = changes.groupBy("run_date").agg(F.count(F.lit(1)).alias("landed_symbols"), *[F.sum(c).alias(c) for c in counts])
    # One row per run date.
    so_far = Window.orderBy("run_date")
    symbols, stored, summary = (F.sum(c).over(so_far) for c in counts)
    return days.select(
        "run_date", "landed_symbols", symbols.alias("silver_symbols"), stored.alias("silver_bars"), summary.alias("summary_rows")
    )


def _switch(spark: SparkSession, lake_root: str, through) -> None:
    """Let readers use the tables of ``through``, unless they were switched to them
    before: a later refresh may have replaced them since."""
    tables = f"tables/through={through}"
    if through and not lake.was_switched_to(spark, lake_root, tables):
        lake.switch_tables(spark, lake_root, tables, through)


def backfill_lake(spark: SparkSession, snapshots: DataFrame, lake_root: str, first=None, last=None) -> DataFrame:
    """Run every landed run date from ``first`` to ``last`` that comes after
    those the lake has seen, and return the lake's run log.

    A run replaces all bars of each symbol landed that day by its cleaned
    snapshot; a symbol of which no bar survives leaves silver."""
    seen = run_log(spark, lake_root).agg(F.max("run_date")).first()[0]
    new = snapshots
    for bound, within in ((first, F.col("run_date") >= F.lit(first)), (last, F.col("run_date") <= F.lit(last)), (seen, F.col("run_date") > F.lit(seen))):
        if bound is not None:
            new = new.where(within)
    through = new.agg(F.max("run_date")).first()[0]
    if through is None:
        _switch(spark, lake_root, seen)
        return run_log(spark, lake_root)
    runs = snapshot_runs(new)
    bars = reliable_checkpoint(clean_bars(parse_snapshots(new, keep=("symbol", "run_date")), carry=("run_date",)))
    if seen is not None:
        held = lake.read_silver(spark, f"{lake_root}/tables/through={seen}/silver").withColumn("run_date", F.lit(seen))
        bars, runs = bars.unionByName(held), runs.unionByName(held.select("Symbol", "run_date").distinct())
    newest = runs.groupBy("Symbol").agg(F.max("run_date").alias("run_date"))
    tables = f"{lake_root}/tables/through={through}"
    lake.write_silver(bars.join(newest, ["Symbol", "run_date"]), f"{tables}/silver", layout="clustered")
    gold_build(spark, lake.read_silver(spark, f"{tables}/silver"), f"{tables}/gold")
    log = _after_each_run(runs, bars)
    log = log if seen is None else log.where(F.col("run_date") > F.lit(seen))
    log.coalesce(1).write.mode("overwrite").parquet(f"{lake_root}/run_log/through={through}")
    _switch(spark, lake_root, through)
    return run_log(spark, lake_root)
