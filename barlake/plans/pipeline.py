"""End-to-end jobs of the bar lake.

* ``bronze_to_silver``: one run date's snapshot of the listed symbols,
  cleaned, replaces the silver table.
* ``gold_build``: daily returns, moving averages and the summary, each fully
  rebuilt from silver.
* ``daily_refresh``: land fetched bars, rebuild silver from that run's
  bronze, write the quality report, then the gold tables.
* ``merge_snapshot_into_silver`` and ``incremental_gold_refresh``: replace
  only the symbols landed on a run date, in silver and in the summary.
* ``refresh_gold_from_changes``: recompute returns and averages only from each
  symbol's first changed bar on.

Every step replaces its output, so a rerun, or a restart after a failure at
any point, leaves the same tables. Steps pass data through storage or
``checkpoint()`` in the shared checkpoint folder, never through the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import changes
from barlake.operators.bars import unique_bars
from barlake.operators.cleaning import clean_bars, parse_snapshots
from barlake.operators.quality import quality_report
from barlake.operators.returns import daily_returns
from barlake.operators.rolling import moving_averages
from barlake.operators.snapshots import listed_symbols
from barlake.operators.summary import ohlcv_summary
from barlake.sources import bronze, lake
from barlake.sources.workspace import reliable_checkpoint

GOLD_TABLES = ("daily_returns", "moving_average", "ohlcv_summary")


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


class MissingSnapshotsError(RuntimeError):
    """Listed symbols have no snapshot for the run date."""


def store_report(rows: DataFrame, lake_root: str, run_date, name: str) -> DataFrame:
    """Store what a run has to report as the table ``name`` of its run date."""
    return lake.materialize(rows, f"{lake_root}/reports/{_day(run_date)}/{name}")


@dataclass
class SnapshotSelection:
    elements: DataFrame  # symbol, pos and the eight parsed fields
    missing: DataFrame  # listed symbols without a snapshot: symbol


def select_snapshot(snapshots: DataFrame, universe: DataFrame, run_date, strict: bool = False) -> SnapshotSelection:
    """The snapshot rows of ``run_date`` whose symbol is listed that day,
    parsed with the fixed bronze schema, and the listed symbols that have no
    snapshot. With ``strict`` a missing symbol raises, naming the symbols.

    The listed set is one row per configured symbol; the planner broadcasts
    it or not by its measured size."""
    d = F.lit(_day(run_date))
    listed = listed_symbols(universe, run_date)
    day = snapshots.where(F.col("run_date") == d)
    elements = parse_snapshots(day.join(listed, "symbol", "left_semi"), keep=("symbol", "pos"))
    missing = listed.join(day.select("symbol").distinct(), "symbol", "left_anti")
    if strict:
        # At most one name per configured ticker.
        names = [r.symbol for r in missing.orderBy("symbol").collect()]
        if names:
            raise MissingSnapshotsError(f"no snapshot on {_day(run_date)} for: {', '.join(names)}")
    return SnapshotSelection(elements, missing)


@dataclass
class SilverBuild:
    silver: DataFrame  # the silver table as stored
    missing: DataFrame  # listed symbols without a snapshot


def bronze_to_silver(
    spark: SparkSession, snapshots: DataFrame, universe: DataFrame, run_date, silver_path: str, strict: bool = False
) -> SilverBuild:
    """Replace the silver table at ``silver_path`` with the cleaned snapshot
    of ``run_date`` of the listed symbols; symbols not in it disappear."""
    sel = select_snapshot(snapshots, universe, run_date, strict)
    lake.write_silver(clean_bars(sel.elements), silver_path)
    return SilverBuild(lake.read_silver(spark, silver_path), sel.missing)


def keyed_by_symbol(silver: DataFrame, buckets: int | None = None) -> str:
    """Name of a new managed table of keyed bars, bucketed by Symbol, one file
    per bucket; dropping it removes its files.

    A bucketed scan reports its hash partitioning, so every gold model's
    per-symbol window and aggregation reads it without another shuffle.
    ``buckets`` defaults to the session's shuffle partition count."""
    n = buckets or int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"barlake_keyed_{uuid.uuid4().hex}"
    unique_bars(silver).repartition(n, "Symbol").write.bucketBy(n, "Symbol").sortBy("Symbol", "Date").saveAsTable(name)
    return name


def gold_build(spark: SparkSession, silver: DataFrame, gold_root: str) -> DataFrame:
    """Rebuild the three gold tables under ``gold_root`` (daily_returns,
    moving_average, then ohlcv_summary) and return ``table_name, rows``."""
    keyed_table = keyed_by_symbol(silver)
    try:
        keyed = spark.table(keyed_table)
        models = {
            "daily_returns": daily_returns(keyed, keyed=True),
            "moving_average": moving_averages(keyed, keyed=True),
            "ohlcv_summary": ohlcv_summary(keyed, keyed=True),
        }
        return table_counts({name: lake.materialize(df, f"{gold_root}/{name}") for name, df in models.items()})
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {keyed_table}")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` of stored tables.

    The counts are taken once, when the tables are written, so the result
    does not change if a later run replaces the tables."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    spark = out.sparkSession
    return spark.createDataFrame(out.collect(), "table_name string, rows bigint")


def bronze_at(spark: SparkSession, snapshots: DataFrame, bronze_root: str, run_date) -> DataFrame:
    """Bronze of ``run_date``: the landed JSON of every symbol landed into
    ``bronze_root`` that day, and the snapshot table's rows for every other
    symbol. Columns: symbol and the eight parsed fields."""
    landed = bronze.read_bronze_json(spark, bronze.run_dir(bronze_root, run_date)).drop("run_date")
    others = snapshots.where(F.col("run_date") == F.lit(_day(run_date))).join(
        landed.select("symbol").distinct(), "symbol", "left_anti"
    )
    return parse_snapshots(others, keep=("symbol",)).unionByName(landed)


@dataclass
class RefreshResult:
    counts: DataFrame  # table_name, rows
    collisions: DataFrame  # symbol, tickers not landed
    report: DataFrame  # the quality report as stored
    bronze: DataFrame  # the run date's elements: symbol and the eight parsed fields
    stopped: bool  # True when a failed check stopped the run before gold


def daily_refresh(
    spark: SparkSession,
    fetched: DataFrame,
    exchanges: DataFrame,
    snapshots: DataFrame,
    universe: DataFrame,
    run_date,
    lake_root: str,
    stop_on_failure: bool = False,
) -> RefreshResult:
    """One run date end to end under ``lake_root``: land the fetched bars as
    bronze, rebuild silver from that day's bronze of the listed symbols,
    write the quality report and rebuild the gold tables.

    With ``stop_on_failure`` a failed assertion stops the run before gold;
    rerunning it (or any restart) replaces every table again. Readers of the lake
    are switched to the tables once all are complete."""
    bronze_root, silver_path = f"{lake_root}/bronze", f"{lake_root}/silver"
    rows, collisions = bronze.landing_rows(fetched, exchanges, run_date)
    bronze.write_snapshot(rows, bronze_root, run_date)
    collisions = store_report(collisions, lake_root, run_date, "collisions")

    day = reliable_checkpoint(bronze_at(spark, snapshots, bronze_root, run_date))
    listed = listed_symbols(universe, run_date)
    lake.write_silver(clean_bars(day.join(listed, "symbol", "left_semi")), silver_path)
    silver = lake.read_silver(spark, silver_path)

    report = lake.materialize(quality_report(silver), f"{lake_root}/quality_report")
    tables = {"bronze": day, "silver": silver, "quality_report": report}
    stopped = stop_on_failure and report.where(~F.col("passed")).limit(1).count() > 0
    if not stopped:
        gold = gold_build(spark, silver, f"{lake_root}/gold")
        lake.switch_tables(spark, lake_root, "", _day(run_date))
        return RefreshResult(table_counts(tables).unionByName(gold), collisions, report, day, False)
    return RefreshResult(table_counts(tables), collisions, report, day, True)


def merge_snapshot_into_silver(spark: SparkSession, snapshots: DataFrame, run_date, silver_path: str) -> DataFrame:
    """Upsert ``run_date`` into the silver table at ``silver_path``: every
    symbol landed that day is replaced by its cleaned snapshot; all other
    symbols' partitions are not rewritten. Returns the landed symbols.

    Only the landed symbols' partitions are written. Those of landed symbols
    without a surviving row are left empty."""
    day = snapshots.where(F.col("run_date") == F.lit(_day(run_date)))
    landed = reliable_checkpoint(day.select(F.col("symbol").alias("Symbol")).distinct())
    fresh = reliable_checkpoint(clean_bars(parse_snapshots(day, keep=("symbol",))))
    lake.replace_symbols(fresh, silver_path)
    emptied = landed.join(fresh.select("Symbol").distinct(), "Symbol", "left_anti")
    stored = lake.read_silver(spark, silver_path).join(emptied, "Symbol", "left_semi")
    # Rare: a whole snapshot of a symbol was unusable.
    lake.clear_symbols(spark, [r.Symbol for r in stored.select("Symbol").distinct().collect()], silver_path)
    return landed


def incremental_gold_refresh(
    spark: SparkSession, snapshots: DataFrame, run_date, silver_path: str, summary_path: str
) -> DataFrame:
    """Merge ``run_date`` into silver, then recompute the summary rows of the
    landed symbols only and replace them in the stored summary (bucketed by
    symbol). Returns the stored summary."""
    landed = merge_snapshot_into_silver(spark, snapshots, run_date, silver_path)
    changed = lake.read_silver(spark, silver_path).join(landed, "Symbol", "left_semi")
    lake.refresh_summary_buckets(spark, ohlcv_summary(changed), landed, summary_path)
    return lake.read_summary_buckets(spark, summary_path)


def refresh_gold_from_changes(spark: SparkSession, snapshots: DataFrame, run_date, gold_root: str) -> DataFrame:
    """Bring the stored series ``daily_returns`` and ``moving_average`` under
    ``gold_root`` up to the snapshots of ``run_date``, and return the rows that are new
    (see ``gold_from_changed_date``).

    Only rows from each symbol's first changed date on are computed and replaced; stored
    rows of bars that vanished go. Tables that do not exist yet are first built from
    the landed symbols' snapshots before. A rerun changes nothing."""
    bars = reliable_checkpoint(changes.newest_two(snapshots, _day(run_date)))
    since = reliable_checkpoint(changes.first_changes(bars))
    rows = reliable_checkpoint(changes.gold_from_changed_date(bars, since))
    old = bars.where(~F.col("is_new")).drop("is_new")
    models = {"daily_returns": daily_returns, "moving_average": moving_averages}
    for name, model in models.items():
        path, before = f"{gold_root}/{name}", model(old, keyed=True)
        if not lake.exists(spark, path):
            lake.write_series(before, path)
        new = rows.where(F.col("Previous_Close").isNotNull()) if name == "daily_returns" else rows
        lake.replace_series_from(new.select(*before.columns), since, path)
    return rows
