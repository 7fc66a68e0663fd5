"""Publish one run date as a release that replaces the last one at once.

A release is a folder of its own below the publishing location: bronze of its run
date, silver and the three gold tables. Readers are switched to it when all of it is
there. Bronze of earlier run dates stays readable in their releases; silver and gold
of earlier releases serve only readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.plans.pipeline import GOLD_TABLES, RefreshResult, _day
from barlake.sources import lake
from barlake.sources.bronze import same_location


def publish_release(spark: SparkSession, refreshed: RefreshResult, run_date, lake_root: str, destination: str) -> DataFrame:
    """Publish what ``daily_refresh`` left in ``lake_root`` for ``run_date``, and
    return the release's manifest. A destination equal to the lake is refused, and so is
    a run that was stopped before gold."""
    if same_location(lake_root, destination):
        raise ValueError("destination equals source")
    if refreshed.stopped:
        raise ValueError("the run was stopped before gold")
    tables = f"releases/run_date={_day(run_date)}-{uuid.uuid4().hex}"
    release = f"{destination}/{tables}"
    refreshed.bronze.write.parquet(f"{release}/bronze")
    lake.write_silver(lake.read_silver(spark, f"{lake_root}/silver"), f"{release}/silver")
    for name in GOLD_TABLES:
        spark.read.parquet(f"{lake_root}/gold/{name}").write.parquet(f"{release}/gold/{name}")
    lake.switch_tables(spark, destination, tables, _day(run_date))
    return release_manifest(spark, destination, run_date)


def published_bronze(spark: SparkSession, destination: str, run_date) -> DataFrame:
    """Bronze of ``run_date`` as last published."""
    return spark.read.parquet(f"{lake.current_tables(spark, destination, _day(run_date))}/bronze")


def release_manifest(spark: SparkSession, destination: str, run_date) -> DataFrame:
    """Rows and latest date of every symbol in each table of the last release of
    ``run_date``. Columns: table_name, Symbol, rows, Latest_Date."""
    release = lake.current_tables(spark, destination, _day(run_date))

    def counted(name: str, rows: DataFrame, symbol: str = "Symbol", latest: str | None = "Date") -> DataFrame:
        date = F.max(latest) if latest else F.lit(None).cast("date")
        rows = rows.groupBy(F.col(symbol).alias("Symbol")).agg(F.count(F.lit(1)).alias("rows"), date.alias("Latest_Date"))
        return rows.select(F.lit(name).alias("table_name"), "Symbol", "rows", "Latest_Date")

    found = counted("bronze", spark.read.parquet(f"{release}/bronze"), "symbol", None)
    found = found.unionByName(counted("silver", lake.read_silver(spark, f"{release}/silver")))
    for name in GOLD_TABLES:
        latest = "Latest_Date" if name == "ohlcv_summary" else "Date"
        found = found.unionByName(counted(name, spark.read.parquet(f"{release}/gold/{name}"), latest=latest))
    return found
