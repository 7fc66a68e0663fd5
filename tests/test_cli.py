"""The command-line runner."""

from __future__ import annotations

import inspect

from barlake import __main__ as cli
from barlake.plans import jobs


def test_every_job_is_offered():
    names = set(cli._job_names())
    public = {
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    }
    assert names == public and "ohlcv_summary" in names


def test_writes_a_job_result(spark, data_dir, scratch):
    out = f"{scratch}/latest"
    cli.main(["latest_date", str(data_dir / "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["Symbol", "Latest_Date"] and written.count() > 0


def test_two_run_dates_refresh_one_lake_that_serves_cards(spark, data_dir, scratch):
    tables, lake = str(data_dir / "sf0.001"), f"lake_root={scratch}/lake"
    for day in ("2026-12-30", "2026-12-31"):
        cli.main(["daily_refresh", tables, "--out", f"{scratch}/counts", f"run_date={day}", lake])
    cli.main(["quote_card", tables, lake, "--out", f"{scratch}/cards"])
    cards = spark.read.parquet(f"{scratch}/cards").count()
    assert cards == spark.read.parquet(f"{scratch}/lake/gold/ohlcv_summary").count() > 0
    files = jobs.quote_card(spark, tables, lake_root=f"{scratch}/lake").inputFiles()
    assert files and all("/gold/ohlcv_summary/" in f for f in files)
