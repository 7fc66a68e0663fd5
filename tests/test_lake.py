"""Silver, gold and publishing round trips, reruns and partial rewrites."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barlake.operators import summary
from barlake.plans import pipeline
from barlake.sources import bronze, lake
from barlake.sources.tables import read_table
from sample_bars import SILVER_DDL

# Made-up silver rows for the test, with awkward symbols.
ROWS = [
    (dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, "007421"),
    (dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, "007421"),
    (None, 2.0, 2.0, 2.0, 2.0, None, "M&M"),
    (dt.date(2024, 1, 2), 3.0, 3.0, 3.0, 3.0, 3, "^NSEI"),
    (dt.date(2024, 1, 3), 4.0, 4.0, 4.0, 4.0, 4, "a b+c"),
]


def _multiset(df):
    return Counter(map(tuple, df.collect()))


def test_silver_round_trip_keeps_symbols_as_text(spark, scratch):
    df = spark.createDataFrame(ROWS, SILVER_DDL)
    path = f"{scratch}/silver"
    lake.write_silver(df, path)
    lake.write_silver(df, path)
    assert _multiset(lake.read_silver(spark, path)) == _multiset(df)
    lake.write_silver(df.where(F.col("Symbol") != "M&M"), path)
    assert "M&M" not in {r["Symbol"] for r in lake.read_silver(spark, path).collect()}


def test_registered_table_sees_every_partition(spark, scratch):
    df = spark.createDataFrame(ROWS, SILVER_DDL)
    path = lake.write_silver(df, f"{scratch}/silver")
    assert _multiset(lake.register_silver_table(spark, path, "test_silver")) == _multiset(df)
    assert spark.table("test_silver").where("Symbol = '007421'").count() == 2


def test_publishing_refuses_its_source_and_replaces_stale_partitions(spark, scratch, monkeypatch):
    df = spark.createDataFrame(ROWS, SILVER_DDL)
    src = lake.write_silver(df, f"{scratch}/silver")
    with pytest.raises(ValueError):
        lake.publish_silver(spark, src, src + "/")
    dest = f"{scratch}/published"
    stale = spark.createDataFrame([(dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, "STALE")], SILVER_DDL)
    lake.publish_silver(spark, lake.write_silver(stale, f"{scratch}/stale"), dest)

    def stop(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(lake, "switch_tables", stop)
        lake.publish_silver(spark, src, dest)
    assert _multiset(lake.read_published_silver(spark, dest)) == _multiset(stale)
    lake.publish_silver(spark, src, dest)
    assert _multiset(lake.read_published_silver(spark, dest)) == _multiset(df)


def test_snapshot_publish_leaves_other_run_dates(spark, scratch):
    rows = [(dt.date(2024, 1, d), "S", i, f'{{"Close": {i}}}') for d in (1, 2) for i in range(3)]
    snaps = spark.createDataFrame(rows, "run_date date, symbol string, pos int, payload string")
    dest = f"{scratch}/published"
    bronze.publish_snapshot(snaps, dt.date(2024, 1, 1), dest)
    bronze.publish_snapshot(snaps, dt.date(2024, 1, 2), dest)
    bronze.publish_snapshot(snaps, dt.date(2024, 1, 2), dest)
    assert _multiset(bronze.read_published_snapshots(spark, dest)) == _multiset(snaps)
    with pytest.raises(ValueError):
        bronze.publish_snapshot(snaps, dt.date(2024, 1, 1), dest, source=dest)


def test_merge_replaces_landed_symbols_only(spark, scratch):
    silver = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1, "A"), (dt.date(2024, 1, 1), 5.0, 5.0, 5.0, 5.0, 1, "B"),
         (dt.date(2024, 1, 1), 7.0, 7.0, 7.0, 7.0, 1, "C")],
        SILVER_DDL,
    )
    path = lake.write_silver(silver, f"{scratch}/silver")
    payload = '{"Date": "2024-01-02", "Open": 2.005, "High": 2.0, "Low": 2.0, "Close": 2.0, "Volume": 9}'
    bad = '{"Date": "2024-01-02", "Open": null, "High": 2.0, "Low": 2.0, "Close": 2.0, "Volume": 9}'
    snaps = spark.createDataFrame(
        [(dt.date(2024, 2, 1), "A", 0, payload), (dt.date(2024, 2, 1), "A", 1, payload),
         (dt.date(2024, 1, 15), "B", 0, payload)],
        "run_date date, symbol string, pos int, payload string",
    )
    pipeline.merge_snapshot_into_silver(spark, snaps, dt.date(2024, 2, 1), path)
    pipeline.merge_snapshot_into_silver(spark, snaps, dt.date(2024, 2, 1), path)
    got = sorted(map(tuple, lake.read_silver(spark, path).collect()), key=lambda r: (r[6], r[0]))
    assert got == [
        (dt.date(2024, 1, 2), 2.01, 2.0, 2.0, 2.0, 9, "A"),
        (dt.date(2024, 1, 2), 2.01, 2.0, 2.0, 2.0, 9, "A"),
        (dt.date(2024, 1, 1), 5.0, 5.0, 5.0, 5.0, 1, "B"),
        (dt.date(2024, 1, 1), 7.0, 7.0, 7.0, 7.0, 1, "C"),
    ]
    # A landed symbol whose every element is dropped loses its old rows too.
    emptied = spark.createDataFrame([(dt.date(2024, 3, 1), "C", 0, bad)], "run_date date, symbol string, pos int, payload string")
    pipeline.merge_snapshot_into_silver(spark, emptied, dt.date(2024, 3, 1), path)
    assert {r["Symbol"] for r in lake.read_silver(spark, path).collect()} == {"A", "B"}


def test_incremental_summary_equals_full_rebuild(spark, data_dir, scratch):
    tables = str(data_dir / "sf0.001")
    silver = read_table(spark, tables, "daily_bars")
    snaps = read_table(spark, tables, "bar_snapshots")
    silver_path, summary_path = f"{scratch}/silver", f"{scratch}/summary"
    lake.write_silver(silver, silver_path)
    lake.write_summary_buckets(summary.ohlcv_summary(silver), summary_path, buckets=4)
    before = {r["Symbol"]: tuple(r) for r in summary.ohlcv_summary(silver).collect()}
    got = pipeline.incremental_gold_refresh(spark, snaps, dt.date(2026, 12, 31), silver_path, summary_path)
    got = {r["Symbol"]: tuple(r) for r in got.collect()}
    full = {r["Symbol"]: tuple(r) for r in summary.ohlcv_summary(lake.read_silver(spark, silver_path)).collect()}
    assert got == full
    landed = {r[0] for r in snaps.where("run_date = DATE'2026-12-31'").select("symbol").distinct().collect()}
    for sym, row in before.items():
        if sym not in landed:
            assert got[sym] == row


def test_gold_build_and_daily_refresh_are_idempotent(spark, data_dir, scratch):
    tables = str(data_dir / "sf0.001")
    silver = read_table(spark, tables, "daily_bars")
    first = sorted(map(tuple, pipeline.gold_build(spark, silver, f"{scratch}/gold").collect()))
    second = sorted(map(tuple, pipeline.gold_build(spark, silver, f"{scratch}/gold").collect()))
    assert first == second and [r[0] for r in first] == ["daily_returns", "moving_average", "ohlcv_summary"]
    args = [read_table(spark, tables, t) for t in ("fetched_bars", "exchanges", "bar_snapshots", "universe")]
    a = pipeline.daily_refresh(spark, *args, dt.date(2026, 12, 31), f"{scratch}/lake")
    counts_a = dict(map(tuple, a.counts.collect()))
    silver_a = _multiset(lake.read_silver(spark, f"{scratch}/lake/silver"))
    stopped = pipeline.daily_refresh(spark, *args, dt.date(2026, 12, 31), f"{scratch}/lake", stop_on_failure=True)
    b = pipeline.daily_refresh(spark, *args, dt.date(2026, 12, 31), f"{scratch}/lake")
    assert dict(map(tuple, b.counts.collect())) == counts_a
    assert _multiset(lake.read_silver(spark, f"{scratch}/lake/silver")) == silver_a
    assert set(counts_a) == {"bronze", "silver", "quality_report", "daily_returns", "moving_average", "ohlcv_summary"}
    assert counts_a["quality_report"] == 18
    if stopped.stopped:
        assert {r[0] for r in stopped.counts.collect()} == {"bronze", "silver", "quality_report"}


def test_clustered_layout_round_trip_and_pushdown(spark, data_dir, scratch):
    silver = read_table(spark, str(data_dir / "odd"), "daily_bars")
    path = lake.write_silver(silver, f"{scratch}/clustered", layout="clustered")
    back = lake.read_silver(spark, path)
    assert _multiset(back) == _multiset(silver)
    one = back.where(F.col("Symbol") == "007421")
    assert "EqualTo(Symbol,007421)" in one._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError):
        lake.write_silver(silver, f"{scratch}/other", layout="random")


def test_strict_selection_names_missing_symbols(spark):
    universe = spark.createDataFrame(
        [("HAS.NX", dt.date(2020, 1, 1), None), ("LACKS.NX", dt.date(2020, 1, 1), None)],
        "ticker string, added_on date, removed_on date",
    )
    snaps = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "HAS", 0, '{"Date": "2024-01-01", "Close": 1.0}')],
        "run_date date, symbol string, pos int, payload string",
    )
    sel = pipeline.select_snapshot(snaps, universe, dt.date(2024, 1, 2))
    assert [r[0] for r in sel.missing.collect()] == ["LACKS"]
    assert sel.elements.count() == 1
    with pytest.raises(pipeline.MissingSnapshotsError, match="LACKS"):
        pipeline.select_snapshot(snaps, universe, dt.date(2024, 1, 2), strict=True)


def test_broadcast_only_below_the_row_bound(spark):
    from barlake.sources.tables import broadcast_if_small

    df = spark.range(5)
    small = broadcast_if_small(df, max_rows=10)._jdf.queryExecution().analyzed().toString()
    large = broadcast_if_small(df, max_rows=3)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in small.lower()
    assert "broadcast" not in large.lower()


def test_same_location_ignores_scheme_and_trailing_slash():
    assert bronze.same_location("/lake/silver", "file:/lake/silver/")
    assert bronze.same_location("hdfs://nn/lake", "hdfs://nn/lake/")
    assert not bronze.same_location("/lake/silver", "/lake/published")


def test_symbol_emptied_by_its_snapshot_leaves_silver_and_summary(spark, scratch):
    names = ["A", "B", "^X:1"]
    bars = [(dt.date(2024, 1, i), 1.0, 1.0, 1.0, 1.0, 1, s) for i in (1, 2) for s in names]
    silver = lake.write_silver(spark.createDataFrame(bars, SILVER_DDL), f"{scratch}/silver")
    lake.write_summary_buckets(summary.ohlcv_summary(lake.read_silver(spark, silver)), f"{scratch}/summary")
    others = {r.f for r in lake.read_silver(spark, silver).where("Symbol = 'B'").select(F.input_file_name().alias("f")).collect()}
    # Made-up snapshots without a usable element.
    snaps = [(dt.date(2024, 2, 1), s, 0, '{"Date": "2024-01-02", "Open": null}') for s in ("A", "^X:1", "unknown")]
    snaps = spark.createDataFrame(snaps, "run_date date, symbol string, pos int, payload string")
    got = pipeline.incremental_gold_refresh(spark, snaps, dt.date(2024, 2, 1), silver, f"{scratch}/summary")
    assert [r.Symbol for r in got.collect()] == ["B"]
    left = lake.read_silver(spark, silver)
    assert {r.Symbol for r in left.collect()} == {"B"}
    assert {r.f for r in left.select(F.input_file_name().alias("f")).collect()} == others


def test_gold_build_leaves_no_working_table(spark, scratch, monkeypatch):
    silver = spark.createDataFrame(ROWS, SILVER_DDL)
    pipeline.gold_build(spark, silver, f"{scratch}/gold")
    monkeypatch.setattr(lake, "materialize", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        pipeline.gold_build(spark, silver, f"{scratch}/gold")
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("barlake_keyed")]


def test_runs_report_collisions_and_missing_symbols(spark, data_dir, scratch):
    from barlake.plans import jobs

    tables = str(data_dir / "sf0.001")
    jobs.land_snapshot(spark, tables, lake_root=scratch)
    jobs.bronze_to_silver(spark, tables, lake_root=scratch)
    reports = f"{scratch}/reports/{jobs.RUN_DATE}"
    fetched, exchanges = read_table(spark, tables, "fetched_bars"), read_table(spark, tables, "exchanges")
    expected = bronze.landing_rows(fetched, exchanges, jobs.RUN_DATE)[1]
    assert spark.read.parquet(f"{reports}/collisions").count() == expected.count()
    missing = {r.symbol for r in spark.read.parquet(f"{reports}/missing_symbols").collect()}
    assert missing and missing.isdisjoint(r.Symbol for r in lake.read_silver(spark, f"{scratch}/silver").collect())
    with pytest.raises(pipeline.MissingSnapshotsError):
        jobs.bronze_to_silver(spark, tables, lake_root=scratch, strict=True)
