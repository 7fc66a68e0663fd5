"""Backfilled lakes and versioned histories on small snapshots."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from barlake.operators import versions
from barlake.operators.cleaning import clean_bars, parse_snapshots
from barlake.operators.signals import crossover_backtest
from barlake.operators.summary import ohlcv_summary
from barlake.plans import backfill
from barlake.sources import lake
from sample_bars import bars_from_closes, consecutive, d

DDL = "run_date date, symbol string, pos int, payload string"


def element(day, close):
    return json.dumps({"Date": day, "Open": 1.0, "High": 9.0, "Low": 1.0, "Close": close, "Volume": 5})


@pytest.fixture(scope="module")
def landed(spark):
    """A is restated on the third run and restored on the fourth; B loses all
    bars on the second; C has two conflicting bars of one day only."""
    runs = {
        ("2024-02-01", "A"): [("2024-01-02", 1.0), ("2024-01-03", 2.0), ("2024-01-03", 2.0)],
        ("2024-02-01", "B"): [("2024-01-02", 5.0)],
        ("2024-02-02", "B"): [("2024-01-02", None)],
        ("2024-02-02", "C"): [("2024-01-02", 5.0), ("2024-01-02", 6.0)],
        ("2024-02-05", "A"): [("2024-01-02", 1.0), ("2024-01-03", 2.5), (None, 3.0)],
        ("2024-02-06", "A"): [("2024-01-02", 1.0), ("2024-01-03", 2.0)],
    }
    rows = [(d(run), s, i, element(*e)) for (run, s), elements in runs.items() for i, e in enumerate(elements)]
    return spark.createDataFrame(rows, DDL).cache()


def table(df):
    return sorted(map(str, df.collect()))


LOG = [("2024-02-01", 2, 2, 4, 2), ("2024-02-02", 2, 2, 5, 1), ("2024-02-05", 1, 2, 5, 1), ("2024-02-06", 1, 2, 4, 1)]


@pytest.mark.parametrize("stops", [(None,), ("2024-02-01", "2024-02-05", None), ("2024-02-02", None, None)])
def test_backfill_in_one_or_several_calls(spark, scratch, landed, stops):
    for stop in stops:
        log = backfill.backfill_lake(spark, landed, scratch, last=stop and d(stop))
    assert sorted((str(r.run_date), *r[1:]) for r in log.collect()) == LOG
    tables = backfill.newest_tables(spark, scratch)
    silver = lake.read_silver(spark, f"{tables}/silver")
    newest = landed.groupBy("symbol").agg(F.max("run_date").alias("run_date"))
    expected = clean_bars(parse_snapshots(landed.join(newest, ["symbol", "run_date"]), keep=("symbol",)))
    assert table(silver) == table(expected.select(*silver.columns))
    assert table(spark.read.parquet(f"{tables}/gold/ohlcv_summary")) == table(ohlcv_summary(expected))


def test_a_failed_backfill_leaves_the_tables_before_it(spark, scratch, landed, monkeypatch):
    backfill.backfill_lake(spark, landed, scratch, last=d("2024-02-02"))
    before = backfill.newest_tables(spark, scratch)

    def stop(*args):
        raise OSError("disk full")

    with monkeypatch.context() as patched:
        patched.setattr(backfill, "gold_build", stop)
        with pytest.raises(OSError):
            backfill.backfill_lake(spark, landed, scratch)
    assert backfill.newest_tables(spark, scratch) == before
    assert spark.read.parquet(f"{before}/gold/ohlcv_summary").count() == 1
    assert backfill.backfill_lake(spark, landed, scratch).count() == len(LOG)


def test_every_snapshot_can_be_restored(spark, landed):
    history, runs = versions.bar_versions(landed).cache(), versions.snapshot_runs(landed)
    for (day,) in landed.select("run_date").distinct().collect():
        bars = clean_bars(parse_snapshots(landed.where(F.col("run_date") == day), keep=("symbol",)))
        assert table(versions.restore_snapshot(history, runs, day)) == table(bars.select(*history.columns[:7]).distinct())
    stretches = {(r.Close, str(r.first_run_date), str(r.last_run_date), r.is_current) for r in history.where("Symbol = 'A'").collect()}
    assert stretches == {
        (1.0, "2024-02-01", "2024-02-06", True),
        (2.0, "2024-02-01", "2024-02-01", False),
        (2.5, "2024-02-05", "2024-02-05", False),
        (3.0, "2024-02-05", "2024-02-05", False),
        (2.0, "2024-02-06", "2024-02-06", True),
    }
    assert not history.where("Symbol = 'B' AND is_current").count()


def test_repeats_within_a_snapshot_neither_split_nor_join_stretches(spark):
    bar, other = ("2024-01-02", 1.0), ("2024-01-03", 2.0)
    landed = [[bar, bar, bar], [bar, other, bar], [other], [other, bar, bar], [bar, other]]
    rows = [(d(f"2024-02-0{n}"), "A", i, element(*e)) for n, elements in enumerate(landed, 1) for i, e in enumerate(elements)]
    history = versions.bar_versions(spark.createDataFrame(rows, DDL)).collect()
    assert sorted((r.Close, r.first_run_date.day, r.last_run_date.day, r.is_current) for r in history) == [
        (1.0, 1, 2, False),
        (1.0, 4, 5, True),
        (2.0, 2, 5, True),
    ]


def test_versions_hold_the_bars_in_one_sort_only(spark, landed):
    plan = versions.bar_versions(landed.where("pos >= 0"))._jdf.queryExecution().executedPlan().toString()
    # What stands above the shuffle by symbol and date handles all bars of a task.
    above = re.split(r"Exchange hashpartitioning\(Symbol#\d+, Date#\d+", plan)
    assert len(above) == 2
    assert above[0].count("Sort [") == 1
    assert "Aggregate" not in above[0]


def test_equal_averages_do_not_hold(spark):
    flat = bars_from_closes(spark, "FLAT", consecutive("2024-01-01", [0.1] * 30))
    rising = bars_from_closes(spark, "UP", consecutive("2024-01-01", [1.1**i for i in range(25)]))
    short = bars_from_closes(spark, "NEW", consecutive("2024-01-01", [1.0] * 21))
    got = {r.Symbol: r for r in crossover_backtest(flat.union(rising).union(short)).collect()}
    assert set(got) == {"FLAT", "UP"}
    assert tuple(got["FLAT"])[1:] == (0, 0, 1.0, 1.0)
    assert (got["UP"].held_bars, got["UP"].trades) == (4, 1)
    # A third of each number has no end in binary, and 17 digits fill a double.
    for i, close in enumerate((1.00000000003, 0.12345678901234567, 1.2345678901234567e-9, 3.3e20)):
        held = crossover_backtest(bars_from_closes(spark, f"S{i}", consecutive("2024-01-01", [close] * 60))).first()
        assert (held.held_bars, held.trades) == (0, 0)
    assert got["UP"].Signal_Growth == pytest.approx(got["UP"].Hold_Growth) == pytest.approx(1.1**4)
