"""Gold models on hand-made series with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from barlake.operators import bars, returns, rolling, summary
from sample_bars import SILVER_DDL, bars_from_closes, consecutive, d

# Made-up closes for the test; expected figures were worked out by hand.
LONG = [
    ("2019-03-29", 40.0),
    ("2023-03-30", 500.0),
    ("2023-03-31", 50.0),
    ("2023-09-29", 80.0),
    ("2023-12-29", 100.0),
    ("2024-02-29", 125.0),
    ("2024-03-01", 300.0),
    ("2024-03-22", 160.0),
    ("2024-03-28", 250.0),
    ("2024-03-31", 200.0),
]


def _series(spark):
    parts = [
        bars_from_closes(spark, "LONG", LONG),
        bars_from_closes(spark, "SHORT", [("2024-01-04", 100.0), ("2024-01-05", 110.0), ("2024-01-08", 99.0)]),
        bars_from_closes(spark, "RAMP", consecutive("2024-01-01", [float(i) for i in range(1, 41)])),
        bars_from_closes(spark, "ONE", [("2024-01-01", 10.0)]),
        bars_from_closes(spark, "TWO", consecutive("2024-01-01", [10.0, 11.0])),
        bars_from_closes(spark, "ZERO", consecutive("2024-01-01", [10.0, 0.0, 5.0])),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _by_symbol(df):
    return {r["Symbol"]: r for r in df.collect()}


def test_summary_long_series(spark):
    s = _by_symbol(summary.ohlcv_summary(_series(spark)))["LONG"]
    assert s["Latest_Date"] == d("2024-03-31") and s["Latest_Close"] == 200.0
    assert s["Latest_High"] == 200.5 and s["Latest_Volume"] == 100
    assert s["return_1d"] == pytest.approx(-0.2)
    assert s["return_1w"] == pytest.approx(0.25)
    assert s["return_1m"] == pytest.approx(0.6)
    assert s["return_3m"] == pytest.approx(1.0)
    assert s["return_6m"] == pytest.approx(1.5)
    assert s["return_1y"] == pytest.approx(3.0)
    assert s["return_5y"] == pytest.approx(4.0)
    assert s["High_52W"] == 300.0 and s["Low_52W"] == 50.0
    assert s["Volatility"] == pytest.approx(20.332731, abs=1e-6)


def test_summary_short_histories(spark):
    s = _by_symbol(summary.ohlcv_summary(_series(spark)))
    short = s["SHORT"]
    assert short["Volatility"] == pytest.approx(2.252523, abs=1e-6)
    assert all(short[f"return_{h}"] is None for h in ("1w", "1m", "3m", "6m", "1y", "5y"))
    ramp = s["RAMP"]
    assert ramp["return_1d"] == pytest.approx(0.025641, abs=1e-6)
    assert ramp["return_1w"] == pytest.approx(0.212121, abs=1e-6)
    assert ramp["return_1m"] == pytest.approx(3.444444, abs=1e-6)
    assert ramp["return_3m"] is None
    assert ramp["Volatility"] == pytest.approx(0.307936, abs=1e-6)
    one = s["ONE"]
    assert one["return_1d"] is None and one["Volatility"] is None
    assert (one["High_52W"], one["Low_52W"]) == (10.0, 10.0)
    two = s["TWO"]
    assert two["return_1d"] == pytest.approx(0.1) and two["Volatility"] is None


def test_daily_returns_and_averages(spark):
    b = _series(spark)
    r = {(x["Symbol"], x["Date"]): x for x in returns.daily_returns(b).collect()}
    assert ("ONE", d("2024-01-01")) not in r
    assert r[("SHORT", d("2024-01-05"))]["Log_Return"] == pytest.approx(0.095310, abs=1e-6)
    assert r[("SHORT", d("2024-01-08"))]["Log_Return"] == pytest.approx(-0.105361, abs=1e-6)
    z2, z3 = r[("ZERO", d("2024-01-02"))], r[("ZERO", d("2024-01-03"))]
    assert z2["Daily_Return"] == -1.0 and z2["Log_Return"] is None
    assert z3["Daily_Return"] is None and z3["Log_Return"] is None
    counts = returns.daily_returns(b).groupBy("Symbol").count().collect()
    assert {x["Symbol"]: x["count"] for x in counts}["RAMP"] == 39
    ma = {(x["Symbol"], x["Date"]): x for x in rolling.moving_averages(b).collect()}
    assert [ma[("SHORT", d(x))]["Moving_Average_7"] for x in ("2024-01-04", "2024-01-05", "2024-01-08")] == [100.0, 105.0, 103.0]
    last = ma[("RAMP", d("2024-02-09"))]
    assert (last["Moving_Average_7"], last["Moving_Average_21"]) == (37.0, 30.0)


def test_keying_drops_conflicts_and_counts_copies_once(spark):
    rows = [
        (d("2024-01-01"), 1.0, 1.0, 1.0, 1.0, 10, "A"),
        (d("2024-01-01"), 1.0, 1.0, 1.0, 1.0, 10, "A"),  # identical copy: counted once
        (d("2024-01-02"), 2.0, 2.0, 2.0, 2.0, 10, "A"),
        (d("2024-01-02"), 2.0, 2.0, 2.0, 2.5, 10, "A"),  # conflicting close: key dropped
        (d("2024-01-03"), 3.0, 3.0, 3.0, 3.0, None, "A"),
        (d("2024-01-03"), 3.0, 3.0, 3.0, 3.0, None, "A"),  # identical with a NULL: counted once
        (d("2024-01-04"), 4.0, 4.0, 4.0, 4.0, None, "A"),
        (d("2024-01-04"), 4.0, 4.0, 4.0, 4.0, 7, "A"),  # NULL against a value: key dropped
        (None, 9.0, 9.0, 9.0, 9.0, 1, "A"),
    ]
    k = bars.unique_bars(spark.createDataFrame(rows, SILVER_DDL))
    assert sorted((r["Date"], r["Close"], r["Volume"]) for r in k.collect()) == [
        (d("2024-01-01"), 1.0, 10),
        (d("2024-01-03"), 3.0, None),
    ]


def test_results_do_not_depend_on_input_order(spark):
    b = _series(spark)
    shuffled = b.repartition(7).orderBy(F.rand(11))
    base = sorted(map(tuple, summary.ohlcv_summary(b).collect()), key=lambda r: r[0])
    again = sorted(map(tuple, summary.ohlcv_summary(shuffled).collect()), key=lambda r: r[0])
    for x, y in zip(base, again):
        for u, v in zip(x, y):
            assert (u == v) or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-12))


def test_summary_laws(spark):
    s = summary.ohlcv_summary(_series(spark)).collect()
    for r in s:
        assert r["Low_52W"] <= r["Latest_Close"] <= r["High_52W"]


def test_summary_as_of_filters_before_keying(spark):
    b = _series(spark)
    conflict = spark.createDataFrame(
        [(d("2024-04-02"), 1.0, 1.0, 1.0, 1.0, 1, "LONG"), (d("2024-04-02"), 2.0, 2.0, 2.0, 2.0, 1, "LONG")], SILVER_DDL
    )
    s = _by_symbol(summary.summary_as_of(b.unionByName(conflict), dt.date(2024, 3, 28)))
    assert s["LONG"]["Latest_Date"] == d("2024-03-28")
    assert "ONE" in s
    full = _by_symbol(summary.summary_as_of(b, dt.date(2030, 1, 1)))
    assert full["LONG"]["return_5y"] == pytest.approx(4.0)


def test_anchor_views_agree_with_summary(spark):
    b = _series(spark)
    top = {(r["Symbol"], r["horizon"]): r for r in summary.top1_per_symbol(b).collect()}
    assert top[("LONG", "1m")]["Anchor_Date"] == d("2024-02-29")
    assert top[("LONG", "5y")]["Anchor_Close"] == 40.0
    assert ("SHORT", "1m") not in top
    ranks = summary.rank_before_cutoff(b).where("Symbol = 'LONG' AND horizon = '1y'").orderBy("rn").collect()
    assert [(r["Date"], r["rn"]) for r in ranks] == [(d("2023-03-31"), 1), (d("2023-03-30"), 2), (d("2019-03-29"), 3)]
    year = summary.trailing_year(b).where("Symbol = 'LONG'").collect()
    assert min(r["Date"] for r in year) == d("2023-03-31")


def test_summary_plan_is_one_window_and_two_exchanges(spark):
    plan = summary.ohlcv_summary(_series(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 2
    assert plan.count("Window [") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_joined_and_fused_summaries_agree(spark):
    b = _series(spark)
    fused = {r["Symbol"]: tuple(r) for r in summary.ohlcv_summary(b).collect()}
    joined = {r["Symbol"]: tuple(r) for r in summary.assemble_summary(b).collect()}
    assert fused.keys() == joined.keys()
    for sym, row in fused.items():
        for u, v in zip(row, joined[sym]):
            assert (u == v) or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-12)), (sym, row, joined[sym])


def test_keying_shuffles_like_values_side_by_side(spark):
    plan = bars.unique_bars(_series(spark))._jdf.queryExecution().executedPlan().toString()
    partial = re.findall(r"partial_(min|max|count)\(", plan)
    assert partial == ["min"] * 5 + ["max"] * 5 + ["count"] * 6


def test_copies_of_a_hot_key_combine_before_the_shuffle(spark):
    # One key repeated many times next to ordinary bars: the keying plan
    # aggregates partially before its exchange, so copies never travel.
    hot = spark.range(30000).select(
        F.lit(d("2024-01-02")).alias("Date"), *[F.lit(1.0).alias(c) for c in ("Open", "High", "Low", "Close")],
        F.lit(5).cast("long").alias("Volume"), F.lit("HOT").alias("Symbol"),
    )
    b = _series(spark).unionByName(hot).unionByName(bars_from_closes(spark, "HOT", [("2024-01-01", 2.0)]))
    plan = bars.unique_bars(b)._jdf.queryExecution().executedPlan().toString()
    first_exchange = plan.index("Exchange hashpartitioning")
    assert "partial_count" in plan[first_exchange:]
    rows = {(r["Symbol"], r["Date"]): r for r in bars.unique_bars(b).collect()}
    assert rows[("HOT", d("2024-01-02"))]["Close"] == 1.0
    s = {r["Symbol"]: r for r in summary.ohlcv_summary(b).collect()}
    assert s["HOT"]["return_1d"] == pytest.approx(-0.5)
