"""Gold brought up to a new snapshot from the first changed bar on."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce
from barlake.operators.bars import unique_bars
from barlake.operators.cleaning import clean_bars, parse_snapshots
from barlake.operators.returns import daily_returns
from barlake.operators.rolling import moving_averages
from barlake.plans import jobs, pipeline
from barlake.sources import lake
from barlake.sources.tables import read_table
from sample_bars import d


def _closes(payloads):
    """Each date's close, dates with different bars left out."""
    dates = defaultdict(set)
    for p in map(bruteforce.parse, payloads):
        prices = tuple(bruteforce.round2(p[k]) for k in ("Open", "High", "Low", "Close"))
        if p["Date"] and all(v is not None and v == v for v in prices):
            dates[p["Date"]].add((*prices, p["Volume"]))
    return {day: next(iter(bars))[3] for day, bars in sorted(dates.items()) if len(bars) == 1}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_new_rows_equal_a_plain_loop(spark, data_dir, tables):
    folder, run_date = str(data_dir / tables), jobs.RUN_DATE
    landed = defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, folder, "bar_snapshots").collect():
        landed[r.symbol][r.run_date].append(r.payload)
    expected = {}
    for symbol, runs in landed.items():
        if run_date not in runs:
            continue
        new = _closes(runs[run_date])
        before = [day for day in runs if day < run_date]
        old = _closes(runs[max(before)]) if before else {}
        changed = [day for day in new.keys() | old.keys() if new.get(day) != old.get(day)]
        closes = list(new.items())
        for i, (day, close) in enumerate(closes):
            if changed and day >= min(changed):
                means = [pytest.approx(sum(c for _, c in closes[max(0, i + 1 - n) : i + 1]) / min(n, i + 1)) for n in (7, 21)]
                last = closes[i - 1][1] if i else None
                expected[symbol, day] = (min(changed), close, *means, pytest.approx((close - last) / last) if last else None)
    got = jobs.gold_from_changed_date(spark, folder).collect()
    assert len(got) == len(expected) > 0
    assert {(r.Symbol, r.Date): tuple(r)[2:] for r in got} == expected


DDL = "run_date date, symbol string, pos int, payload string"


def _landed(spark, runs):
    def element(day, close):
        return json.dumps({"Date": day, "Open": close, "High": close, "Low": close, "Close": close, "Volume": 5})

    rows = [(d(run), s, i, element(*e)) for run, s, bars in runs for i, e in enumerate(bars)]
    return spark.createDataFrame(rows, DDL)


def test_stored_series_equal_a_full_rebuild_after_every_run(spark, scratch):
    days = [f"{y}-{m:02d}-15" for y in (2022, 2023, 2024) for m in range(1, 13)]
    a = [(day, 10.0 + i) for i, day in enumerate(days)]
    runs = [
        ("2025-01-01", "A", a), ("2025-01-01", "B", a[:20]), ("2025-01-01", "GONE", a[:5]), ("2025-01-01", "SAME", a),
        # A is restated in its second year, B loses its last bars, GONE all; NEW is new.
        ("2025-01-02", "A", a[:15] + [(a[15][0], 99.0)] + a[16:]), ("2025-01-02", "B", a[:10]), ("2025-01-02", "GONE", [("bad", 1.0)]),
        ("2025-01-02", "SAME", a), ("2025-01-02", "NEW", a[30:]),
        ("2025-01-03", "A", a), ("2025-01-03", "GONE", a[:2]),
    ]
    snapshots = _landed(spark, runs).cache()
    changed = {}
    for run in ("2025-01-02", "2025-01-02", "2025-01-03"):
        rows = pipeline.refresh_gold_from_changes(spark, snapshots, run, scratch)
        changed[run] = {r.Symbol: r.n for r in rows.groupBy("Symbol").agg(F.count("Date").alias("n")).collect()}
        upto = snapshots.where(F.col("run_date") <= run)
        newest = upto.groupBy("symbol").agg(F.max("run_date").alias("run_date"))
        silver = unique_bars(clean_bars(parse_snapshots(upto.join(newest, ["symbol", "run_date"]), keep=("symbol",))))
        for name, model in (("daily_returns", daily_returns), ("moving_average", moving_averages)):
            expected = model(silver, keyed=True)
            assert sorted(map(tuple, lake.read_series(spark, f"{scratch}/{name}").select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert changed == {"2025-01-02": {"A": 21, "NEW": 6}, "2025-01-03": {"A": 21, "GONE": 2}}


def test_only_years_with_a_change_are_rewritten(spark, scratch):
    bars = [("2022-05-05", 1.0), ("2023-05-05", 2.0), ("2024-05-05", 3.0)]
    snapshots = _landed(spark, [("2025-01-01", "A", bars), ("2025-01-02", "A", bars[:2] + [("2024-05-05", 4.0)])])

    def files():
        rows = spark.read.parquet(f"{scratch}/moving_average").where("Symbol = 'A'")
        return {r._year: r.f for r in rows.select("_year", F.input_file_name().alias("f")).collect()}

    pipeline.refresh_gold_from_changes(spark, snapshots, "2025-01-01", scratch)
    before = files()
    pipeline.refresh_gold_from_changes(spark, snapshots, "2025-01-02", scratch)
    after = files()
    assert [before[y] == after[y] for y in (2022, 2023, 2024)] == [True, True, False]
