"""Adjusted prices, filled short horizons and the silver audit on small tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import pytest

from barlake.operators import audit, history
from barlake.operators.summary import ohlcv_summary
from barlake.plans import jobs
from bruteforce import parse
from sample_bars import SILVER_DDL, bars_from_closes, consecutive, d

TRADED_DDL = "symbol string, session date, open double, high double, low double, close double, volume bigint"
SNAPSHOT_DDL = "run_date date, symbol string, pos int, payload string"


def traded(spark, closes: list[tuple[str, str, float]]):
    return spark.createDataFrame([(s, d(day), c, c, c, c, 10) for s, day, c in closes], TRADED_DDL)


def snapshots(spark, elements: list[tuple[str, str, dict]]):
    rows = [(d(run), s, i, json.dumps(e)) for i, (run, s, e) in enumerate(elements)]
    return spark.createDataFrame(rows, SNAPSHOT_DDL)


def event(day: str, dividend: object = 0.0, split: object = 0.0) -> dict:
    return {"Date": day, "Dividends": dividend, "Stock Splits": split}


def factors(spark, closes, elements) -> dict:
    adjusted = history.split_adjusted_history(traded(spark, closes), history.latest_events(snapshots(spark, elements)))
    return {(r.Symbol, r.Date.isoformat()): (r.Factor, r.Close) for r in adjusted.collect()}


def test_two_for_one_split_gives_no_return(spark):
    closes = [("A", "2024-01-02", 10.0), ("A", "2024-01-03", 5.0), ("B", "2024-01-02", 7.0)]
    got = factors(spark, closes, [("2024-02-01", "A", event("2024-01-03", split=2.0))])
    assert got == {("A", "2024-01-02"): (0.5, 5.0), ("A", "2024-01-03"): (1.0, 5.0), ("B", "2024-01-02"): (1.0, 7.0)}


def test_events_multiply_and_need_no_bar_of_their_own(spark):
    closes = [("A", "2024-01-02", 10.0), ("A", "2024-01-05", 8.0), ("A", "2024-01-09", 4.0)]
    elements = [
        ("2024-02-01", "A", event("2024-01-04", dividend=1.0)),  # no bar that day; last close is 10
        ("2024-02-01", "A", event("2024-01-04", dividend=0.5)),  # the greater dividend counts
        ("2024-02-01", "A", event("2024-01-08", dividend=2.0, split=2.0)),
        ("2024-01-15", "A", event("2024-01-05", split=9.0)),  # an older snapshot
    ]
    got = factors(spark, closes, elements)
    assert got["A", "2024-01-09"][0] == 1.0
    assert got["A", "2024-01-05"][0] == pytest.approx(0.75 / 2)
    assert got["A", "2024-01-02"][0] == pytest.approx(0.9 * 0.75 / 2)


def test_unusable_events_change_nothing(spark):
    closes = [("A", "2024-01-02", 10.0), ("A", "2024-01-05", 8.0)]
    elements = [
        ("2024-02-01", "A", event("2024-01-01", dividend=1.0, split=3.0)),  # before the first bar
        ("2024-02-01", "A", event("2024-01-04", dividend=10.0)),  # not below the close
        ("2024-02-01", "A", event("2024-01-04", split="2.0")),
        ("2024-02-01", "A", event("2024-01-04", split=-2.0)),
        ("2024-02-01", "A", event("2024/01/04", split=2.0)),
        ("2024-02-01", "A", event("2024-01-05", dividend=float("nan"), split=float("inf"))),
    ]
    assert {f for f, _ in factors(spark, closes, elements).values()} == {1.0}


def test_short_horizons_take_the_return_since_the_first_bar(spark):
    bars = bars_from_closes(spark, "NEW", consecutive("2024-01-01", [10.0] + [12.0] * 8 + [15.0]))
    summary = ohlcv_summary(bars)
    filled = history.fill_short_horizons(summary, history.returns_since_listing(bars))
    before, after = summary.first(), filled.first()
    assert filled.columns == summary.columns
    assert after.return_1w == before.return_1w == pytest.approx(0.25)
    assert before.return_1m is None and before.return_5y is None
    assert after.return_1m == after.return_5y == pytest.approx(0.5)


def test_audit_counts_repeats_changes_and_absent_symbols(spark):
    def bar(day, close):
        return {"Date": day, "Open": 1.0, "High": 9.0, "Low": 1.0, "Close": close, "Volume": 5}

    landed = snapshots(
        spark,
        [
            ("2024-02-01", "A", bar("2024-01-02", 2.0)),
            ("2024-02-01", "A", bar("2024-01-02", 2.0)),
            ("2024-02-01", "A", bar("2024-01-03", 3.0)),
            ("2024-01-15", "A", bar("2024-01-04", 4.0)),  # an older snapshot
            ("2024-02-01", "EMPTY", bar("2024-01-02", None)),
        ],
    )
    rows = [(d("2024-01-02"), 2.0, "A"), (d("2024-01-03"), 3.5, "A"), (None, 1.0, "OLD")]
    silver = spark.createDataFrame([(day, 1.0, 9.0, 1.0, c, 5, s) for day, c, s in rows], SILVER_DDL)
    found = audit.silver_audit(silver, landed)
    assert {tuple(r) for r in found.collect()} == {
        ("A", d("2024-02-01"), 1, 2, 1, 1),
        ("EMPTY", d("2024-02-01"), 0, 0, 0, 0),
        ("OLD", None, 0, 0, 1, 0),
    }
    with pytest.raises(audit.SilverMismatchError, match="2 symbols: A, OLD"):
        audit.require_match(found)
    audit.require_match(found.where("Symbol = 'EMPTY'"))


def plain_mended_history(rows) -> dict:
    """(Symbol, Date) to the rest of its mended bar, one snapshot after another."""
    prices = ("Open", "High", "Low", "Close")
    snapshots = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for r in rows:
        bar = parse(r.payload)
        dates = snapshots[r.symbol][r.run_date]
        if bar["Date"] and all(bar[p] is not None and 0 < bar[p] < math.inf for p in prices):
            dates[bar["Date"]].add((*(bar[p] for p in prices), bar["Volume"]))
    mended = {}
    for symbol, runs in snapshots.items():
        agreed = {run: {day: next(iter(b)) for day, b in dates.items() if len(b) == 1} for run, dates in runs.items()}
        newest = agreed[max(agreed)]
        for day in set().union(*agreed.values()):
            run = max(r for r, bars in agreed.items() if day in bars)
            shared = sorted(newest.keys() & agreed[run].keys())
            anchor = ([x for x in shared if x < day][-1:] or shared[:1]) if run != max(agreed) else []
            factor = newest[anchor[0]][3] / agreed[run][anchor[0]][3] if anchor else 1.0
            bar = agreed[run][day]
            mended[symbol, day] = (*(p * factor for p in bar[:4]), bar[4], run, factor)
    return mended


def test_holes_are_filled_at_the_newest_price_level(spark):
    def bar(day, close, volume=5):
        return {"Date": day, "Open": close, "High": close, "Low": close, "Close": close, "Volume": volume}

    elements = [
        *[("2024-01-15", "A", bar(f"2024-01-0{i}", 10.0 * i)) for i in range(1, 8)],
        # Restated to half the price from the 4th on, with holes on the 1st, 5th and 7th.
        *[("2024-02-01", "A", bar(f"2024-01-0{i}", (10.0 if i < 4 else 5.0) * i)) for i in (2, 3, 4, 6)],
        ("2024-02-01", "A", bar("2024-01-07", 1.0)),
        ("2024-02-01", "A", bar("2024-01-07", 2.0)),
        ("2024-01-15", "GONE", bar("2024-01-02", 3.0, None)),
        ("2024-02-01", "GONE", bar("2024-01-02", 0.0)),
    ]
    landed = snapshots(spark, elements)
    got = {(r.Symbol, r.Date): tuple(r)[2:] for r in history.mended_history(landed).collect()}
    assert got == plain_mended_history(landed.collect())
    factors = {(s, day.day): row[-1] for (s, day), row in got.items()}
    assert factors == {("A", i): 0.5 if i in (5, 7) else 1.0 for i in range(1, 8)} | {("GONE", 2): 1.0}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_mended_history_equals_a_plain_version(spark, data_dir, tables):
    folder = str(data_dir / tables)
    expected = plain_mended_history(spark.read.parquet(f"{folder}/bar_snapshots.parquet").collect())
    rows = jobs.mended_history(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {(r.Symbol, r.Date): tuple(r)[2:] for r in rows} == expected
