"""Lake pipelines compared with plain-Python statements of their results."""

from __future__ import annotations

import datetime as dt
import math

import bruteforce
from barlake.plans import jobs
from barlake.sources.tables import read_table
from compare import differences

RUN = dt.date(2026, 12, 31)


def _listed(spark, tables):
    out = set()
    for r in read_table(spark, tables, "universe").collect():
        if r["added_on"] <= RUN and (r["removed_on"] is None or r["removed_on"] > RUN):
            out.add(r["ticker"].strip().split(".")[0])
    return out


def _clean(symbol, parsed):
    prices = [bruteforce.round2(parsed[k]) for k in ("Open", "High", "Low", "Close")]
    if all(p is not None and not math.isnan(p) for p in prices):
        return (parsed["Date"], *prices, parsed["Volume"], symbol)
    return None


def _snapshot_day(spark, tables):
    return [r for r in read_table(spark, tables, "bar_snapshots").collect() if r["run_date"] == RUN]


def test_select_snapshot_and_bronze_to_silver(spark, data_dir):
    tables = str(data_dir / "odd")
    listed = _listed(spark, tables)
    day = [r for r in _snapshot_day(spark, tables) if r["symbol"] in listed]
    expected_sel = [(r["symbol"], r["pos"], *bruteforce.parse(r["payload"]).values()) for r in day]
    a, b = differences(jobs.select_snapshot(spark, tables).collect(), expected_sel, digits=15)
    assert not a and not b, (a, b)
    expected_silver = [c for r in day if (c := _clean(r["symbol"], bruteforce.parse(r["payload"]))) is not None]
    a, b = differences(jobs.bronze_to_silver(spark, tables).collect(), expected_silver, digits=15)
    assert not a and not b, (a, b)


def test_union_symbols_keeps_every_element(spark, data_dir):
    tables = str(data_dir / "odd")
    day = _snapshot_day(spark, tables)
    expected = []
    for r in day:
        p = bruteforce.parse(r["payload"])
        expected.append((r["symbol"], r["pos"], p["Date"], p["Open"], p["High"], p["Low"], p["Close"], p["Volume"]))
    a, b = differences(jobs.union_symbols(spark, tables).collect(), expected, digits=15)
    assert not a and not b, (a, b)


def test_merge_snapshot_into_silver(spark, data_dir):
    tables = str(data_dir / "odd")
    day = _snapshot_day(spark, tables)
    landed = {r["symbol"] for r in day}
    kept = [tuple(r) for r in read_table(spark, tables, "daily_bars").collect() if r["Symbol"] not in landed]
    fresh = [c for r in day if (c := _clean(r["symbol"], bruteforce.parse(r["payload"]))) is not None]
    a, b = differences(jobs.merge_snapshot_into_silver(spark, tables).collect(), kept + fresh, digits=15)
    assert not a and not b, (a, b)


def test_daily_refresh_bronze_and_silver_counts(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    offsets = {r["suffix"]: r["utc_offset_minutes"] for r in read_table(spark, tables, "exchanges").collect()}
    fetched = [r for r in read_table(spark, tables, "fetched_bars").collect() if r["fetched_on"] == RUN]
    tickers: dict[str, set] = {}
    for r in fetched:
        tickers.setdefault(r["ticker"].split(".")[0], set()).add(r["ticker"])
    landed_rows = [
        r for r in fetched
        if r["ticker"].split(".")[-1] in offsets and len(tickers[r["ticker"].split(".")[0]]) == 1
    ]
    landed = {r["ticker"].split(".")[0] for r in landed_rows}
    others = [r for r in _snapshot_day(spark, tables) if r["symbol"] not in landed]
    listed = _listed(spark, tables)
    silver = 0
    for r in landed_rows:
        prices = [bruteforce.round2(r[k]) for k in ("open", "high", "low", "close")]
        silver += r["ticker"].split(".")[0] in listed and all(p is not None and not math.isnan(p) for p in prices)
    silver += sum(1 for r in others if r["symbol"] in listed and _clean(r["symbol"], bruteforce.parse(r["payload"])))
    counts = dict(map(tuple, jobs.daily_refresh(spark, tables).collect()))
    assert counts["bronze"] == len(landed_rows) + len(others)
    assert counts["silver"] == silver
    assert counts["quality_report"] == 18
    assert set(counts) == {"bronze", "silver", "quality_report", "daily_returns", "moving_average", "ohlcv_summary"}
