"""Bronze parsing, cleaning, landing and reading."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from pathlib import Path

import pytest

import bruteforce
from barlake.operators import cleaning, snapshots
from barlake.sources import bronze
from barlake.sources.tables import read_table
from compare import differences

# Made-up vendor elements with deliberately broken fields.
DIRTY = [
    '{"Date": "2024-01-02", "Open": 1.005, "High": 2.675, "Low": 0.125, "Close": 2.0, "Volume": 100, "Dividends": 0.5, "Stock Splits": 2.0}',
    '{"Date": "2024-01-03", "Open": 2.0, "High": 3.0, "Low": 1.0, "Close": NaN, "Volume": 100}',
    '{"Date": "2024-01-04", "Open": null, "High": 3.0, "Low": 1.0, "Close": 2.0, "Volume": 100}',
    '{"Date": "2024-01-05", "Open": 2.0, "High": 3.0, "Low": 1.0, "Close": "x", "Volume": 100}',
    '{"Date": "2024-01-08", "Open": 2.0, "High": 3.0, "Low": 0.004, "Close": 2.0, "Volume": 0}',
    '{"Date": "2024-01-09", "Open": 2.0, "High": 3.0, "Low": 1.0, "Close": 2.0, "Volume": 4.0}',
    '{"Date": "bad", "Open": 2.0, "High": 3.0, "Low": 1.0, "Close": 2.0, "Volume": 100}',
    '{"Date": "2024/01/10", "Open": "NaN", "High": 3.0, "Low": 1.0, "Close": 2.0, "Volume": "7", "Capital Gains": 1}',
    '{"Date": "2024-02-30", "Close": 2.0}',
    '{"Date": "2024-01-11", "Open": 2',
]


def _snapshot_rows(spark, payloads, symbol="DIRT", run_date=dt.date(2024, 2, 1)):
    rows = [(run_date, symbol, i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "run_date date, symbol string, pos int, payload string")


def test_dirty_elements_parse_field_by_field(spark):
    e = {r["pos"]: r for r in cleaning.parse_snapshots(_snapshot_rows(spark, DIRTY)).collect()}
    assert e[0]["Open"] == 1.005 and e[0]["Dividends"] == 0.5 and e[0]["Stock_Splits"] == 2.0
    assert math.isnan(e[1]["Close"])
    assert e[2]["Open"] is None and e[3]["Close"] is None
    assert e[5]["Volume"] is None and e[4]["Volume"] == 0
    assert e[6]["Date"] is None and e[6]["Close"] == 2.0
    assert e[7]["Date"] is None and e[7]["Open"] is None and e[7]["Volume"] is None
    assert e[8]["Date"] is None
    assert all(e[9][k] is None for k in ("Date", "Open", "Close"))


def test_cleaning_keeps_what_the_rules_keep(spark):
    clean = cleaning.clean_bars(cleaning.parse_snapshots(_snapshot_rows(spark, DIRTY), keep=("symbol",)))
    got = sorted(
        ((r["Date"] or dt.date.min), r["Open"], r["High"], r["Low"], r["Close"], r["Volume"]) for r in clean.collect()
    )
    assert got == [
        (dt.date.min, 2.0, 3.0, 1.0, 2.0, 100),
        (dt.date(2024, 1, 2), 1.01, 2.68, 0.13, 2.0, 100),
        (dt.date(2024, 1, 8), 2.0, 3.0, 0.0, 2.0, 0),
        (dt.date(2024, 1, 9), 2.0, 3.0, 1.0, 2.0, None),
    ]
    assert {r["Symbol"] for r in clean.collect()} == {"DIRT"}


def test_cleaning_rounds_each_price_once(spark):
    odd = ['{"Date": "2024-01-02", "Open": %s, "High": 1.005, "Low": 1.005, "Close": 1.005, "Volume": 1}' % x for x in ("Infinity", "NaN", "null", "0.001")]
    clean = cleaning.clean_bars(cleaning.parse_snapshots(_snapshot_rows(spark, odd), keep=("symbol",)))
    assert sorted((r["Open"], r["Close"]) for r in clean.collect()) == [(0.0, 1.01), (math.inf, 1.01)]
    assert clean._jdf.queryExecution().optimizedPlan().toString().count("round(") == 4


def test_quarantine_reasons(spark):
    q = {r["pos"]: r["reasons"] for r in cleaning.quarantine_bad_elements(_snapshot_rows(spark, DIRTY)).collect()}
    assert 0 not in q and 4 not in q
    assert q[1] == ["Close"] and q[5] == ["Volume"] and q[6] == ["Date"]
    assert q[7] == ["Date", "Open", "Volume"]
    assert q[8] == ["Date", "Open", "High", "Low", "Volume"]


def _brute(table):
    return [(r["run_date"], r["symbol"], r["pos"], bruteforce.parse(r["payload"])) for r in table.collect()]


def test_parsing_matches_plain_python_on_dirty_tables(spark, data_dir):
    table = read_table(spark, str(data_dir / "odd"), "bar_snapshots")
    expected = [(rd, s, p, *v.values()) for rd, s, p, v in _brute(table)]
    got = cleaning.parse_snapshots(table).collect()
    a, b = differences(got, expected, digits=15)
    assert not a and not b, (a, b)


def test_cleaning_and_quarantine_match_plain_python(spark, data_dir):
    table = read_table(spark, str(data_dir / "odd"), "bar_snapshots")
    brute = _brute(table)
    expected_clean = []
    for _rd, s, _p, v in brute:
        px = [bruteforce.round2(v[k]) for k in ("Open", "High", "Low", "Close")]
        if all(x is not None and x == x for x in px):
            expected_clean.append((v["Date"], *px, v["Volume"], s))
    got = cleaning.clean_bars(cleaning.parse_snapshots(table, keep=("symbol",))).collect()
    a, b = differences(got, expected_clean, digits=15)
    assert not a and not b, (a, b)
    expected_q = {(rd, s, p): bruteforce.bad_fields(v) for rd, s, p, v in brute if bruteforce.bad_fields(v)}
    got_q = {(r["run_date"], r["symbol"], r["pos"]): r["reasons"] for r in cleaning.quarantine_bad_elements(table).collect()}
    assert got_q == expected_q


def test_restatements_match_plain_python(spark, data_dir):
    table = read_table(spark, str(data_dir / "odd"), "bar_snapshots")
    per = {}
    for rd, s, _p, v in _brute(table):
        snap = per.setdefault(s, {}).setdefault(rd, {})
        c = v["Close"]
        if v["Date"] is not None and c is not None and c == c:
            snap.setdefault(v["Date"], set()).add(c)
    expected = []
    for s, snaps in per.items():
        runs = sorted(snaps)
        for old, new in zip(runs, runs[1:]):
            o, n = snaps[old], snaps[new]
            last = max(o) if o else None
            for day, closes in n.items():
                if len(closes) != 1:
                    continue
                (nc,) = closes
                if day in o:
                    if len(o[day]) == 1 and next(iter(o[day])) != nc:
                        expected.append((s, day, old, new, "restated", next(iter(o[day])), nc))
                elif last is not None and day <= last:
                    expected.append((s, day, old, new, "added", None, nc))
    got = snapshots.snapshot_restatements(table).collect()
    a, b = differences(got, expected, digits=15)
    assert not a and not b, (a, b)


def _write_array_files(root: Path, run_date: str, files: dict[str, list[dict]]):
    for symbol, elements in files.items():
        folder = root / f"date={run_date}" / f"symbol={symbol}"
        folder.mkdir(parents=True)
        (folder / "raw.json").write_text(json.dumps(elements, indent=2))


def _write_line_files(root: Path, run_date: str, files: dict[str, list[dict]]):
    for symbol, elements in files.items():
        folder = root / f"date={run_date}" / f"symbol={symbol}"
        folder.mkdir(parents=True)
        (folder / "part-0.json").write_text("".join(json.dumps(e) + "\n" for e in elements))


ELEMENTS = {
    "0700": [
        {"Date": "2024-01-02", "Open": 1.0, "High": 2.0, "Low": 0.5, "Close": 1.5, "Volume": 10, "Dividends": 0.0, "Stock Splits": 0.0},
        {"Date": "2024-01-03", "Open": 1.5, "High": 2.5, "Low": 1.0, "Close": 2.0, "Volume": 4.0},
    ],
    "M&M": [{"Date": "2023-12-29", "Open": 3.0, "High": 3.0, "Low": 3.0, "Close": 3.0, "Volume": 1}],
    "EMPTY": [],
}


def test_array_and_line_layouts_give_the_same_rows(spark, scratch):
    arrays, lines = Path(scratch) / "arrays", Path(scratch) / "lines"
    _write_array_files(arrays, "2024-02-01", ELEMENTS)
    _write_line_files(lines, "2024-02-01", ELEMENTS)
    a = bronze.read_bronze_json(spark, str(arrays), layout="array").collect()
    b = bronze.read_bronze_json(spark, str(lines), layout="lines").collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    assert len(a) == 3
    rows = {(r["symbol"], r["Date"]): r for r in a}
    assert rows[("0700", dt.date(2024, 1, 2))]["run_date"] == dt.date(2024, 2, 1)
    assert rows[("0700", dt.date(2024, 1, 3))]["Volume"] is None
    assert ("M&M", dt.date(2023, 12, 29)) in rows
    with pytest.raises(ValueError):
        bronze.read_bronze_json(spark, str(arrays), layout="guess")


def _fetched(spark, rows):
    return spark.createDataFrame(
        rows,
        "fetched_on date, ticker string, bar_time timestamp, open double, high double, low double, close double, "
        "volume bigint, dividends double, stock_splits double",
    )


def _exchanges(spark):
    return spark.createDataFrame(
        [("NX", 330), ("HK", 480)], "suffix string, utc_offset_minutes int"
    )


def test_landing_rejects_collisions_and_reruns_cleanly(spark, scratch):
    run = dt.date(2024, 2, 1)
    t = dt.datetime(2024, 1, 1, 18, 30, tzinfo=dt.timezone.utc)
    rows = [
        (run, "ABC.NX", t, 1.0, 2.0, 0.5, float("nan"), 10, 0.0, 0.0),
        (run, "ABC.BX", t, 1.0, 2.0, 0.5, 1.5, 10, 0.0, 0.0),
        (run, "0005.HK", t, 1.0, 2.0, 0.5, 1.5, None, 0.0, 0.0),
        (run, "BRK.B.NX", t, 1.0, 2.0, 0.5, 1.5, 7, 0.0, 0.0),
        (run, "ZZZ.QQ", t, 1.0, 2.0, 0.5, 1.5, 7, 0.0, 0.0),
        (dt.date(2024, 1, 31), "OLD.NX", t, 1.0, 2.0, 0.5, 1.5, 7, 0.0, 0.0),
    ]
    landed, collisions = bronze.landing_rows(_fetched(spark, rows), _exchanges(spark), run)
    assert [(r["symbol"], r["tickers"]) for r in collisions.collect()] == [("ABC", ["ABC.BX", "ABC.NX"])]
    root = str(Path(scratch) / "bronze")
    bronze.write_snapshot(landed, root, run)
    first = sorted(map(tuple, bronze.read_landed(spark, root, run).collect()))
    bronze.write_snapshot(landed, root, run)
    again = sorted(map(tuple, bronze.read_landed(spark, root, run).collect()))
    assert first == again
    assert {r[1] for r in first} == {"0005", "BRK"}
    brk = [r for r in first if r[1] == "BRK"][0]
    assert brk[2] == "2024-01-02"  # 18:30 UTC at +05:30 is the next day
    # A later landing of another symbol leaves the first ones in place.
    other = _fetched(spark, [(run, "NEW.NX", t, 1.0, 1.0, 1.0, 1.0, 1, 0.0, 0.0)])
    more, _ = bronze.landing_rows(other, _exchanges(spark), run)
    bronze.write_snapshot(more, root, run)
    assert {r["symbol"] for r in bronze.read_landed(spark, root, run).collect()} == {"0005", "BRK", "NEW"}
    parsed = bronze.read_bronze_json(spark, root).collect()
    assert {r["symbol"] for r in parsed} == {"0005", "BRK", "NEW"}
    assert all(r["Date"] == dt.date(2024, 1, 2) for r in parsed)


def test_ticker_collisions_and_listing(spark):
    u = spark.createDataFrame(
        [("ABC.NX", dt.date(2020, 1, 1), None), ("ABC.BX", dt.date(2020, 1, 1), None), (" ABC.NX", dt.date(2020, 1, 1), None),
         ("007421.NX", dt.date(2020, 1, 1), dt.date(2024, 1, 1)), ("NEW.NX", dt.date(2024, 6, 1), None)],
        "ticker string, added_on date, removed_on date",
    )
    assert [(r[0], r[1]) for r in snapshots.ticker_collisions(u).collect()] == [("ABC", ["ABC.BX", "ABC.NX"])]
    listed = {r[0] for r in snapshots.listed_symbols(u, dt.date(2024, 1, 1)).collect()}
    assert listed == {"ABC"}
    assert {r[0] for r in snapshots.listed_symbols(u, dt.date(2023, 12, 31)).collect()} == {"ABC", "007421"}


def test_projection_tagging_and_dropping_match_plain_python(spark, data_dir):
    from barlake.plans import jobs

    tables = str(data_dir / "odd")
    brute = _brute(read_table(spark, tables, "bar_snapshots"))
    fields = ("Date", "Open", "High", "Low", "Close", "Volume")
    projected = [(rd, s, p, *[v[k] for k in fields]) for rd, s, p, v in brute]
    a, b = differences(jobs.project_ohlcv(spark, tables).collect(), projected, digits=15)
    assert not a and not b, (a, b)
    complete = [
        r for r in projected if all(x is not None and not math.isnan(x) for x in r[4:8])
    ]
    a, b = differences(jobs.drop_incomplete_bars(spark, tables).collect(), complete, digits=15)
    assert not a and not b, (a, b)
    tagged = [(rd, p, v["Date"], s) for rd, s, p, v in brute]
    a, b = differences(jobs.tag_symbol(spark, tables).collect(), tagged, digits=15)
    assert not a and not b, (a, b)


def test_restatement_impact_matches_plain_python(spark, data_dir):
    table = read_table(spark, str(data_dir / "odd"), "bar_snapshots")
    per = {}
    for rd, s, _p, v in _brute(table):
        c = v["Close"]
        if v["Date"] is not None and c is not None and c == c:
            per.setdefault(s, {}).setdefault(rd, {}).setdefault(v["Date"], set()).add(c)
    runs = {}
    for r in table.select("symbol", "run_date").distinct().collect():
        runs.setdefault(r["symbol"], set()).add(r["run_date"])

    def returns(snap):
        days = sorted(d for d, cs in snap.items() if len(cs) == 1)
        closes = {d: next(iter(snap[d])) for d in days}
        out, prev = {}, None
        for d in days:
            out[d] = None if prev is None or prev == 0 else (closes[d] - prev) / prev
            prev = closes[d]
        return closes, out

    expected = []
    for s, rds in runs.items():
        order = sorted(rds)
        for old, new in zip(order, order[1:]):
            oc, orr = returns(per.get(s, {}).get(old, {}))
            nc, nr = returns(per.get(s, {}).get(new, {}))
            common = [d for d in nc if d in oc]
            changes = [abs(nr[d] - orr[d]) for d in common if nr[d] is not None and orr[d] is not None]
            expected.append((
                s, old, new,
                sum(1 for d in common if nc[d] != oc[d]),
                sum(1 for d in common if nr[d] != orr[d]),
                max(changes) if changes else None,
            ))
    from barlake.plans import jobs

    got = jobs.restatement_impact(spark, str(data_dir / "odd")).collect()
    a, b = differences(got, expected, digits=12)
    assert not a and not b, (a, b)


def test_awkward_symbols_round_trip_through_bronze_folders(spark, scratch):
    run = dt.date(2024, 2, 1)
    symbols = ["^NSEI", "M&M", "A%41", "A B", "X+Y", "0700"]
    rows = [(run, s, "2024-01-02", 1.0, 2.0, 0.5, 1.5, 10, 0.0, 0.0) for s in symbols]
    landed = spark.createDataFrame(
        rows,
        "run_date date, symbol string, Date string, Open double, High double, Low double, Close double, "
        "Volume bigint, Dividends double, Stock_Splits double",
    )
    root = str(Path(scratch) / "bronze")
    bronze.write_snapshot(landed, root, run)
    assert sorted(r["symbol"] for r in bronze.read_landed(spark, root, run).collect()) == sorted(symbols)
    assert sorted(r["symbol"] for r in bronze.read_bronze_json(spark, root).collect()) == sorted(symbols)


def test_corporate_actions_match_plain_python(spark, data_dir):
    from barlake.plans import jobs

    table = read_table(spark, str(data_dir / "odd"), "bar_snapshots")

    def nonzero(x):
        return x is not None and x == x and x != 0

    expected = {
        (s, rd, v["Date"], v["Dividends"], v["Stock_Splits"])
        for rd, s, _p, v in _brute(table)
        if v["Date"] is not None and (nonzero(v["Dividends"]) or nonzero(v["Stock_Splits"]))
    }
    got = jobs.corporate_actions(spark, str(data_dir / "odd")).collect()
    assert len(got) == len(expected) > 0
    a, b = differences(got, list(expected), digits=15)
    assert not a and not b, (a, b)


def test_quoted_numbers_are_no_close_in_restatements(spark):
    from barlake.operators.snapshots import snapshot_restatements

    # Made-up elements whose closes are text.
    rows = [
        (dt.date(2024, 2, run), "A", i, f'{{"Date": "2024-01-0{i + 1}", "Close": {close}}}')
        for run, closes in ((1, ("1.0", "2.0")), (2, ('"Infinity"', "2.5")), (3, ("1.5", "2.5")))
        for i, close in enumerate(closes)
    ]
    snaps = spark.createDataFrame(rows, "run_date date, symbol string, pos int, payload string")
    got = {(r.Date.day, r.new_run_date.day, r.kind, r.old_close, r.new_close) for r in snapshot_restatements(snaps).collect()}
    assert got == {(2, 2, "restated", 2.0, 2.5), (1, 3, "added", None, 1.5)}
