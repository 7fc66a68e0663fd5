"""Correlated symbols, price outliers and dashboard use on small made-up data."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from math import log, sqrt
from statistics import correlation, median

import pytest
from pyspark.sql import functions as F

from barlake.operators import correlation as peers
from barlake.operators.correlation import correlated_symbols
from barlake.operators.reach import reach_in_range, session_sketches
from barlake.operators.rolling import ewma_volatility
from barlake.operators.suggestions import symbol_suggestions
from barlake.operators.usage import listing_at_request, usage_cube
from sample_bars import SILVER_DDL, bars_from_closes, consecutive, d


def _plain_peers(series, n, least_days):
    """``series``: symbol to {day: return}."""
    found = {}
    for a, x in series.items():
        scores = []
        for b, y in series.items():
            days = sorted(set(x) & set(y))
            p, q = [x[t] for t in days], [y[t] for t in days]
            if a != b and len(days) >= least_days and len(set(p)) > 1 and len(set(q)) > 1:
                scores.append((-round(correlation(p, q), 6) + 0.0, b.encode(), len(days)))
        found[a] = [(b.decode(), -r, days) for r, b, days in sorted(scores)[:n]]
    return {a: best for a, best in found.items() if best}


@pytest.mark.parametrize("block", [1000, 7])
def test_peers_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(peers, "BLOCK", block)
    rng = random.Random(1)
    first, rows, series = d("2024-01-01"), [], {}
    market = [rng.gauss(0, 0.01) for _ in range(80)]
    for i in range(30):
        # Flat, doubling and repeated histories, a short one, and one wild print.
        symbol, close, changes = f"{'sS'[i % 2]}{i}", 8.0, {}
        for t in range(80):
            if i > 4 and rng.random() < 0.3 or i == 4 and t > 15:
                continue
            before = close
            close = 8.0 if i == 0 else close * 2 if i == 1 else close * (1 + market[t] * (i % 3) + (rng.gauss(0, 0.01) if i > 3 else 0))
            if i == 9 and t == 40:
                close *= 1e6
            changes[t] = (close - before) / before
            rows.append((first + dt.timedelta(days=t), close, close, close, close, 1, symbol))
        # The first bar has no return.
        series[symbol] = dict(list(changes.items())[1:])
    got = correlated_symbols(spark.createDataFrame(rows, SILVER_DDL), first + dt.timedelta(days=79), least_days=20)
    found = {}
    for r in got.orderBy("Symbol", "rank").collect():
        found.setdefault(r.Symbol, []).append((r.Peer, pytest.approx(r.Correlation, abs=2e-6), r.Days))
    expected = _plain_peers(series, 5, 20)
    assert expected.keys() == found.keys() and len(expected) == 26
    assert all([p[0::2] for p in found[s]] == [p[0::2] for p in expected[s]] for s in expected)
    assert found == expected


def test_no_peers_without_returns(spark):
    assert correlated_symbols(bars_from_closes(spark, "A", [("2024-01-02", 1.0)]), d("2024-02-01")).count() == 0


def _plain_outliers(closes, scale=0):
    exact = [Decimal(repr(c)).scaleb(scale) for c in closes]
    found = []
    for i in range(5, len(exact) - 5):
        near = exact[i - 5 : i + 6]
        middle = median(near)
        deviation = median([abs(c - middle) for c in near])
        if abs(exact[i] - middle) > max(8 * deviation, middle / 20):
            found.append((i, float(middle), float(deviation)))
    return found


LISTINGS = [
    ("MOVED.NX", "NX", "2024-01-01", "2024-02-01"), (" MOVED.BX", "BX", "2024-02-01", None),
    ("TWICE.NX", "NX", "2024-01-01", None), ("TWICE.BX", "BX", "2024-01-15", "2024-01-20"), ("TWICE.NX", "NX", "2024-01-01", None),
]
REQUESTS = [
    (1, "2024-01-31", 7, " moved.nx", "1M"), (2, "2024-02-01", 7, "MOVED", None), (3, "2024-01-15", 8, "twice", "1m"),
    (4, "2024-01-20", 8, "TWICE", "ytd"), (5, "2023-12-31", 8, "TWICE", ""), (6, "2024-01-20", 9, None, "1m"), (6, "2024-01-20", 9, None, "1m"),
]


@pytest.fixture(scope="module")
def dashboard(spark):
    listings = [(t, s, d(a), r and d(r)) for t, s, a, r in LISTINGS]
    requests = [(i, dt.datetime.fromisoformat(f"{day}T12:00:00+00:00"), session, s, p) for i, day, session, s, p in REQUESTS]
    universe = spark.createDataFrame(listings, "ticker string, suffix string, added_on date, removed_on date")
    return spark.createDataFrame(requests, "request_id bigint, requested_at timestamp, session_id bigint, symbol string, period string"), universe


def test_requests_find_the_listing_of_their_day(dashboard):
    got = {r.request_id: r.suffix for r in listing_at_request(*dashboard, rows_per_task=1).collect()}
    assert got == {1: "NX", 2: "BX", 3: None, 4: "NX", 5: None, 6: None}


def test_subtotals_equal_separate_counts(dashboard):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in usage_cube(*dashboard).collect()}
    rows = listing_at_request(*dashboard).collect()
    expected = {}
    for level in range(8):
        for r in rows:
            key = (level, *[None if level & bit else r[c] for c, bit in (("suffix", 4), ("period", 2), ("day", 1))])
            expected.setdefault(key, []).append(r.session_id)
    assert got == {k: (len(s), len(set(s))) for k, s in expected.items()}


@pytest.mark.parametrize("decay", [0.94, 0.5, 0.999])
def test_ewma_equals_a_plain_loop_over_a_long_history(spark, decay):
    rng = random.Random(5)
    closes = [100.0]
    for i in range(10_000):
        closes.append(closes[-1] * (1 + rng.gauss(0, 0.01)) if i % 997 else 0.0 if i % 2 else 100.0)
    closes = [c or (0.0 if i % 3 else 50.0) for i, c in enumerate(closes)]
    expected, variance = [], None
    for before, close in zip(closes, closes[1:]):
        if before > 0 and close > 0:
            r = log(close / before) ** 2
            variance = r if variance is None else decay * variance + (1 - decay) * r
        expected.append(variance and sqrt(252 * variance))
    got = ewma_volatility(bars_from_closes(spark, "A", consecutive("1990-01-01", closes)), decay).orderBy("Date").collect()
    assert [r.Volatility for r in got] == pytest.approx(expected, rel=1e-9)


def test_suggestions_equal_edit_distance_over_all_pairs(spark):
    rng = random.Random(6)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    known = sorted({"".join(rng.choices("ABC", k=rng.randint(1, 6))) for _ in range(40)} | {"É&1"})
    typed = ["".join(rng.choices("abcd", k=rng.randint(1, 8))) for _ in range(60)] + ["é&", "a" * 5000, "", None]
    requests = spark.createDataFrame(list(enumerate(typed)) * 2, "request_id bigint, symbol string")
    got = {}
    for r in symbol_suggestions(requests, spark.createDataFrame([(k,) for k in known * 2], "Symbol string")).orderBy("Typed", "rank").collect():
        got.setdefault((r.Typed, r.requests), []).append((r.edits, r.Symbol))
    expected = {}
    for text in {t.upper() for t in typed if t} - set(known):
        near = sorted((distance(text, k), k) for k in known if abs(len(k) - len(text)) < 3)
        expected[text, sum(t is not None and t.upper() == text for t in typed)] = [n for n in near if n[0] <= 2][:3]
    assert got == {k: near for k, near in expected.items() if near}


def test_sketches_count_any_range_of_days(spark):
    start = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    log = spark.range(60_000).select(
        (F.lit(start) + F.make_interval(days=(F.col("id") % 30).cast("int"))).alias("requested_at"),
        F.pmod(F.xxhash64("id"), F.lit(9000)).alias("session_id"),
        F.when(F.col("id") % 10 == 0, " few ").otherwise("many.nx").alias("symbol"),
    )
    sketches = session_sketches(log).cache()
    for first, last in ((1, 30), (5, 5), (10, 20)):
        days = log.where(F.dayofmonth("requested_at").between(first, last))
        exact = {r.s: r.n for r in days.groupBy(F.upper(F.substring_index(F.trim("symbol"), ".", 1)).alias("s")).agg(F.count_distinct("session_id").alias("n")).collect()}
        got = {r.Symbol: r.sessions for r in reach_in_range(sketches, dt.date(2024, 1, first), dt.date(2024, 1, last)).collect()}
        assert got == {s: pytest.approx(n, rel=0.05) for s, n in exact.items()}
