"""Dashboard reads and market statistics."""

from __future__ import annotations

import bisect
import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.functions.calendar import python_period_start
from barlake.functions.symbols import typed_symbol
from barlake.operators import bars, market, returns, rolling, serving, summary
from barlake.sources.tables import read_table
from sample_bars import bars_from_closes, consecutive


def _ramp(spark):
    return bars_from_closes(spark, "RAMP", consecutive("2024-01-01", [float(i) for i in range(1, 41)]))


@pytest.mark.parametrize("period", ["1w", "1m", "3m", "6m", "1y", "5y", "max"])
def test_price_history_periods(spark, period):
    b = _ramp(spark)
    as_of = dt.date(2024, 2, 9)
    got = serving.price_history(b, "RAMP", period, as_of).collect()
    start = python_period_start(period, as_of)
    dates = [r["Date"] for r in got]
    assert dates == sorted(dates)
    assert dates == [d for d in (dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(40)) if d >= start]
    full = {r["Date"]: r for r in rolling.moving_averages(b).collect()}
    assert all(r["Moving_Average_21"] == full[r["Date"]]["Moving_Average_21"] for r in got)


def test_price_history_rejects_unknown_period(spark):
    with pytest.raises(ValueError):
        serving.price_history(_ramp(spark), "RAMP", "2y", dt.date(2024, 2, 9))


def test_lookup_of_unknown_symbol_is_empty(spark):
    s = summary.ohlcv_summary(_ramp(spark))
    assert serving.summary_lookup(s, "RAMP").count() == 1
    assert serving.summary_lookup(s, "ramp").count() == 0


def test_order_by_date_returns_ascending_dates(spark, data_dir):
    silver = read_table(spark, str(data_dir / "odd"), "daily_bars")
    sym = serving.smallest_symbol(silver)
    dates = [r["Date"] for r in serving.order_by_date(silver, sym).collect()]
    assert dates == sorted(dates) and len(dates) == len(set(dates)) > 0


def test_asof_prices_match_brute_force(spark, data_dir):
    tables = str(data_dir / "odd")
    silver = read_table(spark, tables, "daily_bars")
    requests = read_table(spark, tables, "chart_requests")
    per = defaultdict(list)
    for r in bars.unique_bars(silver).collect():
        per[r["Symbol"]].append((r["Date"], r["Close"]))
    for v in per.values():
        v.sort()
    norm = requests.select("request_id", typed_symbol("symbol").alias("s"), F.unix_seconds("requested_at").alias("t")).distinct()
    expected = {}
    for r in norm.collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r["t"] // 86400)
        series = per.get(r["s"], [])
        i = bisect.bisect_right(series, (day, float("inf")))
        expected[r["request_id"]] = (r["s"], *(series[i - 1] if i else (None, None)))
    got = {r["request_id"]: (r["Symbol"], r["Date"], r["Close"]) for r in serving.asof_prices(requests, silver).collect()}
    assert got == expected


def test_approx_session_reach_within_five_percent(spark, data_dir):
    requests = read_table(spark, str(data_dir / "sf0.1"), "chart_requests")
    exact = {
        r[0]: r[1]
        for r in requests.select(typed_symbol("symbol").alias("s"), "session_id")
        .where("s IS NOT NULL")
        .groupBy("s")
        .agg(F.count_distinct("session_id"))
        .collect()
    }
    got = {r[0]: r[1] for r in market.approx_session_reach(requests).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_return_quantiles_are_within_rank_tolerance(spark, data_dir):
    silver = read_table(spark, str(data_dir / "sf0.01"), "daily_bars")
    per_day = defaultdict(list)
    for r in returns.simple_returns(silver).where("Daily_Return IS NOT NULL").collect():
        per_day[r["Date"]].append(r["Daily_Return"])
    got = {r["Date"]: r for r in market.approx_return_quantiles(silver).collect()}
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row["n"] == n
        slack = max(1, 0.01 * n)
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            v = row[name]
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            target = q * n
            assert lo - slack <= target <= hi + 1 + slack


def test_quote_card_recovers_previous_close(spark):
    b = bars_from_closes(spark, "Z", consecutive("2024-01-01", [10.0, 0.0]))
    b = b.unionByName(bars_from_closes(spark, "R", consecutive("2024-01-01", [8.0, 10.0])))
    cards = {r["Symbol"]: r for r in serving.quote_card(summary.ohlcv_summary(b)).collect()}
    assert cards["R"]["Previous_Close"] == pytest.approx(8.0) and cards["R"]["Change_Pct"] == pytest.approx(25.0)
    assert cards["Z"]["Previous_Close"] is None and cards["Z"]["Change_Pct"] == -100.0
    text = {r["Symbol"]: r for r in serving.format_quote(serving.quote_card(summary.ohlcv_summary(b))).collect()}
    assert text["R"]["Price_Text"] == "₹10.00" and text["R"]["Change_Text"] == "25.00%"
    assert text["Z"]["Previous_Close_Text"] is None


def test_stale_symbols(spark):
    b = _ramp(spark)
    assert serving.stale_symbols(b, dt.date(2024, 2, 16)).count() == 0
    row = serving.stale_symbols(b, dt.date(2024, 2, 17)).first()
    assert row["days_behind"] == 8


def test_salted_request_joins_give_the_same_rows(spark, data_dir):
    from collections import Counter

    from barlake.operators import skew

    tables = str(data_dir / "odd")
    silver = read_table(spark, tables, "daily_bars")
    requests = read_table(spark, tables, "chart_requests")
    assert skew.hot_keys(serving.unique_requests(requests).select(typed_symbol("symbol").alias("Symbol")), ["Symbol"], 5).count() > 0
    s = summary.ohlcv_summary(silver)
    for plain, salted in (
        (serving.price_history_for_requests(requests, silver), serving.price_history_for_requests(requests, silver, rows_per_task=5)),
        (serving.summary_for_requests(requests, s), serving.summary_for_requests(requests, s, rows_per_task=3)),
        (serving.asof_prices(requests, silver), serving.asof_prices(requests, silver, rows_per_task=2)),
    ):
        assert salted.columns == plain.columns
        assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_chart_series_of_odd_requests_and_bars(spark):
    at = dt.datetime(2024, 1, 10, 12, tzinfo=dt.timezone.utc)
    # Made-up request log rows for the test.
    log = [(1, " ramp.nx", "1w"), (1, " ramp.nx", "1w"), (2, "RAMP", None), (3, None, "max"), (4, "RAMP", "2y"), (5, "none", "1w"), (6, "", "1w")]
    requests = spark.createDataFrame([(i, at, s, p) for i, s, p in log], "request_id bigint, requested_at timestamp, symbol string, period string")
    good = _ramp(spark)
    twice = bars_from_closes(spark, "RAMP", [("2024-02-20", 1.0), ("2024-02-20", 2.0)])
    undated = bars_from_closes(spark, "RAMP", [("2024-02-21", 9.0)]).withColumn("Date", F.lit(None).cast("date"))
    silver = good.unionByName(good).unionByName(twice).unionByName(undated)
    averages = [tuple(r) for r in rolling.moving_averages(good).collect()]
    starts = {1: dt.date(2024, 1, 3), 2: dt.date(2023, 12, 10)}
    expected = sorted((i, *r) for i, start in starts.items() for r in averages if r[1] >= start)
    for rows_per_task in (1, 10_000):
        got = serving.price_history_for_requests(requests, silver, rows_per_task)
        assert sorted(map(tuple, got.collect())) == expected


def test_chart_averages_and_join_share_one_shuffle(spark, data_dir):
    tables = str(data_dir / "odd")
    series = serving.price_history_for_requests(read_table(spark, tables, "chart_requests"), read_table(spark, tables, "daily_bars"))
    plan = series._jdf.queryExecution().executedPlan().toString()
    below_averages = plan[plan.index("Window [") :]
    nearest = below_averages[below_averages.index("Exchange ") :]
    assert re.match(r"Exchange hashpartitioning\(Symbol#\d+, _salt#\d+", nearest), plan


def test_missing_sessions_equals_a_plain_search(spark, data_dir):
    from collections import defaultdict

    from barlake.operators import sessions
    from barlake.operators.bars import unique_bars

    tables = str(data_dir / "odd")
    silver = read_table(spark, tables, "daily_bars")
    universe = read_table(spark, tables, "universe")
    exchange = {r.Symbol: r.suffix for r in sessions.symbol_exchanges(universe).collect()}
    dates, traded = defaultdict(set), defaultdict(set)
    for r in unique_bars(silver).collect():
        if r.Symbol in exchange:
            dates[r.Symbol].add(r.Date)
            traded[exchange[r.Symbol]].add(r.Date)
    expected = {
        (s, exchange[s], d) for s, own in dates.items() for d in traded[exchange[s]] - own if min(own) < d < max(own)
    }
    rows = [tuple(r) for r in sessions.missing_sessions(silver, universe).collect()]
    assert len(rows) == len(expected) > 0 and set(rows) == expected
