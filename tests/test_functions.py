from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.functions import calendar, formatting, prices, symbols


def test_round_price_is_half_up_on_shortest_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (0.004,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(prices.round_price("x")).collect()]
    assert got[:4] == [1.01, 2.68, -1.01, 0.0]
    assert got[4] != got[4]
    assert got[5] is None


def test_returns_guard_zero_and_non_positive(spark):
    df = spark.createDataFrame([(11.0, 10.0), (5.0, 0.0), (0.0, 10.0), (-1.0, 10.0), (1.0, None)], "c double, p double")
    rows = df.select(prices.simple_return("c", "p"), prices.log_return("c", "p")).collect()
    assert rows[0][0] == pytest.approx(0.1) and rows[0][1] == pytest.approx(0.0953101798)
    assert rows[1] == (None, None)
    assert rows[2][0] == -1.0 and rows[2][1] is None
    assert rows[3][1] is None
    assert rows[4] == (None, None)


def test_ticker_symbol_uses_literal_dot(spark):
    df = spark.createDataFrame([(" M&M.NS",), ("^NSEI",), ("BRK.B.US",), ("0700.HK ",), ("abc.nx",)], "t string")
    got = [r[0] for r in df.select(symbols.ticker_symbol("t")).collect()]
    assert got == ["M&M", "^NSEI", "BRK", "0700", "abc"]
    suffix = [r[0] for r in df.select(symbols.ticker_suffix(F.trim("t"))).collect()]
    assert suffix == ["NS", "^NSEI", "US", "HK", "nx"]


def test_typed_symbol_normalizes_what_users_type(spark):
    df = spark.createDataFrame([("  abcde.nx ",), ("",), ("   ",), (None,), ("Qq",)], "s string")
    assert [r[0] for r in df.select(symbols.typed_symbol("s")).collect()] == ["ABCDE", None, None, None, "QQ"]


@pytest.mark.parametrize(
    "day,horizon,expected",
    [
        ("2024-03-31", "1m", "2024-02-29"),
        ("2024-04-30", "1m", "2024-03-30"),
        ("2024-02-29", "1y", "2023-02-28"),
        ("2024-03-31", "1w", "2024-03-24"),
        ("2024-03-31", "5y", "2019-03-31"),
    ],
)
def test_horizon_cutoff_clamps_month_ends(spark, day, horizon, expected):
    df = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date")
    assert df.select(calendar.horizon_cutoff("d", horizon)).first()[0] == dt.date.fromisoformat(expected)
    assert calendar.python_period_start(horizon, dt.date.fromisoformat(day)) == dt.date.fromisoformat(expected)


def test_period_start_labels(spark):
    df = spark.createDataFrame([(" 1W ",), ("max",), (None,), ("",), ("2y",), ("ytd",)], "p string")
    lab = calendar.normalize_period("p")
    rows = df.select(lab, calendar.period_start(lab, F.lit(dt.date(2024, 3, 31)))).collect()
    assert rows[0] == ("1w", dt.date(2024, 3, 24))
    assert rows[1] == ("max", dt.date(2000, 1, 1))
    assert rows[2] == ("1m", dt.date(2024, 2, 29)) and rows[3] == ("1m", dt.date(2024, 2, 29))
    assert rows[4][1] is None and rows[5][1] is None
    with pytest.raises(ValueError):
        calendar.python_period_start("2y", dt.date(2024, 1, 1))


def test_dates_do_not_depend_on_session_time_zone(spark):
    ts = dt.datetime(2024, 1, 1, 18, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, 330), (ts, 0), (ts, -600)], "t timestamp, o int")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(calendar.local_date("t", "o")).collect()]
            assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 1), dt.date(2024, 1, 1)]
            hour = df.select(F.unix_seconds(calendar.utc_hour("t"))).first()[0]
            assert hour == int(dt.datetime(2024, 1, 1, 18, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_money_and_percent_text(spark):
    df = spark.createDataFrame([(1234.5,), (2.675,), (-20.0,), (None,), (float("nan"),), (0.1 * 3,)], "x double")
    rows = df.select(formatting.money_text("x"), formatting.percent_text("x")).collect()
    assert rows[0] == ("₹1234.50", "1234.50%")
    assert rows[1][0] == "₹2.68"
    assert rows[2] == ("₹-20.00", "-20.00%")
    assert rows[3] == (None, None)
    assert rows[4] == (None, None)
    assert rows[5][0] == "₹0.30"


def test_python_and_spark_horizons_agree_on_many_dates(spark):
    first = dt.date(1999, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(0, 365 * 10, 3)]
    days += [dt.date(y, m, 1) - dt.timedelta(days=1) for y in range(2000, 2031) for m in range(1, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = [calendar.horizon_cutoff("d", h).alias(h) for h in calendar.HORIZONS]
    for row in df.select("d", *cols).collect():
        for h in calendar.HORIZONS:
            assert row[h] == calendar.python_period_start(h, row["d"]), (row["d"], h)
