"""Streaming jobs on small arrivals built by the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from barlake.streaming import requests as counting
from barlake.streaming import snapshots as pickup
from barlake.streaming import visits

SNAP = "run_date date, symbol string, pos int, payload string"
GOOD = '{"Date": "%s", "Open": 1.0, "High": 2.0, "Low": 0.5, "Close": %s, "Volume": 10}'
BAD = '{"Date": "%s", "Open": null, "High": 2.0, "Low": 0.5, "Close": 1.0, "Volume": 10}'


def _run(spark, root):
    pickup.start_snapshot_pickup(spark, f"{root}/landing", f"{root}/silver", f"{root}/checkpoint").awaitTermination()


def test_newer_snapshot_replaces_and_empty_snapshot_retires(spark, scratch):
    first = [
        (dt.date(2024, 1, 10), "A", 0, GOOD % ("2024-01-02", "1.5")),
        (dt.date(2024, 1, 10), "A", 1, GOOD % ("2024-01-03", "1.6")),
        (dt.date(2024, 1, 10), "B", 0, GOOD % ("2024-01-02", "7.0")),
        (dt.date(2024, 1, 10), "C", 0, GOOD % ("2024-01-02", "3.0")),
    ]
    spark.createDataFrame(first, SNAP).write.parquet(f"{scratch}/landing/wave_0")
    _run(spark, scratch)
    second = [
        (dt.date(2024, 1, 11), "A", 0, GOOD % ("2024-01-02", "1.4")),
        (dt.date(2024, 1, 11), "C", 0, BAD % "2024-01-02"),
    ]
    spark.createDataFrame(second, SNAP).write.parquet(f"{scratch}/landing/wave_1")
    _run(spark, scratch)
    _run(spark, scratch)  # a restart with nothing new changes nothing
    got = Counter((r["Symbol"], r["Date"], r["Close"]) for r in pickup.read_silver(spark, f"{scratch}/silver").collect())
    assert got == Counter({("A", dt.date(2024, 1, 2), 1.4): 1, ("B", dt.date(2024, 1, 2), 7.0): 1})


def test_request_counts_drop_copies_and_count_late_requests(spark, scratch):
    # Made-up request log rows for the test.
    t = dt.datetime(2024, 1, 1, 10, 15, tzinfo=dt.timezone.utc)
    rows = [
        (1, t, t, 100, " abc.nx", "1m"),
        (1, t, t, 100, " abc.nx", "1m"),
        (2, t, t + dt.timedelta(days=2), 101, "ABC", "max"),
        (3, t, t, 100, "", "1w"),
    ]
    schema = "request_id bigint, requested_at timestamp, received_at timestamp, session_id bigint, symbol string, period string"
    spark.createDataFrame(rows[:3], schema).write.parquet(f"{scratch}/log/wave_0")
    counting.start_request_counts(spark, f"{scratch}/log", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    spark.createDataFrame(rows[3:], schema).write.parquet(f"{scratch}/log/wave_1")
    counting.start_request_counts(spark, f"{scratch}/log", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    got = [tuple(r) for r in counting.request_counts(spark, f"{scratch}/store").collect()]
    assert got == [("ABC", dt.datetime(2024, 1, 1, 10, 0), 2, 2)]


def test_reading_before_any_batch_gives_empty_tables(spark, scratch):
    assert pickup.read_silver(spark, f"{scratch}/none").count() == 0
    assert counting.request_counts(spark, f"{scratch}/none").columns == ["Symbol", "hour", "requests", "sessions"]


def test_snapshot_split_over_batches_keeps_every_element(spark, scratch):
    day = dt.date(2024, 1, 10)
    for i in range(2):
        rows = [(day, "A", i, GOOD % (f"2024-01-0{i + 2}", "1.5"))]
        spark.createDataFrame(rows, SNAP).write.parquet(f"{scratch}/landing/part_{i}")
        _run(spark, scratch)
    silver = f"{scratch}/silver"
    assert sorted(r["Date"].day for r in pickup.read_silver(spark, silver).collect()) == [2, 3]
    # A batch that is replayed after a failure adds nothing.
    pickup.apply_batch(spark.createDataFrame(rows, SNAP), silver, 1)
    assert pickup.read_silver(spark, silver).count() == 2
    pickup.compact_silver(spark, silver, f"{scratch}/compacted")
    assert pickup.read_silver(spark, f"{scratch}/compacted").count() == 2


def test_catching_up_stores_only_each_symbols_newest_snapshot(spark, scratch):
    days = [dt.date(2024, 1, d) for d in (10, 11, 12)]
    rows = [(day, "A", i, GOOD % ("2024-01-02", f"1.{i}")) for i, day in enumerate(days)]
    rows += [(days[0], "B", 0, GOOD % ("2024-01-02", "7.0"))] * 2  # repeated elements stay
    rows += [(days[0], "C", 0, GOOD % ("2024-01-02", "3.0")), (days[1], "C", 0, BAD % "2024-01-02")]
    rows += [(days[2], None, 0, GOOD % ("2024-01-02", "4.0")), (None, "A", 0, GOOD % ("2024-01-02", "5.0")), (days[2], "A", 1, None)]
    spark.createDataFrame(rows, SNAP).write.parquet(f"{scratch}/landing/all")
    _run(spark, scratch)
    silver = f"{scratch}/silver"
    expected = Counter({("A", 1.2): 1, ("B", 7.0): 2})
    assert Counter((r["Symbol"], r["Close"]) for r in pickup.read_silver(spark, silver).collect()) == expected
    assert Counter((r["Symbol"], r["Close"]) for r in spark.read.parquet(silver).collect()) == expected


def test_a_log_file_hours_behind_is_counted(spark, scratch):
    # Made-up request log rows for the test.
    t = dt.datetime(2024, 1, 1, 10, 15, tzinfo=dt.timezone.utc)
    early, late = t - dt.timedelta(hours=4), t
    for i, (request, received) in enumerate([(1, late), (2, early), (1, late)]):
        rows = [(request, t, received, 100, "ABC", "1m")]
        spark.createDataFrame(rows, counting.REQUEST_SCHEMA).write.parquet(f"{scratch}/log/file_{i}")
        counting.start_request_counts(spark, f"{scratch}/log", f"{scratch}/store", f"{scratch}/ck").awaitTermination()
    expected = [("ABC", dt.datetime(2024, 1, 1, 10, 0), 2, 1)]
    assert [tuple(r) for r in counting.request_counts(spark, f"{scratch}/store").collect()] == expected
    counting.compact_requests(spark, f"{scratch}/store", f"{scratch}/compacted")
    assert [tuple(r) for r in counting.request_counts(spark, f"{scratch}/compacted").collect()] == expected


def test_visits_equal_a_plain_loop_in_any_order_of_arrival(spark, scratch):
    rng = random.Random(4)
    start, gap = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.timedelta(hours=12)
    log = [(i, start + dt.timedelta(minutes=rng.randint(0, 20_000)), start, i % 5, rng.choice([" abc.nx", "ABC", "def", "", None]), "1m") for i in range(300)]
    # Exactly one gap apart, and a microsecond less.
    log += [(1000 + i, start + i * gap, start, 9, "abc", None) for i in range(3)]
    log += [(2000, start, start, 8, "abc", None), (2001, start + gap - dt.timedelta(microseconds=1), start, 8, "def", None)]
    expected = []
    for session in {r[3] for r in log}:
        last = None
        for _, at, _, _, symbol, _ in sorted((r for r in log if r[3] == session), key=lambda r: r[1]):
            if last is None or at - last >= gap:
                expected.append([session, at, at, 0, set()])
            last = expected[-1][2] = at
            expected[-1][3] += 1
            expected[-1][4] |= {symbol.strip().split(".")[0].upper()} if symbol else set()
    expected = sorted((s, a.timestamp(), b.timestamp(), n, len(symbols)) for s, a, b, n, symbols in expected)
    rng.shuffle(log)
    schema = "request_id bigint, requested_at timestamp, received_at timestamp, session_id bigint, symbol string, period string"
    for i in range(3):
        # Every wave brings some requests again; the last start finds nothing new.
        spark.createDataFrame(log[i * 100 : i * 100 + 120], schema).write.parquet(f"{scratch}/log/{i}")
        for _ in range(1 + (i == 2)):
            visits.start_visits(spark, f"{scratch}/log", f"{scratch}/store", f"{scratch}/checkpoint").awaitTermination()
    got = visits.stored_visits(spark, f"{scratch}/store", gap).select(
        "session_id", F.unix_micros("started_at") / 1e6, F.unix_micros("ended_at") / 1e6, "requests", "symbols"
    )
    assert sorted(map(tuple, got.collect())) == expected
