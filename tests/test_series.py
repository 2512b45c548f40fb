"""Chunked sequential operators against brute-force versions on made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from helpers import ts

from gridstack.operators import series as ser

SCHEMA = "country_code string, ts timestamp, v double"


def _random_series(seed: int, zones=("A", "B_1", "C"), n=300):
    rnd = random.Random(seed)
    rows = []
    for z in zones:
        t = ts("2024-01-01 00:00")
        for _ in range(n):
            # Irregular steps, some crossing midnight and some multi-day gaps.
            t += dt.timedelta(minutes=rnd.choice([15, 15, 15, 30, 60, 45, 60 * 26]))
            rows.append((z, t, round(rnd.uniform(-50, 500), 3)))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_with_previous_matches_a_whole_series_scan(spark, seed):
    rows = _random_series(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["country_code"], r["ts"]): (r["prev_ts"], r["prev_v"]) for r in ser.with_previous(df, ["country_code"], carry=["v"]).collect()}
    expect = {}
    for z in {r[0] for r in rows}:
        zr = sorted(r for r in rows if r[0] == z)
        prev = (None, None)
        for r in zr:
            expect[(z, r[1])] = prev
            prev = (r[1], r[2])
    assert got == expect


def test_exponential_smoothing_matches_recurrence(spark):
    rows = _random_series(3, n=400)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r["country_code"], r["ts"]): r["smoothed"] for r in ser.exponential_smoothing(df, "v", 0.1).collect()}
    for z in {r[0] for r in rows}:
        s = None
        for r in sorted(r for r in rows if r[0] == z):
            s = r[2] if s is None else 0.1 * r[2] + 0.9 * s
            assert math.isclose(got[(z, r[1])], s, rel_tol=1e-9, abs_tol=1e-7)


def test_top_n_per_key_matches_full_sort(spark):
    rows = _random_series(4, n=500)
    rows += [("A", ts("2030-01-01 00:00"), 10_000.0), ("A", ts("2030-01-02 00:00"), 10_000.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    from pyspark.sql import functions as F

    got = ser.top_n_per_key(df, ["country_code"], [F.col("v").desc(), F.col("ts").asc()], 10).collect()
    for z in {r[0] for r in rows}:
        expect = sorted((r for r in rows if r[0] == z), key=lambda r: (-r[2], r[1]))[:10]
        mine = sorted((r for r in got if r["country_code"] == z), key=lambda r: r["rank"])
        assert [(r["ts"], r["v"]) for r in mine] == [(r[1], r[2]) for r in expect]
        assert [r["rank"] for r in mine] == list(range(1, 11))


def test_series_takes_largest_non_null_and_drops_null_ts(spark):
    df = spark.createDataFrame(
        [("A", ts("2024-01-01 00:00"), 1.0), ("A", ts("2024-01-01 00:00"), 3.0), ("A", ts("2024-01-01 00:15"), None), ("A", None, 9.0)],
        SCHEMA,
    )
    assert [(r["ts"], r["v"]) for r in ser.series(df, "v").collect()] == [(ts("2024-01-01 00:00"), 3.0)]


def test_smoothing_follows_the_recurrence_with_many_readings_a_day(spark):
    rows = spark.range(10_000).selectExpr(
        "'AA' AS country_code", "timestamp_seconds(1704067200 + id * 9) AS ts", "CAST(1000 + id % 97 AS double) AS v"
    )
    got = [r["smoothed"] for r in ser.exponential_smoothing(rows, "v", 0.1).orderBy("ts").collect()]
    want, last = [], 1000.0
    for i in range(10_000):
        last = 0.1 * (1000 + i % 97) + 0.9 * last
        want.append(last)
    assert got == pytest.approx(want, rel=1e-9)
