"""Load analytics on made-up landed rows: outliers, anomalies, gap filling."""

from __future__ import annotations

import datetime as dt
import os
import statistics

from helpers import bag, ts

from gridstack.plans import load_analytics as la


def _landed_dir(spark, scratch, rows):
    """Write rows (zone, ts, value) as the actual_load table of a data folder."""
    df = spark.createDataFrame(
        [(t, z, v, t.year, t.month, t.day) for z, t, v in rows],
        "ts timestamp, country_code string, actual_load double, year int, month int, day int",
    )
    df.coalesce(1).write.parquet(os.path.join(scratch, "actual_load.parquet"))
    return scratch


def _python_trim(values, sigmas=4.0):
    kept = list(values)
    removed = {}
    rnd = 0
    while len(kept) >= 3:
        rnd += 1
        m = statistics.fmean(v for _, v in kept)
        s = statistics.pstdev(v for _, v in kept)
        out = [(t, v) for t, v in kept if abs(v - m) > sigmas * s]
        if not out:
            break
        for t, _ in out:
            removed[t] = rnd
        kept = [(t, v) for t, v in kept if abs(v - m) <= sigmas * s]
    return removed


def test_iterative_outlier_removal_matches_python_loop(spark, scratch):
    base = ts("2024-01-01 00:00")
    rows = [("A", base + dt.timedelta(hours=i), 100.0 + (i % 7)) for i in range(400)]
    rows += [("A", base + dt.timedelta(hours=500), 100_000.0), ("A", base + dt.timedelta(hours=501), 400.0)]
    rows += [("B", base + dt.timedelta(hours=i), 50.0) for i in range(10)]
    d = _landed_dir(spark, scratch, rows)
    got = {(r["country_code"], r["ts"]): r["round"] for r in la.iterative_outlier_removal(spark, d).collect()}
    expect = {("A", t): r for t, r in _python_trim([(t, v) for z, t, v in rows if z == "A"]).items()}
    assert got == expect
    assert set(got.values()) == {1, 2}


def test_anomaly_flags_far_values_only(spark, scratch):
    base = ts("2024-01-01 00:00")  # a Monday
    rows = [("A", base + dt.timedelta(days=7 * w), 100.0 + w % 3) for w in range(30)]
    rows.append(("A", base + dt.timedelta(days=7 * 30), 10_000.0))
    got = la.load_anomaly_zscore(spark, _landed_dir(spark, scratch, rows)).collect()
    assert [(r["ts"], r["hour_of_week"]) for r in got] == [(base + dt.timedelta(days=210), 0)]


def test_gap_fill_interpolates_short_gaps_only(spark, scratch):
    base = ts("2024-01-01 00:00")
    rows = [("A", base + dt.timedelta(minutes=15 * i), 10.0) for i in range(8)]
    rows.append(("A", base + dt.timedelta(minutes=15 * 11), 40.0))  # three missing slots
    rows.append(("A", base + dt.timedelta(hours=20), 0.0))  # gap above six hours
    got = la.gap_fill_interpolation(spark, _landed_dir(spark, scratch, rows)).where("filled").collect()
    assert bag((r["ts"], r["actual_load"]) for r in got) == bag(
        [(base + dt.timedelta(minutes=15 * k), 10.0 + 7.5 * (k - 7)) for k in (8, 9, 10)]
    )
