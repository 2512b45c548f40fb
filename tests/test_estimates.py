"""Approximate, sampled and learned jobs checked by their laws."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from gridstack.operators import series as ser
from gridstack.plans import landing_reports, load_analytics
from gridstack.sources.tables import read_feed


def test_approx_percentiles_are_series_values_within_rank_tolerance(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r["country_code"]: r for r in load_analytics.approx_load_percentiles(spark, d).collect()}
    s = ser.series(read_feed(spark, d, "actual_load"), "actual_load")
    for zone, r in got.items():
        vals = sorted(x[0] for x in s.where(F.col("country_code") == zone).select("actual_load").collect())
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    for r in landing_reports.approx_distinct_timestamps(spark, d).collect():
        exact = read_feed(spark, d, r["feed"]).where(F.col("country_code") == r["country_code"]).select("ts").where("ts is not null").distinct().count()
        assert abs(r["approx_ts"] - exact) <= 0.05 * max(exact, 1)
