"""Inputs that are empty, sub-second or plain files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from gridstack.feeds import FEEDS
from gridstack.plans import landing_reports
from gridstack.sources.tables import  feed_schema


def landed_feeds(spark, folder, times):
    """A data folder whose feeds each hold one zone's readings at ``times``."""
    for name, feed in FEEDS.items():
        more = [None] * (len(feed.measures) - 1)
        rows = [(t, "A", 100.0 + i % 7, *more, t.year, t.month, t.day) for i, t in enumerate(times)]
        spark.createDataFrame(rows, feed_schema(feed)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_series_finer_than_a_minute_have_no_gaps(spark, scratch):
    start = dt.datetime(2024, 1, 1)
    folder = landed_feeds(spark, scratch, [start + dt.timedelta(seconds=10 * i) for i in range(50)] + [start + dt.timedelta(hours=5)])
    assert landing_reports.gap_detection(spark, folder).collect() == []
    assert landing_reports.completeness_report(spark, folder).collect() == []
