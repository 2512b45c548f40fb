"""Declared mart tables and releases that depend on checks."""

from __future__ import annotations

import datetime as dt

from gridstack.feeds import FEEDS
from gridstack.plans import marts
from gridstack.sources.tables import feed_schema

DAY = dt.datetime(2024, 1, 5)


def feeds(spark, **rows):
    """The four landed feeds with one good row each, or the rows given as (country_code, ts, first measure)."""
    tables = {}
    for name, feed in FEEDS.items():
        more = [None] * (len(feed.measures) - 1)
        landed = [(ts, zone, value, *more, 2024, 1, 5) for zone, ts, value in rows.get(name, [("A", DAY, 1.0)])]
        tables[name] = spark.createDataFrame(landed, feed_schema(feed))
    return tables


def test_failed_models_keep_their_previous_version(spark, scratch):
    first = {(r.model, r.check): r for r in marts.release_checked(spark, feeds(spark), scratch).collect()}
    assert len(first) == 19 and all(r.status == "pass" and r.released for r in first.values())
    far = dt.datetime(2031, 1, 1)
    bad = feeds(
        spark,
        actual_load=[("A", DAY, 2.0), ("A", None, 2.0)],
        load_forecast=[("A", DAY, 2.0), ("A", DAY, 3.0)],
        generation=[("A", far, 2.0)],
    )
    rows = {(r.model, r.check): (r.failures, r.status, r.released) for r in marts.release_checked(spark, bad, scratch).collect()}
    assert rows["stg_actual_load", "not_null"] == rows["fct_actual_load", "not_null"] == (1, "fail", False)
    assert rows["fct_actual_load", "in_calendar"] == (0, "pass", False)
    assert rows["fct_forecast", "unique"] == rows["stg_load_forecast", "unique"] == (1, "warn", True)
    assert rows["stg_generation", "not_null"] == (0, "pass", True)
    assert rows["fct_generation", "in_calendar"] == (1, "fail", False)
    assert [r.actual_load for r in spark.table("fct_actual_load").collect()] == [1.0]
    assert sorted(r.load for r in spark.table("fct_forecast").collect()) == [2.0, 3.0]
    assert [r.ts for r in spark.table("fct_generation").collect()] == [DAY]
    assert [r.ts for r in spark.table("stg_generation").collect()] == [far]
    assert spark.table("model_checks").count() == 19
