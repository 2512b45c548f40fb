"""Staging, facts, the long forecast view and the calendar on hand-made rows."""

from __future__ import annotations

import datetime as dt

from helpers import bag, ts
from pyspark.sql import functions as F

from gridstack.operators import warehouse as wh

LOAD_SCHEMA = "country_code string, ts timestamp, forecasted_load double"
WS_SCHEMA = "country_code string, ts timestamp, solar double, wind_offshore double, wind_onshore double"


def _golden(spark):
    load = spark.createDataFrame(
        [
            ("DE", ts("2024-01-01 00:00"), 100.0),
            ("DE", ts("2024-01-01 00:00"), 100.0),
            ("DE", ts("2024-01-01 00:15"), 110.0),
            ("DE", ts("2024-01-01 00:30"), None),
            ("FR", ts("2024-01-01 00:00"), 70.0),
        ],
        LOAD_SCHEMA,
    )
    ws = spark.createDataFrame(
        [
            ("DE", ts("2024-01-01 00:00"), 0.0, 5.0, 20.0),
            ("DE", ts("2024-01-01 00:30"), 1.0, 6.0, 21.0),
            ("DE", ts("2024-01-01 00:45"), 2.0, 7.0, 22.0),
            ("FR", ts("2024-01-01 00:00"), 0.0, None, 9.0),
        ],
        WS_SCHEMA,
    )
    return wh.stage(load, "load_forecast"), wh.stage(ws, "wind_and_solar_forecast")


def test_forecast_fact_golden(spark):
    load, ws = _golden(spark)
    got = bag(wh.fact_forecast(load, ws).collect())
    assert got == bag(
        [
            ("DE", ts("2024-01-01 00:00"), 100.0, 0.0, 5.0, 20.0),
            ("DE", ts("2024-01-01 00:15"), 110.0, None, None, None),
            ("DE", ts("2024-01-01 00:30"), None, 1.0, 6.0, 21.0),
            ("FR", ts("2024-01-01 00:00"), 70.0, 0.0, None, 9.0),
        ]
    )


def test_forecast_fact_on_ts_alone_mixes_zones(spark):
    load, ws = _golden(spark)
    rows = wh.fact_forecast(load, ws, keys=("ts",)).collect()
    assert len(rows) == 6
    assert "country_code" not in wh.fact_forecast(load, ws, keys=("ts",)).columns


def test_long_view_has_four_rows_per_fact_row_and_keeps_nulls(spark):
    load, ws = _golden(spark)
    long = wh.forecast_by_type(wh.fact_forecast(load, ws))
    rows = long.collect()
    assert len(rows) == 16
    assert sum(1 for r in rows if r["load"] is None) == 5
    assert long.columns == ["country_code", "ts", "type", "load"]
    keys = [(r["ts"], r["type"], r["country_code"]) for r in rows]
    assert keys == sorted(keys)


def test_long_view_scans_its_input_once(spark):
    load, ws = _golden(spark)
    plan = wh.forecast_by_type(wh.fact_forecast(load, ws), ordered=False)._jdf.queryExecution().executedPlan().toString()
    assert "Expand" in plan


def test_staging_keeps_conflicts_and_collapses_null_repeats(spark):
    rows = [
        ("DE", ts("2024-01-01 00:00"), 100.0),
        ("DE", ts("2024-01-01 00:00"), 101.0),
        ("DE", ts("2024-01-01 00:00"), 100.0),
        ("DE", None, None),
        ("DE", None, None),
    ]
    df = spark.createDataFrame(rows, "country_code string, ts timestamp, actual_load double")
    got = bag(wh.stage(df, "actual_load").collect())
    assert got == bag([("DE", ts("2024-01-01 00:00"), 100.0), ("DE", ts("2024-01-01 00:00"), 101.0), ("DE", None, None)])


def test_source_view_import_date_is_zoneless_midnight(spark):
    df = spark.createDataFrame(
        [(ts("2024-02-29 00:00"), "DE", 1.0, 2024, 2, 28)],
        "ts timestamp, country_code string, forecasted_load double, year int, month int, day int",
    )
    out = wh.source_view(df, "load_forecast")
    assert dict(out.dtypes)["import_date"] == "timestamp_ntz"
    assert out.first()["import_date"] == dt.datetime(2024, 2, 28)


def test_generation_fact_drops_country_on_request(spark):
    df = spark.createDataFrame([("DE", ts("2024-01-01 00:00"))], "country_code string, ts timestamp")
    for m in wh.GENERATION.measures:
        df = df.withColumn(m, F.lit(1.0))
    assert wh.fact(df, "generation", keep_country=False).columns[0] == "ts"
