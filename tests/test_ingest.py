"""Request planning, winner selection, label matching and landing rows.

All fetch-log and response rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from helpers import bag, ts

from gridstack.operators import ingest as ing
from gridstack.sources.tables import FETCHES_SCHEMA, READINGS_SCHEMA, ZONES_SCHEMA

D = dt.date(2024, 1, 1)


def fetch(fid, feed, zone, fetched, status="ok", day=D, err=None):
    start = dt.datetime.combine(day, dt.time())
    return (fid, feed, zone, day, start, start + dt.timedelta(days=1), ts(fetched), status, 200, err, 1)


def test_newest_ok_fetch_wins_and_omitted_rows_disappear(spark):
    log = spark.createDataFrame(
        [
            fetch(2, "actual_load", "DE", "2024-01-01 12:00"),  # newer, omits 00:15
            fetch(1, "actual_load", "DE", "2024-01-01 06:00"),  # older, logged last
            fetch(1, "actual_load", "DE", "2024-01-01 06:00"),  # logged twice
            fetch(3, "actual_load", "DE", "2024-01-01 18:00", status="error", err="boom"),
        ],
        FETCHES_SCHEMA,
    )
    readings = spark.createDataFrame(
        [
            (1, "DE", ts("2024-01-01 00:00"), "Actual Load", None, 10.0),
            (1, "DE", ts("2024-01-01 00:15"), "Actual Load", None, 11.0),
            (2, "DE", ts("2024-01-01 00:00"), "Actual Load", None, 12.0),
            (99, "DE", ts("2024-01-01 00:00"), "Actual Load", None, 13.0),  # fetch not in the log
        ],
        READINGS_SCHEMA,
    )
    rows = ing.landing_rows(ing.winning_readings(log, readings, ["actual_load"]), "actual_load").collect()
    assert bag(rows) == bag([(ts("2024-01-01 00:00"), "DE", 12.0, 2024, 1, 1)])


def test_tie_on_fetched_at_goes_to_larger_fetch_id(spark):
    log = spark.createDataFrame(
        [fetch(5, "load_forecast", "DE", "2024-01-01 06:00"), fetch(7, "load_forecast", "DE", "2024-01-01 06:00")],
        FETCHES_SCHEMA,
    )
    assert [r["fetch_id"] for r in ing.winners(log).collect()] == [7]


def test_label_variants_nan_and_null_ts(spark):
    log = spark.createDataFrame([fetch(1, "wind_and_solar_forecast", "DE", "2024-01-01 06:00")], FETCHES_SCHEMA)
    readings = spark.createDataFrame(
        [
            (1, "DE", ts("2024-01-02 00:00"), " Solar", None, 1.0),
            (1, "DE", ts("2024-01-02 00:00"), "WIND  OFFSHORE", None, 5.0),
            (1, "DE", ts("2024-01-02 00:00"), "Wind Onshore", None, float("nan")),
            (1, "DE", ts("2024-01-02 00:00"), "Wind Onshore", None, 20.0),
            (1, "DE", ts("2024-01-02 00:15"), "Wind Onshore", None, float("nan")),
            (1, "DE", None, "Solar", None, 3.0),
            (1, "DE", ts("2024-01-02 00:30"), "Hydro", None, 3.0),
        ],
        READINGS_SCHEMA,
    )
    rows = ing.landing_rows(ing.winning_readings(log, readings), "wind_and_solar_forecast").collect()
    assert bag(rows) == bag(
        [
            (ts("2024-01-02 00:00"), "DE", 1.0, 5.0, 20.0, 2024, 1, 1),
            (ts("2024-01-02 00:15"), "DE", None, None, None, 2024, 1, 1),
            (None, "DE", 3.0, None, None, 2024, 1, 1),
        ]
    )


def test_generation_matches_labels_by_name_not_position(spark):
    log = spark.createDataFrame([fetch(1, "generation", "DE", "2024-01-01 06:00")], FETCHES_SCHEMA)
    readings = spark.createDataFrame(
        [
            (1, "DE", ts("2024-01-01 00:00"), "Wind Onshore", "Actual Aggregated", 7.0),
            (1, "DE", ts("2024-01-01 00:00"), "Fossil Brown coal/Lignite", "Actual Aggregated", 3.0),
            (1, "DE", ts("2024-01-01 00:00"), "Hydro Pumped Storage", "Actual Consumption", 2.0),
            (1, "DE", ts("2024-01-01 00:00"), "Marine", "Actual Aggregated", 9.0),
            (1, "DE", ts("2024-01-01 00:15"), "Marine", "Actual Aggregated", 9.0),
        ],
        READINGS_SCHEMA,
    )
    rows = ing.landing_rows(ing.winning_readings(log, readings), "generation").collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["wind_onshore_actual_aggregated"] == 7.0
    assert r["fossil_brown_coal_lignite_actual_aggregated"] == 3.0
    assert r["hydro_pumped_storage_actual_consumption"] == 2.0
    assert r["biomass_actual_aggregated"] is None
    unknown = ing.unknown_labels(log, readings).collect()
    assert [(u["label_norm"], u["metric"], u["n_rows"], u["n_fetches"]) for u in unknown] == [
        ("marine", "Actual Aggregated", 2, 1)
    ]


def test_labels_are_matched_for_winning_fetches_alone(spark):
    log = spark.createDataFrame(
        [fetch(1, "generation", "DE", "2024-01-01 06:00"), fetch(2, "generation", "DE", "2024-01-01 12:00")], FETCHES_SCHEMA
    )
    readings = spark.createDataFrame(
        [(1, "DE", ts("2024-01-01 00:00"), "Solar", "Actual Aggregated", 9.0)]
        + [(2, "DE", ts("2024-01-01 00:00"), label, "Actual Aggregated", v) for label, v in (("FOSSIL  GAS", 1.0), (" Fossil Gas", 2.0), ("Marine", 3.0))]
        + [(2, "DE", None, "Waste", "actual aggregated", 4.0), (2, "DE", ts("2024-01-01 00:15"), "Marine", "Actual Aggregated", 5.0)],
        READINGS_SCHEMA,
    )
    winning = ing.winning_readings(log, readings)
    rows = ing.landing_rows(winning, "generation")
    got = rows.select("ts", "fossil_gas_actual_aggregated", "waste_actual_aggregated", "solar_actual_aggregated").collect()
    assert bag(got) == bag([(ts("2024-01-01 00:00"), 2.0, None, None), (None, None, 4.0, None)])
    assert [r["landed_rows"] for r in ing.landed_row_counts(winning).collect()] == [2]
    # Below the join, a filter on labels would run on the readings of every fetch.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Join"):].splitlines()
    assert not [line for line in below if "Filter" in line and "label#" in line]


def test_units_without_ok_are_reported(spark):
    log = spark.createDataFrame(
        [
            fetch(1, "actual_load", "DE", "2024-01-01 06:00", status="error", err="timeout"),
            fetch(2, "actual_load", "DE", "2024-01-01 12:00", status="no_data"),
            fetch(3, "actual_load", "FR", "2024-01-01 12:00"),
        ],
        FETCHES_SCHEMA,
    )
    rows = ing.units_without_ok(log).collect()
    assert [(r["country_code"], r["calls"]) for r in rows] == [("DE", 2)]


def _zones(spark, rows):
    return spark.createDataFrame(
        [(c, "10Y-TEST", None, c[:2], feeds, en, ts("2020-01-01 00:00")) for c, feeds, en in rows], ZONES_SCHEMA
    )


def test_request_grid_windows_offsets_and_duplicates(spark):
    zones = _zones(
        spark,
        [
            ("DE", ["actual_load", "load_forecast", "load_forecast"], True),
            ("DE", ["actual_load"], True),
            ("FR", ["actual_load"], False),
            ("nl_2", ["generation"], True),
        ],
    )
    grid = ing.request_grid(zones, "2024-02-28", "2024-02-29").collect()
    got = bag((r["feed"], r["country_code"], r["logical_date"], r["window_start"], r["window_end"]) for r in grid)
    assert got == bag(
        [
            ("actual_load", "DE", dt.date(2024, 2, 28), ts("2024-02-28 00:00"), ts("2024-02-29 00:00")),
            ("actual_load", "DE", dt.date(2024, 2, 29), ts("2024-02-29 00:00"), ts("2024-03-01 00:00")),
            ("load_forecast", "DE", dt.date(2024, 2, 28), ts("2024-02-29 00:00"), ts("2024-03-01 00:00")),
            ("load_forecast", "DE", dt.date(2024, 2, 29), ts("2024-03-01 00:00"), ts("2024-03-02 00:00")),
            ("generation", "nl_2", dt.date(2024, 2, 28), ts("2024-02-28 00:00"), ts("2024-02-29 00:00")),
            ("generation", "nl_2", dt.date(2024, 2, 29), ts("2024-02-29 00:00"), ts("2024-03-01 00:00")),
        ]
    )
    assert ing.request_grid(zones, "2024-03-01", "2024-02-28").count() == 0


def test_backfill_requests_only_missing_units_and_nothing_once_landed(spark):
    zones = _zones(spark, [("DE", ["load_forecast", "wind_and_solar_forecast", "actual_load"], True)])
    grid = ing.request_grid(zones, "2024-03-25", "2024-03-31", ["load_forecast", "wind_and_solar_forecast"])
    from gridstack.feeds import FEEDS
    from gridstack.sources.tables import feed_schema

    def landed(days, feed):
        return spark.createDataFrame(
            [(ts("2024-03-26 00:00"), "DE", *([1.0] * len(FEEDS[feed].measures)), 2024, 3, d) for d in days],
            feed_schema(FEEDS[feed]),
        )

    have = {"load_forecast": landed([25, 26, 27, 28, 29], "load_forecast"), "wind_and_solar_forecast": landed(range(25, 32), "wind_and_solar_forecast")}
    missing = ing.missing_requests(grid, have).collect()
    assert sorted((r["feed"], r["logical_date"].day) for r in missing) == [("load_forecast", 30), ("load_forecast", 31)]
    have["load_forecast"] = landed(range(25, 32), "load_forecast")
    assert ing.missing_requests(grid, have).count() == 0
