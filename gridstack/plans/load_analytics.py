"""Analytics over the actual-load series.

The series is one value per (zone, ts): the largest non-null ``actual_load``
among landed rows with that key.  Grouped statistics use partial (map-side)
aggregation; per-zone sequential logic is chunked by zone and day (see
``gridstack.operators.series``), so a zone holding a large share of all rows
never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstack import session
from gridstack.feeds import ACTUAL_LOAD
from gridstack.functions import country_of_zone, day_index, utc_date
from gridstack.operators import series as ser
from gridstack.operators.calendar import dim_date
from gridstack.plans.common import CALENDAR_AS_OF
from gridstack.plans.landing_reports import resolution_by_zone
from gridstack.sources.tables import read_feed

EWMA_ALPHA = 0.1
OUTLIER_SIGMAS = 4.0
ANOMALY_SIGMAS = 4.0
TOP_N = 10
MAX_FILL_HOURS = 6


def actual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.series(read_feed(spark, data_dir, ACTUAL_LOAD.name), "actual_load")


def peak_load_daily_from(s: DataFrame) -> DataFrame:
    v = F.col("actual_load")
    return s.groupBy("country_code", utc_date("ts").alias("data_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(v).alias("peak_mw"),
        F.min(F.struct((-v).alias("nv"), F.col("ts"))).alias("_peak"),
        F.min(v).alias("min_mw"),
        F.avg(v).alias("mean_mw"),
    ).select("country_code", "data_date", "n", "peak_mw", F.col("_peak.ts").alias("peak_ts"), "min_mw", "mean_mw")


def peak_load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily peak (with its earliest time), minimum and mean load per zone."""
    return peak_load_daily_from(actual_series(spark, data_dir))


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean actual load per zone and UTC hour, whatever each zone's interval."""
    s = actual_series(spark, data_dir)
    return s.groupBy("country_code", F.date_trunc("hour", "ts").alias("hour_start")).agg(
        F.avg("actual_load").alias("mean_mw"), F.count(F.lit(1)).alias("n_slots")
    )


def rolling_7day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day moving average of daily mean load per zone.

    The window runs over one row per zone-day (already aggregated), ordered by
    the day number with a range frame, so missing days simply do not count.
    """
    daily = peak_load_daily_from(actual_series(spark, data_dir)).select(
        "country_code", "data_date", F.col("mean_mw").alias("daily_mean")
    )
    w = Window.partitionBy("country_code").orderBy(day_index("data_date")).rangeBetween(-6, 0)
    return daily.select(
        "country_code",
        "data_date",
        "daily_mean",
        F.avg("daily_mean").over(w).alias("rolling_mean"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"),
    )


def top_load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-load timestamps of each zone (ties to the earlier ts)."""
    s = actual_series(spark, data_dir)
    top = ser.top_n_per_key(s, ["country_code"], [F.col("actual_load").desc(), F.col("ts").asc()], TOP_N)
    return top.select("country_code", F.col("rank").cast("int").alias("rank"), "ts", "actual_load")


def country_rollup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total load per country and timestamp with the number of zones reporting."""
    s = actual_series(spark, data_dir)
    return s.groupBy(country_of_zone().alias("country"), "ts").agg(
        F.sum("actual_load").alias("total_mw"), F.count(F.lit(1)).alias("n_zones")
    )


def load_anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than four standard deviations from their zone's hour-of-week mean.

    The baseline window is partitioned by (zone, hour of week): each partition
    holds one slot-hour per week of history, however large the zone.
    """
    s = actual_series(spark, data_dir)
    how = (F.lit(24) * F.weekday("ts") + F.hour("ts")).cast("int")
    s = s.withColumn("hour_of_week", how)
    w = Window.partitionBy("country_code", "hour_of_week")
    s = s.withColumn("baseline_mean", F.avg("actual_load").over(w)).withColumn(
        "_std", F.stddev_pop("actual_load").over(w)
    )
    z = (F.col("actual_load") - F.col("baseline_mean")) / F.col("_std")
    return (
        s.where(F.col("_std") > 0)
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > ANOMALY_SIGMAS)
        .select("country_code", "ts", "actual_load", "hour_of_week", "baseline_mean", "z")
    )


def _with_calendar(spark: SparkSession, s: DataFrame) -> DataFrame:
    # The calendar is one row per day from 2016 to the end of its as-of year:
    # its size is fixed by the calendar, so broadcasting it is safe.
    cal = dim_date(spark, CALENDAR_AS_OF).withColumn("_d", F.to_date("date"))
    return s.join(F.broadcast(cal), utc_date("ts") == F.col("_d"))


def load_by_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly load statistics per zone labelled from the calendar dimension."""
    j = _with_calendar(spark, actual_series(spark, data_dir))
    return j.groupBy("country_code", "calendar_year", "calendar_month_number").agg(
        F.first("month").alias("month"),
        F.first("quarter").alias("quarter"),
        F.count(F.lit(1)).alias("n"),
        F.avg("actual_load").alias("mean_mw"),
        F.max("actual_load").alias("max_mw"),
    )


def load_by_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly load means keyed by the calendar's (year, ISO week) pairing."""
    j = _with_calendar(spark, actual_series(spark, data_dir))
    return j.groupBy("country_code", "calendar_year", "iso_week_number").agg(
        F.count(F.lit(1)).alias("n"), F.avg("actual_load").alias("mean_mw")
    )


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of load per zone (mergeable sketches)."""
    s = actual_series(spark, data_dir)
    g = s.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("actual_load", [0.5, 0.9, 0.99], 10000).alias("p"),
    )
    return g.select("country_code", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def ewma_load_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smoothed load (alpha 0.1) per zone in time order."""
    s = actual_series(spark, data_dir)
    sm = ser.exponential_smoothing(s, "actual_load", EWMA_ALPHA)
    return sm.select("country_code", "ts", "actual_load", "smoothed")


def gap_fill_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear interpolation of short gaps (up to six hours) on each zone's interval."""
    s = actual_series(spark, data_dir)
    res = resolution_by_zone(read_feed(spark, data_dir, ACTUAL_LOAD.name), ACTUAL_LOAD.name).select(
        "country_code", F.col("resolution_minutes").alias("_r")
    )
    pairs = ser.with_zone_values(ser.with_previous(s, ["country_code"], carry=["actual_load"]), res)
    gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
    step = F.col("_r") * F.lit(60_000_000)
    fill = pairs.where(
        (F.col("_r") > 0) & F.col("prev_ts").isNotNull() & (gap > step) & (gap <= F.lit(MAX_FILL_HOURS * 3_600_000_000))
    )
    k = F.explode(F.sequence(F.lit(1), F.ceil(gap / step).cast("int") - 1)).alias("_k")
    slots = fill.select("country_code", "prev_ts", "ts", "prev_actual_load", "actual_load", "_r", k)
    t_us = F.unix_micros("prev_ts") + F.col("_k") * F.col("_r") * F.lit(60_000_000)
    slots = slots.withColumn("_t", t_us).where(F.col("_t") < F.unix_micros("ts"))
    frac = (F.col("_t") - F.unix_micros("prev_ts")) / (F.unix_micros("ts") - F.unix_micros("prev_ts"))
    filled = slots.select(
        "country_code",
        F.timestamp_micros(F.col("_t")).alias("ts"),
        (F.col("prev_actual_load") + (F.col("actual_load") - F.col("prev_actual_load")) * frac).alias("actual_load"),
        F.lit(True).alias("filled"),
    )
    return s.select("country_code", "ts", "actual_load", F.lit(False).alias("filled")).unionByName(filled)


def iterative_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatedly trim values beyond four standard deviations per zone.

    Each round computes per-zone mean and population standard deviation over
    the values still kept (one aggregate; the per-zone result has one row per
    zone and is joined back), removes the values beyond the limit and writes
    the kept rows as a checkpoint, so lineage never grows with the rounds.
    It stops after a round that removes nothing; zones with fewer than three
    kept values are not trimmed further.
    """
    session.checkpoint_root(spark)
    kept = actual_series(spark, data_dir).checkpoint()
    removed = None
    rnd = 0
    while True:
        rnd += 1
        stats = kept.groupBy("country_code").agg(
            F.count(F.lit(1)).alias("_n"), F.avg("actual_load").alias("_m"), F.stddev_pop("actual_load").alias("_s")
        )
        flagged = ser.with_zone_values(kept, stats).withColumn(
            "_out", (F.col("_n") >= 3) & (F.abs(F.col("actual_load") - F.col("_m")) > OUTLIER_SIGMAS * F.col("_s"))
        ).checkpoint()
        out = flagged.where(F.col("_out")).select("country_code", "ts", "actual_load", F.lit(rnd).alias("round"))
        if out.isEmpty():
            break
        removed = out.checkpoint() if removed is None else removed.unionByName(out).checkpoint()
        kept = flagged.where(~F.col("_out")).select("country_code", "ts", "actual_load").checkpoint()
    if removed is None:
        return spark.createDataFrame([], "country_code string, ts timestamp, actual_load double, round int")
    return removed
