"""Analytics over the generation series (19 measures per zone and ts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstack.feeds import ACTUAL_LOAD, GENERATION, GENERATION_MEASURES
from gridstack.functions import country_of_zone, nan_to_null, utc_date
from gridstack.operators import series as ser
from gridstack.sources.tables import read_feed

TOP_N = 10
CALM_SHARE, CALM_HOURS = 0.1, 24
WINDOW_HOURS = 4
#: Tonnes of carbon dioxide per MWh, by production type.
EMISSIONS = {
    "fossil_brown_coal_lignite_actual_aggregated": 1.1,
    "fossil_hard_coal_actual_aggregated": 0.9,
    "fossil_oil_actual_aggregated": 0.7,
    "fossil_gas_actual_aggregated": 0.4,
}
MAX_RAMP_STEP_MINUTES = 60


def gen_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.generation_series(read_feed(spark, data_dir, GENERATION.name))


def renewable_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renewable share of total actual generation per zone and UTC day."""
    g = gen_series(spark, data_dir)
    d = g.groupBy("country_code", utc_date("ts").alias("data_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("renewable").alias("renewable_mw"), F.sum("total").alias("total_mw")
    )
    share = F.when(F.col("total_mw") != 0, F.col("renewable_mw") / F.col("total_mw"))
    return d.withColumn("share", share)


def top_zones_by_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten zones with the highest renewable share over the whole period.

    Zone totals are one row per zone; the top ten come from a bounded
    ``orderBy().limit()`` (a take-ordered step), not a global sort.
    """
    g = gen_series(spark, data_dir)
    z = (
        g.groupBy("country_code")
        .agg(F.sum("renewable").alias("r"), F.sum("total").alias("total_mw"))
        .where(F.col("total_mw") > 0)
        .withColumn("share", F.col("r") / F.col("total_mw"))
    )
    top = z.orderBy(F.col("share").desc(), F.col("country_code").asc()).limit(TOP_N)
    w = Window.orderBy(F.col("share").desc(), F.col("country_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country_code", "share", "total_mw")


def generation_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean output of each of the 19 measures per zone and month, in long form."""
    g = ser.series_multi(read_feed(spark, data_dir, GENERATION.name), GENERATION_MEASURES)
    long = g.unpivot(["country_code", "ts"], list(GENERATION_MEASURES), "measure", "v").where(F.col("v").isNotNull())
    return long.groupBy(
        "country_code", F.trunc(utc_date("ts"), "month").alias("month_start"), "measure"
    ).agg(F.avg("v").alias("mean_mw"), F.count(F.lit(1)).alias("n"))


def generation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total generation rolled up zone-month -> zone -> country -> all.

    One ``rollup`` aggregate: Spark expands each row to the four grouping
    levels before the partial aggregation, so there is a single shuffle.
    """
    g = gen_series(spark, data_dir).select(
        country_of_zone().alias("country"),
        "country_code",
        F.trunc(utc_date("ts"), "month").alias("month_start"),
        "total",
    )
    r = g.rollup("country", "country_code", "month_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("total").alias("mean_total_mw"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return r.select(level.cast("int").alias("level"), "country", "country_code", "month_start", "n", "mean_total_mw")


def net_position_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation minus storage consumption minus load per zone and ts.

    Both inputs are aggregated by (zone, ts), so the join reuses their hash
    partitioning and adds no further shuffle of either side.
    """
    g = gen_series(spark, data_dir)
    a = ser.series(read_feed(spark, data_dir, ACTUAL_LOAD.name), "actual_load")
    j = g.join(a, ["country_code", "ts"])
    return j.select(
        "country_code",
        "ts",
        F.col("total").alias("generation_mw"),
        F.col("consumption").alias("consumption_mw"),
        F.col("actual_load").alias("load_mw"),
        (F.col("total") - F.col("consumption") - F.col("actual_load")).alias("net_mw"),
    )


def wind_ramp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest up and down ramps of actual wind output per zone and day (MW/h)."""
    g = gen_series(spark, data_dir)
    off, on = F.col("wind_offshore_actual_aggregated"), F.col("wind_onshore_actual_aggregated")
    w = g.where(off.isNotNull() | on.isNotNull()).select(
        "country_code", "ts", (F.coalesce(off, F.lit(0.0)) + F.coalesce(on, F.lit(0.0))).alias("wind")
    )
    p = ser.with_previous(w, ["country_code"], carry=["wind"])
    minutes = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(60_000_000.0)
    steps = p.where(F.col("prev_ts").isNotNull() & (minutes <= MAX_RAMP_STEP_MINUTES)).withColumn(
        "ramp", (F.col("wind") - F.col("prev_wind")) / (minutes / 60.0)
    )
    return steps.groupBy("country_code", utc_date("ts").alias("data_date")).agg(
        F.count(F.lit(1)).alias("n_steps"), F.max("ramp").alias("max_ramp"), F.min("ramp").alias("min_ramp")
    )


def _hour(ts: str = "ts") -> F.Column:
    """Whole hours since 1970."""
    return F.floor(F.unix_micros(ts) / 3_600_000_000)


def dark_calm_periods(spark: SparkSession, data_dir: str, limit: float = CALM_SHARE, min_hours: int = CALM_HOURS) -> DataFrame:
    """Spells of at least ``min_hours`` hours in which sun and wind cover less than ``limit`` of a zone's load.

    The runs are found among one row per zone and hour.  The calendar bounds
    their number, however often a zone is read.
    """
    types = ("solar_actual_aggregated", "wind_offshore_actual_aggregated", "wind_onshore_actual_aggregated")
    load = ser.series(read_feed(spark, data_dir, ACTUAL_LOAD.name), "actual_load")
    load = load.groupBy("country_code", _hour().alias("hour")).agg(F.avg("actual_load").alias("load_mw"))
    renewable = ser.series_multi(read_feed(spark, data_dir, GENERATION.name), types)
    renewable = renewable.groupBy("country_code", _hour().alias("hour")).agg(F.avg(ser.total_of(types)).alias("renewable_mw"))
    low = load.join(renewable, ["country_code", "hour"]).where((F.col("load_mw") > 0) & (F.col("renewable_mw") < limit * F.col("load_mw")))
    # Consecutive hours are as far from 1970 as from the first row of their run.
    run = F.col("hour") - F.row_number().over(Window.partitionBy("country_code").orderBy("hour"))
    residual = F.col("load_mw") - F.col("renewable_mw")
    found = low.withColumn("run", run).groupBy("country_code", "run").agg(
        F.min("hour").alias("first"),
        F.count("*").alias("n_hours"),
        (F.sum("renewable_mw") / F.sum("load_mw")).alias("share"),
        F.max(residual).alias("peak_residual_mw"),
        F.sum(residual).alias("other_supply_mwh"),
    )
    start = F.timestamp_seconds(F.col("first") * 3600)
    end = F.timestamp_seconds((F.col("first") + F.col("n_hours")) * 3600)
    return found.where(F.col("n_hours") >= min_hours).select(
        "country_code", start.alias("start_hour"), end.alias("end_hour"), "n_hours", "share", "peak_residual_mw", "other_supply_mwh"
    )


def clean_power_windows(spark: SparkSession, data_dir: str, hours: int = WINDOW_HOURS, emissions: dict[str, float] = EMISSIONS) -> DataFrame:
    """For each zone and day the start of the ``hours`` consecutive hours with the least carbon dioxide per MWh."""
    finite = [F.when(F.abs(m) < float("inf"), nan_to_null(m)).alias(m) for m in GENERATION_MEASURES]
    rows = read_feed(spark, data_dir, GENERATION.name).select("country_code", "ts", *finite)
    co2 = sum((F.coalesce(F.col(m), F.lit(0.0)) * tonnes for m, tonnes in emissions.items()), F.lit(0.0))
    hourly = ser.generation_series(rows).groupBy("country_code", _hour().alias("hour")).agg(F.avg("total").alias("total"), F.avg(co2).alias("co2"))
    # One row per zone and hour, so the calendar bounds what a window holds.
    ahead = Window.partitionBy("country_code").orderBy("hour").rangeBetween(0, hours - 1)
    sums = hourly.select("country_code", "hour", F.count("*").over(ahead).alias("n"), F.sum("total").over(ahead).alias("total"), F.sum("co2").over(ahead).alias("co2"))
    start = F.timestamp_seconds(F.col("hour") * 3600)
    windows = sums.where((F.col("n") == hours) & (F.col("total") > 0)).select(
        "country_code", utc_date(start).alias("data_date"), start.alias("start"), (F.col("co2") / F.col("total")).alias("intensity")
    )
    by_day = windows.groupBy("country_code", "data_date").agg(
        F.min("intensity").alias("best"), F.max("intensity").alias("worst"), F.count("*").alias("n_windows"), F.collect_list(F.struct("start", "intensity")).alias("all")
    )
    # Sums of the same hours may differ in their last digits.
    near = F.filter("all", lambda w: w["intensity"] <= F.col("best") + 1e-9)
    first = F.array_min(F.transform(near, lambda w: w["start"]))
    return by_day.select(
        "country_code", "data_date", first.alias("window_start"), F.col("best").alias("intensity"), F.col("worst").alias("worst_intensity"), "n_windows"
    )
