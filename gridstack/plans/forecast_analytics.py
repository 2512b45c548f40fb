"""Forecast accuracy analytics: load forecast vs actual load, renewables vs generation.

Actual and forecast series are both aggregated by (zone, ts); joining them on
the same key reuses that hash partitioning, so the pair table costs no shuffle
beyond the two aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.feeds import ACTUAL_LOAD, GENERATION, LOAD_FORECAST, WIND_SOLAR
from gridstack.functions import utc_date
from gridstack.operators import series as ser
from gridstack.sources.tables import read_feed


def load_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(zone, ts, actual, forecast) for keys present in both series."""
    a = ser.series(read_feed(spark, data_dir, ACTUAL_LOAD.name), "actual_load", "actual")
    f = ser.series(read_feed(spark, data_dir, LOAD_FORECAST.name), "forecasted_load", "forecast")
    return a.join(f, ["country_code", "ts"])


def _err_aggs():
    err = F.col("forecast") - F.col("actual")
    return err, [F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias")]


def forecast_error_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, bias and MAPE of the day-ahead load forecast per zone and UTC day."""
    err, aggs = _err_aggs()
    ape = F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")))
    return load_pairs(spark, data_dir).groupBy("country_code", utc_date("ts").alias("data_date")).agg(
        *aggs, F.avg(ape).alias("mape")
    )


def forecast_error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error profile of the load forecast by UTC hour of day, per zone."""
    err, aggs = _err_aggs()
    return load_pairs(spark, data_dir).groupBy("country_code", F.hour("ts").alias("hour")).agg(
        *aggs, F.sqrt(F.avg(err * err)).alias("rmse")
    )


def forecast_skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill of the forecast against same-time-yesterday persistence, per zone."""
    pairs = load_pairs(spark, data_dir)
    a = ser.series(read_feed(spark, data_dir, ACTUAL_LOAD.name), "actual_load", "yesterday")
    shifted = a.select("country_code", (F.col("ts") + F.expr("INTERVAL 24 HOURS")).alias("ts"), "yesterday")
    j = pairs.join(shifted, ["country_code", "ts"])
    g = j.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("yesterday") - F.col("actual"))).alias("mae_persistence"),
    )
    skill = F.when(F.col("mae_persistence") != 0, 1 - F.col("mae_forecast") / F.col("mae_persistence"))
    return g.withColumn("skill", skill)


def load_forecast_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone least-squares line actual = intercept + slope * forecast, with r2.

    Built from mergeable moments (covariance, variances, means), one pass.
    """
    p = load_pairs(spark, data_dir)
    g = p.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("forecast", "actual").alias("_cxy"),
        F.var_pop("forecast").alias("_vx"),
        F.var_pop("actual").alias("_vy"),
        F.avg("forecast").alias("_mx"),
        F.avg("actual").alias("_my"),
    )
    g = g.where((F.col("n") >= 2) & (F.col("_vx") > 0))
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return g.select(
        "country_code", "n", slope.alias("slope"), (F.col("_my") - slope * F.col("_mx")).alias("intercept"), r2.alias("r2")
    )


def residual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast consumption minus forecast solar and wind per zone and ts."""
    f = ser.series(read_feed(spark, data_dir, LOAD_FORECAST.name), "forecasted_load", "load")
    ws = ser.series_multi(read_feed(spark, data_dir, WIND_SOLAR.name), WIND_SOLAR.measures, drop_all_null=False)
    j = f.join(ws, ["country_code", "ts"], "left")
    ren = ser.total_of(WIND_SOLAR.measures)
    missing = F.coalesce(*[F.col(m) for m in WIND_SOLAR.measures]).isNull()
    return j.select(
        "country_code", "ts", "load", ren.alias("renewables"), (F.col("load") - ren).alias("residual"),
        missing.alias("renewables_missing"),
    )


def wind_solar_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily MAE of solar and wind forecasts against actual generation per zone."""
    types = ("solar", "wind_offshore", "wind_onshore")
    f = ser.series_multi(read_feed(spark, data_dir, WIND_SOLAR.name), types, drop_all_null=False)
    actual_cols = [f"{t}_actual_aggregated" for t in types]
    a = ser.series_multi(read_feed(spark, data_dir, GENERATION.name), actual_cols, drop_all_null=False)
    j = f.join(a, ["country_code", "ts"])
    aggs = []
    pair_any = None
    for t in types:
        fc, ac = F.col(t), F.col(f"{t}_actual_aggregated")
        ok = fc.isNotNull() & ac.isNotNull()
        aggs += [F.count_if(ok).alias(f"n_{t}"), F.avg(F.when(ok, F.abs(fc - ac))).alias(f"mae_{t}")]
        pair_any = ok if pair_any is None else pair_any | ok
    g = j.where(pair_any).groupBy("country_code", utc_date("ts").alias("data_date")).agg(*aggs)
    return g
