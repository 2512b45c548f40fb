"""Reports over the landing area: intervals, completeness, gaps, duplicates,
late rows, freshness per zone and a unit inventory.

The sampling interval of a zone is declared nowhere, so it is detected from
the spacing of its distinct timestamps.  Consecutive-timestamp logic uses the
chunked predecessor of ``gridstack.operators.series.with_previous``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.feeds import FEED_ORDER, FEEDS
from gridstack.functions import logical_date, utc_date, utc_midnight
from gridstack.operators import series as ser
from gridstack.operators.checks import ERROR_AFTER_HOURS, WARN_AFTER_HOURS, age_hours
from gridstack.plans.common import DEFAULT_AS_OF, landed
from gridstack.sources.tables import read_zones

MINUTE_US = 60_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_ts(df: DataFrame) -> DataFrame:
    """Distinct non-null (country_code, ts) of a landed feed."""
    return df.where(F.col("ts").isNotNull()).select("country_code", "ts").distinct()


def resolution_by_zone(df: DataFrame, feed_name: str) -> DataFrame:
    """Most frequent spacing (minutes, ties to the smaller) of each zone's timestamps."""
    ts = distinct_ts(df)
    p = ser.with_previous(ts, ["country_code"])
    diffs = p.where(F.col("prev_ts").isNotNull()).select(
        "country_code",
        F.floor((F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(MINUTE_US)).cast("bigint").alias("d"),
    )
    counts = diffs.groupBy("country_code", "d").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("country_code").agg(F.max(F.struct("c", (-F.col("d")).alias("nd"))).alias("b"))
    n = ts.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_ts"))
    return n.join(best, "country_code", "left").select(
        F.lit(feed_name).alias("feed"),
        "country_code",
        (-F.col("b.nd")).cast("bigint").alias("resolution_minutes"),
        "n_ts",
    )


def resolution_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling interval of each zone per feed, from its timestamp spacing."""
    t = landed(spark, data_dir)
    return _union([resolution_by_zone(t[name], name) for name in FEED_ORDER])


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing slots per feed, zone and UTC day (empty days included).

    Zones read more often than once a minute have no interval to count by and are left out.
    """
    t = landed(spark, data_dir)
    parts = []
    for name in FEED_ORDER:
        res = resolution_by_zone(t[name], name).where(F.col("resolution_minutes") > 0)
        ts = distinct_ts(t[name])
        present = ts.groupBy("country_code", utc_date("ts").alias("data_date")).agg(
            F.count(F.lit(1)).alias("present_slots")
        )
        span = present.groupBy("country_code").agg(F.min("data_date").alias("lo"), F.max("data_date").alias("hi"))
        days = span.select("country_code", F.explode(F.sequence("lo", "hi")).alias("data_date"))
        parts.append(
            days.join(res.select("country_code", "resolution_minutes"), "country_code")
            .join(present, ["country_code", "data_date"], "left")
            .select(
                F.lit(name).alias("feed"),
                "country_code",
                "data_date",
                F.floor(F.lit(1440) / F.col("resolution_minutes")).cast("bigint").alias("expected_slots"),
                F.coalesce("present_slots", F.lit(0)).cast("bigint").alias("present_slots"),
            )
            .withColumn("missing_slots", F.col("expected_slots") - F.col("present_slots"))
        )
    return _union(parts)


def gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing slots inside each zone's series, per feed.

    Zones read more often than once a minute have no interval to count by and are left out.
    """
    t = landed(spark, data_dir)
    parts = []
    for name in FEED_ORDER:
        res = resolution_by_zone(t[name], name).where(F.col("resolution_minutes") > 0)
        res = res.select("country_code", F.col("resolution_minutes").alias("r"))
        p = ser.with_zone_values(ser.with_previous(distinct_ts(t[name]), ["country_code"]), res)
        step = F.col("r") * F.lit(MINUTE_US)
        gap = F.unix_micros("ts") - F.unix_micros("prev_ts")
        parts.append(
            p.where(F.col("prev_ts").isNotNull() & (gap > step)).select(
                F.lit(name).alias("feed"),
                "country_code",
                F.timestamp_micros(F.unix_micros("prev_ts") + step).alias("gap_start"),
                F.timestamp_micros(F.unix_micros("ts") - step).alias("gap_end"),
                (F.floor(gap / step) - 1).cast("bigint").alias("missing_slots"),
            )
        )
    return _union(parts)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing units holding exact repeated rows, with the number of extra copies.

    Two aggregates: rows grouped by all their columns (NULLs equal), then per
    unit, so distinct rows are counted without a per-unit distinct set.
    """
    t = landed(spark, data_dir)
    parts = []
    for name in FEED_ORDER:
        df = t[name]
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        unit = rows.groupBy("country_code", "year", "month", "day").agg(
            F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        )
        parts.append(
            unit.select(
                F.lit(name).alias("feed"),
                "country_code",
                logical_date().alias("logical_date"),
                F.col("n_rows").cast("bigint").alias("n_rows"),
                F.col("n_distinct").cast("bigint").alias("n_distinct"),
                (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("duplicate_rows"),
            ).where(F.col("duplicate_rows") > 0)
        )
    return _union(parts)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose ts falls outside the window of the unit they are filed under."""
    t = landed(spark, data_dir)
    parts = []
    for name in FEED_ORDER:
        off = FEEDS[name].day_offset
        d = logical_date()
        start = utc_midnight(F.date_add(d, off))
        end = utc_midnight(F.date_add(d, off + 1))
        df = t[name].where(F.col("ts").isNotNull() & ((F.col("ts") < start) | (F.col("ts") >= end)))
        parts.append(
            df.groupBy("country_code", d.alias("logical_date"), "ts")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("feed"), "country_code", "logical_date", "ts", "n_rows")
        )
    return _union(parts)


def freshness_by_zone(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age of each enabled zone's newest landing unit per feed (24 h warn, 48 h error)."""
    t = landed(spark, data_dir)
    wanted = (
        read_zones(spark, data_dir)
        .where(F.col("enabled"))
        .select("country_code", F.explode(F.array_distinct("feeds")).alias("feed"))
        .where(F.col("feed").isin(list(FEED_ORDER)))
        .distinct()
    )
    newest = _union(
        [
            t[name]
            .groupBy("country_code")
            .agg(F.max(logical_date()).alias("_d"))
            .select(F.lit(name).alias("feed"), "country_code", utc_midnight("_d").alias("newest_import"))
            for name in FEED_ORDER
        ]
    )
    j = wanted.join(newest, ["feed", "country_code"], "left").withColumn(
        "age_hours", age_hours(F.col("newest_import"), as_of)
    )
    status = (
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") <= WARN_AFTER_HOURS, "pass")
        .when(F.col("age_hours") <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return j.select("feed", "country_code", "newest_import", "age_hours", status.alias("status"))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, timestamps covered and null measures per feed and landing unit."""
    t = landed(spark, data_dir)
    parts = []
    for name in FEED_ORDER:
        f = FEEDS[name]
        nulls = [F.col(m).isNull() for m in f.measures]
        if f.name == "generation":
            bad = nulls[0]
            for c in nulls[1:]:
                bad = bad & c
        else:
            bad = nulls[0]
            for c in nulls[1:]:
                bad = bad | c
        g = t[name].groupBy("country_code", logical_date().alias("logical_date")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("ts").alias("n_ts"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
            F.count_if(F.col("ts").isNull()).alias("null_ts"),
            F.count_if(bad).alias("null_measure_rows"),
        )
        parts.append(g.select(F.lit(name).alias("feed"), *g.columns))
    return _union(parts)


def approx_distinct_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct timestamps per feed and zone."""
    t = landed(spark, data_dir)
    return _union(
        [
            t[name]
            .groupBy("country_code")
            .agg(F.approx_count_distinct("ts", 0.01).alias("approx_ts"))
            .select(F.lit(name).alias("feed"), "country_code", "approx_ts")
            for name in FEED_ORDER
        ]
    )
