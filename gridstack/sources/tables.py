"""Declared schemas and readers for the input tables.

Every reader applies a declared schema instead of inferring one, so a file
whose column types drift fails loudly or reads as NULL rather than silently
changing types.  Readers take a folder holding ``<name>.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridstack import session
from gridstack.feeds import FEEDS, Feed

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType(), False),
        T.StructField("eic_code", T.StringType(), False),
        T.StructField("zone_name", T.StringType(), True),
        T.StructField("country", T.StringType(), False),
        T.StructField("feeds", T.ArrayType(T.StringType()), False),
        T.StructField("enabled", T.BooleanType(), False),
        T.StructField("added_at", T.TimestampType(), False),
    ]
)

FETCHES_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("feed", T.StringType(), False),
        T.StructField("country_code", T.StringType(), False),
        T.StructField("logical_date", T.DateType(), False),
        T.StructField("window_start", T.TimestampType(), False),
        T.StructField("window_end", T.TimestampType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("error_text", T.StringType(), True),
        T.StructField("attempt", T.IntegerType(), False),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("country_code", T.StringType(), False),
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("label", T.StringType(), False),
        T.StructField("metric", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)

RECEIPTS_SCHEMA = T.StructType([T.StructField("fetch_id", T.LongType(), False), T.StructField("row_count", T.LongType(), True)])

PATH_COLUMNS = ("year", "month", "day")


def feed_schema(feed: Feed, with_path: bool = True) -> T.StructType:
    """Declared columns of a landed feed: ts, country_code, measures[, year, month, day]."""
    fields = [
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("country_code", T.StringType(), True),
    ]
    fields += [T.StructField(m, T.DoubleType(), True) for m in feed.measures]
    if with_path:
        fields += [T.StructField(p, T.IntegerType(), True) for p in PATH_COLUMNS]
    return T.StructType(fields)


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None) -> DataFrame:
    session.prepare(spark)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "zones", ZONES_SCHEMA)


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "fetches", FETCHES_SCHEMA)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "readings", READINGS_SCHEMA)


def read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "receipts", RECEIPTS_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """A landed feed exported as one table with year, month, day columns."""
    return _read(spark, data_dir, feed_name, feed_schema(FEEDS[feed_name]))


def read_feed_as_is(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """A landed feed with the schema its files carry (for contract checks)."""
    return _read(spark, data_dir, feed_name, None)
