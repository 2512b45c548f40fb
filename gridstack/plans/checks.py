"""Check jobs over the landed feeds: not-null, freshness, uniqueness, contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstack.feeds import FEED_ORDER
from gridstack.operators import checks
from gridstack.plans.common import DEFAULT_AS_OF, landed, staged
from gridstack.sources.tables import read_feed_as_is


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the nine required columns, pass or fail each."""
    return checks.check_not_null(spark, landed(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age of each feed's newest landing date at ``as_of`` (24 h warn, 48 h error)."""
    return checks.check_freshness(spark, landed(spark, data_dir), as_of)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys (zone, ts) with more than one distinct staged row, per feed."""
    return checks.check_unique(staged(spark, data_dir))


def check_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual columns and types of the landed feeds against the declared contract."""
    tables = {name: read_feed_as_is(spark, data_dir, name) for name in FEED_ORDER}
    return checks.check_contract(spark, tables)
