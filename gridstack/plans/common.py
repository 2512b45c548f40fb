"""Helpers shared by the jobs: loading the four landed feeds and their series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridstack.feeds import FEED_ORDER
from gridstack.operators.warehouse import stage
from gridstack.sources.tables import read_feed

# Evaluation instants used by the scheduled daily run of the sample period.
DEFAULT_AS_OF = "2024-04-01 07:00:00"
DEFAULT_AS_OF_DATE = "2024-04-01"
CALENDAR_AS_OF = "2024-12-31"


def landed(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four landed feeds keyed by feed name."""
    return {name: read_feed(spark, data_dir, name) for name in FEED_ORDER}


def staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four staged feeds keyed by feed name."""
    return {name: stage(df, name) for name, df in landed(spark, data_dir).items()}
