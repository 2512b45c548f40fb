"""Landing-area jobs: scan with a date range, replace units, expire old units.

Each job first lays the given feed table out as a landing area (below the
session's checkpoint folder) and then works on that layout, exactly as it would on a production landing area.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridstack import session
from gridstack.feeds import ACTUAL_LOAD
from gridstack.operators import ingest as ing
from gridstack.plans.common import DEFAULT_AS_OF_DATE
from gridstack.sources import catalog
from gridstack.sources.landing import landing_columns, read_landing, write_landing
from gridstack.sources.tables import read_feed, read_fetches, read_readings

RETENTION_DAYS = 30


def _laid_out(spark: SparkSession, data_dir: str, feed_name: str) -> str:
    root = session.work_dir(spark, "landing")
    write_landing(read_feed(spark, data_dir, feed_name), root, feed_name)
    return root


def landing_scan(
    spark: SparkSession, data_dir: str, feed_name: str = ACTUAL_LOAD.name, start=None, end=None
) -> DataFrame:
    """One feed's landing area, optionally only logical dates ``start``..``end``."""
    return read_landing(spark, _laid_out(spark, data_dir, feed_name), feed_name, start, end)


def landing_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land a new actual-load batch over the existing landing; return the result.

    The batch is what the ingest job lands from the call log: its units
    replace their old rows completely and every other unit stays as it was.
    """
    root = _laid_out(spark, data_dir, ACTUAL_LOAD.name)
    fetches, readings = read_fetches(spark, data_dir), read_readings(spark, data_dir)
    resolved = ing.winning_readings(fetches, readings, [ACTUAL_LOAD.name])
    write_landing(ing.landing_rows(resolved, ACTUAL_LOAD.name), root, ACTUAL_LOAD.name)
    return read_landing(spark, root, ACTUAL_LOAD.name)


def partition_retention(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF_DATE, max_age_days: int | None = RETENTION_DAYS
) -> DataFrame:
    """Expire actual-load units older than ``max_age_days`` before ``as_of``.

    The landing is held in a managed, unit-partitioned table; expired days
    are dropped through the catalog, which removes their folders too.
    """
    db = catalog.database_at(spark, f"landing_{uuid.uuid4().hex[:10]}", session.work_dir(spark, "catalog"))
    table = f"{db}.{ACTUAL_LOAD.name}"
    catalog.declare_feed_table(spark, table, ACTUAL_LOAD.name)
    catalog.insert_units(read_feed(spark, data_dir, ACTUAL_LOAD.name), table)
    catalog.expire_partitions(spark, table, as_of, max_age_days)
    return spark.table(table).select(*landing_columns(ACTUAL_LOAD))
