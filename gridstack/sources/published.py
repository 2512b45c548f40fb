"""Published warehouse tables: atomic full refresh by versioned folders.

A publish never overwrites in place (a failed static overwrite would already
have deleted the old files).  Each refresh writes a new folder::

    <root>/<name>/v<nanoseconds>-<id>/ts_day=YYYY-MM-DD/part-*.parquet

and a release, one small file, says which version of each table is current.
Readers go through the newest release.  Readers of the previous one are
unaffected, a stopped or failed refresh is invisible, and stale days of an
earlier version can never leak into a new one.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstack import session
from gridstack.functions import utc_date

DAY_COLUMN = "ts_day"
MONTH_COLUMN = "date_month"


def _version_name() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def with_day(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``ts_day``, the UTC date of ``ts`` (null for a null ``ts``)."""
    return df.withColumn(DAY_COLUMN, utc_date(ts))


def publish(
    df: DataFrame,
    root: str,
    name: str,
    partition_by: str | None = None,
    sort_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as a new complete version of table ``name``; return its path.

    With ``sort_by`` the rows are range-partitioned on (partition, sort keys):
    each task writes a contiguous, sorted slice, so a large day is spread
    over several files whose min/max statistics do not overlap, and a
    filter on the sort key skips both folders and files.
    """
    spark = df.sparkSession
    session.prepare(spark)
    path = f"{root.rstrip('/')}/{name}/{_version_name()}"
    session.write_text(spark, _schema_path(path), df.schema.json())
    out = df
    keys = ([partition_by] if partition_by else []) + list(sort_by)
    if keys:
        # A given number keeps small days apart: each is a file of its own, and files take most of the time.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return path


def declare(spark: SparkSession, root: str, name: str, schema: T.StructType) -> str:
    """Make an empty version of table ``name`` with the given columns; return its path."""
    path = f"{root.rstrip('/')}/{name}/{_version_name()}"
    session.write_text(spark, _schema_path(path), schema.json())
    fs, folder = session.hadoop_fs(spark, path)
    fs.mkdirs(folder)
    return path


def _schema_path(version: str) -> str:
    table, _, name = version.rpartition("/")
    return f"{table}/_schemas/{name}"


def version_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema, column comments included, that a version was published with."""
    return T.StructType.fromJson(json.loads(session.read_text(spark, _schema_path(path))))


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """Read one version with the schema it was published with, so that an empty table reads back as one."""
    return spark.read.schema(version_schema(spark, path)).parquet(path)


def read_published(
    spark: SparkSession,
    root: str,
    name: str,
    ts_from=None,
    ts_to=None,
) -> DataFrame:
    """Read ``name`` as of the newest release.

    ``ts_from``/``ts_to`` (inclusive) filter on ``ts`` and, for day-partitioned
    tables, on ``ts_day`` too, so that partitions outside the range are pruned.
    """
    session.prepare(spark)
    df = read_release_table(spark, root, name)
    has_day = DAY_COLUMN in df.columns
    if ts_from is not None:
        lo = F.lit(str(ts_from)).cast("timestamp")
        df = df.where(F.col("ts") >= lo)
        if has_day:
            df = df.where(F.col(DAY_COLUMN) >= F.to_date(lo))
    if ts_to is not None:
        hi = F.lit(str(ts_to)).cast("timestamp")
        df = df.where(F.col("ts") <= hi)
        if has_day:
            df = df.where(F.col(DAY_COLUMN) <= F.to_date(hi))
    return df


RELEASES = "_releases"


def write_release(spark: SparkSession, root: str, paths: dict[str, str]) -> str:
    """Make already-written versions the current ones, all at once.

    A release is one small file.  Tables that ``paths`` doesn't name keep the
    version that they had.  One writer at a time is expected.
    """
    release = f"{root.rstrip('/')}/{RELEASES}/{_version_name()}"
    session.write_text(spark, release, json.dumps(newest_release(spark, root) | paths, indent=1))
    return release


def newest_release(spark: SparkSession, root: str) -> dict[str, str]:
    """Name -> version path of the newest release (empty if none)."""
    base = f"{root.rstrip('/')}/{RELEASES}"
    found = session.list_names(spark, base)
    return json.loads(session.read_text(spark, f"{base}/{found[-1]}")) if found else {}


def read_release_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` as of the newest release."""
    paths = newest_release(spark, root)
    if name not in paths:
        raise FileNotFoundError(f"table {name!r} is not in the newest release under {root}")
    return read_version(spark, paths[name])
