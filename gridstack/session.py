"""Session settings and the shared work folder.

Jobs that write (landing units, published tables, streaming sinks and
checkpoints) put their files below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; it is read from the session and never replaced.  Only a local
session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

_SESSION_DEFAULTS = {
    # All instants are UTC; dates derived from them are UTC dates.
    "spark.sql.session.timeZone": "UTC",
    # Microsecond instants in Parquet keep min/max statistics usable.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on (UTC, microsecond Parquet)."""
    for key, value in _SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local runs."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    local = tempfile.mkdtemp(prefix="gridstack-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def at_once(*jobs: Callable[[], T], threads: int = 4) -> list[T]:
    """Run independent Spark jobs side by side; their results in order."""
    with ThreadPoolExecutor(threads) as pool:
        return [run.result() for run in [pool.submit(job) for job in jobs]]


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    stamp = time.strftime("%Y%m%d%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/gridstack/{label}/{stamp}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path objects for ``path`` (any Spark-supported scheme)."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, without hidden ones (empty when it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    names = (s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else ()
    return sorted(name for name in names if name[0] not in "._")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears under its name only when it is whole."""
    fs, jpath = hadoop_fs(spark, path)
    part = hadoop_fs(spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}")[1]
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(part, jpath):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, jpath = hadoop_fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
