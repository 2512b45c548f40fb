"""The mart tables: declared before data exists, described, and released only when checked."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack import session
from gridstack.feeds import FEEDS
from gridstack.functions import utc_date
from gridstack.operators import warehouse as wh
from gridstack.operators.calendar import dim_date
from gridstack.plans.common import DEFAULT_AS_OF_DATE, landed
from gridstack.plans.refresh import FACTS, MODELS, STAGING, write_models
from gridstack.sources import names, published
from gridstack.sources.catalog import with_comments
from gridstack.sources.published import DAY_COLUMN, MONTH_COLUMN
from gridstack.sources.tables import feed_schema

MARTS = (*FACTS, "dim_date")

#: The staging models that each fact is built from.
BUILT_FROM = {
    "fct_actual_load": (STAGING["actual_load"],),
    "fct_forecast": (STAGING["load_forecast"], STAGING["wind_and_solar_forecast"]),
    "fct_generation": (STAGING["generation"],),
}


def declare_marts(spark: SparkSession, root: str) -> list[str]:
    """Give every mart table that has no version under ``root`` an empty one, and name them all.

    From then on SQL over the names works, and each name keeps its columns,
    types and comments when data comes.
    """
    session.prepare(spark)
    staged = {name: wh.stage(spark.createDataFrame([], feed_schema(feed)), name) for name, feed in FEEDS.items()}
    facts = {
        "fct_actual_load": wh.fact(staged["actual_load"], "actual_load"),
        "fct_forecast": wh.fact_forecast(staged["load_forecast"], staged["wind_and_solar_forecast"]),
        "fct_generation": wh.fact(staged["generation"], "generation"),
    }
    tables = {name: published.with_day(df) for name, df in facts.items()}
    tables["dim_date"] = dim_date(spark, DEFAULT_AS_OF_DATE).withColumn(MONTH_COLUMN, F.to_date("date"))
    released = published.newest_release(spark, root)
    new = {name: published.declare(spark, root, name, with_comments(df).schema) for name, df in tables.items() if name not in released}
    if new:
        published.write_release(spark, root, new)
    return names.name_release(spark, root)


def described(spark: SparkSession, tables: tuple[str, ...] = MARTS) -> DataFrame:
    """One row per column of the named tables: type, comment, and how many rows have a value in it."""
    parts = []
    for name in tables:
        columns = spark.catalog.listColumns(name)
        rows = [
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c.name).alias("column_name"),
                F.lit(c.dataType).alias("data_type"),
                F.lit(c.description).alias("comment"),
                F.col(f"_{i}").alias("n_values"),
            )
            for i, c in enumerate(columns, 1)
        ]
        counts = spark.table(name).agg(F.count("*").alias("n_rows"), *(F.count(F.col(c.name)).alias(f"_{i}") for i, c in enumerate(columns, 1)))
        parts.append(counts.select("n_rows", F.inline(F.array(*rows))).withColumn("table_name", F.lit(name)))
    return reduce(DataFrame.union, parts).select("table_name", "position", "column_name", "data_type", "comment", "n_rows", "n_values")


def declared_marts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF_DATE) -> DataFrame:
    """Declare the four mart tables, fill them, and describe every column."""
    root = session.work_dir(spark, "warehouse")
    declare_marts(spark, root)
    published.write_release(spark, root, write_models(spark, landed(spark, data_dir), root, as_of, MARTS))
    names.name_release(spark, root)
    return described(spark)


def model_checks(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(model, check, failures) for built but unreleased versions, one scan of each for its null and calendar checks.

    ``not_null`` counts rows without a key column, ``unique`` keys with several
    rows, and ``in_calendar`` rows of facts on days that the calendar lacks.
    """
    built = {name: published.read_version(spark, path) for name, path in paths.items()}
    parts = []
    for name, rows in built.items():
        keys = ["date"] if name == "dim_date" else ["country_code", "ts"]
        lacks_key = reduce(lambda a, b: a | b, (F.col(k).isNull() for k in keys))
        counts = {"not_null": F.count_if(lacks_key)}
        if name in BUILT_FROM:
            days = built["dim_date"].select(utc_date("date").alias("day"), F.lit(True).alias("known")).distinct()
            rows = rows.join(days, F.col(DAY_COLUMN) == F.col("day"), "left")
            counts["in_calendar"] = F.count_if(F.col("ts").isNotNull() & F.col("known").isNull())
        found = rows.agg(*(n.alias(check) for check, n in counts.items()))
        parts.append(found.unpivot([], list(counts), "check", "failures").withColumn("model", F.lit(name)))
        repeated = rows.where(~lacks_key).groupBy(*keys).count().where("count > 1")
        parts.append(repeated.agg(F.count("*").alias("failures")).select(F.lit("unique").alias("check"), "failures", F.lit(name).alias("model")))
    return reduce(DataFrame.union, parts).select("model", "check", "failures")


def release_checked(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of=DEFAULT_AS_OF_DATE) -> DataFrame:
    """Build every model, check the built tables, and release those that pass; return the report.

    A fact is held back as well if a staging model that it is built from
    fails.  A model held back keeps its previous version.  Keys with several
    rows are a warning only, as readings that contradict each other are kept.
    The report is released too, as ``model_checks``.
    """
    paths = write_models(spark, tables, root, as_of, MODELS)
    found = model_checks(spark, paths).collect()
    failed = {row["model"] for row in found if row["failures"] and row["check"] != "unique"}
    held = failed | {name for name, sources in BUILT_FROM.items() if failed.intersection(sources)}
    rows = [
        (row["model"], row["check"], row["failures"], "pass" if not row["failures"] else "warn" if row["check"] == "unique" else "fail", row["model"] not in held)
        for row in found
    ]
    report = spark.createDataFrame(rows, "model string, check string, failures bigint, status string, released boolean")
    released = {name: path for name, path in paths.items() if name not in held}
    published.write_release(spark, root, released | {"model_checks": published.publish(report, root, "model_checks")})
    names.name_release(spark, root)
    return report


def release_checked_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and release the models over the landed feeds."""
    return release_checked(spark, landed(spark, data_dir), session.work_dir(spark, "warehouse"))
