"""Source views, staging, facts and the long forecast view.

Staging is a whole-row DISTINCT over the zone, timestamp and measures after
dropping the landing date: identical readings landed under two logical dates
collapse, while two different values for one (zone, ts) both stay.  Spark
plans it as a hash aggregate with a map-side partial step, so repeated rows
are removed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstack.feeds import GENERATION, LOAD_FORECAST, WIND_SOLAR, feed as get_feed
from gridstack.functions import import_date


def source_view(landed: DataFrame, feed_name: str) -> DataFrame:
    """Landed rows with the logical date turned into a zoneless ``import_date``."""
    f = get_feed(feed_name)
    return landed.select("country_code", "ts", *f.measures, import_date().alias("import_date"))


def stage(rows: DataFrame, feed_name: str) -> DataFrame:
    """Whole-row de-duplication of (country_code, ts, measures); nulls compare equal."""
    f = get_feed(feed_name)
    return rows.select("country_code", "ts", *f.measures).distinct()


def fact(staged: DataFrame, feed_name: str, keep_country: bool = True) -> DataFrame:
    """Fact rows: the staged rows unchanged (conflicts for one key both stay).

    ``keep_country=False`` gives the narrower shape without the zone.
    """
    f = get_feed(feed_name)
    cols = (["country_code"] if keep_country else []) + ["ts", *f.measures]
    return staged.select(*cols)


def fact_forecast(
    staged_load: DataFrame,
    staged_wind_solar: DataFrame,
    keys: Sequence[str] = ("country_code", "ts"),
) -> DataFrame:
    """Load forecast left-joined to wind and solar forecast.

    With the default keys each load row meets the renewables of its own zone
    and timestamp.  ``keys=("ts",)`` joins on the timestamp alone: zones mix
    and rows multiply, and the zone is not output.  Null keys never match.
    """
    keys = list(keys)
    load = staged_load.select(*keys, F.col(LOAD_FORECAST.measures[0]).alias("load"))
    ws = staged_wind_solar.select(*keys, *WIND_SOLAR.measures)
    joined = load.join(ws, keys, "left")
    lead = ["country_code"] if "country_code" in keys else []
    return joined.select(*lead, "ts", "load", *WIND_SOLAR.measures)


def forecast_by_type(fact_rows: DataFrame, ordered: bool = True) -> DataFrame:
    """Unpivot each forecast fact row into four typed rows, NULLs kept.

    ``DataFrame.unpivot`` scans the fact once (an Expand node) instead of four
    unioned scans.  The value column is named ``load`` for every type.
    """
    ids = [c for c in ("country_code", "ts") if c in fact_rows.columns]
    values = [
        F.col("load").alias("consumption"),
        F.col("solar"),
        F.col("wind_offshore"),
        F.col("wind_onshore"),
    ]
    long = fact_rows.unpivot(ids, values, "type", "load")
    long = long.select(*ids, "type", "load")
    if ordered:
        order = [F.col("ts").asc_nulls_first(), F.col("type")]
        if "country_code" in ids:
            order.append(F.col("country_code"))
        long = long.orderBy(*order)
    return long


__all__ = ["GENERATION", "fact", "fact_forecast", "forecast_by_type", "source_view", "stage"]
