"""From the API call log and response rows to landing rows.

A landing unit is (feed, country_code, logical_date).  Each unit is polled
several times and revised later; the unit's *winning* fetch is its ``ok``
fetch with the latest ``fetched_at`` (ties to the larger ``fetch_id``), and
only that fetch's rows land.  All of this is plain aggregation: the winner is
``max(struct(fetched_at, fetch_id))`` per unit (partial aggregation, no
window over a whole zone), and the landing rows are a conditional ``max`` per
(unit, ts) over the winner's rows.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstack.feeds import FEED_ORDER, FEEDS, METRICS, PRODUCTION_TYPES, feed as get_feed
from gridstack.functions import nan_to_null, normalize_label, snake, utc_midnight

UNIT = ("feed", "country_code", "logical_date")


def unique_fetches(fetches: DataFrame) -> DataFrame:
    """The call log with rows logged twice (same fetch_id) counted once."""
    return fetches.dropDuplicates(["fetch_id"])


def winners(fetches: DataFrame, feeds: Iterable[str] | None = None) -> DataFrame:
    """One row per unit with an ``ok`` fetch: its winning fetch_id and fetched_at."""
    f = unique_fetches(fetches).where(F.col("status") == "ok")
    if feeds is not None:
        f = f.where(F.col("feed").isin(list(feeds)))
    best = F.max(F.struct("fetched_at", "fetch_id")).alias("w")
    return f.groupBy(*UNIT).agg(best).select(
        *UNIT, F.col("w.fetch_id").alias("fetch_id"), F.col("w.fetched_at").alias("fetched_at")
    )


def winning_readings(fetches: DataFrame, readings: DataFrame, feeds: Iterable[str] | None = None) -> DataFrame:
    """Readings of each unit's winning fetch, tagged with the unit.

    Readings of fetches missing from the log, and of losing fetches, drop out
    in the semi join on ``fetch_id``.  It takes the ids alone, so few bytes that
    Spark can broadcast them for far longer logs than whole units, and then only
    the winners' rows are shuffled.
    """
    w = winners(fetches, feeds).select("fetch_id", *UNIT)
    r = readings.select("fetch_id", "ts", "label", "metric", "value")
    return r.join(w.select("fetch_id"), "fetch_id", "left_semi").join(w, "fetch_id")


def _usual_measures(measures: Iterable[str], metric: str) -> Column:
    """A map from production types, in their usual spelling, to the measures that they fill under ``metric``."""
    names = {kind: re.sub("[^a-z0-9]+", "_", f"{kind} {metric}".lower()) for kind in PRODUCTION_TYPES}
    return F.create_map(*(F.lit(text) for kind, name in names.items() if name in measures for text in (kind, name)))


def measure_name(feed_name: str, label: str = "label", metric: str = "metric") -> Column:
    """The measure column a reading fills, or NULL for an unknown label.

    Fixed-label feeds match the normalised label; the generation feed uses
    ``snake(label) + '_' + snake(metric)`` and keeps only the 19 measures.
    Labels in their usual spelling are looked up as they are, and only the
    others go through regular expressions.
    """
    f = get_feed(feed_name)
    if f.by_snake_name:
        usual = F.coalesce(*(F.when(F.col(metric) == m, _usual_measures(f.measures, m)[F.col(label)]) for m in METRICS))
        name = F.concat(snake(label), F.lit("_"), snake(metric))
        return F.coalesce(usual, F.when(name.isin(list(f.measures)), name))
    spellings = [(F.lower(label), lab, meas) for lab, meas in f.labels.items()]
    spellings += [(normalize_label(label), lab, meas) for lab, meas in f.labels.items()]
    return F.coalesce(*(F.when(spelled == lab, F.lit(meas)) for spelled, lab, meas in spellings))


def unit_path_columns(logical_date: Column | str = "logical_date") -> list[Column]:
    d = F.col(logical_date) if isinstance(logical_date, str) else logical_date
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]


def known_measure() -> Column:
    """The measure that a reading fills under the feed it came from (columns feed, label, metric), else NULL."""
    return F.coalesce(*[F.when(F.col("feed") == name, measure_name(name)) for name in FEED_ORDER])


def landing_rows(unit_readings: DataFrame, feed_name: str) -> DataFrame:
    """Pivot one feed's winning readings to landing rows.

    One row per (unit, ts) that has at least one reading naming a measure;
    each measure is the largest non-null, non-NaN value, else NULL.  A null
    ``ts`` forms one group.  Rows outside the request window are kept.
    """
    f = get_feed(feed_name)
    # Labels are matched above the join with the winners. As a filter on the
    # readings, Spark would move it below and match those of every losing fetch.
    r = unit_readings.where(F.col("feed") == feed_name).withColumn("_m", measure_name(feed_name))
    v = nan_to_null("value")
    aggs = [F.max(F.when(F.col("_m") == m, v)).alias(m) for m in f.measures]
    # A unit has exactly one winning fetch, so grouping by the fetch as well
    # changes nothing in the result but lets the aggregate reuse the join's
    # partitioning on fetch_id instead of shuffling the readings again.
    g = r.groupBy("fetch_id", "country_code", "logical_date", "ts").agg(F.count("_m").alias("_known"), *aggs)
    return g.where(F.col("_known") > 0).select("ts", "country_code", *f.measures, *unit_path_columns())


def landed_row_counts(unit_readings: DataFrame) -> DataFrame:
    """(unit, landed_rows) that ``landing_rows`` makes of the winning readings of all feeds.

    A null ``ts`` is a slot of its own.
    """
    slots = unit_readings.where(known_measure().isNotNull()).select(*UNIT, "ts").distinct()
    return slots.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("landed_rows"))


def units_without_ok(fetches: DataFrame, feeds: Iterable[str] | None = None) -> DataFrame:
    """Units in the log that never got an ``ok`` answer, with their call count."""
    f = unique_fetches(fetches)
    if feeds is not None:
        f = f.where(F.col("feed").isin(list(feeds)))
    return (
        f.groupBy(*UNIT)
        .agg(F.count(F.lit(1)).alias("calls"), F.max((F.col("status") == "ok").cast("int")).alias("_ok"))
        .where(F.col("_ok") == 0)
        .drop("_ok")
    )


def unknown_labels(fetches: DataFrame, readings: DataFrame) -> DataFrame:
    """Readings whose label names no measure of their feed, grouped by label.

    One row per (feed, normalised label, metric) with every reading row
    counted and the number of distinct fetches carrying it.  Rows are first
    counted per (fetch, label as stored, metric); only those few groups are
    joined with the log and go through the regular expressions.
    """
    f = unique_fetches(fetches).select("fetch_id", "feed")
    per_fetch = readings.groupBy("fetch_id", "label", "metric").agg(F.count(F.lit(1)).alias("_n")).join(f, "fetch_id")
    return per_fetch.where(known_measure().isNull()).groupBy("feed", normalize_label("label").alias("label_norm"), "metric").agg(
        F.sum("_n").alias("n_rows"), F.countDistinct("fetch_id").alias("n_fetches")
    )


def request_grid(zones: DataFrame, start, end, feeds: Iterable[str] | None = None) -> DataFrame:
    """The API requests of a run: one per feed, enabled zone and logical date.

    Dates come from ``sequence`` exploded per (feed, zone) row, so the grid is
    built without a join.  Forecast windows start the day after the logical
    date they are filed under.  ``start`` after ``end`` gives no rows.
    """
    wanted = list(feeds) if feeds is not None else list(FEED_ORDER)
    start_d = F.lit(str(start)).cast("date")
    end_d = F.lit(str(end)).cast("date")
    pairs = (
        zones.where(F.col("enabled"))
        .select(F.explode(F.array_distinct("feeds")).alias("feed"), "country_code")
        .where(F.col("feed").isin(wanted))
        .distinct()
        .where(start_d <= end_d)
    )
    grid = pairs.select("feed", "country_code", F.explode(F.sequence(start_d, end_d)).alias("logical_date"))
    offset = F.lit(0)
    for name in wanted:
        offset = F.when(F.col("feed") == name, F.lit(FEEDS[name].day_offset)).otherwise(offset)
    window_start = utc_midnight(F.date_add("logical_date", offset))
    return grid.select(
        "feed",
        "country_code",
        "logical_date",
        window_start.alias("window_start"),
        utc_midnight(F.date_add("logical_date", offset + 1)).alias("window_end"),
    )


def missing_requests(grid: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Grid rows whose landing unit has no row yet (left anti join per feed)."""
    parts = []
    for name, df in landed.items():
        units = df.select(
            "country_code", F.make_date("year", "month", "day").alias("logical_date")
        ).distinct()
        parts.append(grid.where(F.col("feed") == name).join(units, ["country_code", "logical_date"], "left_anti"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "country_code", "logical_date", "window_start", "window_end")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])
