"""Time-series building blocks over the landed feeds.

A *series* is one value per (country_code, ts): the largest non-null value of
a measure among the rows with that key (rows with a null ``ts`` and keys with
no value are dropped).  It is a hash aggregate with a map-side partial step.

Sequential operations (previous key, gaps, exponential smoothing) never use a
window over a whole zone: one zone may hold a third of all rows, and such a
window would put all of it into one task.  Instead the series is cut into
(zone, UTC day) chunks, the sequential step runs inside each chunk, and the
chunks are linked through a small per-chunk summary (one row per zone-day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridstack.feeds import GENERATION_CONSUMPTION, GENERATION_MEASURES, GENERATION_OUTPUT, RENEWABLE_OUTPUT

KEY = ("country_code", "ts")
CHUNK = "_chunk"
#: Most readings that are smoothed as one chunk.
SMOOTHED_ROWS = 500


def series(df: DataFrame, measure: str, alias: str | None = None) -> DataFrame:
    """Largest non-null ``measure`` per (country_code, ts), ts not null."""
    return (
        df.where(F.col("ts").isNotNull() & F.col(measure).isNotNull())
        .groupBy(*KEY)
        .agg(F.max(measure).alias(alias or measure))
    )


def series_multi(df: DataFrame, measures: Sequence[str], drop_all_null: bool = True) -> DataFrame:
    """Per (country_code, ts), the largest non-null value of each measure.

    Keys whose measures are all null are dropped when ``drop_all_null``.
    """
    g = df.where(F.col("ts").isNotNull()).groupBy(*KEY).agg(*[F.max(m).alias(m) for m in measures])
    if drop_all_null:
        g = g.where(F.coalesce(*[F.col(m) for m in measures]).isNotNull())
    return g


def total_of(cols: Sequence[str]) -> Column:
    """Sum of columns with NULL counted as 0."""
    return sum((F.coalesce(F.col(c), F.lit(0.0)) for c in cols), F.lit(0.0))


def generation_series(generation: DataFrame) -> DataFrame:
    """Generation series with ``total`` (16 output measures) and ``renewable``."""
    return series_multi(generation, GENERATION_MEASURES).withColumns(
        {
            "total": total_of(GENERATION_OUTPUT),
            "renewable": total_of(RENEWABLE_OUTPUT),
            "consumption": total_of(GENERATION_CONSUMPTION),
        }
    )


def with_previous(df: DataFrame, keys: Sequence[str], ts: str = "ts", carry: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<ts>`` and ``prev_<c>``: the preceding row of the same ``keys``.

    Rows must be unique per (keys, ts).  Inside a (keys, UTC day) chunk the
    predecessor comes from ``lag``; the first row of a chunk takes the last
    row of the nearest earlier non-empty chunk, found in a per-chunk summary
    (one row per zone-day), so no task ever holds a whole zone.
    """
    keys = list(keys)
    d = df.withColumn(CHUNK, F.to_date(ts))
    w = Window.partitionBy(*keys, CHUNK).orderBy(ts)
    d = d.withColumn(f"prev_{ts}", F.lag(ts).over(w))
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = d.groupBy(*keys, CHUNK).agg(F.max(F.struct(ts, *carry)).alias("_last"))
    link = last.select(
        *keys, CHUNK, F.lag("_last").over(Window.partitionBy(*keys).orderBy(CHUNK)).alias("_link")
    )
    d = d.join(link, [*keys, CHUNK], "left").withColumn("_first", F.col(f"prev_{ts}").isNull())
    first = F.col("_first")
    for c in [*carry, ts]:
        d = d.withColumn(f"prev_{c}", F.when(first, F.col(f"_link.{c}")).otherwise(F.col(f"prev_{c}")))
    return d.drop("_link", "_first", CHUNK)


def with_zone_values(df: DataFrame, per_zone: DataFrame) -> DataFrame:
    """Add the columns of ``per_zone``, which has one row per zone, to rows with a ``ts``.

    They are first spread over the zone's days and then joined on (zone, day),
    so a zone with a large share of all rows is spread over many tasks.
    """
    d = df.withColumn(CHUNK, F.to_date("ts"))
    days = d.select("country_code", CHUNK).distinct().join(per_zone, "country_code")
    return d.join(days, ["country_code", CHUNK]).drop(CHUNK)


def exponential_smoothing(s: DataFrame, value: str, alpha: float, keys: Sequence[str] = ("country_code",)) -> DataFrame:
    """``smoothed`` = alpha * value + (1 - alpha) * previous smoothed, per ``keys``
    in ``ts`` order; the first key of a series starts at its own value.

    The recurrence is linear, so it splits exactly into chunks.  Days with many
    readings are cut further, as beta^-k must stay a finite number.  Inside a
    chunk with positions i = 1..n, the chunk-local part is
    L_i = sum_{k<=i} alpha * beta^(i-k) * v_k (beta = 1 - alpha), computed
    as beta^i * cumsum(alpha * v_k * beta^-k) with a window bounded by one
    day.  Each chunk's carry-in S satisfies S_c = L_last(c-1) + beta^n(c-1)
    * S_(c-1); that scan runs over the small per-chunk summary, in order,
    with the ``aggregate`` higher-order function.  Finally
    smoothed_i = L_i + beta^i * S_c.  The first key is handled by seeding
    S of the first chunk with the first value.
    """
    keys = list(keys)
    beta = 1.0 - alpha
    day = F.unix_date(F.to_date("ts")).cast("bigint")
    d = s.withColumn("_i", F.row_number().over(Window.partitionBy(*keys, day).orderBy("ts")) - 1)
    d = d.withColumn(CHUNK, day * (1 << 32) + F.floor(F.col("_i") / SMOOTHED_ROWS)).withColumn("_i", F.col("_i") % SMOOTHED_ROWS + 1)
    w = Window.partitionBy(*keys, CHUNK).orderBy("ts")
    scaled = F.lit(alpha) * F.col(value) * F.pow(F.lit(beta), -F.col("_i"))
    cum = F.sum(scaled).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_local", cum * F.pow(F.lit(beta), F.col("_i")))
    summary = d.groupBy(*keys, CHUNK).agg(
        F.max(F.struct("_i", "_local")).alias("_end"),
        F.min(F.struct("ts", F.col(value).alias("v"))).alias("_start"),
    )
    chunks = summary.groupBy(*keys).agg(
        F.sort_array(
            F.collect_list(F.struct(F.col(CHUNK), F.col("_end._i").alias("n"), F.col("_end._local").alias("l"), F.col("_start.v").alias("v0")))
        ).alias("_c")
    )
    first_v = F.col("_c")[0]["v0"]
    init = F.array().cast("array<struct<chunk:bigint,s:double>>")
    scan = F.aggregate(
        F.col("_c"),
        F.struct(init.alias("out"), first_v.alias("carry")),
        lambda acc, x: F.struct(
            F.concat(acc["out"], F.array(F.struct(x[CHUNK].alias("chunk"), acc["carry"].alias("s")))).alias("out"),
            (x["l"] + F.pow(F.lit(beta), x["n"]) * acc["carry"]).alias("carry"),
        ),
    )
    carries = chunks.select(*keys, F.explode(scan["out"]).alias("_o")).select(
        *keys, F.col("_o.chunk").alias(CHUNK), F.col("_o.s").alias("_carry")
    )
    out = d.join(carries, [*keys, CHUNK], "left")
    smoothed = F.col("_local") + F.pow(F.lit(beta), F.col("_i")) * F.col("_carry")
    return out.withColumn("smoothed", smoothed).drop(CHUNK, "_i", "_local", "_carry")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each ``keys`` group by ``order``, with their rank.

    Two stages: the top ``n`` of each (keys, UTC day) chunk first (bounded
    windows), then the top ``n`` of the surviving candidates per key (at most
    ``n`` per day).  The result is exact because every global top-``n`` row
    is in the top ``n`` of its own day.
    """
    keys = list(keys)
    day = F.to_date("ts")
    w1 = Window.partitionBy(*keys, day).orderBy(*order)
    cand = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= n).drop("_r")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= n)
