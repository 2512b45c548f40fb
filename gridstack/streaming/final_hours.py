"""Hourly load that is final: every hour comes out once, when no more of its readings count.

Readings of an hour count until a day after its end.  The stream's watermark
is the latest landing time seen in any zone.  When it passes an hour's limit,
the hour is written and its readings leave the state, so the state holds about two days
of readings per zone however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridstack.streaming.jobs import source

ARRIVALS_SCHEMA = "country_code string, ts timestamp, actual_load double, landed_at timestamp"
FINAL_SCHEMA = "country_code string, hour_start timestamp, mean_mw double, n_slots long"
#: Microseconds after an hour's start at which it closes: the hour itself and a day.
HOUR, CLOSES = 3_600_000_000, 25 * 3_600_000_000
#: Rows may come this much after others that landed later, for example when a poll is spread over two batches.
GRACE_MS = 3_600_000


def _close_hours(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a zone's new readings to its open hours, and put out those that have closed."""
    order = ["ts", "landed", "value"]
    slots = pd.DataFrame(dict(zip(order, state.get if state.exists else ([], [], [])))).astype({"ts": "int64", "landed": "int64", "value": "float64"})
    for batch in batches:
        new = batch.loc[batch["counts"], order]
        if len(new):
            # Of one slot's readings the last to land holds, or the larger of two that landed together.
            slots = (pd.concat([slots, new]) if len(slots) else new).sort_values(order).drop_duplicates("ts", keep="last")
    hours = slots["ts"] // HOUR * HOUR
    closed = (hours + CLOSES) // 1000 < state.getCurrentWatermarkMs()
    left = slots[~closed]
    if len(left):
        state.update(tuple(left[c].tolist() for c in order))
        state.setTimeoutTimestamp(int((hours[~closed].min() + CLOSES) // 1000))
    elif state.exists:
        state.remove()
    found = slots[closed].groupby(hours[closed])["value"].agg(["mean", "size"])
    starts = pd.to_datetime(found.index.to_numpy(np.int64), unit="us")
    if len(found):
        yield pd.DataFrame({"country_code": key[0], "hour_start": starts, "mean_mw": found["mean"].to_numpy(), "n_slots": found["size"].to_numpy(np.int64)})


def final_hourly_load(arrivals: DataFrame) -> DataFrame:
    """(country_code, hour_start, mean_mw, n_slots) of every hour that has closed, from a stream of arrivals.

    Readings without time or value, and those that land after their hour's
    limit, don't count, but they move time on like any other.
    """
    ts, landed = F.unix_micros("ts"), F.unix_micros("landed_at")
    closes = ts - F.pmod(ts, F.lit(HOUR)) + CLOSES
    # Rows that don't count are left out after the watermark only, as they move time on.
    counts = F.coalesce((landed <= closes) & ~F.isnan("actual_load") & F.col("actual_load").isNotNull(), F.lit(False))
    timed = arrivals.where("landed_at IS NOT NULL").select(
        "country_code",
        F.coalesce(ts, F.lit(0)).alias("ts"),
        landed.alias("landed"),
        F.coalesce("actual_load", F.lit(0.0)).alias("value"),
        counts.alias("counts"),
        # The watermark has whole milliseconds, so landing times are rounded up to them.
        F.timestamp_millis(F.ceil(landed / 1000) + GRACE_MS).alias("seen"),
    )
    return (
        timed.withWatermark("seen", f"{GRACE_MS} milliseconds")
        .groupBy("country_code")
        .applyInPandasWithState(_close_hours, FINAL_SCHEMA, "ts array<long>, landed array<long>, value array<double>", "append", GroupStateTimeout.EventTimeTimeout)
    )


def write_final_hours(spark: SparkSession, arrivals_path: str, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append every hour to the Parquet folder ``sink`` when it closes; stops and restarts lose and repeat nothing."""
    hours = final_hourly_load(source(spark, arrivals_path, ARRIVALS_SCHEMA))
    writer = hours.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start(sink)
