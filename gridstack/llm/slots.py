"""Sharding by fixed virtual slots.

Documents hash into a fixed number of slots, far more than there are shards.
Bytes are summed per slot, and a small versioned table says which shard holds
which slot.  To rebalance, or to add shards, that table is edited and only the
documents of moved slots travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from gridstack.llm.columns import stored, text_of

SLOTS = 8192
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16


def with_slot(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``slot``, hashed from ``doc_id``, or from the text where the id is null."""
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    return docs.withColumn("slot", F.pmod(key, F.lit(slots)).cast("int"))


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(slot, bytes, rows) of every slot, empty ones too, for records that have a ``slot`` and a ``size``."""
    held = records.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    none = F.lit(0).cast("long")
    return every.join(held, "slot", "left").select("slot", F.coalesce("bytes", none).alias("bytes"), F.coalesce("rows", none).alias("rows"))


def _fill(slots: Column, loads: Column) -> Column:
    """Hand slots out, largest first, each to the shard that holds the fewest bytes so far."""
    start = F.struct(loads.alias("loads"), F.array().cast("array<struct<slot:int,shard:int>>").alias("placed"))

    def place(state: Column, slot: Column) -> Column:
        shard = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        put = F.struct(slot["slot"].alias("slot"), shard.alias("shard"))
        return F.struct(
            F.transform(state["loads"], lambda x, i: F.when(i == shard, x + F.greatest(slot["bytes"], F.lit(1))).otherwise(x)).alias("loads"),
            F.concat(state["placed"], F.array(put)).alias("placed"),
        )

    return F.aggregate(slots, start, place, lambda state: state["placed"])


def assign_slots(sizes: DataFrame, shards: int, current: DataFrame | None = None, slack: float = 0.02) -> DataFrame:
    """Next version of the slot map: (version, slot, shard, bytes).

    Without ``current`` every slot is placed anew.  With it, slots stay where
    they are; only what exceeds a shard's fair share by more than ``slack``
    (smallest slots first) and what lies on shards that are gone is moved.
    The map has one row per slot, so its size is fixed by the number of slots.
    """
    if current is None:
        moving, staying, version = sizes, None, F.lit(1)
    else:
        placed = sizes.join(current.select("slot", "shard", "version"), "slot", "left")
        placed = placed.withColumn("mean", F.sum("bytes").over(_all()) / shards)
        placed = placed.withColumn("version", F.max("version").over(_all()) + 1)
        largest_first = "sum(bytes) OVER (PARTITION BY shard ORDER BY bytes DESC, slot)"
        stays = F.coalesce((F.col("shard") < shards) & (F.expr(largest_first) <= F.col("mean") * (1 + slack)), F.lit(False))
        placed = stored(placed.withColumn("stays", stays), "slot-map-edit")
        moving, staying, version = placed.where("NOT stays"), placed.where("stays"), F.first("version")
    none = F.array_repeat(F.lit(0).cast("long"), shards)
    by_size = F.sort_array(F.collect_list(F.struct("bytes", (-F.col("slot")).alias("order"), "slot")), asc=False)
    todo = moving.groupBy().agg(by_size.alias("slots"), version.alias("version"))
    if staying is None:
        todo = todo.withColumn("loads", none)
    else:
        held = staying.groupBy("shard").agg(F.sum("bytes").alias("bytes"))
        held = held.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("shard", "bytes"))).alias("held"))
        todo = todo.withColumn("one", F.lit(1)).join(held.withColumn("one", F.lit(1)), "one").drop("one")
        todo = todo.withColumn("loads", F.transform(none, lambda x, i: F.coalesce(F.try_element_at("held", i), x)))
    new = todo.select("version", F.explode(_fill(F.col("slots"), F.col("loads"))).alias("put"))
    new = new.select("version", "put.slot", "put.shard").join(sizes.select("slot", "bytes"), "slot")
    new = new.select("version", "slot", "shard", "bytes")
    return new if staying is None else new.unionByName(staying.select("version", "slot", "shard", "bytes"))


def _all() -> WindowSpec:
    """Window over a whole slot map, whose size is fixed."""
    return Window.partitionBy(F.lit(0))


def shard(docs: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with their ``slot`` and ``shard``, as the map has it."""
    return with_slot(docs, slots).join(slot_map.select("slot", "shard"), "slot")


def shard_report(spark: SparkSession, data_dir: str, shards: int = 40, slots: int = SLOTS) -> DataFrame:
    """Every document with its shard and its place there; shards hold near equal bytes.

    ``slot`` numbers the documents of a shard from 0 without gaps, in the order
    of virtual slot and id; ``virtual_slot`` is the slot they hash to.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    data = F.encode(text_of(), "utf-8")
    records = with_slot(docs, slots).select(
        "doc_id", "slot", (F.length(data) + RECORD_BYTES).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    records = stored(records, "sharded-records")
    sizes = stored(slot_sizes(records, slots), "slot-sizes")
    slot_map = stored(assign_slots(sizes, shards), "slot-map")
    before = "coalesce(sum(rows) OVER (PARTITION BY shard ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    places = slot_map.join(sizes.select("slot", "rows"), "slot").select("slot", "shard", F.expr(before).alias("first"))
    within = F.expr("row_number() OVER (PARTITION BY slot ORDER BY doc_id, text_crc32, size) - 1")
    return records.withColumn("within", within).join(places, "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first") + F.col("within")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"),
    )
