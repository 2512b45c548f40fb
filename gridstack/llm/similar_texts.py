"""Groups of near copies: an exact Jaccard join on word shingles by T-occurrence search.

Two sets that are similar enough must meet in a known number of inverted lists.
Lists are not kept for single shingles, as a passage that many documents share
would make each of its lists as long as the corpus.  The shingles of a document
are dealt into parts instead, somewhat more parts than two similar sets can
have differences, so that at least one part is equal in both; each part of each
document is one entry of an inverted list.  Short sets use their first shingles
in hash order.

Similar sets meet in several lists, and documents that only share a passage in
few.  So a pair is compared only if it may meet in as many lists as sets of its
sizes must.  Short lists are merged completely.  In a long list every document
is probed against the list's first document.  When the links so found leave a
document in enough long lists with documents of several groups, it is listed
again, now by single shingles from the rarest on.  Where two sets first meet in
that order tells how much they can have in common at most, so families of
distant copies and documents with one passage in common are told apart without
their texts, and no link between groups is lost.  Every candidate is checked on
its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstack.llm.columns import row_key, spare_name, stored
from gridstack.llm.shingles import mixed, shingle_sets

#: Sets up to this size are looked up by single shingles.
SMALL = 64
#: Lists up to this length are merged completely.
SHORT_LIST = 8
#: Texts are compared in blocks of about this many bytes; each text counts for some more than it has.
BLOCK_WEIGHT, TEXT_WEIGHT = 1 << 21, 1 << 11


@lru_cache(maxsize=4)
def _bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper sizes of bands, each so wide that similar sets lie in one or two neighbours, and parts of each."""
    tops = [SMALL]
    while tops[-1] < largest or len(tops) < 3:
        tops.append(-(-tops[-1] * 100 // percent))
    tops = np.array([*tops, -(-tops[-1] * 100 // percent)])
    differences = 2 * tops * (100 - percent) // (100 + percent)
    # The spare parts make up for parts that happen to be empty.
    return tops, differences + differences // 16 + 6


@lru_cache(maxsize=4)
def _small_tops(percent: int) -> np.ndarray:
    """Upper sizes of the bands of sets that are looked up by single shingles."""
    tops = [1]
    while tops[-1] * percent <= SMALL * 100:
        tops.append(max(tops[-1] + 1, -(-tops[-1] * 100 // percent)))
    return np.array(tops)


def list_keys(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the inverted lists that each set is in, how many each has, and in how many it meets every similar set."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    least = np.full(len(sizes), np.iinfo(np.int64).max)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    rank = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    prefix = sizes - -(-sizes * percent // 100) + 1
    small = (sizes * percent <= SMALL * 100)[owner] & (rank < prefix[owner])
    # Only sets of similar size share a band, so others never meet in a list.
    band = np.searchsorted(_small_tops(percent), sizes)[owner[small]]
    for step in (0, 1):
        found.append((owner[small], mixed(hashes[small] + mixed((band + step).astype(np.uint64)))))
    large = np.flatnonzero(sizes > SMALL)
    if len(large):
        tops, parts = _bands(percent, int(sizes.max()))
        inside = (sizes > SMALL)[owner]
        owners, values = owner[inside], hashes[inside]
        for step in (0, 1):
            band = np.searchsorted(tops, sizes) + step
            n = np.where(sizes > SMALL, parts[np.minimum(band, len(parts) - 1)], 0)
            first = np.cumsum(n) - n
            spread = mixed(values + np.uint64(1))
            place = first[owners] + (spread % n[owners].astype(np.uint64)).astype(np.int64)
            keys = np.zeros(int(n.sum()), np.uint64)
            np.add.at(keys, place, mixed(spread))
            who = np.repeat(np.arange(len(sizes)), n)
            which = np.arange(len(keys)) - first[who]
            full = keys != 0
            # Each difference changes one part at most, and no similar set in these lists differs in more places than this.
            other = np.minimum(tops[np.minimum(band, len(tops) - 1)], sizes * 100 // percent)
            least = np.minimum(least, np.bincount(who[full], minlength=len(sizes)) - (sizes + other) * (100 - percent) // (100 + percent))
            salt = mixed((band[who] * 1_000_003 + which + 1).astype(np.uint64))
            found.append((who[full], mixed(keys + salt)[full]))
    who, keys = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(who, kind="stable")
    # Sets that are looked up by single shingles may meet in one list alone.
    least = np.where(sizes * percent <= SMALL * 100, 1, np.maximum(least, 1))
    return keys[order], np.bincount(who, minlength=len(sizes)), least


def _listed(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, n_shingles, same, least, keys): ``same`` is an earlier row of the batch with an equal set, which has the keys.

    A similar set that isn't equal is in ``least`` or more of the same lists.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for rows, hashes, sizes in shingle_sets(batch["text"].tolist(), width):
                keys, n, least = list_keys(hashes, sizes, percent)
                own, first = np.split(keys.view(np.int64), np.cumsum(n)[:-1]), {}
                ends = np.cumsum(sizes)
                same = [first.setdefault(hashes[e - s : e].tobytes(), node) if s else node for node, s, e in zip(nodes[rows].tolist(), sizes, ends)]
                own = [k if a == b else None for k, a, b in zip(own, same, nodes[rows].tolist())]
                yield pd.DataFrame({"node": nodes[rows], "n_shingles": sizes, "same": same, "least": least, "keys": own})

    return docs.mapInPandas(listed, "node long, n_shingles long, same long, least long, keys array<long>")


def _merged(entries: DataFrame) -> DataFrame:
    """Merge the inverted lists of each partition: pairs (a, b) with the number of short lists they share, and entries (key, a) of long lists."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(batch["key"].to_numpy(), batch["node"].to_numpy()) for batch in batches]
        if not held:
            return
        keys, nodes = (np.concatenate(x) for x in zip(*held))
        held.clear()
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        length = np.diff(np.append(starts, len(keys)))
        first, length = np.repeat(starts, length), np.repeat(length, length)
        long = length > SHORT_LIST
        # One pair for each entry, however long the list is.
        pairs = [np.stack([nodes[first], nodes], 1)[long]]
        for k in range(1, SHORT_LIST):
            together = (keys[k:] == keys[:-k]) & ~long[k:]
            pairs.append(np.stack([nodes[:-k][together], nodes[k:][together]], 1))
        pairs = np.concatenate(pairs)
        pairs, place = np.unique(pairs, axis=0, return_inverse=True)
        shared = np.bincount(place.ravel()[long.sum() :], minlength=len(pairs))
        apart = pairs[:, 0] != pairs[:, 1]
        pairs, shared = pairs[apart], shared[apart]
        yield pd.DataFrame({"key": np.zeros(len(pairs), np.int64), "a": pairs[:, 0], "b": pairs[:, 1], "shared": shared})
        yield pd.DataFrame({"key": keys[long], "a": nodes[long], "b": pd.array([None] * int(long.sum()), "Int64"), "shared": 0})

    return entries.repartition("key").mapInPandas(merge, "key long, a long, b long, shared long")


def _promising(merged: DataFrame, lists: DataFrame) -> DataFrame:
    """Pairs (a, b) that may share as many lists as similar sets do; ``lists`` has (node, least, long).

    Only short lists are counted for each pair.  Two sets share at most as many
    long lists as either is in.
    """
    pairs = merged.where("b IS NOT NULL").groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    for side in ("a", "b"):
        pairs = pairs.join(lists.select(F.col("node").alias(side), F.col("least").alias(f"least_{side}"), F.col("long").alias(f"long_{side}")), side)
    return pairs.where("shared + least(long_a, long_b) >= greatest(least_a, least_b)").select("a", "b")


def _blocks(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, block) of every node in ``pairs``, so that nodes with common partners mostly share a block."""
    near = pairs.union(pairs.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("home"))
    # Weighed before the join, so that only numbers are shuffled and not the texts.
    weights = docs.select("node", (F.coalesce(F.octet_length("text"), F.lit(0)) + TEXT_WEIGHT).alias("weight"))
    near = weights.join(near, "node").groupBy("home", "node").agg(F.max("weight").alias("weight"))

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            total = held + batch["weight"].cumsum()
            held = int(total.iloc[-1]) if len(batch) else held
            yield pd.DataFrame({"node": batch["node"], "block": block + total // BLOCK_WEIGHT})

    return near.repartitionByRange("home", "node").sortWithinPartitions("home", "node").mapInPandas(number, "node long, block long")


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have enough in common."""
    short, long = sorted((left, right), key=len)
    if 100 * len(short) < percent * len(long) or not len(short):
        return False
    at = np.minimum(np.searchsorted(long, short), len(long) - 1)
    common = int((long[at] == short).sum())
    return 100 * common >= percent * (len(short) + len(long) - common)


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int, label: str) -> DataFrame:
    """Those pairs (a, b) whose texts are similar enough.

    Texts travel once for each pair of blocks, not once for each pair of texts,
    and no task holds more than two blocks and their longest texts.
    """
    pairs = stored(pairs.distinct(), f"{label}-pairs")
    blocks = stored(_blocks(pairs, docs), f"{label}-blocks")
    placed = pairs.join(blocks.select(F.col("node").alias("a"), F.col("block").alias("left")), "a")
    placed = placed.join(blocks.select(F.col("node").alias("b"), F.col("block").alias("right")), "b")
    asking = placed.groupBy("left", "right", F.col("a").alias("node")).agg(F.collect_list("b").alias("partners"))
    asked = placed.select("left", "right", F.col("b").alias("node")).distinct().withColumn("partners", F.lit(None).cast("array<long>"))

    def check(group: pd.DataFrame) -> pd.DataFrame:
        found = (part for _, hashes, sizes in shingle_sets(group["text"].tolist(), width) for part in np.split(hashes, np.cumsum(sizes)[:-1]))
        rows = list(zip(group["node"], group["partners"], found))
        sets: dict[int, list[np.ndarray]] = {}
        for node, partners, own in rows:
            if partners is None:
                sets.setdefault(node, []).append(own)
        links = [
            (node, b) for node, partners, own in rows if partners is not None
            for b in partners if any(_similar(own, other, percent) for other in sets[b])
        ]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    # The few ids alone are small enough to be sent to the texts, so that only texts of pairs are shuffled.
    texts = docs.select("node", "text").join(blocks.select("node"), "node", "left_semi")
    sides = asking.union(asked).join(texts, "node")
    return stored(sides.groupBy("left", "right").applyInPandas(check, "a long, b long"), f"{label}-links")


def _open_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """(row, node, component, size, shingles) of the documents in ``nodes``, equal sets of one group once."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows, hashes, sizes in shingle_sets(batch["text"].tolist(), width):
                found = batch.iloc[rows][["node", "component"]].assign(row=np.arange(row, row + len(sizes)), size=sizes)
                row += len(sizes)
                yield found.assign(shingles=np.split(hashes.view(np.int64), np.cumsum(sizes)[:-1]))

    found = docs.join(nodes, "node").mapInPandas(sets, "row long, node long, component long, size long, shingles array<long>")
    return found.withColumn("tag", F.xxhash64("shingles")).dropDuplicates(["component", "size", "tag"]).drop("tag")


def _across(docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) of ``nodes`` (node, component) in different groups that may be similar.

    Shingles are ordered from the rarest to the most frequent.  From the first
    one that two sets share, each set must have as many left as similar sets of
    their sizes have in common.
    """
    sets = stored(_open_sets(docs, nodes, width), "open-sets")
    entries = sets.select("row", "size", F.explode("shingles").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Counted from the most frequent shingle, the place of a shingle is the number that is left from it on.
    place = Window.partitionBy("row").orderBy(F.desc_nulls_last("n"), "shingle")
    lists = entries.join(shared, "shingle", "left").withColumn("left", F.row_number().over(place))
    lists = lists.where(F.col("n").isNotNull() & (F.col("left") * 100 >= F.col("size") * percent)).select("row", "shingle", "left")
    lists = stored(lists.join(sets.drop("shingles"), "row").drop("row"), "rare-lists")

    # The smaller set of a pair asks.  Members of a list's largest group ask only the others, as most of the list is their own group.
    groups = lists.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    largest = groups.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
    lists = lists.join(largest.where("groups > 1").drop("groups"), "shingle").withColumn("inside", F.expr("component = largest")).drop("largest")
    asking = lists.where(F.col("left") * (100 + percent) >= F.col("size") * 2 * percent)
    asked = lists.withColumn("inside", F.explode(F.when(F.col("inside"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    enough = F.least("x.left", "y.left") * (100 + percent) >= (F.col("x.size") + F.col("y.size")) * percent
    pairs = asking.alias("x").join(
        asked.alias("y"),
        F.expr("x.shingle = y.shingle AND x.inside = y.inside AND x.component <> y.component AND x.size <= y.size") & enough,
    )
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node with links (a, b): the smallest node that it reaches.

    Each round every node takes the smallest label next to it and then the
    label of that label, so long chains shorten quickly.
    """
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        near = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("via"), "component")
        near = stored(near, "labels")
        jump = near.select(F.col("node").alias("via"), F.col("via").alias("next"))
        moved = stored(near.join(jump, "via").select("node", F.col("next").alias("component"), (F.col("next") != F.col("component")).alias("moved")), "labels")
        labels = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return labels


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(node, n_shingles, component) for rows (node, text).

    Sets of ``width``-word shingles are linked when their intersection is at
    least ``percent`` of their union.  ``component`` is the smallest node that
    links reach.  A text without words is linked with nothing.  Rows that share
    a node are taken for one document.
    """
    listed = stored(_listed(docs, width, percent), "shingle-lists")
    merged = stored(_merged(listed.select(F.explode("keys").alias("key"), "node")), "merged-lists")
    equal = listed.where("same <> node").select(F.col("node").alias("a"), F.col("same").alias("b"))
    long = merged.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.count("*").alias("long"))
    lists = listed.groupBy("node").agg(F.min("least").alias("least")).join(long, "node", "left").withColumn("long", F.coalesce("long", F.lit(0)))
    lists = stored(lists, "list-counts")
    links = equal.union(_linked(_promising(merged, lists), docs, width, percent, "near"))
    groups = components(links)
    entries = merged.where("b IS NULL").select("key", F.col("a").alias("node")).join(groups, "node", "left")
    entries = entries.withColumn("component", F.coalesce("component", "node"))
    mixed_lists = entries.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # A pair that was not compared yet shares no other lists than these, so both sets are in enough of them.
    open_nodes = entries.join(mixed_lists, "key", "left_semi").groupBy("node", "component").agg(F.count("*").alias("open"))
    nodes = stored(open_nodes.join(lists, "node").where("open >= least").select("node", "component"), "mixed-lists")
    if not nodes.isEmpty():
        groups = components(links.union(_linked(_across(docs, nodes, width, percent), docs, width, percent, "across")))
    found = listed.select("node", "n_shingles").join(groups, "node", "left")
    return found.withColumn("component", F.coalesce("component", "node"))


def _nodes(docs: DataFrame) -> DataFrame:
    """(node, text): the integer id, or a hash of the text where there is none."""
    return docs.select(F.coalesce("doc_id", F.xxhash64("text")).alias("node"), "text")


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with the first document of each group of near copies, all columns kept.

    Rows that repeat an id with another text are documents of their own.
    """
    row, node, other = (spare_name(docs, name) for name in ("row", "node", "other"))
    keys = docs.select(row_key().alias(row)).distinct()
    others = keys.join(keys.groupBy(f"{row}.id").agg(F.min(row).alias(row)), row, "left_anti")
    others = stored(others.select(row, F.xxhash64(row).alias(other)), "repeated-ids")
    named = docs.withColumn(row, row_key()).join(others, row, "left")
    named = named.withColumn(node, F.coalesce(other, "doc_id", F.xxhash64("text"))).drop(row, other)
    groups = similar_groups(named.select(F.col(node).alias("node"), "text"), width, percent)
    return named.join(groups.where("node = component").select(F.col("node").alias(node)).distinct(), node, "left_semi").drop(node)


def similar_text_report(spark: SparkSession, data_dir: str, width: int = 4, percent: int = 85) -> DataFrame:
    """Every document with the size of its shingle set and the group of near copies that it is in."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return similar_groups(_nodes(docs), width, percent).select(
        F.col("node").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )
