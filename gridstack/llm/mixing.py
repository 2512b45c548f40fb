"""Mixing sources to target weights.

Each source's documents hash into a fixed number of blocks.  A source's target
fixes how many of its blocks the mix draws, in a permuted order of their own
for every pass over the source.  A tree of splits then deals the quotas out:
each node halves its blocks, and how many of each source go left is drawn from
the multivariate hypergeometric distribution, so every output shard holds a
fair sample of the mix and the quotas stay exact.  All choices follow from
hashes of a seed; a rerun gives the same mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.llm.columns import row_key, spare_name, stored, text_of, words

BLOCKS = 1024
#: Output shards are two to this power.
LEVELS = 4
SEED = 17
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Words to take of each source: (source, source_size, target).

    Sources in code point order, null last, have ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``most`` times its source;
    what is cut off there goes to the others by weight.  The targets are
    ``least(most * size, weight * level)`` for one common level: the highest
    that is found when sources are capped one after another, fullest first.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.expr("row_number() OVER (ORDER BY source NULLS LAST) - 1") % len(weights) + 1).cast("int"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    capped = "coalesce(sum({}) OVER (ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    level = (F.expr("sum(source_size) OVER ()") * share - F.expr(capped.format("source_size")) * most) / (
        F.expr("sum(weight) OVER ()") - F.expr(capped.format("weight"))
    )
    sources = sources.withColumn("level", level).withColumn("level", F.expr("max(level) OVER ()"))
    target = F.least(F.col("source_size") * most, F.col("weight") * F.col("level"))
    return sources.select("source", "source_size", target.cast("double").alias("target"))


def _log_factorial(n: Column) -> Column:
    """Stirling's series for ln n!."""
    x = n + F.lit(1.0)
    return (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def _hypergeometric(u: Column, good: Column, other: Column, draws: Column) -> Column:
    """The number of good items among ``draws``, at quantile ``u``."""
    low, high = F.greatest(F.lit(0), draws - other), F.least(draws, good)

    def step(state: Column, k: Column) -> Column:
        p = F.exp(_log_choose(good, k) + _log_choose(other, draws - k) - _log_choose(good + other, draws))
        return F.struct(
            (state["below"] + p).alias("below"), F.when(state["below"] < u, k).otherwise(state["pick"]).alias("pick")
        )

    return F.aggregate(F.sequence(low, high), F.struct(F.lit(0.0).alias("below"), low.alias("pick")), step, lambda s: s["pick"])


def _split(seed: int) -> Column:
    """For a node with ``quotas``, how many blocks of each source go left."""

    def step(state: Column, quota: Column) -> Column:
        u = F.pmod(F.xxhash64(F.lit(seed), F.col("node"), quota["source"]), F.lit(10**9)) / 1e9
        left = _hypergeometric(u, quota["n"], state["rest"] - quota["n"], state["draws"])
        return F.struct(
            (state["rest"] - quota["n"]).alias("rest"),
            (state["draws"] - left).alias("draws"),
            F.concat(state["left"], F.array(left)).alias("left"),
        )

    total = F.aggregate("quotas", F.lit(0), lambda s, q: s + q["n"])
    start = F.struct(total.alias("rest"), F.floor(total / 2).cast("int").alias("draws"), F.array().cast("array<int>").alias("left"))
    return F.aggregate("quotas", start, step, lambda s: s["left"])


def shard_quotas(quotas: DataFrame, levels: int = LEVELS, seed: int = SEED) -> DataFrame:
    """Split each source's quota of blocks (source, n) among 2**levels shards: (source, shard, n)."""
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("quotas"))
    nodes = nodes.withColumn("node", F.lit(1).cast("long"))
    for _ in range(levels):
        nodes = nodes.withColumn("left", _split(seed))
        part = lambda n: F.transform("quotas", lambda q, i: F.struct(q["source"].alias("source"), n(q["n"], F.get("left", i)).alias("n")))
        sides = F.array(
            F.struct((F.col("node") * 2).alias("node"), part(lambda n, left: left).alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), part(lambda n, left: n - left).alias("quotas")),
        )
        nodes = nodes.select(F.explode(sides).alias("side")).select("side.node", "side.quotas")
    leaves = nodes.select((F.col("node") - 2**levels).cast("int").alias("shard"), F.explode("quotas").alias("q"))
    return leaves.select("q.source", "shard", "q.n")


def _block(row: Column, seed: int) -> Column:
    """The block of its source that a document is in."""
    return F.pmod(F.xxhash64(F.lit(seed), row), F.lit(BLOCKS)).cast("int")


def _blocked(sized: DataFrame, seed: int) -> DataFrame:
    return sized.withColumn("of", F.struct("source")).withColumn("block", _block(F.col("row"), seed))


def dealt_blocks(sized: DataFrame, targets: DataFrame, levels: int = LEVELS, seed: int = SEED, most: float = MOST) -> DataFrame:
    """The blocks that the mix draws: (of, block, pass, shard, left, last).

    ``last`` marks the one block of a source and pass that is not taken whole,
    and ``left`` how many words are still wanted before a block.
    """
    sized = _blocked(sized, seed)
    blocks = sized.groupBy("of", "block").agg(F.sum("size").alias("size"))
    passes = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))).alias("pass")
    wanted = targets.select(F.struct("source").alias("of"), "source_size", "target", passes)
    need = F.least(F.greatest(F.col("target") - F.col("pass") * F.col("source_size"), F.lit(0.0)), F.col("source_size"))
    drawn = blocks.join(wanted.select("of", "pass", need.alias("need")), "of")
    drawn = drawn.withColumn("order", F.xxhash64(F.lit(seed), "of", "pass", "block"))
    drawn = drawn.withColumn("before", F.expr('sum(size) OVER (PARTITION BY of, pass ORDER BY "order", block) - size'.replace('"', "`")))
    drawn = drawn.where("before < need").withColumn("left", F.col("need") - F.col("before"))
    drawn = drawn.withColumn("place", F.expr("row_number() OVER (PARTITION BY of ORDER BY `order`, pass, block) - 1"))
    drawn = stored(drawn.select("of", "pass", "block", "place", "left", (F.col("left") < F.col("size")).alias("last")), "drawn-blocks")

    quotas = drawn.groupBy("of").agg(F.count("*").cast("int").alias("n")).select("of.source", "n")
    dealt = shard_quotas(quotas, levels, seed).where("n > 0").withColumn("of", F.struct("source"))
    dealt = dealt.withColumn("end", F.expr("sum(n) OVER (PARTITION BY of ORDER BY shard)"))
    dealt = dealt.select("of", "shard", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("place"))
    return stored(drawn.join(dealt, ["of", "place"]).drop("place"), "dealt-blocks")


def _taken_of_last(sized: DataFrame, drawn: DataFrame, seed: int) -> DataFrame:
    """What the mix takes of the blocks that it doesn't take whole: (row, pass, shard)."""
    cut = _blocked(sized, seed).join(drawn.where("last"), ["of", "block"]).withColumn("order", F.xxhash64(F.lit(seed), "row", "pass"))
    cut = cut.withColumn("before", F.expr("sum(size) OVER (PARTITION BY of, pass ORDER BY `order`, row ROWS UNBOUNDED PRECEDING) - size"))
    return cut.where("before + size / 2 <= left").select("row", "pass", "shard")


def mixing_plan(sized: DataFrame, targets: DataFrame, levels: int = LEVELS, seed: int = SEED, most: float = MOST) -> DataFrame:
    """What the mix takes: (row, pass, shard), a document at most once in a pass.

    ``sized`` has ``row`` (its key), ``source`` and ``size`` in words.  Blocks
    are drawn whole, but for the last one of a source: of that one, documents
    are taken in hashed order as long as they bring the source nearer to its target.
    """
    drawn = dealt_blocks(sized, targets, levels, seed, most)
    whole = _blocked(sized, seed).join(drawn.where("NOT last"), ["of", "block"]).select("row", "pass", "shard")
    return whole.unionByName(_taken_of_last(sized, drawn, seed))


def sized_documents(docs: DataFrame) -> DataFrame:
    """(row, doc_id, source, size) with the size in words; a null text has none."""
    size = F.size(words(text_of())).cast("long").alias("size")
    return stored(docs.select(row_key().alias("row"), "doc_id", "source", size), "sized-documents")


def mix_sources(docs: DataFrame, levels: int = LEVELS, seed: int = SEED) -> DataFrame:
    """The mixed documents, all columns kept, shard by shard in shuffled order.

    A document is there once for each pass that takes it.  A table without
    words gives an empty mix.
    """
    sized = sized_documents(docs)
    drawn = dealt_blocks(sized, source_targets(sized), levels, seed)
    partly = stored(_taken_of_last(sized, drawn, seed).distinct(), "partly-taken")
    row, block, draw, place = (spare_name(docs, name) for name in ("row", "block", "draw", "place"))
    # A document's block tells where it goes, so texts are shuffled once, into their shards.
    keyed = docs.withColumn(row, row_key())
    keyed = keyed.withColumn(block, F.struct(F.struct("source").alias("of"), _block(F.col(row), seed).alias("block")))
    draws = drawn.select(F.struct("of", "block").alias(block), F.struct("pass", "shard").alias(draw), "last")
    whole = keyed.join(draws.where("NOT last").drop("last"), block).drop(block)
    cut = keyed.drop(block).join(partly.select(F.col("row").alias(row), F.struct("pass", "shard").alias(draw)), row)
    shuffled = F.struct(F.col(draw)["shard"].alias("shard"), F.xxhash64(F.lit(seed), row, F.col(draw)["pass"]))
    mixed = whole.unionByName(cut).withColumn(place, shuffled)
    # By range, a shard takes as many tasks as its documents need.
    return mixed.repartitionByRange(place).sortWithinPartitions(place).drop(row, draw, place)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's size and target and the words that the mix takes of it."""
    sized = sized_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source"))
    targets = stored(source_targets(sized), "source-targets")
    taken = mixing_plan(sized, targets).distinct().groupBy("row").agg(F.collect_list("shard").alias("shards"))
    known = targets.select(F.struct("source").alias("of"), "source_size", "target")
    rows = sized.withColumn("of", F.struct("source")).join(known, "of").join(taken, "row", "left")
    times = F.coalesce(F.size("shards"), F.lit(0))
    times = F.when(F.col("shards").isNull(), 0).otherwise(times)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), F.sort_array("shards").alias("shards"))
