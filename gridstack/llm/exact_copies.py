"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of a fixed number of bytes.  Distinct blocks are
sorted and numbered, so a block has one integer name wherever it occurs.  Then
adjacent names are paired and the distinct pairs numbered in turn, until each
document has a single name.  Names are given to contents, not to hashes, so
two documents share their last name only if their texts are equal.

The text itself crosses the network once, with repeated blocks merged before
they are sent; all later steps move integers.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.llm.columns import lower_ascii, row_key, spare_name, stored, text_of

BLOCK_BYTES = 8192


def _blocks(size: int) -> Column:
    """Column ``bytes`` as an array of blocks; an empty text has one empty block."""
    last = F.greatest(F.ceil(F.length("bytes") / size) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(F.col("bytes"), i * size + 1, F.lit(size)))


def _numbered(distinct: DataFrame, *order: str) -> DataFrame:
    """Number distinct rows in sorted order within each partition; the partition's number leads."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(blocks: DataFrame) -> DataFrame:
    """Replace each block by its name.

    Rows look a name up by two 64-bit hashes of the block, which spares sending
    the text again.  The table of names proves that no two different blocks
    share a key; should that ever happen, other seeds are taken.
    """
    for seed in count():
        keys = [F.xxhash64(F.lit(seed), "block").alias("h1"), F.xxhash64("block", F.lit(seed)).alias("h2")]
        names = _numbered(blocks.select("block").distinct(), "block").select(*keys, "name")
        names = stored(names, "block-names")
        if names.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            return blocks.select("row", "pos", "blocks", *keys).join(names, ["h1", "h2"]).drop("h1", "h2")


def text_names(docs: DataFrame, text: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One identity per document: (row, level, name, copies).

    ``row`` is the key from ``row_key``, ``copies`` the number of rows that
    share it.  Equal texts, and only they, have equal (level, name).
    """
    cut = docs.select(row_key().alias("row"), F.encode(text, "utf-8").alias("bytes"))
    cut = cut.select("row", _blocks(block_bytes).alias("parts"))
    # The outer form, because the plain one adds a filter that computes all blocks once more.
    blocks = cut.select("row", F.size("parts").alias("blocks"), F.posexplode_outer("parts").alias("pos", "block"))
    named = _named_blocks(blocks).withColumn("copies", F.lit(1).cast("long"))
    done = None
    for level in count():
        # Rows that repeat an id and its text meet here and are counted, not kept apart.
        left = F.col("pos") % 2 == 0
        pairs = named.groupBy("row", "blocks", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.max(F.when(left, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(~left, F.col("name"))), F.lit(-1)).alias("b"),
            F.sum(F.when(left, F.col("copies"))).alias("copies"),
        )
        pairs = stored(pairs, f"block-pairs-{level}")
        ended = pairs.where("blocks = 1").select("row", F.lit(level).alias("level"), F.col("a").alias("name"), "copies")
        done = ended if done is None else done.unionByName(ended)
        rest = pairs.where("blocks > 1")
        if rest.isEmpty():
            return done
        names = stored(_numbered(rest.select("a", "b").distinct(), "a", "b"), f"pair-names-{level}")
        named = rest.withColumn("blocks", F.ceil(F.col("blocks") / 2).cast("int")).join(names, ["a", "b"])
        named = named.select("row", "pos", "blocks", "name", "copies")


def exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document key: (row, keep_id, group_size, kept).

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty.  Of each group the row with the largest ``doc_id`` stays
    (a null id is smaller than any other).  Rows that repeat both id and text
    count as copies and have one row here.
    """
    names = text_names(docs, lower_ascii(text_of()), block_bytes)
    groups = names.groupBy("level", "name").agg(
        F.max("row.id").alias("keep_id"), F.sum("copies").alias("group_size"), F.max("row").alias("keep_row")
    )
    # Written first, so that the join below reads both sides plainly and a large group of copies can be split.
    groups = stored(groups, "copy-groups")
    return names.join(groups, ["level", "name"]).select(
        "row", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept")
    )


def drop_exact_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one document of each group of equal texts, all columns kept."""
    row = spare_name(docs, "row")
    keep = exact_copies(docs, block_bytes).where("kept").select(F.col("row").alias(row))
    kept = docs.withColumn(row, row_key()).join(keep, row, "left_semi")
    return kept.dropDuplicates([row]).drop(row)


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the digest of its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digests = docs.select(
        row_key().alias("row"), "doc_id", F.sha2(F.encode(lower_ascii(text_of()), "utf-8"), 256).alias("text_sha256")
    )
    return digests.join(exact_copies(docs), "row").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
