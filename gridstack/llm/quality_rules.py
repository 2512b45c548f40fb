"""Quality rules: base limits, then robust multivariate outliers.

Each document gets a few statistics of its text.  For every language and
source, the minimum-covariance-determinant method estimates the usual
statistics and how they vary together from the innermost half of the
documents, so that copies and bad texts don't count as usual until they are
most of a group.  Those at a great Mahalanobis distance are rejected.  Where a
source has too few documents for an estimate, that of the whole language is
used, and for a rare language that of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.llm.columns import row_key, spare_name, stored, text_of, words

#: Base limits: least number of words, and most words (per cent) in repeated windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Number of concentration steps.
STEPS = 5
#: Bins for each unit of ln(1 + squared distance), and for each unit of a statistic where medians are taken.
BINS = 32
#: Squared distance, in units of the core's edge, from which a document is an outlier.
CUTOFF = 80.0
#: Least standard deviation of each statistic, so that a constant one doesn't reject every small change.
FLOOR = 0.15
#: Groups with fewer documents than this are judged by the estimate of a wider one.
MIN_GROUP = 30

STATISTICS = ("word_length", "symbols", "lines", "repeats")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without the text and with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Windows of three words are compared by 64-bit hashes within one document.
    """
    rest = [c for c in docs.columns if c != "text"]
    lines = F.filter(F.split(text_of(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(text_of()) - F.length(F.regexp_replace(text_of(), r"[#*$%&|<>]+", ""))
    rows = docs.select(*rest, words(text_of()).alias("w"), lines.alias("l"), symbols.cast("long").alias("n_symbols"))
    n = F.size("w")
    window = lambda i: F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("i"))
    windows = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)))
    rows = rows.select(
        *rest, "n_symbols", n.cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (F.size("l") - F.size(F.array_distinct("l"))).cast("long").alias("n_dup_lines"), windows.alias("s"),
    )
    same = lambda x, k: (F.get("s", k - 1)["h"] == x["h"]) | (F.get("s", k + 1)["h"] == x["h"])
    repeated = F.filter("s", lambda x, k: F.coalesce(same(x, k), F.get("s", k + 1)["h"] == x["h"], F.get("s", k - 1)["h"] == x["h"]))
    rows = rows.withColumn("at", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("s")
    # A window covers three words, or those up to the start of the next repeated one.
    covered = F.transform("at", lambda p, k: F.least(F.coalesce(F.get("at", k + 1) - p, F.lit(3)), F.lit(3)))
    covered = F.aggregate(covered, F.lit(0), lambda total, x: total + x)
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")


def _features() -> list[Column]:
    """The statistics, transformed so that usual documents scatter about evenly."""
    per_word = lambda c: F.col(c) / F.greatest(F.col("n_words"), F.lit(1))
    length = F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1)))
    values = (4 * length, F.log1p(100 * per_word("n_symbols")) / 2, F.log1p("n_dup_lines") / 3, 2 * per_word("n_repeat_words"))
    return [v.alias(name) for v, name in zip(values, STATISTICS, strict=True)]


def _inverse_factor(sums: DataFrame) -> DataFrame:
    """From sums over a group's core to its mean ``m0..`` and W = L^-1, where L L' is the covariance."""
    d = range(len(STATISTICS))
    out = sums.withColumns({f"m{i}": F.round(F.col(f"s{i}") / F.col("n"), 9) for i in d})
    for i in d:
        for j in range(i + 1):
            value = F.col(f"s{i}_{j}") / F.col("n") - F.col(f"m{i}") * F.col(f"m{j}")
            value = value + (FLOOR**2 if i == j else 0) - sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}_{j}", F.sqrt(F.greatest(value, F.lit(FLOOR**2))) if i == j else value / F.col(f"l{j}_{j}"))
    for i in d:
        for j in range(i + 1):
            below = sum((F.col(f"l{i}_{k}") * F.col(f"w{k}_{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"w{i}_{j}", F.round(((1.0 if i == j else 0.0) - below) / F.col(f"l{i}_{i}"), 9))
    return out.select("of", "edge", "size", *[f"m{i}" for i in d], *[f"w{i}_{j}" for i in d for j in range(i + 1)])


def _squared_distance() -> Column:
    centred = [F.col(name) - F.col(f"m{i}") for i, name in enumerate(STATISTICS)]
    rows = [sum((F.col(f"w{i}_{j}") * centred[j] for j in range(i + 1)), F.lit(0.0)) for i in range(len(STATISTICS))]
    return sum((row * row for row in rows), F.lit(0.0))


def _medians(points: DataFrame) -> DataFrame:
    """A first estimate of every group: medians ``m0..``, and W from the median deviations, to the width of a bin."""
    d = range(len(STATISTICS))
    places = F.array(*[F.struct(F.lit(i).alias("i"), F.floor(BINS * F.col(a)).alias("at")) for i, a in enumerate(STATISTICS)])
    bins = points.select("of", F.explode(places).alias("x")).groupBy("of", "x.i", "x.at").agg(F.count("*").alias("n"))
    bins = bins.withColumns({"size": F.expr("sum(n) OVER (PARTITION BY of, i)"), "upto": F.expr("sum(n) OVER (PARTITION BY of, i ORDER BY at)")})
    bins = bins.withColumn("middle", F.expr("min(CASE WHEN 2 * upto >= size THEN at END) OVER (PARTITION BY of, i)"))
    bins = bins.withColumn("off", F.abs(F.col("at") - F.col("middle")))
    bins = bins.withColumn("within", F.expr("sum(n) OVER (PARTITION BY of, i ORDER BY off)")).where("2 * within >= size")
    found = bins.groupBy("of", "i").agg(F.first("middle").alias("middle"), F.min("off").alias("off"))
    # 1.4826 median deviations are a standard deviation where values are normally distributed.
    weight = 1 / F.greatest(1.4826 * F.col("off") / BINS, F.lit(FLOOR))
    of_each = lambda i, value: F.max(F.when(F.col("i") == i, value))
    middles = [of_each(i, (F.col("middle") + 0.5) / BINS).alias(f"m{i}") for i in d]
    weights = [(of_each(i, weight) if i == j else F.lit(0.0)).alias(f"w{i}_{j}") for i in d for j in range(i + 1)]
    return found.groupBy("of").agg(*middles, *weights)


def core_estimates(points: DataFrame, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimate of every group ``of`` of ``points``.

    Equal points of a group count once.  Starts from medians.  Each step takes
    the half of the points that lies nearest (in tiny groups more, five at
    least) and estimates anew from these.  Points are summed by group and
    distance bin before the shuffle, so a group of any size is a few hundred rows.
    """
    d = range(len(STATISTICS))
    moments = {f"s{i}": F.col(a) for i, a in enumerate(STATISTICS)}
    moments |= {f"s{i}_{j}": F.col(STATISTICS[i]) * F.col(STATISTICS[j]) for i in d for j in range(i + 1)}
    points = stored(points.select("of", *STATISTICS).distinct(), "distinct-statistics")
    estimate = stored(_medians(points), "median-estimates")
    for step in range(steps):
        binned = points.join(estimate, "of").withColumn("bin", F.floor(BINS * F.log1p(_squared_distance())).cast("int"))
        bins = binned.groupBy("of", "bin").agg(F.count("*").alias("n"), *[F.sum(v).alias(k) for k, v in moments.items()])
        bins = bins.withColumn("size", F.expr("sum(n) OVER (PARTITION BY of)"))
        core = F.floor((F.col("size") + len(STATISTICS) + 1) / 2)
        inner = bins.withColumn("before", F.expr("sum(n) OVER (PARTITION BY of ORDER BY bin) - n")).where(F.col("before") < core)
        edge = F.expm1((F.max("bin") + 1) / BINS).alias("edge")
        sums = inner.groupBy("of").agg(edge, F.max("size").alias("size"), F.sum("n").alias("n"), *[F.sum(k).alias(k) for k in moments])
        estimate = stored(_inverse_factor(sums), f"core-estimates-{step}")
    return estimate


def _pools(of: str = "of") -> Column:
    """The groups that a document's language and source belong to, narrowest first."""
    lang, source, none = F.col(f"{of}.lang"), F.col(f"{of}.source"), F.lit(None).cast("string")
    levels = ((lang, source), (lang, none), (none, none))
    return F.array(*[F.struct(F.lit(i).alias("level"), a.alias("lang"), b.alias("source")) for i, (a, b) in enumerate(levels)])


def _narrowest(groups: DataFrame, estimate: DataFrame) -> DataFrame:
    """For each group ``of`` of language and source, the estimate of its narrowest pool that has enough documents."""
    values = [c for c in estimate.columns if c != "of"]
    pools = groups.select("of", F.explode(_pools()).alias("pool")).join(estimate.withColumnRenamed("of", "pool"), "pool")
    pools = pools.where((F.col("size") >= MIN_GROUP) | (F.col("pool.level") == 2))
    return pools.groupBy("of").agg(F.min(F.struct("pool.level", *values)).alias("best")).select("of", *[f"best.{c}" for c in values])


def judged(docs: DataFrame) -> DataFrame:
    """(row, doc_id, statistics, base_failed, distance, kept) for every document.

    A document without text has no words and fails the base limits.  Documents
    without language or source form groups of their own.
    """
    rows = text_statistics(docs.select(row_key().alias("row"), "doc_id", F.struct("lang", "source").alias("of"), "text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed), "text-statistics")
    points = rows.select("*", *_features())
    estimate = core_estimates(points.where("NOT base_failed").select(F.explode(_pools()).alias("of"), *STATISTICS))
    nearest = stored(_narrowest(rows.select("of").distinct(), estimate), "group-estimates")
    scored = points.join(nearest, "of", "left").withColumn("distance", _squared_distance() / F.col("edge"))
    kept = ~F.col("base_failed") & ~F.coalesce(F.col("distance") > CUTOFF, F.lit(False))
    return scored.withColumn("kept", kept)


def drop_outliers(docs: DataFrame) -> DataFrame:
    """``docs`` without those that the quality rules reject, all columns kept."""
    row = spare_name(docs, "row")
    keep = judged(docs).where("kept").select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, row_key()).join(keep, row, "left_semi").drop(row)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its statistics, whether the base limits failed it, and the verdict."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
