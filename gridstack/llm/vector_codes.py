"""Vector codes: product quantisation with codebooks found by a dual-tree form of Lloyd's rounds.

A vector is cut into parts, and each part is replaced by the number of its
nearest entry in the codebook of its position.  Vectors are kept in blocks.  A
block has a tree over the parts of each position, whose nodes hold the sum,
the count and the bounding box of their parts; a codebook has a tree over its
entries.  In each round both trees are walked together.  Bounds on the distance
of two nodes rule out entries for all parts of a node at once.  A node with one
entry left is assigned whole, by its sum; only the parts of uncertain leaves are
compared one by one.

All arithmetic is on integers, so codes and codebooks don't depend on how rows
are dealt into blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.llm.columns import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component is counted in steps of 1 / SCALE, up to LARGEST steps either way.
SCALE, LARGEST = 4096, 1 << 27
#: Vectors in a block, and the most parts that a leaf of its trees may have.
BLOCK, LEAF = 4096, 16


def steps(vector: Column) -> Column:
    """The components as whole steps, or null for a vector that lacks one or has one that is not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    cut = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    return F.when(finite, cut)


def grown(points: np.ndarray, trees: int, leaf: int) -> tuple[np.ndarray, np.ndarray]:
    """Order in which ``trees`` equal runs of points make balanced trees, and the bounds of their leaves.

    Every level halves each node across its widest side.  There are 2**k leaves a tree.
    """
    size = len(points) // trees
    order, bounds = np.arange(len(points)), np.arange(trees + 1) * size
    while size > leaf:
        ordered = points[order]
        sides = np.maximum.reduceat(ordered, bounds[:-1]) - np.minimum.reduceat(ordered, bounds[:-1])
        node = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = order[np.lexsort((ordered[np.arange(len(order)), sides.argmax(1)[node]], node))]
        bounds = np.unique(np.concatenate([bounds, (bounds[:-1] + bounds[1:]) // 2]))
        size = -(-size // 2)
    return order, bounds


@dataclass
class Forest:
    """One balanced tree for each position; a level lists the nodes of all trees, two for each node above."""

    points: np.ndarray
    bounds: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def over(cls, points: np.ndarray, bounds: np.ndarray, trees: int) -> Forest:
        """From points in tree order and the bounds of the leaves."""
        at = bounds[:-1]
        levels = [(np.minimum.reduceat(points, at), np.maximum.reduceat(points, at), np.add.reduceat(points, at), np.diff(bounds))]
        while len(levels[0][0]) > trees:
            low, high, sums, counts = levels[0]
            levels.insert(0, (np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2]), sums[::2] + sums[1::2], counts[::2] + counts[1::2]))
        return cls(points, bounds, *(list(x) for x in zip(*levels)))


def _expanded(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and lengths, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def walked(parts: Forest, entries: Forest, trees: int) -> tuple[list[tuple[np.ndarray, ...]], tuple[np.ndarray, np.ndarray]]:
    """Walk the trees of parts and of entries together.

    Returns (level, nodes, entries) of nodes that were assigned whole, and the
    pairs (leaf, entry) that are left to compare, sorted by leaf.
    """
    node, other = np.arange(trees), np.arange(trees)
    whole = []
    last_level, last_entry = len(parts.low) - 1, len(entries.low) - 1
    level = depth = 0
    while True:
        low, high = parts.low[level][node], parts.high[level][node]
        low_e, high_e = entries.low[depth][other], entries.high[depth][other]
        nearest = (np.maximum(np.maximum(low - high_e, low_e - high), 0) ** 2).sum(1)
        farthest = (np.maximum(high - low_e, high_e - low) ** 2).sum(1)
        starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        n = np.diff(np.append(starts, len(node)))
        # An entry that may be as near as the best one stays, as ties go to the lower number.
        stays = nearest <= np.repeat(np.minimum.reduceat(farthest, starts), n)
        node, other = node[stays], other[stays]
        if depth == last_entry:
            starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
            n = np.diff(np.append(starts, len(node)))
            alone = np.repeat(n == 1, n)
            whole.append((level, node[alone], other[alone]))
            node, other = node[~alone], other[~alone]
            if level == last_level or not len(node):
                return whole, (node, other)
        if depth < last_entry:
            node, other = np.repeat(node, 2), np.repeat(other * 2, 2) + np.tile([0, 1], len(other))
            depth += 1
        if level < last_level:
            # Each node's entries, for its first half and then for its second.
            node, other = np.concatenate([node * 2, node * 2 + 1]), np.tile(other, 2)
            order = np.argsort(node, kind="stable")
            node, other = node[order], other[order]
            level += 1


def _nearest(parts: Forest, book: np.ndarray, leaf: np.ndarray, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(point, entry, distance) of the points in the leaves of sorted pairs (leaf, entry); ties go to the lower entry."""
    lengths = np.diff(parts.bounds)[leaf]
    point = _expanded(parts.bounds[leaf], lengths)
    entry = np.repeat(entry, lengths)
    distance = ((parts.points[point] - book[entry]) ** 2).sum(1)
    order = np.lexsort((entry, distance, point))
    point = point[order]
    first = np.concatenate([[True], point[1:] != point[:-1]]) if len(point) else np.zeros(0, bool)
    return point[first], entry[order][first], distance[order][first]


class Codebooks:
    """Entries of every position, with a tree over those of each; ``entries`` has the shape (position, entry, component)."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        trees, k, width = entries.shape
        flat = entries.reshape(-1, width)
        # A full tree needs a power of two of leaves; repeated entries fill it and are told apart by their number.
        full = 1 << (k - 1).bit_length()
        filled = np.minimum(np.arange(full), k - 1) + np.arange(trees)[:, None] * k
        order, bounds = grown(flat[filled.ravel()], trees, 1)
        self.numbers = filled.ravel()[order]
        self.flat, self.tree = flat, Forest.over(flat[self.numbers], bounds, trees)

    def walked(self, parts: Forest) -> tuple[list[tuple[np.ndarray, ...]], tuple[np.ndarray, np.ndarray]]:
        """Nodes assigned whole and pairs to compare, both with the entries' own numbers."""
        whole, (leaf, entry) = walked(parts, self.tree, len(self.entries))
        return [(level, node, self.numbers[e]) for level, node, e in whole], (leaf, self.numbers[entry])

    def totals(self, parts: Forest) -> tuple[np.ndarray, np.ndarray]:
        """For each entry, how many parts are nearest to it, and their sum."""
        counts, sums = np.zeros(len(self.flat), np.int64), np.zeros(self.flat.shape, np.int64)
        whole, (leaf, entry) = self.walked(parts)
        for level, node, e in whole:
            np.add.at(counts, e, parts.counts[level][node])
            np.add.at(sums, e, parts.sums[level][node])
        point, entry, _ = _nearest(parts, self.flat, leaf, entry)
        np.add.at(counts, entry, 1)
        np.add.at(sums, entry, parts.points[point])
        return counts, sums

    def codes(self, parts: Forest) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, by its place in the trees, and its squared distance."""
        found, errors = np.zeros(len(parts.points), np.int64), np.zeros(len(parts.points), np.int64)
        whole, (leaf, entry) = self.walked(parts)
        for level, node, e in whole:
            ends = parts.bounds[:: 1 << (len(parts.low) - 1 - level)]
            lengths = np.diff(ends)[node]
            point = _expanded(ends[node], lengths)
            found[point] = np.repeat(e, lengths)
            errors[point] = ((parts.points[point] - self.flat[found[point]]) ** 2).sum(1)
        point, entry, distance = _nearest(parts, self.flat, leaf, entry)
        found[point], errors[point] = entry, distance
        return found % self.entries.shape[1], errors

    def moved(self, counts: np.ndarray, sums: np.ndarray) -> Codebooks:
        """Each entry at the mean of its parts, rounded down; an entry without parts stays."""
        means = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], self.flat)
        return Codebooks(means.reshape(self.entries.shape))

    def digest(self) -> str:
        """SHA-256 of all components in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors (id, steps) with their trees, from which every round reads."""

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                rows = batch.iloc[at : at + BLOCK]
                points = np.stack(rows["steps"].to_numpy()).astype(np.int64)
                points = points.reshape(len(rows), parts, -1).transpose(1, 0, 2).reshape(parts * len(rows), -1)
                order, bounds = grown(points, parts, LEAF)
                yield pd.DataFrame({
                    "ids": [rows["id"].to_numpy()], "order": [order.astype(np.int32)], "bounds": [bounds.astype(np.int32)],
                    "points": [points[order].astype(np.int32).tobytes()],
                })

    id_type = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInPandas(grow, f"ids array<{id_type}>, order array<int>, bounds array<int>, points binary")


def _forest(row: pd.Series, parts: int, width: int) -> Forest:
    points = np.frombuffer(row["points"], np.int32).reshape(-1, width).astype(np.int64)
    return Forest.over(points, np.asarray(row["bounds"], np.int64), parts)


def _round(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """One round: the totals of each task are added up, and each entry moves to the mean of its parts."""
    parts, k, width = books.entries.shape

    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, sums = np.zeros(parts * k, np.int64), np.zeros((parts * k, width), np.int64)
        for batch in batches:
            for _, row in batch.iterrows():
                n, s = books.totals(_forest(row, parts, width))
                counts, sums = counts + n, sums + s
        yield pd.DataFrame({"entry": np.arange(parts * k), "n": counts, "sums": list(sums)})

    totals = blocks.select("bounds", "points").mapInPandas(total, "entry int, n long, sums array<long>")
    added = totals.groupBy("entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width))).orderBy("entry").collect()
    return books.moved(np.array([row[1] for row in added]), np.array([row[2:] for row in added], np.int64)) if added else books


def vector_codes(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, Codebooks | None]:
    """(id, code, error) of every usable vector, and the codebooks.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared
    distance from the vector to its code, in steps.  The first codebooks are the
    parts of the vectors with the smallest ids.  A vector is unusable if it is null or
    empty, has a null or a component that is not finite, or is of another length
    than the vector with the smallest id.  Vectors that can't be cut into
    equal parts are filled up with zeros.  Components beyond 32,768 either way count as
    that much.  Rows that repeat an id are coded each for itself.  Without a usable vector there
    are no rows and no codebooks.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    usable = vectors.select(F.col(id_column).alias("id"), steps(F.col(vector_column)).alias("steps")).where(F.size("steps") > 0)
    start = usable.orderBy("id", "steps").limit(entries).collect()
    schema = f"{id_column} {id_type}, code string, error long"
    if not start:
        return vectors.sparkSession.createDataFrame([], schema), None
    length = len(start[0]["steps"])
    start = [row for row in start if len(row["steps"]) == length]
    spare = -length % parts
    usable = usable.where(F.size("steps") == length).withColumn("steps", F.concat("steps", F.array_repeat(F.lit(0), spare)))
    first = np.array([row["steps"] + [0] * spare for row in start], np.int64).reshape(len(start), parts, -1)
    books = Codebooks(first.transpose(1, 0, 2))
    width = first.shape[2]
    blocks = stored(_blocks(usable, parts), "vector-blocks")
    for _ in range(rounds):
        books = _round(blocks, books)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                found, errors = np.empty(len(row["order"]), np.uint8), np.empty(len(row["order"]), np.int64)
                found[row["order"]], errors[row["order"]] = books.codes(_forest(row, parts, width))
                codes = np.ascontiguousarray(found.reshape(parts, -1).T)
                yield pd.DataFrame({id_column: row["ids"], "code": [c.tobytes().hex() for c in codes], "error": errors.reshape(parts, -1).sum(0)})

    return blocks.mapInPandas(code, schema), books


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, its error, and that of all vectors with its label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, books = vector_codes(vectors)
    found = stored(codes.join(vectors.select("vec_id", "label"), "vec_id"), "vector-codes")
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(books.digest() if books else None).cast("string")
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
