"""Vector codes against plain rounds that compare every part with every entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from gridstack import session
from gridstack.llm.vector_codes import vector_code_report, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts=8, entries=16, rounds=6):
    """{vec_id: (code, error)} and the codebooks' components."""
    rows = sorted((i, v) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v))
    steps = np.array([[math.floor(4096 * float(np.float32(x))) for x in v] for _, v in rows]).reshape(len(rows), parts, -1)
    books, codes, error = [], [], 0
    for p in range(parts):
        points = steps[:, p]
        book = points[:entries].copy()
        for turn in range(rounds + 1):
            distance = ((points[:, None] - book) ** 2).sum(2)
            nearest = distance.argmin(1)
            for e in range(len(book)):
                if turn < rounds and (nearest == e).any():
                    book[e] = points[nearest == e].sum(0) // (nearest == e).sum()
        books.append(book)
        codes.append(nearest)
        error = error + distance.min(1)
    return {i: ("".join(f"{c[n]:02x}" for c in codes), int(error[n])) for n, (i, _) in enumerate(rows)}, books


def clustered(n, length=32, seed=1):
    """Invented vectors around a few centres, with copies and ties."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(length)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.02) for x in rng.choice(centres)], i % 3 or None) for i in range(n)]
    return rows + [(n + i, rows[i % 2][1], 1) for i in range(n // 3)]


@pytest.mark.parametrize("n", [0, 1, 5, 17, 900])
def test_codes_equal_plain_rounds(spark, n):
    rows = clustered(n) + [(-1, None, 0), (-2, [0.5] * 31 + [float("nan")], 0), (-3, [None] * 32, 0), (-4, [float("inf")] * 32, 1), (-5, [], 1)]
    random.Random(2).shuffle(rows)
    codes, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = {row.vec_id: (row.code, row.error) for row in codes.collect()}
    if n == 0:
        assert found == {} and books is None
        return
    expected, entries = plain(rows)
    assert found == expected
    assert books.entries.tolist() == [book.tolist() for book in entries]


def test_lengths_that_do_not_fit(spark):
    rows = [(1, [0.1] * 10, 0), (2, [0.2] * 10, 0), (3, [0.3] * 4, 0), (4, [3e38] * 10, 0)]
    codes, books = vector_codes(spark.createDataFrame(rows, SCHEMA))
    assert {row.vec_id: row.error for row in codes.collect()} == {1: 0, 2: 0, 4: 0}
    assert books.entries.shape == (8, 3, 2)


def test_report_adds_errors_by_label(spark):
    path = session.work_dir(spark, "vector-tests")
    rows = clustered(300)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/embeddings.parquet")
    expected, entries = plain(rows)
    label = {i: own for i, _, own in rows}
    found = vector_code_report(spark, path).collect()
    assert len(found) == len(rows)
    digest = hashlib.sha256(",".join(str(x) for book in entries for entry in book for x in entry).encode()).hexdigest()
    for row in found:
        assert row.label_error == sum(e for i, (_, e) in expected.items() if label[i] == label[row.vec_id])
        assert row.codebooks_sha256 == digest
