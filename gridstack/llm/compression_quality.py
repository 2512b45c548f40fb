"""Quality classifier by compression.

One zstandard dictionary is built from good labelled text and one from bad.  A
text of the good kind compresses better with the first, so the difference of
the two compressed sizes, over the length of the text, tells the kinds apart.
A long text is compressed in pieces, as it would otherwise soon be compared
with its own start instead of the dictionaries.
A logistic curve fitted to labelled texts turns it into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.llm.columns import stored

#: Labelled texts of each class that are gathered to learn from, half of them for the dictionary.
SAMPLE = 1500
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Bytes by which short texts are evened out.
SMOOTHING = 64
#: Texts are compressed in equal pieces of about this many bytes.
PIECE = 4096


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-DICTIONARY_BYTES:]


def _pieces(data: bytes) -> list[bytes]:
    """The whole of ``data`` in pieces of nearly equal size."""
    n = max(1, round(len(data) / PIECE))
    return [data[len(data) * i // n : len(data) * (i + 1) // n] for i in range(n)]


@dataclass
class CompressionModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, the normalised difference, and the size under the better dictionary.

        Bytes without letters tell nothing of either kind and are compressed like the rest.
        """
        good, bad = (zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d)) if d else zstandard.ZstdCompressor(level=LEVEL) for d in (self.good, self.bad))
        rows = []
        for text in texts:
            data = (text or "").encode()
            a, b = (sum(len(kind.compress(piece)) for piece in _pieces(data)) for kind in (good, bad))
            n = len(data) + SMOOTHING
            rows.append((1.0, 10 * (b - a) / n, math.log((min(a, b) + SMOOTHING) / n)))
        return np.array(rows).reshape(-1, 3)

    def fitted(self, texts: list[str | None], labels: list[int], share: float) -> CompressionModel:
        """With weights from logistic regression; ``share`` is the part of good texts outside the sample."""
        x, y = self.features(texts), np.array(labels, float)
        sampled = min(max(y.mean(), 0.01), 0.99) if len(y) else 0.5
        w = np.where(y == 1, share / sampled, (1 - share) / (1 - sampled))
        beta = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            slope = x.T @ (w * (y - p)) - 1e-2 * beta
            beta += np.linalg.solve((x * (w * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(beta)), slope)
        return CompressionModel(self.good, self.bad, tuple(beta))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.weights), -30, 30)))


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> CompressionModel:
    """Learn from documents (doc_id, text) and labels (doc_id, quality).

    Of each class, the ``sample`` texts whose ids have the smallest hashes are
    gathered.  Only ids are joined to find them, and the texts are scanned
    where they are.  Without labels, every text gets the same score.
    """
    picked = stored(docs.select("doc_id").join(labels.where("quality IN (0, 1)").select("doc_id", "quality"), "doc_id"), "labelled-ids")
    counts = {row["quality"]: row["count"] for row in picked.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    ids = picked.where("quality = 1").orderBy(order).limit(sample).union(picked.where("quality = 0").orderBy(order).limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("quality", F.coalesce("text", F.lit("")), order).collect()
    rows = sorted(rows, key=lambda row: (row[2], row[1]))
    texts = {q: [row[1] for row in rows if row[0] == q] for q in (0, 1)}
    model = CompressionModel(*(_dictionary([t.encode() for t in texts[q][::2] if t]) for q in (1, 0)))
    held = [(t, q) for q in (0, 1) for t in texts[q][1::2]]
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return model.fitted([t for t, _ in held], [q for _, q in held], share)


def with_quality_score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """(doc_id, score) from the whole text alone; a null text counts as empty."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(batch["text"].tolist())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {id_type}, score double")


def quality_score_report(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_quality(docs, labels.where(~held_out))
    scored = with_quality_score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
