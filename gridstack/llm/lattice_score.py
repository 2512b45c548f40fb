"""Language-model score of texts by the likelihood of their subword lattice.

A text is a sequence of words and an end.  A word can be cut into the pieces
of an existing vocabulary in many ways; its probability is the sum over all of
them, computed by a forward recursion in log space.  The pieces' probabilities
start from the order of the vocabulary and are fitted to the distinct words of
the training documents by expectation maximisation.  The whole word is one more
arc of its lattice: by how often it occurs in training, less a discount that
goes to the pieces, or for a word never seen by the one place that a vocabulary
keeps for unknown words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack.llm.columns import stored
from gridstack.llm.pieces import SPACE, model_bytes

#: Frequent words that go to every task; all others are joined.
FREQUENT = 1 << 17
#: Steps of expectation maximisation, and the count that every piece has besides its own.
FITS, PRIOR = 1, 0.1
#: Longer words are scored in runs of this many characters.
RUN = 256
#: What each known word's count gives up to the pieces.
DISCOUNT = 0.2
_BASE, _SALT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row of characters."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + (codes[:, i].astype(np.uint64) + np.uint64(1)) * _SALT
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Characters of words of equal length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


@dataclass
class PieceModel:
    """Pieces by hash, with the natural logarithm of each one's probability; the last is a raw byte."""

    keys: np.ndarray
    longest: int
    logs: np.ndarray

    def arcs(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, piece, log probability) over words of equal length; -inf where there is no such piece."""
        codes = _codes(words)
        prefix, power = _hashes(codes), np.cumprod(np.full(self.longest + 1, _BASE))
        power = np.concatenate([np.ones(1, np.uint64), power])
        raw = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64)
        for end in range(1, codes.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                key = prefix[:, end] - prefix[:, start] * power[end - start]
                piece = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                there = self.keys[piece] == key
                log = np.where(there, self.logs[piece], -np.inf)
                if end - start == 1:
                    piece = np.where(there, piece, len(self.keys))
                    log = np.where(there, log, self.logs[-1] * raw[:, start])
                if end - start == 1 or there.any():
                    yield start, end, piece, log

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of words of equal length, summed over all ways to cut them."""
        total = np.full((len(words[0]) + 1, len(words)), -np.inf)
        total[0] = 0
        for start, end, _, log in self.arcs(words):
            np.logaddexp(total[end], total[start] + log, out=total[end])
        return total[-1]

    def expected(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is used in words of equal length that occur so many times."""
        arcs = list(self.arcs(words))
        left = np.full((len(words[0]) + 1, len(words)), -np.inf)
        right = left.copy()
        left[0] = right[-1] = 0
        for start, end, _, log in arcs:
            np.logaddexp(left[end], left[start] + log, out=left[end])
        for start, end, _, log in reversed(arcs):
            np.logaddexp(right[start], right[end] + log, out=right[start])
        used = np.zeros(len(self.logs))
        for start, end, piece, log in arcs:
            used += np.bincount(piece, times * np.exp(left[start] + log + right[end] - left[-1]), len(used))
        return used


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Runs of the words, marked, in groups of equal length, each with the positions of its words."""
    groups: dict[int, tuple[list[int], list[str]]] = {}
    for i, word in enumerate(words):
        marked = SPACE + word
        for at in range(0, len(marked), RUN):
            where, runs = groups.setdefault(min(RUN, len(marked) - at), ([], []))
            where.append(i)
            runs.append(marked[at : at + RUN])
    for length, (where, runs) in groups.items():
        step = max(1, 400_000 // length)
        for at in range(0, len(runs), step):
            yield np.array(where[at : at + step]), runs[at : at + step]


def first_model(model: bytes) -> PieceModel:
    """Pieces of a SentencePiece vocabulary, likelier the earlier they stand in its order."""
    source = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [i for i in range(source.get_piece_size()) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))]
    pieces = [source.id_to_piece(i) for i in plain]
    keys = np.array([_hashes(_codes([piece]))[0, -1] for piece in pieces], np.uint64)
    order = np.argsort(keys)
    weights = np.append(1 / (np.arange(len(pieces))[order] + 10.0), 1e-4)
    return PieceModel(keys[order], max(map(len, pieces)), np.log(weights / weights.sum()))


def _learned(vocabulary: DataFrame, model: PieceModel) -> PieceModel:
    """One step of expectation maximisation; what comes back is one number for each piece of the vocabulary."""

    def use(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = np.zeros(len(model.logs))
        for batch in batches:
            for where, words in _by_length([word.decode() for word in batch["word"]]):
                used += model.expected(words, np.ones(len(where)))
        yield pd.DataFrame({"piece": np.flatnonzero(used), "used": used[used > 0]})

    rows = vocabulary.where("n > 0").select("word").mapInPandas(use, "piece int, used double").groupBy("piece").agg(F.sum("used")).collect()
    used = np.full(len(model.logs), PRIOR)
    for piece, times in sorted(rows):
        used[piece] += times
    return PieceModel(model.keys, model.longest, np.log(used / used.sum()))


def _counted(docs: DataFrame) -> DataFrame:
    """(word, n) of all words, with how often each occurs in rows to ``learn`` from."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            learned, other = Counter(), set()
            for text, learn in zip(batch["text"], batch["learn"]):
                words = (text or "").encode().lower().split()
                learned.update(words) if learn else other.update(words)
            new = other.difference(learned)
            yield pd.DataFrame({"word": [*learned, *new], "n": [*learned.values(), *[0] * len(new)]})

    return docs.select("text", "learn").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def lattice_scores(docs: DataFrame, learn: Column, model_path: str | None = None) -> DataFrame:
    """Score every row of ``docs``; rows where ``learn`` is true are the training documents.

    Returns doc_id, learn, n_tokens, n_known, train_tokens, base_score (add-one
    word frequencies) and score, both log10 probabilities of the whole text.
    Words are lower-cased from A to Z; a null or empty text is an end alone.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    vocabulary = stored(_counted(docs), "vocabulary")
    ends = docs.where("learn").count()
    seen = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    total, distinct = seen[0] + ends, seen[1] + (ends > 0)
    model = first_model(model_bytes(model_path))
    for _ in range(FITS):
        model = _learned(vocabulary, model)
    freed = math.log(max(DISCOUNT * distinct, 1e-9) / max(total, 1))
    end = math.log10((ends + 1) / (total + distinct + 1))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            logs, n = np.zeros(len(batch)), batch["n"].to_numpy()
            for where, words in _by_length([word.decode() for word in batch["word"]]):
                np.add.at(logs, where, model.forward(words))
            whole = np.where(n > 0, (n - DISCOUNT) / max(total, 1), 1 / (total + distinct + 1))
            logs = np.logaddexp(logs + freed, np.log(whole)) / math.log(10)
            yield batch.assign(base=np.log10((n + 1) / (total + distinct + 1)), score=logs)

    scored = stored(vocabulary.mapInPandas(score, "word binary, n long, base double, score double"), "scored-words")
    frequent = scored.orderBy(F.desc("n"), "word").limit(FREQUENT)
    rows = [(bytes(row[0]), *row[1:]) for row in frequent.toLocalIterator()]
    place = {row[0]: i for i, row in enumerate(rows)}
    # The last line stands for words that aren't frequent.
    values = np.array([*((float(n > 0), base, score) for _, n, base, score in rows), (0.0, 0.0, 0.0)])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                words = (text or "").encode().lower().split()
                places = np.array([place.get(word, -1) for word in words], np.int64)
                rest = Counter([words[i] for i in np.flatnonzero(places < 0)])
                known, base, score = values[places].sum(axis=0)
                rows.append((len(words) + 1, int(known) + (ends > 0), base + end, score + end, [*rest], [*rest.values()]))
            columns = ["n_tokens", "n_known", "base", "score", "words", "times"]
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=columns)], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    partly = docs.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        read, f"doc_id {id_type}, learn boolean, row long, n_tokens long, n_known long, base double, score double, words array<binary>, times array<int>"
    )
    partly = stored(partly, "partly-scored")
    rest = partly.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", "x.words", "x.times")
    rest = rest.join(scored, rest["words"] == scored["word"]).groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.col("base")).alias("more_base"),
        F.sum(F.col("times") * F.col("score")).alias("more_score"),
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return partly.drop("words", "times").join(rest, "row", "left").select(
        "doc_id", "learn", "n_tokens", plus("n_known", "more").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("score", "more_score").alias("score"),
    )


def lattice_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = lattice_scores(docs, ~held_out).withColumn("held_out", ~F.col("learn"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
