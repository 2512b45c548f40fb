"""Token ids in a word-aligned binary format (Simple-8b).

A 64-bit word holds a 4-bit selector and 60 bits of payload; the selector says
how many ids of how many bits the payload has.  Selector 0 is an escape: the
next word is one id that needs more than 60 bits.  Ids are packed in blocks of
whole documents.  A block knows how many ids come before it in its file and
before each of its documents, so blocks can be decoded alone and all at once.
Files are Parquet, one row per block: written by Spark's committer, they
survive lost executors and lie in any store that Spark reaches.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstack import session
from gridstack.llm.word_memory import WordMemory, in_parts, slices

#: Ids and bits of each selector from 1 on, most ids first.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
#: A block is closed at the first document end past this many ids.
BLOCK_IDS = 1 << 18
END_ID = 1
#: Rows of text for each partition that is written as a file.
ROWS_PER_FILE = 8192
#: Stands between words that are encoded together, and how many those are.
BETWEEN = "|"
WORDS_AT_ONCE = 1024
#: For each number of up to 16 bits, how many layouts are too narrow for it.
_TOO_NARROW = np.searchsorted(np.array([1 << bits for _, bits in LAYOUTS]), np.arange(1 << 16), "right").astype(np.uint8)


def pack(ids: np.ndarray) -> np.ndarray:
    """Ids as 64-bit words, each with as many of the next ids as fit."""
    ids = ids.astype(np.uint64)
    n = len(ids)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    # The first layout wide enough for each id, then for each run of 2, 4, ... ids.
    if padded.max() < len(_TOO_NARROW):
        widest = [_TOO_NARROW[padded]]
    else:
        widest = [np.searchsorted(np.array([1 << bits for _, bits in LAYOUTS], np.uint64), padded, "right").astype(np.uint8)]
    for step in (1, 2, 4, 8, 16):
        widest.append(np.maximum(widest[-1][:-step], widest[-1][step:]))
    selector = np.zeros(n, np.int8)
    for s, (count, _) in reversed(list(enumerate(LAYOUTS))):
        power = count.bit_length() - 1
        run, rest = widest[power], count - (1 << power)
        selector[np.maximum(run[:n], run[rest : rest + n]) <= s] = s + 1
    after = (np.arange(n) + np.array([1, *(count for count, _ in LAYOUTS)])[selector]).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = after[at]
    starts = np.array(starts, np.int64)
    selector = selector[starts]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s, (count, bits) in enumerate(LAYOUTS, 1):
        own = np.flatnonzero(selector == s)
        for k in range(count if len(own) else 0):
            words[own] |= padded[starts[own] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(selector == 0)
    return np.insert(words, escaped + 1, ids[starts[escaped]])


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids of packed words, all words of a selector at a time."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    if (selector == 0).any():
        for i in np.flatnonzero(selector == 0):  # a word after an escape is an id, whatever its bits
            if not raw[i]:
                raw[i + 1] = True
    counts = np.array([0, *(count for count, _ in LAYOUTS), 0])[selector]
    counts[raw] = 1
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    out[starts[raw]] = words[raw]
    for s, (count, bits) in enumerate(LAYOUTS, 1):
        own = np.flatnonzero((selector == s) & ~raw)
        for k in range(count if len(own) else 0):
            out[starts[own] + k] = (words[own] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return out[:n]


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file, read once where the job is planned and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordMemory:
    """Ids of words.  The tokenizer never joins what white space parts, so each distinct word is encoded once."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)

    between = tokenizer.encode(BETWEEN, add_special_tokens=False).ids

    def together(words: list[str]) -> dict[str, bytes]:
        # Ids are read far faster from one text of many words than from as many texts. A mark shows where each word ends.
        found, alone = {}, [word for word in words if BETWEEN in word or len(between) != 1]
        joined = [word for word in words if BETWEEN not in word] if len(between) == 1 else []
        runs = [joined[i : i + WORDS_AT_ONCE] for i in range(0, len(joined), WORDS_AT_ONCE)]
        for run, x in zip(runs, tokenizer.encode_batch_fast([f" {BETWEEN} ".join(run) for run in runs], add_special_tokens=False)):
            ids = np.array(x.ids, np.uint32)
            marks = (np.flatnonzero(ids == between[0]) * 4).tolist()
            if len(marks) + 1 != len(run):  # a tokenizer may make the same id of other characters
                alone += run
                continue
            packed = ids.tobytes()
            found.update((word, packed[start:end]) for word, start, end in zip(run, [0, *(at + 4 for at in marks)], [*marks, len(packed)]))
        encoded = tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        return found | {word: array("I", x.ids).tobytes() for word, x in zip(alone, encoded)}

    def encode(words: set[str]) -> dict[str, bytes]:
        # A word of plain letters is one unit to the tokenizer's model, once its letters are normalised.
        plain = [word for word in words if word.isascii() and word.isalpha()]
        normal = tokenizer.normalizer.normalize_str(" ".join(plain)).split(" ") if tokenizer.normalizer else plain
        ids = {word: array("I", [token.id for token in tokenizer.model.tokenize(word)]).tobytes() for word in set(normal) if word}
        return dict(zip(plain, map(ids.get, normal))) | together(list(words.difference(plain)))

    # The tokenizer parts letters from the marks after them, except in added tokens such as <|endoftext|>.
    added = tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())
    parts = in_parts(encode, lambda left, right: left.isascii() and left.isalpha(), added)

    def encode_utf8(words: set[bytes]) -> dict[bytes, bytes]:
        texts = {word: word.decode() for word in words}
        found = parts(set(texts.values()))
        return {word: found[text] for word, text in texts.items()}

    return WordMemory(encode_utf8)


def text_ids(texts: list[str | None], memory: WordMemory, end_id: int) -> list[np.ndarray]:
    """The ids of each text with ``end_id`` behind them.  Distinct words are looked up once, and their ids copied to every place at once."""
    parted = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.large_string()))
    words = parted.flatten().dictionary_encode()
    names = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
    known = memory.learned(set(names))
    each = [*map(known.__getitem__, names), np.uint32(end_id).tobytes()]
    ids, sizes = np.frombuffer(b"".join(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each)) // 4
    # The end of a text is one more word.
    ends = np.cumsum(pc.list_value_length(parted).to_numpy(zero_copy_only=False))
    which = np.insert(words.indices.to_numpy(zero_copy_only=False), ends, len(names))
    n = sizes[which]
    after = np.cumsum(n)
    place = np.repeat((np.cumsum(sizes) - sizes)[which] - (after - n), n) + np.arange(after[-1])
    return np.split(ids[place], after[ends + np.arange(len(ends))][:-1])


def write_packed_ids(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize (doc_id, text) and write the packed ids at ``path`` in ascending order of ``doc_id``.

    Null ids come first, a null text counts as empty, and every document ends in ``end_id``.
    """
    definition = tokenizer_json(tokenizer_path)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, before, doc_ids, parts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pd.DataFrame:
            sizes = [len(x) for x in parts]
            words = pack(np.concatenate(parts)).astype("<u8").tobytes()
            return pd.DataFrame({"file": [file], "before": [before], "doc_ids": [doc_ids], "sizes": [sizes], "words": [words]})

        for batch in batches:
            texts, own_ids = batch["text"].tolist(), batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None).tolist()
            for run in slices(texts):
                for doc_id, ids in zip(own_ids[run], text_ids(texts[run], _word_ids(definition), end_id)):
                    doc_ids.append(doc_id)
                    parts.append(ids)
                    held += len(parts[-1])
                    if held >= BLOCK_IDS:
                        yield block()
                        before, doc_ids, parts, held = before + held, [], [], 0
        if parts:
            yield block()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    files = max(1, -(-docs.count() // ROWS_PER_FILE))
    ordered = docs.select("doc_id", "text").repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(packed, f"file int, before long, doc_ids array<{id_type}>, sizes array<long>, words binary").write.parquet(path)


def read_packed_ids(spark: SparkSession, path: str) -> DataFrame:
    """The blocks at ``path`` with ``start``, the number of ids before each over all files."""
    blocks = spark.read.parquet(path)
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, x: total + x)
    files = blocks.groupBy("file").agg(F.sum(sizes).alias("n"))
    files = files.select("file", F.expr("sum(n) OVER (ORDER BY file) - n").alias("first"))
    # One row for each file that was written.
    return blocks.join(F.broadcast(files), "file").withColumn("start", F.col("first") + F.col("before"))


def packed_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum, as decoded from the files that were written."""
    path = session.work_dir(spark, "packed-ids")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    write_packed_ids(docs, path)

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = np.cumsum(row.sizes)
                ids = unpack(np.frombuffer(row.words, "<u8"), int(ends[-1])).astype("<u4")
                sums = [zlib.crc32(ids[end - size : end].tobytes()) for end, size in zip(ends, row.sizes)]
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": row.start + ends - row.sizes, "n_tokens": row.sizes, "ids_crc32": sums})

    blocks = read_packed_ids(spark, path).select("doc_ids", "sizes", "words", "start")
    return blocks.mapInPandas(unpacked, "doc_id long, start long, n_tokens long, ids_crc32 long")
