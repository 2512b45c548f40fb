"""SentencePiece encoding of whole texts, and decoding back to text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstack.llm.pieces import PieceEncoder, encoder, model_bytes, spaced_words
from gridstack.llm.word_memory import slices


def _encoded(batches: Iterator[pd.DataFrame], pieces: PieceEncoder) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Runs of rows with the ids of each text."""
    for batch in batches:
        for run in slices(batch["text"].tolist()):
            rows = batch.iloc[run]
            found = pieces.known_ids.results([spaced_words(text) for text in rows["text"]])
            yield rows, [np.frombuffer(b"".join(ids), dtype=np.int32) for ids in found]


def _schema(fields: list[T.StructField], **added: T.DataType) -> T.StructType:
    return T.StructType([*fields, *(T.StructField(name, kind) for name, kind in added.items())])


def with_piece_ids(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with ``piece_ids`` in place of the text, equal to the model's own encoding.

    A null or empty text has an empty list.  Each task encodes the distinct
    words of its rows over their trie and puts the texts together from these.
    """
    model = model_bytes(model_path)
    rest = [f for f in docs.schema.fields if f.name not in ("text", "piece_ids")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, ids in _encoded(batches, encoder(model)):
            yield rows.drop(columns="text").assign(piece_ids=ids)

    return docs.select(*[f.name for f in rest], "text").mapInPandas(encode, _schema(rest, piece_ids=T.ArrayType(T.IntegerType())))


def with_decoded_text(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with the ``text`` that its ``piece_ids`` spell; an empty list gives an empty text.

    The text is the one that was encoded, except that the model writes its own
    mark for spaces, U+2581, as a space.
    """
    model = model_bytes(model_path)
    rest = [f for f in encoded.schema.fields if f.name != "text"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = encoder(model)
        for batch in batches:
            yield batch.assign(text=[pieces.decode(ids.tolist()) for ids in batch["piece_ids"]])

    return encoded.select(*[f.name for f in rest]).mapInPandas(decode, _schema(rest, text=T.StringType()))


def encoded_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` encoded, and decoded again in the same task: ids, their number, and whether the text came back.

    Columns that are named like the three new ones are replaced.
    """
    model = model_bytes(model_path)
    rest = [f for f in docs.schema.fields if f.name not in ("text", "piece_ids", "n_tokens", "restored")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = encoder(model)
        for rows, ids in _encoded(batches, pieces):
            same = [pieces.decode(own.tolist()) == (text or "") for own, text in zip(ids, rows["text"])]
            yield rows.drop(columns="text").assign(piece_ids=ids, n_tokens=[len(own) for own in ids], restored=same)

    schema = _schema(rest, piece_ids=T.ArrayType(T.IntegerType()), n_tokens=T.IntegerType(), restored=T.BooleanType())
    return docs.select(*[f.name for f in rest], "text").mapInPandas(encode, schema)


def piece_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives back its text."""
    return encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
