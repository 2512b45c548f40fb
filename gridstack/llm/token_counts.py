"""Token counts of whole texts, computed once for each distinct word of a batch."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from gridstack.llm.pieces import encoder, model_bytes, spaced_words
from gridstack.llm.word_memory import slices


def with_token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens) for every row: the number of ids that the SentencePiece model gives its text.

    A null or empty text has none.  Nothing is shuffled: each task inserts the
    distinct words of its rows in a trie and adds up their terminal counts.
    """
    model = model_bytes(model_path)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = encoder(model).known_counts
        for batch in batches:
            texts, totals = batch["text"].tolist(), []
            for run in slices(texts):
                totals.extend(map(sum, known.results([spaced_words(text) for text in texts[run]])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": totals})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {id_type}, n_tokens long")


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return with_token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"))
