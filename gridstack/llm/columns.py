"""Column expressions and small helpers that the text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridstack import session

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str = "text") -> Column:
    """The whole text; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case the letters A to Z and leave every other character alone.

    For a text of ASCII alone ``lower`` does the same and is far faster.
    """
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(slow)


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Key of a row that is never null and tells rows apart that repeat an id with another text."""
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("tag"))


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    The table replaces the lineage, so a lost executor costs a read and not a
    recomputation, and its rows are the same for every later reader.
    """
    path = session.work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
