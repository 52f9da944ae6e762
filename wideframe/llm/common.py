"""Helpers shared by the text operators: words, single evaluation, saved tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wideframe.session import new_output_dir

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return, which is what ``\\s`` stands for in Java.
WORD = r"\S++"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column that is used several times inside a lambda would otherwise be
    inlined and computed again for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def full_text(text: str | Column = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """All words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def indices(size: Column) -> Column:
    """``0 .. size-1``, empty for size 0 or less."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table once into the shared work folder and read it back.

    For intermediate results that are read more than once: a lost executor
    then costs a re-read, not the computation that led here.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
