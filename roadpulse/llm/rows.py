"""Helpers that the text operators share: reading words and keeping a row's own columns apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.workspace import ensure_checkpoint_dir, work_dir

#: White space that ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """The white-space separated words of ``text``, in order; none for an empty text."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN))


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that computed columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def column_or_null(df: DataFrame, name: str, kind: str) -> Column:
    """Column ``name`` as ``kind``, or nulls where the table has no such column."""
    return (F.col(f"`{name}`") if name in df.columns else F.lit(None)).cast(kind)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    The written table cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    ensure_checkpoint_dir(spark)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
