"""Folds of documents that models don't learn from, and keys that tell documents apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's doc_id puts it into fold `fold` of `folds`; false without doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def keyed(docs: DataFrame) -> DataFrame:
    """`docs` as (doc_id, row): the whole row, and its doc_id or, without one, a large number from its text."""
    of_text = F.xxhash64("text").bitwiseAND((1 << 62) - 1) + (1 << 62)
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), of_text).alias("doc_id"), F.struct(*docs.columns).alias("row"))
