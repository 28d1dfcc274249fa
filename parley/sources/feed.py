"""Read article-feed records landed as JSON pages of an external record API.

Each landed file holds one or more pages, one JSON object per line:
``{"records": [{"id": ..., "createdTime": ..., "fields": {...}}], "offset": ...}``.
Pages are read with an explicit schema (no inference pass over the files),
records are exploded, and fields are cast to the feed's declared types with
``try_cast`` so that one malformed value becomes a null instead of failing
the job.  Rows whose article id cannot be read go to the rejected output with
the raw record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = T.StructType([T.StructField("article_id", T.StringType()),
                       T.StructField("url", T.StringType()),
                       T.StructField("email", T.StringType()),
                       T.StructField("created_at", T.StringType()),
                       T.StructField("last_update", T.StringType())])
PAGE = T.StructType([
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("createdTime", T.StringType()),
        T.StructField("fields", FIELDS)]))),
    T.StructField("offset", T.StringType())])


def read_feed_pages(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)`` from landed JSON pages below ``path``."""
    pages = spark.read.schema(PAGE).option("mode", "PERMISSIVE").json(path)
    recs = pages.select(F.explode("records").alias("r"))
    f = F.col("r.fields")
    typed = recs.select(
        F.expr("try_cast(r.fields.article_id AS BIGINT)").alias("article_id"),
        f["url"].alias("url"), f["email"].alias("email"),
        F.expr("try_cast(r.fields.created_at AS TIMESTAMP_NTZ)").alias("created_at"),
        F.expr("try_cast(r.fields.last_update AS TIMESTAMP_NTZ)").alias("last_update"),
        F.to_json("r").alias("_raw"))
    good = typed.where(F.col("article_id").isNotNull()).drop("_raw")
    rejected = typed.where(F.col("article_id").isNull()).select(
        F.col("_raw").alias("record"), F.lit("missing or unreadable article_id").alias("reason"))
    return good, rejected
