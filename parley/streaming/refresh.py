"""The daily article refresh as a checkpointed stream over the feed.

Started by an outside scheduler, each run reads whatever feed rows arrived
since the last run (``availableNow``) and stops.  Per micro-batch:

* the latest raw version of every article is carried in a table of changes,
  so feed records are the same as a one-shot read of the whole feed;
* the articles the batch touched are checked for pending work against the
  store as it was before the stream began, then extracted and rewritten with
  their current record.  Only their results are written;
* a result that an earlier batch wrote for the same url and content stays, so
  neither a restart nor a later day's run calls the model for it again.

Hence the final store equals one run of the batch job over the whole feed
with the same clock, and a run with no new feed rows calls no model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.operators import articles as A
from parley.operators.models import ModelFactory
from parley.plans.articles import DEFAULT_NOW
from parley.schemas import TABLES
from parley.session import cut_lineage, new_work_path
from parley.sources.tables import read_table, table_path
from parley.streaming.common import ChangedRows, read_stream, run_until_caught_up

STORE = TABLES["processed_articles"]
# A withdrawn result has a key only: the article is again as it was before the stream.
RESULTS = T.StructType(STORE.fields + [T.StructField("withdrawn", T.BooleanType())])


def refresh_state(spark: SparkSession, work: str) -> tuple[ChangedRows, ChangedRows]:
    """What the stream carries below ``work``: feed versions and results, by article."""
    return (ChangedRows(spark, f"{work}/versions", TABLES["article_feed"], "article_id"),
            ChangedRows(spark, f"{work}/results", RESULTS, "article_id"))


def with_results(initial: DataFrame, results: DataFrame) -> DataFrame:
    """The article store: ``initial`` with the stream's results in place of its rows."""
    valid = results.where(~F.col("withdrawn")).select(*STORE.fieldNames())
    return initial.select(*STORE.fieldNames()).join(valid.select("article_id"), "article_id", "left_anti") \
        .unionByName(valid)


def refresh_batch(batch: DataFrame, batch_id: int, versions: ChangedRows, results: ChangedRows,
                  initial: DataFrame, fetches: DataFrame, model: ModelFactory,
                  now: dt.datetime, template: str = A.REWRITE_TEMPLATE) -> None:
    """One micro-batch of the article refresh (see the module notes)."""
    if results.is_complete(batch_id):
        return  # a replay of a batch whose results were all written: no model call
    rows = batch.select(*TABLES["article_feed"].fieldNames()).where(F.col("article_id").isNotNull())
    touched = rows.select("article_id").distinct()
    earlier = versions.before(batch_id).join(touched, "article_id", "left_semi")
    latest = A.latest_versions(earlier.unionByName(rows))
    versions.write(latest, batch_id)
    records, _ = A.current_feed(latest)
    pending = A.pending_articles(records, initial)
    extracted = A.extract_with_fallback(fetches.join(pending.select("url").distinct(), "url",
                                                     "left_semi"))
    written = results.before(batch_id).join(touched, "article_id", "left_semi").where(~F.col("withdrawn")) \
        .select("article_id", F.col("url").alias("_url"), F.col("content").alias("_content")) \
        .dropDuplicates(["article_id"])
    found = pending.join(extracted.select("url", "content"), "url", "left").join(written, "article_id", "left")
    same = (F.col("_url") == F.col("url")) & (F.col("_content") == F.col("content"))
    changed = found.where(~F.coalesce(same, F.lit(False)))
    rewritten = cut_lineage(A.rewrite(changed.where(F.col("content").isNotNull()).select(
        "article_id", "url", "content"), model, template))
    done = rewritten.where(F.col("error").isNull()).select(
        "article_id", "url", "content", "summary", F.lit(now).cast("timestamp_ntz").alias("created_at"),
        F.lit(False).alias("reprocess"), F.lit(False).alias("withdrawn"))
    outdated = changed.where(F.col("_url").isNotNull()).select("article_id").join(
        done.select("article_id"), "article_id", "left_anti").distinct()
    results.write(done.unionByName(outdated.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True),
                  batch_id)


def stream_refresh(spark: SparkSession, base: str, work: str | None = None,
                   model: ModelFactory | None = None, now: dt.datetime = DEFAULT_NOW,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """One scheduled run of the article stream; returns the article store after it."""
    model = model or ModelFactory()
    work = work or new_work_path(spark, "refresh")
    versions, results = refresh_state(spark, work)
    initial = read_table(spark, base, "processed_articles")
    fetches = read_table(spark, base, "page_fetches")
    feed = read_stream(spark, table_path(base, "article_feed"), TABLES["article_feed"],
                       max_files_per_trigger)
    writer = feed.writeStream.foreachBatch(
        lambda df, bid: refresh_batch(df, bid, versions, results, initial, fetches, model, now))
    run_until_caught_up(writer, f"{work}/checkpoint")
    return with_results(initial, results.latest())
