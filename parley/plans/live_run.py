"""The live article run: fetch pending pages, rewrite them and store the articles.

Every fetch goes into a log, with what it gave, before anything is done with
it. A run that was stopped takes its fetches and rewrites from there, and the
next run starts from the article store as it then is, so only what is still
pending is fetched again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.html import html_markdown_col, html_text_col
from parley.operators import articles as A
from parley.operators.models import ModelFactory
from parley.plans.articles import DEFAULT_NOW, read_article_feed
from parley.schemas import TABLES
from parley.session import new_work_path
from parley.sources.tables import read_table
from parley.streaming.common import BatchState, write_batch_output

#: Takes a DataFrame of distinct urls and gives (url, status, html, error); see fetch_live().
Fetch = Callable[[DataFrame], DataFrame]


def logged_pages(fetches: DataFrame, method: str) -> Fetch:
    """A fetcher that answers from a table of earlier fetches: each url's latest one by `method`."""
    latest = A.latest_attempt(fetches, method, require_html=method == "browser").select("url", "status", "html", "error")
    return lambda urls: urls.join(latest, "url", "left")


def _log_fetches(pages: DataFrame, method: str, content, accepted, reason, folder: str, run: int) -> DataFrame:
    """Store fetched pages with their usable content or the reason why there is none; return the stored rows."""
    rows = pages.withColumn("content", content).select(
        "url", F.lit(method).alias("method"), F.current_timestamp().alias("fetched_at"), "status", "html", "error",
        F.when(accepted, F.col("content")).alias("content"),
        F.when(~accepted, F.concat_ws(": ", reason, "error")).alias("reason"))
    write_batch_output(rows, f"{folder}/{method}", run)
    return pages.sparkSession.read.parquet(f"{folder}/{method}/batch_id={run}")


def run_live(spark: SparkSession, feed: DataFrame, stored: DataFrame, fetch: Fetch, render: Fetch, model: ModelFactory,
             work: str, now: dt.datetime) -> DataFrame:
    """One run over the pending articles of `feed`: (url, n_fetches, method, content, summary, error) per distinct url.

    Each url is fetched once, and rendered once if that gives no answer, a
    status other than 200 or too little text. The model rewrites each url's
    content once; articles with the same url share it and go into a new
    snapshot of the store below `work`. `stored` is the store before the first
    run. A url without a rewrite has an error, and its articles stay pending.
    """
    store = BatchState(spark, f"{work}/store", TABLES["processed_articles"])
    last = store.newest()
    run, current = (0, stored) if last is None else (last + 1, store.latest())
    pending = A.pending_articles(feed, current).where("url is not null")

    accepted, reason = A.gate(F.col("status"), F.col("content"))
    first = _log_fetches(fetch(pending.select("url").distinct()), "http", html_text_col("html"), accepted, reason, f"{work}/fetches", run)
    long_enough = F.coalesce(F.length("content") >= A.MIN_CONTENT_CHARS, F.lit(False))
    second = _log_fetches(render(first.where("content is null").select("url")), "browser", html_markdown_col("html"), long_enough,
                          F.when(F.col("html").isNull(), "no page").otherwise("short"), f"{work}/fetches", run)

    good = first.where("content is not null").select("url", F.lit(1).alias("n_fetches"), F.lit("text").alias("method"), "content",
                                                     F.lit(None).cast("string").alias("failure"))
    failed = first.where("content is null").select("url", F.col("reason").alias("before"))
    rest = second.join(failed, "url").select(
        "url", F.lit(2).alias("n_fetches"), F.when(F.col("content").isNotNull(), "markdown").alias("method"), "content",
        F.when(F.col("content").isNull(), F.concat(F.lit("fetched: "), "before", F.lit("; rendered: "), "reason")).alias("failure"))
    written = A.rewrite(good.unionByName(rest), model)
    error = F.when(F.col("summary").isNull(), F.coalesce("failure", F.concat(F.lit("model: "), "error"), F.lit("model: no reply")))
    write_batch_output(written.select("url", "n_fetches", "method", "content", "summary", error.alias("error")), f"{work}/results", run)
    results = spark.read.parquet(f"{work}/results/batch_id={run}")

    done = pending.select("article_id", "url").join(results.where("summary is not null"), "url").select(
        "article_id", "url", "content", "summary", F.lit(now).cast("timestamp_ntz").alias("created_at"), F.lit(False).alias("reprocess"))
    store.write(current.join(done.select("article_id"), "article_id", "left_anti").unionByName(done), run)
    return results


def live_article_run(spark: SparkSession, base: str, work: str | None = None, fetch: Fetch | None = None, render: Fetch | None = None,
                     model: ModelFactory | None = None, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Run the pending articles of the feed, as run_live().

    For the live web, pass `functools.partial(fetch_live, fetcher=HttpFetcher())`
    and a renderer alike; without them, pages come from the table of earlier fetches.
    """
    fetches = read_table(spark, base, "page_fetches")
    return run_live(spark, read_article_feed(spark, base), read_table(spark, base, "processed_articles"),
                    fetch or logged_pages(fetches, "http"), render or logged_pages(fetches, "browser"),
                    model or ModelFactory(), work or new_work_path(spark, "live-run"), now)
