"""Article jobs: the feed, pending work, fetches, extraction, rewrites,
the incremental refresh of the article store and daily digests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.html import html_text_col, html_markdown_col
from parley.operators import articles as A
from parley.operators.models import ModelFactory, complete
from parley.schemas import TABLES
from parley.session import cut_lineage
from parley.sources.tables import read_table, table_path

DEFAULT_NOW = dt.datetime(2026, 5, 1, 0, 0, 0)
DIGEST_TEMPLATE = "Write a short digest of these articles:\n\n{summaries}"
DIGEST_CONTEXT_CHARS = 20_000


def read_article_feed(spark: SparkSession, base: str) -> DataFrame:
    """One current, typed record per article of the landed feed."""
    raw = spark.read.schema(TABLES["article_feed"]).parquet(table_path(base, "article_feed"))
    records, _ = A.current_feed(raw)
    return records.select("article_id", "url", "email", "created_at", "last_update")


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows set aside because they have no article id."""
    raw = spark.read.schema(TABLES["article_feed"]).parquet(table_path(base, "article_feed"))
    return A.current_feed(raw)[1]


def pending_articles(spark: SparkSession, base: str) -> DataFrame:
    """Feed articles that are new or flagged for reprocessing."""
    pending = A.pending_articles(read_article_feed(spark, base),
                                 read_table(spark, base, "processed_articles"))
    return pending.select("article_id", "url", "last_update")


def fetch_pages(spark: SparkSession, base: str) -> DataFrame:
    """One fetch result per distinct pending url, answered from the fetch log."""
    return A.fetch_from_log(pending_articles(spark, base), read_table(spark, base, "page_fetches"))


def content_gate(spark: SparkSession, base: str) -> DataFrame:
    """Accepted or rejected (with reason) for every plain page fetch."""
    return A.content_gate(read_table(spark, base, "page_fetches"))


def pages_to_text(spark: SparkSession, base: str) -> DataFrame:
    """All text of every fetched page."""
    pf = read_table(spark, base, "page_fetches").where(F.col("html").isNotNull())
    return pf.select("fetch_id", html_text_col("html").alias("text"))


def pages_to_markdown(spark: SparkSession, base: str) -> DataFrame:
    """Markdown of every fetched page."""
    pf = read_table(spark, base, "page_fetches").where(F.col("html").isNotNull())
    return pf.select("fetch_id", "url", html_markdown_col("html").alias("markdown"))


def extract_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Per url: page text, else Markdown of the rendered page, else an error."""
    return A.extract_with_fallback(read_table(spark, base, "page_fetches"))


def skip_empty(spark: SparkSession, base: str) -> DataFrame:
    """Every feed row, marked skipped when its url is null or empty."""
    feed = read_table(spark, base, "article_feed")
    skipped = F.coalesce(F.col("url") == "", F.lit(True))
    return feed.select("article_id", "url", skipped.alias("skipped"))


def rewrite_articles(spark: SparkSession, base: str, model: ModelFactory | None = None,
                     template: str = A.REWRITE_TEMPLATE) -> DataFrame:
    """A model rewrite of every stored article flagged for reprocessing."""
    model = model or ModelFactory()
    flagged = read_table(spark, base, "processed_articles").where(F.col("reprocess"))
    return A.rewrite(flagged.select("article_id", "content"), model, template).select(
        "article_id", "prompt", "summary", "error")


def refreshed_store(spark: SparkSession, base: str, model: ModelFactory | None = None,
                    now: dt.datetime = DEFAULT_NOW) -> tuple[DataFrame, DataFrame]:
    """``(new_store, set_aside)`` of one incremental article run."""
    model = model or ModelFactory()
    store = read_table(spark, base, "processed_articles")
    pending = A.pending_articles(read_article_feed(spark, base), store)
    fetches = read_table(spark, base, "page_fetches")
    extracted = A.extract_with_fallback(fetches.join(
        pending.select("url").distinct(), "url", "left_semi"))
    return A.refresh_store(store, pending, extracted, model, F.lit(now))


def article_refresh(spark: SparkSession, base: str, model: ModelFactory | None = None,
                    now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The article store after one incremental run (not yet written)."""
    return refreshed_store(spark, base, model, now)[0]


def write_snapshot(df: DataFrame, path: str, read_path: str | None = None) -> str:
    """Write ``df`` as a new snapshot; refuse to overwrite the path being read."""
    if read_path is not None and path.rstrip("/") == read_path.rstrip("/"):
        raise ValueError("a snapshot must not overwrite the path it was read from")
    df.write.mode("errorifexists").parquet(path)
    return path


def stale_articles(spark: SparkSession, base: str) -> DataFrame:
    """Stored articles whose feed record changed after they were processed."""
    store = read_table(spark, base, "processed_articles").where(~F.col("reprocess"))
    feed = read_article_feed(spark, base).select("article_id", "last_update")
    j = store.join(feed, "article_id")
    return j.where(F.col("last_update") > F.col("created_at")).select(
        "article_id", F.col("created_at").alias("stored_at"), "last_update")


def index_sync(spark: SparkSession, base: str) -> DataFrame:
    """Documents the saved index must add or drop to match the files."""
    docs = read_table(spark, base, "doc_files").where(F.col("path").endswith(".md")) \
        .select("doc_id", F.lit(True).alias("_doc"))
    chunks = read_table(spark, base, "chunk_index").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_chunks"))
    j = docs.join(chunks, "doc_id", "full_outer")
    action = (F.when(F.col("_doc") & F.col("n_chunks").isNull(), F.lit("add"))
              .when(F.col("_doc").isNull() & F.col("n_chunks").isNotNull(), F.lit("remove")))
    return j.select("doc_id", action.alias("action"),
                    F.coalesce(F.col("n_chunks"), F.lit(0)).cast("long").alias("n_chunks")) \
        .where(F.col("action").isNotNull())


def article_digest(spark: SparkSession, base: str, model: ModelFactory | None = None,
                   context_chars: int = DIGEST_CONTEXT_CHARS) -> DataFrame:
    """One digest per day of processed articles, with the ids it depends on.

    The model sees all of the day's summaries, in id order.  A day with more
    than ``context_chars`` characters is digested in parts of about that size,
    and the parts' digests are then digested into one.  If a call for a day
    fails, the day has no digest but its ``error``.
    """
    model = model or ModelFactory()
    store = read_table(spark, base, "processed_articles").withColumn(
        "day", F.to_date("created_at"))
    deps = store.groupBy("day").agg(
        F.to_json(F.array_sort(F.collect_list("article_id"))).alias("dependencies"),
        F.count(F.lit(1)).alias("n_articles"))
    running = F.sum(F.length("summary") + F.lit(2)).over(
        Window.partitionBy("day").orderBy("article_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = running - F.length("summary") - F.lit(2)
    parts = store.select("day", "article_id", "summary", F.floor(start / context_chars).alias("part"))
    said = complete(_digest_prompts(parts, ["day", "part"], "article_id"), "_prompt", model, out_col="summary")
    said = cut_lineage(said.select("day", "part", "summary", "error"))  # read more than once; each part is one call
    failed = said.groupBy("day").agg(F.max("error").alias("_failed"))
    whole = _digest_prompts(said, ["day"], "part").join(failed, "day").withColumn(
        "_prompt", F.when((F.size("_texts") > 1) & F.col("_failed").isNull(), F.col("_prompt")))
    whole = complete(whole, "_prompt", model, out_col="_summary").withColumn(
        "summary", F.when(F.size("_texts") > 1, F.col("_summary")).otherwise(F.element_at("_texts", 1)["summary"]))
    numbered = deps.join(whole.select("day", "summary", F.coalesce("_failed", "error").alias("error")), "day").withColumn(
        "summary_id", F.row_number().over(Window.orderBy("day")).cast("long"))
    return numbered.select("summary_id", "day", "dependencies", "n_articles", "summary", "error")


def _digest_prompts(texts: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One prompt per key with its summaries in order, and the summaries as ``_texts``."""
    joined = F.array_join(F.transform("_texts", lambda a: a["summary"]), "\n\n")
    return (texts.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(order, "summary"))).alias("_texts"))
            .withColumn("_prompt", F.concat(F.lit(DIGEST_TEMPLATE.split("{summaries}")[0]), joined)))


# Reference SQL (DuckDB, tables registered as views under their names).
_FEED_RECORDS_SQL = """
feed AS (
  SELECT article_id, CASE WHEN trim(url) = '' THEN NULL ELSE trim(url) END AS url, email,
         created_at, last_update
  FROM (SELECT *, row_number() OVER (
          PARTITION BY article_id
          ORDER BY last_update DESC NULLS LAST, created_at DESC NULLS LAST,
                   url ASC NULLS LAST, email ASC NULLS LAST) AS rn
        FROM article_feed WHERE article_id IS NOT NULL) WHERE rn = 1),
pending AS (
  SELECT f.* FROM feed f LEFT JOIN processed_articles p ON f.article_id = p.article_id
  WHERE p.article_id IS NULL OR p.reprocess)
"""
CURRENT_FEED_SQL = "WITH " + _FEED_RECORDS_SQL + \
    "SELECT article_id, url, email, created_at, last_update FROM feed"
PENDING_ARTICLES_SQL = "WITH " + _FEED_RECORDS_SQL + \
    "SELECT article_id, url, last_update FROM pending"
PENDING_FETCHES_SQL = "WITH " + _FEED_RECORDS_SQL + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (
                   PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM page_fetches WHERE method = 'http') WHERE rn = 1)
SELECT u.url, l.fetch_id, l.status, l.html,
       CASE WHEN l.fetch_id IS NULL THEN 'not fetched' ELSE l.error END AS error
FROM (SELECT DISTINCT url FROM pending WHERE url IS NOT NULL) u LEFT JOIN latest l
  ON u.url = l.url
"""
STALE_ARTICLES_SQL = "WITH " + _FEED_RECORDS_SQL + """
SELECT p.article_id, p.created_at AS stored_at, f.last_update
FROM processed_articles p JOIN feed f ON p.article_id = f.article_id
WHERE NOT p.reprocess AND f.last_update > p.created_at
"""
INDEX_CHANGES_SQL = """
WITH docs AS (SELECT doc_id FROM doc_files WHERE path LIKE '%.md'),
chunks AS (SELECT doc_id, count(*) AS n_chunks FROM chunk_index GROUP BY doc_id)
SELECT d.doc_id, 'add' AS action, 0::BIGINT AS n_chunks FROM docs d
WHERE d.doc_id NOT IN (SELECT doc_id FROM chunks)
UNION ALL
SELECT c.doc_id, 'remove', c.n_chunks FROM chunks c WHERE c.doc_id NOT IN (SELECT doc_id FROM docs)
"""
SKIPPED_URLS_SQL = """
SELECT article_id, url, coalesce(url = '', true) AS skipped FROM article_feed
"""


def stale_reprocess(spark: SparkSession, base: str) -> DataFrame:
    """The article store with stale articles flagged for reprocessing.

    Stored articles whose feed record changed after they were processed (see
    ``stale_articles``) get ``reprocess = true``, so the next refresh picks
    them up; every other row is unchanged.
    """
    store = read_table(spark, base, "processed_articles")
    stale = stale_articles(spark, base).select("article_id", F.lit(True).alias("_stale"))
    j = store.join(stale, "article_id", "left")
    return j.select("article_id", "url", "content", "summary", "created_at",
                    (F.col("reprocess") | F.coalesce(F.col("_stale"), F.lit(False)))
                    .alias("reprocess"))


def index_refresh(spark: SparkSession, base: str, encoder=None) -> DataFrame:
    """The next index snapshot: chunks of removed documents dropped, chunks of
    added documents built with the caller's encoder, the rest kept.

    Kept rows keep their vectors if the same encoder made them, and are encoded
    again if not; new rows are encoded once per chunk.  The result has the index's columns (new chunk ids continue after the largest).
    """
    from parley.operators.models import EncoderFactory
    from parley.operators.records import assign_serial_ids
    from parley.operators.retrieval import build_index, with_vectors_of
    encoder = encoder or EncoderFactory()
    changes = index_sync(spark, base)
    index = read_table(spark, base, "chunk_index")
    removed = changes.where(F.col("action") == "remove").select("doc_id")
    added = changes.where(F.col("action") == "add").select("doc_id")
    kept = with_vectors_of(index.join(removed, "doc_id", "left_anti"), encoder)
    docs = read_table(spark, base, "doc_files").join(added, "doc_id", "left_semi") \
        .select("doc_id", "path", "text")
    top = index.agg(F.max("chunk_id").alias("m")).first()["m"] or 0
    new = assign_serial_ids(build_index(docs, encoder), int(top),
                            [F.col("doc_id"), F.col("chunk_no")], id_col="chunk_id")
    return kept.unionByName(new.select(*index.columns))
STALE_FLAGGED_STORE_SQL = "WITH " + _FEED_RECORDS_SQL + """,
stale AS (
  SELECT p.article_id FROM processed_articles p JOIN feed f ON p.article_id = f.article_id
  WHERE NOT p.reprocess AND f.last_update > p.created_at)
SELECT article_id, url, content, summary, created_at,
       reprocess OR article_id IN (SELECT article_id FROM stale) AS reprocess
FROM processed_articles
"""

# Page text by a regular-expression chain: valid for the regular markup of
# these pages only (the job itself uses a real HTML parser).  Entities seen
# in the pages are decoded, ``&amp;`` last so that nothing is decoded twice.
_PAGE_TEXT_EXPR = """
replace(replace(replace(replace(replace(replace(replace(replace(
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(
          regexp_replace(html, '(?s)<!--.*?-->', '', 'g'),
          '(?is)<!doctype[^>]*>', '', 'g'),
        '(?is)<script\\b[^>]*>.*?</script\\s*>', '', 'g'),
      '(?is)<style\\b[^>]*>.*?</style\\s*>', '', 'g'),
    '(?s)<[^>]+>', '', 'g'),
  '&copy;', chr(169)), '&middot;', chr(183)), '&nbsp;', chr(160)), '&quot;', '"'),
  '&eacute;', chr(233)), '&#8217;', chr(8217)), '&lt;', '<'), '&amp;', '&')
"""
PAGE_TEXT_SQL = f"SELECT fetch_id, {_PAGE_TEXT_EXPR} AS text FROM page_fetches WHERE html IS NOT NULL"
GATED_FETCHES_SQL = f"""
WITH t AS (SELECT fetch_id, status, coalesce({_PAGE_TEXT_EXPR}, '') AS text
           FROM page_fetches WHERE method = 'http')
SELECT fetch_id, coalesce(status = 200, false) AND length(text) >= 100 AS accepted,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status'
            WHEN length(text) < 100 THEN 'short' END AS reason
FROM t
"""


def append_digests(spark: SparkSession, digests: DataFrame, table_path_: str) -> DataFrame:
    """Append new days' digests to the digest table at ``table_path_``.

    Days already in the table are skipped, so a rerun appends nothing; new
    rows get ``summary_id`` values after the table's largest, in date order.
    Returns the appended rows.
    """
    from parley.operators.records import assign_serial_ids
    from parley.schemas import DIGESTS
    from parley.session import path_exists
    if path_exists(spark, table_path_):
        existing = spark.read.schema(DIGESTS).parquet(table_path_)
        top = existing.agg(F.max("summary_id").alias("m")).first()["m"] or 0
        fresh = digests.join(existing.select("day"), "day", "left_anti")
    else:
        top, fresh = 0, digests
    rows = assign_serial_ids(fresh.drop("summary_id"), int(top), [F.col("day")],
                             id_col="summary_id")
    out = cut_lineage(rows.select(*DIGESTS.fieldNames()))
    out.write.mode("append").parquet(table_path_)
    return out
