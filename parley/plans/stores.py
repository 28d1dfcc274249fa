"""Jobs that write the service's tables: each returns the rows it wrote, read back.

All tables lie below a work folder, a fresh one unless it is given; the number
of rows that went into each is in its table `counts`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parley.operators import articles as A
from parley.operators import records as REC
from parley.operators.history import upsert_history
from parley.operators.models import EncoderFactory, ModelFactory
from parley.operators.vectors import append_to_cache
from parley.plans import articles, conversations, retrieval
from parley.schemas import DIGESTS, TABLES
from parley.session import new_work_path
from parley.sources.tables import read_table, table_path


def write_tables(spark: SparkSession, work: str, tables: dict[str, DataFrame]) -> None:
    """Write each table below `work`, counting its rows on the way; no table may exist yet."""
    counts = []
    for name, rows in tables.items():
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{work}/{name}")
        counts.append((name, seen.get["n"]))
    report(spark, work, dict(counts))


def report(spark: SparkSession, work: str, counts: dict[str, int]) -> None:
    """Add a run's row counts to the table `counts`."""
    spark.createDataFrame(list(counts.items()), "name string, n long").coalesce(1).write.mode("append").parquet(f"{work}/counts")


def land_feed(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Store the current record of each feed article in `records`, and rows without an article in `rejected`."""
    work = work or new_work_path(spark, "feed")
    records, rejected = A.current_feed(spark.read.schema(TABLES["article_feed"]).parquet(table_path(base, "article_feed")))
    write_tables(spark, work, {"records": records.select("article_id", "url", "email", "created_at", "last_update"), "rejected": rejected})
    return spark.read.parquet(f"{work}/records")


def sort_deliveries(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Store valid deliveries in `valid` and the others, with their violations, in `rejected`; list all with the outcome."""
    work = work or new_work_path(spark, "deliveries")
    checked = conversations.checked_deliveries(spark, base)
    write_tables(spark, work, {"valid": checked.where("valid").drop("valid", "violations"), "rejected": checked.where("not valid").drop("valid")})
    none = F.array().cast("array<string>")
    valid = spark.read.parquet(f"{work}/valid").select("delivery_id", F.lit(True).alias("valid"), none.alias("violations"))
    return valid.unionByName(spark.read.parquet(f"{work}/rejected").select("delivery_id", F.lit(False).alias("valid"), "violations"))


def log_exchanges(spark: SparkSession, answered: DataFrame, existing: DataFrame, work: str | None = None) -> DataFrame:
    """Append answered deliveries to the exchange log `exchanges`, by day; its ids go on after those of `existing`.

    Deliveries that are in the log already aren't appended again.
    """
    work = work or new_work_path(spark, "exchanges")
    added = conversations.append_exchanges(spark, answered, f"{work}/exchanges", seed_log=existing)
    report(spark, work, {"exchanges": added.count()})
    return spark.read.parquet(f"{work}/exchanges").drop("day").select(*added.columns)


def store_histories(spark: SparkSession, stored: DataFrame, answered: DataFrame, work: str | None = None) -> DataFrame:
    """Write a new snapshot of the history table, with the answered deliveries in their senders' histories."""
    work = work or new_work_path(spark, "histories")
    write_tables(spark, work, {"histories": upsert_history(stored, conversations.history_changes(stored, answered))})
    return spark.read.parquet(f"{work}/histories")


def change_articles(spark: SparkSession, store: DataFrame, changes: DataFrame, work: str | None = None) -> DataFrame:
    """Write a new snapshot of the article store with keyed changes applied, and how many were inserted, updated and deleted."""
    work = work or new_work_path(spark, "articles")
    report(spark, work, REC.write_changes(store, changes, "article_id", f"{work}/articles"))
    return spark.read.parquet(f"{work}/articles")


def cache_vectors(spark: SparkSession, base: str, work: str | None = None, encoder: EncoderFactory | None = None) -> DataFrame:
    """Encode every needed text that has no vector yet and add it to the cache; texts of earlier runs aren't encoded again."""
    work = work or new_work_path(spark, "vectors")
    new = retrieval.embed_text(spark, base, encoder, added=f"{work}/vectors")
    report(spark, work, {"vectors": append_to_cache(new, f"{work}/vectors", seed=read_table(spark, base, "embedding_cache")).count()})
    return spark.read.parquet(f"{work}/vectors").select("text", "model", "embedding")


def store_digests(spark: SparkSession, base: str, work: str | None = None, model: ModelFactory | None = None) -> DataFrame:
    """Append the digests of new days to `digests`; days whose digest failed go to `failed` and are tried again by the next run."""
    work = work or new_work_path(spark, "digests")
    made = articles.cut_lineage(articles.article_digest(spark, base, model))
    added = articles.append_digests(spark, made.where("error is null").drop("error"), f"{work}/digests")
    made.where("error is not null").select("day", "error").write.mode("append").parquet(f"{work}/failed")
    report(spark, work, {"digests": added.count()})
    return spark.read.schema(DIGESTS).parquet(f"{work}/digests")


def refresh_articles(spark: SparkSession, base: str, work: str | None = None, model: ModelFactory | None = None,
                     now: dt.datetime = articles.DEFAULT_NOW) -> DataFrame:
    """Run the incremental article job; write the new store to `articles` and what it set aside, with reasons, to `set_aside`."""
    work = work or new_work_path(spark, "refresh")
    store, set_aside = articles.refreshed_store(spark, base, model, now)
    write_tables(spark, work, {"articles": store, "set_aside": set_aside})
    return spark.read.parquet(f"{work}/articles")
