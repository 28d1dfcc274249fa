"""A saved keyword index that is updated document by document.

The index is a folder. `files` has a snapshot per update of all indexed
documents, with their time of change, their number of tokens and the update
that wrote their entries; `postings` has the entries each update added, by
term. An update tokenizes only documents that are new or have changed, and
never rewrites the entries of others: an entry counts only while its document
still names the update it came from. Every so many updates, the live entries
are written together and older ones are no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.operators.search import question_terms, rank_documents, tokens
from parley.streaming.common import BatchState, read_batch_outputs, write_batch_output

FILES = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("modified_at", T.TimestampNTZType()),
                      T.StructField("n_tokens", T.LongType()), T.StructField("written", T.IntegerType())])
POSTING = T.StructType([T.StructField("term", T.StringType()), T.StructField("doc_id", T.LongType()),
                        T.StructField("n_occurrences", T.LongType())])
#: Updates after which the live entries are written together.
MERGE_EVERY = 16
#: Shares into which the entries of a common term are spread.
COMMON_SHARES = 64


def _files(spark: SparkSession, folder: str) -> BatchState:
    return BatchState(spark, f"{folder}/files", FILES)


def index_entries(spark: SparkSession, folder: str) -> DataFrame:
    """(term, doc_id, n_occurrences, n_tokens) of every term of every document now indexed."""
    state = _files(spark, folder)
    return _live(spark, folder, state.latest(), state.newest() or 0)


def _live(spark: SparkSession, folder: str, files: DataFrame, newest: int) -> DataFrame:
    entries = read_batch_outputs(spark, f"{folder}/postings", T.StructType(POSTING.fields + [T.StructField("batch_id", T.IntegerType())]))
    entries = entries.where(F.col("batch_id").between(newest // MERGE_EVERY * MERGE_EVERY, newest))
    named = files.select("doc_id", F.col("written").alias("batch_id"), "n_tokens")
    return entries.join(named, ["doc_id", "batch_id"]).select(*POSTING.fieldNames(), "n_tokens")


def update_index(spark: SparkSession, docs: DataFrame, folder: str) -> None:
    """Bring the index below `folder` in line with `docs` (doc_id, text, modified_at), or build it.

    doc_id names a document, and modified_at changes with its text. A document
    without text or tokens has no entries, but counts in the statistics. An
    update that was stopped is simply done again.
    """
    state = _files(spark, folder)
    last = state.newest()
    number = 0 if last is None else last + 1
    before = state.before(number)
    same = (F.col("doc_id") == F.col("id")) & F.col("modified_at").eqNullSafe(F.col("at"))
    kept = before.join(docs.select(F.col("doc_id").alias("id"), F.col("modified_at").alias("at")), same, "left_semi")
    changed = docs.join(kept.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", "modified_at", F.coalesce(tokens("text"), F.array().cast("array<string>")).alias("tokens"))
    entries = changed.select("doc_id", F.explode("tokens").alias("term")).groupBy("term", "doc_id").agg(
        F.count("*").alias("n_occurrences")).select(*POSTING.fieldNames())
    merge = number and number % MERGE_EVERY == 0
    if merge:
        entries = entries.unionByName(_live(spark, folder, kept, number - 1).select(*POSTING.fieldNames()))
        kept = kept.withColumn("written", F.lit(number))
    spread = entries.repartition("term", F.col("doc_id") % COMMON_SHARES)
    write_batch_output(spread.sortWithinPartitions("term"), f"{folder}/postings", number)
    state.write(kept.unionByName(changed.select("doc_id", "modified_at", F.size("tokens").cast("long").alias("n_tokens"),
                                                F.lit(number).alias("written"))), number)


def index_statistics(spark: SparkSession, folder: str) -> tuple[int, int]:
    """The number of indexed documents and of their tokens."""
    row = _files(spark, folder).latest().agg(F.count("*"), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    return row[0], row[1]


def search_index(spark: SparkSession, questions: DataFrame, folder: str, k: int = 3, query_id: str = "question_id",
                 query_text: str = "text") -> DataFrame:
    """The k best documents of each question by BM25, from the saved entries of the questions' terms alone."""
    asked = question_terms(questions, query_id, query_text)
    entries = index_entries(spark, folder).join(asked.select("term").distinct(), "term", "left_semi").select(
        "term", F.col("doc_id").alias("doc"), F.col("n_tokens").alias("dl"), F.col("n_occurrences").alias("tf"))
    return rank_documents(asked, entries, *index_statistics(spark, folder), k, query_id=query_id)
