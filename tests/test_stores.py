"""Jobs that write tables: what they return, what they count and what a rerun adds; and the saved keyword index."""

import datetime as dt

import pytest

from parley.operators import keyword_index as K
from parley.operators.models import ModelFactory
from parley.plans import articles, conversations, retrieval, stores
from parley.sources.tables import read_table
from tests.compare import assert_same, duck


def counts(spark, work):
    return sorted(tuple(r) for r in spark.read.parquet(f"{work}/counts").collect())


@pytest.mark.parametrize("job,reference,tables", [
    (stores.land_feed, articles.CURRENT_FEED_SQL, {"records": "SELECT count(DISTINCT article_id) FROM article_feed",
                                                   "rejected": "SELECT count(*) FROM article_feed WHERE article_id IS NULL"}),
    (stores.sort_deliveries, conversations.DELIVERY_VIOLATIONS_SQL, {})])
def test_written_tables_match_reference_sql(spark, sf01, scratch, job, reference, tables):
    found, con = job(spark, sf01, f"{scratch}/work"), duck(sf01)
    assert_same(found, con, reference)
    written = dict(counts(spark, f"{scratch}/work"))
    assert sum(written.values()) >= found.count() and {n: con.sql(q).fetchall()[0][0] for n, q in tables.items()}.items() <= written.items()


def test_a_rerun_appends_nothing(spark, sf01, scratch):
    answered = conversations.valid_deliveries(spark, sf01).selectExpr("delivery_id", "received_at", "sender", "body", "body as reply")
    log = read_table(spark, sf01, "exchanges")
    first = stores.log_exchanges(spark, answered, log, f"{scratch}/log").count()
    assert first == answered.count() == stores.log_exchanges(spark, answered, log, f"{scratch}/log").count()
    vectors = stores.cache_vectors(spark, sf01, f"{scratch}/cache").count()
    assert vectors == retrieval.embed_text(spark, sf01).count() == stores.cache_vectors(spark, sf01, f"{scratch}/cache").count()
    assert counts(spark, f"{scratch}/log") == [("exchanges", 0), ("exchanges", first)]
    assert counts(spark, f"{scratch}/cache") == [("vectors", 0), ("vectors", vectors)]


def test_failed_days_are_digested_by_the_next_run(spark, sf01, scratch):
    def model(messages):
        if "\n\n" in messages[-1]["content"][60:]:  # days with several articles
            raise TimeoutError("made up")
        return "digest"

    days = articles.article_digest(spark, sf01).count()
    some = stores.store_digests(spark, sf01, scratch, ModelFactory(options=(("talk", model),))).count()
    failed = spark.read.parquet(f"{scratch}/failed")
    assert failed.count() == days - some > 0 and failed.where("error like '%made up%'").count() == days - some
    assert stores.store_digests(spark, sf01, scratch).where("summary is not null").select("day").distinct().count() == days


def test_refreshed_store_and_what_was_set_aside(spark, sf01, scratch):
    store = stores.refresh_articles(spark, sf01, f"{scratch}/work")
    written = dict(counts(spark, f"{scratch}/work"))
    assert written["articles"] == store.count() == store.select("article_id").distinct().count()
    assert written["set_aside"] == spark.read.parquet(f"{scratch}/work/set_aside").where("reason is not null").count() > 0


def test_updated_keyword_index_equals_a_new_one(spark, sf01, scratch, monkeypatch):
    monkeypatch.setattr(K, "MERGE_EVERY", 2)
    docs = read_table(spark, sf01, "doc_files").select("doc_id", "text", "modified_at")
    later = dt.datetime(2027, 1, 1)
    changed = docs.selectExpr("doc_id", "case when doc_id % 3 = 0 then 'new words, NEW Words' else text end as text",
                              f"case when doc_id % 3 = 0 then timestamp_ntz'{later}' else modified_at end as modified_at")
    for n, state in enumerate([docs.where("doc_id % 4 > 0"), changed.where("doc_id % 5 > 0"), docs.where("doc_id % 7 > 0"), docs.limit(0), changed]):
        K.update_index(spark, state, f"{scratch}/kept")
        K.update_index(spark, state, f"{scratch}/new{n}")
        old, new = (sorted(tuple(r) for r in K.index_entries(spark, f"{scratch}/{name}").collect()) for name in ("kept", f"new{n}"))
        assert old == new and bool(old) == (n != 3)
        assert K.index_statistics(spark, f"{scratch}/kept") == K.index_statistics(spark, f"{scratch}/new{n}")
    K.update_index(spark, docs, f"{scratch}/kept")
    questions = read_table(spark, sf01, "rag_questions")
    found = sorted(tuple(r) for r in K.search_index(spark, questions, f"{scratch}/kept").collect())
    assert found == sorted(tuple(r) for r in retrieval.search_join(spark, sf01).collect()) and found


def test_an_update_writes_entries_of_changed_documents_only(spark, scratch):
    docs = spark.createDataFrame([(i, f"Text {i} text", dt.datetime(2026, 1, 1)) for i in range(50)] + [(50, None, None), (51, "--", None)],
                                 "doc_id long, text string, modified_at timestamp_ntz")
    K.update_index(spark, docs, scratch)
    assert K.index_statistics(spark, scratch) == (52, 150)
    K.update_index(spark, docs.where("doc_id <> 7").union(spark.createDataFrame([(60, "a a", None)], docs.schema)), scratch)
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/postings/batch_id=1").collect()] == [("a", 60, 2)]
    assert ("text", 3, 2, 3) in {tuple(r) for r in K.index_entries(spark, scratch).collect()}


def test_retrieval_is_measured_with_known_answers(spark, sf01):
    found = {r.method: r for r in retrieval.evaluate_retrieval(spark, sf01).collect()}
    exact, near = found["exact"], found["approximate"]
    assert exact.n_questions == near.n_questions > 50 and exact.n_failed == 0
    assert exact.recall_first <= exact.recall_three <= exact.recall_all and exact.recall_all > 0.5
    assert exact.recall_first <= exact.mean_reciprocal_rank <= exact.recall_all and near.recall_all > 0.8 * exact.recall_all
