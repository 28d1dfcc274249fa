"""Jobs whose text comes from a model, checked with scripted stand-in models.

The stand-ins below are made up for the tests: they answer from the prompt
text by fixed rules, so the data flow around the model can be checked
exactly.
"""

import json
import os

from parley.operators.models import ModelFactory
from parley.plans import articles, conversations, retrieval


class ScriptModel:
    def __init__(self, rule, folder=None):
        self.rule, self.folder = rule, folder

    def complete(self, messages, **params):
        prompt = messages[-1]["content"]
        if self.folder:
            with open(os.path.join(self.folder, f"{os.getpid()}.log"), "a") as fh:
                fh.write(json.dumps(prompt) + "\n")
        return self.rule(prompt)


class ScriptFactory(ModelFactory):
    def __call__(self):
        opts = dict(self.options)
        return ScriptModel(opts["rule"], opts.get("folder"))


def script(rule, folder=None):
    opts = (("rule", rule),) + ((("folder", folder),) if folder else ())
    return ScriptFactory(retries=0, options=opts)


def calls(folder):
    out = []
    for name in os.listdir(folder):
        out += [json.loads(x) for x in open(os.path.join(folder, name))]
    return out


def tool_rule(prompt):
    if "Tool results so far:\n" not in prompt or prompt.endswith("Tool results so far:\n"):
        return json.dumps({"tool": "count", "input": "abcde"})
    if "count: abcde: 5" in prompt and "search:" not in prompt:
        return json.dumps({"tool": "search", "input": "documentation guide"})
    return json.dumps({"answer": "done"})


def sql_rule(prompt):
    return "SELECT count(*) AS n FROM exchanges"


def test_a_statement_that_breaks_while_it_runs_spares_the_others(spark):
    from parley.operators.sql import run_statements
    good, bad, wrong = "SELECT id, id AS id FROM range(20) ORDER BY 1 DESC", "SELECT 1 / (id - 5) AS x FROM range(9)", "SELECT nope"
    found = {r.sql: r for r in run_statements(spark, [good, bad, wrong], 2).collect()}
    assert found[good].rows == ['{"id":19,"id":19}', '{"id":18,"id":18}'] and found[good].error is None
    assert "DIVIDE_BY_ZERO" in found[bad].error and found[bad].rows is None and found[wrong].error
    assert run_statements(spark, []).isEmpty()


def entity_rule(prompt):
    words = prompt.split("\n\n", 1)[1].split()[:2]
    return json.dumps([{"entity": w, "type": "WORD"} for w in words])


def test_chain_prompts_feeds_the_plan_forward(spark, sf01, scratch):
    def rule(prompt):
        if prompt.startswith("Make a short plan"):
            if "fail" in prompt:
                raise RuntimeError("made-up failure")
            return "PLAN<" + prompt.rsplit("\n", 1)[1][:10] + ">"
        return "ANSWER"
    out = conversations.chain_prompts(spark, sf01, script(rule, scratch)).collect()
    prompts = calls(scratch)
    plans = {r.plan for r in out if r.plan}
    assert all(any(p in c for c in prompts if c.startswith("Question:")) for p in plans)
    assert len(prompts) == 2 * len(out)


def test_rewrite_calls_once_per_non_empty_content(spark, sf01, scratch):
    out = articles.rewrite_articles(spark, sf01, script(lambda p: p[-20:], scratch)).collect()
    stored = spark.read.parquet(os.path.join(sf01, "processed_articles.parquet")) \
        .where("reprocess").collect()
    assert len(out) == len(stored)
    with_content = [r for r in stored if r.content != ""]
    assert len(calls(scratch)) == len(with_content)
    by_id = {r.article_id: r for r in out}
    assert all(by_id[r.article_id].summary == r.content[-20:] for r in with_content)


def test_digest_lists_each_days_articles(spark, sf01):
    out = articles.article_digest(spark, sf01).collect()
    stored = spark.read.parquet(os.path.join(sf01, "processed_articles.parquet")).collect()
    days = {}
    for r in stored:
        days.setdefault(r.created_at.date(), []).append(r.article_id)
    got = {r.day: (r.dependencies, r.n_articles) for r in out}
    assert got == {d: (json.dumps(sorted(v), separators=(",", ":")), len(v))
                   for d, v in days.items()}
    assert [r.summary_id for r in sorted(out, key=lambda r: r.day)] == list(range(1, len(days) + 1))


def test_embed_text_once_per_uncached_text(spark, sf01):
    out = retrieval.embed_text(spark, sf01).collect()
    texts = [r.text for r in out]
    assert len(texts) == len(set(texts))
    assert all(t.strip() for t in texts)
    cached = {r.text for r in spark.read.parquet(os.path.join(sf01, "embedding_cache.parquet"))
              .where("model = 'enc-v2' AND embedding IS NOT NULL").collect()}
    assert not (set(texts) & cached)
    assert {len(r.embedding) for r in out} == {32}


def test_rag_answer_prompt_and_citations(spark, sf01):
    out = {r.question_id: r for r in retrieval.rag_answer(spark, sf01, script(
        lambda p: "A:" + p.rsplit("Question: ", 1)[1])).collect()}
    hits = retrieval.knn_join(spark, sf01).collect()
    n_hits = {}
    for h in hits:
        n_hits[h.question_id] = n_hits.get(h.question_id, 0) + 1
    for qid, r in out.items():
        assert r.error is None and r.answer.startswith("A:")
        if qid in n_hits:
            assert r.cited == r.answer + "\nSources: " + ", ".join(
                f"Ref. {i}" for i in range(n_hits[qid]))
            assert len(r.urls) == n_hits[qid]
        else:
            assert r.cited == r.answer and list(r.urls) == []


def test_conversational_rag_restates_follow_ups(spark, sf01, scratch):
    out = retrieval.conversational_rag(spark, sf01, script(
        lambda p: "STANDALONE" if p.startswith("Earlier questions") else "ANSWER",
        scratch)).collect()
    memory = {r.question_id: [t for t in r.earlier if t is not None]
              for r in retrieval.session_memory(spark, sf01).collect()}
    for r in out:
        assert (r.standalone == "STANDALONE") == bool(memory[r.question_id])
        assert r.answer == "ANSWER"


def test_follow_ups_retrieve_by_the_restated_question(spark, sf01):
    chunk = spark.read.parquet(os.path.join(sf01, "chunk_index.parquet")).where("embedding IS NOT NULL").first()
    out = retrieval.conversational_rag(spark, sf01, script(
        lambda p: chunk.text if p.startswith("Earlier questions") else p)).collect()
    follow_ups = [r for r in out if r.standalone == chunk.text]
    # The chunk itself is the restated question, so it must be the nearest.
    assert follow_ups and all(r.answer.split("\n\n", 1)[1].startswith(chunk.text) for r in follow_ups)


def test_stale_reprocess_flags_exactly_the_stale(spark, sf01):
    stale = {r.article_id for r in articles.stale_articles(spark, sf01).collect()}
    before = {r.article_id: r.reprocess for r in
              spark.read.parquet(os.path.join(sf01, "processed_articles.parquet")).collect()}
    after = {r.article_id: r.reprocess for r in articles.stale_reprocess(spark, sf01).collect()}
    assert set(after) == set(before)
    assert all(after[a] == (before[a] or a in stale) for a in before)


def test_index_refresh_matches_the_files(spark, sf01):
    out = articles.index_refresh(spark, sf01).collect()
    docs = {r.doc_id for r in spark.read.parquet(os.path.join(sf01, "doc_files.parquet"))
            .where("path LIKE '%.md' AND text <> ''").collect()}
    assert {r.doc_id for r in out} == docs
    ids = [r.chunk_id for r in out]
    assert len(ids) == len(set(ids))
    assert len({r.encoder for r in out}) == 1
    assert articles.index_sync(spark, sf01).count() > 0


def test_digests_append_once_per_day(spark, sf01, scratch):
    path = os.path.join(scratch, "digests")
    digests = articles.article_digest(spark, sf01)
    first = articles.append_digests(spark, digests, path).count()
    again = articles.append_digests(spark, digests, path).count()
    stored = spark.read.parquet(path)
    assert first == digests.count() and again == 0 and stored.count() == first
    assert sorted(r.summary_id for r in stored.collect()) == list(range(1, first + 1))


def test_emitted_traffic_windows_are_final(spark, sf01, scratch):
    from parley.streaming import dedupe
    work = os.path.join(scratch, "traffic")
    final = {(r.window_start, r.route): r.n for r in
             dedupe.route_traffic_hourly(spark, sf01, work).collect()}
    emitted = spark.read.parquet(os.path.join(work, "emitted")).collect()
    assert emitted
    assert all(final[(r.window_start, r.route)] == r.n for r in emitted)


def test_refresh_sets_aside_and_writes_a_new_snapshot(spark, sf01, scratch):
    import pytest
    store, set_aside = articles.refreshed_store(spark, sf01)
    reasons = set_aside.collect()
    assert reasons and all(r.reason for r in reasons)
    stored_ids = {r.article_id for r in store.collect()}
    path = os.path.join(scratch, "store-v2")
    read_from = os.path.join(sf01, "processed_articles.parquet")
    articles.write_snapshot(store, path, read_path=read_from)
    assert spark.read.parquet(path).count() == len(stored_ids)
    with pytest.raises(ValueError):
        articles.write_snapshot(store, read_from, read_path=read_from)


class CountingEncoder:
    """A stand-in encoder that logs every text it is asked to encode."""

    def __init__(self, folder):
        self.folder = folder

    def embed(self, texts):
        with open(os.path.join(self.folder, f"{os.getpid()}-{id(texts)}.log"), "a") as fh:
            for t in texts:
                fh.write(json.dumps(t) + "\n")
        return [[1.0, 0.0] for _ in texts]


def test_embed_text_calls_the_encoder_once_per_uncached_text(spark, sf01, scratch):
    from dataclasses import dataclass

    from parley.operators.models import EncoderFactory

    @dataclass(frozen=True)
    class Counting(EncoderFactory):
        folder: str = ""

        def __call__(self):
            return CountingEncoder(self.folder)

    out = retrieval.embed_text(spark, sf01, Counting(model="counting", dim=2, folder=scratch))
    rows = out.collect()
    sent = []
    for name in os.listdir(scratch):
        sent += [json.loads(x) for x in open(os.path.join(scratch, name))]
    assert sorted(sent) == sorted(r.text for r in rows)
    assert len(sent) == len(set(sent))
