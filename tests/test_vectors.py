"""Exact and approximate k-NN against a brute-force scan."""

import numpy as np
import pytest

from parley.operators.vectors import (COSINE, approx_top_k_neighbors, latest_vectors,
                                      top_k_neighbors)


def brute_force(queries, cands, k, metric):
    out = []
    for qid, qv, kq in queries:
        if qv is None:
            continue
        scored = []
        for cid, cv in cands:
            if cv is None:
                continue
            q, c = np.array(qv, dtype=np.float64), np.array(cv, dtype=np.float64)
            if metric == COSINE:
                s = float(np.dot(q, c) / (np.linalg.norm(q) * np.linalg.norm(c)))
                scored.append((-s, cid, s))
            else:
                s = float(np.sum((q - c) ** 2))
                scored.append((s, cid, s))
        scored.sort()
        out += [(qid, r + 1, cid, s) for r, (_, cid, s) in enumerate(scored[:kq])]
    return out


def _data(rng, n_q, n_c, dim=8, grid=False):
    def vec():
        v = rng.integers(0, 3, dim) if grid else rng.normal(size=dim)
        return [float(x) for x in v]
    queries = [(i, vec() if i % 7 else None, 1 + i % 4) for i in range(n_q)]
    cands = [(100 + j, vec() if j % 11 else None) for j in range(n_c)]
    return queries, cands


def _run(spark, queries, cands, metric, **kw):
    q = spark.createDataFrame(queries, "qid long, embedding array<float>, k int")
    c = spark.createDataFrame(cands, "cid long, embedding array<float>")
    got = top_k_neighbors(q, c, "k", metric=metric, **kw).collect()
    return sorted((r.qid, r.rank, r.cid, r.score) for r in got)


def _same(got, expected):
    assert [(a, b, c) for a, b, c, _ in got] == [(a, b, c) for a, b, c, _ in expected]
    assert all(abs(x[3] - y[3]) < 1e-9 for x, y in zip(got, expected))


@pytest.mark.parametrize("metric", ["l2", COSINE])
@pytest.mark.parametrize("grid", [False, True])
def test_broadcast_and_blocked_plans_equal_brute_force(spark, metric, grid):
    rng = np.random.default_rng(3)
    queries, cands = _data(rng, 40, 90, grid=grid)
    # float32 storage: compare against the rounded values Spark holds.
    queries = [(i, None if v is None else [float(x) for x in np.float32(v)], k)
               for i, v, k in queries]
    cands = [(i, None if v is None else [float(x) for x in np.float32(v)]) for i, v in cands]
    expected = sorted(r for r in brute_force(queries, cands, 4, metric)
                      if r[1] <= dict((q, k) for q, _, k in queries)[r[0]])
    _same(_run(spark, queries, cands, metric), expected)
    blocked = _run(spark, queries, cands, metric, broadcast_limit=0, broadcast_queries=False,
                   query_block_rows=7, cand_block_rows=13)
    _same(blocked, expected)
    scanned = _run(spark, queries, cands, metric, broadcast_limit=0)
    _same(scanned, expected)


def test_hand_case_ties_and_order(spark):
    q = spark.createDataFrame([(1, [0.0, 0.0])], "qid long, embedding array<float>")
    c = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 0.0])],
                              "cid long, embedding array<float>")
    got = [(r.rank, r.cid) for r in top_k_neighbors(q, c, 2).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 1)]


def test_dimension_mismatch_is_an_error(spark):
    q = spark.createDataFrame([(1, [0.0, 0.0, 1.0])], "qid long, embedding array<float>")
    c = spark.createDataFrame([(1, [1.0, 0.0])], "cid long, embedding array<float>")
    with pytest.raises(Exception):
        top_k_neighbors(q, c, 1).collect()


def test_latest_vector_per_text(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(1, "enc-v2", "a", [1.0], t0), (2, "enc-v2", "a", [2.0], t1),
            (3, "enc-v2", "a", [3.0], t1), (4, "enc-v2", "a", None, dt.datetime(2026, 2, 1)),
            (5, "enc-v1", "b", [5.0], t1), (6, "enc-v2", "A", [6.0], t0)]
    cache = spark.createDataFrame(rows, "vec_id long, model string, text string, "
                                  "embedding array<float>, created_at timestamp_ntz")
    got = {r.text: list(r.embedding) for r in latest_vectors(cache).collect()}
    assert got == {"a": [2.0], "A": [6.0]}


def test_approximate_search_recall_and_exact_distances(spark, sf01):
    from parley.plans import retrieval
    exact = {(r.question_id, r.rank): (r.chunk_id, r.distance)
             for r in retrieval.knn_join(spark, sf01).collect()}
    qv = retrieval.question_vectors(spark, sf01).withColumn("k_eff", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit(3))
    exact3 = top_k_neighbors(qv, retrieval.index_chunks(spark, sf01), 3,
                             query_id="question_id", cand_id="chunk_id").collect()
    approx = approx_top_k_neighbors(qv, retrieval.index_chunks(spark, sf01), 3,
                                    query_id="question_id", cand_id="chunk_id").withColumnRenamed("qid", "question_id") \
        .withColumnRenamed("cid", "chunk_id").withColumnRenamed("score", "distance").collect()
    chunks = {r.chunk_id: np.array(r.embedding, dtype=np.float64)
              for r in retrieval.index_chunks(spark, sf01).collect()}
    qvecs = {r.question_id: np.array(r.embedding, dtype=np.float64) for r in qv.collect()}
    for r in approx:
        d = float(np.sum((qvecs[r.question_id] - chunks[r.chunk_id]) ** 2))
        assert abs(d - r.distance) < 1e-9
    per_q = {}
    for r in approx:
        per_q.setdefault(r.question_id, []).append(r)
    assert all(len({x.chunk_id for x in v}) == len(v) for v in per_q.values())
    got_dist = {}
    for r in approx:
        got_dist.setdefault(r.question_id, []).append(round(r.distance, 12))
    found = sum(1 for r in exact3 if round(r.score, 12) in got_dist.get(r.qid, []))
    assert found >= 0.9 * len(exact3)
    assert exact


def test_partial_selection_equals_stable_sort():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from parley.functions.vectors import top_k_rows

    @settings(max_examples=200, deadline=None)
    @given(st.integers(min_value=1, max_value=6), st.integers(min_value=1025, max_value=1300),
           st.integers(min_value=0, max_value=10_000), st.booleans())
    def check(k, n, seed, descending):
        rng = np.random.default_rng(seed)
        scores = rng.integers(0, 5, size=(3, n)).astype(np.float64)
        scores[0, rng.integers(0, n)] = np.nan
        key = -scores if descending else scores
        key = np.where(np.isnan(key), np.inf, key)
        expected = np.argsort(key, axis=1, kind="stable")[:, :k]
        assert (top_k_rows(scores, k, descending) == expected).all()

    check()


def test_salted_lists_give_the_same_hits(spark, sf01):
    from parley.plans import retrieval
    qv = retrieval.question_vectors(spark, sf01)
    chunks = retrieval.index_chunks(spark, sf01)

    def run(block):
        return sorted((r.qid, r.rank, r.cid) for r in approx_top_k_neighbors(
            qv, chunks, 3, query_id="question_id", cand_id="chunk_id", 
            cand_block_rows=block).collect())
    # One task per list, then lists cut into blocks of at most 5 chunks.
    assert run(10_000) == run(5)


def test_hashing_encoder_hashes_a_repeated_token_once(monkeypatch):
    from parley.operators import models
    hashed, blake2b = [], models.hashlib.blake2b
    monkeypatch.setattr(models.hashlib, "blake2b", lambda data, **size: hashed.append(data) or blake2b(data, **size))
    encoder = models.HashingEncoder()
    once, again = encoder.embed(["see here see here", "see here see here"])
    assert once == again and len(hashed) == len(set(hashed))
    assert abs(sum(x * x for x in once) - 1) < 1e-6


def test_answers_store_hits_without_the_chunks_texts(spark, monkeypatch, scratch):
    from parley.plans import retrieval
    rows = {"chunk_index": ("chunk_id long, doc_id long, chunk_no int, source string, text string, encoder string, embedding array<float>",
                            [(1, 1, 0, "../../../docs/a.md", "near", "enc-v2", [1.0, 0.0]), (2, 1, 1, "../../../docs/a.md", "far", "enc-v2", [0.0, 1.0])]),
            "rag_questions": ("question_id long, session_id string, asked_at timestamp_ntz, text string, k int", [(7, "s", None, "which?", 1)]),
            "embedding_cache": ("vec_id long, model string, text string, embedding array<float>, created_at timestamp_ntz",
                                [(1, "enc-v2", "which?", [0.9, 0.1], None)])}
    for name, (schema, values) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{scratch}/{name}.parquet")
    stored, cut = [], retrieval.cut_lineage
    monkeypatch.setattr(retrieval, "cut_lineage", lambda df: stored.append(df.columns) or cut(df))
    answer, = retrieval.rag_answer(spark, scratch).collect()
    assert len(answer.urls) == 1 and answer.cited.endswith("\nSources: Ref. 0")
    assert stored and not any("text" in columns for columns in stored)
