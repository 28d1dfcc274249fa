"""Model calls, SQL steps, usage figures, clustering and keyword search."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.operators import sql as S
from parley.operators.models import EncoderFactory, ModelFactory, complete, embed_column


class CountingModel:
    """A stand-in chat client that records every call in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, messages, **params):
        text = messages[-1]["content"]
        with open(os.path.join(self.folder, f"call-{os.getpid()}-{id(messages)}-"
                               f"{abs(hash(text))}"), "a") as fh:
            fh.write(text)
        if "fail" in text:
            raise RuntimeError("made-up failure")
        return text.upper()


class CountingFactory(ModelFactory):
    def __call__(self):
        return CountingModel(dict(self.options)["folder"])


def test_complete_skips_empty_prompts_and_records_errors(spark, scratch):
    model = CountingFactory(retries=0, options=(("folder", scratch),))
    df = spark.createDataFrame([(1, "hi"), (2, None), (3, ""), (4, "  "), (5, "fail me")],
                               "id long, p string")
    got = {r.id: (r.response, r.error) for r in complete(df, "p", model).collect()}
    assert got[1] == ("HI", None) and got[2] == (None, None) and got[3] == (None, None)
    assert got[4] == ("  ", None)
    assert got[5][0] is None and "made-up failure" in got[5][1]
    assert len(os.listdir(scratch)) == 3


def test_unknown_provider_fails_before_any_call():
    with pytest.raises(ValueError):
        ModelFactory(provider="nope")


def test_hashing_encoder_is_deterministic_unit_length(spark):
    enc = EncoderFactory()
    df = spark.createDataFrame([("hello world",), ("",), (None,)], "t string")
    rows = embed_column(df, "t", enc).collect()
    v = np.array(rows[0].embedding)
    assert len(v) == 32 and abs(np.linalg.norm(v) - 1) < 1e-6
    assert rows[1].embedding is None and rows[2].embedding is None


def test_bounded_select_rejects_non_queries(spark):
    spark.createDataFrame([(1, 2.0), (2, None), (3, 2.0)], "k long, v double") \
        .createOrReplaceTempView("bounded_t")
    got = [r.k for r in S.bounded_select(
        spark, "SELECT k FROM bounded_t ORDER BY v DESC NULLS LAST, k", 2).collect()]
    assert got == [1, 3]
    for bad in ["INSERT INTO bounded_t VALUES (4, 1.0)", "DROP TABLE bounded_t",
                "SELECT 1; SELECT 2", "DELETE FROM bounded_t"]:
        with pytest.raises(ValueError):
            S.bounded_select(spark, bad)


def test_parameters_are_bound_as_values(spark):
    spark.createDataFrame([("a'b", 1), ("x", 2)], "s string, n int").createOrReplaceTempView("pt")
    assert S.run_positional(spark, "SELECT n FROM pt WHERE s = ?", ["a'b"]).first().n == 1
    assert S.run_named(spark, "SELECT n FROM pt WHERE s = :s", {"s": "x' OR '1'='1"}).count() == 0


def test_describe_tables_types(spark, sf01):
    from parley.plans import sql
    rows = {(r.table_name, r.column_name): r.data_type
            for r in sql.describe_tables(spark, sf01).collect()}
    assert rows[("chats_history", "history")] == "array<struct<role:string,content:string>>"
    assert rows[("inbound_messages", "received_at")] == "timestamp"
    assert rows[("exchanges", "created_at")] == "timestamp_ntz"
    assert rows[("chunk_index", "embedding")] == "array<float>"


def test_sql_step_writes_result_and_run_metadata(spark, sf01, scratch):
    from parley.plans.sql import DAILY_EXCHANGES
    from parley.sources.tables import register_tables
    register_tables(spark, sf01, ["exchanges"])
    out, log = os.path.join(scratch, "out"), os.path.join(scratch, "log")
    res = S.sql_step(spark, "daily_exchanges", DAILY_EXCHANGES, out, log)
    meta = spark.read.parquet(log).collect()
    assert meta[0].step == "daily_exchanges" and meta[0].row_count == res.count()
    assert list(meta[0].columns) == ["day", "n"]


def test_quantiles_and_distinct_estimates_within_bounds(spark, sf01):
    from parley.functions.text import bare_sender, utc_date
    from parley.plans import analytics
    from parley.sources.tables import read_table
    q = {r.day: r for r in analytics.response_length_quantiles(spark, sf01).collect()}
    ex = read_table(spark, sf01, "exchanges").where("created_at IS NOT NULL").select(
        F.to_date("created_at").alias("day"), F.length("response").alias("n")).collect()
    by_day = {}
    for r in ex:
        if r.n is not None:
            by_day.setdefault(r.day, []).append(r.n)
    for day, lengths in by_day.items():
        lengths.sort()
        n = len(lengths)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(q[day], name)
            assert v in lengths
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert min(abs(r - p * n) for r in ranks) <= max(1, math.ceil(0.01 * n)) + 1
    est = {r.day: r.senders for r in analytics.approx_daily_senders(spark, sf01).collect()}
    exact = read_table(spark, sf01, "inbound_messages").groupBy(
        utc_date("received_at").alias("day")).agg(
        F.count_distinct(bare_sender("from_addr")).alias("n")).collect()
    assert all(abs(est[r.day] - r.n) <= 0.05 * r.n for r in exact)


def test_sessions_split_only_after_more_than_thirty_minutes(spark):
    from parley.operators.sessions import sessionize
    t = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    times = [t, t + dt.timedelta(minutes=30), t + dt.timedelta(minutes=60, microseconds=1),
             t + dt.timedelta(minutes=90, microseconds=1), t + dt.timedelta(minutes=90, seconds=2)]
    # A hot made-up sender with many events inside one bucket, plus a quiet one.
    rows = [("s", x) for x in times] + [("hot", t + dt.timedelta(seconds=i)) for i in range(500)]
    df = spark.createDataFrame(rows, "sender string, ts timestamp")
    out = sessionize(df, "sender", "ts", 1800).collect()
    assert sorted((r.sender, r.n_events) for r in out) == [("hot", 500), ("s", 2), ("s", 3)]
    by_plain_rules = []
    for sender in ("s", "hot"):
        seq = sorted(x for s, x in rows if s == sender)
        count = 1
        for a, b in zip(seq, seq[1:]):
            if b - a > dt.timedelta(minutes=30):
                by_plain_rules.append((sender, count))
                count = 0
            count += 1
        by_plain_rules.append((sender, count))
    assert sorted(by_plain_rules) == sorted((r.sender, r.n_events) for r in out)


def test_kmeans_matches_plain_lloyd(spark):
    from parley.operators.clustering import kmeans_fixed_start
    rng = np.random.default_rng(5)
    pts = [(f"p{i:03d}", [float(x) for x in rng.normal(size=3) + (i % 3) * 4]) for i in range(60)]
    df = spark.createDataFrame(pts, "body string, embedding array<double>")
    got = {r.body: r.cluster for r in kmeans_fixed_start(df, "body", "embedding", k=3).collect()}
    keys = sorted(b for b, _ in pts)
    x = np.array([dict(pts)[b] for b in keys])
    cen = x[:3].copy()
    assign = None
    for _ in range(100):
        d = ((x[:, None, :] - cen[None, :, :]) ** 2).sum(-1)
        new = d.argmin(1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(3):
            if (assign == c).any():
                cen[c] = x[assign == c].mean(0)
    assert [got[b] for b in keys] == list(assign)


def test_kmeans_round_cap_keeps_the_last_assignment(spark):
    from parley.operators.clustering import kmeans_fixed_start
    rng = np.random.default_rng(11)
    pts = [(f"p{i:03d}", [float(x) for x in rng.normal(size=2)]) for i in range(40)]
    df = spark.createDataFrame(pts, "body string, embedding array<double>")
    got = {r.body: (r.cluster, r.distance)
           for r in kmeans_fixed_start(df, "body", "embedding", k=4, max_rounds=1).collect()}
    keys = sorted(b for b, _ in pts)
    x = np.array([dict(pts)[b] for b in keys])
    start = x[:4].copy()
    assign = ((x[:, None, :] - start[None, :, :]) ** 2).sum(-1).argmin(1)
    moved = start.copy()
    for c in range(4):
        if (assign == c).any():
            moved[c] = x[assign == c].mean(0)
    for i, b in enumerate(keys):
        assert got[b][0] == assign[i]
        assert abs(got[b][1] - ((x[i] - moved[assign[i]]) ** 2).sum()) < 1e-9
