"""Keyed records and histories on small hand-made tables (with odd rows).

All senders, messages, turns and articles here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F
from parley.operators import records as REC

HIST = "array<struct<role:string,content:string>>"


def test_validation_reports_nulls_in_order_then_duplicates(spark):
    df = spark.createDataFrame([(1, "a", None, "c"), (2, None, None, ""), (2, "a", "b", "c"),
                                (3, "a", "b", "c")], "id long, x string, y string, z string")
    out = REC.validate_required(df, ["x", "y", "z"], "id", "dup").orderBy("id", "x").collect()
    got = [(r.id, list(r.violations), r.valid) for r in out]
    assert got == [(1, ["y"], False), (2, ["x", "y", "dup"], False), (2, ["dup"], False),
                   (3, [], True)]


def test_first_per_key_keeps_null_keys(spark):
    t = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([(1, "m", t), (2, "m", t), (3, None, t), (4, None, t),
                                (5, "n", t + dt.timedelta(seconds=1)), (6, "n", t)],
                               "id long, sid string, ts timestamp_ntz")
    got = sorted(r.id for r in REC.first_per_key(df, "sid", [F.col("ts"), F.col("id")]).collect())
    assert got == [1, 3, 4, 6]


def test_serial_ids_are_consecutive_across_buckets(spark):
    # A third of the rows share one timestamp: the hot value is still split.
    rows = [(i, dt.datetime(2026, 3, 1 + (i * 7) % 5, i % 24)) for i in range(40)] + \
        [(100 + i, dt.datetime(2026, 3, 2)) for i in range(20)]
    df = spark.createDataFrame(rows, "did long, ts timestamp_ntz")
    out = REC.assign_serial_ids(df, 100, [F.col("ts"), F.col("did")], partitions=4)
    got = [r.did for r in out.orderBy("id").collect()]
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(101, 161))
    assert REC.assign_serial_ids(df.limit(0), 5, [F.col("ts"), F.col("did")]).count() == 0
    assert got == [d for d, _ in sorted(rows, key=lambda r: (r[1], r[0]))]


def test_apply_changes_counts_and_missing_keys(spark):
    store = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    changes = spark.createDataFrame([(1, "A", "update"), (2, None, "delete"), (4, "d", "insert"),
                                     (9, "x", "update"), (8, None, "remove"), (3, "z", "insert")],
                                    "k long, v string, op string")
    result, counts = REC.apply_changes(store, changes, "k")
    assert sorted((r.k, r.v) for r in result.collect()) == [(1, "A"), (3, "c"), (4, "d")]
    c = counts.first()
    assert (c.inserted, c.updated, c.deleted) == (1, 1, 1)


def test_changes_written_as_snapshot_with_observed_counts(spark, scratch):
    import os
    store = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    changes = spark.createDataFrame([(1, "A", "update"), (2, None, "delete"), (4, "d", "insert"),
                                     (9, "x", "update")], "k long, v string, op string")
    path = os.path.join(scratch, "snap")
    counts = REC.write_changes(store, changes, "k", path)
    assert counts == {"inserted": 1, "updated": 1, "deleted": 1}
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "A"), (3, "c"), (4, "d")]
    import pytest
    with pytest.raises(Exception):
        REC.write_changes(store, changes, "k", path)


def test_valid_and_rejected_tables(spark, sf01, scratch):
    import os

    from parley.plans import conversations as C
    checked = C.checked_deliveries(spark, sf01)
    valid, rejected = os.path.join(scratch, "valid"), os.path.join(scratch, "rejected")
    C.write_validated(checked, valid, rejected)
    n_valid = spark.read.parquet(valid).count()
    bad = spark.read.parquet(rejected)
    assert n_valid + bad.count() == checked.count()
    assert bad.where("size(violations) = 0").count() == 0 and bad.count() > 0


def test_appending_the_same_batch_twice_adds_nothing(spark, sf01, scratch):
    import os

    from parley.plans import conversations as C
    from parley.sources.tables import read_table
    # Stand-in replies: each delivery is answered with its own body.
    answered = C.valid_deliveries(spark, sf01).select(
        "delivery_id", "received_at", "sender", "body", F.col("body").alias("reply"))
    log = os.path.join(scratch, "log")
    seed = read_table(spark, sf01, "exchanges")
    first = C.append_exchanges(spark, answered, log, seed_log=seed).count()
    second = C.append_exchanges(spark, answered, log, seed_log=seed).count()
    stored = spark.read.parquet(log)
    assert first == answered.count() and second == 0 and stored.count() == first
    top = seed.agg(F.max("id")).first()[0]
    assert sorted(r.id for r in stored.collect()) == list(range(top + 1, top + 1 + first))
    assert "day" in stored.columns


def test_session_memory_can_be_bounded(spark, sf01):
    from parley.plans.retrieval import session_memory
    full = {r.question_id: list(r.earlier) for r in session_memory(spark, sf01).collect()}
    last2 = {r.question_id: list(r.earlier) for r in session_memory(spark, sf01, 2).collect()}
    assert all(last2[q] == v[-2:] for q, v in full.items())
    assert any(len(v) > 2 for v in full.values())
