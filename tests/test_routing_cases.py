"""The route vote, authorization and notes on small hand-made tables.

The routes, notes, senders and messages here are made up for the tests.
"""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from parley.operators import routing as RT


def _matrix(routes):
    rows = []
    for route, n in routes:
        for u in range(n):
            rows.append((route, u, [1.0, 0.0]))
    return RT.RouteMatrix(pd.DataFrame(rows, columns=["route", "utterance_no", "embedding"]))


def _vote(m, scores, keep=None):
    winner, total, best = m.votes(scores[None, :], None if keep is None else keep[None, :])
    return int(winner[0]), float(total[0]), float(best[0])


def test_vote_sums_the_five_best_by_route():
    m = _matrix([("a", 1), ("b", 2), ("c", 2)])
    scores = np.array([0.90, 0.85, 0.84, 0.50, 0.30])
    w, total, best = _vote(m, scores)
    assert m.routes[w] == "b" and abs(total - 1.69) < 1e-12 and best == 0.85


def test_vote_winner_can_fail_the_threshold(spark):
    m = _matrix([("a", 1), ("b", 2), ("c", 2)])
    w, total, best = _vote(m, np.array([0.95, 0.60, 0.60, 0.10, 0.10]))
    assert m.routes[w] == "b" and best == 0.60
    df = spark.createDataFrame([(1, "b", total, best)],
                               "id long, vote_route string, vote_score double, vote_best double")
    r = RT.apply_threshold(df, 0.8).first()
    assert r.route is None and r.score is None


def test_vote_ties_go_to_route_name_then_utterance():
    m = _matrix([("b", 3), ("a", 3)])
    w, total, _ = _vote(m, np.array([0.5, 0.5, 0.5, 0.5, 0.5, 0.5]))
    # Order is route a (3 utterances) then b: the top five are a0 a1 a2 b0 b1.
    assert m.routes[w] == "a" and abs(total - 1.5) < 1e-12


def test_leave_one_out_mask():
    m = _matrix([("a", 1), ("b", 1)])
    w, _, _ = _vote(m, np.array([0.9, 0.1]), keep=np.array([False, True]))
    assert m.routes[w] == "b"


def test_notes_authorization_and_clock(spark):
    routes = spark.createDataFrame(
        [("sql", ["q"], "allowed note", True, "refused note"),
         ("get_time", ["t"], "time is {time}, again {time}", False, None),
         ("chat", ["c"], "n", False, None)],
        "route string, utterances array<string>, note string, admin_only boolean, "
        "refusal_note string")
    ts = dt.datetime(2026, 3, 1, 7, 5, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame(
        [(1, "sql", "admin", "hi"), (2, "sql", "Admin", "hi"), (3, "sql", None, "hi"),
         (4, "get_time", "x", "hi"), (5, None, "x", "hi"), (6, "chat", "x", None)],
        "id long, route string, sender string, body string").withColumn("ts", F.lit(ts))
    out = RT.annotate_messages(msgs, routes, "body", F.col("sender"), F.col("ts"), ["admin"])
    got = {r.id: r.annotated for r in out.collect()}
    assert got == {1: "hi (SYSTEM NOTE: allowed note)", 2: "hi (SYSTEM NOTE: refused note)",
                   3: "hi (SYSTEM NOTE: refused note)",
                   4: "hi (SYSTEM NOTE: time is 07:05, again 07:05)", 5: "hi", 6: None}


def test_zero_vectors_and_messages_without_utterances_get_no_route():
    m = _matrix([("a", 1)])
    winner, _, _ = m.votes(m.scores(np.array([[0.0, 0.0], [1.0, 0.0]])))
    assert winner.tolist() == [-1, 0]
    winner, _, _ = m.votes(np.array([[0.9]]), keep=np.array([[False]]))
    assert winner.tolist() == [-1]
