"""Searches and histories on tables whose rows can't all meet."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parley.functions import vectors as V
from parley.functions.vectors import nearest_rows, squared_distances
from parley.operators import vectors
from parley.plans import conversations
from parley.sources.tables import read_table


@pytest.mark.parametrize("spread", [0.01, 1.0, 1000.0])
def test_nearest_rows_are_those_of_all_pairs(spread):
    rng = np.random.default_rng(3)
    rows = (spread * rng.normal(size=(3000, 16)) + 5).astype(np.float32)
    rows[1500:] = rows[:1500]  # every distance occurs twice
    asked, ks = rows[:60].astype(np.float64) + spread * rng.normal(size=(60, 16)) / 4, rng.integers(0, 8, 60)
    pairs = squared_distances(asked, rows)
    best = np.argsort(pairs, axis=1, kind="stable")
    want = [(i, n, best[i, n], pairs[i, best[i, n]]) for i in range(60) for n in range(ks[i])]
    assert list(zip(*nearest_rows(asked, rows, ks))) == want


def test_cells_that_are_too_far_away_are_not_compared():
    rng = np.random.default_rng(5)
    middles = 10 * rng.normal(size=(20, 8))
    rows = (middles[rng.integers(0, 20, 4000)] + rng.normal(size=(4000, 8)) / 10).astype(np.float32)
    asked, ks, cells = rows[:1].astype(np.float64), np.full(1, 3), V.group_rows(rows)
    want = [list(x) for x in nearest_rows(asked, cells, ks)]
    far = np.flatnonzero(np.linalg.norm(asked - cells.centres, axis=1) > cells.radii + 5)
    for i in far:  # would be hits if they were read
        cells.rows[cells.starts[i]:cells.starts[i + 1]] = asked
    assert len(far) > len(cells.labels) / 2 and [list(x) for x in nearest_rows(asked, cells, ks)] == want


def test_approximate_search_sends_no_query_to_each_of_its_lists(spark, monkeypatch):
    rng = np.random.default_rng(7)
    rows = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 4)))], "id long, embedding array<float>")
    monkeypatch.setattr(vectors, "merge_local_hits", None)  # needed only when lists answer apart from each other
    found = vectors.approx_top_k_neighbors(rows, rows, 2, query_id="id", cand_id="id")
    assert sorted(r.qid for r in found.where("rank = 1 and qid = cid").collect()) == list(range(300)) and found.count() == 600


def test_histories_join_the_annotated_messages_last(spark, sf01):
    plan = conversations.assemble_messages(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert "_share" in next(line for line in plan.splitlines() if "Join " in line)


def test_long_texts_reach_python_in_small_batches(spark, sf01):
    @F.pandas_udf("int")
    def batch_rows(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    pages = read_table(spark, sf01, "page_fetches").limit(40).select(F.repeat(F.lit("x"), 1_000_000).alias("html"))
    assert pages.select(F.max(batch_rows("html"))).first()[0] < 10
