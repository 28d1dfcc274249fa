"""Semantic routing of messages to intents, and the notes routes carry.

A route is a named set of example utterances.  A message is scored by cosine
similarity against every utterance vector; the 5 best utterances vote by
summing their scores per route, the largest sum wins (ties to the smaller
route name), and the winner is kept only when its best single score among
those 5 exceeds the threshold.

The utterance matrix of a route table is small and its size is checked
before it is broadcast; scoring is then a row-local Arrow pass with no
shuffle, which is also what a stream needs.  Route tables too large to
broadcast go through the blocked exact search of ``top_k_neighbors`` and an
ordinary aggregation instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.text import annotate, local_time
from parley.functions.vectors import cosine_similarities, norms, to_matrix, top_k_rows
from parley.operators.vectors import COSINE, collect_if_small, top_k_neighbors, with_vectors
from parley.session import cut_lineage

TOP_UTTERANCES = 5
# Largest utterance matrix broadcast whole, in vector cells.
MAX_BROADCAST_CELLS = 16_000_000
TIME_PLACEHOLDER = "{time}"

VOTE = T.StructType([T.StructField("route", T.StringType()),
                     T.StructField("score", T.DoubleType()),
                     T.StructField("best", T.DoubleType())])


def utterance_rows(routes: DataFrame) -> DataFrame:
    """``(route, utterance_no, text)``: one row per example utterance."""
    return routes.select("route", F.posexplode("utterances").alias("utterance_no", "text"))


def utterance_table(routes: DataFrame, vectors: DataFrame) -> DataFrame:
    """``(route, utterance_no, text, embedding)`` for utterances with a vector."""
    rows = utterance_rows(routes)
    return with_vectors(rows.withColumn("utterance_no", F.col("utterance_no").cast("int")),
                        "text", vectors)


class RouteMatrix:
    """Utterance vectors in tie-break order (route name, utterance_no)."""

    def __init__(self, pdf: pd.DataFrame):
        pdf = pdf.sort_values(["route", "utterance_no"], kind="stable").reset_index(drop=True)
        self.routes = sorted(pdf["route"].unique().tolist())
        index = {r: i for i, r in enumerate(self.routes)}
        self.route_idx = pdf["route"].map(index).to_numpy(dtype=np.int64)
        self.utterance_no = pdf["utterance_no"].to_numpy(dtype=np.int64)
        self.matrix = to_matrix(pdf["embedding"].tolist())
        self.norms = norms(self.matrix)

    def scores(self, qmat: np.ndarray) -> np.ndarray:
        return cosine_similarities(qmat, self.matrix, self.norms)

    def votes(self, scores: np.ndarray, keep: np.ndarray | None = None,
              top: int = TOP_UTTERANCES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of each message's winning route, its summed and its best single score.

        ``scores`` has a row per message and a column per utterance, in
        tie-break order; ``keep`` optionally masks utterances out.  A message
        without any comparable utterance gets index -1.
        """
        usable = ~np.isnan(scores) if keep is None else keep & ~np.isnan(scores)
        scores = np.where(usable, scores, -np.inf)
        order = top_k_rows(scores, top, True)
        best, route = np.take_along_axis(scores, order, axis=1), self.route_idx[order]
        votes = best > -np.inf
        same = (route[:, :, None] == route[:, None, :]) & votes[:, None, :]
        sums = np.where(votes, np.where(same, best[:, None, :], 0.0).sum(axis=2), -np.inf)
        best = np.where(same, best[:, None, :], -np.inf).max(axis=2)
        leads = votes & (sums == sums.max(axis=1, keepdims=True))
        place = np.where(leads, route, len(self.routes)).argmin(axis=1)[:, None]
        winner = np.where(votes.any(axis=1), np.take_along_axis(route, place, axis=1)[:, 0], -1)
        return winner, np.take_along_axis(sums, place, axis=1)[:, 0], np.take_along_axis(best, place, axis=1)[:, 0]


def vote_routes(messages: DataFrame, utterances: DataFrame,
                vec_col: str = "embedding", exclude_col: str | None = None) -> DataFrame:
    """Add ``vote_route``, ``vote_score`` and ``vote_best`` (before any threshold).

    Rows with a null vector get nulls.  ``exclude_col`` names an optional
    ``(route, utterance_no)`` struct column whose utterance is left out of
    that row's vote (leave-one-out evaluation).
    """
    small = collect_if_small(utterances.select("route", "utterance_no", "embedding"),
                             "embedding", MAX_BROADCAST_CELLS)
    if small is None:
        return _vote_blocked(messages, utterances, vec_col, exclude_col)
    matrix = RouteMatrix(small)
    shared = messages.sparkSession.sparkContext.broadcast(matrix)
    schema = T.StructType(messages.schema.fields + [
        T.StructField("vote_route", T.StringType()),
        T.StructField("vote_score", T.DoubleType()),
        T.StructField("vote_best", T.DoubleType())])

    def run(batches):
        m: RouteMatrix = shared.value
        positions = {(m.routes[int(r)], int(u)): j
                     for j, (r, u) in enumerate(zip(m.route_idx, m.utterance_no))}
        names = np.array([*m.routes, None], dtype=object)  # the last one is no route
        for pdf in batches:
            if len(pdf) == 0:
                continue
            vecs = pdf[vec_col].tolist()
            present = [i for i, v in enumerate(vecs) if v is not None]
            route = np.full(len(pdf), None, dtype=object)
            total, best = np.full(len(pdf), np.nan), np.full(len(pdf), np.nan)
            if present and len(m.route_idx):
                scores = m.scores(to_matrix([vecs[i] for i in present], m.matrix.shape[1]))
                keep = None
                if exclude_col is not None:
                    keep = np.ones(scores.shape, dtype=bool)
                    for row, own in enumerate(pdf[exclude_col].iloc[present]):
                        at = None if own is None else positions.get((own["route"], int(own["utterance_no"])))
                        if at is not None:
                            keep[row, at] = False
                winner, sums, singles = m.votes(scores, keep)
                route[present] = names[winner]
                total[present] = np.where(winner < 0, np.nan, sums)
                best[present] = np.where(winner < 0, np.nan, singles)
            pdf["vote_route"], pdf["vote_score"], pdf["vote_best"] = route, total, best
            yield pdf

    return messages.mapInPandas(run, schema)


def with_utterance_ids(utterances: DataFrame) -> DataFrame:
    """Add ``uid``, increasing in (route name, utterance_no) order.

    The route's rank among the distinct route names (a small table: one row
    per route) fills the high 32 bits and the utterance number the low ones,
    so no window runs over all utterances.
    """
    ranks = (utterances.select("route").distinct()
             .withColumn("_rank", F.dense_rank().over(Window.orderBy("route")).cast("long")))
    return (utterances.join(ranks, "route")
            .withColumn("uid", F.shiftleft(F.col("_rank"), 32) + F.col("utterance_no").cast("long"))
            .drop("_rank"))


def _vote_blocked(messages: DataFrame, utterances: DataFrame, vec_col: str, exclude_col: str | None) -> DataFrame:
    """Relational form of the vote for route tables too large to broadcast.

    One more neighbour than votes is looked up, so that leaving out a
    message's own utterance still leaves enough.
    """
    key = "_message"
    ids = with_utterance_ids(utterances)
    messages = cut_lineage(messages.withColumn(key, F.monotonically_increasing_id()))
    top = top_k_neighbors(messages, ids, TOP_UTTERANCES + 1, query_id=key, query_vec=vec_col,
                          cand_id="uid", metric=COSINE)
    top = top.join(ids.select(F.col("uid").alias("cid"), "route", "utterance_no"), "cid")
    if exclude_col is not None:
        own = messages.select(F.col(key).alias("qid"), F.col(exclude_col).alias("_own"))
        is_own = (F.col("_own.route") == F.col("route")) & (F.col("_own.utterance_no") == F.col("utterance_no"))
        top = top.join(own, "qid").where(~F.coalesce(is_own, F.lit(False)))
    place = F.row_number().over(Window.partitionBy("qid").orderBy("rank"))
    per_route = (top.withColumn("_place", place).where(F.col("_place") <= TOP_UTTERANCES)
                 .groupBy("qid", "route")
                 .agg(F.sum("score").alias("vote_score"), F.max("score").alias("vote_best")))
    w = Window.partitionBy("qid").orderBy(F.col("vote_score").desc(), F.col("route").asc())
    winners = (per_route.withColumn("_n", F.row_number().over(w)).where("_n = 1")
               .select(F.col("qid").alias(key), F.col("route").alias("vote_route"),
                       "vote_score", "vote_best"))
    return messages.join(winners, key, "left").drop(key)


def apply_threshold(voted: DataFrame, threshold: float) -> DataFrame:
    """``route`` and ``score`` after the threshold on the best single score."""
    ok = F.col("vote_best") > F.lit(float(threshold))
    return (voted.withColumn("route", F.when(ok, F.col("vote_route")))
            .withColumn("score", F.when(ok, F.col("vote_score"))))


def route_notes(routed: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach the stored route columns; unrouted rows keep null notes.

    No broadcast hint: Spark broadcasts the route table when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    info = routes.select("route", "note", "admin_only", "refusal_note")
    return routed.join(info, "route", "left")


def authorized(sender: Column, admins: list[str]) -> Column:
    """True only for listed admin senders, compared exactly; null is refused."""
    return F.coalesce(sender.isin(list(admins)) if admins else F.lit(False), F.lit(False))


def effective_note(sender: Column, received_at: Column, admins: list[str],
                   zone: str = "UTC", time_route: str = "get_time") -> Column:
    """The note a routed message carries after authorization and the clock.

    Admin-only routes carry their note for admins and their refusal note for
    everyone else; the time route gets ``{time}`` replaced by the message's
    own receive time in ``zone``; other routes carry their stored note.
    """
    stored = F.col("note")
    timed = F.replace(stored, F.lit(TIME_PLACEHOLDER), local_time(received_at, zone))
    return (F.when(F.col("route").isNull(), F.lit(None).cast("string"))
            .when(F.col("admin_only"), F.when(authorized(sender, admins), stored)
                  .otherwise(F.col("refusal_note")))
            .when(F.col("route") == F.lit(time_route), timed)
            .otherwise(stored))


def annotate_messages(routed: DataFrame, routes: DataFrame, body_col: str, sender: Column,
                      received_at: Column, admins: list[str], zone: str = "UTC") -> DataFrame:
    """Add ``note`` (after authorization and clock) and ``annotated`` text."""
    with_info = route_notes(routed, routes)
    noted = with_info.withColumn("_note", effective_note(sender, received_at, admins, zone))
    return (noted.withColumn("annotated", annotate(F.col(body_col), F.col("_note")))
            .drop("note", "admin_only", "refusal_note").withColumnRenamed("_note", "note"))
