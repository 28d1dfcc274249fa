"""Vector lookup and nearest-neighbour search over whole tables.

``latest_vectors`` turns an embedding cache into one vector per exact text.
``top_k_neighbors`` is an exact k-nearest search for every query row at once:

* when the candidate table is small (its size is checked first), it is
  broadcast once and every query partition is scored locally, with no
  shuffle of the queries; near candidates lie in one cell, so that a query
  skips the cells that can't hold any of its nearest ones;
* when instead the queries are small and the candidates large (a big index
  asked a batch of questions), the queries are broadcast and the index is
  scanned once where it lies: each task keeps a running top-k per query
  across its Arrow batches, and a per-query window merges the task results;
* otherwise both sides are cut into hash blocks, each (query block,
  candidate block) pair meets in one cogroup task that keeps only a local
  top-k, and a per-query window merges the local lists.  Every task holds at
  most one block of each side, whatever the table sizes, and no pair of rows
  is ever materialised as a row.

``approx_top_k_neighbors`` trades recall for speed with an inverted-file
index: k-means lists over the candidates, each query probing its nearest
lists only.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.vectors import (LARGEST, Cells, cosine_similarities, group_rows, nearest_rows, norms,
                                      squared_distances, to_matrix, top_k_rows)
from parley.session import cut_lineage

L2 = "l2"
COSINE = "cosine"

# Largest candidate matrix broadcast whole, in vector cells (float32: 256 MB);
# beyond it the blocked plan runs.
BROADCAST_CELLS = 64_000_000
# Block sizes of the blocked plan: one task scores at most this many of each.
QUERY_BLOCK_ROWS = 20_000
CANDIDATE_BLOCK_ROWS = 200_000
# Score-matrix cells computed at once inside a task (bounds worker memory).
CELLS_PER_STEP = 4_000_000
# Queries compared with the candidates at once when distances are sought.
QUERIES_PER_STEP = 4096

HITS = T.StructType([
    T.StructField("qid", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("cid", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


MAX_DIM = 4096  # largest vector dimension assumed without looking


def collect_if_small(df: DataFrame, vec_col: str, max_cells: int) -> pd.DataFrame | None:
    """The rows of ``df`` as pandas when its vectors total at most ``max_cells``.

    One bounded job serves tables of at most ``max_cells // MAX_DIM`` rows
    whatever their dimension; larger tables are measured first (rows and
    dimension in one aggregate) and collected only when they fit.  Returns
    None when the table is too large to broadcast.
    """
    first = max_cells // MAX_DIM
    small = df.limit(first + 1).toArrow().to_pandas()
    if len(small) <= first:
        dims = small[vec_col].map(lambda v: 0 if v is None else len(v))
        if len(small) == 0 or int(dims.max()) <= MAX_DIM:
            return small
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(vec_col)).alias("d")).first()
    if stats["n"] * max(1, stats["d"] or 1) > max_cells:
        return None
    return df.toArrow().to_pandas()


def latest_vectors(cache: DataFrame, model: str = "enc-v2",
                   texts: DataFrame | None = None) -> DataFrame:
    """``(text, embedding)``: the newest non-null vector of ``model`` per text.

    Texts are compared exactly.  Among several rows the latest ``created_at``
    wins, then the smallest ``vec_id``.  ``max_by`` aggregates partially
    before the shuffle, so a text cached many times costs one row per task.
    When ``texts`` (one ``text`` column) is given, the cache is first cut to
    those texts by a semi-join, so only the vectors actually needed are
    shuffled and aggregated.
    """
    order = F.struct(F.col("created_at"), (-F.col("vec_id")).alias("neg_id"))
    rows = cache.where((F.col("model") == F.lit(model)) & F.col("embedding").isNotNull())
    if texts is not None:
        rows = rows.join(texts.select("text").where(F.col("text").isNotNull()), "text",
                         "left_semi")
    return (rows
            .groupBy("text")
            .agg(F.max_by(F.col("embedding"), order).alias("embedding")))


def with_vectors(df: DataFrame, text_col: str, vectors: DataFrame,
                 how: str = "inner", out_col: str = "embedding") -> DataFrame:
    """Attach the vector of ``df[text_col]``; ``inner`` drops rows without one."""
    v = vectors.select(F.col("text").alias("_vtext"), F.col("embedding").alias(out_col))
    joined = df.join(v, df[text_col] == v["_vtext"], how)
    return joined.drop("_vtext")


def _score(q: np.ndarray, c: np.ndarray, c_norms: np.ndarray | None, metric: str):
    if metric == L2:
        return squared_distances(q, c)
    return cosine_similarities(q, c, c_norms)


def _grouped(cmat: np.ndarray, metric: str, labels: np.ndarray | None = None) -> np.ndarray | Cells:
    """The candidates in cells of near ones, if distances are sought and all are finite and not too large."""
    if metric != L2 or not len(cmat) or not np.abs(cmat).max() <= LARGEST:
        return cmat
    return group_rows(cmat, labels)


def _local_top_k(qids, qmat, ks, cids, cmat, metric, c_norms=None, allowed=None):
    """Top-k rows of one query batch against candidates sorted by id, as a matrix or in the cells of ``_grouped``."""
    out_q, out_r, out_c, out_s = [], [], [], []
    if len(qids) == 0 or len(cids) == 0:
        return out_q, out_r, out_c, out_s
    qids = np.asarray(qids, dtype=np.int64)
    ks = np.asarray(ks, dtype=np.int64)
    # Not true for NaN either, which only the comparison of all pairs ranks.
    if isinstance(cmat, Cells) and np.abs(qmat).max() <= LARGEST:
        cids = np.asarray(cids, dtype=np.int64)
        for start in range(0, len(qids), QUERIES_PER_STEP):
            part = slice(start, start + QUERIES_PER_STEP)
            rows, ranks, cols, scores = nearest_rows(qmat[part], cmat, ks[part], None if allowed is None else allowed[part])
            for out, values in zip((out_q, out_r, out_c, out_s), (qids[part][rows], ranks + 1, cids[cols], scores)):
                out.append(values)
        return tuple(np.concatenate(out) for out in (out_q, out_r, out_c, out_s))
    if isinstance(cmat, Cells):
        cmat = cmat.matrix()
    step = max(1, CELLS_PER_STEP // max(1, len(cids)))
    descending = metric == COSINE
    for start in range(0, len(qids), step):
        stop = min(len(qids), start + step)
        scores = _score(qmat[start:stop], cmat, c_norms, metric)
        kmax = int(ks[start:stop].max())
        best = top_k_rows(scores, kmax, descending)
        ranks = np.arange(best.shape[1])
        keep = ranks[None, :] < ks[start:stop, None]
        rows = np.broadcast_to(np.arange(stop - start)[:, None], best.shape)[keep]
        cols = best[keep]
        out_q.append(qids[start:stop][rows])
        out_r.append(np.broadcast_to(ranks[None, :] + 1, best.shape)[keep])
        out_c.append(np.asarray(cids, dtype=np.int64)[cols])
        out_s.append(scores[rows, cols])
    return (np.concatenate(out_q), np.concatenate(out_r), np.concatenate(out_c),
            np.concatenate(out_s))


def _hits_frame(parts) -> pd.DataFrame:
    q, r, c, s = parts
    return pd.DataFrame({"qid": pd.Series(q, dtype="int64"),
                         "rank": pd.Series(r, dtype="int32"),
                         "cid": pd.Series(c, dtype="int64"),
                         "score": pd.Series(s, dtype="float64")})


def _k_column(k) -> Column:
    return F.lit(int(k)) if isinstance(k, int) else F.col(k).cast("int")


def top_k_neighbors(queries: DataFrame, candidates: DataFrame, k=3, *,
                    query_id: str = "qid", query_vec: str = "embedding",
                    cand_id: str = "cid", cand_vec: str = "embedding",
                    metric: str = L2,
                    broadcast_limit: int | None = None,
                    broadcast_queries: bool = True,
                    query_block_rows: int = QUERY_BLOCK_ROWS,
                    cand_block_rows: int = CANDIDATE_BLOCK_ROWS) -> DataFrame:
    """Exact k nearest candidates of every query: ``(qid, rank, cid, score)``.

    ``metric`` is ``"l2"`` (squared Euclidean distance, smallest first) or
    ``"cosine"`` (similarity, largest first), both in double.  Ties go to the
    smaller candidate id; ``rank`` counts from 1.  ``k`` is an int or the name
    of a per-query int column.  Null vectors never match; vectors of another
    dimension than the candidates' are an error.  ``broadcast_limit`` caps the
    candidate rows broadcast whole; by default it is the number of rows whose
    vectors fit in ``BROADCAST_CELLS``.
    """
    if metric not in (L2, COSINE):
        raise ValueError(f"unknown metric {metric!r}")
    q = (queries.where(F.col(query_vec).isNotNull())
         .select(F.col(query_id).cast("long").alias("qid"),
                 F.col(query_vec).alias("qvec"), _k_column(k).alias("k")))
    c = (candidates.where(F.col(cand_vec).isNotNull())
         .select(F.col(cand_id).cast("long").alias("cid"), F.col(cand_vec).alias("cvec")))
    if broadcast_limit is None:
        small = collect_if_small(c, "cvec", BROADCAST_CELLS)
    else:
        small = c.limit(broadcast_limit + 1).toPandas()
        small = small if len(small) <= broadcast_limit else None
    if small is not None:
        return _broadcast_top_k(q, small, metric)
    few_queries = collect_if_small(q, "qvec", BROADCAST_CELLS) if broadcast_queries else None
    if few_queries is not None:
        return _broadcast_queries_top_k(q, few_queries, c, metric)
    return _blocked_top_k(q, c, metric, c.count(), query_block_rows, cand_block_rows)


def _broadcast_top_k(q: DataFrame, candidates: pd.DataFrame, metric: str) -> DataFrame:
    spark = q.sparkSession
    pdf = candidates.sort_values("cid", kind="stable")
    cids = pdf["cid"].to_numpy(dtype=np.int64)
    cmat = to_matrix(pdf["cvec"].tolist(), dtype=np.float32)
    c_norms = norms(cmat) if metric == COSINE else None
    dim = cmat.shape[1]
    shared = spark.sparkContext.broadcast((cids, _grouped(cmat, metric), c_norms))

    def score_batches(batches):
        ids, mat, cn = shared.value
        for pdf_q in batches:
            if len(pdf_q) == 0:
                continue
            qmat = to_matrix(pdf_q["qvec"].tolist(), dim if len(ids) else None)
            parts = _local_top_k(pdf_q["qid"].to_numpy(), qmat, pdf_q["k"].to_numpy(),
                                 ids, mat, metric, cn)
            yield _hits_frame(parts)

    return q.mapInPandas(score_batches, HITS)


def _broadcast_queries_top_k(q: DataFrame, queries: pd.DataFrame, c: DataFrame,
                             metric: str) -> DataFrame:
    """Scan the candidates where they lie against broadcast queries."""
    spark = q.sparkSession
    qids = queries["qid"].to_numpy(dtype=np.int64)
    ks = queries["k"].to_numpy(dtype=np.int64)
    qmat = to_matrix(queries["qvec"].tolist(), dtype=np.float32)
    kmax = int(ks.max()) if len(ks) else 0
    shared = spark.sparkContext.broadcast((qids, ks, qmat))
    descending = metric == COSINE

    def scan(batches):
        ids, kq, qm = shared.value
        if len(ids) == 0 or kmax == 0:
            return
        qd = qm.astype(np.float64)
        best_key = np.full((len(ids), kmax), np.inf)
        best_cid = np.full((len(ids), kmax), np.iinfo(np.int64).max, dtype=np.int64)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            by_id = np.argsort(pdf["cid"].to_numpy(dtype=np.int64), kind="stable")
            cids = pdf["cid"].to_numpy(dtype=np.int64)[by_id]
            cmat = to_matrix(pdf["cvec"].tolist(), qm.shape[1])[by_id]
            c_norms = norms(cmat) if metric == COSINE else None
            step = max(1, CELLS_PER_STEP // max(1, len(cids)))
            for start in range(0, len(ids), step):
                stop = min(len(ids), start + step)
                scores = _score(qd[start:stop], cmat, c_norms, metric)
                # The batch's own top k (ties to the smaller id, as candidates
                # are in id order), then a merge with the running best only.
                top = top_k_rows(scores, kmax, descending)
                key = np.take_along_axis(scores, top, axis=1)
                key = -key if descending else key
                key = np.where(np.isnan(key), np.inf, key)
                all_key = np.concatenate([best_key[start:stop], key], axis=1)
                all_cid = np.concatenate([best_cid[start:stop], cids[top]], axis=1)
                order = np.lexsort((all_cid, all_key), axis=1)[:, :kmax]
                best_key[start:stop] = np.take_along_axis(all_key, order, axis=1)
                best_cid[start:stop] = np.take_along_axis(all_cid, order, axis=1)
        found = best_cid != np.iinfo(np.int64).max
        rows, ranks = np.nonzero(found)
        keep = ranks < kq[rows]
        rows, ranks = rows[keep], ranks[keep]
        score = best_key[rows, ranks]
        yield pd.DataFrame({"qid": ids[rows], "rank": (ranks + 1).astype(np.int32),
                            "cid": best_cid[rows, ranks],
                            "score": -score if descending else score})

    local = c.mapInPandas(scan, HITS)
    return merge_local_hits(local, q.select("qid", "k"), metric)


def _blocked_top_k(q: DataFrame, c: DataFrame, metric: str, n_cand: int,
                   query_block_rows: int, cand_block_rows: int) -> DataFrame:
    n_query = q.count()
    qb = max(1, math.ceil(n_query / query_block_rows))
    cb = max(1, math.ceil(n_cand / cand_block_rows))
    qs = (q.withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(qb)))
          .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1)))))
    cs = (c.withColumn("cb", F.pmod(F.xxhash64("cid"), F.lit(cb)))
          .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))

    def score_pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return _hits_frame(([], [], [], []))
        right = right.sort_values("cid", kind="stable")
        cmat = to_matrix(right["cvec"].tolist())
        qmat = to_matrix(left["qvec"].tolist(), cmat.shape[1])
        parts = _local_top_k(left["qid"].to_numpy(), qmat, left["k"].to_numpy(),
                             right["cid"].to_numpy(dtype=np.int64), _grouped(cmat, metric), metric,
                             norms(cmat) if metric == COSINE else None)
        return _hits_frame(parts)

    local = (qs.groupBy("qb", "cb").cogroup(cs.groupBy("qb", "cb"))
             .applyInPandas(score_pair, HITS))
    return merge_local_hits(local, q.select("qid", "k"), metric)


def merge_local_hits(local: DataFrame, ks: DataFrame, metric: str) -> DataFrame:
    """Merge per-block top-k lists into the global top-k per query."""
    order = F.col("score").desc() if metric == COSINE else F.col("score").asc()
    w = Window.partitionBy("qid").orderBy(order, F.col("cid").asc())
    ranked = (local.select("qid", "cid", "score")
              .dropDuplicates(["qid", "cid"])
              .join(ks, "qid")
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= F.col("k")).select(
        "qid", F.col("rank").cast("int").alias("rank"), "cid", "score")


def approx_top_k_neighbors(queries: DataFrame, candidates: DataFrame, k: int = 3, *,
                           query_id: str = "qid", query_vec: str = "embedding",
                           cand_id: str = "cid", cand_vec: str = "embedding",
                           n_lists: int | None = None, n_probe: int | None = None,
                           cand_block_rows: int = CANDIDATE_BLOCK_ROWS,
                           seed: int = 7, max_iter: int = 8) -> DataFrame:
    """Approximate k nearest candidates by squared Euclidean distance.

    An inverted-file index: k-means (Spark ML) cuts the candidates into
    ``n_lists`` lists; each query scores only the members of its ``n_probe``
    nearest lists.  If all lists fit in ``BROADCAST_CELLS``, they are broadcast
    and the queries stay where they are.  Else, or if a list is larger than
    ``cand_block_rows``, a query is sent to each of its lists; larger lists are
    salted into several blocks so that no task holds a whole hot list.  Every returned
    distance is exact; only recall is approximate.  A query whose probed lists
    hold fewer than k candidates is answered by the exact search instead, so
    each query still gets min(k, candidates) rows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    q = (queries.where(F.col(query_vec).isNotNull())
         .select(F.col(query_id).cast("long").alias("qid"), F.col(query_vec).alias("qvec")))
    c = (candidates.where(F.col(cand_vec).isNotNull())
         .select(F.col(cand_id).cast("long").alias("cid"), F.col(cand_vec).alias("cvec")))
    n_cand = c.count()
    if n_cand == 0:
        return q.select("qid").where(F.lit(False)).select(
            "qid", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("cid"),
            F.lit(0.0).alias("score"))
    lists = n_lists or max(1, int(round(math.sqrt(n_cand))))
    lists = min(lists, n_cand)
    probes = min(lists, n_probe or max(2, int(math.ceil(lists * 0.25))))
    features = c.select("cid", "cvec", array_to_vector("cvec").alias("features"))
    # k-means rereads its input every round: keep it (memory, then disk)
    # for the fit instead of recomputing the candidate table each time.
    from pyspark import StorageLevel
    fit_input = features.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=lists, seed=seed, maxIter=max_iter, featuresCol="features",
                       predictionCol="list").fit(fit_input)
    finally:
        fit_input.unpersist()
    centres = np.vstack([np.asarray(v, dtype=np.float64) for v in model.clusterCenters()])
    members = model.transform(features).select("cid", "cvec", F.col("list").cast("int"))
    sizes = members.groupBy("list").count()
    largest = sizes.agg(F.max("count")).first()[0]
    small = collect_if_small(members, "cvec", BROADCAST_CELLS) if largest <= cand_block_rows else None
    salts = sizes.select("list", F.greatest(F.lit(1), F.ceil(F.col("count") / cand_block_rows)
                                           ).cast("int").alias("n_salt"))
    spark = q.sparkSession
    shared = spark.sparkContext.broadcast(centres)
    need = min(k, n_cand)

    def finish(approx: DataFrame) -> DataFrame:
        """Answer the queries with too few hits by the exact search."""
        approx = cut_lineage(approx)
        full = approx.groupBy("qid").count().where(F.col("count") >= need).select("qid")
        short = q.join(full, "qid", "left_anti")
        if short.isEmpty():
            return approx
        exact = top_k_neighbors(short, c, k, query_id="qid", query_vec="qvec", cand_id="cid", cand_vec="cvec")
        return approx.join(full, "qid", "left_semi").unionByName(exact)

    if small is not None:
        small = small.sort_values("cid", kind="stable")
        grouped = _grouped(to_matrix(small["cvec"].tolist(), dtype=np.float32), L2, small["list"].to_numpy())
        if isinstance(grouped, Cells):
            return finish(_search_lists(q, k, small["cid"].to_numpy(dtype=np.int64), grouped, shared, probes))

    def nearest_lists(batches):
        cen = shared.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            qmat = to_matrix(pdf["qvec"].tolist(), cen.shape[1])
            best = top_k_rows(squared_distances(qmat, cen), probes, False)
            yield pd.DataFrame({"qid": pdf["qid"].to_numpy(),
                                "qvec": pdf["qvec"],
                                "lists": [row.astype(np.int32).tolist() for row in best]})

    probe_schema = T.StructType([T.StructField("qid", T.LongType()),
                                 T.StructField("qvec", T.ArrayType(T.FloatType())),
                                 T.StructField("lists", T.ArrayType(T.IntegerType()))])
    qs = (q.mapInPandas(nearest_lists, probe_schema)
          .select("qid", "qvec", F.explode("lists").alias("list"))
          .join(F.broadcast(salts), "list")
          .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1)))
          .select("qid", "qvec", "list", "salt", F.lit(k).alias("k")))
    cs = (members.join(F.broadcast(salts), "list")
          .withColumn("salt", F.pmod(F.xxhash64("cid"), F.col("n_salt")).cast("int"))
          .select("cid", "cvec", "list", "salt"))

    def score_list(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return _hits_frame(([], [], [], []))
        right = right.sort_values("cid", kind="stable")
        cmat = to_matrix(right["cvec"].tolist())
        qmat = to_matrix(left["qvec"].tolist(), cmat.shape[1])
        return _hits_frame(_local_top_k(left["qid"].to_numpy(), qmat, left["k"].to_numpy(),
                                        right["cid"].to_numpy(dtype=np.int64), _grouped(cmat, L2), L2))

    local = (qs.groupBy("list", "salt").cogroup(cs.groupBy("list", "salt"))
             .applyInPandas(score_list, HITS))
    return finish(merge_local_hits(local, q.select("qid", F.lit(k).alias("k")), L2))


def _search_lists(q: DataFrame, k: int, cids: np.ndarray, lists: Cells, centres, probes: int) -> DataFrame:
    """The k nearest candidates of every query in its ``probes`` nearest lists, which are broadcast."""
    shared = q.sparkSession.sparkContext.broadcast((cids, lists))

    def search(batches):
        ids, cells = shared.value
        for pdf in batches:
            for start in range(0, len(pdf), QUERIES_PER_STEP):
                part = pdf.iloc[start:start + QUERIES_PER_STEP]
                qmat = to_matrix(part["qvec"].tolist(), cells.rows.shape[1])
                near = np.zeros((len(part), len(centres.value)), dtype=bool)
                np.put_along_axis(near, top_k_rows(squared_distances(qmat, centres.value), probes, False), True, axis=1)
                yield _hits_frame(_local_top_k(part["qid"].to_numpy(), qmat, np.full(len(part), k), ids, cells, L2,
                                               allowed=near[:, cells.labels]))

    return q.mapInPandas(search, HITS)


def append_to_cache(new_vectors: DataFrame, cache_path: str, created_at=None, seed: DataFrame | None = None) -> DataFrame:
    """Append ``(text, model, embedding)`` rows to the cache table at ``cache_path``.

    New rows get ``vec_id`` values after the cache's largest and the given
    (or current) time as ``created_at``; texts already cached for the same
    model are skipped, so appending the same rows twice adds nothing.  While
    the path holds no table, ids continue after those of ``seed``, the cache
    that the new table adds to.  Returns the appended rows.
    """
    from parley.session import path_exists
    spark = new_vectors.sparkSession
    cache = seed if seed is not None and not path_exists(spark, cache_path) else spark.read.parquet(cache_path)
    top = cache.agg(F.max("vec_id").alias("m")).first()["m"] or 0
    fresh = new_vectors.join(cache.select("model", "text"), ["model", "text"], "left_anti")
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at is not None else \
        F.localtimestamp()
    from parley.operators.records import assign_serial_ids
    rows = assign_serial_ids(fresh, int(top), [F.col("model"), F.col("text")], id_col="vec_id")
    out = rows.select("vec_id", "model", "text", "embedding", stamp.alias("created_at"))
    out = cut_lineage(out)
    out.write.mode("append").parquet(cache_path)
    return out
