"""Nearest neighbours by vantage-point trees, one per shard of the vectors.

Each tree halves its vectors again and again by their distance to a vantage
point. The triangle inequality then gives, for a query and a leaf, a distance
below which nothing in the leaf can lie. A leaf is skipped when that bound,
times `relax`, exceeds the query's k-th best distance so far: 1 searches
exactly, larger factors skip more and may miss some.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors per tree and per leaf, and queries that search a tree together, about.
SHARD_ROWS, LEAF_ROWS, QUERY_ROWS = 20_000, 100, 500


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite numbers, one of them not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of a to every row of b, from the differences in double precision."""
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


@dataclass
class VantageTree:
    """Vectors in leaf order; for each leaf the vantage points above it with the distances between which it lies."""

    ids: np.ndarray
    vectors: np.ndarray
    leaves: list[tuple[int, int]]
    points: np.ndarray
    paths: list[list[tuple[int, float, float]]]

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
        order, leaves, points, paths = [], [], [], []
        open_nodes = [(np.arange(len(ids)), [])]
        while open_nodes:
            rows, path = open_nodes.pop()
            if len(rows) <= LEAF_ROWS:
                start = leaves[-1][1] if leaves else 0
                leaves.append((start, start + len(rows)))
                order.append(rows)
                paths.append(path)
                continue
            some = vectors[rows[:: max(1, len(rows) // 8)][:8]]
            apart = distances(some, vectors[rows[:: max(1, len(rows) // 64)][:64]])
            point = some[apart.std(axis=1).argmax()]  # whose distances differ most
            away = distances(vectors[rows], point[None])[:, 0]
            half = len(rows) // 2
            by = np.argpartition(away, half)
            for part in (by[:half], by[half:]):
                open_nodes.append((rows[part], [*path, (len(points), away[part].min(), away[part].max())]))
            points.append(point)
        rows = np.concatenate(order)
        return cls(ids[rows], vectors[rows], leaves, np.array(points).reshape(-1, vectors.shape[1]), paths)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of each query's k nearest, nearest first, ties by id; id -1 where there are fewer."""
        to_points = distances(queries, self.points) if len(self.points) else np.zeros((len(queries), 0))
        bounds = np.zeros((len(queries), len(self.leaves)))
        for leaf, path in enumerate(self.paths):
            for point, least, most in path:
                away = to_points[:, point]
                np.maximum(bounds[:, leaf], np.maximum(least - away, away - most), out=bounds[:, leaf])
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1, dtype=np.int64)
        nearest = bounds.argmin(axis=1)
        for first in (True, False):  # the likeliest leaf of each query sets a distance to beat
            for leaf, (start, end) in enumerate(self.leaves):
                worst = best[:, -1] * (1 + 1e-12)  # rounding must not hide a tie
                rows = np.flatnonzero(nearest == leaf if first else (nearest != leaf) & (bounds[:, leaf] * relax <= worst))
                if len(rows):
                    away = distances(queries[rows], self.vectors[start:end])
                    ids = np.broadcast_to(self.ids[start:end], away.shape)
                    away[ids == query_ids[rows, None]] = np.inf
                    away, ids = np.hstack([best[rows], away]), np.hstack([found[rows], ids])
                    top = np.lexsort((ids, away), axis=-1)[:, :k]
                    best[rows], found[rows] = np.take_along_axis(away, top, 1), np.take_along_axis(ids, top, 1)
        found[np.isinf(best)] = -1
        return found, best


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _plant(rows: pd.DataFrame) -> pd.DataFrame:
    tree = VantageTree.build(rows["vec_id"].to_numpy(), _matrix(rows["embedding"]))
    return pd.DataFrame({"size": rows["size"][:1], "shard": rows["shard"][:1], "tree": [pickle.dumps(tree)]})


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    packed = pickle.dumps((rows["vec_id"].to_numpy(), _matrix(rows["embedding"])))
    return pd.DataFrame({"size": rows["size"][:1], "queries": [packed]})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, relax: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of each query row of `vectors` (vec_id, embedding).

    score is the Euclidean distance. Every row but the query's own is a
    candidate; ties go to the smaller vec_id. Rows without vec_id and vectors
    that are null, zero or hold null or non-finite components take no part, and
    vectors are compared with those of their own length only. Other columns are
    ignored.
    """
    rows = (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .withColumn("size", F.size("embedding")))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    trees = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
             .groupBy("size", "shard").applyInPandas(_plant, "size int, shard int, tree binary"))
    queries = rows.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    packed = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
              .groupBy("size", "block").applyInPandas(_pack, "size int, queries binary")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"]):
                ids, points = pickle.loads(block)
                found, away = pickle.loads(tree).search(ids, points, k, relax)
                hit = found >= 0
                yield pd.DataFrame({"query_id": np.repeat(ids, hit.sum(axis=1)), "vec_id": found[hit], "score": away[hit]})

    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (packed.join(trees, ["size", "shard"]).select("tree", "queries")
            .mapInPandas(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest rows of `embeddings` for every row whose vec_id is divisible by 100."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
