"""k-means with a fixed, reproducible start (Lloyd's rounds on Spark).

The start centres are the vectors of the k smallest keys, so a rerun on the
same data gives the same clusters.  Each round is one distributed pass over
the points: the k centres (k rows, broadcast) assign every point, the
partial sums per cluster and dimension are aggregated map-side, and only the
k new centres come back to the driver.  The same pass also counts how many
points changed cluster since the previous centres, which is the stopping
rule, so the lineage never grows with the number of rounds.  Centre sums
are exact decimals, so results do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.vectors import squared_distances, to_matrix
from parley.session import cut_lineage


def _nearest(qmat: np.ndarray, centres: np.ndarray):
    d = squared_distances(qmat, centres)
    idx = np.argmin(d, axis=1)  # first minimum: ties to the lower index
    return idx, d[np.arange(len(idx)), idx]


def kmeans_fixed_start(points: DataFrame, key: str, vec_col: str, k: int = 8,
                       max_rounds: int = 100) -> DataFrame:
    """``(key, cluster, distance)`` after Lloyd's rounds from a fixed start.

    ``points`` holds one row per key with a non-null vector.  With fewer
    points than ``k``, k is their number.  Each round assigns every point to
    its nearest centre (squared Euclidean distance in double, ties to the
    lower index) and moves each centre to the mean of its points; an empty
    cluster keeps its centre.  Rounds stop when no assignment changes, or
    after ``max_rounds``.
    """
    # The points are materialised once: every round rereads them instead of
    # recomputing whatever produced them.
    pts = cut_lineage(points.where(F.col(vec_col).isNotNull()).select(key, vec_col))
    start = pts.orderBy(key).limit(k).select(vec_col).collect()
    out_schema = T.StructType([T.StructField(key, pts.schema[key].dataType),
                               T.StructField("cluster", T.IntegerType()),
                               T.StructField("distance", T.DoubleType())])
    if not start:
        return pts.sparkSession.createDataFrame([], out_schema)
    centres = to_matrix([r[0] for r in start])
    spark = pts.sparkSession
    previous = None
    assigned_with = centres
    for _ in range(max_rounds):
        stats, changed = _round(spark, pts, vec_col, centres, previous)
        moved = centres.copy()
        for cluster, count, sums in stats:
            moved[cluster] = np.asarray(sums, dtype=np.float64) / count
        assigned_with = centres
        if previous is not None and changed == 0:
            centres = moved
            break
        previous, centres = centres, moved
    # The last round's assignment, measured against the centres it produced.
    final = spark.sparkContext.broadcast((assigned_with, centres))

    def assign(batches):
        used, cen = final.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            qmat = to_matrix(pdf[vec_col].tolist(), cen.shape[1])
            idx, _ = _nearest(qmat, used)
            dist = squared_distances(qmat, cen)[np.arange(len(idx)), idx]
            yield pd.DataFrame({key: pdf[key], "cluster": idx.astype(np.int32),
                                "distance": dist.astype(np.float64)})

    return pts.mapInPandas(assign, out_schema)


def _round(spark, pts: DataFrame, vec_col: str, centres: np.ndarray, previous):
    shared = spark.sparkContext.broadcast((centres, previous))
    dim = centres.shape[1]
    schema = T.StructType([T.StructField("cluster", T.IntegerType()),
                           T.StructField("changed", T.IntegerType()),
                           T.StructField("vec", T.ArrayType(T.DoubleType()))])

    def assign(batches):
        cen, prev = shared.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            qmat = to_matrix(pdf[vec_col].tolist(), dim)
            idx, _ = _nearest(qmat, cen)
            changed = np.ones(len(idx), dtype=np.int32)
            if prev is not None:
                old, _ = _nearest(qmat, prev)
                changed = (old != idx).astype(np.int32)
            yield pd.DataFrame({"cluster": idx.astype(np.int32), "changed": changed,
                                "vec": list(qmat)})

    assigned = pts.mapInPandas(assign, schema)
    # Decimal sums are exact in any order, so the centres (and with them the
    # assignments) do not depend on how the points are partitioned.  Counts come
    # with the sums, so the points are assigned once per round.
    per_dim = (assigned.select("cluster", "changed", F.posexplode("vec").alias("d", "x"))
               .groupBy("cluster", "d").agg(F.sum(F.col("x").cast("decimal(38,18)")).alias("s"),
                                            F.count(F.lit(1)).alias("n"), F.sum("changed").alias("changed")))
    rows = (per_dim.groupBy("cluster")
            .agg(F.max("n").alias("n"), F.max("changed").alias("changed"),
                 F.array_sort(F.collect_list(F.struct("d", "s"))).alias("sums"))).collect()
    stats = [(r["cluster"], r["n"], [float(x["s"]) for x in r["sums"]]) for r in rows]
    changed = sum(int(r["changed"]) for r in rows)
    shared.unpersist()
    return stats, changed
