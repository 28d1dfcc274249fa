"""Near-copies among embeddings by hashing to points of the E8 lattice.

Each of several tables projects the unit vectors at random to eight dimensions
and looks up the nearest lattice points: the cell a vector falls into and the
neighbouring cells that it nearly fell into. Vectors that share a cell in any
table are compared exactly. Pairs are counted where they are found, never
written out, so a dense group costs arithmetic but no rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.buckets import each_piece, in_pieces
from parley.llm.components import connected_components
from parley.llm.flat_text import mix64, powers
from parley.llm.vantage import usable
from parley.session import cut_lineage

MIN_COSINE = 0.93
TABLES, CELLS = 5, 4
#: Lattice steps per unit of length after projection: pairs at MIN_COSINE fall about 0.85 apart.
SCALE = 6.5
#: Members of a cell that are compared in one piece.
PIECE = 1000


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: two of eight entries +-1, or all +-1/2 with an even number of minuses."""
    pairs = [np.eye(8)[i] * a + np.eye(8)[j] * b
             for i, j in itertools.combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    halves = [np.array(x) / 2 for x in itertools.product((-1, 1), repeat=8) if np.prod(x) > 0]
    return np.array(pairs + halves)


SHORTEST = _shortest()


def _even_integers(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    rows = np.flatnonzero(near.sum(axis=1) % 2)
    near[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row: integers or halves, whichever lie closer."""
    whole, half = _even_integers(x), _even_integers(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Keys (rows x TABLES x CELLS) of each vector's own and its nearest neighbouring cells, own first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rng = np.random.default_rng(8)
    factors = powers(0xD6E8FEB86659FD93, 9)[1:]
    keys = np.empty((len(vectors), TABLES, CELLS), dtype=np.int64)
    for table in range(TABLES):
        axes, _ = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(8, vectors.shape[1]))))
        x = np.zeros((len(vectors), 8))
        x[:, :axes.shape[1]] = unit @ axes * (SCALE * np.sqrt(vectors.shape[1] / 64))
        x += rng.uniform(size=8)
        own = nearest_points(x)
        towards = np.argsort(-((x - own) @ SHORTEST.T), axis=1)[:, :CELLS - 1]
        points = np.concatenate([own[:, None], own[:, None] + SHORTEST[towards]], axis=1)
        codes = ((points * 2).astype(np.int64).view(np.uint64) * factors).sum(axis=2, dtype=np.uint64)
        keys[:, table] = mix64(codes + np.uint64(table + 1 << 56)).view(np.int64)
    return keys


def _matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.float64)


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and cell; `salt` keeps labels and lengths apart."""
    for batch in batches:
        nodes, salts = batch.column("node").to_numpy(), batch.column("salt").to_numpy()
        for start, end in _same_length(batch.column("embedding")):
            keys = cells(_matrix(batch.column("embedding").slice(start, end - start))).reshape(end - start, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array((keys ^ salts[start:end, None]).reshape(-1)), pa.array(np.repeat(nodes[start:end], keys.shape[1]))],
                names=["bucket", "node"])


def _same_length(vectors: pa.Array, most: int = 5000) -> Iterator[tuple[int, int]]:
    """Bounds of runs of vectors of one length, none with over `most` vectors."""
    sizes = vectors.value_lengths().to_numpy()
    cuts = sorted({0, len(sizes), *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), *range(0, len(sizes), most)})
    return zip(cuts, cuts[1:])


def _meets_here(keys: np.ndarray, a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether `cell` is the first cell that the vectors of each pair share, so that each pair counts once."""
    first = np.full(len(a), np.iinfo(np.int64).max)
    found = np.zeros(len(a), dtype=bool)
    for table in range(TABLES):
        left, right = keys[a, table], keys[b, table]
        shared = np.where((left[:, :, None] == right[:, None, :]).any(axis=2), left, np.iinfo(np.int64).max).min(axis=1)
        here = ~found & (shared != np.iinfo(np.int64).max)
        first[here] = shared[here]
        found |= here
    return first == cell


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each piece: (a, null, copies linked with a that were first met here), and (a, b) that hold its groups together."""
    for table, cuts in each_piece(batches):
        nodes, own, copies, salts, buckets, low, high = (
            table.column(c).to_numpy() for c in ("node", "own", "copies", "salt", "bucket", "low", "high"))
        for start, end in zip(cuts, cuts[1:]):
            vectors = _matrix(table.column("embedding").slice(start, end - start))
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            linked = unit @ unit.T >= MIN_COSINE
            if low[start] != high[start]:
                linked &= own[start:end, None] != own[None, start:end]
            a, b = np.nonzero(np.triu(linked, 1))
            if not len(a):
                continue
            keys, cell = cells(vectors), buckets[start] ^ salts[start]
            new = np.concatenate([_meets_here(keys, a[i:i + 50_000], b[i:i + 50_000], cell) for i in range(0, len(a), 50_000)])
            size = end - start
            weights = copies[start:end]
            links = (np.bincount(a[new], weights[b[new]], size) + np.bincount(b[new], weights[a[new]], size)).astype(np.int64)
            some = np.flatnonzero(links)
            tied = np.array(list(_ties(linked | linked.T)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([nodes[start:end][some], nodes[start:end][tied[:, 0]]])),
                 pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(nodes[start:end][tied[:, 1]])]),
                 pa.array(np.concatenate([links[some], np.zeros(len(tied), np.int64)]))], names=["a", "b", "links"])


def _ties(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """A pair (first member, other member) for each other member of every connected group."""
    open_rows = linked.any(axis=1)
    while open_rows.any():
        first = int(open_rows.argmax())
        group = linked[first].copy()
        group[first] = True
        size = 0
        while size != group.sum():
            size = group.sum()
            group |= linked[group].any(axis=0)
        open_rows &= ~group
        yield from ((first, int(other)) for other in np.flatnonzero(group) if other != first)


def similar_vectors(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `vectors` (vec_id, label, embedding).

    Vectors of one label are linked from a cosine of MIN_COSINE. n_links counts
    the other rows linked directly, component_id is the smallest vec_id
    reachable and kept marks that row. Equal vectors are compared once and
    counted as often as they occur. A row whose label or vec_id is null, or
    whose vector is null, zero or not finite, links with nothing. Other columns
    are ignored.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    takes_part = usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = rows.withColumn("twin", F.when(takes_part, F.xxhash64("label", "embedding")))
    distinct = cut_lineage(rows.where("twin is not null").groupBy("twin").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"),
        F.first(F.xxhash64("label", F.size("embedding"))).alias("salt"), F.first("embedding").alias("embedding")))
    placed = cut_lineage(distinct.select("node", "salt", "embedding").mapInArrow(_place, "bucket long, node long").distinct())
    shared = placed.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = placed.join(shared, "bucket").join(distinct.drop("twin"), "node")
    found = cut_lineage(in_pieces(members, "node", PIECE).mapInArrow(_compare, "a long, b long, links long"))
    links = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(spark, found.where("b is not null").select("a", "b"))
    named = (distinct.select("twin", "node", "copies").join(links, "node", "left").join(roots, "node", "left")
             .select("twin", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("root", "node").alias("root")))
    return (rows.select("vec_id", "twin").join(named, "twin", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("root", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embeddings_without_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of similar vectors of the `embeddings` table, with the one to keep of each."""
    return similar_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
