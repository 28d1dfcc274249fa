"""Near-copies of documents: circulant MinHash, banding, exact Jaccard check.

Documents are compared as sets of 5-word shingles. One permutation spreads the
shingles over a circle of positions and a second one, read from each position
onwards, gives all coordinates of the signature: coordinate k is the second
permutation shifted by k. Sets that agree in a whole band of coordinates become
candidates; a link counts only if the full sets confirm it.

Exact copies are folded into one set first. Inside a bucket of a band, the
first pass proposes only a spanning forest of the likely links, so thousands of
near-copies cost thousands of checks, not millions. The second pass compares
all sets that may still link two groups, bucket by bucket and in full, and
writes one link per set and group, so no link is lost and no list of pairs is
made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.buckets import each_piece, in_pieces
from parley.llm.components import connected_components
from parley.llm.flat_text import Words, blocks, find_words, mix64, powers
from parley.llm.folds import keyed
from parley.session import cut_lineage

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 32, 6  # finds a pair at 75% with probability 0.998, one at 80% with 0.9999
CIRCLE = 1 << 20
#: Share of equal coordinates from which a pair is checked: five standard errors below MIN_PERCENT.
LIKELY = 0.60
#: Members of a bucket that are compared in one piece; larger buckets are cut into pairs of pieces.
PIECE = 2000

_COORDINATES = BANDS * ROWS


def _circle() -> np.ndarray:
    """Row p holds the second permutation read from position p, once round the signature."""
    order = np.random.default_rng(20).permutation(CIRCLE).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:_COORDINATES]]), _COORDINATES)


def shingle_sets(words: Words) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle, an empty one none."""
    hashes = np.zeros(len(words.hashes), dtype=np.uint64)
    for j, factor in enumerate(powers(0xD6E8FEB86659FD93, SHINGLE_WORDS)):
        hashes[:max(0, len(hashes) - j)] += words.hashes[j:] * factor
    hashes = mix64(hashes)
    for start, end in zip(words.first, words.first[1:]):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(hashes[start:end - SHINGLE_WORDS + 1])
        elif end > start:
            short = words.hashes[start:end] * powers(0xA0761D6478BD642F, SHINGLE_WORDS)[1:end - start + 1]
            yield mix64(short.sum(dtype=np.uint64, keepdims=True))
        else:
            yield hashes[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix64(shingles * np.uint64(0x9FB21C651E98DF25)).sum(dtype=np.uint64).view(np.int64))


def _signature(shingles: np.ndarray, circle: np.ndarray) -> np.ndarray:
    at = (shingles & np.uint64(CIRCLE - 1)).astype(np.int64)
    return np.min([circle[at[i:i + 2048]].min(axis=0) for i in range(0, len(at), 2048)], axis=0)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    circle = _circle()
    factors = powers(0xD6E8FEB86659FD93, ROWS + 1)[1:]
    band_no = np.arange(BANDS, dtype=np.uint64) << np.uint64(50)
    for batch in (part for whole in batches for part in blocks(whole)):
        sets = list(shingle_sets(find_words(batch.column("text"))))
        full = [s for s in sets if len(s)]
        marks = np.array([_signature(s, circle) for s in full], dtype=np.int32).reshape(-1, BANDS, ROWS)
        keys = mix64((marks.astype(np.uint64) * factors).sum(axis=2, dtype=np.uint64) + band_no)
        sketches = iter(marks.astype(np.uint8).reshape(len(full), _COORDINATES))
        has = np.array([len(s) > 0 for s in sets], dtype=np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(has) * BANDS]), pa.int32()),
                                     pa.array(keys.reshape(-1).view(np.int64))),
            pa.array([next(sketches).tobytes() if x else None for x in has], pa.binary()),
        ], names=["doc_id", "n_shingles", "set_id", "bands", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in blocks(whole)):
        sets = [s for s in shingle_sets(find_words(batch.column("text"))) if len(s)]
        yield pa.RecordBatch.from_arrays([
            pa.array([_set_id(s) for s in sets], pa.int64()),
            pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
        ], names=["set_id", "shingles"])


def _likely(roots: np.ndarray, marks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each member: the later members of other components that it probably links with, and how much they agree."""
    for i in range(len(marks) - 1):
        agree = (marks[i + 1:] == marks[i]).mean(axis=1)
        later = np.flatnonzero((agree >= LIKELY) & (roots[i + 1:] != roots[i]))
        if len(later):
            yield i, later + i + 1, agree[later]


def _forest(links: list[tuple[int, np.ndarray, np.ndarray]], n: int) -> Iterator[tuple[int, int]]:
    """The strongest links that join all that can be joined, each only once."""
    left = np.concatenate([np.full(len(later), i) for i, later, _ in links])
    right, agree = (np.concatenate([x[k] for x in links]) for k in (1, 2))
    above = list(range(n))

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    for k in np.argsort(-agree, kind="stable"):
        a, b = top(left[k]), top(right[k])
        if a != b:
            above[a] = b
            yield left[k], right[k]


def _members(table: pa.Table, cuts: list[int]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, set ids, roots and sketches of each piece."""
    sets, roots = table.column("set_id").to_numpy(), table.column("root").to_numpy()
    marks = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, _COORDINATES)
    for rows in map(slice, cuts, cuts[1:]):
        yield rows, sets[rows], roots[rows], marks[rows]


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A spanning forest of the likely links of each piece."""
    for table, cuts in each_piece(batches):
        for _, sets, roots, marks in _members(table, cuts):
            if links := list(_likely(roots, marks)):
                pairs = sets[np.array(list(_forest(links, len(sets))))]
                yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], names=["a", "b"])


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each piece that probably link different groups; a pair counts in the first band it shares only."""
    for table, cuts in each_piece(batches):
        bands = table.column("band").to_numpy()
        keys = table.column("bands").combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
        for rows, sets, roots, marks in _members(table, cuts):
            own = np.zeros(len(sets), dtype=bool)
            for i, later, _ in _likely(roots, marks):
                shared = keys[rows][later] == keys[rows.start + i]
                here = later[shared.argmax(axis=1) == bands[rows.start]]
                own[here] = True
                own[i] |= len(here) > 0
            if own.any():
                yield from (table.slice(rows.start, len(sets)).filter(pa.array(own))
                            .select(["bucket", "low", "high", "set_id", "root"]).combine_chunks().to_batches())


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set of a piece and each other group it links with, one link that the full sets confirm."""
    for table, cuts in each_piece(batches):
        for start, end in zip(cuts, cuts[1:]):
            part = table.slice(start, end - start)
            sets, roots = part.column("set_id").to_numpy(), part.column("root").to_numpy()
            full = part.column("shingles").combine_chunks()
            sizes = full.value_lengths().to_numpy()
            first = np.cumsum(sizes) - sizes
            kinds, numbers = np.unique(full.flatten().to_numpy(), return_inverse=True)
            names, rows = np.unique(roots, return_counts=True)
            for i in np.flatnonzero(roots != names[rows.argmax()]):  # one end of each pair is outside the largest group
                has = np.zeros(len(kinds), dtype=bool)
                has[numbers[first[i]:first[i] + sizes[i]]] = True
                common = np.add.reduceat(has[numbers], first, dtype=np.int64)
                alike = np.flatnonzero((100 * common >= MIN_PERCENT * (sizes + sizes[i] - common)) & (roots != roots[i]))
                if len(alike):
                    others = sets[alike[np.unique(roots[alike], return_index=True)[1]]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(others), sets[i])), pa.array(others)], names=["a", "b"])


def _shingles_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, shingles) of the wanted set ids, made again from one document of each."""
    ids = sets.join(wanted.distinct(), "set_id", "left_semi").select(F.col("doc_id").alias("wanted_id")).distinct()
    return (docs.join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi").select("text")
            .mapInArrow(_full_sets, "set_id long, shingles array<long>")
            .groupBy("set_id").agg(F.first("shingles").alias("shingles")))


def _confirmed(docs: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs of set ids whose full sets are alike enough."""
    full = _shingles_of(docs, sets, pairs.selectExpr("a as set_id").union(pairs.selectExpr("b as set_id")))
    common = F.size(F.array_intersect("shingles", "others"))
    return (pairs.join(full.withColumnRenamed("set_id", "a"), "a")
            .join(full.selectExpr("set_id as b", "shingles as others"), "b")
            .select("a", "b", common.alias("common"), (F.size("shingles") + F.size("others")).alias("sizes"))
            .where(100 * F.col("common") >= MIN_PERCENT * (F.col("sizes") - F.col("common"))).select("a", "b"))


def near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least 75%; component_id is the smallest doc_id reachable over links and
    kept marks that document. A null or blank text has no shingles, links with
    nothing and is kept. Rows that repeat a doc_id are treated as copies. Rows
    without doc_id take part; their component_id is null (and they are kept)
    only if no linked document has an id. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = cut_lineage(docs.mapInArrow(
        _sign, "doc_id long, n_shingles long, set_id long, bands array<long>, sketch binary"))
    copies = signed.where("set_id is not null").groupBy("set_id")
    sets = cut_lineage(copies.agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                                      F.first("sketch").alias("sketch")))
    banded = sets.select("set_id", F.posexplode("bands").alias("band", "bucket"))
    shared = (banded.groupBy("bucket").agg(F.count("*").alias("members"), F.min("band").alias("band"),
                                           F.bit_xor("set_id").alias("who")).where("members > 1")
              .groupBy("members", "who").agg(F.min(F.struct("band", "bucket")).alias("one"))  # of buckets with the same members
              .select("one.bucket", "one.band", "members"))
    members = cut_lineage(banded.drop("band").join(shared, "bucket"))

    def pieces(rows: DataFrame, *more: str) -> DataFrame:
        return in_pieces(rows.join(sets.select("set_id", "sketch", *more), "set_id"), "set_id", PIECE)

    proposed = cut_lineage(pieces(members.withColumn("root", F.col("set_id"))).mapInArrow(_propose, "a long, b long").distinct())
    roots = connected_components(spark, _confirmed(docs, sets, proposed))
    placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    apart = placed.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    undecided = cut_lineage(pieces(placed.join(apart.select("bucket"), "bucket", "left_semi"), "bands").mapInArrow(
        _undecided, "bucket long, low int, high int, set_id long, root long"))
    rest = (undecided.join(_shingles_of(docs, sets, undecided.select("set_id")), "set_id")
            .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInArrow(_link_groups, "a long, b long"))
    roots = connected_components(spark, roots.select("node", "root").toDF("a", "b").union(rest)).withColumnRenamed("node", "set_id")

    groups = (sets.select("set_id", "doc_id").join(roots, "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    lowest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(lowest, "root").select("set_id", "component_id")
    return (signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def documents_without_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of the `documents` table, with the one document to keep of each."""
    return near_copies(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near-copies: of each group the document with the smallest doc_id stays.

    Rows with the same doc_id count as one document, of which one row stays;
    rows without doc_id are told apart by their text.
    """
    rows = keyed(docs)
    kept = near_copies(spark, rows.select("doc_id", "row.text")).where("kept").select("doc_id")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return rows.join(kept, "doc_id", "left_semi").withColumn("place", first).where("place = 1").select("row.*")
