"""Probability of texts under a context-tree weighted model of their bytes.

Every byte is coded as eight binary choices, and so is the end of each text,
which counts as one more byte. For each choice, and each context of the last 0
to DEPTH bytes, the corpus gives counts of both outcomes and with them a
Krichevsky-Trofimov estimate. Context-tree weighting mixes the estimates of all
depths by how well each predicted the corpus.

The distinct runs of DEPTH + 1 bytes are dealt out by the last bytes of their
contexts. One task has all longer contexts that end alike, so it weights that
part of the tree by itself; only the roots of the parts meet, in a tree of at
most 65,536 contexts. To score texts, each part is built again from its counts
and looks up at once all runs that any text has there. The tree grows with the
corpus, is never written and never whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.flat_text import blocks, find_words, flat_bytes, lowered
from parley.llm.folds import held_out
from parley.session import cut_lineage, new_work_path

#: Bytes of context.
DEPTH = 5
#: Contexts of up to so many bytes are sent to every task; longer ones are dealt out by their last SHORT + 1 bytes.
SHORT = 2
#: Bytes of text for each part of the tree, and in a chunk of texts, about; and the fewest parts.
PART, CHUNK, FEWEST = 16 << 20, 64 << 20, 16
#: Stands for the end of a text; no UTF-8 text has this byte.
END = 255
#: Words whose corpus counts every task gets; other words' counts are joined.
FREQUENT_WORDS = 100_000
#: Distinct runs of bytes, or words, that a task gathers before it passes them on.
GATHERED = 1_000_000

_MEMO_BITS = 20


def runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and each text's end, itself (lowest) and the DEPTH bytes before it in one number.

    Bytes before the beginning of a text count as 0. Also gives where each text begins among the runs.
    """
    data, bounds = flat_bytes(texts)
    sizes = np.diff(bounds)
    starts = bounds + np.arange(len(bounds))
    out = np.full(starts[-1], END, dtype=np.int64)
    out[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes)] = lowered(data)
    data = out.copy()
    place = np.arange(len(data)) - np.repeat(starts[:-1], sizes + 1)
    for back in range(1, DEPTH + 1):
        out[back:] |= np.where(place[back:] >= back, data[:-back], 0) << 8 * back
    return out, starts


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _counts(kind: str):
    """Count runs of bytes or words; sums are passed on whenever many have come together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in (part for whole in batches for part in blocks(whole)):
            keys = runs(batch.column("text"))[0] if kind == "runs" else find_words(batch.column("text")).hashes.view(np.int64)
            parts.append(np.unique(keys, return_counts=True))
            held += len(parts[-1][0])
            if held > GATHERED:
                parts = [_summed(parts)]
                held = len(parts[0][0])
                if held > GATHERED // 2:
                    yield _count_batch(parts[0])
                    parts, held = [], 0
        if held:
            yield _count_batch(_summed(parts))
    return count


def _count_batch(part: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(part[0]), pa.array(part[1])], names=["key", "n"])


def _partial_counts(docs: DataFrame, kind: str) -> DataFrame:
    return docs.select("text").mapInArrow(_counts(kind), "key long, n long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x >= 0.5, right to about ten digits."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y ** 3) + 1 / (1260 * y ** 5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _reversed(keys: np.ndarray) -> np.ndarray:
    """The context of each run with its last byte first, so that contexts which end alike stand together."""
    out = np.zeros_like(keys)
    for back in range(1, DEPTH + 1):
        out = out << 8 | keys >> 8 * back & 255
    return out


def _choice(keys: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each run's byte before `bit`, behind a leading 1, and that bit."""
    byte = keys & 255
    return (1 << bit) | byte >> 8 - bit, byte >> 7 - bit & 1


@dataclass
class Level:
    """The contexts of one depth: a number of choice and context each, counts, and weights as natural logarithms."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray | None  # weights of the next longer contexts, multiplied; None at the full depth
    estimate: np.ndarray = field(init=False)
    weight: np.ndarray = field(init=False)

    def __post_init__(self):
        self.estimate = (_log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5) - _log_gamma(self.zeros + self.ones + 1.0) - np.log(np.pi))
        self.weight = self.estimate if self.below is None else np.logaddexp(self.estimate, self.below) - np.log(2)

    @classmethod
    def of(cls, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> Level:
        """Add up the rows of each node; `nodes` are sorted."""
        first = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])) if len(nodes) else np.zeros(0, np.int64)
        sums = [x if x is None or not len(x) else np.add.reduceat(x, first) for x in (zeros, ones, below)]
        return cls(nodes[first], *sums)

    def shorter(self) -> tuple[np.ndarray, ...]:
        """Rows for the contexts that are one byte shorter."""
        return self.nodes >> 8, self.zeros, self.ones, self.weight

    def mix(self, mixed: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chance of a 1 where no longer context is known, and what shorter contexts and this one pass on to longer ones."""
        one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        stop = 1.0 if self.below is None else np.exp(self.estimate - np.log(2) - self.weight)
        return mixed + rest * one, mixed + rest * stop * one, rest * (1 - stop)


def _levels(keys: np.ndarray, n: np.ndarray, bit: int) -> list[Level]:
    """The levels of contexts longer than SHORT for one binary choice, longest first."""
    choice, one = _choice(keys, bit)
    nodes = choice << 8 * DEPTH | _reversed(keys)
    order = np.argsort(nodes, kind="stable")
    levels = [Level.of(nodes[order], (n * (1 - one))[order], (n * one)[order], None)]
    while len(levels) < DEPTH - SHORT:
        levels.append(Level.of(*levels[-1].shorter()))
    return levels


@dataclass
class ShortContexts:
    """The top of the tree: per depth the nodes and chances, and at the last what longer contexts start from."""

    nodes: list[np.ndarray]
    chances: list[np.ndarray]
    mixed: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> ShortContexts:
        order = np.argsort(nodes)
        levels = [Level.of(nodes[order], zeros[order], ones[order], below[order])]
        while len(levels) <= SHORT:
            levels.append(Level.of(*levels[-1].shorter()))
        levels.reverse()
        mixed, rest, chances = np.zeros(len(levels[0].nodes)), np.ones(len(levels[0].nodes)), []
        for above, level in zip([None, *levels], levels):
            if above is not None:
                parent = np.searchsorted(above.nodes, level.nodes >> 8)
                mixed, rest = mixed[parent], rest[parent]
            chance, mixed, rest = level.mix(mixed, rest)
            chances.append(chance)
        return cls([x.nodes for x in levels], chances, mixed, rest)

    def code_lengths(self, wanted: np.ndarray, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each wanted run, by this top and the part of the tree that has `keys`."""
        total, context = np.zeros(len(wanted)), _reversed(wanted)
        for bit in range(8):
            choice, one = _choice(wanted, bit)
            node = choice << 8 * DEPTH | context
            chance, rows = np.full(len(wanted), 0.5), np.arange(len(wanted))
            longer = _levels(keys, n, bit)[::-1] if len(keys) else []
            mixed, rest, above = self.mixed, self.rest, self.nodes[-1]
            for depth in range(DEPTH + 1):
                if depth <= SHORT:
                    nodes, chances = self.nodes[depth], self.chances[depth]
                elif longer:
                    level = longer[depth - SHORT - 1]
                    parent = np.searchsorted(above, level.nodes >> 8)
                    chances, mixed, rest = level.mix(mixed[parent], rest[parent])
                    nodes = above = level.nodes
                else:
                    break
                asked = node[rows] >> 8 * (DEPTH - depth)
                at = np.searchsorted(nodes, asked).clip(max=max(0, len(nodes) - 1))
                hit = nodes[at] == asked if len(nodes) else np.zeros(len(rows), bool)
                rows, at = rows[hit], at[hit]
                chance[rows] = chances[at]
            total += np.log10(np.where(one == 1, chance, 1 - chance))
        return total


def _weigh_part(part: pa.Table) -> pa.Table:
    """All counts of one part of the tree, and what it adds to each context of SHORT bytes."""
    keys, n = _summed([(part["key"].to_numpy(), part["n"].to_numpy())])
    rows = [_levels(keys, n, bit)[-1].shorter() for bit in range(8)]
    top = Level.of(*[np.concatenate([r[i] for r in rows]) for i in range(4)])
    row = {"part": part["part"][0].as_py(), "keys": keys, "counts": n, "nodes": top.nodes, "zeros": top.zeros, "ones": top.ones, "below": top.below}
    return pa.table({k: pa.array([v]) for k, v in row.items()})


def _part(context, parts: int):
    """The part of the tree that has a context, of columns or arrays."""
    return context % (1 << 8 * (SHORT + 1)) % parts


def weigh(spark: SparkSession, training: DataFrame, parts: int) -> tuple[DataFrame, ShortContexts]:
    """The counts of `training` (text) as (part, keys, counts), one row for each part of the tree, and the top of the tree."""
    folder = new_work_path(spark, "contexts")
    counts = _partial_counts(training, "runs").select(_part(F.shiftright("key", 8), parts).alias("part"), "key", "n")
    counts.groupBy("part").applyInArrow(_weigh_part, "part long, keys array<long>, counts array<long>, nodes array<long>, "
                                        "zeros array<long>, ones array<long>, below array<double>").write.parquet(folder)
    stored = spark.read.parquet(folder)
    roots = stored.select(F.explode(F.arrays_zip("nodes", "zeros", "ones", "below")).alias("r")).select("r.*").groupBy("nodes").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas()
    return stored.select("part", "keys", "counts"), ShortContexts.of(*[roots[c].to_numpy(float if c == "below" else np.int64)
                                                                    for c in ("nodes", "zeros", "ones", "below")])


@dataclass
class KnownRuns:
    """Runs, sorted, and the log10 probabilities that the model gave them."""

    keys: np.ndarray
    values: np.ndarray

    def code_lengths(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys).clip(max=max(0, len(self.keys) - 1))
        if len(keys) and not (len(self.keys) and (self.keys[at] == keys).all()):
            raise ValueError("the texts came in other partitions than before; write them to files first")
        return self.values[at]


def _wanted_runs(parts: int):
    """The distinct runs of each chunk of texts, a row for each part of the tree that can tell their probability."""
    def rows(chunk: int, keys: np.ndarray) -> pa.RecordBatch:
        part = _part(keys >> 8, parts)
        keys = keys[np.argsort(part, kind="stable")]
        ends = np.cumsum(np.bincount(part, minlength=parts))
        some = np.flatnonzero(np.diff(ends, prepend=0))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends[some]]), pa.int32()), pa.array(keys))
        return pa.RecordBatch.from_arrays([pa.array(some, pa.int64()), pa.array(np.full(len(some), chunk), pa.int64()), lists],
                                          names=["part", "chunk", "keys"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in (part for whole in batches for part in blocks(whole)):
            chunks = batch.column("chunk").to_numpy()
            for chunk in np.unique(chunks):
                of = held.setdefault(int(chunk), [])
                of.append(np.unique(runs(batch.filter(pa.array(chunks == chunk)).column("text"))[0]))
                if sum(map(len, of[1:])) > 4 * GATHERED:
                    of[:] = [np.unique(np.concatenate(of))]
        for chunk, of in held.items():
            yield rows(chunk, np.unique(np.concatenate(of)))

    return find


def _run_scores(model: DataFrame, top: ShortContexts, chunks: DataFrame, parts: int) -> DataFrame:
    """(chunk, keys, scores): the distinct runs of each chunk of texts and their log10 probabilities."""
    short = chunks.sparkSession.sparkContext.broadcast(top)

    def look_up(wanted: pa.Table, counts: pa.Table) -> pa.Table:
        lists = wanted["keys"].combine_chunks()
        keys, back = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        known, n = (counts[c].combine_chunks().flatten().to_numpy() for c in ("keys", "counts"))
        found = short.value.code_lengths(keys, known, n)[back].astype(np.float32)
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        return pa.table({"chunk": wanted["chunk"], "keys": lists, "scores": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found))})

    wanted = chunks.select("chunk", "text").mapInArrow(_wanted_runs(parts), "part long, chunk long, keys array<long>")
    return wanted.groupBy("part").cogroup(model.groupBy("part")).applyInArrow(look_up, "chunk long, keys array<long>, scores array<float>")


class Memo:
    """Results for the runs met last at each place of a table, since a few runs make up most of a text."""

    def __init__(self, model: KnownRuns):
        self.model = model
        self.keys = np.full(1 << _MEMO_BITS, -1, dtype=np.int64)
        self.values = np.zeros(1 << _MEMO_BITS)

    def code_lengths(self, keys: np.ndarray) -> np.ndarray:
        at = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
        out = self.values[at]
        missed = np.flatnonzero(self.keys[at] != keys)
        if len(missed):
            new, back = np.unique(keys[missed], return_inverse=True)
            values = self.model.code_lengths(new)
            out[missed] = values[back]
            self.keys[at[missed]], self.values[at[missed]] = keys[missed], values[back]
        return out


def score_documents(spark: SparkSession, docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, n_known, train_tokens, base_score, score) of every row of `docs`.

    `training` has the texts to learn from; both have doc_id and text, other
    columns are ignored. `docs` must come from files or a checkpoint, since its
    partitions are read twice and must hold the same texts. score is the log10
    probability of the text's bytes with A-Z lowered, and of its end; an empty
    or null text has that of its end alone. base_score is that of its words,
    each followed by nothing, and one end mark, under word frequencies with one
    added to every count. n_known counts the tokens that the training texts
    hold. Repeated rows are scored alike.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(FEWEST, size // PART) | 1  # odd, so that all bytes of a context count
    model, top = weigh(spark, training, parts)
    words = cut_lineage(_partial_counts(training, "words").groupBy("key").agg(F.sum("n").alias("n")))
    texts = training.count()
    sums = words.agg(F.count("*").alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    tokens, kinds = sums["n"] + texts, sums["kinds"] + (texts > 0)
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toPandas().sort_values("key")
    known_keys, known_counts = frequent["key"].to_numpy(), frequent["n"].to_numpy()
    shared = spark.sparkContext.broadcast((known_keys, known_counts))
    unit = tokens + kinds + 1

    def run(texts: pa.Table, scored: pa.Table) -> pa.Table:
        """A row per text of a chunk, with its rare words for the join."""
        keys, counts = shared.value
        known_runs, scores = (scored[c].combine_chunks().flatten().to_numpy() for c in ("keys", "scores"))
        order = np.argsort(known_runs)
        memo = Memo(KnownRuns(known_runs[order], scores[order]))
        out = []
        for batch in (part for whole in texts.to_batches() for part in blocks(whole)):
            found, bounds = runs(batch.column("text"))
            sums = np.concatenate([[0.0], np.cumsum(memo.code_lengths(found))])
            words = find_words(batch.column("text"))
            hashes, n = words.hashes.view(np.int64), batch.num_rows
            at = np.searchsorted(keys, hashes).clip(max=max(0, len(keys) - 1))
            hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
            known = words.text_no[hit]
            base = np.bincount(known, np.log10((counts[at[hit]] + 1) / unit), n) if len(known) else np.zeros(n)
            rare, rare_no = hashes[~hit], words.text_no[~hit]
            out.append(pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds) - 1, pa.int64()), pa.array(np.diff(words.first) + 1, pa.int64()),
                 pa.array(np.bincount(known, minlength=n), pa.int64()), pa.array(base), pa.array(sums[bounds[1:]] - sums[bounds[:-1]]),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare_no, np.arange(n + 1)), pa.int32()), pa.array(rare))],
                names=["doc_id", "n_bytes", "n_tokens", "n_known", "base_score", "score", "rare"]))
        return pa.Table.from_batches(out)

    # A partition of the texts is a chunk, or several if it is large.
    shares = 1 + size // (CHUNK * max(1, docs.rdd.getNumPartitions()))
    chunk = F.spark_partition_id().cast("long") * shares + F.pmod(F.xxhash64("doc_id", "text"), F.lit(shares))
    chunks = docs.select("doc_id", "text", chunk.alias("chunk"))
    scored = cut_lineage(chunks.groupBy("chunk").cogroup(_run_scores(model, top, chunks, parts).groupBy("chunk")).applyInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, n_known long, base_score double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row")
            .agg(F.count("n").alias("more_known"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(unit))).alias("more")))
    end = float(np.log10((texts + 1) / unit))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("doc_id", "n_bytes", "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("more", F.lit(0.0)) + end).alias("base_score"), "score"))


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of every row of `documents`; one document in seven, chosen by its doc_id, is held out of the training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = score_documents(spark, docs, docs.where(~held_out(7, 2)))
    return found.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                        "score", (-F.col("score") / float(np.log10(2)) / F.nullif("n_bytes", F.lit(0))).alias("bits_per_byte"))
