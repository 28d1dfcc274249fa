"""Audit how far the sources of a corpus diverge in the words they use.

Counting works on pointers: each task marks where the words of a slice of text
begin in its Arrow buffer and sorts these pointers by the words they point to,
with a multikey quicksort that takes eight bytes of each word at a time and
goes on only inside runs that are still equal. An equal run is a term of a
source; its length is the term's count, and the documents that change within it
give the document frequency. Only these sums leave the task.

All figures are whole numbers, so results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.flat_text import LETTERS, blocks, flat_bytes, lowered
from parley.session import cut_lineage, new_work_path

#: Bytes of text whose word pointers are sorted at once; a longer text makes a slice of its own.
SLICE_BYTES = 16_000_000
#: Documents of its language in which a term must occur.
LEAST_DOCUMENTS = 10
#: Rates are in parts of this number, each count raised by SMOOTHING.
SCALE = 1_000_000_000
SMOOTHING = 2
#: Terms reported for each source.
TOP_TERMS = 10
#: Counts of terms that one task compares between sources, about.
PART_ROWS = 200_000

COUNTS = "lang string, source string, term string, n long, docs long"
PAIRS = "lang string, source string, item string, value long"


def _pieces(data: np.ndarray, start: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The next eight bytes of each word as one number that sorts alike; words with fewer `left` end in zeros."""
    piece = np.zeros(len(start), dtype=np.uint64)
    for i in range(8):
        inside = left > i
        byte = data[np.where(inside, start + i, 0)].astype(np.uint64) * inside
        piece = (piece << np.uint64(8)) | byte
    return piece


def sort_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order word pointers by group and word, and mark where each run of equal ones begins.

    Pointers of one run keep their order.
    """
    order = np.arange(len(start))
    head = np.zeros(len(start), dtype=bool)
    head[:1] = True
    todo, at = np.arange(len(start)), 0  # places whose run isn't settled; bytes of each word compared so far
    run = group
    while len(todo):
        words = order[todo]
        piece = _pieces(data, start[words] + at, end[words] - start[words] - at)
        by = np.lexsort((piece, run))
        words, piece, run = words[by], piece[by], run[by]
        order[todo] = words
        new = np.ones(len(todo), dtype=bool)
        new[1:] = (piece[1:] != piece[:-1]) | (run[1:] != run[:-1])
        head[todo] |= new
        at += 8
        run = np.cumsum(new)
        # Runs of several words go on while one of them has bytes left; words that have ended come first then.
        longer = np.bincount(run, weights=end[words] - start[words] > at) > 0
        open_runs = (longer & (np.bincount(run) > 1))[run]
        todo, run = todo[open_runs], run[open_runs]
    return order, head


def _count(part: pa.RecordBatch) -> pa.RecordBatch:
    """Term counts and document frequencies of each language and source in one slice."""
    data, bounds = flat_bytes(part.column("text"))
    data = lowered(data)
    inside = np.concatenate([[False], LETTERS[data], [False]])
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # words never run on into the next text
    begins[edges], ends[edges - 1] = inside[edges + 1], inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    doc = np.searchsorted(bounds, start, side="right") - 1
    keys = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"])
    names = {}
    group = np.array([names.setdefault((k["lang"], k["source"]), len(names)) for k in keys.to_pylist()], dtype=np.int64)
    order, head = sort_words(data, start, end, group[doc])
    first = np.flatnonzero(head)
    doc = doc[order]
    fresh = head.copy()
    fresh[1:] |= doc[1:] != doc[:-1]
    n = np.diff(np.append(first, len(order)))
    docs = np.add.reduceat(fresh, first, dtype=np.int64) if len(first) else n
    a, b = start[order[first]], end[order[first]]
    stops = np.concatenate([[0], np.cumsum(b - a)])
    text = data[np.repeat(a - stops[:-1], b - a) + np.arange(stops[-1])]
    terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(text)).cast(pa.string())
    of = group[doc[first]]
    lang, source = (pa.array([k[i] for k in names], pa.string()).take(pa.array(of)) for i in (0, 1))
    return pa.record_batch({"lang": lang, "source": source, "term": terms, "n": pa.array(n, pa.int64()), "docs": pa.array(docs, pa.int64())})


def term_counts(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term in each source of `docs` (text, lang, source).

    Terms are runs of ASCII letters and all characters beyond ASCII, with A-Z
    lowered. Nulls count as empty; repeated rows count as often as they occur.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text", slice_bytes):
                yield _count(part)

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return (texts.mapInArrow(run, COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _rate(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)) of three columns; null without terms."""
    whole = f"CAST({SCALE} AS DECIMAL(10, 0)) * (CAST({n} AS DECIMAL(20, 0)) + {SMOOTHING})"
    return F.expr(f"1 + {whole} DIV NULLIF(CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20, 0)), 0)")


def kept_terms(counts: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """`counts` of the terms in at least `least` documents of their language, with lang_n, the term's count in it."""
    of_term = Window.partitionBy("lang", "term")
    return (counts.withColumn("lang_docs", F.sum("docs").over(of_term)).withColumn("lang_n", F.sum("n").over(of_term))
            .where(F.col("lang_docs") >= least).select("lang", "source", "term", "n", "lang_n"))


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Differences between all sources of a language, summed over the terms of one part.

    `terms` has the rate of each term in the sources that use it, `sources` the rate of a term that a source lacks.
    """
    names = sources.column("source").combine_chunks()
    lacking = sources.column("lacking").to_numpy()
    total = np.zeros((len(names), len(names)), dtype=np.int64)
    if len(terms):
        term = terms.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        by = np.argsort(term, kind="stable")
        term, rate = term[by], terms.column("rate").to_numpy()[by]
        source = pc.index_in(terms.column("source").combine_chunks(), names).to_numpy()[by]
        block = max(1, PART_ROWS * 8 // len(names))
        for first in range(0, int(term[-1]) + 1, block):
            a, b = np.searchsorted(term, [first, first + block])
            rates = np.tile(lacking.astype(np.int64), (int(term[b - 1]) + 1 - first, 1))
            rates[term[a:b] - first, source[a:b]] = rate[a:b]
            for i in range(len(names)):
                p = rates[:, i:i + 1]
                total[i] += ((p - rates) ** 2 // (p + rates)).sum(axis=0)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(sources.column("lang")[0], len(a))
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": pa.array(total[a, b])})


def divergence(spark: SparkSession, docs: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language in `docs` (text, lang, source).

    Part `pair` ranks the other sources of the language by how much their use
    of its terms differs; part `term` ranks the ten terms that a source uses
    most beyond the language's own rate. With p and q the two rates in parts of
    a thousand million, a term differs by floor((p - q)^2 / (p + q)). Ties go
    to the smaller item. A source without terms is compared like any other; in
    a language without frequent terms, all differences are 0.
    """
    kept = new_work_path(spark, "terms")
    kept_terms(term_counts(docs)).write.parquet(kept)
    terms = spark.read.parquet(kept)
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"), F.count("*").alias("rows"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = cut_lineage(groups.join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                         .fillna(0, ["total", "lang_total", "terms", "rows"])
                         .withColumn("none", F.lit(0)).withColumn("lacking", _rate("none", "total", "terms"))
                         .withColumn("parts", (1 + F.floor(F.col("rows") / part_rows)).cast("int")))
    rated = terms.join(groups, ["lang", "source"]).withColumn("rate", _rate("n", "total", "terms"))

    part = F.pmod(F.xxhash64("term"), "parts").cast("int").alias("part")
    everywhere = groups.select("lang", "source", "lacking", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = (rated.select("lang", part, "source", "term", "rate").groupBy("lang", "part")
             .cogroup(everywhere.groupBy("lang", "part")).applyInArrow(_compare, PAIRS)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(order))

    usual = rated.withColumn("usual", _rate("lang_n", "lang_total", "terms")).where("rate > usual")
    top = (usual.withColumn("value", F.expr("(rate - usual) * (rate - usual) DIV (rate + usual)"))
           .select("lang", "source", F.col("term").alias("item"), "value")
           .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(top.withColumn("part", F.lit("term")).select(columns))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the sources of `documents` diverge, as divergence()."""
    return divergence(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
