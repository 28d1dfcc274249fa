"""Group spelling variants of a corpus's words with a bit-sliced position index.

The index holds a bitset over the vocabulary for every position and letter: the
words with that letter there. A search reads a word letter by letter and
carries three such sets at once: words equal so far, words with one other
letter so far, and words that lack one of the letters so far, for which later
positions are shifted by one. Every step is a few bitwise operations on 64
words at a time.

Two words that differ by one letter share their first or their last half, so
the vocabulary is dealt out by these halves, and each part is indexed and
searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.session import cut_lineage

#: Letters that words consist of, and the fewest letters and occurrences of a word.
LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times more often than a word its common form occurs.
FORM_RATIO = 10
#: Of this share of all occurrences, one in so many, a letter is left out.
SLIP = 31
#: Rows of one index, about; halves shared by more words than LARGE_HALF are spread over several indexes.
INDEX_ROWS = 2_000
LARGE_HALF = 20_000
#: Bytes of each set that a search carries for all words looked for at once.
SET_BYTES = 1 << 21

NEAR = "word string, other string, n long"


def corpus_words(docs: DataFrame, slip: int = SLIP) -> DataFrame:
    """(word, n): words of `docs` (doc_id, text) of at least 7 letters that occur at least twice.

    A-Z are lowered, other letters stay as they are. In one occurrence of
    `slip`, told by a checksum of doc_id and word, a letter is missing: slips
    of the pen, of which the common form is known. Null texts have no words,
    and repeated rows count as often as they occur.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0)))
    lowered = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), run.alias("run"))
    runs = runs.withColumn("run", F.coalesce(lowered, "run"))
    runs = runs.withColumn("sum", F.crc32(F.concat_ws(":", "doc_id", "run")))
    at = F.col("sum") % F.length("run")
    short = F.concat(F.substr("run", F.lit(1), at.cast("int")), F.substr("run", (at + 2).cast("int")))
    words = runs.select(F.when(F.col("sum") % slip == 0, short).otherwise(F.col("run")).alias("word"))
    return (words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def _halves(word: Column) -> Column:
    """The halves by which a word can be found, cut as the longer word of a pair is, and whether it is that one."""
    own = F.length(word)
    cuts = []
    for size, asks in ((own, True), (own + 1, False)):
        half = F.floor(size / 2).cast("int")
        for last, part in ((False, F.left(word, half)), (True, F.right(word, size - half))):
            cuts.append(F.struct(size.alias("size"), F.lit(last).alias("last"), F.lit(asks).alias("asks"),
                                 F.xxhash64(size, F.lit(last), part).alias("half")))
    return F.array(*cuts)


def _one_error(codes: np.ndarray, asks: np.ndarray, held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row that asks, row held) of words one letter apart; the held word isn't the longer one.

    codes has a row of letters for each word, filled up with zeros, of which the last is always one.
    """
    letters, places = np.unique(codes, return_inverse=True)
    codes = places.reshape(codes.shape)
    of_letter = np.arange(len(letters))[:, None]
    padded = np.zeros((-len(held)) % 64, dtype=codes.dtype) - 1
    everything = np.packbits(np.concatenate([np.ones(len(held), bool), padded == 0]), bitorder="little").view(np.uint64)
    wanted = np.flatnonzero(asks)
    block = max(1, SET_BYTES // (8 * len(everything)))
    for first in range(0, len(wanted), block):
        rows = wanted[first:first + block]
        equal = np.repeat(everything[None], len(rows), axis=0)
        other = np.zeros_like(equal)
        lacking = np.zeros_like(equal)
        before = np.zeros((len(letters), len(everything)), dtype=np.uint64)
        for at in range(codes.shape[1]):
            here = np.packbits(np.concatenate([codes[held, at], padded]) == of_letter, axis=1, bitorder="little").view(np.uint64)
            letter = codes[rows, at]
            same = here[letter]
            lacking &= before[letter]
            lacking |= equal
            other &= same
            other |= equal & ~same
            equal &= same
            before = here
        found = (other | lacking) & ~equal
        row, piece = np.nonzero(found)
        hit, bit = np.nonzero(np.unpackbits(found[row, piece][:, None].view(np.uint8), axis=1, bitorder="little"))
        yield rows[row[hit]], held[piece[hit] * 64 + bit]


def _search(part: pa.Table) -> pa.Table:
    """All pairs of words of one part that differ by one letter, both ways, as NEAR.

    Other halves in the same part may bring up a pair as well, so a pair counts
    only under the half that it shares first.
    """
    words = np.array(part.column("word").to_pylist(), dtype=object)
    size, last, half, n, asks, held = (part.column(c).to_numpy() for c in ("size", "last", "half", "n", "asks", "held"))
    bits = np.frexp(size)[1]
    out = []
    for band in np.unique(bits):  # words of about one length
        rows = np.flatnonzero(bits == band)
        if len(rows) < 2 or not asks[rows].any():
            continue
        width = int(size[rows].max()) + 1
        codes = np.array(words[rows].tolist(), dtype=f"U{width}").view(np.uint32).reshape(len(rows), width)
        for a, b in _one_error(codes, asks[rows], np.flatnonzero(held[rows])):
            differs = (codes[a] != codes[b]).argmax(axis=1)
            a, b = rows[a], rows[b]
            keep = (half[a] == half[b]) & (size[a] == size[b]) & (last[a] == last[b]) & (last[a] == (differs < size[a] // 2))
            a, b = a[keep], b[keep]
            shorter = np.array([len(words[j]) < len(words[i]) for i, j in zip(a, b)], dtype=bool)
            out += [(a, b), (b[shorter], a[shorter])]
    a, b = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in out)]) for i in (0, 1))
    return pa.table({"word": pa.array(words[a], pa.string()), "other": pa.array(words[b], pa.string()), "n": pa.array(n[b], pa.int64())})


def near_words(words: DataFrame, n_words: int, index_rows: int = INDEX_ROWS, large: int = LARGE_HALF) -> DataFrame:
    """(word, other, n): every pair of `words` (word, n) one inserted, deleted or replaced letter apart, both ways.

    `words` has each word once, `n_words` of them; n is that of the other word.
    """
    rows = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("h")).select("word", "n", "h.*")
    many = rows.groupBy("half").agg(F.count("*").alias("rows")).where(F.col("rows") > large)
    shards = F.coalesce(F.ceil(F.col("rows") / large), F.lit(1)).cast("int")
    # The words of a large half are held by one of its shards each, and looked for in all of them.
    rows = (rows.join(many, "half", "left").withColumn("shards", shards).drop("rows")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
            .withColumn("held", F.pmod(F.xxhash64("word"), "shards") == F.col("shard")).where("asks or held"))
    parts = 1 + 4 * n_words // index_rows
    return (rows.withColumn("part", F.pmod(F.xxhash64("half", "shard"), F.lit(parts)))
            .select("part", "word", "n", "size", "last", "half", "asks", "held")
            .groupBy("part").applyInArrow(_search, NEAR))


def with_forms(words: DataFrame) -> DataFrame:
    """`words` (word, n) as (word, form, root, n, n_near, form_n).

    n_near counts the word's near words. form is the most frequent of them
    (ties: the first by code points) if it occurs at least ten times as often,
    and form_n its count; else both are null. root is where the forms lead in
    the end, the word itself without a form. An empty table gives an empty one.
    """
    words = cut_lineage(words)
    n_words, most = words.agg(F.count("*"), F.max("n")).first()
    near = near_words(words, n_words).groupBy(F.col("word").alias("of")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "other")).alias("best"))
    common = -F.col("best.less") >= FORM_RATIO * F.col("n")
    formed = cut_lineage(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ten times as frequent as the one before; every round doubles the steps made.
    for _ in range(ceil(log2(1 + log10(most or 1)))):
        steps = steps.alias("a").join(steps.alias("b"), F.col("a.root") == F.col("b.word"), "left").select(
            "a.word", F.coalesce("b.root", "a.root").alias("root"))
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_word_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of `documents` with their near words and common forms, as with_forms()."""
    return with_forms(corpus_words(spark.read.parquet(f"{sf_dir}/documents.parquet")))
