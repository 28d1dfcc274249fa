"""Language of whole texts, word by word, with shorter and shorter pieces for unseen words.

A word that some language's word list holds is scored by its log frequency in
each language. Any other word is scored by its character 4-grams; if none is
known, by its 3-grams, then pairs, then single characters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.flat_text import blocks, where_texts
from parley.llm.folds import held_out

UNDETERMINED = "und"
#: Most documents that word and n-gram frequencies are learned from: per language, and of all languages together.
MAX_ROWS, MAX_ALL_ROWS = 3_000, 60_000
LONGEST = 4

#: A letter, then letters with their combining marks and joiners, which many scripts write within words.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}\u200C\u200D]*")
_UNSEEN = 0.5
_SAMPLE_BITS = 30


def words_of(text: str | None) -> list[str]:
    """The runs of letters and their marks of a text, lowered."""
    return _WORD.findall(text.lower()) if text else []


def pieces(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its edges marked by spaces; single characters without the edges."""
    marked = f" {word} " if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies by language of words (length 0) and of n-grams (their length).

    Only languages in which a word or n-gram was seen have an entry for it; in
    all others it has the frequency of unseen ones.
    """

    def __init__(self, counts: pd.DataFrame):
        """`counts` has lang, length, piece and n, with each piece once per language and length."""
        languages, column = np.unique(counts["lang"].to_numpy(object), return_inverse=True)
        self.languages: list[str] = languages.tolist()
        #: For each length, the row of each word or n-gram.
        self.rows: list[dict[str, int]] = []
        #: For each length, the log frequency of an unseen one by language.
        self.unseen: list[np.ndarray] = []
        lengths, seen, row = counts["length"].to_numpy(), counts["n"].to_numpy(float), np.zeros(len(counts), dtype=np.int64)
        for length in range(LONGEST + 1):
            here = np.flatnonzero(lengths == length)
            numbers, names = pd.factorize(counts["piece"].to_numpy(object)[here])
            start = sum(map(len, self.rows))
            row[here] = numbers + start
            self.rows.append({piece: start + i for i, piece in enumerate(names)})
            sums = np.bincount(column[here], seen[here], len(languages)) + _UNSEEN * max(1, len(names))
            self.unseen.append(np.log(_UNSEEN / sums))
        order = np.argsort(row, kind="stable")
        #: Entries of row i are those from first[i] to first[i + 1]: a language, and what is added to its unseen frequency.
        self.first = np.searchsorted(row[order], np.arange(sum(map(len, self.rows)) + 1))
        self.column, self.more = column[order].astype(np.int32), np.log1p(seen[order] / _UNSEEN)

    def _known_pieces(self, word: str) -> tuple[int, list[int]]:
        """Length and rows of an unseen word's longest n-grams of which any is known."""
        for length in range(LONGEST, 0, -1):
            rows = self.rows[length]
            if found := [rows[x] for x in pieces(word, length) if x in rows]:
                return length, found
        return 0, []

    def _total(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the weighted rows add to each language."""
        start, sizes = self.first[rows], self.first[rows + 1] - self.first[rows]
        at = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.column[at], self.more[at] * np.repeat(weights, sizes), len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its share of the probability; `und` and 0 for a text without letters.

        Of equally likely languages the first in code-point order is taken.
        """
        words = words_of(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        known, rows, weights, by_length = self.rows[0], [], [], [0] * (LONGEST + 1)
        for word, n in Counter(words).items():
            row = known.get(word)
            if row is not None:
                rows.append(row)
                weights.append(n)
                by_length[0] += n
                continue
            length, found = self._known_pieces(word)
            if found:
                rows += found
                weights += [n / len(found)] * len(found)
                by_length[length] += n
        total = self._total(np.array(rows, dtype=np.int64), np.array(weights, dtype=float))
        total += sum(n * unseen for n, unseen in zip(by_length, self.unseen) if n)
        share = np.exp(total - total.max())
        best = int(share.argmax())
        return self.languages[best], float(share[best] / share.sum())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words[lang].update(words_of(text))
    for lang, found in words.items():
        counts = [(0, found)]
        for length in range(1, LONGEST + 1):
            grams: Counter = Counter()
            for word, n in found.items():
                for piece in pieces(word, length):
                    grams[piece] += n
            counts.append((length, grams))
        for length, found_of_length in counts:
            n = len(found_of_length)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array([length] * n, pa.int32()),
                 pa.array(list(found_of_length), pa.string()), pa.array(list(found_of_length.values()), pa.int64())],
                names=["lang", "length", "piece", "n"])


def train(spark: SparkSession, docs: DataFrame, max_rows: int = MAX_ROWS, max_all_rows: int = MAX_ALL_ROWS) -> LanguageModel:
    """Learn every word and n-gram in the texts of `docs` (doc_id, text, lang) whose lang isn't null.

    Of a language with more than about `max_rows` documents, or its even part
    of `max_all_rows`, those with the smallest hash of their doc_id are taken,
    so a rerun takes the same ones. Repeated rows count each.
    """
    docs = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = docs.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel(pd.DataFrame({"lang": [], "length": [], "piece": [], "n": []}))
    most = min(max_rows, max(1, max_all_rows // len(sizes)))
    shares = spark.createDataFrame([(r["lang"], int(min(1.0, most / r["count"]) * (1 << _SAMPLE_BITS))) for r in sizes],
                                   "lang string, below long")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << _SAMPLE_BITS)) < F.col("below")
    counts = (docs.join(F.broadcast(shares), "lang").where(drawn).select("lang", "text")
              .mapInArrow(_count, "lang string, length int, piece string, n long")
              .groupBy("lang", "length", "piece").agg(F.sum("n").alias("n")))
    return LanguageModel(counts.toArrow().to_pandas())  # as Arrow in any session: rows would take many times the memory


def predict(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of `docs`, from the whole text."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row of `documents`.

    One document in three, chosen by its doc_id, is held out of the training.
    Null texts and texts without a letter are `und` with score 0. Repeated rows
    are each returned, and each learned from.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = predict(spark, docs, train(spark, docs.where(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def with_known_language(spark: SparkSession, docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of `docs` whose language can be told; texts without words, or torn between languages, go.

    Without any labelled row there is no language to tell, and all texts with words stay.
    """
    model = spark.sparkContext.broadcast(train(spark, docs))

    def told(texts: pa.Array) -> np.ndarray:
        if not model.value.languages:
            return np.array([bool(words_of(text.as_py())) for text in texts], dtype=bool)
        return np.array([model.value.predict(text.as_py())[1] >= least for text in texts], dtype=bool)

    return where_texts(docs, told)
