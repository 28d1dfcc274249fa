"""Toxicity of whole texts by a factorization machine over hashed terms.

A term is a word or the beginning of a word, hashed to one of 2**18 numbers.
Besides a weight, every term has a short vector; the product of two terms'
vectors weighs their meeting in one text, so an insult beside the name of a
group can count for more than both alone. The model is fitted on at most
`max_rows` labelled documents, on the terms that tell the labels apart by a
likelihood ratio test, among all texts or among those with a term that does so,
and then scores every document in bulk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.flat_text import LETTERS, blocks, find_words, where_texts
from parley.llm.folds import held_out

TERM_BITS = 18
#: Lengths in bytes of the beginnings of words that are terms too, for insults with endings.
PREFIXES = (4, 5, 6)
FACTORS = 4
#: Labelled documents that the model is fitted on at most.
MAX_ROWS = 20_000
THRESHOLD = 0.5
#: Likelihood ratio from which a term is used: about one term in 15,000 without any bearing passes by chance.
MIN_RATIO = 16.0

_SAMPLE_BITS = 30
#: Pairs of terms that a task counts at once, about.
_PAIRS = 4_000_000
#: Pairs are counted for 2 ** _SPAN_BITS terms in one place.
_SPAN_BITS = 12


@dataclass
class FactorizationMachine:
    """Bias, a weight per term and a vector per term."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray  # terms x FACTORS

    def scores(self, terms: np.ndarray, text_no: np.ndarray, texts: int) -> np.ndarray:
        """Probability of each text, given its distinct terms."""
        total = self.bias + np.bincount(text_no, self.weight[terms], texts)
        for column in self.factor.T:
            value = column[terms]
            total += (np.bincount(text_no, value, texts) ** 2 - np.bincount(text_no, value ** 2, texts)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def terms_of(texts: pa.Array, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, only those marked in `used` if given, and the number of the text for each."""
    words = find_words(texts, LETTERS)
    keys = []
    for hashes, text_no in ((words.hashes, words.text_no), *(words.prefixes(n) for n in PREFIXES)):
        terms = (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        if used is not None:
            here = used[terms]
            terms, text_no = terms[here], text_no[here]
        keys.append(text_no << TERM_BITS | terms)
    both = np.unique(np.concatenate(keys))
    return both & (1 << TERM_BITS) - 1, both >> TERM_BITS


def _log_likelihood(hits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Of `hits` in `rows` at their own rate."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.nan_to_num(hits * np.log(hits / rows)) + np.nan_to_num((rows - hits) * np.log(1 - hits / rows))


def telling_terms(rows: np.ndarray, toxic: np.ndarray, all_rows: int | np.ndarray, all_toxic: int | np.ndarray,
                  least: float = MIN_RATIO) -> np.ndarray:
    """Which terms, in `rows` texts and `toxic` toxic ones each, occur at clearly different rates by label."""
    ratio = 2 * (_log_likelihood(toxic, rows) + _log_likelihood(all_toxic - toxic, all_rows - rows)
                 - _log_likelihood(np.float64(all_toxic), np.float64(all_rows)))
    return ratio >= least


def fit(rows: list[np.ndarray], toxic: np.ndarray, steps: int = 2000, batch: int = 128, step: float = 0.1,
        shrink: float = 1e-4) -> FactorizationMachine:
    """Fit by AdaGrad on logistic loss.

    `rows` holds each text's terms. With only one label there is nothing to
    tell apart; then no text is called toxic.
    """
    size = 1 << TERM_BITS
    rng = np.random.default_rng(11)
    weight, factor = np.zeros(size), rng.normal(0, 0.01, (size, FACTORS))
    model = FactorizationMachine(-1.0, weight, factor)
    if not len(rows) or toxic.min() == toxic.max():
        factor[:] = 0
        return model
    seen_w, seen_f, seen_b = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(-(-steps * batch // max(len(rows), batch))):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            terms = np.concatenate([rows[i] for i in part])
            no = np.repeat(np.arange(len(part)), [len(rows[i]) for i in part])
            used, slot = np.unique(terms, return_inverse=True)
            w, f = weight[used], factor[used]
            sums = np.stack([np.bincount(no, f[slot, k], len(part)) for k in range(FACTORS)], axis=1)
            squares = np.bincount(no, (f[slot] ** 2).sum(axis=1), len(part))
            raw = model.bias + np.bincount(no, w[slot], len(part)) + ((sums ** 2).sum(axis=1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[part]) / len(part)
            grad = np.bincount(slot, error[no], len(used)) + shrink * w
            seen_w[used] += grad ** 2
            weight[used] = w - step * grad / np.sqrt(seen_w[used])
            pull = error[no]
            for k in range(FACTORS):
                grad = np.bincount(slot, pull * (sums[no, k] - f[slot, k]), len(used)) + shrink * f[:, k]
                seen_f[used, k] += grad ** 2
                factor[used, k] = f[:, k] - step / 10 * grad / np.sqrt(seen_f[used, k])
            seen_b += error.sum() ** 2
            model.bias -= step * error.sum() / np.sqrt(seen_b)
    factor[weight == 0] = 0
    return model


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and toxic texts with each term; term -1 stands for all texts."""
    size = 1 << TERM_BITS
    rows, toxic = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    for batch in (part for whole in batches for part in blocks(whole)):
        terms, text_no = terms_of(batch.column("text"))
        marks = batch.column("toxic").to_numpy()
        for term, mark in ((terms, marks[text_no]), (np.full(len(marks), size), marks)):
            rows += np.bincount(term, minlength=size + 1)
            toxic += np.bincount(term[mark == 1], minlength=size + 1)
    seen = np.flatnonzero(rows)
    yield pa.RecordBatch.from_arrays([pa.array(np.where(seen == size, -1, seen)), pa.array(rows[seen]), pa.array(toxic[seen])],
                                     names=["term", "rows", "toxic"])


def _least_rows(rows: np.ndarray, toxic: np.ndarray, least: float) -> np.ndarray:
    """In how many of `rows` texts, `toxic` of them toxic, a term must occur to tell them apart at best; more than `rows` if none can."""
    low, high = np.zeros_like(rows), rows + 1
    while (high - low > 1).any():
        middle = (low + high) // 2
        bad, good = np.minimum(middle, toxic), np.minimum(middle, rows - toxic)
        enough = telling_terms(bad, bad, rows, toxic, least) | telling_terms(good, 0 * good, rows, toxic, least)
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    return high


def _telling_beside(rows: DataFrame, counts: pd.DataFrame, telling: np.ndarray) -> np.ndarray:
    """Further terms of `counts` (term, rows, toxic) that tell the labels apart among the texts with one of the `telling` ones.

    Pairs too rare to pass whatever their labels are not counted. As each chosen term is one more chance to pass by accident, the ratio asked for rises with their number.
    """
    size = 1 << TERM_BITS
    all_rows, all_toxic, need = (np.zeros(size, np.int64) for _ in range(3))
    all_rows[counts["term"]], all_toxic[counts["term"]] = counts["rows"], counts["toxic"]
    chosen = counts["term"].to_numpy()[telling]
    least = MIN_RATIO + 2 * float(np.log(len(chosen)))
    need[chosen] = _least_rows(all_rows[chosen], all_toxic[chosen], least)
    others = np.where(need > 0, 0, all_rows)
    need[need > all_rows] = 0
    names = np.flatnonzero(need)
    if not len(names):
        return names
    often = others >= need[names].min()
    span = 1 << _SPAN_BITS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text with chosen terms and each span of terms: the chosen ones, and the text's terms in the span."""
        for batch in (part for whole in batches for part in blocks(whole)):
            terms, text_no = terms_of(batch.column("text"))
            left = need[terms] > 0
            bounds = np.searchsorted(text_no[left], np.arange(batch.num_rows + 1))
            right = often[terms] & (np.diff(bounds) > 0)[text_no]
            keys, first = np.unique(text_no[right] << TERM_BITS - _SPAN_BITS | terms[right] >> _SPAN_BITS, return_index=True)
            rows = pa.array(keys >> TERM_BITS - _SPAN_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys & (size >> _SPAN_BITS) - 1), batch.column("toxic").take(rows),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms[left], pa.int32())).take(rows),
                 pa.ListArray.from_arrays(pa.array(np.append(first, right.sum()), pa.int32()), pa.array(terms[right], pa.int32()))],
                names=["span", "toxic", "chosen", "terms"])

    def tell(texts: pa.Table) -> pa.Table:
        """The terms of one span that pass beside a chosen one."""
        chosen, terms = texts["chosen"].combine_chunks(), texts["terms"].combine_chunks()
        sizes, row = terms.value_lengths().to_numpy(), np.repeat(np.arange(len(texts)), chosen.value_lengths().to_numpy())
        first, marks = np.cumsum(sizes) - sizes, texts["toxic"].to_numpy()
        slot, terms = np.searchsorted(names, chosen.flatten().to_numpy()), terms.flatten().to_numpy().astype(np.int64)
        rows, toxic = (np.zeros(len(names) * span, np.int64) for _ in range(2))
        for here in np.split(np.arange(len(row)), np.flatnonzero(np.diff(np.cumsum(sizes[row]) // _PAIRS)) + 1):
            n = sizes[row[here]]
            at = np.arange(n.sum()) + np.repeat(first[row[here]] - np.cumsum(n) + n, n)
            pairs = np.repeat(slot[here], n) * span + terms[at] % span
            rows += np.bincount(pairs, minlength=len(rows))
            toxic += np.bincount(pairs[np.repeat(marks[row[here]], n) == 1], minlength=len(rows))
        seen = np.flatnonzero(rows)
        beside = names[seen // span]
        telling = telling_terms(rows[seen], toxic[seen], all_rows[beside], all_toxic[beside], least)
        return pa.table({"term": pa.array(np.unique(seen[telling] % span) + texts["span"][0].as_py() * span, pa.int64())})

    dealt = rows.mapInArrow(deal, "span long, toxic int, chosen array<int>, terms array<int>")
    return dealt.groupBy("span").applyInArrow(tell, "term long").toPandas()["term"].to_numpy(np.int64)


def _fit_rows(rows: pd.DataFrame) -> pd.DataFrame:
    terms, toxic = [np.asarray(x, dtype=np.int64) for x in rows["terms"]], rows["toxic"].to_numpy(float)
    order = sorted(range(len(terms)), key=lambda i: (toxic[i], terms[i].tobytes()))  # rows arrive in any order
    model = fit([terms[i] for i in order], toxic[order])
    used = np.flatnonzero(model.weight)
    return pd.DataFrame({"bias": [model.bias], "term": [used.astype(np.int32).tobytes()],
                         "weight": [model.weight[used].tobytes()], "factor": [model.factor[used].tobytes()]})


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> FactorizationMachine:
    """Fit on the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks 0 or 1.

    Of more than about `max_rows` labels, those with the smallest hash of their
    doc_id are taken, so a rerun takes the same ones.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_rows / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << _SAMPLE_BITS)) < int(share * (1 << _SAMPLE_BITS))
    sample = F.broadcast(labels.where(drawn))  # about max_rows pairs of numbers
    rows = docs.select("doc_id", "text").join(sample, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    counts = (rows.mapInArrow(_count_terms, "term long, rows long, toxic long").groupBy("term")
              .agg(F.sum("rows").alias("rows"), F.sum("toxic").alias("toxic")).toPandas())  # a row per possible term at most
    every, counts = counts[counts["term"] < 0].sum(), counts[counts["term"] >= 0]
    used = np.zeros(1 << TERM_BITS, dtype=bool)
    telling = telling_terms(counts["rows"].to_numpy(), counts["toxic"].to_numpy(), every["rows"], every["toxic"])
    used[counts["term"].to_numpy()[telling]] = True
    if telling.any():
        used[_telling_beside(rows, counts, telling)] = True

    def term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            terms, text_no = terms_of(batch.column("text"), used)
            bounds = np.searchsorted(text_no, np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), lists], names=["toxic", "terms"])

    rows = rows.mapInArrow(term_rows, "toxic int, terms array<int>")
    fitted = (rows.groupBy()
              .applyInPandas(_fit_rows, "bias double, term binary, weight binary, factor binary").first())
    if fitted is None:
        return fit([], np.zeros(0))
    weight, factor = np.zeros(1 << TERM_BITS), np.zeros((1 << TERM_BITS, FACTORS))
    used = np.frombuffer(fitted["term"], np.int32)
    weight[used] = np.frombuffer(fitted["weight"])
    factor[used] = np.frombuffer(fitted["factor"]).reshape(-1, FACTORS)
    return FactorizationMachine(fitted["bias"], weight, factor)


def score(spark: SparkSession, docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """(doc_id, toxicity) of every row of `docs`, from the whole text; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = shared.value.weight != 0
        for batch in (part for whole in batches for part in blocks(whole)):
            scores = shared.value.scores(*terms_of(batch.column("text"), used), batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "toxicity"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, toxicity double")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of `documents`.

    One document in five, chosen by its doc_id, is held out of the training.
    Null and empty texts get the score of a text without terms.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(5, 0))
    scored = score(spark, docs, train(docs, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of `docs` whose text isn't toxic, by a model fitted on all labels of the corpus in `sf_dir`."""
    model = spark.sparkContext.broadcast(train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))

    def clean(texts: pa.Array) -> np.ndarray:
        terms = terms_of(texts, model.value.weight != 0)
        return model.value.scores(*terms, len(texts)) < THRESHOLD

    return where_texts(docs, clean)
