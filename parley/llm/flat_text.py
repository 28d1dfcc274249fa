"""Vectorised word access to a column of texts.

An Arrow text column is one run of UTF-8 bytes. The functions here find and
hash its words with numpy over that run, so a task never loops over words in
Python. Words are maximal runs of bytes other than ASCII white space
(0x20, 0x09 to 0x0D), with A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that are taken apart at once; a longer text makes a block of its own.
BLOCK_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


#: Bytes of words made of letters only; every byte of a character beyond ASCII counts as one.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


@dataclass
class Words:
    """Words of several texts: 64-bit hash and text number of each, and where each text's words begin."""

    hashes: np.ndarray
    text_no: np.ndarray
    first: np.ndarray  # one more than there are texts
    start: np.ndarray  # of each word, in bytes
    end: np.ndarray
    totals: np.ndarray  # running sums of which a difference gives the hash of any span

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the first `length` bytes of all words that have so many, and their text numbers."""
        long = np.flatnonzero(self.end - self.start >= length)
        start = self.start[long]
        return _span_hash(self.totals, start, start + length), self.text_no[long]


def _span_hash(totals: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix64((totals[end] - totals[start]) * powers(_INVERSE, len(totals))[start])


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base & (1 << 64) - 1, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def blocks(batch: pa.RecordBatch, column: str | int = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that the texts of each part have about `size` bytes."""
    if not batch.num_rows:
        return
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(length, dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        yield batch.slice(int(a), int(b - a))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (null counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lowered."""
    return _LOWER[data]


def find_words(texts: pa.Array, of: np.ndarray = ~_SPACE) -> Words:
    """Hash every word of every text; `of` marks the byte values that words consist of."""
    data, bounds = flat_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = of[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < n)]  # words never run on into the next text
    begins[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(_BASE, n), out=total[1:])
    first = np.searchsorted(start, bounds)
    text_no = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    return Words(_span_hash(total, start, end), text_no, first, start, end, total)


def where_texts(docs: DataFrame, test: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of `docs` whose text passes `test`, with all their columns whatever their names."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole, text)):
            yield batch.filter(pa.array(test(batch.column(text)), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
