"""Sampled subword segmentations of texts, with lossless decoding.

A text's segmentations form a lattice over its characters whose edges are the
pieces of a SentencePiece vocabulary. One forward pass sums the weight of all
paths to each position; walking back from the end and choosing each piece in
proportion to its share then draws a whole segmentation. The draws are a
function of the row's key, so a rerun gives the same pieces.

Texts are cut into words where no piece of the vocabulary can run across, so a
lattice is built once per distinct word of a block, and both passes go over all
words of the block together.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.flat_text import blocks, mix64, powers

_SPACE = "▁"
_BYTE = 0xF0000  # stands for the first byte value where a character has no piece
_FACTOR = 0x9E3779B97F4A7C15
_FILTER_BITS = 20


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)


def _hashes(points: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` code points."""
    out = np.zeros(len(points) - length + 1, dtype=np.uint64)
    for j, factor in enumerate(powers(_FACTOR, length + 1)[1:]):
        out += points[j:len(points) - length + 1 + j] * factor
    return mix64(out)


class Vocabulary:
    """Pieces by id and their weights.

    A piece weighs the inverse of its place in the order of scores, to the
    power `alpha`: frequencies of pieces fall off about so, and the order is all
    that a merge-based vocabulary tells. A larger alpha samples less variety.
    """

    def __init__(self, model_file: str, alpha: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        order = np.argsort([-model.get_score(i) for i in ids], kind="stable")
        self.weight = np.empty(len(order))
        self.weight[order] = (np.arange(len(order)) + 2.0) ** -alpha
        self.ids: dict[str, int] = {}
        self.data: list[bytes] = [b""] * len(order)
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.ids[chr(_BYTE + int(piece[3:5], 16))] = i
                self.data[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.data[i] = piece.replace(_SPACE, " ").encode()
        self.longest = max(map(len, self.ids))
        hashes = np.array([_hashes(_code_points(x), len(x))[0] for x in self.ids])
        order = np.argsort(hashes)
        self._hash, self._id = hashes[order], np.array(list(self.ids.values()), dtype=np.int32)[order]
        self._maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.alone = {x for x in self.ids if len(x) == 1 and ord(x) < _BYTE} - {_SPACE} | {" "}

        pairs = {pair for x in self.ids for pair in zip(x.replace(_SPACE, " "), x.replace(_SPACE, " ")[1:])}
        kinds = {x: i for i, x in enumerate(sorted({x for pair in pairs for x in pair}), 1)}
        self._kind = np.zeros(0x110000, dtype=np.uint16)  # number of each character that stands beside another in a piece
        self._kind[[ord(x) for x in kinds]] = list(kinds.values())
        self._joined = np.zeros((len(kinds) + 1, len(kinds) + 1), dtype=bool)
        for a, b in pairs:
            self._joined[kinds[a], kinds[b]] = True

    def words(self, text: str) -> list[str]:
        """The text, cut between characters that are neighbours in no piece."""
        kinds = self._kind[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        cuts = (np.flatnonzero(~self._joined[kinds[:-1], kinds[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def units(self, word: str) -> str:
        """The word with a mark for each space, and for each byte of characters that have no piece."""
        if not self.alone.issuperset(word):
            word = "".join(x if x in self.alone else "".join(chr(_BYTE + b) for b in x.encode()) for x in word)
        return word.replace(" ", _SPACE)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashed strings are pieces, and their ids."""
        rows = np.flatnonzero(self._maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.searchsorted(self._hash, hashes[rows]).clip(max=len(self._hash) - 1)
        right = self._hash[at] == hashes[rows]
        return rows[right], self._id[at[right]]

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded."""
        return b"".join([self.data[i] for i in ids])[1:].decode()


def forward(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lattices of all words: nodes are the positions in them, edges the pieces that end there.

    Returns each word's first and last node, and for every node the running
    shares of its edges by length of the piece, and the pieces' ids.
    """
    units = [vocabulary.units(word) for word in words]
    sizes = np.fromiter(map(len, units), np.int64, len(units))
    last = np.cumsum(sizes + 1) - 1
    first = last - sizes
    points = _code_points("\0".join(["", *units]))  # node n is the position after code point n
    nodes, longest = len(points), int(min(vocabulary.longest, sizes.max()))
    ids = np.full((nodes, longest), -1, dtype=np.int32)
    shares = np.zeros((nodes, longest), dtype=np.float32)
    total = np.concatenate([[np.uint64(0)], np.cumsum(points * powers(_FACTOR, nodes + 1)[1:], dtype=np.uint64)])
    undo = powers(pow(_FACTOR, -1, 1 << 64), nodes + 1)
    place = np.arange(nodes) - np.repeat(first, sizes + 1)
    for length in range(1, longest + 1):
        end = np.flatnonzero(place >= length)
        start = end - length + 1
        rows, found = vocabulary.find(mix64((total[end + 1] - total[start]) * undo[start]))
        ids[end[rows], length - 1] = found
        shares[end[rows], length - 1] = vocabulary.weight[found]
    sums = np.zeros(nodes)
    sums[first] = 1.0
    by_size = np.argsort(-sizes, kind="stable")
    reach = np.searchsorted(-sizes[by_size], -np.arange(1, sizes.max() + 1), side="right")
    steps = np.arange(1, longest + 1)
    for j, words_so_long in enumerate(reach, 1):
        node = first[by_size[:words_so_long]] + j
        wide = min(j, longest)
        upto = np.cumsum(shares[node, :wide] * sums[node[:, None] - steps[:wide]], axis=1)
        sums[node] = upto[:, -1]
        shares[node, :wide] = upto / upto[:, -1:]
        low = node[upto[:, -1] < 1e-150]  # only the ratios of nearby sums matter
        if len(low):
            near = low[:, None] - np.arange(min(longest, j + 1))
            sums[near] *= 1e150
    return first, last, shares, ids


def sample(vocabulary: Vocabulary, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's begin; `keys` (uint64) seeds each text's draws."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)  # each new word gets the next number
    found, bounds = [], [0]
    for text in texts:
        if text:
            found += [numbers[word] for word in vocabulary.words(" " + text)]
        bounds.append(len(found))
    bounds = np.array(bounds)
    if not found:
        return np.zeros(0, np.int32), bounds
    first, last, shares, ids = forward(vocabulary, list(numbers))
    kinds = np.array(found)
    start, at = first[kinds], last[kinds]
    words = np.arange(len(kinds))
    place = words - np.repeat(bounds[:-1], np.diff(bounds))
    seeds = mix64(np.repeat(keys, np.diff(bounds)) + place.astype(np.uint64) * np.uint64(_FACTOR))
    drawn, lengths = [], np.zeros(len(kinds), dtype=np.int64)
    while len(words):
        chance = (mix64(seeds[words] + np.uint64(len(drawn))) >> np.uint64(11)) * 2.0 ** -53
        length = (shares[at] > chance[:, None]).argmax(axis=1)
        drawn.append((words, ids[at, length]))
        lengths[words] += 1
        at = at - length - 1
        more = at > start[words]
        words, at = words[more], at[more]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(ends[-1], dtype=np.int32)
    for step, (words, pieces) in enumerate(drawn):  # drawn from the back of each word
        out[ends[words + 1] - 1 - step] = pieces
    return out, ends[bounds]


def encode(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, seed: int = 0) -> DataFrame:
    """(doc_id, ids, n_ids, lossless) of every row of `docs` (doc_id, text).

    ids is a sampled segmentation of the text and lossless says whether it
    decodes to the text. Texts with the same doc_id and seed are segmented
    alike; rows without doc_id share one seed. A null or empty text has no ids.
    Other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in blocks(whole)):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            keys = batch.column("doc_id").fill_null(0).to_numpy().view(np.uint64)
            ids, bounds = sample(shared.value, texts, mix64(keys + np.uint64(seed << 32)))
            same = [shared.value.decode(ids[a:b].tolist()) == text for text, a, b in zip(texts, bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                 pa.array(np.diff(bounds), pa.int64()), pa.array(same)], names=["doc_id", "ids", "n_ids", "lossless"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, ids array<int>, n_ids long, lossless boolean"))


def default_vocabulary() -> Vocabulary:
    """The 32,000 byte-fallback pieces in the folder that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def sampled_segmentations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(doc_id, ids, n_ids, lossless) of every row of `documents`."""
    return encode(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
