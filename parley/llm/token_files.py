"""Document lengths in flat files of token ids that have no index.

A file is nothing but token ids of one width, with an end-of-document id behind
each document. Files are searched in blocks, all at the same time; a running
maximum and a running count over the blocks of a file then tell each block
where its first document began and which number it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.session import cut_lineage


#: Tokens searched at once.
BLOCK_TOKENS = 4_000_000


def open_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri) if uri.startswith("file:") else uri)


def _finder(end_id: int, dtype: str, block_tokens: int):
    width = np.dtype(dtype).itemsize

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_uri(row["path"])
                start, total = row["block"] * block_tokens, row["length"] // width
                with system.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(min(block_tokens, total - start) * width, start * width), dtype=dtype)
                ends = np.flatnonzero(tokens == end_id) + start + 1
                if start + len(tokens) == total and tokens[-1] != end_id:
                    ends = np.append(ends, total + 1)  # as if the last document ended behind the file
                yield pa.RecordBatch.from_arrays([pa.array([row["path"]]), pa.array([row["block"]], pa.int64()),
                                                  pa.array([ends], pa.list_(pa.int64()))], names=["path", "block", "ends"])
    return find


def document_lengths(spark: SparkSession, folder: str, end_id: int, dtype: str = "uint16",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """(path, document, start, n_tokens) of every document in the *.bin files of `folder`.

    document counts from 0 in each file, start is the place of its first token,
    and n_tokens leaves out the end-of-document id. A document of no tokens
    counts; one that the file breaks off before its end id does too. Empty
    files have no documents.
    """
    width = np.dtype(dtype).itemsize
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).select("path", "length")
             .where(F.col("length") >= width))
    last = F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    found = cut_lineage(blocks.repartition("path", "block").mapInArrow(
        _finder(end_id, dtype, block_tokens), "path string, block long, ends array<long>").where("size(ends) > 0"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = found.select("path", "block", F.size("ends").alias("n"), F.element_at("ends", -1).alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("begin"))
    each = found.join(begins, ["path", "block"]).select("path", "ends", "before", "begin", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("begin")).otherwise(F.element_at("ends", F.greatest("i", F.lit(1))))
    return each.select("path", (F.col("before") + F.col("i")).alias("document"), start.alias("start"),
                       (F.col("end") - start - 1).alias("n_tokens"))
