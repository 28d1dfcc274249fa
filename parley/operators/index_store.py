"""Save and reload a vector index with its encoder name and dimension.

The index rows are Parquet; a small JSON side file records the encoder and
the vector dimension, so a reader can refuse an index built by another
encoder.  Its name starts with ``_`` so that Parquet readers skip it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

META_FILE = "_index_meta.json"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark._jsc.hadoopConfiguration()).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def save_index(index: DataFrame, path: str, encoder: str, dim: int) -> str:
    """Write the index rows, then the side file.

    The dimension is checked while writing, so every row is made (and encoded)
    only once; a wrong one fails the write, and without its side file the
    index can't be loaded.
    """
    wrong = F.raise_error(F.lit(f"index holds vectors whose dimension is not {dim}"))
    checked = F.when(F.size("embedding") != dim, wrong).otherwise(F.col("embedding"))
    index.withColumn("embedding", checked).write.mode("errorifexists").parquet(path)
    _write_text(index.sparkSession, f"{path}/{META_FILE}",
                json.dumps({"encoder": encoder, "dim": dim}))
    return path


def load_index(spark: SparkSession, path: str, encoder: str | None = None) -> DataFrame:
    """Read a saved index; refuse it when ``encoder`` differs from its own."""
    meta = json.loads(_read_text(spark, f"{path}/{META_FILE}"))
    if encoder is not None and meta["encoder"] != encoder:
        raise ValueError(f"index was built with {meta['encoder']!r}, not {encoder!r}")
    return spark.read.parquet(path)
