"""Relational databases over JDBC: write a table, read it back in parallel.

Connection settings come from configuration (a dict the caller loads from
its own settings or secrets store), never from a column.  Reads split the key
range into ``num_partitions`` slices so that executors read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                mode: str = "errorifexists", batch_size: int = 1000) -> None:
    """Write ``df`` to ``table`` through the JDBC connection (a new table by default)."""
    (df.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties)))


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest key, read with one small pushed-down query."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties)).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table_parallel(spark: SparkSession, url: str, table: str, key: str,
                        properties: dict[str, str], num_partitions: int = 8) -> DataFrame:
    """Read ``table`` in ``num_partitions`` key ranges that cover every key.

    Spark's JDBC reader makes the first and last ranges open-ended, so rows
    outside the sampled bounds are still read.
    """
    lo, hi = key_bounds(spark, url, table, key, properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=dict(properties))


def roundtrip(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str],
              num_partitions: int = 8) -> DataFrame:
    """Write ``df`` and read it back in parallel key ranges."""
    write_table(df, url, table, properties)
    back = read_table_parallel(df.sparkSession, url, table, key, properties, num_partitions)
    return back.select(*[F.col(c) for c in df.columns])
