"""Read the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parley.schemas import TABLES
from parley.session import bound_batches


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base``; declared tables use their schema.

    Their texts can be long, so rows go to Python in batches of bounded size.
    """
    bound_batches(spark)
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(base, name))


def register_tables(spark: SparkSession, base: str, names, declared: bool = True) -> list[str]:
    """Register each table as a temporary view under its own name.

    With ``declared=False`` the views have the types found in the files, not
    the declared schema.
    """
    for name in names:
        table = read_table(spark, base, name) if declared else spark.read.parquet(table_path(base, name))
        table.createOrReplaceTempView(name)
    return list(names)
