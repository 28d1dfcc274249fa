"""SQL jobs over registered tables: parameters, bounds, catalog, steps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from parley.operators import sql as S
from parley.session import new_work_path
from parley.sources.tables import register_tables

SERVICE_TABLES = ["inbound_messages", "exchanges", "chats_history", "routes", "embedding_cache",
                  "article_feed", "page_fetches", "processed_articles", "doc_files",
                  "chunk_index", "rag_questions"]

PRIORITY_TOTALS = ("SELECT o_orderpriority, count(*) AS n, sum(o_totalprice) AS total "
                   "FROM orders WHERE o_orderstatus = ? AND o_orderdate >= ? "
                   "GROUP BY o_orderpriority")
SEGMENT_CUSTOMERS = ("SELECT n.n_name, count(*) AS n_customers FROM customer c "
                     "JOIN nation n ON c.c_nationkey = n.n_nationkey "
                     "WHERE c.c_mktsegment = :segment AND c.c_acctbal > :min_balance "
                     "GROUP BY n.n_name")
TOP_BALANCES = ("SELECT c_custkey, c_name, c_acctbal FROM customer "
                "ORDER BY c_acctbal DESC NULLS LAST, c_custkey")
DAILY_EXCHANGES = ("SELECT CAST(created_at AS DATE) AS day, count(*) AS n FROM exchanges "
                   "GROUP BY 1")


def sql_positional(spark: SparkSession, base: str, status: str = "F",
                   since: dt.datetime = dt.datetime(1995, 1, 1)) -> DataFrame:
    """Order counts and totals per priority, with bound positional parameters."""
    register_tables(spark, base, ["orders"])
    return S.run_positional(spark, PRIORITY_TOTALS, [status, since])


def sql_named(spark: SparkSession, base: str, segment: str = "BUILDING",
              min_balance: float = 0) -> DataFrame:
    """Matching customers per nation, with bound named parameters."""
    register_tables(spark, base, ["customer", "nation"])
    return S.run_named(spark, SEGMENT_CUSTOMERS, {"segment": segment, "min_balance": min_balance})


def bounded_select(spark: SparkSession, base: str, n: int = S.DEFAULT_ROW_LIMIT) -> DataFrame:
    """The customers with the largest balances, at most ``n`` rows."""
    register_tables(spark, base, ["customer"])
    return S.bounded_select(spark, TOP_BALANCES, n)


def describe_tables(spark: SparkSession, base: str) -> DataFrame:
    """Columns and types of the chat service's tables as their files hold them."""
    register_tables(spark, base, SERVICE_TABLES, declared=False)
    return S.describe_tables(spark, SERVICE_TABLES)


def table_context(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Definition and sample rows of each of the chat service's tables, as a model that writes SQL sees them."""
    register_tables(spark, base, SERVICE_TABLES, declared=False)
    return S.table_context(spark, SERVICE_TABLES, n)


def sql_step(spark: SparkSession, base: str, transform=lambda d: d) -> DataFrame:
    """The ``daily_exchanges`` step: run, transform, write, log metadata."""
    register_tables(spark, base, ["exchanges"])
    out = new_work_path(spark, "step-daily_exchanges")
    log = new_work_path(spark, "step-runs")
    return S.sql_step(spark, "daily_exchanges", DAILY_EXCHANGES, out, log, transform)


# Reference SQL (DuckDB): the same statements with their values written in.
PRIORITY_TOTALS_SQL = PRIORITY_TOTALS.replace(
    "o_orderstatus = ?", "o_orderstatus = 'F'").replace(
    "o_orderdate >= ?", "o_orderdate >= TIMESTAMP '1995-01-01 00:00:00'")
SEGMENT_CUSTOMERS_SQL = SEGMENT_CUSTOMERS.replace(":segment", "'BUILDING'").replace(
    ":min_balance", "0")
TOP_BALANCES_SQL = TOP_BALANCES + " LIMIT 10"
DAILY_EXCHANGES_SQL = DAILY_EXCHANGES

# The catalog description, from DuckDB's information schema with its type
# names spelled as Spark's SQL type names.
SERVICE_COLUMNS_SQL = """
SELECT table_name, ordinal_position::INTEGER AS ordinal, column_name,
       CASE data_type
         WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
         WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
         WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
         WHEN 'FLOAT[]' THEN 'array<float>' WHEN 'VARCHAR[]' THEN 'array<string>'
         WHEN 'STRUCT("role" VARCHAR, "content" VARCHAR)[]'
           THEN 'array<struct<role:string,content:string>>'
         ELSE data_type END AS data_type
FROM information_schema.columns
WHERE table_name IN ('inbound_messages', 'exchanges', 'chats_history', 'routes',
                     'embedding_cache', 'article_feed', 'page_fetches', 'processed_articles',
                     'doc_files', 'chunk_index', 'rag_questions')
"""
