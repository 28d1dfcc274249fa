"""SQL steps: parameterized queries, bounded read-only selects, catalog
descriptions for model context, and named steps with run metadata."""

from __future__ import annotations

import re
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.session import cut_lineage

DEFAULT_ROW_LIMIT = 10  # rows a bounded select returns unless asked for more

_WRITE_WORDS = re.compile(
    r"\b(insert|update|delete|merge|drop|create|alter|truncate|grant|revoke|"
    r"refresh|cache|uncache|msck|analyze)\b", re.IGNORECASE)


def run_positional(spark: SparkSession, query: str, params: list) -> DataFrame:
    """Run ``query`` with ``?`` markers bound, in order, to ``params`` as values."""
    return spark.sql(query, args=list(params))


def run_named(spark: SparkSession, query: str, params: dict) -> DataFrame:
    """Run ``query`` with ``:name`` markers bound to ``params`` as values."""
    return spark.sql(query, args=dict(params))


def _strip_comments_and_strings(sql: str) -> str:
    sql = re.sub(r"--[^\n]*", " ", sql)
    sql = re.sub(r"/\*.*?\*/", " ", sql, flags=re.S)
    return re.sub(r"'(?:[^']|'')*'|\"(?:[^\"]|\"\")*\"|`[^`]*`", "''", sql)


def check_read_only(query: str) -> str:
    """Return the single query text, or raise for anything else.

    Accepts one statement that starts with SELECT, WITH, VALUES or a
    parenthesis and holds no data-changing keyword outside literals.  This
    stops accidents; it is not a security boundary, so generated SQL should
    also run with read-only access to the data.
    """
    text = query.strip().rstrip(";").strip()
    bare = _strip_comments_and_strings(text)
    if ";" in bare:
        raise ValueError("only a single statement is allowed")
    head = bare.lstrip("( \n\t").split(None, 1)
    if not head or head[0].lower() not in ("select", "with", "values", "from", "table"):
        raise ValueError("only read-only queries are allowed")
    found = _WRITE_WORDS.search(bare)
    if found:
        raise ValueError(f"statement keyword {found.group(0)!r} is not allowed in a query")
    return text


def bounded_select(spark: SparkSession, query: str, n: int = DEFAULT_ROW_LIMIT,
                   params=None) -> DataFrame:
    """Run a checked read-only query and keep its first ``n`` rows, in order.

    The query runs as a subquery, so its own ORDER BY decides which rows
    are first; ``limit`` turns into a top-n in the plan.
    """
    text = check_read_only(query)
    wrapped = f"SELECT * FROM ({text}) AS bounded_query"
    try:
        df = spark.sql(wrapped, args=params) if params else spark.sql(wrapped)
    except Exception as exc:
        raise ValueError(f"not a single read-only query: {exc}") from exc
    return df.limit(int(n))


def describe_tables(spark: SparkSession, tables: list[str] | None = None) -> DataFrame:
    """``(table_name, ordinal, column_name, data_type)`` of registered tables.

    Only catalog metadata is read; ``data_type`` is the SQL form of the
    Spark type, such as ``array<struct<role:string,content:string>>``.
    """
    names = tables if tables is not None else sorted(
        t.name for t in spark.catalog.listTables() if t.isTemporary or t.namespace)
    rows = []
    for name in names:
        for i, field in enumerate(spark.table(name).schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString()))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("ordinal", T.IntegerType()),
                           T.StructField("column_name", T.StringType()),
                           T.StructField("data_type", T.StringType())])
    return spark.createDataFrame(rows, schema)


def table_context(spark: SparkSession, tables: list[str], n: int = 3, longest: int = 200) -> DataFrame:
    """``(table_name, definition, samples)`` of registered tables, for a model that writes SQL.

    samples holds up to ``n`` rows as JSON with every column.  Texts are cut to
    ``longest`` characters and arrays to 3 items, since a prompt holds all
    tables; ``limit`` keeps the read bounded whatever the table size.
    """
    out = None
    for name in tables:
        table = spark.table(name)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)
        short = [F.left(f.name, F.lit(longest)).alias(f.name) if isinstance(f.dataType, T.StringType)
                 else F.slice(f.name, 1, 3).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name) for f in table.schema.fields]
        rows = table.limit(int(n)).agg(F.collect_list(F.to_json(F.struct(*short), {"ignoreNullFields": "false"})).alias("samples"))
        rows = rows.select(F.lit(name).alias("table_name"), F.lit(f"CREATE TABLE {name} ({columns})").alias("definition"), "samples")
        out = rows if out is None else out.unionByName(rows)
    return out


def run_statements(spark: SparkSession, statements: list[str], n: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """``(sql, rows, error)``: the first ``n`` rows of each read-only statement, as JSON texts, or why it failed.

    All statements that Spark accepts run as one job.  Should one of them fail
    while it runs, each runs by itself, so that the others keep their rows.
    """
    schema = "sql string, rows array<string>, error string"
    accepted, failed = [], []
    for text in statements:
        try:
            rows = bounded_select(spark, text, n).agg(F.collect_list(F.to_json(F.struct("*"))).alias("rows"))
            accepted.append((text, rows.select(F.lit(text).alias("sql"), "rows", F.lit(None).cast("string").alias("error"))))
        except Exception as exc:  # a bad statement is reported, not raised
            failed.append((text, None, f"{type(exc).__name__}: {exc}"))
    try:
        found = [cut_lineage(reduce(DataFrame.unionByName, [rows for _, rows in accepted]))] if accepted else []
    except Exception:
        found = []
        for text, rows in accepted:
            try:
                found.append(cut_lineage(rows))
            except Exception as exc:  # as above
                failed.append((text, None, f"{type(exc).__name__}: {exc}"))
    return reduce(DataFrame.unionByName, found, spark.createDataFrame(failed, schema))


RUN_LOG = T.StructType([T.StructField("step", T.StringType()),
                        T.StructField("row_count", T.LongType()),
                        T.StructField("columns", T.ArrayType(T.StringType())),
                        T.StructField("finished_at", T.TimestampType())])


def sql_step(spark: SparkSession, name: str, query: str, output_path: str, run_log_path: str,
             transform: Callable[[DataFrame], DataFrame] = lambda d: d, params=None) -> DataFrame:
    """Run a named SQL step, transform, write the result and log its metadata.

    ``output_path`` must not exist yet (nothing is overwritten).  The row
    count is observed while the result is written (one pass), then
    one metadata row (step, row count, column names) is appended to the run
    table.  Returns the written result, read back.
    """
    from pyspark.sql import Observation
    df = transform(spark.sql(query, args=params) if params else spark.sql(query))
    obs = Observation(f"step-{name}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
        .parquet(output_path)
    count = int(obs.get["rows"])
    meta = spark.createDataFrame([(name, count, list(df.columns))],
                                 T.StructType(RUN_LOG.fields[:3]))
    meta.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(run_log_path)
    return spark.read.parquet(output_path)
