"""Usage figures of the chat service and fetch health, as aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.text import bare_sender, utc_date
from parley.operators.sessions import sessionize
from parley.plans.conversations import first_deliveries
from parley.sources.tables import read_table

SESSION_GAP = "30 minutes"  # session windows that touch merge: exactly 30 minutes continues
SESSION_GAP_SECONDS = 30 * 60


def daily_usage(spark: SparkSession, base: str) -> DataFrame:
    """Exchanges, distinct senders, unanswered count and mean reply length per day."""
    ex = read_table(spark, base, "exchanges").where(F.col("created_at").isNotNull())
    return (ex.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_exchanges"),
                 F.count_distinct("sender").alias("n_senders"),
                 F.count(F.when(F.col("response").isNull(), 1)).alias("n_unanswered"),
                 F.avg(F.length("response")).alias("avg_response_chars")))


def model_input_daily(spark: SparkSession, base: str) -> DataFrame:
    """Text sent to the model per day: calls, their messages, repeated history, and the largest input of a call.

    Each exchange is a call that repeats all earlier answered turns of its
    sender. Only sizes are summed: first per sender and day, then within each
    day, so no history is listed and a busy sender's days are shared out.
    """
    calls = read_table(spark, base, "exchanges").where("sender is not null").select(
        "sender", "created_at", "id", F.to_date("created_at").alias("day"), F.coalesce(F.length("message"), F.lit(0)).alias("size"),
        F.when(F.col("response").isNull(), 0).otherwise(F.coalesce(F.length("message"), F.lit(0)) + F.length("response")).alias("adds"))

    def earlier(window):
        return F.coalesce(F.sum("adds").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    days = calls.groupBy("sender", "day").agg(F.sum("adds").alias("adds")).select(
        "sender", "day", earlier(Window.partitionBy("sender").orderBy("day")).alias("before"))
    within = earlier(Window.partitionBy("sender", "day").orderBy("created_at", "id"))
    sized = calls.withColumn("within", within).join(days, ["sender", "day"]).withColumn(
        "history", F.col("before") + F.col("within"))
    return sized.groupBy("day").agg(F.count("*").alias("n_calls"), F.sum("size").alias("message_chars"),
                                    F.sum("history").alias("history_chars"), F.max(F.col("history") + F.col("size")).alias("largest_input"))


def approx_daily_senders(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Deliveries per UTC day (exact) and distinct senders (HyperLogLog++)."""
    msgs = read_table(spark, base, "inbound_messages")
    return (msgs.groupBy(utc_date("received_at").alias("day"))
            .agg(F.approx_count_distinct(bare_sender("from_addr"), rsd).alias("senders"),
                 F.count(F.lit(1)).alias("deliveries")))


def response_length_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000
                              ) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of reply length per day."""
    ex = read_table(spark, base, "exchanges").where(F.col("created_at").isNotNull())
    lengths = F.length("response")
    q = F.percentile_approx(lengths, [0.5, 0.9, 0.99], accuracy)
    agg = (ex.groupBy(F.to_date("created_at").alias("day"))
           .agg(F.count("response").alias("n"), q.alias("q")))
    return agg.select("day", "n", *[F.col("q")[i].cast("int").alias(name)
                                    for i, name in enumerate(["p50", "p90", "p99"])])


def message_sessions(spark: SparkSession, base: str, gap_seconds: int = SESSION_GAP_SECONDS
                     ) -> DataFrame:
    """Sessions of each sender's de-duplicated messages, split by silences
    longer than the gap (see ``parley.operators.sessions`` for how a very
    active sender is spread over many tasks)."""
    msgs = first_deliveries(spark, base, ["delivery_id", "message_sid", "received_at",
                                          "from_addr"]) \
        .withColumn("sender", bare_sender("from_addr")).where(F.col("sender").isNotNull())
    return sessionize(msgs, "sender", "received_at", gap_seconds) \
        .withColumnRenamed("n_events", "n_messages")


def url_host(url) -> "F.Column":
    """Lower-cased host: text after the first ``://`` up to ``/``, ``?``, ``#`` or ``:``."""
    u = F.col(url) if isinstance(url, str) else url
    return F.when(F.instr(u, "://") > 0,
                  F.lower(F.regexp_extract(u, r"(?s)^.*?://([^/?#:]*)", 1)))


def fetch_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fetch outcomes per host: count and last time seen."""
    pf = read_table(spark, base, "page_fetches")
    outcome = (F.when(F.col("status").isNull(), F.lit("no_response"))
               .when(F.col("status") == 200, F.lit("ok"))
               .otherwise(F.concat(F.lit("http_"), F.col("status").cast("string"))))
    return (pf.groupBy(url_host("url").alias("host"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n"), F.max("fetched_at").alias("last_seen")))


# Reference SQL (DuckDB, tables registered as views under their names).
DAILY_USAGE_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS n_exchanges,
       count(DISTINCT sender) AS n_senders,
       count(*) FILTER (WHERE response IS NULL) AS n_unanswered,
       avg(length(response)) AS avg_response_chars
FROM exchanges WHERE created_at IS NOT NULL GROUP BY 1
"""
SENDER_SESSIONS_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message_sid ORDER BY received_at, delivery_id) AS rn
    FROM inbound_messages WHERE message_sid IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT *, 1 FROM inbound_messages WHERE message_sid IS NULL),
msgs AS (
  SELECT string_split(from_addr, 'whatsapp:')[-1] AS sender, received_at, delivery_id
  FROM firsts WHERE from_addr IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                   OR received_at - lag(received_at) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS starts
  FROM msgs WINDOW w AS (PARTITION BY sender ORDER BY received_at, delivery_id)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY sender ORDER BY received_at, delivery_id
                              ROWS UNBOUNDED PRECEDING) AS session_no FROM marked)
SELECT sender, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS n_messages
FROM numbered GROUP BY sender, session_no
"""
FETCH_OUTCOMES_SQL = """
SELECT CASE WHEN strpos(url, '://') > 0
            THEN lower(regexp_extract(url, '^.*?://([^/?#:]*)', 1)) END AS host,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status = 200 THEN 'ok'
            ELSE 'http_' || status::VARCHAR END AS outcome,
       count(*) AS n, max(fetched_at) AS last_seen
FROM page_fetches GROUP BY 1, 2
"""
# Nearest-rank percentiles (the element at rank ceil(p * n)).  The
# approximate summary returns exactly these while a day has fewer lengths
# than its accuracy; beyond that it stays within the stated rank error.
RESPONSE_LENGTH_PERCENTILES_SQL = """
WITH r AS (
  SELECT CAST(created_at AS DATE) AS day,
         list_sort(list(length(response)) FILTER (WHERE response IS NOT NULL)) AS l
  FROM exchanges WHERE created_at IS NOT NULL GROUP BY 1)
SELECT day, len(l) AS n,
       CASE WHEN len(l) > 0 THEN l[greatest(1, ceil(0.5 * len(l))::INTEGER)] END::INTEGER AS p50,
       CASE WHEN len(l) > 0 THEN l[greatest(1, ceil(0.9 * len(l))::INTEGER)] END::INTEGER AS p90,
       CASE WHEN len(l) > 0 THEN l[greatest(1, ceil(0.99 * len(l))::INTEGER)] END::INTEGER AS p99
FROM r
"""

DAILY_MODEL_INPUT_SQL = """
WITH calls AS (
  SELECT created_at::DATE AS day, coalesce(length(message), 0) AS size,
         coalesce(sum(CASE WHEN response IS NULL THEN 0 ELSE coalesce(length(message), 0) + length(response) END)
                  OVER (PARTITION BY sender ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS history
  FROM exchanges WHERE sender IS NOT NULL)
SELECT day, count(*) AS n_calls, sum(size)::BIGINT AS message_chars, sum(history)::BIGINT AS history_chars,
       max(history + size)::BIGINT AS largest_input
FROM calls GROUP BY day
"""
