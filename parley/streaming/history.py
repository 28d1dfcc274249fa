"""Keep each sender's conversation history as messages stream in.

What is known of a sender is a row of a table that every micro-batch adds its
changes to; it never expires.  A sender's first state is its stored history.
Within a micro-batch a sender's deliveries are handled in delivery order, each
getting a model reply that sees the history so far.  Once the stream has caught
up, one new snapshot of the history table is made from the states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.text import bare_sender, utc_wall_time
from parley.operators import history as H
from parley.operators.models import Conversation, ModelFactory
from parley.plans.conversations import REQUIRED_FIELDS, SYSTEM_PROMPT
from parley.schemas import HISTORY, TABLES
from parley.session import new_work_path
from parley.sources.tables import read_table, table_path
from parley.streaming.common import (BatchState, ChangedRows, read_batch_outputs, read_stream,
                                     run_until_caught_up, write_batch_output)

STATE = T.StructType([T.StructField("sender", T.StringType()),
                      T.StructField("n_turns", T.IntegerType()),
                      T.StructField("user_messages", T.ArrayType(T.StringType())),
                      T.StructField("updated_at", T.TimestampType()),
                      T.StructField("history", HISTORY)])
REPLY = T.StructType([T.StructField("sender", T.StringType()),
                      T.StructField("delivery_id", T.LongType()),
                      T.StructField("body", T.StringType()),
                      T.StructField("received_at", T.TimestampType()),
                      T.StructField("reply", T.StringType())])


def required_present(df: DataFrame) -> DataFrame:
    """Rows whose required webhook fields are all present (row-local check)."""
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _replies(model: ModelFactory, system_prompt: str):
    """Scan function over rows sorted by sender, the one with its history first; see reply_in_order()."""

    def scan(batches):
        client = model()
        sender, turns = None, Conversation()
        for pdf in batches:
            replies = []
            for row in pdf.itertuples(index=False):
                if row.sender != sender:
                    sender, turns = row.sender, Conversation([{"role": "system", "content": system_prompt}])
                reply = None
                if row.opens:
                    turns += [{"role": t["role"], "content": t["content"]} for t in (() if row.history is None else row.history)]
                else:
                    turns.settled = len(turns)
                    turns.append({"role": "user", "content": row.body})
                    try:
                        reply = client.complete(turns, **model.params)
                    except Exception as exc:  # the turn is kept; the reply records the failure
                        _ = exc
                    turns.append({"role": "assistant", "content": reply})
                replies.append(reply)
            pdf["reply"] = replies
            yield pdf.loc[~pdf["opens"].astype(bool), REPLY.fieldNames()]

    return scan


def reply_in_order(messages: DataFrame, histories: DataFrame, model: ModelFactory,
                   system_prompt: str = SYSTEM_PROMPT) -> DataFrame:
    """Every message (sender, delivery_id, body, received_at) with the model's reply.

    A sender's history is one row ahead of its messages, never a part of each of them.
    """
    opening = histories.join(messages.select("sender").distinct(), "sender", "left_semi").select(
        "sender", "history", F.lit(True).alias("opens"))
    rows = messages.withColumn("opens", F.lit(False)).unionByName(opening, allowMissingColumns=True)
    ordered = rows.repartition("sender").sortWithinPartitions("sender", F.col("opens").desc(), "delivery_id")
    return ordered.mapInPandas(_replies(model, system_prompt), REPLY)


def update_histories(batch: DataFrame, batch_id: int, work: str, stored: DataFrame, model: ModelFactory) -> None:
    """Answer one micro-batch and write the new states of its senders."""
    states = sender_states(batch.sparkSession, work)
    messages = required_present(batch).withColumn("sender", bare_sender("from_addr")) \
        .where(F.col("sender").isNotNull()).select("sender", "delivery_id", "body", "received_at")
    before = states.before(batch_id).select("sender", "history", "user_messages")
    known = before.unionByName(stored.join(before, "sender", "left_anti").select(
        "sender", "history", F.array().cast("array<string>").alias("user_messages")))
    # The replies are stored first: every other use of them would call the model again.
    write_batch_output(reply_in_order(messages, known, model), f"{work}/replies", batch_id)
    answered = read_batch_outputs(batch.sparkSession, f"{work}/replies", T.StructType(
        REPLY.fields + [T.StructField("batch_id", T.LongType())])).where(F.col("batch_id") == batch_id)
    gained = answered.groupBy("sender").agg(
        F.array_sort(F.collect_list(F.struct("delivery_id", "body", "reply"))).alias("new"),
        F.max_by("received_at", "delivery_id").alias("updated_at")).join(known, "sender", "left")
    turns = F.flatten(F.transform("new", lambda d: H.exchange_turns(d["body"], d["reply"])))
    history = F.concat(F.coalesce("history", H.empty_history()), turns)
    bodies = F.transform("new", lambda d: d["body"])
    states.write(gained.select("sender", F.size(history).alias("n_turns"), F.coalesce(
        F.concat("user_messages", bodies), bodies).alias("user_messages"), "updated_at", history.alias("history")), batch_id)


def sender_states(spark: SparkSession, work: str) -> ChangedRows:
    """The state of every sender that has written, below the stream's work folder."""
    return ChangedRows(spark, f"{work}/states", STATE, "sender")


def stream_history(spark: SparkSession, base: str, work: str | None = None,
                   model: ModelFactory | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the history stream until caught up; one row per sender with a valid delivery."""
    model = model or ModelFactory()
    work = work or new_work_path(spark, "history")
    stored = read_table(spark, base, "chats_history")
    table = BatchState(spark, f"{work}/history_table", TABLES["chats_history"])
    deliveries = read_stream(spark, table_path(base, "inbound_messages"),
                             TABLES["inbound_messages"], max_files_per_trigger)
    run_until_caught_up(deliveries.writeStream.foreachBatch(
        lambda batch, batch_id: update_histories(batch, batch_id, work, stored, model)), f"{work}/checkpoint")
    states = sender_states(spark, work)
    latest, newest = states.latest(), states.newest()
    if newest is not None:
        changes = latest.select("sender", "history", utc_wall_time("updated_at").alias("updated_at"))
        table.write(H.upsert_history(stored, changes), newest)
    return latest.drop("history")


# Reference SQL (DuckDB): the open model replies aside, what the stream leaves
# per sender.
SENDER_HISTORY_SUMMARY_SQL = """
WITH valid AS (
  SELECT *, string_split(from_addr, 'whatsapp:')[-1] AS sender FROM inbound_messages
  WHERE sms_message IS NOT NULL AND num_media IS NOT NULL AND sms_sid IS NOT NULL
    AND sms_status IS NOT NULL AND body IS NOT NULL AND to_addr IS NOT NULL
    AND num_segments IS NOT NULL AND message_sid IS NOT NULL AND account_sid IS NOT NULL
    AND from_addr IS NOT NULL AND api_version IS NOT NULL),
per AS (
  SELECT sender, count(*) AS n, list(body ORDER BY delivery_id) AS user_messages,
         arg_max(received_at, delivery_id) AS updated_at
  FROM valid GROUP BY sender)
SELECT p.sender, (coalesce(len(h.history), 0) + 2 * p.n)::INTEGER AS n_turns, p.user_messages,
       p.updated_at
FROM per p LEFT JOIN chats_history h ON p.sender = h.sender
"""
