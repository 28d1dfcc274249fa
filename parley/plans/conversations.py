"""Chat service jobs over the webhook log, the exchange log and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.splitters import MESSAGE_LIMIT, split_message_col
from parley.functions.text import bare_sender, is_blank, reply_address, utc_date, utc_wall_time
from parley.operators import history as H
from parley.operators import records as REC
from parley.operators.models import ModelFactory, complete
from parley.sources.tables import read_table

# Fields every webhook delivery must carry, in the order they are reported.
REQUIRED_FIELDS = ["sms_message", "num_media", "sms_sid", "sms_status", "body", "to_addr",
                   "num_segments", "message_sid", "account_sid", "from_addr", "api_version"]
SYSTEM_PROMPT = "You are a helpful assistant."


def inbound(spark: SparkSession, base: str) -> DataFrame:
    """The webhook delivery log with its declared schema."""
    return read_table(spark, base, "inbound_messages")


def checked_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery with ``violations`` and ``valid``."""
    return REC.validate_required(inbound(spark, base), REQUIRED_FIELDS, "delivery_id")


def valid_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries that pass validation, with the bare ``sender``."""
    return (checked_deliveries(spark, base).where("valid")
            .drop("valid", "violations").withColumn("sender", bare_sender("from_addr")))


def validate_records(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery with its schema violations and a valid flag."""
    return checked_deliveries(spark, base).select("delivery_id", "valid", "violations")


def write_validated(checked: DataFrame, valid_path: str, rejected_path: str) -> None:
    """Write valid rows and rejected rows (with violations) to two new tables.

    The checked rows are kept (memory, then disk) across the two writes, so
    validation runs once; a lost executor's share is simply recomputed.
    """
    from pyspark import StorageLevel
    kept = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept.where("valid").drop("valid", "violations").write.mode("errorifexists") \
            .parquet(valid_path)
        kept.where(~F.col("valid")).drop("valid").write.mode("errorifexists") \
            .parquet(rejected_path)
    finally:
        kept.unpersist()


def normalize_address(spark: SparkSession, base: str) -> DataFrame:
    """Bare sender number and reply address of every delivery."""
    sender = bare_sender("from_addr")
    return inbound(spark, base).select("delivery_id", sender.alias("sender"),
                                       reply_address(sender).alias("reply_to"))


def first_deliveries(spark: SparkSession, base: str, columns: list[str] | None = None
                     ) -> DataFrame:
    """The first delivery of each message id (by receive time, then delivery id).

    ``columns`` limits what is carried through the pick (it must include
    ``message_sid``, ``received_at`` and ``delivery_id``).
    """
    rows = inbound(spark, base)
    if columns:
        rows = rows.select(*columns)
    return REC.first_per_key(rows, "message_sid", [F.col("received_at"), F.col("delivery_id")])


def dedupe_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """The first delivery of each message id; deliveries without an id are kept."""
    return first_deliveries(spark, base, ["delivery_id", "message_sid", "received_at"])


def new_exchange_ids(valid: DataFrame, existing: DataFrame) -> DataFrame:
    """Serial ids after the log's largest id, in (received_at, delivery_id) order."""
    top = existing.agg(F.max("id").alias("m")).first()["m"] or 0
    return REC.assign_serial_ids(valid, int(top), [F.col("received_at"), F.col("delivery_id")])


def assign_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids that valid deliveries would get when appended to the exchange log."""
    valid = valid_deliveries(spark, base).select("delivery_id", "received_at")
    return new_exchange_ids(valid, read_table(spark, base, "exchanges")).select("delivery_id", "id")


def attach_history(spark: SparkSession, base: str) -> DataFrame:
    """Each valid delivery with its sender's stored history, never null."""
    valid = valid_deliveries(spark, base).select("delivery_id", "sender")
    return H.attach_history(valid, read_table(spark, base, "chats_history")).select(
        "delivery_id", "sender", "history", F.col("n_turns").cast("int"))


def build_history(spark: SparkSession, base: str) -> DataFrame:
    """Each sender's history rebuilt from the exchange log."""
    return H.build_history(read_table(spark, base, "exchanges"))


def prior_history(spark: SparkSession, base: str) -> DataFrame:
    """Each exchange with all earlier turns of its sender."""
    return H.prior_history(read_table(spark, base, "exchanges"))


def pair_exchanges(spark: SparkSession, base: str) -> DataFrame:
    """User turns of the turn-per-row conversation log with their replies."""
    return H.pair_exchanges(read_table(spark, base, "conversations"))


def append_turns(spark: SparkSession, base: str) -> DataFrame:
    """The exchange log as a turn log, two turns per exchange."""
    return H.append_turns(read_table(spark, base, "exchanges"))


def one_row_per_key(spark: SparkSession, base: str) -> DataFrame:
    """The newest cached vector per (model, text)."""
    cache = read_table(spark, base, "embedding_cache").where(F.col("embedding").isNotNull())
    latest = REC.latest_per_key(cache.select("model", "text", "vec_id", "created_at"),
                                ["model", "text"],
                                [F.col("created_at"), -F.col("vec_id")])
    return latest.select("model", "text", "vec_id", "created_at")


def history_json(spark: SparkSession, base: str) -> DataFrame:
    """Histories as JSON text, with a check that they parse back unchanged."""
    return H.history_json(read_table(spark, base, "chats_history"))


def history_audit(spark: SparkSession, base: str) -> DataFrame:
    """Senders whose stored history matches, differs from, lacks or outlives the log."""
    return H.history_audit(read_table(spark, base, "chats_history"),
                           H.build_history(read_table(spark, base, "exchanges")))


def lookup_by_key(spark: SparkSession, base: str, day: str = "2026-03-01") -> DataFrame:
    """Stored histories of the senders who wrote on one UTC day."""
    keys = (inbound(spark, base).where(utc_date("received_at") == F.lit(day).cast("date"))
            .select(bare_sender("from_addr").alias("sender")).where(F.col("sender").isNotNull())
            .distinct())
    stored = read_table(spark, base, "chats_history")
    return stored.join(keys, "sender", "left_semi").select(
        "sender", F.size("history").cast("int").alias("n_turns"), "updated_at")


def split_messages(spark: SparkSession, base: str, limit: int = MESSAGE_LIMIT) -> DataFrame:
    """Parts of every reply, at most ``limit`` characters each."""
    ex = read_table(spark, base, "exchanges").where(F.col("response").isNotNull())
    return (ex.select("id", F.posexplode(split_message_col("response", limit))
                      .alias("part_no", "part"))
            .select("id", F.col("part_no").cast("int"), "part"))


def outbox_rows(replies: DataFrame, limit: int = MESSAGE_LIMIT) -> DataFrame:
    """Pending outbox parts of replies ``(message_id, sender, response)``."""
    short = F.length("response") <= limit
    parts = F.when(short, F.array(F.col("response"))).otherwise(split_message_col("response", limit))
    return (replies.where(F.col("sender").isNotNull() & F.col("response").isNotNull()
                          & (F.col("response") != ""))
            .select("message_id", reply_address("sender").alias("recipient"),
                    F.posexplode(parts).alias("part_no", "body"))
            .select("message_id", F.col("part_no").cast("int"), "recipient", "body",
                    F.lit("pending").alias("status")))


def write_outbox(spark: SparkSession, base: str) -> DataFrame:
    """Every reply of the exchange log queued as ordered, addressed parts."""
    ex = read_table(spark, base, "exchanges").select(
        F.col("id").cast("string").alias("message_id"), "sender", "response")
    return outbox_rows(ex)


def assemble_messages(spark: SparkSession, base: str, system_prompt: str = SYSTEM_PROMPT
                      ) -> DataFrame:
    """Model input per valid delivery: system prompt, stored history, annotated message."""
    from parley.plans.routing import annotated_deliveries
    valid = valid_deliveries(spark, base).select("delivery_id", "sender")
    annotated = annotated_deliveries(spark, base).select("delivery_id", "annotated")
    # Histories come last: once on every message, they are too much to be sorted or sent on.
    j = H.attach_history(valid.join(annotated, "delivery_id"), read_table(spark, base, "chats_history"))
    messages = F.concat(F.array(H.turn(H.SYSTEM, F.lit(system_prompt))), F.col("history"),
                        F.array(H.turn(H.USER, F.col("annotated"))))
    return j.select("delivery_id", messages.alias("messages"))


def word_length(spark: SparkSession, base: str) -> DataFrame:
    """Characters (code points) of every question text."""
    return read_table(spark, base, "rag_questions").select(
        "question_id", F.length("text").cast("int").alias("n_chars"))


def json_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The search service's JSON request body for every question."""
    from parley.functions.text import json_string_col
    q = read_table(spark, base, "rag_questions")
    return q.select("question_id", F.concat(F.lit('{"q": '), json_string_col("text"), F.lit("}"))
                    .alias("payload"))


def complete_questions(spark: SparkSession, base: str, model: ModelFactory | None = None
                       ) -> DataFrame:
    """One model reply (or error) per question text."""
    model = model or ModelFactory()
    q = read_table(spark, base, "rag_questions").select("question_id", "text")
    return complete(q, "text", model).select("question_id", "response", "error")


PLAN_TEMPLATE = "Make a short plan for answering this question:\n{question}"
ANSWER_TEMPLATE = "Question:\n{question}\n\nPlan:\n{plan}\n\nAnswer the question following the plan."


def chain_prompts(spark: SparkSession, base: str, model: ModelFactory | None = None) -> DataFrame:
    """Two model stages per question: a plan, then an answer that uses it."""
    from parley.functions.text import fill_template
    model = model or ModelFactory()
    q = read_table(spark, base, "rag_questions").where(~is_blank("text")).select("question_id",
                                                                                 "text")
    planned = complete(q.withColumn("_p", fill_template(PLAN_TEMPLATE, {"question": F.col("text")})),
                       "_p", model, out_col="plan", error_col="plan_error")
    second = F.when(F.col("plan_error").isNull(), fill_template(
        ANSWER_TEMPLATE, {"question": F.col("text"), "plan": F.col("plan")}))
    answered = complete(planned.withColumn("_a", second), "_a", model, out_col="answer",
                        error_col="answer_error")
    failed = F.col("plan_error").isNotNull()
    return answered.select(
        "question_id", F.when(~failed, F.col("plan")).alias("plan"),
        F.when(~failed, F.col("answer")).alias("answer"),
        F.coalesce(F.col("plan_error"), F.col("answer_error")).alias("error"))


def exchange_rows(answered: DataFrame, existing: DataFrame) -> DataFrame:
    """Exchange-log rows for answered deliveries not yet in the log.

    ``answered`` has ``delivery_id``, ``received_at``, ``sender``, ``body``
    and ``reply``.  A log that records ``delivery_id`` makes a rerun of the
    same batch append nothing; ids continue after the log's largest id.
    """
    fresh = answered
    if "delivery_id" in existing.columns:
        fresh = answered.join(existing.select("delivery_id"), "delivery_id", "left_anti")
    numbered = new_exchange_ids(fresh, existing)
    return numbered.select("id", "delivery_id", "sender", F.col("body").alias("message"),
                           F.col("reply").alias("response"),
                           utc_wall_time("received_at").alias("created_at"))


def append_exchanges(spark: SparkSession, answered: DataFrame, log_path: str,
                     seed_log: DataFrame | None = None) -> DataFrame:
    """Append new exchanges to the log at ``log_path``, partitioned by day.

    The log is read first (or ``seed_log`` when the path holds none yet) so
    that ids continue and already-logged deliveries are skipped.  Returns
    the appended rows as written.
    """
    from parley.session import cut_lineage, path_exists
    if path_exists(spark, log_path):
        existing = spark.read.parquet(log_path)
    else:
        existing = seed_log if seed_log is not None else answered.sparkSession.createDataFrame(
            [], "id BIGINT, delivery_id BIGINT")
    rows = cut_lineage(exchange_rows(answered, existing))
    rows.withColumn("day", F.to_date("created_at")).write.mode("append") \
        .partitionBy("day").parquet(log_path)
    return rows


def history_changes(stored: DataFrame, answered: DataFrame) -> DataFrame:
    """New histories of senders with answered deliveries.

    Each sender's stored turns (none when absent) are followed, in
    ``delivery_id`` order, by a user turn with the original body and an
    assistant turn with the reply; ``updated_at`` is the latest
    ``received_at`` as zone-less UTC time.
    """
    per_sender = (answered.where(F.col("sender").isNotNull()).groupBy("sender")
                  .agg(F.array_sort(F.collect_list(F.struct("delivery_id", "body", "reply")))
                       .alias("_new"), F.max("received_at").alias("_last")))
    added = F.flatten(F.transform("_new", lambda d: H.exchange_turns(d["body"], d["reply"])))
    j = per_sender.join(stored.select("sender", F.col("history").alias("_old")), "sender", "left")
    return j.select("sender", F.concat(F.coalesce("_old", H.empty_history()), added)
                    .alias("history"), utc_wall_time("_last").alias("updated_at"))


# Reference SQL (DuckDB, tables registered as views under their names).
_VALID_SQL = """
dup AS (SELECT delivery_id FROM inbound_messages GROUP BY delivery_id HAVING count(*) > 1),
checked AS (
  SELECT m.*, list_filter([
      CASE WHEN sms_message IS NULL THEN 'sms_message' END,
      CASE WHEN num_media IS NULL THEN 'num_media' END,
      CASE WHEN sms_sid IS NULL THEN 'sms_sid' END,
      CASE WHEN sms_status IS NULL THEN 'sms_status' END,
      CASE WHEN body IS NULL THEN 'body' END,
      CASE WHEN to_addr IS NULL THEN 'to_addr' END,
      CASE WHEN num_segments IS NULL THEN 'num_segments' END,
      CASE WHEN message_sid IS NULL THEN 'message_sid' END,
      CASE WHEN account_sid IS NULL THEN 'account_sid' END,
      CASE WHEN from_addr IS NULL THEN 'from_addr' END,
      CASE WHEN api_version IS NULL THEN 'api_version' END,
      CASE WHEN m.delivery_id IN (SELECT delivery_id FROM dup) THEN 'duplicate_delivery_id' END],
      lambda x: x IS NOT NULL) AS violations
  FROM inbound_messages m),
valid AS (SELECT *, string_split(from_addr, 'whatsapp:')[-1] AS sender FROM checked
          WHERE len(violations) = 0)
"""

DELIVERY_VIOLATIONS_SQL = "WITH " + _VALID_SQL + """
SELECT delivery_id, len(violations) = 0 AS valid, violations FROM checked
"""
BARE_SENDERS_SQL = """
SELECT delivery_id, string_split(from_addr, 'whatsapp:')[-1] AS sender,
       'whatsapp:' || string_split(from_addr, 'whatsapp:')[-1] AS reply_to
FROM inbound_messages
"""
FIRST_DELIVERIES_SQL = """
SELECT delivery_id, message_sid, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY message_sid ORDER BY received_at, delivery_id) AS rn
  FROM inbound_messages WHERE message_sid IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT delivery_id, message_sid, received_at FROM inbound_messages WHERE message_sid IS NULL
"""
NEXT_EXCHANGE_IDS_SQL = "WITH " + _VALID_SQL + """
SELECT delivery_id,
       (SELECT coalesce(max(id), 0) FROM exchanges)
         + row_number() OVER (ORDER BY received_at, delivery_id) AS id
FROM valid
"""
STORED_HISTORY_PER_DELIVERY_SQL = "WITH " + _VALID_SQL + """
SELECT v.delivery_id, v.sender,
       coalesce(h.history, []::STRUCT(role VARCHAR, content VARCHAR)[]) AS history,
       len(coalesce(h.history, []::STRUCT(role VARCHAR, content VARCHAR)[]))::INTEGER AS n_turns
FROM valid v LEFT JOIN chats_history h ON v.sender = h.sender
"""
REBUILT_HISTORIES_SQL = """
WITH turns AS (
  SELECT sender, created_at, id, 0 AS seq, 'user' AS role, message AS content
  FROM exchanges WHERE response IS NOT NULL AND sender IS NOT NULL
  UNION ALL
  SELECT sender, created_at, id, 1, 'assistant', response
  FROM exchanges WHERE response IS NOT NULL AND sender IS NOT NULL),
hist AS (
  SELECT sender, list({'role': role, 'content': content} ORDER BY created_at, id, seq) AS history
  FROM turns GROUP BY sender)
SELECT s.sender, coalesce(h.history, []::STRUCT(role VARCHAR, content VARCHAR)[]) AS history,
       s.updated_at
FROM (SELECT sender, max(created_at) AS updated_at FROM exchanges WHERE sender IS NOT NULL
      GROUP BY sender) s LEFT JOIN hist h ON s.sender = h.sender
"""
EARLIER_TURNS_SQL = """
WITH ex AS (SELECT * FROM exchanges WHERE sender IS NOT NULL),
w AS (
  SELECT id, sender,
         list(CASE WHEN response IS NOT NULL THEN {'m': message, 'r': response} END)
           OVER (PARTITION BY sender ORDER BY created_at, id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe
  FROM ex)
SELECT id, sender,
       coalesce(flatten(list_transform(list_filter(pe, lambda x: x IS NOT NULL),
                        lambda x: [{'role': 'user', 'content': x.m},
                              {'role': 'assistant', 'content': x.r}])),
                []::STRUCT(role VARCHAR, content VARCHAR)[]) AS prior
FROM w
"""
USER_REPLY_PAIRS_SQL = """
WITH t AS (SELECT * FROM conversations WHERE turn IS NOT NULL),
nxt AS (
  SELECT u.conv_id, u.turn, u.text AS message,
         (SELECT min(t2.turn) FROM t t2 WHERE t2.conv_id = u.conv_id AND t2.turn > u.turn) AS nt
  FROM t u WHERE u.role = 'user')
SELECT n.conv_id, n.turn, n.message,
       (SELECT min(a.text) FROM t a WHERE a.conv_id = n.conv_id AND a.turn = n.nt
          AND a.role = 'assistant') AS response
FROM nxt n
"""
TURN_LOG_SQL = """
SELECT id, 0 AS seq, sender, 'user' AS role, message AS content, created_at FROM exchanges
UNION ALL
SELECT id, 1, sender, 'assistant', response, created_at FROM exchanges
"""
NEWEST_VECTOR_PER_TEXT_SQL = """
SELECT model, text, vec_id, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model, text ORDER BY created_at DESC, vec_id) AS rn
  FROM embedding_cache WHERE embedding IS NOT NULL) WHERE rn = 1
"""
HISTORY_AUDIT_SQL = "WITH rebuilt AS (" + REBUILT_HISTORIES_SQL.strip() + """),
stored AS (SELECT * FROM chats_history WHERE sender IS NOT NULL)
SELECT coalesce(s.sender, r.sender) AS sender,
       CASE WHEN s.sender IS NULL THEN 'missing' WHEN r.sender IS NULL THEN 'orphan'
            WHEN s.history IS NOT DISTINCT FROM r.history THEN 'match' ELSE 'differs' END
         AS status,
       CASE WHEN s.sender IS NOT NULL THEN len(s.history) END::INTEGER AS stored_turns,
       CASE WHEN r.sender IS NOT NULL THEN len(r.history) END::INTEGER AS rebuilt_turns
FROM stored s FULL OUTER JOIN rebuilt r ON s.sender = r.sender
"""
HISTORIES_OF_DAY_SQL = """
SELECT h.sender, len(h.history)::INTEGER AS n_turns, h.updated_at FROM chats_history h
WHERE h.sender IN (
  SELECT string_split(from_addr, 'whatsapp:')[-1] FROM inbound_messages
  WHERE CAST(received_at AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-01'
    AND from_addr IS NOT NULL)
"""
QUESTION_LENGTHS_SQL = "SELECT question_id, length(text)::INTEGER AS n_chars FROM rag_questions"


def deliver_outbox(spark: SparkSession, base: str, sender=None) -> DataFrame:
    """Send every queued reply part of the exchange log; a status per part.

    Without ``sender`` the parts go to a dry-run sender that accepts them
    without sending, which exercises ordering, statuses and idempotence.
    """
    from parley.operators.outbox import DryRunSender, deliver
    return deliver(write_outbox(spark, base), sender or DryRunSender())



def _model_input_sql() -> str:
    from parley.plans.routing import ANNOTATION_CTES, _vote_sql
    return _vote_sql() + ANNOTATION_CTES + "," + _VALID_SQL + """
SELECT v.delivery_id,
       list_concat([{'role': 'system', 'content': 'You are a helpful assistant.'}],
                   coalesce(h.history, []::STRUCT(role VARCHAR, content VARCHAR)[]),
                   [{'role': 'user', 'content': a.annotated}]) AS messages
FROM valid v JOIN annotated a ON v.delivery_id = a.delivery_id
LEFT JOIN chats_history h ON v.sender = h.sender
"""


MODEL_INPUT_SQL = _model_input_sql()


# Message parts by a recursive CTE.  The white-space class is Python's notion
# of white space (Unicode separators plus tab to carriage return, U+001C to
# U+001F and U+0085); the last white-space run of a window is found with a
# lazy prefix.
_WS = r"[\t-\r\x{1C}-\x{1F}\x{85}\pZ]"
_NWS = r"[^\t-\r\x{1C}-\x{1F}\x{85}\pZ]"


def _parts_sql(source: str, limit: int = MESSAGE_LIMIT) -> str:
    window = f"substr(rest, 1, {limit})"
    has_ws = f"regexp_matches({window}, '{_WS}')"
    prefix = f"regexp_extract({window}, '(?s)^(.*?){_WS}+{_NWS}*$', 1)"
    run = f"regexp_extract({window}, '(?s)^.*?({_WS}+){_NWS}*$', 1)"
    cut = (f"CASE WHEN length(rest) <= {limit} THEN length(rest) "
           f"WHEN NOT {has_ws} THEN {limit} "
           f"WHEN length({prefix}) > 0 AND right({prefix}, 1) IN ('.', '?', '!', ';', ':') "
           f"THEN length({prefix}) ELSE length({prefix}) + length({run}) END")
    return f"""
WITH RECURSIVE src AS ({source}),
steps(key, part_no, part, rest) AS (
  SELECT key, -1, NULL::VARCHAR, text FROM src WHERE text IS NOT NULL AND text <> ''
  UNION ALL
  SELECT key, part_no + 1, substr(rest, 1, cut), substr(rest, cut + 1)
  FROM (SELECT *, {cut} AS cut FROM steps WHERE rest <> '') s)
SELECT key, part_no::INTEGER AS part_no, part FROM steps WHERE part_no >= 0
"""


MESSAGE_PARTS_SQL = "SELECT key AS id, part_no, part FROM (" + _parts_sql(
    "SELECT id AS key, response AS text FROM exchanges") + ")"
OUTBOX_PARTS_SQL = """
SELECT p.key AS message_id, p.part_no, 'whatsapp:' || e.sender AS recipient, p.part AS body,
       'pending' AS status
FROM (""" + _parts_sql(
    "SELECT id::VARCHAR AS key, response AS text FROM exchanges WHERE sender IS NOT NULL") + \
    """) p JOIN exchanges e ON p.key = e.id::VARCHAR"""
DRY_RUN_DELIVERIES_SQL = """
SELECT message_id, part_no, recipient, 'sent' AS status FROM (""" + OUTBOX_PARTS_SQL + ")"


# JSON bodies by a per-character escape: quote and backslash, the five short
# escapes, other control characters and everything above U+007E as lower-case
# \u escapes (UTF-16 pairs beyond U+FFFF).
SEARCH_PAYLOADS_SQL = r"""
SELECT question_id,
  '{"q": ' || CASE WHEN text IS NULL THEN 'null' WHEN text = '' THEN '""'
  ELSE '"' || array_to_string(list_transform(string_split(text, ''), lambda c:
    CASE WHEN c = '"' THEN '\"' WHEN c = '\' THEN '\\'
         WHEN c = chr(8) THEN '\b' WHEN c = chr(12) THEN '\f' WHEN c = chr(10) THEN '\n'
         WHEN c = chr(13) THEN '\r' WHEN c = chr(9) THEN '\t'
         WHEN unicode(c) < 32 OR (unicode(c) > 126 AND unicode(c) < 65536)
           THEN '\u' || lpad(lower(hex(unicode(c))), 4, '0')
         WHEN unicode(c) >= 65536
           THEN '\u' || lower(hex(55296 + ((unicode(c) - 65536) >> 10)))
                || '\u' || lower(hex(56320 + ((unicode(c) - 65536) & 1023)))
         ELSE c END), '') || '"' END || '}' AS payload
FROM rag_questions
"""


# Histories as compact JSON text (the same form Spark's to_json writes).
HISTORY_JSON_SQL = """
SELECT sender,
       CASE WHEN history IS NULL THEN NULL ELSE to_json(history)::VARCHAR END AS history_json,
       CASE WHEN history IS NULL THEN NULL ELSE true END AS roundtrip_ok
FROM chats_history
"""
