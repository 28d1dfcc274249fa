"""Declared schemas of the tables the jobs read and write.

Reading with an explicit schema skips inference over file footers and fixes
the types (zone-less stamps stay ``timestamp_ntz``, webhook stamps stay
``timestamp``) whatever the writer did.
"""

from __future__ import annotations

from pyspark.sql import types as T

TURN = T.StructType([T.StructField("role", T.StringType()),
                     T.StructField("content", T.StringType())])
HISTORY = T.ArrayType(TURN)
VECTOR = T.ArrayType(T.FloatType())


L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DoubleType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


TABLES: dict[str, T.StructType] = {
    "inbound_messages": _schema(
        ("delivery_id", L), ("received_at", TS), ("message_sid", S), ("sms_sid", S),
        ("sms_message", S), ("account_sid", S), ("from_addr", S), ("to_addr", S), ("body", S),
        ("num_media", S), ("num_segments", S), ("sms_status", S), ("api_version", S)),
    "exchanges": _schema(
        ("id", L), ("sender", S), ("message", S), ("response", S), ("created_at", NTZ)),
    "chats_history": _schema(("sender", S), ("history", HISTORY), ("updated_at", NTZ)),
    "routes": _schema(
        ("route", S), ("utterances", T.ArrayType(S)), ("note", S), ("admin_only", B),
        ("refusal_note", S)),
    "embedding_cache": _schema(
        ("vec_id", L), ("model", S), ("text", S), ("embedding", VECTOR), ("created_at", NTZ)),
    "article_feed": _schema(
        ("article_id", L), ("url", S), ("email", S), ("created_at", NTZ), ("last_update", NTZ)),
    "page_fetches": _schema(
        ("fetch_id", L), ("url", S), ("fetched_at", NTZ), ("method", S), ("status", I),
        ("content_type", S), ("html", S), ("error", S)),
    "processed_articles": _schema(
        ("article_id", L), ("url", S), ("content", S), ("summary", S), ("created_at", NTZ),
        ("reprocess", B)),
    "doc_files": _schema(("doc_id", L), ("path", S), ("text", S), ("modified_at", NTZ)),
    "chunk_index": _schema(
        ("chunk_id", L), ("doc_id", L), ("chunk_no", I), ("source", S), ("text", S),
        ("encoder", S), ("embedding", VECTOR)),
    "rag_questions": _schema(
        ("question_id", L), ("session_id", S), ("asked_at", TS), ("text", S), ("k", I)),
    "conversations": _schema(("conv_id", L), ("turn", L), ("role", S), ("text", S)),
    "customer": _schema(
        ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D),
        ("c_mktsegment", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "orders": _schema(
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
        ("o_orderdate", NTZ), ("o_orderpriority", S)),
}

# Stored outputs.
ARTICLE_STORE = TABLES["processed_articles"]
HISTORY_TABLE = TABLES["chats_history"]
DIGESTS = _schema(("summary_id", L), ("day", T.DateType()), ("dependencies", S),
                  ("n_articles", L), ("summary", S))
INDEX = _schema(("doc_id", L), ("chunk_no", I), ("source", S), ("text", S), ("encoder", S),
                ("embedding", VECTOR))
