"""Streams with bounded lateness: delivery de-duplication and hourly route
traffic.

Lateness is measured in delivery order against the running maximum of event
time (``parley.streaming.ordered``), carried between micro-batches in a
one-row state table, so the kept rows do not depend on batch boundaries.
Duplicate state holds only kept deliveries recent enough to matter: one that
is more than twice the lateness behind the running maximum can never be
within the lateness of a delivery that is not late, and is dropped.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.schemas import TABLES
from parley.session import new_work_path
from parley.sources.tables import read_table, table_path
from parley.streaming.common import (BatchState, read_batch_outputs, read_stream,
                                     run_until_caught_up, write_batch_output)
from parley.streaming.ordered import mark_late

CLOCK = T.StructType([T.StructField("max_ts", T.TimestampType())])
SEEN = T.StructType([T.StructField("message_sid", T.StringType()),
                     T.StructField("received_at", T.TimestampType()),
                     T.StructField("delivery_id", T.LongType())])
KEPT = SEEN
DEDUPE_LATENESS = 3600


def _carried_max(clock: BatchState, batch_id: int):
    row = clock.before(batch_id).first()
    return row["max_ts"] if row else None


def keep_first_within(candidates: DataFrame, seen: DataFrame, lateness_seconds: int) -> DataFrame:
    """Kept rows among ``candidates``: none of the same message id was kept
    earlier (smaller delivery id) within the lateness.  ``seen`` holds kept
    deliveries of earlier batches.

    Rows are hash-partitioned by message id and sorted by (message id,
    delivery id) inside each task; one Arrow pass then scans each message's
    rows in order, carrying the current message across batch edges.  No
    per-message Python call and no group is ever held whole.
    """
    rows = candidates.select("message_sid", "received_at", "delivery_id",
                             F.lit(False).alias("_old"))
    prior = seen.select("message_sid", "received_at", "delivery_id", F.lit(True).alias("_old"))
    window = pd.Timedelta(seconds=lateness_seconds)
    ordered = (rows.unionByName(prior).repartition("message_sid")
               .sortWithinPartitions("message_sid", "delivery_id"))

    horizon = 2 * window

    def scan(batches):
        current, kept_times, latest = None, [], None
        for pdf in batches:
            keep = []
            for sid, ts, old in zip(pdf["message_sid"], pdf["received_at"], pdf["_old"]):
                if sid != current:
                    current, kept_times, latest = sid, [], None
                # Kept times far behind the latest cannot match a row that is
                # not late, so a heavily redelivered message needs bounded memory.
                latest = ts if latest is None else max(latest, ts)
                if len(kept_times) > 64:
                    kept_times = [k for k in kept_times if k >= latest - horizon]
                if old:
                    kept_times.append(ts)
                    keep.append(False)
                elif any(abs(ts - k) <= window for k in kept_times):
                    keep.append(False)
                else:
                    kept_times.append(ts)
                    keep.append(True)
            mask = pd.Series(keep, index=pdf.index, dtype=bool)
            yield pdf.loc[mask, ["message_sid", "received_at", "delivery_id"]]

    return ordered.mapInPandas(scan, KEPT)


def dedupe_batch(batch: DataFrame, batch_id: int, clock: BatchState, seen: BatchState,
                 sink: str, lateness_seconds: int = DEDUPE_LATENESS) -> None:
    """One micro-batch of the de-duplication: drop late rows, then redeliveries."""
    carried = _carried_max(clock, batch_id)
    marked = mark_late(batch.select("delivery_id", "message_sid", "received_at"),
                       "delivery_id", "received_at", F.lit(carried).cast("timestamp"),
                       lateness_seconds)
    on_time = marked.where(~F.col("late")).drop("late")
    no_id = on_time.where(F.col("message_sid").isNull())
    prior = seen.before(batch_id)
    kept_ids = keep_first_within(on_time.where(F.col("message_sid").isNotNull()), prior,
                                 lateness_seconds).persist()
    kept = no_id.unionByName(kept_ids.select("delivery_id", "message_sid", "received_at"))
    write_batch_output(kept, sink, batch_id)
    new_max = batch.agg(F.max("received_at").alias("m")).first()["m"]
    top = max([t for t in (carried, new_max) if t is not None], default=None)
    clock.write(batch.sparkSession.createDataFrame([(top,)], CLOCK), batch_id)
    horizon = F.lit(top).cast("timestamp") - F.expr(f"INTERVAL {2 * lateness_seconds} SECONDS")
    recent = prior.unionByName(kept_ids.select(*SEEN.fieldNames())) \
        .where(F.col("received_at") >= horizon)
    seen.write(recent, batch_id)
    kept_ids.unpersist()


def stream_dedupe_deliveries(spark: SparkSession, base: str, work: str | None = None,
                             max_files_per_trigger: int | None = None,
                             lateness_seconds: int = DEDUPE_LATENESS) -> DataFrame:
    """Drop late deliveries and redeliveries within the lateness; return the kept rows."""
    work = work or new_work_path(spark, "dedupe")
    clock = BatchState(spark, f"{work}/state/clock", CLOCK)
    seen = BatchState(spark, f"{work}/state/seen", SEEN)
    sink = f"{work}/kept"
    stream = read_stream(spark, table_path(base, "inbound_messages"), TABLES["inbound_messages"],
                         max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: dedupe_batch(df, bid, clock, seen, sink, lateness_seconds))
    run_until_caught_up(writer, f"{work}/checkpoint")
    return read_batch_outputs(spark, sink, T.StructType(
        [KEPT["delivery_id"], KEPT["message_sid"], KEPT["received_at"]]))


TRAFFIC_LATENESS = 48 * 3600
COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()),
                       T.StructField("route", T.StringType()),
                       T.StructField("n", T.LongType())])


def _closed(top, lateness_seconds: int) -> Column:
    """Whether no delivery behind the latest time ``top`` can still count in a window."""
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    closed = end <= F.lit(top).cast("timestamp") - F.expr(f"INTERVAL {lateness_seconds} SECONDS")
    return F.coalesce(closed, F.lit(False))


def traffic_batch(batch: DataFrame, batch_id: int, clock: BatchState, counts: BatchState,
                  emitted: str, route_fn, lateness_seconds: int = TRAFFIC_LATENESS) -> None:
    """One micro-batch of the hourly traffic counts.

    The state holds the windows that were open when the batch began; those
    that it closes are emitted and not carried on.
    """
    carried = _carried_max(clock, batch_id)
    marked = mark_late(batch, "delivery_id", "received_at",
                       F.lit(carried).cast("timestamp"), lateness_seconds)
    counted = route_fn(marked.where(~F.col("late")).drop("late"))
    hourly = counted.groupBy(F.window("received_at", "1 hour").start.alias("window_start"),
                             F.coalesce(F.col("route"), F.lit("none")).alias("route")) \
        .agg(F.count(F.lit(1)).alias("n"))
    still_open = counts.before(batch_id).where(~_closed(carried, lateness_seconds))
    total = still_open.unionByName(hourly).groupBy("window_start", "route") \
        .agg(F.sum("n").cast("long").alias("n"))
    new_max = batch.agg(F.max("received_at").alias("m")).first()["m"]
    top = max([t for t in (carried, new_max) if t is not None], default=None)
    counts.write(total, batch_id)
    clock.write(batch.sparkSession.createDataFrame([(top,)], CLOCK), batch_id)
    write_batch_output(counts.latest().where(_closed(top, lateness_seconds)), emitted, batch_id)


def route_traffic_hourly(spark: SparkSession, base: str, work: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly message counts per route over the stream (late deliveries dropped).

    Windows are emitted to ``emitted`` once no later delivery can change
    them; the returned table is the final count of every window, emitted or
    still open when the stream caught up.
    """
    from parley.operators import routing as RT
    from parley.operators.vectors import with_vectors
    from parley.streaming.route import THRESHOLD, prepared_vectors
    work = work or new_work_path(spark, "traffic")
    vectors = prepared_vectors(spark, base)
    utter = RT.utterance_table(read_table(spark, base, "routes"), vectors)

    def route_fn(df: DataFrame) -> DataFrame:
        voted = RT.vote_routes(with_vectors(df, "body", vectors, how="left"), utter)
        return RT.apply_threshold(voted, THRESHOLD)

    clock = BatchState(spark, f"{work}/state/clock", CLOCK)
    counts = BatchState(spark, f"{work}/state/counts", COUNTS)
    stream = read_stream(spark, table_path(base, "inbound_messages"), TABLES["inbound_messages"],
                         max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: traffic_batch(df, bid, clock, counts, f"{work}/emitted", route_fn))
    run_until_caught_up(writer, f"{work}/checkpoint")
    top = clock.latest().first()
    still_open = counts.latest().where(~_closed(top["max_ts"] if top else None, TRAFFIC_LATENESS))
    return read_batch_outputs(spark, f"{work}/emitted", COUNTS).unionByName(still_open)


def _traffic_sql() -> str:
    from parley.plans.routing import _vote_sql
    return _vote_sql() + """,
ordered AS (
  SELECT m.delivery_id, m.received_at, c.route,
         max(m.received_at) OVER (ORDER BY m.delivery_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM inbound_messages m JOIN classified c ON m.delivery_id = c.delivery_id)
SELECT time_bucket(INTERVAL 1 HOUR, received_at AT TIME ZONE 'UTC') AS window_start,
       coalesce(route, 'none') AS route, count(*) AS n
FROM ordered
WHERE top IS NULL OR received_at >= top - INTERVAL 48 HOUR
GROUP BY 1, 2
"""


# Reference SQL (DuckDB): final hourly counts of the traffic stream.
HOURLY_ROUTE_TRAFFIC_SQL = _traffic_sql()


# Reference SQL (DuckDB): lateness against the running maximum in delivery
# order, then, per message id in delivery order, a delivery is kept unless an
# earlier kept one lies within the hour (a recursive scan carrying the kept
# receive times).
KEPT_DELIVERIES_SQL = """
WITH RECURSIVE ordered AS (
  SELECT delivery_id, message_sid, received_at,
         max(received_at) OVER (ORDER BY delivery_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM inbound_messages),
on_time AS (
  SELECT delivery_id, message_sid, received_at FROM ordered
  WHERE top IS NULL OR received_at >= top - INTERVAL 1 HOUR),
seq AS (
  SELECT *, row_number() OVER (PARTITION BY message_sid ORDER BY delivery_id) AS i
  FROM on_time WHERE message_sid IS NOT NULL),
scan(message_sid, i, delivery_id, received_at, kept, keep) AS (
  SELECT message_sid, i, delivery_id, received_at, [received_at], true FROM seq WHERE i = 1
  UNION ALL
  SELECT n.message_sid, n.i, n.delivery_id, n.received_at,
         CASE WHEN n.ok THEN list_append(n.kept, n.received_at) ELSE n.kept END, n.ok
  FROM (
    SELECT q.message_sid, q.i, q.delivery_id, q.received_at, s.kept,
           NOT list_bool_or(list_transform(s.kept, lambda k:
             abs(epoch_us(q.received_at) - epoch_us(k)) <= 3600000000)) AS ok
    FROM scan s JOIN seq q ON q.message_sid = s.message_sid AND q.i = s.i + 1) n)
SELECT delivery_id, message_sid, received_at FROM scan WHERE keep
UNION ALL
SELECT delivery_id, message_sid, received_at FROM on_time WHERE message_sid IS NULL
"""
