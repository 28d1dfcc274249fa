"""Sessions of events split by silences, with hot keys split by time.

Events of one key less than a gap apart share a session; a gap of exactly
the gap length continues it.  Done in two steps:

1. events are summarised per (key, time bucket of the gap's width) with a
   plain aggregate (first time, last time, count), which Spark combines
   map-side, so a key with a third of all events costs no single task more
   than its share; all events of a bucket are within one gap of each other
   and so belong to one session;
2. the bucket summaries of each key are stitched in time order, a new
   session starting where the silence since the previous bucket's last
   event exceeds the gap.  A key has at most one summary per bucket (48 a
   day for a 30-minute gap), whatever its event volume, so this window's
   groups are bounded by the time span, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """``(key, session_start, session_end, n_events)`` for each session."""
    gap_us = int(gap_seconds) * 1_000_000
    micros = F.unix_micros(F.col(ts).cast("timestamp"))
    buckets = (events.where(F.col(ts).isNotNull())
               .groupBy(key, F.floor(micros / F.lit(gap_us)).alias("_bucket"))
               .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(key).orderBy("_bucket")
    silence = F.unix_micros(F.col("_first").cast("timestamp")) - \
        F.unix_micros(F.lag("_last").over(w).cast("timestamp"))
    starts = F.when(silence.isNull() | (silence > F.lit(gap_us)), 1).otherwise(0)
    numbered = buckets.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy(key, "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").cast("long").alias("n_events"))
            .drop("_session"))
