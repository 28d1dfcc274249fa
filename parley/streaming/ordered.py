"""Lateness in delivery order, computed per micro-batch without a global sort.

A delivery is late when its event time is more than ``lateness`` before the
latest event time among deliveries with a smaller id.  The running maximum
is a prefix scan: rows are cut into id buckets, the per-bucket maxima (a
small table) give each bucket the maximum of all buckets before it, and a
window partitioned by bucket finishes the scan inside each bucket.  The
maximum of all earlier batches comes from the carried state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKET = 1_000_000


def running_max_before(df: DataFrame, order_col: str, ts_col: str, carried: Column,
                       bucket_ids: int = ID_BUCKET) -> DataFrame:
    """Add ``_max_before``: the latest ``ts_col`` among rows with smaller ``order_col``."""
    b = df.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_ids)))
    per_bucket = b.groupBy("_bucket").agg(F.max(ts_col).alias("_bmax"))
    prefix = per_bucket.select("_bucket", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("_prefix"))
    within = F.max(ts_col).over(Window.partitionBy("_bucket").orderBy(order_col)
                                .rowsBetween(Window.unboundedPreceding, -1))
    out = b.join(F.broadcast(prefix), "_bucket").withColumn("_within", within)
    return out.withColumn("_max_before", F.greatest(carried, F.col("_prefix"), F.col("_within"))) \
        .drop("_bucket", "_prefix", "_within")


def mark_late(df: DataFrame, order_col: str, ts_col: str, carried: Column,
              lateness_seconds: int) -> DataFrame:
    """Add ``late``: event time more than the lateness behind the running maximum."""
    with_max = running_max_before(df, order_col, ts_col, carried)
    limit = F.col("_max_before") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
    late = F.coalesce(F.col(ts_col) < limit, F.lit(False))
    return with_max.withColumn("late", late).drop("_max_before")
