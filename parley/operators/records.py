"""Record hygiene on keyed tables: validation, first/latest row per key,
serial ids for appended rows, and keyed changes applied as a new snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DUPLICATE_KEY = "duplicate_delivery_id"


def validate_required(df: DataFrame, required: list[str], key: str,
                      duplicate_reason: str = DUPLICATE_KEY) -> DataFrame:
    """Add ``violations`` (required fields that are null, in the given order,
    then ``duplicate_reason`` when the key occurs more than once) and
    ``valid``.  Empty strings pass: the fields need only be present.

    Key repeats are counted by a grouped count joined back on the key, which
    pre-aggregates before its shuffle, rather than a window that would hold a
    hot key's rows in one task.
    """
    dup_keys = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    flagged = df.join(dup_keys, key, "left")
    missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in required]
    missing.append(F.when(F.col("_dup"), F.lit(duplicate_reason)))
    violations = F.filter(F.array(*missing), lambda v: v.isNotNull())
    return (flagged.withColumn("violations", violations)
            .withColumn("valid", F.size("violations") == 0).drop("_dup"))


def first_per_key(df: DataFrame, key: str, order: list[Column], keep_null_keys: bool = True
                  ) -> DataFrame:
    """The first row of each non-null key under ``order`` (a full tie-break).

    Rows with a null key are all kept when ``keep_null_keys``.  The pick is a
    ``min_by`` aggregate, combined map-side before the shuffle, so a key with a
    third of all rows costs one row per task, not one task's memory.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*order)
    picked = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min_by(packed, ordering).alias("_row")).select("_row.*"))
    if keep_null_keys:
        picked = picked.unionByName(df.where(F.col(key).isNull()))
    return picked


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row of each key that is greatest under ``order`` (``max_by``)."""
    packed = F.struct(*[F.col(c) for c in df.columns])
    return df.groupBy(*keys).agg(F.max_by(packed, F.struct(*order)).alias("_row")) \
        .select("_row.*")


def assign_serial_ids(new_rows: DataFrame, existing_max: int, order: list[Column],
                      id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Give ``new_rows`` consecutive ids after ``existing_max`` in ``order``.

    ``order`` must be a full tie-break (unique).  The rows are range-
    partitioned on it, so every partition holds a balanced, contiguous slice
    of the order even when many rows share a timestamp; the partitioned rows
    are checkpointed so that partition numbers stay fixed; each partition's
    offset is the running total of the sizes before it (a table with one row
    per partition); and rows are numbered inside their own partition.  No
    step sorts all rows in one task.
    """
    from parley.session import cut_lineage
    spark = new_rows.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(new_rows.repartitionByRange(n_parts, *order)
                         .withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    numbered = ranged.withColumn("_pos", F.row_number().over(
        Window.partitionBy("_part").orderBy(*order)))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.lit(int(existing_max)) + F.col("_offset") + F.col("_pos"))
                        .cast("long"))
            .drop("_part", "_offset", "_pos"))


def apply_changes(store: DataFrame, changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Apply keyed inserts, updates and deletes; return ``(new_table, counts)``.

    ``changes`` has the store's columns plus ``op`` in ``insert``, ``update``,
    ``delete`` (``remove`` means delete).  An insert of an existing key, or an
    update or delete of a missing key, affects nothing.  One full outer join
    on the key applies everything; ``counts`` has one row with the number of
    rows inserted, updated and deleted.
    """
    j = _joined_changes(store, changes, key)
    counts = j.agg(*_effect_counts())
    return _kept_rows(j, store.columns), counts


def _joined_changes(store: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The store fully outer-joined to the changes, with each row's ``_effect``."""
    cols = store.columns
    ch = changes.withColumn("op", F.when(F.col("op") == "remove", "delete").otherwise(F.col("op")))
    old = store.select(*[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_old"))
    new = ch.select(*[F.col(c).alias(f"_n_{c}") for c in cols], "op")
    j = old.join(new, old[f"_o_{key}"] == new[f"_n_{key}"], "full_outer")
    exists = F.coalesce(F.col("_old"), F.lit(False))
    op = F.col("op")
    effect = (F.when(op.isNull(), F.lit("keep"))
              .when((op == "insert") & ~exists, F.lit("inserted"))
              .when((op == "update") & exists, F.lit("updated"))
              .when((op == "delete") & exists, F.lit("deleted"))
              .otherwise(F.when(exists, F.lit("keep")).otherwise(F.lit("none"))))
    return j.withColumn("_effect", effect)


def _effect_counts():
    return [F.count(F.when(F.col("_effect") == e, 1)).alias(e)
            for e in ("inserted", "updated", "deleted")]


def _kept_rows(j: DataFrame, cols: list[str]) -> DataFrame:
    take_new = F.col("_effect").isin("inserted", "updated")
    return (j.where(F.col("_effect").isin("keep", "inserted", "updated"))
            .select(*[F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c)
                      for c in cols]))


def write_changes(store: DataFrame, changes: DataFrame, key: str, path: str) -> dict:
    """Apply keyed changes and write the result as a new snapshot at ``path``.

    The inserted, updated and deleted counts are observed while the snapshot
    is written, in the same pass; ``path`` must not exist (the table being
    read is never overwritten).  Returns the counts.
    """
    from pyspark.sql import Observation
    obs = Observation("keyed-changes")
    joined = _joined_changes(store, changes, key).observe(obs, *_effect_counts())
    _kept_rows(joined, store.columns).write.mode("errorifexists").parquet(path)
    return dict(obs.get)
