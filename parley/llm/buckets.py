"""Compare the members of hash buckets in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def in_pieces(members: DataFrame, member_id: str, size: int) -> DataFrame:
    """Deal out buckets so that any two members of one meet in a piece of about 2 * `size` rows at most.

    `members` has bucket, the number of rows in it as members, and further
    columns. Rows come back sorted by piece: (bucket, low, high), where low and
    high are the two parts of the bucket that meet; own is the row's part.
    """
    parts = F.ceil(F.col("members") / size).cast("int")
    own = F.pmod(F.xxhash64(member_id, F.lit(1)), parts).cast("int")
    return (members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("other", "members").repartition("bucket", "low", "high")
            .sortWithinPartitions("bucket", "low", "high"))


def each_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole pieces, with the rows at which pieces begin and the end."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = (table if rest is None else pa.concat_tables([rest, table])).combine_chunks()
        keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        if cuts[-1]:
            yield table.slice(0, cuts[-1]), cuts
        rest = table.slice(cuts[-1])
    if rest is not None:
        yield rest, [0, rest.num_rows]
