"""Mix document sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Whole passes over a source come first; the
rest of its budget is filled by Efraimidis-Spirakis sampling: each document
draws an exponential key divided by its quality weight, and the documents with
the smallest keys are taken until their sizes reach the rest. Running sums are
made in two steps, over slices of the key range and then within each slice, so
one large source spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.folds import keyed

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
CYCLE = (3, 1, 2)
#: Words of the mix per word of the corpus.
EPOCHS = 1.5
#: Most times a source may be repeated.
MOST_EPOCHS = 2
#: Documents per slice of a source's key range, about.
SLICE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """Weight between 0.05 and 1: the share of letters, digits and spaces, 1 for text without marks and symbols."""
    marks = F.try_divide(F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")), F.length(text))
    return F.greatest(F.lit(0.05), 1 - F.coalesce(marks, F.lit(1.0)))


def source_targets(sizes: DataFrame, epochs: float = EPOCHS, most: float = MOST_EPOCHS) -> DataFrame:
    """Share epochs times all words among the sources by weight, none above `most` times its own size.

    `sizes` has source and source_size, one row per source. Filling sources in
    the order in which they reach their limit gives the level (words per unit
    of weight) at which the excess of the full ones is shared out.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(CYCLE) + 1
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, CYCLE)), place).cast("double"))
               .withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight")))
    before = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy("full_at", F.asc_nulls_last("source")).rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    level = (epochs * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onwards)
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(all_rows))
            .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """`docs` (doc_id, text, source) as (doc_id, source, size, source_size, target, copies).

    copies says how often the mix takes the document: once per whole pass over
    its source, and once more if it is drawn for the rest of the budget. The
    draw ends where the sum is nearest to the budget. A null source is a source
    like any other, null and blank texts have size 0 and repeated rows are
    documents of their own. The draw depends on doc_id, size and seed alone, so
    reruns agree. Other columns are ignored.
    """
    drawn = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), quality(F.col("text")).alias("quality"))
    chance = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = drawn.withColumn("key", -F.log(chance) / F.col("quality")).drop("quality")

    sources = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = (source_targets(sources.drop("rows")).withColumnRenamed("source", "of")
               .join(sources.select(F.col("source").alias("named"), "rows"), F.col("of").eqNullSafe(F.col("named"))).drop("named"))
    slices = F.ceil(F.col("rows") / SLICE_ROWS)
    placed = (drawn.join(targets, F.col("source").eqNullSafe(F.col("of")))
              .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices)).drop("of", "rows"))

    sums = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("of"), F.col("slice").alias("at"),
                         F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start"))
    within = (Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = placed.withColumn("running", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
    passes = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    middle = F.col("start") + F.col("running") - F.col("size") / 2
    more = middle < F.col("target") - passes * F.col("source_size")
    return running.select("doc_id", "source", "size", "source_size", "target", (passes + more.cast("int")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of each row of `documents`: (doc_id, size, source_size, target, taken), sizes in words."""
    found = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of `docs` as often as it is taken, with its columns as they are."""
    rows = keyed(docs)
    taken = (mix(rows.select("doc_id", "row.text", "row.source")).where("copies > 0")
             .groupBy("doc_id").agg(F.max("copies").alias("copies")))  # repeated rows are taken alike
    return (rows.join(taken, "doc_id").select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row.*"))
