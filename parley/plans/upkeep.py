"""Upkeep of the conversation tables: late answers, long histories, erasure.

Each job writes its tables anew below a work folder and leaves those it reads
as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.operators import history as H
from parley.operators.dialogue import CALLS, MESSAGE, answer_in_order
from parley.operators.models import ModelFactory, complete
from parley.plans.conversations import SYSTEM_PROMPT, outbox_rows
from parley.session import cut_lineage, new_work_path
from parley.sources.tables import read_table
from parley.streaming.common import write_batch_output

#: Code points of history that the model takes.
HISTORY_BUDGET = 8_000
SUMMARY_PROMPT = "Summarize this part of a conversation, keeping names, facts and open questions:\n\n"


# ------------------------------------------------------------ late answers
def answer_unanswered(spark: SparkSession, exchanges: DataFrame, work: str, model: ModelFactory) -> DataFrame:
    """Answer the messages of an exchange log that have no response: (id, sender, n_turns, response, error).

    Each sender's exchanges are taken in order of time and id, so the model sees
    earlier answers, stored or just given. A failed call leaves its exchange
    open and out of later histories. The replies are stored before they are
    used; then the whole log is written to `exchanges` with them, and they are
    queued in `outbox`. A second call with the same folder repeats no model
    call; the next run takes the written log.
    """
    open_ = F.col("response").isNull() & (F.col("message") != "")
    named = exchanges.where(F.col("sender").isNotNull())
    asked = named.where(open_).select("sender").distinct()
    rows = named.where(F.col("response").isNotNull() | open_).join(asked, "sender", "left_semi").select(
        "sender", F.col("id").alias("item"), F.col("message").alias("text"), F.col("message").alias("asked"), "response",
        F.lit(False).alias("failed"), F.lit(0).alias("attempts"), F.array().cast(CALLS).alias("calls"),
        F.array().cast(CALLS).alias("known"), "created_at")
    none = exchanges.limit(0).select("sender", H.empty_history().alias("history"))
    answers = answer_in_order(rows.select(*MESSAGE, "created_at"), none, model, SYSTEM_PROMPT, ["created_at", "item"], wait=False)
    write_batch_output(answers.select(F.col("item").alias("id"), "sender", "n_turns", "response", "error"), f"{work}/replies", 0)
    answers = spark.read.parquet(f"{work}/replies/batch_id=0")
    given = answers.where("response is not null")
    log = exchanges.join(given.select("id", F.col("response").alias("late")), "id", "left")
    write_batch_output(log.withColumn("response", F.coalesce("response", "late")).select(*exchanges.columns), f"{work}/exchanges", 0)
    write_batch_output(outbox_rows(given.select(F.col("id").cast("string").alias("message_id"), "sender", "response")), f"{work}/outbox", 0)
    return answers


def retry_unanswered(spark: SparkSession, base: str, work: str | None = None, model: ModelFactory | None = None) -> DataFrame:
    """Answer the logged messages that never got a reply, as answer_unanswered()."""
    return answer_unanswered(spark, read_table(spark, base, "exchanges"), work or new_work_path(spark, "late-replies"), model or ModelFactory())


# ---------------------------------------------------------- long histories
def _size(turn: Column) -> Column:
    return F.coalesce(F.length(turn["content"]), F.lit(0)).cast("long")


def turns_to_keep(history: Column, budget: int) -> Column:
    """How many last turns stay: all if they fit; else the most that fit and begin with a user's turn."""
    start = F.struct(F.lit(0).cast("long").alias("size"), F.lit(0).alias("n"), F.lit(0).alias("kept"))

    def step(seen: Column, turn: Column) -> Column:
        size, n = seen["size"] + _size(turn), seen["n"] + 1
        begins = (size <= budget) & F.coalesce(turn["role"] == H.USER, F.lit(False))
        return F.struct(size.alias("size"), n.alias("n"), F.when(begins, n).otherwise(seen["kept"]).alias("kept"))

    return F.aggregate(F.reverse(history), start, step, lambda seen: F.when(seen["size"] <= budget, seen["n"]).otherwise(seen["kept"]))


def summarize_turns(turns: DataFrame, model: ModelFactory, limit: int) -> DataFrame:
    """(sender, summary, error): one summary of all `turns` (sender, place, text) of each sender.

    Consecutive turns go to the model in parts of about `limit` code points,
    never cut; the parts' summaries are summarized in turn until one is left.
    If a call fails, the sender gets its error and no summary.
    """
    in_order = Window.partitionBy("sender").orderBy("place")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    level, out = turns, None
    while True:
        part = F.floor(F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)) / limit)
        if out is not None:  # summaries go at least in pairs, however long they are
            part = F.least(part, F.floor((F.row_number().over(in_order) - 1) / 2))
        parts = level.withColumn("part", part).groupBy("sender", "part").agg(
            F.array_sort(F.collect_list(F.struct("place", "text"))).alias("texts"))
        prompt = F.concat(F.lit(SUMMARY_PROMPT), F.array_join(F.transform("texts", lambda t: t["text"]), "\n"))
        said = cut_lineage(complete(parts.select("sender", "part", prompt.alias("prompt")), "prompt", model).drop("prompt"))
        state = said.groupBy("sender").agg(F.count("*").alias("parts"), F.max(F.when(F.col("response").isNull(), F.coalesce(
            "error", F.lit("no reply")))).alias("error"), F.max("response").alias("summary"))
        ended = state.where("parts = 1 or error is not null").select("sender", F.when(F.col("error").isNull(), F.col("summary")).alias("summary"), "error")
        out = ended if out is None else out.unionByName(ended)
        going = state.where("parts > 1 and error is null")
        if going.isEmpty():
            return out
        level = said.join(going, "sender", "left_semi").select("sender", F.col("part").alias("place"), F.col("response").alias("text"))


def fold_histories(spark: SparkSession, stored: DataFrame, work: str, model: ModelFactory, budget: int = HISTORY_BUDGET) -> DataFrame:
    """Replace the oldest turns of long histories by a summary: (sender, n_folded, summary, recent).

    `stored` has one row per sender. The new snapshot, in `histories`, holds the
    summary as a system turn before the recent turns. A sender whose summary
    failed keeps the stored history there; its summary is null here.
    """
    history = F.coalesce("history", H.empty_history())
    cut = stored.withColumn("turns", history).withColumn("n_folded", F.size("turns") - turns_to_keep(F.col("turns"), budget))
    folded = cut.where("n_folded > 0").select("sender", F.posexplode(F.slice("turns", F.lit(1), F.col("n_folded"))).alias("place", "turn"))
    text = F.concat(F.coalesce("turn.role", F.lit("")), F.lit(": "), F.coalesce("turn.content", F.lit("")))
    summaries = summarize_turns(folded.select("sender", "place", text.alias("text")), model, budget)
    recent = F.slice("turns", F.col("n_folded") + 1, F.greatest(F.size("turns") - F.col("n_folded"), F.lit(0)))
    rows = cut.join(summaries, "sender", "left").withColumn("recent", recent)
    summed = F.concat(F.array(H.turn(H.SYSTEM, "summary")), "recent")
    write_batch_output(rows.select("sender", "n_folded", "summary", "recent", F.when(F.col("summary").isNotNull(), summed)
                                   .otherwise(F.col("history")).alias("history"), "updated_at"), f"{work}/histories", 0)
    return spark.read.parquet(f"{work}/histories/batch_id=0").select("sender", "n_folded", "summary", "recent")


def compact_histories(spark: SparkSession, base: str, work: str | None = None, model: ModelFactory | None = None) -> DataFrame:
    """Keep the stored histories within the model's input limit, as fold_histories()."""
    return fold_histories(spark, read_table(spark, base, "chats_history"), work or new_work_path(spark, "histories"), model or ModelFactory())


# ----------------------------------------------------------------- erasure
#: Tables with rows of people: the column of their address, and all texts of a row.
PERSONAL = {
    "inbound_messages": ("from_addr", lambda: F.array("body")),
    "exchanges": ("sender", lambda: F.array("message", "response")),
    "chats_history": ("sender", lambda: F.transform("history", lambda t: t["content"])),
}


def person(address) -> Column:
    """The digits of an address, which name a person in whatever way it is written; null without digits."""
    digits = F.regexp_replace(address, "[^0-9]", "")
    return F.when(digits != "", digits)


def erase_people(spark: SparkSession, base: str, people: DataFrame, work: str) -> DataFrame:
    """Erase all rows of `people` (person) and the cached texts that only they used: (table_name, row_key) per erased row.

    The four tables are written below `work` without these rows, under their
    own names, and the number of rows erased from each to `counts`. A cached
    text stays if a remaining row, a route's example or a question equals it.
    """
    people = people.select("person").where("person is not null").distinct()
    texts, erased, remaining = [], [], {}
    for name, (address, row_texts) in PERSONAL.items():
        table = read_table(spark, base, name)
        gone = table.join(people, person(address) == F.col("person"), "left_semi")
        remaining[name] = table.join(people, person(address) == F.col("person"), "left_anti")
        erased.append((name, gone))
        texts += [rows.select(F.explode(row_texts()).alias("text"), F.lit(used).alias("used")) for rows, used in ((gone, False), (remaining[name], True))]
    texts.append(read_table(spark, base, "routes").select(F.explode("utterances").alias("text"), F.lit(True).alias("used")))
    texts.append(read_table(spark, base, "rag_questions").select("text", F.lit(True).alias("used")))
    every = texts[0]
    for more in texts[1:]:
        every = every.unionByName(more)
    unused = every.where("text is not null").groupBy("text").agg(F.max("used").alias("used")).where("not used").select("text")
    cache = read_table(spark, base, "embedding_cache")
    erased.append(("embedding_cache", cache.join(unused, "text", "left_semi").select(*cache.columns)))
    remaining["embedding_cache"] = cache.join(unused, "text", "left_anti").select(*cache.columns)

    report = None
    for name, gone in erased:
        keys = gone.select(F.lit(name).alias("table_name"), F.col(gone.columns[0]).cast("string").alias("row_key"))
        report = keys if report is None else report.unionByName(keys)
    report.write.parquet(f"{work}/erased")
    report = spark.read.parquet(f"{work}/erased")
    report.groupBy("table_name").count().write.parquet(f"{work}/counts")
    for name, rows in remaining.items():
        rows.write.parquet(f"{work}/{name}.parquet")
    return report
