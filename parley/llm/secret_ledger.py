"""Find secrets in all versions of a corpus, scanning each text once per rule.

The ledger is a folder with two tables. `versions` lists every version of every
path with the address of its content, a SHA-256. `scans` has a row for each
scan of a content: the rules that were applied, with their versions, and what
they found. An update scans only contents that some rule hasn't seen yet in its
present version, however many paths hold them; findings are joined back to all
paths. Nothing but Spark's own functions touches the texts.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.session import new_work_path, path_exists


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; matches whose `group` is shorter than `least` don't count.

    Raise `version` with every change of the pattern: contents are then scanned anew for this rule alone.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned passwords and tokens, cloud access keys, long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Secrets of a fixed form: private keys, tokens of code hosts and chats, signed web tokens, passwords in addresses.
FORM_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----"),
    Rule("host_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"\bxox[abeoprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("address", r"://[^\s/:@]{1,100}:[^\s/:@]{6,100}@"),
)
RULES = BASE_RULES + FORM_RULES


def _matches(text: Column, rule: Rule) -> Column:
    """All matches of a rule in order, as lengths in code points: of the text since the last match, the match, its group."""
    lengths = [F.transform(found, F.length) for found in (
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)))]
    each = F.transform(F.slice(F.arrays_zip(*[x.alias(n) for x, n in zip(lengths, ("gap", "size", "value"))]),
                               F.lit(1), F.size(lengths[1])),
                       lambda m, place: F.struct(F.lit(rule.name).alias("rule"), place.alias("place"), m["gap"].alias("gap"),
                                                 m["size"].alias("size"), (m["value"] >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), each)


def scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """`texts` (blob, text, missing) as (blob, scanned, spans): what the rules named in `missing` find in each text.

    spans holds (rule, start, end) in code points, end exclusive. Matches of a
    rule don't overlap; where each begins follows from the lengths before it.
    """
    found = [F.when(F.array_contains("missing", r.name), _matches(F.col("text"), r)) for r in rules]
    none = F.array().cast("array<struct<rule:string,place:int,gap:int,size:int,counts:boolean>>")
    rows = texts.select("blob", "missing", F.explode_outer(F.flatten(F.array(*[F.coalesce(f, none) for f in found]))).alias("m"))
    # A repeated row of the input has been scanned as often; its matches are the same.
    rows = rows.select("blob", "missing", "m.*").repartition("blob").distinct()
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
    span = F.struct("rule", (F.col("end") - F.col("size")).alias("start"), "end")
    return rows.groupBy("blob").agg(F.first("missing").alias("scanned"), F.collect_list(F.when(F.col("counts"), span)).alias("spans"))


def update(spark: SparkSession, versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> str:
    """Enter `versions` (path, text) into the ledger, scan what is new in it, and return the name of this run.

    A null text counts as empty, a null path as a path. A run that was stopped
    leaves versions without scans; the next one makes up for them when it is
    given these versions again.
    """
    run = uuid.uuid4().hex
    named = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", F.unhex(F.sha2("text", 256)))
    named.select("path", "blob").write.parquet(f"{ledger}/versions/run={run}")
    blobs = (spark.read.parquet(f"{ledger}/versions/run={run}").groupBy("blob").agg(F.min("path").alias("at"))
             .withColumn("missing", F.array(*[F.lit(r.name) for r in rules])))
    if path_exists(spark, f"{ledger}/scans"):
        seen = spark.read.parquet(f"{ledger}/scans").select("blob", F.explode("scanned").alias("rule"))
        seen = seen.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "missing", F.array_except("missing", F.coalesce("seen", F.array().cast("array<string>")))).drop("seen")
    unseen = blobs.where(F.size("missing") > 0).withColumnRenamed("blob", "unseen")
    texts = named.join(unseen, (F.col("blob") == F.col("unseen")) & F.col("path").eqNullSafe(F.col("at")))
    scan(texts.select("blob", "text", "missing"), rules).write.mode("append").parquet(f"{ledger}/scans")
    return run


def findings(spark: SparkSession, ledger: str, run: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, spans) of each version entered, or of those of one run, by the present versions of `rules`.

    spans holds (start, place, kind, end) in order; place is the rule's in `rules`. It is empty where nothing was found.
    """
    order = F.create_map(*[x for place, r in enumerate(rules) for x in (F.lit(r.name), F.struct(
        F.lit(place).alias("place"), F.lit(r.kind).alias("kind")))])
    now = F.transform(F.filter(F.flatten(F.collect_list("spans")), lambda s: F.map_contains_key(order, s["rule"])), lambda s: F.struct(
        s["start"].alias("start"), order[s["rule"]]["place"].alias("place"), order[s["rule"]]["kind"].alias("kind"), s["end"].alias("end")))
    spans = (spark.read.parquet(f"{ledger}/scans").where(F.size("spans") > 0)
             .groupBy("blob").agg(F.array_sort(now).alias("spans")))
    versions = spark.read.parquet(f"{ledger}/versions" + (f"/run={run}" if run else "")).select("path", "blob")
    none = F.array().cast("array<struct<start:bigint,place:int,kind:string,end:bigint>>")
    return versions.join(spans, "blob", "left").select("path", "blob", F.coalesce("spans", none).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every row of `documents`, through a new ledger.

    (doc_id, n_assign, n_access, n_hex, base_sha256, spans): how many spans the
    base rules found, the SHA-256 of their list, and the list of all spans.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ledger = new_work_path(spark, "secrets")
    run = update(spark, docs.select(F.col("doc_id").alias("path"), "text"), ledger)
    found = findings(spark, ledger, run)

    def of_rules(first: int, end: int) -> Column:
        return F.filter("spans", lambda s: s["place"].between(first, end - 1))

    base = of_rules(0, len(BASE_RULES))
    counts = [F.size(of_rules(i, i + 1)).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
