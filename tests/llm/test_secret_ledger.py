import hashlib
import random
import re

from pyspark.sql import functions as F

from parley.llm import secret_ledger as ledger

# Made-up credentials: none of them opens anything.
BASE = [("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
PARTS = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", '"', "'", " ", "abcd1234", "é😀", "AKIA", "ABCD1234EFGH",
         "0123456789abcdef", "deadbeef", "x", "=", "\n", "ſecret", "toKen"]


def base_spans(text):
    """The spans of the base rules, found match by match."""
    found = []
    for place, (kind, pattern, group, least) in enumerate(BASE):
        found += [(m.start(), place, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return sorted(found)


def spans(found):
    return {r.path: [tuple(s) for s in r.spans] for r in found.collect()}


def test_spans_match_a_plain_search(spark, scratch):
    rng = random.Random(5)
    texts = {i: "".join(rng.choices(PARTS, k=rng.randrange(40))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "token=secret: abcdefgh12", 303: "f" * 50_000 + " password = " + "a/b" * 20_000}
    run = ledger.update(spark, spark.createDataFrame(list(texts.items()), "path long, text string"), scratch)
    found = spans(ledger.findings(spark, scratch, run, ledger.BASE_RULES))
    assert found == {i: base_spans(t) for i, t in texts.items()}
    assert sum(map(len, found.values())) > 100


def test_each_content_is_scanned_once_for_each_version_of_a_rule(spark, scratch):
    rows = [("a", "key AKIA" + "Z" * 12), ("b", "key AKIA" + "Z" * 12), ("c", "nothing"), ("c", "nothing"), (None, "ghp_" + "a" * 36)]
    one, two = ledger.RULES[:1], ledger.RULES[:2]
    versions = spark.createDataFrame(rows, "path string, text string")
    ledger.update(spark, versions, scratch, one)
    scans = spark.read.parquet(f"{scratch}/scans")
    assert scans.count() == 3  # contents, not paths
    ledger.update(spark, versions, scratch, one)
    assert spark.read.parquet(f"{scratch}/scans").count() == 3
    later = versions.union(spark.createDataFrame([("d", "new")], versions.schema))
    run = ledger.update(spark, later, scratch, two)
    scanned = spark.read.parquet(f"{scratch}/scans").select(F.explode("scanned").alias("rule")).groupBy("rule").count()
    assert {tuple(r) for r in scanned.collect()} == {("assign@1", 4), ("access@1", 4)}
    found = ledger.findings(spark, scratch, run, two)
    assert found.count() == len(rows) + 1
    assert {p for p, s in spans(found).items() if s} == {"a", "b"}


def test_a_changed_rule_replaces_what_it_found(spark, scratch):
    versions = spark.createDataFrame([("a", "abc abd")], "path string, text string")
    old, new = (ledger.Rule("letters", "abc"),), (ledger.Rule("letters", "abd", version=2),)
    ledger.update(spark, versions, scratch, old)
    run = ledger.update(spark, versions, scratch, new)
    assert spans(ledger.findings(spark, scratch, run, new)) == {"a": [(4, 0, "letters", 7)]}
    assert ledger.findings(spark, scratch, None, new).count() == 2  # of both runs


def test_secrets_of_odd_documents(spark, tmp_path, odd_docs, no_docs):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = ledger.document_secrets(spark, f"{tmp_path}/{name}")
        assert found.count() == docs.count()
        assert found.where("n_assign + n_access + n_hex > 0 OR spans <> ''").isEmpty()


def test_report_of_documents(spark, tmp_path):
    texts = {1: "token = abcdef0123456789abcdef0123456789 AKIA" + "Q" * 12, 2: "see ftp://me:hunter22@example.org", 3: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in ledger.document_secrets(spark, str(tmp_path)).collect()}
    listed = {i: ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in base_spans(t)) for i, t in texts.items()}
    assert listed[1] == "assign:0:40,hex:8:40,access:41:57"
    assert {i: r.base_sha256 for i, r in found.items()} == {i: hashlib.sha256(x.encode()).hexdigest() for i, x in listed.items()}
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex, found[1].spans) == (1, 1, 1, listed[1])
    assert found[2].spans == "address:7:22" and found[3].spans == ""
