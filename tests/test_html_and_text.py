"""HTML extraction, payload decoding and text column helpers."""

import json

from pyspark.sql import functions as F
from parley.functions.text import (annotate, bare_sender, fill_template, json_string, local_time,
                                   reply_address, source_url, utc_date, utc_wall_time)
from parley.sources.payloads import parse_inbound


def test_column_helpers(spark):
    rows = [("whatsapp:+15550100",), ("+15550100",), ("whatsapp:whatsapp:7",), ("whatsapp:",),
            ("WhatsApp:+1",), (None,), (" whatsapp:+2",)]
    df = spark.createDataFrame(rows, "a string")
    got = [(r.s, r.r) for r in df.select(bare_sender("a").alias("s"),
                                         reply_address(bare_sender("a")).alias("r")).collect()]
    assert got == [("+15550100", "whatsapp:+15550100"), ("+15550100", "whatsapp:+15550100"),
                   ("7", "whatsapp:7"), ("", "whatsapp:"), ("WhatsApp:+1", "whatsapp:WhatsApp:+1"),
                   (None, None), ("+2", "whatsapp:+2")]


def test_source_url_and_annotation(spark):
    df = spark.createDataFrame([("../../../docs/intro.md", "hi", "n"),
                                ("../../../docs/a.md.mdx", "hi", None),
                                ("short", None, "n"), ("../../../X.MD", "", "n")],
                               "s string, b string, n string")
    got = df.select(source_url("s").alias("u"), annotate("b", "n").alias("a")).collect()
    base = "https://docs.example.org/"
    assert [r.u for r in got] == [base + "docs/intro", base + "docs/ax", base, base + "X.MD"]
    assert [r.a for r in got] == ["hi (SYSTEM NOTE: n)", "hi", None, " (SYSTEM NOTE: n)"]


def test_template_values_are_not_rescanned(spark):
    df = spark.createDataFrame([("{question}", "q?")], "c string, q string")
    t = "A {context} B {question} {other}"
    got = df.select(fill_template(t, {"context": F.col("c"), "question": F.col("q")})).first()[0]
    assert got == "A {question} B q? {other}"


def test_time_helpers_ignore_session_zone(spark):
    import datetime as dt
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)],
                                   "ts timestamp")
        r = df.select(local_time("ts").alias("t"), local_time("ts", "Asia/Tokyo").alias("k"),
                      utc_date("ts").alias("d"), utc_wall_time("ts").alias("w")).first()
        assert (r.t, r.k, r.d) == ("23:30", "08:30", dt.date(2026, 3, 1))
        assert r.w == dt.datetime(2026, 3, 1, 23, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_json_payload_escaping():
    text = 'a"b\\c\b\f\n\r\t\x01é\U0001F600/'
    out = json_string(text)
    assert out == '"a\\"b\\\\c\\b\\f\\n\\r\\t\\u0001\\u00e9\\ud83d\\ude00/"'
    assert json.loads(out) == text


def test_payload_round_trip(spark):
    # Made-up webhook values chosen to exercise the form encoding.
    values = [(1, "whatsapp:+1 555", "a+b & c=d %41\nnew é 😀"), (2, None, "x"), (3, "y", None),
              (4, "", "")]
    df = spark.createDataFrame(values, "delivery_id long, f string, b string")
    payload = F.concat_ws("&", F.when(F.col("b").isNotNull(), F.concat(F.lit("Body="),
                                                                        F.url_encode("b"))),
                          F.when(F.col("f").isNotNull(), F.concat(F.lit("From="),
                                                                   F.url_encode("f"))),
                          F.lit("Body=repeated"))
    parsed = parse_inbound(df.select("delivery_id", payload.alias("payload")))
    got = {r.delivery_id: (r.from_addr, r.body) for r in parsed.collect()}
    assert got[1] == ("whatsapp:+1 555", "a+b & c=d %41\nnew é 😀")
    assert got[2] == (None, "x")
    assert got[3] == ("y", "repeated")
    assert got[4] == ("", "")


def test_json_body_and_table_context(spark):
    from parley.functions.text import json_body
    from parley.operators.sql import table_context
    df = spark.createDataFrame([("https://a.example/x?q=1",), (None,)], "u string")
    assert [r[0] for r in df.select(json_body("url", "u")).collect()] == [
        '{"url":"https://a.example/x?q=1"}', '{"url":null}']
    spark.range(100).selectExpr("id", "repeat('x', 500) as t", "array(id) as a", "cast(null as int) as empty").createOrReplaceTempView("sample_t")
    df.limit(0).createOrReplaceTempView("empty_t")
    rows = {r.table_name: r for r in table_context(spark, ["sample_t", "empty_t"], 3).collect()}
    assert rows["sample_t"].definition == "CREATE TABLE sample_t (id bigint, t string, a array<bigint>, empty int)"
    samples = [json.loads(s) for s in rows["sample_t"].samples]
    assert len({s["id"] for s in samples}) == 3
    assert all(list(s) == ["id", "t", "a", "empty"] and len(s["t"]) == 200 and s["empty"] is None for s in samples)
    assert rows["empty_t"].samples == []


def test_feed_pages_round_trip(spark, sf01, scratch):
    import json
    import os

    from parley.plans.articles import read_article_feed
    from parley.sources.feed import read_feed_pages
    feed = spark.read.parquet(os.path.join(sf01, "article_feed.parquet")).collect()
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    with open(os.path.join(folder, "page-0.json"), "w") as fh:
        for start in range(0, len(feed), 25):
            recs = [{"id": f"rec{start + i}", "createdTime": "2026-01-01T00:00:00.000Z",
                     "fields": {k: (None if v is None else str(v))
                                for k, v in r.asDict().items()}}
                    for i, r in enumerate(feed[start:start + 25])]
            fh.write(json.dumps({"records": recs, "offset": str(start)}) + "\n")
    records, rejected = read_feed_pages(spark, folder)
    expected = spark.read.parquet(os.path.join(sf01, "article_feed.parquet")) \
        .where("article_id IS NOT NULL")
    assert sorted(map(tuple, records.collect())) == sorted(map(tuple, expected.collect()))
    assert rejected.count() == len(feed) - expected.count()
    assert read_article_feed(spark, sf01).count() > 0


def test_record_api_reader_pages_through_offsets():
    import datetime as dt

    from parley.sources.record_api import RecordApiReader
    # Made-up API pages: three pages chained by offset tokens, one bad record.
    pages = {None: {"records": [{"id": "r1", "fields": {"article_id": "1", "url": "u1",
                                                        "created_at": "2026-01-01T10:00:00Z"}}],
                    "offset": "p2"},
             "p2": {"records": [{"id": "r2", "fields": {"article_id": "x"}},
                                {"id": "r3", "fields": {"article_id": 3, "email": "E@x"}}],
                    "offset": "p3"},
             "p3": {"records": []}}
    seen = []

    def page(offset, size):
        seen.append((offset, size))
        return pages[offset]

    reader = RecordApiReader({"page_size": "2"}, page_fn=page)
    rows = list(reader.read(reader.partitions()[0]))
    assert rows == [(1, "u1", None, dt.datetime(2026, 1, 1, 10, 0), None),
                    (None, None, None, None, None), (3, None, "E@x", None, None)]
    assert seen == [(None, 2), ("p2", 2), ("p3", 2)]


def test_record_api_source_registers(spark):
    from parley.schemas import TABLES
    from parley.sources.record_api import register
    register(spark)
    # Loading resolves the declared schema; no page is fetched until an action.
    df = spark.read.format("record_api").option("url", "http://unused.invalid/feed").load()
    assert df.schema == TABLES["article_feed"]


def test_json_escapes_only_control_and_non_ascii_characters():
    from parley.functions.text import json_string
    assert json_string('a\x7f"\\é\n😀') == '"a\x7f\\"\\\\\\u00e9\\n\\ud83d\\ude00"'
    assert json_string(None) == "null"
