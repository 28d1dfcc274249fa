"""Outbox delivery, cache appends, live extraction and completion bodies."""

import json
import os
from parley.operators.models import first_choice_col
from parley.operators.vectors import append_to_cache


class FlakySender:
    """A stand-in sender that fails for one made-up recipient and logs calls."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return self

    def send(self, recipient, body):
        with open(os.path.join(self.folder, "calls.txt"), "a") as fh:
            fh.write(f"{recipient}\t{body}\n")
        if recipient == "whatsapp:bad":
            raise RuntimeError("made-up refusal")


def test_cache_append_continues_ids_and_skips_cached(spark, scratch):
    import datetime as dt
    path = os.path.join(scratch, "cache")
    spark.createDataFrame([(5, "m", "a", [1.0], dt.datetime(2026, 1, 1))],
                          "vec_id long, model string, text string, embedding array<float>, "
                          "created_at timestamp_ntz").write.parquet(path)
    new = spark.createDataFrame([("a", "m", [2.0]), ("b", "m", [3.0]), ("c", "m", [4.0])],
                                "text string, model string, embedding array<float>")
    added = append_to_cache(new, path, dt.datetime(2026, 2, 1)).collect()
    assert sorted(r.vec_id for r in added) == [6, 7] and {r.text for r in added} == {"b", "c"}
    assert append_to_cache(new, path).count() == 0
    assert spark.read.parquet(path).count() == 3


class PageStub:
    """Made-up pages keyed by url, for fetch tests without a network."""

    def __init__(self, pages):
        self.pages = pages

    def fetch(self, url):
        if url not in self.pages:
            return None, None, "URLError: unreachable"
        status, html = self.pages[url]
        return status, html, None


def test_first_choice_of_completion_body(spark):
    body = json.dumps({"choices": [{"message": {"role": "assistant", "content": "hi"}},
                                   {"message": {"role": "assistant", "content": "no"}}]})
    df = spark.createDataFrame([(body,), ("{}",), (None,)], "b string")
    assert [r[0] for r in df.select(first_choice_col("b")).collect()] == ["hi", None, None]
