"""Late answers, long histories and erasure, against plain versions of the rules."""

import os

import pytest

from parley.operators.models import ModelFactory
from parley.plans import upkeep
from parley.sources.tables import read_table


def talk(rule):
    return ModelFactory(options=(("talk", rule),))


@pytest.fixture()
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_unanswered_messages_are_answered_in_order(spark, base, scratch):
    def model(messages):
        if "a" not in messages[-1]["content"]:
            raise TimeoutError("made up")
        return f"reply after {len(messages) - 2}"

    log = read_table(spark, base, "exchanges")
    rows = sorted(log.where("sender is not null").collect(), key=lambda r: (r.created_at, r.id))
    turns, want = {}, {}
    for r in rows:
        seen, answered = turns.setdefault(r.sender, 0), r.response is not None
        if not answered and r.message:
            answered = "a" in r.message
            want[r.id] = (r.sender, seen, f"reply after {seen}" if answered else None)
        turns[r.sender] += 2 * answered
    found = upkeep.retry_unanswered(spark, base, scratch, talk(model)).collect()
    assert {r.id: (r.sender, r.n_turns, r.response) for r in found} == want and want
    assert all((r.error is None) == (r.response is not None) for r in found)
    again = {r.id: r for r in spark.read.parquet(f"{scratch}/exchanges").drop("batch_id").collect()}
    assert len(again) == log.count()
    for r in log.collect():
        late = want[r.id][2] if r.id in want else r.response
        assert (again[r.id].message, again[r.id].response, again[r.id].created_at) == (r.message, late, r.created_at)
    rest = upkeep.answer_unanswered(spark, spark.read.parquet(f"{scratch}/exchanges").drop("batch_id"), f"{scratch}-2", talk(lambda m: "now"))
    assert {r.id for r in rest.collect()} == {i for i, w in want.items() if w[2] is None}


def plain_fold(history, budget):
    sizes = [len(t[1] or "") if t else 0 for t in history or []]
    if sum(sizes) <= budget:
        return 0
    starts = [i for i, t in enumerate(history) if t and t[0] == "user" and sum(sizes[i:]) <= budget]
    return min(starts, default=len(history))


def test_long_histories_are_folded_whole(spark, scratch):
    def model(messages):
        text = messages[-1]["content"].removeprefix(upkeep.SUMMARY_PROMPT)
        if "broken" in text:
            raise TimeoutError("made up")
        # Keeps the numbers of all turns it saw, so that nothing can go missing unseen.
        return " ".join(w for w in text.split() if w.startswith("#"))

    # Made-up conversations.
    def turns(n, size):
        return [("user" if i % 2 == 0 else "assistant", f"#{i} " + "x" * size) for i in range(n)]

    stored = {"short": turns(4, 5), "exact": [("user", "x" * 60), ("assistant", "y" * 40)], "long": turns(90, 20), "huge turn": turns(3, 500),
              "no user": [("assistant", f"#{i} " + "z" * 30) for i in range(9)], "none": None, "empty": [],
              "odd": [None, ("user", None), ("system", "#0 " + "x" * 99), ("user", "#1")], "broken": [("user", "broken " + "x" * 99), ("user", "hi")]}
    rows = spark.createDataFrame([(s, h, None) for s, h in stored.items()],
                                 "sender string, history array<struct<role:string,content:string>>, updated_at timestamp_ntz")
    found = {r.sender: r for r in upkeep.fold_histories(spark, rows, scratch, talk(model), 100).collect()}
    written = {r.sender: r.history for r in spark.read.parquet(f"{scratch}/histories").collect()}
    assert set(found) == set(written) == set(stored)
    for sender, history in stored.items():
        n = plain_fold(history, 100)
        plain = [tuple(t) if t else None for t in found[sender].recent]
        assert (found[sender].n_folded, plain) == (n, (history or [])[n:]), sender
        if n == 0 or sender == "broken":
            assert found[sender].summary is None
            assert written[sender] is None if history is None else [t and tuple(t) for t in written[sender]] == history
        else:
            folded = [t[1].split()[0] for t in history[:n] if t and t[1]]
            assert found[sender].summary.split() == folded
            assert tuple(written[sender][0]) == ("system", found[sender].summary)
    assert found["long"].n_folded > 80 and found["broken"].n_folded == 1


def test_erased_people_leave_nothing_behind(spark, base, scratch):
    people = read_table(spark, base, "exchanges").select(upkeep.person("sender").alias("person")).where("person like '%7'")
    erased = upkeep.erase_people(spark, base, people, f"{scratch}/one")
    counts = {r.table_name: r["count"] for r in spark.read.parquet(f"{scratch}/one/counts").collect()}
    assert set(counts) >= {"exchanges", "inbound_messages", "embedding_cache"} and erased.count() == sum(counts.values())
    for name in [*upkeep.PERSONAL, "embedding_cache"]:
        left = spark.read.parquet(f"{scratch}/one/{name}.parquet")
        assert left.count() + counts.get(name, 0) == read_table(spark, base, name).count()
    for name in ("routes", "rag_questions"):
        read_table(spark, base, name).write.parquet(f"{scratch}/one/{name}.parquet")
    assert upkeep.erase_people(spark, f"{scratch}/one", people, f"{scratch}/two").isEmpty()
