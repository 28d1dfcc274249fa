"""Long conversations cost their length, not its square."""

import hashlib
import json
from parley.operators.models import Conversation, ModelFactory, OfflineChatModel
from parley.streaming.history import reply_in_order


def test_settled_turns_are_read_once_and_replies_depend_on_all_of_them(monkeypatch):
    read, dumps = [], json.dumps
    monkeypatch.setattr("parley.operators.models.json.dumps", lambda value, **options: read.append(value) or dumps(value, **options))
    client, turns = OfflineChatModel("m"), Conversation([{"role": "system", "content": "be brief"}])
    for n in range(50):
        turns.settled = len(turns)
        turns.append({"role": "user", "content": f"message {n}"})
        read.clear()
        reply = client.complete(turns, temperature=1)
        assert len(read) <= 4  # the new message, the two turns since the last call, and the parameters
        text = dumps(list(turns), ensure_ascii=False, sort_keys=True) + dumps({"temperature": 1})
        assert hashlib.sha256(text.encode()).hexdigest()[:16] in reply
        turns.append({"role": "assistant", "content": reply})


def test_a_history_is_one_row_ahead_of_its_messages(spark):
    # Messages and histories are made up for the test.
    messages = spark.sql("SELECT 's' || id % 2 AS sender, id AS delivery_id, 'body ' || id AS body, timestamp'2026-01-01' AS received_at FROM range(40)")
    histories = spark.createDataFrame([("s0", [("user", "a"), ("assistant", "b")]), ("s9", [("user", "c")])],
                                      "sender string, history array<struct<role:string,content:string>>")
    seen = reply_in_order(messages, histories, ModelFactory(options=(("talk", lambda m: str(len(m))),)), "prompt").collect()
    assert len(seen) == 40
    for r in seen:
        assert int(r.reply) == 2 + (2 if r.sender == "s0" else 0) + 2 * (r.delivery_id // 2)
