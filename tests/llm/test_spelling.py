import random
import re
import zlib
from collections import Counter

import pytest

from parley.llm import spelling


def near(a, b):
    """Whether two words are one inserted, deleted or replaced letter apart."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_words(rows):
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            at = h % len(run)
            n[run[:at] + run[at + 1:] if h % 31 == 0 else run] += 1
    return {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}


def plain_forms(words):
    rows = {}
    for w, n in words.items():
        others = [v for v in words if near(v, w)]
        best = min(others, key=lambda v: (-words[v], v), default=None)
        rows[w] = (best if best and words[best] >= 10 * n else None, n, len(others))
    root = {}
    for w in words:
        root[w] = w
        while rows[root[w]][0]:
            root[w] = rows[root[w]][0]
    return {(w, f, root[w], n, k, words[f] if f else None) for w, (f, n, k) in rows.items()}


def made_up_words(rng, n):
    return {"".join(rng.choices("abé", k=rng.choice([7, 8, 9, 15, 16]))): rng.randrange(2, 3000) for _ in range(n)}


@pytest.mark.parametrize("limits", [{}, {"index_rows": 100, "large": 20}])
def test_near_words_match_brute_force(spark, limits):
    words = made_up_words(random.Random(2), 700)
    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    found = [tuple(r) for r in spelling.near_words(rows, len(words), **limits).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, words[b]) for a in words for b in words if near(a, b)}


def test_forms_lead_to_their_roots(spark):
    words = made_up_words(random.Random(4), 300) | {"letters": 3, "lettters": 40, "lettterss": 500, "lettterssx": 9_000, "x" * 20_000: 2}
    found = spelling.with_forms(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == plain_forms(words)


def test_words_of_documents(spark):
    rng = random.Random(6)
    stock = ["Letters", "LETTERS", "étrangère", "ÉTRANGÈRE", "schließlich", "straße", "ice-cream", "naïve", "x×yzabc÷d", "Spelling's"]
    rows = [(i, " ".join(rng.choices(stock, k=60))) for i in range(60)] + [(None, "letters letters"), (1, None), (1, "")]
    found = spelling.corpus_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == set(plain_words([("" if i is None else i, t) for i, t in rows]).items())


def test_odd_documents(spark, odd_docs, no_docs):
    found = spelling.with_forms(spelling.corpus_words(odd_docs)).collect()
    assert {r.word for r in found} == {"x" * 30_000} & {r.word for r in found}
    assert spelling.with_forms(spelling.corpus_words(no_docs)).isEmpty()
