import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parley.llm import source_audit as audit


def terms_of(text):
    found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in found]


def plain_divergence(rows):
    """The whole audit, term by term."""
    groups, n, docs = defaultdict(set), Counter(), Counter()
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = terms_of(text)
        n.update((lang, source, t) for t in terms)
        docs.update((lang, t) for t in set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for (of, t), k in docs.items() if of == lang and k >= 10]
        total = {s: sum(n[lang, s, t] for t in kept) for s in sources}

        def rate(count, total):
            return 1 + 10**9 * (count + 2) // (total + 2 * len(kept))

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        for s in sources:
            p = {t: rate(n[lang, s, t], total[s]) for t in kept}
            pairs = [(-sum(differ(p[t], rate(n[lang, o, t], total[o])) for t in kept), o.encode(), o) for o in sources - {s}]
            top = []
            for t in kept:
                q = rate(sum(n[lang, o, t] for o in sources), sum(total.values()))
                if n[lang, s, t] and p[t] > q:
                    top.append((-differ(p[t], q), t.encode(), t))
            for part, found in (("pair", sorted(pairs)), ("term", sorted(top)[:10])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def made_up_rows():
    rng = random.Random(8)
    stock = ["The", "the", "THE", "abcdefgh", "abcdefghi", "abcdefgh-abcdefghij", "ÉTÉ", "été", "日本", "x1y", "a_b", "_", "42", "😀", "longerwordthansixteen"]
    stock += ["".join(rng.choices("abc", k=rng.randrange(1, 20))) for _ in range(60)]
    rows = [(" ".join(rng.choices(stock, k=rng.randrange(30))), rng.choice(["en", "en", "fr", None]), rng.choice(["web", "web", "news", "", None, "é"]))
            for _ in range(500)]
    return rows + [(None, "en", "empty"), ("", "de", "one"), ("ein", "de", "two"), ("x" * 50_000, "en", "web")] + rows[:3]


@pytest.mark.parametrize("part_rows", [40, audit.PART_ROWS])
def test_divergence_matches_brute_force(spark, part_rows):
    rows = made_up_rows()
    found = audit.divergence(spark, spark.createDataFrame(rows, "text string, lang string, source string"), part_rows)
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_divergence(rows)


def test_small_slices_count_alike(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string").coalesce(1)
    counts = [{tuple(r) for r in audit.term_counts(docs, size).collect()} for size in (100, 10**7)]
    assert counts[0] == counts[1]
    assert sum(r[3] for r in counts[0]) == sum(len(terms_of(t)) for t, _, _ in rows)


def test_pointers_sort_by_group_and_word():
    rng = random.Random(1)
    words = ["".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 25]))).encode() for _ in range(3_000)]
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    group = np.array([rng.randrange(3) for _ in words])
    order, head = audit.sort_words(np.frombuffer(b"".join(words), np.uint8), starts, ends, group)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (group[i], words[i], i))
    keys = [(group[i], words[i]) for i in order]
    assert head.tolist() == [i == 0 or keys[i] != keys[i - 1] for i in range(len(keys))]


def test_rates_of_huge_counts(spark):
    rows = spark.createDataFrame([(9 * 10**17, 10**18, 3)], "n long, total long, terms long")
    assert rows.select(audit._rate("n", "total", "terms")).first()[0] == 1 + 10**9 * (9 * 10**17 + 2) // (10**18 + 6)


def test_odd_documents(spark, odd_docs, no_docs):
    found = audit.divergence(spark, odd_docs)
    assert found.where("part = 'pair'").count() == 6 + 2  # four languages: three sources in one, two in another
    assert audit.divergence(spark, no_docs).isEmpty()
