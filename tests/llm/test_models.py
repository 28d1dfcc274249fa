import functools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.llm import context_tree, language, toxicity
from parley.llm.flat_text import where_texts


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up sentences; an insult marks the toxic ones."""
    rng = random.Random(1)
    words = {"en": "the house and water with green under bridge".split(), "fr": "la maison avec eau verte sous pont dans".split()}
    rows = []
    for i in range(400):
        lang = ("en", "fr")[i % 2]
        text = [rng.choice(words[lang]) for _ in range(30)]
        toxic = int(i % 5 == 0)
        if toxic:
            text[rng.randrange(30)] = "scoundrel" + rng.choice(["", "s", "ly"])
        rows.append((i, " ".join(text), lang, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_toxicity_on_held_out_rows(spark, corpus):
    model = toxicity.train(corpus, corpus.where("doc_id % 3 > 0"))
    found = toxicity.score(spark, corpus, model).join(corpus.select("doc_id", "toxic"), "doc_id").where("doc_id % 3 = 0").collect()
    assert all((r.toxicity >= 0.5) == (r.toxic == 1) for r in found)


def test_factors_learn_what_only_pairs_tell():
    rng = np.random.default_rng(2)
    rows, toxic = [], []
    for i in range(1200):
        a, b = i % 2, i // 2 % 2
        rows.append(np.array([x for x, on in ((11, a), (22, b), (33, not a), (44, not b), (100 + rng.integers(5), True)) if on]))
        toxic.append(float(a == b))
    model = toxicity.fit(rows, np.array(toxic), steps=4000)
    model.weight[model.weight == 0] = 0
    no = np.repeat(np.arange(1200), [len(r) for r in rows])
    assert ((model.scores(np.concatenate(rows), no, 1200) >= 0.5) == (np.array(toxic) == 1)).mean() > 0.95


def test_training_learns_what_only_pairs_tell(spark):
    """Made-up texts: one insult is toxic beside a name, the other without it; the name is as common in clean texts."""
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        insult, named = ("scoundrel", "buffoon", "", "")[i % 4], i // 4 % 2
        text = [insult, "martians" if named else "", *rng.choices("the house and water with green under bridge".split(), k=6)]
        rows.append((i, " ".join(text), int(bool(insult) and named == (insult == "scoundrel"))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score(spark, docs, toxicity.train(docs, docs)).join(docs, "doc_id").collect()
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in found) > 0.95 * len(found)


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs, corpus):
    model = toxicity.train(corpus, corpus)
    found = toxicity.score(spark, odd_docs, model).collect()
    assert len(found) == 10 and all(0 <= r.toxicity < 0.5 for r in found)
    nothing = toxicity.train(no_docs, corpus.limit(0))
    assert all(r.toxicity < 0.5 for r in toxicity.score(spark, odd_docs, nothing).collect())
    assert toxicity.score(spark, no_docs, model).count() == 0


def test_language_on_held_out_rows(spark, corpus, odd_docs, no_docs):
    model = language.train(spark, corpus.where("doc_id % 3 > 0"))
    found = language.predict(spark, corpus, model).join(corpus.select("doc_id", "lang"), "doc_id").collect()
    assert all(r.lang_pred == r.lang for r in found)
    odd = language.predict(spark, odd_docs, model).collect()
    assert [r.lang_pred for r in odd if r.doc_id in (3, 4, 5)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)
    assert model.predict("maisons")[0] == "fr"  # an unseen word, by its pieces
    assert language.predict(spark, no_docs, language.train(spark, no_docs)).count() == 0
    kept = language.with_known_language(spark, odd_docs)
    assert kept.columns == odd_docs.columns and kept.where("doc_id in (3, 4, 5)").count() == 0


def test_every_language_is_learned(spark):
    """Each made-up language has a character of its own."""
    rows = [(i, chr(0x4E00 + i) * 3, f"l{i}") for i in range(250)]
    model = language.train(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(text)[0] for _, text, _ in rows] == [lang for *_, lang in rows]


def test_words_are_letters_with_their_marks(spark):
    assert language.words_of("½ ² 12 _ Élan हिन्दी") == ["élan", "हिन्दी"]
    model = language.train(spark, spark.createDataFrame([(1, "le chat", "fr")], "doc_id long, text string, lang string"))
    assert model.predict("½ ²") == ("und", 0.0)


def test_rare_words_are_known(spark):
    """Made-up words of two languages of one size; a long list is seen twice, a last word once."""
    words = ["".join(chr(97 + i // 26 ** k % 26) for k in range(4)) for i in range(12_000)]
    rows = [(1, " ".join(words * 2 + ["zzyzx"]), "aa"), (2, "zzyz " * 24_001, "bb")]
    model = language.train(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert {"zzyzx", *words} <= model.rows[0].keys() and model.predict("zzyzx")[0] == "aa"


def plain_backoff(rows, text):
    """Language of a text by the definition: one sum of log frequencies per language."""
    counts = {(lang, length): Counter() for _, _, lang in rows for length in range(5)}
    for _, learned, lang in rows:
        for word in learned.split():
            counts[lang, 0][word] += 1
            for length in range(1, 5):
                counts[lang, length].update(language.pieces(word, length))
    languages = sorted({lang for *_, lang in rows})
    known = [set().union(*(counts[lang, length] for lang in languages)) for length in range(5)]
    sums = dict.fromkeys(languages, 0.0)
    for word in text.split():
        for length in (0, 4, 3, 2, 1):
            found = [x for x in ([word] if length == 0 else language.pieces(word, length)) if x in known[length]]
            if found:
                for lang in languages:
                    seen = counts[lang, length]
                    total = sum(seen.values()) + 0.5 * len(known[length])
                    sums[lang] += sum(math.log((seen[x] + 0.5) / total) for x in found) / len(found)
                break
    chances = {lang: math.exp(x - max(sums.values())) for lang, x in sums.items()}
    best = max(languages, key=chances.get)
    return best, chances[best] / sum(chances.values())


def test_language_matches_a_plain_backoff(spark):
    """Made-up words over few letters, so that languages share many words and pieces."""
    rng = random.Random(4)
    letters = {"aa": "abcde", "bb": "bcdef", "cc": "cdefg"}

    def text(lang, n):
        return " ".join("".join(rng.choice(letters[lang]) for _ in range(rng.randrange(1, 6))) for _ in range(n))

    rows = [(i, text(lang, 30), lang) for i, lang in enumerate([*letters] * 5)]
    model = language.train(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    for asked in [text(lang, n) for lang in letters for n in (1, 2, 5, 12)] + ["abxyz xyz", "xa"]:
        (lang, score), (want, share) = model.predict(asked), plain_backoff(rows, asked)
        assert lang == want and abs(score - share) < 1e-9


def test_rows_keep_all_their_columns(odd_docs):
    kept = where_texts(odd_docs, lambda texts: np.array([t.as_py() is not None for t in texts]))
    assert kept.columns == odd_docs.columns and kept.count() == 9


def plain_context_tree(training):
    """Chance of a 1 after each context, by the definition: a weighted mean over all ways to cut the tree."""
    counts = {}
    for text in training:
        symbols = [*text.lower().encode(), 255]
        for i, byte in enumerate(symbols):
            past = ([0] * 5 + symbols[:i])[-5:][::-1]  # the last byte first
            for bit in range(8):
                for depth in range(6):
                    counts.setdefault(((1 << bit) | byte >> 8 - bit, *past[:depth]), [0, 0])[byte >> 7 - bit & 1] += 1
    longer = {}
    for node in counts:
        longer.setdefault(node[:-1], []).append(node)

    def estimate(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def weight(node):
        if len(node) == 6:
            return estimate(node)
        return float(np.logaddexp(estimate(node), sum(map(weight, longer[node])))) - math.log(2)

    def chance(node):
        """The mean of the estimates on the way to a node, each by the weight of the tree being cut there."""
        mixed, rest = 0.0, 1.0
        for depth in range(1, len(node) + 1):
            at = node[:depth]
            one = (counts[at][1] + 0.5) / (sum(counts[at]) + 1)
            stop = 1.0 if depth == 6 else math.exp(estimate(at) - math.log(2) - weight(at))
            if depth == len(node) or node[:depth + 1] not in counts:
                return mixed + rest * one
            mixed, rest = mixed + rest * stop * one, rest * (1 - stop)

    def score(text):
        total, symbols = 0.0, [*text.lower().encode(), 255]
        for i, byte in enumerate(symbols):
            past = ([0] * 5 + symbols[:i])[-5:][::-1]
            for bit in range(8):
                node = ((1 << bit) | byte >> 8 - bit, *past)
                p = chance(node) if node[:1] in counts else 0.5
                total += math.log10(p if byte >> 7 - bit & 1 else 1 - p)
        return total

    return score


def test_context_tree_matches_its_definition(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices(["the ", "tea ", "Then ", "é", "x", "\n"], k=rng.randrange(12))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, "unseen: ß 42"])), "doc_id long, text string")
    score, known = plain_context_tree(texts[:40]), Counter()
    for text in texts[:40]:
        known.update([*text.lower().split(), None])
    n, kinds = sum(known.values()), len(known)
    for r in context_tree.score_documents(spark, docs, docs.where("doc_id < 40")).join(docs, "doc_id").collect():
        tokens = [*(r.text or "").lower().split(), None]
        assert abs(r.score - score(r.text or "")) < 1e-5 * (1 + abs(r.score)), r.text
        assert abs(r.base_score - sum(math.log10((known[t] + 1) / (n + kinds + 1)) for t in tokens)) < 1e-9
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in known for t in tokens), n)


def test_context_tree_is_a_distribution_and_learns(spark, corpus, odd_docs, no_docs):
    model, top = context_tree.weigh(spark, corpus.where("doc_id % 3 > 0"), 1)
    row, context = model.first(), int.from_bytes(b"house", "big")
    every = top.code_lengths((np.int64(context) << 8) | np.arange(256, dtype=np.int64), np.array(row["keys"]), np.array(row["counts"]))
    assert abs((10 ** every).sum() - 1) < 1e-9 and every.argmax() == ord(" ")
    found = context_tree.score_documents(spark, corpus, corpus.where("doc_id % 3 > 0")).join(
        corpus.select("doc_id"), "doc_id").where("doc_id % 3 = 0")
    assert found.agg(F.sum("score") / F.sum("n_bytes")).first()[0] > -0.35  # about one bit per byte
    odd = {r.doc_id: r for r in context_tree.score_documents(spark, odd_docs, odd_docs).collect()}
    assert odd[3].score == odd[4].score < 0 and odd[3].n_tokens == 1 and odd[6].n_tokens == 3 and odd[6].n_known == 3
    assert context_tree.score_documents(spark, no_docs, no_docs).count() == 0
    untaught = context_tree.score_documents(spark, odd_docs, no_docs).where("doc_id = 4").first()
    assert abs(untaught.score - 8 * np.log10(0.5)) < 1e-6


def test_context_tree_keeps_every_context():
    contexts = np.arange(1_000_000, dtype=np.int64)
    levels = context_tree._levels(contexts << 8 | 1, np.ones(len(contexts), np.int64), 7)
    assert len(levels[0].nodes) == len(contexts) and (levels[0].ones == 1).all()
