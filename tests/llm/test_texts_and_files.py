import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parley.llm import main_text, mixture, subwords, token_files, vantage

PAGES = [
    (f"https://shop.example/{i}", f"""<html><head><title>t</title></head><body><nav><a href="/">Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><div id="post-{i}" class="entry post-{i}"><h1>Tom &amp; Ann {i}</h1>
      <p>First <b>bold</b>&nbsp;text<br>goes   on<p>Second one<ul><li>a<li>b</ul><form>Search</form></div>
      <div class="comments"><p>{'Nice! ' * 50}</p></div><footer>End</footer>""") for i in range(5)
]


def test_main_text_of_pages(spark):
    rows = [(i, *page) for i, page in enumerate(PAGES)] + [
        (10, "https://shop.example/x", None), (11, None, "<p>alone"), (12, "https://shop.example/y", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1))
    found = {r.page_id: r for r in main_text.main_texts(spark, pages).collect()}
    assert len(found) == 8
    assert found[2].text == "Tom & Ann 2\nFirst bold text goes on\nSecond one\na\nb" and found[2].n_chars == len(found[2].text)
    assert found[10].text == "" == found[12].text and found[11].text == "alone"
    assert main_text.main_texts(spark, pages.limit(0)).count() == 0


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'>{}</div>",
    "<div id='content-sidebar-wrap'><div>{}</div><div class=sidebar>Links</div></div>",
    "<article class='post no-comments'>{}</article>",
    "<form id=aspnetForm><div>{}</div><div class=comments><p>" + "Nice! " * 50 + "</div></form>",
    "<div class=widget><article>{}</article></div><div class=related><article>Another one</article></div>",
])
def test_wrappers_of_the_article_are_not_set_aside(page):
    assert main_text.Page(page.format("<h1>Title</h1><p>All of the article's text")).text() == "Title\nAll of the article's text"


def test_no_part_of_the_article_is_left_out():
    body = "<p>" + "The body of the article. " * 9
    page = main_text.Page(f"<div><a href=/>Home</a></div><div class=post><h1>Title</h1><p>Intro</p><div class=body>{body}</div></div>")
    assert page.text().startswith("Title\nIntro\nThe body")
    other = main_text.Page(f"<div class=teaser>Read on</div><article>{body}</article>")
    assert other.text(main_text.path_number(">div.teaser")).startswith("The body")  # the path that other pages of the host use


def test_other_pages_of_a_host_tell_what_is_a_box(spark):
    """Made-up pages with a box that no tag or name marks; one page has another template, and one host only copies."""
    def page(i):
        story = " ".join(f"word{i}x{j}" for j in range(40))
        return f"<body><div class=top>All prices include tax and delivery.</div><div class=post><h1>Story {i}</h1><p>{story}</div>"

    other = "<body><div class=top><h2>About us</h2><p>We have sold tea since 1850.</div>"
    rows = ([(i, f"http://a.example/{i}", page(i)) for i in range(12)] + [(12, "http://a.example/about", other)]
            + [(20 + i, f"http://b.example/{i}", page(0)) for i in range(4)] + [(30, None, page(0))])
    found = {r.page_id: r.text for r in main_text.main_texts(
        spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i].startswith(f"Story {i}\nword{i}x0 ") for i in range(12))
    assert found[12] == "About us\nWe have sold tea since 1850."
    assert "word0x39" in found[20] and found[30].startswith("All prices")  # nothing tells the box from the story


def test_pages_take_time_in_proportion_to_their_length():
    cells = main_text.Page("<table><tr>" + "<td>cell" * 100_000)
    assert cells.text().count("cell") == 100_000 and set(cells.parents) == {0, 1}
    nested = main_text.Page("<div class=related>" * 20_000 + "<article>text" + "</p></section>" * 20_000)
    assert nested.text() == "text"


def test_targets_fill_up_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 50), (None, 10)], "source string, source_size long")
    found = {r.source: r.target for r in mixture.source_targets(sizes).collect()}
    assert found["a"] == 200 and found["c"] == 100 and found[None] == 20 and abs(found["b"] - (1.5 * 1160 - 320)) < 1e-6


def test_mixture_takes_whole_passes_then_a_weighted_draw(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 40 + 1).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 == 0, "small").otherwise("large").alias("source"))
    found = mixture.mix(docs).collect()
    assert found == mixture.mix(docs).collect() and len(found) == 3000
    for source in ("small", "large"):
        part = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.copies for r in part) - part[0].target) <= 20
        assert {r.copies for r in part} <= {0, 1, 2}
    odd = mixture.mix(odd_docs).collect()
    assert len(odd) == 10 and all(r.copies <= 2 for r in odd)
    assert mixture.mix(no_docs).count() == 0
    assert mixture.mixed_rows(odd_docs).columns == odd_docs.columns


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.default_vocabulary()


def test_segmentations_decode_to_the_text(spark, vocabulary, odd_docs, no_docs):
    found = subwords.encode(spark, odd_docs, vocabulary).collect()
    assert len(found) == 10 and all(r.lossless and r.n_ids == len(r.ids) for r in found)
    assert found == subwords.encode(spark, odd_docs, vocabulary).collect()
    assert found != subwords.encode(spark, odd_docs, vocabulary, seed=1).collect()
    assert subwords.encode(spark, no_docs, vocabulary).count() == 0


def test_segmentations_are_drawn_in_proportion(vocabulary):
    def paths(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if rest[:n] in vocabulary.ids:
                piece = vocabulary.ids[rest[:n]]
                yield from (((piece, *more), vocabulary.weight[piece] * w) for more, w in paths(rest[n:]))

    want = dict(paths("▁thorn"))
    total = sum(want.values())
    n = 20_000
    ids, bounds = subwords.sample(vocabulary, ["thorn"] * n, np.arange(n, dtype=np.uint64) * np.uint64(7919))
    seen = Counter(tuple(ids[a:b].tolist()) for a, b in zip(bounds, bounds[1:]))
    assert all(abs(seen[path] / n - w / total) < 0.02 for path, w in want.items())


def test_every_piece_can_be_drawn(vocabulary):
    pieces = {x: i for x, i in vocabulary.ids.items() if ord(x[0]) < 0xF0000}
    texts = [x.replace("▁", " ") for x in pieces]
    assert all(len(vocabulary.words(text)) == 1 for text in texts)
    _, last, _, ids = subwords.forward(vocabulary, texts)
    assert all(ids[node, len(x) - 1] == i for node, (x, i) in zip(last, pieces.items()) if x != "▁")
    for piece in ("...", "->", "==", "),", "</", "----"):
        drawn, _ = subwords.sample(vocabulary, ["a" + piece] * 5000, np.arange(5000, dtype=np.uint64) * np.uint64(7919))
        assert vocabulary.ids[piece] in drawn


def test_documents_are_stitched_across_blocks(spark, scratch):
    rng = np.random.default_rng(4)
    lengths = [0, 0, 25, 3, *rng.integers(0, 12, 40).tolist(), 7]
    for name, close in (("a.bin", True), ("b.bin", False)):
        tokens = np.concatenate([np.append(rng.integers(0, 9, n), 9) for n in lengths]).astype(np.uint16)
        (tokens if close else tokens[:-1]).tofile(os.path.join(scratch, name))
    open(os.path.join(scratch, "empty.bin"), "w").close()
    found = token_files.document_lengths(spark, scratch, end_id=9, block_tokens=10).orderBy("path", "document").collect()
    assert [r.n_tokens for r in found] == lengths * 2
    assert [r.start for r in found[:4]] == [0, 1, 2, 28]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(300, 8)), 2, axis=0).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (800, [0.0] * 8), (900, [float("inf")] * 8)]
    found = vantage.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0, k=5)
    got = {(r.query_id, r.rank): r.vec_id for r in found.collect()}
    exact = vectors.astype(float)
    for q in range(0, 600, 100):
        away = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        assert [got[q, r] for r in range(1, 6)] == np.lexsort((np.arange(600), away))[:5].tolist()
    assert len(got) == 30


def test_relaxed_search_stays_close():
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(2000, 4))
    tree = vantage.VantageTree.build(np.arange(2000), vectors)
    exact, _ = tree.search(np.arange(50), vectors[:50], 10)
    relaxed, _ = tree.search(np.arange(50), vectors[:50], 10, relax=1.5)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, relaxed)]) >= 0.9
