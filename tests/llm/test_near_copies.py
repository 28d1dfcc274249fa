import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from parley.llm import lattice, minhash
from parley.llm.components import connected_components
from parley.llm.flat_text import find_words


def groups(links, nodes):
    """Smallest node reachable from each node, step by step."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_words_end_at_white_space_and_texts():
    words = find_words(pa.array(["Ab  cd", "", None, " x\ny", "cd", "ab"]))
    assert words.text_no.tolist() == [0, 0, 3, 3, 4, 5]
    assert words.hashes[0] == words.hashes[5] and words.hashes[1] == words.hashes[4]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdefghij") + str(rng.randrange(50)) for _ in range(120)] for _ in range(4)]
    texts = []
    for i in range(60):
        words = list(base[i % 4])
        for _ in range(rng.randrange(0, 7)):
            words[rng.randrange(120)] = f"new{rng.randrange(999)}"
        texts.append(" ".join(words))
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(60), 2)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups(links, range(60))
    found = minhash.near_copies(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == want
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}


def test_a_pair_is_compared_in_the_first_band_it_really_shares():
    """The sketches agree in every band by their last bits; only the keys tell that band 0 isn't shared."""
    keys = np.arange(2 * minhash.BANDS).reshape(2, -1)
    keys[:, 3:] = 99
    sketch = bytes(minhash.BANDS * minhash.ROWS)

    def piece(band):
        return pa.RecordBatch.from_pydict({"set_id": [1, 2], "root": [1, 2], "sketch": [sketch] * 2, "bands": keys.tolist(),
                                           "band": [band] * 2, "bucket": [99] * 2, "low": [0] * 2, "high": [0] * 2})

    assert [r for b in minhash._undecided([piece(3)]) for r in b["set_id"].to_pylist()] == [1, 2]
    assert not list(minhash._undecided([piece(4)]))


def test_near_copies_of_odd_rows(spark, odd_docs, no_docs):
    found = minhash.near_copies(spark, odd_docs).collect()
    assert len(found) == 10
    by_id = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found}
    assert by_id[1] == (9, 1, True) and by_id[2] == (9, 1, False)
    assert by_id[3] == (0, 3, True) and by_id[5] == (0, 5, True) and by_id[6] == (1, 6, True)
    assert minhash.near_copies(spark, no_docs).count() == 0
    kept = minhash.one_of_each_group(spark, odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 4, 5, 6, 7, 8]


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(0)
    x = rng.normal(0, 2, (200, 8))
    point = lattice.nearest_points(x)
    assert ((point * 2) % 1 == 0).all() and (point.sum(axis=1) % 2 == 0).all()
    away = ((x - point) ** 2).sum(axis=1)
    others = ((x[:, None] - point[:, None] - lattice.SHORTEST) ** 2).sum(axis=2)
    assert len(lattice.SHORTEST) == 240 and (away <= others.min(axis=1) + 1e-9).all()


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = [centres[i % 12] + rng.normal(0, 0.12, 16) for i in range(150)] + [centres[0]] * 5
    labels = [i % 2 for i in range(155)]
    unit = np.array(vectors, dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    want = groups(list(zip(*np.nonzero(linked))), range(155))
    rows = [(i, [float(x) for x in v], label) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (None, rows[0][1], 0)]
    found = lattice.similar_vectors(spark, spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    assert len(found) == 160
    got = {r.vec_id: r for r in found}
    assert sum(got[i].n_links for i in range(155)) >= 0.98 * linked.sum()
    assert sum(got[i].component_id == want[i] for i in range(155)) >= 150
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in (200, 201, 202, 203))
    assert got[None].n_links == 0
