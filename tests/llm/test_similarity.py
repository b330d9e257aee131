import os

import numpy as np
import pytest
from helpers import components, shingles

from bourse.llm import lattice_links, ngram_join
from bourse.llm.components import connected_components
from bourse.llm.count_tree import count_vector, overlap_pairs
from bourse.llm.lattice_links import embedding_links, lattice_keys, nearest_e8
from bourse.llm.ngram_join import ngram_components, one_per_component


def _near(a, b, percent):
    shared = len(a & b)
    return bool(a and b) and 100 * shared >= percent * (len(a) + len(b) - shared)


def test_overlap_bound_loses_no_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, (20, 120), dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[k % 20][: 120 - k // 9], base[(k + 1) % 20][: k // 15]])) for k in range(200)]
    i, j, _ = overlap_pairs(np.stack([count_vector(s) for s in sets]), 80)
    found = set(zip(i.tolist(), j.tolist()))
    assert len(found) == len(i)
    plain = [set(s.tolist()) for s in sets]
    true = {(a, b) for a in range(200) for b in range(a + 1, 200) if _near(plain[a], plain[b], 80)}
    assert true and true <= found and len(found) < 200 * 199 / 2


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_documents_against_all_pairs(spark, data_dir, folder):
    docs = spark.read.parquet(os.path.join(data_dir, folder, "documents.parquet"))
    sets = {r.doc_id: shingles(r.text, 4) for r in docs.collect()}
    want = components(sets, lambda a, b: _near(sets[a], sets[b], 85))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, 4, 85).collect()}
    assert got == {i: (len(sets[i]), want[i]) for i in sets}
    assert any(i != c for i, c in want.items())


def test_large_group_of_changed_copies(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(90)]
    rows = []
    for i in range(120):
        mine = list(words)
        for at in rng.integers(0, 90, i % 4):
            mine[at] = f"x{rng.integers(1e9)}"
        rows.append((i, " ".join(mine)))
    rows += [(500 + i, " ".join(f"y{i}_{k}" for k in range(50))) for i in range(10)]
    sets = {i: shingles(t, 4) for i, t in rows}
    want = components(sets, lambda a, b: _near(sets[a], sets[b], 85))
    got = {r.doc_id: r.component_id for r in ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()}
    assert got == want


def test_classes_of_a_crowded_key_meet_once(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    component = {k: 0 if k < 90 else k // 2 for k in range(250)}
    rows = [(7, k, c) for k, c in component.items()] + [(8, 1, 0), (8, 2, 0), (9, 1, 0), (9, 95, 47)]
    places = {}
    for r in ngram_join._meetings(spark.createDataFrame(rows, "key long, node long, component long")).collect():
        places.setdefault((r.key, r.low, r.high), []).append((r.node, r.part))
    assert max(map(len, places.values())) < 4 * ngram_join.WIDE * 4
    met = [
        (key, *sorted((a, b)))
        for (key, low, high), found in places.items()
        for k, (a, p) in enumerate(found)
        for b, q in found[:k]
        if component[a] != component[b] and (low == high or p != q)
    ]
    want = {(7, a, b) for a in component for b in component if a < b and component[a] != component[b]} | {(9, 1, 95)}
    assert len(met) == len(want) and set(met) == want


def test_odd_documents(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n", None), (4, "Two Words", "b"), (5, "two words", "b"), (5, "two words", "b"), (6, "two", "c"), (None, "TWO words", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in ngram_components(docs).collect())
    assert got == [(0, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (5, 1, 4), (6, 1, 6)]
    kept = one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [1, 2, 3, 4, 6]
    assert ngram_components(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_group(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(60)) for x in "abc")
    rows = [(1, a), (2, a + " more"), (2, b), (2, c), (None, c), (None, "no id"), (None, "no id"), (None, "NO id")]
    kept = one_per_component(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(((r.doc_id or 0), r.text.lower()) for r in kept.collect())
    assert got == [(0, "no id"), (1, a), (2, b), (2, c)]


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(101, 100), (101, 101), (100, 101)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_nearest_lattice_point():
    x = np.random.default_rng(0).normal(size=(500, 8)) * 3
    point = nearest_e8(x)
    assert ((point % 2 == point[:, :1] % 2).all(axis=1) & (point.sum(axis=1) % 4 == 0)).all()
    roots = np.array([[a * (c == i) + b * (c == j) for c in range(8)] for i in range(8) for j in range(i) for a in (2, -2) for b in (2, -2)])
    distance = ((2 * x - point) ** 2).sum(axis=1)
    for root in roots:
        assert (((2 * x - point - root) ** 2).sum(axis=1) >= distance - 1e-9).all()


def test_recall_right_at_the_threshold():
    rng = np.random.default_rng(2)
    a, n = rng.normal(size=(2, 1000, 64))
    a /= np.linalg.norm(a, axis=1)[:, None]
    n -= (n * a).sum(axis=1)[:, None] * a
    b = 0.951 * a + np.sqrt(1 - 0.951**2) * n / np.linalg.norm(n, axis=1)[:, None]
    x, y = lattice_keys(a, 0.95), lattice_keys(b, 0.95)
    assert np.mean([bool(set(p[p != 0]) & set(q[q != 0])) for p, q in zip(x, y)]) >= 0.95


def test_embeddings_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice_links, "BLOCK", 32)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [centres[k % 12] * (1 + k % 3) + rng.normal(size=16) * 0.05 for k in range(300)] + [centres[0]] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [3.0, 4.0]]
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], "x") for k, v in enumerate([*vectors, *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept string")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = components(range(len(vectors)), lambda a, b: near[a, b])
    got = {r.vec_id: r for r in embedding_links(frame).collect()}
    assert len(got) == len(rows)
    for k, r in got.items():
        links, component = (near[k].sum(), want[k]) if k < len(vectors) else (0, k)
        assert (r.n_links, r.component_id, r.kept) == (links, component, component == k)
    assert embedding_links(frame.limit(0)).count() == 0
