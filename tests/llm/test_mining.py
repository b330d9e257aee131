import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bourse.llm import spelling_variants as sv
from bourse.llm.hard_negatives import hard_negatives


def _near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _variants(counts, ratio=5):
    best, near = {}, Counter()
    for a in counts:
        close = [b for b in counts if _near(a, b)]
        near[a] = len(close)
        top = min(close, key=lambda b: (-counts[b], b), default=None)
        best[a] = top if top and counts[top] >= ratio * counts[a] else None

    def root(a):
        return root(best[a]) if best[a] else a

    return {(a, best[a], root(a), n, near[a], counts.get(best[a])) for a, n in counts.items()}


@pytest.mark.parametrize("frequent, crowded", [(256, 64), (3, 2)])
def test_variants_equal_brute_force(spark, monkeypatch, frequent, crowded):
    monkeypatch.setattr(sv, "FREQUENT", frequent)
    monkeypatch.setattr(sv, "CROWDED", crowded)
    rnd = random.Random(3)
    # Made-up words over few letters, so that grams repeat and many words are near each other.
    counts = {"".join(rnd.choices("abé", k=rnd.choice((6, 6, 7, 8, 9)))): rnd.choice((5, 6, 30, 31, 200, 1100)) for _ in range(260)}
    rare = {"aaaaaaaaaaaaaa": 4}
    rows = [(w,) for w, n in (counts | rare).items() for _ in range(n)] + [(None,), ("",), ("abaab",)] * 9
    got = sv.spelling_variants(spark.createDataFrame(rows, "word string"))
    want = _variants(counts)
    assert {tuple(r) for r in got.collect()} == want
    assert any(form != root and form for _, form, root, *_ in want)


def test_vocabulary_is_never_broadcast(spark):
    words = spark.createDataFrame([(w,) for w in ("variant", "varient", "another") for _ in range(6)], "word string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = {r.word: r.n_near for r in sv.spelling_variants(words).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert got == {"variant": 1, "varient": 1, "another": 0}


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Écoles ÉCOLES x-straße2Müller ÷abcdef"), (2, None), (None, "abcdeF")], "doc_id long, text string")
    got = Counter((r.doc_id, r.word) for r in sv.document_words(docs).collect())
    assert got == {(1, "Écoles"): 2, (1, "straße"): 1, (1, "müller"): 1, (1, "÷abcdef"): 1, (None, "abcdef"): 1}


def _mined(rows, positives=5, negatives=3):
    """What hard_negatives returns, by sorting all rows for each anchor."""
    rows = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}
    out = set()
    for a, (label, v) in rows.items():
        if a % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in rows.items() if i != a)
        for top, p in [(-s, i) for s, i in scored if rows[i][0] == label][:positives]:
            fits = [(i, -s) for s, i in scored if rows[i][0] != label and 50 * top <= -100 * s <= 95 * top][:negatives]
            out |= {(a, p, k, i, top, s) for k, (i, s) in enumerate(fits, 1)}
    return out


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=4).round(1).tolist(), int(rng.integers(3))) for i in range(120)]
    rows += [(200 + i, [0.5, 0.5, 0.5, 0.5], i % 2) for i in range(40)]  # many equal vectors, so that ties decide
    rows += [(300, [0.0] * 4, 0), (301, [0.0] * 4, 1), (302, [-0.0] * 4, 0), (-5, [1.0, 0.0, 0.0, 0.0], 9)]
    odd = [(400, None, 1), (405, [1.0, None, 1.0, 1.0], 1), (410, [float("nan"), 1.0, 1.0, 1.0], 1), (415, [float("inf"), 1.0, 1.0, 1.0], 1)]
    odd += [(420, [], 1), (425, [1.0] * 4, None), (None, [1.0] * 4, 1), (430, [1.0] * 3, 1), (435, [1e300] * 4, 1), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit(7))
    got = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == _mined(rows)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
