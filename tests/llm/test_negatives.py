"""Hard negatives against a search through all pairs of vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimloom.llm import negatives


def expected(rows, every=5, k=5, n=3):
    known = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in known.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in known.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:k]:
            hard = [s for s in scored if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p][:n]
            out |= {(a, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(hard, 1)}
    return out


def rows_of(seed, size=400, dims=8, scale=1.0):
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(6, dims))
    vectors = centres[rnd.integers(0, 6, size)] + rnd.normal(size=(size, dims)) * rnd.choice([0.1, 1], size)[:, None]
    rows = [(i, [float(np.float32(x)) for x in v * scale], int(rnd.integers(0, 4))) for i, v in enumerate(vectors)]
    rows[10:20] = [(i, rows[3][1], i % 3) for i in range(10, 20)]  # ties
    rows[20] = (20, [0.0] * dims, 1)
    return rows + [(1000, None, 1), (1005, rows[0][1], None), (1010, [float("nan")] * dims, 1), (1015, [None] * dims, 1),
                   (1020, [float("inf")] + [0.0] * (dims - 1), 1), (1025, [1.0, 2.0], 1), (1030, [], 2), (None, rows[0][1], 1)]


@pytest.mark.parametrize("seed, block, scale", [(1, 50_000, 1), (2, 30, 1), (3, 50_000, 3e4), (4, 50_000, 3e5)])
def test_negatives_match_brute_force(spark, monkeypatch, seed, block, scale):
    monkeypatch.setattr(negatives, "STEP", 16)
    monkeypatch.setattr(negatives, "MEMBERS", 8)
    rows = rows_of(seed, scale=scale)
    df = spark.createDataFrame(rows + rows[:40], "vec_id bigint, embedding array<double>, label int").repartition(3)
    found = negatives.hard_negatives(df, F.col("vec_id") % 5 == 0, anchors_per_block=block)
    wanted = expected(rows)
    assert len(wanted) > 500 and sorted(map(tuple, found.collect())) == sorted(wanted)


def test_walk_ends_early(monkeypatch):
    """Far fewer products are computed than there are pairs."""
    rnd, done = np.random.default_rng(7), []
    count = negatives.products
    monkeypatch.setattr(negatives, "products", lambda a, b: done.append(len(a) * len(b)) or count(a, b))
    centres = rnd.normal(size=(40, 16)) * 100
    vectors = np.floor(centres[rnd.integers(0, 40, 40_000)] + rnd.normal(size=(40_000, 16)) * 5).astype(np.int64)
    no_limit = [np.full((800, 1), x) for x in (negatives.NONE.min, negatives.NONE.max)]
    search = negatives.AnchorSearch(np.arange(800), np.zeros(800, int), vectors[:800], *no_limit, 5, True)
    search.walk(np.arange(40_000), np.zeros(40_000, int), vectors)
    assert sum(done) < 0.4 * 800 * 40_000
    scores = vectors[:800] @ vectors.T
    scores[np.arange(800), np.arange(800)] = negatives.NONE.min + 1  # the least number whose negative fits
    assert (search.score == -np.sort(-scores, axis=1)[:, :5]).all()


def test_scores_beyond_64_bits_do_not_wrap():
    big = np.array([[2**62, 2**62]])
    assert negatives.products(big, big)[0, 0] == 2**63 - 1 and negatives.products(big, -big)[0, 0] == 1 - 2**63
