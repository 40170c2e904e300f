"""Hard negatives against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pegwatch.llm import hard_negatives
from pegwatch.llm.hard_negatives import mine_hard_negatives, pairs_above

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def expected(rows, every):
    usable = {}
    for vec_id, label, vector, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = label, [math.floor(256 * float(np.float32(x))) for x in vector]

    def ranked(anchor, same):
        label, vector = usable[anchor]
        scored = [(-sum(a * b for a, b in zip(vector, v)), i) for i, (other, v) in usable.items() if i != anchor and (other == label) == same]
        return [(i, -score) for score, i in sorted(scored)]

    out = []
    for anchor in (i for i in usable if i % every == 0):
        others = ranked(anchor, False)
        for positive, top in ranked(anchor, True)[:5]:
            fitting = [(i, s) for i, s in others if 30 * top <= 100 * s <= 90 * top][:10]
            out += [(anchor, positive, rank, i, top, s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(out)


def made_up_rows(n, dims, labels, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(labels, dims))
    label = rng.integers(labels, size=n)
    vectors = 0.4 * centres[label] + rng.normal(size=(n, dims))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(i, int(c), v, "clash") for i, (c, v) in enumerate(zip(label, vectors.astype(np.float32).tolist()))]


def found(spark, rows, every, **options):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    return sorted(tuple(r) for r in mine_hard_negatives(frame, F.col("vec_id") % every == 0, **options).collect())


@pytest.mark.parametrize("dims, labels", [(64, 6), (5, 3), (20, 100)])
def test_same_as_scoring_every_pair(spark, dims, labels):
    rows = made_up_rows(700, dims, labels, seed=dims)
    assert found(spark, rows, 20) == expected(rows, 20)


def test_odd_rows_ties_and_a_common_vector(spark):
    rows = made_up_rows(300, 16, 3, seed=1)
    common = rows[0][2]
    rows += [(1000 + i, i % 4, common, None) for i in range(200)]
    odd = [None, [None] * 16, [math.nan] * 16, [math.inf] + [0.0] * 15, [0.0] * 16, [], [0.5], [1e30] * 16]
    rows += [(2000 + i, 1, vector, None) for i, vector in enumerate(odd[:7])] + [(3000, None, common, None)]
    wanted = expected(rows, 10)
    assert len(wanted) > 1000
    # Beyond the range that can be scored exactly, so it takes no part.
    assert found(spark, [*rows, (4000, 1, odd[7], None)], 10) == wanted


def test_repeated_rows_and_many_chunks(spark, monkeypatch):
    rows = made_up_rows(400, 8, 2, seed=3)
    monkeypatch.setattr(hard_negatives, "CHUNK_BYTES", 600)
    assert found(spark, rows + rows[:50], 25) == expected(rows, 25)


@pytest.mark.parametrize("rows", [[], [(1, 1, [1.0], None)], [(0, 1, [1.0], None)], [(0, None, None, None)]])
def test_nothing_to_find(spark, rows):
    assert found(spark, rows, 100) == []


@pytest.mark.parametrize("size", [1, 1 << 18])
def test_pairs_above_finds_each_pair(size):
    """Also where products are too large for exact doubles."""
    rng = np.random.default_rng(5)
    anchors, rows = (rng.integers(-300, 300, size=(n, 30)).astype(float) * size for n in (7, 500))
    scores = anchors.astype(np.int64) @ rows.astype(np.int64).T
    least = np.sort(scores, axis=1)[:, [-1, -5, -20, -100, -300, -499, -500]].diagonal()
    anchor, row, score = pairs_above(anchors, rows, least)
    assert set(zip(anchor, row, score)) == {(a, r, scores[a, r]) for a, r in np.argwhere(scores >= least[:, None])}
