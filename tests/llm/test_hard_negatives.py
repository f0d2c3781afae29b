"""Exact scores by residues, windowed selection, and mining against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from termflow.llm import hard_negatives


@pytest.mark.parametrize("width, size", [(1, 1 << 24), (64, 300), (64, 1 << 24), (4_096, 1 << 20)])
def test_scores_are_exact(width, size):
    r = np.random.default_rng(width)
    a, b = (r.integers(-size, size + 1, (20, width)) for _ in range(2))
    a[0], b[0], b[1] = size, size, -size  # the largest and the smallest score
    primes = hard_negatives.choose_primes(width, width * size * size)
    assert width * ((primes[0] - 1) // 2) ** 2 <= hard_negatives.EXACT
    assert (hard_negatives.exact_scores(*(hard_negatives.residues(m, primes) for m in (a, b)), primes) == a @ b.T).all()


def test_scores_that_are_too_large_are_refused():
    with pytest.raises(ValueError, match="62 bits"):
        hard_negatives.choose_primes(8, 1 << 62)


@pytest.mark.parametrize("small_tasks", [False, True])
def test_negatives_of_every_anchor(spark, monkeypatch, small_tasks):
    if small_tasks:
        monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 9)
        monkeypatch.setattr(hard_negatives, "DATA_ROWS", 70)
        monkeypatch.setattr(hard_negatives, "BLOCK", (4, 16))
    r = np.random.default_rng(4)
    labels = np.where(r.random(500) < 0.4, 0, r.integers(1, 6, 500))  # one label holds many rows
    labels[:2] = 7  # a label with one possible positive
    x = r.integers(-9, 10, (6, 8))[labels % 6] + r.integers(-3, 4, (500, 8))
    x[100:130] = x[100]  # ties
    rows = [(i, int(k), v.tolist(), "clash") for i, (k, v) in enumerate(zip(labels, x))]
    odd = [(900, None, [1] * 8, ""), (910, 1, None, ""), (920, 1, [None] * 8, ""), (None, 1, [1] * 8, ""), rows[100], rows[110]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, label int, vector array<long>, windows string")
    expected = []
    for a in range(0, 500, 10):
        scores = x @ x[a]
        order = np.lexsort((np.arange(500), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            expected += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near, 1)]
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert len(expected) > 100 and sorted(map(tuple, found)) == sorted(expected)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine(empty, F.col("vec_id") == 0).count() == 0
    one = spark.createDataFrame([(0, 1, [3, 4])], "vec_id long, label int, vector array<long>")
    assert hard_negatives.mine(one, F.col("vec_id") == 0).count() == 0
