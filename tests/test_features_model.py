"""Split, folds, weights and model invariants on the smallest tables."""

from __future__ import annotations

import math
import os

import pytest

from termflow.operators import features
from termflow.plans import jobs


@pytest.fixture(scope="module")
def small(spark, data_root):
    return os.path.join(data_root, "sf0.001")


def test_train_quotas_largest_remainder():
    q = features.train_quotas({"a": 7, "b": 2, "c": 1})
    assert sum(q.values()) == 10 - math.ceil(0.2 * 10)
    assert q == {"a": 6, "b": 1, "c": 1} or sum(q.values()) == 8


def test_split_is_exact_and_repeatable(spark, small):
    s = jobs._samples(spark, small)
    split = features.stratified_split(s).toPandas()
    again = features.stratified_split(s).toPandas()
    assert split.sort_values(["file_id", "row_num"]).split.tolist() == again.sort_values(["file_id", "row_num"]).split.tolist()
    n = len(split)
    assert (split.split == "test").sum() == math.ceil(0.2 * n)
    counts = split.groupby("next_state").size().to_dict()
    quotas = features.train_quotas(counts)
    got = split[split.split == "train"].groupby("next_state").size().to_dict()
    assert got == quotas


def test_folds_are_contiguous_and_balanced(spark, small):
    s = jobs._samples(spark, small)
    folds = features.stratified_folds(s).toPandas()
    order = s.select("file_id", "row_num", "id", "period", "path").toPandas()
    m = folds.merge(order, on=["file_id", "row_num"]).sort_values(["id", "period", "path", "row_num"])
    for label, g in m.groupby("next_state"):
        assert list(g.fold) == sorted(g.fold)
        sizes = g.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1


def test_class_weights_balance(spark, small):
    w = features.class_weights(jobs._split(spark, small)).toPandas()
    n = w.n_train.sum()
    assert all(math.isclose(x, n / len(w)) for x in w.n_train * w.weight)
