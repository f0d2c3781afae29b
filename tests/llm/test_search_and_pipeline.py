"""Exact search against brute force, and the stages of the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from termflow.llm import knn_join


@pytest.mark.parametrize("small_tasks", [False, True])
def test_top_k_is_exact(spark, monkeypatch, small_tasks):
    if small_tasks:
        monkeypatch.setattr(knn_join, "QUERY_ROWS", 7)
        monkeypatch.setattr(knn_join, "DATA_ROWS", 100)
        monkeypatch.setattr(knn_join, "BLOCK", (3, 40))
    r = np.random.default_rng(2)
    middle = r.normal(0, 1, (6, 8))
    x = middle[r.integers(0, 6, 900)] + r.normal(0, 0.2, (900, 8))
    x[:40] = x[0]  # ties
    rows = [(i, [float(c) for c in v], "clash") for i, v in enumerate(x)]
    odd = [(9000, None), (9010, [None] * 8), (9020, [float("nan")] * 8), (9030, [float("inf")] + [0.0] * 7)]
    table = spark.createDataFrame([*rows, *((i, v, "clash") for i, v in odd)], "vec_id long, embedding array<float>, vector string")
    found = knn_join.top_k(knn_join.quantise(table), F.col("vec_id") % 10 == 0, 5).collect()
    whole = np.floor(x.astype(np.float32).astype(float) * 64).astype(np.int64)
    expected = []
    for q in range(0, 900, 10):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        expected += [(q, k, int(i), int(scores[i])) for k, i in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected


def test_top_k_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert knn_join.top_k(knn_join.quantise(spark.createDataFrame([], schema)), F.col("vec_id") == 0, 5).count() == 0
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5]), (2, [2.0, 1.0])], schema)
    found = knn_join.top_k(knn_join.quantise(few), F.col("vec_id") == 0, 5).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 8192), (0, 2, 1, 2048)]


def test_bounds_leave_out_far_cells():
    pivots = np.array([[100.0, 0.0], [0.0, 100.0], [-100.0, 0.0]])
    pairs = knn_join.needed_cells(pivots, {0: (50, 1.0), 1: (50, 1.0), 2: (50, 1.0)}, {0: 1.0}, 10)
    assert pairs == [(0, 0)]


def test_pipeline_stages(spark, data_root):
    import corpus_pipeline

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        after = docs.count()
        assert docs.columns == columns and 0 < after <= before, name
        before = after
    assert docs.filter("n_chars <> char_length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_with_odd_rows(spark, data_root):
    """Made-up rows: repeated and missing ids, missing texts, columns named like those of the operators."""
    import corpus_pipeline

    labels, docs = (spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet") for t in ("labels", "documents"))
    good = [r["text"] for r in docs.join(labels.filter("quality = 1"), "doc_id").orderBy("doc_id").limit(6).collect()]
    texts = [(1, good[0]), (1, good[0]), (1, good[1]), (None, good[2]), (None, good[3]), (2, None), (3, ""), (4, good[0] + " "), (5, good[4] + good[0])]
    clash = ("rest", "kept_id", "row", "keep_id", "score", "component_id", "mark")
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"{c} int" for c in clash)
    rows = spark.createDataFrame([(i, t, len(t or ""), *[7] * len(clash)) for i, t in texts], schema)
    left = {}
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        left[name] = stage(spark, rows, f"{data_root}/sf0.001").collect()
        assert all(r[c] == 7 for r in left[name] for c in clash) and left[name][0].__fields__ == rows.columns
        assert stage(spark, rows.limit(0), f"{data_root}/sf0.001").count() == 0
    ids = {name: sorted((r["doc_id"] or 0 for r in found)) for name, found in left.items()}
    assert ids["exact dedup"] == [0, 0, 1, 1, 1, 2, 4, 5]  # one row of document 1 stays, so all do; of the empty ones the first
    assert ids["repeated passages"] == sorted(i or 0 for i, _ in texts)
    assert [r["text"] for r in left["repeated passages"] if r["doc_id"] == 5] == [good[4]]
    scored = corpus_pipeline.keep_good(spark, rows, f"{data_root}/sf0.001")
    assert scored.columns == rows.columns and scored.filter("doc_id = 1").count() == 3
