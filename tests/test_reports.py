"""Metrics documents: the published confusion matrix and fold scores as golden values."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from termflow.sources import reports

LABELS = ["Continuo regular", "Exclusión", "PAP", "PAT", "Primera vez en una carrera"]
MATRIX = [[12391, 0, 335, 0, 42], [0, 260, 0, 37, 0], [502, 0, 1581, 71, 0], [0, 35, 209, 1019, 0],
          [2, 0, 0, 0, 2426]]
FOLDS = [0.9242, 0.9268, 0.9442, 0.9355, 0.9317]


def _reports(spark, bodies):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, f"runs/{i}.json", t, b) for i, b in enumerate(bodies)],
                                 "report_id long, path string, written_at timestamp, body string")


def test_published_matrix_reproduces_published_figures(spark):
    doc = {"validacion": {"accuracy_test": 0.9348, "cross_val_scores": FOLDS},
           "resultado": {"precision_macro": 0.8947, "recall_macro": 0.8772, "n_muestras_test": 18910},
           "matriz_confusion": {"etiquetas": LABELS, "valores_absolutos": MATRIX}}
    r = reports.report_confusion_metrics(_reports(spark, [json.dumps(doc)])).first()
    assert r.n == 18910
    assert round(r.accuracy, 4) == 0.9348
    assert round(r.precision_macro, 4) == 0.8947 and round(r.recall_macro, 4) == 0.8772
    assert round(r.f1_macro, 4) == 0.8853 and round(r.f1_weighted, 4) == 0.9342
    cv = reports.cv_summary(_reports(spark, [json.dumps(doc)])).first()
    assert (cv.n_folds, cv.cv_mean, cv.cv_std) == (5, 0.9325, 0.0070)


def test_layout_fallbacks(spark):
    bodies = [
        json.dumps({"validacion": {"accuracy_test": 0.5}, "resultado": {"accuracy": 0.9, "precision_macro": 0.4}}),
        json.dumps({"resultado": {"accuracy": 0.7, "n_muestras_test": 10}}),
        json.dumps({"accuracy": 0.8, "n_muestras_test": 5}),
        "{}",
        '{"validacion": {"accuracy_test": NaN',
        "[1, 2]",
        json.dumps({"validacion": {"accuracy_test": None, "accuracy": 0.6}}),
    ]
    got = {r.report_id: r for r in reports.load_metric_reports(_reports(spark, bodies)).collect()}
    assert (got[0].accuracy_test, got[0].precision_macro) == (0.5, 0.4)
    assert (got[1].accuracy_test, got[1].n_test) == (0.7, 10)
    assert (got[2].valid, got[2].accuracy_test, got[2].n_test) == (True, 0.0, 0)
    assert got[3].valid and got[3].accuracy_test == 0.0
    assert (got[4].valid, got[4].accuracy_test) == (False, None)
    assert got[5].valid is False
    assert got[6].accuracy_test == pytest.approx(0.6)


def test_text_after_the_document_is_invalid(spark):
    bodies = ["{}", '{"accuracy": 0.5} x', "{}{}", "{}, {}", "[]", "", '{"accuracy": NaN}', " {} ", "{}] x", "{}} x"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "report_id long, body string")
    assert [r["report_id"] for r in reports.parse_reports(df).filter("valid").orderBy("report_id").collect()] == [0, 6, 7]


def test_model_drift_follows_each_store(spark):
    rows = [(1, "a/b/x", "2024-01-01", '{"accuracy": 0.5, "importancias": {"PPP": 0.25}}'),
            (2, "a/c/x", "2024-01-02", '{"accuracy": 0.9}'),
            (3, "a/b/y", "2024-01-03", '{"validacion": {"accuracy": 0.75}, "importancias_features": {"PPP": 1, "z": NaN}}')]
    df = spark.createDataFrame(rows, "report_id long, path string, written_at string, body string")
    found = {(r["report_id"], r["metric"]): (r["previous_report_id"], r["change"]) for r in reports.model_drift(df).collect()}
    assert found == {(1, "accuracy_test"): (None, None), (1, "PPP"): (None, None), (2, "accuracy_test"): (None, None),
                     (3, "accuracy_test"): (1, 0.25), (3, "PPP"): (1, 0.75)}


def test_drift_takes_numbers_as_the_service_reads_them(spark):
    """Made-up documents: quoted and huge numbers, repeated keys, sections of another kind."""
    bodies = [
        '{"accuracy": "0.5", "importancias": {"PPP": 0.1, "PPP": 0.2, "PPA": true}}',
        '{"accuracy": 0.25, "accuracy": 0.5, "resultado": [], "validacion": {"recall_macro": 1e999, "accuracy_test": NaN}}',
        '{"resultado": {"recall_macro": 1}, "importancias_features": {"PPP": "x", "é": 2}, "importancias": {"PPP": 0.7}} ',
        '[{"accuracy": 1}]', '{"accuracy": 1} x', "",
    ]
    found = reports.model_drift(_reports(spark, bodies)).collect()
    assert sorted((r.report_id, r.metric, r.value) for r in found) == [
        (0, "PPP", 0.2), (1, "accuracy_test", 0.5), (2, "PPP", 0.7), (2, "recall_macro", 1.0), (2, "é", 2.0)]
