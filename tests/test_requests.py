"""Request validation and lenient coercion on made-up request bodies."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from termflow.operators import requests

VALID = {"PPP": 3.5, "PPA": 3.5, "ESTADO_ACTUAL_ENCODED": 0, "PROGRAMA_ENCODED": 11}


def _body(**change):
    b = dict(VALID)
    for k, v in change.items():
        if v is ...:
            b.pop(k)
        else:
            b[k] = v
    return json.dumps(b)


CASES = [
    (_body(), 200, None, None),
    (_body(ESTADO_ACTUAL_ENCODED=2.0), 200, None, None),
    (_body(PPP=99), 200, None, None),
    (_body(PPP=True), 200, None, None),
    (_body(PROGRAMA_ENCODED=500), 200, None, None),
    ("{x", 400, "malformed", None),
    ("[1]", 400, "not_object", None),
    ("{}", 400, "missing_fields", "PPP, PPA, ESTADO_ACTUAL_ENCODED, PROGRAMA_ENCODED"),
    (None, 400, "missing_fields", "PPP, PPA, ESTADO_ACTUAL_ENCODED, PROGRAMA_ENCODED"),
    (_body(PPA=...), 400, "missing_fields", "PPA"),
    (_body(PPP="3.5"), 400, "not_numeric", "PPP"),
    (_body(PPP=None), 400, "not_numeric", "PPP"),
    ('{"PPP": NaN, "PPA": 3.5, "ESTADO_ACTUAL_ENCODED": 0, "PROGRAMA_ENCODED": 11}', 400, "nan", "PPP"),
    (_body(ESTADO_ACTUAL_ENCODED=2.5), 400, "not_whole", "ESTADO_ACTUAL_ENCODED"),
    (_body(PPA="x", ESTADO_ACTUAL_ENCODED=2.5), 400, "not_numeric", "PPA"),
]


def test_validation_statuses(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(i, t, "app", b) for i, (b, *_) in enumerate(CASES)],
                               "request_id long, received_at timestamp, client string, body string")
    got = {r.request_id: (r.status, r.error, r.field) for r in requests.validate_requests(df).collect()}
    for i, (_, status, error, field) in enumerate(CASES):
        assert got[i] == (status, error, field), CASES[i][0]


def test_valid_rows_are_typed(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, t, "app", _body(PPP=True, ESTADO_ACTUAL_ENCODED=2.0))],
                               "request_id long, received_at timestamp, client string, body string")
    r = requests.validate_requests(df).first()
    assert (r.ppp, r.ppa, r.state_code, r.program_code) == (1.0, 3.5, 2, 11)


@pytest.mark.parametrize("value,code,ok", [
    ("3", 3, True), (" 3 ", 3, True), ("3.7", 3, True), ("-3.7", -3, True), (" pap ", 2, True),
    ("zzz", None, False), (2.5, None, False), (4, 4, True), (True, 1, True), (None, None, False), ([1], None, False),
])
def test_lenient_coercion(spark, value, code, ok):
    codes = spark.createDataFrame(
        [("state", s, i) for i, s in enumerate(["Continuo regular", "Exclusión", "PAP", "PAT"])]
        + [("program", "GEOFISICA", 0)], "kind string, label string, code int")
    body = json.dumps({**VALID, "ESTADO_ACTUAL_ENCODED": value})
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), "app", body)],
                               "request_id long, received_at timestamp, client string, body string")
    got = {r.field: (r.code, r.ok) for r in requests.coerce_request_codes(df, codes).collect()}
    assert got["ESTADO_ACTUAL_ENCODED"] == (code, ok)
    assert got["PROGRAMA_ENCODED"] == (11, True)


def test_extreme_values_keep_the_job_running(spark):
    """Made-up bodies: numbers beyond a double or a bigint, a lone surrogate, no-break spaces."""
    body = '{"PPP": %s, "PPA": 3, "ESTADO_ACTUAL_ENCODED": %s, "PROGRAMA_ENCODED": %s}'
    rows = [(1, body % (3, "9" * 400, 1)), (2, body % (3, '"\\ud800"', '"x"')), (3, body % (3, '"\\u00a07\\u00a0"', '"9.22e18"')),
            (4, body % ("1e999", 1, 1))]
    df = spark.createDataFrame(rows, "request_id long, body string").withColumn("received_at", F.current_timestamp())
    status = {r["request_id"]: r["status"] for r in requests.validate_requests(df).collect()}
    assert status == {1: 200, 2: 400, 3: 400, 4: 200}
    codes = spark.createDataFrame([("state", "PAP", 2)], "kind string, label string, code int")
    found = {(r["request_id"], r["field"]): r["code"] for r in requests.coerce_request_codes(df, codes).collect()}
    assert found[3, "ESTADO_ACTUAL_ENCODED"] == 7 and found[3, "PROGRAMA_ENCODED"] == 9220000000000000000
    assert found[2, "ESTADO_ACTUAL_ENCODED"] is None


def test_serving_skew_against_sorted_values(spark, data_root):
    from termflow.operators import features, skew
    from termflow.plans import jobs

    folder = f"{data_root}/sf0.01"
    found = {r["feature"]: r for r in jobs.serving_skew(spark, folder).collect()}
    asked = jobs.validate_requests(spark, folder).filter("status = 200").toPandas()
    known = jobs.training_set(spark, folder).toPandas()
    for f in features.FEATURES:
        a, b = np.sort(asked[f].to_numpy(float)), np.sort(known[f].to_numpy(float))
        at = np.concatenate([a, b])
        distance = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        outside = int(((a < b[0]) | (a > b[-1])).sum())
        assert (found[f]["n_requests"], found[f]["n_outside"]) == (len(a), outside)
        assert abs(found[f]["distance"] - distance) < 1e-12
    one = spark.createDataFrame([(1.0,), (float("inf"),)], "x double")
    r = skew.serving_skew(one.limit(0), one, ("x",)).first()
    assert (r["n_requests"], r["n_outside"], r["distance"]) == (0, 0, None)
    assert skew.serving_skew(one.filter("x > 1"), one.filter("x = 1"), ("x",)).first()["distance"] == 1.0
