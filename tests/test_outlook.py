"""Forecasts and cohort outcomes on small histories."""

from __future__ import annotations

import pytest

from termflow.operators import automaton, markov, ordered_scan
from termflow.plans import jobs


def test_forecast_moves_and_keeps_students(spark):
    current = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id long, state string")
    moves = spark.createDataFrame([("a", "a", 1, 0.5), ("a", "b", 1, 0.5)], "state string, next_state string, n long, probability double")
    found = {(r[0], r[1]): r[2] for r in markov.state_forecast(current, current, moves, 2).collect()}
    assert found == {(0, "a"): 2, (0, "b"): 1, (1, "a"): 1, (1, "b"): 2, (2, "a"): 0.5, (2, "b"): 2.5}


def test_cohort_outcomes(spark):
    rows = [("x", 1, "s"), ("x", 2, "t"), ("x", 3, "t"), ("y", 1, "s"), ("y", 1, "s"), ("y", 5, "t"), ("z", 2, "s")]
    df = spark.createDataFrame([(i, p, "f", n, 1, s) for n, (i, p, s) in enumerate(rows)],
                               "id string, period long, path string, row_num long, file_id long, state string")
    found = {tuple(r)[:5]: r["mean_steps"] for r in automaton.cohort_outcomes(df).collect()}
    assert found == {(1, "s", 2, 2, 1.0): 0, (1, "t", 2, 2, 1.0): pytest.approx(1.5), (2, "s", 1, 1, 1.0): 0}


@pytest.mark.parametrize("job", [jobs.cohort_outcomes, jobs.program_transfers])
def test_labelled_histories_are_not_sorted_again(spark, data_root, monkeypatch, job):
    folder = f"{data_root}/sf0.001"
    jobs._labelled(spark, folder)
    sorts = []
    monkeypatch.setattr(ordered_scan, "order_rows", lambda *args: sorts.append(args))
    assert job(spark, folder).count() > 0 and not sorts
