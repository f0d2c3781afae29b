"""Transfers and reconciled states against plain loops over each student's rows; runs that train."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from termflow.operators import registrar
from termflow.plans import jobs


def letters(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text.upper()) if not unicodedata.combining(c))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def histories(spark, folder):
    found = defaultdict(list)
    for r in jobs._labelled(spark, folder).collect():
        found[r["id"]].append(r)
    return {i: sorted(rows, key=lambda r: (r["period"], r["path"], r["row_num"])) for i, rows in found.items()}


def test_transfers(spark, folder, histories):
    programs = {}
    for r in jobs.read_table(spark, folder, "degree_programs").collect():
        name = " ".join(letters(r["name"]).split())
        programs[name] = min(r["program_id"], programs.get(name, r["program_id"]))
    moves = defaultdict(list)
    for i, rows in histories.items():
        known = [(programs.get(" ".join(letters(r["program"] or "").split())), r) for r in rows]
        known = [(p, r) for p, r in known if p is not None]
        for (a, before), (b, after) in zip(known, known[1:]):
            if a != b:
                moves[a, b].append((i, before["state"] in ("PAP", "PAT"), before["ppp"], after["ppp"]))
    found = {(r[0], r[1]): r[2:] for r in jobs.program_transfers(spark, folder).collect()}
    assert moves and set(found) == set(moves)
    for pair, m in moves.items():
        assert found[pair][:3] == (len(m), len({x[0] for x in m}), sum(x[1] for x in m))
        assert found[pair][3:] == pytest.approx((sum(x[2] for x in m) / len(m), sum(x[3] for x in m) / len(m)))


def test_reconciliation(spark, folder, histories):
    known = {letters(s): s for s in registrar.KNOWN_STATES}
    expected = set()
    for i, rows in histories.items():
        compared = [(known[letters(r["source_state"])], r) for r in rows if r["source_state"] and letters(r["source_state"]) in known]
        if compared:
            apart = [(r["period"], official, r["state"]) for official, r in compared if official != r["state"]]
            expected.add((i, len(compared), len(compared) - len(apart), *(apart[0] if apart else (None,) * 3)))
    assert expected and {tuple(r) for r in jobs.status_reconciliation(spark, folder).collect()} == expected


def test_whole_runs(spark, data_root):
    d = f"{data_root}/sf0.001"
    summary, matrix = jobs.analysis_run(spark, d).first(), jobs.markov_matrix(spark, d).collect()
    assert summary["n_samples"] == jobs.training_set(spark, d).count() == summary["n_train"] + summary["n_test"]
    cells = {(r["state"], r["next_state"]): r["probability"] for r in jobs.markov_probabilities(spark, d).collect()}
    for row in matrix:
        shares = {k: v for k, v in row.asDict().items() if k != "state"}
        assert sum(shares.values()) == pytest.approx(1) and all(v == pytest.approx(cells.get((row["state"], k), 0)) for k, v in shares.items())
    run = jobs.train_from_checkpoint(spark, d).first()
    assert run["n_samples"] == summary["n_samples"] and len(run["cv_scores"]) == 5 and run["cv_mean"] > 0.4
