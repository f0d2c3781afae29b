"""Hand-derived cleaning and automaton cases on made-up landing files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termflow.operators import automaton, cleaning, markov
from termflow.sources import store

UPLOAD_SCHEMA = "file_id long, path string, n_bytes long, headers array<string>, uploaded_at timestamp, uploaded_by string"
RECORD_SCHEMA = ("file_id long, row_num long, student_id string, period string, program string, ppp double, "
                 "ppa double, status string, remarks string")
T0 = dt.datetime(2020, 1, 1)

# Grade pairs (ppp, ppa) named by the condition they give.
REG, REC, PAP, EXC, EDGE = (4.0, 4.0), (3.5, 3.0), (3.0, 3.5), (2.0, 2.0), (3.2, 3.2)
F_, C, P, T, R, X = "Primera vez en una carrera", "Continuo regular", "PAP", "PAT", "Recuperación académica", "Exclusión"

HISTORIES = {
    "a": ([EXC, REG, REG], [F_, C, C], "naa"),
    "b": ([REG, PAP, PAP, REC, EXC, REG], [F_, P, T, R, X, X], "nbbeda"),
    "c": ([REG, REG, PAP, REG], [F_, C, P, P], "naba"),
    "d": ([REG, EXC, REC], [F_, F_, F_], "naa"),
    "e": ([REG, PAP, PAP, EXC], [F_, P, T, X], "nbbd"),
    "f": ([EDGE, EDGE], [F_, C], "na"),
    "g": ([REG], [F_], "n"),
}


def _store(spark, records, headers=("ID", "PERIODO", "PROGRAMA", "PROMEDIO", "PPA", "ESTADO"), path=None):
    path = path or "reg/inst/landing/2020/b0/a.csv"
    uploads = spark.createDataFrame([(1, path, 100, list(headers), T0, "op")], UPLOAD_SCHEMA)
    recs = spark.createDataFrame(records, RECORD_SCHEMA)
    return uploads, recs


def _history_records():
    rows, n = [], 0
    for sid, (grades, _, _) in HISTORIES.items():
        for k, (p, a) in enumerate(grades):
            n += 1
            # rows out of order on purpose: later periods first
            rows.append((1, 1000 - n, sid, str(202010 + 10 * k), "PROG", p, a, "x", None))
    return rows


def test_trajectories_follow_the_rule_table(spark):
    uploads, recs = _store(spark, _history_records())
    lab = automaton.label_trajectories(cleaning.clean_ordered(uploads, recs)).toPandas()
    for sid, (_, states, symbols) in HISTORIES.items():
        got = lab[lab.id == sid].sort_values("period")
        assert list(got.state) == states, sid
        assert "".join(got.symbol) == symbols, sid


def test_markov_counts_of_the_histories(spark):
    uploads, recs = _store(spark, _history_records())
    lab = automaton.label_trajectories(cleaning.clean_ordered(uploads, recs))
    probs = {(r.state, r.next_state): (r.n, r.probability) for r in markov.markov_probabilities(lab).collect()}
    assert sum(n for n, _ in probs.values()) == 16
    assert probs[(F_, C)] == (3, pytest.approx(3 / 7))
    assert probs[(F_, F_)][0] == 2 and probs[(F_, P)][0] == 2
    assert probs[(P, T)] == (2, pytest.approx(2 / 3))
    assert probs[(R, X)] == (1, 1.0) and probs[(X, X)] == (1, 1.0)


def test_no_transition_is_an_error(spark):
    uploads, recs = _store(spark, [(1, 1, "g", "202010", "P", 4.0, 4.0, None, None)])
    lab = automaton.label_trajectories(cleaning.clean_ordered(uploads, recs))
    with pytest.raises(markov.NoTransitionsError):
        markov.transition_counts(lab)


def test_cleaning_normalises_and_fills(spark):
    rows = [
        (1, 1, " a ", "202110", "PROG", None, 3.6, " pap ", None),
        (1, 2, "a", "202010", "PROG", None, None, None, None),
        (1, 3, "a\t", "202020.0", "PROG", 4.0, float("nan"), "Exclusión", None),
        (1, 4, "b", " 202010", None, None, 3.0, " ", None),
    ]
    uploads, recs = _store(spark, rows)
    got = {r.row_num: r for r in cleaning.clean_records(uploads, recs).collect()}
    assert (got[2].id, got[2].period, got[2].ppp, got[2].ppa, got[2].source_state) == ("a", 202010, 0.0, 0.0, "DESCONOCIDO")
    assert (got[3].period, got[3].ppp, got[3].ppa, got[3].source_state) == (202020, 4.0, 0.0, "EXCLUSIÓN")
    assert (got[1].ppp, got[1].ppa, got[1].source_state) == (4.0, 3.6, "PAP")
    assert (got[4].program, got[4].ppp, got[4].ppa, got[4].source_state) == (None, 0.0, 3.0, "")


def test_grade_fallback_copies_ppa_or_zeroes(spark):
    rows = [(1, 1, "a", "202010", "P", None, 3.5, None, None), (1, 2, "a", "202020", "P", None, None, None, None)]
    uploads, recs = _store(spark, rows, headers=("ID", "PERIODO", "PROGRAMA", "PPA"))
    got = sorted((r.row_num, r.ppp, r.ppa, r.source_state) for r in cleaning.clean_records(uploads, recs).collect())
    assert got == [(1, 3.5, 3.5, None), (2, 3.5, 3.5, None)]
    uploads, recs = _store(spark, rows, headers=("ID", "PERIODO", "PROGRAMA"))
    got = sorted((r.ppp, r.ppa) for r in cleaning.clean_records(uploads, recs).collect())
    assert got == [(0.0, 0.0), (0.0, 0.0)]


@pytest.mark.parametrize(
    "headers,n_bytes,rows,outcome",
    [
        (("ID", "PERIODO", "PROGRAMA", "PPA"), 10, [("a", "202010")], "ok"),
        (("ID", "PERIODO", "PPA"), 10, [("a", "202010")], "missing_columns"),
        (("ID", "PERIODO", "PROGRAMA", "PPP"), 10, [("a", "202010")], "no_ppa"),
        (("ID", "PERIODO", "PROGRAMA", "PPA"), 10, [(" \t", "202010")], "bad_id"),
        (("ID", "PERIODO", "PROGRAMA", "PPA"), 10, [("a", "2019-2")], "bad_period"),
        (("ID", "PERIODO", "PROGRAMA", "PPA"), 0, [], "empty"),
        (("ID", "PERIODO", "PROGRAMA", "PPA"), None, [], "missing"),
    ],
)
def test_audit_outcomes(spark, headers, n_bytes, rows, outcome):
    uploads = spark.createDataFrame([(1, "r/i/landing/2020/b/x.csv", n_bytes, list(headers), T0, "op")], UPLOAD_SCHEMA)
    recs = spark.createDataFrame([(1, i + 1, s, p, "P", 3.0, 3.0, None, None) for i, (s, p) in enumerate(rows)],
                                 RECORD_SCHEMA)
    got = store.audit_sources(uploads, recs).collect()
    assert [r.outcome for r in got] == [outcome]


def test_no_ok_file_fails_cleaning(spark):
    uploads, recs = _store(spark, [(1, 1, "a", "2019-2", "P", 3.0, 3.0, None, None)])
    with pytest.raises(cleaning.NoCleanFilesError):
        cleaning.clean_records(uploads, recs)


def test_header_resolution_takes_first_alias_and_first_position(spark):
    headers = ["PPP", "PROMEDIO", "ID", "ID", "Unnamed: 7", "estado", "ESTADO_ACADEMICO"]
    uploads = spark.createDataFrame([(1, "r/i/landing/2020/b/x.csv", 5, headers, T0, "op")], UPLOAD_SCHEMA)
    got = [(r.position, r.header, r.logical) for r in store.resolve_headers(uploads).orderBy("position").collect()]
    assert got == [(1, "PPP", None), (2, "PROMEDIO", "ppp"), (3, "ID", "id"), (4, "ID", None),
                   (5, "Unnamed: 7", None), (6, "estado", "source_state"), (7, "ESTADO_ACADEMICO", None)]


def test_directory_selection_and_replacement(spark):
    uploads = spark.createDataFrame([
        (1, "r/i/landing/a/x.xlsx", 5, ["ID"], T0, "op"),
        (2, "r/i/landing/a/y.csv", 5, ["ID"], T0, "op"),
        (3, "r/i/landing/b/z.xlsx", 5, ["ID"], T0, "op"),
        (4, "r/i/landing/b/w.CSV", 5, ["ID"], T0, "op"),
        (5, "r/i/landing/a/y.csv", 7, ["ID"], T0 + dt.timedelta(days=1), "op"),
    ], UPLOAD_SCHEMA)
    cur = {r.path: (r.file_id, r.n_uploads) for r in store.current_files(uploads).collect()}
    assert cur["r/i/landing/a/y.csv"] == (5, 2)
    sel = {r.path: (r.selected, r.read_order) for r in store.select_source_files(uploads).collect()}
    assert sel == {"r/i/landing/a/x.xlsx": (False, None), "r/i/landing/a/y.csv": (True, 1),
                   "r/i/landing/b/z.xlsx": (True, 1), "r/i/landing/b/w.CSV": (False, None)}


def test_latest_snapshot_priority(spark):
    paths = ["r/a/procesado_1.csv", "r/a/procesado_2.csv", "r/a/checkpoint_dataset_procesado.csv",
             "r/b/data/checkpoint_dataset_procesado.xlsx", "r/b/data/z.csv", "r/c/data/sub/q.csv"]
    uploads = spark.createDataFrame([(i, p, 5, ["ID"], T0, "op") for i, p in enumerate(paths)], UPLOAD_SCHEMA)
    got = {r.root: (r.path, r.rule) for r in store.latest_snapshot(uploads).collect()}
    assert got == {"r/a": ("r/a/procesado_2.csv", 1), "r/b": ("r/b/data/checkpoint_dataset_procesado.xlsx", 4)}


def test_classify_periods_flags_every_row_of_the_first_period(spark):
    rows = [(1, 1, "a", "202010", "P", 3.2, 3.1, None, None), (1, 2, "a", "202010", "P", 3.1, 3.2, None, None),
            (1, 3, "a", "202020", "P", 1.0, 1.0, None, None)]
    uploads, recs = _store(spark, rows)
    got = {r.row_num: (r.condition, r.first_period)
           for r in automaton.classify_periods(automaton.label_trajectories(cleaning.clean_ordered(uploads, recs))).collect()}
    assert got == {1: ("recuperacion", True), 2: ("pap", True), 3: ("exclusion", False)}
    assert automaton.classify_periods(automaton.label_trajectories(cleaning.clean_ordered(uploads, recs))).filter(F.col("first_period")).count() == 2


def test_only_periods_with_several_rows_are_grouped(spark, capsys):
    rows = [(1, n, "a.csv", "s", p, float(g), 3.0) for n, (p, g) in enumerate([(201010, 4), (201010, 4), (201020, 3), (201110, 2), (201110, 3)])]
    clean = spark.createDataFrame([*rows, (2, 1, "b.csv", "s", 201010, 4.0, 3.0), (2, 2, "b.csv", "t", 201110, 4.0, 3.0)],
                                  "file_id long, row_num long, path string, id string, period long, ppp double, ppa double")
    found = cleaning.repeated_periods(clean)
    assert {tuple(r) for r in found.collect()} == {("s", 201010, 3, 2, True), ("s", 201110, 2, 1, False)}
    found.explain()
    assert "is_first" in capsys.readouterr().out
