"""Corrected states, walk-forward rounds and the hourly service report against plain loops."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from termflow.operators import automaton, cleaning, requests
from termflow.plans import jobs
from termflow.streaming import report, scoring


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _histories(rows):
    found = defaultdict(list)
    for r in rows.select("id", "period", "path", "row_num", "state", "next_state", "is_last").collect():
        found[r["id"]].append(r)
    # copies of a row share its place; the flagged one is the last
    return {i: sorted(h, key=lambda r: (r["period"], r["path"], r["row_num"], r["is_last"])) for i, h in found.items()}


def test_corrections_equal_a_rebuild_of_every_year(spark, data_root):
    d = f"{data_root}/sf0.001"
    uploads, records = (jobs.read_table(spark, d, t) for t in ("upload_files", "term_records"))
    today = _histories(jobs._labelled(spark, d))
    years = sorted(r[0] for r in uploads.select(F.year("uploaded_at")).distinct().collect())
    expected = set()
    for year in years[:-1]:
        try:
            then = cleaning.clean_ordered(uploads.filter(F.year("uploaded_at") <= year), records)
        except cleaning.NoCleanFilesError:
            continue
        for i, rows in _histories(automaton.label_trajectories(then)).items():
            last = rows[-1]
            now = [r for r in today.get(i, []) if r["period"] <= last["period"]]
            corrected = now[-1]["state"] if now else None
            if corrected != last["state"]:
                expected.add((year, i, last["period"], last["state"], corrected, len(rows), len(now)))
    assert len(expected) > 5
    assert {tuple(r) for r in jobs.state_corrections(spark, d).collect()} == expected


def test_corrections_of_odd_tables(spark, data_root):
    found = jobs.state_corrections(spark, f"{data_root}/odd")
    assert found.count() == found.select("year", "id").distinct().count()
    assert found.filter(F.col("known_state").eqNullSafe(F.col("corrected_state"))).isEmpty()


def test_thresholds_read_together_equal_one_scan_each(spark, folder):
    clean = jobs._clean_ordered(spark, folder)
    expected = set()
    for t in (3.0, 3.1, 3.2, 3.3, 3.4, 3.5):
        rows = automaton.label_trajectories(clean, automaton.AcademicRules(t, t)).select("id", "state", "is_last").collect()
        for state in {r["state"] for r in rows}:
            own = [r for r in rows if r["state"] == state]
            expected.add((t, state, len(own), len({r["id"] for r in own}), sum(r["is_last"] for r in own)))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # histories lie across batches
    try:
        assert {tuple(r) for r in jobs.threshold_sensitivity(spark, folder).collect()} == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_report_counts_every_request_once(spark, folder, tmp_path):
    table = jobs.read_table(spark, folder, "score_requests").select("request_id", "received_at", "client", "body")
    inbox, out, ckpt = (str(tmp_path / x) for x in ("inbox", "out", "checkpoint"))
    rows = table.collect()
    expected = defaultdict(lambda: [0, set()])
    for r in rows:
        hour = r["received_at"].astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)
        entry = expected[r["client"], hour]
        entry[0] += 1
        entry[1].add(tuple(r))
    for part in range(3):  # retries and hours are spread over the batches
        spark.createDataFrame(rows[part::3], table.schema).write.mode("append").parquet(inbox)
        report.start_report(scoring.read_request_stream(spark, inbox), out, ckpt).awaitTermination()
    report.report_batch(spark.createDataFrame(rows[2::3], table.schema), 2, out)  # a replay changes nothing
    bodies = list({r["body"] for r in rows})
    judged = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], "request_id long, received_at timestamp, body string")
    errors = {bodies[r["request_id"]]: r["error"] for r in requests.validate_requests(judged).collect()}
    plain = set()
    for (client, hour), (n, different) in expected.items():
        causes = Counter(e for e in (errors[r[3]] for r in different) if e)
        main = min(causes, key=lambda k: (-causes[k], k)) if causes else None
        plain.add((client, hour, n, len(different), sum(causes.values()), main))
    found = {(r[0], r[1].astimezone(timezone.utc), *r[2:]) for r in report.read_report(spark, out).collect()}
    assert any(r[3] < r[2] for r in plain) and found == plain
