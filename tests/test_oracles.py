"""Jobs against their reference SQL (DuckDB) on the test tables."""

from __future__ import annotations

import os

import pytest

from oracle_helpers import assert_same_rows, duck_query
from termflow.operators import cleaning_sql, evaluation_sql, features_sql, requests_sql
from termflow.plans import jobs
from termflow.sources import reports_sql, store_sql

PAIRS = [
    ("select_source_files", store_sql.SELECT_SOURCE_FILES),
    ("resolve_headers", store_sql.RESOLVE_HEADERS),
    ("audit_sources", store_sql.AUDIT_SOURCES),
    ("latest_snapshot", store_sql.LATEST_SNAPSHOT),
    ("grade_fallback_modes", store_sql.GRADE_FALLBACK_MODES),
    ("clean_records", cleaning_sql.CLEAN_RECORDS),
    ("status_value_map", cleaning_sql.STATUS_VALUE_MAP),
    ("repeated_periods", cleaning_sql.REPEATED_PERIODS),
    ("grade_proxy_check", cleaning_sql.GRADE_PROXY_CHECK),
    ("source_state_null_profile", cleaning_sql.SOURCE_STATE_NULL_PROFILE),
    ("encode_programs", cleaning_sql.ENCODE_PROGRAMS),
    ("classify_periods", cleaning_sql.CLASSIFY_PERIODS),
    ("build_trajectories", cleaning_sql.BUILD_TRAJECTORIES),
    ("next_states", cleaning_sql.NEXT_STATES),
    ("current_states", cleaning_sql.CURRENT_STATES),
    ("state_counts", cleaning_sql.STATE_COUNTS),
    ("transition_counts", cleaning_sql.TRANSITION_COUNTS),
    ("markov_probabilities", cleaning_sql.MARKOV_PROBABILITIES),
    ("top_next_states", cleaning_sql.TOP_NEXT_STATES),
    ("markov_source_state", cleaning_sql.MARKOV_SOURCE_STATE),
    ("events_markov", cleaning_sql.EVENTS_MARKOV),
    ("category_codes", features_sql.CATEGORY_CODES),
    ("training_set", features_sql.TRAINING_SET),
    ("dataset_summary", features_sql.DATASET_SUMMARY),
    ("baseline_predictions", evaluation_sql.BASELINE_PREDICTIONS),
    ("accuracy", evaluation_sql.ACCURACY),
    ("overfitting_gap", evaluation_sql.OVERFITTING_GAP),
    ("confusion_matrix", evaluation_sql.CONFUSION_MATRIX),
    ("confusion_normalized", evaluation_sql.CONFUSION_NORMALIZED),
    ("classification_report", evaluation_sql.CLASSIFICATION_REPORT),
    ("macro_precision_recall", evaluation_sql.MACRO_PRECISION_RECALL),
    ("load_metric_reports", reports_sql.LOAD_METRIC_REPORTS),
    ("cv_summary", reports_sql.CV_SUMMARY),
    ("report_confusion_metrics", reports_sql.REPORT_CONFUSION_METRICS),
    ("validate_requests", requests_sql.VALIDATE_REQUESTS),
    ("request_status_counts", requests_sql.REQUEST_STATUS_COUNTS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, data_root, scale, name, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck_query(sql, data_dir))


def test_current_files_matches_reference_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.path: (r.file_id, r.n_uploads, r.n_bytes) for r in jobs.current_files(spark, data_dir).collect()}
    exp = duck_query(store_sql.CURRENT_FILES, data_dir)
    want = {r.path: (r.file_id, r.n_uploads, None if r.n_bytes is None else int(r.n_bytes))
            for r in exp.astype(object).where(exp.notna(), None).itertuples()}
    assert got == want
