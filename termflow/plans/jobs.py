"""Runnable jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the store's tables as Parquet (``term_records``,
``upload_files``, ``degree_programs``, ``score_requests``,
``metric_reports``, ``snapshot_files``, ``events``).  Jobs that store tables (audit, quarantine,
clean records, trajectories, model, responses) write them under a folder of
the session's ``spark.checkpoint.dir``, which on a cluster names shared
storage.

Expensive shared results (the labelled trajectories and the trained model)
are kept per session and version of the tables, so a series of jobs trains
once and files that arrive later are seen; ``clear_cache`` forgets them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.operators import (
    automaton,
    cleaning,
    corrections,
    evaluation,
    features,
    markov,
    model,
    registrar,
    requests,
    skew,
    walk_forward,
)
from termflow.session import checkpoint_root, files_version, path_exists, reliable_checkpoint, scratch_path, spread
from termflow.sources import reports, snapshots, store, tables, workbooks

_CACHE: dict = {}


def clear_cache() -> None:
    """Forget shared intermediate results (trajectories, model)."""
    _CACHE.clear()


def _version(spark: SparkSession, data_dir: str) -> str:
    """Changes when the folder's record tables do."""
    return files_version(spark, [f"{data_dir}/{t}.parquet" for t in ("term_records", "upload_files", "degree_programs")])


def _key(spark: SparkSession, data_dir: str, what: str):
    return (spark.sparkContext.applicationId, _version(spark, data_dir), what)


def _memo(spark, data_dir, what, build):
    k = _key(spark, data_dir, what)
    if k not in _CACHE:
        _CACHE[k] = build()
    return _CACHE[k]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables that jobs store for ``data_dir`` as it is now; later sessions find them there."""
    return os.path.join(checkpoint_root(spark), f"store-{_version(spark, data_dir)}")


def _uploads(spark, d):
    return read_table(spark, d, "upload_files")


def _records(spark, d):
    return read_table(spark, d, "term_records")


# ------------------------------------------------------------------ store


def current_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.current_files(_uploads(spark, data_dir))


def select_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.select_source_files(_uploads(spark, data_dir))


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.resolve_headers(_uploads(spark, data_dir))


def _audited(spark, data_dir):
    """Audited files (checkpointed once), with the audit and quarantine stored."""
    def build():
        u, r = _uploads(spark, data_dir), _records(spark, data_dir)
        files = reliable_checkpoint(store.audited_files(u, r))
        store.write_audit(files, r, os.path.join(output_root(spark, data_dir), "audit"))
        return files

    return _memo(spark, data_dir, "audited", build)


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every selected landing file; store the audit and quarantined rows."""
    return _audited(spark, data_dir).select("file_id", "path", "n_rows", "missing_columns", "outcome")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.latest_snapshot(_uploads(spark, data_dir))


# --------------------------------------------------------------- cleaning


def _clean_ordered(spark, data_dir):
    def build():
        files = _audited(spark, data_dir)  # quarantines failed files
        return cleaning.clean_ordered(_uploads(spark, data_dir), _records(spark, data_dir), files)

    return _memo(spark, data_dir, "clean", build)


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records of valid files; also stored as typed Parquet."""
    clean = _clean_ordered(spark, data_dir).select(*cleaning.CLEAN_COLUMNS)
    path = os.path.join(output_root(spark, data_dir), "clean_records")
    cleaning.write_clean(clean, path)
    return spark.read.parquet(path)


def grade_fallback_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.grade_fallback_modes(_uploads(spark, data_dir), _records(spark, data_dir),
                                         _audited(spark, data_dir))


def status_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.status_value_map(_uploads(spark, data_dir), _records(spark, data_dir),
                                     _audited(spark, data_dir))


def repeated_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.repeated_periods(_clean_ordered(spark, data_dir))


def grade_proxy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.grade_proxy_check(_clean_ordered(spark, data_dir))


def source_state_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.source_state_null_profile(_clean_ordered(spark, data_dir))


def encode_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.encode_programs(_clean_ordered(spark, data_dir), read_table(spark, data_dir, "degree_programs"))


# -------------------------------------------------------------- automaton


def _labelled(spark, data_dir):
    """Trajectories with path, next_state and first/last flags, checkpointed once."""
    return _memo(
        spark, data_dir, "labelled",
        lambda: reliable_checkpoint(automaton.label_trajectories(_clean_ordered(spark, data_dir))),
    )


def classify_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return automaton.classify_periods(_labelled(spark, data_dir))


def build_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trajectory table; overwrites the stored copy and returns its reload."""
    traj = _labelled(spark, data_dir).select(*automaton.TRAJECTORY_COLUMNS)
    path = trajectory_table_path(spark, data_dir)
    automaton.write_trajectories(traj, path)
    return spark.read.parquet(path)


def trajectory_table_path(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(output_root(spark, data_dir), "trajectories")


def next_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return automaton.next_states(_labelled(spark, data_dir))


def current_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return automaton.current_states(_labelled(spark, data_dir))


def state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return automaton.state_counts(_labelled(spark, data_dir))


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many students end in each state if the grade thresholds were moved."""
    return automaton.threshold_sensitivity(_clean_ordered(spark, data_dir))


def trajectories_without_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories labelled from the grades as recorded, missing ones included."""
    typed = cleaning.typed_records(_audited(spark, data_dir), _records(spark, data_dir))
    rules = automaton.DEFAULT_RULES
    return automaton.label_trajectories(typed, rules, presorted=False).select(
        "file_id", "row_num", "id", "period", "ppp", "ppa", rules.condition().alias("condition"), "state", "symbol"
    )


# ----------------------------------------------------------------- markov


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov.transition_counts(_labelled(spark, data_dir))


def markov_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov.markov_probabilities(_labelled(spark, data_dir))


def state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected students per state over the next eight recorded periods."""
    labelled = _labelled(spark, data_dir)
    return markov.state_forecast(automaton.current_states(labelled), labelled, markov.markov_probabilities(labelled))


def cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of each entry cohort ever reached each state, and how soon."""
    return automaton.cohort_outcomes(_labelled(spark, data_dir))


def program_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between which programmes students move, how many leave on probation, and their grades before and after."""
    return registrar.program_transfers(_labelled(spark, data_dir), read_table(spark, data_dir, "degree_programs"))


def status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's computed states held against the registrar's own status."""
    return registrar.status_reconciliation(_labelled(spark, data_dir))


def state_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students whose state at a year's end was changed by files that came later."""
    return corrections.state_corrections(_uploads(spark, data_dir), _records(spark, data_dir), _labelled(spark, data_dir))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each stored run's metrics since the previous run of its store."""
    return reports.model_drift(read_table(spark, data_dir, "metric_reports"))


def markov_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov.markov_matrix(markov.markov_probabilities(_labelled(spark, data_dir)))


def top_next_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov.top_next_states(markov.markov_probabilities(_labelled(spark, data_dir)))


def markov_source_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov.markov_source_state(_clean_ordered(spark, data_dir))


def events_markov(spark: SparkSession, data_dir: str) -> DataFrame:
    return markov.events_markov(read_table(spark, data_dir, "events"))


# --------------------------------------------------------------- features


def _codes(spark, data_dir):
    return _memo(spark, data_dir, "codes",
                 lambda: reliable_checkpoint(features.category_codes(_labelled(spark, data_dir))))


def _samples(spark, data_dir):
    return _memo(spark, data_dir, "samples", lambda: features.persist_samples(
        features.samples(_labelled(spark, data_dir), _codes(spark, data_dir))))


def _split(spark, data_dir):
    return _memo(spark, data_dir, "split",
                 lambda: reliable_checkpoint(features.stratified_split(_samples(spark, data_dir), keep=features.FEATURES)))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionaries behind the model's codes, stored beside the model."""
    codes = _codes(spark, data_dir)
    codes.write.mode("overwrite").parquet(os.path.join(output_root(spark, data_dir), "dictionaries"))
    return codes


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _samples(spark, data_dir).select(*features.SAMPLE_COLUMNS)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.dataset_summary(_labelled(spark, data_dir), _samples(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).drop(*features.FEATURES)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.class_weights(_split(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stratified_folds(_samples(spark, data_dir))


# ------------------------------------------------------------------ model


def model_path(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(output_root(spark, data_dir), "model")


def _trained(spark, data_dir):
    def build():
        tm, preds = model.train_next_state_model(
            _samples(spark, data_dir), _split(spark, data_dir), _codes(spark, data_dir), model_path(spark, data_dir)
        )
        return tm, reliable_checkpoint(preds)

    return _memo(spark, data_dir, "model", build)


def _saved_model(spark, data_dir):
    """The stored model and its dictionaries; trained first if no session has done so."""
    path = model_path(spark, data_dir)
    if not path_exists(spark, f"{path}/training/_SUCCESS"):  # written last
        _trained(spark, data_dir)
    return model.load_model(spark, path)


def train_next_state_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the model with its dictionaries, return test predictions."""
    return _trained(spark, data_dir)[1]


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_importances(_trained(spark, data_dir)[0].model, spark)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _samples(spark, data_dir)
    folds = reliable_checkpoint(features.stratified_folds(s))
    return model.cross_validate(s, folds, _codes(spark, data_dir))


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether models that know only the past would have predicted each of the latest five periods."""
    return walk_forward.validate(_labelled(spark, data_dir), _codes(spark, data_dir))


def choose_forest_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose a forest by cross-validation on the train part; the better model is stored with its metrics."""
    from termflow.plans import training

    s, root = _samples(spark, data_dir), output_root(spark, data_dir)
    folds = reliable_checkpoint(features.stratified_folds(s))
    return training.choose_forest_settings(
        s, _split(spark, data_dir), folds, _codes(spark, data_dir), f"{root}/model_chosen", f"{root}/metrics_chosen"
    )


def predict_current_students(spark: SparkSession, data_dir: str) -> DataFrame:
    m, codes = _saved_model(spark, data_dir)
    return model.predict_current_students(m, _labelled(spark, data_dir), codes, model.target_labels(codes))


# ------------------------------------------------------------- evaluation


def _baseline(spark, data_dir):
    return _memo(spark, data_dir, "baseline", lambda: reliable_checkpoint(
        evaluation.baseline_predictions(_samples(spark, data_dir))))


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _baseline(spark, data_dir)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.accuracy(_baseline(spark, data_dir))


def overfitting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.overfitting_gap(evaluation.accuracy(_baseline(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_baseline(spark, data_dir))


def confusion_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_normalized(_baseline(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(_baseline(spark, data_dir))


def macro_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.macro_precision_recall(_baseline(spark, data_dir))


# ---------------------------------------------------------------- reports


def load_metric_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.load_metric_reports(read_table(spark, data_dir, "metric_reports"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cv_summary(read_table(spark, data_dir, "metric_reports"))


def report_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_confusion_metrics(read_table(spark, data_dir, "metric_reports"))


# --------------------------------------------------------------- requests


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate_requests(read_table(spark, data_dir, "score_requests"))


def request_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.request_status_counts(validate_requests(spark, data_dir))


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the service is asked about students like those the model learned from."""
    asked = requests.requested_features(read_table(spark, data_dir, "score_requests"))
    return skew.serving_skew(asked, _samples(spark, data_dir), features.FEATURES)


def coerce_request_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.coerce_request_codes(read_table(spark, data_dir, "score_requests"), _codes(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table with the saved model; responses are stored."""
    m, codes = _saved_model(spark, data_dir)
    path = os.path.join(output_root(spark, data_dir), "responses")
    requests.write_responses(read_table(spark, data_dir, "score_requests"), m, model.target_labels(codes), path)
    return spark.read.parquet(path)


def top_predicted_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most probable next states of every successfully scored request."""
    scored = score_requests(spark, data_dir).filter("status = 200")
    return model.top_states(scored.select("request_id", "received_at", "probabilities"), k=3)


# ------------------------------------------------------------------ plans


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit, clean, label, Markov, samples, split, train and evaluate once."""
    traj = build_trajectories(spark, data_dir)  # stores the trajectory table
    markov.markov_probabilities(_labelled(spark, data_dir)).write.mode("overwrite").parquet(
        os.path.join(output_root(spark, data_dir), "markov"))
    summary = dataset_summary(spark, data_dir)
    preds = train_next_state_model(spark, data_dir)
    test = preds.agg(
        F.count_distinct("label").cast("int").alias("n_classes"),
        F.round(F.avg((F.col("label") == F.col("prediction")).cast("double")), 4).alias("accuracy_test"),
    )
    one = F.lit(1).alias("_one")
    assert traj is not None
    return summary.select("n_rows", "n_students", "n_samples", "n_train", "n_test", one).join(
        test.select("*", one), "_one").drop("_one")


def train_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from the stored trajectory table and write the full metrics document.

    The table is built by ``build_trajectories`` when no session has stored
    it yet; rows get their file path from the upload log, which
    fixes the history order.
    """
    from termflow.plans import training

    path = trajectory_table_path(spark, data_dir)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        build_trajectories(spark, data_dir)
    stored = spark.read.parquet(path)
    traj = training.stored_trajectories_with_path(stored, _uploads(spark, data_dir))
    labelled = reliable_checkpoint(training.with_next_state(traj))
    root = output_root(spark, data_dir)
    return training.train_and_validate(spark, labelled, os.path.join(root, "model_checkpoint_run"),
                                       os.path.join(root, "metrics_full"))


# -------------------------------------------------------------- snapshots


def _snapshots(spark, data_dir):
    return read_table(spark, data_dir, "snapshot_files")


def scan_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the training directories' files, read from their bytes."""
    return snapshots.scan_directory(_snapshots(spark, data_dir))


def audit_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a training run would find in each stored snapshot file."""
    return snapshots.audit_snapshots(_snapshots(spark, data_dir))


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every stored workbook's first sheet, cells by header."""
    return workbooks.scan_workbooks(spread(_snapshots(spark, data_dir)).filter(F.lower("path").endswith(".xlsx")))


def train_from_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model from the latest snapshot of every root; stores the model and its metrics document."""
    from termflow.plans import training

    rows = reliable_checkpoint(snapshots.latest_snapshots(_snapshots(spark, data_dir)))
    files = rows.filter("row_num = 0")
    n_files, unreadable = files.agg(F.count(F.lit(1)), F.min(F.when(F.col("outcome") != "ok", F.col("path")))).first()
    if not n_files:
        raise tables.EmptySourceError("no root has a snapshot to train from")
    if unreadable:
        raise snapshots.UnreadableSnapshotError(f"{unreadable} can't be read")
    data = rows.filter("row_num > 0")
    root = scratch_path(spark, "snapshot-training")
    run = training.snapshot_training(snapshots.typed(data, "root"), f"{root}/model", f"{root}/metrics")
    return run.select(
        F.lit(n_files).cast("long").alias("n_files"), F.lit(data.count()).cast("long").alias("n_rows"),
        "n_samples", "n_train", "n_test", "accuracy_test", "recall_macro",
    )


def directory_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from every file of the training directories; stores the model and short metrics."""
    from termflow.plans import training

    rows = scan_directory(spark, data_dir).filter("row_num > 0").withColumn("root", store.directory_of(F.col("path")))
    root = scratch_path(spark, "directory-training")
    return training.directory_training(reliable_checkpoint(rows), f"{root}/model", f"{root}/metrics_short")
