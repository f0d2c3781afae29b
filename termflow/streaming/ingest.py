"""Streaming ingest of landing files, and upserts into the stored trajectories.

``start_ingest``: each arriving upload is audited, cleaned and labelled on
its own rows (the student key is (file_id, id)).  Every micro-batch writes
its rows, its quarantined rows and a manifest of its uploads to folders
named by the batch id, overwriting them on a replay, so a restart after a
failure never duplicates output.  Replacement of an earlier upload of the
same path is resolved when the result is read: only the latest upload of
each path counts.

``start_upsert``: keeps one stored trajectory table equal to the
trajectory job over the store as it stands after each batch.  The table is cut
into ranges of student ids.  A batch labels only the ranges anew that have
rows in changed files (new uploads, the uploads they replaced, files whose
selection changed); the grades as recorded are stored beside the filled ones,
so no other file is read again.  Each batch then writes a list of the current
folder of every range; readers take the newest complete list.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termflow.operators import automaton, cleaning
from termflow.operators.ordered_scan import ScanSpec, ordered_scan
from termflow.session import file_level, path_exists, reliable_checkpoint, remove_folder
from termflow.sources import store

UPLOAD_SCHEMA = (
    "file_id bigint, path string, n_bytes bigint, headers array<string>, "
    "uploaded_at timestamp, uploaded_by string"
)

RECORD_SCHEMA = (
    "file_id bigint, row_num bigint, student_id string, period string, program string, ppp double, ppa double, "
    "status string, remarks string"
)

#: A row of the stored trajectories, with its grades as recorded.
STORED_SCHEMA = (
    "file_id bigint, row_num bigint, path string, id string, period bigint, program string, ppp double, ppa double, "
    "source_state string, state string, symbol string, raw_ppp double, raw_ppa double"
)
PARTS_SCHEMA = "part string, folder string"

INGEST_ORDER = ("period", "row_num")


def read_upload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upload events arriving as Parquet files in ``folder``."""
    r = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(folder)


def _considered(uploads: DataFrame) -> DataFrame:
    p = F.col("path")
    return uploads.filter(p.contains(store.LANDING_MARKER) & (p.endswith(".csv") | p.endswith(".xlsx")))


def records_of(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """The rows of these uploads' files.

    The range of their ids is a filter that reaches the scan: files arrive in order
    of id, so a batch reads the part of the table that holds its own files.
    """
    low, high = uploads.agg(F.min("file_id"), F.max("file_id")).first()
    near = records.filter(F.col("file_id").between(low, high) if low is not None else F.lit(False))
    return near.join(file_level(uploads.select("file_id").distinct()), "file_id", "left_semi")


def dealt_rows(records: DataFrame) -> DataFrame:
    """The columns that cleaning reads, dealt evenly to all tasks.

    A batch's files lie side by side in the table, so only a few of the tasks that read it find rows.
    """
    return records.select(*cleaning.RAW_COLUMNS).repartition("file_id", "row_num")


def audit_each_file(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Audit outcome of every upload judged alone (no directory rule)."""
    files = store.supplied_columns(uploads.select("file_id", "path", "n_bytes", "headers", "uploaded_at"))
    own = records.join(file_level(uploads.select("file_id")), "file_id", "left_semi")
    return store.outcome_columns(files.join(store.row_checks(own), "file_id", "left"))


def label_files(ok_files: DataFrame, records: DataFrame, rules=automaton.DEFAULT_RULES) -> DataFrame:
    """Clean and label each file's rows as a complete history of its own."""
    typed = cleaning.typed_records(ok_files, dealt_rows(records))
    keyed = typed.withColumn("_key", F.concat_ws("\u0000", F.col("file_id").cast("string"), F.col("id")))
    filled = ordered_scan(
        keyed, ScanSpec(key="_key", order=INGEST_ORDER, fills=("ppp", "ppa"), fill_default=0.0)
    ).drop("is_first", "is_last")
    labelled = ordered_scan(
        filled.withColumn("_cond", rules.condition_code()),
        ScanSpec(key="_key", order=INGEST_ORDER, automaton=rules.table(), condition="_cond", drop=("_cond",)),
        presorted=True,
    )
    return labelled.select(*automaton.TRAJECTORY_COLUMNS)


def ingest_batch(batch: DataFrame, batch_id: int, records: DataFrame, out_dir: str) -> None:
    """Process one micro-batch of uploads; rewriting the same batch is harmless."""
    ups = _considered(batch)
    records = records_of(ups, records)
    audit = audit_each_file(ups, records).select(
        "file_id", "path", "uploaded_at", "outcome", "has_ppp", "has_ppa", "has_status")
    audit = audit.persist()
    part = f"batch={batch_id}"
    audit.select("file_id", "path", "uploaded_at", "outcome").write.mode("overwrite").parquet(
        os.path.join(out_dir, "manifest", part))
    store.quarantined_rows(audit, records).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", part))
    ok = audit.filter(F.col("outcome") == "ok")
    if ok.limit(1).count() > 0:
        rows = label_files(ok, records)
    else:
        rows = records.sparkSession.createDataFrame([], _trajectory_schema())
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "rows", part))
    audit.unpersist()


def _trajectory_schema() -> str:
    return (
        "file_id bigint, row_num bigint, id string, period bigint, program string, ppp double, ppa double, "
        "source_state string, state string, symbol string"
    )


def start_ingest(uploads_stream: DataFrame, records: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; output goes under ``out_dir``."""
    w = uploads_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: ingest_batch(df, bid, records, out_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _latest_uploads(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest upload of each path: path, file_id, batch and outcome."""
    manifest = spark.read.parquet(os.path.join(out_dir, "manifest"))
    # a file delivered again in a later batch has rows in both: only the winning entry's count
    latest = manifest.groupBy("path").agg(F.max(F.struct("uploaded_at", "file_id", "batch", "outcome")).alias("m"))
    return latest.select("path", "m.file_id", "m.batch", "m.outcome")


def read_quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Raw rows of the latest upload of each path, when that upload failed its audit.

    An upload without rows gives one with row_num 0.  A later upload of a path takes the
    rows of an earlier one out of this view, whatever its own outcome.
    """
    failed = _latest_uploads(spark, out_dir).filter(F.col("outcome") != "ok")
    held = spark.read.schema(f"{RECORD_SCHEMA}, batch int").parquet(os.path.join(out_dir, "quarantine"))
    own = held.join(file_level(failed.select("file_id", "batch")), ["file_id", "batch"], "left_semi").drop("batch")
    # few rows per file reach the right side: one for each failed upload
    none = failed.join(own.select("file_id").distinct(), "file_id", "left_anti").select("file_id", F.lit(0).cast("long").alias("row_num"))
    rows = own.unionByName(none, allowMissingColumns=True)
    return rows.join(file_level(failed.select("file_id", "path", "outcome")), "file_id").select(
        "file_id", "path", "outcome", "row_num", *(c.split()[0] for c in RECORD_SCHEMA.split(", ")[2:])
    )


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final view: rows of the latest upload of each path, when that upload is ok."""
    current_ok = _latest_uploads(spark, out_dir).filter(F.col("outcome") == "ok").select("file_id", "batch")
    rows = spark.read.schema(_trajectory_schema() + ", batch int").parquet(os.path.join(out_dir, "rows"))
    return rows.join(file_level(current_ok), ["file_id", "batch"], "left_semi").select(*automaton.TRAJECTORY_COLUMNS)


# ------------------------------------------------------------------ upsert


def _latest_version(spark: SparkSession, table_dir: str, below: int | None = None) -> str | None:
    """Newest complete version folder of a stored table (of a batch before ``below``), or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("v=") and (below is None or int(name[2:]) < below) and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(name)
    return os.path.join(table_dir, max(done)) if done else None


def id_range():
    """The range of the stored table that a student belongs to: ids begin with the year of entry.

    A file mostly holds the students of a few years, so most ranges stay as they are.
    """
    start = F.substring("id", 1, 4)
    return F.when(start.rlike("^[0-9]{4}$"), start).otherwise("other")


def _current_parts(spark: SparkSession, state_dir: str, below: int | None = None) -> dict[str, str]:
    """Folder of each range as of the last finished batch (before ``below``); fails if there was none."""
    listed = _latest_version(spark, os.path.join(state_dir, "current"), below)
    if listed is None:
        raise FileNotFoundError("no finished batch yet")
    return dict(spark.read.schema(PARTS_SCHEMA).parquet(listed).collect())


def _stored_rows(spark: SparkSession, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(*folders)


def _selected_ok(uploads: DataFrame, checks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audited files of this state of the store, and those that passed."""
    selected = store.flag_source_files(uploads).filter("selected").select("file_id", "path")
    described = store.supplied_columns(store.current_files(uploads).select("file_id", "n_bytes", "headers"))
    audited = store.outcome_columns(selected.join(described, "file_id").join(checks, "file_id", "left"))
    return audited, audited.filter("outcome = 'ok'")


def upsert_batch(batch: DataFrame, batch_id: int, records: DataFrame, state_dir: str,
                 rules=automaton.DEFAULT_RULES, made: list[str] | None = None) -> None:
    """Merge one batch of uploads into the stored trajectory table.

    ``made`` lists the range folders that this run has written.  Those that neither the
    new nor the previous state of the table names are removed.
    """
    spark = batch.sparkSession
    log_dir, checks_dir = os.path.join(state_dir, "uploads"), os.path.join(state_dir, "row_checks")
    batch.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch={batch_id}"))
    log = spark.read.schema(UPLOAD_SCHEMA + ", batch int").parquet(log_dir).filter(F.col("batch") <= batch_id)

    # Row checks of this batch's uploads only; earlier batches' checks are kept.
    own = records_of(batch, records)
    store.row_checks(own).write.mode("overwrite").parquet(os.path.join(checks_dir, f"batch={batch_id}"))
    checks = spark.read.schema("file_id bigint, n_rows bigint, any_bad_id boolean, any_bad_period boolean, batch int")\
        .parquet(checks_dir).filter(F.col("batch") <= batch_id).drop("batch")
    _, before = _selected_ok(log.filter(F.col("batch") < batch_id).drop("batch"), checks)
    audited, after = _selected_ok(log.drop("batch"), checks)
    failed = audited.join(file_level(batch.select("file_id")), "file_id", "left_semi").filter(F.col("outcome") != "ok")
    store.quarantined_rows(failed, own).write.mode("overwrite").parquet(
        os.path.join(state_dir, "quarantine", f"batch={batch_id}"))

    came = after.join(before.select("file_id"), "file_id", "left_anti").withColumn("came", F.lit(True))
    went = before.join(after.select("file_id"), "file_id", "left_anti").withColumn("came", F.lit(False))
    changed = reliable_checkpoint(came.unionByName(went))
    rows = cleaning.typed_records(changed, dealt_rows(records_of(changed, records)))
    touched = [r[0] for r in rows.select(id_range()).distinct().collect()]

    try:
        parts = _current_parts(spark, state_dir, below=batch_id)  # a replay must not read what it replaces
    except FileNotFoundError:
        parts = {}
    previous = set(parts.values())
    if touched:
        kept = _stored_rows(spark, [parts.pop(p) for p in touched if p in parts]).join(
            file_level(changed.select("file_id")), "file_id", "left_anti")
        kept = kept.withColumn("ppp", F.col("raw_ppp")).withColumn("ppa", F.col("raw_ppa")).select(*rows.columns)
        new = rows.join(file_level(changed.filter("came").select("file_id")), "file_id", "left_semi").select(*rows.columns)
        raw = kept.unionByName(new).withColumn("raw_ppp", F.col("ppp")).withColumn("raw_ppa", F.col("ppa"))
        labelled = automaton.label_trajectories(cleaning.impute_grades(raw), rules)
        folder = os.path.join(state_dir, "ranges", f"v={batch_id:09d}")
        names = [c.split()[0] for c in STORED_SCHEMA.split(", ")]
        labelled.select(*names, id_range().alias("part")).write.mode("overwrite").partitionBy("part").parquet(folder)
        filled = {p: f"{folder}/part={p}" for p in touched if path_exists(spark, f"{folder}/part={p}")}
        parts |= filled
        if made is not None:
            made += filled.values()
    spark.createDataFrame(list(parts.items()), PARTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(state_dir, "current", f"v={batch_id:09d}"))
    for old in set(made or ()) - previous - set(parts.values()):
        remove_folder(spark, old)
        made.remove(old)


def start_upsert(uploads_stream: DataFrame, records: DataFrame, state_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    made: list[str] = []
    w = uploads_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: upsert_batch(df, bid, records, state_dir, made=made)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_upserted(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored trajectory table as of the last finished batch."""
    return _stored_rows(spark, list(_current_parts(spark, state_dir).values())).select(*automaton.TRAJECTORY_COLUMNS)
