"""Stored results outlive a session's memory and follow their tables; histories under other rules."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from termflow.operators import automaton
from termflow.plans import jobs


def test_results_are_found_again_and_follow_the_tables(spark, data_root, tmp_path):
    for name in ("term_records", "upload_files", "degree_programs"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")  # writable, whatever the source
    folder = str(tmp_path)
    root, n = jobs.output_root(spark, folder), jobs.build_trajectories(spark, folder).count()
    jobs.clear_cache()
    assert jobs.output_root(spark, folder) == root
    assert spark.read.parquet(jobs.trajectory_table_path(spark, folder)).count() == n
    codes = jobs.category_codes(spark, folder)
    assert spark.read.parquet(f"{root}/dictionaries").exceptAll(codes).isEmpty()

    uploads = spark.read.parquet(f"{data_root}/sf0.001/upload_files.parquet")
    gone = jobs.audit_sources(spark, folder).filter("outcome = 'ok'").orderBy(F.desc("n_rows")).first()["file_id"]
    uploads.filter(F.col("file_id") != gone).toPandas().to_parquet(tmp_path / "upload_files.parquet", coerce_timestamps="us")
    assert jobs.output_root(spark, folder) != root
    assert jobs.audit_sources(spark, folder).filter(F.col("file_id") == gone).isEmpty()


def test_a_new_file_in_a_partition_is_seen(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("upload_files", "degree_programs"):
        shutil.copyfile(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
    records, folder = spark.read.parquet(f"{source}/term_records.parquet"), str(tmp_path)
    half = records.withColumn("half", F.col("file_id") % 2)
    path = f"{folder}/term_records.parquet"
    half.filter("row_num % 2 = 0").write.partitionBy("half").parquet(path)
    root, n = jobs.output_root(spark, folder), jobs.audit_sources(spark, folder).agg(F.sum("n_rows")).first()[0]
    # into the folder of a partition that is there already
    half.filter("half = 1 and row_num % 2 = 1").drop("half").write.mode("append").parquet(f"{path}/half=1")
    assert jobs.output_root(spark, folder) != root
    assert jobs.audit_sources(spark, folder).agg(F.sum("n_rows")).first()[0] > n


def test_threshold_sensitivity_agrees_with_the_state_counts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = jobs.threshold_sensitivity(spark, folder).collect()
    usual = {(r["state"], r["n_rows"], r["n_students"]) for r in jobs.state_counts(spark, folder).collect()}
    assert {(r["state"], r["n_rows"], r["n_students"]) for r in found if r["threshold"] == 3.2} == usual
    students = jobs.current_states(spark, folder).count()
    for threshold in (3.0, 3.1, 3.2, 3.3, 3.4, 3.5):
        assert sum(r["n_final"] for r in found if r["threshold"] == threshold) == students


def test_missing_grades_let_a_student_recover(spark):
    grades = [(4.0, 4.0), (3.0, 4.0), (3.5, None), (None, 4.0), (3.0, None), (4.0, None), (4.0, None)]
    rows = [("x", p, "f", p, 1, *g) for p, g in enumerate(grades)]
    df = spark.createDataFrame(rows, "id string, period long, path string, row_num long, file_id long, ppp double, ppa double")
    labelled = automaton.label_trajectories(df, presorted=False).orderBy("period")
    found = labelled.select(automaton.DEFAULT_RULES.condition(), "state").collect()
    assert [tuple(r) for r in found] == [
        ("regular", "Primera vez en una carrera"), ("pap", "PAP"), ("recupera", "Continuo regular"), ("pap", "PAP"),
        ("pap", "PAT"), ("recupera", "Continuo regular"), ("recupera", "Continuo regular"),
    ]


def test_recorded_grades_keep_every_clean_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = jobs.trajectories_without_imputation(spark, folder)
    assert found.count() == jobs.state_counts(spark, folder).agg(F.sum("n_rows")).first()[0]
