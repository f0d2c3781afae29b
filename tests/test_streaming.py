"""Streams equal their batch counterparts, also across stops and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from oracle_helpers import assert_same_rows
from termflow.operators import automaton, cleaning
from termflow.plans import jobs
from termflow.streaming import ingest


def _deliver_in_chunks(df, time_col, inbox, start, n=3):
    """Append the table to ``inbox`` in time order, restarting the stream after each chunk."""
    cuts = df.agg(F.percentile_approx(time_col, [i / n for i in range(1, n)]).alias("q")).first()["q"]
    lo = None
    for c in list(cuts) + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(time_col) > F.lit(lo))
        if c is not None:
            cond = cond & (F.col(time_col) <= F.lit(c))
        df.filter(cond).coalesce(1).write.mode("append").parquet(inbox)
        start().awaitTermination()
        lo = c


def test_rows_of_a_batch_are_dealt_to_all_tasks(spark):
    # one task reads all rows of this made-up file
    rows = spark.range(0, 8_000, 1, 1).select(
        F.lit(1).cast("long").alias("file_id"), F.col("id").alias("row_num"), F.lit("a").alias("student_id"), F.lit("200810").alias("period"),
        F.lit("b").alias("program"), F.lit(3.0).alias("ppp"), F.lit(3.0).alias("ppa"), F.lit("c").alias("status"))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so small a table would be joined up again
    try:
        shares = [r[1] for r in ingest.dealt_rows(rows).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(shares) == 8_000 and len(shares) > 4 and max(shares) < 2_000


def test_quarantine_follows_the_latest_uploads(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="quarantine-", dir="/tmp")
    inbox, out, ckpt = (os.path.join(root, x) for x in ("inbox", "out", "ckpt"))
    records, uploads = (jobs.read_table(spark, d, t) for t in ("term_records", "upload_files"))
    _deliver_in_chunks(uploads, "uploaded_at", inbox,
                       lambda: ingest.start_ingest(ingest.read_upload_stream(spark, inbox), records, out, ckpt))
    # a batch that is run again after a failure changes nothing
    first = spark.read.parquet(f"{out}/manifest").agg(F.min("batch")).first()[0]
    ids = [r[0] for r in spark.read.parquet(f"{out}/manifest").filter(F.col("batch") == first).select("file_id").collect()]
    again = uploads.filter(F.col("file_id").isin(ids))
    ingest.ingest_batch(again.select(*uploads.columns), first, records, out)
    found, kept = ingest.read_quarantined(spark, out), ingest.read_ingested(spark, out)
    latest = uploads.toPandas().sort_values(["uploaded_at", "file_id"]).groupby("path").tail(1)
    latest = latest[latest.path.str.contains("/landing/") & latest.path.str.endswith((".csv", ".xlsx"))]
    outcomes = {r.file_id: r.outcome for r in ingest.audit_each_file(uploads, records).collect()}
    rows = {k: list(g.itertuples(index=False, name=None)) for k, g in records.toPandas().groupby("file_id")}
    expected = [
        (f, path, outcomes[f], *values)
        for f, path in zip(latest.file_id, latest.path) if outcomes[f] != "ok"
        for values in ([r[1:] for r in rows[f]] if f in rows else [(0, *[None] * 7)])
    ]

    def plain(rows):  # pandas has one mark for missing values and for NaN
        return sorted(repr(tuple(None if x != x else x for x in r)) for r in rows)

    assert len({r[2] for r in expected}) > 2 and plain(found.collect()) == plain(expected)
    assert found.join(kept, "file_id", "left_semi").isEmpty()


def test_upsert_equals_full_rebuild(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="upsert-", dir="/tmp")
    inbox, state, ckpt = (os.path.join(root, x) for x in ("inbox", "state", "ckpt"))
    records = jobs.read_table(spark, d, "term_records")
    uploads = jobs.read_table(spark, d, "upload_files")
    _deliver_in_chunks(uploads, "uploaded_at", inbox,
                       lambda: ingest.start_upsert(ingest.read_upload_stream(spark, inbox), records, state, ckpt))
    full = automaton.build_trajectories(cleaning.clean_ordered(uploads, records))
    assert_same_rows(ingest.read_upserted(spark, state), full.toPandas())


def test_a_batch_rewrites_only_the_ranges_it_touches(spark, tmp_path):
    """Made-up files of two entry years; the second year's file is uploaded again with another grade."""
    state, headers = str(tmp_path / "state"), ["ID", "PERIODO", "PROGRAMA", "PPP", "PPA"]

    def upload(file_id, name, minute):
        row = (file_id, f"store/landing/2020/{name}.csv", 10, headers, datetime(2020, 1, 1, 0, minute), "made-up")
        return spark.createDataFrame([row], ingest.UPLOAD_SCHEMA)

    def rows(file_id, student, grade):
        return [(file_id, n, student, f"2020{n}0", "LAW", grade, grade, None, None) for n in (1, 2)]

    records = spark.createDataFrame(
        rows(1, "201800000001", 4.0) + rows(2, "201900000001", 4.0) + rows(3, "201900000001", 1.0) + rows(4, "x", 4.0), ingest.RECORD_SCHEMA)
    made, folders = [], []
    for batch, (file_id, name) in enumerate([(1, "a"), (2, "b"), (3, "b"), (4, "b")]):
        for _ in range(2):  # every batch is replayed once
            ingest.upsert_batch(upload(file_id, name, batch), batch, records, state, made=made)
        folders.append(ingest._current_parts(spark, state))
    assert [set(f) for f in folders] == [{"2018"}, {"2018", "2019"}, {"2018", "2019"}, {"2018", "other"}]
    assert len({f["2018"] for f in folders}) == 1 and folders[1]["2019"] != folders[2]["2019"]
    assert not os.path.exists(folders[1]["2019"]) and os.path.exists(folders[2]["2019"])  # one earlier state stays readable
    found = {(r["file_id"], r["row_num"]): r["state"] for r in ingest.read_upserted(spark, state).collect()}
    assert found == {(f, n): s for f in (1, 4) for n, s in ((1, "Primera vez en una carrera"), (2, "Continuo regular"))}


def test_ingest_labels_each_file_alone(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    inbox, out, ckpt = (os.path.join(root, x) for x in ("inbox", "out", "ckpt"))
    records = jobs.read_table(spark, d, "term_records")
    uploads = jobs.read_table(spark, d, "upload_files")
    _deliver_in_chunks(uploads, "uploaded_at", inbox,
                       lambda: ingest.start_ingest(ingest.read_upload_stream(spark, inbox), records, out, ckpt))
    got = ingest.read_ingested(spark, out).toPandas()
    # brute force: each latest ok upload cleaned and labelled on its own rows
    cur = uploads.toPandas().sort_values(["uploaded_at", "file_id"]).groupby("path").tail(1)
    cur = cur[cur.path.str.contains("/landing/") & (cur.path.str.endswith(".csv") | cur.path.str.endswith(".xlsx"))]
    expected = []
    for fid in cur.file_id:
        one = uploads.filter(F.col("file_id") == int(fid))
        files = ingest.audit_each_file(one, records)
        if files.first().outcome != "ok":
            continue
        lab = automaton.build_trajectories(cleaning.impute_grades(cleaning.typed_records(files, records)))
        expected.append(lab.toPandas())
    import pandas as pd

    exp = pd.concat(expected)
    assert len(got) == len(exp)
    a = got.sort_values(["file_id", "row_num"]).reset_index(drop=True)
    b = exp.sort_values(["file_id", "row_num"]).reset_index(drop=True)
    assert (a.state == b.state).all() and (a.symbol == b.symbol).all()
