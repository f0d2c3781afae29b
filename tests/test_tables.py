"""File readers, column guards, unions and top-k states on made-up files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from termflow.functions.checks import MissingColumnsError, require_columns
from termflow.sources import tables


def _folder():
    return tempfile.mkdtemp(prefix="tables-", dir="/tmp")


def test_scan_table_by_extension(spark):
    d = _folder()
    spark.createDataFrame([("a", 1)], "ID string, N int").write.option("header", True).csv(os.path.join(d, "x.csv"))
    assert tables.scan_table(spark, os.path.join(d, "x.csv")).columns == ["ID", "N"]
    with pytest.raises(tables.UnsupportedFormatError):
        tables.scan_table(spark, os.path.join(d, "x.xls"))


def test_scan_directory_reads_csv_and_fails_when_empty(spark):
    d = _folder()
    df = spark.createDataFrame([("a", "1"), ("b", "2")], "ID string, N string")
    for name in ("b.csv", "a.csv"):
        df.coalesce(1).write.option("header", True).csv(os.path.join(d, "stage", name))
    src = os.path.join(d, "stage")
    files = [os.path.join(root, f) for root, _, fs in os.walk(src) for f in fs if f.endswith(".csv")]
    flat = os.path.join(d, "flat")
    os.makedirs(flat)
    for i, f in enumerate(sorted(files)):
        with open(f) as fh, open(os.path.join(flat, f"part{i}.csv"), "w") as out:
            out.write(fh.read())
    got = tables.scan_directory(spark, flat)
    assert got.count() == 4 and set(got.columns) >= {"ID", "N"}
    empty = os.path.join(d, "empty")
    os.makedirs(empty)
    with open(os.path.join(empty, "notes.txt"), "w") as fh:
        fh.write("x")
    with pytest.raises(tables.EmptySourceError):
        tables.scan_directory(spark, empty)


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([("y", 2), ("y", 2)], "b string, k int")
    got = tables.union_batches([a, b])
    assert got.count() == 3 and got.filter(F.col("a").isNull()).count() == 2


def test_require_columns_names_what_is_missing(spark):
    df = spark.createDataFrame([(1,)], "id int")
    with pytest.raises(MissingColumnsError, match="period"):
        require_columns(df, ("id", "period"), "a job")
