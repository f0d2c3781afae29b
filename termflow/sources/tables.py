"""Reading record tables from files: by extension, or a whole directory.

``scan_table`` picks the reader from the lower-cased extension (an unknown
one is an error).  ``scan_directory`` reads every ``*.csv`` of a folder in
name order, and its ``*.xlsx`` workbooks only when it holds no CSV; no file,
or CSVs without rows, is an error.  Files with the same header are read together
and appended to the others by column name, whatever the order of their columns.
``union_batches``
appends frames by column name, keeping duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.sources import workbooks


class UnsupportedFormatError(ValueError):
    """The file extension names no known reader."""


class EmptySourceError(ValueError):
    """A folder holds no readable file, or its files hold no rows."""


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append by column name; a column absent from a frame is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _workbook_table(spark: SparkSession, paths: list[str]) -> DataFrame:
    files = spark.read.format("binaryFile").load(paths).select("path", "content")
    damaged = F.raise_error(F.concat(F.lit("damaged workbook: "), "path"))
    rows = workbooks.scan_workbooks(files).withColumn("cells", F.when(F.col("row_num") > 0, F.col("cells")).otherwise(damaged))
    # column names: a small, bounded set
    headers = sorted(r[0] for r in rows.select(F.explode("cells.header").alias("h")).distinct().collect())

    def value(header: str):  # of equal headers the first column counts
        return F.try_element_at(F.filter("cells", lambda c: c["header"] == header), F.lit(1))["value"].alias(header)

    return rows.select(F.col("path").alias("_file"), "row_num", *[value(h) for h in headers if h])


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """A table from one file: CSV with a header row, an .xlsx workbook, or Parquet."""
    ext = path.rsplit(".", 1)[-1].lower() if "." in path else ""
    if ext == "csv":
        return spark.read.option("header", True).csv(path)
    if ext == "xlsx":
        return _workbook_table(spark, [path])
    if ext == "parquet":
        return spark.read.parquet(path)
    raise UnsupportedFormatError(f"no reader for extension {ext!r} of {path}")


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths of the files in ``folder`` matching a glob, in name order."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    return sorted(r[0] for r in listed.collect())


def scan_directory(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files of a folder (or its workbooks when it has no CSV)."""
    csvs = list_files(spark, folder, "*.csv")
    if csvs:
        layouts: dict[tuple[str, ...], list[str]] = {}
        for path in csvs:
            layouts.setdefault(tuple(spark.read.option("header", True).csv(path).columns), []).append(path)
        df = union_batches([
            spark.read.option("header", True).csv(paths).withColumn("_file", F.col("_metadata.file_path"))
            for paths in layouts.values()
        ])
        if df.limit(1).count() == 0:
            raise EmptySourceError(f"the CSV files of {folder} hold no rows")
        return df
    books = list_files(spark, folder, "*.xlsx")
    if books:
        return _workbook_table(spark, books)
    raise EmptySourceError(f"no CSV or .xlsx file in {folder}")
