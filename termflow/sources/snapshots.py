"""Processed snapshot files read from their bytes: CSV files and workbooks.

``files`` tables have snapshot_id, path, written_at and content.  A file is decoded
by one task, row by row, whatever its format; columns are found by name, so
files with other column orders append to one table.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.functions.text import decimal_text_to_long, nan_to_null, ustrip
from termflow.session import file_level, spread
from termflow.sources import store, workbooks
from termflow.sources.tables import EmptySourceError

#: Column names of a processed snapshot, in file order, and ours.
SNAPSHOT_COLUMNS = (
    ("ID", "id"), ("PERIODO", "period"), ("PROGRAMA", "program"), ("PPP", "ppp"), ("PPA", "ppa"),
    ("ESTADO_ORIGINAL", "source_state"), ("AUTOMATA_ESTADO_MATH", "state"), ("TRANSICION_MATH", "symbol"),
)
#: Columns that a training run needs.
REQUIRED_COLUMNS = ("ID", "PERIODO", "PROGRAMA", "PPP", "PPA", "AUTOMATA_ESTADO_MATH")
TRAINING_FOLDER = "/train/"
#: Rows that a task hands on at once.
BATCH_ROWS = 5_000

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_VALUES = ("id", "period", "program", "ppp", "ppa", "source_state", "state", "symbol")
_RAW = [
    ("snapshot_id", pa.int64()), ("path", pa.string()), ("row_num", pa.int64()), ("outcome", pa.string()),
    ("missing_columns", pa.list_(pa.string())), *((v, pa.string()) for v in _VALUES),
]
_RAW_SQL = "snapshot_id long, path string, row_num long, outcome string, missing_columns array<string>, " + ", ".join(
    f"{v} string" for v in _VALUES
)


class UnreadableSnapshotError(ValueError):
    """A snapshot that a run depends on can't be read."""


def _digits(number: str) -> str:
    """A numeric cell without exponent or empty fraction, so that an id keeps its digits."""
    if not re.search(r"[eE]|\.0*$", number):
        return number
    try:
        exact = Decimal(number)
    except InvalidOperation:
        return number
    return format(exact.to_integral_value() if exact == exact.to_integral_value() else exact, "f")


def _csv_rows(content: bytes) -> Iterator[list[str]]:
    """Rows of a UTF-8 file, blank lines left out; bytes in another encoding raise an error before the first row."""
    def text() -> io.TextIOWrapper:
        return io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")

    whole = text()
    while whole.read(1 << 20):
        pass
    csv.field_size_limit(len(content) + 1)
    return (row for row in csv.reader(text()) if row)


def _read_file(snapshot_id: int, path: str, content: bytes) -> Iterator[tuple]:
    """A row 0 with the file's outcome and missing columns, then its data rows."""
    kind = path.rsplit(".", 1)[-1].lower() if "." in path else ""
    nothing = [None] * len(_VALUES)
    outcome = "unsupported" if kind not in ("csv", "xlsx") else "" if content else "empty"
    if not outcome:
        try:
            rows = _csv_rows(content) if kind == "csv" else workbooks.read_rows(content, _digits)
            header = next(rows, [])
        except (UnicodeDecodeError, workbooks.DamagedWorkbookError):
            outcome = "unreadable"
    if outcome:
        yield snapshot_id, path, 0, outcome, None, *nothing
        return
    yield snapshot_id, path, 0, "ok", [c for c in REQUIRED_COLUMNS if c not in header], *nothing
    places = [header.index(theirs) if theirs in header else len(header) for theirs, _ in SNAPSHOT_COLUMNS]
    for n, row in enumerate(rows, 1):
        yield snapshot_id, path, n, None, None, *(row[p] or None if p < len(row) and p < len(header) else None for p in places)


def read_files(files: DataFrame) -> DataFrame:
    """Every row of every file as text, and a row 0 for each file.

    The row 0 has the outcome ('ok', 'unsupported', 'empty' or 'unreadable') and
    the needed columns that the header lacks.  CSV or workbook is told by the
    extension in any case; of columns with equal names the first counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * len(_RAW)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, _RAW)], [n for n, _ in _RAW])

        held = []
        for b in batches:
            for snapshot_id, path, content in zip(*(b.column(c) for c in ("snapshot_id", "path", "content"))):
                for row in _read_file(snapshot_id.as_py(), path.as_py(), content.as_py() or b""):
                    held.append(row)
                    if len(held) == BATCH_ROWS:
                        yield batch(held)
                        held = []
        yield batch(held)

    return files.select("snapshot_id", "path", "content").mapInArrow(run, _RAW_SQL)


def typed(rows: DataFrame, *others: str) -> DataFrame:
    """Rows of ``read_files``, and ``others`` of their columns, with numeric period and grades; what is no number is null."""
    grades = (nan_to_null(F.col(c).try_cast("double")).alias(c) for c in ("ppp", "ppa"))
    return rows.select(
        "snapshot_id", "path", "row_num", "id", decimal_text_to_long(ustrip("period")).alias("period"), "program", *grades,
        "source_state", "state", "symbol", *others,
    )


def latest_files(files: DataFrame) -> DataFrame:
    """The files that exist: snapshot_id and path of the last one written to each path."""
    last = F.max(F.struct("written_at", "snapshot_id"))["snapshot_id"]
    return files.groupBy("path").agg(last.alias("snapshot_id"))


def _with_content(files: DataFrame, chosen: DataFrame) -> DataFrame:
    return spread(files).join(file_level(chosen.select("snapshot_id")), "snapshot_id", "left_semi")


def scan_directory(files: DataFrame) -> DataFrame:
    """All rows of the training directories, appended by column name.

    A directory's CSV files are read, its workbooks only where it has none.  An
    empty or damaged file gives one row with row_num 0 and nulls.  It is an
    error if no directory holds a data row.
    """
    path = F.col("path")
    found = latest_files(files).withColumn("directory", store.directory_of(path)).filter(F.col("directory").endswith(TRAINING_FOLDER))
    has_csv = found.groupBy("directory").agg(F.bool_or(path.endswith(".csv")).alias("has_csv"))
    chosen = found.join(has_csv, "directory").filter(path.endswith(".csv") | (path.endswith(".xlsx") & ~F.col("has_csv")))
    rows = read_files(_with_content(files, chosen))
    if rows.filter("row_num > 0").isEmpty():
        raise EmptySourceError("no training directory holds a data row")
    return typed(rows.filter((F.col("row_num") > 0) | (F.col("outcome") != "ok")))


def latest_snapshots(files: DataFrame) -> DataFrame:
    """Rows of the snapshot that a training run loads for each root, with the root.

    The search rules are those of ``store.latest_snapshot``.  A row 0 stands for
    each file, so one without rows can be told from none.
    """
    log = files.select(
        F.col("snapshot_id").alias("file_id"), "path", F.col("written_at").alias("uploaded_at"),
        F.octet_length("content").cast("long").alias("n_bytes"), F.lit(None).cast("array<string>").alias("headers"),
    )
    picked = store.latest_snapshot(log).select(F.col("file_id").alias("snapshot_id"), "root")
    rows = read_files(_with_content(files, picked))
    return rows.join(file_level(picked), "snapshot_id")


def audit_snapshots(files: DataFrame) -> DataFrame:
    """Whether each existing file can be read, has the needed columns, and how many samples it gives.

    A sample is a row with a state that follows another row of the same id, in
    order of period (missing ones last) and row.
    """
    rows = read_files(_with_content(files, latest_files(files)))
    bad = F.lit(False)
    for c in ("period", "ppp", "ppa"):
        bad = bad | F.coalesce(~ustrip(c).rlike(_NUMBER), F.lit(False))
    period, state = decimal_text_to_long(ustrip("period")), F.col("state").isNotNull()
    own = F.col("id").isNotNull()
    first = F.min(F.when(own, F.struct(period.isNull().alias("last"), period.alias("period"), "row_num", state.alias("state"))))
    # per student first: a file may hold most of its rows under one id
    students = rows.groupBy("snapshot_id", "path", "id").agg(
        F.max("outcome").alias("outcome"), F.max("missing_columns").alias("missing_columns"),
        F.count_if(F.col("row_num") > 0).alias("n_rows"), F.bool_or(bad).alias("bad"),
        (F.count_if(own & state) - F.coalesce(first["state"].cast("int"), F.lit(0))).alias("n_samples"),
    )
    totals = students.groupBy("snapshot_id", "path").agg(
        F.max("outcome").alias("read"), F.max("missing_columns").alias("missing_columns"), F.sum("n_rows").alias("n_rows"),
        F.bool_or("bad").alias("bad"), F.sum("n_samples").alias("n_samples"),
    )
    outcome = (
        F.when(F.col("read") != "ok", F.col("read"))
        .when(F.size("missing_columns") > 0, "missing_columns")
        .when(F.col("bad"), "bad_number")
        .when(F.col("n_samples") == 0, "no_samples")
        .otherwise("ok")
    )
    return totals.withColumn("outcome", outcome).select(
        "snapshot_id", "path", "outcome", "missing_columns", F.when(F.col("read") == "ok", F.col("n_rows")).alias("n_rows"),
        F.when(F.col("outcome").isin("no_samples", "ok"), F.col("n_samples")).alias("n_samples"),
    )
