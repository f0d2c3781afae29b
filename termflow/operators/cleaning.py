"""Cleaning raw landing rows into typed student-period records.

Only files whose audit outcome is ``ok`` are cleaned.  Text is stripped of
Unicode white space, periods parsed (fraction truncated), NaN grades become
null, the per-file grade fallback applies, and then every grade is forward
filled along the student's history in order (period, path, row_num) by the
skew-safe ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.functions.checks import require_columns
from termflow.functions.text import decimal_text_to_long, nan_to_null, ustrip
from termflow.operators.ordered_scan import PART_COL, ScanSpec, ordered_scan
from termflow.session import file_level, spread
from termflow.sources.store import audited_files

UNKNOWN_STATUS = "DESCONOCIDO"

# Columns of a raw landing row as read.
RAW_COLUMNS = ("file_id", "row_num", "student_id", "period", "program", "ppp", "ppa", "status")

CLEAN_COLUMNS = ("file_id", "row_num", "id", "period", "program", "ppp", "ppa", "source_state")

# Total order of a student's rows.
HISTORY_ORDER = ("period", "path", "row_num")


class NoCleanFilesError(ValueError):
    """No landing file passed the audit."""


def normalize_status(c, has_status):
    """Null status becomes DESCONOCIDO; upper-case (accents kept), then strip.

    Null when the file supplies no status column at all.
    """
    cleaned = F.upper(F.coalesce(ustrip(c), F.lit(UNKNOWN_STATUS)))
    return F.when(has_status, cleaned)


def typed_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """Raw rows of ``ok`` files, typed and with the grade fallback applied.

    ``files`` is the output of ``audited_files``; the join to it is left to
    the planner (AQE broadcasts it when small, and splits skewed files).
    """
    require_columns(records, RAW_COLUMNS, "cleaning")
    ok = files.filter(F.col("outcome") == "ok").select("file_id", "path", "has_ppp", "has_ppa", "has_status")
    raw = records.select("file_id", "row_num", "student_id", "period", "program", "ppp", "ppa", "status")
    r = spread(raw).join(file_level(ok), "file_id")
    raw_ppp = nan_to_null(F.col("ppp"))
    raw_ppa = nan_to_null(F.col("ppa"))
    ppp = (
        F.when(F.col("has_ppp"), raw_ppp)
        .when(F.col("has_ppa"), raw_ppa)
        .otherwise(F.lit(0.0))
    )
    ppa = F.when(F.col("has_ppa"), raw_ppa).otherwise(F.lit(0.0))
    return r.select(
        "file_id",
        "row_num",
        "path",
        ustrip(F.col("student_id")).alias("id"),
        decimal_text_to_long(ustrip(F.col("period"))).alias("period"),
        ustrip(F.col("program")).alias("program"),
        ppp.alias("ppp"),
        ppa.alias("ppa"),
        normalize_status(F.col("status"), F.col("has_status")).alias("source_state"),
    )


def impute_grades(typed: DataFrame, presorted: bool = False) -> DataFrame:
    """Forward-fill ppp and ppa per id in history order; leading nulls become 0.0.

    The result stays range-partitioned and sorted by (id, period, path,
    row_num), so later scans over the same order reuse it without a shuffle.
    """
    spec = ScanSpec(key="id", order=HISTORY_ORDER, fills=("ppp", "ppa"), fill_default=0.0)
    return ordered_scan(typed, spec, presorted=presorted).drop("is_first", "is_last")


def clean_ordered(uploads: DataFrame, records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Clean records (plus ``path``), in history order; fails when no file is ok.

    ``files``: the output of ``audited_files`` when the caller already has it.
    """
    if files is None:
        files = audited_files(uploads, records)
    if files.filter(F.col("outcome") == "ok").limit(1).count() == 0:
        raise NoCleanFilesError("no landing file passed the audit")
    return impute_grades(typed_records(files, records))


def clean_records(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Typed, normalised, imputed student-period records of valid files."""
    return clean_ordered(uploads, records).select(*CLEAN_COLUMNS)


def write_clean(clean: DataFrame, path: str) -> None:
    """Store the clean table as typed Parquet."""
    clean.select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(path)


def grade_fallback_modes(uploads: DataFrame, records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Which grade rule each cleaned file used: both, copy_ppa or zeros."""
    files = (audited_files(uploads, records) if files is None else files).filter(F.col("outcome") == "ok")
    mode = (
        F.when(F.col("has_ppp") & F.col("has_ppa"), "both")
        .when(F.col("has_ppa"), "copy_ppa")
        .otherwise("zeros")
    )
    return files.select("file_id", "path", mode.alias("mode"), "n_rows")


def status_value_map(uploads: DataFrame, records: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Each raw status text of cleaned files, its cleaned value and frequency."""
    files = (audited_files(uploads, records) if files is None else files).filter(
        (F.col("outcome") == "ok") & F.col("has_status"))
    r = records.select("file_id", "status").join(file_level(files.select("file_id")), "file_id")
    counts = r.groupBy(F.col("status").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("raw", normalize_status(F.col("raw"), F.lit(True)).alias("cleaned"), "n")


def repeated_periods(clean: DataFrame) -> DataFrame:
    """Student-periods recorded more than once, with their file count.

    ``clean`` is the output of ``clean_ordered``, where rows of one period are
    neighbours (other tables are sorted first).  Most periods have a single row; only the others are grouped.
    """
    part = [PART_COL] if PART_COL in clean.columns else []
    rows = clean.select(F.concat_ws("/", F.col("period").cast("string"), "id").alias("_pair"), *HISTORY_ORDER, *part, "id", "file_id", "ppp", "ppa")
    flagged = ordered_scan(rows, ScanSpec(key="_pair", order=HISTORY_ORDER[1:]), presorted=bool(part))
    g = flagged.filter("not (is_first and is_last)").groupBy("id", "period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_id").alias("n_files"),
        F.min("ppp").alias("min_ppp"),
        F.max("ppp").alias("max_ppp"),
        F.min("ppa").alias("min_ppa"),
        F.max("ppa").alias("max_ppa"),
    )
    same = (F.col("min_ppp") == F.col("max_ppp")) & (F.col("min_ppa") == F.col("max_ppa"))
    return g.filter(F.col("n_rows") >= 2).select("id", "period", "n_rows", "n_files", same.alias("same_grades"))


def grade_proxy_check(clean: DataFrame) -> DataFrame:
    """Whether ppp merely copies ppa on every clean row."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ppp") == F.col("ppa")).alias("n_equal"),
    ).select("n_rows", "n_equal", (F.col("n_rows") == F.col("n_equal")).alias("proxy"))


def source_state_null_profile(clean: DataFrame) -> DataFrame:
    """Null source states, all rows, and their percentage (0 on no rows)."""
    a = clean.agg(
        F.count_if(F.col("source_state").isNull()).alias("n_null"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    pct = F.coalesce(F.try_divide(F.col("n_null") * 100.0, F.col("n_rows")), F.lit(0.0))
    return a.select("n_null", "n_rows", pct.cast("double").alias("null_percent"))


def encode_programs(clean: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Code of each record's programme in the catalogue (rank of its name).

    The catalogue is a fixed, small table; it is broadcast after a size check.
    """
    from termflow.session import bounded_broadcast

    codes = catalogue.select("name").distinct().select(
        F.col("name").alias("program"),
        (F.row_number().over(_name_order()) - 1).cast("int").alias("program_code"),
    )
    codes = bounded_broadcast(codes, 100_000)
    out = clean.select("file_id", "row_num", "program").join(codes, "program", "left")
    return out.select(
        "file_id",
        "row_num",
        "program",
        "program_code",
        F.when(F.col("program_code").isNull(), F.lit("unknown programme")).alias("error"),
    )


def _name_order():
    from pyspark.sql import Window

    return Window.orderBy("name")
