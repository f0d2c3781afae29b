"""The landing file store: current files, directory selection, headers, audit.

``upload_files`` is a log of upload events; these jobs turn it into the set of
files a cleaning run reads and decide, per file, whether it may be cleaned.
All file-level work is grouping, higher-order array functions and joins, so
it scales with the number of files without a driver-side listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termflow.functions.text import DECIMAL_PATTERN, ustrip
from termflow.operators.ordered_scan import ScanSpec, ordered_scan
from termflow.session import file_level, spread

# Header aliases of each logical column, in priority order; matched exactly.
COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "id": ("ID", "id", "Id", "ID_ESTUDIANTE", "MATRICULA"),
    "period": ("PERIODO", "periodo", "Periodo", "SEMESTRE", "ANIO_PERIODO"),
    "program": ("PROGRAMA", "programa", "Programa", "CARRERA", "PROGRAMA_ACADEMICO"),
    "ppp": ("PROMEDIO", "promedio", "Promedio", "PPP", "PROMEDIO_PERIODICO"),
    "ppa": ("PROMEDIO_ACUMULADO", "promedio_acumulado", "Promedio_acumulado", "PPA", "PROMEDIO_ACUM"),
    "source_state": ("ESTADO", "estado", "Estado", "ESTADO_AUTOMATA", "estado_automata", "ESTADO_ACADEMICO"),
}

# Logical columns a file must supply to be cleaned, in reporting order.
REQUIRED_COLUMNS: tuple[str, ...] = ("id", "period", "program")

LANDING_MARKER = "/landing/"


def current_files(uploads: DataFrame, *views: str) -> DataFrame:
    """Latest upload of each path (greatest uploaded_at, then file_id).

    ``views`` names columns that tell several states of the store apart; each is
    resolved on its own.  A grouped max over a struct: partial aggregation keeps a path uploaded
    very many times cheap.
    """
    latest = F.max(F.struct("uploaded_at", "file_id", "n_bytes", "headers"))
    return (
        uploads.groupBy(*views, "path")
        .agg(latest.alias("u"), F.count(F.lit(1)).alias("n_uploads"))
        .select(
            *views,
            "path",
            F.col("u.file_id").alias("file_id"),
            F.col("u.uploaded_at").alias("uploaded_at"),
            F.col("u.n_bytes").alias("n_bytes"),
            F.col("u.headers").alias("headers"),
            "n_uploads",
        )
    )


def directory_of(path: Column) -> Column:
    """Path up to and including its last '/'."""
    return F.regexp_extract(path, r"^(.*/)", 1)


def extension_of(path: Column) -> Column:
    """Text after the last '.', lower-cased; null when there is none."""
    return F.when(path.contains("."), F.lower(F.substring_index(path, ".", -1)))


def flag_source_files(uploads: DataFrame, *views: str) -> DataFrame:
    """Current landing files with their directory, extension and selection flag.

    CSV files (exact-case ``.csv``) are selected; ``.xlsx`` files only in
    directories holding no CSV.  ``views`` as in ``current_files``.
    """
    cur = current_files(uploads, *views).filter(F.col("path").contains(LANDING_MARKER))
    cur = cur.select(*views, "file_id", "path", directory_of(F.col("path")).alias("directory"))
    has_csv = cur.groupBy(*views, "directory").agg(F.bool_or(F.col("path").endswith(".csv")).alias("dir_has_csv"))
    flagged = cur.join(has_csv, [*views, "directory"]).select(
        *views,
        "file_id",
        "path",
        "directory",
        extension_of(F.col("path")).alias("extension"),
        (F.col("path").endswith(".csv") | (F.col("path").endswith(".xlsx") & ~F.col("dir_has_csv"))).alias("selected"),
    )
    return flagged


def select_source_files(uploads: DataFrame) -> DataFrame:
    """Which current landing files a directory scan reads, and in what order.

    The read order is a per-directory rank in name order computed by the
    skew-safe ordered scan, so a directory holding most of the files does not
    land in one task.
    """
    flagged = flag_source_files(uploads)
    chosen = flagged.filter("selected")
    ranked = ordered_scan(
        chosen.select("directory", "path", "file_id"),
        ScanSpec(key="directory", order=("path", "file_id"), position=True),
    ).select("file_id", (F.col("pos") + 1).cast("int").alias("read_order"))
    return flagged.join(ranked, "file_id", "left").select(
        "file_id", "path", "directory", "extension", "selected", "read_order"
    )


def _supplier_positions(headers: Column) -> dict[str, Column]:
    """1-based header position that supplies each logical column, or null.

    The first alias (in priority order) present among the headers wins;
    ``array_position`` gives its first occurrence.
    """
    out = {}
    for logical, aliases in COLUMN_ALIASES.items():
        alias_arr = F.array(*[F.lit(a) for a in aliases])
        present = F.filter(alias_arr, lambda a: F.array_contains(headers, a))
        winner = F.element_at(present, 1)
        pos = F.when(F.size(present) > 0, F.array_position(headers, winner).cast("int"))
        out[logical] = pos
    return out


def supplied_columns(files: DataFrame) -> DataFrame:
    """Add ``supplies``: a struct of the supplying header position per logical column."""
    pos = _supplier_positions(F.col("headers"))
    return files.withColumn("supplies", F.struct(*[p.alias(k) for k, p in pos.items()]))


def resolve_headers(uploads: DataFrame) -> DataFrame:
    """One row per landing file and header position with its logical column.

    Pure per-row array functions over ``headers`` followed by ``posexplode``:
    no shuffle.
    """
    cur = current_files(uploads).filter(F.col("path").contains(LANDING_MARKER) & F.col("headers").isNotNull())
    cur = supplied_columns(cur)
    exploded = cur.select("file_id", "supplies", F.posexplode("headers").alias("p0", "header"))
    position = (F.col("p0") + 1).cast("int")
    logical = F.lit(None).cast("string")
    for name in reversed(list(COLUMN_ALIASES)):
        logical = F.when(F.col(f"supplies.{name}") == position, F.lit(name)).otherwise(logical)
    return exploded.select("file_id", position.alias("position"), "header", logical.alias("logical"))


def row_checks(records: DataFrame) -> DataFrame:
    """Per-file row counts and the row-level audit checks (partial aggregation)."""
    sid = ustrip(F.col("student_id"))
    per = ustrip(F.col("period"))
    bad_id = sid.isNull() | (sid == "")
    bad_period = per.isNull() | ~per.rlike(DECIMAL_PATTERN)
    records = spread(records.select("file_id", "student_id", "period"))
    return records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bool_or(bad_id).alias("any_bad_id"),
        F.bool_or(bad_period).alias("any_bad_period"),
    )


def outcome_columns(files: DataFrame) -> DataFrame:
    """Audit outcome of files carrying ``supplies``, ``n_bytes`` and the row checks.

    The first failing rule wins: missing, empty, missing_columns, no_ppa,
    bad_id, bad_period; otherwise ok.
    """
    sup = F.col("supplies")
    missing = F.filter(
        F.array(*[F.when(sup[c].isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    missing = F.when(F.col("headers").isNull(), F.array().cast("array<string>")).otherwise(missing)
    outcome = (
        F.when(F.col("n_bytes").isNull(), "missing")
        .when(F.col("n_bytes") == 0, "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .when(sup["ppp"].isNotNull() & sup["ppa"].isNull(), "no_ppa")
        .when(F.coalesce(F.col("any_bad_id"), F.lit(False)), "bad_id")
        .when(F.coalesce(F.col("any_bad_period"), F.lit(False)), "bad_period")
        .otherwise("ok")
    )
    keep = [c for c in files.columns if c not in ("supplies", "n_bytes", "headers", "n_rows", "any_bad_id",
                                                  "any_bad_period")]
    return files.select(
        *keep,
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        missing.alias("missing_columns"),
        outcome.alias("outcome"),
        sup["ppp"].isNotNull().alias("has_ppp"),
        sup["ppa"].isNotNull().alias("has_ppa"),
        sup["source_state"].isNotNull().alias("has_status"),
    )


def audited_files(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Selected landing files with their audit outcome and supplied columns."""
    sel = flag_source_files(uploads).filter("selected").select("file_id", "path")
    cur = supplied_columns(current_files(uploads).select("file_id", "n_bytes", "headers"))
    files = sel.join(cur, "file_id").join(row_checks(records), "file_id", "left")
    return outcome_columns(files)


def audit_sources(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """One audit outcome per selected landing file."""
    return audited_files(uploads, records).select("file_id", "path", "n_rows", "missing_columns", "outcome")


def quarantined_rows(audit: DataFrame, records: DataFrame) -> DataFrame:
    """Raw rows of files whose audit failed, tagged with the outcome."""
    bad = audit.filter(F.col("outcome") != "ok").select("file_id", "outcome")
    return records.join(file_level(bad), "file_id")


def write_audit(audit: DataFrame, records: DataFrame, out_dir: str) -> None:
    """Store the audit table and the quarantined rows as Parquet."""
    audit = audit.select("file_id", "path", "n_rows", "missing_columns", "outcome")
    audit.write.mode("overwrite").parquet(f"{out_dir}/audit")
    quarantined_rows(audit, records).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def latest_snapshot(uploads: DataFrame) -> DataFrame:
    """Per store root, the processed snapshot a training run would load.

    Rules in priority order: (1) greatest ``procesado_*.csv`` directly in the
    root; (2) ``root/checkpoint_dataset_procesado.csv``; (3)
    ``root/data/checkpoint_dataset_procesado.csv``; (4) the same as
    ``.xlsx``; (5) greatest ``*.csv`` directly in ``root/data``.
    """
    cur = current_files(uploads).filter(F.col("n_bytes").isNotNull())
    parts = F.split(F.col("path"), "/", -1)
    root = F.concat_ws("/", F.slice(parts, 1, 2))
    rest = F.when(F.size(parts) > 2, F.array_join(F.slice(parts, 3, 1 << 30), "/"))
    c = cur.select("path", "file_id", root.alias("root"), rest.alias("rest")).filter(
        F.size(F.split(F.col("path"), "/", -1)) > 2
    )
    rest_c = F.col("rest")
    rule = (
        F.when(rest_c.rlike(r"^procesado_[^/]*\.csv$"), 1)
        .when(rest_c == "checkpoint_dataset_procesado.csv", 2)
        .when(rest_c == "data/checkpoint_dataset_procesado.csv", 3)
        .when(rest_c == "data/checkpoint_dataset_procesado.xlsx", 4)
        .when(rest_c.rlike(r"^data/[^/]*\.csv$"), 5)
    )
    ranked = c.withColumn("rule", rule.cast("int")).filter(F.col("rule").isNotNull())
    # lowest rule first, then the greatest path: min over (rule, reversed path order)
    best = ranked.groupBy("root").agg(F.min("rule").alias("rule"))
    pick = ranked.join(best, ["root", "rule"]).groupBy("root", "rule").agg(
        F.max(F.struct("path", "file_id")).alias("p")
    )
    return pick.select("root", F.col("p.path").alias("path"), F.col("p.file_id").alias("file_id"), "rule")
