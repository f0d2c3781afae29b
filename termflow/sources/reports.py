"""Stored training-run metrics documents: reading, auditing, writing.

Documents are JSON text in two layouts (full and short); reading them is a
``from_json`` with an explicit schema, so each report is one row processed
by JVM expressions (higher-order functions for the arrays), with no shuffle.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The JSON grammar of the documents: NaN is a number, single quotes are not
# strings.
JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

_SECTION = (
    "accuracy_test double, accuracy double, accuracy_train double, brecha_overfitting double, "
    "cross_val_scores array<double>, cross_val_mean double, cross_val_std double, "
    "precision_macro double, recall_macro double, n_muestras_test double"
)
REPORT_SCHEMA = (
    f"modelo string, validacion struct<{_SECTION}>, resultado struct<{_SECTION}>, "
    "matriz_confusion struct<etiquetas: array<string>, valores_absolutos: array<array<double>>>, "
    "accuracy double, n_muestras_test double"
)


def parse_reports(reports: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed struct) and ``valid`` (body is a JSON object)."""
    # the parser stops after the first value: inside brackets, anything behind the object is an error
    alone = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    boxed = F.from_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")), "map<string,string>", JSON_OPTIONS)
    whole = (F.size(alone) == 1) & alone[0].isNotNull() & (F.size(boxed) == 1)
    doc = F.from_json(F.col("body"), REPORT_SCHEMA, JSON_OPTIONS)
    return reports.withColumn("valid", F.coalesce(whole, F.lit(False))).withColumn("doc", F.when(F.col("valid"), doc))


def load_metric_reports(reports: DataFrame) -> DataFrame:
    """One row per report with headline metrics, falling back across layouts."""
    p = parse_reports(reports)
    val, res = F.col("doc.validacion"), F.col("doc.resultado")
    v = F.when(val.isNotNull(), val).otherwise(res)
    r = F.when(res.isNotNull(), res).otherwise(v)
    valid = F.col("valid")
    return p.select(
        "report_id",
        "path",
        "written_at",
        "valid",
        F.when(valid, F.coalesce(v["accuracy_test"], v["accuracy"], F.lit(0.0))).alias("accuracy_test"),
        F.when(valid, F.coalesce(r["precision_macro"], F.lit(0.0))).alias("precision_macro"),
        F.when(valid, F.coalesce(r["recall_macro"], F.lit(0.0))).alias("recall_macro"),
        F.when(valid, F.coalesce(r["n_muestras_test"].try_cast("long"), F.lit(0).cast("long"))).alias("n_test"),
    )


def _mean(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x) / F.size(a)


def cv_summary(reports: DataFrame) -> DataFrame:
    """Fold count, mean and population deviation of recorded fold scores."""
    p = parse_reports(reports)
    s = F.col("doc.validacion.cross_val_scores")
    ok = F.col("valid") & s.isNotNull() & (F.size(s) > 0) & F.forall(s, lambda x: x.isNotNull())
    q = p.filter(ok).select("report_id", s.alias("s"))
    mean = _mean(F.col("s"))
    var = F.aggregate(F.col("s"), F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / F.size("s")
    return q.select(
        "report_id",
        F.size("s").cast("int").alias("n_folds"),
        F.round(mean, 4).alias("cv_mean"),
        F.round(F.sqrt(var), 4).alias("cv_std"),
    )


def report_confusion_metrics(reports: DataFrame) -> DataFrame:
    """Accuracy and macro/weighted figures recomputed from each saved matrix."""
    p = parse_reports(reports)
    labels = F.col("doc.matriz_confusion.etiquetas")
    m = F.col("doc.matriz_confusion.valores_absolutos")
    k = F.size(labels)
    cells_ok = F.forall(
        m, lambda row: (F.size(row) == k) & F.forall(row, lambda x: x.isNotNull() & (x >= 0) & (x == F.floor(x)))
    )
    ok = F.col("valid") & labels.isNotNull() & m.isNotNull() & (k > 0) & (F.size(m) == k) & cells_ok
    q = p.filter(ok).select("report_id", m.alias("m"), k.alias("k")).filter(
        F.aggregate("m", F.lit(0.0), lambda acc, row: acc + F.aggregate(row, F.lit(0.0), lambda a, x: a + x)) > 0
    )
    mc, kc = F.col("m"), F.col("k")
    idx = F.sequence(F.lit(0), kc - 1)

    def cell(i, j):
        return F.element_at(F.element_at(mc, i + 1), j + 1)

    def row_sum(i):
        return F.aggregate(F.element_at(mc, i + 1), F.lit(0.0), lambda a, x: a + x)

    def col_sum(j):
        return F.aggregate(mc, F.lit(0.0), lambda a, row: a + F.element_at(row, j + 1))

    def safe(num, den):
        return F.when(den > 0, num / den).otherwise(F.lit(0.0))

    stats = F.transform(idx, lambda i: F.struct(
        cell(i, i).alias("tp"), row_sum(i).alias("row"), col_sum(i).alias("col"),
    ))
    total = F.aggregate(mc, F.lit(0.0), lambda acc, row: acc + F.aggregate(row, F.lit(0.0), lambda a, x: a + x))
    q = q.select("report_id", total.alias("n"), stats.alias("st"))
    prf = F.transform(F.col("st"), lambda s: F.struct(
        safe(s["tp"], s["col"]).alias("p"), safe(s["tp"], s["row"]).alias("r"), s["row"].alias("row"), s["tp"].alias("tp"),
    ))
    q = q.select("report_id", "n", prf.alias("x"))
    f1 = F.transform(F.col("x"), lambda s: F.struct(
        s["p"].alias("p"), s["r"].alias("r"), s["row"].alias("row"), s["tp"].alias("tp"),
        safe(2 * s["p"] * s["r"], s["p"] + s["r"]).alias("f1"),
    ))
    q = q.select("report_id", "n", f1.alias("x"))

    def mean_of(field):
        return F.aggregate(F.col("x"), F.lit(0.0), lambda a, s: a + s[field]) / F.size("x")

    return q.select(
        "report_id",
        F.col("n").try_cast("long").alias("n"),
        (F.aggregate(F.col("x"), F.lit(0.0), lambda a, s: a + s["tp"]) / F.col("n")).alias("accuracy"),
        mean_of("p").alias("precision_macro"),
        mean_of("r").alias("recall_macro"),
        mean_of("f1").alias("f1_macro"),
        (F.aggregate(F.col("x"), F.lit(0.0), lambda a, s: a + s["f1"] * s["row"]) / F.col("n")).alias("f1_weighted"),
    )


def write_metrics(doc: DataFrame, path: str) -> None:
    """Write a one-row metrics document as JSON."""
    doc.coalesce(1).write.mode("overwrite").json(path)


#: Names of the model's features on reports.
DISPLAY_NAMES = {
    "PPP": "Promedio del Periodo (PPP)",
    "PPA": "Promedio Acumulado (PPA)",
    "ESTADO_ACTUAL_ENCODED": "Estado Académico Actual",
    "PROGRAMA_ENCODED": "Programa Académico",
}


def _finite(x) -> float | None:
    """A JSON number as a float; None for anything else and for what no double holds."""
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    try:
        x = float(x)
    except OverflowError:
        return None
    return x if math.isfinite(x) else None


def _metrics_of(body: str | None) -> list[tuple[str, float]]:
    """Headline figures and importances of a metrics document; nothing if it is no JSON object."""
    try:
        doc = json.loads(body or "")
    except (ValueError, RecursionError):
        return []
    if not isinstance(doc, dict):
        return []
    validation, result, new, old = (
        doc[k] if isinstance(doc.get(k), dict) else {} for k in ("validacion", "resultado", "importancias_features", "importancias")
    )
    places = {
        "accuracy_test": [validation.get("accuracy_test"), validation.get("accuracy"), result.get("accuracy_test"), result.get("accuracy"), doc.get("accuracy")],
        "recall_macro": [result.get("recall_macro"), validation.get("recall_macro")],
    }
    places = {**{k: [new.get(k), old.get(k)] for k in [*new, *old]}, **places}
    found = ((k, next((x for x in map(_finite, values) if x is not None), None)) for k, values in places.items())
    return [(k.encode("utf-8", "replace").decode(), x) for k, x in found if x is not None]


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType())])))
def _recorded_metrics(body: pd.Series) -> pd.Series:
    return body.map(lambda b: [{"metric": k, "value": x} for k, x in _metrics_of(b)])


def model_drift(reports: DataFrame) -> DataFrame:
    """Change of each run's metrics and importances since its store's previous run that has them.

    Documents are read as the service reads them: of a repeated key the last value
    counts, and a quoted number is text.
    """
    rows = reports.select(
        "report_id", "written_at", F.substring_index("path", "/", 2).alias("root"), F.inline(_recorded_metrics("body"))
    )
    names = F.create_map(*(F.lit(x) for pair in DISPLAY_NAMES.items() for x in pair))
    before = Window.partitionBy("root", "metric").orderBy("written_at", "report_id")
    rows = rows.withColumn("previous_report_id", F.lag("report_id").over(before)).withColumn("previous_value", F.lag("value").over(before))
    return rows.select(
        "report_id", "written_at", "root", "metric", F.coalesce(names[F.col("metric")], "metric").alias("display_name"),
        "value", "previous_report_id", "previous_value", (F.col("value") - F.col("previous_value")).alias("change"),
    )
