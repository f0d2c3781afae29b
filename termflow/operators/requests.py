"""Scoring requests: parse, validate, coerce, score.

A bad request never fails the job: it gets a status and an error category.
Bodies are decoded by a vectorised (Arrow-batched) helper around Python's
JSON reader, whose grammar is the service's own (``NaN`` and ``Infinity``
are numbers, a repeated key keeps its last value); it only reports, per
field, the JSON kind and value.  Every rule is a Spark expression over that
struct.  The saved model scores requests once that it can't tell apart.
"""

from __future__ import annotations

import json
import math

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

REQUEST_FIELDS = ("PPP", "PPA", "ESTADO_ACTUAL_ENCODED", "PROGRAMA_ENCODED")
CODE_FIELDS = ("ESTADO_ACTUAL_ENCODED", "PROGRAMA_ENCODED")

_FIELD_TYPE = T.StructType([
    T.StructField("present", T.BooleanType()),
    T.StructField("kind", T.StringType()),  # number, bool, string, null, array, object
    T.StructField("num", T.DoubleType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("whole", T.BooleanType()),
    T.StructField("is_nan", T.BooleanType()),  # NaN does not survive Arrow as a value
    T.StructField("text", T.StringType()),
])
PARSED_TYPE = T.StructType(
    [T.StructField("parse", T.StringType())] + [T.StructField(f, _FIELD_TYPE) for f in REQUEST_FIELDS]
)

_LONG_MIN, _LONG_MAX = -(2 ** 63), 2 ** 63 - 1


#: What ``_describe`` says of a field that the body lacks.
_ABSENT = (False, None, None, None, None, None, None)


def _describe(v) -> tuple:
    """Kind and value of a field, in the order of its type."""
    if isinstance(v, bool):
        return True, "bool", float(v), int(v), True, False, None
    if isinstance(v, int):
        try:
            num = float(v)
        except OverflowError:  # more digits than a double holds
            num = math.inf if v > 0 else -math.inf
        return True, "number", num, v if _LONG_MIN <= v <= _LONG_MAX else None, True, False, None
    if isinstance(v, float):
        if math.isnan(v):
            return True, "number", None, None, False, True, None
        whole = v.is_integer()
        return True, "number", v, int(v) if whole and _LONG_MIN <= v <= _LONG_MAX else None, whole, False, None
    if isinstance(v, str):
        # a lone surrogate is legal in JSON but not in a table
        return True, "string", None, None, None, False, v.encode("utf-8", "replace").decode()
    kind = "null" if v is None else "array" if isinstance(v, list) else "object"
    return True, kind, None, None, None, False, None


def _parse_one(body) -> tuple:
    try:
        obj = json.loads("{}" if body is None else body)
    except (ValueError, RecursionError):
        return "malformed", *[_ABSENT] * len(REQUEST_FIELDS)
    if not isinstance(obj, dict):
        return "not_object", *[_ABSENT] * len(REQUEST_FIELDS)
    return "object", *(_describe(obj[f]) if f in obj else _ABSENT for f in REQUEST_FIELDS)


@F.arrow_udf(PARSED_TYPE)
def parse_request_body(body: pa.Array) -> pa.Array:
    """Kind and value of each request field, decoded batch by batch."""
    return pa.array([_parse_one(b) for b in body.to_pylist()], to_arrow_type(PARSED_TYPE))


# One decoding per body: a deterministic function is run again for every filter above it.
parse_request_body = parse_request_body.asNondeterministic()


def _is_numeric(f: Column) -> Column:
    return f["kind"].isin("number", "bool")


def validation(parsed: Column) -> tuple[Column, Column, Column]:
    """(status, error, field): the first failing rule wins."""
    missing = F.filter(
        F.array(*[F.when(~parsed[f]["present"], F.lit(f)) for f in REQUEST_FIELDS]), lambda x: x.isNotNull()
    )
    status = F.lit(200)
    error = F.lit(None).cast("string")
    field = F.lit(None).cast("string")
    # Build the chain from the last rule to the first so the first applies.
    rules: list[tuple[Column, str, Column]] = []
    rules.append((parsed["parse"] == "malformed", "malformed", F.lit(None).cast("string")))
    rules.append((parsed["parse"] == "not_object", "not_object", F.lit(None).cast("string")))
    rules.append((F.size(missing) > 0, "missing_fields", F.array_join(missing, ", ")))
    for f in REQUEST_FIELDS:
        v = parsed[f]
        rules.append((~_is_numeric(v), "not_numeric", F.lit(f)))
        rules.append((F.coalesce(v["is_nan"], F.lit(False)), "nan", F.lit(f)))
    for f in CODE_FIELDS:
        rules.append((~parsed[f]["whole"], "not_whole", F.lit(f)))
    for cond, err, fld in reversed(rules):
        status = F.when(cond, F.lit(400)).otherwise(status)
        error = F.when(cond, F.lit(err)).otherwise(error)
        field = F.when(cond, fld).otherwise(field)
    return status, error, field


def _validated(requests: DataFrame) -> DataFrame:
    """Requests with status, error, failing field and the decoded body ``p``."""
    from termflow.session import spread

    raw = spread(requests.select("request_id", "received_at", "body"))
    p = raw.select("request_id", "received_at", parse_request_body(F.col("body")).alias("p"))
    status, error, field = validation(F.col("p"))
    return p.select(
        "request_id", "received_at", status.cast("int").alias("status"), error.alias("error"), field.alias("field"), "p"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Status, error category, failing field and typed features per request row."""
    ok = F.col("status") == 200
    return _validated(requests).select(
        "request_id",
        "received_at",
        "status",
        "error",
        "field",
        F.when(ok, F.col("p.PPP.num")).alias("ppp"),
        F.when(ok, F.col("p.PPA.num")).alias("ppa"),
        F.when(ok, F.col("p.ESTADO_ACTUAL_ENCODED.int_value")).alias("state_code"),
        F.when(ok, F.col("p.PROGRAMA_ENCODED.int_value")).alias("program_code"),
    )


def requested_features(requests: DataFrame) -> DataFrame:
    """The four feature values, as numbers, of every request that passes validation."""
    fields = zip(("ppp", "ppa", "state_code", "program_code"), REQUEST_FIELDS)
    return _validated(requests).filter("status = 200").select(*(F.col(f"p.{field}.num").alias(name) for name, field in fields))


def request_status_counts(validated: DataFrame) -> DataFrame:
    """Requests per (status, error), repeats counted, and their distinct ids."""
    return validated.groupBy("status", "error").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("n_ids")
    )


_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DEC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def coerce_request_codes(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Lenient integer codes for the two code fields (numbers, numerals, labels)."""
    from termflow.functions.text import ustrip

    p = requests.select("request_id", "received_at", parse_request_body(F.col("body")).alias("p")).filter(
        (F.col("p.parse") == "object")
        & F.col("p.ESTADO_ACTUAL_ENCODED.present")
        & F.col("p.PROGRAMA_ENCODED.present")
    )
    long_rows = p.select(
        "request_id", "received_at",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"p.{f}").alias("v"),
                     F.lit("state" if f == "ESTADO_ACTUAL_ENCODED" else "program").alias("kind"))
            for f in CODE_FIELDS
        ])).alias("e"),
    ).select("request_id", "received_at", "e.field", "e.v", "e.kind")
    lookup = (
        codes.filter(F.col("kind").isin("state", "program"))
        .groupBy("kind", F.lower(ustrip(F.col("label"))).alias("key"))
        .agg(F.min("code").cast("long").alias("label_code"))
    )
    txt = F.col("v.text")
    keyed = long_rows.withColumn("key", F.when(F.col("v.kind") == "string", F.lower(ustrip(txt))))
    joined = keyed.join(lookup, ["kind", "key"], "left")
    num_code = F.when(F.col("v.whole"), F.col("v.int_value"))
    bare = ustrip(txt)
    int_text = F.when(bare.rlike(_INT_TEXT), bare.try_cast("decimal(38,0)").try_cast("long"))
    dec_text = F.when(bare.rlike(_DEC_TEXT), bare.try_cast("double"))
    dec_trunc = F.when(
        (dec_text >= -(2.0**63)) & (dec_text < 2.0**63), F.when(dec_text < 0, F.ceil(dec_text)).otherwise(F.floor(dec_text)).cast("long")
    )
    str_code = F.coalesce(int_text, dec_trunc, F.col("label_code"))
    code = (
        F.when(F.col("v.kind").isin("number", "bool"), num_code)
        .when(F.col("v.kind") == "string", str_code)
    )
    return joined.select(
        "request_id", "received_at", "field", code.alias("code"), code.isNotNull().alias("ok")
    )


def decode_requests(requests: DataFrame) -> DataFrame:
    """Status, error and feature values of every request row, as ``score_decoded`` takes them."""
    valid = F.col("status") == 200
    values = {name: F.col(f"p.{field}.num") for name, field in zip(("ppp", "ppa", "state_code", "program_code"), REQUEST_FIELDS)}
    # infinite features break the model; the zeros only fill rows that get no prediction
    finite = F.forall(F.array(*values.values()), lambda x: F.abs(x) < float("inf"))
    usable = valid & F.coalesce(finite, F.lit(False))
    return _validated(requests).select(
        "request_id", "received_at", "status", "error", usable.alias("usable"),
        *(F.when(usable, v).otherwise(0.0).alias(name) for name, v in values.items()),
    )


def score_requests(requests: DataFrame, model: PipelineModel, labels: list[str]) -> DataFrame:
    """One response per request row; the model sees only the valid rows' features."""
    return score_decoded(decode_requests(requests), model, labels)


def write_responses(requests: DataFrame, model: PipelineModel, labels: list[str], path: str) -> None:
    """Store the response to every request row.

    Scoring reads the rows twice, to find the different ones and to answer all, so
    they are kept until then and each body is decoded once.
    """
    decoded = decode_requests(requests).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        score_decoded(decoded, model, labels).write.mode("overwrite").parquet(path)
    finally:
        decoded.unpersist()


def score_decoded(decoded: DataFrame, model: PipelineModel, labels: list[str]) -> DataFrame:
    """The responses to requests decoded by ``decode_requests``."""
    from termflow.operators.model import MODEL_NAME, predict_rows

    valid = F.col("status") == 200
    scored = predict_rows(model, decoded, labels)
    failed = valid & (~F.col("usable") | F.col("predicted_state").isNull())
    status = F.when(failed, F.lit(500)).otherwise(F.col("status"))
    error = F.when(failed, F.lit("internal")).otherwise(F.col("error"))
    ok = valid & ~failed
    return scored.select(
        "request_id",
        "received_at",
        status.cast("int").alias("status"),
        error.alias("error"),
        F.when(ok, F.col("predicted_state")).alias("predicted_state"),
        F.when(ok, F.col("confidence")).cast("double").alias("confidence"),
        F.when(ok, F.col("probabilities")).alias("probabilities"),
        F.when(ok, F.lit(MODEL_NAME)).alias("model"),
    )
