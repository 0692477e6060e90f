"""Scoring requests: first arrival per request id, JSON parsing and validation.

A request body must be a JSON object carrying the nine model inputs.  A
value counts when it is a JSON number or a JSON string that reads as a
decimal number after trimming; the eight count and flag inputs must be
whole and fit a 32-bit int, the prior density any finite number.  The
first problem found decides the error: ``not_object``, then
``missing:<field>`` in field order, then ``invalid:<field>``.

Parsing uses ``json_object_keys`` (to tell a missing key from a null value)
and ``from_json`` into text fields, so the whole check is native SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake import config as C
from auditlake.functions import trim_ws

REQUEST_FIELDS = list(C.FEATURES)
FLOAT_FIELDS = {"prior_crime_density"}

DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1

_TEXT_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in [*REQUEST_FIELDS, "_malformed"]])
#: Spark reads single-quoted names and texts by default; JSON has no such thing.
_STRICT = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_malformed"}


def first_arrivals(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id: its earliest ``received_at`` row.

    Copies and retries of a request carry the same body, so the earliest
    arrival is found with a ``min`` over a struct led by ``received_at``, an
    aggregate that combines map-side.  Should two rows tie on the arrival
    time, the one with values present wins (NULLs order last), then the
    smaller values, so the choice never depends on partitioning.
    """
    cols = [c for c in requests.columns if c != key]
    order = [c for c in ["received_at", "body", "client_id", "sent_at"] if c in cols]
    order += [c for c in cols if c not in order]
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c)]
    best = requests.groupBy(key).agg(F.min(F.struct(*parts)).alias("_first"))
    return best.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def _is_one_value(body: Column) -> Column:
    """Whether a text is one JSON value with nothing after it.

    Spark's JSON functions stop at the end of the first value.  Inside an array
    and inside an object, anything that follows it changes the count or fails.
    """
    listed = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    named = F.size(F.json_object_keys(F.concat(F.lit('{"b":'), body, F.lit("}"))))
    return (listed == 1) & (named == 1)


def validate_requests(arrivals: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``error`` (NULL when valid) and the nine parsed inputs (NULL on rejected rows).

    Each step is its own projection over named columns (parse, trim, number,
    checks), so every parse, regular expression and cast runs once per row
    and field.
    """
    b = F.col(body)
    fields = list(enumerate(REQUEST_FIELDS))
    parsed = arrivals.select(
        "*", F.json_object_keys(b).alias("_keys"), F.from_json(b, _TEXT_SCHEMA, _STRICT).alias("_text"),
        _is_one_value(b).alias("_closed"))
    trimmed = parsed.select("*", *[trim_ws(F.col(f"_text.{f}")).alias(f"_t{j}") for j, f in fields])
    numbers = trimmed.select("*", *[
        F.when(F.col(f"_t{j}").rlike(DECIMAL_NUMBER), F.col(f"_t{j}")).try_cast("double").alias(f"_d{j}")
        for j, _ in fields])
    checks = []
    for j, f in fields:
        d = F.col(f"_d{j}")
        ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) < float("inf"))
        if f not in FLOAT_FIELDS:
            ok = ok & (d == F.floor(d)) & d.between(INT_MIN, INT_MAX)
        checks += [F.coalesce(F.array_contains("_keys", f), F.lit(False)).alias(f"_has{j}"),
                   F.coalesce(ok, F.lit(False)).alias(f"_ok{j}")]
    checked = numbers.select("*", *checks)
    is_object = (F.col("_keys").isNotNull() & F.coalesce(F.col("_closed"), F.lit(False))
                 & F.col("_text._malformed").isNull())
    error = F.when(~is_object, F.lit("not_object"))
    for j, f in fields:
        error = error.when(~F.col(f"_has{j}"), F.lit(f"missing:{f}"))
    for j, f in fields:
        error = error.when(~F.col(f"_ok{j}"), F.lit(f"invalid:{f}"))
    with_error = checked.withColumn("error", error)

    def value(j: int, f: str) -> Column:
        d = F.col(f"_d{j}")
        return d if f in FLOAT_FIELDS else d.cast("int")

    return with_error.select(
        *arrivals.columns, "error",
        *[F.when(F.col("error").isNull(), value(j, f)).alias(f) for j, f in fields])


def validated_requests(requests: DataFrame, *more: str) -> DataFrame:
    """``validate_requests`` over first arrivals, in the report's column order, then ``more`` columns."""
    v = validate_requests(first_arrivals(requests))
    return v.select("request_id", "client_id", "received_at", "error", *REQUEST_FIELDS, *more)
