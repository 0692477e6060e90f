"""Request validation against a plain-Python reading of the rules, and scoring."""

import json
import math
import os
import re

import pandas as pd
import pytest

from auditlake.sources import requests as rq
from tests.helpers import assert_same_rows

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def check_value(v, whole):
    if isinstance(v, bool) or v is None:
        return False, None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        t = v.strip()
        if not NUMBER.match(t):
            return False, None
        x = float(t)
    else:
        return False, None
    if math.isnan(x) or math.isinf(x):
        return False, None
    if whole:
        if x != math.floor(x) or not (-2 ** 31 <= x <= 2 ** 31 - 1):
            return False, None
        return True, int(x)
    return True, x


def reference_validate(body):
    try:
        obj = json.loads(body) if body is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return ("not_object",) + (None,) * 9
    for f in rq.REQUEST_FIELDS:
        if f not in obj:
            return (f"missing:{f}",) + (None,) * 9
    values = []
    for f in rq.REQUEST_FIELDS:
        ok, x = check_value(obj[f], f != "prior_crime_density")
        if not ok:
            return (f"invalid:{f}",) + (None,) * 9
        values.append(x)
    return (None, *values)


def reference_table(pdf):
    # Earliest arrival; on a tie, rows with a body (then client, then sending time) first.
    pdf = pdf.assign(_nb=pdf.body.isna(), _nc=pdf.client_id.isna(), _ns=pdf.sent_at.isna())
    ordered = pdf.sort_values(["request_id", "received_at", "_nb", "body", "_nc", "client_id", "_ns", "sent_at"])
    first = ordered.drop_duplicates("request_id", keep="first")
    out = []
    for r in first.itertuples():
        client = None if pd.isna(r.client_id) else int(r.client_id)
        out.append((r.request_id, client, *reference_validate(r.body)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_plain_python(spark, folder):
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}/risk_requests.parquet"
    got = rq.validated_requests(spark.read.parquet(path)).drop("received_at")
    assert_same_rows(got.collect(), reference_table(pd.read_parquet(path)))


def test_edge_bodies(spark):
    # Made-up request bodies for the validation rules.
    good = {"age": 34, "priors_count14": 2, "juv_fel_count": 0, "juv_misd_count": 0,
            "is_juvenile_offender": 0, "prior_crime_density": 0.125, "high_prior_count": 0,
            "charge_severity_score": 2, "sex_binary": 1}

    def body(**over):
        d = dict(good)
        for k, v in over.items():
            if v is ...:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)

    cases = {
        "ok": (body(), None),
        "text_int": (body(age="34"), None),
        "float_zero": (body(age=34.0), None),
        "padded": (body(age=" 34 "), None),
        "fraction": (body(age=34.5), "invalid:age"),
        "words": (body(age="thirty"), "invalid:age"),
        "null": (body(priors_count14=None), "invalid:priors_count14"),
        "absent": (body(age=...), "missing:age"),
        "renamed": (body(priors_count14=...) [:-1] + ', "priors_count": 2}', "missing:priors_count14"),
        "first_missing_wins": (body(age="x", sex_binary=...), "missing:sex_binary"),
        "big": (body(age=99999999999), "invalid:age"),
        "bool": (body(sex_binary=True), "invalid:sex_binary"),
        "nested": (body(age={"v": 1}), "invalid:age"),
        "density_text": (body(prior_crime_density="0.5"), None),
        "density_nan": (body(prior_crime_density="NaN"), "invalid:prior_crime_density"),
        "truncated": (body()[:30], "not_object"),
        "single_quoted": (body().replace('"', "'"), "not_object"),
        "one_single_quoted_name": (body().replace('"age"', "'age'"), "not_object"),
        "apostrophe": (body(note="it's"), None),
        "array": ("[1, 2]", "not_object"),
        "empty": ("", "not_object"),
        "none": (None, "not_object"),
        "scalar": ("42", "not_object"),
        "extra": (body(note="free text é", case_ref="X1"), None),
        "pretty": (json.dumps(good, indent=2), None),
    }
    rows = [(k, 1, v[0]) for k, v in cases.items()]
    df = spark.createDataFrame(rows, "request_id string, client_id bigint, body string")
    got = {r.request_id: r for r in rq.validate_requests(df).collect()}
    for k, (_, want) in cases.items():
        assert got[k].error == want, (k, got[k].error, want)
    assert got["text_int"].age == 34 and got["float_zero"].age == 34 and got["padded"].age == 34
    assert got["fraction"].age is None and got["density_text"].prior_crime_density == 0.5


def test_first_arrival_wins(spark):
    rows = [("r1", 5, "2026-01-01 00:00:05", "b"), ("r1", 5, "2026-01-01 00:00:01", "b"),
            ("r1", 5, "2026-01-01 00:00:01", "b"), ("r2", None, "2026-01-01 00:00:02", "c")]
    df = spark.createDataFrame(rows, "request_id string, client_id bigint, received_at string, body string") \
        .selectExpr("request_id", "client_id", "cast(received_at as timestamp) as received_at", "body")
    got = {r.request_id: r for r in rq.first_arrivals(df).collect()}
    assert str(got["r1"].received_at) == "2026-01-01 00:00:01"
    assert got["r2"].client_id is None
