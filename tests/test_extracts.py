"""Raw export parsing against a plain-Python reading of the same rules."""

import datetime as dt

import pandas as pd
import pytest

from auditlake.sources import extracts as ex
from tests.helpers import assert_same_rows

INT_COLS = {"id", "age", "priors_count14", "priors_count24", "is_violent_recid", "v_decile_score",
            "juv_fel_count", "juv_misd_count"}
CHECKED = ["id", "age", "race", "sex", "priors_count14", "priors_count24", "c_charge_degree",
           "is_violent_recid", "v_decile_score", "screening_date"]


def split_line(text):
    """Comma split with a quote toggle; a doubled quote inside quotes stays one quote."""
    fields, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def clean_value(field):
    t = field.strip()
    if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
        t = t[1:-1].replace('""', '"')
    elif t.startswith('"'):
        t = t[1:].replace('""', '"')
    t = t.strip()
    return None if t in ("", "N/A") else t


def typed(value, name):
    if value is None:
        return None
    if name in INT_COLS:
        s = value
        if s[:1] in "+-":
            s = s[1:]
        if not s.isdigit():
            return None
        v = int(value)
        limit = 2 ** 63 if name == "id" else 2 ** 31
        return v if -limit <= v < limit else None
    if name == "screening_date":
        try:
            return dt.datetime.strptime(value, "%Y-%m-%d").date()
        except ValueError:
            return None
    return value


def reference_parse(lines: pd.DataFrame):
    names = ex.BRONZE_NAMES
    lines = lines.copy()
    lines["text"] = [ln[1:] if ln.startswith("﻿") else ln for ln in lines["line"]]
    lines["text"] = [t[:-1] if t.endswith("\r") else t for t in lines["text"]]
    headers = dict(zip(lines.loc[lines.line_no == 1, "file_name"], lines.loc[lines.line_no == 1, "text"]))
    bronze, rejects = [], []
    for f, n, text in zip(lines.file_name, lines.line_no, lines.text):
        if n == 1:
            continue
        fields = split_line(text)
        if text.strip() == "":
            rejects.append((f, n, "blank"))
        elif text == headers.get(f):
            rejects.append((f, n, "header"))
        elif len(fields) != 25:
            rejects.append((f, n, "field_count"))
        else:
            values = {name: typed(clean_value(v), name) for name, v in zip(names, fields)}
            bronze.append((f, n, *[values[c] for c in CHECKED]))
    return bronze, rejects


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bronze_and_rejects_match_plain_parser(spark, folder):
    import os
    path = f"{os.environ['TEST_DATA_DIR']}/{folder}/screening_extracts.parquet"
    table = spark.read.parquet(path)
    want_bronze, want_rejects = reference_parse(pd.read_parquet(path))
    bronze, rejects = ex.ingest_extracts(table)
    assert_same_rows(bronze.select("source_file", "line_no", *CHECKED).collect(), want_bronze)
    assert_same_rows(rejects.select("file_name", "line_no", "reason").collect(), want_rejects)


HEADER = ",".join(ex.EXPORT_HEADER)


def row(**over):
    base = dict(zip(ex.BRONZE_NAMES, ["7", "13012345CF10A", "2013-01-02", "Male", "30", "25_to_45", "Amber",
                                      "0", "3", "0", "0", "-1", "2013-01-01 10:00:00", "2013-01-02 11:00:00",
                                      "2", "F", "Battery", "0", "", "", "", "0", "4", "Low", "2"]))
    base.update(over)
    return ",".join(base[n] for n in ex.BRONZE_NAMES)


def test_edge_lines(spark):
    # Made-up export lines covering the dirty cases the parser must handle.
    lines = [
        ("a.csv", 1, "﻿" + HEADER),
        ("a.csv", 2, row(c_charge_desc='"Theft, ""Shoplifting"" Related"') + "\r"),
        ("a.csv", 3, row(age=" 41", race=" Birch ", v_decile_score="N/A")),
        ("a.csv", 4, ""),
        ("a.csv", 5, "   "),
        ("a.csv", 6, HEADER),
        ("a.csv", 7, row()[:40]),
        ("a.csv", 8, row(c_charge_desc='"unbalanced, quote')),
        ("a.csv", 9, row() + ",extra"),
        ("a.csv", 10, row(age="4x", screening_date="2013-02-30", id="12")),
        ("b.csv", 1, HEADER + "\r"),
        ("b.csv", 2, row(id="99") + "\r"),
        ("b.csv", 3, HEADER + "\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    bronze, rejects = ex.ingest_extracts(df)
    got = {(r.file_name, r.line_no): r.reason for r in rejects.collect()}
    assert got == {("a.csv", 4): "blank", ("a.csv", 5): "blank", ("a.csv", 6): "header",
                   ("a.csv", 7): "field_count", ("a.csv", 8): "field_count", ("a.csv", 9): "field_count",
                   ("b.csv", 3): "header"}
    rows = {(r.source_file, r.line_no): r for r in bronze.collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 10), ("b.csv", 2)}
    assert rows[("a.csv", 2)].c_charge_desc == 'Theft, "Shoplifting" Related'
    assert rows[("a.csv", 2)].priors_count14 == 2 and rows[("a.csv", 2)].priors_count24 == 2
    assert rows[("a.csv", 2)].c_jail_in == dt.datetime(2013, 1, 1, 10, 0)
    assert rows[("a.csv", 3)].age == 41 and rows[("a.csv", 3)].race == "Birch"
    assert rows[("a.csv", 3)].v_decile_score is None
    assert rows[("a.csv", 10)].age is None and rows[("a.csv", 10)].screening_date is None
    assert rows[("a.csv", 10)].id == 12
    assert rows[("b.csv", 2)].id == 99


def test_repeated_header_names_get_positions():
    assert ex.unique_names(["a", "p", "b", "p"]) == ["a", "p1", "b", "p3"]
    assert ex.BRONZE_NAMES[14] == "priors_count14" and ex.BRONZE_NAMES[24] == "priors_count24"
