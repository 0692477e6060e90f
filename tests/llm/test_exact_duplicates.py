"""Groups of equal texts against plain Python and SQL, with odd rows."""

import duckdb
import pytest
from pyspark.sql import functions as F

from auditlake.llm import exact_duplicates as E

TEXTS = [None, "", " ", "One", "one", "ONE", "one ", "É", "é", "x" * 300_000, "x" * 300_000, "alone",
         *["copy"] * 40, "Copy"]
COLUMNS = "doc_id bigint, text string, kept string, _size int"


def rows():
    return [(i * 7 % 1000, t, "name of a result", 1) for i, t in enumerate(TEXTS)]


def by_python(data, fold, keep):
    groups = {}
    for i, t, *_ in data:
        groups.setdefault(fold(t or ""), []).append(i)
    return {i: (keep(groups[fold(t or "")]), len(groups[fold(t or "")])) for i, t, *_ in data}


def found(df):
    got = df.collect()
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in got)
    return {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got}


def test_groups_and_columns(spark):
    docs = spark.createDataFrame(rows(), COLUMNS).repartition(4)
    out = E.exact_duplicate_groups(docs)
    assert out.columns == ["doc_id", "text", "_size", "keep_id", "group_size", "kept"]
    assert found(out) == by_python(rows(), str, min)
    ascii_fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    out = E.exact_duplicate_groups(docs, E.folded(F.col("text")), keep="largest")
    assert found(out) == by_python(rows(), lambda t: t.translate(ascii_fold), max)


@pytest.mark.parametrize("share", [1, 1000])
def test_texts_with_one_hash_stay_apart(spark, monkeypatch, share):
    monkeypatch.setattr(E, "HOT_SHARE", share)
    docs = spark.createDataFrame(rows(), COLUMNS)
    out = E.exact_duplicate_groups(docs, hashed=F.unhex(F.lpad(F.hex(F.length("_text") % 2), 32, "0")))
    assert found(out) == by_python(rows(), str, min)


def test_missing_and_repeated_ids(spark):
    data = [(None, "a"), (3, "a"), (None, "b"), (None, "b"), (5, "c"), (5, "c"), (6, None)]
    out = E.exact_duplicate_groups(spark.createDataFrame(data, "doc_id bigint, text string"))
    got = sorted(((r["text"] or "", r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in out.collect()),
                 key=lambda r: r[:2])
    assert got == [("", 6, 6, 1, True), ("a", 0, 3, 2, False), ("a", 3, 3, 2, True), ("b", 0, None, 2, True),
                   ("b", 0, None, 2, True), ("c", 5, 5, 2, True), ("c", 5, 5, 2, True)]


def test_empty_table(spark):
    assert E.exact_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_keep_is_checked(spark):
    with pytest.raises(ValueError):
        E.exact_duplicate_groups(spark.createDataFrame([], "doc_id bigint, text string"), keep="newest")


def test_query_equals_sql(spark, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf0001}/documents.parquet')")
    expected = con.execute(E.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(tuple(r) for r in E.exact_duplicates(spark, sf0001).collect()) == sorted(expected)
