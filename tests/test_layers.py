"""Layer jobs: load audit, shape, refresh from exports, merge, and duplicate conflicts."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.plans import medallion, profile
from tests.helpers import assert_same_rows
from tests.test_extracts import clean_value, split_line, typed

SILVER = C.SILVER_COLUMNS


def pandas_silver(df: pd.DataFrame) -> pd.DataFrame:
    """Filter, then per id the smallest row column by column with missing values last."""
    kept = df[df.is_violent_recid.notna() & df.v_decile_score.between(1, 10)][SILVER]
    ordered = kept.sort_values(SILVER, na_position="last", kind="stable")
    return ordered.drop_duplicates("id", keep="first")


def pandas_bronze(folder: str) -> pd.DataFrame:
    """Valid export lines as bronze rows, parsed by the plain-Python reader of the tests."""
    from auditlake.sources import extracts as ex
    lines = pd.read_parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/screening_extracts.parquet")
    text = [ln[1:] if ln.startswith("\ufeff") else ln for ln in lines["line"]]
    text = [t[:-1] if t.endswith("\r") else t for t in text]
    headers = {f: t for f, n, t in zip(lines.file_name, lines.line_no, text) if n == 1}
    out = []
    for f, n, t in zip(lines.file_name, lines.line_no, text):
        fields = split_line(t)
        if n == 1 or t.strip() == "" or t == headers.get(f) or len(fields) != 25:
            continue
        values = {name: clean_value(v) for name, v in zip(ex.BRONZE_NAMES, fields)}
        rec = {"source_file": f, "line_no": n}
        for c in SILVER:
            rec[c] = typed(values[c], c)
        out.append(rec)
    return pd.DataFrame(out)


def as_rows(df: pd.DataFrame, cols):
    return [tuple(None if pd.isna(v) else v for v in r) for r in df[cols].itertuples(index=False)]


def test_load_history_counts_each_layer(spark, sf001, duck001):
    hist = medallion.load_history(spark, sf001).collect()
    got = {r.layer: r for r in hist}
    assert set(got) == {"bronze", "silver", "gold"}
    assert all(r.version == 0 and r.operation == "WRITE" and r.mode == "Overwrite" for r in hist)
    n_raw = duck001.execute("select count(*) from screenings").fetchone()[0]
    n_silver = duck001.execute(medallion.SILVER_BUILD_SQL.replace("SELECT * FROM silver",
                                                                  "SELECT count(*) FROM silver")).fetchone()[0]
    assert got["bronze"].n_rows == n_raw and got["silver"].n_rows == n_silver == got["gold"].n_rows


def test_table_shape_lists_every_column(spark, sf001):
    rows = medallion.table_shape(spark, sf001).orderBy("position").collect()
    schema = spark.read.parquet(f"{sf001}/screenings.parquet").schema
    assert [r.column_name for r in rows] == schema.names
    assert rows[0].data_type == "bigint" and {r.n_rows for r in rows} == {spark.read.parquet(
        f"{sf001}/screenings.parquet").count()}


def test_table_shape_of_empty_table(spark):
    from auditlake.operators.profiling import table_shape
    rows = table_shape(spark.createDataFrame([], "a int, b string")).collect()
    assert [(r.position, r.column_name, r.data_type, r.n_rows) for r in rows] == [(1, "a", "int", 0), (2, "b", "string", 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_from_exports_matches_plain_pipeline(spark, folder):
    data = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    root = tempfile.mkdtemp(prefix="refresh-", dir="/tmp")
    got = medallion.medallion_refresh(spark, data, root=root)
    bronze = pandas_bronze(folder)
    silver = pandas_silver(bronze)
    assert_same_rows(got.select("id", "is_violent_recid", "v_decile_score", "race", "age", "priors_count14",
                                "juv_fel_count", "juv_misd_count").collect(),
                     as_rows(silver, ["id", "is_violent_recid", "v_decile_score", "race", "age", "priors_count14",
                                      "juv_fel_count", "juv_misd_count"]))
    # A rerun over the same storage writes new versions and gives the same gold table.
    again = medallion.medallion_refresh(spark, data, root=root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    versions = spark.read.parquet(f"{root}/_load_audit").groupBy("layer").agg(F.max("version").alias("v"))
    assert {r.layer: r.v for r in versions.collect()} == {"bronze": 1, "silver": 1, "gold": 1}


def test_merge_takes_newest_export_row_and_is_idempotent(spark, sf001, duck001):
    root = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    got = medallion.silver_merge_extract(spark, sf001, root=root)
    old = duck001.execute(medallion.SILVER_BUILD_SQL).df()
    new = pandas_bronze("sf0.01")
    new = new[new.is_violent_recid.notna() & new.v_decile_score.between(1, 10)]
    new = new.sort_values(["source_file", "line_no"]).drop_duplicates("id", keep="last")
    merged = pd.concat([old[~old.id.isin(new.id)].assign(from_extract=False),
                        new[SILVER].assign(from_extract=True)])
    assert_same_rows(got.collect(), as_rows(merged, SILVER + ["from_extract"]))
    from auditlake.storage import LayerStore
    store = LayerStore(spark, root)
    again = medallion.merge_extract_into_silver(store.read("silver"), store.read("bronze"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_duplicate_conflicts_match_pandas(spark, sf001):
    got = profile.duplicate_id_conflicts(spark, sf001)
    pdf = pd.read_parquet(f"{sf001}/screenings.parquet")
    want = []
    for key, g in pdf.groupby("id"):
        distinct = g.astype(object).where(g.notna(), None).drop_duplicates()
        if len(distinct) < 2:
            continue
        cols = [c for c in pdf.columns if c != "id"
                and distinct[c].map(lambda v: ("null",) if v is None else ("v", v)).nunique() > 1]
        want.append((key, len(g), len(distinct), tuple(cols)))
    assert_same_rows(got.collect(), want)
