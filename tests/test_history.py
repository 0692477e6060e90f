"""CSV files read as a folder, and the change history of records."""

import tempfile

import pytest

from auditlake import config as C
from auditlake.plans import medallion
from auditlake.sources.extracts import EXPORT_HEADER, ingest_extracts
from auditlake.storage import LayerStore


def export(header="", end="\n", rows=()):
    # Made-up export lines; fields not given are empty.
    lines = [header + ",".join(EXPORT_HEADER)]
    lines += [r if isinstance(r, str) else ",".join(str(r.get(c, "")) for c in EXPORT_HEADER) for r in rows]
    return "".join(line + end for line in lines)


def test_csv_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_text(export("﻿", "\r\n", [{"id": 1, "c_charge_desc": '"Theft, ""petty"""'}, "#####"]),
                                    encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text(export(rows=[{"id": 2, "c_charge_desc": '"open'}, {"id": 2, "c_charge_desc": '"open'},
                                                 ",".join(EXPORT_HEADER), {"id": 3, "c_charge_desc": "É  x"}]))
    root = tempfile.mkdtemp(prefix="folder-", dir="/tmp")
    out = medallion.csv_folder_ingest(spark, str(tmp_path), root)
    got = sorted((r.source_file, r.id, r.c_charge_desc) for r in out.collect())
    # An open quote takes the rest of its own line, which then has too few fields.
    assert got == [("a.csv", 1, 'Theft, "petty"'), ("b.csv", 3, "É  x")]
    rejected = spark.read.parquet(f"{root}/quarantine/extract_lines").select("file_name", "reason").collect()
    assert sorted(map(tuple, rejected)) == [("a.csv", "field_count"), ("b.csv", "field_count"), ("b.csv", "field_count"),
                                            ("b.csv", "header")]
    assert [r.n_rows for r in LayerStore(spark, root).load_history().collect()] == [2]


def test_large_files_are_read_in_parts(spark, tmp_path):
    (tmp_path / "big.csv").write_text(export(rows=[{"id": i} for i in range(3000)]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        out = medallion.csv_folder_ingest(spark, str(tmp_path))
        assert sorted(r.id for r in out.select("id").collect()) == list(range(3000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def history_by_hand(silver, lines):
    records = {}
    for r in silver:
        records.setdefault(r["id"], []).append((tuple(r[c] for c in C.SILVER_COLUMNS), None, None))
    for r in sorted(lines, key=lambda r: (r["source_file"], r["line_no"])):
        if r["id"] is not None and r["is_violent_recid"] is not None and 1 <= (r["v_decile_score"] or 0) <= 10:
            records.setdefault(r["id"], []).append((tuple(r[c] for c in C.SILVER_COLUMNS), r["source_file"], r["line_no"]))
    out = []
    for i, rows in records.items():
        kept = [x for k, x in enumerate(rows) if not k or x[0] != rows[k - 1][0]]
        out += [(i, v, *x[0][1:], *x[1:], v == len(kept)) for v, x in enumerate(kept, 1)]
    return out


@pytest.fixture(scope="module")
def history(spark, sf0001):
    root = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    return root, medallion.silver_history(spark, sf0001, root)


def test_history_equals_plain_python(spark, sf0001, history):
    bronze, _ = ingest_extracts(spark.read.parquet(f"{sf0001}/screening_extracts.parquet"))
    want = history_by_hand(medallion.silver_build(spark, sf0001).collect(), bronze.collect())
    assert sorted(map(str, map(tuple, history[1].collect()))) == sorted(map(str, want))


def test_history_of_odd_rows(spark, odd):
    bronze, _ = ingest_extracts(spark.read.parquet(f"{odd}/screening_extracts.parquet"))
    silver = [r for r in medallion.silver_build(spark, odd).collect() if r["id"] is not None]
    got = medallion.silver_history(spark, odd).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, history_by_hand(silver, bronze.collect())))


def test_current_versions_are_the_merged_layer(spark, sf0001, history):
    current = history[1].where("is_current").select(*C.SILVER_COLUMNS)
    merged = medallion.silver_merge_extract(spark, sf0001).where("id IS NOT NULL").select(*C.SILVER_COLUMNS)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()


def test_rerun_adds_nothing(spark, sf0001, history):
    root, first = history
    again = medallion.silver_history(spark, sf0001, root)
    assert again.count() == first.count()
    assert LayerStore(spark, root).load_history().count() == 1


def test_change_and_back_gives_three_versions(spark):
    silver = ", ".join(f"{c} {C.SILVER_TYPES[c]}" for c in C.SILVER_COLUMNS)

    def row(age):
        return (1, 0, 5, "Elm", age, None, None, 0, 0, 0, "F")
    first = spark.createDataFrame([row(30)], silver)
    lines = [(*row(a), f, n) for a, f, n in [(30, "a", 2), (31, "a", 3), (31, "a", 4), (31, "b", 2), (30, "b", 3), (30, "c", 2)]]
    found = medallion.record_versions(first, spark.createDataFrame(lines, silver + ", source_file string, line_no int"))
    assert [tuple(r) for r in found.select("version", "age", "source_file", "line_no").orderBy("version").collect()] == [
        (1, 30, None, None), (2, 31, "a", 3), (3, 30, "b", 3)]
