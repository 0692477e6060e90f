"""CSV export files: header handling, repeated names, and the line layout for the parser."""

import tempfile

from auditlake.operators.profiling import preview_rows
from auditlake.sources import extracts as ex
from auditlake.sources.tables import read_csv_export


def write_export(folder):
    # A made-up two-record export with the repeated priors_count header.
    header = ",".join(ex.EXPORT_HEADER)
    rec = ("5,13000001CF10A,2013-01-02,Male,30,25_to_45,Amber,0,3,0,0,-1,2013-01-01 10:00:00,"
           "2013-01-02 11:00:00,2,F,\"Battery, Simple\",0,,,,0,4,Low,2")
    rec2 = rec.replace("5,13000001CF10A", "6,13000002MM10A").replace(",2,F,", ",7,M,")
    path = f"{folder}/screening_export_x.csv"
    with open(path, "w") as fh:
        fh.write("\n".join([header, rec, rec2]) + "\n")
    return path


def test_csv_export_names_repeated_headers_by_position(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    write_export(folder)
    df = read_csv_export(spark, folder)
    assert "priors_count14" in df.columns and "priors_count24" in df.columns
    rows = df.orderBy("id").collect()
    assert [r.id for r in rows] == [5, 6] and rows[0].c_charge_desc == "Battery, Simple"
    assert rows[1].priors_count14 == 7


def test_preview_is_ordered_and_limited(spark):
    df = spark.createDataFrame([(i,) for i in (9, 3, None, 7, 1, 5, 2)], "id int")
    assert [r.id for r in preview_rows(df).collect()] == [1, 2, 3, 5, 7]
