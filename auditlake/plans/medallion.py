"""Layer jobs: raw exports -> bronze -> silver -> gold, merges and the load audit.

Each job writes its layers through a ``LayerStore`` (versioned folders with
a load-audit table as commit log), checks what it wrote by re-reading the
written files, and returns the written layer, so results are computed once
and reports read the stored layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.operators import features as feat
from auditlake.operators import profiling as prof
from auditlake.operators.cleaning import silver_table
from auditlake.plans import common
from auditlake.plans.common import log, report, screenings
from auditlake.sources.extracts import ingest_extracts, number_lines, read_export_files
from auditlake.sources.tables import read_table
from auditlake.storage import LayerStore, fresh_run_dir, materialize

KEY_NULL_COLUMNS = ["is_violent_recid", "v_decile_score", "age", "priors_count14", "race"]
DESCRIBE_COLUMNS = ["age", "priors_count14", "prior_crime_density", "charge_severity_score"]


def _store(spark: SparkSession, job: str, root: str | None) -> LayerStore:
    return LayerStore(spark, root or fresh_run_dir(spark, job))


def check_silver(bronze: DataFrame, silver: DataFrame) -> None:
    """Silver data-quality report: row loss, unique ids, key NULL counts and label counts."""
    report("row_loss", prof.row_loss_report(bronze, silver))
    ids = silver.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(C.ID).alias("ids")).first()
    if ids["rows"] != ids["ids"]:
        raise AssertionError(f"silver ids are not unique: {ids['rows']} rows, {ids['ids']} ids")
    nulls = report("silver_nulls", prof.null_counts({"silver": silver}, KEY_NULL_COLUMNS))
    for r in nulls:
        if r["column_name"] in ("is_violent_recid", "v_decile_score") and r["null_count"]:
            raise AssertionError(f"silver has NULL {r['column_name']}")
    report("silver_labels", prof.class_distribution(silver))


def silver_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean screenings into the silver layer, report row loss and check it, return the layer."""
    store = _store(spark, "silver_build", root)
    bronze = screenings(spark, data_dir)
    store.write(silver_table(bronze), "silver")
    written = store.read("silver")
    check_silver(bronze, written)
    return written


def gold_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Derive the gold features from silver, write the gold layer and summarize four columns."""
    store = _store(spark, "gold_build", root)
    store.write(feat.gold_table(silver_table(screenings(spark, data_dir))), "gold")
    written = store.read("gold")
    report("gold_summary", prof.describe_columns(written, DESCRIBE_COLUMNS))
    return written


def load_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fresh bronze, silver and gold writes, then the load-audit table of those writes."""
    store = _store(spark, "load_history", root)
    store.write(screenings(spark, data_dir), "bronze")
    store.write(silver_table(store.read("bronze")), "silver")
    store.write(feat.gold_table(store.read("silver")), "gold")
    return store.load_history()


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_shape(screenings(spark, data_dir))


def write_bronze(spark: SparkSession, store: LayerStore, extracts: DataFrame) -> DataFrame:
    """Parse exports, write bronze and the quarantine, and check the bronze count on re-read."""
    bronze, rejects = ingest_extracts(extracts)
    rejects.write.mode("overwrite").parquet(f"{store.root}/quarantine/extract_lines")
    store.write(bronze, "bronze")
    written = store.read("bronze")
    committed = store.history().filter(F.col("layer") == "bronze").orderBy(F.col("version").desc())
    expected = committed.first()["n_rows"]
    quarantined = spark.read.parquet(f"{store.root}/quarantine/extract_lines").count()
    totals = extracts.agg(F.count(F.lit(1)).alias("lines"),
                          F.count_if(F.col("line_no") == 1).alias("headers")).first()
    n_lines, n_headers = totals["lines"], totals["headers"]
    if expected + quarantined + n_headers != n_lines:
        raise AssertionError(
            f"bronze {expected} + quarantined {quarantined} + headers {n_headers} != lines {n_lines}")
    log.info("bronze rows %s, quarantined lines %s", expected, quarantined)
    return written


def bronze_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Raw CSV export lines -> bronze layer (valid lines) and quarantine (rejected lines)."""
    store = _store(spark, "bronze_ingest", root)
    written = write_bronze(spark, store, read_table(spark, data_dir, "screening_extracts"))
    return written


def csv_folder_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A folder of raw CSV export files -> bronze layer (valid lines) and quarantine (rejected lines)."""
    store = _store(spark, "csv_folder_ingest", root)
    lines = materialize(read_export_files(spark, folder), f"{store.root}/landed_lines")
    return write_bronze(spark, store, number_lines(lines)).drop("line_no")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first gold rows by id, to check a refresh by eye."""
    return prof.preview_rows(common.gold(spark, data_dir), n=n)


def extract_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot become bronze rows, with the reason."""
    _, rejects = ingest_extracts(read_table(spark, data_dir, "screening_extracts"))
    return rejects.select("file_name", "line_no", "reason")


def medallion_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Exports -> bronze -> silver -> gold, each layer read only after its write committed.

    Rerunning with the same ``root`` after a stop writes new versions of each
    layer from the committed one before it, so the result does not depend on
    where the previous run stopped.
    """
    store = _store(spark, "medallion_refresh", root)
    bronze = write_bronze(spark, store, read_table(spark, data_dir, "screening_extracts"))
    store.write(silver_table(bronze), "silver")
    silver = store.read("silver")
    check_silver(bronze, silver)
    store.write(feat.gold_table(silver), "gold")
    return store.read("gold")


def merge_extract_into_silver(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Upsert by id: the newest export row (greatest file name, then line) replaces or adds a row.

    Old and new rows are unioned and one ``max`` per id over (priority, file,
    line, values) picks the survivor, an aggregate that combines map-side, so
    the merge needs one shuffle and no join.  Old rows keep their
    ``from_extract`` flag, so a second merge of the same exports is a no-op.
    """
    new_rows = (bronze.filter(F.col(C.LABEL).isNotNull() & F.col(C.INCUMBENT_SCORE).between(C.SCORE_MIN, C.SCORE_MAX))
                .select(F.lit(1).alias("_priority"), F.col("source_file").alias("_file"),
                        F.col("line_no").alias("_line"),
                        *[F.col(c).cast(C.SILVER_TYPES[c]).alias(c) for c in C.SILVER_COLUMNS],
                        F.lit(True).alias("from_extract")))
    flag = F.col("from_extract") if "from_extract" in silver.columns else F.lit(False)
    old_rows = silver.select(F.lit(0).alias("_priority"), F.lit(None).cast("string").alias("_file"),
                             F.lit(None).cast("int").alias("_line"),
                             *[F.col(c) for c in C.SILVER_COLUMNS], flag.alias("from_extract"))
    both = old_rows.unionByName(new_rows)
    others = [c for c in C.SILVER_COLUMNS if c != C.ID] + ["from_extract"]
    best = both.groupBy(C.ID).agg(F.max(F.struct("_priority", "_file", "_line", *others)).alias("_b"))
    return best.select(C.ID, *[F.col(f"_b.{c}").alias(c) for c in others]).select(
        *C.SILVER_COLUMNS, "from_extract")


def silver_merge_extract(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver from screenings, then newer export records merged in by id; returns merged silver."""
    store = _store(spark, "silver_merge_extract", root)
    store.write(silver_table(screenings(spark, data_dir)), "silver")
    bronze, rejects = ingest_extracts(read_table(spark, data_dir, "screening_extracts"))
    rejects.write.mode("overwrite").parquet(f"{store.root}/quarantine/extract_lines")
    store.write(bronze, "bronze")
    store.write(merge_extract_into_silver(store.read("silver"), store.read("bronze")), "silver")
    return store.read("silver")


def record_versions(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every version of every record: the silver row first, then export lines that changed something.

    Lines of one file are compared with each other first.  That leaves out repeats, and what one
    id sends over is then no more than its changes within files, plus one line per file.
    """
    values = [c for c in C.SILVER_COLUMNS if c != C.ID]
    lines = bronze.filter(F.col(C.ID).isNotNull() & F.col(C.LABEL).isNotNull()
                          & F.col(C.INCUMBENT_SCORE).between(C.SCORE_MIN, C.SCORE_MAX)).select(
        *[F.col(c).cast(C.SILVER_TYPES[c]).alias(c) for c in C.SILVER_COLUMNS], "source_file", "line_no")
    changed = _changes(lines, values, [C.ID, "source_file"], ["line_no"])
    first = silver.filter(F.col(C.ID).isNotNull()).select(
        *C.SILVER_COLUMNS, F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("int").alias("line_no"))
    order = [F.asc_nulls_first("source_file"), F.asc_nulls_first("line_no")]
    versions = _changes(first.unionByName(changed), values, [C.ID], order)
    number = F.row_number().over(Window.partitionBy(C.ID).orderBy(*order)).cast("int")
    return versions.select(C.ID, number.alias("version"), *values, "source_file", "line_no")


def _changes(rows: DataFrame, values: list[str], keys: list[str], order: list) -> DataFrame:
    """Rows that differ in any value from the row before them, and each key's first row."""
    before = F.lag(F.struct(*values)).over(Window.partitionBy(*keys).orderBy(*order))
    same = F.col("_before").isNotNull()
    for c in values:
        same &= F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    return rows.withColumn("_before", before).filter(~same).drop("_before")


def silver_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The change history of every silver record across the exports.

    With the same ``root``, a later run adds the versions that newer exports opened; if there
    are none, it writes nothing.
    """
    store = _store(spark, "silver_history", root)
    bronze, _ = ingest_extracts(read_table(spark, data_dir, "screening_extracts"))
    found = record_versions(silver_table(screenings(spark, data_dir)), bronze)
    if store.has("silver_history"):
        known = store.read("silver_history")
        added = materialize(found.join(known, [C.ID, "version"], "left_anti"), f"{store.root}/new_versions")
        found = None if added.isEmpty() else known.unionByName(added)
    if found is not None:
        store.write(found, "silver_history")
    last = F.max("version").over(Window.partitionBy(C.ID))
    return store.read("silver_history").withColumn("is_current", F.col("version") == last)


# ------------------------------------------------------------------------------
# Reference SQL for the layer contents (DuckDB).

SILVER_BUILD_SQL = "WITH " + common.SILVER_CTE + "\nSELECT * FROM silver"

GOLD_BUILD_SQL = "WITH " + common.GOLD_CTE + "\nSELECT * FROM gold"

PREVIEW_ROWS_SQL = "WITH " + common.GOLD_CTE + "\nSELECT * FROM gold ORDER BY id NULLS LAST LIMIT 5"
