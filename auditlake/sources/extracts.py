"""Raw CSV export lines -> typed bronze rows and quarantined lines.

The exports arrive as a table of text lines ``(file_name, line_no, line)``.
Each file's first line is its header.  Parsing is native Spark SQL: a
regular expression splits a line on commas outside double quotes (a quote
toggles quoting, so a doubled quote inside quotes stays one quote and an
unbalanced quote makes the rest of the line one field), fields are
unquoted, trimmed and cast with ``try_`` functions so a bad value becomes
NULL instead of failing the job.

Headers are matched to lines by a join on the file name; the header table
has one row per file and Spark broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions import trim_ws

# The export's 25 columns in file order; ``priors_count`` appears twice.
EXPORT_HEADER = [
    "id", "c_case_number", "screening_date", "sex", "age", "age_cat", "race", "juv_fel_count",
    "decile_score", "juv_misd_count", "juv_other_count", "days_b_screening_arrest", "c_jail_in",
    "c_jail_out", "priors_count", "c_charge_degree", "c_charge_desc", "is_recid",
    "r_days_from_arrest", "r_jail_out", "violent_recid", "is_violent_recid", "v_decile_score",
    "v_score_text", "priors_count",
]


def unique_names(header: list[str]) -> list[str]:
    """Repeated names get their zero-based position appended (``priors_count14``, ``priors_count24``)."""
    seen = {n for n in header if header.count(n) > 1}
    return [f"{n}{i}" if n in seen else n for i, n in enumerate(header)]


BRONZE_NAMES = unique_names(EXPORT_HEADER)

# Bronze column types; columns not named here stay text.
BRONZE_TYPES = {
    "id": "bigint", "age": "int", "juv_fel_count": "int", "decile_score": "int",
    "juv_misd_count": "int", "juv_other_count": "int", "days_b_screening_arrest": "int",
    "priors_count14": "int", "priors_count24": "int", "is_recid": "int", "r_days_from_arrest": "int",
    "violent_recid": "int", "is_violent_recid": "int", "v_decile_score": "int",
    "screening_date": "date", "r_jail_out": "date", "c_jail_in": "timestamp", "c_jail_out": "timestamp",
}

N_FIELDS = len(EXPORT_HEADER)

# A field: runs of characters other than comma and quote, or a quoted stretch
# up to the next quote (or the end of the line when the quote is unbalanced).
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'

# Missing-value tokens in the exports.
MISSING_TOKENS = ("", "N/A")


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The text lines of all files in a folder, each with its place in the scan.

    Several tasks may read one large file.  Only a line feed ends a line.  Places hold for
    one scan: store the rows before using them twice.
    """
    return (spark.read.option("lineSep", "\n").text(folder)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"),
                    (F.col("_metadata.file_block_start") == 0).alias("_from_start"),
                    F.monotonically_increasing_id().alias("_place")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines as ``(file_name, line_no, line)``, the form in which exports arrive as a table.

    A file's first line, the header, has number 1.  All others have larger numbers, different
    for each, which don't count lines, as no task knows how many another one has read.
    """
    firsts = lines.where("_from_start").groupBy("file_name").agg(F.min("_place").alias("_first"))
    return lines.join(firsts, "file_name").select(
        "file_name", F.when(F.col("_place") == F.col("_first"), 1).otherwise(F.col("_place") + 2).alias("line_no"), "line")


def clean_line(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """Fields of a cleaned line, split on commas outside double quotes (still quoted)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """One raw field as clean text, NULL when empty or a missing-value token.

    ``raw`` should be a column reference (the trimmed field), since it is used
    several times in the expression.
    """
    closed = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    body = (F.when(closed, F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"'))
            .when(raw.startswith('"'), F.regexp_replace(raw.substr(F.lit(2), F.length(raw)), '""', '"'))
            .otherwise(raw))
    return trim_ws(body)


def typed(value: Column, spark_type: str) -> Column:
    """Parse text as ``spark_type``; anything that does not parse becomes NULL."""
    if spark_type in ("int", "bigint"):
        return F.when(value.rlike(r"^[+-]?[0-9]+$"), value).try_cast(spark_type)
    if spark_type == "date":
        return F.to_date(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")))
    if spark_type == "timestamp":
        # The exports are UTC; parsing with an explicit offset ignores the session time zone.
        return F.try_to_timestamp(F.concat(value, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return value


def parse_lines(extracts: DataFrame) -> DataFrame:
    """Every line with its cleaned text, fields, field count and its file's header."""
    lines = extracts.select("file_name", "line_no", clean_line(F.col("line")).alias("text"))
    headers = lines.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), F.col("text").alias("header"))
    with_header = lines.join(headers, F.col("file_name") == F.col("_hfile"), "left").drop("_hfile")
    return with_header.withColumn("fields", split_fields(F.col("text"))) \
        .withColumn("n_fields", F.size("fields"))


def line_reason(parsed: DataFrame) -> Column:
    """Why a non-header line is not a data line: 'blank', 'header', 'field_count' or NULL when valid."""
    text = F.col("text")
    return (F.when(text.rlike(r"^\s*$"), F.lit("blank"))
            .when(text == F.col("header"), F.lit("header"))
            .when(F.col("n_fields") != N_FIELDS, F.lit("field_count")))


def classify_lines(extracts: DataFrame) -> DataFrame:
    """Data lines (line 1 of each file excluded) with a ``reason`` column, NULL for valid lines."""
    parsed = parse_lines(extracts).filter(F.col("line_no") != 1)
    return parsed.withColumn("reason", line_reason(parsed))


def to_bronze(valid: DataFrame) -> DataFrame:
    """Typed bronze rows from valid lines: source file, line number and the 25 named fields.

    Three projections (raw field, clean text, typed value) so each field is
    trimmed, unquoted and parsed once.  Spark may filter on a field before it
    leaves out lines with too few, so a field that isn't there is NULL.
    """
    n = len(BRONZE_NAMES)
    raw = valid.select(F.col("file_name").alias("source_file"), "line_no",
                       *[trim_ws(F.try_element_at("fields", F.lit(i + 1))).alias(f"_r{i}") for i in range(n)])
    text = raw.select("source_file", "line_no",
                      *[field_value(F.col(f"_r{i}")).alias(f"_x{i}") for i in range(n)])
    cols = []
    for i, name in enumerate(BRONZE_NAMES):
        x = F.col(f"_x{i}")
        present = F.when(~x.isin(*MISSING_TOKENS), x)
        cols.append(typed(present, BRONZE_TYPES.get(name, "string")).alias(name))
    return text.select("source_file", "line_no", *cols)


def ingest_extracts(extracts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bronze rows, rejected lines with file, line number and reason)."""
    classified = classify_lines(extracts)
    bronze = to_bronze(classified.filter(F.col("reason").isNull()))
    rejects = classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.col("text").alias("line"))
    return bronze, rejects
