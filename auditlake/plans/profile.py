"""Profiling jobs over the raw screening records and the derived layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import profiling as prof
from auditlake.plans import common as common_sql
from auditlake.plans.common import gold, screenings, silver

KEY_NULL_COLUMNS = ["is_violent_recid", "v_decile_score", "age", "priors_count14", "race"]
HISTOGRAM_COLUMNS = ["age", "juv_fel_count", "juv_misd_count", "priors_count14", "v_decile_score"]
CORRELATION_COLUMNS = ["age", "juv_fel_count", "juv_misd_count", "priors_count14", "v_decile_score",
                       "is_violent_recid"]
DESCRIBE_COLUMNS = ["age", "priors_count14", "prior_crime_density", "charge_severity_score"]


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.class_distribution(screenings(spark, data_dir))


def positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.positive_rate(screenings(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.missing_profile(screenings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_counts({"bronze": screenings(spark, data_dir), "silver": silver(spark, data_dir)},
                            KEY_NULL_COLUMNS)


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.value_range(screenings(spark, data_dir))


def group_outcome_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.group_outcome_rate(screenings(spark, data_dir))


def incumbent_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.incumbent_fpr(screenings(spark, data_dir))


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.histograms(screenings(spark, data_dir), HISTOGRAM_COLUMNS)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.correlation_matrix(screenings(spark, data_dir), CORRELATION_COLUMNS)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_columns(gold(spark, data_dir), DESCRIBE_COLUMNS)


def row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.row_loss_report(screenings(spark, data_dir), silver(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.duplicate_id_conflicts(screenings(spark, data_dir))


def age_category_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.age_category_mismatch(screenings(spark, data_dir))


def score_text_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.score_text_mismatch(screenings(spark, data_dir))


def density_formula_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.density_formula_gap(gold(spark, data_dir))


def raw_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploratory profile of the raw records as one long table of (section, item, metric, value).

    Sections: shape, label balance, missing values, group outcome rates,
    incumbent error rates, histograms and correlations.  Each section is its
    own aggregate; the union is one result a notebook or dashboard can read.
    """
    raw = screenings(spark, data_dir)

    def long(section: str, df: DataFrame, item: str, metrics: list[str]) -> DataFrame:
        items = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                          for m in metrics])
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         F.inline(items))

    shape = prof.table_shape(raw).agg(F.max("n_rows").alias("n_rows"),
                                      F.count(F.lit(1)).alias("n_columns"))
    parts = [
        long("shape", shape.withColumn("item", F.lit("screenings")), "item", ["n_rows", "n_columns"]),
        long("class_distribution", prof.class_distribution(raw), "is_violent_recid", ["n"]),
        long("positive_rate", prof.positive_rate(raw).withColumn("item", F.lit("all")), "item",
             ["n_rows", "n_positive", "positive_pct"]),
        long("missing_profile", prof.missing_profile(raw), "column_name",
             ["missing_count", "missing_pct", "rank"]),
        long("group_outcome_rate", prof.group_outcome_rate(raw), "race",
             ["count", "reoffense_rate", "total_reoffended", "rank"]),
        long("incumbent_fpr", prof.incumbent_fpr(raw), "race", ["n_negative", "fpr", "rank"]),
        long("histogram", prof.histograms(raw, HISTOGRAM_COLUMNS).withColumn(
            "item", F.concat_ws(":", "column_name", F.col("bin").cast("string"))), "item",
            ["lower", "upper", "count"]),
        long("correlation", prof.correlation_matrix(raw, CORRELATION_COLUMNS).withColumn(
            "item", F.concat_ws(":", "column_a", "column_b")), "item", ["n_pairs", "corr"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out




# ------------------------------------------------------------------------------
# Reference SQL for the profiling jobs (DuckDB).

# Screening table columns in table order, with whether each holds text.
SCREENING_COLUMNS = [
    ("id", False), ("c_case_number", True), ("screening_date", False), ("sex", True),
    ("age", False), ("age_cat", True), ("race", True), ("juv_fel_count", False),
    ("decile_score", False), ("juv_misd_count", False), ("juv_other_count", False),
    ("days_b_screening_arrest", False), ("c_jail_in", False), ("c_jail_out", False),
    ("priors_count14", False), ("c_charge_degree", True), ("c_charge_desc", True),
    ("is_recid", False), ("r_days_from_arrest", False), ("r_jail_out", False),
    ("violent_recid", False), ("is_violent_recid", False), ("score_text", True),
    ("v_decile_score", False), ("v_score_text", True),
]

CLASS_DISTRIBUTION_SQL = """SELECT is_violent_recid, count(*) AS n FROM screenings
WHERE is_violent_recid IS NOT NULL GROUP BY is_violent_recid"""

POSITIVE_RATE_SQL = """SELECT count(*) AS n_rows, count(*) FILTER (WHERE is_violent_recid = 1) AS n_positive,
  CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE is_violent_recid = 1) / count(*) END AS positive_pct
FROM screenings"""


def _missing_sql() -> str:
    parts = []
    for pos, (c, text) in enumerate(SCREENING_COLUMNS, start=1):
        cond = f"{c} IS NULL" + (f" OR trim({c}) IN ('', 'N/A')" if text else "")
        parts.append(f"SELECT '{c}' AS column_name, {pos} AS position, "
                     f"count(*) FILTER (WHERE {cond}) AS missing_count, count(*) AS n FROM screenings")
    return ("WITH m AS (" + " UNION ALL ".join(parts) + """)
SELECT column_name, missing_count, round_even(100.0 * missing_count / n, 2) AS missing_pct,
  CAST(row_number() OVER (ORDER BY missing_count DESC, position) AS INTEGER) AS rank
FROM m WHERE missing_count > 0""")


MISSING_PROFILE_SQL = _missing_sql()

NULL_COUNTS_SQL = "WITH " + common_sql.SILVER_CTE + ", " + ", ".join(
    f"{stage}_{c} AS (SELECT '{stage}' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)"
    f" AS null_count FROM {'screenings' if stage == 'bronze' else 'silver'})"
    for stage in ("bronze", "silver") for c in KEY_NULL_COLUMNS) + "\n" + " UNION ALL ".join(
    f"SELECT * FROM {stage}_{c}" for stage in ("bronze", "silver") for c in KEY_NULL_COLUMNS)

VALUE_RANGE_SQL = "SELECT min(v_decile_score) AS min_score, max(v_decile_score) AS max_score FROM screenings"

GROUP_OUTCOME_RATE_SQL = """WITH g AS (
  SELECT race, count(is_violent_recid) AS count,
         round_even(avg(is_violent_recid) * 1000, 0) / 1000 AS reoffense_rate,
         CAST(coalesce(sum(is_violent_recid), 0) AS BIGINT) AS total_reoffended
  FROM screenings WHERE race IS NOT NULL GROUP BY race)
SELECT *, CAST(row_number() OVER (ORDER BY reoffense_rate DESC NULLS LAST, race) AS INTEGER) AS rank FROM g"""

INCUMBENT_FPR_SQL = """WITH g AS (
  SELECT race, count(*) FILTER (WHERE is_violent_recid = 0) AS n_negative,
         count(*) FILTER (WHERE is_violent_recid = 0 AND v_decile_score >= 5) AS flagged
  FROM screenings WHERE race IS NOT NULL GROUP BY race),
r AS (SELECT race, n_negative,
        round_even(CASE WHEN n_negative = 0 THEN 0.0 ELSE flagged / n_negative END * 1000, 0) / 1000 AS fpr
      FROM g)
SELECT *, CAST(row_number() OVER (ORDER BY fpr DESC, race) AS INTEGER) AS rank FROM r"""


def _histogram_sql() -> str:
    longs = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM screenings WHERE {c} IS NOT NULL"
        for c in HISTOGRAM_COLUMNS)
    return f"""WITH long AS ({longs}),
r0 AS (SELECT column_name, min(x) AS lo0, max(x) AS hi0 FROM long GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
b AS (SELECT l.column_name, least(CAST(floor((x - lo) * 30.0 / (hi - lo)) AS INTEGER) + 1, 30) AS bin
      FROM long l JOIN r USING (column_name)),
c AS (SELECT column_name, bin, count(*) AS cnt FROM b GROUP BY ALL),
grid AS (SELECT column_name, lo, hi, CAST(k AS INTEGER) AS bin FROM r CROSS JOIN range(1, 31) t(k))
SELECT g.column_name, g.bin, g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30.0) AS lower,
       CASE WHEN g.bin = 30 THEN g.hi ELSE g.lo + g.bin * ((g.hi - g.lo) / 30.0) END AS upper,
       coalesce(c.cnt, 0) AS count
FROM grid g LEFT JOIN c USING (column_name, bin)"""


FEATURE_HISTOGRAMS_SQL = _histogram_sql()


def _correlation_sql() -> str:
    parts = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            corr = "1.0" if a == b else f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))"
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {both}) AS n_pairs, "
                f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
                f"AND var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
                f"THEN {corr} END AS corr FROM screenings")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()

DESCRIBE_COLUMNS_SQL = "WITH " + common_sql.GOLD_CTE + "\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,"
    f" CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,"
    f" CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM gold"
    for c in DESCRIBE_COLUMNS)

ROW_LOSS_REPORT_SQL = "WITH " + common_sql.SILVER_CTE + """,
b AS (SELECT count(*) AS bronze_rows FROM screenings), s AS (SELECT count(*) AS silver_rows FROM silver)
SELECT bronze_rows, silver_rows, bronze_rows - silver_rows AS dropped,
  CASE WHEN bronze_rows > 0 THEN round_even(100.0 * (bronze_rows - silver_rows) / bronze_rows, 1) END
    AS dropped_pct
FROM b CROSS JOIN s"""

AGE_CATEGORY_MISMATCH_SQL = """WITH e AS (
  SELECT age_cat, CASE WHEN age < 25 THEN 'under_25' WHEN age <= 45 THEN '25_to_45'
                       WHEN age > 45 THEN 'over_45' END AS expected_cat FROM screenings)
SELECT age_cat, expected_cat, count(*) AS n FROM e
WHERE age_cat IS DISTINCT FROM expected_cat GROUP BY ALL"""

SCORE_TEXT_MISMATCH_SQL = """WITH e AS (
  SELECT v_decile_score, v_score_text,
         CASE WHEN v_decile_score BETWEEN 1 AND 4 THEN 'Low' WHEN v_decile_score BETWEEN 5 AND 7 THEN 'Medium'
              WHEN v_decile_score BETWEEN 8 AND 10 THEN 'High' ELSE 'N/A' END AS expected_text
  FROM screenings)
SELECT v_decile_score, v_score_text, expected_text, count(*) AS n FROM e
WHERE v_score_text IS DISTINCT FROM expected_text GROUP BY ALL"""

DENSITY_FORMULA_GAP_SQL = "WITH " + common_sql.GOLD_CTE + """,
d AS (SELECT race, abs(prior_crime_density
        - CAST(priors_count14 AS DOUBLE) / CAST(greatest(age - 18, 1) AS DOUBLE)) AS diff
      FROM gold WHERE age IS NOT NULL AND priors_count14 IS NOT NULL)
SELECT race, count(*) AS n, count(*) FILTER (WHERE diff > 1e-12) AS n_differ,
       coalesce(max(diff), 0.0) AS max_abs_diff FROM d GROUP BY race"""
