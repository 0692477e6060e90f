"""Inputs shared by the jobs: the cleaned layers and the fixed-model scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from auditlake import config as C
from auditlake.operators import features as feat
from auditlake.operators.cleaning import silver_table
from auditlake.operators.linear import LinearModel, load_linear_model, score
from auditlake.sources.tables import read_table

log = logging.getLogger("auditlake")


def screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "screenings")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_table(screenings(spark, data_dir))


def gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.gold_table(silver(spark, data_dir))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows with all nine features present."""
    return feat.model_rows(gold(spark, data_dir))


def fixed_model(spark: SparkSession, data_dir: str, model_id: str = C.DEFAULT_MODEL_ID) -> LinearModel:
    return load_linear_model(read_table(spark, data_dir, "risk_models"), model_id)


def fixed_scores(spark: SparkSession, data_dir: str, model_id: str = C.DEFAULT_MODEL_ID) -> DataFrame:
    """Model rows with margin, probability and prediction of a fixed linear model."""
    return score(model_rows(spark, data_dir), fixed_model(spark, data_dir, model_id))


def report(name: str, df: DataFrame) -> list:
    """Run a small report (a handful of rows) and log it; returns its rows."""
    rows = df.collect()
    log.info("%s: %s", name, [r.asDict() for r in rows])
    return rows


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).  These
# restate the jobs above as plain SQL so tests can compare the two.

SILVER_CTE = """silver AS (
  SELECT id, is_violent_recid, v_decile_score, race, age, sex, age_cat, juv_fel_count,
         juv_misd_count, priors_count14, c_charge_degree
  FROM (SELECT *, row_number() OVER (
          PARTITION BY id ORDER BY is_violent_recid NULLS LAST, v_decile_score NULLS LAST,
          race NULLS LAST, age NULLS LAST, sex NULLS LAST, age_cat NULLS LAST,
          juv_fel_count NULLS LAST, juv_misd_count NULLS LAST, priors_count14 NULLS LAST,
          c_charge_degree NULLS LAST) AS rn
        FROM screenings
        WHERE is_violent_recid IS NOT NULL AND v_decile_score BETWEEN 1 AND 10)
  WHERE rn = 1)"""

GOLD_CTE = SILVER_CTE + """,
gold AS (
  SELECT id, is_violent_recid, v_decile_score, race, age, priors_count14, juv_fel_count,
         juv_misd_count,
         CASE WHEN juv_fel_count + juv_misd_count > 0 THEN 1 ELSE 0 END AS is_juvenile_offender,
         CAST(priors_count14 AS DOUBLE)
           / CAST(greatest(coalesce(least(age - 18, 14), 14), 1) AS DOUBLE) AS prior_crime_density,
         CASE WHEN priors_count14 > 3 THEN 1 ELSE 0 END AS high_prior_count,
         CASE WHEN c_charge_degree = 'F' THEN 2 WHEN c_charge_degree = 'M' THEN 1 ELSE 0 END
           AS charge_severity_score,
         CASE WHEN sex = 'Male' THEN 1 ELSE 0 END AS sex_binary
  FROM silver)"""

MODEL_ROWS_CTE = GOLD_CTE + """,
model_rows AS (
  SELECT * FROM gold
  WHERE age IS NOT NULL AND priors_count14 IS NOT NULL AND juv_fel_count IS NOT NULL
    AND juv_misd_count IS NOT NULL AND prior_crime_density IS NOT NULL)"""


def linear_margin_sql(prefix: str, features: list[str] = C.FEATURES) -> str:
    """SQL margin over a row joined with a pivoted model row ``<prefix>``: intercept plus terms in order."""
    terms = [f"{prefix}.w_{f} * ((CAST({f} AS DOUBLE) - {prefix}.c_{f}) / {prefix}.s_{f})" for f in features]
    return f"{prefix}.b0 + " + " + ".join(terms)


def pivoted_model_cte(model_id: str, name: str = "mdl", features: list[str] = C.FEATURES) -> str:
    cols = ["max(intercept) AS b0", "max(threshold) AS thr"]
    for f in features:
        for short, col in (("w", "weight"), ("c", "center"), ("s", "scale")):
            cols.append(f"max(CASE WHEN feature = '{f}' THEN {col} END) AS {short}_{f}")
    return (f"{name} AS (SELECT " + ", ".join(cols)
            + f" FROM risk_models WHERE model_id = '{model_id}')")


def fixed_scores_cte(model_id: str = C.DEFAULT_MODEL_ID) -> str:
    return MODEL_ROWS_CTE + ",\n" + pivoted_model_cte(model_id) + """,
margins AS (SELECT r.*, """ + linear_margin_sql("mdl") + """ AS margin, mdl.thr
            FROM model_rows r CROSS JOIN mdl),
scored AS (SELECT *, 1.0 / (1.0 + exp(-margin)) AS probability,
                  CASE WHEN 1.0 / (1.0 + exp(-margin)) >= thr THEN 1 ELSE 0 END AS prediction
           FROM margins)"""
