"""Silver -> gold feature derivation and model-row assembly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import config as C


def any_count_flag(a: Column, b: Column) -> Column:
    """1 if ``a + b > 0``, else 0; a NULL in either gives 0."""
    return F.when(a.cast("bigint") + b.cast("bigint") > 0, F.lit(1)).otherwise(F.lit(0))


def clamped_rate(count: Column, age: Column, cap: int | None = C.DENSITY_YEARS_CAP,
                 adult_age: int = C.ADULT_AGE) -> Column:
    """Count per adult year, the years clamped to ``1..cap`` (``cap=None``: no upper clamp).

    ``least`` skips NULL, so with the cap a NULL age counts as ``cap`` years.
    """
    years = age.cast("bigint") - F.lit(adult_age)
    if cap is not None:
        years = F.least(years, F.lit(cap))
    return count.cast("double") / F.greatest(years, F.lit(1)).cast("double")


def threshold_flag(value: Column, threshold: int = C.HIGH_PRIOR_THRESHOLD) -> Column:
    """1 if ``value > threshold``; NULL gives 0."""
    return F.when(value > threshold, F.lit(1)).otherwise(F.lit(0))


def ordinal_encode(value: Column, mapping: dict[str, int], default: int = 0) -> Column:
    """Exact-text lookup: mapped values get their code, anything else or NULL ``default``."""
    out = None
    for text, code in mapping.items():
        out = (F.when(value == text, F.lit(code)) if out is None
               else out.when(value == text, F.lit(code)))
    return out.otherwise(F.lit(default))


def binary_encode(value: Column, positive: str) -> Column:
    """1 for exactly ``positive``; anything else or NULL gives 0."""
    return F.when(value == positive, F.lit(1)).otherwise(F.lit(0))


def score_to_flag(score: Column, cutoff: int = C.INCUMBENT_CUTOFF) -> Column:
    """Incumbent score at or above the cut-off is high risk (1); lower or missing is 0."""
    return F.when(score >= cutoff, F.lit(1)).otherwise(F.lit(0))


# Charge degree codes used by the features: felony 2, misdemeanour 1.
CHARGE_DEGREE_CODES = {"F": 2, "M": 1}


def gold_table(silver: DataFrame, density_cap: int | None = C.DENSITY_YEARS_CAP) -> DataFrame:
    """Silver -> gold: the five derived features in one projection; drops sex, age_cat, charge degree."""
    s = F.col
    return silver.select(
        "id", "is_violent_recid", "v_decile_score", "race", "age", "priors_count14",
        "juv_fel_count", "juv_misd_count",
        any_count_flag(s("juv_fel_count"), s("juv_misd_count")).alias("is_juvenile_offender"),
        clamped_rate(s("priors_count14"), s("age"), density_cap).alias("prior_crime_density"),
        threshold_flag(s("priors_count14")).alias("high_prior_count"),
        ordinal_encode(s("c_charge_degree"), CHARGE_DEGREE_CODES).alias("charge_severity_score"),
        binary_encode(s("sex"), "Male").alias("sex_binary"),
    )


def complete_features(df: DataFrame, features: list[str] = C.FEATURES) -> Column:
    """True when every feature column is non-NULL."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def model_rows(gold: DataFrame, features: list[str] = C.FEATURES) -> DataFrame:
    """Gold rows usable by a model: all nine features present (the columns stay as they are)."""
    return gold.filter(complete_features(gold, features))


def assemble_features(gold: DataFrame, features: list[str] = C.FEATURES) -> DataFrame:
    """Pack the features of each model row into an ordered ``array<double>`` column ``features``."""
    rows = model_rows(gold, features)
    return rows.select("id", "is_violent_recid", "race",
                       F.array(*[F.col(f).cast("double") for f in features]).alias("features"))


def excluded_feature_rows(gold: DataFrame, features: list[str] = C.FEATURES) -> DataFrame:
    """One row: how many gold rows were left out of the model rows for a NULL feature."""
    return gold.agg(F.count_if(~complete_features(gold, features)).alias("n_excluded"),
                    F.count(F.lit(1)).alias("n_gold"))
