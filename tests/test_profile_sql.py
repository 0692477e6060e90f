"""Profiling jobs against their reference SQL."""

import pytest

from auditlake.plans import profile
from tests.helpers import assert_matches_sql

CASES = [
    ("class_distribution", profile.CLASS_DISTRIBUTION_SQL),
    ("positive_rate", profile.POSITIVE_RATE_SQL),
    ("missing_profile", profile.MISSING_PROFILE_SQL),
    ("null_counts", profile.NULL_COUNTS_SQL),
    ("value_range", profile.VALUE_RANGE_SQL),
    ("group_outcome_rate", profile.GROUP_OUTCOME_RATE_SQL),
    ("incumbent_fpr", profile.INCUMBENT_FPR_SQL),
    ("feature_histograms", profile.FEATURE_HISTOGRAMS_SQL),
    ("correlation_matrix", profile.CORRELATION_MATRIX_SQL),
    ("describe_columns", profile.DESCRIBE_COLUMNS_SQL),
    ("row_loss_report", profile.ROW_LOSS_REPORT_SQL),
    ("age_category_mismatch", profile.AGE_CATEGORY_MISMATCH_SQL),
    ("score_text_mismatch", profile.SCORE_TEXT_MISMATCH_SQL),
    ("density_formula_gap", profile.DENSITY_FORMULA_GAP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql(spark, sf001, duck001, name, sql):
    assert_matches_sql(getattr(profile, name)(spark, sf001), duck001, sql, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql_on_odd_rows(spark, odd, duck_odd, name, sql):
    assert_matches_sql(getattr(profile, name)(spark, odd), duck_odd, sql, rel=1e-9, abs_=1e-9)
