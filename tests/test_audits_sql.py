"""Audit jobs against their reference SQL, on the regular tables and on the odd copy."""

import math

import pytest

from auditlake.operators import fairness
from auditlake.plans import audits
from tests.helpers import assert_matches_sql

CASES = [
    ("equal_fpr_cutoffs", audits.EQUAL_FPR_CUTOFFS_SQL),
    ("incumbent_fairness_audit", audits.INCUMBENT_FAIRNESS_AUDIT_SQL),
    ("fixed_model_scores", audits.FIXED_MODEL_SCORES_SQL),
    ("group_confusion", audits.GROUP_CONFUSION_SQL),
    ("model_fairness_audit", audits.MODEL_FAIRNESS_AUDIT_SQL),
    ("fpr_disparity", audits.FPR_DISPARITY_SQL),
    ("roc_auc", audits.ROC_AUC_SQL),
    ("group_auc", audits.GROUP_AUC_SQL),
    ("f1_score", audits.F1_SCORE_SQL),
    ("fairness_incumbent_vs_model", audits.FAIRNESS_INCUMBENT_VS_MODEL_SQL),
    ("threshold_sweep", audits.THRESHOLD_SWEEP_SQL),
    ("ppv_by_group", audits.PPV_BY_GROUP_SQL),
    ("disparate_impact", audits.DISPARATE_IMPACT_SQL),
    ("intersectional_fairness", audits.INTERSECTIONAL_FAIRNESS_SQL),
    ("calibration_by_group", audits.CALIBRATION_BY_GROUP_SQL),
    ("decile_outcome_rates", audits.DECILE_OUTCOME_RATES_SQL),
    ("fpr_wilson_intervals", audits.FPR_WILSON_INTERVALS_SQL),
    ("incumbent_cutoff_sweep", audits.INCUMBENT_CUTOFF_SWEEP_SQL),
    ("classification_report", audits.CLASSIFICATION_REPORT_SQL),
    ("equalized_odds_gap", audits.EQUALIZED_ODDS_GAP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_audit_matches_sql(spark, sf001, duck001, name, sql):
    assert_matches_sql(getattr(audits, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,sql", CASES[:9], ids=[c[0] for c in CASES[:9]])
def test_audit_matches_sql_on_odd_rows(spark, odd, duck_odd, name, sql):
    assert_matches_sql(getattr(audits, name)(spark, odd), duck_odd, sql)


def test_cutoffs_with_ties_and_missing_classes(spark):
    rows = [("a", 0, 2.0), ("a", 1, 2.0 + 5e-10), ("a", 1, 3.0), ("a", 0, 1.0), ("a", 1, -1.0),
            ("all", 0, 1.0), (None, 1, 0.0), (None, 1, 1.0)]
    df = spark.createDataFrame(rows, "race string, is_violent_recid int, margin double")
    got = {r.race: (r.n, r.cutoff and round(math.log(r.cutoff / (1 - r.cutoff)), 6), r.fpr, r.fnr)
           for r in fairness.equal_fpr_cutoffs(df, 0.4).collect()}
    # Group a may flag no label-0 row; the row that ties with one isn't flagged either.
    assert got == {"a": (5, 3.0, 0.0, 2 / 3), "all": (1, None, 0.0, 0.0), None: (2, 0.0, 0.0, 0.0)}
    assert {r.race: r.fpr for r in fairness.equal_fpr_cutoffs(df, 0.5).collect()} == {"a": 0.5, "all": 0.0, None: 0.0}
