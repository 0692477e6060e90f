"""Layer contents and model preparation against their reference SQL."""

import pytest

from auditlake.plans import medallion, modeling
from tests.helpers import assert_matches_sql

CASES = [
    (medallion, "silver_build", medallion.SILVER_BUILD_SQL),
    (medallion, "gold_build", medallion.GOLD_BUILD_SQL),
    (medallion, "preview_rows", medallion.PREVIEW_ROWS_SQL),
    (modeling, "assemble_features", modeling.ASSEMBLE_FEATURES_SQL),
    (modeling, "stratified_split", modeling.STRATIFIED_SPLIT_SQL),
    (modeling, "split_summary", modeling.SPLIT_SUMMARY_SQL),
    (modeling, "scaler_fit", modeling.SCALER_FIT_SQL),
    (modeling, "balanced_weights", modeling.BALANCED_WEIGHTS_SQL),
    (modeling, "linear_attributions", modeling.LINEAR_ATTRIBUTIONS_SQL),
    (modeling, "global_importance", modeling.GLOBAL_IMPORTANCE_SQL),
    (modeling, "attribution_waterfall", modeling.ATTRIBUTION_WATERFALL_SQL),
    (modeling, "reason_codes", modeling.REASON_CODES_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, duck001, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, module, name, sql):
    assert_matches_sql(getattr(module, name)(spark, odd), duck_odd, sql)
