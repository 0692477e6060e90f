"""Physical-plan properties: native expressions only, filters at the scan, partitioned windows."""

import pytest

from auditlake.plans import audits, medallion, modeling, profile, serving

BATCH_JOBS = [
    audits.incumbent_fairness_audit, audits.fixed_model_scores, audits.group_confusion, audits.roc_auc,
    audits.approx_roc_auc, audits.group_auc, audits.threshold_sweep, audits.calibration_by_group,
    audits.compare_fixed_vs_incumbent, profile.missing_profile, profile.feature_histograms,
    profile.correlation_matrix, profile.duplicate_id_conflicts, medallion.extract_parse_errors,
    modeling.stratified_split, modeling.linear_attributions, modeling.attribution_waterfall,
    modeling.reason_codes, serving.assess_profiles, serving.request_drift_psi,
    serving.approx_distinct_profiles, serving.approx_score_quantiles,
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation_in_plans(spark, sf0001, job):
    plan = physical(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_silver_filters_reach_the_scan(spark, sf0001):
    from auditlake.plans.common import silver
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = physical(silver(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNotNull(is_violent_recid)", "IsNotNull(v_decile_score)", "GreaterThanOrEqual(v_decile_score,1)",
              "LessThanOrEqual(v_decile_score,10)"):
        assert f in pushed


def test_silver_reads_only_needed_columns(spark, sf0001):
    from auditlake.plans.common import silver
    plan = physical(silver(spark, sf0001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line][0]
    assert "c_charge_desc" not in scan and "c_jail_in" not in scan


@pytest.mark.parametrize("job", [modeling.stratified_split, audits.roc_auc, audits.group_auc,
                                 modeling.attribution_waterfall], ids=lambda j: j.__name__)
def test_row_level_windows_are_partitioned(spark, sf0001, job):
    """Windows over row-level data must have a partition key; unpartitioned ones only see small tables."""
    plan = physical(job(spark, sf0001))
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" in line and "windowspecdefinition(" in line:
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith("_h ASC") and not spec.startswith("id ASC")
