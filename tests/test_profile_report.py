"""The raw profile report carries the same numbers as the individual profiling jobs."""

import math

from auditlake.plans import profile


def test_report_sections_match_the_individual_jobs(spark, sf001):
    rows = profile.raw_profile_report(spark, sf001).collect()
    report = {(r.section, r.item, r.metric): r.value for r in rows}

    def same(a, b):
        return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-12))

    for r in profile.missing_profile(spark, sf001).collect():
        assert same(report[("missing_profile", r.column_name, "missing_pct")], r.missing_pct)
    for r in profile.correlation_matrix(spark, sf001).collect():
        assert same(report[("correlation", f"{r.column_a}:{r.column_b}", "corr")], r.corr)
    for r in profile.group_outcome_rate(spark, sf001).collect():
        assert same(report[("group_outcome_rate", r.race, "reoffense_rate")], r.reoffense_rate)
    for r in profile.feature_histograms(spark, sf001).collect():
        assert report[("histogram", f"{r.column_name}:{r.bin}", "count")] == r["count"]
    n = profile.positive_rate(spark, sf001).first()
    assert report[("shape", "screenings", "n_rows")] == n.n_rows
    assert same(report[("positive_rate", "all", "positive_pct")], n.positive_pct)
    sections = {r.section for r in rows}
    assert sections == {"shape", "class_distribution", "positive_rate", "missing_profile", "group_outcome_rate",
                        "incumbent_fpr", "histogram", "correlation"}
