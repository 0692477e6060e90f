"""Small built rows for the corner cases of each operator, including odd rows."""

import pytest
from pyspark.sql import functions as F

from auditlake.operators import cleaning as cl
from auditlake.operators import fairness as fair
from auditlake.operators import features as feat
from auditlake.operators import linear as lin
from auditlake.operators import metrics as met
from auditlake.operators import profiling as prof
from auditlake.operators import split as spl
from auditlake.operators.serving import response_fields


def values(df, col):
    return [r[0] for r in df.select(col).collect()]


def test_score_range_filter_keeps_only_valid_scores(spark):
    df = spark.createDataFrame([(-1,), (0,), (1,), (10,), (11,), (None,)], "v_decile_score int")
    assert sorted(values(cl.filter_range(df), "v_decile_score")) == [1, 10]


def test_strict_cast_fails_and_lenient_cast_gives_null(spark):
    df = spark.createDataFrame([("x",), ("3",)], "age string")
    assert values(cl.enforce_types(df, {"age": "int"}, strict=False), "age") == [None, 3]
    with pytest.raises(Exception):
        cl.enforce_types(df, {"age": "int"}, strict=True).collect()


def test_dedupe_survivor_is_independent_of_partitioning(spark):
    rows = [(1, 0, 5, "B", None), (1, 0, 5, "A", 30), (1, 0, 5, "A", None), (1, 0, 5, None, 20),
            (2, 1, 3, "C", 40), (2, 1, 3, "C", 40)]
    df = spark.createDataFrame(rows, "id bigint, y int, s int, g string, age int")
    picks = set()
    for parts in (1, 3, 7):
        out = cl.dedupe_by_key(df.repartition(parts), "id").orderBy("id").collect()
        picks.add(tuple(tuple(r) for r in out))
    assert picks == {((1, 0, 5, "A", 30), (2, 1, 3, "C", 40))}


def test_feature_rules(spark):
    df = spark.createDataFrame(
        [(0, 0, 7, 17, "F", "Male", 4), (0, 1, 7, 18, "M", "Female", 5), (None, 2, 7, 19, "O", "male", None),
         (0, 0, 3, 25, "f", None, 4), (0, 0, 4, 32, None, "Male", 4), (0, 0, None, 50, " F", "Male", 4),
         (0, 0, 7, None, "F", "Male", 4)],
        "jf int, jm int, priors int, age int, degree string, sex string, score int")
    s = F.col
    out = df.select(
        feat.any_count_flag(s("jf"), s("jm")).alias("juv"),
        feat.clamped_rate(s("priors"), s("age")).alias("density"),
        feat.threshold_flag(s("priors")).alias("high"),
        feat.ordinal_encode(s("degree"), feat.CHARGE_DEGREE_CODES).alias("charge"),
        feat.binary_encode(s("sex"), "Male").alias("male"),
        feat.score_to_flag(s("score")).alias("flag")).collect()
    assert [r.juv for r in out] == [0, 1, 0, 0, 0, 0, 0]
    assert [r.density for r in out] == [7.0, 7.0, 7.0, 3 / 7, 4 / 14, None, 0.5]
    assert [r.high for r in out] == [1, 1, 1, 0, 1, 0, 1]
    assert [r.charge for r in out] == [2, 1, 0, 0, 0, 0, 2]
    assert [r.male for r in out] == [1, 0, 0, 0, 1, 1, 1]
    assert [r.flag for r in out] == [0, 1, 0, 0, 0, 0, 0]


def test_density_at_fixed_priors_across_ages(spark):
    df = spark.createDataFrame([(a,) for a in (17, 18, 19, 25, 32, 50, None)], "age int")
    got = values(df.select(feat.clamped_rate(F.lit(7), F.col("age")).alias("d")), "d")
    assert got == [7.0, 7.0, 7.0, 1.0, 0.5, 0.5, 0.5]
    uncapped = values(df.select(feat.clamped_rate(F.lit(7), F.col("age"), cap=None).alias("d")), "d")
    assert uncapped[5] == 7 / 32


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (4, 3), (None, 3)], "x int, c int")
    out = {(r.column_name, r.bin): r for r in prof.histograms(df, ["x", "c"]).collect()}
    assert out[("x", 30)]["count"] == 1 and out[("x", 1)]["count"] == 1
    assert sum(r["count"] for k, r in out.items() if k[0] == "x") == 3
    assert out[("c", 1)].lower == 2.5 and out[("c", 30)].upper == 3.5
    assert out[("c", 16)]["count"] == 4
    assert len(out) == 60


def test_correlation_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1, 1, 5), (2, 3, 5), (3, 2, 5), (None, 9, 5)], "a int, b int, k int")
    out = {(r.column_a, r.column_b): r for r in prof.correlation_matrix(df, ["a", "b", "k"]).collect()}
    assert out[("a", "b")].corr == pytest.approx(0.5) and out[("b", "a")].corr == pytest.approx(0.5)
    assert out[("a", "b")].n_pairs == 3
    assert out[("a", "k")].corr is None and out[("k", "k")].corr is None
    assert out[("a", "a")].corr == 1.0


def test_row_loss_on_empty_input(spark):
    empty = spark.createDataFrame([], "id bigint")
    r = prof.row_loss_report(empty, empty).first()
    assert (r.bronze_rows, r.silver_rows, r.dropped, r.dropped_pct) == (0, 0, 0, None)


def test_constant_feature_scales_by_one(spark):
    df = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], "age double, priors_count14 double")
    out = {r.feature: r for r in spl.scaler_fit(df, ["age", "priors_count14"]).collect()}
    assert out["age"].scale == 1.0 and out["age"].mean == 3.0
    assert out["priors_count14"].scale == 0.5


def test_auc_with_all_scores_tied_and_with_one_class(spark):
    tied = spark.createDataFrame([(0.3, 1), (0.3, 0), (0.3, 0), (0.3, 1)], "s double, y int")
    assert met.exact_auc(tied, "s", "y").first().roc_auc == 0.5
    assert met.approx_auc(tied, "s", "y").first().roc_auc == 0.5
    one = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    r = met.exact_auc(one, "s", "y").first()
    assert (r.n_pos, r.n_neg, r.roc_auc) == (2, 0, None)


def test_exact_auc_matches_pair_counting(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", None]), float(rnd.randint(0, 40)) / 4, rnd.randint(0, 1)) for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, s double, y int")
    got = {r.g: r.roc_auc for r in met.exact_auc(df, "s", "y", ["g"], n_ranges=7).collect()}
    for g in ("a", "b", None):
        pos = [s for gg, s, y in rows if gg == g and y == 1]
        neg = [s for gg, s, y in rows if gg == g and y == 0]
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert got[g] == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_response_at_exactly_half_is_high_risk(spark):
    df = spark.createDataFrame([(0.5, 1), (0.49996, 0)], "probability double, prediction int")
    out = df.select(*response_fields(df)).collect()
    assert (out[0].risk_score, out[0].risk_label) == (0.5, "High Risk")
    assert (out[1].risk_score, out[1].risk_label) == (0.5, "Low Risk")


def test_row_at_background_mean_has_zero_contributions(spark):
    model = lin.LinearModel("m", ("a", "b"), (1.0, 2.0), (2.0, 4.0), (0.7, -0.3), -0.1)
    background = spark.createDataFrame([(1.0, 2.0), (3.0, 6.0)], "a double, b double")
    target = spark.createDataFrame([(1, 2.0, 4.0), (2, 5.0, 0.0)], "id int, a double, b double")
    wide = lin.with_contributions(target, model, lin.background_means(background, model))
    rows = {r.id: r for r in wide.collect()}
    assert rows[1]._c0 == 0.0 and rows[1]._c1 == 0.0
    margin = -0.1 + 0.7 * (5.0 - 1.0) / 2.0 + -0.3 * (0.0 - 2.0) / 4.0
    assert rows[2].base_value + rows[2]._c0 + rows[2]._c1 == pytest.approx(margin, abs=1e-12)


def test_split_is_exact_and_partition_independent(spark):
    rows = [(i, 1 if i % 5 == 0 else 0, "g") for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id bigint, is_violent_recid int, race string")
    outs = []
    for parts in (1, 5):
        got = spl.stratified_split(df.repartition(parts), hex_digits=2)
        outs.append(sorted((r.id, r.split) for r in got.collect()))
        counts = {(r.is_violent_recid, r.split): r["count"]
                  for r in got.groupBy("is_violent_recid", "split").count().collect()}
        assert counts[(1, "test")] == 40 and counts[(0, "test")] == 160
    assert outs[0] == outs[1]


def test_largest_remainder_quotas(spark):
    # n = 7, T = ceil(1.4) = 2; shares 2*3/7 = 0.857 and 2*4/7 = 1.143 -> 0 + 1 and 1 + 0.
    rows = [(i, 1 if i <= 3 else 0) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "id bigint, is_violent_recid int")
    q = {r.is_violent_recid: r.quota for r in spl.class_quotas(df).collect()}
    assert q == {0: 1, 1: 1}


def test_golden_confusion_counts_reproduce_the_published_table(spark):
    # Counts reconstructed from a published fairness table; group names are neutral placeholders.
    counts = {"g1": (229, 109, 31, 63), "g2": (4, 1, 0, 0), "g3": (4, 1, 1, 2), "g4": (262, 50, 26, 15),
              "g5": (71, 9, 6, 10), "g6": (43, 2, 6, 4)}
    rows = []
    for g, (tn, fp, fn, tp) in counts.items():
        rows += [(g, 0, 0)] * tn + [(g, 0, 1)] * fp + [(g, 1, 0)] * fn + [(g, 1, 1)] * tp
    df = spark.createDataFrame(rows, "race string, is_violent_recid int, prediction int")
    report = {r.race: r for r in fair.fairness_report(df).collect()}
    assert {g: (r.fpr, r.fnr) for g, r in report.items()} == {
        "g1": (0.322, 0.330), "g2": (0.2, 0.0), "g3": (0.2, 0.333), "g4": (0.16, 0.634),
        "g5": (0.112, 0.375), "g6": (0.044, 0.6)}
    assert [g for g, r in sorted(report.items(), key=lambda kv: kv[1].rank)] == ["g1", "g2", "g3", "g4", "g5", "g6"]
    assert sum(r.n for r in report.values()) == 949
    f1 = met.confusion_counts(df, "is_violent_recid", "prediction").select(*met.f1_columns()).first()
    assert round(f1.f1, 4) == 0.4372 and round(f1.precision, 2) == 0.35 and round(f1.recall, 2) == 0.57
    ratio = {r.race: r.fpr_ratio for r in fair.fpr_disparity(df, baseline="g4").collect()}
    assert ratio["g1"] == pytest.approx((109 / 338) / (50 / 312))


def test_empty_denominators_give_null_or_zero(spark):
    # One group with no negatives, one with no positives, nothing flagged anywhere.
    rows = [("a", 1, 0), ("a", 1, 0), ("b", 0, 0), ("b", 0, 0)]
    df = spark.createDataFrame(rows, "race string, is_violent_recid int, prediction int")
    wilson = {r.race: r for r in fair.wilson_fpr(df).collect()}
    assert (wilson["a"].n_negative, wilson["a"].fpr, wilson["a"].lower, wilson["a"].upper) == (0, None, None, None)
    assert wilson["b"].fpr == 0.0 and wilson["b"].lower == pytest.approx(0.0, abs=1e-12)
    assert {r.race: r.impact_ratio for r in fair.disparate_impact(df).collect()} == {"a": None, "b": None}
    assert {r.race: r.ppv for r in fair.ppv_by_group(df).collect()} == {"a": None, "b": None}
    report = {r.race: (r.fpr, r.fnr) for r in fair.fairness_report(df).collect()}
    assert report == {"a": (0.0, 1.0), "b": (0.0, 0.0)}
    gap = fair.equalized_odds_gap(df, min_n=30).first()
    assert (gap.n_groups, gap.fpr_gap, gap.fpr_max_group) == (0, None, None)
    disparity = {r.race: (r.baseline_fpr, r.fpr_ratio) for r in fair.fpr_disparity(df, baseline="zz").collect()}
    assert disparity == {"a": (None, None), "b": (None, None)}


def test_raw_group_reports_handle_missing_labels_and_scores(spark):
    rows = [("a", None, 11), ("a", None, 3), ("b", 0, 11), ("b", 0, -1), ("b", 0, None), ("b", 1, 5), (None, 0, 9)]
    df = spark.createDataFrame(rows, "race string, is_violent_recid int, v_decile_score int")
    rates = {r.race: r for r in prof.group_outcome_rate(df).collect()}
    assert set(rates) == {"a", "b"}
    assert (rates["a"]["count"], rates["a"].reoffense_rate, rates["a"].total_reoffended, rates["a"].rank) == (0, None, 0, 2)
    assert rates["b"].reoffense_rate == 0.25 and rates["b"].rank == 1
    fpr = {r.race: r for r in prof.incumbent_fpr(df).collect()}
    assert (fpr["a"].n_negative, fpr["a"].fpr) == (0, 0.0)
    assert (fpr["b"].n_negative, fpr["b"].fpr) == (3, 0.333)


def test_equalized_odds_gap_ties_go_to_smallest_name(spark):
    rows = [(g, y, p) for g in ("b", "a", None) for y, p in ((0, 1), (0, 0), (1, 1), (1, 0))]
    df = spark.createDataFrame(rows, "race string, is_violent_recid int, prediction int")
    gap = fair.equalized_odds_gap(df, min_n=1).first()
    assert gap.n_groups == 3 and gap.fpr_gap == 0.0
    assert (gap.fpr_max_group, gap.fpr_min_group, gap.fnr_max_group, gap.fnr_min_group) == ("a", "a", "a", "a")
