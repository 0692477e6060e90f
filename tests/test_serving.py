"""Serving and monitoring jobs against plain-Python computations of their definitions."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from auditlake import config as C
from auditlake.operators import linear as lin
from auditlake.plans import audits, modeling, serving
from tests.helpers import assert_same_rows


def fixed_model(spark, folder):
    return lin.load_linear_model(spark.read.parquet(f"{folder}/risk_models.parquet"))


def valid_requests(spark, folder):
    return serving._valid(spark, folder).toPandas()


def test_assess_profiles_matches_python(spark, sf001):
    model = fixed_model(spark, sf001)
    forms = pd.read_parquet(f"{sf001}/risk_forms.parquet")
    want = []
    for r in forms.itertuples():
        err = None
        for name, lo, hi in (("age", 18, 70), ("priors_count14", 0, 50), ("juv_fel_count", 0, 20),
                             ("juv_misd_count", 0, 20)):
            v = getattr(r, name)
            if err is None and (pd.isna(v) or not lo <= v <= hi):
                err = name
        if err is None and r.charge_degree not in ("Felony", "Misdemeanor"):
            err = "charge_degree"
        if err is None and r.sex not in ("Male", "Female"):
            err = "sex"
        if err:
            want.append((r.form_id, err, None, None, None, None, None))
            continue
        x = {"age": r.age, "priors_count14": r.priors_count14, "juv_fel_count": r.juv_fel_count,
             "juv_misd_count": r.juv_misd_count,
             "is_juvenile_offender": int(r.juv_fel_count + r.juv_misd_count > 0),
             "prior_crime_density": r.priors_count14 / max(min(r.age - 18, 14), 1),
             "high_prior_count": int(r.priors_count14 > 3),
             "charge_severity_score": 2 if r.charge_degree == "Felony" else 1,
             "sex_binary": int(r.sex == "Male")}
        terms = [w * ((x[f] - c) / s) for f, c, s, w in model.terms()]
        margin = model.intercept + sum(terms)
        p = 1 / (1 + math.exp(-margin))
        top = max(range(9), key=lambda j: (abs(terms[j]), -j))
        want.append((r.form_id, None, p, int(p >= 0.5), "HIGH" if p >= 0.5 else "LOW",
                     model.features[top], terms[top]))
    assert_same_rows(serving.assess_profiles(spark, sf001).collect(), want)


def test_feature_consistency_matches_python(spark, sf001):
    v = valid_requests(spark, sf001)
    juv = (v.juv_fel_count + v.juv_misd_count > 0).astype(int)
    high = (v.priors_count14 > 3).astype(int)
    dens = v.priors_count14 / np.maximum(np.minimum(v.age - 18, 14), 1)
    bad_d = np.where(dens == 0, v.prior_crime_density.abs() > 1e-12,
                     (v.prior_crime_density - dens).abs() > 1e-9 * dens.abs())
    v = v.assign(bj=v.is_juvenile_offender != juv, bh=v.high_prior_count != high, bd=bad_d)
    v = v.assign(any=v.bj | v.bh | v.bd)
    g = v.groupby(v.client_id.astype("Int64"), dropna=False).agg(
        n=("bj", "size"), bj=("bj", "sum"), bh=("bh", "sum"), bd=("bd", "sum"), a=("any", "sum"))
    want = [(None if pd.isna(k) else int(k), *map(int, row)) for k, row in zip(g.index, g.values)]
    assert_same_rows(serving.request_feature_consistency(spark, sf001).collect(), want)


def test_drift_psi_matches_numpy(spark, sf001):
    ref = modeling.assemble_features(spark, sf001).toPandas()
    refx = np.array(ref.features.tolist())
    cur = valid_requests(spark, sf001)
    want = []
    for j, f in enumerate(C.FEATURES):
        r, c = refx[:, j], cur[f].to_numpy(float)
        lo, hi = r.min(), r.max()

        def bins(x):
            if lo == hi:
                return np.ones(len(x), int)
            return np.clip(np.floor((x - lo) * 10 / (hi - lo)) + 1, 1, 10).astype(int)

        rs = np.bincount(bins(r), minlength=11)[1:] / len(r)
        cs = np.bincount(bins(c), minlength=11)[1:] / len(c)
        rs, cs = np.where(rs == 0, 1e-4, rs), np.where(cs == 0, 1e-4, cs)
        want.append((f, len(r), len(c), float(np.sum((cs - rs) * np.log(cs / rs)))))
    assert_same_rows(serving.request_drift_psi(spark, sf001).collect(), want)


def test_score_quantiles_are_within_the_rank_bound(spark, sf001):
    got = serving.approx_score_quantiles(spark, sf001).toPandas()
    model = fixed_model(spark, sf001)
    v = valid_requests(spark, sf001)
    margin = model.intercept + sum(w * ((v[f] - c) / s) for f, c, s, w in model.terms())
    v = v.assign(p=1 / (1 + np.exp(-margin)), client=v.client_id.astype("Int64"))
    for row in got.itertuples():
        ps = np.sort(v[v.client.isna()].p if pd.isna(row.client_id) else v[v.client == row.client_id].p)
        assert row.n == len(ps)
        for q, val in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = np.searchsorted(ps, val - 1e-12, side="left") + 1
            hi = np.searchsorted(ps, val + 1e-12, side="right")
            target = math.ceil(q * len(ps))
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * len(ps)


def test_distinct_profiles_within_five_percent(spark, sf001):
    got = {r.client_id: r for r in serving.approx_distinct_profiles(spark, sf001).collect()}
    v = valid_requests(spark, sf001)
    for key, g in v.groupby(v.client_id.astype("Int64"), dropna=False):
        k = None if pd.isna(key) else int(key)
        exact = len(g[C.FEATURES].drop_duplicates())
        assert got[k].n_valid == len(g)
        assert abs(got[k].distinct_profiles - exact) <= 0.05 * exact


def test_approx_auc_is_close_to_exact(spark, sf001):
    exact = audits.roc_auc(spark, sf001).first().roc_auc
    approx = audits.approx_roc_auc(spark, sf001).first()
    assert abs(approx.roc_auc - exact) <= 0.005 and approx.n_pos + approx.n_neg > 0


def test_response_json_parses_to_the_scored_fields(spark, sf001):
    scored = {r.request_id: r for r in serving.score_request_batch(spark, sf001).collect()}
    for r in serving.score_response_json(spark, sf001).collect():
        body = json.loads(r.response)
        s = scored[r.request_id]
        assert set(body) == {"risk_score", "prediction", "risk_label"}
        assert (body["risk_score"], body["prediction"], body["risk_label"]) == (s.risk_score, s.prediction, s.risk_label)


def test_compare_candidates_matches_pair_counting(spark, sf001):
    got = {r.candidate: r for r in audits.compare_fixed_vs_incumbent(spark, sf001).collect()}
    scored = audits.fixed_model_scores(spark, sf001).toPandas()
    y = scored.is_violent_recid.to_numpy()
    s = scored.margin.to_numpy()
    pos, neg = np.sort(s[y == 1]), np.sort(s[y == 0])
    wins = np.searchsorted(neg, pos, side="left").sum() + 0.5 * (
        np.searchsorted(neg, pos, side="right") - np.searchsorted(neg, pos, side="left")).sum()
    assert got["fixed_lr_a"].roc_auc == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)
    assert sorted(r.rank for r in got.values()) == [1, 2, 3]
    assert set(got) == {"fixed_lr_a", "fixed_lr_b", "incumbent"}


def test_equalized_odds_gap_matches_pandas(spark, sf001):
    counts = audits.group_confusion(spark, sf001).toPandas()
    counts = counts[counts.n >= 30]
    fpr = counts.fp / (counts.fp + counts.tn)
    fnr = counts.fn / (counts.fn + counts.tp)
    r = audits.equalized_odds_gap(spark, sf001).first()
    assert r.n_groups == len(counts)
    assert r.fpr_gap == pytest.approx(fpr.max() - fpr.min()) and r.fnr_gap == pytest.approx(fnr.max() - fnr.min())
    assert r.fpr_max_group == counts.race[fpr.idxmax()] and r.fnr_min_group == counts.race[fnr.idxmin()]


def test_waterfall_and_reason_codes(spark, sf001):
    steps = modeling.attribution_waterfall(spark, sf001).toPandas()
    margins = audits.fixed_model_scores(spark, sf001).toPandas().set_index("id").margin
    last = steps[steps.step == 9].set_index("id").running_total
    assert np.allclose(last, margins.loc[last.index], atol=1e-9)
    ordered = steps.sort_values(["id", "step"])
    assert (ordered.groupby("id").contribution.apply(lambda c: (np.diff(np.abs(c.to_numpy())) <= 1e-15).all())).all()
    reasons = modeling.reason_codes(spark, sf001).toPandas().set_index("id")
    attributions = modeling.linear_attributions(spark, sf001).toPandas()
    for key, g in attributions.groupby("id"):
        up = g[g.contribution > 0].sort_values(["contribution", "position"], ascending=[False, True])
        want = list(up.feature[:3]) + [None] * (3 - min(3, len(up)))
        got = [reasons.loc[key, f"reason_{i}"] for i in (1, 2, 3)]
        assert [None if pd.isna(x) else x for x in got] == want
    assert len(reasons) == len(margins)


def test_classification_report_is_consistent_with_f1(spark, sf001):
    rep = {r.row_name: r for r in audits.classification_report(spark, sf001).collect()}
    f1 = audits.f1_score(spark, sf001).first()
    assert rep["class_1"].f1 == pytest.approx(f1.f1) and rep["class_1"].support == f1.tp + f1.fn
    assert rep["class_0"].support == f1.tn + f1.fp
    assert rep["accuracy"].precision == pytest.approx((f1.tp + f1.tn) / (f1.tp + f1.tn + f1.fp + f1.fn))
    assert rep["macro avg"].recall == pytest.approx((rep["class_0"].recall + rep["class_1"].recall) / 2)
