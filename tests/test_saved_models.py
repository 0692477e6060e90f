"""Saved models are found by run id and trained only once; jobs that score and explain with them."""

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.operators import linear as lin
from auditlake.operators import serving as srv
from auditlake.operators import training as tr
from auditlake.plans import modeling, serving
from tests.helpers import assert_same_rows


def test_second_call_trains_nothing(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    runs, run_id = modeling.saved_logistic(spark, sf0001, root=root)

    def no_fit(*_, **__):
        raise AssertionError("trained again")
    monkeypatch.setattr(tr, "fit_logistic", no_fit)
    assert modeling.saved_logistic(spark, sf0001, root=root)[1] == run_id
    assert modeling.saved_logistic(spark, sf0001, run_id, root)[1] == run_id
    assert runs.runs().count() == 1
    with pytest.raises(ValueError, match="no-such-run"):
        modeling.saved_logistic(spark, sf0001, "no-such-run", root)
    with pytest.raises(AssertionError):
        modeling.saved_logistic(spark, sf0001, root=tempfile.mkdtemp(dir="/tmp"))


def test_run_id_follows_the_contents(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/screenings.parquet")
    rows.repartition(7).write.parquet(f"{tmp_path}/same/screenings.parquet")
    rows.withColumn("age", F.col("age") + 1).write.parquet(f"{tmp_path}/other/screenings.parquet")
    run_id = modeling.training_run_id(spark, sf0001)
    assert modeling.training_run_id(spark, f"{tmp_path}/same") == run_id
    assert modeling.training_run_id(spark, f"{tmp_path}/other") != run_id


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    runs, run_id = modeling.saved_logistic(spark, sf0001)
    return runs.load_linear(run_id)


def test_saved_linear_form_scores_like_the_saved_pipeline(spark, sf0001, trained):
    runs, run_id = modeling.saved_logistic(spark, sf0001)
    rows = modeling.split_rows(spark, sf0001)
    both = (tr.positive_probability(runs.load_model(run_id), rows).select("id", "probability_1")
            .join(lin.score(rows, trained[0]).select("id", "probability"), "id"))
    assert both.agg(F.max(F.abs(F.col("probability_1") - F.col("probability")))).first()[0] < 1e-12


def test_model_switch_impact(spark, sf0001, trained):
    got = serving.model_switch_impact(spark, sf0001)
    valid = serving._valid(spark, sf0001)
    old = lin.load_linear_model(spark.read.parquet(f"{sf0001}/risk_models.parquet"))
    p = (lin.score(valid, old).select("request_id", "client_id", F.col("probability").alias("old"))
         .join(lin.score(valid, trained[0]).select("request_id", "probability"), "request_id").toPandas())
    want = []
    for client, g in p.groupby("client_id", dropna=False):
        want.append((None if np.isnan(client) else int(client), len(g), int(((g.old < .5) & (g.probability >= .5)).sum()),
                     int(((g.old >= .5) & (g.probability < .5)).sum()), g.old.mean(), g.probability.mean()))
    assert_same_rows(got.collect(), want)
    with pytest.raises(ValueError):
        serving.model_switch_impact(spark, sf0001, run_id="no-such-run")


def test_assessment_explanations(spark, sf001, sf0001, trained):
    root = tempfile.mkdtemp(prefix="forms-", dir="/tmp")
    rows = serving.assessment_explanations(spark, sf0001, root=root).toPandas()
    forms = serving.assess_profiles(spark, sf0001)
    assert set(rows.form_id) == {r.form_id for r in forms.where("error IS NULL").collect()}
    rejected = spark.read.parquet(f"{root}/quarantine").select("form_id", "error")
    assert_same_rows(rejected.collect(), forms.where("error IS NOT NULL").select("form_id", "error").collect())
    for _, form in rows.groupby("form_id"):
        assert list(form.sort_values("position").feature) == C.FEATURES
        log_odds = form.base_value.iloc[0] + form.contribution.sum()
        p = form.probability.iloc[0]
        assert abs(1 / (1 + np.exp(-log_odds)) - p) < 1e-12
        assert form.risk_label.iloc[0] == ("HIGH" if p >= 0.5 else "LOW")
        assert abs(float(form.risk_percent.iloc[0].rstrip("%")) - 100 * p) <= 0.05 + 1e-9
    # The background is the training rows' mean, so their contributions average to nothing.
    train = lin.with_contributions(modeling._train(modeling.split_rows(spark, sf0001)), *trained)
    assert all(abs(x) < 1e-9 for x in train.agg(*[F.avg(f"_c{j}") for j in range(9)]).first())


def test_score_shift_by_week(spark, sf001):
    got = serving.score_shift_by_week(spark, sf001).toPandas()
    valid = lin.score(serving._valid(spark, sf001), lin.load_linear_model(
        spark.read.parquet(f"{sf001}/risk_models.parquet")))
    assert got.n_requests.sum() == valid.count()
    assert all(d is None or d.weekday() == 0 for d in got.week_start)
    p = valid.select("client_id", "sent_at", "probability").toPandas()
    client = p.client_id.dropna().iloc[0]
    rows = p[(p.client_id == client) & p.sent_at.notna()]
    weeks = rows.sent_at.map(lambda t: (t - dt.timedelta(days=t.weekday())).date())
    want = rows.groupby(weeks).agg(n=("probability", "size"), m=("probability", "mean"),
                                   h=("probability", lambda x: (x >= .5).mean()))
    mine = got[(got.client_id == client) & got.week_start.notna()].drop(columns="client_id")
    assert_same_rows(mine.itertuples(index=False), [(d, int(n), m, h) for d, n, m, h in want.itertuples()])


def test_weeks_begin_on_monday_in_utc(spark):
    moments = ["1969-12-28 23:59:59", "1969-12-29 00:00:00", "2026-01-04 23:59:59", "2026-01-05 00:00:00", None]
    df = spark.createDataFrame([(m,) for m in moments], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert [r[0] and r[0].isoformat() for r in df.select(srv.iso_week_start(F.col("t"))).collect()] == [
        "1969-12-22", "1969-12-29", "2025-12-29", "2026-01-05", None]


def test_logged_metrics_come_back_from_the_saved_models(spark, sf0001):
    rows = modeling.run_log_audit(spark, sf0001, num_trees=8, rounds=4).collect()
    assert sorted(r.run_name for r in rows) == ["gradient_boosting_v1", "logistic_regression_v1", "random_forest_v1"]
    assert len({r.run_id for r in rows}) == 3
    for r in rows:
        assert r.features == C.FEATURES and "max_depth" in r.params or r.params["max_iter"] == "1000"
        assert (r.roc_auc, r.f1_score) == (r.reloaded_roc_auc, r.reloaded_f1_score)
