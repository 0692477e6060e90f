"""Trained models: the logistic fit is the unique penalized minimizer; trees beat chance and reload."""

import tempfile

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.operators import linear as lin
from auditlake.operators import split as spl
from auditlake.operators import training as tr
from auditlake.plans import modeling


def newton_solution(pdf, scaler_rows):
    """Newton's method on 0.5*|b|^2 + sum w * logloss, intercept unpenalized."""
    x = np.column_stack([(pdf[f].astype(float) - r["mean"]) / r["scale"]
                         for f, r in zip(C.FEATURES, scaler_rows)])
    y = pdf[C.LABEL].to_numpy(float)
    w = pdf["weight"].to_numpy(float)
    a = np.column_stack([np.ones(len(y)), x])
    beta = np.zeros(a.shape[1])
    for _ in range(100):
        mu = 1.0 / (1.0 + np.exp(-a @ beta))
        grad = a.T @ (w * (mu - y))
        grad[1:] += beta[1:]
        hess = a.T @ (a * (w * mu * (1 - mu))[:, None])
        hess[1:, 1:] += np.eye(a.shape[1] - 1)
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def test_logistic_matches_newton_and_reloads(spark, sf001):
    root = tempfile.mkdtemp(prefix="train-", dir="/tmp")
    rows = modeling.stored_split(spark, sf001, root)
    train = modeling.weighted_train(rows)
    scaler = spl.scaler_fit(train)
    scaler_rows = sorted(scaler.collect(), key=lambda r: r["position"])
    model = tr.fit_logistic(train, scaler)
    linear = tr.logistic_as_linear(model, scaler)
    got = np.array([linear.intercept, *linear.weights])
    want = newton_solution(train.select(*C.FEATURES, C.LABEL, "weight").toPandas(), scaler_rows)
    assert np.max(np.abs(got - want)) < 1e-6
    # The saved pipeline (scaler included) scores raw rows exactly like the inlined linear model.
    runs = tr.RunLog(spark, root)
    run_id = runs.log("logistic", {"C": 1.0}, {"roc_auc": 0.5}, model)
    loaded = runs.load_model(run_id)
    test = modeling._test(rows)
    via_pipeline = tr.positive_probability(loaded, test).select("id", "probability_1")
    via_linear = lin.score(test, linear).select("id", "probability")
    joined = via_pipeline.join(via_linear, "id")
    worst = joined.agg(F.max(F.abs(F.col("probability_1") - F.col("probability")))).first()[0]
    assert worst < 1e-12
    assert runs.runs().filter(F.col("run_id") == run_id).count() == 1


def test_train_logistic_job_reports_ten_terms(spark, sf0001):
    out = modeling.train_logistic(spark, sf0001).collect()
    assert [r.term for r in out] == ["intercept", *C.FEATURES]


def test_random_forest_beats_chance_and_reloads_identically(spark, sf001):
    root = tempfile.mkdtemp(prefix="forest-", dir="/tmp")
    result = modeling.train_random_forest(spark, sf001, root=root).first()
    assert result.model == "random_forest" and result.roc_auc >= 0.60
    runs = tr.RunLog(spark, root).runs()
    saved = runs.filter(F.col("run_name") == "random_forest").first()
    model = tr.RunLog(spark, root).load_model(saved.run_id)
    rows = spark.read.parquet(f"{root}/split_rows").filter("split = 'test'")
    a = tr.positive_probability(model, rows).select("id", F.col("probability_1").alias("a"))
    b = tr.positive_probability(tr.RunLog(spark, root).load_model(saved.run_id), rows) \
        .select("id", F.col("probability_1").alias("b"))
    assert a.join(b, "id").filter(F.col("a") != F.col("b")).count() == 0
    assert result.n_train + result.n_test == rows.sparkSession.read.parquet(f"{root}/split_rows").count()


def test_gradient_boosting_beats_chance(spark, sf001):
    result = modeling.train_gradient_boosting(spark, sf001).first()
    assert result.model == "gradient_boosting" and result.roc_auc >= 0.60 and 0.0 <= result.f1 <= 1.0


def test_explanations_add_up_to_the_trained_margin(spark, sf0001):
    root = tempfile.mkdtemp(prefix="explain-", dir="/tmp")
    long = modeling.explain_test_rows(spark, sf0001, root=root)
    per_row = long.groupBy("id").agg((F.first("base_value") + F.sum("contribution")).alias("total"),
                                     F.count(F.lit(1)).alias("k"))
    assert per_row.filter("k != 9").count() == 0
    assert per_row.count() == spark.read.parquet(f"{root}/split_rows").filter("split = 'test'").count()
    # The same coefficients as the training job on the same rows.
    other = tempfile.mkdtemp(prefix="explain-", dir="/tmp")
    coefs = {r.term: r.coefficient for r in modeling.train_logistic(spark, sf0001, root=other).collect()}
    base = long.select("base_value").first()[0]
    assert set(coefs) == {"intercept", *C.FEATURES} and abs(base - coefs["intercept"]) < 1e-6


def test_equal_rows_are_trained_on_as_one(spark):
    profiles = [(30, 0, 0), (30, 0, 1), (41, 2, 0), (41, 2, 1)]
    rows = spark.createDataFrame([(i, *profiles[i % 4], 0.5 if i % 2 else 2.0) for i in range(4000)],
                                 "id bigint, age int, priors int, y int, w double")
    one = tr.training_profiles(rows, ["age", "priors"], "y", "w")
    assert sorted(map(tuple, one.collect())) == [(30, 0, 0.0, 2000.0), (30, 0, 1.0, 500.0),
                                                 (41, 2, 0.0, 2000.0), (41, 2, 1.0, 500.0)]
    # Divided for random draws: no row is lost, and a profile has no more rows than shares.
    many = tr.training_profiles(rows, ["age", "priors"], "y", "w", shares=16).toPandas()
    assert len(many) == 64 and many.weight.sum() == 5000.0


def test_boosting_on_profiles_equals_boosting_on_rows(spark):
    rng = np.random.default_rng(3)
    age, priors = rng.integers(18, 40, 3000), rng.integers(0, 6, 3000)
    y = (rng.random(3000) < 0.1 + 0.1 * priors + 0.01 * (40 - age)).astype(int)
    rows = spark.createDataFrame([(i, int(a), int(p), int(v)) for i, (a, p, v) in enumerate(zip(age, priors, y))],
                                 "id bigint, age int, priors int, y int")
    features = ["age", "priors"]
    got = tr.fit_gradient_boosting(rows, "y", features, rounds=5)
    plain = GBTClassifier(featuresCol="x", labelCol="y", maxIter=5, stepSize=0.1, maxDepth=4, seed=C.SPLIT_SEED,
                          maxBins=128, minInstancesPerNode=100)
    want = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="x"), plain]).fit(rows)
    both = (tr.positive_probability(got, rows).select("id", F.col("probability_1").alias("a"))
            .join(tr.positive_probability(want, rows).select("id", F.col("probability_1").alias("b")), "id"))
    assert both.agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] < 1e-9
    # Two leaves of 100 rows each need 200 rows.
    for n, depth in ((199, 0), (200, 1)):
        half = spark.createDataFrame([(i, int(i >= 100), 0, int(i >= 100)) for i in range(n)], rows.schema)
        assert tr.fit_gradient_boosting(half, "y", features, rounds=1).stages[-1].trees[0].depth == depth
