"""Side outputs of the jobs: quarantines, audit rows, run logs, saved models and reports."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.functions import round_half_even
from auditlake.operators import linear as lin
from auditlake.operators import training as tr
from auditlake.plans import medallion, modeling, serving
from auditlake.storage import LayerStore


def test_bronze_ingest_writes_layer_quarantine_and_audit(spark, sf001):
    root = tempfile.mkdtemp(prefix="bronze-", dir="/tmp")
    out = medallion.bronze_ingest(spark, sf001, root=root)
    store = LayerStore(spark, root)
    audit = store.load_history().collect()
    assert [(r.layer, r.version, r.n_rows) for r in audit] == [("bronze", 0, out.count())]
    quarantined = spark.read.parquet(f"{root}/quarantine/extract_lines")
    assert quarantined.columns == ["file_name", "line_no", "reason", "line"]
    lines = spark.read.parquet(f"{sf001}/screening_extracts.parquet")
    assert out.count() + quarantined.count() + lines.filter("line_no = 1").count() == lines.count()


def test_batch_scoring_quarantines_rejected_requests(spark, sf001):
    root = tempfile.mkdtemp(prefix="score-", dir="/tmp")
    scored = serving.score_request_batch(spark, sf001, root=root)
    validated = spark.read.parquet(f"{root}/validated")
    rejected = spark.read.parquet(f"{root}/quarantine")
    assert rejected.filter("error is null").count() == 0
    assert scored.count() + rejected.count() == validated.count()
    assert scored.join(rejected, "request_id").count() == 0


def test_trained_model_scoring_uses_the_saved_pipeline(spark, sf001):
    root = tempfile.mkdtemp(prefix="trained-", dir="/tmp")
    got = modeling.score_requests_trained_model(spark, sf001, root=root)
    runs = tr.RunLog(spark, root)
    assert runs.runs().filter(F.col("run_name") == "logistic").count() == 1
    # The same answer from the inlined linear form of the logged coefficients and scaler.
    scaler = spark.read.parquet(f"{root}/scaler")
    model = runs.load_model(runs.runs().first().run_id)
    linear = tr.logistic_as_linear(model, scaler)
    valid = spark.read.parquet(f"{root}/validated_requests").filter("error is null")
    want = lin.score(valid, linear).select(
        "request_id", round_half_even(F.col("probability"), 4).alias("want_score"),
        F.col("prediction").alias("want_prediction"))
    joined = got.join(want, "request_id")
    assert joined.count() == got.count() == valid.count()
    assert joined.filter((F.col("risk_score") != F.col("want_score"))
                         | (F.col("prediction") != F.col("want_prediction"))).count() == 0
    labels = {r.risk_label for r in got.select("risk_label").distinct().collect()}
    assert labels <= {"High Risk", "Low Risk"}
    assert spark.read.parquet(f"{root}/quarantine").filter("error is null").count() == 0


def test_modeling_job_logs_saves_reports_and_chooses_logistic(spark, sf0001):
    root = tempfile.mkdtemp(prefix="models-", dir="/tmp")
    out = {r.model: r for r in modeling.train_and_compare_models(spark, sf0001, root=root).collect()}
    assert set(out) == {"logistic", "random_forest", "gradient_boosting"}
    assert [m for m, r in out.items() if r.chosen] == ["logistic"]
    assert len({r.n_test for r in out.values()}) == 1
    runs = tr.RunLog(spark, root).runs()
    logged = {r.run_name: r for r in runs.collect()}
    assert {"logistic", "random_forest", "gradient_boosting"} <= set(logged)
    assert all("roc_auc" in logged[n].metrics for n in ("logistic", "random_forest",
                                                          "gradient_boosting"))
    assert np.isclose(logged["logistic"].metrics["roc_auc"], out["logistic"].roc_auc)
    reports = spark.read.parquet(f"{root}/reports/classification_report")
    assert reports.select("model").distinct().count() == 3 and reports.count() == 15
    audit = spark.read.parquet(f"{root}/reports/fairness_audit")
    assert audit.agg(F.sum("n")).first()[0] == out["logistic"].n_test
    for name in ("random_forest", "gradient_boosting"):
        tr.RunLog(spark, root).load_model(logged[name].run_id)
    with pytest.raises(ValueError):
        tr.RunLog(spark, root).load_model("no-such-run")
    assert C.LABEL in spark.read.parquet(f"{root}/split_rows").columns
