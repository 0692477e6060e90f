"""Modeling jobs: split, scaling, class weights, training, evaluation and explanations.

All rows stay on the executors.  Only fitted parameters (nine scaler rows,
nine coefficients, per-label weights) and the trained MLlib models reach
the driver.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.functions import round_half_even, safe_rate
from auditlake.operators import features as feat
from auditlake.operators import fairness as fair
from auditlake.operators import linear as lin
from auditlake.operators import metrics as met
from auditlake.operators import split as spl
from auditlake.operators import training as tr
from auditlake.operators.newton import fit_together
from auditlake.plans import common
from auditlake.plans.common import fixed_model, gold, log, report
from auditlake.sources.requests import validated_requests
from auditlake.sources.tables import read_table
from auditlake.storage import fresh_run_dir, materialize, shared_root

MODEL = C.DEFAULT_MODEL_ID


# ---------------------------------------------------------------- preparation

def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows (all gold columns) with their ``split``."""
    return spl.stratified_split(feat.model_rows(gold(spark, data_dir)))


def stored_split(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The split model rows written once under ``root`` for a run that reads them many times."""
    return materialize(split_rows(spark, data_dir), f"{root}/split_rows")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    g = gold(spark, data_dir)
    report("excluded_for_null_features", feat.excluded_feature_rows(g))
    return feat.assemble_features(g)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("id", "is_violent_recid", "race", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spl.split_summary(split_rows(spark, data_dir))


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def _test(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "test")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return spl.scaler_fit(_train(split_rows(spark, data_dir)))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return spl.balanced_weights(_train(split_rows(spark, data_dir)))


def weighted_train(rows: DataFrame) -> DataFrame:
    """Training rows with their label's balanced weight.

    """
    train = _train(rows)
    return spl.with_label_value(train, spl.balanced_weights(train), "weight")


# ---------------------------------------------------------- fixed-model explanations

def _fixed_wide(spark: SparkSession, data_dir: str, model_id: str, which: str) -> tuple:
    model = fixed_model(spark, data_dir, model_id)
    rows = split_rows(spark, data_dir)
    means = lin.background_means(_train(rows), model)
    target = _test(rows) if which == "test" else rows
    return model, lin.with_contributions(target, model, means)


def linear_attributions(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    """Per test row and feature: additive log-odds contribution against the training background."""
    model, wide = _fixed_wide(spark, data_dir, model_id, "test")
    return lin.contributions_long(wide, model)


def global_importance(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    """Features ranked by mean absolute contribution over the explained test rows."""
    long = linear_attributions(spark, data_dir, model_id)
    agg = long.groupBy("feature", "position").agg(
        F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
        F.avg("contribution").alias("mean_contribution"))
    w = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("position"))
    return agg.select("feature", "mean_abs_contribution", "mean_contribution",
                      F.row_number().over(w).cast("int").alias("rank"))


def attribution_waterfall(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    model, wide = _fixed_wide(spark, data_dir, model_id, "test")
    return lin.waterfall(wide, model)


def reason_codes(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    """For every model row, the three features pushing its risk up the most."""
    model, wide = _fixed_wide(spark, data_dir, model_id, "all")
    return wide.select("id", lin.margin(model).alias("margin"), *lin.top_positive_reasons(wide, model))


# ------------------------------------------------------------------- training

def _evaluate(scored: DataFrame, score_col: str) -> dict:
    """Exact AUC and label-1 F1 over scored rows (two small aggregates)."""
    auc = met.exact_auc(scored, score_col, C.LABEL).first()
    counts = met.confusion_counts(scored, C.LABEL, "prediction").select(
        "n", *met.f1_columns()).first()
    return {"n": counts["n"], "roc_auc": auc["roc_auc"], "f1": counts["f1"],
            "precision": counts["precision"], "recall": counts["recall"]}


def _logistic(spark: SparkSession, rows: DataFrame, runs: tr.RunLog, run_id: str | None = None,
              work: str | None = None) -> tuple:
    """Fit the balanced logistic model and log it; ``work`` is the folder for tables of the fit."""
    train = weighted_train(rows)
    scaler = materialize(spl.scaler_fit(train), f"{work or runs.root}/scaler")
    model = tr.fit_logistic(train, scaler)
    linear = tr.logistic_as_linear(model, scaler)
    test_scored = lin.score(_test(rows), linear)
    metrics = _evaluate(test_scored, "margin")
    params = {"model": "logistic", "class_weight": "balanced", "C": 1.0, "max_iter": 1000,
              "seed": C.SPLIT_SEED, "features": ",".join(C.FEATURES)}
    run_id = runs.log("logistic", params, {"roc_auc": metrics["roc_auc"], "f1": metrics["f1"]}, model,
                      run_id, linear, _train(rows))
    return run_id, model, linear, metrics


def training_run_id(spark: SparkSession, data_dir: str) -> str:
    """The id under which the logistic model of these screenings is saved.

    It names the settings and the contents of the silver columns, wherever the table
    lies and in whatever order its rows are.  One scan finds it; nothing is cleaned or split.
    """
    row = F.xxhash64(*C.SILVER_COLUMNS)
    found = common.screenings(spark, data_dir).agg(
        F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()
    settings = (found, C.FEATURES, C.SPLIT_SEED, C.TEST_FRACTION, "balanced", 1.0)
    return "logistic-" + hashlib.sha256(repr(settings).encode()).hexdigest()[:24]


def saved_logistic(spark: SparkSession, data_dir: str, run_id: str | None = None,
                   root: str | None = None) -> tuple[tr.RunLog, str]:
    """The run log and the id of a saved logistic run.

    With a ``run_id`` that run must exist.  Without one, it is the run that trained on the
    folder's screenings, which is trained now if it isn't saved yet.  Runs last: they are kept
    under the shared folder, or under ``root``.
    """
    runs = tr.RunLog(spark, root or f"{shared_root(spark)}/model_store")
    if run_id is not None:
        if not runs.has(run_id):
            raise ValueError(f"there is no run {run_id!r} under {runs.root}")
        return runs, run_id
    run_id = training_run_id(spark, data_dir)
    if not runs.has(run_id):
        work = root or fresh_run_dir(spark, "training")
        _logistic(spark, stored_split(spark, data_dir, work), runs, run_id, work)
    return runs, run_id


def train_logistic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fit the balanced L2 logistic regression and report its coefficients on the standardized scale."""
    runs = tr.RunLog(spark, root or fresh_run_dir(spark, "train_logistic"))
    _, _, linear, _ = _logistic(spark, stored_split(spark, data_dir, runs.root), runs)
    return tr.coefficient_table(spark, linear)


def _fit_trees(rows: DataFrame, kind: str, **kw) -> tuple:
    """Fit a forest or boosted trees on the training split; returns (model, logged parameters)."""
    if kind == "random_forest":
        model = tr.fit_random_forest(weighted_train(rows), **kw)
        params = {"model": kind, "n_estimators": kw.get("num_trees", 200),
                  "max_depth": kw.get("max_depth", 10), "class_weight": "balanced",
                  "max_features": "sqrt", "min_samples_leaf": 5, "seed": C.SPLIT_SEED}
    else:
        model = tr.fit_gradient_boosting(_train(rows), **kw)
        params = {"model": kind, "n_estimators": kw.get("rounds", 200), "learning_rate": 0.1,
                  "max_depth": kw.get("max_depth", 4), "min_samples_leaf": 100,
                  "seed": C.SPLIT_SEED}
    return model, params


def _log_trees(rows: DataFrame, runs: tr.RunLog, kind: str, model: PipelineModel, params: dict) -> dict:
    """Score the test split once, then save the model and log its one run with settings and metrics."""
    scored = materialize(tr.positive_probability(model, _test(rows)), f"{runs.root}/scored/{kind}")
    metrics = _evaluate(scored, "probability_1")
    params = params | {"features": ",".join(C.FEATURES)}
    run_id = runs.log(kind, params, {"roc_auc": metrics["roc_auc"], "f1": metrics["f1"]}, model)
    return {"run_id": run_id, "model": runs.load_model(run_id), "scored": scored, **metrics}


def _trees(spark: SparkSession, rows: DataFrame, runs: tr.RunLog, kind: str, **kw) -> dict:
    """Fit, save, reload and evaluate a forest or boosted trees."""
    model, params = _fit_trees(rows, kind, **kw)
    return _log_trees(rows, runs, kind, model, params)


def _tree_result(spark: SparkSession, rows: DataFrame, kind: str, res: dict) -> DataFrame:
    n_train = _train(rows).count()
    return spark.createDataFrame(
        [(kind, n_train, res["n"], res["roc_auc"], res["f1"])],
        "model string, n_train bigint, n_test bigint, roc_auc double, f1 double")


def train_random_forest(spark: SparkSession, data_dir: str, root: str | None = None,
                        num_trees: int = 200) -> DataFrame:
    """Balanced random forest (200 trees, depth 10) on unscaled features, held-out AUC and F1."""
    runs = tr.RunLog(spark, root or fresh_run_dir(spark, "train_random_forest"))
    rows = stored_split(spark, data_dir, runs.root)
    res = _trees(spark, rows, runs, "random_forest", num_trees=num_trees)
    return _tree_result(spark, rows, "random_forest", res)


def train_gradient_boosting(spark: SparkSession, data_dir: str, root: str | None = None,
                            rounds: int = 200) -> DataFrame:
    """Unweighted boosted trees (200 rounds, depth 4, step 0.1) on unscaled features, held-out AUC and F1."""
    runs = tr.RunLog(spark, root or fresh_run_dir(spark, "train_gradient_boosting"))
    rows = stored_split(spark, data_dir, runs.root)
    res = _trees(spark, rows, runs, "gradient_boosting", rounds=rounds)
    return _tree_result(spark, rows, "gradient_boosting", res)


def train_and_compare_models(spark: SparkSession, data_dir: str, root: str | None = None,
                             num_trees: int = 200, rounds: int = 200) -> DataFrame:
    """Split gold, train the three models, log runs, save models, report, audit and name the chosen model.

    The logistic model is the chosen one by fixed policy: it is the model
    whose predictions can be explained feature by feature.  Its test-split
    fairness audit and every model's classification report are written
    beside the runs.
    """
    root = root or fresh_run_dir(spark, "train_and_compare_models")
    runs = tr.RunLog(spark, root)
    rows = stored_split(spark, data_dir, root)
    _, _, linear, lr_metrics = _logistic(spark, rows, runs)
    lr_scored = lin.score(_test(rows), linear)
    forest = _trees(spark, rows, runs, "random_forest", num_trees=num_trees)
    boost = _trees(spark, rows, runs, "gradient_boosting", rounds=rounds)
    for name, scored in (("logistic", lr_scored), ("random_forest", forest["scored"]),
                         ("gradient_boosting", boost["scored"])):
        counts = met.confusion_counts(scored, C.LABEL, "prediction")
        met.classification_report(counts).write.mode("overwrite").parquet(
            f"{root}/reports/classification_report/model={name}")
    fair.fairness_report(lr_scored).write.mode("overwrite").parquet(f"{root}/reports/fairness_audit")
    results = [("logistic", lr_metrics), ("random_forest", forest), ("gradient_boosting", boost)]
    out = spark.createDataFrame(
        [(name, m["n"], m["roc_auc"], m["f1"], name == "logistic") for name, m in results],
        "model string, n_test bigint, roc_auc double, f1 double, chosen boolean")
    return out


#: How the run log names each kind of model.
RUN_NAMES = {"logistic": ("logistic_regression_v1", "LogisticRegression"),
             "random_forest": ("random_forest_v1", "RandomForest"),
             "gradient_boosting": ("gradient_boosting_v1", "GradientBoosting")}


def run_log_audit(spark: SparkSession, data_dir: str, root: str | None = None,
                  num_trees: int = 200, rounds: int = 200) -> DataFrame:
    """Train, log and save the three models, then measure each one again as found by its run id.

    The test rows lie beside the runs, so that a later job can repeat the measurement
    with ``audited_runs``.
    """
    root = root or fresh_run_dir(spark, "run_log_audit")
    train_and_compare_models(spark, data_dir, root, num_trees, rounds)
    return audited_runs(spark, root)


def audited_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every logged run under ``root``, with its metrics as logged and as its saved model gives them now."""
    runs = tr.RunLog(spark, root)
    test = _test(spark.read.parquet(f"{root}/split_rows"))
    again = []
    for run in runs.runs().select("run_id", "run_name").collect():  # one row per trained model
        if run["run_name"] == "logistic":
            metrics = _evaluate(lin.score(test, runs.load_linear(run["run_id"])[0]), "margin")
        else:
            scored = tr.positive_probability(runs.load_model(run["run_id"]), test)
            metrics = _evaluate(materialize(scored, f"{root}/rescored/{run['run_id']}"), "probability_1")
        again.append((run["run_id"], *RUN_NAMES[run["run_name"]], metrics["roc_auc"], metrics["f1"]))
    names = "run_id string, name string, model_type string, reloaded_roc_auc double, reloaded_f1_score double"
    return runs.runs().join(spark.createDataFrame(again, names), "run_id").select(
        "run_id", F.col("name").alias("run_name"), "model_type", "params",
        F.split(F.col("params")["features"], ",").alias("features"), F.col("metrics")["roc_auc"].alias("roc_auc"),
        F.col("metrics")["f1"].alias("f1_score"), "reloaded_roc_auc", "reloaded_f1_score")


# ------------------------------------------------------------ trained-model use

def trained_model_fairness_audit(spark: SparkSession, data_dir: str, root: str | None = None,
                                 run_id: str | None = None) -> DataFrame:
    """Per-group error rates of the trained logistic model on the test split, ranked by FPR.

    The audit the modeling job writes beside its runs, as a result of its own:
    the saved model was fitted on the training split and is judged on held-out rows.
    """
    runs, run_id = saved_logistic(spark, data_dir, run_id, root)
    linear, _ = runs.load_linear(run_id)
    rows = split_rows(spark, data_dir)
    return fair.fairness_report(lin.score(_test(rows), linear)).select("race", "n", "fpr", "fnr", "rank")


#: Kinds of information that a model can do without, for finding out what drives a disparity.
FEATURE_SETS = {
    "none": (),
    "age": ("age",),
    "priors": ("priors_count14", "prior_crime_density", "high_prior_count"),
    "juvenile": ("juv_fel_count", "juv_misd_count", "is_juvenile_offender"),
    "charge": ("charge_severity_score",),
    "sex": ("sex_binary",),
}


def disparity_drivers(spark: SparkSession, data_dir: str, group: str = "Amber",
                      baseline: str = C.DEFAULT_BASELINE_GROUP, root: str | None = None) -> DataFrame:
    """Refit the logistic model without each kind of information: accuracy and false positives by group."""
    root = root or fresh_run_dir(spark, "disparity_drivers")
    rows = stored_split(spark, data_dir, root)
    scaler = sorted(spl.scaler_fit(_train(rows)).collect(), key=lambda r: r["position"])  # nine rows
    train = weighted_train(rows).select(C.LABEL, "weight", *[
        ((F.col(r["feature"]) - F.lit(r["mean"])) / F.lit(r["scale"])).alias(r["feature"]) for r in scaler])
    fits = fit_together(materialize(train, f"{root}/standardized"), C.FEATURES, FEATURE_SETS, C.LABEL, "weight")

    centers, scales = tuple(r["mean"] for r in scaler), tuple(r["scale"] for r in scaler)
    margins = F.array(*[
        F.struct(F.lit(name).alias("left_out"), lin.margin(lin.LinearModel(
            name, tuple(C.FEATURES), centers, scales, tuple(map(float, w[1:])), float(w[0]))).alias("margin"))
        for name, w in fits.items()])
    scored = materialize(_test(rows).select(C.LABEL, C.GROUP, F.inline(margins)), f"{root}/scored")
    clean = F.col(C.LABEL) == 0
    flagged = F.when(F.col("margin") >= 0, 1.0).otherwise(0.0)
    rates = scored.groupBy("left_out").agg(*[
        F.coalesce(F.avg(F.when(clean & (F.col(C.GROUP) == g), flagged)), F.lit(0.0)).alias(name)
        for name, g in (("group_fpr", group), ("baseline_fpr", baseline))])
    auc = met.exact_auc(scored, "margin", C.LABEL, ["left_out"]).select("left_out", "roc_auc")
    sets = spark.createDataFrame([(name,) for name in FEATURE_SETS], "left_out string")
    return sets.join(auc, "left_out", "left").join(rates, "left_out", "left").fillna(0.0, ["group_fpr", "baseline_fpr"]).select(
        "left_out", "roc_auc", "group_fpr", "baseline_fpr",
        safe_rate(F.col("group_fpr"), F.col("baseline_fpr"), None).alias("fpr_ratio"))


def reason_code_frequency(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    """Per group, how often each feature is the first reason code of a high-risk row.

    Shows whether different groups are flagged for different reasons; share
    is the fraction of the group's flagged rows with that first reason.
    """
    model, wide = _fixed_wide(spark, data_dir, model_id, "all")
    flagged = wide.withColumn("_m", lin.margin(model)).filter(
        F.col("_m") >= lin.threshold_margin(model.threshold))
    firsts = flagged.select(C.GROUP, lin.top_positive_reasons(wide, model, 1)[0])
    counts = firsts.groupBy(C.GROUP, "reason_1").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(C.GROUP))
    return counts.select(C.GROUP, F.col("reason_1").alias("feature"), "n",
                         (F.col("n") / total).alias("share"))


def explain_test_rows(spark: SparkSession, data_dir: str, root: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Explain every test prediction of the saved logistic model feature by feature, in log-odds."""
    runs, run_id = saved_logistic(spark, data_dir, run_id, root)
    linear, means = runs.load_linear(run_id)
    wide = lin.with_contributions(_test(split_rows(spark, data_dir)), linear, means)
    return lin.contributions_long(wide, linear).drop("position")


def score_with_pipeline(model: PipelineModel, valid: DataFrame) -> DataFrame:
    """Service response fields from a saved logistic pipeline (scaler included)."""
    scored = tr.positive_probability(model, valid)
    p = F.col("probability_1")
    return scored.select(
        "request_id", "client_id", round_half_even(p, 4).alias("risk_score"),
        F.when(p >= 0.5, 1).otherwise(0).alias("prediction"),
        F.when(p >= 0.5, F.lit("High Risk")).otherwise(F.lit("Low Risk")).alias("risk_label"))


def score_requests_trained_model(spark: SparkSession, data_dir: str, root: str | None = None,
                                 run_id: str | None = None) -> DataFrame:
    """Load the saved logistic model once by run id, and score valid requests."""
    runs, run_id = saved_logistic(spark, data_dir, run_id, root)
    root = root or fresh_run_dir(spark, "score_requests_trained_model")
    model = runs.load_model(run_id)
    checked = validated_requests(read_table(spark, data_dir, "risk_requests"))
    checked.write.mode("overwrite").parquet(f"{root}/validated_requests")
    stored = spark.read.parquet(f"{root}/validated_requests")
    stored.filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    log.info("scoring requests with logistic run %s", run_id)
    return score_with_pipeline(model, stored.filter(F.col("error").isNull()))


# ------------------------------------------------------------------------------
# Reference SQL for the preparation and fixed-model explanation jobs (DuckDB).

_FEATURE_LIST = ", ".join(f"CAST({f} AS DOUBLE)" for f in C.FEATURES)

ASSEMBLE_FEATURES_SQL = "WITH " + common.MODEL_ROWS_CTE + f"""
SELECT id, is_violent_recid, race, [{_FEATURE_LIST}] AS features FROM model_rows"""

SPLIT_CTE = common.MODEL_ROWS_CTE + """,
hashed AS (SELECT *, md5('42:' || CAST(id AS VARCHAR)) AS h FROM model_rows),
classes AS (SELECT is_violent_recid, count(*) AS n_c FROM hashed GROUP BY 1),
totals AS (SELECT *, sum(n_c) OVER () AS n, CAST(ceil(0.2 * sum(n_c) OVER ()) AS BIGINT) AS t FROM classes),
base AS (SELECT *, (t * n_c) // n AS q0, (t * n_c) % n AS rem FROM totals),
quotas AS (SELECT is_violent_recid, q0 + CASE WHEN row_number() OVER (ORDER BY rem DESC, is_violent_recid)
                  <= t - sum(q0) OVER () THEN 1 ELSE 0 END AS quota FROM base),
ranked AS (SELECT hashed.*, row_number() OVER (PARTITION BY is_violent_recid ORDER BY h, id) AS rk FROM hashed),
split_rows AS (SELECT ranked.*, CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
               FROM ranked JOIN quotas USING (is_violent_recid))"""

STRATIFIED_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT id, is_violent_recid, race, split FROM split_rows"

SPLIT_SUMMARY_SQL = "WITH " + SPLIT_CTE + """
SELECT split, count(*) AS n_rows, count(*) FILTER (WHERE is_violent_recid = 1) AS n_positive,
       round_even(count(*) FILTER (WHERE is_violent_recid = 1) / count(*) * 1000, 0) / 1000 AS positive_rate
FROM split_rows GROUP BY split"""

SCALER_FIT_SQL = "WITH " + SPLIT_CTE + "\n" + " UNION ALL ".join(
    f"SELECT CAST({j + 1} AS INTEGER) AS position, '{f}' AS feature, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS scale "
    f"FROM split_rows WHERE split = 'train'" for j, f in enumerate(C.FEATURES))

BALANCED_WEIGHTS_SQL = "WITH " + SPLIT_CTE + """,
c AS (SELECT is_violent_recid, count(*) AS n_class FROM split_rows WHERE split = 'train' GROUP BY 1)
SELECT is_violent_recid, n_class, CAST(sum(n_class) OVER () AS DOUBLE) / (count(*) OVER () * n_class) AS weight
FROM c"""


def _attributions_sql(rows: str = "split = 'test'") -> str:
    z = {f: f"((CAST({f} AS DOUBLE) - mdl.c_{f}) / mdl.s_{f})" for f in C.FEATURES}
    means = ", ".join(f"avg({z[f]}) AS m_{f}" for f in C.FEATURES)
    base = "mdl.b0 + " + " + ".join(f"mdl.w_{f} * bg.m_{f}" for f in C.FEATURES)
    rows = " UNION ALL ".join(
        f"SELECT id, '{f}' AS feature, CAST({j + 1} AS INTEGER) AS position, CAST({f} AS DOUBLE) AS value, "
        f"mdl.w_{f} * ({z[f]} - bg.m_{f}) AS contribution, {base} AS base_value "
        f"FROM split_rows CROSS JOIN mdl CROSS JOIN bg WHERE {rows}"
        for j, f in enumerate(C.FEATURES))
    return ("WITH " + SPLIT_CTE + ",\n" + common.pivoted_model_cte(C.DEFAULT_MODEL_ID)
            + f",\nbg AS (SELECT {means} FROM split_rows CROSS JOIN mdl WHERE split = 'train')\n" + rows)


LINEAR_ATTRIBUTIONS_SQL = _attributions_sql()

GLOBAL_IMPORTANCE_SQL = "WITH a AS (" + LINEAR_ATTRIBUTIONS_SQL + """),
g AS (SELECT feature, position, avg(abs(contribution)) AS mean_abs_contribution,
             avg(contribution) AS mean_contribution FROM a GROUP BY feature, position)
SELECT feature, mean_abs_contribution, mean_contribution,
       CAST(row_number() OVER (ORDER BY mean_abs_contribution DESC, position) AS INTEGER) AS rank FROM g"""

ATTRIBUTION_WATERFALL_SQL = "WITH a AS (" + LINEAR_ATTRIBUTIONS_SQL + """),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, position) AS step FROM a)
SELECT id, CAST(step AS INTEGER) AS step, feature, value, contribution,
       base_value + sum(contribution) OVER (PARTITION BY id ORDER BY step
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM o"""

REASON_CODES_SQL = "WITH " + common.MODEL_ROWS_CTE + ",\na AS (" + _attributions_sql("TRUE") + "),\n" + \
    common.pivoted_model_cte(C.DEFAULT_MODEL_ID) + """,
m AS (SELECT r.id, """ + common.linear_margin_sql("mdl") + """ AS margin FROM model_rows r CROSS JOIN mdl),
up AS (SELECT id, feature, row_number() OVER (PARTITION BY id ORDER BY contribution DESC, position) AS k
       FROM a WHERE contribution > 0)
SELECT m.id, m.margin,
  max(CASE WHEN k = 1 THEN feature END) AS reason_1,
  max(CASE WHEN k = 2 THEN feature END) AS reason_2,
  max(CASE WHEN k = 3 THEN feature END) AS reason_3
FROM m LEFT JOIN up ON up.id = m.id GROUP BY m.id, m.margin"""
