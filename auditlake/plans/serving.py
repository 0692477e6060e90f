"""Serving jobs: validate and score requests, render responses, assess forms, monitor requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.operators import features as feat
from auditlake.operators import linear as lin
from auditlake.operators import serving as srv
from auditlake.plans.common import fixed_model, gold
from auditlake.plans.modeling import saved_logistic
from auditlake.sources.requests import validated_requests
from auditlake.sources.tables import read_table
from auditlake.storage import fresh_run_dir, materialize

MODEL = C.DEFAULT_MODEL_ID


def validate_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row per request id (first arrival): parsed inputs, or the reason it was rejected.

    The validated requests are written once and read back: every request
    job starts from that table, and a filter on the result then reads
    stored columns instead of being pushed down into (and repeating) the
    JSON parsing.  Rejected requests also go to a quarantine folder.
    """
    return _validated(spark, data_dir, root).drop("sent_at")


def _validated(spark: SparkSession, data_dir: str, root: str | None) -> DataFrame:
    root = root or fresh_run_dir(spark, "validate_requests")
    checked = validated_requests(read_table(spark, data_dir, "risk_requests"), "sent_at")
    stored = materialize(checked, f"{root}/validated")
    stored.filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    return stored


def _valid(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return _validated(spark, data_dir, root).filter(F.col("error").isNull())


def score_request_batch(spark: SparkSession, data_dir: str, model_id: str = MODEL,
                        root: str | None = None) -> DataFrame:
    """Service responses for every valid request; rejected ones go to the quarantine output."""
    return srv.score_requests(_valid(spark, data_dir, root), fixed_model(spark, data_dir, model_id))


def score_response_json(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    scored = srv.score_requests(_valid(spark, data_dir), fixed_model(spark, data_dir, model_id))
    return srv.response_json(scored)


def assess_profiles(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return srv.assess_profiles(read_table(spark, data_dir, "risk_forms"),
                               fixed_model(spark, data_dir, model_id))


def assessment_explanations(spark: SparkSession, data_dir: str, run_id: str | None = None,
                            root: str | None = None) -> DataFrame:
    """Score every valid form with the saved trained model, and explain each score feature by feature.

    Invalid forms go to the quarantine with their first failing field.  ``run_id`` names
    another saved run; ``root`` is the folder of this job's own output.
    """
    runs, run_id = saved_logistic(spark, data_dir, run_id)
    model, means = runs.load_linear(run_id)
    root = root or fresh_run_dir(spark, "assessment_explanations")
    forms = read_table(spark, data_dir, "risk_forms").withColumn("error", srv.profile_error())
    forms.filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(f"{root}/quarantine")
    return srv.explained_profiles(forms.filter(F.col("error").isNull()), model, means)


def model_switch_impact(spark: SparkSession, data_dir: str, model_id: str = MODEL,
                        run_id: str | None = None) -> DataFrame:
    """Per client: which decisions would change if the saved trained model replaced a fixed one."""
    runs, run_id = saved_logistic(spark, data_dir, run_id)
    return srv.switch_impact(_valid(spark, data_dir), fixed_model(spark, data_dir, model_id),
                             runs.load_linear(run_id)[0])


def score_shift_by_week(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    """Per client and ISO week of sending: answered requests, mean risk and high-risk share."""
    scored = lin.score(_valid(spark, data_dir), fixed_model(spark, data_dir, model_id))
    return scored.groupBy("client_id", srv.iso_week_start(F.col("sent_at")).alias("week_start")).agg(
        F.count("*").alias("n_requests"), F.avg("probability").alias("mean_risk"),
        F.avg("prediction").alias("high_share"))


def request_feature_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return srv.feature_consistency(_valid(spark, data_dir))


def request_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each model input between gold model rows and valid requests."""
    reference = feat.model_rows(gold(spark, data_dir))
    return srv.population_stability(reference, _valid(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    scored = lin.score(_valid(spark, data_dir), fixed_model(spark, data_dir, model_id))
    return srv.score_quantiles(scored)


def request_delay_profile(spark: SparkSession, data_dir: str, allowance_hours: float = 2.0) -> DataFrame:
    """Per client: approximate quartiles and 99th percentile of arrival delay, and the late share.

    Delay is received_at - sent_at of each request's first arrival, in
    seconds (negative under clock skew); late means beyond the monitors'
    allowance or no sending time.  Used to tune the lateness allowance and
    watermarks of the stream monitors.
    """
    from auditlake.sources.requests import first_arrivals
    firsts = first_arrivals(read_table(spark, data_dir, "risk_requests"))
    delay = F.col("received_at").cast("double") - F.col("sent_at").cast("double")
    late = F.col("sent_at").isNull() | (delay > allowance_hours * 3600.0)
    q = F.percentile_approx(delay, [0.25, 0.5, 0.75, 0.99], 1000)
    agg = firsts.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(late).alias("n_late"), q.alias("_q"))
    return agg.select("client_id", "n_requests", "n_late",
                      (F.col("n_late") / F.col("n_requests")).alias("late_share"),
                      F.col("_q")[0].alias("delay_p25"), F.col("_q")[1].alias("delay_p50"),
                      F.col("_q")[2].alias("delay_p75"), F.col("_q")[3].alias("delay_p99"))


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return srv.distinct_profiles(_valid(spark, data_dir))
