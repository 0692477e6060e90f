"""Audit jobs: error rates, disparities and ranking quality of the incumbent score and fixed models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.operators import fairness as fair
from auditlake.operators import metrics as met
from auditlake.operators.features import score_to_flag
from auditlake.operators.linear import load_linear_models, margin
from auditlake.plans import common
from auditlake.plans.common import fixed_scores, model_rows, silver
from auditlake.sources.tables import read_table

MODEL = C.DEFAULT_MODEL_ID


def incumbent_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group in silver: how often the incumbent score (>= 5) wrongly flags or misses people."""
    rows = silver(spark, data_dir).withColumn("prediction", score_to_flag(F.col(C.INCUMBENT_SCORE)))
    return fair.fairness_report(rows)


def fixed_model_scores(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return fixed_scores(spark, data_dir, model_id).select(
        "id", "is_violent_recid", "race", "margin", "probability", "prediction")


def group_confusion(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return met.confusion_counts(fixed_scores(spark, data_dir, model_id), C.LABEL, "prediction", [C.GROUP])


def model_fairness_audit(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return fair.fairness_report(fixed_scores(spark, data_dir, model_id)).select(
        "race", "n", "fpr", "fnr", "rank")


def fpr_disparity(spark: SparkSession, data_dir: str, model_id: str = MODEL,
                  baseline: str = C.DEFAULT_BASELINE_GROUP) -> DataFrame:
    return fair.fpr_disparity(fixed_scores(spark, data_dir, model_id), baseline)


def equal_fpr_cutoffs(spark: SparkSession, data_dir: str, model_id: str = MODEL,
                      target_fpr: float | None = None) -> DataFrame:
    """The cut-off that holds each group's false positives to the overall rate, and its missed cases.

    ``target_fpr`` replaces the model's own rate over all rows.
    """
    scored = fixed_scores(spark, data_dir, model_id)
    if target_fpr is None:
        target_fpr = met.confusion_counts(scored, C.LABEL, "prediction").select(fair.rate_columns()[0]).first()[0]
    return fair.equal_fpr_cutoffs(scored, target_fpr)


def roc_auc(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    """Exact ROC AUC of a fixed model over all model rows, ranked on the margin."""
    auc = met.exact_auc(fixed_scores(spark, data_dir, model_id), "margin", C.LABEL)
    return auc.select(F.lit(model_id).alias("model_id"), "n_pos", "n_neg", "roc_auc")


def approx_roc_auc(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    """ROC AUC from equal-count score ranges: two cheap passes, within 0.001 of the exact value."""
    auc = met.approx_auc(fixed_scores(spark, data_dir, model_id), "margin", C.LABEL)
    return auc.select(F.lit(model_id).alias("model_id"), "n_pos", "n_neg", "roc_auc")


def group_auc(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return met.exact_auc(fixed_scores(spark, data_dir, model_id), "margin", C.LABEL, [C.GROUP])


def f1_score(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    counts = met.confusion_counts(fixed_scores(spark, data_dir, model_id), C.LABEL, "prediction")
    return counts.select(F.lit(model_id).alias("model_id"), "tp", "fp", "fn", "tn", *met.f1_columns())


def classification_report(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    counts = met.confusion_counts(fixed_scores(spark, data_dir, model_id), C.LABEL, "prediction")
    return met.classification_report(counts)


def compare_fixed_vs_incumbent(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and F1 of every fixed model and of the incumbent score on the same model rows, ranked.

    All candidates are scored in one projection of each row and turned into
    long form with ``inline``, so the rows are read once however many
    models the table holds.
    """
    models = load_linear_models(read_table(spark, data_dir, "risk_models"))
    rows = model_rows(spark, data_dir)
    cands = []
    for mid, m in models.items():
        s = margin(m)
        p = F.when(F.lit(1.0) / (F.lit(1.0) + F.exp(-s)) >= m.threshold, 1).otherwise(0)
        cands.append(F.struct(F.lit(mid).alias("candidate"), s.alias("score"), p.alias("prediction")))
    inc = F.col(C.INCUMBENT_SCORE)
    cands.append(F.struct(F.lit("incumbent").alias("candidate"), inc.cast("double").alias("score"),
                          score_to_flag(inc).alias("prediction")))
    long = rows.select(C.LABEL, F.inline(F.array(*cands)))
    auc = met.exact_auc(long, "score", C.LABEL, ["candidate"])
    f1 = met.confusion_counts(long, C.LABEL, "prediction", ["candidate"]).select(
        F.col("candidate").alias("_cand"), met.f1_columns()[2])
    both = auc.join(f1, F.col("candidate") == F.col("_cand")).select("candidate", "roc_auc", "f1")
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("f1").desc(), F.col("candidate"))
    return both.withColumn("rank", F.row_number().over(w).cast("int"))


def fairness_incumbent_vs_model(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    scored = fixed_scores(spark, data_dir, model_id).withColumn(
        "incumbent_prediction", score_to_flag(F.col(C.INCUMBENT_SCORE)))
    return fair.side_by_side(scored, {"model": "prediction", "incumbent": "incumbent_prediction"})


def threshold_sweep(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return fair.threshold_sweep(fixed_scores(spark, data_dir, model_id))


def ppv_by_group(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return fair.ppv_by_group(fixed_scores(spark, data_dir, model_id))


def disparate_impact(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return fair.disparate_impact(fixed_scores(spark, data_dir, model_id))


def intersectional_fairness(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    counts = met.confusion_counts(fixed_scores(spark, data_dir, model_id), C.LABEL, "prediction",
                                  [C.GROUP, "sex_binary"])
    return counts.select(C.GROUP, "sex_binary", "n", "fp", "tn", "fn", "tp",
                         *fair.rate_columns(digits=3))


def equalized_odds_gap(spark: SparkSession, data_dir: str, model_id: str = MODEL,
                       min_n: int = 30) -> DataFrame:
    return fair.equalized_odds_gap(fixed_scores(spark, data_dir, model_id), min_n=min_n)


def calibration_by_group(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return fair.calibration_by_group(fixed_scores(spark, data_dir, model_id))


def decile_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fair.outcome_rate_by_score(silver(spark, data_dir))


def fpr_wilson_intervals(spark: SparkSession, data_dir: str, model_id: str = MODEL) -> DataFrame:
    return fair.wilson_fpr(fixed_scores(spark, data_dir, model_id))


def incumbent_cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return fair.cutoff_sweep(silver(spark, data_dir))


# ------------------------------------------------------------------------------
# Reference SQL for the audits (DuckDB).

def _rates_sql(prefix: str = "") -> str:
    return (f"CASE WHEN {prefix}fp + {prefix}tn = 0 THEN 0.0 ELSE {prefix}fp / ({prefix}fp + {prefix}tn) END,"
            f" CASE WHEN {prefix}fn + {prefix}tp = 0 THEN 0.0 ELSE {prefix}fn / ({prefix}fn + {prefix}tp) END")


_COUNTS = """count(*) AS n,
  count(*) FILTER (WHERE is_violent_recid = 0 AND {p} = 0) AS tn,
  count(*) FILTER (WHERE is_violent_recid = 0 AND {p} = 1) AS fp,
  count(*) FILTER (WHERE is_violent_recid = 1 AND {p} = 0) AS fn,
  count(*) FILTER (WHERE is_violent_recid = 1 AND {p} = 1) AS tp"""

_ROUNDED_RATES = """round_even(CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END * 1000, 0) / 1000 AS fpr,
  round_even(CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END * 1000, 0) / 1000 AS fnr"""

INCUMBENT_FAIRNESS_AUDIT_SQL = "WITH " + common.SILVER_CTE + """,
counts AS (SELECT race, """ + _COUNTS.format(p="CASE WHEN v_decile_score >= 5 THEN 1 ELSE 0 END") + """
           FROM silver GROUP BY race),
rates AS (SELECT race, n, tn, fp, fn, tp, """ + _ROUNDED_RATES + """ FROM counts)
SELECT *, CAST(row_number() OVER (ORDER BY fpr DESC, race ASC NULLS LAST) AS INTEGER) AS rank FROM rates"""

FIXED_MODEL_SCORES_SQL = "WITH " + common.fixed_scores_cte() + """
SELECT id, is_violent_recid, race, margin, probability, prediction FROM scored"""

GROUP_CONFUSION_SQL = "WITH " + common.fixed_scores_cte() + """
SELECT race, """ + _COUNTS.format(p="prediction") + " FROM scored GROUP BY race"

MODEL_FAIRNESS_AUDIT_SQL = "WITH " + common.fixed_scores_cte() + """,
counts AS (SELECT race, """ + _COUNTS.format(p="prediction") + """ FROM scored GROUP BY race),
rates AS (SELECT race, n, """ + _ROUNDED_RATES + """ FROM counts)
SELECT *, CAST(row_number() OVER (ORDER BY fpr DESC, race ASC NULLS LAST) AS INTEGER) AS rank FROM rates"""

FPR_DISPARITY_SQL = "WITH " + common.fixed_scores_cte() + """,
counts AS (SELECT race, """ + _COUNTS.format(p="prediction") + """ FROM scored GROUP BY race),
rates AS (SELECT race, CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr FROM counts),
base AS (SELECT max(fpr) FILTER (WHERE race = 'Birch') AS baseline_fpr FROM rates)
SELECT race, fpr, baseline_fpr, CASE WHEN baseline_fpr <> 0 THEN fpr / baseline_fpr END AS fpr_ratio
FROM rates CROSS JOIN base"""

_AUC_BODY = """,
dist AS (SELECT {g} margin AS s, count(*) FILTER (WHERE is_violent_recid = 1) AS pos,
                count(*) FILTER (WHERE is_violent_recid = 0) AS neg
         FROM scored GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {pg} ORDER BY s
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM dist),
res AS (SELECT {g} CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
               sum(pos * (2 * below + neg)) AS twice FROM cum GROUP BY ALL)"""

ROC_AUC_SQL = "WITH " + common.fixed_scores_cte() + _AUC_BODY.format(g="", pg="1") + """
SELECT 'fixed_lr_a' AS model_id, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN twice / (2.0 * n_pos * n_neg) END AS roc_auc FROM res"""

GROUP_AUC_SQL = "WITH " + common.fixed_scores_cte() + _AUC_BODY.format(g="race,", pg="race") + """
SELECT race, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN twice / (2.0 * n_pos * n_neg) END AS roc_auc FROM res"""

F1_SCORE_SQL = "WITH " + common.fixed_scores_cte() + """,
c AS (SELECT """ + _COUNTS.format(p="prediction") + """ FROM scored)
SELECT 'fixed_lr_a' AS model_id, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM c"""

FAIRNESS_INCUMBENT_VS_MODEL_SQL = "WITH " + common.fixed_scores_cte() + """,
c AS (SELECT race, count(*) AS n,
  count(*) FILTER (WHERE is_violent_recid = 0 AND prediction = 0) AS m_tn,
  count(*) FILTER (WHERE is_violent_recid = 0 AND prediction = 1) AS m_fp,
  count(*) FILTER (WHERE is_violent_recid = 1 AND prediction = 0) AS m_fn,
  count(*) FILTER (WHERE is_violent_recid = 1 AND prediction = 1) AS m_tp,
  count(*) FILTER (WHERE is_violent_recid = 0 AND v_decile_score < 5) AS i_tn,
  count(*) FILTER (WHERE is_violent_recid = 0 AND v_decile_score >= 5) AS i_fp,
  count(*) FILTER (WHERE is_violent_recid = 1 AND v_decile_score < 5) AS i_fn,
  count(*) FILTER (WHERE is_violent_recid = 1 AND v_decile_score >= 5) AS i_tp
  FROM scored GROUP BY race)
SELECT race, n,
  round_even(CASE WHEN m_fp + m_tn = 0 THEN 0.0 ELSE m_fp / (m_fp + m_tn) END * 1000, 0) / 1000 AS model_fpr,
  round_even(CASE WHEN m_fn + m_tp = 0 THEN 0.0 ELSE m_fn / (m_fn + m_tp) END * 1000, 0) / 1000 AS model_fnr,
  round_even(CASE WHEN i_fp + i_tn = 0 THEN 0.0 ELSE i_fp / (i_fp + i_tn) END * 1000, 0) / 1000 AS incumbent_fpr,
  round_even(CASE WHEN i_fn + i_tp = 0 THEN 0.0 ELSE i_fn / (i_fn + i_tp) END * 1000, 0) / 1000 AS incumbent_fnr
FROM c"""

THRESHOLD_SWEEP_SQL = "WITH " + common.fixed_scores_cte() + """,
t AS (SELECT k / 20.0 AS threshold, ln((k / 20.0) / (1 - k / 20.0)) AS cut FROM range(1, 20) r(k)),
c AS (SELECT race, threshold, count(*) AS n,
  count(*) FILTER (WHERE is_violent_recid = 0 AND margin >= cut) AS fp,
  count(*) FILTER (WHERE is_violent_recid = 0 AND margin < cut) AS tn,
  count(*) FILTER (WHERE is_violent_recid = 1 AND margin < cut) AS fn,
  count(*) FILTER (WHERE is_violent_recid = 1 AND margin >= cut) AS tp
  FROM scored CROSS JOIN t GROUP BY race, threshold)
SELECT race, threshold, n,
  CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
  CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END AS fnr,
  (fp + tp) / n AS selection_rate FROM c"""

PPV_BY_GROUP_SQL = "WITH " + common.fixed_scores_cte() + """,
c AS (SELECT race, """ + _COUNTS.format(p="prediction") + """ FROM scored GROUP BY race)
SELECT race, n, fp + tp AS n_flagged, CASE WHEN fp + tp > 0 THEN tp / (fp + tp) END AS ppv,
       (fn + tp) / n AS base_rate FROM c"""

DISPARATE_IMPACT_SQL = "WITH " + common.fixed_scores_cte() + """,
c AS (SELECT race, count(*) AS n, count(*) FILTER (WHERE prediction = 1) / count(*) AS selection_rate
      FROM scored GROUP BY race)
SELECT race, n, selection_rate,
  CASE WHEN max(selection_rate) OVER () <> 0 THEN selection_rate / max(selection_rate) OVER () END
    AS impact_ratio FROM c"""

INTERSECTIONAL_FAIRNESS_SQL = "WITH " + common.fixed_scores_cte() + """,
c AS (SELECT race, sex_binary, """ + _COUNTS.format(p="prediction") + """ FROM scored GROUP BY race, sex_binary)
SELECT race, sex_binary, n, fp, tn, fn, tp, """ + _ROUNDED_RATES + " FROM c"

CALIBRATION_BY_GROUP_SQL = "WITH " + common.fixed_scores_cte() + """,
b AS (SELECT *, CAST((SELECT count(*) FROM range(1, 10) r(k) WHERE margin >= ln(k / (10.0 - k))) AS INTEGER)
        AS bin FROM scored)
SELECT race, bin, count(*) AS n, avg(probability) AS mean_probability,
       avg(CASE WHEN is_violent_recid = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM b GROUP BY race, bin"""

DECILE_OUTCOME_RATES_SQL = "WITH " + common.SILVER_CTE + """
SELECT race, v_decile_score, count(*) AS n, count(*) FILTER (WHERE is_violent_recid = 1) AS n_positive,
       count(*) FILTER (WHERE is_violent_recid = 1) / count(*) AS observed_rate
FROM silver GROUP BY race, v_decile_score"""

FPR_WILSON_INTERVALS_SQL = "WITH " + common.fixed_scores_cte() + """,
c AS (SELECT race, """ + _COUNTS.format(p="prediction") + """ FROM scored GROUP BY race),
z AS (SELECT race, fp + tn AS m, fp, CAST(fp AS DOUBLE) / (fp + tn) AS f, 1.959963984540054 AS z FROM c),
w AS (SELECT *, (f + z * z / (2 * m)) / (1 + z * z / m) AS centre,
             z * sqrt(f * (1 - f) / m + z * z / (4 * m * m)) / (1 + z * z / m) AS half FROM z)
SELECT race, m AS n_negative, fp, CASE WHEN m > 0 THEN f END AS fpr,
       CASE WHEN m > 0 THEN centre - half END AS lower, CASE WHEN m > 0 THEN centre + half END AS upper
FROM w"""

INCUMBENT_CUTOFF_SWEEP_SQL = "WITH " + common.SILVER_CTE + """,
c AS (SELECT race, CAST(k AS INTEGER) AS cutoff, count(*) AS n,
  count(*) FILTER (WHERE is_violent_recid = 0 AND v_decile_score >= k) AS fp,
  count(*) FILTER (WHERE is_violent_recid = 0 AND v_decile_score < k) AS tn,
  count(*) FILTER (WHERE is_violent_recid = 1 AND v_decile_score < k) AS fn,
  count(*) FILTER (WHERE is_violent_recid = 1 AND v_decile_score >= k) AS tp
  FROM silver CROSS JOIN range(1, 11) r(k) GROUP BY race, k)
SELECT race, cutoff, n, CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
  CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END AS fnr, (fp + tp) / n AS selection_rate FROM c"""

CLASSIFICATION_REPORT_SQL = "WITH " + common.fixed_scores_cte() + """,
c AS (SELECT """ + _COUNTS.format(p="prediction") + """ FROM scored),
k AS (SELECT *,
  CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
  CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
  CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1c,
  CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS acc FROM c)
SELECT 'class_0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, tn + fp AS support FROM k
UNION ALL SELECT 'class_1', p1, r1, f1c, tp + fn FROM k
UNION ALL SELECT 'accuracy', acc, acc, acc, n FROM k
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1c) / 2, n FROM k
UNION ALL SELECT 'weighted avg', (p0 * (tn + fp) + p1 * (tp + fn)) / n, (r0 * (tn + fp) + r1 * (tp + fn)) / n,
  (f0 * (tn + fp) + f1c * (tp + fn)) / n, n FROM k"""

EQUALIZED_ODDS_GAP_SQL = "WITH " + common.fixed_scores_cte() + """,
c AS (SELECT race, """ + _COUNTS.format(p="prediction") + """ FROM scored GROUP BY race),
r AS (SELECT race, CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END AS fpr,
             CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp) END AS fnr FROM c WHERE n >= 30)
SELECT count(*) AS n_groups, max(fpr) - min(fpr) AS fpr_gap, max(fnr) - min(fnr) AS fnr_gap,
  (SELECT race FROM r ORDER BY fpr DESC, race ASC NULLS LAST LIMIT 1) AS fpr_max_group,
  (SELECT race FROM r ORDER BY fpr ASC, race ASC NULLS LAST LIMIT 1) AS fpr_min_group,
  (SELECT race FROM r ORDER BY fnr DESC, race ASC NULLS LAST LIMIT 1) AS fnr_max_group,
  (SELECT race FROM r ORDER BY fnr ASC, race ASC NULLS LAST LIMIT 1) AS fnr_min_group
FROM r"""

EQUAL_FPR_CUTOFFS_SQL = "WITH " + common.fixed_scores_cte() + """,
target AS (
  SELECT count(*) FILTER (is_violent_recid = 0 AND prediction = 1)::DOUBLE
         / count(*) FILTER (is_violent_recid = 0) AS rate
  FROM scored),
rates AS (
  SELECT s.race, s.margin, s.is_violent_recid AS label,
         coalesce(count(*) FILTER (s.is_violent_recid = 0) OVER (PARTITION BY s.race ORDER BY s.margin DESC)::DOUBLE
                  / nullif(count(*) FILTER (s.is_violent_recid = 0) OVER (PARTITION BY s.race), 0), 0) AS rate
  FROM scored s),
stops AS (
  SELECT r.race, max(r.margin) FILTER (r.rate > t.rate) AS stop FROM rates r CROSS JOIN target t GROUP BY r.race),
flags AS (
  SELECT r.*, s.stop IS NULL OR r.margin > s.stop + 1e-9 AS flagged
  FROM rates r JOIN stops s ON r.race IS NOT DISTINCT FROM s.race)
SELECT race, count(*) AS n, (SELECT rate FROM target) AS target_fpr,
       1 / (1 + exp(-min(margin) FILTER (flagged))) AS cutoff,
       coalesce(count(*) FILTER (flagged AND label = 0)::DOUBLE / nullif(count(*) FILTER (label = 0), 0), 0) AS fpr,
       coalesce(count(*) FILTER (NOT flagged AND label = 1)::DOUBLE / nullif(count(*) FILTER (label = 1), 0), 0) AS fnr
FROM flags GROUP BY race"""
