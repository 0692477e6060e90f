"""Error-rate audits across groups: confusion counts, rates, disparities and sweeps.

Every audit is one grouped aggregate over the scored rows (map-side
combined, so a group holding a third of all rows is reduced before the
shuffle) followed by arithmetic on the small per-group table.  Sweeps over
thresholds first reduce rows to counts per (group, score band), then expand
the small table, instead of copying every row once per threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.functions import round_half_even, safe_rate, sigmoid
from auditlake.operators.metrics import confusion_counts, with_range


def rate_columns(prefix: str = "", digits: int | None = None) -> list[Column]:
    """``fpr = fp / (fp + tn)`` and ``fnr = fn / (fn + tp)``, 0.0 on a zero denominator."""
    fp, tn, fn, tp = (F.col(prefix + c) for c in ("fp", "tn", "fn", "tp"))
    rates = [safe_rate(fp, fp + tn), safe_rate(fn, fn + tp)]
    if digits is not None:
        rates = [round_half_even(r, digits) for r in rates]
    return [rates[0].alias(prefix + "fpr"), rates[1].alias(prefix + "fnr")]


def rank_desc(metric: str, key: str) -> Column:
    """1-based rank by ``metric`` descending, ties by ``key`` ascending with NULL last.

    Used on per-group tables (one row per group), so an unpartitioned window is cheap.
    """
    w = Window.orderBy(F.col(metric).desc_nulls_last(), F.col(key).asc_nulls_last())
    return F.row_number().over(w).cast("int")


def fairness_report(scored: DataFrame, label: str = C.LABEL, prediction: str = "prediction",
                    group: str = C.GROUP, digits: int = 3) -> DataFrame:
    """Per group: n, tn, fp, fn, tp, rounded fpr and fnr, and rank by fpr (NULL group included)."""
    counts = confusion_counts(scored, label, prediction, [group])
    rated = counts.select(group, "n", "tn", "fp", "fn", "tp", *rate_columns(digits=digits))
    return rated.withColumn("rank", rank_desc("fpr", group))


def fpr_disparity(scored: DataFrame, baseline: str = C.DEFAULT_BASELINE_GROUP,
                  label: str = C.LABEL, prediction: str = "prediction",
                  group: str = C.GROUP) -> DataFrame:
    """Each group's unrounded FPR over the baseline group's (NULL when that is 0 or absent)."""
    counts = confusion_counts(scored, label, prediction, [group])
    rates = counts.select(group, safe_rate(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"))
    base = rates.agg(F.max(F.when(F.col(group) == baseline, F.col("fpr"))).alias("baseline_fpr"))
    ratio = F.when(F.col("baseline_fpr") != 0, F.col("fpr") / F.col("baseline_fpr"))
    return (rates.crossJoin(F.broadcast(base))
            .select(group, "fpr", "baseline_fpr", ratio.alias("fpr_ratio")))


def side_by_side(scored: DataFrame, predictions: dict[str, str], label: str = C.LABEL,
                 group: str = C.GROUP, digits: int = 3) -> DataFrame:
    """Rounded FPR and FNR of several prediction columns per group, in one aggregate."""
    y = F.col(label)
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, col in predictions.items():
        p = F.col(col)
        aggs += [F.count_if((y == 0) & (p == 0)).alias(f"{name}_tn"),
                 F.count_if((y == 0) & (p == 1)).alias(f"{name}_fp"),
                 F.count_if((y == 1) & (p == 0)).alias(f"{name}_fn"),
                 F.count_if((y == 1) & (p == 1)).alias(f"{name}_tp")]
    counts = scored.groupBy(group).agg(*aggs)
    cols = [group, "n"]
    for name in predictions:
        cols += rate_columns(prefix=f"{name}_", digits=digits)
    return counts.select(*cols)


def ppv_by_group(scored: DataFrame, label: str = C.LABEL, prediction: str = "prediction",
                 group: str = C.GROUP) -> DataFrame:
    """Precision of the high-risk flag and base rate per group."""
    counts = confusion_counts(scored, label, prediction, [group])
    flagged = F.col("fp") + F.col("tp")
    return counts.select(
        group, "n", flagged.cast("bigint").alias("n_flagged"),
        safe_rate(F.col("tp"), flagged, empty=None).alias("ppv"),
        safe_rate(F.col("fn") + F.col("tp"), F.col("n")).alias("base_rate"))


def disparate_impact(scored: DataFrame, prediction: str = "prediction",
                     group: str = C.GROUP) -> DataFrame:
    """Selection rate per group and its ratio to the highest group's rate."""
    rates = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(prediction) == 1).alias("_flagged"))
    rates = rates.select(group, "n", safe_rate(F.col("_flagged"), F.col("n")).alias("selection_rate"))
    top = rates.agg(F.max("selection_rate").alias("_top"))
    ratio = F.when(F.col("_top") != 0, F.col("selection_rate") / F.col("_top"))
    return (rates.crossJoin(F.broadcast(top))
            .select(group, "n", "selection_rate", ratio.alias("impact_ratio")))


def wilson_fpr(scored: DataFrame, label: str = C.LABEL, prediction: str = "prediction",
               group: str = C.GROUP, z: float = 1.959963984540054) -> DataFrame:
    """FPR per group with its Wilson score interval (NULL for a group with no negatives)."""
    counts = confusion_counts(scored, label, prediction, [group])
    m = (F.col("fp") + F.col("tn")).cast("double")
    f = F.col("fp").cast("double") / m
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / m
    centre = (f + z2 / (F.lit(2.0) * m)) / denom
    half = F.lit(z) * F.sqrt(f * (F.lit(1.0) - f) / m + z2 / (F.lit(4.0) * m * m)) / denom
    has = m > 0
    return counts.select(
        group, (F.col("fp") + F.col("tn")).cast("bigint").alias("n_negative"), "fp",
        F.when(has, f).alias("fpr"), F.when(has, centre - half).alias("lower"),
        F.when(has, centre + half).alias("upper"))


def equalized_odds_gap(scored: DataFrame, min_n: int = 30, label: str = C.LABEL,
                       prediction: str = "prediction", group: str = C.GROUP) -> DataFrame:
    """Spread of FPR and FNR across groups with at least ``min_n`` rows, and the groups at the ends.

    Ties at an extreme go to the smallest group text, NULL group last.
    """
    counts = confusion_counts(scored, label, prediction, [group]).filter(F.col("n") >= min_n)
    rates = counts.select(group, *rate_columns())
    g = F.col(group)

    def pick(metric: Column) -> Column:
        return F.min(F.struct(metric.alias("m"), g.isNull().alias("gnull"), g.alias("g")))["g"]

    return rates.agg(
        F.count(F.lit(1)).alias("n_groups"),
        (F.max("fpr") - F.min("fpr")).alias("fpr_gap"),
        (F.max("fnr") - F.min("fnr")).alias("fnr_gap"),
        pick(-F.col("fpr")).alias("fpr_max_group"),
        pick(F.col("fpr")).alias("fpr_min_group"),
        pick(-F.col("fnr")).alias("fnr_max_group"),
        pick(F.col("fnr")).alias("fnr_min_group"),
    )


def sweep(counts_by_band: DataFrame, group_cols: Sequence[str], cutoffs: Sequence,
          band: str, cut_name: str, cut_values: Sequence | None = None) -> DataFrame:
    """Error and selection rates at each cut-off from counts per (group, band).

    A row in band ``b`` is flagged at cut-off ``k`` when ``b >= k``.  The
    input is already reduced to one row per group and band, so expanding it
    by the cut-offs is cheap.
    """
    values = list(cut_values) if cut_values is not None else list(cutoffs)
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(v).alias("v"))
                      for k, v in zip(cutoffs, values)])
    expanded = counts_by_band.select(*group_cols, band, "_pos", "_neg", F.explode(pairs).alias("_cut"))
    on = F.col(band) >= F.col("_cut.k")
    agg = expanded.groupBy(*group_cols, F.col("_cut.v").alias(cut_name)).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("n"),
        F.sum(F.when(on, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~on, F.col("_neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~on, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(on, F.col("_pos")).otherwise(0)).alias("tp"),
    )
    flagged = F.col("fp") + F.col("tp")
    return agg.select(*group_cols, cut_name, F.col("n").cast("bigint").alias("n"), *rate_columns(),
                      safe_rate(flagged, F.col("n")).alias("selection_rate"))


def band_counts(df: DataFrame, band: Column, label: str = C.LABEL,
                group_cols: Sequence[str] = (C.GROUP,)) -> DataFrame:
    """Positive and negative counts per (group, band)."""
    y = F.col(label)
    return df.groupBy(*group_cols, band.alias("_band")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))


def threshold_sweep(scored: DataFrame, thresholds: Sequence[float] | None = None,
                    label: str = C.LABEL, group: str = C.GROUP) -> DataFrame:
    """Per group and probability threshold: n, fpr, fnr, selection rate (flag when margin >= logit(t))."""
    ts = list(thresholds) if thresholds is not None else [k / 20 for k in range(1, 20)]
    cuts = [math.log(t / (1.0 - t)) for t in ts]
    band = sum((F.when(F.col("margin") >= F.lit(c), 1).otherwise(0) for c in cuts), F.lit(0))
    counts = band_counts(scored, band, label, [group])
    return sweep(counts, [group], list(range(1, len(ts) + 1)), "_band", "threshold", ts) \
        .select(group, "threshold", "n", "fpr", "fnr", "selection_rate")


def cutoff_sweep(silver: DataFrame, cutoffs: Sequence[int] = tuple(range(1, 11)),
                 score: str = C.INCUMBENT_SCORE, label: str = C.LABEL,
                 group: str = C.GROUP) -> DataFrame:
    """Per group and incumbent cut-off ``c``: n, fpr, fnr, selection rate (flag when score >= c)."""
    counts = band_counts(silver, F.col(score), label, [group])
    return sweep(counts, [group], list(cutoffs), "_band", "cutoff") \
        .select(group, F.col("cutoff").cast("int").alias("cutoff"), "n", "fpr", "fnr",
                "selection_rate")


def calibration_by_group(scored: DataFrame, n_bins: int = 10, label: str = C.LABEL,
                         group: str = C.GROUP) -> DataFrame:
    """Mean predicted probability and observed rate per group and probability decile.

    Bin edges are compared on the margin (``logit(k / n_bins)``) so rounding of
    the probability cannot move a row across an edge.
    """
    edges = [math.log(k / (n_bins - k)) for k in range(1, n_bins)]
    bin_ = sum((F.when(F.col("margin") >= F.lit(e), 1).otherwise(0) for e in edges), F.lit(0))
    return scored.groupBy(group, bin_.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("observed_rate"))


def outcome_rate_by_score(silver: DataFrame, score: str = C.INCUMBENT_SCORE,
                          label: str = C.LABEL, group: str = C.GROUP) -> DataFrame:
    """Observed positive rate per group and score value."""
    agg = silver.groupBy(group, score).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("n_positive"))
    return agg.select(group, score, "n", "n_positive",
                      safe_rate(F.col("n_positive"), F.col("n")).alias("observed_rate"))


def equal_fpr_cutoffs(scored: DataFrame, target_fpr: float, group: str = C.GROUP, label: str = C.LABEL,
                      tie: float = 1e-9, n_ranges: int = 256) -> DataFrame:
    """Per group, the lowest cut-off on ``margin`` whose false-positive rate stays within ``target_fpr``.

    Rows are first counted per group and margin.  The label-0 rows at or above a margin are a
    running sum, split by score range as in ``exact_auc``, so that no task sorts a whole group.  The
    highest margin that would exceed the target decides: all rows above it are flagged, but for
    those within ``tie`` of it, which count as equal.  ``cutoff`` is a probability, NULL if no
    row can be flagged.  Rates are 0.0 on a zero denominator.
    """
    y = F.col(label)
    counts = scored.groupBy(F.col(group).alias("_g"), "margin").agg(
        F.count("*").alias("n"), F.count_if(y == 0).alias("neg"), F.count_if(y == 1).alias("pos"))
    ranged = with_range(counts, "margin", n_ranges, 10000)
    per_range = ranged.groupBy("_g", "_r").agg(F.sum("neg").alias("_n"))
    above = Window.partitionBy("_g").orderBy(F.desc("_r")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_g")
    offsets = per_range.select(
        F.col("_g").alias("_og"), F.col("_r").alias("_or"), F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"),
        F.sum("_n").over(whole).alias("_negatives"))
    placed = ranged.join(offsets, F.col("_g").eqNullSafe(F.col("_og")) & (F.col("_r") == F.col("_or")))
    inside = Window.partitionBy("_g", "_r").orderBy(F.desc("margin"))
    rate = safe_rate(F.col("_above") + F.sum("neg").over(inside), F.col("_negatives"))
    too_low = (placed.select("_g", "margin", rate.alias("_rate"))
               .groupBy(F.col("_g").alias("_tg")).agg(F.max(F.when(F.col("_rate") > target_fpr, F.col("margin"))).alias("_stop")))
    decided = counts.join(too_low, F.col("_g").eqNullSafe(F.col("_tg")))
    flagged = F.col("_stop").isNull() | (F.col("margin") > F.col("_stop") + tie)
    return decided.groupBy(F.col("_g").alias(group)).agg(
        F.sum("n").alias("n"), F.lit(float(target_fpr)).alias("target_fpr"),
        sigmoid(F.min(F.when(flagged, F.col("margin")))).alias("cutoff"),
        safe_rate(F.sum(F.when(flagged, F.col("neg")).otherwise(0)), F.sum("neg")).alias("fpr"),
        safe_rate(F.sum(F.when(flagged, 0).otherwise(F.col("pos"))), F.sum("pos")).alias("fnr"))
