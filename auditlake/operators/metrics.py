"""Classification metrics computed from counts, distributed end to end.

Nothing here collects rows: confusion counts are one grouped aggregate,
and the exact ROC AUC is a Mann-Whitney count over distinct scores with
the running sum split into score ranges so no single task sees every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions import safe_rate


def confusion_counts(df: DataFrame, label: str, prediction: str,
                     group_cols: Sequence[str] = ()) -> DataFrame:
    """Rows, TN, FP, FN and TP per group (label 1 is the positive class)."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def f1_columns() -> list[Column]:
    """Precision, recall and F1 of label 1 from tp/fp/fn columns; 0.0 on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [safe_rate(tp, tp + fp).alias("precision"),
            safe_rate(tp, tp + fn).alias("recall"),
            safe_rate(2 * tp, 2 * tp + fp + fn).alias("f1")]


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support, accuracy, macro and weighted averages.

    ``counts`` is a one-row confusion table; the report is five rows derived
    from it with column arithmetic.
    """
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "n"))

    def cls(pos_tp, pos_fp, pos_fn):
        return (safe_rate(pos_tp, pos_tp + pos_fp), safe_rate(pos_tp, pos_tp + pos_fn),
                safe_rate(2 * pos_tp, 2 * pos_tp + pos_fp + pos_fn))

    p0, r0, f0 = cls(tn, fn, fp)
    p1, r1, f1 = cls(tp, fp, fn)
    s0, s1 = tn + fp, tp + fn
    acc = safe_rate(tp + tn, n)

    def weighted(a, b):
        return safe_rate(a * s0 + b * s1, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    rows = F.array(
        row("class_0", p0, r0, f0, s0),
        row("class_1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), n),
    )
    return counts.select(F.inline(rows))


def with_range(df: DataFrame, score: str, n_ranges: int, accuracy: int) -> DataFrame:
    """Adds ``_r``, the number of a row's score range; ranges are of about equal size.

    The cut points are approximate quantiles (``percentile_approx`` merges
    per-partition sketches): one row with an array of less than ``n_ranges`` numbers,
    in the same plan as the rows it splits.  Every row gets the array and finds its
    range by binary search.  A score at a cut point belongs to the range above it.
    """
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = df.agg(F.array_sort(F.array_distinct(F.percentile_approx(score, probs, accuracy))).alias("_cuts"))
    placed = df.crossJoin(F.broadcast(cuts)).withColumn("_r", F.lit(0))
    for level in reversed(range(n_ranges.bit_length())):
        further = F.get("_cuts", F.col("_r") + ((1 << level) - 1)) <= F.col(score)
        placed = placed.withColumn("_r", F.col("_r") + F.when(further, 1 << level).otherwise(0))
    return placed.drop("_cuts")


def exact_auc(df: DataFrame, score: str, label: str, group_cols: Sequence[str] = (),
              n_ranges: int = 256, accuracy: int = 10000) -> DataFrame:
    """Exact ROC AUC per group: P(score_pos > score_neg) + 0.5 P(equal).

    Rows are first reduced to one per distinct (group, score) with positive
    and negative counts (map-side combined, so a score held by a third of
    all rows costs one row).  The negatives below each score are a running
    sum; it is split by score range: totals per range give each range's
    offset, and the running sum inside a range only sees that range.
    Ranges come from approximate quantiles in the same plan.  Counts are summed exactly as decimals and
    divided once.
    """
    g = list(group_cols)
    y = F.col(label)
    dist = (df.filter(F.col(score).isNotNull() & y.isin(0, 1))
            .groupBy(*g, F.col(score).cast("double").alias("_s"))
            .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg")))
    ranged = with_range(dist, "_s", n_ranges, accuracy)
    per_range = ranged.groupBy(*g, "_r").agg(F.sum("_neg").alias("_rneg"))
    before = Window.partitionBy(*g).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*[F.col(c).alias(f"_o_{c}") for c in g], F.col("_r").alias("_o_r"),
                               F.coalesce(F.sum("_rneg").over(before), F.lit(0)).alias("_neg_before"))
    cond = F.col("_r") == F.col("_o_r")
    for c in g:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    joined = ranged.join(offsets, cond).select(*g, "_r", "_s", "_pos", "_neg", "_neg_before")
    inside = Window.partitionBy(*g, "_r").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    dec = "decimal(38,0)"
    below = F.col("_neg_before") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))
    paired = joined.select(*g, "_pos", "_neg",
                           (F.lit(2).cast(dec) * F.col("_pos").cast(dec) * below.cast(dec)
                            + F.col("_pos").cast(dec) * F.col("_neg").cast(dec)).alias("_twice"))
    res = paired.groupBy(*g).agg(F.sum("_pos").cast("bigint").alias("n_pos"),
                                 F.sum("_neg").cast("bigint").alias("n_neg"),
                                 F.sum("_twice").alias("_twice"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_twice").cast("double")
                 / (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return res.select(*g, F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).alias("n_neg"), auc.alias("roc_auc"))


def approx_auc(df: DataFrame, score: str, label: str, n_ranges: int = 2000,
               accuracy: int = 10000) -> DataFrame:
    """ROC AUC with scores grouped into ~``n_ranges`` equal-count ranges, pairs in one range counted half.

    Two passes over the rows (a quantile sketch, then per-range counts with a
    binary search per row) and a running sum over at most ``n_ranges`` rows.
    With equal-count ranges the error is at most about
    ``1 / (4 * n_ranges * p * (1 - p))`` for a positive share ``p``, well
    under 0.001 at the default.
    """
    y = F.col(label)
    rows = df.filter(F.col(score).isNotNull() & y.isin(0, 1)).select(
        F.col(score).cast("double").alias("_s"), y.alias("_y"))
    # Cut points to the driver (at most n_ranges numbers), then a binary search per row.
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sorted({c for c in rows.stat.approxQuantile("_s", probs, 1.0 / accuracy) if c is not None})
    # Without any rows there is no cut point, but the ranges need one.
    splits = [float("-inf")] + (cuts or [0.0]) + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_s", outputCol="_r").transform(rows)
    per_range = ranged.groupBy("_r").agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                                         F.count_if(F.col("_y") == 0).alias("_neg"))
    # At most n_ranges rows: a single ordered window over them is cheap.
    before = Window.orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    dec = "decimal(38,0)"
    with_before = per_range.withColumn("_below", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    twice = (F.lit(2).cast(dec) * F.col("_pos").cast(dec) * F.col("_below").cast(dec)
             + F.col("_pos").cast(dec) * F.col("_neg").cast(dec))
    res = with_before.agg(F.sum("_pos").cast("bigint").alias("n_pos"),
                          F.sum("_neg").cast("bigint").alias("n_neg"),
                          F.sum(twice).alias("_twice"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_twice").cast("double")
                 / (F.lit(2.0) * F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
    return res.select(F.coalesce("n_pos", F.lit(0)).alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).alias("n_neg"), auc.alias("roc_auc"))
