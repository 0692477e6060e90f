"""Profiling and data-quality reports over raw or cleaned tables.

Each report is one pass: a single aggregate whose one-row result is turned
into long form with ``inline``, or one grouped aggregate.  Reports never
collect rows; the per-column loops below only build expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake import config as C
from auditlake.functions import round_half_even, safe_rate, trim_ws
from auditlake.operators.features import score_to_flag
from auditlake.operators.fairness import rank_desc


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name, Spark type name and the table's row count."""
    schema_rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    cols = df.sparkSession.createDataFrame(schema_rows, "position int, column_name string, data_type string")
    n = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return cols.crossJoin(F.broadcast(n)).select("position", "column_name", "data_type", "n_rows")


def class_distribution(df: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Rows per non-NULL label value."""
    return (df.filter(F.col(label).isNotNull())
            .groupBy(label).agg(F.count(F.lit(1)).alias("n")))


def positive_rate(df: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Positives as a percentage of all rows (NULL labels count in the denominator)."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_positive"))
    pct = F.when(F.col("n_rows") > 0, F.lit(100.0) * F.col("n_positive") / F.col("n_rows"))
    return agg.select("n_rows", "n_positive", pct.alias("positive_pct"))


def is_missing(field: T.StructField, tokens: Sequence[str] = ("", "N/A")) -> Column:
    """NULL, or for text a value that is empty or a missing-value token after trimming."""
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return c.isNull() | trim_ws(c).isin(*tokens)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_profile(df: DataFrame, digits: int = 2) -> DataFrame:
    """Missing count and percentage per column with any missing value, most missing first."""
    fields = df.schema.fields
    agg = df.agg(F.count(F.lit(1)).alias("_n"),
                 *[F.count_if(is_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    items = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                               F.col(f"_m{i}").alias("missing_count")) for i, f in enumerate(fields)])
    long = agg.select("_n", F.inline(items)).filter(F.col("missing_count") > 0)
    pct = round_half_even(F.lit(100.0) * F.col("missing_count") / F.col("_n"), digits)
    w = Window.orderBy(F.col("missing_count").desc(), F.col("position").asc())
    return long.select("column_name", "missing_count", pct.alias("missing_pct"),
                       F.row_number().over(w).cast("int").alias("rank"))


def null_counts(stages: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """NULL count of each column at each stage (empty text is not NULL)."""
    parts = []
    for stage, df in stages.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
        items = F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"),
                                   F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(columns)])
        parts.append(agg.select(F.inline(items)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_range(df: DataFrame, column: str = C.INCUMBENT_SCORE) -> DataFrame:
    return df.agg(F.min(column).alias("min_score"), F.max(column).alias("max_score"))


def group_outcome_rate(df: DataFrame, label: str = C.LABEL, group: str = C.GROUP) -> DataFrame:
    """Per non-NULL group: labelled rows, positive rate (3 dp) and positives, highest rate first."""
    agg = (df.filter(F.col(group).isNotNull()).groupBy(group)
           .agg(F.count(label).alias("count"), F.avg(F.col(label).cast("double")).alias("_rate"),
                F.coalesce(F.sum(label), F.lit(0)).cast("bigint").alias("total_reoffended")))
    rated = agg.select(group, "count", round_half_even(F.col("_rate"), 3).alias("reoffense_rate"),
                       "total_reoffended")
    return rated.withColumn("rank", rank_desc("reoffense_rate", group))


def incumbent_fpr(df: DataFrame, score: str = C.INCUMBENT_SCORE, label: str = C.LABEL,
                  group: str = C.GROUP) -> DataFrame:
    """Per non-NULL group: share of label-0 rows the incumbent score flags (3 dp), ranked."""
    neg = F.col(label) == 0
    agg = (df.filter(F.col(group).isNotNull()).groupBy(group)
           .agg(F.count_if(neg).alias("n_negative"),
                F.count_if(neg & (score_to_flag(F.col(score)) == 1)).alias("_flagged")))
    rated = agg.select(group, "n_negative",
                       round_half_even(safe_rate(F.col("_flagged"), F.col("n_negative")), 3).alias("fpr"))
    return rated.withColumn("rank", rank_desc("fpr", group))


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width bin counts per column between its min and max, empty bins included.

    Bin ``k`` covers ``[lower, upper)``; the last bin also holds the maximum.
    A constant column is widened by 0.5 each side.  The bin index is
    ``floor((x - lo) * bins / (hi - lo))``, exact for whole-number columns.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x"))
                      for c in columns])
    long = df.select(F.inline(pairs)).filter(F.col("x").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("x").alias("_lo0"), F.max("x").alias("_hi0"))
    ranges = ranges.select(
        F.col("column_name").alias("_col"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"))
    # One row per column: a broadcast of a table bounded by the number of columns.
    located = long.join(F.broadcast(ranges), F.col("column_name") == F.col("_col"))
    idx = F.floor((F.col("x") - F.col("_lo")) * F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))
    bin_ = F.least(idx + 1, F.lit(bins)).cast("int")
    counts = located.groupBy("column_name", bin_.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("_col", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("_bin"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    full = grid.join(counts, (F.col("_col") == F.col("column_name")) & (F.col("_bin") == F.col("bin")),
                     "left")
    return full.select(
        F.col("_col").alias("column_name"), F.col("_bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("_bin") - 1) * width).alias("lower"),
        F.when(F.col("_bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("_bin") * width)
        .alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, one aggregate.

    ``regr_*`` aggregates skip rows where either value is NULL; a constant
    column (zero sum of squares) or fewer than two rows gives NULL.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(b).cast("double"), F.col(a).cast("double")
            aggs += [F.regr_count(y, x).alias(f"_n_{i}_{j}"), F.regr_sxy(y, x).alias(f"_sxy_{i}_{j}"),
                     F.regr_sxx(y, x).alias(f"_sxx_{i}_{j}"), F.regr_syy(y, x).alias(f"_syy_{i}_{j}")]
    one = df.agg(*aggs)
    items = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            n = F.col(f"_n_{lo}_{hi}")
            sxx, syy, sxy = F.col(f"_sxx_{lo}_{hi}"), F.col(f"_syy_{lo}_{hi}"), F.col(f"_sxy_{lo}_{hi}")
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            value = F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy)
            items.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                  F.coalesce(n, F.lit(0)).cast("bigint").alias("n_pairs"),
                                  F.when(defined, value).alias("corr")))
    return one.select(F.inline(F.array(*items)))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample stddev (NULL below 2 values), min and max of each column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_a{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    items = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("count"), F.col(f"_a{i}").alias("mean"),
        F.when(F.col(f"_c{i}") >= 2, F.col(f"_s{i}")).alias("stddev"),
        F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max")) for i, c in enumerate(columns)])
    return one.select(F.inline(items))


def row_loss_report(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows in, rows kept, rows dropped and the dropped percentage (1 dp)."""
    b = bronze.agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"))
    dropped = F.col("bronze_rows") - F.col("silver_rows")
    pct = F.when(F.col("bronze_rows") > 0,
                 round_half_even(F.lit(100.0) * dropped / F.col("bronze_rows"), 1))
    return b.crossJoin(s).select("bronze_rows", "silver_rows", dropped.alias("dropped"),
                                 pct.alias("dropped_pct"))


def duplicate_id_conflicts(df: DataFrame, key: str = C.ID) -> DataFrame:
    """Ids with at least two distinct rows: row counts and the columns whose values differ.

    Exact copies are first collapsed by a group-by over every column (map-side
    combined, so a heavily copied row costs little), then one aggregate per
    id compares min and max and NULL presence of each column.
    """
    others = [c for c in df.columns if c != key]
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")]
    for i, c in enumerate(others):
        col = F.col(c)
        differs = ((F.max(col) != F.min(col))
                   | ((F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"_d{i}"))
    per_id = distinct_rows.groupBy(key).agg(*aggs).filter(F.col("n_distinct") >= 2)
    names = F.array_compact(F.array(*[F.when(F.col(f"_d{i}"), F.lit(c)) for i, c in enumerate(others)]))
    return per_id.select(key, F.col("n_rows").cast("bigint").alias("n_rows"),
                         F.col("n_distinct").cast("bigint").alias("n_distinct"), names.alias("columns"))


def expected_age_category(age: Column) -> Column:
    return (F.when(age < 25, F.lit("under_25")).when(age <= 45, F.lit("25_to_45"))
            .when(age > 45, F.lit("over_45")))


def age_category_mismatch(df: DataFrame) -> DataFrame:
    """Rows per (stored, expected) age category pair that disagree (NULL compares as a value)."""
    expected = expected_age_category(F.col("age"))
    return (df.select("age_cat", expected.alias("expected_cat"))
            .filter(~F.col("age_cat").eqNullSafe(F.col("expected_cat")))
            .groupBy("age_cat", "expected_cat").agg(F.count(F.lit(1)).alias("n")))


def expected_score_text(score: Column) -> Column:
    return (F.when(score.between(1, 4), F.lit("Low")).when(score.between(5, 7), F.lit("Medium"))
            .when(score.between(8, 10), F.lit("High")).otherwise(F.lit("N/A")))


def score_text_mismatch(df: DataFrame, score: str = C.INCUMBENT_SCORE,
                        text: str = "v_score_text") -> DataFrame:
    """Rows per (score, stored text, expected text) where the label disagrees with the score."""
    expected = expected_score_text(F.col(score))
    return (df.select(score, text, expected.alias("expected_text"))
            .filter(~F.col(text).eqNullSafe(F.col("expected_text")))
            .groupBy(score, text, "expected_text").agg(F.count(F.lit(1)).alias("n")))


def density_formula_gap(gold: DataFrame, group: str = C.GROUP, tolerance: float = 1e-12) -> DataFrame:
    """Per group: rows whose capped prior density differs from the uncapped (screen) formula."""
    from auditlake.operators.features import clamped_rate
    rows = gold.filter(F.col("age").isNotNull() & F.col("priors_count14").isNotNull())
    diff = F.abs(F.col("prior_crime_density") - clamped_rate(F.col("priors_count14"), F.col("age"), cap=None))
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(diff > tolerance).alias("n_differ"),
        F.coalesce(F.max(diff), F.lit(0.0)).alias("max_abs_diff"))


def preview_rows(df: DataFrame, key: str = C.ID, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key``: a deterministic preview (the limit is the point)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
