"""Model preparation: exact stratified split, training-only scaler and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake import config as C
from auditlake.functions import round_half_even, split_hash


def class_quotas(rows: DataFrame, label: str = C.LABEL,
                 test_fraction: float = C.TEST_FRACTION) -> DataFrame:
    """Test rows per label: ``T = ceil(fraction * n)`` shared by largest remainder.

    Class ``c`` gets ``floor(T * n_c / n)``; the classes with the largest
    remainders (ties: smaller label first) get one more until the quotas sum
    to ``T``.  Remainders are compared as exact integers.  The input of the
    window is one row per label.
    """
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()
    n = F.sum("n_c").over(everything)
    t = F.ceil(n.cast("double") * F.lit(test_fraction)).cast("bigint")
    with_t = counts.select(label, "n_c", n.alias("_n"), t.alias("_t"))
    with_base = with_t.select(
        label, "n_c", "_n", "_t",
        F.expr("(CAST(_t AS DECIMAL(19, 0)) * CAST(n_c AS DECIMAL(18, 0))) div _n").alias("_base"),
        F.expr("(CAST(_t AS DECIMAL(19, 0)) * CAST(n_c AS DECIMAL(18, 0))) % _n").alias("_rem"))
    order = Window.orderBy(F.col("_rem").desc(), F.col(label).asc())
    spare = F.col("_t") - F.sum("_base").over(everything)
    ranked = with_base.withColumn("_extra_rank", F.row_number().over(order)).withColumn("_spare", spare)
    quota = F.col("_base") + F.when(F.col("_extra_rank") <= F.col("_spare"), 1).otherwise(0)
    return ranked.select(label, "n_c", quota.cast("bigint").alias("quota"))


def with_label_value(rows: DataFrame, per_label: DataFrame, value: str, label: str = C.LABEL) -> DataFrame:
    """Add a per-label ``value`` to every row, from a table with one row per label.

    The table becomes one map that every task gets.  A join on the label would
    send all rows of one of its few values to the same task.
    """
    entry = F.struct(F.col(label), F.col(value))
    known = per_label.agg(F.map_from_entries(F.collect_list(entry)).alias("_by_label"))
    return (rows.crossJoin(F.broadcast(known))
            .withColumn(value, F.element_at("_by_label", F.col(label))).drop("_by_label"))


def stratified_split(rows: DataFrame, label: str = C.LABEL, key: str = C.ID,
                     seed: int = C.SPLIT_SEED, test_fraction: float = C.TEST_FRACTION,
                     hex_digits: int = 4) -> DataFrame:
    """Adds ``split`` ('test' or 'train'): within each label, the first quota rows by (md5, key) are test.

    The order is a hash of the key, so the split does not depend on how the
    rows are partitioned.  Ranking every row of a label in one window would
    put a whole class in one task; instead rows are bucketed by the first
    ``hex_digits`` of the hash, bucket sizes give each bucket's offset (a
    table of at most ``16**hex_digits`` rows per label), and rows are ranked
    only within their bucket.  The offset and quota tables are joined
    without hints: adaptive execution broadcasts them when their measured
    size is small and shuffles otherwise.
    """
    h = split_hash(seed, F.col(key))
    hashed = rows.withColumn("_h", h).withColumn(
        "_bucket", F.conv(F.substring("_h", 1, hex_digits), 16, 10).cast("int"))
    sizes = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(label).alias("_o_label"), F.col("_bucket").alias("_o_bucket"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    quotas = class_quotas(rows, label, test_fraction)
    placed = (hashed.join(offsets, (F.col(label) == F.col("_o_label"))
                          & (F.col("_bucket") == F.col("_o_bucket"))))
    placed = with_label_value(placed, quotas, "quota", label)
    inside = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    rank = F.col("_offset") + F.row_number().over(inside)
    split = F.when(rank <= F.col("quota"), F.lit("test")).otherwise(F.lit("train"))
    return placed.withColumn("split", split).drop(
        "_h", "_bucket", "_o_label", "_o_bucket", "_offset", "quota")


def split_summary(split_rows: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Rows, positives and positive rate (3 dp, half to even) per split."""
    agg = split_rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count_if(F.col(label) == 1).alias("n_positive"))
    return agg.select("split", "n_rows", "n_positive",
                      round_half_even(F.col("n_positive") / F.col("n_rows"), 3).alias("positive_rate"))


def scaler_fit(train: DataFrame, features: list[str] = C.FEATURES) -> DataFrame:
    """Mean and population standard deviation (1.0 when 0) of each feature over training rows."""
    aggs = []
    for j, f in enumerate(features):
        aggs += [F.avg(F.col(f).cast("double")).alias(f"_mean{j}"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"_sd{j}")]
    one = train.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(j + 1).alias("position"), F.lit(f).alias("feature"),
                 F.col(f"_mean{j}").alias("mean"),
                 F.when(F.col(f"_sd{j}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd{j}")).alias("scale"))
        for j, f in enumerate(features)])
    return one.select(F.inline(items))


def balanced_weights(train: DataFrame, label: str = C.LABEL) -> DataFrame:
    """Per label present in training: ``n_train / (labels present * n_class)``; weights sum to n_train."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    everything = Window.partitionBy()
    n_train = F.sum("n_class").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.select(label, "n_class",
                         (n_train.cast("double") / (k * F.col("n_class")).cast("double")).alias("weight"))
