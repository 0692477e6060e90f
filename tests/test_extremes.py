"""Extreme numbers, malformed bodies and very large class counts."""

import json

import pytest

from auditlake import config as C
from auditlake.operators import metrics, split
from auditlake.operators.features import any_count_flag, clamped_rate
from auditlake.operators.training import training_layout
from auditlake.sources.requests import validate_requests


def test_extreme_integers_give_rows(spark):
    df = spark.createDataFrame([(2147483647, 1, -2147483640)], "a int, b int, age int")
    row = df.select(any_count_flag(df["a"], df["b"]), clamped_rate(df["a"], df["age"])).first()
    assert row[0] == 1 and row[1] == 2147483647.0


def test_text_after_a_request_object_is_malformed(spark):
    # Made-up request bodies, some deliberately malformed.
    good = json.dumps({f: 1 for f in C.FEATURES})
    bodies = [good, json.dumps(json.loads(good), indent=2) + "\n", good + good, good + " xyz}", good + "}", good + "]}",
              good + "," + good, "[" + good + "]", "", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    errors = [r["error"] for r in validate_requests(df).orderBy("n").collect()]
    assert errors == [None, None] + ["not_object"] * 8


def test_quotas_of_ten_billion_rows(spark, monkeypatch):
    counts = {0: 8_100_000_001, 1: 1_899_999_999}

    class Counted:
        """Stands for a table with these many rows per label."""

        def groupBy(self, label):
            return self

        def agg(self, *_):
            return spark.createDataFrame(list(counts.items()), f"{C.LABEL} int, n_c bigint")

    got = {r[0]: r["quota"] for r in split.class_quotas(Counted(), test_fraction=0.2).collect()}
    assert got == {0: 1_620_000_000, 1: 380_000_000}


def test_no_exchange_on_the_label_alone(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = spark.range(100).selectExpr("id", f"CAST(id % 2 AS INT) AS {C.LABEL}")
        weights = split.balanced_weights(rows)
        plan = split.with_label_value(rows, weights, "weight")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and "BroadcastNestedLoopJoin" in plan


def test_training_layout_ignores_input_partitioning(spark):
    rows = spark.range(1000)
    a, b = (training_layout(rows.repartition(n), "id").rdd.glom().collect() for n in (3, 11))
    assert a == b


@pytest.mark.parametrize("labels", [[], [1]])
def test_approximate_auc_without_both_classes(spark, labels):
    df = spark.createDataFrame([(0.5, y) for y in labels], "s double, y int")
    rows = metrics.approx_auc(df, "s", "y").collect()
    assert len(rows) == 1 and rows[0]["roc_auc"] is None
