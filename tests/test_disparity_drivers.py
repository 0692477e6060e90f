"""Refits without some information, against single Newton solves on the driver."""

import numpy as np
import pandas as pd
import pytest

from auditlake import config as C
from auditlake.operators import split as spl
from auditlake.operators.newton import fit_together
from auditlake.plans import modeling


def test_each_fit_equals_a_single_solve(spark, sf0001):
    rows = modeling.split_rows(spark, sf0001)
    scaler = {r["feature"]: r for r in spl.scaler_fit(modeling._train(rows)).collect()}
    train = modeling.weighted_train(rows).select(*C.FEATURES, C.LABEL, "weight").toPandas()
    out = modeling.disparity_drivers(spark, sf0001).toPandas().set_index("left_out")
    assert set(out.index) == set(modeling.FEATURE_SETS)
    test = modeling._test(rows).toPandas()
    for name, gone in modeling.FEATURE_SETS.items():
        kept = [f for f in C.FEATURES if f not in gone]
        x = {f: (train[f] - scaler[f]["mean"]) / scaler[f]["scale"] for f in kept}
        beta = solve(np.column_stack([np.ones(len(train)), *x.values()]), train[C.LABEL], train["weight"])
        z = np.column_stack([(test[f] - scaler[f]["mean"]) / scaler[f]["scale"] for f in kept])
        margin = beta[0] + z @ beta[1:]
        pos, neg = margin[test[C.LABEL] == 1], margin[test[C.LABEL] == 0]
        auc = np.mean([(p > neg).mean() + (np.abs(p - neg) < 1e-12).mean() / 2 for p in pos])
        assert abs(out.roc_auc[name] - auc) < 1e-3
        for column, group in (("group_fpr", "Amber"), ("baseline_fpr", "Birch")):
            share = (margin[(test[C.LABEL] == 0) & (test[C.GROUP] == group)] >= 0).mean()
            assert abs(out[column][name] - share) < 1e-9


def solve(a, y, w):
    beta, ridge = np.zeros(a.shape[1]), np.diag([0.0, *[1.0] * (a.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        beta -= np.linalg.solve(a.T @ (a * (w * p * (1 - p)).to_numpy()[:, None]) + ridge,
                                a.T @ (w * (p - y)).to_numpy() + ridge @ beta)
    return beta


def test_weights_and_constant_inputs(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 2))
    data = pd.DataFrame({"a": x[:, 0], "b": x[:, 1] * 30, "same": 0.0, "w": rng.uniform(0.2, 3, 400)})
    data["y"] = (x[:, 0] * 4 + rng.normal(size=400) > 0).astype(int)
    got = fit_together(spark.createDataFrame(data), ["a", "b", "same"], {"all": (), "no_a": ("a",)}, "y", "w")
    ones = np.ones(400)
    want = solve(np.column_stack([ones, data.a, data.b]), data.y, data.w)
    assert np.allclose(got["all"], [*want, 0], atol=1e-8)
    want = solve(np.column_stack([ones, data.b]), data.y, data.w)
    assert np.allclose(got["no_a"], [want[0], 0, want[1], 0], atol=1e-8)


def test_reports_failure_to_settle(spark):
    rows = spark.createDataFrame([(1.0, 1, 1.0), (-1.0, 0, 1.0)], "x double, y int, w double")
    with pytest.raises(ValueError):
        fit_together(rows, ["x"], {"all": ()}, "y", "w", max_steps=1)
