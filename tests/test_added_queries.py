"""Queries beyond the core set: trained-model audit, reason-code frequency, arrival delays."""

import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from auditlake.operators import training as tr
from auditlake.plans import audits, modeling, serving
from tests.helpers import assert_same_rows


def test_trained_model_audit_matches_the_saved_model(spark, sf001):
    root = tempfile.mkdtemp(prefix="audit-", dir="/tmp")
    got = modeling.trained_model_fairness_audit(spark, sf001, root=root)
    runs = tr.RunLog(spark, root)
    run_id = runs.runs().filter(F.col("run_name") == "logistic").first().run_id
    test = spark.read.parquet(f"{root}/split_rows").filter("split = 'test'")
    pdf = tr.positive_probability(runs.load_model(run_id), test).select(
        "race", "is_violent_recid", "probability_1").toPandas()
    pdf["pred"] = (pdf.probability_1 >= 0.5).astype(int)
    want = []
    for race, g in pdf.groupby("race", dropna=False, sort=False):
        y, p = g.is_violent_recid, g.pred
        fp, tn = ((y == 0) & (p == 1)).sum(), ((y == 0) & (p == 0)).sum()
        fn, tp = ((y == 1) & (p == 0)).sum(), ((y == 1) & (p == 1)).sum()

        def r3(a, b):
            return 0.0 if b == 0 else float(np.rint(a / b * 1000) / 1000)

        want.append((None if pd.isna(race) else race, len(g), r3(fp, fp + tn), r3(fn, fn + tp)))
    assert_same_rows(got.select("race", "n", "fpr", "fnr").collect(), want)
    assert sorted(r.rank for r in got.collect()) == list(range(1, len(want) + 1))


def test_reason_code_frequency_matches_reason_codes(spark, sf001):
    got = modeling.reason_code_frequency(spark, sf001)
    reasons = modeling.reason_codes(spark, sf001).toPandas()
    scored = audits.fixed_model_scores(spark, sf001).toPandas()
    both = scored.merge(reasons, on="id")
    flagged = both[both.prediction == 1]
    want = []
    totals = flagged.groupby("race", dropna=False).size()
    for (race, feature), g in flagged.groupby(["race", "reason_1"], dropna=False):
        total = totals[race] if not pd.isna(race) else totals[totals.index.isna()].iloc[0]
        want.append((None if pd.isna(race) else race, None if pd.isna(feature) else feature, len(g), len(g) / total))
    assert_same_rows(got.collect(), want)


def test_delay_profile_counts_and_quantiles(spark, sf001):
    got = serving.request_delay_profile(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/risk_requests.parquet")
    raw = raw.assign(_nb=raw.body.isna(), _nc=raw.client_id.isna(), _ns=raw.sent_at.isna())
    first = raw.sort_values(["request_id", "received_at", "_nb", "body", "_nc", "client_id", "_ns", "sent_at"]) \
        .drop_duplicates("request_id")
    delay = (first.received_at - first.sent_at).dt.total_seconds()
    first = first.assign(delay=delay, late=first.sent_at.isna() | (delay > 7200),
                         client=first.client_id.astype("Int64"))
    for row in got.itertuples():
        g = first[first.client.isna()] if pd.isna(row.client_id) else first[first.client == row.client_id]
        assert (row.n_requests, row.n_late) == (len(g), int(g.late.sum()))
        d = np.sort(g.delay.dropna().to_numpy())
        if len(d) == 0:
            continue
        for q, val in ((0.5, row.delay_p50), (0.99, row.delay_p99)):
            lo = np.searchsorted(d, val - 1e-3, side="left") + 1
            hi = np.searchsorted(d, val + 1e-3, side="right")
            target = math.ceil(q * len(d))
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= max(1, 0.01 * len(d))
    assert got.n_requests.sum() == first.request_id.nunique()


@pytest.mark.parametrize("name", ["trained_model_fairness_audit", "reason_code_frequency", "request_delay_profile"])
def test_added_queries_run_on_odd_rows(spark, odd, name):
    module = modeling if hasattr(modeling, name) else serving
    assert getattr(module, name)(spark, odd).count() > 0
