"""Streams stopped and restarted part-way give exactly the batch result, once per key."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from auditlake.operators import linear as lin
from auditlake.operators.serving import score_requests
from auditlake.sources import extracts as ex
from auditlake.sources.requests import validated_requests
from auditlake.streaming import bronze as bs
from auditlake.streaming import monitors as mon
from auditlake.streaming import requests as rs
from tests.helpers import assert_same_rows


def land(table, folder, parts, start):
    """Write row chunks as files into a landing folder, oldest first (a made-up arrival layout)."""
    bounds = np.linspace(0, table.num_rows, parts + 1).astype(int)
    for k in range(parts):
        chunk = table.slice(bounds[k], bounds[k + 1] - bounds[k])
        pq.write_table(chunk, f"{folder}/part-{start + k:03d}.parquet")


def ordered(path, keys):
    table = pq.read_table(path)
    return table.sort_by([(k, "ascending") for k in keys])


def halves(table):
    mid = table.num_rows // 2
    return table.slice(0, mid), table.slice(mid)


@pytest.fixture(scope="module")
def answered_run(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first, second = halves(ordered(f"{sf001}/risk_requests.parquet", ["received_at"]))
    model = lin.load_linear_model(spark.read.parquet(f"{sf001}/risk_models.parquet"))
    out, ck = f"{root}/answers", f"{root}/ck"
    land(first, landing, 3, 0)
    rs.start_answering(spark, landing, model, out, ck, max_files_per_trigger=1).awaitTermination()
    land(second, landing, 3, 3)
    # Restart: the checkpoint resumes after the files already taken.
    rs.start_answering(spark, landing, model, out, ck, max_files_per_trigger=1).awaitTermination()
    return sf001, model, out, root


def test_request_stream_equals_batch(spark, answered_run):
    sf001, model, out, _ = answered_run
    got = rs.answered(spark, out)
    assert got.count() == got.select("request_id").distinct().count()
    valid = validated_requests(spark.read.parquet(f"{sf001}/risk_requests.parquet")).filter("error is null")
    want = score_requests(valid, model).join(valid.select("request_id", "received_at"), "request_id")
    cols = ["request_id", "client_id", "received_at", "risk_score", "prediction", "risk_label"]
    assert_same_rows(got.select(*cols).collect(), want.select(*cols).collect())
    batches = spark.read.parquet(f"{out}/scored").select("batch_id").distinct().count()
    assert batches == 6


def test_replayed_batch_rewrites_same_output(spark, answered_run):
    sf001, model, out, _ = answered_run
    before = sorted(tuple(r) for r in rs.answered(spark, out).collect())
    # Replay the last batch as Structured Streaming would after a failure before its commit.
    last = spark.read.parquet(f"{out}/arrivals").agg(F.max("batch_id")).first()[0]
    first_ids = spark.read.parquet(f"{out}/arrivals").filter(F.col("batch_id") == last).select("request_id")
    batch = spark.read.parquet(f"{sf001}/risk_requests.parquet").join(first_ids, "request_id")
    rs.answer_batch(spark, batch, last, model, out)
    after = sorted(tuple(r) for r in rs.answered(spark, out).collect())
    assert after == before


def test_risk_monitor_matches_plain_aggregation(spark, answered_run):
    _, _, out, root = answered_run
    sink = f"{root}/risk_monitor"
    mon.start_risk_monitor(spark, out, sink, f"{root}/ck_risk").awaitTermination()
    # The stream itself has put out all but the last arrival hours, and none of them twice.
    emitted = spark.read.parquet(sink)
    total = mon.on_time(rs.answered(spark, out)).count()
    assert total * 0.9 < emitted.agg(F.sum("n_requests")).first()[0] < total
    assert emitted.count() == emitted.select(mon.RISK_PARTS).distinct().count()
    parts = mon.close_windows(spark, mon.on_time(rs.answered(spark, out)), mon.risk_parts, mon.RISK_PARTS, sink)
    got = mon.risk_by_client_hour(parts)
    assert got.count() == got.select("client_id", "window_start").distinct().count()
    rows = rs.answered(spark, out).toPandas()
    rows = rows[rows.sent_at.notna() & (rows.received_at <= rows.sent_at + pd.Timedelta(hours=2))]
    rows = rows.assign(window_start=rows.sent_at.dt.floor("h"), client_id=rows.client_id.astype("Int64"))
    want = rows.groupby(["client_id", "window_start"], dropna=False).agg(
        n_requests=("request_id", "size"), n_high=("prediction", "sum"), mean_probability=("probability", "mean"))
    want = [(None if pd.isna(c) else int(c), w.to_pydatetime(), int(n), int(h), m)
            for (c, w), n, h, m in zip(want.index, want.n_requests, want.n_high, want.mean_probability)]
    assert_same_rows(got.collect(), want)


def test_a_clock_far_ahead_changes_no_other_window(spark):
    root = tempfile.mkdtemp(prefix="ahead-", dir="/tmp")
    # Made-up answers: the second batch's request is on time; one in the first is dated a year ahead.
    batches = [[("2026-02-01 10:05:00", "2026-02-01 10:05:01"), ("2027-02-01 10:00:00", "2026-02-01 10:06:00")],
               [("2026-02-01 10:50:00", "2026-02-01 12:30:00")], [("2026-02-03 08:00:00", "2026-02-03 08:00:01")]]
    for i, rows in enumerate(batches):
        made = spark.createDataFrame([(f"r{i}{k}", 5, *r, 0.25, 0.25, 0, "Low Risk") for k, r in enumerate(rows)],
                                     "request_id string, client_id bigint, sent_at string, received_at string, "
                                     "probability double, risk_score double, prediction int, risk_label string")
        made = made.withColumns({c: F.col(c).cast("timestamp") for c in ("sent_at", "received_at")})
        made.write.parquet(f"{root}/scored/batch_id={i}")
        mon.start_risk_monitor(spark, root, f"{root}/out", f"{root}/ck").awaitTermination()
    emitted = mon.risk_by_client_hour(spark.read.parquet(f"{root}/out"))
    assert sorted((str(r.window_start), r.n_requests) for r in emitted.collect()) == [
        ("2026-02-01 10:00:00", 2), ("2027-02-01 10:00:00", 1)]


def test_rejection_windows_match_plain_aggregation(spark, answered_run):
    _, _, out, root = answered_run
    sink = f"{root}/rejections"
    mon.start_rejection_monitor(spark, out, sink, f"{root}/ck_rej").awaitTermination()
    got = mon.close_windows(spark, rs.arrivals(spark, out), mon.rejections_by_window, ["window_start"], sink)
    rows = rs.arrivals(spark, out).select("received_at", "error").toPandas()
    rows["w"] = rows.received_at.dt.floor("15min")
    err = rows.error.fillna("")
    rows = rows.assign(rej=rows.error.notna(), no=err.str.startswith("not_object"),
                       mi=err.str.startswith("missing:"), inv=err.str.startswith("invalid:"))
    g = rows.groupby("w").agg(n=("rej", "size"), r=("rej", "sum"), no=("no", "sum"), mi=("mi", "sum"),
                              inv=("inv", "sum"))
    want = [(w.to_pydatetime(), int(n), int(r), int(a), int(b), int(c), r / n)
            for w, n, r, a, b, c in zip(g.index, g.n, g.r, g["no"], g.mi, g.inv)]
    assert_same_rows(got.collect(), want)


def test_bronze_stream_equals_batch_after_restart(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    table = ordered(f"{sf001}/screening_extracts.parquet", ["file_name", "line_no"])
    first, second = halves(table)
    land(first, landing, 2, 0)
    bs.start_ingest(spark, landing, f"{root}/out", f"{root}/ck", max_files_per_trigger=1).awaitTermination()
    land(second, landing, 2, 2)
    bs.start_ingest(spark, landing, f"{root}/out", f"{root}/ck", max_files_per_trigger=1).awaitTermination()
    got = bs.bronze_rows(spark, f"{root}/out")
    assert got.count() == got.select("source_file", "line_no").distinct().count()
    want, _ = ex.ingest_extracts(spark.read.parquet(f"{sf001}/screening_extracts.parquet"))
    cols = ["source_file", "line_no", "id", "age", "race", "priors_count14", "is_violent_recid", "v_decile_score"]
    assert_same_rows(got.select(*cols).collect(), want.select(*cols).collect())
    rejected = spark.read.parquet(f"{root}/out/quarantine").count()
    headers = table.filter(pc.equal(table["line_no"], 1)).num_rows
    assert rejected + got.count() + headers == table.num_rows
