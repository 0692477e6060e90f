"""Streaming jobs run over a bounded input: start, drain, close, and return the sink's contents.

Each job reads its table's files as a stream (``availableNow``), so the
same code serves a live landing folder with a processing-time trigger.
Progress lives in checkpoint folders under the run folder; rerunning a job
with the same ``root`` resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake import config as C
from auditlake.plans.common import fixed_model
from auditlake.sources.tables import table_path
from auditlake.storage import fresh_run_dir
from auditlake.streaming import bronze as bs
from auditlake.streaming import monitors as mon
from auditlake.streaming import requests as rs

MODEL = C.DEFAULT_MODEL_ID


def _glob(data_dir: str, name: str) -> str:
    # A file pattern rather than the file itself: the stream source lists a folder or a glob.
    return table_path(data_dir, name).replace(".parquet", "*.parquet")


def answer_requests(spark: SparkSession, data_dir: str, source: str, root: str, model_id: str | None = MODEL,
                    max_files_per_trigger: int | None = None) -> str:
    """Run the answering stream over ``source`` until it is drained; returns the output folder.

    The model comes from the model table under ``data_dir``; without a ``model_id``,
    requests are only validated.
    """
    model = fixed_model(spark, data_dir, model_id) if model_id else None
    out = f"{root}/answers"
    q = rs.start_answering(spark, source, model, out, f"{root}/checkpoints/answers",
                           max_files_per_trigger=max_files_per_trigger)
    q.awaitTermination()
    return out


def score_request_stream(spark: SparkSession, data_dir: str, model_id: str = MODEL,
                         root: str | None = None) -> DataFrame:
    """Requests read as a stream and answered once per request id, with the first arrival time."""
    root = root or fresh_run_dir(spark, "score_request_stream")
    out = answer_requests(spark, data_dir, _glob(data_dir, "risk_requests"), root, model_id)
    return rs.answered(spark, out).select("request_id", "client_id", "received_at", "risk_score",
                                          "prediction", "risk_label")


def request_risk_monitor(spark: SparkSession, data_dir: str, model_id: str = MODEL,
                         root: str | None = None) -> DataFrame:
    """Per client and hour of sending: on-time valid requests, high-risk count and mean risk."""
    root = root or fresh_run_dir(spark, "request_risk_monitor")
    out = answer_requests(spark, data_dir, _glob(data_dir, "risk_requests"), root, model_id)
    sink = f"{root}/monitors/risk_by_client_hour"
    mon.start_risk_monitor(spark, out, sink, f"{root}/checkpoints/risk_monitor").awaitTermination()
    parts = mon.close_windows(spark, mon.on_time(rs.answered(spark, out)), mon.risk_parts, mon.RISK_PARTS, sink)
    return mon.risk_by_client_hour(parts)


def rejection_rate_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Share of requests rejected by validation per 15-minute arrival window, by reason class."""
    root = root or fresh_run_dir(spark, "rejection_rate_windows")
    out = answer_requests(spark, data_dir, _glob(data_dir, "risk_requests"), root, None)
    sink = f"{root}/monitors/rejections"
    mon.start_rejection_monitor(spark, out, sink, f"{root}/checkpoints/rejections").awaitTermination()
    return mon.close_windows(spark, rs.arrivals(spark, out), mon.rejections_by_window,
                             ["window_start"], sink)


def bronze_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export lines read as a stream into bronze, each (file, line) exactly once."""
    root = root or fresh_run_dir(spark, "bronze_stream_ingest")
    out = f"{root}/bronze_stream"
    bs.start_ingest(spark, _glob(data_dir, "screening_extracts"), out,
                    f"{root}/checkpoints/bronze").awaitTermination()
    return bs.bronze_rows(spark, out)
