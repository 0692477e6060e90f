"""Windowed monitors over the answered-request tables, with watermarks and end-of-input close.

Monitors read the batch-partitioned outputs of the answering stream as
streams, aggregate per event-time window and append each window to a
Parquet sink once the watermark says it can no longer change.  When a
bounded input is exhausted, ``close_windows`` plays the role of a final
watermark at +infinity: it appends the windows still open, computed from
the same rows, so the sink holds the complete result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from auditlake.storage import path_exists
from auditlake.streaming.requests import ARRIVALS_SCHEMA, SCORED_SCHEMA


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])


def on_time(rows: DataFrame, allowance: str = "2 hours") -> DataFrame:
    """Requests whose first arrival is within ``allowance`` of their sending time (sent time known)."""
    return rows.filter(F.col("sent_at").isNotNull()
                       & (F.col("received_at") <= F.col("sent_at") + F.expr(f"INTERVAL {allowance}")))


#: What tells one partial count of the risk monitor from another.
RISK_PARTS = ["client_id", "window_start", "arrived"]


def risk_parts(rows: DataFrame) -> DataFrame:
    """Valid requests per client, hour of sending and hour of arrival: partial counts and sums."""
    sent_hour = F.timestamp_seconds(F.floor(F.unix_seconds("sent_at") / 3600) * 3600)
    return rows.groupBy("client_id", sent_hour.alias("window_start"), F.window("received_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("prediction") == 1).alias("n_high"),
        F.sum("probability").alias("total_probability")
    ).select("client_id", "window_start", F.col("window.start").alias("arrived"), "n_requests", "n_high",
             "total_probability")


def risk_by_client_hour(parts: DataFrame) -> DataFrame:
    """Valid requests, high-risk count and mean probability per client and hour of sending."""
    n = F.sum("n_requests")
    return parts.groupBy("client_id", "window_start").agg(
        n.alias("n_requests"), F.sum("n_high").alias("n_high"), (F.sum("total_probability") / n).alias("mean_probability"))


def rejections_by_window(rows: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Requests and rejections by reason class per arrival window."""
    err = F.col("error")
    agg = rows.groupBy(F.window("received_at", width)).agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if(err.isNotNull()).alias("n_rejected"),
        F.count_if(err.startswith("not_object")).alias("n_not_object"),
        F.count_if(err.startswith("missing:")).alias("n_missing"),
        F.count_if(err.startswith("invalid:")).alias("n_invalid"))
    return agg.select(F.col("window.start").alias("window_start"), "n_requests", "n_rejected",
                      "n_not_object", "n_missing", "n_invalid",
                      (F.col("n_rejected") / F.col("n_requests")).alias("rejected_share"))


def _start(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    return (stream.writeStream.outputMode("append").format("parquet").option("path", out)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def start_risk_monitor(spark: SparkSession, answers: str, out: str, checkpoint: str,
                       allowance: str = "2 hours", delay: str = "10 minutes") -> StreamingQuery:
    """Partial counts for the hourly risk per client; ``risk_by_client_hour`` adds them up.

    Time passes by arrival, which the service's own clock tells.  A client's clock can then
    close nothing: a request dated a year ahead counts in its own hour and changes no other.
    A part is final once arrivals are ``delay`` past its hour.
    """
    rows = spark.readStream.schema(_with_batch(SCORED_SCHEMA)).parquet(f"{answers}/scored")
    return _start(risk_parts(on_time(rows, allowance).withWatermark("received_at", delay)), out, checkpoint)


def start_rejection_monitor(spark: SparkSession, answers: str, out: str, checkpoint: str,
                            width: str = "15 minutes", delay: str = "15 minutes") -> StreamingQuery:
    """Rejected share by reason class per arrival window, over first arrivals."""
    rows = spark.readStream.schema(_with_batch(ARRIVALS_SCHEMA)).parquet(f"{answers}/arrivals")
    return _start(rejections_by_window(rows.withWatermark("received_at", delay), width), out, checkpoint)


def close_windows(spark: SparkSession, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                  keys: list[str], out: str) -> DataFrame:
    """At the end of a bounded input, add the windows the stream has not emitted; returns all windows.

    The stream's sink keeps a commit log and its readers see only committed
    files, so closing windows go to a sibling folder ``<out>_closed`` and the
    result is the union of both.
    """
    complete = aggregate(rows)
    emitted = _read_or_empty(spark, out, complete.schema)
    cond: Column = F.lit(True)
    for k in keys:
        cond = cond & complete[k].eqNullSafe(emitted[k])
    complete.join(emitted, cond, "left_anti").write.mode("overwrite").parquet(f"{out}_closed")
    return monitor_windows(spark, out, complete.schema)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def monitor_windows(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Windows emitted by a monitor stream plus those added when its input was closed."""
    return _read_or_empty(spark, out, schema).unionByName(_read_or_empty(spark, f"{out}_closed", schema))
