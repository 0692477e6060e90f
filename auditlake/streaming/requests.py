"""Answering scoring requests from a stream, each request id exactly once.

The stream reads request log files as they land.  Each micro-batch keeps
the earliest arrival of every request id in the batch, drops ids answered
by an earlier batch, validates and scores the rest, and writes three
batch-partitioned tables: ``arrivals`` (every first arrival with its
validation result), ``scored`` (responses of valid requests) and
``quarantine`` (rejected requests with their error).  The ``arrivals``
table is also the memory of answered ids, so a retry or a replayed log
line in a later batch is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators import linear as lin
from auditlake.operators.serving import response_fields
from auditlake.sources.requests import REQUEST_FIELDS, first_arrivals, validate_requests
from auditlake.streaming.batches import earlier_batches, read_table_or_empty, write_batch

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("client_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ARRIVALS_SCHEMA = T.StructType(
    [T.StructField("request_id", T.StringType()), T.StructField("client_id", T.LongType()),
     T.StructField("sent_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
     T.StructField("error", T.StringType())]
    + [T.StructField(f, T.DoubleType() if f == "prior_crime_density" else T.IntegerType())
       for f in REQUEST_FIELDS])

SCORED_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()), T.StructField("client_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("probability", T.DoubleType()), T.StructField("risk_score", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()), T.StructField("risk_label", T.StringType()),
])


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Request log files under ``source`` (a folder or a glob) as a stream, oldest file first."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def answer_batch(spark: SparkSession, batch: DataFrame, batch_id: int, model: lin.LinearModel | None,
                 out: str) -> None:
    """Process one micro-batch; rerunning the same batch id rewrites the same output.

    Without a model, requests are only validated.
    """
    answered = earlier_batches(spark, f"{out}/arrivals", ARRIVALS_SCHEMA, batch_id).select("request_id")
    fresh = first_arrivals(batch.select(*[f.name for f in REQUEST_SCHEMA]))
    fresh = fresh.join(answered, "request_id", "left_anti")
    checked = validate_requests(fresh).drop("body")
    write_batch(checked.select(*[f.name for f in ARRIVALS_SCHEMA]), f"{out}/arrivals", batch_id)
    stored = spark.read.schema(ARRIVALS_SCHEMA).parquet(f"{out}/arrivals/batch_id={batch_id}")
    write_batch(stored.filter(F.col("error").isNotNull()), f"{out}/quarantine", batch_id)
    if model is None:
        return
    scored = lin.score(stored.filter(F.col("error").isNull()), model)
    write_batch(scored.select("request_id", "client_id", "sent_at", "received_at", "probability",
                              *response_fields(scored)), f"{out}/scored", batch_id)


def start_answering(spark: SparkSession, source: str, model: lin.LinearModel | None, out: str,
                    checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the answering stream; progress lives in ``checkpoint`` so a restart resumes exactly."""
    stream = request_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: answer_batch(spark, df, bid, model, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def answered(spark: SparkSession, out: str) -> DataFrame:
    """Every answered request so far, one row per request id."""
    return read_table_or_empty(spark, f"{out}/scored", SCORED_SCHEMA).drop("batch_id")


def arrivals(spark: SparkSession, out: str) -> DataFrame:
    return read_table_or_empty(spark, f"{out}/arrivals", ARRIVALS_SCHEMA).drop("batch_id")
