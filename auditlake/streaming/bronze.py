"""Ingesting raw export lines from a stream into bronze, each line exactly once.

Lines arrive in file and line order.  A micro-batch classifies its lines
against the headers seen so far (its own line-1 rows plus those stored by
earlier batches), drops (file, line) keys already ingested, and appends
valid rows to a batch-partitioned bronze table and rejected lines to a
quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from auditlake.sources import extracts as ex
from auditlake.streaming.batches import earlier_batches, read_table_or_empty, write_batch

LINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                            T.StructField("line_no", T.IntegerType()),
                            T.StructField("line", T.StringType())])
HEADER_SCHEMA = T.StructType([T.StructField("_hfile", T.StringType()),
                              T.StructField("header", T.StringType())])


def _bronze_schema(spark: SparkSession) -> T.StructType:
    sample = spark.createDataFrame([], LINE_SCHEMA)
    classified = ex.classify_lines(sample)
    return ex.to_bronze(classified).schema


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    lines = batch.select("file_name", "line_no", ex.clean_line(F.col("line")).alias("text"))
    new_headers = lines.filter(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), F.col("text").alias("header"))
    write_batch(new_headers, f"{out}/headers", batch_id)
    headers = read_table_or_empty(spark, f"{out}/headers", HEADER_SCHEMA).filter(
        F.col("batch_id") <= batch_id).drop("batch_id")
    seen = earlier_batches(spark, f"{out}/bronze", _bronze_schema(spark), batch_id).select(
        F.col("source_file").alias("file_name"), "line_no")
    body = lines.filter(F.col("line_no") != 1).join(seen, ["file_name", "line_no"], "left_anti")
    parsed = (body.join(headers, F.col("file_name") == F.col("_hfile"), "left").drop("_hfile")
              .withColumn("fields", ex.split_fields(F.col("text")))
              .withColumn("n_fields", F.size("fields")))
    classified = parsed.withColumn("reason", ex.line_reason(parsed))
    write_batch(ex.to_bronze(classified.filter(F.col("reason").isNull())), f"{out}/bronze", batch_id)
    write_batch(classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.col("text").alias("line")), f"{out}/quarantine", batch_id)


def start_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source).writeStream
            .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def bronze_rows(spark: SparkSession, out: str) -> DataFrame:
    return read_table_or_empty(spark, f"{out}/bronze", _bronze_schema(spark)).drop("batch_id")
