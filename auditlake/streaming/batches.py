"""Idempotent per-batch writes for ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<table>/batch_id=<N>`` with overwrite.
Structured Streaming replays a batch with the same id and the same input
after a failure, so a replay rewrites the same folder instead of adding
rows: together with the checkpointed source offsets this gives
exactly-once output.  The tables read back with ``batch_id`` as a
partition column, which lets a batch look only at earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.storage import path_exists


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def read_table_or_empty(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a batch-partitioned table (empty before the first batch)."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table_path)


def earlier_batches(spark: SparkSession, table_path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows written by batches before ``batch_id`` (a replayed batch never sees itself)."""
    return read_table_or_empty(spark, table_path, schema).filter(F.col("batch_id") < batch_id)
