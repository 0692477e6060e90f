"""Reading and storing tables for the text operators."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from auditlake.storage import fresh_run_dir, materialize


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back from there.

    For results that several later steps read: they do not recompute it, and
    losing an executor costs a re-read.
    """
    return materialize(df, fresh_run_dir(df.sparkSession, job))


def shuffle_partitions(spark: SparkSession) -> int:
    """The partition count the cluster's owner chose for shuffles; groups are sized by it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
