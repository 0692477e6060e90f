"""Table access by name under a base folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_csv_export(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV export files with a header line.

    Without ``schema`` the column types are inferred (an extra pass over the
    files); Spark names a repeated header by appending its zero-based
    position, so the export's second ``priors_count`` becomes
    ``priors_count24`` and the first ``priors_count14``.  Passing a DDL
    schema skips inference.
    """
    reader = spark.read.option("header", True).option("multiLine", False).option("escape", '"')
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.csv(path)
