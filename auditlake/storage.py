"""Where jobs keep what they write: layers, quarantines, runs and checkpoints.

Jobs write under a shared folder.  On a cluster that folder is the one the
cluster names in ``spark.checkpoint.dir`` (every executor can reach it); a
session on one machine may do without that setting.  Each
job run takes a fresh sub-folder, so reruns never clobber each other.

Layers are versioned: a write goes to a new ``v<N>`` folder and becomes
current only once a row for it is appended to the load-audit table.  A
layer is therefore read only after its write completed, and a job stopped
half-way can simply be rerun: the unfinished version is overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("operation", T.StringType(), False),
    T.StructField("mode", T.StringType(), False),
    T.StructField("n_rows", T.LongType(), False),
    T.StructField("written_at", T.TimestampType(), False),
    T.StructField("path", T.StringType(), False),
])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a storage fault is an error, not an absent path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output, with a checkpoint folder set beneath it if none is.

    ``spark.checkpoint.dir`` names it.  A session that runs on one machine may leave
    the setting out; the SQL warehouse folder is then used, and the Spark checkpoint
    folder is pointed at a sub-folder of it so that ``DataFrame.checkpoint`` works.
    On a cluster that folder might exist on one machine only, so the setting is required.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        root = configured.rstrip("/")
    elif not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    else:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/auditlake"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def fresh_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


@dataclass
class LayerStore:
    """Versioned medallion layers with a load-audit table as their commit log."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_load_audit"

    def history(self) -> DataFrame:
        """All committed writes, one row each (empty when nothing was written)."""
        if not path_exists(self.spark, self.audit_path):
            return self.spark.createDataFrame([], LOAD_AUDIT_SCHEMA)
        return self.spark.read.schema(LOAD_AUDIT_SCHEMA).parquet(self.audit_path)

    def _committed(self, layer: str) -> list:
        # One row per write of this layer: small and bounded by the number of loads.
        return (self.history().filter(F.col("layer") == layer)
                .select("version", "path").orderBy("version").collect())

    def write(self, df: DataFrame, layer: str) -> int:
        """Replace ``layer`` with ``df``; returns the committed version number."""
        committed = self._committed(layer)
        version = committed[-1]["version"] + 1 if committed else 0
        path = f"{self.root}/{layer}/v{version}"
        df.write.format(self.fmt).mode("overwrite").save(path)
        # Count from the written files: the number that readers of the layer will see.
        n_rows = self.spark.read.format(self.fmt).load(path).count()
        audit = self.spark.createDataFrame(
            [(layer, version, "WRITE", "Overwrite", n_rows, path)],
            "layer string, version bigint, operation string, mode string, n_rows bigint, path string",
        ).select("layer", "version", "operation", "mode", "n_rows",
                 F.current_timestamp().alias("written_at"), "path")
        audit.select([f.name for f in LOAD_AUDIT_SCHEMA]).write.mode("append").parquet(self.audit_path)
        return version

    def has(self, layer: str) -> bool:
        """Whether any write of ``layer`` was committed."""
        return bool(self._committed(layer))

    def read(self, layer: str) -> DataFrame:
        """The current committed contents of ``layer``."""
        committed = self._committed(layer)
        if not committed:
            raise ValueError(f"layer {layer!r} has no committed write under {self.root}")
        return self.spark.read.format(self.fmt).load(committed[-1]["path"])

    def load_history(self) -> DataFrame:
        """The load-audit table without storage paths, ordered by layer and version."""
        return self.history().drop("path")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return a DataFrame reading it back.

    Used where a result feeds several later steps (fits, evaluations,
    reports): they read the stored table instead of recomputing its whole
    lineage, and an executor lost later costs a re-read, not a recompute.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
