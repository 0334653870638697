"""Shared storage for tables, logs and stream checkpoints that jobs write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach, so lineage can be cut and streams resumed
after a lost executor.  Each run takes a fresh sub-folder; nothing a job did
not create is ever removed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, or the context's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        context_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = context_dir.get() if context_dir.isDefined() else None
    if not base:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder all executors can reach"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/lapwise/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a parquet table and read it back, cutting its lineage."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
