"""Starting micro-batch streams and reading their per-batch output folders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from lapwise.sources.tables import path_exists


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "append", processing_time: str | None = None) -> StreamingQuery:
    """Run ``on_batch`` for every micro-batch of ``stream``.

    Without ``processing_time`` the stream processes everything available
    and stops; with it, it triggers at that interval until stopped.
    """
    writer = (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process all currently available input, then return."""
    start(stream, on_batch, checkpoint, output_mode).awaitTermination()


def run_for(query: StreamingQuery, duration_s: float | None) -> None:
    """Let a triggered stream run for ``duration_s`` seconds, then stop it; without a duration, until it is stopped."""
    if duration_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(duration_s):
        query.stop()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output, replacing whatever an earlier attempt of it wrote."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """All batch outputs under ``root`` (optionally only batches before ``before``), with ``batch_id``."""
    full = StructType(schema.fields + [StructField("batch_id", LongType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", root).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def write_version(rows: DataFrame, touched: DataFrame, root: str, batch_id: int) -> None:
    """Store a batch's results for the groups in ``touched``, in place of all that earlier batches had for them.

    A touched group without rows has none from now on.
    """
    write_batch(rows, f"{root}/rows", batch_id)
    write_batch(touched.distinct(), f"{root}/touched", batch_id)


def read_version(spark: SparkSession, root: str, schema: StructType, group: str, before: int | None = None) -> DataFrame:
    """For every value of ``group``, the rows written by the latest batch (before ``before``) that touched it."""
    touched = read_batches(spark, f"{root}/touched", StructType([schema[group]]), before)
    latest = touched.groupBy(group).agg(F.max("batch_id").alias("batch_id"))
    return read_batches(spark, f"{root}/rows", schema, before).join(latest, [group, "batch_id"], "left_semi").drop("batch_id")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For every key, the row written by the latest batch."""
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), "batch_id").alias("v"))
        .select(*keys, "v.*")
    )
