"""Running rider metrics kept current as passings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from lapwise.config import FINISH_LOOP, LAP_TIME_MAX_S, LAP_TIME_MIN_S
from lapwise.functions.parsing import blank_to_null, parse_decimal, parse_epoch_micros
from lapwise.operators.cleaning import live_laps
from lapwise.streaming.passing_log import append_batch, read_log
from lapwise.streaming.runner import latest_per_key, read_batches, run_to_end, write_batch

EXTREMES_SCHEMA = StructType([
    StructField("recording", StringType()),
    StructField("transponder_id", StringType()),
    StructField("fastest_lap_time", DoubleType()),
    StructField("slowest_lap_time", DoubleType()),
    StructField("rows_seen", LongType()),
])

AVERAGES_SCHEMA = StructType([
    StructField("session", StringType()),
    StructField("transponder_id", StringType()),
    StructField("laps", LongType()),
    StructField("average_lap_time", DoubleType()),
])


def counting_laps(passings: DataFrame) -> DataFrame:
    """Valid finish-loop laps with rider and timestamp; repeats and corrections all count."""
    rows = passings.select(
        "recording",
        blank_to_null("transponder_id").alias("transponder_id"),
        parse_epoch_micros(blank_to_null("utc_timestamp")).alias("ts"),
        "loop",
        parse_decimal(blank_to_null("lap_time")).alias("lap_time"),
    )
    return rows.where(
        F.col("transponder_id").isNotNull() & F.col("ts").isNotNull()
        & (F.col("loop") == F.lit(FINISH_LOOP))
        & F.col("lap_time").between(LAP_TIME_MIN_S, LAP_TIME_MAX_S)
    )


def running_extremes(stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Running fastest and slowest lap and rows seen per rider and recording.

    A streaming aggregation in update mode: the state store holds one entry
    per rider, each batch touches only the riders in it, and every batch
    writes the riders it changed.  The result is the latest row per rider.
    """
    extremes = counting_laps(stream).groupBy("recording", "transponder_id").agg(
        F.min("lap_time").alias("fastest_lap_time"),
        F.max("lap_time").alias("slowest_lap_time"),
        F.count(F.lit(1)).alias("rows_seen"),
    )
    run_to_end(extremes, lambda batch, batch_id: write_batch(batch, out_path, batch_id),
               checkpoint, output_mode="update")
    return latest_per_key(
        read_batches(stream.sparkSession, out_path, EXTREMES_SCHEMA), ["recording", "transponder_id"]
    ).drop("batch_id")


def refresh_averages(batch: DataFrame, batch_id: int, log_path: str, out_path: str) -> None:
    """Land the batch in the log, then recompute the mean live lap of only the riders it touched.

    Live cleaning of a rider depends only on that rider's rows in the
    recording, so the touched riders' history is enough; riders whose laps
    all disappeared get a row with ``laps = 0``.
    """
    spark = batch.sparkSession
    arrived = append_batch(batch, batch_id, log_path)
    touched = (
        arrived.select("recording", blank_to_null("transponder_id").alias("transponder_id"))
        .where(F.col("transponder_id").isNotNull()).distinct()
    )
    history = read_log(spark, log_path, touched)
    history = history.join(touched, ["recording", "transponder_id"], "left_semi")
    laps = live_laps(history).groupBy("session", "transponder_id").agg(
        F.count(F.lit(1)).alias("laps"), F.avg("lap_time").alias("average_lap_time")
    )
    refreshed = touched.withColumnRenamed("recording", "session").join(
        laps, ["session", "transponder_id"], "left"
    ).select("session", "transponder_id", F.coalesce("laps", F.lit(0)).alias("laps"),
             "average_lap_time")
    write_batch(refreshed, out_path, batch_id)


def running_average(stream: DataFrame, log_path: str, out_path: str, checkpoint: str) -> DataFrame:
    """Each rider's mean live lap per session, refreshed batch by batch for the riders touched."""
    run_to_end(
        stream,
        lambda batch, batch_id: refresh_averages(batch, batch_id, log_path, out_path),
        checkpoint,
    )
    return read_running_average(stream.sparkSession, out_path)


def read_running_average(spark: SparkSession, out_path: str) -> DataFrame:
    """The current mean live lap per rider and session."""
    latest = latest_per_key(read_batches(spark, out_path, AVERAGES_SCHEMA), ["session", "transponder_id"])
    return latest.where(F.col("laps") > 0).drop("batch_id")
