"""The live screen's six results, published for every session that a batch touches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from lapwise.functions.rounding import round_floats
from lapwise.operators import fences, metrics, rankings, series
from lapwise.operators.cleaning import live_laps
from lapwise.streaming.passing_log import append_batch, read_log
from lapwise.streaming.runner import batch_path, read_batches, read_version, run_to_end, write_batch, write_version


def _rows(*fields: str) -> ArrayType:
    text = {"transponder_id", "name"}
    return ArrayType(StructType([StructField(f, StringType() if f in text else DoubleType()) for f in fields]))


# Each result is an array of rows with these fields.
RESULTS = {
    "fastest_lap": _rows("transponder_id", "fastest_lap_time", "name"),
    "average_lap": _rows("transponder_id", "name", "average_lap_time"),
    "slow_lap": _rows("transponder_id", "slowest_lap_time", "name"),
    "badman": _rows("transponder_id", "worst_lap_time", "name"),
    "diesel": _rows("transponder_id", "std", "mean", "cv", "rolling_variability", "name"),
    "electric": _rows("transponder_id", "peak_acceleration"),
}
SNAPSHOT_SCHEMA = StructType([StructField("session", StringType()), *[StructField(n, t) for n, t in RESULTS.items()]])


def listed(rows: DataFrame, result: str, order: str) -> DataFrame:
    """One array per session of the result's fields, in the given order."""
    fields = RESULTS[result].elementType.fieldNames()
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("place"), F.struct(*fields).alias("row"))))
    return rows.groupBy("session").agg(F.transform(ordered, lambda r: r["row"]).alias(result))


def snapshots(laps: DataFrame, names: DataFrame) -> DataFrame:
    """One row per session of ``laps`` (live laps) with the six results; a result without rows is an empty array.

    Order and winners follow the exact values, which are then rounded for display.
    """
    flagged = fences.flag_fences(laps, fences.session_quartiles(laps))
    results = {
        "fastest_lap": (rankings.top_fastest_laps(metrics.rider_fastest_lap(laps), names), "rank"),
        "average_lap": (rankings.average_leaderboard(metrics.rider_average_lap(laps, names), names), "position"),
        "slow_lap": (rankings.registered(metrics.rider_slowest_lap(laps), names), "transponder_id"),
        "badman": (rankings.worst_lap_live(flagged, names), "transponder_id"),
        "diesel": (rankings.most_consistent_rider(series.rider_consistency(laps), names), "transponder_id"),
        "electric": (rankings.strongest_accelerator(series.rider_peak_acceleration(series.lap_acceleration_series(laps))),
                     "transponder_id"),
    }
    board = laps.select("session").distinct()
    for result, (rows, order) in results.items():
        board = board.join(listed(rows, result, order), "session", "left")
    return round_floats(board.select("session", *[
        F.coalesce(F.col(result), F.array().cast(kind)).alias(result) for result, kind in RESULTS.items()]))


def publish_snapshots(batch: DataFrame, batch_id: int, names: DataFrame, path: str) -> None:
    """Land the batch and publish a new snapshot of each of its sessions, as a table and as JSON."""
    spark = batch.sparkSession
    arrived = append_batch(batch, batch_id, f"{path}/log")
    laps = live_laps(read_log(spark, f"{path}/log", arrived))
    # Six results read the laps, so they are cleaned once and stored.
    write_batch(laps, f"{path}/laps", batch_id)
    stored = read_batches(spark, f"{path}/laps", laps.schema).where(F.col("batch_id") == batch_id).drop("batch_id")
    write_version(snapshots(stored, names), arrived.select(F.col("recording").alias("session")), f"{path}/snapshots", batch_id)
    published = spark.read.schema(SNAPSHOT_SCHEMA).parquet(batch_path(f"{path}/snapshots/rows", batch_id))
    published.write.mode("overwrite").json(batch_path(f"{path}/json", batch_id))


def leaderboard_snapshot(stream: DataFrame, names: DataFrame, path: str) -> DataFrame:
    """Publish snapshots for a passing stream and return the latest of every session with a live lap.

    ``path`` keeps the log, the snapshots, their JSON and the checkpoint; given again, the stream resumes there.
    """
    run_to_end(stream, lambda batch, batch_id: publish_snapshots(batch, batch_id, names, path), f"{path}/checkpoint")
    return read_version(stream.sparkSession, f"{path}/snapshots", SNAPSHOT_SCHEMA, "session").select(*SNAPSHOT_SCHEMA.fieldNames())
