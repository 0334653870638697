"""Leaderboards of uploaded recordings, from raw CSV lines to ranked, named riders.

Lines are logged as they arrive, whatever their order.  Each batch's files are
then parsed again from all their lines so far, so a header may come after the
lines it describes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from lapwise.functions.pseudonym import pseudonym
from lapwise.operators.cleaning import live_laps
from lapwise.operators.metrics import rider_average_lap
from lapwise.operators.rankings import average_leaderboard
from lapwise.sources.recording_csv import file_passings
from lapwise.sources.tables import REGISTRY_SCHEMA
from lapwise.streaming.passing_log import LINES, append_batch, read_log
from lapwise.streaming.runner import read_batches, read_version, run_to_end, write_batch, write_version

BOARDS_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("position", IntegerType()),
    StructField("transponder_id", StringType()),
    StructField("name", StringType()),
    StructField("laps", LongType()),
    StructField("average_lap_time", DoubleType()),
])


def refresh_boards(batch: DataFrame, batch_id: int, names: DataFrame, path: str) -> None:
    """Log the batch's lines, register its unknown riders and rebuild the boards of its files."""
    spark = batch.sparkSession
    arrived = append_batch(batch, batch_id, f"{path}/log", LINES)
    lines = read_log(spark, f"{path}/log", arrived, LINES).dropDuplicates(["file_name", "line_no"])
    averages = rider_average_lap(live_laps(file_passings(lines)), names).drop("name")
    # A name depends on the id alone, so a rider registered by several batches has one name.
    unknown = (averages.select("transponder_id").distinct().join(names.select("transponder_id"), "transponder_id", "left_anti")
               .withColumn("name", pseudonym("transponder_id")))
    write_batch(unknown, f"{path}/registry", batch_id)
    added = read_batches(spark, f"{path}/registry", REGISTRY_SCHEMA).where(F.col("batch_id") == batch_id).drop("batch_id")
    board = average_leaderboard(averages, names.select("transponder_id", "name").unionByName(added))
    write_version(board.withColumnRenamed("session", "file_name"), arrived.select("file_name"), f"{path}/boards", batch_id)


def uploaded_session_boards(stream: DataFrame, names: DataFrame, path: str) -> DataFrame:
    """Keep a leaderboard for every uploaded file and return them all.

    Files without laps, such as empty and header-only ones, have no board.
    ``path`` keeps the lines, the added riders, the boards and the checkpoint;
    given again, the stream resumes there.
    """
    run_to_end(stream, lambda batch, batch_id: refresh_boards(batch, batch_id, names, path), f"{path}/checkpoint")
    return read_version(stream.sparkSession, f"{path}/boards", BOARDS_SCHEMA, "file_name").select(*BOARDS_SCHEMA.fieldNames())


def registered_riders(names: DataFrame, path: str) -> DataFrame:
    """The registry after the uploads under ``path``: its own rows and one row for each rider added."""
    added = read_batches(names.sparkSession, f"{path}/registry", REGISTRY_SCHEMA)
    return names.select("transponder_id", "name").unionByName(added.select("transponder_id", "name").distinct())
