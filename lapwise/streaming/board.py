"""The live screen: the average leaderboard of the newest session, recomputed after each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, DoubleType, StringType, StructField, StructType

from lapwise.operators.cleaning import live_laps
from lapwise.operators.metrics import rider_average_lap
from lapwise.operators.rankings import average_leaderboard
from lapwise.streaming.passing_log import append_batch, read_log
from lapwise.streaming.runner import latest_per_key, read_batches, run_to_end, write_batch

SESSIONS_SCHEMA = StructType([
    StructField("recording", StringType()),
    StructField("first_seq", LongType()),
    StructField("laps", LongType()),
])

BOARD_SCHEMA = StructType([
    StructField("session", StringType()),
    StructField("position", IntegerType()),
    StructField("transponder_id", StringType()),
    StructField("name", StringType()),
    StructField("average_lap_time", DoubleType()),
])


def refresh_board(batch: DataFrame, batch_id: int, names: DataFrame, log_path: str,
                  sessions_path: str, boards_path: str) -> None:
    """Land the batch, refresh the touched sessions' summaries, then rebuild the newest session's board.

    Only the touched recordings and the newest one are read from the log,
    which is partitioned by recording, so the cost follows session length,
    not the number of sessions.
    """
    spark = batch.sparkSession
    history = read_log(spark, log_path, append_batch(batch, batch_id, log_path))
    laps = live_laps(history).groupBy(F.col("session").alias("recording")).agg(
        F.count(F.lit(1)).alias("laps")
    )
    summary = (
        history.groupBy("recording").agg(F.min("seq").alias("first_seq"))
        .join(laps, "recording", "left")
        .select("recording", "first_seq", F.coalesce("laps", F.lit(0)).alias("laps"))
    )
    write_batch(summary, sessions_path, batch_id)
    sessions = latest_per_key(read_batches(spark, sessions_path, SESSIONS_SCHEMA), ["recording"])
    newest = sessions.where(F.col("laps") > 0).agg(
        F.max_by("recording", "first_seq").alias("recording")
    ).where(F.col("recording").isNotNull())
    board = average_leaderboard(
        rider_average_lap(live_laps(read_log(spark, log_path, newest)), names), names
    ).select("session", "position", "transponder_id", "name", "average_lap_time")
    write_batch(board, boards_path, batch_id)


def latest_session_board(stream: DataFrame, names: DataFrame, log_path: str, sessions_path: str,
                         boards_path: str, checkpoint: str) -> DataFrame:
    """Run the live board over a passing stream and return the board after the last batch."""
    run_to_end(
        stream,
        lambda batch, batch_id: refresh_board(batch, batch_id, names, log_path, sessions_path,
                                              boards_path),
        checkpoint,
    )
    return read_board(stream.sparkSession, sessions_path, boards_path)


def read_board(spark, sessions_path: str, boards_path: str) -> DataFrame:
    """The board written by the latest batch; empty if the newest session has no registered rider.

    An empty board leaves no row, so the latest batch is found from the session summaries.
    """
    boards = read_batches(spark, boards_path, BOARD_SCHEMA)
    last = read_batches(spark, sessions_path, SESSIONS_SCHEMA).agg(F.max("batch_id").alias("batch_id"))
    return boards.join(last, "batch_id", "left_semi").drop("batch_id")
