"""Laps judged by their session's history as they arrive, and one table of riders kept from those verdicts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

from lapwise.config import JUDGED_PASSINGS
from lapwise.operators.history import history_fences, latest_finish, timed_passings
from lapwise.sources.tables import PASSINGS_SCHEMA
from lapwise.streaming.passing_log import LogKind, append_batch, read_log
from lapwise.streaming.runner import read_batches, read_version, run_to_end, write_batch, write_version

# The history needs no other columns of a passing, so its log holds these alone.
TIMES = LogKind(StructType([PASSINGS_SCHEMA[c] for c in ("seq", "recording", "transponder_id", "loop", "utc_timestamp", "lap_time")]),
                "recording", "seq")

JUDGED_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("session", StringType()),
    StructField("batch", IntegerType()),
    StructField("transponder_id", StringType()),
    StructField("lap_time", DoubleType()),
    StructField("history_rows", LongType()),
    StructField("lower", DoubleType()),
    StructField("upper", DoubleType()),
    StructField("inside", BooleanType()),
])

CLOSED_SCHEMA = StructType([StructField("session", StringType()), StructField("closed", IntegerType())])

RIDERS_SCHEMA = StructType([
    StructField("session", StringType()),
    StructField("transponder_id", StringType()),
    StructField("fastest_lap_time", DoubleType()),
    StructField("average_lap_time", DoubleType()),
    StructField("slowest_lap_time", DoubleType()),
])


def closed_batches(passings: DataFrame, arrived: DataFrame, batch_rows: int) -> DataFrame:
    """How many judged batches of each session were full before ``arrived`` came: session, closed.

    The batch after these was open or new, so its laps are judged (again).
    """
    first = arrived.groupBy("recording").agg(F.min("seq").alias("first_seq"))
    earlier = F.count(F.when(F.col("seq") < F.col("first_seq"), 1))
    return passings.select("recording", "seq").join(F.broadcast(first), "recording").groupBy(F.col("recording").alias("session")).agg(
        F.floor(earlier / batch_rows).cast("int").alias("closed"))


def judged_history(arrived: DataFrame, log_path: str, batch_rows: int) -> tuple[DataFrame, DataFrame]:
    """Judge all laps of the sessions of a landed batch; also returns their closed batches, one row per session."""
    passings = read_log(arrived.sparkSession, log_path, arrived, TIMES)
    closed = closed_batches(passings, arrived, batch_rows)
    return history_fences(timed_passings(passings, batch_rows)).join(F.broadcast(closed), "session"), closed


def judge_arrivals(batch: DataFrame, batch_id: int, log_path: str, judged_path: str, batch_rows: int = JUDGED_PASSINGS) -> None:
    """Land the batch, then judge the laps of its sessions' unfinished batches by the history so far."""
    judged, closed = judged_history(append_batch(batch, batch_id, log_path, TIMES), log_path, batch_rows)
    write_batch(judged.where("batch > closed").select(*JUDGED_SCHEMA.fieldNames()), f"{judged_path}/laps", batch_id)
    write_batch(closed, f"{judged_path}/closed", batch_id)


def last_verdicts(spark: SparkSession, judged_path: str) -> DataFrame:
    """The last verdict on every lap.

    An arrival judges all batches of its sessions again that were not closed
    before it, so verdicts are told apart by session and batch, without comparing laps.
    """
    later = Window.partitionBy("session").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    kept = read_batches(spark, f"{judged_path}/closed", CLOSED_SCHEMA).select(
        "session", "batch_id", F.min("closed").over(later).alias("kept"))
    laps = read_batches(spark, f"{judged_path}/laps", JUDGED_SCHEMA).join(kept, ["session", "batch_id"])
    return laps.where("kept is null or batch <= kept").select(*JUDGED_SCHEMA.fieldNames())


def judged_laps(stream: DataFrame, log_path: str, judged_path: str, checkpoint: str,
                batch_rows: int = JUDGED_PASSINGS) -> DataFrame:
    """Judge the laps of a passing stream as they arrive; each lap has one verdict, by the history up to its own batch.

    A session's batches are blocks of ``batch_rows`` of its passings, however the stream delivers them.
    """
    run_to_end(stream, lambda batch, batch_id: judge_arrivals(batch, batch_id, log_path, judged_path, batch_rows), checkpoint)
    return last_verdicts(stream.sparkSession, judged_path)


def merge_riders(stored: DataFrame, current: DataFrame) -> DataFrame:
    """The rider table after an update: riders in ``current`` take its values, all others keep theirs."""
    keys = ["session", "transponder_id"]
    values = [c for c in RIDERS_SCHEMA.fieldNames() if c not in keys]
    old, new = stored.alias("old"), current.withColumn("is_current", F.lit(True)).alias("new")
    return old.join(new, keys, "full_outer").select(
        *keys, *[F.when(F.col("is_current"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in values])


def update_riders(batch: DataFrame, batch_id: int, log_path: str, riders_path: str, batch_rows: int = JUDGED_PASSINGS) -> None:
    """Land the batch and bring the rider table up to date for the riders in it.

    A new version of the table holds the batch's sessions alone and starts from
    the versions of earlier batches, so a retry writes the same again.
    """
    spark = batch.sparkSession
    arrived = append_batch(batch, batch_id, log_path, TIMES)
    judged, _ = judged_history(arrived, log_path, batch_rows)
    lap = F.when(F.col("inside"), F.col("lap_time"))
    current = judged.groupBy("session", "transponder_id").agg(
        F.min(lap).alias("fastest_lap_time"), F.avg(latest_finish()).alias("average_lap_time"), F.max(lap).alias("slowest_lap_time"),
        F.max(F.col("batch") > F.col("closed")).alias("present")).where("present")
    sessions = arrived.select(F.col("recording").alias("session")).distinct()
    stored = read_version(spark, riders_path, RIDERS_SCHEMA, "session", before=batch_id).join(sessions, "session", "left_semi")
    write_version(merge_riders(stored, current.select(*RIDERS_SCHEMA.fieldNames())), sessions, riders_path, batch_id)


def rider_table(stream: DataFrame, names: DataFrame, log_path: str, riders_path: str, checkpoint: str,
                batch_rows: int = JUDGED_PASSINGS) -> DataFrame:
    """Keep one table of every rider's fastest, average and slowest lap per session, and return it with their names."""
    run_to_end(stream, lambda batch, batch_id: update_riders(batch, batch_id, log_path, riders_path, batch_rows), checkpoint)
    riders = read_version(stream.sparkSession, riders_path, RIDERS_SCHEMA, "session")
    return riders.join(names.select("transponder_id", F.col("name").alias("transponder_name")), "transponder_id", "left").select(
        "session", "transponder_id", "transponder_name", "fastest_lap_time", "average_lap_time", "slowest_lap_time")
