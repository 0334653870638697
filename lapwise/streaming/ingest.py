"""Landing the hosted timing table's wide export as 7-field poller CSV files.

Each poll (micro-batch) reshapes the newly exported records into passings
within the date window, drops records already landed by earlier polls
(compared on all seven fields, NULL equal to NULL), writes the rest as one
headed CSV folder and records them in the landed-records log, and writes
nothing when no record is new.  The checkpoint and the log carry what was
landed across polls and restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from lapwise.config import INGEST_WINDOW_END_MS, INGEST_WINDOW_START_MS, POLLER_EVENT_NAME, POLLER_HEADER
from lapwise.sources.tables import RECORD_FIELDS
from lapwise.sources.timing_export import first_occurrences, with_device
from lapwise.streaming.runner import batch_path, read_batches, run_for, run_to_end, start, write_batch

LANDED_RECORDS_SCHEMA = StructType([
    StructField("transponder_id", StringType()),
    StructField("loop", StringType()),
    StructField("utc_timestamp", DoubleType()),
    StructField("utc_time", StringType()),
    StructField("lap_time", DoubleType()),
    StructField("event_name", StringType()),
    StructField("tracked_rider", StringType()),
    StructField("first", StructType([
        StructField("id", LongType()), StructField("loop_no", IntegerType()), StructField("device", StringType()),
    ])),
])


def land_batch(batch: DataFrame, batch_id: int, landing_path: str, records_path: str,
               start_ms: int, end_ms: int, event_name: str) -> None:
    """Log the records of one poll and land those that no earlier poll had, as poller files."""
    spark = batch.sparkSession
    seen = first_occurrences(batch, start_ms, end_ms, event_name)
    write_batch(seen.select(*[F.col(f.name).cast(f.dataType) for f in LANDED_RECORDS_SCHEMA.fields]),
                records_path, batch_id)
    logged = read_batches(spark, records_path, LANDED_RECORDS_SCHEMA)
    records = logged.where(F.col("batch_id") == batch_id)
    earlier = logged.where(F.col("batch_id") < batch_id)
    same = None
    for c in RECORD_FIELDS:
        cond = F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
        same = cond if same is None else same & cond
    fresh = records.alias("n").join(earlier.alias("o"), same, "left_anti")
    if fresh.isEmpty():
        return
    # Plain decimals with three fraction digits, under the poller's own header.
    texts = [F.col(c).cast("decimal(20,3)").cast("string") if c in ("utc_timestamp", "lap_time") else F.col(c)
             for c in RECORD_FIELDS]
    (
        fresh.select(*[text.alias(name) for text, name in zip(texts, POLLER_HEADER)])
        .write.mode("overwrite").option("header", True)
        .csv(batch_path(landing_path, batch_id))
    )


def timing_record_ingest(stream: DataFrame, landing_path: str, records_path: str, checkpoint: str,
                         start_ms: int = INGEST_WINDOW_START_MS, end_ms: int = INGEST_WINDOW_END_MS,
                         event_name: str = POLLER_EVENT_NAME, interval: str | None = None,
                         duration_s: float | None = None) -> DataFrame:
    """Land a stream of timing exports once, or every ``interval`` for ``duration_s`` seconds.

    An interval without a duration runs until the stream is stopped.  Returns
    every record landed so far.
    """
    def on_batch(batch, batch_id):
        land_batch(batch, batch_id, landing_path, records_path, start_ms, end_ms, event_name)

    if interval:
        run_for(start(stream, on_batch, checkpoint, processing_time=interval), duration_s)
    else:
        run_to_end(stream, on_batch, checkpoint)
    logged = read_batches(stream.sparkSession, records_path, LANDED_RECORDS_SCHEMA)
    return with_device(logged.groupBy(*RECORD_FIELDS).agg(F.min("first").alias("first")))
