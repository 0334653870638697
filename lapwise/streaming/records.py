"""Landed poller records seen once across polls and poller restarts.

A poller that restarts lands every earlier passing of the session again.  A
streaming aggregation keyed by the seven record fields (NULL equal to NULL)
keeps one state entry per distinct record in the checkpoint, so a record is
recognised however many files and restarts later it reappears.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lapwise.sources.tables import RECORD_FIELDS
from lapwise.streaming.runner import latest_per_key, read_batches, run_to_end, write_batch

RECORDS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RECORD_FIELDS]
    + [
        StructField("first", StructType([
            StructField("landed_at", TimestampType()),
            StructField("file_name", StringType()),
            StructField("line_no", LongType()),
        ])),
        StructField("copies", LongType()),
    ]
)


def distinct_records(stream: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """One row per distinct 7-field record: its first occurrence and how often it occurred."""
    seen = stream.groupBy(*RECORD_FIELDS).agg(
        F.min(F.struct("landed_at", "file_name", "line_no")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    run_to_end(seen, lambda batch, batch_id: write_batch(batch, out_path, batch_id),
               checkpoint, output_mode="update")
    latest = latest_per_key(read_batches(stream.sparkSession, out_path, RECORDS_SCHEMA), RECORD_FIELDS)
    return latest.select(
        *RECORD_FIELDS,
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.line_no").alias("first_line_no"),
        "copies",
    )
