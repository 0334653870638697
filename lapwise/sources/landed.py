"""Poller output files: new keys per file and a union with recorder passings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.sources.tables import RECORD_FIELDS


def new_landed_keys(landed: DataFrame) -> DataFrame:
    """Landed rows whose (rider, timestamp) text occurred in no earlier file.

    Files are ordered by landed time, then name.  The first file of each key
    comes from an aggregation (combined map-side), and rows are kept when
    their file is that first file, so repeats inside one file all stay.
    """
    file_order = F.struct("landed_at", "file_name")
    first = landed.groupBy("transponder_id", "utc_timestamp").agg(
        F.min(file_order).alias("first_file")
    )
    keyed = landed.alias("r").join(
        first.alias("f"),
        F.col("r.transponder_id").eqNullSafe(F.col("f.transponder_id"))
        & F.col("r.utc_timestamp").eqNullSafe(F.col("f.utc_timestamp")),
        "inner",
    )
    return keyed.where(
        F.col("f.first_file") == F.struct(F.col("r.landed_at"), F.col("r.file_name"))
    ).select(
        "r.file_name", "r.line_no", "r.transponder_id", "r.loop", "r.utc_timestamp", "r.lap_time"
    )


APPEND_COLUMNS = [
    "source", "seq", "recording", "file_name", "line_no", *RECORD_FIELDS[:5], "lap_speed",
    "event_name", "tracked_rider",
]


def append_passing_layouts(passings: DataFrame, landed: DataFrame) -> DataFrame:
    """Recorder and poller passings in one table, aligned by column name; absent columns are NULL."""
    recorder = passings.select(
        F.lit("recorder").alias("source"), "seq", "recording", *RECORD_FIELDS, "lap_speed"
    )
    poller = landed.select(F.lit("poller").alias("source"), "file_name", "line_no", *RECORD_FIELDS)
    return recorder.unionByName(poller, allowMissingColumns=True).select(*APPEND_COLUMNS)


NEW_LANDED_KEYS_SQL = """
WITH ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY landed_at, file_name) AS file_rank FROM landed_passings
),
firsts AS (
  SELECT transponder_id, utc_timestamp, min(file_rank) AS first_rank FROM ranked GROUP BY ALL
)
SELECT r.file_name, r.line_no, r.transponder_id, r.loop, r.utc_timestamp, r.lap_time
FROM ranked r JOIN firsts f
  ON r.transponder_id IS NOT DISTINCT FROM f.transponder_id
 AND r.utc_timestamp IS NOT DISTINCT FROM f.utc_timestamp
WHERE r.file_rank = f.first_rank"""

APPEND_PASSING_LAYOUTS_SQL = """
SELECT 'recorder' AS source, seq, recording, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no,
       transponder_id, loop, utc_timestamp, utc_time, lap_time, lap_speed, event_name, tracked_rider
FROM passings
UNION ALL
SELECT 'poller', NULL, NULL, file_name, line_no, transponder_id, loop, utc_timestamp, utc_time,
       lap_time, NULL, event_name, tracked_rider
FROM landed_passings"""
