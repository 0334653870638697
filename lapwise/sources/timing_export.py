"""The wide export of the hosted timing table, reshaped into passings.

One record holds one lap of one tag: for each loop ``Lxx`` an epoch-millisecond
time ``lxx_rtc_time`` and a lap time ``lxx_lap_time``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.config import INGEST_WINDOW_END_MS, INGEST_WINDOW_START_MS, LOOPS, POLLER_EVENT_NAME
from lapwise.functions.parsing import utc_text
from lapwise.sources.tables import RECORD_FIELDS


def unpivot_timing_records(records: DataFrame) -> DataFrame:
    """One passing per record and loop whose time is recorded (not NULL, not 0).

    Repeated exports give repeated rows; no date window is applied.
    """
    cells = F.array(*[
        F.struct(
            F.lit(loop).alias("device"),
            F.lit(i + 1).alias("loop_no"),
            F.col(f"{loop.lower()}_rtc_time").alias("rtc_ms"),
            F.col(f"{loop.lower()}_lap_time").alias("lap_time"),
        )
        for i, loop in enumerate(LOOPS)
    ])
    return (
        records.select("id", "tag", "location", F.inline(cells))
        .where(F.col("rtc_ms").isNotNull() & (F.col("rtc_ms") != 0))
        .withColumn("lap_time", F.when(~F.isnan("lap_time"), F.col("lap_time")))
    )


def first_occurrences(records: DataFrame, start_ms: int = INGEST_WINDOW_START_MS,
                      end_ms: int = INGEST_WINDOW_END_MS,
                      event_name: str = POLLER_EVENT_NAME) -> DataFrame:
    """Distinct 7-field poller records within [start_ms, end_ms], with their first occurrence.

    ``loop`` is the record's venue code, as the hosted table's poller writes
    it.  ``first`` holds id, loop_no and device of the occurrence with the
    lowest id, then the lowest loop number.
    """
    cells = unpivot_timing_records(records).where(F.col("rtc_ms").between(start_ms, end_ms))
    rows = cells.select(
        F.col("tag").alias("transponder_id"),
        F.col("location").alias("loop"),
        (F.col("rtc_ms") / F.lit(1000.0)).alias("utc_timestamp"),
        utc_text(F.col("rtc_ms") * 1000).alias("utc_time"),
        "lap_time",
        F.lit(event_name).alias("event_name"),
        F.lit("").alias("tracked_rider"),
        "device", "id", "loop_no",
    )
    return rows.groupBy(*RECORD_FIELDS).agg(F.min(F.struct("id", "loop_no", "device")).alias("first"))


def with_device(occurrences: DataFrame) -> DataFrame:
    """Records with ``device``, the timing loop of their first occurrence."""
    return occurrences.select("transponder_id", "loop", F.col("first.device").alias("device"), "utc_timestamp",
                              "utc_time", "lap_time", "event_name", "tracked_rider")


def canonical_passings(records: DataFrame, start_ms: int = INGEST_WINDOW_START_MS,
                       end_ms: int = INGEST_WINDOW_END_MS,
                       event_name: str = POLLER_EVENT_NAME) -> DataFrame:
    """Passings in the 7-field poller form with their device, each distinct record once."""
    return with_device(first_occurrences(records, start_ms, end_ms, event_name))


def _cells_sql(loop_number: bool) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT id, tag, location, '{loop}' AS device, {loop.lower()}_rtc_time AS rtc_ms,
       CASE WHEN NOT isnan({loop.lower()}_lap_time) THEN {loop.lower()}_lap_time END AS lap_time"""
        + (f", {i + 1} AS loop_no" if loop_number else "")
        + f"""
FROM timing_records WHERE {loop.lower()}_rtc_time IS NOT NULL AND {loop.lower()}_rtc_time <> 0"""
        for i, loop in enumerate(LOOPS)
    )


UNPIVOT_TIMING_RECORDS_SQL = _cells_sql(loop_number=False)

TIMING_RECORD_INGEST_SQL = f"""
WITH cells AS ({_cells_sql(loop_number=True)}),
rows AS (
  SELECT tag AS transponder_id, location AS loop, device, rtc_ms / 1000.0 AS utc_timestamp,
         strftime(make_timestamp(rtc_ms * 1000), '%Y-%m-%d %H:%M:%S.%f') AS utc_time,
         lap_time, '{POLLER_EVENT_NAME}' AS event_name, '' AS tracked_rider, id, loop_no
  FROM cells WHERE rtc_ms BETWEEN {INGEST_WINDOW_START_MS} AND {INGEST_WINDOW_END_MS}
)
SELECT transponder_id, loop, first_device AS device, utc_timestamp, utc_time, lap_time, event_name,
       tracked_rider
FROM (
  SELECT transponder_id, loop, utc_timestamp, utc_time, lap_time, event_name, tracked_rider,
         arg_min(device, (id, loop_no)) AS first_device
  FROM rows
  GROUP BY transponder_id, loop, utc_timestamp, utc_time, lap_time, event_name, tracked_rider
)"""
