"""Finding a rider's passings in the recorded video."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.config import FINISH_LOOP
from lapwise.operators.fences import FENCE_STAGES_SQL

RIDER = ["session", "transponder_id"]


def rider_video_index(passings: DataFrame, fastest: DataFrame) -> DataFrame:
    """The video segments of each rider's passings, with those that show the end of the fastest lap.

    ``passings`` are corrected passings at any loop, whose ``rec_segment_id``
    lists segments between semicolons; ``fastest`` holds each rider's
    ``fastest_ts`` per session.
    """
    segments = F.array_distinct(F.filter(
        F.transform(F.split("rec_segment_id", ";"), lambda segment: F.trim(segment)), lambda segment: segment != ""))
    shown = passings.where("rec_segment_id is not null").select(
        *RIDER, "ts", F.coalesce(F.col("tracked_rider") == "true", F.lit(False)).alias("tracked"),
        F.explode(segments).alias("segment_id")).groupBy(*RIDER, "segment_id").agg(
        F.count("*").alias("passings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.bool_or("tracked").alias("tracked"))
    # A lap ends at the finish loop, so only passings there are looked up.
    finishes = passings.where((F.col("loop") == FINISH_LOOP) & F.col("rec_segment_id").isNotNull())
    ends = finishes.join(fastest.select(*RIDER, F.col("fastest_ts").alias("ts")), [*RIDER, "ts"]).select(
        *RIDER, F.explode(segments).alias("segment_id"), F.lit(True).alias("fastest_lap"))
    return shown.join(ends, [*RIDER, "segment_id"], "left").withColumn(
        "fastest_lap", F.coalesce("fastest_lap", F.lit(False)))


RIDER_VIDEO_INDEX_SQL = f"""WITH {FENCE_STAGES_SQL},
fastest AS (
  SELECT session, transponder_id, arg_min(ts, (lap_time, ts, seq)) AS fastest_ts
  FROM flagged WHERE lap_time BETWEEN lower AND upper GROUP BY session, transponder_id
),
named AS (
  SELECT DISTINCT session, transponder_id, ts, coalesce(tracked_rider = 'true', false) AS tracked,
         trim(unnest(string_split(rec_segment_id, ';'))) AS segment_id
  FROM corrected
)
SELECT session, transponder_id, segment_id, count(*) AS passings, min(ts) AS first_ts, max(ts) AS last_ts,
       bool_or(tracked) AS tracked, coalesce(bool_or(ts = fastest_ts), false) AS fastest_lap
FROM named LEFT JOIN fastest USING (session, transponder_id)
WHERE segment_id <> '' GROUP BY ALL"""
