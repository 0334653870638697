"""What happens between the timing loops: sector times, missed finishes and slipstreams.

All three compare a passing only with others shortly before or after it.
Sessions are therefore cut into time slices, and passings near the edge of a
slice are copied into the neighbouring one, so no task has to hold all
passings of a rider or of a loop.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.config import (
    FINISH_LOOP, LAP_TIME_MAX_S, LAP_TIME_MIN_S, LOOPS, SECTOR_LENGTHS_M, SLIPSTREAM_GAP_S, TRACK_LENGTH_M,
)
from lapwise.functions.speed import total_distance_m
from lapwise.operators.cleaning import CLEANING_STAGES_SQL, corrected_passings

RIDER = ["session", "transponder_id"]
SLICE_S = 3600


def in_slices(rows: DataFrame, before_s: float = 0, after_s: float = 0) -> DataFrame:
    """Deal rows into time slices by ``ts``, each with all rows up to ``before_s`` before and ``after_s`` after its own.

    Adds ``slice`` and ``own``, which is false for rows copied from a neighbouring slice.
    """
    def slice_at(ts: Column) -> Column:
        return F.floor(ts / F.lit(max(SLICE_S, before_s, after_s) * 1e6))

    def micros(seconds: float) -> Column:
        return F.lit(round(seconds * 1e6))

    ts = F.col("ts")
    return rows.select(
        "*", F.explode(F.sequence(slice_at(ts - micros(after_s)), slice_at(ts + micros(before_s)))).alias("slice")
    ).withColumn("own", F.col("slice") == slice_at(ts))


def with_next(rows: DataFrame, within_s: float, *columns: str) -> DataFrame:
    """Add ``next_ts``, and ``next_`` of the other columns, from the rider's next row, if it is at most ``within_s`` later."""
    order = Window.partitionBy(*RIDER, "slice").orderBy("ts")
    following = F.lead(F.struct("ts", *columns)).over(order)
    near = F.when(F.col("_next.ts") - F.col("ts") <= round(within_s * 1e6), F.col("_next"))
    return (in_slices(rows, after_s=within_s).withColumn("_next", following).where("own").withColumn("_next", near)
            .select(*rows.columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in ("ts", *columns)]))


def valid_lap_time(seconds: str) -> Column:
    return F.col(seconds).between(LAP_TIME_MIN_S, LAP_TIME_MAX_S)


def loop_passings(passings: DataFrame) -> DataFrame:
    """Corrected passings at the track's seven timing loops, with any lap time."""
    return corrected_passings(passings).where(F.col("loop").isin(LOOPS)).select(*RIDER, "ts", "loop", "lap")


def rider_sector_times(passings: DataFrame) -> DataFrame:
    """Split times per rider and sector, beside the session's.

    ``passings`` are loop passings with valid lap times.  A sector runs from
    its loop to the next one.  A passing there counts only if it is the
    rider's very next and at most as late as the slowest lap, so a missed
    loop or a rest gives no split.
    """
    sector = F.array_position(F.array(*[F.lit(x) for x in LOOPS]), F.col("loop")).cast("int")
    next_loop = F.element_at(F.array(*[F.lit(x) for x in LOOPS[1:] + LOOPS[:1]]), F.col("sector"))
    length = F.element_at(F.array(*[F.lit(float(m)) for m in SECTOR_LENGTHS_M]), F.col("sector"))
    splits = (with_next(passings, LAP_TIME_MAX_S, "loop").withColumn("sector", sector).where(F.col("next_loop") == next_loop)
              .withColumn("split_s", (F.col("next_ts") - F.col("ts")) / 1e6))
    per_rider = splits.groupBy(*RIDER, "sector").agg(
        F.count("*").alias("splits"), F.min("split_s").alias("best_split_s"), F.avg("split_s").alias("mean_split_s"))
    return per_rider.select(
        *RIDER, "sector", length.alias("length_m"), "splits", "best_split_s", "mean_split_s",
        (length / F.col("mean_split_s") * 3.6).alias("mean_speed_kph"),
        F.avg("mean_split_s").over(Window.partitionBy("session", "sector")).alias("group_mean_split_s"))


def missed_lap_recovery(passings: DataFrame) -> DataFrame:
    """Lap counts and places after restoring finishes that the finish loop did not detect.

    ``passings`` are loop passings with any lap time.  A rider seen at the last
    loop and next at the second one has crossed the finish between them.  The
    moment follows from the distances, at even speed.
    """
    to_finish, from_finish = SECTOR_LENGTHS_M[-1], SECTOR_LENGTHS_M[0]
    recorded = F.col("loop") == FINISH_LOOP
    missed = (F.col("loop") == LOOPS[-1]) & (F.col("next_loop") == LOOPS[1])
    moment = F.col("ts") + F.round((F.col("next_ts") - F.col("ts")) * to_finish / (to_finish + from_finish)).cast("long")
    finishes = with_next(passings, LAP_TIME_MAX_S, "loop").where(recorded | missed).select(
        *RIDER, F.when(recorded, F.col("ts")).otherwise(moment).alias("ts"),
        (~recorded).alias("restored"), (recorded & valid_lap_time("lap")).alias("lap_recorded"))
    step = (F.col("next_ts") - F.col("ts")) / 1e6
    riders = with_next(finishes, LAP_TIME_MAX_S).groupBy(*RIDER).agg(
        F.count_if("lap_recorded").alias("recorded_laps"), F.count_if("restored").alias("restored_finishes"),
        F.count_if(step >= LAP_TIME_MIN_S).alias("laps"))
    place = F.row_number().over(Window.partitionBy("session").orderBy(F.desc("laps"), "transponder_id"))
    return riders.where("laps > 0").select(
        *RIDER, "recorded_laps", "restored_finishes", "laps", total_distance_m("laps").alias("total_distance_m"),
        place.alias("position"))


def slipstream_partners(passings: DataFrame, gap_s: float = SLIPSTREAM_GAP_S) -> DataFrame:
    """How often each rider passes a loop at most ``gap_s`` seconds after another rider.

    ``passings`` are loop passings with valid lap times.  Every passing gathers the
    riders just ahead of it, so riders who never come close are never paired.
    """
    just_before = Window.partitionBy("session", "loop", "slice").orderBy("ts").rangeBetween(-round(gap_s * 1e6), -1)
    ahead = (in_slices(passings, before_s=gap_s).withColumn("leaders", F.collect_set("transponder_id").over(just_before))
             .where("own"))
    # A passing also counts once without a leader, which gives the rider's number of passings.
    leaders = F.concat(F.array_remove("leaders", F.col("transponder_id")), F.array(F.lit(None).cast("string")))
    pairs = ahead.select(*RIDER, F.explode(leaders).alias("leader_id")).groupBy(*RIDER, "leader_id").agg(
        F.count("*").alias("followed"))
    every = F.max(F.when(F.col("leader_id").isNull(), F.col("followed"))).over(Window.partitionBy(*RIDER))
    return pairs.withColumn("passings", every).where("leader_id is not null").withColumn(
        "share", F.col("followed") / F.col("passings"))


# The same results as DuckDB statements, with whole sessions in one window.

_LOOPS_SQL = ", ".join(f"'{x}'" for x in LOOPS)

_TRACK_STAGES_SQL = f"""{CLEANING_STAGES_SQL},
at_loops AS (
  SELECT *, CAST(loop[3:] AS INTEGER) AS loop_no FROM corrected WHERE loop IN ({_LOOPS_SQL})
),
valid AS (
  SELECT * FROM at_loops WHERE lap BETWEEN {LAP_TIME_MIN_S} AND {LAP_TIME_MAX_S}
)"""

RIDER_SECTOR_TIMES_SQL = f"""WITH {_TRACK_STAGES_SQL},
stepped AS (
  SELECT *, lead(loop_no) OVER w AS next_no, (lead(ts) OVER w - ts) / 1e6 AS split_s
  FROM valid WINDOW w AS (PARTITION BY session, transponder_id ORDER BY ts)
),
sectors AS (
  SELECT session, transponder_id, loop_no AS sector,
         CAST({SECTOR_LENGTHS_M}[loop_no] AS DOUBLE) AS length_m, count(*) AS splits,
         min(split_s) AS best_split_s, avg(split_s) AS mean_split_s
  FROM stepped WHERE next_no = loop_no % 7 + 1 AND split_s <= {LAP_TIME_MAX_S} GROUP BY ALL
)
SELECT *, length_m / mean_split_s * 3.6 AS mean_speed_kph,
       avg(mean_split_s) OVER (PARTITION BY session, sector) AS group_mean_split_s
FROM sectors"""

MISSED_LAP_RECOVERY_SQL = f"""WITH {_TRACK_STAGES_SQL},
stepped AS (
  SELECT *, lead(loop_no) OVER w AS next_no, lead(ts) OVER w - ts AS gap
  FROM at_loops WINDOW w AS (PARTITION BY session, transponder_id ORDER BY ts)
),
finishes AS (
  SELECT session, transponder_id, ts, false AS restored FROM at_loops WHERE loop_no = 1
  UNION ALL
  SELECT session, transponder_id, ts + CAST(round(gap * 18 / 53) AS BIGINT), true
  FROM stepped WHERE loop_no = 7 AND next_no = 2 AND gap <= {LAP_TIME_MAX_S} * 1e6
),
steps AS (
  SELECT *, (ts - lag(ts) OVER (PARTITION BY session, transponder_id ORDER BY ts)) / 1e6 AS step FROM finishes
),
counted AS (
  SELECT session, transponder_id, count(*) FILTER (WHERE restored) AS restored_finishes,
         count(*) FILTER (WHERE step BETWEEN {LAP_TIME_MIN_S} AND {LAP_TIME_MAX_S}) AS laps
  FROM steps GROUP BY ALL
)
SELECT session, transponder_id,
       (SELECT count(*) FROM live l WHERE l.session = c.session AND l.transponder_id = c.transponder_id) AS recorded_laps,
       restored_finishes, laps, {TRACK_LENGTH_M} * laps AS total_distance_m,
       row_number() OVER (PARTITION BY session ORDER BY laps DESC, transponder_id) AS position
FROM counted c WHERE laps > 0"""

SLIPSTREAM_PARTNERS_SQL = f"""WITH {_TRACK_STAGES_SQL},
pairs AS (
  SELECT b.session, b.transponder_id, a.transponder_id AS leader_id, count(DISTINCT b.ts) AS followed
  FROM valid b JOIN valid a ON a.session = b.session AND a.loop = b.loop AND a.transponder_id <> b.transponder_id
   AND a.ts < b.ts AND a.ts >= b.ts - {SLIPSTREAM_GAP_S} * 1e6
  GROUP BY ALL
),
totals AS (SELECT session, transponder_id, count(*) AS passings FROM valid GROUP BY ALL)
SELECT session, transponder_id, leader_id, followed, passings, followed / passings AS share
FROM pairs JOIN totals USING (session, transponder_id)"""
