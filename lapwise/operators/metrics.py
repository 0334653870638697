"""Per-rider and per-session lap metrics.

All metrics are grouped aggregations (partial aggregation before the
shuffle), so a rider or session holding a large share of the laps costs
one small aggregation buffer per task, not one task holding all its laps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.config import FENCE_IQR_FACTOR, FINISH_LOOP, TRACK_LENGTH_M
from lapwise.functions.parsing import blank_to_null, blank_to_null_sql, is_blank, parse_decimal, parse_decimal_sql
from lapwise.functions.speed import total_distance_m
from lapwise.operators.cleaning import CLEANING_STAGES_SQL
from lapwise.operators.fences import FENCE_STAGES_SQL, flag_fences, session_quartiles

RIDER = ["session", "transponder_id"]


def _names(names: DataFrame) -> DataFrame:
    return names.select("transponder_id", "name")


def rider_average_lap(laps: DataFrame, names: DataFrame) -> DataFrame:
    """Mean lap time of every rider in every session, outliers included, with the registry name."""
    per_rider = laps.groupBy(*RIDER).agg(
        F.count(F.lit(1)).alias("laps"), F.avg("lap_time").alias("average_lap_time")
    )
    return per_rider.join(_names(names), "transponder_id", "left").select(
        "session", "transponder_id", "name", "laps", "average_lap_time"
    )


def _fenced_extreme(laps: DataFrame, fastest: bool) -> DataFrame:
    inside = flag_fences(laps, session_quartiles(laps)).where(F.col("inside"))
    # The earliest lap with the extreme time, then the lowest seq, wins the timestamp.
    if fastest:
        pick = F.min_by("ts", F.struct("lap_time", "ts", "seq"))
        value = F.min("lap_time")
        names = ("fastest_lap_time", "fastest_ts")
    else:
        pick = F.min_by("ts", F.struct(-F.col("lap_time"), "ts", "seq"))
        value = F.max("lap_time")
        names = ("slowest_lap_time", "slowest_ts")
    return inside.groupBy(*RIDER).agg(value.alias(names[0]), pick.alias(names[1]))


def rider_fastest_lap(laps: DataFrame) -> DataFrame:
    """Each rider's fastest lap per session among laps inside the session's fences."""
    return _fenced_extreme(laps, fastest=True)


def rider_slowest_lap(laps: DataFrame) -> DataFrame:
    """Each rider's slowest lap per session among laps inside the session's fences."""
    return _fenced_extreme(laps, fastest=False)


def rider_summary(laps: DataFrame, track_length_m: float = TRACK_LENGTH_M) -> DataFrame:
    """Report summary per rider and session: laps, distance, fastest and mean lap, no fences."""
    return laps.groupBy(*RIDER).agg(
        F.count(F.lit(1)).alias("total_laps"),
        F.min("lap_time").alias("fastest_lap_s"),
        F.avg("lap_time").alias("avg_lap_time_s"),
    ).select(
        *RIDER, "total_laps",
        total_distance_m("total_laps", track_length_m).alias("total_distance_m"),
        "fastest_lap_s", "avg_lap_time_s",
    )


def group_stats(summary: DataFrame) -> DataFrame:
    """Per session the plain means over riders (not weighted by laps) of distance, fastest and mean lap."""
    return summary.groupBy("session").agg(
        F.count(F.lit(1)).alias("riders"),
        F.avg("total_distance_m").alias("group_avg_distance_m"),
        F.avg("fastest_lap_s").alias("group_avg_fastest_lap_s"),
        F.avg("avg_lap_time_s").alias("group_avg_lap_time_s"),
    )


def rider_vs_group(summary: DataFrame, groups: DataFrame) -> DataFrame:
    """Each rider's distance, fastest and mean lap minus its session's group means."""
    return summary.join(groups, "session", "inner").select(
        *RIDER, "total_distance_m", "fastest_lap_s", "avg_lap_time_s",
        (F.col("total_distance_m") - F.col("group_avg_distance_m")).alias("distance_diff_m"),
        (F.col("fastest_lap_s") - F.col("group_avg_fastest_lap_s")).alias("fastest_diff_s"),
        (F.col("avg_lap_time_s") - F.col("group_avg_lap_time_s")).alias("avg_diff_s"),
    )


def rider_season_summary(laps: DataFrame, names: DataFrame,
                         track_length_m: float = TRACK_LENGTH_M) -> DataFrame:
    """Each rider over all sessions: sessions, laps, distance, best and lap-weighted mean lap, first and last lap."""
    # Per (rider, session) first, so the distinct-session count needs no extra shuffle of laps.
    per_session = laps.groupBy("transponder_id", "session").agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum("lap_time").alias("lap_sum"),
        F.min("lap_time").alias("fastest"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    season = per_session.groupBy("transponder_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("laps").alias("total_laps"),
        F.min("fastest").alias("fastest_lap_s"),
        (F.sum("lap_sum") / F.sum("laps")).alias("avg_lap_time_s"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )
    return season.join(_names(names), "transponder_id", "left").select(
        "transponder_id", "name", "sessions", "total_laps",
        total_distance_m("total_laps", track_length_m).alias("total_distance_m"),
        "fastest_lap_s", "avg_lap_time_s", "first_ts", "last_ts",
    )


def raw_laps(passings: DataFrame) -> DataFrame:
    """Laps under the raw file rules: finish-loop rows with a rider and a parsable lap time.

    Nothing else is removed: repeated rows count twice and any lap time counts.
    """
    return passings.where(
        (F.col("loop") == F.lit(FINISH_LOOP)) & ~is_blank("transponder_id")
    ).select(
        "seq", F.col("recording").alias("session"), "transponder_id",
        parse_decimal("lap_time").alias("lap_time"),
    ).where(F.col("lap_time").isNotNull())


def raw_file_metrics(passings: DataFrame) -> DataFrame:
    """Per recording and rider: laps, mean of all raw laps, fenced fastest and slowest."""
    laps = raw_laps(passings)
    flagged = flag_fences(laps, session_quartiles(laps))
    inside_lap = F.when(F.col("inside"), F.col("lap_time"))
    return flagged.groupBy(*RIDER).agg(
        F.count(F.lit(1)).alias("laps"),
        F.avg("lap_time").alias("average_lap_time"),
        F.min(inside_lap).alias("fastest_lap_time"),
        F.max(inside_lap).alias("slowest_lap_time"),
    ).withColumnRenamed("session", "recording")


def session_roster(passings: DataFrame, laps: DataFrame) -> DataFrame:
    """Per recording: riders and laps with live laps, their events, loops seen and time span."""
    # Distinct values first, so each collected list holds one entry per distinct value.
    seen = passings.select("recording", F.when(~is_blank("loop"), F.col("loop")).alias("loop")).distinct()
    loops = seen.groupBy("recording").agg(F.array_sort(F.collect_list("loop")).alias("loops"))
    per_event = laps.groupBy(F.col("session").alias("recording"), "transponder_id", "event_name").agg(
        F.count("*").alias("laps"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    per_session = per_event.groupBy("recording").agg(
        F.count_distinct("transponder_id").alias("riders"), F.sum("laps").alias("laps"),
        F.array_sort(F.collect_set("event_name")).alias("events"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return loops.join(per_session, "recording", "left").select(
        "recording",
        F.coalesce("riders", F.lit(0)).alias("riders"),
        F.coalesce("laps", F.lit(0)).alias("laps"),
        F.coalesce("events", F.array().cast("array<string>")).alias("events"),
        "loops", "first_ts", "last_ts")


RIDER_AVERAGE_LAP_SQL = f"""WITH {CLEANING_STAGES_SQL}
SELECT l.session, l.transponder_id, n.name, count(*) AS laps, avg(l.lap_time) AS average_lap_time
FROM live l LEFT JOIN transponder_names n USING (transponder_id)
GROUP BY l.session, l.transponder_id, n.name"""

RIDER_FASTEST_LAP_SQL = f"""WITH {FENCE_STAGES_SQL}
SELECT session, transponder_id, min(lap_time) AS fastest_lap_time,
       arg_min(ts, (lap_time, ts, seq)) AS fastest_ts
FROM flagged WHERE lap_time BETWEEN lower AND upper GROUP BY session, transponder_id"""

RIDER_SLOWEST_LAP_SQL = f"""WITH {FENCE_STAGES_SQL}
SELECT session, transponder_id, max(lap_time) AS slowest_lap_time,
       arg_min(ts, (-lap_time, ts, seq)) AS slowest_ts
FROM flagged WHERE lap_time BETWEEN lower AND upper GROUP BY session, transponder_id"""

SUMMARY_STAGES_SQL = f"""{CLEANING_STAGES_SQL},
summary AS (
  SELECT session, transponder_id, count(*) AS total_laps,
         {TRACK_LENGTH_M} * count(*) AS total_distance_m,
         min(lap_time) AS fastest_lap_s, avg(lap_time) AS avg_lap_time_s
  FROM report GROUP BY session, transponder_id
),
groups AS (
  SELECT session, count(*) AS riders, avg(total_distance_m) AS group_avg_distance_m,
         avg(fastest_lap_s) AS group_avg_fastest_lap_s, avg(avg_lap_time_s) AS group_avg_lap_time_s
  FROM summary GROUP BY session
)"""

RIDER_SUMMARY_SQL = f"WITH {SUMMARY_STAGES_SQL}\nSELECT * FROM summary"

GROUP_STATS_SQL = f"WITH {SUMMARY_STAGES_SQL}\nSELECT * FROM groups"

RIDER_VS_GROUP_SQL = f"""WITH {SUMMARY_STAGES_SQL}
SELECT s.session, s.transponder_id, s.total_distance_m, s.fastest_lap_s, s.avg_lap_time_s,
       s.total_distance_m - g.group_avg_distance_m AS distance_diff_m,
       s.fastest_lap_s - g.group_avg_fastest_lap_s AS fastest_diff_s,
       s.avg_lap_time_s - g.group_avg_lap_time_s AS avg_diff_s
FROM summary s JOIN groups g USING (session)"""

RIDER_SEASON_SUMMARY_SQL = f"""WITH {CLEANING_STAGES_SQL}
SELECT r.transponder_id, n.name, count(DISTINCT r.session) AS sessions, count(*) AS total_laps,
       {TRACK_LENGTH_M} * count(*) AS total_distance_m, min(r.lap_time) AS fastest_lap_s,
       avg(r.lap_time) AS avg_lap_time_s, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM report r LEFT JOIN transponder_names n USING (transponder_id)
GROUP BY r.transponder_id, n.name"""

RAW_FILE_METRICS_SQL = f"""
WITH raw AS (
  SELECT recording, transponder_id, {parse_decimal_sql("lap_time")} AS lap
  FROM passings
  WHERE loop = '{FINISH_LOOP}' AND {blank_to_null_sql("transponder_id")} IS NOT NULL
),
laps AS (SELECT * FROM raw WHERE lap IS NOT NULL),
fences AS (
  SELECT recording, quantile_cont(lap, 0.25) AS q1, quantile_cont(lap, 0.75) AS q3
  FROM laps GROUP BY recording
),
flagged AS (
  SELECT l.*, lap BETWEEN q1 - {FENCE_IQR_FACTOR} * (q3 - q1)
                  AND q3 + {FENCE_IQR_FACTOR} * (q3 - q1) AS inside
  FROM laps l JOIN fences USING (recording)
)
SELECT recording, transponder_id, count(*) AS laps, avg(lap) AS average_lap_time,
       min(lap) FILTER (WHERE inside) AS fastest_lap_time,
       max(lap) FILTER (WHERE inside) AS slowest_lap_time
FROM flagged GROUP BY recording, transponder_id"""

SESSION_ROSTER_SQL = f"""WITH {CLEANING_STAGES_SQL},
recordings AS (SELECT DISTINCT recording FROM passings),
loops AS (
  SELECT recording, list_sort(list(DISTINCT loop)) AS loops FROM passings
  WHERE {blank_to_null_sql("loop")} IS NOT NULL GROUP BY recording
),
per_session AS (
  SELECT session AS recording, count(DISTINCT transponder_id) AS riders, count(*) AS laps,
         list_sort(list(DISTINCT event_name) FILTER (WHERE event_name IS NOT NULL)) AS events,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM live GROUP BY session
)
SELECT r.recording, coalesce(p.riders, 0) AS riders, coalesce(p.laps, 0) AS laps,
       coalesce(p.events, []::VARCHAR[]) AS events, coalesce(l.loops, []::VARCHAR[]) AS loops,
       p.first_ts, p.last_ts
FROM recordings r LEFT JOIN per_session p USING (recording) LEFT JOIN loops l USING (recording)"""


def approx_event_riders(passings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct riders and exact passings per event and UTC day.

    ``approx_count_distinct`` is a HyperLogLog++ sketch of fixed size per
    group, merged map-side, so a huge event-day never needs its rider set in
    memory.
    """
    from lapwise.functions.parsing import parse_epoch_micros, utc_date

    rows = passings.select(
        blank_to_null("event_name").alias("event_name"),
        blank_to_null("transponder_id").alias("transponder_id"),
        parse_epoch_micros(blank_to_null("utc_timestamp")).alias("ts"),
    ).where(F.col("transponder_id").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("event_name", utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("transponder_id", relative_sd).alias("riders"),
        F.count(F.lit(1)).alias("passings"),
    )
