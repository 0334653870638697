"""Per-lap series over each rider's laps in a session, in time order (ts, then seq).

Rolling statistics are row-frame window functions over one partition per
(session, rider); all series share that partitioning, so a chain of them
costs one shuffle of the laps.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.config import (
    ACCELERATION_WINDOW, CONSISTENCY_MIN_LAPS, CONSISTENCY_WINDOW, GAUSSIAN_RADIUS,
    GAUSSIAN_SIGMA, TRACK_LENGTH_M,
)
from lapwise.functions.speed import speed_kph, speed_mps
from lapwise.operators.cleaning import CLEANING_STAGES_SQL
from lapwise.operators.metrics import SUMMARY_STAGES_SQL

RIDER = ["session", "transponder_id"]


def rider_order() -> Window:
    """A rider's laps in a session, in time order."""
    return Window.partitionBy(*RIDER).orderBy("ts", "seq")


def rider_laps() -> Window:
    """All of a rider's laps in a session, unordered."""
    return Window.partitionBy(*RIDER)


def with_rolling_std(laps: DataFrame, window: int = CONSISTENCY_WINDOW) -> DataFrame:
    """Adds ``lap_no`` (1-based) and ``rolling_std``: sample std of the lap and up to ``window - 1`` before it.

    The first lap has no spread and gets NULL.
    """
    w = rider_order()
    return (
        laps.withColumn("lap_no", F.row_number().over(w))
        .withColumn(
            "rolling_std",
            F.when(
                F.col("lap_no") > 1,
                F.stddev_samp("lap_time").over(w.rowsBetween(-(window - 1), 0)),
            ),
        )
    )


def rider_consistency(laps: DataFrame, min_laps: int = CONSISTENCY_MIN_LAPS,
                      window: int = CONSISTENCY_WINDOW) -> DataFrame:
    """Pacing consistency of riders with more than ``min_laps`` laps.

    std and mean of lap times, cv = std / mean, and rolling_variability = mean
    of the rolling standard deviation from the second lap on.
    """
    stats = with_rolling_std(laps, window).groupBy(*RIDER).agg(
        F.count(F.lit(1)).alias("laps"),
        F.stddev_samp("lap_time").alias("std"),
        F.avg("lap_time").alias("mean"),
        F.avg("rolling_std").alias("rolling_variability"),
    )
    return stats.where(F.col("laps") > min_laps).select(
        *RIDER, "laps", "std", "mean", F.try_divide("std", "mean").alias("cv"),
        "rolling_variability",
    )


def lap_acceleration_series(laps: DataFrame, window: int = ACCELERATION_WINDOW,
                            track_length_m: float = TRACK_LENGTH_M) -> DataFrame:
    """Per lap: speed (m/s), change of speed per second since the previous lap, and its rolling maximum.

    The change spans any rest between the laps; it is NULL for the first lap
    and when both laps share a timestamp.
    """
    w = rider_order()
    speed = speed_mps("lap_time", track_length_m)
    gap_s = (F.col("ts") - F.lag("ts").over(w)) / F.lit(1e6)
    return (
        laps.withColumn("speed", speed)
        .withColumn("acceleration", F.try_divide(F.col("speed") - F.lag("speed").over(w), gap_s))
        .withColumn("rolling_max", F.max("acceleration").over(w.rowsBetween(-(window - 1), 0)))
        .select("seq", *RIDER, "ts", "lap_time", "speed", "acceleration", "rolling_max")
    )


def rider_peak_acceleration(accelerations: DataFrame) -> DataFrame:
    """Each rider's highest lap-to-lap acceleration per session (may be negative; NULL with one lap)."""
    return accelerations.groupBy(*RIDER).agg(
        F.count(F.lit(1)).alias("laps"), F.max("acceleration").alias("peak_acceleration")
    )


def lap_time_series(laps: DataFrame, groups: DataFrame) -> DataFrame:
    """Per lap: 0-based lap number, seconds since the rider's first lap, lap time, rider and group mean."""
    w = rider_order()
    return (
        laps.select(
            *RIDER, "seq",
            (F.row_number().over(w) - 1).alias("lap_index"),
            ((F.col("ts") - F.min("ts").over(rider_laps())) / F.lit(1e6)).alias("elapsed_s"),
            "lap_time",
            F.avg("lap_time").over(rider_laps()).alias("rider_mean"),
        )
        .join(groups.select("session", F.col("group_avg_lap_time_s").alias("group_mean")),
              "session", "inner")
        .select(*RIDER, "seq", "lap_index", "elapsed_s", "lap_time", "rider_mean", "group_mean")
    )


def speed_series(laps: DataFrame, focus: str | None,
                 track_length_m: float = TRACK_LENGTH_M) -> DataFrame:
    """Per lap of every rider: seconds since the rider's first lap, km/h, and whether it is the focus rider."""
    focus_col = F.lit(focus).cast("string")
    return laps.select(
        *RIDER, "seq", "ts",
        ((F.col("ts") - F.min("ts").over(rider_laps())) / F.lit(1e6)).alias("elapsed_s"),
        speed_kph("lap_time", track_length_m).alias("speed_kph"),
        F.coalesce(F.col("transponder_id") == focus_col, F.lit(False)).alias("is_focus"),
    )


def gaussian_weights(sigma: float = GAUSSIAN_SIGMA, radius: int = GAUSSIAN_RADIUS) -> list[float]:
    """Normalised Gaussian kernel weights for offsets -radius..radius."""
    raw = [math.exp(-(d * d) / (2.0 * sigma * sigma)) for d in range(-radius, radius + 1)]
    total = sum(raw)
    return [r / total for r in raw]


def gaussian_speed(series: DataFrame, sigma: float = GAUSSIAN_SIGMA,
                   radius: int = GAUSSIAN_RADIUS) -> DataFrame:
    """Gaussian-smoothed speed per lap, reflected at both ends of each rider's series.

    Position j of n takes sum over d of w(d) * x[r(j + d)], where r reflects
    an index into 0..n-1 (m = i mod 2n, r = min(m, 2n - 1 - m)).  Every
    reflected index lies within ``radius`` laps of j, so the values come from
    a row frame of +-radius laps and the sum is a higher-order function over
    that small array, all inside the JVM.
    """
    w = Window.partitionBy(*RIDER).orderBy("ts", "seq")
    weights = gaussian_weights(sigma, radius)
    framed = series.select(
        *RIDER, "seq", "speed_kph",
        (F.row_number().over(w) - 1).alias("j"),
        F.count(F.lit(1)).over(rider_laps()).alias("n"),
        F.collect_list("speed_kph").over(w.rowsBetween(-radius, radius)).alias("near"),
    )
    smoothed = F.expr(
        f"""aggregate(
              sequence(-{radius}, {radius}), CAST(0 AS DOUBLE),
              (acc, d) -> acc + array({", ".join(repr(x) for x in weights)})[d + {radius}]
                * near[
                    least(pmod(j + d, 2 * n), 2 * n - 1 - pmod(j + d, 2 * n))
                    - greatest(j - {radius}, 0)
                  ])"""
    )
    return framed.select(*RIDER, "seq", "speed_kph", smoothed.alias("smoothed_kph"))


def centered_speed(series: DataFrame) -> DataFrame:
    """Centred three-lap mean of speed: the lap and its neighbours that exist."""
    w = Window.partitionBy(*RIDER).orderBy("ts", "seq")
    return series.select(
        *RIDER, "seq", "speed_kph",
        F.avg("speed_kph").over(w.rowsBetween(-1, 1)).alias("centered_kph"),
    )


RIDER_CONSISTENCY_SQL = f"""WITH {CLEANING_STAGES_SQL},
rolled AS (
  SELECT session, transponder_id, lap_time,
         row_number() OVER w AS lap_no,
         stddev_samp(lap_time) OVER (w ROWS BETWEEN {CONSISTENCY_WINDOW - 1} PRECEDING AND CURRENT ROW) AS rs
  FROM live WINDOW w AS (PARTITION BY session, transponder_id ORDER BY ts, seq)
)
SELECT session, transponder_id, count(*) AS laps, stddev_samp(lap_time) AS std,
       avg(lap_time) AS mean, stddev_samp(lap_time) / avg(lap_time) AS cv,
       avg(rs) FILTER (WHERE lap_no > 1) AS rolling_variability
FROM rolled GROUP BY session, transponder_id HAVING count(*) > {CONSISTENCY_MIN_LAPS}"""

ACCELERATION_STAGES_SQL = f"""{CLEANING_STAGES_SQL},
sped AS (
  SELECT *, {TRACK_LENGTH_M} / lap_time AS speed,
         lag({TRACK_LENGTH_M} / lap_time) OVER w AS prev_speed, lag(ts) OVER w AS prev_ts
  FROM live WINDOW w AS (PARTITION BY session, transponder_id ORDER BY ts, seq)
),
accel AS (
  SELECT *, CASE WHEN ts <> prev_ts THEN (speed - prev_speed) / ((ts - prev_ts) / 1e6) END
            AS acceleration
  FROM sped
)"""

LAP_ACCELERATION_SERIES_SQL = f"""WITH {ACCELERATION_STAGES_SQL}
SELECT seq, session, transponder_id, ts, lap_time, speed, acceleration,
       max(acceleration) OVER (PARTITION BY session, transponder_id ORDER BY ts, seq
                               ROWS BETWEEN {ACCELERATION_WINDOW - 1} PRECEDING AND CURRENT ROW)
         AS rolling_max
FROM accel"""

RIDER_PEAK_ACCELERATION_SQL = f"""WITH {ACCELERATION_STAGES_SQL}
SELECT session, transponder_id, count(*) AS laps, max(acceleration) AS peak_acceleration
FROM accel GROUP BY session, transponder_id"""

LAP_TIME_SERIES_SQL = f"""WITH {SUMMARY_STAGES_SQL}
SELECT r.session, r.transponder_id, r.seq,
       row_number() OVER (PARTITION BY r.session, r.transponder_id ORDER BY r.ts, r.seq) - 1
         AS lap_index,
       (r.ts - min(r.ts) OVER (PARTITION BY r.session, r.transponder_id)) / 1e6 AS elapsed_s,
       r.lap_time,
       avg(r.lap_time) OVER (PARTITION BY r.session, r.transponder_id) AS rider_mean,
       g.group_avg_lap_time_s AS group_mean
FROM report r JOIN groups g USING (session)"""
