"""Lap-time quartiles and 1.5 x IQR outlier fences per session.

Quartiles pool all laps of a session over its riders.  ``percentile`` is
exact with linear interpolation at position p(n-1); its aggregation buffer is
a map from distinct value to count that Spark fills map-side and merges, so a
session with billions of laps still needs only one entry per distinct lap
time (at most 37,001 for valid millisecond lap times).  Fences are one row per
session and are joined back to laps; adaptive execution broadcasts that side
once its real size is known to be small and falls back to a shuffle join
otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.config import FENCE_IQR_FACTOR
from lapwise.operators.cleaning import CLEANING_STAGES_SQL


def _fences(q1, q3, k: float):
    iqr = q3 - q1
    return iqr, q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr


def session_quartiles(laps: DataFrame, value: str = "lap_time", by=("session",),
                      k: float = FENCE_IQR_FACTOR) -> DataFrame:
    """Exact q1, median, q3, IQR and fences of ``value`` per group ``by``."""
    stats = laps.groupBy(*by).agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
    )
    q1, median, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    iqr, lower, upper = _fences(q1, q3, k)
    return stats.select(
        *by, "laps", q1.alias("q1"), median.alias("median"), q3.alias("q3"),
        iqr.alias("iqr"), lower.alias("lower_fence"), upper.alias("upper_fence"),
    )


def flag_fences(laps: DataFrame, fences: DataFrame, value: str = "lap_time",
                by=("session",)) -> DataFrame:
    """Laps with their group's ``lower`` and ``upper`` fence and ``inside`` (both ends included)."""
    bounds = fences.select(
        *by, F.col("lower_fence").alias("lower"), F.col("upper_fence").alias("upper")
    )
    return laps.join(bounds, list(by), "inner").withColumn(
        "inside", F.col(value).between(F.col("lower"), F.col("upper"))
    )


def session_lap_quartiles(laps: DataFrame) -> DataFrame:
    """Quartiles and fences per session, with the number of laps inside the fences."""
    fences = session_quartiles(laps)
    inside = (
        flag_fences(laps, fences)
        .groupBy("session")
        .agg(F.count(F.when(F.col("inside"), 1)).alias("fenced_laps"))
    )
    return fences.join(inside, "session", "inner")


def lap_fence_flags(laps: DataFrame) -> DataFrame:
    """Every lap marked inside or outside its session's fences."""
    return flag_fences(laps, session_quartiles(laps)).select(
        "seq", "session", "transponder_id", "lap_time", "lower", "upper", "inside"
    )


def approx_session_quartiles(laps: DataFrame, accuracy: int = 10_000,
                             k: float = FENCE_IQR_FACTOR) -> DataFrame:
    """Approximate quartiles per session from a mergeable quantile sketch.

    ``percentile_approx`` keeps a fixed-size sketch per session whatever the
    number of laps; every returned value is a lap time of the session whose
    rank is within ``laps / accuracy`` of the exact rank.
    """
    stats = laps.groupBy("session").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx(
            "lap_time", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy
        ).alias("q"),
    )
    q1, median, q3 = F.col("q")[0], F.col("q")[1], F.col("q")[2]
    _, lower, upper = _fences(q1, q3, k)
    return stats.select(
        "session", "laps", q1.alias("q1"), median.alias("median"), q3.alias("q3"),
        lower.alias("lower_fence"), upper.alias("upper_fence"),
    )


FENCE_STAGES_SQL = f"""{CLEANING_STAGES_SQL},
fences AS (
  SELECT session, count(*) AS laps,
         quantile_cont(lap_time, 0.25) AS q1, quantile_cont(lap_time, 0.5) AS median,
         quantile_cont(lap_time, 0.75) AS q3
  FROM live GROUP BY session
),
flagged AS (
  SELECT l.*, f.q1 - {FENCE_IQR_FACTOR} * (f.q3 - f.q1) AS lower,
         f.q3 + {FENCE_IQR_FACTOR} * (f.q3 - f.q1) AS upper
  FROM live l JOIN fences f USING (session)
)"""

SESSION_LAP_QUARTILES_SQL = f"""WITH {FENCE_STAGES_SQL}
SELECT f.session, f.laps, f.q1, f.median, f.q3, f.q3 - f.q1 AS iqr,
       f.q1 - {FENCE_IQR_FACTOR} * (f.q3 - f.q1) AS lower_fence,
       f.q3 + {FENCE_IQR_FACTOR} * (f.q3 - f.q1) AS upper_fence,
       (SELECT count(*) FROM flagged g
        WHERE g.session = f.session AND g.lap_time BETWEEN g.lower AND g.upper) AS fenced_laps
FROM fences f"""

LAP_FENCE_FLAGS_SQL = f"""WITH {FENCE_STAGES_SQL}
SELECT seq, session, transponder_id, lap_time, lower, upper,
       lap_time BETWEEN lower AND upper AS inside
FROM flagged"""
