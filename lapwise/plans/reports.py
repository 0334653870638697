"""Report pages for every rider and every session in one job.

The numbers behind a rider's report page and a session's award page, for all
riders and sessions at once, written as one output per rider or session.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.labels import signed_two_decimals
from lapwise.functions.parsing import utc_date
from lapwise.operators import metrics, rankings, series
from lapwise.operators.metrics import SUMMARY_STAGES_SQL


def rider_event(laps: DataFrame) -> DataFrame:
    """Each rider's most frequent event name per session; ties by name, NULL when there is none."""
    counts = (
        laps.where(F.col("event_name").isNotNull())
        .groupBy("session", "transponder_id", "event_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("session", "transponder_id").agg(
        F.min_by("event_name", F.struct(-F.col("n"), F.col("event_name"))).alias("event_name")
    )


def rider_report(laps: DataFrame) -> DataFrame:
    """Per rider and session: event, date, three metrics, group means, differences and their labels."""
    summary = metrics.rider_summary(laps)
    groups = metrics.group_stats(summary)
    versus = metrics.rider_vs_group(summary, groups)
    dates = laps.groupBy("session").agg(utc_date(F.min("ts")).alias("report_date"))
    return (
        versus.join(groups.drop("riders"), "session", "inner")
        .join(dates, "session", "inner")
        .join(rider_event(laps), ["session", "transponder_id"], "left")
        .select(
            "session", "transponder_id", "event_name", "report_date",
            "total_distance_m", "fastest_lap_s", "avg_lap_time_s",
            "group_avg_distance_m", "group_avg_fastest_lap_s", "group_avg_lap_time_s",
            "distance_diff_m", "fastest_diff_s", "avg_diff_s",
            signed_two_decimals("distance_diff_m").alias("distance_label"),
            signed_two_decimals("fastest_diff_s").alias("fastest_label"),
            signed_two_decimals("avg_diff_s").alias("avg_label"),
        )
    )


def session_report(laps: DataFrame) -> DataFrame:
    """One row per session: rider count, worst lap, steadiest rider with mean lap, best rider, podium."""
    summary = metrics.rider_summary(laps)
    riders = summary.groupBy("session").agg(F.count(F.lit(1)).alias("riders"))
    worst = rankings.worst_lap_report(laps).select(
        "session", F.col("transponder_id").alias("worst_transponder_id"), "worst_lap_time"
    )
    steady = rankings.most_consistent_rider(series.rider_consistency(laps)).select(
        "session", F.col("transponder_id").alias("consistent_transponder_id"),
        F.col("mean").alias("consistent_mean"),
    )
    best = rankings.best_rider(summary).select(
        "session", F.col("transponder_id").alias("best_transponder_id"),
        F.col("avg_lap_time_s").alias("best_avg_lap_time"),
    )
    podium = rankings.podium(summary).groupBy("session").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("place", "transponder_id"))),
            lambda p: p["transponder_id"],
        ).alias("podium")
    )
    return (
        riders.join(worst, "session", "left")
        .join(steady, "session", "left")
        .join(best, "session", "left")
        .join(podium, "session", "left")
        .select(
            "session", "riders", "worst_transponder_id", "worst_lap_time",
            "consistent_transponder_id", "consistent_mean", "best_transponder_id",
            "best_avg_lap_time", "podium",
        )
    )


def write_rider_reports(reports: DataFrame, path: str) -> None:
    """One JSON record per rider, in one folder per session."""
    reports.write.mode("errorifexists").partitionBy("session").json(path)


def write_session_reports(reports: DataFrame, path: str) -> None:
    """One JSON output per session."""
    reports.write.mode("errorifexists").partitionBy("session").json(path)


RIDER_REPORT_SQL = f"""WITH {SUMMARY_STAGES_SQL},
events AS (
  SELECT session, transponder_id, event_name FROM (
    SELECT session, transponder_id, event_name, count(*) AS n FROM report
    WHERE event_name IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY session, transponder_id ORDER BY n DESC, event_name) = 1
),
dates AS (
  SELECT session, CAST(to_timestamp(min(ts) / 1e6) AT TIME ZONE 'UTC' AS DATE) AS report_date
  FROM report GROUP BY session
),
versus AS (
  SELECT s.*, g.group_avg_distance_m, g.group_avg_fastest_lap_s, g.group_avg_lap_time_s,
         s.total_distance_m - g.group_avg_distance_m AS distance_diff_m,
         s.fastest_lap_s - g.group_avg_fastest_lap_s AS fastest_diff_s,
         s.avg_lap_time_s - g.group_avg_lap_time_s AS avg_diff_s
  FROM summary s JOIN groups g USING (session)
)
SELECT v.session, v.transponder_id, e.event_name, d.report_date, v.total_distance_m,
       v.fastest_lap_s, v.avg_lap_time_s, v.group_avg_distance_m, v.group_avg_fastest_lap_s,
       v.group_avg_lap_time_s, v.distance_diff_m, v.fastest_diff_s, v.avg_diff_s,
       printf('%+.2f', v.distance_diff_m + 0.0) AS distance_label,
       printf('%+.2f', v.fastest_diff_s + 0.0) AS fastest_label,
       printf('%+.2f', v.avg_diff_s + 0.0) AS avg_label
FROM versus v JOIN dates d USING (session)
LEFT JOIN events e USING (session, transponder_id)"""
