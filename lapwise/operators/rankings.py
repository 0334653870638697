"""Leaderboards, top-k lists and session awards.

Rankings run over per-rider results (one row per rider and session), never
over raw laps.  ``row_number() <= k`` is planned as a window group limit,
so every task keeps only its own top k per session before the shuffle.
Single winners per session are ``min_by`` aggregations with an explicit
tie-break struct, which also combine map-side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.config import CONSISTENCY_SHORTLIST, PAGE_SIZE, PODIUM_SIZE, TOP_FASTEST
from lapwise.functions.labels import laps_label
from lapwise.operators.cleaning import CLEANING_STAGES_SQL
from lapwise.operators.fences import FENCE_STAGES_SQL
from lapwise.operators.metrics import SUMMARY_STAGES_SQL
from lapwise.operators.series import ACCELERATION_STAGES_SQL, RIDER_CONSISTENCY_SQL


def _rank(df: DataFrame, name: str, *order: Column, by=("session",)) -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def _winner(df: DataFrame, order: list[Column], columns: list[str], by=("session",)) -> DataFrame:
    """One row per group: the row that sorts first by ``order``."""
    row = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(*by).agg(F.min_by(row, F.struct(*order)).alias("w")).select(*by, "w.*")


def registered(df: DataFrame, names: DataFrame) -> DataFrame:
    """Rows whose transponder has a registry entry (even one with a NULL name), with the name."""
    return df.drop("name").join(names.select("transponder_id", "name"), "transponder_id", "inner")


def average_leaderboard(averages: DataFrame, names: DataFrame) -> DataFrame:
    """Registered riders of each session by mean lap time, fastest first; ties by id."""
    ranked = _rank(
        registered(averages, names), "position",
        F.col("average_lap_time").asc_nulls_last(), F.col("transponder_id"),
    )
    return ranked.select("session", "position", "transponder_id", "name", "laps", "average_lap_time")


def leaderboard_page(board: DataFrame, page: int = 1, page_size: int = PAGE_SIZE) -> DataFrame:
    """One page of each session's leaderboard with page count and wrapping next and previous pages."""
    counted = board.withColumn(
        "pages",
        F.ceil(F.max("position").over(Window.partitionBy("session")) / F.lit(page_size)).cast("int"),
    )
    first = (page - 1) * page_size + 1
    last = page * page_size
    return counted.where(F.col("position").between(first, last)).select(
        "session", "position", "transponder_id", "name", "average_lap_time",
        F.lit(page).alias("page"), "pages",
        F.when(F.lit(page) >= F.col("pages"), F.lit(1)).otherwise(F.lit(page + 1)).alias("next_page"),
        (F.col("pages") if page == 1 else F.lit(page - 1)).alias("previous_page"),
    )


def top_fastest_laps(fastest: DataFrame, names: DataFrame, k: int = TOP_FASTEST) -> DataFrame:
    """The k best fenced personal bests of each session, one per registered rider."""
    ranked = _rank(registered(fastest, names), "rank", F.col("fastest_lap_time"), F.col("transponder_id"))
    return ranked.where(F.col("rank") <= k).select(
        "session", "rank", "transponder_id", "name", "fastest_lap_time"
    )


def worst_lap(laps: DataFrame, columns: list[str]) -> DataFrame:
    """The slowest lap of each session; ties by transponder id, then ts, then seq."""
    order = [-F.col("lap_time"), F.col("transponder_id"), F.col("ts"), F.col("seq")]
    return _winner(laps, order, columns)


def worst_lap_live(flagged: DataFrame, names: DataFrame) -> DataFrame:
    """The slowest live lap inside its session's fences, with the rider's registry name."""
    inside = flagged.where(F.col("inside")).withColumnRenamed("lap_time", "worst_lap_time")
    worst = _winner(
        inside,
        [-F.col("worst_lap_time"), F.col("transponder_id"), F.col("ts"), F.col("seq")],
        ["transponder_id", "worst_lap_time", "ts", "seq"],
    )
    return worst.join(names.select("transponder_id", "name"), "transponder_id", "left").select(
        "session", "transponder_id", "name", "worst_lap_time", "ts", "seq"
    )


def worst_lap_report(laps: DataFrame) -> DataFrame:
    """The slowest report lap of each session, unfenced."""
    return worst_lap(laps, ["transponder_id", "lap_time", "seq"]).select(
        "session", "transponder_id", F.col("lap_time").alias("worst_lap_time"), "seq"
    )


def most_consistent_rider(consistency: DataFrame, names: DataFrame | None = None,
                          shortlist: int = CONSISTENCY_SHORTLIST) -> DataFrame:
    """Among each session's ``shortlist`` lowest rolling variabilities, the lowest cv.

    A rider with the session's lowest cv outside the shortlist does not win.
    """
    short = _rank(
        consistency, "steady_rank",
        F.col("rolling_variability").asc_nulls_last(), F.col("transponder_id"),
    ).where(F.col("steady_rank") <= shortlist)
    winner = _winner(
        short,
        [F.col("cv").isNull(), F.col("cv"), F.col("rolling_variability"), F.col("transponder_id")],
        ["transponder_id", "laps", "std", "mean", "cv", "rolling_variability"],
    )
    if names is None:
        return winner
    return winner.join(names.select("transponder_id", "name"), "transponder_id", "left").select(
        "session", "transponder_id", "name", "laps", "std", "mean", "cv", "rolling_variability"
    )


def strongest_accelerator(peaks: DataFrame) -> DataFrame:
    """Each session's rider with the highest peak acceleration; riders without one never win."""
    return _winner(
        peaks.where(F.col("peak_acceleration").isNotNull()),
        [-F.col("peak_acceleration"), F.col("transponder_id")],
        ["transponder_id", "laps", "peak_acceleration"],
    )


def best_rider(summary: DataFrame) -> DataFrame:
    """Each session's rider with the lowest mean report lap; no lap minimum."""
    return _winner(
        summary,
        [F.col("avg_lap_time_s"), F.col("transponder_id")],
        ["transponder_id", "avg_lap_time_s", "total_laps"],
    )


def standings(summary: DataFrame) -> DataFrame:
    """All riders of each session numbered by report laps, most first; ties by id."""
    ranked = _rank(summary, "position", F.col("total_laps").desc(), F.col("transponder_id"))
    return ranked.select(
        "session", "position", "transponder_id", "total_laps", "total_distance_m",
        "fastest_lap_s", "avg_lap_time_s",
    )


def podium(summary: DataFrame, size: int = PODIUM_SIZE) -> DataFrame:
    """The riders with the most report laps in each session, labelled ``id (n laps)``."""
    ranked = _rank(summary, "place", F.col("total_laps").desc(), F.col("transponder_id"))
    return ranked.where(F.col("place") <= size).select(
        "session", "place", "transponder_id", "total_laps",
        laps_label("transponder_id", "total_laps").alias("label"),
    )


def fastest_lap_comparison(summary: DataFrame, focus: str | None) -> DataFrame:
    """All riders of each session by unfenced fastest report lap, the focus rider flagged."""
    ranked = _rank(summary, "rank", F.col("fastest_lap_s"), F.col("transponder_id"))
    return ranked.select(
        "session", "transponder_id", "fastest_lap_s", "rank",
        F.coalesce(F.col("transponder_id") == F.lit(focus).cast("string"), F.lit(False)).alias("is_focus"),
    )


def event_leaderboard(laps: DataFrame) -> DataFrame:
    """Riders ranked by mean live lap within each event, over all its sessions."""
    per_session = laps.where(F.col("event_name").isNotNull()).groupBy(
        "event_name", "transponder_id", "session"
    ).agg(F.count(F.lit(1)).alias("laps"), F.sum("lap_time").alias("lap_sum"))
    per_event = per_session.groupBy("event_name", "transponder_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("laps").alias("laps"),
        (F.sum("lap_sum") / F.sum("laps")).alias("average_lap_time"),
    )
    ranked = _rank(per_event, "position", F.col("average_lap_time"), F.col("transponder_id"),
                   by=("event_name",))
    return ranked.select("event_name", "transponder_id", "sessions", "laps", "average_lap_time", "position")


def rider_session_progress(summary: DataFrame, laps: DataFrame) -> DataFrame:
    """Each rider's sessions in time order with fastest and mean lap and the change in mean lap."""
    starts = laps.groupBy("session").agg(F.min("ts").alias("session_start"))
    w = Window.partitionBy("transponder_id").orderBy("session_start", "session")
    return summary.join(starts, "session", "inner").select(
        "transponder_id", "session", "session_start",
        F.row_number().over(w).alias("session_no"),
        "fastest_lap_s", "avg_lap_time_s",
        (F.col("avg_lap_time_s") - F.lag("avg_lap_time_s").over(w)).alias("avg_change_s"),
    )


def newest_session(laps: DataFrame, passings: DataFrame) -> DataFrame:
    """The recording whose first arrived row is latest among recordings with at least one lap."""
    first_seq = passings.groupBy("recording").agg(F.min("seq").alias("first_seq"))
    with_laps = laps.select(F.col("session").alias("recording")).distinct()
    return (
        first_seq.join(with_laps, "recording", "left_semi")
        .agg(F.max_by("recording", "first_seq").alias("session"))
        .where(F.col("session").isNotNull())
    )


AVERAGE_BOARD_STAGES_SQL = f"""{CLEANING_STAGES_SQL},
averages AS (
  SELECT session, transponder_id, count(*) AS laps, avg(lap_time) AS average_lap_time
  FROM live GROUP BY session, transponder_id
),
board AS (
  SELECT a.session,
         row_number() OVER (PARTITION BY a.session ORDER BY a.average_lap_time, a.transponder_id)
           AS position,
         a.transponder_id, n.name, a.laps, a.average_lap_time
  FROM averages a JOIN transponder_names n USING (transponder_id)
)"""

AVERAGE_LEADERBOARD_SQL = f"WITH {AVERAGE_BOARD_STAGES_SQL}\nSELECT * FROM board"

LEADERBOARD_PAGE_SQL = f"""WITH {AVERAGE_BOARD_STAGES_SQL},
paged AS (
  SELECT *, CAST(ceil(max(position) OVER (PARTITION BY session) / {PAGE_SIZE}) AS INTEGER) AS pages
  FROM board
)
SELECT session, position, transponder_id, name, average_lap_time, 1 AS page, pages,
       CASE WHEN 1 >= pages THEN 1 ELSE 2 END AS next_page, pages AS previous_page
FROM paged WHERE position BETWEEN 1 AND {PAGE_SIZE}"""

TOP_FASTEST_LAPS_SQL = f"""WITH {FENCE_STAGES_SQL},
fastest AS (
  SELECT session, transponder_id, min(lap_time) AS fastest_lap_time
  FROM flagged WHERE lap_time BETWEEN lower AND upper GROUP BY session, transponder_id
),
ranked AS (
  SELECT f.session,
         row_number() OVER (PARTITION BY f.session ORDER BY f.fastest_lap_time, f.transponder_id)
           AS rank,
         f.transponder_id, n.name, f.fastest_lap_time
  FROM fastest f JOIN transponder_names n USING (transponder_id)
)
SELECT * FROM ranked WHERE rank <= {TOP_FASTEST}"""

WORST_LAP_LIVE_SQL = f"""WITH {FENCE_STAGES_SQL},
worst AS (
  SELECT session, transponder_id, lap_time AS worst_lap_time, ts, seq FROM flagged
  WHERE lap_time BETWEEN lower AND upper
  QUALIFY row_number() OVER (PARTITION BY session
                             ORDER BY lap_time DESC, transponder_id, ts, seq) = 1
)
SELECT w.session, w.transponder_id, n.name, w.worst_lap_time, w.ts, w.seq
FROM worst w LEFT JOIN transponder_names n USING (transponder_id)"""

WORST_LAP_REPORT_SQL = f"""WITH {CLEANING_STAGES_SQL}
SELECT session, transponder_id, lap_time AS worst_lap_time, seq FROM report
QUALIFY row_number() OVER (PARTITION BY session ORDER BY lap_time DESC, transponder_id, ts, seq) = 1"""

MOST_CONSISTENT_RIDER_SQL = f"""WITH consistency AS ({RIDER_CONSISTENCY_SQL}),
short AS (
  SELECT * FROM consistency
  QUALIFY row_number() OVER (PARTITION BY session ORDER BY rolling_variability, transponder_id)
          <= {CONSISTENCY_SHORTLIST}
),
winner AS (
  SELECT * FROM short
  QUALIFY row_number() OVER (PARTITION BY session
                             ORDER BY cv, rolling_variability, transponder_id) = 1
)
SELECT w.session, w.transponder_id, n.name, w.laps, w.std, w.mean, w.cv, w.rolling_variability
FROM winner w LEFT JOIN transponder_names n USING (transponder_id)"""

STRONGEST_ACCELERATOR_SQL = f"""WITH {ACCELERATION_STAGES_SQL},
peaks AS (
  SELECT session, transponder_id, count(*) AS laps, max(acceleration) AS peak_acceleration
  FROM accel GROUP BY session, transponder_id
)
SELECT session, transponder_id, laps, peak_acceleration FROM peaks
WHERE peak_acceleration IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session ORDER BY peak_acceleration DESC, transponder_id) = 1"""

BEST_RIDER_SQL = f"""WITH {SUMMARY_STAGES_SQL}
SELECT session, transponder_id, avg_lap_time_s, total_laps FROM summary
QUALIFY row_number() OVER (PARTITION BY session ORDER BY avg_lap_time_s, transponder_id) = 1"""

STANDINGS_SQL = f"""WITH {SUMMARY_STAGES_SQL}
SELECT session,
       row_number() OVER (PARTITION BY session ORDER BY total_laps DESC, transponder_id) AS position,
       transponder_id, total_laps, total_distance_m, fastest_lap_s, avg_lap_time_s
FROM summary"""

PODIUM_SQL = f"""WITH {SUMMARY_STAGES_SQL},
placed AS (
  SELECT session,
         row_number() OVER (PARTITION BY session ORDER BY total_laps DESC, transponder_id) AS place,
         transponder_id, total_laps
  FROM summary
)
SELECT session, place, transponder_id, total_laps,
       transponder_id || ' (' || total_laps || ' laps)' AS label
FROM placed WHERE place <= {PODIUM_SIZE}"""

EVENT_LEADERBOARD_SQL = f"""WITH {CLEANING_STAGES_SQL},
per_event AS (
  SELECT event_name, transponder_id, count(DISTINCT session) AS sessions, count(*) AS laps,
         avg(lap_time) AS average_lap_time
  FROM live WHERE event_name IS NOT NULL GROUP BY event_name, transponder_id
)
SELECT *, row_number() OVER (PARTITION BY event_name ORDER BY average_lap_time, transponder_id)
            AS position
FROM per_event"""

RIDER_SESSION_PROGRESS_SQL = f"""WITH {SUMMARY_STAGES_SQL},
starts AS (SELECT session, min(ts) AS session_start FROM report GROUP BY session)
SELECT s.transponder_id, s.session, t.session_start,
       row_number() OVER w AS session_no, s.fastest_lap_s, s.avg_lap_time_s,
       s.avg_lap_time_s - lag(s.avg_lap_time_s) OVER w AS avg_change_s
FROM summary s JOIN starts t USING (session)
WINDOW w AS (PARTITION BY s.transponder_id ORDER BY t.session_start, s.session)"""
