"""Comparing riders over a whole season: best times over set distances and lap times adjusted for each session's pace."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from lapwise.config import BEST_DISTANCES_M, LAP_TIME_MAX_S, LAP_TIME_MIN_S, TRACK_LENGTH_M
from lapwise.operators.cleaning import CLEANING_STAGES_SQL
from lapwise.operators.track import in_slices
from lapwise.workspace import materialize, new_run_dir

# Session effects count as solved once their weighted squared error has shrunk by this factor.
SOLVED = 1e-24


def best_distance_times(laps: DataFrame, distances_m: list[int] = BEST_DISTANCES_M,
                        track_length_m: float = TRACK_LENGTH_M) -> DataFrame:
    """Each rider's best time over every distance, ridden without a break in one session.

    An attempt may start at any lap; each further lap must end a valid lap
    time after the one before.  Equal times go to the earliest finish.
    """
    counts = {metres: round(metres / track_length_m) for metres in distances_m}
    order = Window.partitionBy("session", "transponder_id", "slice").orderBy("ts")
    step = (F.col("ts") - F.lag("ts").over(order)) / 1e6
    steady = in_slices(laps.select("session", "transponder_id", "ts", "lap_time"),
                       before_s=(max(counts.values()) - 1) * LAP_TIME_MAX_S).withColumn(
        "broken", (~F.coalesce(step.between(LAP_TIME_MIN_S, LAP_TIME_MAX_S), F.lit(False))).cast("int"))

    def attempt(metres: int, n: int):
        """The time over ``n`` laps ending here, in microseconds; null after a break."""
        first = F.lag(F.struct("ts", "lap_time"), n - 1).over(order) if n > 1 else F.struct("ts", "lap_time")
        breaks = F.max("broken").over(order.rowsBetween(2 - n, 0)) if n > 1 else F.lit(0)
        time_us = F.round(first["lap_time"] * 1e6).cast("long") + F.col("ts") - first["ts"]
        return F.struct(F.lit(metres).alias("distance_m"), F.when(breaks == 0, time_us).alias("time_us"))

    attempts = steady.withColumn("attempts", F.array(*[attempt(*c) for c in counts.items()])).where("own").select(
        "transponder_id", "session", "ts", F.inline("attempts")).where("time_us is not null")
    best = attempts.groupBy("transponder_id", "distance_m").agg(F.min(F.struct("time_us", "ts", "session")).alias("best"))
    seconds = F.col("best.time_us") / 1e6
    return best.select("transponder_id", "distance_m", seconds.alias("best_time_s"),
                       (F.col("distance_m") / seconds * 3.6).alias("speed_kph"), "best.session",
                       F.col("best.ts").alias("finished_ts"))


def rider_pools(rides: DataFrame, path: str) -> DataFrame:
    """The pool of every rider: the lowest transponder id among all riders linked through shared sessions.

    Each turn, riders take the lowest id known in their sessions, and then the id that this one has taken itself,
    so long chains of sessions shrink quickly.  ``path`` receives the table of each turn.
    """
    pools = rides.select("transponder_id", F.col("transponder_id").alias("pool")).distinct()
    shared = rides.select("transponder_id", "session").where("session is not null")
    turn, changed = 0, True
    while changed:
        nearest = shared.join(pools, "transponder_id").withColumn(
            "near", F.min("pool").over(Window.partitionBy("session"))).groupBy("transponder_id", "pool").agg(
            F.min("near").alias("near"))
        taken = nearest.select(F.col("transponder_id").alias("near"), F.col("near").alias("further"))
        seen = Observation()
        pools = materialize(nearest.join(taken, "near").observe(
            seen, F.count_if(F.col("further") != F.col("pool")).alias("changed")).select(
            "transponder_id", F.col("further").alias("pool")), f"{path}/turn={turn}")
        changed, turn = seen.get["changed"] > 0, turn + 1
    return pools


def session_effects(rides: DataFrame, path: str) -> DataFrame:
    """How many seconds slower than others each session was, up to a constant for each pool.

    Least squares over all laps, solved by conjugate gradients on one row per
    session.  Riders are eliminated: for given session effects, a rider's best
    value is the mean of what remains of their laps.  Every turn reads the
    (rider, session) sums once and stores one small table; the four sums that
    set the next step are taken while it is written.
    """
    rider = Window.partitionBy("transponder_id")

    def less_rider_mean(value: str):
        """The sum over a session's laps of ``value`` less its mean over the rider's laps."""
        mean = F.sum(F.col("laps") * F.col(value)).over(rider) / F.sum("laps").over(rider)
        return F.col("laps") * (F.col(value) - mean)

    state = materialize(rides.withColumn("left", less_rider_mean("mean_lap")).groupBy("session").agg(
        F.sum("laps").alias("weight"), F.sum("left").alias("residual")).select(
        "session", "weight", F.lit(0.0).alias("effect"), "residual", (F.col("residual") / F.col("weight")).alias("direction")),
        f"{path}/start")
    columns, first, turn = state.columns, None, 0
    while True:
        seen = Observation()
        pulled = rides.select("transponder_id", "session", "laps").join(state, "session").withColumn(
            "pull", less_rider_mean("direction")).groupBy(*columns).agg(F.sum("pull").alias("pull"))
        stored = materialize(pulled.observe(
            seen, *[F.coalesce(F.sum(product), F.lit(0.0)).alias(name) for name, product in {
                "error": F.col("residual") * F.col("residual") / F.col("weight"),
                "curvature": F.col("direction") * F.col("pull"),
                "overlap": F.col("residual") * F.col("pull") / F.col("weight"),
                "change": F.col("pull") * F.col("pull") / F.col("weight")}.items()]), f"{path}/turn={turn}")
        sums = seen.get
        error, turn = sums["error"], turn + 1
        first = error if first is None else first
        if error <= SOLVED * max(first, 1.0) or sums["curvature"] <= 0:
            return stored.select("session", "effect")
        length = error / sums["curvature"]
        left = max(error - 2 * length * sums["overlap"] + length * length * sums["change"], 0.0)
        residual = F.col("residual") - length * F.col("pull")
        state = stored.select(
            "session", "weight", (F.col("effect") + length * F.col("direction")).alias("effect"), residual.alias("residual"),
            (residual / F.col("weight") + left / error * F.col("direction")).alias("direction"))


def adjusted_season_times(laps: DataFrame) -> DataFrame:
    """Mean lap times corrected for how fast each session was, comparable among riders who never met.

    Every lap time is explained by a value of its rider plus one of its
    session, with the least squared error over all laps.  Riders linked through
    shared sessions form a pool, in which the sessions' values average zero
    over all laps.  No laps give no rows.
    """
    path = new_run_dir(laps.sparkSession, "season_times")
    rides = materialize(laps.groupBy("transponder_id", "session").agg(
        F.count("*").alias("laps"), F.avg("lap_time").alias("mean_lap")), f"{path}/rides")
    explained = rides.join(rider_pools(rides, f"{path}/pools"), "transponder_id").join(
        session_effects(rides, f"{path}/effects"), "session")
    riders = explained.groupBy("transponder_id", "pool").agg(
        F.count("*").alias("sessions"), F.sum("laps").alias("laps"),
        F.sum(F.col("laps") * F.col("mean_lap")).alias("lap_sum"), F.sum(F.col("laps") * F.col("effect")).alias("effect_sum"))
    centres = riders.groupBy("pool").agg((F.sum("effect_sum") / F.sum("laps")).alias("centre"))
    return riders.join(centres, "pool").select(
        "transponder_id", "pool", "sessions", "laps", (F.col("lap_sum") / F.col("laps")).alias("mean_lap_time"),
        ((F.col("lap_sum") - F.col("effect_sum")) / F.col("laps") + F.col("centre")).alias("adjusted_lap_time"))


_ATTEMPTS_SQL = "\n  UNION ALL\n".join(f"""  SELECT last.transponder_id, {metres} AS distance_m, last.session, last.ts AS finished_ts,
         round(first.lap_time + (last.ts - first.ts) / 1e6, 6) AS best_time_s
  FROM runs last JOIN runs first ON first.session = last.session AND first.transponder_id = last.transponder_id
   AND first.run = last.run AND first.lap_no = last.lap_no - {round(metres / TRACK_LENGTH_M) - 1}"""
                                       for metres in BEST_DISTANCES_M)

BEST_DISTANCE_TIMES_SQL = f"""WITH {CLEANING_STAGES_SQL},
stepped AS (
  SELECT *, (ts - lag(ts) OVER (PARTITION BY session, transponder_id ORDER BY ts)) / 1e6
            BETWEEN {LAP_TIME_MIN_S} AND {LAP_TIME_MAX_S} AS steady
  FROM live
),
runs AS (
  SELECT *, count(*) FILTER (WHERE steady IS NOT TRUE) OVER w AS run, row_number() OVER w AS lap_no
  FROM stepped WINDOW w AS (PARTITION BY session, transponder_id ORDER BY ts)
),
attempts AS (
{_ATTEMPTS_SQL}
)
SELECT transponder_id, distance_m, best_time_s, distance_m / best_time_s * 3.6 AS speed_kph, session, finished_ts
FROM attempts
QUALIFY row_number() OVER (PARTITION BY transponder_id, distance_m ORDER BY best_time_s, finished_ts, session) = 1"""
