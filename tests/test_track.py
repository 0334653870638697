"""Sector times, restored finishes, slipstreams, season bests and video segments on small hand-built sessions."""

import os
import random

import numpy as np
import pytest

from lapwise.operators import cleaning, season, track, video

from .golden import passing, passings_of

HOUR = 3600


def at_loops(spark, *riders):
    """Passings of (rider, [(loop, seconds), ...]) in one session, each with a valid lap time."""
    rows = [(rider, f"L0{loop}", str(ts), "20") for rider, seen in riders for loop, ts in seen]
    return track.loop_passings(passings_of(spark, [passing(i, "s", *r) for i, r in enumerate(rows)]))


def test_a_split_needs_the_very_next_loop_in_time(spark):
    # Rider a rides over the edge of a time slice, misses loop 4 and rests before loop 6.
    ridden = at_loops(spark, ("a", [(1, HOUR - 2), (2, HOUR + 1), (3, HOUR + 2), (5, HOUR + 9), (6, HOUR + 60), (7, HOUR + 65),
                                    (1, HOUR + 66)]),
                      ("b", [(1, 10), (2, 15)]))
    rows = {(r.transponder_id, r.sector): r for r in track.rider_sector_times(ridden).collect()}
    assert set(rows) == {("a", 1), ("a", 2), ("a", 6), ("a", 7), ("b", 1)}
    assert rows["a", 1].mean_split_s == 3 and rows["a", 1].group_mean_split_s == 4
    assert rows["a", 1].mean_speed_kph == pytest.approx(35 / 3 * 3.6)
    assert rows["a", 7].length_m == 18


def test_a_missed_finish_gives_back_two_laps(spark):
    # The finish at 120 s was missed between the last loop (118.2) and the second one (123.5).
    missed = [(1, 100), (7, 118.2), (2, 123.5), (7, 138), (1, 140)]
    rested = [(1, 100), (7, 118), (2, 169), (1, 185)]
    row, = track.missed_lap_recovery(at_loops(spark, ("a", missed), ("b", rested))).collect()
    assert (row.transponder_id, row.laps, row.restored_finishes, row.recorded_laps, row.position) == ("a", 2, 1, 2, 1)
    assert row.total_distance_m == 500


def test_a_slipstream_is_close_but_never_at_the_same_instant(spark):
    ridden = at_loops(spark, ("a", [(1, HOUR - 0.5), (1, HOUR + 20)]), ("b", [(1, HOUR + 0.5), (1, HOUR + 20)]),
                      ("c", [(1, HOUR + 0.6), (2, HOUR + 20.5)]))
    rows = {(r.transponder_id, r.leader_id): (r.followed, r.passings, r.share)
            for r in track.slipstream_partners(ridden).collect()}
    assert rows == {("b", "a"): (1, 2, 0.5), ("c", "b"): (1, 2, 0.5)}


def test_best_distances_are_ridden_without_a_break(spark):
    times = [20, 20, 20, 20, 60, 18, 18, 18, 19, 17]
    ends = np.cumsum(times) + HOUR - 100
    rows = [passing(i, "s", "a", "L01", str(ts), str(min(t, 30))) for i, (t, ts) in enumerate(zip(times, ends))]
    best, = season.best_distance_times(cleaning.live_laps(passings_of(spark, rows))).collect()
    assert (best.distance_m, best.best_time_s, best.finished_ts) == (1000, 72, ends[-1] * 1_000_000)


def season_laps(spark, rides):
    return spark.createDataFrame(rides, "transponder_id string, session string, lap_time double")


def solved_directly(rides):
    """The adjusted times of one pool by dense least squares, with the sessions' mean held at zero."""
    riders, sessions = sorted({r[0] for r in rides}), sorted({r[1] for r in rides})
    terms = np.zeros((len(rides) + 1, len(riders) + len(sessions)))
    for i, (rider, session, _) in enumerate(rides):
        terms[i, riders.index(rider)] = terms[i, len(riders) + sessions.index(session)] = 1
    terms[-1, len(riders):] = terms[:-1, len(riders):].sum(0)
    solution = np.linalg.lstsq(terms, np.array([r[2] for r in rides] + [0.0]), rcond=None)[0]
    return dict(zip(riders, solution))


def test_adjusted_times_equal_dense_least_squares(spark):
    draw = random.Random(5)
    # A long chain of sessions that share one rider each, and a second pool apart from it.
    chain = [(f"c{s + k:02}", f"s{s:02}", 20 + draw.random() * 9) for s in range(12) for k in (0, 1) for _ in range(1 + s % 3)]
    apart = [(rider, "z", 20 + draw.random() * 9) for rider in ("x", "y", "y")]
    rows = {r.transponder_id: r for r in season.adjusted_season_times(season_laps(spark, chain + apart)).collect()}
    expected = solved_directly(chain) | solved_directly(apart)
    assert {k: r.adjusted_lap_time for k, r in rows.items()} == pytest.approx(expected, abs=1e-8)
    assert {r.pool for k, r in rows.items() if k[0] == "c"} == {"c00"} and rows["y"].pool == "x"
    assert rows["y"].adjusted_lap_time == pytest.approx(rows["y"].mean_lap_time)
    assert (rows["c01"].sessions, rows["c01"].laps) == (2, 3)


def test_a_turn_of_the_season_solver_takes_few_jobs(spark, scratch):
    # A chain of sessions, each linked to the next by one rider, takes several turns.
    rides = spark.createDataFrame([(f"r{s + k}", f"s{s}", 2 + k, 20.0 + s * s % 7 + k) for s in range(5) for k in (0, 1)],
                                  "transponder_id string, session string, laps long, mean_lap double")
    context = spark.sparkContext
    context.setJobGroup(scratch, "season solver")
    season.session_effects(rides, f"{scratch}/effects")
    context.setLocalProperty("spark.jobGroup.id", None)
    turns = [name for name in os.listdir(f"{scratch}/effects") if name.startswith("turn=")]
    assert len(turns) > 3
    assert len(context.statusTracker().getJobIdsForGroup(scratch)) <= 5 * len(turns)


def test_season_times_of_no_laps_and_of_equal_laps(spark):
    assert season.adjusted_season_times(season_laps(spark, [])).count() == 0
    row, = season.adjusted_season_times(season_laps(spark, [("a", "s", 20.0), ("a", "t", 20.0)])).collect()
    assert row.adjusted_lap_time == 20


def test_video_segments_are_listed_once_per_passing(spark):
    rows = [passing(i, "s", "a", "L01", str(100 + 20 * i), "20") for i in range(3)]
    named = ["v10; v2;;v10", " v2 ", None]
    rows = [r[:14] + (segments, "true" if i == 1 else "false") for i, (r, segments) in enumerate(zip(rows, named))]
    passings = passings_of(spark, rows)
    fastest = spark.createDataFrame([("s", "a", 120_000_000)], "session string, transponder_id string, fastest_ts long")
    found = {r.segment_id: r for r in video.rider_video_index(cleaning.corrected_passings(passings), fastest).collect()}
    assert {k: (r.passings, r.tracked, r.fastest_lap) for k, r in found.items()} == {"v10": (1, False, False), "v2": (2, True, True)}
