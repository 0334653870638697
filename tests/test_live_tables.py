"""Tables kept current by streams: the log, judged laps, riders, snapshots and boards of uploads."""

import json
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapwise.config import RECORDER_HEADER
from lapwise.operators import cleaning, metrics, rankings, series
from lapwise.operators.history import history_fences, timed_passings
from lapwise.sources import tables
from lapwise.streaming import history, passing_log, snapshot, uploads

from .conftest import rows_of
from .golden import golden_passings, passing, passings_of
from .test_streaming import split_into_files, stream_of


def busy_session(seed: int, rows: int = 900) -> list[tuple]:
    """Invented passings of two sessions in arrival order, with resent, corrected and broken ones."""
    rng = random.Random(seed)
    made = []
    for seq in range(rows):
        session = rng.choice(["s1", "s1", "s2"])
        again = rng.random() < 0.15 and [r for r in made if r[1] == session]
        if again:
            old = rng.choice(again)
            made.append((seq, session, old[2], rng.choice(["L01", "L03"]), old[4], None, str(rng.choice([old[6], 17.5, 99])), *old[7:]))
        else:
            lap = rng.choice([round(rng.gauss(20, 1), 3)] * 8 + [round(rng.uniform(10, 52), 3), "DNF"])
            made.append(passing(seq, session, rng.choice(["A", "B", "C", "D", None]), rng.choice(["L01", "L01", "L02", "L03", " "]),
                                str(1000 + seq), str(lap)))
    return made


def judged_by_hand(rows: list[tuple], batch_rows: int) -> tuple[dict, dict]:
    """Each lap's verdict and each rider's values, worked out one batch after another."""
    sessions, verdicts, riders = defaultdict(list), {}, {}
    for row in rows:
        sessions[row[1]].append(row)
    for session, passings in sessions.items():
        latest, best = {}, defaultdict(list)
        for start in range(0, len(passings), batch_rows):
            counted = [r for r in passings[start:start + batch_rows]
                       if r[2] and r[3].strip() and r[6] != "DNF" and 13 <= float(r[6]) <= 50]
            latest |= {(r[2], r[4]): (r[3], float(r[6])) for r in counted}
            laps, bounds = [lap for _, lap in latest.values()], (None, None)
            if len(laps) >= 100:
                q1, q3 = np.quantile(laps, [0.25, 0.75])
                bounds = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
            for r in counted:
                inside = bounds[0] is None or bounds[0] - 1e-9 <= float(r[6]) <= bounds[1] + 1e-9
                verdicts[r[0]] = (session, start // batch_rows + 1, r[2], float(r[6]), len(laps), *bounds, inside)
                best[r[2]] += [float(r[6])] if inside else []
        for rider, inside in best.items():
            own = [lap for (who, _), (loop, lap) in latest.items() if who == rider and loop == "L01"]
            riders[session, rider] = (min(inside, default=None), np.mean(own) if own else None, max(inside, default=None))
    return verdicts, riders


def same(a: tuple, b: tuple) -> bool:
    return all(x == pytest.approx(y) if isinstance(y, float) else x == y for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("parts, batch_rows", [(1, 50), (3, 70)])
def test_laps_are_judged_by_the_history_up_to_their_batch(spark, scratch, parts, batch_rows):
    rows = busy_session(parts)
    split_into_files(passings_of(spark, rows), f"{scratch}/in", "seq", parts)
    verdicts, riders = judged_by_hand(rows, batch_rows)
    assert {v[-1] for v in verdicts.values()} == {True, False} and any(v[5] is None for v in verdicts.values())

    stream = stream_of(spark, f"{scratch}/in", tables.PASSINGS_SCHEMA)
    judged = history.judged_laps(stream, f"{scratch}/log", f"{scratch}/judged", f"{scratch}/ck", batch_rows).collect()
    assert len(judged) == len(verdicts) and all(same(tuple(r)[1:], verdicts[r.seq]) for r in judged)

    names = spark.createDataFrame([("A", "Anna"), ("B", None)], tables.REGISTRY_SCHEMA)
    run = (names, f"{scratch}/log2", f"{scratch}/riders", f"{scratch}/ck2", batch_rows)
    table = history.rider_table(stream, *run).collect()
    assert len(table) == len(riders)
    assert all(same((r.fastest_lap_time, r.average_lap_time, r.slowest_lap_time), riders[r.session, r.transponder_id]) for r in table)
    assert {r.transponder_name for r in table if r.transponder_id == "A"} == {"Anna"}
    # A retry of the last batch and a restart without new input change nothing.
    last = spark.read.schema(tables.PASSINGS_SCHEMA).parquet(f"{scratch}/in/part{parts - 1:03d}")
    history.update_riders(last, parts - 1, f"{scratch}/log2", f"{scratch}/riders", batch_rows)
    assert rows_of(history.rider_table(stream, *run)) == rows_of(spark.createDataFrame(table, "session string, transponder_id string, "
        "transponder_name string, fastest_lap_time double, average_lap_time double, slowest_lap_time double"))


@pytest.mark.parametrize("laps", [99, 100])
def test_fences_start_at_a_hundred_laps(spark, laps):
    rows = [passing(i, "s", "A", "L01", str(100 + i), "20" if i else "45") for i in range(laps)]
    judged = history_fences(timed_passings(passings_of(spark, rows))).where("seq = 0").first()
    assert (judged.history_rows, judged.lower, judged.inside) == (laps, None if laps < 100 else 20.0, laps < 100)


def test_a_sessions_passings_meet_in_one_shuffle_to_be_judged(spark):
    plan = history_fences(timed_passings(passings_of(spark, busy_session(1, 60))))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_riders_absent_from_a_batch_keep_their_values(spark):
    stored = spark.createDataFrame([("s", "A", 1.0, 2.0, 3.0), ("s", "B", 1.0, 2.0, 3.0)], history.RIDERS_SCHEMA)
    current = spark.createDataFrame([("s", "B", None, 5.0, 6.0), ("s", "C", 7.0, 8.0, 9.0)], history.RIDERS_SCHEMA)
    assert sorted(map(tuple, history.merge_riders(stored, current).collect())) == [
        ("s", "A", 1.0, 2.0, 3.0), ("s", "B", None, 5.0, 6.0), ("s", "C", 7.0, 8.0, 9.0)]


def test_log_merges_pieces_and_survives_interruptions(spark, scratch):
    passings = passings_of(spark, busy_session(5, 200))
    log, parts = f"{scratch}/log", [passings.where(F.col("seq") % 20 == i) for i in range(20)]
    for i, part in enumerate(parts):
        passing_log.append_batch(part, i, log)
        if i == 15:
            # The pieces of the first merge are gone, those of this one wait for the next.
            assert not os.path.exists(f"{log}/batches=3-3") and os.path.exists(f"{log}/batches=9-9")
            # A merge that was stopped leaves a folder without its last mark; repeated work changes nothing.
            part.write.parquet(f"{log}/batches=0-63")
            os.remove(f"{log}/batches=0-63/_SUCCESS")
            passing_log.append_batch(part, i, log)
            passing_log.merge_pieces(spark, i, log)
        if i in (6, 7, 15, 19):
            found = passing_log.read_log(spark, log)
            assert rows_of(found) == rows_of(passings.where(F.col("seq") % 20 <= i))
    assert passing_log.pieces(spark, log) == [(0, 7), (8, 15), (16, 16), (17, 17), (18, 18), (19, 19)]


def test_log_reads_open_only_the_sessions_asked_for(spark, scratch):
    passings = passings_of(spark, busy_session(6, 60))
    passing_log.append_batch(passings, 0, f"{scratch}/log")
    found = passing_log.read_log(spark, f"{scratch}/log", passings.where("recording = 's2'"))
    assert {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()} == {"recording=s1", "recording=s2"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(recording" in plan or "PartitionFilters: [recording" in plan
    assert rows_of(found) == rows_of(passings.where("recording = 's2'"))


def test_log_is_written_by_tasks_of_a_fixed_size(spark, scratch):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "2k")
    try:
        passings = passings_of(spark, [passing(i, "s", "A", "L01", str(100 + i), "20") for i in range(4000)])
        passing_log.append_batch(passings, 0, f"{scratch}/log")
    finally:
        spark.conf.set(size, before)
    assert len(tables.list_files(spark, f"{scratch}/log/batches=0-0/recording=s/*.parquet")) > 1
    assert rows_of(passing_log.read_log(spark, f"{scratch}/log")) == rows_of(passings)


def test_a_batch_is_taken_from_the_stream_once(spark, scratch):
    taken = spark.sparkContext.accumulator(0)

    def counted(pieces):
        for piece in pieces:
            taken.add(piece.num_rows)
            yield piece

    passings = passings_of(spark, busy_session(7, 200))
    history.update_riders(passings.mapInArrow(counted, passings.schema), 0, f"{scratch}/log", f"{scratch}/riders", 50)
    assert taken.value == 200


def test_a_repeated_batch_is_readable_after_its_merge(spark, scratch):
    passings = passings_of(spark, busy_session(8, 80))
    for i in [*range(8), 7]:
        part = passings.where(F.col("seq") % 8 == i)
        assert rows_of(passing_log.append_batch(part, i, f"{scratch}/log")) == rows_of(part)


def test_log_is_not_shuffled_to_find_many_sessions(spark, scratch, monkeypatch):
    passings = passings_of(spark, busy_session(9, 60))
    landed = passing_log.append_batch(passings, 0, f"{scratch}/log")
    monkeypatch.setattr(passing_log, "NAMED_SESSIONS", 1)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = passing_log.read_log(spark, f"{scratch}/log", landed)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert rows_of(found) == rows_of(passings)
    finally:
        spark.conf.set(limit, before)


def test_snapshot_of_a_session_worked_out_by_hand(spark, scratch):
    golden_passings(spark).coalesce(1).write.parquet(f"{scratch}/in/all")
    names = spark.createDataFrame([("A", "Anna"), ("C", " Cas ")], tables.REGISTRY_SCHEMA)
    found = snapshot.leaderboard_snapshot(stream_of(spark, f"{scratch}/in", tables.PASSINGS_SCHEMA), names, f"{scratch}/run").collect()
    assert len(found) == 1
    board = {name: [tuple(r) for r in found[0][name]] for name in snapshot.RESULTS}
    # Laps are A 20, 21, 20, 21; B 25, 20, 22; C 22, 48, where 48 lies beyond the upper fence of 25 and B's 25 on it.
    assert board["fastest_lap"] == [("A", 20.0, "Anna"), ("C", 22.0, " Cas ")]
    assert board["average_lap"] == [("A", "Anna", 20.5), ("C", " Cas ", 35.0)]
    assert board["slow_lap"] == [("A", 21.0, "Anna"), ("C", 22.0, " Cas ")]
    assert board["badman"] == [("B", 25.0, None)]
    assert board["diesel"] == []
    # B goes from 25 s to 20 s in 20 s: (250 / 20 - 250 / 25) / 20.
    assert board["electric"] == [("B", 0.13)]
    files = [f for f in os.listdir(f"{scratch}/run/json/batch_id=0") if f.endswith(".json")]
    published = [json.loads(line) for f in files for line in open(f"{scratch}/run/json/batch_id=0/{f}")]
    assert [(p["session"], p["diesel"], p["electric"]) for p in published] == [
        ("golden", [], [{"transponder_id": "B", "peak_acceleration": 0.13}])]


def test_snapshots_do_not_depend_on_batches(spark, data_root, scratch):
    passings, names = tables.read_passings(spark, f"{data_root}/sf0.001"), tables.read_names(spark, f"{data_root}/sf0.001")
    split_into_files(passings, f"{scratch}/in", "seq", 3)
    found = snapshot.leaderboard_snapshot(stream_of(spark, f"{scratch}/in", tables.PASSINGS_SCHEMA), names, f"{scratch}/run")
    laps = cleaning.live_laps(passings)
    assert rows_of(found) == rows_of(snapshot.snapshots(laps, names))
    steady = rankings.most_consistent_rider(series.rider_consistency(laps), names)
    assert rows_of(found.select("session", F.explode("diesel").alias("d")).select("session", "d.transponder_id", "d.std")) == rows_of(
        steady.select("session", "transponder_id", F.round("std", 2)))
    board = rankings.average_leaderboard(metrics.rider_average_lap(laps, names), names)
    exploded = found.select("session", F.posexplode("average_lap").alias("at", "r"))
    assert rows_of(exploded.select("session", F.col("at") + 1, "r.transponder_id", "r.average_lap_time")) == rows_of(
        board.select("session", "position", "transponder_id", F.round("average_lap_time", 2)))


def test_boards_of_uploads_whose_header_comes_last(spark, scratch):
    def line(rider, at, lap):
        return f"{rider};L01;{at};t;{lap}"

    head = ";".join(RECORDER_HEADER)
    lines = [("a.csv", 0, head), ("a.csv", 1, line("A", 100, 21)), ("a.csv", 2, line("B", 101, 20)), ("a.csv", 3, line("A", 121, 23)),
             ("a.csv", 4, line("A", 121, 22)), ("a.csv", 5, line("B", 130, 20) + ";" * 12), ("empty.csv", 0, ""), ("head.csv", 0, head),
             ("b.csv", 0, "loop,transponder_id,lapTime,utcTimestamp\r"), ("b.csv", 1, "L01,B,30,5\r"), ("b.csv", 2, "L02,C,30,6\r")]
    names = spark.createDataFrame([("A", None)], tables.REGISTRY_SCHEMA)
    for i, part in enumerate([lines[3:6], lines[1:3] + lines[6:10], lines[10:] + lines[:1] + lines[1:2]]):
        spark.createDataFrame(part, tables.RECORDING_LINES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part{i}")
        # Each run takes up where the one before stopped.
        found = uploads.uploaded_session_boards(stream_of(spark, f"{scratch}/in", tables.RECORDING_LINES_SCHEMA), names, f"{scratch}/run")
    rows = {(r.file_name, r.transponder_id): r for r in found.collect()}
    assert {k: (r.position, r.laps, r.average_lap_time) for k, r in rows.items()} == {
        ("a.csv", "B"): (1, 1, 20.0), ("a.csv", "A"): (2, 2, 21.5), ("b.csv", "B"): (1, 1, 30.0)}
    assert rows["a.csv", "A"].name is None and rows["a.csv", "B"].name == rows["b.csv", "B"].name != ""
    registry = {r.transponder_id: r.name for r in uploads.registered_riders(names, f"{scratch}/run").collect()}
    assert registry == {"A": None, "B": rows["a.csv", "B"].name}
