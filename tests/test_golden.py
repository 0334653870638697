"""The hand-built session and edge cases, with answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from lapwise.operators import cleaning, fences, metrics, rankings, series
from lapwise.plans import reports

from .golden import golden_passings, passing, passings_of


def by_rider(df, *cols):
    return {r["transponder_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_live_laps_keep_nine(spark):
    laps = cleaning.live_laps(golden_passings(spark))
    assert laps.count() == 9
    assert sorted(r.seq for r in laps.collect()) == list(range(1, 10))


def test_rejected_reasons_cover_the_rest(spark):
    rejected = {r.seq: r.reason for r in cleaning.rejected_passings(golden_passings(spark)).collect()}
    assert rejected == {
        10: "duplicate", 11: "not_finish_loop", 12: "lap_time_invalid", 13: "lap_time_invalid",
        14: "lap_time_invalid", 15: "missing_key", 16: "missing_key",
    }


def test_audit_adds_up(spark):
    row = cleaning.cleaning_audit(golden_passings(spark)).first()
    assert (row.total_rows, row.duplicate_rows, row.superseded_rows, row.missing_key_rows,
            row.invalid_lap_rows, row.other_loop_rows, row.laps, row.riders) == (16, 1, 0, 2, 3, 1, 9, 3)


def test_fences_and_fenced_extremes(spark):
    laps = cleaning.live_laps(golden_passings(spark))
    q = fences.session_quartiles(laps).first()
    assert (q.q1, q.q3, q.lower_fence, q.upper_fence) == (20.0, 22.0, 17.0, 25.0)
    assert by_rider(metrics.rider_fastest_lap(laps), "fastest_lap_time") == {
        "A": (20.0,), "B": (20.0,), "C": (22.0,)}
    assert by_rider(metrics.rider_slowest_lap(laps), "slowest_lap_time") == {
        "A": (21.0,), "B": (25.0,), "C": (22.0,)}


def test_summary_and_group_means(spark):
    laps = cleaning.report_laps(golden_passings(spark))
    summary = metrics.rider_summary(laps)
    got = by_rider(summary, "total_laps", "total_distance_m", "fastest_lap_s", "avg_lap_time_s")
    assert got["A"] == (4, 1000.0, 20.0, 20.5)
    assert got["B"][:3] == (3, 750.0, 20.0) and got["B"][3] == pytest.approx(22.333333, abs=1e-6)
    assert got["C"] == (2, 500.0, 22.0, 35.0)
    g = metrics.group_stats(summary).first()
    assert g.group_avg_distance_m == pytest.approx(750.0)
    assert g.group_avg_fastest_lap_s == pytest.approx(20.666667, abs=1e-6)
    assert g.group_avg_lap_time_s == pytest.approx(25.944444, abs=1e-6)


def test_consistency_and_acceleration(spark):
    laps = cleaning.live_laps(golden_passings(spark))
    cons = by_rider(series.rider_consistency(laps, min_laps=2, window=3),
                    "std", "cv", "rolling_variability")
    assert set(cons) == {"A", "B"}
    assert cons["A"] == pytest.approx((0.577350, 0.028163, 0.620602), abs=1e-6)
    assert cons["B"] == pytest.approx((2.516611, 0.112684, 3.026073), abs=1e-6)
    peaks = by_rider(series.rider_peak_acceleration(series.lap_acceleration_series(laps)),
                     "peak_acceleration")
    assert peaks["A"][0] == pytest.approx(0.029762, abs=1e-6)
    assert peaks["B"][0] == pytest.approx(0.125, abs=1e-9)
    assert peaks["C"][0] == pytest.approx(-0.128235, abs=1e-6)


def test_awards(spark):
    passings = golden_passings(spark)
    live = cleaning.live_laps(passings)
    report = cleaning.report_laps(passings)
    flagged = fences.flag_fences(live, fences.session_quartiles(live))
    names = spark.createDataFrame([], "transponder_id string, name string")
    worst_live = rankings.worst_lap_live(flagged, names).first()
    assert (worst_live.transponder_id, worst_live.worst_lap_time) == ("B", 25.0)
    worst_report = rankings.worst_lap_report(report).first()
    assert (worst_report.transponder_id, worst_report.worst_lap_time) == ("C", 48.0)
    steady = rankings.most_consistent_rider(series.rider_consistency(live, 2, 3)).first()
    assert steady.transponder_id == "A"
    accel = rankings.strongest_accelerator(
        series.rider_peak_acceleration(series.lap_acceleration_series(live))).first()
    assert accel.transponder_id == "B"
    summary = metrics.rider_summary(report)
    assert rankings.best_rider(summary).first().transponder_id == "A"
    podium = [r.label for r in rankings.podium(summary).orderBy("place").collect()]
    assert podium == ["A (4 laps)", "B (3 laps)", "C (2 laps)"]
    session = reports.session_report(report).first()
    assert session.podium == ["A", "B", "C"] and session.riders == 3


def test_lap_time_bounds_are_inclusive(spark):
    rows = [passing(i + 1, "r", "X", "L01", str(100 + 20 * i), t)
            for i, t in enumerate(["13", "50", "12.999", "50.001"])]
    laps = cleaning.live_laps(passings_of(spark, rows))
    assert sorted(r.lap_time for r in laps.collect()) == [13.0, 50.0]


def test_invalid_correction_removes_valid_lap(spark):
    # The same rider and timestamp resent later with lap time 99 (and from another loop).
    rows = [passing(1, "r", "X", "L01", "100.000", "20.5"),
            passing(2, "r", "X", "L03", "100.000", "99.000")]
    passings = passings_of(spark, rows)
    assert cleaning.live_laps(passings).count() == 0
    assert cleaning.report_laps(passings).count() == 1
    reasons = {r.seq: r.reason for r in cleaning.rejected_passings(passings).collect()}
    assert reasons == {1: "superseded", 2: "lap_time_invalid"}


def test_parsing_rules(spark):
    rows = [passing(i + 1, "r", "X", "L01", ts, lap) for i, (ts, lap) in enumerate([
        (" 100.5 ", " 20.25 "), ("101", "1e1"), ("102", "inf"), ("103", "NaN"),
        ("104", "1:02.345"), ("105", "18,234"), ("106", "٣٤.٥"), ("n/a", "20"),
        ("", "20"), ("107", "+2.1E1"), ("108", "1e999"),
    ])]
    laps = {r.seq: (r.ts, r.lap_time) for r in cleaning.live_laps(passings_of(spark, rows)).collect()}
    assert laps == {1: (100_500_000, 20.25), 10: (107_000_000, 21.0)}


def test_blank_text_is_missing(spark):
    rows = [passing(1, "r", "  ", "L01", "100", "20"), passing(2, "r", "X", " ", "101", "20"),
            passing(3, "r", "X", " L01", "102", "20")]
    reasons = {r.seq: r.reason for r in cleaning.rejected_passings(passings_of(spark, rows)).collect()}
    assert reasons == {1: "missing_key", 2: "missing_key", 3: "not_finish_loop"}


def test_cleaning_is_idempotent(spark):
    laps = cleaning.live_laps(golden_passings(spark))
    again = laps.select(
        "seq", F.col("session").alias("recording"), "transponder_id", F.lit("L01").alias("loop"),
        (F.col("ts") / 1e6).cast("string").alias("utc_timestamp"), F.lit(None).cast("string").alias("utc_time"),
        F.col("lap_time").cast("string").alias("lap_time"), F.lit(None).cast("double").alias("lap_speed"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("max_speed", "camera_preset", "camera_pan", "camera_tilt", "camera_zoom")],
        "event_name", F.lit(None).cast("string").alias("rec_segment_id"),
        F.lit(None).cast("string").alias("tracked_rider"),
    )
    assert sorted(cleaning.live_laps(again).collect()) == sorted(laps.collect())


def test_drop_initial_lap_keeps_rows_with_missing_keys(spark):
    rows = [passing(1, "r", "X", "L01", "100", None, "E"), passing(2, "r", "X", "L01", "120", "20", "E"),
            passing(3, "r", "X", "L01", "140", "20", None), passing(4, "r", "X", "L01", "160", "20", None)]
    kept = sorted(r.seq for r in cleaning.drop_initial_lap(passings_of(spark, rows)).collect())
    assert kept == [2, 3, 4]


def test_results_do_not_depend_on_partitioning(spark):
    passings = golden_passings(spark)
    a = sorted(cleaning.live_laps(passings).collect())
    b = sorted(cleaning.live_laps(passings.repartition(7, "seq")).collect())
    assert a == b
