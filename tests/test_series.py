"""Smoothed and centred speed against direct loops over each rider's series."""

import math
from collections import defaultdict

import pytest

from lapwise.operators import cleaning, series
from lapwise.plans import jobs

from .golden import passing, passings_of


def reflect(i, n):
    m = i % (2 * n)
    return min(m, 2 * n - 1 - m)


def brute_gaussian(xs):
    w = [math.exp(-d * d / 2) for d in range(-4, 5)]
    total = sum(w)
    return [sum(w[d + 4] / total * xs[reflect(j + d, len(xs))] for d in range(-4, 5))
            for j in range(len(xs))]


def brute_centred(xs):
    return [sum(xs[max(0, j - 1):j + 2]) / len(xs[max(0, j - 1):j + 2]) for j in range(len(xs))]


def series_by_rider(df, value):
    out = defaultdict(list)
    for r in df.orderBy("ts", "seq").collect():
        out[(r.session, r.transponder_id)].append((r.seq, r.speed_kph, r[value]))
    return out


@pytest.fixture(scope="module")
def odd_lengths(spark):
    """Riders with 1, 2, 3, 4, 5 and 12 laps, so short series reflect more than once."""
    rows, seq = [], 0
    for rider, n in [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5), ("f", 12)]:
        for k in range(n):
            seq += 1
            rows.append(passing(seq, "r", rider, "L01", str(1000 + 30 * k), str(14 + (k * 7 % 11))))
    return series.speed_series(cleaning.report_laps(passings_of(spark, rows)), None)


def test_gaussian_matches_direct_sum(odd_lengths):
    smoothed = series.gaussian_speed(odd_lengths).join(odd_lengths.select("seq", "ts"), "seq")
    for rows in series_by_rider(smoothed, "smoothed_kph").values():
        xs = [r[1] for r in rows]
        assert [r[2] for r in rows] == pytest.approx(brute_gaussian(xs), abs=1e-9)


def test_one_lap_keeps_its_speed(odd_lengths):
    row = series.gaussian_speed(odd_lengths).where("transponder_id = 'a'").first()
    assert row.smoothed_kph == pytest.approx(row.speed_kph)


def test_centred_matches_direct_mean(odd_lengths):
    centred = series.centered_speed(odd_lengths).join(odd_lengths.select("seq", "ts"), "seq")
    for rows in series_by_rider(centred, "centered_kph").values():
        xs = [r[1] for r in rows]
        assert [r[2] for r in rows] == pytest.approx(brute_centred(xs), abs=1e-9)


def test_gaussian_over_the_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    speeds = series.speed_series(cleaning.report_laps(jobs._passings(spark, data_dir)), None)
    smoothed = series.gaussian_speed(speeds).join(speeds.select("seq", "ts"), "seq")
    for rows in series_by_rider(smoothed, "smoothed_kph").values():
        assert [r[2] for r in rows] == pytest.approx(brute_gaussian([r[1] for r in rows]), abs=1e-9)


def test_speed_series_flags_focus(spark, data_root):
    df = jobs.speed_series(spark, f"{data_root}/sf0.001", focus="19000001")
    flagged = {r.transponder_id for r in df.where("is_focus").collect()}
    assert flagged <= {"19000001"}
    assert df.where("speed_kph IS NULL").count() == 0
