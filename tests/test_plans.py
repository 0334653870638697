"""Plan checks: every query stays in the JVM and never funnels passings through one partition."""

import re

import pytest

from lapwise.operators import cleaning
from lapwise.plans import jobs
from lapwise.sources import tables

BATCH_JOBS = [
    jobs.rejected_passings, jobs.cleaning_audit, jobs.session_roster, jobs.lap_fence_flags,
    jobs.raw_file_metrics, jobs.rider_fastest_lap, jobs.rider_consistency,
    jobs.lap_acceleration_series, jobs.lap_time_series, jobs.gaussian_speed, jobs.centered_speed,
    jobs.average_leaderboard, jobs.leaderboard_page, jobs.top_fastest_laps, jobs.worst_lap_live,
    jobs.most_consistent_rider, jobs.event_leaderboard, jobs.rider_season_summary,
    jobs.rider_session_progress, jobs.csv_layout_detection, jobs.new_landed_keys,
    jobs.rider_sector_times, jobs.missed_lap_recovery, jobs.slipstream_partners, jobs.best_distance_times,
    jobs.adjusted_season_times, jobs.rider_video_index, jobs.approx_event_riders, jobs.keep_last_correction, jobs.drop_initial_lap,
]


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_and_no_global_window(spark, data_root, job):
    plan = executed_plan(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # A window without partition keys would move every row into a single task.
    assert not re.search(r"Window \[.*\], \[\], ", plan)
    assert "SinglePartition" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.rider_summary(spark, f"{data_root}/sf0.001").select("session", "total_laps")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_all_versions_of_a_passing_meet_in_one_shuffle(spark, data_root):
    passings = tables.read_passings(spark, f"{data_root}/sf0.001")
    assert shuffles(cleaning.live_laps(passings)) == 1
    assert shuffles(cleaning.corrected_passings(passings)) == 1


def test_video_index_reads_passings_that_are_cleaned_already(spark, data_root):
    plan = jobs.rider_video_index(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "utc_timestamp" not in plan


def test_removed_passings_with_a_key_carry_their_text_along(spark, data_root):
    plan = jobs.rejected_passings(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    # Only rows without rider or timestamp are looked up by seq: whether they stay as content, and as the last of their group.
    assert len(re.findall(r"(?:SortMerge|BroadcastHash)Join", plan)) == 2


def test_audit_counts_riders_without_copying_rows(spark, data_root):
    plan = jobs.cleaning_audit(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Expand" not in plan
    assert plan.count("FileScan") == 2


def test_seed_rows_are_sorted_only_up_to_the_last_one_needed(spark, data_root):
    plan = jobs.session_seed_rows(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Sort [recording") < plan.index("BroadcastHashJoin")


def test_roster_reads_passings_once_for_loops_and_once_for_laps(spark, data_root):
    plan = jobs.session_roster(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2


def test_stored_laps_have_few_files_however_many_tasks_cleaned_them(spark, scratch):
    laps = spark.range(4000).selectExpr("id as seq", "concat('s', id % 3) as session").repartition(40)
    cleaning.write_laps(laps, f"{scratch}/laps")
    assert len(tables.list_files(spark, f"{scratch}/laps/session=*/*.parquet")) == 3
