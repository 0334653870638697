"""Every query with a DuckDB statement of its result returns exactly the statement's rows."""

import pytest

from lapwise.operators import cleaning, fences, metrics, rankings, registry, season, series, track, video
from lapwise.plans import jobs, reports
from lapwise.sources import landed, timing_export

from .conftest import rows_of, sql_rows

CASES = [
    (jobs.clean_passings, cleaning.LIVE_LAPS_SQL),
    (jobs.report_laps, cleaning.REPORT_LAPS_SQL),
    (jobs.rejected_passings, cleaning.REJECTED_PASSINGS_SQL),
    (jobs.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    (jobs.dedup_passings, cleaning.DEDUP_PASSINGS_SQL),
    (jobs.keep_last_correction, cleaning.KEEP_LAST_CORRECTION_SQL),
    (jobs.drop_initial_lap, cleaning.DROP_INITIAL_LAP_SQL),
    (jobs.session_seed_rows, cleaning.SESSION_SEED_ROWS_SQL),
    (jobs.session_roster, metrics.SESSION_ROSTER_SQL),
    (jobs.session_lap_quartiles, fences.SESSION_LAP_QUARTILES_SQL),
    (jobs.lap_fence_flags, fences.LAP_FENCE_FLAGS_SQL),
    (jobs.raw_file_metrics, metrics.RAW_FILE_METRICS_SQL),
    (jobs.rider_average_lap, metrics.RIDER_AVERAGE_LAP_SQL),
    (jobs.rider_fastest_lap, metrics.RIDER_FASTEST_LAP_SQL),
    (jobs.rider_slowest_lap, metrics.RIDER_SLOWEST_LAP_SQL),
    (jobs.rider_summary, metrics.RIDER_SUMMARY_SQL),
    (jobs.group_stats, metrics.GROUP_STATS_SQL),
    (jobs.rider_vs_group, metrics.RIDER_VS_GROUP_SQL),
    (jobs.rider_season_summary, metrics.RIDER_SEASON_SUMMARY_SQL),
    (jobs.rider_consistency, series.RIDER_CONSISTENCY_SQL),
    (jobs.lap_acceleration_series, series.LAP_ACCELERATION_SERIES_SQL),
    (jobs.rider_peak_acceleration, series.RIDER_PEAK_ACCELERATION_SQL),
    (jobs.lap_time_series, series.LAP_TIME_SERIES_SQL),
    (jobs.average_leaderboard, rankings.AVERAGE_LEADERBOARD_SQL),
    (jobs.leaderboard_page, rankings.LEADERBOARD_PAGE_SQL),
    (jobs.top_fastest_laps, rankings.TOP_FASTEST_LAPS_SQL),
    (jobs.worst_lap_live, rankings.WORST_LAP_LIVE_SQL),
    (jobs.worst_lap_report, rankings.WORST_LAP_REPORT_SQL),
    (jobs.most_consistent_rider, rankings.MOST_CONSISTENT_RIDER_SQL),
    (jobs.strongest_accelerator, rankings.STRONGEST_ACCELERATOR_SQL),
    (jobs.best_rider, rankings.BEST_RIDER_SQL),
    (jobs.standings, rankings.STANDINGS_SQL),
    (jobs.podium, rankings.PODIUM_SQL),
    (jobs.event_leaderboard, rankings.EVENT_LEADERBOARD_SQL),
    (jobs.rider_session_progress, rankings.RIDER_SESSION_PROGRESS_SQL),
    (jobs.rider_sector_times, track.RIDER_SECTOR_TIMES_SQL),
    (jobs.missed_lap_recovery, track.MISSED_LAP_RECOVERY_SQL),
    (jobs.slipstream_partners, track.SLIPSTREAM_PARTNERS_SQL),
    (jobs.best_distance_times, season.BEST_DISTANCE_TIMES_SQL),
    (jobs.rider_video_index, video.RIDER_VIDEO_INDEX_SQL),
    (jobs.rider_report, reports.RIDER_REPORT_SQL),
    (jobs.unregistered_transponders, registry.UNREGISTERED_TRANSPONDERS_SQL),
    (jobs.unpivot_timing_records, timing_export.UNPIVOT_TIMING_RECORDS_SQL),
    (jobs.timing_record_ingest, timing_export.TIMING_RECORD_INGEST_SQL),
    (jobs.new_landed_keys, landed.NEW_LANDED_KEYS_SQL),
    (jobs.append_passing_layouts, landed.APPEND_PASSING_LAYOUTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert rows_of(job(spark, data_dir)) == sql_rows(data_dir, sql)
