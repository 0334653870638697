"""One function per query: ``job(spark, data_dir) -> DataFrame``.

Each reads the stored tables under ``data_dir`` and composes operators.
Jobs that must leave a table behind write it under the cluster's shared
folder (``spark.checkpoint.dir``) in a fresh sub-folder and return the
table read back, which also cuts the lineage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.operators import cleaning, fences, metrics, rankings, registry, season, series, track, video
from lapwise.plans import reports
from lapwise.sources import landed, recording_csv, tables, timing_export
from lapwise.streaming import board, history, ingest, passing_log, records, running, snapshot, uploads
from lapwise.streaming import registry as stream_registry
from lapwise.workspace import materialize, new_run_dir


def _passings(spark, data_dir):
    return tables.read_passings(spark, data_dir)


def _live(spark, data_dir):
    return cleaning.live_laps(_passings(spark, data_dir))


def _report(spark, data_dir):
    return cleaning.report_laps(_passings(spark, data_dir))


def _names(spark, data_dir):
    return tables.read_names(spark, data_dir)


def default_focus(summary: DataFrame) -> str | None:
    """The rider a report focuses on when none is chosen: the lowest transponder id."""
    row = summary.agg(F.min("transponder_id")).first()
    return row[0] if row else None


# Cleaning

def clean_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live laps, stored as a table partitioned by session."""
    laps = _live(spark, data_dir)
    path = new_run_dir(spark, "clean_laps")
    cleaning.write_laps(laps, path)
    return spark.read.schema(laps.schema).parquet(path).select(*laps.columns)


def rejected_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejected_passings(_passings(spark, data_dir))


def dedup_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_passings(_passings(spark, data_dir))


def keep_last_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.keep_last_correction(_passings(spark, data_dir))


def drop_initial_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_initial_lap(_passings(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(_passings(spark, data_dir))


def report_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir)


def session_seed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.session_seed_rows(_passings(spark, data_dir))


def session_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    passings = _passings(spark, data_dir)
    return metrics.session_roster(passings, cleaning.live_laps(passings))


# Fences

def session_lap_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fences.session_lap_quartiles(_live(spark, data_dir))


def lap_fence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return fences.lap_fence_flags(_live(spark, data_dir))


def approx_session_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fences.approx_session_quartiles(_live(spark, data_dir))


# Metrics

def rider_average_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rider_average_lap(_live(spark, data_dir), _names(spark, data_dir))


def rider_fastest_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rider_fastest_lap(_live(spark, data_dir))


def rider_slowest_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rider_slowest_lap(_live(spark, data_dir))


def raw_file_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.raw_file_metrics(_passings(spark, data_dir))


def rider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rider_summary(_report(spark, data_dir))


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.group_stats(metrics.rider_summary(_report(spark, data_dir)))


def rider_vs_group(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = metrics.rider_summary(_report(spark, data_dir))
    return metrics.rider_vs_group(summary, metrics.group_stats(summary))


def rider_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.rider_season_summary(_report(spark, data_dir), _names(spark, data_dir))


# Series

def rider_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rider_consistency(_live(spark, data_dir))


def lap_acceleration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.lap_acceleration_series(_live(spark, data_dir))


def rider_peak_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rider_peak_acceleration(series.lap_acceleration_series(_live(spark, data_dir)))


def lap_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    laps = _report(spark, data_dir)
    return series.lap_time_series(laps, metrics.group_stats(metrics.rider_summary(laps)))


def _speed(spark, data_dir, focus=None):
    laps = _report(spark, data_dir)
    if focus is None:
        focus = default_focus(laps)
    return series.speed_series(laps, focus)


def speed_series(spark: SparkSession, data_dir: str, focus: str | None = None) -> DataFrame:
    return _speed(spark, data_dir, focus).select(
        "session", "transponder_id", "seq", "elapsed_s", "speed_kph", "is_focus"
    )


def gaussian_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.gaussian_speed(series.speed_series(_report(spark, data_dir), None))


def centered_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.centered_speed(series.speed_series(_report(spark, data_dir), None))


# Rankings and awards

def average_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    names = _names(spark, data_dir)
    return rankings.average_leaderboard(
        metrics.rider_average_lap(_live(spark, data_dir), names), names
    )


def leaderboard_page(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    return rankings.leaderboard_page(average_leaderboard(spark, data_dir), page)


def top_fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.top_fastest_laps(
        metrics.rider_fastest_lap(_live(spark, data_dir)), _names(spark, data_dir)
    )


def worst_lap_live(spark: SparkSession, data_dir: str) -> DataFrame:
    laps = _live(spark, data_dir)
    flagged = fences.flag_fences(laps, fences.session_quartiles(laps))
    return rankings.worst_lap_live(flagged, _names(spark, data_dir))


def worst_lap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.worst_lap_report(_report(spark, data_dir))


def most_consistent_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.most_consistent_rider(
        series.rider_consistency(_live(spark, data_dir)), _names(spark, data_dir)
    )


def strongest_accelerator(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.strongest_accelerator(rider_peak_acceleration(spark, data_dir))


def best_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.best_rider(rider_summary(spark, data_dir))


def podium(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.podium(rider_summary(spark, data_dir))


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.standings(rider_summary(spark, data_dir))


def fastest_lap_comparison(spark: SparkSession, data_dir: str,
                           focus: str | None = None) -> DataFrame:
    summary = rider_summary(spark, data_dir)
    if focus is None:
        focus = default_focus(summary)
    return rankings.fastest_lap_comparison(summary, focus)


def event_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return rankings.event_leaderboard(_live(spark, data_dir))


def rider_session_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    laps = _report(spark, data_dir)
    return rankings.rider_session_progress(metrics.rider_summary(laps), laps)


# Between the loops, and over the season

def _loop_passings(spark, data_dir):
    return track.loop_passings(_passings(spark, data_dir))


def rider_sector_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return track.rider_sector_times(_loop_passings(spark, data_dir).where(track.valid_lap_time("lap")))


def missed_lap_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return track.missed_lap_recovery(_loop_passings(spark, data_dir))


def slipstream_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return track.slipstream_partners(_loop_passings(spark, data_dir).where(track.valid_lap_time("lap")))


def best_distance_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return season.best_distance_times(_live(spark, data_dir))


def adjusted_season_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return season.adjusted_season_times(_live(spark, data_dir))


def rider_video_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index reads the passings several times, so they are cleaned once and stored."""
    passings = materialize(cleaning.corrected_passings(_passings(spark, data_dir)), new_run_dir(spark, "video_index"))
    return video.rider_video_index(passings, metrics.rider_fastest_lap(cleaning.corrected_laps(passings)))


# Reports

def rider_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider report pages, written as one record per rider, in one folder per session."""
    pages = reports.rider_report(_report(spark, data_dir))
    path = new_run_dir(spark, "rider_reports")
    reports.write_rider_reports(pages, path)
    return spark.read.schema(pages.schema).json(path).select(*pages.columns)


def session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session award pages, written as one output per session."""
    pages = reports.session_report(_report(spark, data_dir))
    path = new_run_dir(spark, "session_reports")
    reports.write_session_reports(pages, path)
    return spark.read.schema(pages.schema).json(path).select(*pages.columns)


# Registry

def unregistered_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.unregistered_transponders(_passings(spark, data_dir), _names(spark, data_dir))


def transponder_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register unnamed riders into a stored copy of the registry and return the registry after it."""
    path = new_run_dir(spark, "registry")
    materialize(tables.read_registry(spark, tables.table_path(data_dir, "transponder_names")), path)
    stored = tables.read_registry(spark, path)
    updated = registry.register_transponders(_passings(spark, data_dir), stored)
    added = materialize(updated.where(F.col("is_new")), f"{path}-added")
    registry.append_names(added, path)
    after = tables.read_registry(spark, path)
    return after.join(added.select("transponder_id", "is_new"), "transponder_id", "left").select(
        "transponder_id", "name", F.coalesce("is_new", F.lit(False)).alias("is_new")
    )


# Sources

def recording_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed passings from uploaded CSV files, stored as a table; over-long lines stored beside it."""
    lines = tables.read_recording_lines(spark, data_dir)
    path = new_run_dir(spark, "recording_ingest")
    materialize(recording_csv.overlong_lines(lines), f"{path}/overlong_lines")
    return materialize(recording_csv.parse_recordings(lines), f"{path}/passings")


def csv_layout_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return recording_csv.csv_layout_detection(tables.read_recording_lines(spark, data_dir))


def unpivot_timing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return timing_export.unpivot_timing_records(tables.read_timing_records(spark, data_dir)).select(
        "id", "tag", "location", "device", "rtc_ms", "lap_time"
    )


def timing_record_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Land the wide timing export as headed 7-field CSV files and return the landed records."""
    path = path or new_run_dir(spark, "timing_ingest")
    stream = tables.stream_table(spark, data_dir, "timing_records", tables.TIMING_RECORDS_SCHEMA)
    return ingest.timing_record_ingest(
        stream, f"{path}/landing", f"{path}/records", f"{path}/checkpoint"
    )


def new_landed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.new_landed_keys(tables.read_landed(spark, data_dir))


def append_passing_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.append_passing_layouts(_passings(spark, data_dir), tables.read_landed(spark, data_dir))


def approx_event_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_event_riders(_passings(spark, data_dir))


# Streams: each keeps its state under ``path`` and resumes there; without one it starts afresh.

def _passing_stream(spark, data_dir):
    return tables.stream_table(spark, data_dir, "passings", tables.PASSINGS_SCHEMA)


def passing_log_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stream passings into a durable log and return the last-arrival-wins log."""
    path = path or new_run_dir(spark, "passing_log")
    merged = passing_log.merge_passing_stream(
        _passing_stream(spark, data_dir), f"{path}/log", f"{path}/checkpoint"
    )
    return merged.select(*passing_log.LOG_COLUMNS)


def stream_running_extremes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(spark, "running_extremes")
    return running.running_extremes(
        _passing_stream(spark, data_dir), f"{path}/extremes", f"{path}/checkpoint"
    )


def stream_running_average(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(spark, "running_average")
    return running.running_average(
        _passing_stream(spark, data_dir), f"{path}/log", f"{path}/averages", f"{path}/checkpoint"
    )


def stream_dedup_records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(spark, "landed_records")
    stream = tables.stream_table(spark, data_dir, "landed_passings", tables.LANDED_SCHEMA)
    return records.distinct_records(stream, f"{path}/records", f"{path}/checkpoint")


def stream_new_transponders(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(spark, "new_transponders")
    return stream_registry.new_transponders(
        _passing_stream(spark, data_dir), _names(spark, data_dir), f"{path}/additions",
        f"{path}/checkpoint",
    )


def latest_session_board(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(spark, "live_board")
    return board.latest_session_board(
        _passing_stream(spark, data_dir), _names(spark, data_dir), f"{path}/log",
        f"{path}/sessions", f"{path}/boards", f"{path}/checkpoint",
    )


def passing_log_upkeep(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Stream passings into a log whose pieces are merged as it grows, and return the log as a reader finds it."""
    path = path or new_run_dir(spark, "log_upkeep")
    return passing_log.land_stream(_passing_stream(spark, data_dir), f"{path}/log", f"{path}/checkpoint")


def leaderboard_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    return snapshot.leaderboard_snapshot(
        _passing_stream(spark, data_dir), _names(spark, data_dir), path or new_run_dir(spark, "snapshots"))


def stream_history_fences(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(spark, "history_fences")
    return history.judged_laps(
        _passing_stream(spark, data_dir), f"{path}/log", f"{path}/judged", f"{path}/checkpoint")


def rider_state_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or new_run_dir(spark, "riders")
    return history.rider_table(
        _passing_stream(spark, data_dir), _names(spark, data_dir), f"{path}/log", f"{path}/riders", f"{path}/checkpoint")


def uploaded_session_boards(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    stream = tables.stream_table(spark, data_dir, "recording_lines", tables.RECORDING_LINES_SCHEMA)
    return uploads.uploaded_session_boards(stream, _names(spark, data_dir), path or new_run_dir(spark, "uploads"))
