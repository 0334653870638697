"""Streams equal their batch results however the input is split, and resume after a stop."""

import pytest
from pyspark.sql import functions as F

from lapwise.operators import cleaning, metrics, rankings
from lapwise.sources import tables
from lapwise.streaming import board, passing_log, records, registry, running

from .conftest import rows_of


def split_into_files(df, folder, key, parts):
    """Write ``df`` as ``parts`` parquet files ordered by ``key``, one folder per arrival."""
    bounds = df.agg(F.min(key), F.max(key)).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step))
        chunk.coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def stream_of(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture(scope="module")
def small(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    return tables.read_passings(spark, data_dir), tables.read_names(spark, data_dir)


def test_passing_log_merge_is_batch_independent_and_restartable(spark, small, scratch):
    passings, _ = small
    split_into_files(passings, f"{scratch}/in", "seq", 4)
    expected = rows_of(passing_log.merged_log(passings).select(*passing_log.LOG_COLUMNS))
    # First run sees only two of the four arrivals, then the stream is restarted.
    first = f"{scratch}/first"
    for i in range(2):
        spark.read.parquet(f"{scratch}/in/part{i:03d}").write.parquet(f"{first}/part{i:03d}")
    passing_log.merge_passing_stream(stream_of(spark, first, tables.PASSINGS_SCHEMA),
                                     f"{scratch}/log", f"{scratch}/ck")
    for i in range(2, 4):
        spark.read.parquet(f"{scratch}/in/part{i:03d}").write.parquet(f"{first}/part{i:03d}")
    merged = passing_log.merge_passing_stream(stream_of(spark, first, tables.PASSINGS_SCHEMA),
                                              f"{scratch}/log", f"{scratch}/ck")
    assert rows_of(merged.select(*passing_log.LOG_COLUMNS)) == expected


def test_retried_batch_changes_nothing(spark, small, scratch):
    passings, _ = small
    log = f"{scratch}/log"
    passing_log.append_batch(passings, 0, log)
    passing_log.append_batch(passings, 0, log)
    assert passing_log.read_log(spark, log).count() == passings.count()


def test_running_average_equals_batch(spark, small, scratch):
    passings, names = small
    split_into_files(passings, f"{scratch}/in", "seq", 3)
    got = running.running_average(stream_of(spark, f"{scratch}/in", tables.PASSINGS_SCHEMA),
                                  f"{scratch}/log", f"{scratch}/avg", f"{scratch}/ck")
    expected = metrics.rider_average_lap(cleaning.live_laps(passings), names).drop("name")
    assert rows_of(got) == rows_of(expected)


def test_running_extremes_equal_batch(spark, small, scratch):
    passings, _ = small
    split_into_files(passings, f"{scratch}/in", "seq", 3)
    got = running.running_extremes(stream_of(spark, f"{scratch}/in", tables.PASSINGS_SCHEMA),
                                   f"{scratch}/out", f"{scratch}/ck")
    expected = running.counting_laps(passings).groupBy("recording", "transponder_id").agg(
        F.min("lap_time"), F.max("lap_time"), F.count(F.lit(1)))
    assert rows_of(got) == rows_of(expected)


def test_new_transponders_registered_once(spark, small, scratch):
    passings, names = small
    # Leave a few registered ids out of the registry so the stream has something to add.
    partial = names.where(F.col("transponder_id") > "10000010")
    split_into_files(passings, f"{scratch}/in", "seq", 3)
    got = registry.new_transponders(stream_of(spark, f"{scratch}/in", tables.PASSINGS_SCHEMA),
                                    partial, f"{scratch}/add", f"{scratch}/ck")
    seen = passings.where(F.trim("transponder_id") != "").groupBy("transponder_id").agg(
        F.min("seq").alias("first_seq"))
    expected = seen.join(partial, "transponder_id", "left_anti")
    assert rows_of(got.select("transponder_id", "first_seq")) == rows_of(expected)
    assert got.where(F.col("name").isNull() | (F.col("name") == "")).count() == 0


def test_live_board_shows_newest_session(spark, small, scratch):
    passings, names = small
    split_into_files(passings, f"{scratch}/in", "seq", 3)
    got = board.latest_session_board(stream_of(spark, f"{scratch}/in", tables.PASSINGS_SCHEMA),
                                     names, f"{scratch}/log", f"{scratch}/s", f"{scratch}/b",
                                     f"{scratch}/ck")
    laps = cleaning.live_laps(passings)
    newest = rankings.newest_session(laps, passings)
    expected = rankings.average_leaderboard(metrics.rider_average_lap(laps, names), names).join(
        newest, "session", "left_semi").select(*got.columns)
    assert rows_of(got) == rows_of(expected)


def test_record_dedup_counts_copies(spark, data_root, scratch):
    landed = tables.read_landed(spark, f"{data_root}/sf0.001")
    doubled = landed.unionByName(landed.withColumn("file_name", F.concat("file_name", F.lit("-again")))
                                 .withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY")))
    split_into_files(doubled, f"{scratch}/in", "line_no", 2)
    got = records.distinct_records(stream_of(spark, f"{scratch}/in", tables.LANDED_SCHEMA),
                                   f"{scratch}/out", f"{scratch}/ck")
    assert got.count() == landed.select(*tables.RECORD_FIELDS).distinct().count()
    assert got.where("copies < 2").count() == 0
    assert got.where(F.col("first_file_name").endswith("-again")).count() == 0
