"""CSV lines, the wide timing export and landed files, against direct Python parsing."""

import csv
import io

from pyspark.sql import functions as F

from lapwise.config import POLLER_HEADER, RECORDER_HEADER
from lapwise.sources import landed, recording_csv, timing_export
from lapwise.sources.tables import RECORDING_LINES_SCHEMA, TIMING_RECORDS_SCHEMA

RECORDER = ",".join(RECORDER_HEADER)
POLLER = ";".join(POLLER_HEADER)

# Made-up uploads: a recorder file with a quoted field, a short row, an
# over-long row and a carriage return; a ';' poller file; a header-only and an empty file.
FILES = {
    "rec.csv": [RECORDER,
                '10000001,L01,1738747629.782,2025-02-05 09:27:09.782000,20.5,43.9,,,,,,"Club, Night",,false\r',
                "10000002,L01,1738747630.100,,oops",
                "10000003,L01,1,2,3,4,5,6,7,8,9,10,11,12,13",
                "10000001,L01,1738747629.782,2025-02-05 09:27:09.782000,20.5,43.9,,,,,,x,,false"],
    "poll.csv": [POLLER, "10000004;L02;1738747631.5;t;NA;Sprint;", "10000005;L01;12,5;t;21;E;"],
    "header_only.csv": [RECORDER],
    "empty.csv": [""],
}


def lines_df(spark):
    rows = [(f, i, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RECORDING_LINES_SCHEMA)


def python_fields(line, delimiter):
    return next(csv.reader(io.StringIO(line.rstrip("\r")), delimiter=delimiter)) if line else [""]


def test_fields_split_like_python_csv(spark):
    df = lines_df(spark)
    headers = {r.file_name: (r.delimiter, r.header_fields) for r in recording_csv.file_headers(df).collect()}
    got = recording_csv._data_lines(df).select("file_name", "line_no", "fields").collect()
    for r in got:
        delimiter = headers[r.file_name][0]
        assert r.fields == python_fields(FILES[r.file_name][r.line_no], delimiter)


def test_layout_detection(spark):
    got = {r.file_name: tuple(r)[1:] for r in recording_csv.csv_layout_detection(lines_df(spark)).collect()}
    assert got == {
        "rec.csv": (",", "recorder", 4, 1, 1),
        "poll.csv": (";", "poller", 2, 0, 0),
        "header_only.csv": (",", "recorder", 0, 0, 0),
        "empty.csv": (",", "empty", 0, 0, 0),
    }


def test_parse_by_header_name(spark):
    got = {(r.file_name, r.line_no): r for r in recording_csv.parse_recordings(lines_df(spark)).collect()}
    assert set(got) == {("rec.csv", 1), ("rec.csv", 2), ("rec.csv", 4), ("poll.csv", 1), ("poll.csv", 2)}
    first = got[("rec.csv", 1)]
    assert (first.transponder_id, first.lap_time, first.lap_speed, first.event_name) == (
        "10000001", 20.5, 43.9, "Club, Night")
    short = got[("rec.csv", 2)]
    assert short.utc_time is None and short.lap_time is None and short.event_name is None
    poll = got[("poll.csv", 1)]
    assert (poll.loop, poll.utc_timestamp, poll.lap_time, poll.lap_speed, poll.event_name) == (
        "L02", 1738747631.5, None, None, "Sprint")
    assert got[("poll.csv", 2)].utc_timestamp is None
    overlong = [(r.file_name, r.line_no) for r in recording_csv.overlong_lines(lines_df(spark)).collect()]
    assert overlong == [("rec.csv", 3)]


def timing_row(id_, tag, location, times, laps):
    return (id_, tag, location, *times, *laps)


def test_unpivot_and_window(spark):
    start, end = 1_738_368_000_000, 1_742_083_200_000
    nan = float("nan")
    rows = [
        timing_row(1, "T1", "V", [start, 0, None, end, end + 1, 5, start + 10],
                   [20.0, 21.0, 22.0, nan, None, 1.0, 2.0]),
        timing_row(1, "T1", "V", [start, 0, None, end, end + 1, 5, start + 10],
                   [20.0, 21.0, 22.0, nan, None, 1.0, 2.0]),
    ]
    records = spark.createDataFrame(rows, TIMING_RECORDS_SCHEMA)
    cells = timing_export.unpivot_timing_records(records)
    assert cells.count() == 10
    landed_rows = timing_export.canonical_passings(records, start, end).collect()
    assert sorted((r.device, r.lap_time) for r in landed_rows) == [
        ("L01", 20.0), ("L04", None), ("L07", 2.0)]
    first = [r for r in landed_rows if r.device == "L01"][0]
    assert first.utc_time == "2025-02-01 00:00:00.000000" and first.loop == "V"
    assert first.tracked_rider == "" and first.utc_timestamp == start / 1000


def test_new_landed_keys_keep_repeats_within_a_file(spark):
    rows = [("f1", 1, "2025-01-01 10:00:00", "A", "L01", "1.0", "t", "20", None, ""),
            ("f1", 2, "2025-01-01 10:00:00", "A", "L01", "1.0", "t", "20", None, ""),
            ("f2", 1, "2025-01-01 10:01:00", "A", "L01", "1.0", "t", "20", None, ""),
            ("f2", 2, "2025-01-01 10:01:00", None, "L01", "2.0", "t", "20", None, ""),
            ("f3", 1, "2025-01-01 10:02:00", None, "L01", "2.0", "t", "20", None, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at string, "
                               "transponder_id string, loop string, utc_timestamp string, "
                               "utc_time string, lap_time string, event_name string, "
                               "tracked_rider string").withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    got = sorted((r.file_name, r.line_no) for r in landed.new_landed_keys(df).collect())
    assert got == [("f1", 1), ("f1", 2), ("f2", 2)]
