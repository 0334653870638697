"""Readers for the stored tables, with fixed schemas so nothing is inferred per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

PASSINGS_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("recording", StringType()),
    StructField("transponder_id", StringType()),
    StructField("loop", StringType()),
    StructField("utc_timestamp", StringType()),
    StructField("utc_time", StringType()),
    StructField("lap_time", StringType()),
    StructField("lap_speed", DoubleType()),
    StructField("max_speed", StringType()),
    StructField("camera_preset", StringType()),
    StructField("camera_pan", StringType()),
    StructField("camera_tilt", StringType()),
    StructField("camera_zoom", StringType()),
    StructField("event_name", StringType()),
    StructField("rec_segment_id", StringType()),
    StructField("tracked_rider", StringType()),
])

# The 14 columns a recorder writes, in its order; whole-row dedup compares these.
SOURCE_COLUMNS = [f.name for f in PASSINGS_SCHEMA.fields[2:]]

LANDED_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("landed_at", TimestampType()),
    StructField("transponder_id", StringType()),
    StructField("loop", StringType()),
    StructField("utc_timestamp", StringType()),
    StructField("utc_time", StringType()),
    StructField("lap_time", StringType()),
    StructField("event_name", StringType()),
    StructField("tracked_rider", StringType()),
])

# The seven fields of a poller record.
RECORD_FIELDS = [
    "transponder_id", "loop", "utc_timestamp", "utc_time", "lap_time", "event_name",
    "tracked_rider",
]

RECORDING_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

TIMING_RECORDS_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("tag", StringType()),
        StructField("location", StringType()),
    ]
    + [StructField(f"l0{i}_rtc_time", LongType()) for i in range(1, 8)]
    + [StructField(f"l0{i}_lap_time", DoubleType()) for i in range(1, 8)]
)

REGISTRY_SCHEMA = StructType([
    StructField("transponder_id", StringType()),
    StructField("name", StringType()),
])

NEW_REGISTRY_SCHEMA = StructType(REGISTRY_SCHEMA.fields + [StructField("is_new", BooleanType())])


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_passings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorder passings, one row per passing, text kept as the recorder wrote it."""
    return read_table(spark, data_dir, "passings", PASSINGS_SCHEMA)


def read_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poller output: 7-field passings with the file they landed in."""
    return read_table(spark, data_dir, "landed_passings", LANDED_SCHEMA)


def read_recording_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files as text lines; line 0 is each file's header."""
    return read_table(spark, data_dir, "recording_lines", RECORDING_LINES_SCHEMA)


def read_timing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide export of the hosted timing table: one lap of one tag per record."""
    return read_table(spark, data_dir, "timing_records", TIMING_RECORDS_SCHEMA)


def read_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transponder name registry."""
    return read_table(spark, data_dir, "transponder_names", REGISTRY_SCHEMA)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """A stored registry, or an empty one when nothing is stored at ``path`` yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _locate(spark, path)
    return fs.exists(hpath)


def _locate(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern, on any Hadoop-compatible file system."""
    fs, hpath = _locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote."""
    fs, hpath = _locate(spark, path)
    fs.delete(hpath, True)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream: every new file of it is a new arrival.

    The table may be a folder of part files or a single file.
    """
    path = table_path(data_dir, name)
    fs, hpath = _locate(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return stream_folder(spark, path, schema, max_files_per_trigger)
    # A stream starts from a folder or a pattern, so a single file is named by a pattern that only it matches.
    return stream_folder(spark, f"{path}*", schema, max_files_per_trigger)


def stream_folder(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every parquet file landing in ``folder`` read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
