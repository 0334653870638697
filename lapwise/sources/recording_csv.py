"""Parsing uploaded recorder and poller CSV files that arrive as text lines.

Every file is read by its own header: the delimiter is detected from line 0
and each column is found by name, so 14-column recorder files, 7-column
poller files, ``;`` files and files with columns in another order all parse
in one job.  Field splitting honours double quotes and runs as a JVM regular
expression; no line leaves Spark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.config import POLLER_HEADER, RECORDER_HEADER
from lapwise.functions.parsing import parse_decimal
from lapwise.sources.tables import PASSINGS_SCHEMA, SOURCE_COLUMNS

# Output column -> header name in the files.
HEADER_NAMES = {
    "transponder_id": "transponder_id",
    "loop": "loop",
    "utc_timestamp": "utcTimestamp",
    "utc_time": "utcTime",
    "lap_time": "lapTime",
    "lap_speed": "lapSpeed",
    "event_name": "eventName",
}
NUMERIC = {"utc_timestamp", "lap_time", "lap_speed"}


def _field_pattern(delimiter: str) -> str:
    # A field follows a delimiter and is either a double-quoted run (with "" for a literal
    # quote) or anything up to the next delimiter.  Possessive repeats never backtrack, so
    # that a quoted field may have any length.
    return f'{delimiter}("(?:[^"]++|"")*+"|[^{delimiter}]*)'


def _unquote(field: Column) -> Column:
    """A field without its enclosing double quotes, ``""`` inside turned back into ``"``."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(line, delimiter) -> Column:
    """The fields of a CSV line, quotes removed, for a ``,`` or ``;`` delimiter column."""
    line = F.col(line) if isinstance(line, str) else line
    delimiter = F.col(delimiter) if isinstance(delimiter, str) else delimiter
    # With a delimiter in front, an empty first field is found like any other.
    line = F.concat(delimiter, line)
    raw = F.when(
        delimiter == F.lit(";"), F.regexp_extract_all(line, F.lit(_field_pattern(";")), 1)
    ).otherwise(F.regexp_extract_all(line, F.lit(_field_pattern(",")), 1))
    return F.transform(raw, _unquote)


def strip_line_end(line) -> Column:
    """The line without a trailing carriage return."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(line, "\r$", "")


def _lines(recording_lines: DataFrame) -> DataFrame:
    return recording_lines.select("file_name", "line_no", strip_line_end("line").alias("line"))


def file_headers(recording_lines: DataFrame) -> DataFrame:
    """Per file: delimiter, header fields and layout (recorder, poller, empty or unknown)."""
    headers = _lines(recording_lines).where(F.col("line_no") == 0).select(
        "file_name", F.col("line").alias("header")
    )
    delimiter = F.when(
        F.col("header").contains(";") & ~F.col("header").contains(","), F.lit(";")
    ).otherwise(F.lit(","))
    headers = headers.withColumn("delimiter", delimiter)
    headers = headers.withColumn("header_fields", split_fields("header", "delimiter"))
    recorder = F.array(*[F.lit(n) for n in RECORDER_HEADER])
    poller = F.array(*[F.lit(n) for n in POLLER_HEADER])
    layout = (
        F.when(F.col("header") == "", F.lit("empty"))
        .when(F.col("header_fields") == recorder, F.lit("recorder"))
        .when(F.col("header_fields") == poller, F.lit("poller"))
        .otherwise(F.lit("unknown"))
    )
    return headers.withColumn("layout", layout)


def _data_lines(recording_lines: DataFrame) -> DataFrame:
    headers = file_headers(recording_lines)
    data = _lines(recording_lines).where(F.col("line_no") >= 1)
    return data.join(headers, "file_name", "inner").withColumn(
        "fields", split_fields("line", "delimiter")
    )


def csv_layout_detection(recording_lines: DataFrame) -> DataFrame:
    """Per file: delimiter, layout, data lines, short lines and over-long lines."""
    headers = file_headers(recording_lines)
    data = _data_lines(recording_lines)
    n, width = F.size("fields"), F.size("header_fields")
    counts = data.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(n < width, 1)).alias("short_lines"),
        F.count(F.when(n > width, 1)).alias("long_lines"),
    )
    return headers.join(counts, "file_name", "left").select(
        "file_name", "delimiter", "layout",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("data_lines", "short_lines", "long_lines")],
    )


def overlong_lines(recording_lines: DataFrame) -> DataFrame:
    """Data lines with more fields than their file's header, set aside with file and line number."""
    data = _data_lines(recording_lines)
    return data.where(F.size("fields") > F.size("header_fields")).select(
        "file_name", "line_no", "line", F.size("fields").alias("fields"),
        F.size("header_fields").alias("header_fields"),
    )


def _header_value(header_name: str) -> Column:
    """A line's text under a header name; NULL if it is empty or missing or the file lacks the column."""
    idx = F.array_position(F.col("header_fields"), F.lit(header_name))
    text = F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))
    return F.when(text != "", text)


def _whole_lines(recording_lines: DataFrame) -> DataFrame:
    return _data_lines(recording_lines).where(F.size("fields") <= F.size("header_fields"))


def file_passings(recording_lines: DataFrame) -> DataFrame:
    """The files' data lines as recorder passings: the file is the recording, the line number the arrival order.

    Over-long lines are left out; missing fields and columns are NULL.
    """
    types = {f.name: f.dataType for f in PASSINGS_SCHEMA.fields}
    values = {c: _header_value(name) for c, name in zip(SOURCE_COLUMNS, RECORDER_HEADER)}
    return _whole_lines(recording_lines).select(
        F.col("line_no").alias("seq"), F.col("file_name").alias("recording"),
        *[(parse_decimal(v) if types[c].typeName() == "double" else v).alias(c) for c, v in values.items()])


def parse_recordings(recording_lines: DataFrame) -> DataFrame:
    """Typed passings from every data line with at most as many fields as its header.

    Columns are found by header name; missing trailing fields, empty fields
    and columns the file lacks are NULL; numbers parse as ASCII decimals.
    """
    def value(column: str) -> Column:
        text = _header_value(HEADER_NAMES[column])
        return (parse_decimal(text) if column in NUMERIC else text).alias(column)

    return _whole_lines(recording_lines).select("file_name", "line_no", *[value(c) for c in HEADER_NAMES])
