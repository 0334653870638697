"""Parsing of recorder text into typed values, entirely as JVM-side expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace allowed around a value.
_SPACE = r"[\t\n\x0B\f\r ]"
_SPACE_CHARS = "\t\n\x0b\f\r "

# An ASCII decimal number: optional sign, digits with optional fraction (or a
# bare fraction), optional exponent, optional surrounding whitespace.
DECIMAL_PATTERN = (
    rf"^{_SPACE}*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{_SPACE}*$"
)

# Largest finite double; anything beyond it parsed to an infinity.
_MAX_DOUBLE = 1.7976931348623157e308


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the text is NULL, empty or whitespace only."""
    c = _col(c)
    return c.isNull() | (F.btrim(c, F.lit(_SPACE_CHARS)) == F.lit(""))


def blank_to_null(c) -> Column:
    """The text, or NULL when it is NULL, empty or whitespace only.

    Text from ``!`` on starts with a visible character, so most text needs no trimming to tell.
    """
    c = _col(c)
    return F.when((c >= F.lit("!")) | (F.btrim(c, F.lit(_SPACE_CHARS)) != F.lit("")), c)


def parse_decimal(c) -> Column:
    """Parse an ASCII decimal number to a double.

    Anything that is not such a number (``NaN``, ``inf``, ``1:02.345``,
    ``18,234``, non-ASCII digits, ...) and any number too large to be finite
    gives NULL.  The cast ignores surrounding whitespace; what still fails it, such
    as a trailing control character, is NULL as well.
    """
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def parse_epoch_micros(c) -> Column:
    """Epoch-seconds text to epoch microseconds, NULL when unparsable or too large for them.

    The text occurs only in one branch, so it is matched and cast once wherever the result is filtered by.
    """
    c = _col(c)
    return F.round(F.when(c.rlike(DECIMAL_PATTERN), c).try_cast("double") * 1e6).try_cast("long")


def utc_date(micros) -> Column:
    """UTC calendar date of an epoch-microsecond instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(micros) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp_ntz(micros) -> Column:
    """Epoch microseconds as a UTC wall-clock TIMESTAMP_NTZ, independent of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", _col(micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def utc_text(micros) -> Column:
    """Epoch microseconds as ``yyyy-MM-dd HH:mm:ss.ffffff`` in UTC."""
    return F.date_format(utc_timestamp_ntz(micros), "yyyy-MM-dd HH:mm:ss.SSSSSS")


# The same rules as DuckDB SQL text, used by the SQL statements that state what
# the cleaning queries return.
_SQL_SPACE = r"[\t\n\x0B\f\r ]"
_SQL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def blank_to_null_sql(column: str) -> str:
    """DuckDB form of :func:`blank_to_null`."""
    return f"CASE WHEN NOT regexp_full_match({column}, '{_SQL_SPACE}*') THEN {column} END"


def parse_decimal_sql(column: str) -> str:
    """DuckDB form of :func:`parse_decimal`."""
    raw = (
        f"CASE WHEN regexp_full_match({column}, '{_SQL_SPACE}*{_SQL_NUMBER}{_SQL_SPACE}*') "
        f"THEN TRY_CAST(regexp_extract({column}, '{_SQL_NUMBER}') AS DOUBLE) END"
    )
    return f"(CASE WHEN isfinite({raw}) THEN {raw} END)"


def epoch_micros_sql(seconds: str) -> str:
    """Epoch seconds to epoch microseconds, as in :func:`parse_epoch_micros`."""
    return f"TRY_CAST(round(({seconds}) * 1e6) AS BIGINT)"
