"""A small hand-built session with known answers.

The last seven rows must all be removed: a duplicate, another loop, too
slow, too fast, bad text, no transponder and no timestamp.
"""

from lapwise.sources.tables import PASSINGS_SCHEMA

GOLDEN_ROWS = [
    ("A", "L01", "100", "20"),
    ("B", "L01", "105", "25"),
    ("C", "L01", "110", "22"),
    ("A", "L01", "121", "21"),
    ("B", "L01", "125", "20"),
    ("A", "L01", "141", "20"),
    ("B", "L01", "147", "22"),
    ("C", "L01", "158", "48"),
    ("A", "L01", "162", "21"),
    ("A", "L01", "121", "21"),
    ("A", "L02", "124", "21"),
    ("B", "L01", "400", "253"),
    ("C", "L01", "171", "12.9"),
    ("C", "L01", "190", "oops"),
    (None, "L01", "200", "20"),
    ("B", "L01", None, "20"),
]


def passing(seq, recording, transponder_id, loop, utc_timestamp, lap_time, event_name=None):
    """A passing row with the recorder columns no metric reads left empty."""
    return (seq, recording, transponder_id, loop, utc_timestamp, None, lap_time, None, None,
            None, None, None, None, event_name, None, None)


def golden_passings(spark, recording="golden"):
    rows = [passing(i + 1, recording, *r) for i, r in enumerate(GOLDEN_ROWS)]
    return spark.createDataFrame(rows, PASSINGS_SCHEMA)


def passings_of(spark, rows):
    return spark.createDataFrame(rows, PASSINGS_SCHEMA)
