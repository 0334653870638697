"""Readers and small column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.workspace import materialize, new_run_dir

# Words are runs of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table of a data folder, on any file system Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so that a lost executor costs no rerun."""
    return materialize(df, new_run_dir(df.sparkSession, job))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the fold ``crc32(doc_id) mod parts = part``; null ids never do."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def row_key(doc_id: Column, text: Column) -> Column:
    """A 64-bit key of a document row that stays distinct when ids are null or repeated with other texts."""
    return F.xxhash64(doc_id, text)


def stable_fraction(*cols: Column) -> Column:
    """A uniform number in [0, 1) that depends on the given values alone."""
    return (F.xxhash64(F.lit("fraction"), *cols).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53)))
