"""Registering transponders as they first appear in the passing stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lapwise.functions.parsing import is_blank
from lapwise.functions.pseudonym import pseudonym
from lapwise.streaming.runner import read_batches, run_to_end, write_batch

ADDITIONS_SCHEMA = StructType([
    StructField("transponder_id", StringType()),
    StructField("first_seq", LongType()),
    StructField("name", StringType()),
])


def register_batch(batch: DataFrame, batch_id: int, names: DataFrame, additions_path: str) -> None:
    """Record the batch's transponders that the registry lacks, with their smallest seq.

    A name depends on the id alone, so an id that several batches record has
    one name, and a retried batch writes the same rows.
    """
    fresh = (
        batch.where(~is_blank("transponder_id"))
        .groupBy("transponder_id").agg(F.min("seq").alias("first_seq"))
        .join(names.select("transponder_id"), "transponder_id", "left_anti")
        .withColumn("name", pseudonym("transponder_id"))
    )
    write_batch(fresh, additions_path, batch_id)


def new_transponders(stream: DataFrame, names: DataFrame, additions_path: str,
                     checkpoint: str) -> DataFrame:
    """Register new transponders from a passing stream and return every id added."""
    run_to_end(
        stream,
        lambda batch, batch_id: register_batch(batch, batch_id, names, additions_path),
        checkpoint,
    )
    return read_batches(stream.sparkSession, additions_path, ADDITIONS_SCHEMA).groupBy("transponder_id").agg(
        F.min("first_seq").alias("first_seq"), F.first("name").alias("name"))


def stored_registry(names: DataFrame, additions: DataFrame) -> DataFrame:
    """The registry after the stream: the base rows and one row per added id."""
    return names.select("transponder_id", "name").unionByName(additions.select("transponder_id", "name"))
