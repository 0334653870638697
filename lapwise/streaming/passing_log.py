"""A durable log of stream rows by session, kept in few pieces, with a last-arrival-wins view.

Every micro-batch lands its rows unchanged in a folder of its own, named by the
batches it holds (``batches=12-12``) and partitioned by session; a retried batch
overwrites its folder, so it changes nothing.  Upkeep merges every
``MERGED_PIECES`` folders into one (``batches=8-15``), and every so many of those again,
so a session never has more than a handful of pieces per power of
``MERGED_PIECES``.

Spark marks a folder as complete with its last step.  Readers take the complete
folders that no larger complete one contains.  A merge thus takes effect at one
moment, an interrupted one has no effect, and each row is found exactly once at
any time.  Merged folders stay until the next merge, when readers have moved on.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwise.functions.parsing import blank_to_null, parse_epoch_micros
from lapwise.sources.tables import PASSINGS_SCHEMA, RECORDING_LINES_SCHEMA, list_files, remove_folder
from lapwise.streaming.runner import run_to_end

LOG_COLUMNS = ["recording", "transponder_id", "ts", "seq", "loop", "lap_time", "event_name"]

MERGED_PIECES = 8
# A session's rows are written in files of at most this range of its order column.
FILE_ROWS = 1_000_000
# Up to this many sessions are named in a read, so that Spark lists and opens their folders alone.
NAMED_SESSIONS = 1000


@dataclass(frozen=True)
class LogKind:
    """What a log holds: its columns, the one that tells sessions apart and the one that orders their rows."""

    schema: StructType
    session: str
    order: str


PASSINGS = LogKind(PASSINGS_SCHEMA, "recording", "seq")
LINES = LogKind(RECORDING_LINES_SCHEMA, "file_name", "line_no")

# Folders that this process wrote and has since merged; only these are ever removed.
_written: set[str] = set()
_merged: dict[str, list[str]] = {}


def _folder(log_path: str, first: int, last: int) -> str:
    return f"{log_path}/batches={first}-{last}"


def _write(rows: DataFrame, folder: str, kind: LogKind) -> None:
    """Store rows by session.  Each task sorts its rows for that, so tasks are balanced to a fixed size, however many rows came."""
    files = F.floor(F.col(kind.order) / FILE_ROWS)
    (rows.select(*kind.schema.fieldNames(), files.alias("_file")).hint("rebalance", kind.session, "_file").drop("_file")
     .write.mode("overwrite").partitionBy(kind.session).parquet(folder))
    _written.add(folder)


def pieces(spark: SparkSession, log_path: str) -> list[tuple[int, int]]:
    """The first and last batch of every folder that readers take, in order."""
    complete = [tuple(map(int, name.split("/")[-2].removeprefix("batches=").split("-")))
                for name in list_files(spark, f"{log_path}/batches=*/_SUCCESS")]
    taken: list[tuple[int, int]] = []
    for first, last in sorted(complete, key=lambda piece: (piece[0], -piece[1])):
        if not taken or first > taken[-1][1]:
            taken.append((first, last))
    return taken


def append_batch(batch: DataFrame, batch_id: int, log_path: str, kind: LogKind = PASSINGS) -> DataFrame:
    """Land one micro-batch in the log, then merge pieces if it completes a run of them.

    Returns the batch as landed.  Every use of the stream's own rows reads and converts all their
    columns again, while these are read by column, and their sessions from folder names.
    """
    _write(batch, _folder(log_path, batch_id, batch_id), kind)
    merge_pieces(batch.sparkSession, batch_id, log_path, kind)
    return _read(batch.sparkSession, log_path, [(batch_id, batch_id)], kind)


def merge_pieces(spark: SparkSession, batch_id: int, log_path: str, kind: LogKind = PASSINGS) -> None:
    """Merge the runs of pieces that end with ``batch_id``; repeating it changes nothing."""
    size = MERGED_PIECES
    outdated = _merged.pop(log_path, []) if (batch_id + 1) % size == 0 else []
    landed = _folder(log_path, batch_id, batch_id)
    if landed in outdated:
        # A repeated batch is still read from its own folder.
        outdated.remove(landed)
        _merged[log_path] = [landed]
    while (batch_id + 1) % size == 0:
        span = (batch_id + 1 - size, batch_id)
        live = pieces(spark, log_path)
        inside = [piece for piece in live if span[0] <= piece[0] and piece[1] <= span[1]]
        if inside and inside != [span]:
            folders = [_folder(log_path, *piece) for piece in inside]
            _write(_read(spark, log_path, inside, kind), _folder(log_path, *span), kind)
            _merged.setdefault(log_path, []).extend(folder for folder in folders if folder in _written)
        size *= MERGED_PIECES
    for folder in outdated:
        remove_folder(spark, folder)
        _written.discard(folder)


def _read(spark: SparkSession, log_path: str, taken: list[tuple[int, int]], kind: LogKind) -> DataFrame:
    if not taken:
        return spark.createDataFrame([], kind.schema)
    reader = spark.read.schema(kind.schema).option("basePath", log_path)
    return reader.parquet(*[_folder(log_path, *piece) for piece in taken]).select(*kind.schema.fieldNames())


def read_log(spark: SparkSession, log_path: str, sessions: DataFrame | None = None, kind: LogKind = PASSINGS) -> DataFrame:
    """Every row landed in the log, or only those of ``sessions`` (a column of them).

    The sessions of one batch are few, so they are named in the filter and
    Spark reads no other session's files.
    """
    log = _read(spark, log_path, pieces(spark, log_path), kind)
    if sessions is None:
        return log
    named = [row[0] for row in sessions.select(kind.session).distinct().limit(NAMED_SESSIONS + 1).collect()]
    if len(named) > NAMED_SESSIONS:
        # Sent to every task, so that the log need not be shuffled to find its rows.
        found = log.join(F.broadcast(sessions.select(kind.session).distinct()), kind.session, "left_semi")
        return found.select(*kind.schema.fieldNames())
    return log.where(F.col(kind.session).isin(named))


def merged_log(raw: DataFrame) -> DataFrame:
    """Per (recording, transponder_id, ts) the latest arrival; rows without rider or timestamp are left out.

    ``loop`` is not part of the key, so a correction from another loop replaces the earlier row.
    """
    keyed = raw.select(
        "recording", "seq",
        blank_to_null("transponder_id").alias("transponder_id"),
        parse_epoch_micros(blank_to_null("utc_timestamp")).alias("ts"),
        F.struct("seq", "loop", "lap_time", "event_name").alias("row"),
    ).where(F.col("transponder_id").isNotNull() & F.col("ts").isNotNull())
    return (
        keyed.groupBy("recording", "transponder_id", "ts")
        .agg(F.max_by("row", "seq").alias("row"))
        .select("recording", "transponder_id", "ts", "row.seq", "row.loop", "row.lap_time",
                "row.event_name")
    )


def land_stream(stream: DataFrame, log_path: str, checkpoint: str) -> DataFrame:
    """Land a passing stream in the log until the input is exhausted and return the log as readers find it."""
    run_to_end(stream, lambda batch, batch_id: append_batch(batch, batch_id, log_path), checkpoint)
    return read_log(stream.sparkSession, log_path)


def merge_passing_stream(stream: DataFrame, log_path: str, checkpoint: str) -> DataFrame:
    """Land a passing stream in the log and return its last-arrival-wins view."""
    return merged_log(land_stream(stream, log_path, checkpoint))
