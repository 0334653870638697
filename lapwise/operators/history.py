"""Lap fences drawn from a session's history so far.

A session's passings are judged in batches of a fixed number, in arrival
order.  The laps of a batch are held against the quartiles of all laps up to
and including that batch, and later batches never change that verdict.

A lap belongs to the history from its own batch until a correction replaces
it.  All of a session's passings meet in one shuffle: Spark numbers them and
finds what each one corrects, and the laps are then followed in order, keeping
how often each lap time occurs now, never the laps themselves.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from lapwise.config import (
    FENCE_IQR_FACTOR, FINISH_LOOP, JUDGED_PASSINGS, LAP_TIME_MAX_S, LAP_TIME_MIN_S, MIN_HISTORY_LAPS,
)
from lapwise.functions.parsing import blank_to_null, parse_decimal, parse_epoch_micros

# Fences include laps this close to them, as sums of lap times are not exact.
FENCE_TOLERANCE_S = 1e-9

# What the history adds to every lap.
VERDICT_FIELDS = [StructField("history_rows", LongType()), StructField("lower", DoubleType()), StructField("upper", DoubleType())]


def timed_passings(passings: DataFrame, batch_rows: int = JUDGED_PASSINGS) -> DataFrame:
    """Passings at any loop with a valid lap time, repeats included, and the ``batch`` of their session they fall in.

    Batches count all passings of the session, from 1.  Among the rows of a
    (rider, timestamp), ``replaces`` is the lap time of the one before and
    ``latest`` marks the last.
    """
    arrival = F.row_number().over(Window.partitionBy("session").orderBy("seq"))
    rows = passings.select(
        "seq", F.col("recording").alias("session"), blank_to_null("transponder_id").alias("transponder_id"),
        blank_to_null("loop").alias("loop"), parse_epoch_micros("utc_timestamp").alias("ts"),
        parse_decimal("lap_time").alias("lap_time")).repartition("session").withColumn(
        "batch", F.ceil(arrival / batch_rows).cast("int"))
    timed = rows.where("transponder_id is not null and loop is not null and ts is not null").where(
        F.col("lap_time").between(LAP_TIME_MIN_S, LAP_TIME_MAX_S))
    versions = Window.partitionBy("ts", "transponder_id", "session").orderBy("seq")
    return timed.select("seq", "session", "batch", "transponder_id", "loop", "lap_time", F.lag("lap_time").over(versions).alias("replaces"),
                        F.lead("seq").over(versions).isNull().alias("latest"))


class LapTimeCounts:
    """How often each lap time occurs in one session so far."""

    def __init__(self):
        # The last entry never occurs; it is there so that every lap time has one at or after it.
        self.times, self.counts = np.array([np.inf]), np.zeros(1, dtype=np.int64)

    def add(self, times: np.ndarray, changes: np.ndarray) -> None:
        times, at = np.unique(times, return_inverse=True)
        place = np.searchsorted(self.times, times)
        new = self.times[place] != times
        self.times, self.counts = np.insert(self.times, place[new], times[new]), np.insert(self.counts, place[new], 0)
        self.counts[np.searchsorted(self.times, times)] += np.bincount(at, changes).astype(np.int64)

    def fences(self) -> tuple[int, float, float]:
        """The number of laps and the fences around their exact quartiles, which are NaN for too few laps."""
        upto = np.cumsum(self.counts)
        rows = int(upto[-1])
        if rows < MIN_HISTORY_LAPS:
            return rows, np.nan, np.nan
        place = np.array([0.25, 0.75]) * (rows - 1)
        below = place.astype(np.int64)
        low, high = self.times[np.searchsorted(upto, [below, np.minimum(below + 1, rows - 1)], side="right")]
        q1, q3 = low + (high - low) * (place - below)
        return rows, q1 - FENCE_IQR_FACTOR * (q3 - q1), q3 + FENCE_IQR_FACTOR * (q3 - q1)


def follow(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the state of the history after their batch to laps that come in order of session and batch."""
    session, counts, rest = None, LapTimeCounts(), []
    for piece in chain(pieces, [None]):
        laps = [*rest, *([] if piece is None else [piece])]
        if not sum(map(len, laps)):
            continue
        laps = pa.Table.from_batches(laps).combine_chunks()
        names = laps["session"].combine_chunks().dictionary_encode()
        times, replaced = laps["lap_time"].to_numpy(), laps["replaces"].to_numpy()
        changed = (np.diff(names.indices.to_numpy()) != 0) | (np.diff(laps["batch"].to_numpy()) != 0)
        edges = [0, *(np.flatnonzero(changed) + 1).tolist(), len(laps)]
        if piece is not None:
            # The last batch may go on in the next piece.
            rest = laps.slice(edges[-2]).to_batches()
            edges.pop()
        found = []
        for start, end in zip(edges, edges[1:]):
            if (name := laps["session"][start].as_py()) != session:
                session, counts = name, LapTimeCounts()
            gone = replaced[start:end][~np.isnan(replaced[start:end])]
            counts.add(np.concatenate([times[start:end], gone]), np.repeat([1, -1], [end - start, len(gone)]))
            found.append(counts.fences())
        if found:
            judged = laps.slice(0, edges[-1])
            for field, values in zip(VERDICT_FIELDS, zip(*found)):
                judged = judged.append_column(field.name, pa.array(np.repeat(values, np.diff(edges)), from_pandas=True))
            yield from judged.to_batches()


def history_fences(timed: DataFrame) -> DataFrame:
    """Every row of :func:`timed_passings` with history_rows, lower and upper as of its batch, and whether it lies inside.

    Fences are null, and all laps inside, until the history has ``MIN_HISTORY_LAPS`` laps.
    """
    inside = F.col("lap_time").between(F.col("lower") - FENCE_TOLERANCE_S, F.col("upper") + FENCE_TOLERANCE_S)
    return timed.sortWithinPartitions("session", "batch").mapInArrow(follow, StructType(timed.schema.fields + VERDICT_FIELDS)).withColumn(
        "inside", F.coalesce(inside, F.lit(True)))


def latest_finish() -> Column:
    """The lap time of a row of :func:`timed_passings` that counts for its rider's mean lap: at the finish loop and not replaced."""
    return F.when(F.col("latest") & (F.col("loop") == FINISH_LOOP), F.col("lap_time"))
