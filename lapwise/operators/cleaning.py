"""Cleaning recorder passings into laps.

The live rules, in order:

1. drop a row equal to a lower-seq row of the same recording in all 14 source
   columns (NULL equal to NULL);
2. per (recording, transponder_id, ts) keep only the highest seq, whatever its
   loop or lap time, so a later correction replaces the earlier row;
3. drop rows without transponder, loop or timestamp;
4. keep lap times within [13, 50] s;
5. keep the finish loop ``L01`` (exact text).

The report rules are the same without step 2.  Blank text counts as NULL and
``ts`` is the parsed timestamp in epoch microseconds.

Every row with a rider and a timestamp meets the other versions of its passing
in a single shuffle, which carries a hash of the row's content and the few
columns a result needs, not the whole row.  Both steps then read the same sort
order.  Rows without rider or timestamp can share one group per recording, so
they go through aggregations, which combine them before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.config import FINISH_LOOP, LAP_TIME_MAX_S, LAP_TIME_MIN_S, SEED_ROWS
from lapwise.functions.parsing import (
    blank_to_null, blank_to_null_sql, epoch_micros_sql, parse_decimal, parse_decimal_sql,
    parse_epoch_micros,
)
from lapwise.sources.tables import PASSINGS_SCHEMA, SOURCE_COLUMNS

TEXT_SOURCE_COLUMNS = [c for c in SOURCE_COLUMNS if c != "lap_speed"]

# Removal reasons, in the order the rules apply.
DUPLICATE = "duplicate"
SUPERSEDED = "superseded"
MISSING_KEY = "missing_key"
LAP_TIME_INVALID = "lap_time_invalid"
NOT_FINISH_LOOP = "not_finish_loop"
REASONS = [DUPLICATE, SUPERSEDED, MISSING_KEY, LAP_TIME_INVALID, NOT_FINISH_LOOP]

# What the versions of one passing have in common.  The timestamp comes first, as rows sort fastest by a number.
PASSING_KEY = ["ts", "transponder_id", "recording"]

LAP_COLUMNS = ["seq", "session", "transponder_id", "ts", "lap_time", "event_name"]


def normalize(passings: DataFrame, *as_stored: str) -> DataFrame:
    """Blank text to NULL in every text source column; ``as_stored`` ones are also kept unchanged, as ``stored_`` columns."""
    return passings.select(
        "seq",
        "recording",
        *[blank_to_null(c).alias(c) if c in TEXT_SOURCE_COLUMNS else F.col(c)
          for c in SOURCE_COLUMNS],
        *[F.col(c).alias(f"stored_{c}") for c in as_stored],
    )


def distinct_passings(passings: DataFrame) -> DataFrame:
    """Rule 1: one row per distinct (recording, 14 source columns), the one with the lowest seq.

    Adds ``copies`` (rows sharing the content), the parsed ``ts`` (epoch
    microseconds) and ``lap`` (seconds).  The buffers are fixed-width, so
    Spark plans a hash aggregation with map-side combining.
    """
    keys = ["recording", *SOURCE_COLUMNS]
    return (
        normalize(passings)
        .groupBy(*keys)
        .agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"))
        .withColumn("ts", parse_epoch_micros("utc_timestamp"))
        .withColumn("lap", parse_decimal("lap_time"))
    )


def _has_key():
    return F.col("transponder_id").isNotNull() & F.col("ts").isNotNull()


def _stored_key():
    """Whether a stored passing has a rider and a timestamp."""
    return blank_to_null("transponder_id").isNotNull() & parse_epoch_micros("utc_timestamp").isNotNull()


def passing_versions(passings: DataFrame) -> DataFrame:
    """Rules 1 and 2 judged for every row with a rider and a timestamp.

    ``copy`` numbers the rows with equal content from 1, by seq; ``latest`` marks the
    one row that stays.  Content is compared by a 64-bit hash among the rows of
    one passing alone, a handful at most.  Blank text never occurs in normalized
    rows, so it stands for NULL in the hash.
    """
    content = F.xxhash64(*[F.coalesce(c, F.lit("")) if c in TEXT_SOURCE_COLUMNS else F.col(c) for c in SOURCE_COLUMNS])
    keyed = normalize(passings, "loop", "lap_time").select(
        "seq", "recording", "transponder_id", parse_epoch_micros("utc_timestamp").alias("ts"), content.alias("content"),
        "loop", parse_decimal("lap_time").alias("lap"), "event_name", "rec_segment_id", "tracked_rider",
        "stored_loop", "stored_lap_time").where(_has_key())
    copy = F.row_number().over(Window.partitionBy(*PASSING_KEY, "content").orderBy("seq"))
    latest_seq = F.max(F.when(F.col("copy") == 1, F.col("seq"))).over(Window.partitionBy(*PASSING_KEY))
    return (keyed.repartition(*PASSING_KEY).withColumn("copy", copy)
            .withColumn("latest", (F.col("copy") == 1) & (F.col("seq") == latest_seq)).drop("content"))


def latest_passings(passings: DataFrame) -> DataFrame:
    """Rows left by rules 1 and 2, without those that lack a rider or a timestamp and so never become laps."""
    return passing_versions(passings).where("latest").drop("copy", "latest", "stored_loop", "stored_lap_time")


def lap_rule_reason(df: DataFrame):
    """The first of rules 3 to 5 a row fails, or NULL when it is a lap."""
    return (
        F.when(
            F.col("transponder_id").isNull() | F.col("loop").isNull() | F.col("ts").isNull(),
            F.lit(MISSING_KEY),
        )
        .when(
            F.col("lap").isNull() | ~F.col("lap").between(LAP_TIME_MIN_S, LAP_TIME_MAX_S),
            F.lit(LAP_TIME_INVALID),
        )
        .when(F.col("loop") != F.lit(FINISH_LOOP), F.lit(NOT_FINISH_LOOP))
    )


def _as_laps(df: DataFrame) -> DataFrame:
    return df.where(lap_rule_reason(df).isNull()).select(
        "seq",
        F.col("recording").alias("session"),
        "transponder_id",
        "ts",
        F.col("lap").alias("lap_time"),
        "event_name",
    )


def live_laps(passings: DataFrame) -> DataFrame:
    """Valid laps by the live rules; ``session`` is the recording."""
    return _as_laps(latest_passings(passings))


def corrected_passings(passings: DataFrame) -> DataFrame:
    """Passings after rules 1 to 3, at any loop and with any lap time; a rider has one per instant of a session."""
    return latest_passings(passings).where(F.col("loop").isNotNull()).select(
        "seq", F.col("recording").alias("session"), "transponder_id", "ts", "loop", "lap", "event_name", "rec_segment_id",
        "tracked_rider")


def corrected_laps(corrected: DataFrame) -> DataFrame:
    """The live laps among corrected passings, which need only rules 4 and 5."""
    return _as_laps(corrected.withColumnRenamed("session", "recording"))


def report_laps(passings: DataFrame) -> DataFrame:
    """Valid laps by the report rules, where corrections and originals both stay."""
    return _as_laps(distinct_passings(passings))


def rejected_passings(passings: DataFrame) -> DataFrame:
    """Every passing the live rules remove, with the first rule that removed it.

    Together with :func:`live_laps` it accounts for every ``seq`` exactly once.
    Rows with a rider and a timestamp are judged beside their other versions
    and carry their stored text along.  The others may share one group per
    recording, so the row that stays comes from aggregations and is found by seq.
    """
    stored = ["seq", "recording", "transponder_id", "loop", "lap_time"]
    versions = passing_versions(passings)
    keyed = versions.select(
        "seq", "recording", "transponder_id", F.col("stored_loop").alias("loop"), F.col("stored_lap_time").alias("lap_time"),
        F.when(F.col("copy") > 1, F.lit(DUPLICATE)).when(~F.col("latest"), F.lit(SUPERSEDED))
        .otherwise(lap_rule_reason(versions)).alias("reason")).where("reason is not null")
    distinct = distinct_passings(passings).where(~_has_key())
    kept = distinct.groupBy("recording", "transponder_id", "ts").agg(F.max("seq").alias("seq"))
    keyless = passings.where(~_stored_key()).select(*stored).join(
        distinct.select("seq", F.lit(SUPERSEDED).alias("once")), "seq", "left").join(
        kept.select("seq", F.lit(MISSING_KEY).alias("last")), "seq", "left")
    return keyed.unionByName(keyless.select(*stored, F.coalesce("last", "once", F.lit(DUPLICATE)).alias("reason")))


def cleaning_audit(passings: DataFrame) -> DataFrame:
    """Per recording: rows, rows removed by each rule (first rule only), laps left and riders.

    Rows are counted per rider first, so riders with laps need no second pass.
    """
    versions = passing_versions(passings)
    reason = (F.when(F.col("copy") > 1, F.lit(DUPLICATE)).when(~F.col("latest"), F.lit(SUPERSEDED))
              .otherwise(lap_rule_reason(versions)))
    removed = ["duplicate_rows", "superseded_rows", "missing_key_rows", "invalid_lap_rows", "other_loop_rows"]
    counts = ["total_rows", *removed, "laps"]
    keyed = versions.select("recording", "transponder_id", reason.alias("reason")).groupBy("recording", "transponder_id").agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(F.col("reason") == r).alias(c) for r, c in zip(REASONS, removed)],
        F.count_if(F.col("reason").isNull()).alias("laps"))
    # Of the rows without rider or timestamp, the last of each group lacks its key and no other rule comes first.
    groups = distinct_passings(passings).where(~_has_key()).groupBy("recording", "transponder_id", "ts").agg(
        F.sum("copies").alias("total_rows"), F.count("*").alias("contents"))
    zero = F.lit(0).cast("long")
    keyless = groups.select(
        "recording", "transponder_id", "total_rows", (F.col("total_rows") - F.col("contents")).alias("duplicate_rows"),
        (F.col("contents") - 1).alias("superseded_rows"), F.lit(1).cast("long").alias("missing_key_rows"),
        zero.alias("invalid_lap_rows"), zero.alias("other_loop_rows"), zero.alias("laps"))
    return keyed.unionByName(keyless).groupBy("recording").agg(
        *[F.sum(c).alias(c) for c in counts], F.count_if(F.col("laps") > 0).alias("riders"))


def dedup_passings(passings: DataFrame) -> DataFrame:
    """Remove rows repeating a lower-seq row of the same recording in all 14 source columns.

    Values compare exactly as stored (case and spaces count, NULL equals NULL).
    """
    keys = ["recording", *SOURCE_COLUMNS]
    return (
        passings.groupBy(*keys)
        .agg(F.min("seq").alias("seq"))
        .select(*[f.name for f in PASSINGS_SCHEMA.fields])
    )


def keep_last_correction(passings: DataFrame) -> DataFrame:
    """Per (recording, transponder_id, ts) only the latest arrival; ``replaced`` counts the others."""
    keyed = passings.select(
        "seq", "recording",
        blank_to_null("transponder_id").alias("rider"),
        parse_epoch_micros(blank_to_null("utc_timestamp")).alias("ts"),
    ).where(F.col("rider").isNotNull() & F.col("ts").isNotNull())
    kept = keyed.groupBy("recording", "rider", "ts").agg(
        F.max("seq").alias("seq"), (F.count(F.lit(1)) - 1).alias("replaced")
    )
    return passings.select(
        "seq", "recording", "transponder_id", "loop", "utc_timestamp", "lap_time"
    ).join(kept.select("seq", "replaced"), "seq", "inner")


def drop_initial_lap(passings: DataFrame) -> DataFrame:
    """Drop the first passing of each (recording, event, rider, loop), which carries no full lap.

    Rows whose event, rider or loop is missing never match a group and stay.
    """
    keys = [blank_to_null(c).alias(c) for c in ("event_name", "transponder_id", "loop")]
    firsts = (
        passings.select("seq", "recording", *keys)
        .where(
            F.col("event_name").isNotNull()
            & F.col("transponder_id").isNotNull()
            & F.col("loop").isNotNull()
        )
        .groupBy("recording", "event_name", "transponder_id", "loop")
        .agg(F.min("seq").alias("seq"))
        .select("seq")
    )
    return passings.join(firsts, "seq", "left_anti").select(
        "seq", "recording", "event_name", "transponder_id", "loop", "lap_time"
    )


def session_seed_rows(passings: DataFrame, n: int = SEED_ROWS) -> DataFrame:
    """The first ``n`` arrived rows of every recording, uncleaned, numbered by arrival.

    Rows are counted in ranges of ``n`` seqs first.  Only those up to the range
    with a recording's ``n``-th row are read whole and sorted, at most twice as many as asked for.
    """
    seqs = F.floor(F.col("seq") / n)
    earlier = Window.partitionBy("recording").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (passings.groupBy("recording", seqs.alias("range")).agg(F.count("*").alias("rows"))
            .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).where(F.col("before") < n)
            .groupBy("recording").agg(F.max("range").alias("last_range")))
    first = passings.join(F.broadcast(last), "recording").where(seqs <= F.col("last_range")).select(*passings.columns)
    by_arrival = Window.partitionBy("recording").orderBy("seq")
    return first.withColumn("arrival_rank", F.row_number().over(by_arrival)).where(F.col("arrival_rank") <= n)


def write_laps(laps: DataFrame, path: str) -> None:
    """Store cleaned laps as a parquet table partitioned by session.

    A session's laps are brought together first, large sessions in several tasks,
    so that each has few files however many tasks cleaned them.
    """
    laps.hint("rebalance", "session").write.mode("errorifexists").partitionBy("session").parquet(path)


# DuckDB statements stating the same results with window functions, over
# views named after the stored tables.

_NORMALIZED_SQL = ",\n".join(
    ["seq", "recording"]
    + [f"{blank_to_null_sql(c)} AS {c}" if c in TEXT_SOURCE_COLUMNS else c for c in SOURCE_COLUMNS]
    + ["transponder_id AS stored_transponder_id", "loop AS stored_loop",
       "lap_time AS stored_lap_time"]
)

CLEANING_STAGES_SQL = f"""
normalized AS (
  SELECT {_NORMALIZED_SQL} FROM passings
),
numbered AS (
  SELECT *, row_number() OVER (
    PARTITION BY recording, {", ".join(SOURCE_COLUMNS)} ORDER BY seq) AS copy_no
  FROM normalized
),
distinct_rows AS (
  SELECT *, {epoch_micros_sql(parse_decimal_sql("utc_timestamp"))} AS ts,
         {parse_decimal_sql("lap_time")} AS lap
  FROM numbered WHERE copy_no = 1
),
latest AS (
  SELECT * FROM distinct_rows
  QUALIFY row_number() OVER (PARTITION BY recording, transponder_id, ts ORDER BY seq DESC) = 1
),
live AS (
  SELECT seq, recording AS session, transponder_id, ts, lap AS lap_time, event_name
  FROM latest
  WHERE transponder_id IS NOT NULL AND loop IS NOT NULL AND ts IS NOT NULL
    AND lap BETWEEN {LAP_TIME_MIN_S} AND {LAP_TIME_MAX_S} AND loop = '{FINISH_LOOP}'
),
corrected AS (
  SELECT recording AS session, transponder_id, ts, loop, lap, rec_segment_id, tracked_rider
  FROM latest WHERE transponder_id IS NOT NULL AND loop IS NOT NULL AND ts IS NOT NULL
),
report AS (
  SELECT seq, recording AS session, transponder_id, ts, lap AS lap_time, event_name
  FROM distinct_rows
  WHERE transponder_id IS NOT NULL AND loop IS NOT NULL AND ts IS NOT NULL
    AND lap BETWEEN {LAP_TIME_MIN_S} AND {LAP_TIME_MAX_S} AND loop = '{FINISH_LOOP}'
)"""

LIVE_LAPS_SQL = f"WITH {CLEANING_STAGES_SQL}\nSELECT * FROM live"

REPORT_LAPS_SQL = f"WITH {CLEANING_STAGES_SQL}\nSELECT * FROM report"

REJECTED_PASSINGS_SQL = f"""WITH {CLEANING_STAGES_SQL},
labelled AS (
  SELECT n.seq, n.recording, n.stored_transponder_id AS transponder_id, n.stored_loop AS loop,
         n.stored_lap_time AS lap_time,
    CASE
      WHEN d.seq IS NULL THEN '{DUPLICATE}'
      WHEN l.seq IS NULL THEN '{SUPERSEDED}'
      WHEN l.transponder_id IS NULL OR l.loop IS NULL OR l.ts IS NULL THEN '{MISSING_KEY}'
      WHEN l.lap IS NULL OR NOT (l.lap BETWEEN {LAP_TIME_MIN_S} AND {LAP_TIME_MAX_S})
        THEN '{LAP_TIME_INVALID}'
      WHEN l.loop <> '{FINISH_LOOP}' THEN '{NOT_FINISH_LOOP}'
    END AS reason
  FROM normalized n
  LEFT JOIN distinct_rows d ON d.seq = n.seq
  LEFT JOIN latest l ON l.seq = n.seq
)
SELECT * FROM labelled WHERE reason IS NOT NULL"""

CLEANING_AUDIT_SQL = f"""WITH {CLEANING_STAGES_SQL},
labelled AS (
  SELECT n.recording, l.transponder_id,
    CASE
      WHEN d.seq IS NULL THEN '{DUPLICATE}'
      WHEN l.seq IS NULL THEN '{SUPERSEDED}'
      WHEN l.transponder_id IS NULL OR l.loop IS NULL OR l.ts IS NULL THEN '{MISSING_KEY}'
      WHEN l.lap IS NULL OR NOT (l.lap BETWEEN {LAP_TIME_MIN_S} AND {LAP_TIME_MAX_S})
        THEN '{LAP_TIME_INVALID}'
      WHEN l.loop <> '{FINISH_LOOP}' THEN '{NOT_FINISH_LOOP}'
    END AS reason
  FROM normalized n
  LEFT JOIN distinct_rows d ON d.seq = n.seq
  LEFT JOIN latest l ON l.seq = n.seq
)
SELECT recording,
  count(*) AS total_rows,
  count(*) FILTER (WHERE reason = '{DUPLICATE}') AS duplicate_rows,
  count(*) FILTER (WHERE reason = '{SUPERSEDED}') AS superseded_rows,
  count(*) FILTER (WHERE reason = '{MISSING_KEY}') AS missing_key_rows,
  count(*) FILTER (WHERE reason = '{LAP_TIME_INVALID}') AS invalid_lap_rows,
  count(*) FILTER (WHERE reason = '{NOT_FINISH_LOOP}') AS other_loop_rows,
  count(*) FILTER (WHERE reason IS NULL) AS laps,
  count(DISTINCT transponder_id) FILTER (WHERE reason IS NULL) AS riders
FROM labelled GROUP BY recording"""

DEDUP_PASSINGS_SQL = f"""
SELECT * FROM passings
QUALIFY row_number() OVER (PARTITION BY recording, {", ".join(SOURCE_COLUMNS)} ORDER BY seq) = 1"""

KEEP_LAST_CORRECTION_SQL = f"""
WITH keyed AS (
  SELECT seq, recording, transponder_id, loop, utc_timestamp, lap_time,
         {blank_to_null_sql("transponder_id")} AS rider,
         {epoch_micros_sql(parse_decimal_sql(blank_to_null_sql("utc_timestamp")))} AS ts
  FROM passings
)
SELECT seq, recording, transponder_id, loop, utc_timestamp, lap_time,
       count(*) OVER (PARTITION BY recording, rider, ts) - 1 AS replaced
FROM keyed WHERE rider IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recording, rider, ts ORDER BY seq DESC) = 1"""

DROP_INITIAL_LAP_SQL = f"""
WITH keyed AS (
  SELECT seq, recording, event_name, transponder_id, loop, lap_time,
         {blank_to_null_sql("event_name")} AS e, {blank_to_null_sql("transponder_id")} AS t,
         {blank_to_null_sql("loop")} AS l
  FROM passings
)
SELECT seq, recording, event_name, transponder_id, loop, lap_time FROM keyed
QUALIFY e IS NULL OR t IS NULL OR l IS NULL
   OR seq <> min(seq) OVER (PARTITION BY recording, e, t, l)"""

SESSION_SEED_ROWS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY recording ORDER BY seq) AS arrival_rank
FROM passings QUALIFY arrival_rank <= {SEED_ROWS}"""
