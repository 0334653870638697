"""The transponder name registry: who is unnamed, and giving them names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.parsing import blank_to_null_sql, is_blank
from lapwise.functions.pseudonym import pseudonym


def seen_transponders(passings: DataFrame) -> DataFrame:
    """Per transponder seen riding (exact text, not blank): rows, first seq and recordings."""
    return (
        passings.where(~is_blank("transponder_id"))
        .groupBy("transponder_id", "recording")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("seq").alias("first_seq"))
        .groupBy("transponder_id")
        .agg(
            F.sum("rows").alias("passings"),
            F.min("first_seq").alias("first_seq"),
            F.count(F.lit(1)).alias("recordings"),
        )
    )


def unregistered_transponders(passings: DataFrame, names: DataFrame) -> DataFrame:
    """Transponders that ride but have no registry entry; a NULL registry name still counts as registered."""
    return seen_transponders(passings).join(
        names.select("transponder_id"), "transponder_id", "left_anti"
    ).select("transponder_id", "passings", "first_seq", "recordings")


def new_names(passings: DataFrame, names: DataFrame) -> DataFrame:
    """Registry rows for seen transponders that have none yet, each with its pseudonym."""
    seen = passings.where(~is_blank("transponder_id")).select("transponder_id").distinct()
    return seen.join(names.select("transponder_id"), "transponder_id", "left_anti").select(
        "transponder_id", pseudonym("transponder_id").alias("name")
    )


def register_transponders(passings: DataFrame, names: DataFrame) -> DataFrame:
    """The registry after registering every seen transponder; existing rows stay exactly as they are."""
    existing = names.select("transponder_id", "name", F.lit(False).alias("is_new"))
    added = new_names(passings, names).withColumn("is_new", F.lit(True))
    return existing.unionByName(added)


def append_names(additions: DataFrame, registry_path: str) -> None:
    """Append only the new registry rows to the stored registry; nothing is rewritten."""
    additions.select("transponder_id", "name").write.mode("append").parquet(registry_path)


UNREGISTERED_TRANSPONDERS_SQL = f"""
SELECT transponder_id, count(*) AS passings, min(seq) AS first_seq,
       count(DISTINCT recording) AS recordings
FROM passings
WHERE {blank_to_null_sql("transponder_id")} IS NOT NULL
  AND transponder_id NOT IN (SELECT transponder_id FROM transponder_names)
GROUP BY transponder_id"""
