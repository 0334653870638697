"""Mix text sources to target weights by hash thresholds.

Each document has a fixed pseudo-random place between 0 and 1.  A source takes
the documents below a threshold, so a larger budget only ever adds documents.
The threshold comes from histograms: words are summed by source and hash
range, the range in which the budget runs out is found, and only that range is
divided again.  Nothing is sorted, and a source of any size is spread over all
tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.corpus import WORD_PATTERN, read, store

# Weights of the sources in name order, repeating; the mix's size and the most copies of one source.
WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MAX_COPIES = 2
# Each histogram divides a range into 2**BITS parts; ROUNDS of them tell 2**36 documents of one source apart.
BITS, ROUNDS = 12, 3


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def place(doc_id: Column, text: Column) -> Column:
    """A document's fixed place among 2**36 (BITS * ROUNDS bits)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), doc_id, text), 64 - BITS * ROUNDS)


def targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, most: int = MAX_COPIES) -> DataFrame:
    """Each source's share of the mix: source, source_size, target.

    ``sizes`` has one row per source.  Weights apply in code point order, null
    last.  A target above ``most`` times its source's size stops there, and the
    excess goes to the others by weight.  Ordered by the level at which they
    stop, the first source that does not stop settles the level of all others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, len(weights)) + 1)
    rows = sizes.select("source", "source_size", weight.cast("double").alias("weight"),
                        (most * F.col("source_size")).alias("cap"))
    level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = level.rowsBetween(Window.unboundedPreceding, -1), level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    share = (budget * total - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    shares = rows.select("*", share.alias("share"), F.row_number().over(level).alias("turn"))
    first = F.min(F.when(F.col("cap") > F.col("share") * F.col("weight"), F.struct("turn", "share")))
    settled = first.over(Window.partitionBy())["share"]
    target = F.least(F.col("cap").cast("double"), F.coalesce(settled * F.col("weight"), F.col("cap")))
    return shares.select("source", "source_size", target.alias("target"))


def thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """How much of each source to take: source, copies of all its documents, and one more below ``threshold``.

    ``sized`` has source, place and size; ``wanted`` source, source_size and target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = wanted.select("*", whole.alias("copies"), F.lit(0).cast("long").alias("threshold"),
                          (F.col("target") - whole * F.col("source_size")).alias("missing"))
    for step in range(1, ROUNDS + 1):
        width = 1 << BITS * (ROUNDS - step)
        bounds = state.select(F.col("source").alias("of"), F.col("threshold").alias("low"))
        part = F.floor((F.col("place") - F.col("low")) / width)
        counted = (sized.join(bounds, F.col("source").eqNullSafe(F.col("of")))
                   .where(part.between(0, (1 << BITS) - 1))
                   .groupBy("of", part.alias("part")).agg(F.sum("size").alias("words")))
        order = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
        summed = counted.select("*", F.sum("words").over(order).alias("upto"))
        crossed = (summed.join(state, F.col("of").eqNullSafe(F.col("source"))).where("upto >= missing")
                   .groupBy("of").agg(F.min(F.struct("part", "upto", "words")).alias("at")))
        taken = F.coalesce(F.col("at.upto") - F.col("at.words"), F.lit(0))
        last = step == ROUNDS
        # The last range holds one document: take it if that brings the source nearer to its target.
        nearer = F.col("at.upto") - F.col("missing") < F.col("missing") - taken
        start = F.col("threshold") + F.coalesce(F.col("at.part"), F.lit(0)) * width
        state = store(state.join(crossed, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "copies",
            (start + F.when(nearer, 1).otherwise(0) if last else start).alias("threshold"),
            (F.col("missing") - taken).alias("missing")), "mix_thresholds")
    return state.select("source", "source_size", "target", "copies", "threshold")


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET,
             most: int = MAX_COPIES) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and places, and each source's threshold (see ``thresholds``)."""
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              place(F.col("doc_id"), F.col("text")).alias("place")), "mix_sizes")
    wanted = store(targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most),
                   "mix_targets")
    return sized, thresholds(sized, wanted)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, repeats counted.

    Null and empty texts have size 0.  Null sources form one source.
    """
    sized, plan = plan_mix(read(spark, data_dir, "documents"))
    plan = plan.withColumnRenamed("source", "of")
    copies = F.col("copies") + F.when(F.col("place") < F.col("threshold"), 1).otherwise(0)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as its source's target asks for (not at all, once or twice)."""
    _, plan = plan_mix(docs)
    plan = plan.select(F.col("source").alias("mix_of"), F.col("copies").alias("mix_copies"),
                       F.col("threshold").alias("mix_threshold"))
    extra = F.when(place(docs["doc_id"], docs["text"]) < plan["mix_threshold"], 1).otherwise(0)
    times = F.sequence(F.lit(1), (plan["mix_copies"] + extra).cast("int"))
    return (docs.join(plan, docs["source"].eqNullSafe(plan["mix_of"])).where(plan["mix_copies"] + extra > 0)
            .select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.explode(times)).select("row.*"))
