"""Text quality from document statistics, scored by gradient-boosted trees."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import boosting
from lapwise.llm.corpus import held_out, read, row_key, store

# Score from which a document counts as good.
GOOD_SCORE = 0.3

STATISTICS = [
    "log_words", "mean_word_bytes", "distinct_word_share", "top_word_share", "distinct_line_share", "mean_line_words",
    "upper_share", "digit_share", "space_share", "stop_share", "comma_share", "bar_share", "shout_share",
    "symbol_share", "other_share",
]

# Byte classes: other (letters and all bytes beyond ASCII), then the classes named here in order.
_CLASSES = ["upper", "digit", "space", "stop", "comma", "bar", "shout", "symbol"]
_CLASS_OF = np.zeros(256, dtype=np.uint8)
for _byte in range(128):
    _char = chr(_byte)
    _CLASS_OF[_byte] = (
        1 if _char.isupper() else 2 if _char.isdigit() else 3 if _char.isspace() else 4 if _char == "."
        else 5 if _char == "," else 6 if _char == "|" else 7 if _char == "!" else 0 if _char.isalpha() else 8)


def statistics_of(data: bytes | None) -> list[float]:
    """The values of ``STATISTICS`` over one whole text; all zero for a text without words."""
    words = (data or b"").split()
    if not words:
        return [0.0] * len(STATISTICS)
    classes = np.bincount(_CLASS_OF[np.frombuffer(data, dtype=np.uint8)], minlength=len(_CLASSES) + 1) / len(data)
    codes = pd.factorize(np.array(words, dtype=object))[0]
    counts = np.bincount(codes)
    lines = data.split(b"\n")
    return [np.log1p(len(words)), sum(map(len, words)) / len(words), len(counts) / len(words),
            counts.max() / len(words), len(set(lines)) / len(lines), len(words) / len(lines),
            *classes[1:].tolist(), float(classes[0])]


def statistics(text: Column) -> Column:
    """The document statistics of a text as an array in the order of ``STATISTICS``."""
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics_of(data) for data in batch])
    return measure(text.cast("binary"))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = boosting.SAMPLE_ROWS) -> DataFrame:
    """Score every document's text from 0 (poor) to 1 (good).

    ``labels`` has doc_id and quality (0 or 1) and alone decides what is learned;
    at most ``sample_rows`` labelled documents are used.  Null, empty and blank
    texts are scored by their all-zero statistics.  Without examples of both
    labels, every score is the share of good labels, or 0.5 without any.
    Returns doc_id and score, one row per row of ``docs``.
    """
    measured = store(docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"),
                                 statistics(F.col("text")).alias("statistics")), "document_statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    columns = [F.col("statistics")[i].alias(name) for i, name in enumerate(STATISTICS)]
    model = boosting.fit(measured.join(known, "doc_id").select("label", *columns), STATISTICS, sample_rows=sample_rows)
    if model is None:
        share = known.agg(F.avg("label")).first()[0]
        return measured.select("doc_id", F.lit(0.5 if share is None else float(share)).alias("score"))
    trees = boosting.flatten(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(trees.probability(np.stack(batch.tolist())) if len(batch) else [], dtype="float64")

    return measured.select("doc_id", score(F.col("statistics")).alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; every fifth fold of the labels is held out."""
    fold = held_out(F.col("doc_id"), 5, 0)
    scored = quality_scores(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(~fold))
    return scored.select("doc_id", fold.alias("held_out"), "score",
                         F.when(F.col("score") >= GOOD_SCORE, 1).otherwise(0).alias("predicted"))
