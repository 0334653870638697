"""Language identification by nearest centroid over n-gram vectors.

A text becomes a normalised TF-IDF vector of its letter trigrams, hashed into
``DIMENSIONS`` cells.  Each language has several centroids, found by spherical
k-means, so that registers and genres of a language need not share one mean.
A text gets the language of the centroid with the highest cosine; texts far
from every centroid are rejected.  How far is too far is learned for each
language from labelled texts and their excerpts, by length, because the cosine
of a short text is low in any language.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.corpus import held_out, read, stable_fraction

DIMENSIONS = 4096
CENTROIDS = 4
ROUNDS = 10
# At most this many distinct texts per language fit the centroids; document frequencies come from all labelled texts.
SAMPLE_PER_LANGUAGE = 1000
# Lengths are told apart by the power of two of the distinct trigram cells in a text.
LENGTHS = DIMENSIONS.bit_length() + 1
# This share of the labelled texts counts as odd: no centroid is kept for them, and they may lie farther from the
# centroids than the rejection distance, before SLACK is given.
OUTLIERS = 0.01
# New texts may have this share of the cosine that labelled texts of their length reach.
SLACK = 0.7
# All words of a text with fewer distinct trigrams than this may be new to its language, so it is too far away only if
# it shares next to nothing, below this cosine.
SHORT_TRIGRAMS = 32
SHORT_COSINE = 0.02
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(128)]


def trigram_counts(data: bytes | None) -> np.ndarray:
    """How often each trigram cell occurs in a text; anything but letters separates words."""
    folded = _FOLD[np.frombuffer(b" " + (data or b"") + b" ", dtype=np.uint8)]
    folded = folded[np.concatenate([[True], (folded[1:] != 32) | (folded[:-1] != 32)])].astype(np.uint32)
    grams = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=DIMENSIONS)


def vectors(texts, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF vectors of texts, one row each; a text without trigrams has a zero row."""
    rows = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for i, data in enumerate(texts):
        rows[i] = np.log1p(trigram_counts(data)) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, centroids: int, rounds: int = ROUNDS) -> np.ndarray:
    """Spherical k-means: the unit-length centroids of unit-length rows.  Starts from rows far from each other.

    Centroids of a few odd rows are left out: a text in another language that
    was labelled by mistake must not stand for the language.
    """
    centers = points[:1]
    while len(centers) < min(centroids, len(points)):
        centers = np.vstack([centers, points[np.argmin((points @ centers.T).max(1))]])
    for _ in range(rounds):
        nearest = np.argmax(points @ centers.T, axis=1)
        means = np.stack([points[nearest == c].sum(0) if (nearest == c).any() else centers[c]
                          for c in range(len(centers))])
        centers = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    held = np.bincount(np.argmax(points @ centers.T, axis=1), minlength=len(centers))
    return centers[held > OUTLIERS * len(points)]


def length_class(rows: np.ndarray) -> np.ndarray:
    """The length of each text, given its vector: 0 without trigrams, then one more for each doubling."""
    return np.frexp(np.count_nonzero(rows, axis=1))[1]


def excerpts(data: bytes) -> list[bytes]:
    """A text and pieces of 1, 2, 4, ... of its words, each from another place."""
    words = data.split()
    sizes = [1 << k for k in range(len(words).bit_length()) if 1 << k < len(words)]
    return [data, *[b" ".join(words[at:at + size]) for size in sizes for at in [zlib.crc32(data, size) % (len(words) - size + 1)]]]


def least_cosines(texts: list[bytes], points: np.ndarray, centers: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """For each length, the cosine to the nearest of a language's centroids below which a text is too far away.

    ``points`` are the vectors of ``texts``, which gave the ``centers``.  Each
    text is compared as if it had not been among them, so that few texts do not
    look closer to their centroids than new ones will be.
    """
    own = np.argmax(points @ centers.T, axis=1)
    sums = np.stack([points[own == c].sum(0) for c in range(len(centers))])
    seen = []
    for i, data in enumerate(texts):
        others = sums.copy()
        others[own[i]] -= points[i]
        norms = np.linalg.norm(others, axis=1)
        pieces = vectors(excerpts(data), idf)
        cosines = np.where(norms > 1e-3, pieces @ others.T / np.maximum(norms, 1e-3), -1.0)
        seen.append(np.column_stack([length_class(pieces), cosines.max(1)]))
    length, cosine = np.concatenate(seen).T
    least = np.zeros(LENGTHS, dtype=np.float32)
    for n in range(1, LENGTHS):
        found = cosine[(length == n) & (cosine >= 0)]
        # Few texts say little about the farthest one.  Longer texts come closer, so a shorter length's bound is safe.
        least[n] = np.quantile(found, OUTLIERS) * SLACK * (1 - len(found) ** -0.5) if len(found) > 1 else least[n - 1]
    short = SHORT_TRIGRAMS.bit_length()
    least[:short] = np.minimum(least[:short], SHORT_COSINE)
    return least


@dataclass
class LanguageModel:
    """Inverse document frequencies and the centroids with their languages and least cosines by length."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def distinct_sample(labelled: DataFrame, most: int) -> DataFrame:
    """At most ``most`` different texts of each language (lang, data), and at least one; chosen by hash, copies count once."""
    placed = labelled.withColumn("place", stable_fraction(F.col("data")))
    # Places are uniform, so a range for twice the wanted number holds enough texts; only those are compared and ranked.
    ranges = (placed.select("lang", "place").distinct().groupBy("lang")
              .agg(F.greatest(F.min("place"), F.lit(2.0 * most) / F.count("*")).alias("end")).collect())
    if not ranges:
        return labelled.limit(0)
    end = F.create_map(*[F.lit(x) for r in ranges for x in (r["lang"], r["end"])])
    order = Window.partitionBy("lang").orderBy("place", "data")
    return (placed.where(F.col("place") <= end[F.col("lang")]).distinct()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("lang", "data"))


def fit(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
        centroids: int = CENTROIDS) -> LanguageModel:
    """Learn the languages of ``labelled`` (text, lang).  Rows without a language or a letter teach nothing."""
    labelled = labelled.where(F.col("lang").isNotNull() & has_letter(F.col("text"))).select(
        "lang", F.col("text").cast("binary").alias("data"))

    def document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for lang, data in zip(batch["lang"], batch["data"]):
                total = totals.setdefault(lang, np.zeros(DIMENSIONS + 1, dtype=np.int64))
                total[:-1] += trigram_counts(data) > 0
                total[-1] += 1
        for lang, total in totals.items():
            yield pd.DataFrame({"lang": lang, "cell": np.arange(DIMENSIONS + 1), "docs": total})

    counted = labelled.mapInPandas(document_frequencies, "lang string, cell int, docs long")
    counted = counted.groupBy("lang", "cell").agg(F.sum("docs").alias("docs")).toPandas()
    sizes = counted[counted["cell"] == DIMENSIONS].set_index("lang")["docs"].to_dict()
    if not sizes:
        return LanguageModel(np.ones(DIMENSIONS), [], np.zeros((0, DIMENSIONS), dtype=np.float32),
                             np.zeros((0, LENGTHS), dtype=np.float32))
    frequency = counted.groupby("cell")["docs"].sum().reindex(range(DIMENSIONS), fill_value=0).to_numpy()
    idf = (np.log((1 + sum(sizes.values())) / (1 + frequency)) + 0.1).astype(np.float32)

    sample = distinct_sample(labelled, sample_per_language)

    def centers(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values("data")["data"].tolist()
        points = vectors(texts, idf)
        found = cluster(points, centroids)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(found),
                             "least": [least_cosines(texts, points, found, idf)] * len(found)})

    rows = sample.groupBy("lang").applyInPandas(centers, "lang string, centroid array<float>, least array<float>").toPandas()
    rows = rows.sort_values("lang", kind="stable")
    return LanguageModel(idf, rows["lang"].tolist(), np.array(rows["centroid"].tolist(), dtype=np.float32),
                         np.array(rows["least"].tolist(), dtype=np.float32))


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score, rejected) for each text.

    ``lang`` is the nearest centroid's language and ``score`` its cosine.
    ``rejected`` is true for texts that are too far from every centroid for
    their length.  Null texts and texts without a letter have language ``und``,
    score 0, and are rejected.
    """
    @F.pandas_udf("lang string, score double, far boolean")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            best = np.full(len(batch), len(names) - 1)
            score, far = np.zeros(len(batch)), np.ones(len(batch), dtype=bool)
            for at in range(0, len(batch) if len(names) > 1 else 0, 256):
                rows = vectors(batch.iloc[at:at + 256].tolist(), model.idf)
                cosines = rows @ model.centroids.T
                best[at:at + 256], score[at:at + 256] = cosines.argmax(1), cosines.max(1)
                far[at:at + 256] = cosines.max(1) < model.least[cosines.argmax(1), length_class(rows)]
            yield pd.DataFrame({"lang": names[best], "score": np.clip(score, 0.0, 1.0), "far": far})

    found = nearest(text.cast("binary"))
    lettered = has_letter(text)
    return F.struct(F.when(lettered, found["lang"]).otherwise(UNKNOWN).alias("lang"),
                    F.when(lettered, found["score"]).otherwise(0.0).alias("score"),
                    (~lettered | found["far"]).alias("rejected"))


def teachers(docs: DataFrame) -> DataFrame:
    """The documents that language models learn from; every fourth fold is held out."""
    return docs.where(~held_out(F.col("doc_id"), 4, 2)).select("text", "lang")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"),
                        predict(F.col("text"), fit(teachers(docs))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose text is in one of the languages that ``docs`` teaches."""
    return docs.where(~predict(F.col("text"), fit(teachers(docs)))["rejected"])
