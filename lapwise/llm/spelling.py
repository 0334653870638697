"""Spelling variants grouped under their common form, by PartEnum signatures of letter multisets.

One inserted, deleted or replaced letter changes at most two members of a
word's multiset of letters.  Seen as a binary vector, with one dimension for
each letter and occurrence, near words thus have a Hamming distance of at most
two.  The dimensions are divided into parts, and every choice of all parts but
two is a signature: near words agree in at least one of them.  Words meet by an
equi-join on signatures, and the edit distance is then verified.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.corpus import store
from lapwise.llm.hashing import mix

WORD_RUNS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 7
MIN_COUNT = 2
# A near word is a word's common form if it occurs at least this many times as often.
TIMES_AS_OFTEN = 10
# Signatures leave out two of these parts: more parts make them more selective, but more numerous.
PARTS = 8
DISTANCE = 2


def words_of(text: Column) -> Column:
    """The runs of Latin letters in a text, with A-Z lower-cased; null has none."""
    runs = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD_RUNS), 0)
    return F.coalesce(runs, F.array().cast("array<string>"))


def common_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words (column ``word``) that are long and frequent enough, with their number n."""
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def multiset_signatures(words: list[str]) -> np.ndarray:
    """One row of signatures per word, such that words with multisets at most ``DISTANCE`` apart share one."""
    lengths = np.array([len(w) for w in words])
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), lengths)
    order = np.lexsort((letters, word))
    word, letters = word[order], letters[order]
    # Equal letters of a word stand together; each takes its number among them as its occurrence.
    first = np.ones(len(letters), dtype=bool)
    first[1:] = (letters[1:] != letters[:-1]) | (word[1:] != word[:-1])
    at = np.arange(len(letters))
    occurrence = (at - np.maximum.accumulate(np.where(first, at, 0))).astype(np.uint64)
    member = mix((letters << np.uint64(32)) + occurrence + np.uint64(1))
    parts = np.zeros((len(words), PARTS), dtype=np.uint64)
    np.add.at(parts, (word, (member % np.uint64(PARTS)).astype(np.int64)), mix(member))
    whole = parts.sum(1, dtype=np.uint64)
    return np.stack([mix(whole - parts[:, list(left_out)].sum(1, dtype=np.uint64) + np.uint64(i))
                     for i, left_out in enumerate(combinations(range(PARTS), DISTANCE))], axis=1)


def signatures(words: DataFrame) -> DataFrame:
    """The signatures of each (word, n) row: signature, word, n."""
    def enumerate_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = multiset_signatures(batch["word"].tolist())
                repeated = batch.loc[batch.index.repeat(found.shape[1])]
                yield pd.DataFrame({"signature": found.ravel().view(np.int64), "word": repeated["word"].array, "n": repeated["n"].array})

    return words.select("word", "n").mapInPandas(enumerate_parts, "signature long, word string, n long")


def near_words(words: DataFrame, min_letters: int = 0) -> DataFrame:
    """Every pair of words that differ by one inserted, deleted or replaced letter, in both directions.

    Returns word, near and near_n.  One letter can only change one half of a
    word, so words of at least ``min_letters`` letters agree in their first or last half of that many.
    The distance takes longest to compute, so it comes last in the join's condition.
    """
    signed = store(signatures(words), "word_signatures")
    left, right = signed.alias("a"), signed.alias("b")
    half = min_letters // 2
    same_half = ((F.substring("a.word", 1, half) == F.substring("b.word", 1, half))
                 | (F.substring("a.word", -half, half) == F.substring("b.word", -half, half)))
    near = ((F.col("a.word") < F.col("b.word")) & same_half & (F.abs(F.length("a.word") - F.length("b.word")) <= 1)
            & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = (left.join(right, (F.col("a.signature") == F.col("b.signature")) & near)
             .select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y")).distinct())
    both = F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"))))
    return pairs.select(both.alias("pair")).select(
        F.col("pair.x.word").alias("word"), F.col("pair.y.word").alias("near"), F.col("pair.y.n").alias("near_n"))


def roots_of(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form: word, root.

    Forms are ever more frequent, so no chain is a circle.  Each round doubles
    the steps that every word has gone.
    """
    roots = store(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        further = roots.select(F.col("word").alias("via"), F.col("root").alias("next"))
        moved = store(roots.join(further, roots["root"] == further["via"], "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      times_as_often: int = TIMES_AS_OFTEN) -> DataFrame:
    """Group rare spellings under the common word that they are nearest to.

    ``words`` has one row per occurrence in its column ``word``.  A word's form
    is its most frequent near word (ties: the first in code point order), if
    that occurs ``times_as_often`` as often as the word.  Returns one row for
    each distinct word of at least ``min_letters`` letters and ``min_count``
    occurrences: word, form, root (the last of its forms, or the word itself),
    n, n_near and form_n.  Null words are left out, and no words give no rows.
    """
    counted = store(common_words(words, min_letters, min_count), "common_words")
    best = near_words(counted, min_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    is_form = -F.col("best.order") >= times_as_often * F.col("n")
    judged = store(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "word_forms")
    return judged.join(roots_of(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
