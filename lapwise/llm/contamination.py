"""Benchmark decontamination with a positional inverted index, in DataFrame operations alone.

Every benchmark window (``WINDOW_WORDS`` consecutive words of an item) is
looked up by its rarest word: the one that occurs least often in the documents.
The index holds one posting for each occurrence of these words, with its
position and the words around it.  A posting is laid over every place where the
benchmark has that word, and the other words are compared at their offsets.
Common words are thus never looked up, however often they occur.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.corpus import read, row_key, store

WINDOW_WORDS = 13
# A document is contaminated when at least one word in this many lies in a benchmark window.
WORDS_PER_HIT = 20
# Words to look up are broadcast up to this size, counting so many bytes a row besides the word; more are shuffled.
BROADCAST_BYTES = 8 << 20
ROW_BYTES = 32
# Words are runs of ASCII letters, digits and all characters beyond ASCII; what else ASCII has separates them.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none.

    Turning all separators into spaces and splitting there takes half the time of a regular expression.
    """
    plain = F.translate(text, UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def _is_small(words: DataFrame) -> bool:
    """Whether a stored table with a ``word`` per row may be broadcast, by its measured size."""
    return words.agg(F.coalesce(F.sum(F.octet_length("word") + ROW_BYTES), F.lit(0))).first()[0] <= BROADCAST_BYTES


def _around(reach: Column) -> list[Column]:
    """The words up to ``reach`` before and after ``position``, and the position's own place among them."""
    first = F.greatest(F.col("position") - reach, F.lit(0))
    return [F.slice("words", first + 1, F.col("position") - first + reach + 1).alias("around"),
            (F.col("position") - first).alias("center")]


def surroundings(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Cut the words around ``found`` (key, position, word, reach) out of ``texts`` (key, words).

    A text meets all of its positions in one row, so it is never copied for each of them.
    """
    listed = found.groupBy("key").agg(F.collect_set(F.struct("position", "word", "reach")).alias("found"))
    return (texts.join(listed, "key").select("key", "words", F.explode("found").alias("at")).select("key", "words", "at.*")
            .select("word", "key", "position", *_around(F.col("reach"))))


def anchors(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, changed: int = 0) -> DataFrame:
    """Where in the benchmark to look: for each window its rarest word among ``docs``.

    If up to ``changed`` words of a window may be missing, one more than that
    many of its rarest words are looked up, so that one of them is left.
    ``docs`` has ``words``, ``items`` has item_id and ``words``.  Returns word,
    item_id, needed (the window's length) and the words around that place:
    item_around and item_center.
    """
    items = (items.where(F.size("words") > 0).select(F.xxhash64("item_id", "words").alias("key"), "item_id", "words")
             .dropDuplicates(["key"]))
    needed = F.least(F.size("words"), F.lit(window))
    places = items.select("key", needed.alias("needed"), F.posexplode("words").alias("position", "word"))
    vocabulary = store(places.select("word").distinct(), "benchmark_words")
    vocabulary = F.broadcast(vocabulary) if _is_small(vocabulary) else vocabulary
    counts = (docs.select(F.explode("words").alias("word")).join(vocabulary, "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("times")))
    # Each place ends a window; those within the first words of an item end none.
    frame = Window.partitionBy("key").orderBy("position").rowsBetween(1 - window, 0)
    windows = places.join(counts, "word", "left").select(
        "key", "needed", "position", F.collect_list(F.struct("times", "word", "position")).over(frame).alias("inside"))
    present = F.filter("inside", lambda r: r["times"].isNotNull())
    rarest = F.slice(F.array_sort("present"), 1, changed + 1)
    chosen = (windows.where(F.col("position") >= F.col("needed") - 1).select("key", "needed", present.alias("present"))
              .where(F.size("present") >= F.col("needed") - changed).select("key", F.explode(rarest).alias("at"))
              .select("key", "at.position", "at.word", F.lit(window - 1).alias("reach")))
    return surroundings(items, chosen).join(items.select("key", "item_id", needed.alias("needed")), "key").select(
        "word", "item_id", "needed", F.col("around").alias("item_around"), F.col("center").alias("item_center"))


def index(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Positional postings in ``docs`` (key, words) of the words that ``places`` looks up.

    Returns word, key, position (from 0), around (the words on either side, as
    many as the longest window looked up by this word needs) and center, the
    posting's own place in ``around``.
    """
    words = store(places.groupBy("word").agg((F.max("needed") - 1).alias("reach")), "anchor_words")
    if _is_small(words):
        # Joined in the same pass as the texts are split, so only the words around a posting are ever copied.
        postings = docs.select("key", "words", F.posexplode("words").alias("position", "word")).join(F.broadcast(words), "word")
        return postings.select("word", "key", "position", *_around(F.col("reach")))
    return surroundings(docs, docs.select("key", F.posexplode("words").alias("position", "word")).join(words, "word"))


def _agreeing(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y) & x.isNotNull())
    return F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size(same))


def phrase_matches(postings: DataFrame, places: DataFrame) -> DataFrame:
    """Exact occurrences: key, item_id and the run of words [first, last] that benchmark windows cover."""
    met = postings.join(places, "word")
    before = F.least("item_center", "center")
    left = _agreeing(F.reverse(F.slice("around", F.col("center") - before + 1, before)),
                     F.reverse(F.slice("item_around", F.col("item_center") - before + 1, before)))
    after = F.least(F.size("around") - F.col("center"), F.size("item_around") - F.col("item_center")) - 1
    right = _agreeing(F.slice("around", F.col("center") + 2, after), F.slice("item_around", F.col("item_center") + 2, after))
    runs = met.select("key", "item_id", "needed", (F.col("position") - left).alias("first"),
                      (F.col("position") + right).alias("last"))
    return runs.where(F.col("last") - F.col("first") + 1 >= F.col("needed")).select("key", "item_id", "first", "last")


def proximity_matches(docs: DataFrame, benchmark: DataFrame, changed: int = 2, window: int = WINDOW_WORDS) -> DataFrame:
    """Reordered and slightly changed benchmark passages: doc_id, item_id and position of a word that both share.

    The document has, within ``window`` words of that position, all but
    ``changed`` of the distinct words that stand within half a window of the
    same word in the item, in any order.  Items as short as that never match.
    """
    worded = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), words_of(F.col("text")).alias("words"))
    places = store(anchors(worded, benchmark.select("item_id", words_of(F.col("text")).alias("words")), window, changed), "near_anchors")
    start = F.greatest(F.col("item_center") - window // 2, F.lit(0))
    near = F.array_distinct(F.slice("item_around", start + 1, F.col("item_center") - start + window // 2 + 1))
    found = index(worded, places).join(places.withColumn("near", near).where(F.size("near") > changed + 1), "word").where(
        F.size(F.array_except("near", "around")) <= changed).select("key", "item_id", "position").distinct()
    return worded.select("doc_id", "key").join(found, "key").select("doc_id", "item_id", "position")


def _covered(runs: Column) -> Column:
    """How many word positions a set of (first, last) runs covers."""
    start = F.struct(F.lit(0).cast("long").alias("count"), F.lit(-1).cast("long").alias("upto"))
    return F.aggregate(
        F.array_sort(runs), start,
        lambda done, run: F.struct(
            (done["count"] + F.greatest(run["last"] - F.greatest(run["first"] - 1, done["upto"]), F.lit(0))).alias("count"),
            F.greatest(done["upto"], run["last"]).alias("upto")),
        lambda done: done["count"])


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of each document consists of benchmark passages.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  An item
    shorter than ``window`` words counts as one window; null and wordless
    items never match.  Returns one row per row of ``docs``: doc_id, key,
    n_words, n_hit (words inside an occurring window), items (their item ids)
    and contaminated.  Null and wordless texts have no hits.
    """
    worded = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), words_of(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    places = store(anchors(worded, items, window), "benchmark_anchors")
    postings = store(index(worded, places), "benchmark_postings")
    found = (phrase_matches(postings, places).groupBy("key")
             .agg(F.collect_set(F.struct("first", "last")).alias("runs"),
                  F.collect_set("item_id").alias("items")))
    hits = found.select("key", "items", _covered(F.col("runs")).alias("n_hit"))
    sizes = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"),
                        F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(hits, "key", "left").select(
        "doc_id", "key", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
        ((n_hit > 0) & (n_hit * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, as they are."""
    bad = contamination(docs, benchmark).where("contaminated").select(F.col("key").alias("bad_key")).distinct()
    return docs.join(bad, row_key(docs["doc_id"], docs["text"]) == bad["bad_key"], "left_anti")
