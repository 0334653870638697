"""Removal of long word passages that occur more than once, by compaction of a token de Bruijn graph.

Every run of ``window`` consecutive words is an edge of the graph.  Edges are
never stored one by one.  Neighbouring windows that share the place of their
smallest inner k-mer form a path through the graph, and equal windows always have the same
one, so a path is kept as one row: its k-mer, its place in the document and
the hash of all its words.

1. Equal paths are counted together, so a passage in a million documents is one row from here on.
2. Where all occurrences of a k-mer lie in equal paths, the path does not
   branch: it repeats as a whole, or not at all, without looking inside.
3. Where they differ, the paths branch.  One of each is read again at its
   coordinates in the source text, and its windows are counted one by one, as
   often as the path occurs.

Two hashes must agree before anything counts as equal: that of the k-mer and that
of all words of the path or window.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.corpus import read, row_key, store
from lapwise.llm.hashing import SliceHasher, sliding_min, word_hashes

WINDOW_WORDS = 35
KMER_WORDS = 11
UPPER_HALF = np.uint64(0xFFFFFFFF00000000)


def text_paths(data: bytes | None, window: int, kmer: int) -> np.ndarray:
    """The paths of one text as rows (k-mer hash, hash of all words, first window, number of windows)."""
    words = word_hashes(data or b"")
    if len(words) < window:
        return np.zeros((0, 4), dtype=np.int64)
    slices = SliceHasher(words)
    kmers = slices.windows(kmer)
    # Compare by the upper half of the hash, then by place, so that periodic text does not share one k-mer for long.
    ranked = (kmers & UPPER_HALF) | np.arange(len(kmers), dtype=np.uint64)
    place = sliding_min(ranked, window - kmer + 1) & ~UPPER_HALF
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    counts = np.diff(np.append(starts, len(place)))
    content = slices(starts, starts + counts - 1 + window)
    return np.stack([kmers[place[starts]].view(np.int64), content.view(np.int64), starts, counts], axis=1)


def paths(texts: DataFrame, window: int, kmer: int) -> DataFrame:
    """All paths of (key, data) rows: key, kmer, content, start, windows."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [text_paths(data, window, kmer) for data in batch["data"]]
            rows = np.concatenate([np.zeros((0, 4), dtype=np.int64), *found])
            frame = pd.DataFrame(rows, columns=["kmer", "content", "start", "windows"])
            frame.insert(0, "key", np.repeat(batch["key"].to_numpy(), [len(f) for f in found]))
            yield frame
    return texts.mapInPandas(split, "key long, kmer long, content long, start int, windows int")


def windows_of(texts: DataFrame, window: int) -> DataFrame:
    """The hash of every window of the ``branching`` paths in (data, branching) rows.

    Returns kmer, content and copies of the path, offset (the window's place in it) and edge.
    """
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, spans in zip(batch["data"], batch["branching"]):
                edges = SliceHasher(word_hashes(data)).windows(window)
                frame = pd.DataFrame(list(spans), columns=["kmer", "content", "copies", "start", "windows"])
                offset = np.concatenate([np.arange(n) for n in frame["windows"]])
                frame = frame.loc[frame.index.repeat(frame["windows"])]
                yield frame[["kmer", "content", "copies"]].assign(
                    offset=offset, edge=edges[frame["start"].to_numpy() + offset].view(np.int64))
    return texts.mapInPandas(expand, "kmer long, content long, copies long, offset int, edge long")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS, kmer: int = KMER_WORDS) -> DataFrame:
    """Where each document's repeated windows start.

    ``docs`` has (key, data): a row key and the text's bytes.  Returns one row
    per key with a repeated window: key and spans, an array of (start, windows)
    for runs of windows whose word sequence also starts somewhere else.
    """
    found = store(paths(docs, window, kmer), "passage_paths")
    # Equal paths have equally many windows, and their key and start come from one row.
    distinct = store(found.groupBy("kmer", "content").agg(
        F.count("*").alias("copies"), F.first("key").alias("key"), F.first("start").alias("start"), F.first("windows").alias("windows")),
        "distinct_paths")
    repeated = (distinct.groupBy("kmer").agg(F.sum("copies").alias("times"), (F.count("*") > 1).alias("branches"))
                .where("times > 1").select("kmer", "branches"))
    judged = store(distinct.join(repeated, "kmer"), "repeated_paths")

    branching = (judged.where("branches").groupBy("key")
                 .agg(F.collect_list(F.struct("kmer", "content", "copies", "start", "windows")).alias("branching")))
    edges = store(windows_of(docs.join(branching, "key").select("data", "branching"), window), "passage_edges")
    shared = edges.groupBy("kmer", "edge").agg(F.sum("copies").alias("times")).where("times > 1").select("kmer", "edge")
    # A path that occurs more than once repeats as a whole, so only the windows of single ones are looked up.
    parts = (edges.where("copies = 1").join(shared, ["kmer", "edge"]).groupBy("kmer", "content")
             .agg(F.collect_set(F.struct(F.col("offset").alias("start"), F.lit(1).alias("windows"))).alias("runs")))
    whole = judged.where("copies > 1").select(
        "kmer", "content", F.array(F.struct(F.lit(0).alias("start"), "windows")).alias("runs"))
    placed = F.transform("runs", lambda r: F.struct((F.col("start") + r["start"]).alias("start"), r["windows"].alias("windows")))
    return (found.join(whole.unionByName(parts), ["kmer", "content"]).select("key", placed.alias("spans"))
            .groupBy("key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def kept_words(data: bytes | None, spans, window: int) -> tuple[list[bytes], int]:
    """The words of a text outside all repeated windows, and how many words the text has."""
    words = (data or b"").split()
    if spans is None or not len(spans):
        return words, len(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["start"] + s["windows"] - 1 + window for s in spans], -1)
    covered = np.cumsum(change[:-1]) > 0
    return [words[i] for i in np.flatnonzero(~covered)], len(words)


def remove_repeats(docs: DataFrame, text: Column, id_column: str = "doc_id", window: int = WINDOW_WORDS,
                   kmer: int = KMER_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts anywhere else.

    All occurrences go, the first one included, within a document as well as
    between documents.  Returns one row per row of ``docs``: the id column,
    n_words, n_removed and kept, the remaining words joined by one space.
    Null, empty and blank texts have no words.  Texts shorter than a window
    are left whole.  Repeated rows count as repeats of each other.
    """
    keyed = docs.select(F.col(id_column), row_key(F.col(id_column), text).alias("key"), text.cast("binary").alias("data"))
    spans = repeated_windows(keyed.select("key", "data").where("data is not null"), window, kmer)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cuts = [kept_words(data, at, window) for data, at in zip(batch["data"], batch["spans"])]
            yield pd.DataFrame({
                id_column: batch[id_column],
                "n_words": [n for _, n in cuts],
                "n_removed": [n - len(words) for words, n in cuts],
                "kept": [b" ".join(words).decode() for words, _ in cuts],
            })

    joined = keyed.join(spans, "key", "left").select(id_column, "data", "spans")
    id_type = docs.schema[id_column].dataType.simpleString()
    return joined.mapInPandas(cut, f"`{id_column}` {id_type}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, removed words and the digest of what remains."""
    cut = remove_repeats(read(spark, data_dir, "documents"), F.col("text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
