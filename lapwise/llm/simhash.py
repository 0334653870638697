"""Near-duplicate documents by SimHash fingerprints, linked exactly by tiled bit comparison.

Documents with equal fingerprints collapse first.  The distinct fingerprints
are sorted into tiles by the bit counts of their four 16-bit quarters.  Two
fingerprints that differ in at most r bits have quarter counts whose
differences add up to at most r, so only tiles that close are compared; all
other tile pairs are skipped without losing a link.  Tiles are split into
blocks of bounded size, and a block pair is compared with exclusive-or and
bit counts in numpy.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.components import connected_components
from lapwise.llm.corpus import read, row_key, store

SHINGLE_WORDS = 3
MAX_BITS = 2
# Most fingerprints in one block; a block pair is compared in strips of this many rows.
BLOCK_ROWS = 1024
STRIP_ROWS = 256


def fingerprint_of(data: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text: each bit is set if most shingle hashes have it set; no words give zero."""
    words = (data or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 0x20).tolist()
    starts = [0, *[g + 1 for g in gaps]]
    ends = [*gaps, len(joined)][min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones, step = np.zeros(64, dtype=np.int64), 1 << 16
    for at in range(0, len(ends), step):
        part = np.array([digest(joined[s:e], 42) for s, e in zip(starts[at:at + step], ends[at:at + step])],
                        dtype="<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text over word shingles; A-Z are lower-cased, null and empty texts give zero."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint_of(x, shingle_words) for x in batch], dtype="int64")
    return simhash(text.cast("binary"))


def _merge(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give all positions that the pairs (i, j) connect their smallest common label, in place."""
    while True:
        low = np.minimum(labels[i], labels[j])
        if (labels[i] == low).all() and (labels[j] == low).all():
            return
        np.minimum.at(labels, labels[i], low)
        np.minimum.at(labels, labels[j], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def link_blocks(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of two blocks within ``max_bits``, as links to one member of each connected set.

    The links connect exactly what the full pair list would connect, but there
    are never more of them than fingerprints.
    """
    values = np.concatenate([left, right])
    labels = np.arange(len(values))
    for at in range(0, len(left), STRIP_ROWS):
        near = np.bitwise_count(left[at:at + STRIP_ROWS, None] ^ right[None, :]) <= max_bits
        i, j = np.nonzero(near)
        if len(i):
            _merge(labels, i + at, j + len(left))
    linked = labels != np.arange(len(values))
    return values[linked], values[labels[linked]]


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart."""
    quarters = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * q).bitwiseAND(F.lit(0xFFFF))) for q in range(4)]
    tile = sum((q.cast("int") * 17 ** i for i, q in enumerate(quarters)), F.lit(0))
    tiled = fingerprints.withColumn("tile", tile)
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = store(
        tiled.join(sizes, "tile")
        .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int"))
        .groupBy("tile", "block").agg(F.collect_list("fingerprint").alias("members")),
        "fingerprint_blocks")

    # Each unordered pair of tiles is met once: the second tile lies at a positive offset, or is the first itself.
    offsets = sorted({sum(d * 17 ** i for i, d in enumerate(step))
                      for step in product(range(-max_bits, max_bits + 1), repeat=4)
                      if sum(map(abs, step)) <= max_bits})
    offsets = [o for o in offsets if o >= 0]
    wanted = blocks.select("tile", "block", "members", F.explode(F.array(*map(F.lit, offsets))).alias("offset"))
    wanted = wanted.withColumn("other", F.col("tile") + F.col("offset"))
    others = blocks.select(F.col("tile").alias("other"), F.col("block").alias("other_block"),
                           F.col("members").alias("other_members"))
    pairs = (wanted.join(others, "other").where("offset > 0 or other_block >= block")
             .select("members", "other_members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link_blocks(np.asarray(a, dtype=np.int64).view(np.uint64),
                                 np.asarray(b, dtype=np.int64).view(np.uint64), max_bits)
                     for a, b in zip(batch["members"], batch["other_members"])]
            if found:
                yield pd.DataFrame({"a": np.concatenate([f[0] for f in found]).view(np.int64),
                                    "b": np.concatenate([f[1] for f in found]).view(np.int64)})

    return pairs.mapInPandas(compare, "a long, b long")


def grouped_fingerprints(prints: DataFrame, row: Column, max_bits: int) -> DataFrame:
    """Each distinct fingerprint with its ``component``, which is never null, and ``first``, its smallest ``row``."""
    smallest = prints.groupBy("fingerprint").agg(F.min(row).alias("first"))
    roots = connected_components(near_fingerprints(smallest.select("fingerprint"), max_bits))
    return (smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
            .withColumn("component", F.coalesce("component", "fingerprint")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Assign every document to its near-duplicate group.

    Returns one row per row of ``docs``: doc_id, fingerprint (long) and
    component_id, the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits.  Null, empty and blank texts all have
    fingerprint zero and are linked like any other.  A null doc_id keeps its
    row; a group of null ids alone has a null component_id.  An empty table
    gives an empty result.
    """
    prints = store(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                   "fingerprints")
    grouped = grouped_fingerprints(prints, F.col("doc_id"), max_bits)
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = grouped.join(named, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates: of each group, the one with the smallest doc_id stays.

    Rows with an id come before rows without, and a hash of the text decides
    between rows of one id, so null and repeated ids cost no other text.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    prints = store(docs.select("doc_id", key.alias("row_key"), fingerprint(F.col("text")).alias("fingerprint")), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    kept = (grouped_fingerprints(prints, row, MAX_BITS).groupBy("component").agg(F.min("first").alias("first"))
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.row_key").alias("kept_key")))
    # Whole rows travel as one column, so that no column of the documents can clash with these.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").alias("id"), key.alias("row_key"))
    same = rows["id"].eqNullSafe(kept["kept_id"]) & (rows["row_key"] == kept["kept_key"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["id", "row_key"]).select("row.*")
