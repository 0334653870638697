"""Hard negatives for contrastive training, by threshold joins over an inverted index of vectors.

A hard negative scores high with an anchor without having its label.  How high
it may score depends on each of the anchor's positives, so every search asks
for the best rows inside a window of scores.  All searches work alike:

1. Vectors are stored in blocks of one label.  A block is an inverted index: one
   list of values per dimension, shared by all its members.
2. A threshold starts near the top of a window.  Dimensions at the end are left out
   of the index where the norms of what remains cannot reach the threshold.
3. Partial scores are accumulated over the indexed dimensions, and pairs are
   dropped as soon as the remaining norms cannot lift them over the threshold.
4. Windows without enough rows are searched again below a lower threshold, until
   they are full or searched to their end.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.corpus import store
from lapwise.llm.search import quantized

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these shares of the positive's score, in percent.
LOWEST, HIGHEST = 50, 95
# How much of a window lies below the threshold, search by search.
BELOW_THRESHOLD = (0.75, 0.5, 0.0)
# Vectors in a block, anchors in a group, and parts over which the blocks of one label are dealt.
BLOCK_ROWS = 2048
GROUP_ANCHORS = 256
PARTS = 16
# Remaining dimensions are added to the partial scores in steps of this many.
STEP = 16


def label_blocks(vectors: DataFrame) -> DataFrame:
    """Pack (vec_id, label, vector) rows into blocks of one label: label, part, largest (norm), ids, lists.

    ``lists`` holds the values by dimension: first those of all members in
    dimension 0, and so on.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, _), same in batch.groupby([batch["label"], batch["vector"].map(len)]):
                for at in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[at:at + BLOCK_ROWS]
                    members = np.stack(part["vector"].tolist())
                    yield pd.DataFrame({"label": [label], "largest": [float(np.linalg.norm(members, axis=1).max())],
                                        "ids": [part["vec_id"].to_numpy()], "lists": [members.T.ravel()]})

    pieces = vectors.count() // BLOCK_ROWS + 1
    return (vectors.select("vec_id", "label", "vector").repartitionByRange(pieces, "label", "vec_id")
            .sortWithinPartitions("label", "vec_id")
            .mapInPandas(pack, f"label {vectors.schema['label'].dataType.simpleString()}, largest double, ids array<long>, lists array<long>")
            .withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(PARTS)).cast("int")))


def pairs_above(anchors: np.ndarray, lists: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (anchor, member, score) whose inner product reaches the anchor's floor.

    ``anchors`` has a row per anchor, ``lists`` one per dimension.  Values are
    whole numbers whose products add up to less than 2**53, so scores are exact.
    """
    def norms_from(values: np.ndarray) -> np.ndarray:
        """The norm of what each column has from every dimension on; nothing remains after the last."""
        squares = np.vstack([values ** 2, np.zeros(values.shape[1])])
        return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])

    reach, rest = norms_from(anchors.T), norms_from(lists)
    # Two vectors that only share dimensions from here on stay below every floor; one more allows for rounding.
    covered = np.flatnonzero(reach.max(1) * rest.max(1) + 1 < floors.min())
    indexed = int(covered[0]) if len(covered) else len(lists)
    partial = anchors[:, :indexed] @ lists[:indexed]
    a, m = np.nonzero(partial + np.outer(reach[indexed], rest[indexed]) + 1 >= floors[:, None])
    scores = partial[a, m]
    for start in range(indexed, len(lists), STEP):
        end = min(start + STEP, len(lists))
        scores = scores + np.einsum("pd,dp->p", anchors[a, start:end], lists[start:end, m])
        open_pairs = scores + reach[end, a] * rest[end, m] + 1 >= floors[a]
        a, m, scores = a[open_pairs], m[open_pairs], scores[open_pairs]
    exact = scores >= floors[a]
    return a[exact], m[exact], scores[exact].astype(np.int64)


def best_in_windows(a: np.ndarray, ids: np.ndarray, scores: np.ndarray, windows: pd.DataFrame, top: int) -> pd.DataFrame:
    """For each window (anchor, floor, high) the ``top`` best pairs inside it, ties by smaller id: window, vec_id, score."""
    order = np.lexsort((ids, -scores, a))
    a, ids, scores = a[order], ids[order], scores[order]
    first, after = np.searchsorted(a, windows["anchor"]), np.searchsorted(a, windows["anchor"], side="right")
    # An anchor's pairs are sorted by score, so those inside a window stand side by side.
    start = np.array([f + np.searchsorted(-scores[f:t], -high) for f, t, high in zip(first, after, windows["high"])], dtype=np.int64)
    at = (start[:, None] + np.arange(top)).ravel()
    row = np.repeat(np.arange(len(windows)), top)
    inside = at < after[row]
    at, row = at[inside], row[inside]
    inside = scores[at] >= windows["floor"].to_numpy()[row]
    return pd.DataFrame({"window": windows["window"].to_numpy()[row[inside]], "vec_id": ids[at[inside]], "score": scores[at[inside]]})


def search_windows(windows: DataFrame, blocks: DataFrame, same_label: bool, top: int) -> DataFrame:
    """The best ``top`` rows in each block for every window: anchor_id, window, vec_id, score.

    ``windows`` has anchor_id, label, vector, window, floor and high.  Anchors
    meet the blocks of their own label, or those of all others.
    """
    groups = F.pmod(F.xxhash64("anchor_id"), F.lit(windows.select("anchor_id").distinct().count() // GROUP_ANCHORS + 1))
    by_anchor = windows.groupBy("label", groups.alias("group"), "anchor_id").agg(
        F.first("vector").alias("vector"), F.collect_list(F.struct("window", "floor", "high")).alias("windows"))
    grouped = by_anchor.groupBy("label", "group").agg(
        F.collect_list(F.struct("anchor_id", "vector", "windows")).alias("anchors"),
        F.min(F.array_min(F.transform("windows", lambda w: w["floor"]))).alias("lowest"),
        F.max(F.sqrt(F.reduce("vector", F.lit(0.0), lambda total, x: total + x * x))).alias("longest"))
    dealt = grouped.withColumnRenamed("label", "anchor_label").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    label = dealt["anchor_label"] == blocks["label"] if same_label else dealt["anchor_label"] != blocks["label"]
    # A block whose longest member cannot reach the lowest threshold of a group is never sent to it.
    met = (dealt.join(blocks, (dealt["part"] == blocks["part"]) & label)
           .where(F.col("longest") * F.col("largest") + 1 >= F.col("lowest")).select("anchors", "ids", "lists"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for anchors, ids, lists in batch.itertuples(index=False):
                ids, lists = np.asarray(ids), np.reshape(lists, (len(ids) and -1, len(ids))).astype(np.float64)
                anchors = [a for a in anchors if len(a["vector"]) == len(lists)]
                if not anchors:
                    continue
                asked = pd.DataFrame([(i, w["window"], w["floor"], w["high"]) for i, a in enumerate(anchors) for w in a["windows"]],
                                     columns=["anchor", "window", "floor", "high"])
                floors = asked.groupby("anchor")["floor"].min().to_numpy().astype(np.float64)
                own = np.array([a["anchor_id"] for a in anchors])
                a, m, scores = pairs_above(np.stack([a["vector"] for a in anchors]).astype(np.float64), lists, floors)
                other = ids[m] != own[a]
                found = best_in_windows(a[other], ids[m][other], scores[other], asked, top)
                yield found.assign(anchor_id=found["window"].map(dict(zip(asked["window"], own[asked["anchor"]]))))

    return met.mapInPandas(search, "anchor_id long, window string, vec_id long, score long")


def fill_windows(windows: DataFrame, blocks: DataFrame, same_label: bool, top: int) -> DataFrame:
    """The ``top`` best rows inside each window: anchor_id, window, rank (from 1), vec_id, score.

    ``windows`` has anchor_id, label, vector, window (a unique name), low and
    high, both included.
    """
    place = F.row_number().over(Window.partitionBy("window").orderBy(F.desc("score"), "vec_id"))
    full, missing = None, windows
    for below in BELOW_THRESHOLD:
        floor = F.col("low") + F.floor((F.col("high") - F.col("low")) * below).cast("long")
        asked = missing.withColumn("floor", floor)
        found = store(search_windows(asked, blocks, same_label, top).withColumn("rank", place).where(F.col("rank") <= top),
                      "window_matches")
        ended = found.where(F.col("rank") == top).select("window") if below else missing.select("window")
        done = found.join(ended, "window", "left_semi")
        full = done if full is None else full.unionByName(done)
        missing = store(missing.join(ended, "window", "left_anti"), "open_windows")
        if missing.isEmpty():
            break
    return full


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives of nearly the same score.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` picks the
    anchors among its rows.  Scores are inner products of the embeddings in
    whole 256ths.  Positives are the best rows of the anchor's label, negatives
    the best rows of other labels that score between ``lowest`` and ``highest``
    percent of the positive.  Ties go to the smaller vec_id.

    Rows with a null id or label, or with an embedding that is null or has a
    null, NaN or infinite component, take no part, and vectors only meet
    vectors of the same length.  Rows with an anchor's own id never match it; of
    several anchors with one id, one is asked.  Other repeated rows count one by
    one.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  A positive without such negatives has no
    row, and an empty table gives none.
    """
    usable = store(embeddings.select("vec_id", "label", quantized(F.col("embedding")).alias("vector"), is_anchor.alias("is_anchor"))
                   .where("vec_id is not null and label is not null and vector is not null"), "vectors")
    blocks = store(label_blocks(usable), "label_blocks")
    anchors = usable.where("is_anchor").dropDuplicates(["vec_id"]).select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    longest = blocks.agg(F.coalesce(F.ceil(F.max("largest")), F.lit(0)).alias("longest"))
    norm = F.sqrt(F.reduce("vector", F.lit(0.0), lambda total, x: total + x * x))
    reach = (F.ceil(norm) * F.lit(longest.first()["longest"])).cast("long")
    whole = anchors.select("*", F.col("anchor_id").cast("string").alias("window"), (-reach).alias("low"), reach.alias("high"))
    best = store(fill_windows(whole, blocks, True, positives), "positives").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # Positives of equal score share a window.
    window = F.concat_ws(":", "anchor_id", "positive_score")
    asked = (best.select("anchor_id", "positive_score").distinct()
             .select("anchor_id", window.alias("window"), F.ceil(F.col("positive_score") * lowest / 100).cast("long").alias("low"),
                     F.floor(F.col("positive_score") * highest / 100).cast("long").alias("high"))
             .where("low <= high").join(anchors, "anchor_id"))
    found = fill_windows(asked, blocks, False, negatives).select(
        "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return best.withColumn("window", window).join(found, "window").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
