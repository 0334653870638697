"""Gradient-boosted trees: fitted by Spark on feature histograms, flattened into arrays for numpy."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.corpus import stable_fraction, store

TREES = 20
DEPTH = 4
BINS = 64
# At most this many labelled rows are used for fitting, chosen by a hash of their features.
SAMPLE_ROWS = 20_000


def fit(labelled: DataFrame, features: list[str], trees: int = TREES, depth: int = DEPTH,
        sample_rows: int = SAMPLE_ROWS) -> GBTClassificationModel | None:
    """Fit trees that tell ``label`` 1 from 0; None if the rows do not hold both labels."""
    sample = store(labelled.where("label is not null").select(F.col("label").cast("double"), *features)
                   .orderBy(stable_fraction(*features), "label").limit(sample_rows), "boosting_sample")
    if sample.select("label").distinct().count() < 2:
        return None
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(sample).coalesce(1)
    return GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=BINS, stepSize=0.3, seed=1, checkpointInterval=-1).fit(
        rows.select("label", "features"))


@dataclass
class FlatTrees:
    """All trees as parallel arrays; a leaf points to itself, so every row can take ``depth`` steps."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        margin, every = np.zeros(len(rows)), np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            for _ in range(self.depth):
                at = np.where(rows[every, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
            margin += self.value[at]
        return 1 / (1 + np.exp(-2 * margin))


def flatten(model: GBTClassificationModel) -> FlatTrees:
    """The arrays of a fitted model, leaf values multiplied by their tree's weight."""
    nodes, roots, depth = [], [], 0

    def add(node, weight: float) -> int:
        at = len(nodes)
        nodes.append((0, 0.0, at, at, node.prediction() * weight))
        if node.subtreeDepth():
            split = node.split()
            nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild(), weight),
                         add(node.rightChild(), weight), 0.0)
        return at

    for tree, weight in zip(model.trees, model.treeWeights):
        roots.append(add(tree._call_java("rootNode"), weight))
        depth = max(depth, tree.depth)
    feature, threshold, left, right, value = (np.array(column) for column in zip(*nodes))
    return FlatTrees(np.array(roots), feature, threshold, left, right, value, depth)
