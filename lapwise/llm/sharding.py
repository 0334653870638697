"""Equal-sized shards of similar documents by k-d tree partitioning.

The tree starts with all documents in one node and cuts each node in two at a
weighted median of its widest metadata dimension, until each leaf holds its
share of the bytes.  Medians are found without sorting: bytes are summed in a
histogram over the dimension, and the range that holds the median is divided
again until it weighs next to nothing.  All nodes of a level share each
histogram.  Documents that agree in a dimension are cut by the checksum of
their text, then by a hash of their id, so equal texts stay together unless
the group itself has to be cut.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.corpus import read, row_key, store

SHARDS = 24
DIMENSIONS = ("lang", "size")
# Bytes that each document takes besides its text.
ROW_BYTES = 8
# A cut may miss its place by this share of a leaf.
TOLERANCE = 0.002
# Each histogram divides a node's range into this many parts.
PARTS = 1024
# Rows are numbered in groups of about this size.
NUMBERED_ROWS = 50_000


@dataclass
class Node:
    """A part of the documents: rows whose path of cuts leads here."""

    leaves: int
    first_leaf: int
    cut: "Cut | None" = None
    below: "Node | None" = None
    above: "Node | None" = None

    def is_done(self) -> bool:
        return self.leaves == 1

    def open_nodes(self) -> list["Node"]:
        if self.cut is None:
            return [] if self.is_done() else [self]
        return self.below.open_nodes() + self.above.open_nodes()

    def choose(self, value: Callable[["Node"], Column]) -> Column:
        """For each row, the value of the node that it belongs to by the cuts made so far."""
        if self.cut is None:
            return value(self)
        return F.when(self.cut.is_below(), self.below.choose(value)).otherwise(self.above.choose(value))

    def leaf_of(self) -> Column:
        """The first leaf number of the node that a row belongs to."""
        return self.choose(lambda node: F.lit(node.first_leaf))


@dataclass
class Cut:
    """A place in the order of (dimension, text checksum, id hash), narrowed by histograms."""

    keys: list[str]
    missing: float
    low: int
    high: int
    fixed: list[int] = field(default_factory=list)
    done: bool = False

    @property
    def width(self) -> int:
        return max(1, -(-(self.high - self.low) // PARTS))

    def part(self) -> Column:
        """The histogram part of rows in the range under search; null for all others."""
        here = [F.col(k) == v for k, v in zip(self.keys, self.fixed)]
        key = F.col(self.keys[len(self.fixed)])
        inside = reduce(Column.__and__, here, (key >= self.low) & (key < self.high))
        return F.when(inside, F.floor((key - self.low) / self.width).cast("int"))

    def narrow(self, histogram: list[tuple[int, int, int]], tolerance: float) -> None:
        """Keep only the part in which the missing bytes run out.

        ``histogram`` has (part, bytes, rows).  The search ends at a part that
        weighs at most ``tolerance`` or holds a single row.
        """
        start = self.low
        for part, size, rows in sorted(histogram):
            start = self.low + part * self.width
            if size >= self.missing:
                break
            self.missing -= size
        else:
            self.low, self.done = start + self.width, True
            return
        if size <= tolerance or rows == 1:
            self.low, self.done = start + (self.width if 2 * self.missing > size else 0), True
        elif self.width > 1:
            self.low, self.high = start, start + self.width
        elif len(self.fixed) + 1 < len(self.keys):
            self.fixed.append(start)
            self.low, self.high = 0, 1 << 32
        else:
            self.low, self.done = start + (1 if 2 * self.missing > size else 0), True

    def is_below(self) -> Column:
        """Whether a row comes before the cut."""
        values = [*self.fixed, self.low]
        below = F.lit(False)
        for key, value in reversed(list(zip(self.keys, values))):
            below = (F.col(key) < value) | ((F.col(key) == value) & below)
        return below


def coordinate(df: DataFrame, column: str) -> Column:
    """A non-negative integer in the order of a column: numbers as they are, text by its first three bytes; null is 0."""
    if df.schema[column].dataType.typeName() == "string":
        head = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 3)), 6, "0")
        return F.coalesce(F.conv(head, 16, 10).cast("long") + 1, F.lit(0))
    return F.coalesce(F.greatest(F.col(column).cast("long"), F.lit(0)), F.lit(0))


def grow_tree(points: DataFrame, dimensions: list[str], leaves: int) -> Node:
    """Cut ``points`` (size, checksum, id_hash and the dimensions, all integers) into leaves of equal bytes."""
    root = Node(leaves, 0)
    spans = [F.struct(F.min(d).alias("low"), F.max(d).alias("high")).alias(d) for d in dimensions]
    whole = None
    while nodes := root.open_nodes():
        rows = {r["node"]: r for r in points.groupBy(root.leaf_of().alias("node")).agg(F.sum("size").alias("bytes"), *spans).collect()}
        if whole is None:
            if not rows:
                return root
            total = rows[0]["bytes"]
            whole = {d: max(1, rows[0][d]["high"] - rows[0][d]["low"]) for d in dimensions}
        cuts = {}
        for node in nodes:
            left = node.leaves // 2
            row = rows.get(node.first_leaf)
            node_cut = Cut([dimensions[0], "checksum", "id_hash"], 0.0, 0, 1, done=row is None)
            if row is not None:
                widest = max(dimensions, key=lambda d: (row[d]["high"] - row[d]["low"]) / whole[d])
                node_cut = Cut([widest, "checksum", "id_hash"], row["bytes"] * left / node.leaves,
                               row[widest]["low"], row[widest]["high"] + 1)
            cuts[node.first_leaf] = node_cut
        while searching := {n: c for n, c in cuts.items() if not c.done}:
            at = root.choose(lambda node: F.struct(F.lit(node.first_leaf).alias("node"), (
                searching[node.first_leaf].part() if node.first_leaf in searching else F.lit(None).cast("int")).alias("part")))
            histogram = (points.select("size", at.alias("at")).select("size", "at.*").where("part is not null")
                         .groupBy("node", "part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect())
            for n, c in searching.items():
                c.narrow([(r["part"], r["size"], r["rows"]) for r in histogram if r["node"] == n],
                         TOLERANCE * total / leaves)
        for node in nodes:
            left = node.leaves // 2
            node.below, node.above = Node(left, node.first_leaf), Node(node.leaves - left, node.first_leaf + left)
            node.cut = cuts[node.first_leaf]
    return root


def number_rows(df: DataFrame, group: str, key: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, in parallel pieces of bounded size."""
    pieces = F.lit(df.count() // NUMBERED_ROWS + 1)
    pieced = df.withColumn("piece", F.pmod(F.xxhash64(F.lit("piece"), F.col(key)), pieces))
    counts = pieced.groupBy(F.col(group).alias("of"), F.col("piece").alias("of_piece")).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("of").orderBy("of_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("of", "of_piece", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy(group, "piece").orderBy(key))
    return (pieced.withColumn(name, within - 1)
            .join(offsets, (F.col(group) == F.col("of")) & (F.col("piece") == F.col("of_piece")))
            .withColumn(name, (F.col(name) + F.col("offset")).cast("long")).drop("piece", "of", "of_piece", "offset"))


def point_columns(docs: DataFrame, dimensions: tuple[str, ...]) -> list[Column]:
    """What the tree looks at: each dimension as an integer, the size, the text's CRC-32 and a hash of the row."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(data) + ROW_BYTES).cast("long")
    return [*[(size if d == "size" else coordinate(docs, d)).alias(f"by_{d}") for d in dimensions],
            size.alias("size"), F.crc32(data).alias("checksum"),
            F.shiftrightunsigned(row_key(F.col("doc_id"), F.col("text")), 32).alias("id_hash")]


def shard(docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is its text's UTF-8 bytes plus ``ROW_BYTES``; null texts
    have no bytes and checksum 0.  ``dimensions`` are integer or text columns,
    or ``size``.  Returns one row per row of ``docs``: doc_id, size, checksum
    (CRC-32 of the text), shard and slot, which numbers a shard's rows from 0.
    """
    points = store(docs.select("doc_id", *point_columns(docs, dimensions)), "shard_points")
    tree = grow_tree(points, [f"by_{d}" for d in dimensions], shards)
    placed = points.select("doc_id", "size", "checksum", "id_hash", tree.leaf_of().cast("int").alias("shard"))
    return number_rows(placed, "shard", "id_hash", "slot").drop("id_hash")


def with_shards(docs: DataFrame, shards: int = SHARDS, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The documents as they are, with their shard (see ``shard``) in a last column ``shard``."""
    points = store(docs.select(*point_columns(docs, dimensions)), "shard_points")
    tree = grow_tree(points, [f"by_{d}" for d in dimensions], shards)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "shard"]).alias("row"),
                       *point_columns(docs, dimensions))
    return rows.select("row.*", tree.leaf_of().cast("int").alias("shard"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard(read(spark, data_dir, "documents")).select(
        "doc_id", "size", F.col("checksum").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
