"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are stored in blocks of neighbouring ids, each with its members in one
array (the forward index) and the lowest and highest value of every dimension.
From these follows a bound: no member of a block can score higher with a query
than the sum of the query's best products per dimension.  Each query first
scores the block with the highest bound.  Its k-th best score there is a floor,
and only blocks whose bound reaches the floor are scored as well.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.corpus import read, store

TOP = 5
SCALE = 256
BLOCK_ROWS = 2048
# Queries are compared with blocks in groups of about this many.
QUERY_ROWS = 512
# Block summaries are dealt out in parts of about this many; every group of queries meets every part.
PART_BLOCKS = 32


def quantized(embedding: Column, scale: int = SCALE) -> Column:
    """Whole numbers floor(scale * x); null if the vector or a component is null, NaN or infinite."""
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def blocks_of(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pack (vec_id, vector) rows into blocks: block, ids, members (all vectors in one array), lowest and highest."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dimensions, same in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(same), block_rows):
                    part = same.iloc[at:at + block_rows]
                    members = np.stack(part["vector"].tolist())
                    yield pd.DataFrame({"dimensions": [dimensions], "ids": [part["vec_id"].to_numpy()],
                                        "members": [members.ravel()], "lowest": [members.min(0)],
                                        "highest": [members.max(0)]})
    pieces = vectors.count() // block_rows + 1
    return store(
        vectors.repartitionByRange(pieces, "vec_id").sortWithinPartitions("vec_id").mapInPandas(
            pack, "dimensions int, ids array<long>, members array<long>, lowest array<long>, highest array<long>")
        .select(F.expr("uuid()").alias("block"), "*"), "vector_blocks")


def score_bounds(queries: DataFrame, blocks: DataFrame) -> DataFrame:
    """The highest score that a member of each block could have: group, query_id, vector, block, bound."""
    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, ids, members, block, low, high in batch.itertuples(index=False):
                vectors = np.reshape(members, (len(ids), -1))
                bounds = np.maximum(vectors * low, vectors * high).sum(1)
                yield pd.DataFrame({"group": group, "query_id": ids, "vector": list(vectors), "block": block,
                                    "bound": bounds})
    parts = blocks.count() // PART_BLOCKS + 1
    summaries = blocks.select("dimensions", "block", "lowest", "highest",
                              F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part"))
    grouped = queries.select(F.col("block").alias("group"), "dimensions", "ids", "members",
                             F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    return (grouped.join(summaries, ["dimensions", "part"]).select("group", "ids", "members", "block", "lowest", "highest")
            .mapInPandas(bound, "group string, query_id long, vector array<long>, block string, bound long"))


def score_blocks(pairs: DataFrame, blocks: DataFrame, top: int) -> DataFrame:
    """The ``top`` best members of each block for each query in ``pairs``: query_id, vec_id, score."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for queries, vectors, ids, members in batch.itertuples(index=False):
                ids = np.asarray(ids)
                # Whole numbers below 2**53 multiply exactly as doubles, and much faster.
                scores = (np.stack(vectors).astype(np.float64)
                          @ np.reshape(members, (len(ids), -1)).astype(np.float64).T).astype(np.int64)
                for query, row in zip(queries, scores):
                    other = np.flatnonzero(ids != query)
                    order = other[np.lexsort((ids[other], -row[other]))[:top]]
                    yield pd.DataFrame({"query_id": query, "vec_id": ids[order], "score": row[order]})
    asked = pairs.groupBy("group", "block").agg(F.collect_list("query_id").alias("queries"),
                                                F.collect_list("vector").alias("vectors"))
    return (asked.join(blocks.select("block", "ids", "members"), "block").select("queries", "vectors", "ids", "members")
            .mapInPandas(best, "query_id long, vec_id long, score long"))


def top_matches(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of every query with all other vectors.

    ``vectors`` has vec_id and vector (whole numbers); ``is_query`` picks the
    queries among them.  Vectors that are null take no part, and vectors only
    meet vectors of the same length.  Ties go to the smaller vec_id.  Returns
    query_id, rank (from 1), vec_id and score, with fewer than ``top`` rows for
    a query only if there are fewer candidates.
    """
    usable = store(vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector"), "vectors")
    blocks = blocks_of(usable)
    bounds = store(score_bounds(blocks_of(usable.where(is_query), QUERY_ROWS), blocks), "block_bounds")
    turn = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("bound"), "block"))
    first = store(bounds.withColumn("turn", turn).where("turn = 1").drop("turn"), "first_blocks")
    seen = store(score_blocks(first, blocks, top), "first_scores")
    floors = seen.groupBy("query_id").agg(F.count("*").alias("found"), F.min("score").alias("floor"))
    rest = (bounds.join(first.select("query_id", "block"), ["query_id", "block"], "left_anti")
            .join(floors, "query_id", "left").where((F.coalesce("found", F.lit(0)) < top) | (F.col("bound") >= F.col("floor"))))
    every = seen.unionByName(score_blocks(rest.select("group", "query_id", "vector", "block"), blocks, top))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return every.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
