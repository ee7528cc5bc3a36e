"""Nearest vectors by query-aware collision counting.

The vectors are dealt into blocks.  A block's index is one sorted array per random
projection.  A query opens a window around its own value in every array, and vectors
that lie in enough of the windows are compared with the query exactly.

Every query first searches one block.  While fewer than k vectors are found within
the current radius, all its windows widen (virtual rehashing: the same arrays serve
every radius).  The distance of the k-th vector found there bounds what the other
blocks can add, so they open their windows once, at that radius.  No candidate limit
applies: a radius can grow until the windows hold the whole block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm import frames

PROJECTIONS = 60
# Window width for radius 1, and the share of windows that a candidate must be in.
# A vector at the radius is inside 82% of the windows on average, one twice as far in 50%.
WIDTH = 2.7
COLLISION_SHARE = 0.66
GROWTH = 1.5
# Vectors of a block, and queries compared with it in one task.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 4096

_FOUND = "query_id bigint, vec_id bigint, score double"
_INFINITY = float("inf")


class BlockIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 7):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        values = (vectors @ self.directions).T
        self.order = np.argsort(values, axis=1, kind="stable")
        self.sorted = np.take_along_axis(values, self.order, axis=1)
        sample = vectors[:: max(1, len(vectors) // 64)]
        spread = np.sqrt(((sample - sample.mean(axis=0)) ** 2).sum(axis=1).mean())
        self.first_radius = max(float(spread) / 4, 1e-9)

    def windows(self, queries: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end position of every query's window, by query and projection."""
        centres, half = (queries @ self.directions).T, WIDTH * radii / 2
        ends = [(np.searchsorted(row, c - half), np.searchsorted(row, c + half, side="right"))
                for row, c in zip(self.sorted, centres, strict=True)]
        return np.array([low for low, _ in ends]).T, np.array([high for _, high in ends]).T

    def colliding(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Places of the vectors inside enough of one query's windows.

        A window that holds most of the block is counted by the vectors outside it.
        """
        size = len(self.ids)
        wide = 2 * (high - low) > size
        inside = [row[a:b] for row, a, b in zip(self.order[~wide], low[~wide], high[~wide], strict=True)]
        outside = [part for row, a, b in zip(self.order[wide], low[wide], high[wide], strict=True)
                   for part in (row[:a], row[b:])]
        counts = np.full(size, wide.sum())
        if inside:
            counts += np.bincount(np.concatenate(inside), minlength=size)
        if outside:
            counts -= np.bincount(np.concatenate(outside), minlength=size)
        return np.flatnonzero(counts >= COLLISION_SHARE * PROJECTIONS)

    def within(self, query_id: int, query: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest keys among the colliding vectors and their least distances, ties by key."""
        places = self.colliding(low, high)
        places = places[self.ids[places] != query_id]
        apart = self.vectors[places] - query
        distances, ids = np.sqrt(np.einsum("ij,ij->i", apart, apart)), self.ids[places]
        order = np.lexsort((ids, distances))
        first = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
        return ids[first], distances[first]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int) -> pa.Table:
        """The k nearest keys of every query; those with an infinite `reach` widen until they have k."""
        found = {}
        others = len(np.unique(self.ids)) - np.isin(query_ids, self.ids)
        radii, open_ = np.where(np.isinf(reach), self.first_radius, reach), np.arange(len(queries))
        while len(open_):
            again = []
            for at, low, high in zip(open_, *self.windows(queries[open_], radii[open_]), strict=True):
                found[at] = ids, distances = self.within(query_ids[at], queries[at], low, high, k)
                wanted, everything = min(k, others[at]), (high - low).min() == len(self.ids)
                if np.isfinite(reach[at]) or everything or wanted == 0:
                    continue
                if len(ids) < wanted:
                    radii[at] *= GROWTH
                elif distances[wanted - 1] > radii[at]:
                    radii[at] = distances[wanted - 1]
                else:
                    continue
                again.append(at)
            open_ = np.array(again, int)
        sizes = [len(found[at][0]) for at in range(len(queries))]
        return pa.table({"query_id": np.repeat(query_ids, sizes),
                         "vec_id": np.concatenate([found[at][0] for at in range(len(queries))]),
                         "score": np.concatenate([found[at][1] for at in range(len(queries))])})


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return np.asarray(values.flatten()).astype(float).reshape(len(values), -1)


def _usable(vector: Column) -> Column:
    """Whether a vector takes part: present, finite throughout and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < _INFINITY))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def _search_blocks(vectors: DataFrame, queries: DataFrame, parts: int, k: int) -> DataFrame:
    """Search each block of `vectors` for the `queries` sent to it, in `parts` tasks a block."""
    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(block) or not len(asked):
            return pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"),
                             "score": pa.array([], "float64")})
        index = BlockIndex(np.asarray(block["vec_id"]), _matrix(block["embedding"]))
        return index.search(np.asarray(asked["vec_id"]), _matrix(asked["embedding"]), np.asarray(asked["reach"]), k)

    keys = ["length", "block", "part"]
    # new names for the analyser, because both sides may come from one table
    queries = (queries.withColumn("part", F.pmod(F.xxhash64("embedding", "vec_id"), F.lit(parts)))
               .select(*[F.col(c).alias(c) for c in ("vec_id", "embedding", "reach", *keys)]))
    return (vectors.withColumn("part", F.explode(_numbers(parts))).groupBy(*keys)
            .cogroup(queries.groupBy(*keys)).applyInArrow(search, _FOUND))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest `vectors` of every row of `queries`, both (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision.  Ties go to the smaller key.  A query is never its own
    neighbour.  Null, zero and non-finite vectors take no part, and vectors are
    only compared with those of their own length.  Rows with the same key count as
    one vector, at the least distance.
    """
    columns = ["vec_id", F.col("embedding").cast("array<double>").alias("embedding")]
    vectors, queries = (df.select(*columns).where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
                        for df in (vectors, queries))
    n_vectors, n_queries = vectors.count(), queries.count()
    n_blocks = max(1, -(-n_vectors // BLOCK_VECTORS))

    # repeated rows would only fill blocks; one key's different vectors are dealt to many
    vectors, queries = (df.dropDuplicates(["vec_id", "embedding"]).withColumn("length", F.size("embedding"))
                        .withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks)))
                        for df in (vectors, queries))
    own_parts = max(1, -(-n_queries // (n_blocks * BLOCK_QUERIES)))
    found = _search_blocks(vectors, queries.withColumn("reach", F.lit(_INFINITY)), own_parts, k)
    if n_blocks > 1:
        found = found.checkpoint()
        # k different keys lie within this distance; the margin covers rounding
        reach = (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
                 .groupBy(F.col("query_id").alias("vec_id"))
                 .agg(F.when(F.count(F.lit(1)) >= k, F.max("score") * (1 + 1e-9) + 1e-12).alias("reach")))
        elsewhere = (queries.join(reach, "vec_id", "left")
                     .withColumn("reach", F.coalesce("reach", F.lit(_INFINITY)))
                     .withColumn("other", F.explode(_numbers(n_blocks))).where("other != block")
                     .drop("block").withColumnRenamed("other", "block"))
        found = found.unionByName(_search_blocks(vectors, elsewhere, max(1, -(-n_queries // BLOCK_QUERIES)), k))
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all vectors."""
    frames.ready(spark)
    vectors = frames.read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))
