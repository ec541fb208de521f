"""Exact top-k search by inner product with a table of pivot distances.

For every vector the distances to a set of pivots are known. Vectors that lie
near each other form a group. By the triangle inequality, the largest gap
between the pivot distances of a query and those of a group is a lower bound on
their distance, and with their lengths this gives an upper bound on their inner
products. A query first meets the group with the greatest bound and then only
those whose bound reaches the k-th best product found, so the result is exact.
The queries that meet a group are compared with it in one matrix product. What a
task has found carries over from one batch of its vectors to the next: it sends
off k rows for each query, once.

Queries are answered in blocks, one pass over the vectors each, so that neither
the driver nor a task ever holds more than a block of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.session import new_work_dir

PIVOTS = 24
STEPS = 256
#: Queries that one pass over the vectors answers; more queries take more passes.
QUERY_BLOCK = 32_768
#: Vectors in a group, and queries that are compared with one at a time.
GROUP = 256
QUERY_STEP = 256
SCORE_LIMIT = (1 << 63) - 1


def usable(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows whose vector has components, all present and finite: (row, length of the vector, first component).

    The components are those of the flattened column.
    """
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    first = np.cumsum(size) - size
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    row = np.flatnonzero((size > 0) & (bad[first + size] == bad[first]))
    return row, size[row], first[row]


def quantised(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) for each vector length that occurs, with components floor(256 x)."""
    row, size, first = usable(column)
    values = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    for length in np.unique(size):
        own = size == length
        yield row[own], values[first[own][:, None] + np.arange(length)]


def inner_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer inner products, a row for each query; those beyond the range of a long become its limit."""
    reach = np.abs(vectors).max(initial=0) * np.abs(queries).max(axis=1, initial=0) * max(vectors.shape[1], 1)
    plain = reach < 1 << 53
    products = np.empty((len(queries), len(vectors)), np.int64)
    products[plain] = queries[plain] @ vectors.T
    for row in np.flatnonzero(~plain):
        q = [int(x) for x in queries[row]]
        exact = (sum(int(a) * b for a, b in zip(v, q, strict=True)) for v in vectors)
        products[row] = [max(min(x, SCORE_LIMIT), -SCORE_LIMIT - 1) for x in exact]
    return products


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def spread_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to n different vectors, each the one farthest from those taken before."""
    chosen = [0]
    distance = ((vectors - vectors[0]) ** 2).sum(axis=1)
    while len(chosen) < n and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


def best_matches(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best matches of each row, best first: (row, rank from 0, id, score).

    Ties go to the smaller id, and an id that a row has more than once counts once, with its best score.
    """
    order = np.lexsort((ids, ~scores, rows))
    rows, ids, scores = rows[order], ids[order], scores[order]
    by_id = np.lexsort((ids, rows))
    new = np.ones(len(rows), bool)
    new[1:] = (np.diff(rows[by_id]) != 0) | (np.diff(ids[by_id]) != 0)
    once = np.sort(by_id[new])
    rank = np.arange(len(once)) - np.searchsorted(rows[once], rows[once])
    best, rank = once[rank < k], rank[rank < k]
    return rows[best], rank, ids[best], scores[best]


class _Block:
    """Queries of one vector length, with the best matches found for each so far."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, k: int) -> None:
        self.ids, self.matrix = ids, matrix
        self.pivots = spread_pivots(matrix[:4096], PIVOTS)
        self.distances = pivot_distances(matrix, self.pivots)
        self.squares = (matrix**2).sum(axis=1)
        self.count = np.zeros(len(ids), np.int64)
        self.taken = np.zeros((len(ids), k), np.int64)
        self.scores = np.full((len(ids), k), -SCORE_LIMIT - 1)

    def found(self) -> tuple[np.ndarray, ...]:
        """The matches so far: (query id, id, score)."""
        known = np.arange(self.taken.shape[1]) < self.count[:, None]
        return np.repeat(self.ids, self.count), self.taken[known], self.scores[known]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        own, squares = pivot_distances(vectors, self.pivots), (vectors**2).sum(axis=1)
        order = np.lexsort((own.min(axis=1), own.argmin(axis=1)))
        start = np.arange(0, len(order), GROUP)
        low, high = np.minimum.reduceat(own[order], start), np.maximum.reduceat(own[order], start)
        longest = np.maximum.reduceat(squares[order], start)
        groups = np.split(order, start[1:])
        for at in range(0, len(self.ids), QUERY_STEP):
            queries = np.arange(at, min(at + QUERY_STEP, len(self.ids)))
            bounds = self._bounds(queries, low, high, longest)
            likeliest = bounds.argmax(axis=1)
            for g, group in enumerate(groups):
                self._compare(queries[likeliest == g], ids[group], vectors[group])
            for g, group in enumerate(groups):
                least = np.where(self.count[queries] == self.scores.shape[1], self.scores[queries, -1], -np.inf)
                self._compare(queries[(likeliest != g) & (bounds[:, g] >= least)], ids[group], vectors[group])

    def _bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray, longest: np.ndarray) -> np.ndarray:
        """What the inner products of each query with the vectors of each group cannot exceed."""
        nearest = np.zeros((len(queries), len(longest)))
        for to_query, least, most in zip(self.distances[queries].T, low.T, high.T, strict=True):
            np.maximum(nearest, np.maximum(least - to_query[:, None], to_query[:, None] - most), out=nearest)
        total = self.squares[queries, None] + longest
        # Rounding must not hide a vector, so the bound is widened by far more than it can err.
        return (total - nearest**2) / 2 + 1 + 1e-9 * total

    def _compare(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        products = inner_products(vectors, self.matrix[queries])
        row, column = np.nonzero((products >= self.scores[queries, -1:]) & (ids != self.ids[queries, None]))
        if len(row):
            before, place = np.nonzero(np.arange(self.taken.shape[1]) < self.count[queries, None])
            all_ids = np.concatenate([self.taken[queries[before], place], ids[column]])
            all_scores = np.concatenate([self.scores[queries[before], place], products[row, column]])
            row, rank, best, score = best_matches(np.concatenate([before, row]), all_ids, all_scores, self.taken.shape[1])
            self.taken[queries[row], rank], self.scores[queries[row], rank] = best, score
            self.count[queries] = np.bincount(row, minlength=len(queries))


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = {}
        for batch in batches:
            blocks = blocks or {matrix.shape[1]: _Block(ids, matrix, k) for ids, matrix in queries}
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for rows, vectors in quantised(batch.column(1)):
                if vectors.shape[1] in blocks:
                    blocks[vectors.shape[1]].search(ids[rows], vectors)
        for block in blocks.values():
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in block.found()], ["query_id", "vec_id", "score"])

    return search


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", query_block: int = QUERY_BLOCK
) -> DataFrame:
    """The k vectors with the greatest inner product for each query: (query_id, rank, vec_id, score).

    Components are turned into floor(256 x) first. Ranks count from 1; equal
    scores go to the smaller id, and a query with fewer than k candidates gets
    all. Candidates are all rows with another id and a vector of the same
    length. Vectors that are null or empty, or hold a null or a component that
    is not finite, take no part, nor do rows with a null id. Repeated ids count
    once, with their best score. ``query_block`` queries or so share a pass over
    the vectors; it shapes the work, never the result.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    queries = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id is not null")
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "matches")
    passes = 1 + queries.count() // query_block
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    written = []
    for part in range(passes):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part).toArrow()
        ids, column = block["id"].to_numpy(), block["vector"].combine_chunks()
        blocks = [(ids[rows], matrix) for rows, matrix in quantised(column)] if len(ids) else []
        if blocks:
            found = vectors.mapInArrow(_searcher(blocks, k), "query_id long, vec_id long, score long")
            best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(ranked))
            written.append(f"{folder}/{part}")
            best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").write.parquet(written[-1])
    schema = "query_id long, rank int, vec_id long, score long"
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
