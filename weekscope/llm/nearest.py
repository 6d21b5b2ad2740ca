"""Nearest neighbours by a block matrix join with quantised products.

Both sides are rounded to 8-bit integers with a scale for each vector, so a tile of all distances is one small matrix
product. How far rounding moved each vector is known, which bounds the error of every distance. Pairs that the bounds
can't rule out are computed anew from the original vectors, and a heap for each query keeps the nearest.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.llm.vector_blocks import best_per_query

TILE = 4_096


class Rounded:
    """Vectors as 8-bit integers times a scale, their lengths, and how far each lies from the original."""

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        self.scale = np.abs(vectors).max(axis=1) / 127
        self.codes = np.rint(vectors / self.scale[:, None]).astype(np.int8)
        near = self.codes * self.scale[:, None]
        self.squares = (near**2).sum(axis=1)
        self.moved = np.sqrt(((vectors - near) ** 2).sum(axis=1))


def distance_bounds(queries: Rounded, rows: Rounded, tile: slice) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible distance of every query to every row of a tile."""
    exact = np.float32 if queries.codes.shape[1] <= 1_000 else np.float64  # holds the integer products without rounding
    products = queries.codes.astype(exact) @ rows.codes[tile].astype(exact).T
    squares = queries.squares[:, None] + rows.squares[tile] - 2.0 * queries.scale[:, None] * rows.scale[tile] * products
    sizes = queries.squares[:, None] + rows.squares[tile]
    slack = 1e-12 * sizes
    error = queries.moved[:, None] + rows.moved[tile]
    least = np.sqrt(np.maximum(squares - slack, 0)) - error
    return least - 1e-12 * np.sqrt(sizes), np.sqrt(np.maximum(squares, 0) + slack) + error + 1e-12 * np.sqrt(sizes)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query its ``k`` nearest rows of another id as (distance, id), ties to the smaller id."""
    asked, held = Rounded(queries), Rounded(rows)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]  # negated, so that the farthest is on top
    for begin in range(0, len(ids), TILE):
        tile = slice(begin, begin + TILE)
        least, most = distance_bounds(asked, held, tile)
        own = query_ids[:, None] == ids[tile]
        least[own], most[own] = np.inf, np.inf
        reach = np.partition(most, k - 1, axis=1)[:, k - 1] if most.shape[1] > k else np.full(len(most), np.inf)
        reach = np.minimum(reach, [-heap[0][0] if len(heap) == k else np.inf for heap in heaps])
        for i, heap in enumerate(heaps):
            near = np.flatnonzero((least[i] <= reach[i]) & ~own[i])
            distances = np.sqrt(((held.exact[tile][near] - queries[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[tile][near], distances))[:k]
            for distance, vec_id in zip(distances[best].tolist(), ids[tile][near][best].tolist()):
                if len(heap) < k:
                    heapq.heappush(heap, (-distance, -vec_id))
                elif (-distance, -vec_id) > heap[0]:
                    heapq.heapreplace(heap, (-distance, -vec_id))
    return [[(-distance, -vec_id) for distance, vec_id in heap] for heap in heaps]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` other vectors with the smallest Euclidean distance for each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries. Distances are in double precision.
    Rows without an id and vectors that are null, empty, zero or hold a null or non-finite component take no part.
    Vectors are only compared with those of equal length. Rows that repeat an id count once; of different vectors the
    greatest counts.
    """
    embedding = F.col("embedding")
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(embedding, lambda x: x != 0)
    rows = vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", embedding.cast("array<double>").alias("vector"))

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, same in block.groupby(block["vector"].map(len)):
            asked = queries[queries["vector"].map(len) == length]
            if len(asked):
                ids = asked["vec_id"].to_numpy()
                nearest = nearest_in_block(ids, np.stack(asked["vector"]), same["vec_id"].to_numpy(), np.stack(same["vector"]), k)
                found += [(query_id, vec_id, distance) for query_id, best in zip(ids.tolist(), nearest) for distance, vec_id in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return best_per_query(rows, is_query, search, "double", True, k)
