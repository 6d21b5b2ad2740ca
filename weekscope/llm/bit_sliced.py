"""Exact top-k search by inner product over a bit-sliced index.

Every attribute of the quantised vectors is stored as bitmaps, one for each binary digit, with a bit for each row. A
query adds the bitmaps that its own digits call for, with carries, until the score of all rows stands in bitmaps
too. The best rows are then selected from the most significant score slice downward.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.llm.vector_blocks import best_per_query


def _bitmap(flags: np.ndarray) -> np.ndarray:
    """Packs flags, row by row, into 64-bit words."""
    rows = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    rows[:, : flags.shape[1]] = flags
    return np.packbits(rows, axis=1, bitorder="little").view("<u8")


def _exact(rows: np.ndarray, factor: int = 1) -> np.ndarray:
    """Integer rows in 64 bits if sums of their products with ``factor`` fit, else as integers of any size."""
    largest = max(abs(int(rows.max(initial=0))), abs(int(rows.min(initial=0))))
    return rows.astype(np.int64 if 2 * rows.shape[-1] * largest * max(factor, 1) < 1 << 63 else object)


class BitSlicedIndex:
    """Digit bitmaps of integer rows, each attribute shifted so that its smallest value is zero."""

    def __init__(self, rows: np.ndarray):
        self._rows = rows
        shifted = _exact(rows)
        shifted = shifted - shifted.min(axis=0)
        self.slices = [_bitmap((shifted >> digit & 1).T.astype(bool)) for digit in range(max(1, int(shifted.max()).bit_length()))]
        self._all = _bitmap(np.ones((1, len(rows)), bool))[0]

    def _score_slices(self, query: np.ndarray) -> list[np.ndarray]:
        """The digits of every row's score, least first, up to a constant that all rows share.

        A negative factor adds the complements of the attribute's digits, which differ from its product by a
        constant.
        """
        query = _exact(query)
        size, columns = np.abs(query), {}
        for weight in range(int(size.max()).bit_length()):
            used = np.flatnonzero(size >> weight & 1)
            if not len(used):
                continue
            flip = np.where(query[used, None] < 0, self._all, np.uint64(0))
            for digit, bitmaps in enumerate(self.slices):
                columns.setdefault(weight + digit, []).append(bitmaps[used] ^ flip)
        slices, digit = [], 0
        while columns:
            column = np.concatenate(columns.pop(digit, [np.zeros((1, len(self._all)), np.uint64)]))
            while len(column) > 1:  # three bitmaps of a digit make one of that digit and one of the next
                if len(column) == 2:
                    column = np.concatenate([column, np.zeros((1, len(self._all)), np.uint64)])
                full = len(column) // 3
                a, b, c = column[:full], column[full : 2 * full], column[2 * full : 3 * full]
                either = a ^ b
                columns.setdefault(digit + 1, []).append((a & b) | (either & c))
                column = np.concatenate([either ^ c, column[3 * full :]])
            slices.append(column[0])
            digit += 1
        return slices

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and inner products of the ``k`` best rows; among equal scores the first rows win."""
        sure, tied = np.zeros_like(self._all), self._all
        for bitmap in reversed(self._score_slices(query)):
            higher = sure | (tied & bitmap)
            count = int(np.bitwise_count(higher).sum())
            if count <= k:
                sure, tied = higher, tied & ~bitmap
            else:
                tied = tied & bitmap
        numbers = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        chosen = numbers(sure)
        chosen = np.concatenate([chosen, numbers(tied)[: max(0, k - len(chosen))]])
        wide = _exact(self._rows[chosen], max(abs(int(query.max())), abs(int(query.min()))))
        return chosen, wide @ query.astype(wide.dtype)


def quantised(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component x in double precision; null unless all are finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` other vectors with the highest integer inner product for each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries. Rows without an id, with a null
    vector or with a null or non-finite component take no part. Vectors are only compared with those of equal length.
    Rows that repeat an id count once; of different usable vectors the greatest counts. A score that doesn't fit in 64 bits
    takes its right place but is NULL.
    """
    rows = vectors.select("vec_id", quantised(F.col("embedding"), scale).alias("vector")).where("vec_id is not null and vector is not null")

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        for length, same in block.groupby(block["vector"].map(len)):
            index, ids = BitSlicedIndex(np.stack(same["vector"]).astype(np.int64)), same["vec_id"].to_numpy()
            asked = queries[queries["vector"].map(len) == length]
            for query_id, vector in zip(asked["vec_id"], asked["vector"]):
                chosen, scores = index.top(np.asarray(vector, np.int64), k + 1)  # the query's own row may be among them
                other = ids[chosen] != query_id
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[chosen][other], "score": [Decimal(int(s)) for s in scores[other]]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=object)

    best = best_per_query(rows, is_query, search, "decimal(38,0)", False, k)
    return best.withColumn("score", F.col("score").try_cast("long"))
