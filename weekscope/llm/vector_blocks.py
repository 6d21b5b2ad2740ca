"""Searches of a query set against all vectors of a table, block by block.

The vectors are stored once. Queries go out to all tasks in blocks of bounded size; every task searches its share of
the vectors, a block at a time, and keeps the best for each query. Only those are shuffled and merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekscope.storage import materialize


def one_per_id(vectors: DataFrame) -> DataFrame:
    """One row for each ``vec_id``; of several vectors the greatest counts, compared component by component."""
    repeated = materialize(vectors.groupBy("vec_id").agg(F.count("*").alias("rows")).where("rows > 1").select("vec_id"))
    if repeated.isEmpty():
        return vectors
    single = vectors.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize(vectors.join(repeated, "vec_id", "left_anti").unionByName(single))


def best_per_query(
    vectors: DataFrame, is_query: Column, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], score_type: str, ascending: bool, k: int, block_rows: int = 32_768, query_rows: int = 4_096
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best vectors for each query.

    ``vectors`` has ``vec_id`` and ``vector``; rows that repeat an id count once. ``search`` gets a block of queries and
    one of vectors, by ascending id, and returns ``query_id``, ``vec_id`` and ``score`` of at least the ``k`` best of that
    block. ``ascending`` tells whether small scores are best; ties go to the smaller ``vec_id``.
    """
    vectors = one_per_id(materialize(vectors))
    queries = vectors.where(is_query)
    blocks = max(1, -(-queries.count() // query_rows))
    order = [F.asc("score") if ascending else F.desc("score"), "vec_id"]
    schema = f"query_id long, vec_id long, score {score_type}"
    best = None
    for number in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()  # about query_rows rows
        shared = vectors.sparkSession.sparkContext.broadcast(asked)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            kept = None
            for block in _blocks(batches, block_rows):
                found = search(shared.value, block.sort_values("vec_id", ignore_index=True))
                kept = found if kept is None else pd.concat([kept, found])
                kept = kept.sort_values(["query_id", "score", "vec_id"], ascending=[True, ascending, True]).groupby("query_id").head(k)
            if kept is not None and len(kept):
                yield pa.RecordBatch.from_pandas(kept, schema=_arrow(score_type), preserve_index=False)

        found = vectors.mapInArrow(searched, schema)
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)
        ranked = materialize(ranked.select("query_id", "rank", "vec_id", "score"))
        best = ranked if best is None else best.unionByName(ranked)
    return best


def _arrow(score_type: str) -> pa.Schema:
    return pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64() if score_type == "double" else pa.decimal128(38, 0))])


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pd.DataFrame]:
    """Joins small batches to blocks of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held).to_pandas()
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held).to_pandas()
