"""Token ids of a corpus in files, compressed by pair replacement and readable from any place.

Documents are written in ascending id order, in shards of about ``shard_tokens`` ids. In each shard the most
frequent pairs of neighbouring ids are replaced by new symbols, again and again, until pairs are rare. A shard
holds its remaining symbols, the pair behind each new symbol and the number of ids that each stands for, so a
document is read by expanding only the symbols that cover it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekscope.llm.batches import text_slices, texts_of
from weekscope.llm.tokens import text_encoder

SHARD_SCHEMA = (
    "part int, shard int, start long, doc_ids array<long>, doc_tokens array<long>, "
    "first_symbol long, pairs binary, expansions binary, symbols binary"
)
_SHARD = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
     ("first_symbol", pa.int64()), ("pairs", pa.binary()), ("expansions", pa.binary()), ("symbols", pa.binary())]
)


def replace_pairs(ids: np.ndarray, first_symbol: int, at_least: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """Replaces frequent pairs by symbols from ``first_symbol`` on. Returns what is left and each symbol's pair.

    A round counts the pairs of neighbours and replaces all that occur ``at_least`` times. Where two of them overlap, the
    more frequent one wins, then the left one. Counts of old pairs only fall, so later rounds look no further than the
    places beside new symbols and those where a frequent pair was left. Rounds end when there are none.
    """
    symbols, found = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    factor = 0x9E3779B97F4A7C15
    open_places, next_symbol = np.ones(len(symbols), bool), first_symbol
    while len(places := np.flatnonzero(open_places[:-1])):
        pairs = (symbols[places].astype(np.uint64) << np.uint64(32)) | symbols[places + 1]
        slot_bits = min(18, len(places).bit_length() + 1)
        slots = 1 << slot_bits
        slot = ((pairs * np.uint64(factor)) >> np.uint64(64 - slot_bits)).astype(np.intp)
        factor = factor * 0xD1342543DE82EF95 % (1 << 64)
        holder = np.empty(slots, np.uint64)
        holder[slot] = pairs
        slot[holder[slot] != pairs] = slots  # pairs that share a slot wait for the next round, which deals them out anew
        counts = np.bincount(slot, minlength=slots + 1)[:slots]
        frequent = np.flatnonzero(counts >= at_least)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
        rank = np.full(slots + 1, len(frequent) + 1, np.int32)
        rank[slots] = len(frequent)
        rank[frequent] = np.arange(len(frequent))
        ranks = rank[slot]
        open_places[places[ranks > len(frequent)]] = False
        chosen, beside = ranks < len(frequent), places[1:] == places[:-1] + 1
        equal = np.append(False, beside & (ranks[1:] == ranks[:-1]))  # a symbol in a row: every other pair
        order = np.arange(len(ranks))
        equal &= (order - np.maximum.accumulate(np.where(equal, 0, order))) % 2 == 0
        chosen[1:] &= ~beside | (ranks[1:] < ranks[:-1]) | equal[1:]
        chosen[:-1] &= ~beside | (ranks[:-1] <= ranks[1:])
        at, ranks = places[chosen], ranks[chosen]
        if len(at):
            used = np.bincount(ranks, minlength=len(frequent)) > 0
            symbols[at] = next_symbol - 1 + np.cumsum(used)[ranks]
            replaced = holder[frequent[used]]
            found.append(np.stack([replaced >> np.uint64(32), replaced & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
            next_symbol += len(replaced)
            open_places[at], open_places[np.maximum(at - 1, 0)] = True, True
            symbols, open_places = np.delete(symbols, at + 1), np.delete(open_places, at + 1)
    return symbols, np.concatenate(found)


class ShardReader:
    """Reads ids of one shard from any position."""

    def __init__(self, first_symbol: int, pairs: bytes, expansions: bytes, symbols: bytes):
        ids = np.arange(first_symbol, dtype="<u4").tobytes()
        # What each symbol stands for. Both halves of a pair are older than its symbol.
        self._ids = [ids[i : i + 4] for i in range(0, len(ids), 4)]
        for left, right in np.frombuffer(pairs, "<u4").reshape(-1, 2).tolist():
            self._ids.append(self._ids[left] + self._ids[right])
        self._symbols = np.frombuffer(symbols, "<u4")
        lengths = np.append(np.ones(first_symbol, np.uint32), np.frombuffer(expansions, "<u4"))
        self._ends = np.cumsum(lengths[self._symbols], dtype=np.int64)

    def read(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from ``start`` on."""
        first, last = np.searchsorted(self._ends, [start, start + length - 1], side="right")
        skipped = start - (int(self._ends[first - 1]) if first else 0)
        ids = b"".join(map(self._ids.__getitem__, self._symbols[first : last + 1].tolist()))
        return np.frombuffer(ids, "<u4")[skipped : skipped + length]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = 1 << 20) -> None:
    """Writes every document's ids, each followed by ``end_id``, in ascending ``doc_id`` order to ``path``.

    A null or empty text is the end id alone. Rows without an id come first; rows that repeat an id follow one
    another in any order. Other columns are ignored. A document is never split between shards.
    """
    end = np.array([end_id], "<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        part, number, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, encoded, tokens = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            first_symbol = int(ids.max()) + 1
            symbols, pairs = replace_pairs(ids, first_symbol)
            lengths = np.ones(first_symbol + len(pairs), np.uint32)
            for symbol, (left, right) in enumerate(pairs.tolist(), first_symbol):
                lengths[symbol] = lengths[left] + lengths[right]
            row = [part, number, start, doc_ids, [len(e) // 4 for e in encoded], first_symbol, pairs.tobytes(), lengths[first_symbol:].tobytes(), symbols.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SHARD)], schema=_SHARD)

        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
                doc_ids.append(doc_id)
                encoded.append(encoder.encode(text) + end)
                tokens += len(encoded[-1]) // 4
                if tokens >= shard_tokens:
                    yield closed()
                    number, start = number + 1, start + tokens
                    doc_ids, encoded, tokens = [], [], 0
        if encoded:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    totals = shards.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("tokens"))
    # One row for each partition of the write, whatever the corpus holds.
    before = totals.selectExpr("part", "sum(tokens) over (order by part) - tokens as part_start")
    placed = shards.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                reader = ShardReader(row["first_symbol"], row["pairs"], row["expansions"], row["symbols"])
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                ids = reader.read(0, int(ends[-1])).tobytes()
                texts = [ids[4 * a : 4 * b] for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(texts, pa.binary())], names=["doc_id", "start", "ids"]
                )

    columns = ["start", "doc_ids", "doc_tokens", "first_symbol", "pairs", "expansions", "symbols"]
    return placed.select(*columns).mapInArrow(documents, "doc_id long, start long, ids binary")
