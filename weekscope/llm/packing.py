"""Packs tokenized documents into training sequences of a fixed length with little padding.

Documents longer than a window are first cut into full windows. What is left of each document is placed by
best-fit decreasing: longest first, each into the open window with the least room that still holds it. A
segment tree over the remaining capacities finds that window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from weekscope.llm.batches import text_slices, texts_of
from weekscope.llm.tokens import text_encoder

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([(c, pa.binary() if c == "ids" else pa.int64()) for c in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])


class OpenWindows:
    """Open windows by remaining capacity. Each node of the tree tells whether a window is open below it."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._any = bytearray(2 * self._leaves)
        self._at = [[] for _ in range(self._leaves)]

    def add(self, capacity: int, number: int) -> None:
        self._at[capacity].append(number)
        node = capacity + self._leaves
        while node and not self._any[node]:
            self._any[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns the (capacity, number) of the tightest window with room for ``need``."""
        node = need + self._leaves
        while not self._any[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._any[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        number = self._at[capacity].pop()
        if not self._at[capacity]:
            self._any[node] = 0
            while node > 1 and not self._any[node ^ 1]:
                node >>= 1
                self._any[node] = 0
        return capacity, number


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each length (1 to ``window``) its window number and offset there; and the number of windows."""
    number, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    windows = OpenWindows(window)
    for i in np.argsort(-lengths, kind="stable"):
        need = int(lengths[i])
        found = windows.take(need)
        if found is None:
            found = window, opened
            opened += 1
        capacity, number[i] = found
        offset[i] = window - capacity
        if capacity > need:
            windows.add(capacity - need, found[1])
    return number, offset, opened


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0, block: int = 16_384) -> DataFrame:
    """Cuts documents into pieces and places each piece in a sequence of at most ``window`` tokens.

    A document is the ids of its text followed by ``end_id``; a null or empty text is the end id alone. Each
    token lies in exactly one piece. Tokens are packed where they are made, ``block`` document ends at a time,
    so no tokens are shuffled and a task holds at most ``block * window`` of them. Sequence ids are unique but
    not gapless. Rows that repeat, or have no ``doc_id``, are packed like any other; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        full, rest = [], []

        def placed() -> list[tuple]:
            nonlocal sequence
            number, offset, opened = best_fit_decreasing(np.array([r[2] for r in rest], np.int64), window)
            rows = [(*r, int(n) + sequence, int(o)) for r, n, o in zip(rest, number, offset)]
            sequence += opened
            rest.clear()
            return rows

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

        for part in text_slices(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts_of(part)):
                ids = encoder.encode(text) + end
                tokens = len(ids) // 4
                whole = tokens - tokens % window
                for start in range(0, whole, window):
                    full.append((doc_id, start, window, ids[4 * start : 4 * (start + window)], tokens, sequence, 0))
                    sequence += 1
                if whole < tokens:
                    rest.append((doc_id, whole, tokens - whole, ids[4 * whole :], tokens))
                if len(rest) >= block:
                    yield batch_of(placed())
            if full:
                yield batch_of(full)
                full = []
        if rest:
            yield batch_of(placed())

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
