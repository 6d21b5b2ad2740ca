"""Byte-level BPE ids of whole texts, and the way back.

The split pattern of the rank files is applied without a regular expression. Every character becomes a symbol:
its class, and for white space and apostrophes what follows. A machine of eight states reads the symbols and
tells where pieces begin. How a stretch of text changes the state is a function from states to states, and such
functions compose associatively, so all stretches of a batch are scanned side by side. The pieces then go through
pair merging once each; repeated pieces are looked up.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from weekscope.llm.batches import text_slices, texts_of

# What the rank files were made with; the scan below finds the same pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Symbols. SHORT and LONG are apostrophes that may begin a contraction of two or three characters. White space
# is MORE if white space or the end follows; the last of a run before a visible character is GLUE if it is a
# plain space, which joins the next piece, and ALONE otherwise.
LETTER, NUMBER, OTHER, SHORT, LONG, MORE, GLUE, ALONE, BREAK = range(9)
# States: what the piece read so far is. FRESH: the next character begins a piece.
FRESH, LETTERS, NUMBERS, OTHERS, GLUED, SPACES, TWO_LEFT, ONE_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether a piece begins at this character."""
    if symbol == BREAK:
        return FRESH, True
    if state == TWO_LEFT:
        return ONE_LEFT, False
    if state == ONE_LEFT:
        return FRESH, False
    if symbol in (SHORT, LONG) and state not in (OTHERS, GLUED):
        return (ONE_LEFT if symbol == SHORT else TWO_LEFT), True
    if symbol == MORE:
        return SPACES, state != SPACES
    if symbol in (GLUE, ALONE):
        return (GLUED if symbol == GLUE else FRESH), True
    run = {LETTER: LETTERS, NUMBER: NUMBERS}.get(symbol, OTHERS)
    return run, state not in (run, GLUED)


class _Scan:
    """Tables of the machine: its steps, its state functions and their compositions."""

    def __init__(self):
        steps = [[_step(state, symbol) for symbol in range(9)] for state in range(8)]
        self.next = np.array([[s for s, _ in row] for row in steps], np.intp).ravel()
        self.begins = np.array([[b for _, b in row] for row in steps]).ravel()
        symbols = [tuple(steps[state][symbol][0] for state in range(8)) for symbol in range(9)]
        functions, number = [tuple(range(8))], {tuple(range(8)): 0}
        for f in functions:  # grows until no symbol leads to a new function
            for g in symbols:
                both = tuple(g[s] for s in f)
                if both not in number:
                    number[both] = len(functions)
                    functions.append(both)
        self.functions = np.array(functions, np.intp)
        self.then_symbol = np.array([[number[tuple(g[s] for s in f)] for g in symbols] for f in functions], np.intp).ravel()
        self.then = np.array([[number.get(tuple(g[s] for s in f), 0) for g in functions] for f in functions], np.intp)

    def piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Positions at which a piece begins; the symbols start in state FRESH."""
        stretches = max(1, int(len(symbols) ** 0.5 * 2))
        length = -(-len(symbols) // stretches)
        padded = np.full(stretches * length, BREAK, np.intp)
        padded[: len(symbols)] = symbols
        rows = np.ascontiguousarray(padded.reshape(stretches, length).T)
        effect = np.zeros(stretches, np.intp)
        for row in rows:
            effect = self.then_symbol[effect * 9 + row]
        reach = 1
        while reach < stretches:  # afterwards effect[i] is that of all stretches up to i
            effect[reach:] = self.then[effect[:-reach], effect[reach:]]
            reach *= 2
        state = np.concatenate([[FRESH], self.functions[effect[:-1], FRESH]])
        begins = np.empty(rows.shape, bool)
        for row, out in zip(rows, begins):
            at = state * 9 + row
            out[:] = self.begins[at]
            state = self.next[at]
        return np.flatnonzero(begins.T.ravel()[: len(symbols)])


@lru_cache(maxsize=1)
def _scan() -> _Scan:
    return _Scan()


def _matched(pattern: str, text: str) -> np.ndarray:
    """Code points of the characters that the library's own regular expressions match, whatever Unicode version it has."""
    single_bytes = {bytes([b]): b for b in range(256)}
    matches = tiktoken.Encoding("characters", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={}).encode_ordinary(text)
    return np.frombuffer(bytes(matches).decode().encode("utf-32-le"), "<u4")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or MORE (for white space) by code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.int8)
    characters = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", MORE)):
        table[_matched(pattern, characters)] = kind
    return table


def split_pieces(texts: list[str]) -> list[list[str]]:
    """The pieces of each text, as ``SPLIT_PATTERN`` finds them from left to right."""
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    symbols = _classes()[points]
    symbols[ends] = BREAK

    after = np.append(symbols[1:], BREAK)
    last = (symbols == MORE) & (after != MORE) & (after != BREAK)
    symbols[last] = np.where(points[last] == 32, GLUE, ALONE)

    quotes = np.flatnonzero(points == ord("'"))
    following = np.concatenate([points, np.zeros(2, points.dtype)])
    one, two = following[quotes + 1], following[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
    symbols[quotes[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG

    starts = _scan().piece_starts(symbols)
    cuts = starts.tolist()
    pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
    edges = np.searchsorted(starts, ends).tolist()  # each text's closing "\0" is a piece of its own
    return [pieces[a:b] for a, b in zip([0, *(e + 1 for e in edges)], edges)]


# The scan holds some forty bytes for each character.
_SCAN_BYTES = 1 << 20


class PieceMerger(dict):
    """Maps a piece to its ids (little-endian unsigned 32-bit). Holds at most ``max_pieces``; then the later half goes."""

    def __init__(self, ranks_path: str, max_pieces: int = 500_000):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._merge = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._max_pieces = max_pieces
        by_id = sorted(ranks.items(), key=lambda item: item[1])
        self.token_bytes = np.frombuffer(b"".join(t for t, _ in by_id), np.uint8)
        self.token_ends = np.zeros(by_id[-1][1] + 2, np.int64)
        self.token_ends[[r + 1 for _, r in by_id]] = [len(t) for t, _ in by_id]
        self.token_ends = np.cumsum(self.token_ends)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._merge(piece), "<u4").tobytes()
        if len(piece) <= 40:
            if len(self) >= self._max_pieces:
                for late in list(self)[self._max_pieces // 2 :]:
                    del self[late]
            self[piece] = ids
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        begin = self.token_ends[tokens]
        sizes = self.token_ends[tokens + 1] - begin
        written = np.cumsum(sizes)
        total = int(written[-1]) if len(tokens) else 0
        return self.token_bytes[np.arange(total) + np.repeat(begin - written + sizes, sizes)].tobytes()


@lru_cache(maxsize=1)
def piece_merger(ranks_path: str) -> PieceMerger:
    return PieceMerger(ranks_path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document ``doc_id``, its ``ids`` and ``piece_ends``: how many ids lie before the end of each piece.

    Both are little-endian unsigned 32-bit integers. A piece end is a place where decoding can begin or stop
    without cutting a character. A null or empty text has no ids. Each row is encoded by itself, so repeated rows
    give repeated results; other columns are ignored. ``ranks_path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = piece_merger(ranks_path)
        for part in text_slices(batches, limit=_SCAN_BYTES):
            ids, ends = [], []
            for pieces in split_pieces(texts_of(part)):
                merged = list(map(merger.__getitem__, pieces))
                ids.append(b"".join(merged))
                ends.append((np.cumsum(np.fromiter(map(len, merged), np.int64, len(merged))) // 4).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], names=["doc_id", "ids", "piece_ends"]
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, piece_ends binary")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the bytes ``decoded`` from them. Null ids decode to nothing."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = piece_merger(ranks_path)
        for part in text_slices(batches, "ids", _SCAN_BYTES):
            decoded = [merger.decode(ids or b"") for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
