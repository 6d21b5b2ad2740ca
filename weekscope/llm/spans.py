"""Finds stretches of characters in many texts at once and numbers the distinct ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lowered(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts with A-Z in lower case, a line feed after each, and where each text ends."""
    encoded = [t.encode().lower() for t in texts]
    ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    return np.frombuffer(b"\n".join([*encoded, b""]), np.uint8), ends


def numbered(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every maximal stretch of bytes marked in ``inside``: its start, its number, and the string of each number.

    Strings are compared as they are, so equal numbers mean equal strings. Stretches must hold whole characters.
    """
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    strings = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    coded = strings.dictionary_encode()
    return starts, coded.indices.to_numpy(), coded.dictionary
