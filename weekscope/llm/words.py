"""Words of whole texts as numbers: every run of characters other than ASCII white space is a word."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLOCK_BYTES = 1 << 18
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads differences over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse."""
    return np.cumprod(np.full(count, _BASE)), np.cumprod(np.full(count, _INVERSE))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, and where each text's words end.

    Prefix sums of a polynomial over the bytes give every word's hash without looking at words one by one. A hash
    doesn't depend on where its word lies, so the sums are made for a block of words at a time.
    """
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    powers, inverse = _powers(min(len(data), _BLOCK_BYTES))
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _BLOCK_BYTES, side="right")))
        block = data[begin : ends[last - 1]]
        if len(block) > len(powers):  # a single word longer than a block
            powers, inverse = _powers(len(block))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((block + np.uint64(1)) * powers[: len(block)])])
        at = starts[first:last] - begin
        hashes[first:last] = mixed((sums[ends[first:last] - begin] - sums[at]) * inverse[at])
        first = last
    text_ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    return hashes, np.searchsorted(starts, text_ends)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive words, in order; empty if there are fewer words."""
    if len(hashes) < length:
        return hashes[:0]
    total, reach, doubled = None, 0, hashes  # doubled covers a power of two of words
    size = 1
    while True:
        if length & size:
            if total is None:
                total, reach = doubled, size
            else:
                n = len(hashes) - reach - size + 1
                total, reach = mixed(total[:n] * _BASE + doubled[reach : reach + n]), reach + size
        if reach == length:
            return total
        n = len(doubled) - size
        doubled = mixed(doubled[:n] * _BASE + doubled[size : size + n])
        size *= 2
