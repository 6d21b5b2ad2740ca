"""Token ids of whole texts from a ``tokenizers`` file, with the ids of repeated words looked up."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import islice

import numpy as np

# A space before a non-space always begins a new piece of a byte-level tokenizer's split pattern, so a text can
# be cut there and each part be encoded on its own.
_CUT = re.compile(r" (?=\S)")
_UNCLEAR = re.compile(r" (?!\S)")
# Punctuation that is a piece of its own after a word; an apostrophe may begin a contraction instead.
_AFTER_WORD = ".,;:!?|%&*$#)]\"-"
_ASCII_UNCLEAR = ("  ", " \n", " \t", " \r", " \v", " \f")


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    Maps a word to the ids of that word after a space. At most ``max_words`` words are held; then the later half goes,
    as common words are met early. Only byte-level tokenizers without a prefix space fit.
    """

    def __init__(self, path: str, max_words: int = 600_000, max_chars: int = 40):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self._characters = _byte_characters()
        self._endings: dict[str, bytes] = {}
        self._max_words, self._max_chars = max_words, max_chars

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word_ids(self, word: str) -> bytes:
        """Ids of a space and ``word``; plain words skip the search for pieces."""
        letters = word.rstrip(_AFTER_WORD)
        if not letters.isalpha() or max(letters) >= "\u0250":
            return self._ids(" " + word)
        if letters == word:
            piece = " " + word if word.isascii() else (" " + word).encode().decode("latin-1")
            return np.array([t.id for t in self._merge(piece.translate(self._characters))], "<u4").tobytes()
        ending = word[len(letters) :]
        if ending not in self._endings:
            if len(self._endings) > 10_000:
                self._endings.clear()
            self._endings[ending] = self._ids(ending)
        return self[letters] + self._endings[ending]

    def __missing__(self, word: str) -> bytes:
        ids = self._word_ids(word)
        if len(word) <= self._max_chars:
            if len(self) >= self._max_words:
                for late in list(islice(reversed(self), self._max_words // 2)):
                    del self[late]
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if text.isascii():
            unclear = text.endswith(" ") or any(x in text for x in _ASCII_UNCLEAR)
        else:
            unclear = _UNCLEAR.search(text)
        first, *rest = _CUT.split(text) if unclear else text.split(" ")
        return (self._ids(first) if first else b"") + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; later tasks of the same worker find its words known."""
    return TextEncoder(path)
