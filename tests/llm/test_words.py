import re

import numpy as np

from weekscope.llm import words


def test_equal_words_have_equal_hashes_wherever_they_lie(monkeypatch):
    monkeypatch.setattr(words, "_BLOCK_BYTES", 16)  # so that these short texts need many blocks
    texts = ["", " ", "one two  one\n", "a-word-longer-than-a-block two", "é\tü é one", "no break two", "two"]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    hashes, ends = words.word_hashes(texts)
    assert ends.tolist() == np.cumsum([len(w) for w in expected]).tolist()
    flat = [w for found in expected for w in found]
    by_word = dict(zip(flat, hashes.tolist()))
    assert [by_word[w] for w in flat] == hashes.tolist()
    assert len(set(by_word.values())) == len(by_word)


def test_no_texts_have_no_hashes():
    hashes, ends = words.word_hashes([])
    assert len(hashes) == len(ends) == 0
