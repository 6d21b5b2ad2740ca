"""Text operators on small made-up documents, with nulls, empty and long texts, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from weekscope.llm import byte_bpe, packing, quality, repeated_phrases, simhash, token_files, toxic_spans, warc

IDS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
COLUMNS = "doc_id long, text string, shared string, n_words string, score string, bits string"


def _sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(words))


TEXTS = [None, "", " ", "one", "it's  two\n\twords ", _sentence(1, 120), _sentence(1, 120), _sentence(2, 30) + " " + _sentence(1, 70), _sentence(3, 6000), "Ha " * 200, "x" * 5000, "<|endoftext|> 12½ \x1c　end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5])]  # one row twice
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(IDS)
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_pieces_cover_every_token_once(docs, empty, ids):
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), IDS, window=64).collect()
    for i, want in enumerate(ids):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [t for p in own for t in np.frombuffer(p.ids, "<u4")] == [*want, 0]
        assert all(p.doc_tokens == len(want) + 1 for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        assert sum(p.length for p in own) <= 64
    assert packing.pack_documents(empty, IDS).count() == 0


def test_best_fit_takes_the_tightest_window():
    number, offset, opened = packing.best_fit_decreasing(np.array([6, 4, 3, 7]), 10)
    assert opened == 2 and number[3] == number[2] and number[0] == number[1] and offset.tolist() == [0, 6, 7, 0]


def test_token_files_hold_all_ids_in_order(spark, docs, empty, ids):
    path = os.path.join(tempfile.mkdtemp(), "ids")
    token_files.write_token_files(docs.dropDuplicates(["doc_id"]), path, IDS, end_id=2, shard_tokens=500)
    start = 0
    for row, want in zip(sorted(token_files.read_token_files(spark, path).collect()), ids):
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == [*want, 2]
        start += len(want) + 1
    token_files.write_token_files(empty, path + "-none", IDS, end_id=2)
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_ids_are_read_from_any_place():
    ids = np.random.default_rng(0).integers(0, 5, 4000)
    symbols, pairs = token_files.replace_pairs(ids, 5)
    assert len(symbols) < len(ids)
    lengths = [1] * 5
    for left, right in pairs.tolist():
        lengths.append(lengths[left] + lengths[right])
    reader = token_files.ShardReader(5, pairs.astype("<u4").tobytes(), np.array(lengths[5:], "<u4").tobytes(), symbols.astype("<u4").tobytes())
    for start, length in ((0, 4000), (17, 1), (1234, 777), (3999, 1)):
        assert reader.read(start, length).tolist() == ids[start : start + length].tolist()


def test_byte_bpe_equals_the_library(docs, empty):
    merger = byte_bpe.piece_merger(RANKS)
    with open(RANKS, "rb") as lines:
        ranks = {byte_bpe.base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, RANKS), RANKS).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text) and bytes(row.decoded).decode() == text
    pick = random.Random(0)
    texts = ["".join(pick.choices(["'s", "'ll", "'", " ", "  ", "\n", "a", "é", "7", "½", ".", "\x85"], k=9)) for _ in range(3000)]
    for text, pieces in zip(texts, byte_bpe.split_pieces(texts)):
        assert [i for p in pieces for i in np.frombuffer(merger[p], "<u4")] == library.encode_ordinary(text), repr(text)
    assert byte_bpe.encode_documents(empty, RANKS).count() == 0


def test_every_character_is_split_as_by_the_library():
    with open(RANKS, "rb") as lines:
        ranks = {byte_bpe.base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    library, merger = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), byte_bpe.piece_merger(RANKS)
    for begin in range(0, 0x110000, 0x4000):
        text = "".join(f"a{chr(c)}1{chr(c)}{chr(c)}." for c in range(begin, begin + 0x4000) if not 0xD800 <= c < 0xE000)
        assert b"".join(merger[p] for p in byte_bpe.split_pieces([text])[0]) == np.array(library.encode_ordinary(text), "<u4").tobytes(), hex(begin)


def test_repeated_windows_are_removed(docs, empty):
    found = {r.doc_id: r for r in repeated_phrases.remove_repeated_passages(docs).collect()}
    first = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        for s in range(len(words) - 49):
            first.setdefault(tuple(words[s : s + 50]), i)
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        gone = {w for s in range(len(words) - 49) if first[tuple(words[s : s + 50])] < i for w in range(s, s + 50)}
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        assert (found[i].n_words, found[i].n_removed, found[i].text, found[i].shared) == (len(words), len(gone), kept, "a")
    assert found[6].n_removed == 120 and found[7].n_removed == 70
    assert repeated_phrases.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("max_bits, crowd", [(0, 16), (1, 16), (2, 16), (2, 1), (3, 4)])
def test_links_join_all_close_fingerprints(spark, max_bits, crowd):
    pick = random.Random(max_bits)
    near = [b ^ sum(1 << x for x in pick.sample(range(64), pick.randint(0, 4))) for b in [pick.getrandbits(64) for _ in range(6)] for _ in range(12)]
    bits = sorted({b - (1 << 64) if b >> 63 else b for b in near})
    want = {b: {b} for b in bits}
    for a in bits:
        for b in bits:
            if (a ^ b).bit_count() <= max_bits if a ^ b >= 0 else ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                both = want[a] | want[b]
                for x in both:
                    want[x] = both
    table = spark.createDataFrame([(b,) for b in bits], "bits long")
    roots = {r.node: r.root for r in simhash.connected_components(simhash._links(table, max_bits, crowd)).collect()} if max_bits else {}
    assert {b: roots.get(b, b) for b in bits} == {b: min(group) for b, group in want.items()}


def test_one_near_duplicate_stays(docs, empty):
    components = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert components[0] == components[1] == components[2] == 0 and components[6] == 5
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(components.values()))
    assert simhash.keep_first(empty).count() == 0


def test_archives_keep_one_payload(spark):
    page = "<p>" + "é" * 600 + "\r\n\r\n</p>"
    rows = [(1, "http://a/ b", page, 0), (2, None, page, 0), (3, "http://c", "short", 0), (4, "http://d", "short", 0), (5, "e", None, 0), (None, "f", page, 0)]
    path = os.path.join(tempfile.mkdtemp(), "warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, digest int"), path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert bytes(found[2].payload).decode() == page and found[1].payload is None
    assert found[1].payload_digest == found[2].payload_digest and found[1].payload_bytes == len(page.encode()) and found[5].payload_bytes == 0


def test_toxic_words_are_found():
    pick = random.Random(4)
    bad = ["grobnak", "vilfest", "snurdle"]  # made up for the test
    texts, toxic = [], []
    for i in range(400):
        words = _sentence(100 + i, 40).split()
        toxic.append(int(i % 4 == 0))
        for _ in range(3 * toxic[-1]):
            words[pick.randrange(len(words))] = pick.choice(bad) + pick.choice(["", ",", "."])
        texts.append(" ".join(words))
    model = toxic_spans.fit_spans(texts[:300], np.array(toxic[:300]))
    scores = [model.document_score(c) for c in model.word_probabilities([t.split() for t in texts[300:]])]
    assert [int(s >= 0.7) for s in scores] == toxic[300:]
    chances = model.word_probabilities([["abc", "Snurdle!", "dé"], []])
    assert chances[0][1] > 0.5 > max(chances[0][0], chances[0][2]) and model.document_score(chances[1]) < 0.5
    assert toxic_spans._spans("a  Snurdle! b", chances[0] > 0.5) == [{"begin": 3, "end": 11}]
    assert toxic_spans.fit_spans([], np.zeros(0, int)).document_score(np.zeros(0)) < 0.1


def test_grades_are_ordered(spark, docs, empty):
    texts, grades = [], []
    for i in range(300):
        grade = i % 3
        texts.append(" ".join(w + ("%%%", "!", "")[grade] for w in _sentence(900 + i, 30).split()))
        grades.append(grade)
    model = quality.fit_ordinal(texts[:200], np.array(grades[:200]), 2)
    tails = np.array([model.at_least(t) for t in texts[200:]])
    assert (tails[:, 0] >= tails[:, 1]).all() and ((tails >= 0.5).sum(axis=1) == grades[200:]).mean() > 0.95
    assert docs.select(quality.graded(docs.text, model).alias("g")).where("g.tail_probability between 0 and 1").count() == docs.count()
    none = quality.fit_quality(empty, spark.createDataFrame([], "doc_id long, label int"), 2)
    assert none.at_least("any").min() == 1.0
