"""Spelling variants, similar documents and collocations against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from weekscope.llm import collocations, jaccard, spelling

COLUMNS = "doc_id long, text string, lang string, word string, n string, key string"


def _table(spark, rows):
    return spark.createDataFrame([(i, text, lang, "a", "b", "c") for i, text, lang in rows], COLUMNS)


def _lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    syllables = ["tion", "ther", "an", "é", "res", "ou", "st", "in"]
    words = ["".join(pick.choices(syllables, k=pick.randint(2, 4))) for _ in range(60)]
    words += [w[:i] + w[i + 1 :] for w in words[:20] for i in (1, 3)] + [w[::-1] for w in words[:5]]
    base = [" ".join(pick.choices(words, k=150)) for _ in range(12)]
    near = []
    for text in base[:4]:
        for _ in range(15):  # copies with a few other words each
            copy = text.split(" ")
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            near.append(" ".join(copy))
    odd = [None, "", " \n", "One two", "one  TWO", "x" * 3000, "a b c d e f", "a b c d e f", ". ,; :!", base[0].upper(), " ".join(base)]
    return [*base, *near, *odd]


def test_variants_equal_brute_force(spark, texts):
    found = {r.word: r for r in spelling.spelling_variants(_table(spark, [(i, t, None) for i, t in enumerate(texts)]), dominance=2).collect()}
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", _lower(t)))
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    assert set(found) == set(words)

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    form = {}
    for word, n in words.items():
        near = sorted((w for w in words if w != word and one_edit(w, word)), key=lambda w: (-words[w], w))
        form[word] = near[0] if near and words[near[0]] >= 2 * n else None
        row = found[word]
        assert (row.n, row.n_near, row.form, row.form_n) == (n, len(near), form[word], words.get(form[word]))
    assert any(form.values())
    for word, row in found.items():
        while form[word]:
            word = form[word]
        assert row.root == word


def test_an_edit_leaves_a_common_list():
    frequent = {"\x02t": 90, "th": 80, "he": 70, "the": 60, "ther": 55}
    for word in ("thereto", "others", "thethe"):
        for other in {word[:i] + c + word[i + cut :] for i in range(len(word) + 1) for c in ("", "x", "t") for cut in (0, 1)} - {word}:
            if len(other) >= 5:
                assert set(spelling.list_keys(word, frequent, 5)) & set(spelling.list_keys(other, frequent, 5)), (word, other)


def test_components_equal_brute_force(spark, texts):
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(0, texts[0], None), (None, texts[1], None)]
    sets = []
    for text in texts:
        words = _lower(text).encode().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    root = list(range(len(sets)))
    for _ in root:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    result = jaccard.similar_documents(_table(spark, rows), block=8).collect()
    assert len(result) == len(rows) and len(set(root)) < len(root) - 20
    for row in result:
        if row.doc_id is None:
            assert row.component_id is None and row.n_shingles == len(sets[1])
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root[row.doc_id])


def test_tree_finds_all_alike_points():
    random_sets = np.random.default_rng(2)
    common = random_sets.integers(0, 1 << 60, 200, dtype=np.uint64)
    held = [np.unique(np.concatenate([common[: 200 - i % 60], random_sets.integers(0, 1 << 60, i % 60, dtype=np.uint64)])) for i in range(300)]
    held.sort(key=len)
    sizes = np.array([len(h) for h in held])
    tree = jaccard.CountTree([jaccard.group_counts(h) for h in held], sizes, 80)
    pairs = set(zip(*(side.tolist() for side in tree.pairs(np.arange(300)))))
    alike = {(a, b) for b in range(300) for a in range(b) if jaccard.alike(len(np.intersect1d(held[a], held[b])), sizes[a] + sizes[b], 80)}
    assert alike and alike <= pairs
    forest = list(zip(*tree.pairs(np.arange(300), spanning=True)))
    assert len(forest) < 300 and set(forest) <= pairs


def test_collocations_equal_brute_force(spark, texts):
    rows = [(i, t, (None, "en", "fr")[i % 3]) for i, t in enumerate([*texts, "Good day, good day! " * 40, "of the end of the " * 30])]
    words, counts = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", _lower(text)):
            held = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(held)
            counts.update((lang or "und", tuple(held[i : i + k])) for k in range(1, 5) for i in range(len(held) - k + 1))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= 10}
    inside = {(lang, p[i : i + k]) for (lang, p), n in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * n >= 80 * counts[lang, p[i : i + k]]}
    want = defaultdict(list)
    for (lang, phrase), a in frequent.items():
        if (lang, phrase) not in inside:
            cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            want[lang].append((-score, -a, " ".join(phrase).encode(), left, right))
    found = collocations.collocations(_table(spark, rows), least=10, at_most=25).collect()
    expected = [(lang, i + 1, p.decode(), -a, x, y, words[lang], -s) for lang, held in want.items() for i, (s, a, p, x, y) in enumerate(sorted(held)[:25])]
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 30


def test_empty_tables_give_nothing(spark):
    empty = _table(spark, [])
    assert spelling.spelling_variants(empty).count() == jaccard.similar_documents(empty).count() == collocations.collocations(empty).count() == 0
