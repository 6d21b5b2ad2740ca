"""Groups spelling variants: words that differ by one inserted, deleted or replaced character.

Words are found in each other's neighbourhood over an index of grams of variable length. At each place of a word stands
one gram: it starts with two characters and grows while more than ``common`` words hold it, so lists of words stay
short where short grams are frequent. One edit touches only the grams that cover its place. With the greatest number
of grams that any place of a word is covered by (its affected-gram bound), one of that many and one more of its rarest
grams is in every near word too, so no other lists need merging. All before a gram is untouched if the edit comes after it,
and all after it otherwise, so each gram's words lie in lists by what stands there. Pairs from the same list are
compared character by character.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekscope.llm.batches import text_slices, texts_of, whole_groups
from weekscope.llm.spans import lowered, numbered
from weekscope.storage import materialize

_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a") : ord("z") + 1] = True
_BEFORE, _AFTER = "\x02", "\x03"


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, for words of enough characters and occurrences.

    Words are the longest runs of A-Z, a-z and U+00C0 to U+00FF; A-Z count as lower case. A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, _ = lowered(texts_of(part))
            latin = data == 0xC3  # the first byte of U+00C0 to U+00FF
            inside = _LETTERS[data] | latin
            inside[1:] |= latin[:-1]
            _, codes, words = numbered(data, inside)
            counts = pa.array(np.bincount(codes, minlength=len(words)), pa.int64())
            long = pc.greater_equal(pc.utf8_length(words), least_length)
            yield pa.RecordBatch.from_arrays([words.filter(long).cast(pa.string()), counts.filter(long)], names=["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def frequent_grams(words: DataFrame, longest: int, common: int) -> DataFrame:
    """Grams of 2 to ``longest`` characters that stand at more than ``common`` ``places`` of framed words."""
    places = words.select(F.concat(F.lit(_BEFORE), "word", F.lit(_AFTER)).alias("framed")).withColumn("at", F.explode(F.sequence(F.lit(1), F.length("framed") - 1)))
    sized = places.withColumn("size", F.explode(F.array(*map(F.lit, range(2, longest + 1))))).where("at + size <= length(framed) + 1")
    return sized.groupBy(F.expr("substring(framed, at, size)").alias("gram")).agg(F.count("*").alias("places")).where(F.col("places") > common)


def decompose(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """The gram at each place of a word framed by its end marks: the shortest one that isn't frequent."""
    framed = f"{_BEFORE}{word}{_AFTER}"
    grams = []
    for at in range(len(framed) - 1):
        end = at + 2
        while end < min(at + longest, len(framed)) and framed[at:end] in frequent:
            end += 1
        grams.append((at, framed[at:end]))
    return grams


def affected_grams(grams: list[tuple[int, str]]) -> int:
    """The greatest number of grams that a single edit can touch."""
    steps = Counter()
    for at, gram in grams:
        steps[at] += 1
        steps[at + len(gram)] -= 1
    covered = most = 0
    for place in sorted(steps):
        covered += steps[place]
        most = max(most, covered)
    return most


def list_keys(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The lists that a word is held in: for each of its rarest grams one with all before it and one with all after it."""
    framed, grams = f"{_BEFORE}{word}{_AFTER}", decompose(word, frequent, longest)
    rarest = sorted(grams, key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))[: affected_grams(grams) + 1]
    return [key for at, gram in rarest for key in (framed[: at + len(gram)], framed[at:])]


def _characters(words: list[str]) -> np.ndarray:
    """A row of characters for each word, filled up with zeros."""
    width = max(map(len, words))
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width).astype(np.uint8)  # none is above U+00FF


def near_rows(keys: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows with equal keys whose words are one edit apart. ``keys`` is sorted."""
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    forward, backward = _characters(words), _characters([w[::-1] for w in words])
    letters = np.bitwise_or.reduce(np.where(forward > 0, np.uint64(1) << (forward % 64).astype(np.uint64), np.uint64(0)), axis=1)
    found, left, step = [(np.zeros(0, np.int64),) * 2], np.arange(len(keys)), 1
    while True:  # every row against the next, then against the one after, as long as the key is the same
        left = left[left + step < len(keys)]
        left = left[keys[left] == keys[left + step]]
        if not len(left):
            return tuple(np.concatenate(side) for side in zip(*found))
        right = left + step
        likely = (np.bitwise_count(letters[left] ^ letters[right]) <= 2) & (np.abs(lengths[left] - lengths[right]) <= 1)
        for a, b in zip(*(np.array_split(side[likely], 1 + len(side) // (1 << 18)) for side in (left, right))):
            size = np.maximum(lengths[a], lengths[b])
            from_start, from_end = (np.logical_and.accumulate(x[a] == x[b], axis=1).sum(axis=1) for x in (forward, backward))
            near = (from_start < size) & (from_start + from_end >= size - 1)
            found.append((a[near], b[near]))
        step += 1


def near_words(words: DataFrame, longest: int = 5, common: int = 50, max_grams: int = 1 << 20) -> DataFrame:
    """``word`` and ``near``: every pair of words that are one edit apart, in both orders.

    ``words`` holds distinct words of ``longest`` characters or more, so that an edit always leaves a gram untouched.
    The dictionary of frequent grams goes to every task; ``common`` rises with the vocabulary so that it never holds
    more than ``max_grams``.
    """
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    grams = frequent_grams(words, longest, max(common, (longest - 1) * places // max_grams)).toArrow()
    shared = words.sparkSession.sparkContext.broadcast(dict(zip(grams.column("gram").to_pylist(), grams.column("places").to_pylist())))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            keys = [list_keys(word, shared.value, longest) for word in words]
            hashes = np.fromiter((xxhash.xxh64_intdigest(key) for held in keys for key in held), np.uint64)
            repeated = pa.array(np.repeat(np.arange(len(words)), list(map(len, keys))))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("word").take(repeated)], names=["key", "word"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in whole_groups(batches, "key"):
            words = lists.column("word")
            a, b = near_rows(lists.column("key").to_numpy(), words.to_pylist())
            if len(a):
                a, b = words.take(pa.array(np.concatenate([a, b]))), words.take(pa.array(np.concatenate([b, a])))
                yield pa.RecordBatch.from_arrays([a, b], names=["word", "near"])

    lists = words.select("word").mapInArrow(listed, "key long, word string").repartition("key").sortWithinPartitions("key")
    return lists.mapInArrow(merged, "word string, near string").distinct()


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """Each word of the texts with its usual form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``n`` counts the word's occurrences and ``n_near`` the words one edit apart. The most frequent of those (of equals
    the first in code-point order) is the word's form if it occurs at least ``dominance`` times as often; ``root`` is
    where following forms ends. Words are those of ``word_counts``; null texts and other columns play no part.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more, or forms could lead in a circle")
    words = materialize(word_counts(docs, least_length, least_count))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(words).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = words.join(near, "word", "left").withColumn("usual", -F.col("best.order") >= dominance * F.col("n"))
    columns = F.when(F.col("usual"), F.col("best.form")).alias("form"), F.when(F.col("usual"), -F.col("best.order")).alias("form_n")
    formed = materialize(formed.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *columns))
    roots = materialize(formed.where("form is not null").select("word", F.col("form").alias("root")))
    while True:  # each round doubles how far a root looks ahead
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            break
        roots = moved.select("word", "root")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
