"""Finds word phrases that occur together more often than their parts do apart, for each language.

Only the longest windows are counted: at every word the ``longest`` words from there on, in one column each, padded
where a piece of text ends. A phrase begins as many windows as it has occurrences, so a ROLLUP over the columns sums
the counts of all shorter phrases from those of the windows.

Most runs of words are rare, and no phrase that is frequent enough holds a rare one. So the runs are counted by hash
first, pairs before longer ones, and windows are padded from where they would become rare. Runs that share a hash only
leave a window longer than needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekscope.llm.batches import text_slices
from weekscope.llm.spans import lowered, numbered
from weekscope.llm.words import mixed
from weekscope.storage import materialize

UNKNOWN_LANGUAGE = "und"
_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(10, 14)]] = True
_GAPS = _CUTS.copy()
_GAPS[[9, 32]] = True
_HASH_BITS = 28
_LOW_BITS = 16


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """For each language of each slice of texts: word numbers, their strings, a hash of every word, and whether the next
    word belongs to the same piece."""
    for part in text_slices(batches):
        texts: dict[str, list[str]] = {}
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            if text:
                texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            data, _ = lowered(own)
            starts, codes, words = numbered(data, ~_GAPS[data])
            if len(codes):
                piece = np.searchsorted(np.flatnonzero(_CUTS[data]), starts)
                seed = xxhash.xxh64_intdigest(lang)
                hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))[codes]
                yield lang, codes, words, hashes, np.append(piece[1:] == piece[:-1], False)


def _ahead(values: np.ndarray, steps: int) -> np.ndarray:
    """Each place's value so many places later; zero beyond the end."""
    return np.concatenate([values[steps:], np.zeros(min(steps, len(values)), values.dtype)])


def _runs(hashes: np.ndarray, joined: np.ndarray, longest: int, frequent: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of 2 to ``longest`` words from each place on: their length, hashes, and which of them may be frequent.

    ``frequent`` has a bit for each hash of the lengths counted so far; a run is out once a part of it is rare.
    """
    run, before = hashes, np.ones(len(hashes), bool)
    for size in range(2, longest + 1):
        run = mixed(run * np.uint64(0x9E3779B97F4A7C15) + _ahead(hashes, size - 1))
        slots = (run >> np.uint64(64 - _HASH_BITS)).astype(np.uint32)
        before = joined if size == 2 else before & _ahead(before, 1)
        if size in frequent:
            before = before & ((frequent[size][slots >> 3] >> (slots & 7) & 1) > 0)
        yield size, slots, before


def _frequent_runs(docs: DataFrame, sizes: range, least: int, known: Broadcast | None) -> np.ndarray:
    """A bit for each hash of runs of words: whether runs of that hash occur ``least`` times or more.

    The bits take 32 MB, whatever the corpus holds. Hashes are dealt out by their upper bits, two bytes for each run.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, hashes, joined in _by_language(batches):
            runs = _runs(hashes, joined, sizes[-1], known.value if known else {})
            slots = np.sort(np.concatenate([slots[possible] for size, slots, possible in runs if size in sizes]))
            blocks, starts = np.unique(slots >> _LOW_BITS, return_index=True)
            offsets = pa.py_buffer((2 * np.append(starts, len(slots))).astype(np.int32))
            lows = pa.Array.from_buffers(pa.binary(), len(blocks), [None, offsets, pa.py_buffer(slots.astype("<u2"))])
            yield pa.RecordBatch.from_arrays([pa.array(blocks.astype(np.int32)), lows], names=["block", "lows"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(1 << _LOW_BITS, np.int64)

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(counts >= least, bitorder="little").tobytes()])], names=["block", "bits"])

        for batch in batches:
            blocks = batch.column("block").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
            for begin, end in zip(edges, edges[1:]):
                if end > begin:
                    if blocks[begin] != current and current is not None:
                        yield closed()
                        counts[:] = 0
                    current = int(blocks[begin])
                    lows = b"".join(batch.column("lows").slice(begin, end - begin).to_pylist())
                    counts += np.bincount(np.frombuffer(lows, "<u2"), minlength=len(counts))
        if current is not None:
            yield closed()

    dealt = docs.mapInArrow(deal, "block int, lows binary").repartition("block").sortWithinPartitions("block")
    found = dealt.mapInArrow(count, "block int, bits binary").toArrow()  # 8 KB for each of 4096 blocks
    bits = np.zeros((1 << (_HASH_BITS - _LOW_BITS), 1 << (_LOW_BITS - 3)), np.uint8)
    for block, row in zip(found.column("block").to_pylist(), found.column("bits").to_pylist()):
        bits[block] = np.frombuffer(row, np.uint8)
    return bits.ravel()


def window_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang``, the columns ``w1`` to ``w<longest>`` (null where padded) and ``n``, how often that window occurs."""
    context = docs.sparkSession.sparkContext
    frequent = {2: _frequent_runs(docs, range(2, 3), least, None)}
    if longest > 2:
        frequent |= dict.fromkeys(range(3, longest + 1), _frequent_runs(docs, range(3, longest + 1), least, context.broadcast(frequent)))
    shared = context.broadcast(frequent)
    names = [f"w{i + 1}" for i in range(longest)]

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words, hashes, joined in _by_language(batches):
            lead, number = [codes.astype(np.int64)], codes.astype(np.int64)
            for size, _, possible in _runs(hashes, joined, longest, shared.value):
                lead.append(np.where(possible, _ahead(lead[0], size - 1), -1))
                at = np.flatnonzero(possible)  # all others are as they were one word before
                number = number * 2
                _, wider = np.unique(number[at] * (len(words) + 1) + lead[-1][at], return_inverse=True)
                number[at] = 2 * wider + 1
            _, first, counts = np.unique(number, return_index=True, return_counts=True)
            strings = [words.take(pa.array(column[first], mask=column[first] < 0)).cast(pa.string()) for column in lead]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), *strings, pa.array(counts, pa.int64())], names=["lang", *names, "n"])

    schema = ", ".join(["lang string", *(f"{name} string" for name in names), "n long"])
    return docs.mapInArrow(emit, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """``lang``, ``words`` (an array of up to ``longest``) and ``n`` for phrases that occur ``least`` times or more.

    A row with no words has the number of all words of a language.
    """
    names = [f"w{i + 1}" for i in range(longest)]
    rolled = window_counts(docs, longest, least).rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled_up"))
    levels = [(1 << (longest - size)) - 1 for size in range(longest + 1)]
    whole = F.lit(False)  # a sum over windows that were padded before the level's last word isn't a phrase
    for size, level in enumerate(levels):
        whole |= (F.col("rolled_up") == level) & (F.col(names[size - 1]).isNotNull() if size else F.lit(True))
    phrase = F.filter(F.array(*names), lambda w: w.isNotNull())
    return rolled.where(whole & ((F.col("n") >= least) | F.col("w1").isNull())).select("lang", phrase.alias("words"), "n")


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, at_most: int = 2000, contained: int = 80) -> DataFrame:
    """The ``at_most`` phrases of each language whose words belong together most.

    ``docs`` has ``text`` and ``lang``; a null text is empty, and a null ``lang`` counts as ``und``. A phrase has 2 to
    ``longest`` words of one piece of text and occurs ``least`` times or more: ``a``. Cut in two, its parts occur ``l``
    and ``r`` times, and ``floor(2000000 * a / (l + r))`` is its ``score``; of all cuts the lowest score counts, then
    the first. Phrases that in ``contained`` percent of their occurrences or more lie in one longer phrase are left
    out. ``n`` counts the language's words. Equal scores go by ``a``, then by phrase.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    counted = materialize(phrase_counts(docs, longest, least))
    totals = counted.where("size(words) = 0").select("lang", "n")
    phrases = counted.where("size(words) > 0").select("lang", F.array_join("words", " ").alias("phrase"), "words", F.col("n").alias("a"))
    candidates = phrases.where("size(words) > 1")

    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("first"), _part(F.col("cut") + 1, F.size("words")).alias("rest"))
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    cuts = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    inner = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    longer = candidates.where("size(words) > 2").select("lang", "words", "a", inner)
    longer = longer.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    around = longer.groupBy("lang", _part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20, 0)") < contained * F.col("a").cast("decimal(20, 0)"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(free).select("lang", "phrase", "a", "lowest.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= at_most)
    return ranked.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
