"""Removes passages that an earlier document already holds.

A window is ``window`` consecutive words. A window recurs if a document with a smaller id holds it too. Finding,
confirming and locating are separate steps:

1. Every window picks one short phrase inside it, so equal windows pick equal phrases. Only windows whose phrase
   occurs in several documents can recur; only those are compared, by hash, and each gets its first document.
2. The first documents' passages around recurring windows are read from their texts, cut at fixed places.
3. The documents are dealt into shards. Each shard compiles the passages that its documents need into one
   Aho-Corasick automaton and streams all its documents through it. Every occurrence found is extended word by word.

All steps are joins and sums on hashes or ids; a passage that a third of all documents share makes one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekscope.llm.batches import text_slices, texts_of
from weekscope.llm.words import run_hashes, word_hashes
from weekscope.storage import materialize


def _picked(hashes: np.ndarray, ends: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts (that stay inside a text), the phrase start that each picks, and all phrases' hashes."""
    phrases = run_hashes(hashes, phrase)
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), phrases
    places = np.uint64(0xFFFFFFFF) - np.arange(len(phrases), dtype=np.uint64)  # of equal phrases, the last wins
    keys = (phrases & np.uint64(0xFFFFFFFF00000000)) | places
    span, size = window - phrase + 1, 1
    least = keys
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    count = len(hashes) - window + 1
    least = np.minimum(least[:count], least[span - size : span - size + count])
    picks = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
    end_of = np.repeat(ends, np.diff(ends, prepend=0))
    starts = np.flatnonzero(np.arange(count) + window <= end_of[:count])
    return starts, picks[starts], phrases


def _rows(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _phrases(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """The phrases that each document's windows pick: ``doc_id``, ``at`` (its word), ``phrase`` hash."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, ends = word_hashes(texts_of(part))
            _, picks, phrases = _picked(hashes, ends, window, phrase)
            at = np.unique(picks)
            doc = np.searchsorted(ends, at, side="right")
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield _rows({"doc_id": ids[doc].astype(np.int64), "at": at - np.concatenate([[0], ends])[doc], "phrase": phrases[at].view(np.int64)})

    return docs.mapInArrow(pick, "doc_id long, at long, phrase long")


def _windows(docs: DataFrame, window: int, phrase: int) -> DataFrame:
    """Hashes of the windows whose picked phrase is among the document's ``shared`` ones."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, ends = word_hashes(texts_of(part))
            starts, picks, _ = _picked(hashes, ends, window, phrase)
            begins = np.concatenate([[0], ends])
            shared = part.column("shared")
            offsets = np.repeat(begins[:-1], shared.value_lengths().to_numpy())
            wanted = np.zeros(len(hashes) + 1, bool)
            wanted[shared.flatten().to_numpy() + offsets] = True
            starts = starts[wanted[picks]]
            doc = np.searchsorted(ends, starts, side="right")
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield _rows({"doc_id": ids[doc].astype(np.int64), "at": starts - begins[doc], "words": run_hashes(hashes, window)[starts].view(np.int64)})

    return docs.mapInArrow(emit, "doc_id long, at long, words long")


def _passages(docs: DataFrame, window: int, step: int) -> DataFrame:
    """The text of each wanted cut ``chunks`` of a document: all windows that start in ``step`` words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for source, text, chunks in zip(part.column("doc_id").to_pylist(), texts_of(part), part.column("chunks").to_pylist()):
                words = text.encode().split()
                rows += [(source, c, b" ".join(words[c * step : c * step + step + window - 1]).decode()) for c in chunks]
            if rows:
                source, chunk, passage = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(source, pa.int64()), pa.array(chunk, pa.int64()), pa.array(passage, pa.string())], names=["source", "chunk", "passage"])

    return docs.mapInArrow(read, "source long, chunk long, passage string")


class PhraseAutomaton:
    """Finds passages in texts: an automaton of word blocks, each extended to the longest equal stretch.

    Blocks are half a window long and follow one another, so every window inside a passage holds a whole one.
    """

    def __init__(self, passages: dict[str, int], window: int):
        """``passages``: the text of each, and the smallest document id that holds it."""
        self._window, self._block = window, (window + 1) // 2
        self._sources = list(passages.values())
        hashes, ends = word_hashes(list(passages))
        self._words = np.split(hashes, ends[:-1])
        self._automaton = ahocorasick.Automaton()
        for number, passage in enumerate(passages):
            words = passage.split(" ")
            for at in range(0, len(words) - self._block + 1, self._block):
                key = f" {' '.join(words[at : at + self._block])} "
                places = self._automaton.get(key, None)
                if places is None:
                    self._automaton.add_word(key, places := [])
                places.append((number, at + self._block))
        self._automaton.make_automaton()

    def covered(self, doc_id: int, words: list[str], hashes: np.ndarray) -> np.ndarray:
        """Marks the words of a document that lie in windows of passages from documents with smaller ids."""
        marks = np.zeros(len(words), bool)
        if len(words) < self._window or not len(self._automaton):
            return marks
        hits = list(self._automaton.iter(f" {' '.join(words)} "))
        if not hits:
            return marks
        word_ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        until = np.searchsorted(word_ends, [end for end, _ in hits]) + 1
        seen = set()
        for after, (_, places) in zip(until.tolist(), hits):
            for number, at in places:
                if self._sources[number] >= doc_id or (number, after - at) in seen:
                    continue
                seen.add((number, after - at))
                passage = self._words[number]
                begin, skip = max(0, after - at), max(0, at - after)
                stretch = marks[begin : begin + len(passage) - skip]
                if stretch.all():
                    continue
                equal = hashes[begin : begin + len(stretch)] == passage[skip : skip + len(stretch)]
                edges = np.flatnonzero(np.diff(equal, prepend=False, append=False))
                for a, b in zip(edges[0::2], edges[1::2]):
                    if b - a >= self._window:
                        stretch[a:b] = True
        return marks


def _removed(docs: DataFrame, claims: str, window: int) -> DataFrame:
    """``docs`` without the column ``claims``, its text without the claimed passages."""
    kept_columns = [c for c in docs.columns if c != claims]
    schema = T.StructType([*(docs.schema[c] for c in kept_columns), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    schema["text"].nullable = True

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            passages: dict[str, int] = {}
            for claim in part.column(claims).flatten().to_pylist():
                known = passages.get(claim["passage"])
                passages[claim["passage"]] = claim["source"] if known is None else min(known, claim["source"])
            automaton = PhraseAutomaton(passages, window) if passages else None
            texts = [b" ".join(t.encode().split()).decode() for t in texts_of(part)]
            counts, removed = [], []
            hashes, ends = word_hashes(texts) if automaton else (None, None)
            for i, (doc_id, text) in enumerate(zip(part.column("doc_id").to_pylist(), texts)):
                counts.append(text.count(" ") + 1 if text else 0)
                removed.append(0)
                if automaton and doc_id is not None and counts[i] >= window:
                    words = text.split(" ")
                    marks = automaton.covered(doc_id, words, hashes[ends[i] - len(words) : ends[i]])
                    removed[i] = int(marks.sum())
                    if removed[i]:
                        texts[i] = " ".join([w for w, gone in zip(words, marks.tolist()) if not gone])
            columns = {c: part.column(c) for c in kept_columns} | {"text": pa.array(texts, part.column("text").type)}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=[*columns, "n_words", "n_removed"])

    return docs.select(*kept_columns, claims).mapInArrow(remove, schema)


def remove_repeated_passages(docs: DataFrame, window: int = 50, phrase: int = 17) -> DataFrame:
    """``docs`` with each word removed that a recurring window covers, and the columns ``n_words`` and ``n_removed``.

    Recurring is judged on the given texts, not on what is left. Words are kept as they are and joined by one
    space. A null text counts as empty and comes back empty. Rows without a ``doc_id`` lose nothing and make
    nothing recur; rows that repeat a ``doc_id`` are one document, so they don't make each other recur. Further
    columns pass through; own columns of the names ``n_words`` and ``n_removed`` are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    step = window + window // 4

    phrases = materialize(_phrases(texts, window, phrase))
    several = materialize(phrases.groupBy("phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("phrase"))
    shared = phrases.join(several, "phrase").groupBy("doc_id").agg(F.collect_set("at").alias("shared"))

    windows = materialize(_windows(texts.join(shared, "doc_id"), window, phrase))
    firsts = windows.groupBy("words").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last"))
    firsts = materialize(firsts.where("first.doc_id < last").selectExpr("words", "first.doc_id source", f"first.at div {step} chunk"))
    claims = materialize(windows.join(firsts, "words").where("doc_id > source").select("doc_id", "source", "chunk").distinct())

    wanted = claims.groupBy(F.col("source").alias("doc_id")).agg(F.collect_set("chunk").alias("chunks"))
    passages = materialize(_passages(texts.join(wanted, "doc_id"), window, step))
    needed = claims.join(passages, ["source", "chunk"]).groupBy(F.col("doc_id").alias("_claimant")).agg(F.collect_list(F.struct("source", "passage")).alias("_claims"))
    dealt = docs.join(needed, F.col("doc_id") == F.col("_claimant"), "left").drop("_claimant")
    return _removed(dealt, "_claims", window)
