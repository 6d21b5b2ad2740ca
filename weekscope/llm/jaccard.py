"""Links documents whose sets of word shingles have a high Jaccard similarity, and groups what is linked.

Every shingle is hashed into one of some groups, so a set becomes a point: the number of its shingles in each group. Two
sets have no more shingles in common than the smaller of both counts, summed over the groups. An R-tree holds the
points of sets that may be similar; the largest counts in a box and its smallest set bound what any set in it can have
in common with another. Pairs that the bound lets through are compared shingle by shingle.

Which sets meet in a tree is decided by shingles too. Put all shingles in one order; then similar sets have one in common
among the first few of each. Common shingles come last in that order, so a line that many documents share brings
nobody together. Of the sets that meet, all are first compared with one of them. Only sets that this leaves in
different components are searched for further links, the likeliest first, so a crowd of near copies needs no comparison
of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekscope.llm.batches import text_slices, texts_of, whole_groups
from weekscope.llm.components import connected_components
from weekscope.llm.words import mixed, run_hashes, word_hashes
from weekscope.storage import materialize

FANOUT = 16
_CHUNK = 1 << 24


def shingle_sets(texts: list[str], shingle: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct word shingles. A text of fewer words is one shingle, if it has any."""
    hashes, ends = word_hashes([t.encode().lower().decode() for t in texts])
    runs = run_hashes(hashes, shingle)
    for begin, end in zip(np.concatenate([[0], ends[:-1]]), ends):
        if end - begin >= shingle:
            yield np.unique(runs[begin : end - shingle + 1])
        else:
            yield run_hashes(hashes[begin:end], int(end - begin)) if end > begin else hashes[:0]


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit hash that equal sets share."""
    return int(mixed(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].view(np.int64))


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """How many shingles lie in each group. There are half as many groups as shingles or more, always a power of two."""
    groups = max(16, 1 << (len(shingles).bit_length() - 1))
    return np.bincount((shingles & np.uint64(groups - 1)).astype(np.intp), minlength=groups).astype(np.uint8)


def alike(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether so many common shingles of two sets of ``sizes`` shingles together reach the similarity."""
    return (100 + percent) * overlap >= percent * sizes


def spanning_forest(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Which links between the nodes ``a`` and ``b`` (small numbers) make a forest of greatest weight."""
    order = np.argsort(-weight, kind="stable")
    group, chosen = np.arange(max(a.max(), b.max()) + 1), []
    ends = np.stack([a, b], axis=1)[order]
    left = np.arange(len(a))
    while len(left := left[group[ends[left, 0]] != group[ends[left, 1]]]):
        sides = group[ends[left]]
        nodes, first = np.unique(sides, return_index=True)  # each group's heaviest link comes first
        best = sides[first // 2]
        chosen.append(np.unique(left[first // 2]))
        into = np.arange(len(group))
        into[nodes] = best.sum(axis=1) - nodes  # the other end
        mutual = np.flatnonzero((into[into] == np.arange(len(into))) & (np.arange(len(into)) < into))
        into[mutual] = mutual
        while (into[into] != into).any():
            into = into[into]
        group = into[group]
    return order[np.concatenate(chosen)]


class CountTree:
    """An R-tree over sets as points of group counts."""

    def __init__(self, counts: list[np.ndarray], sizes: np.ndarray, percent: int):
        """``sizes`` ascend, so that sets in a box are of like size."""
        groups = min(map(len, counts))
        self.points = np.stack([c if len(c) == groups else c.reshape(-1, groups).sum(axis=0, dtype=np.int32).clip(max=65_535) for c in counts]).astype(np.uint16)
        self.sizes, self._percent = sizes, percent
        self._levels = [(self.points, sizes)]
        while len(self._levels[-1][0]) > FANOUT:
            points, least = self._levels[-1]
            starts = np.arange(0, len(points), FANOUT)
            self._levels.append((np.maximum.reduceat(points, starts), np.minimum.reduceat(least, starts)))

    def pairs(self, roots: np.ndarray, spanning: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Rows of different ``roots`` that may be similar, each pair once.

        ``spanning`` leaves only the likeliest pairs that are needed to join all roots that any pairs join.
        """
        count, top = len(self.points), len(self._levels[-1][0])
        asked, box = np.repeat(np.arange(count), top), np.tile(np.arange(top), count)
        for depth in range(len(self._levels) - 1, -1, -1):
            highest, least = self._levels[depth]
            last = np.minimum((box + 1) * FANOUT**depth, count) - 1  # the last row of the box
            wanted = last > asked
            asked, box = asked[wanted], box[wanted]
            kept = []
            step = max(1, _CHUNK // highest.shape[1])
            for a, b in zip(*(np.split(x, range(step, len(x), step)) for x in (asked, box))):
                overlap = np.minimum(self.points[a], highest[b]).sum(axis=1, dtype=np.int64)
                kept.append(alike(overlap, self.sizes[a] + least[b], self._percent))
            kept = np.concatenate(kept)
            asked, box = asked[kept], box[kept]
            if depth:
                below = len(self._levels[depth - 1][0])
                asked, box = np.repeat(asked, FANOUT), (box[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                asked, box = asked[box < below], box[box < below]
        differ = roots[asked] != roots[box]
        asked, box = asked[differ], box[differ]
        if spanning and len(asked):
            overlap = np.concatenate([np.minimum(self.points[a], self.points[b]).sum(axis=1, dtype=np.int64) for a, b in zip(*(np.split(x, range(step, len(x), step)) for x in (asked, box)))])
            _, numbers = np.unique(roots, return_inverse=True)
            kept = spanning_forest(numbers[asked], numbers[box], overlap / (self.sizes[asked] + self.sizes[box]))
            asked, box = asked[kept], box[kept]
        return asked, box


def common_shingles(docs: DataFrame, shingle: int, at_most: int = 1 << 20, least: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, ascending, and counts of shingles that many documents share; the ``at_most`` most frequent ones.

    Only those repeated within a slice of texts are counted. Which shingles count as common decides how much work is
    saved, never what is found.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, counts = np.unique(np.concatenate(list(shingle_sets(texts_of(part), shingle))), return_counts=True)
            several = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(hashes[several].view(np.int64)), pa.array(counts[several].astype(np.int64))], names=["hash", "n"])

    counted = docs.select("text").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    found = counted.orderBy(F.desc("n"), "hash").limit(at_most).toArrow()
    hashes = found.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found.column("n").to_numpy()[order]


def set_points(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Per row ``doc_id``, ``set_id``, ``n`` shingles, their group ``counts`` and the first ``keys`` in the common order."""
    hashes, counts = common_shingles(docs, shingle)
    shared = docs.sparkSession.sparkContext.broadcast((np.append(hashes, np.uint64(0)), np.append(counts, 0)))
    types = {"doc_id": pa.int64(), "set_id": pa.int64(), "n": pa.int64(), "counts": pa.binary(), "keys": pa.list_(pa.int64())}

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = shared.value
        for part in text_slices(batches):
            rows = []
            for doc_id, held in zip(part.column("doc_id").to_pylist(), shingle_sets(texts_of(part), shingle)):
                if not len(held):
                    rows.append((doc_id, None, 0, None, None))
                    continue
                at = np.searchsorted(common[:-1], held)
                count = np.where(common[at] == held, counts[at], 0)
                first = len(held) + percent * len(held) // -100 + 1
                keys = held[np.lexsort((held, count))[:first]] if count[:first].any() else held[:first]
                rows.append((doc_id, set_id(held), len(held), group_counts(held).tobytes(), keys.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], names=list(types))

    return docs.select("doc_id", "text").mapInArrow(emit, "doc_id long, set_id long, n long, counts binary, keys array<long>")


def _possible(pairs: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of sets whose group counts leave room for the similarity."""

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
            overlap = []
            for a, b in zip(batch.column("counts_a").to_pylist(), batch.column("counts_b").to_pylist()):
                groups = min(len(a), len(b))
                a, b = (np.frombuffer(x, np.uint8).reshape(-1, groups).sum(axis=0) for x in (a, b))
                overlap.append(np.minimum(a, b).sum())
            yield batch.select(["a", "b"]).filter(pa.array(alike(np.array(overlap, np.int64), sizes, percent)))

    point = lambda side: points.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("counts").alias(f"counts_{side}"))
    return pairs.join(point("a"), "a").join(point("b"), "b").mapInArrow(bounded, "a long, b long")


def _similar(pairs: DataFrame, docs: DataFrame, points: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs whose sets, read anew from the texts, reach the similarity."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            held = list(shingle_sets(texts_of(part), shingle))
            ids = [set_id(s) for s in held]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([s.tobytes() for s in held], pa.binary())], names=["set_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                both = np.sort(np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)]), kind="stable")
                same.append(alike(np.count_nonzero(both[1:] == both[:-1]), len(both), percent))
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    asked = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    holders = points.join(asked, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    sets = materialize(docs.join(holders, "doc_id", "left_semi").select("text").mapInArrow(read, "set_id long, shingles binary").join(asked, "set_id", "left_semi").dropDuplicates(["set_id"]))
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def _searched(met: DataFrame, points: DataFrame, percent: int, block: int, spanning: bool) -> DataFrame:
    """Pairs ``a``, ``b`` of sets under one ``key`` that may be similar and have different roots; see ``CountTree.pairs``.

    A key with more than ``block`` sets is dealt into blocks, and every two blocks meet in a tree of their own.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "tree", 4 * block):
            trees, ids, roots, sizes = (batch.column(c).to_numpy() for c in ("tree", "set_id", "root", "n"))
            counts = batch.column("counts")
            begins = np.flatnonzero(np.concatenate([[True], (trees[1:] != trees[:-1]) | (percent * sizes[1:] > 100 * sizes[:-1]), [True]]))
            found = [(ids[:0], ids[:0])]
            for begin, end in zip(begins, begins[1:]):
                if (roots[begin:end] != roots[begin]).any():
                    tree = CountTree([np.frombuffer(counts[i].as_buffer(), np.uint8) for i in range(begin, end)], sizes[begin:end], percent)
                    found.append(tuple(ids[begin + rows] for rows in tree.pairs(roots[begin:end], spanning)))
            pairs = np.unique(np.sort(np.stack([np.concatenate(side) for side in zip(*found)], axis=1), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    keys = met.groupBy("key").agg(F.count("*").alias("sets"), F.min("root").alias("least"), F.max("root").alias("most")).where("least < most")
    keys = keys.select("key", F.ceil(F.col("sets") / block).alias("blocks"))
    dealt = met.join(keys, "key").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    tree = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("tree")
    rows = dealt.select(tree, "set_id", "root").join(points.select("set_id", "n", "counts"), "set_id")
    return rows.repartition("tree").sortWithinPartitions("tree", "n").mapInArrow(search, "a long, b long").distinct()


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, block: int = 4096) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to, for every row of ``docs``.

    Documents link when their sets of word shingles have ``percent`` of all their shingles in common. Words are runs
    of characters other than ASCII white space; A-Z count as lower case. Documents with equal sets are compared once. A
    null, empty or blank text has no shingles and links with nothing. Rows without an id have no component; rows that
    repeat an id link by their own texts. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    marked = materialize(set_points(docs, shingle, percent))
    narrow = marked.select("doc_id", "set_id", "n")
    with_id = marked.where("doc_id is not null and set_id is not null")
    points = materialize(with_id.select("set_id", "n", "counts").dropDuplicates(["set_id"]))

    keyed = with_id.select("set_id", F.explode("keys").alias("key"))
    first = F.first("set_id").over(Window.partitionBy("key").orderBy("set_id"))
    met = materialize(keyed.withColumn("first", first).where("set_id <> first").distinct())
    pairs = materialize(_possible(met.select(F.col("set_id").alias("a"), F.col("first").alias("b")).distinct(), points, percent))
    links = materialize(_similar(pairs, docs, with_id, shingle, percent))
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    for spanning in (True, False):  # first the pairs that would join most, then all that are still open
        rooted = materialize(met.select("key", "set_id").join(roots, "set_id", "left").select("key", "set_id", F.coalesce("root", "set_id").alias("root")))
        found = materialize(_searched(rooted, points, percent, block, spanning))
        links = materialize(links.union(_similar(found, docs, with_id, shingle, percent)))
        roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
        # The forest reaches every component that any possible pair lies in, so only those are left to search.
        ends = found.select(F.col("a").alias("set_id")).union(found.select("b"))
        met = rooted.join(rooted.join(ends, "set_id", "left_semi").select("root").distinct(), "root", "left_semi")

    grouped = narrow.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    names = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    named = grouped.join(names, "root", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id"))
    return named.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
