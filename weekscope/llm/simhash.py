"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of candidates.

The 64 bits lie on a ring of ``max_bits + 1`` segments. If two fingerprints differ in at most ``max_bits`` bits,
then from some segment on every chain of consecutive segments stays within its proportional budget: the first
segment is equal, the first two differ in at most one bit, and so on. A chain of two with one difference at most
has an equal half in its second segment. So candidates share a whole segment and half of the next; the longer
chains are then tested, and last the whole distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.llm.batches import text_slices, texts_of
from weekscope.llm.components import connected_components
from weekscope.storage import materialize

BITS = 64
SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in more than half of their hashes.

    A-Z count as lower case. A text of fewer than ``shingle`` words is one shingle; without words it is zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(run, SEED) for run in map(b" ".join, runs)], "<u8")
    counts = np.zeros(BITS, np.int64)
    for part in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer. A null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bits = np.array([fingerprint(t, shingle) for t in texts_of(part)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(bits)], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _mask(begin: int, end: int) -> int:
    return ((1 << end) - 1) ^ ((1 << begin) - 1)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return list(zip(edges, edges[1:]))


def _distance(mask: int = (1 << BITS) - 1) -> Column:
    return F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(_signed(mask))))


def _links(bits: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Candidates that share a key are compared pair by pair, unless over ``crowd`` share it. Those are linked
    through the values next to them instead: fingerprints within reach of a common value need no comparison, and
    only a fixed number lies around any value.
    """
    segments = _segments(max_bits)
    keys = []
    for i, (begin, end) in enumerate(segments):
        next_begin, next_end = segments[(i + 1) % len(segments)]
        middle = (next_begin + next_end) // 2
        for half in ((next_begin, middle), (middle, next_end)):
            shared = F.col("bits").bitwiseAND(F.lit(_signed(_mask(begin, end) | _mask(*half))))
            keys.append(F.struct(F.lit(len(keys)).alias("key"), shared.alias("shared")))
    keyed = materialize(bits.select("bits", F.explode(F.array(*keys)).alias("k")).select("bits", "k.*"))
    sizes = materialize(keyed.groupBy("key", "shared").agg(F.count("*").alias("size")).where("size > 1"))

    few = keyed.join(sizes.where(F.col("size") <= crowd), ["key", "shared"])
    pairs = few.select("key", "shared", F.col("bits").alias("a")).join(few.select("key", "shared", F.col("bits").alias("b")), ["key", "shared"]).where("a < b")
    chains = F.lit(False)
    for i in range(len(segments)):
        within, mask = F.lit(True), 0
        for length in range(1, len(segments) + 1):
            mask |= _mask(*segments[(i + length - 1) % len(segments)])
            within &= _distance(mask) <= length * max_bits // len(segments)
        chains |= (F.col("key").isin(2 * i, 2 * i + 1)) & within
    close = pairs.where(chains).where(_distance() <= max_bits).select("a", "b")

    near, far = max_bits // 2, (max_bits + 1) // 2
    flips = [(sum(1 << bit for bit in chosen), count <= near) for count in range(far + 1) for chosen in combinations(range(BITS), count)]
    around = F.array(*(F.struct(F.lit(_signed(flip)).alias("flip"), F.lit(inner).alias("inner")) for flip, inner in flips))
    many = keyed.join(sizes.where(F.col("size") > crowd), ["key", "shared"]).select("bits").distinct()
    many = many.select("bits", F.explode(around).alias("f")).select("bits", F.col("bits").bitwiseXOR(F.col("f.flip")).alias("value"), "f.inner")
    many = many.groupBy("value").agg(F.min(F.when(F.col("inner"), F.col("bits"))).alias("a"), F.collect_set("bits").alias("around"))
    crowded = many.where("a is not null and size(around) > 1").select("a", F.explode("around").alias("b"))
    return close.union(crowded.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, crowd: int = 16) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``: the smallest id reachable over fingerprints within ``max_bits``.

    Documents with equal fingerprints count once in the search, however many there are. Documents without words
    have fingerprint zero and are linked like any other. Rows without a ``doc_id`` join their component but don't
    name it; a component without any id has none. Repeated rows give repeated results.
    """
    marked = materialize(fingerprints(docs, shingle))
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("least")))
    if max_bits:
        roots = connected_components(_links(distinct.select("bits"), max_bits, crowd))
        rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select("bits", "least", F.coalesce("root", "bits").alias("root"))
    else:
        rooted = distinct.withColumn("root", F.col("bits"))
    rooted = materialize(rooted)
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(materialize(rooted.join(names, "root").select("bits", "component_id")), "bits").select("doc_id", "bits", "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate component: the one with the smallest id.

    Rows that repeat a kept id are the same document, and one of them stays. Rows without an id all stay.
    """
    kept = near_duplicates(docs.where("doc_id is not null"), shingle, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
