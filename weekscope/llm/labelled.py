"""Bounded samples of labelled texts to fit models on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, classes: list[int], per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``per_class`` documents for each class, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``label``. Rows without a label, and documents that appear twice with the same
    text, are not used again. The sample is the same in every run.
    """
    chosen = None
    for label in classes:
        picked = labels.where(F.col("label") == label).select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = picked if chosen is None else chosen.union(picked)
    # At most per_class rows for each class, so the ids fit any executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toArrow()
    seen = {}
    for _, text, label in sorted(zip(*(rows.column(c).to_pylist() for c in ("doc_id", "text", "label"))), key=lambda row: row[0]):
        seen.setdefault(text or "", label)
    return list(seen), np.fromiter(seen.values(), np.int64, len(seen))
