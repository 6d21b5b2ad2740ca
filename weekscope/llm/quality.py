"""Expected quality grades of documents by ordinal regression on hashed text.

One weight vector serves all grades: a document's weighted features give a position on a scale, and ordered
thresholds on that scale separate the grades (a cumulative-link model). So P(grade >= k) falls with k for every
document, and graded ratings need no more data than a yes-or-no label.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.llm.labelled import labelled_sample

BUCKETS = 1 << 16
_REPEATED = BUCKETS  # the word before is the same
_SHAPES = BUCKETS + 1
SIZE = _SHAPES + BUCKETS
_RUNS = ((re.compile(r"[^\W\d_a-z]*[A-ZÀ-ÖØ-Þ][^\W\d_a-z]*"), "A"), (re.compile(r"[^\W\d_A]+"), "a"), (re.compile(r"\d+"), "0"), (re.compile(r"([^\w])\1+"), r"\1\1"))


class _WordFeatures(dict):
    """Maps a word to its bucket and that of its shape: runs of capitals, small letters and digits become one sign."""

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, sign in _RUNS:
            shape = pattern.sub(sign, shape)
        code = zlib.crc32(word.lower().encode()) % BUCKETS * BUCKETS + zlib.crc32(shape.encode()) % BUCKETS
        if len(word) <= 40:
            if len(self) >= 500_000:
                self.clear()
            self[word] = code
        return code


_features = _WordFeatures()


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a text and the square roots of their shares of its words; none for an empty text."""
    words = text.split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    codes = np.fromiter(map(_features.__getitem__, words), np.int64, len(words))
    repeated = int((codes[1:] == codes[:-1]).sum())
    found, counts = np.unique(np.concatenate([codes // BUCKETS, _SHAPES + codes % BUCKETS, np.full(repeated, _REPEATED)]), return_counts=True)
    return found, np.sqrt(counts / len(words))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class OrdinalModel:
    """Feature weights and rising thresholds; thresholds[k - 1] separates grades below k from the rest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, text: str) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        found, values = text_features(text)
        return _sigmoid(float(self.weights[found] @ values) - self.thresholds)


def fit_ordinal(texts: list[str], grades: np.ndarray, top_grade: int, steps: int = 200, rate: float = 0.05, decay: float = 1e-4) -> OrdinalModel:
    """Fits weights and thresholds by likelihood. Without texts, every grade at least 1 has probability 1."""
    if not len(texts):
        return OrdinalModel(np.zeros(SIZE), np.full(top_grade, -500.0))
    rows = [text_features(t) for t in texts]
    lengths = np.array([len(f) for f, _ in rows])
    found, values = np.concatenate([f for f, _ in rows]), np.concatenate([v for _, v in rows])
    row = np.repeat(np.arange(len(rows)), lengths)
    # Each grade's share sets the first thresholds; the gaps between them stay positive as exponents.
    above = np.clip([(grades >= k).mean() for k in range(1, top_grade + 1)], 0.01, 0.99)
    start = np.maximum.accumulate(np.log(1 / above - 1) + 1e-3 * np.arange(top_grade))
    free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    weights = np.zeros(SIZE)
    moments = [np.zeros(SIZE + top_grade), np.zeros(SIZE + top_grade)]
    for step in range(1, steps + 1):
        thresholds = np.cumsum(np.concatenate([free[:1], np.exp(free[1:])]))
        position = np.bincount(row, weights[found] * values, len(rows))
        tails = np.column_stack([np.ones(len(rows)), _sigmoid(position[:, None] - thresholds), np.zeros(len(rows))])
        slopes = tails * (1 - tails)
        pick = np.arange(len(rows))
        chance = np.maximum(tails[pick, grades] - tails[pick, grades + 1], 1e-12)
        low, high = slopes[pick, grades] / chance, slopes[pick, grades + 1] / chance
        by_weight = np.bincount(found, (low - high)[row] * values, SIZE) / len(rows) - decay * weights
        by_threshold = np.array([(high[grades == k - 1].sum() - low[grades == k].sum()) / len(rows) for k in range(1, top_grade + 1)])
        by_free = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(free[1:])])
        gradient = np.concatenate([by_weight, by_free])
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient**2]
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, free = weights + move[:SIZE], free + move[SIZE:]
    return OrdinalModel(weights, np.cumsum(np.concatenate([free[:1], np.exp(free[1:])])))


def fit_quality(docs: DataFrame, ratings: DataFrame, top_grade: int, per_grade: int = 3_000) -> OrdinalModel:
    """Fits the model on at most ``per_grade`` rated documents of each grade.

    ``ratings`` has ``doc_id`` and ``label``, a grade from 0 to ``top_grade``.
    """
    texts, grades = labelled_sample(docs, ratings, list(range(top_grade + 1)), per_grade)
    return fit_ordinal(texts, grades, top_grade)


def graded(text: Column, model: OrdinalModel, min_grade: int = 1) -> Column:
    """A struct of a text's ``expected_grade`` and ``tail_probability``, that of ``min_grade`` or better.

    A null text counts as empty. A text without words has no features, so the thresholds alone decide.
    """

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        tails = np.array([model.at_least(t or "") for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail_probability": tails[:, min_grade - 1]})

    return grade(text)
