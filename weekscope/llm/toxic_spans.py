"""Toxic words in documents, tagged by a linear-chain conditional random field.

Every word is in one of two states, clean or toxic. Hashed features of the word (itself and its beginnings) speak for
a state, and transitions tie neighbours together. The model is fitted to labelled words and gives each word's
probability of being toxic by the forward-backward method. Those probabilities make a document's score and the
offsets of what offends.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekscope.llm.labelled import labelled_sample

BUCKETS = 1 << 21
_PREFIXES = (3, 4, 5, 6, 7)
_WORD = re.compile(r"\S+")
_TRIM = ".,;:!?|%&*$#\"'()[]{}<>-_~`"


def word_features(word: str) -> list[int]:
    """Buckets of a word, of its beginnings and of any word; case and punctuation around it don't count."""
    word = word.lower().strip(_TRIM)
    parts = ["", f"={word}", *(word[:n] for n in _PREFIXES if len(word) >= n)]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


def _log_ratio(to_one: tuple[float, float], to_zero: tuple[float, float], lead: np.ndarray) -> np.ndarray:
    """log((a + b e^lead) / (c + d e^lead)) for the exponents a, b of ``to_one`` and c, d of ``to_zero``."""
    return np.logaddexp(to_one[0], to_one[1] + lead) - np.logaddexp(to_zero[0], to_zero[1] + lead)


def chain_leads(emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of the toxic state, for sequences in columns, longest first.

    ``transitions[i, j]`` is the weight of state j after state i. Their sum is a word's log odds.
    """
    forward, backward = emissions.copy(), np.zeros_like(emissions)
    going = np.searchsorted(-lengths, -np.arange(1, len(emissions) + 1), side="right")  # sequences that reach each step
    t = transitions
    for i in range(1, len(emissions)):
        n = going[i]
        forward[i, :n] += _log_ratio((t[0, 1], t[1, 1]), (t[0, 0], t[1, 0]), forward[i - 1, :n])
    for i in range(len(emissions) - 1, 0, -1):
        n = going[i]
        backward[i - 1, :n] = _log_ratio((t[1, 0], t[1, 1]), (t[0, 0], t[0, 1]), emissions[i, :n] + backward[i, :n])
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


@dataclass
class SpanModel:
    """Weights of features and transitions, and how word probabilities make a document's score."""

    weights: np.ndarray
    transitions: np.ndarray
    scale: np.ndarray
    known: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    def _emission(self, word: str) -> float:
        value = self.known.get(word)
        if value is None:
            value = float(self.weights[word_features(word)].sum())
            if len(word) <= 40:
                if len(self.known) >= 500_000:
                    self.known.clear()
                self.known[word] = value
        return value

    def word_probabilities(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Each word's probability of being toxic."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        out = [np.zeros(0)] * len(texts)
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        begin = 0
        while begin < len(order):  # sequences side by side, at most half of a block's cells unused
            width = int((lengths[order[begin:]] * 2 >= lengths[order[begin]]).sum())
            width = min(width, max(1, (1 << 20) // int(lengths[order[begin]])))
            block = order[begin : begin + width]
            emissions = np.zeros((lengths[block[0]], width))
            for column, i in enumerate(block):
                emissions[: lengths[i], column] = np.fromiter(map(self._emission, texts[i]), float, lengths[i])
            forward, backward = chain_leads(emissions, lengths[block], self.transitions)
            chances = _sigmoid(forward + backward)
            for column, i in enumerate(block):
                out[i] = chances[: lengths[i], column]
            begin += width
        return out

    def document_score(self, chances: np.ndarray) -> float:
        """The probability that a document is toxic, from the expected number and the highest chance of toxic words."""
        return float(_sigmoid(np.dot(self.scale, _summary(chances))))


def _summary(chances: np.ndarray) -> np.ndarray:
    return np.array([1.0, np.log1p(chances[chances > 0.05].sum()), chances.max()]) if len(chances) else np.array([1.0, 0.0, 0.0])


def distinct_documents(texts: list[list[str]]) -> np.ndarray:
    """Numbers of the documents without near copies of earlier ones, told by the least hashes of their words."""
    least = np.zeros((len(texts), 4), np.uint64)
    for i, words in enumerate(texts):
        hashes = np.array([zlib.crc32(w.encode()) for w in set(words)] or [0], np.uint64)
        least[i] = [(hashes * np.uint64(odd) % np.uint64(4_294_967_291)).min() for odd in (1, 2_654_435_761, 2_246_822_519, 3_266_489_917)]
    kept = np.arange(len(texts))
    for pair in combinations(range(4), 2):
        kept = kept[np.sort(np.unique(least[kept][:, pair], axis=0, return_index=True)[1])]
    return kept


def label_words(texts: list[list[str]], toxic: np.ndarray) -> list[np.ndarray]:
    """Labels the words of toxic documents that clean documents lack.

    A feature marks toxic words if it is in so many toxic documents, and so few clean ones, that chance can't explain
    it even among all features seen. Words of clean documents are clean. Near copies should have been left out, as
    they share rare words that mean nothing.
    """
    known = {word: word_features(word)[1:] for words in texts for word in words}
    counts = np.zeros((2, BUCKETS))
    for words, label in zip(texts, toxic):
        counts[label, list({f for word in set(words) for f in known[word]})] += 1
    total = np.maximum(counts.sum(axis=0), 1)
    rate, share = counts[1] / total, toxic.mean()
    evidence = counts[1] * np.log(np.maximum(rate, 1e-9) / share) + counts[0] * np.log(np.maximum(1 - rate, 1e-9) / (1 - share))
    marks = set(np.flatnonzero((rate > 0.9) & (evidence > np.log((total > 1).sum() + 1)) & (counts[1] > 2 + 0.01 * toxic.sum())).tolist())
    toxic_words = {word for word, features in known.items() if not marks.isdisjoint(features)}
    return [np.array([label and word in toxic_words for word in words], bool) for words, label in zip(texts, toxic)]


def fit_spans(texts: list[str], toxic: np.ndarray, steps: int = 40, length: int = 32, most: int = 5_000, rate: float = 0.3) -> SpanModel:
    """Fits the field to words labelled from ``toxic`` documents (1) and clean ones (0).

    Texts are cut into stretches of ``length`` words; at most ``most`` of them with, and as many without toxic words,
    are fitted. Without documents of both kinds every score is near zero.
    """
    model = SpanModel(np.zeros(BUCKETS), np.zeros((2, 2)), np.array([-10.0, 0.0, 0.0]))
    words = [t.split() for t in texts]
    kept = distinct_documents(words)
    words, toxic = [words[i] for i in kept], toxic[kept]
    if len(set(toxic.tolist())) < 2:
        return model
    labels = label_words(words, toxic)
    stretches = [(w[i : i + length], m[i : i + length]) for w, m in zip(words, labels) for i in range(0, len(w), length)]
    spread = np.random.default_rng(0).permutation(len(stretches))
    kinds = [[i for i in spread if stretches[i][1].any() == kind][:most] for kind in (True, False)]
    chosen = sorted(kinds[0] + kinds[1], key=lambda i: -len(stretches[i][0]))
    sizes = np.array([len(stretches[i][0]) for i in chosen])

    number: dict[str, int] = {}
    tokens, truth = np.zeros((length, len(chosen)), np.int64), np.zeros((length, len(chosen)))
    for column, i in enumerate(chosen):
        tokens[: sizes[column], column] = [number.setdefault(w, len(number)) for w in stretches[i][0]]
        truth[: sizes[column], column] = stretches[i][1]
    inside = np.arange(length)[:, None] < sizes
    features = [word_features(w) for w in number]
    word_of = np.repeat(np.arange(len(features)), [len(f) for f in features])
    feature = np.concatenate(features).astype(np.int64)

    squares, transition_squares = np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)
    before, after, linked = truth[:-1], truth[1:], inside[1:]
    for _ in range(steps):
        emissions = np.bincount(word_of, model.weights[feature], len(number))[tokens]
        forward, backward = chain_leads(emissions, sizes, model.transitions)
        error = np.where(inside, truth - _sigmoid(forward + backward), 0.0)
        by_word = np.bincount(tokens.ravel(), error.ravel(), len(number))
        gradient = np.bincount(feature, by_word[word_of], BUCKETS) - 0.01 * model.weights
        squares += gradient**2
        model.weights += rate * gradient / np.sqrt(squares)

        ahead = emissions[1:] + backward[1:]
        joint = np.stack([model.transitions[i, j] + i * forward[:-1] + j * ahead for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(axis=0))
        joint /= joint.sum(axis=0)
        seen = [((before == i) & (after == j) & linked).sum() for i in (0, 1) for j in (0, 1)]
        pull = (np.array(seen) - (joint * linked).sum(axis=(1, 2))).reshape(2, 2) - 0.01 * model.transitions
        transition_squares += pull**2
        model.transitions = model.transitions + rate * pull / np.sqrt(transition_squares)

    model.weights = model.weights.astype(np.float32)
    summaries = np.array([_summary(c) for c in model.word_probabilities(words)])
    for _ in range(30):  # Newton steps of a logistic regression
        chance = _sigmoid(summaries @ model.scale)
        curve = (summaries * (chance * (1 - chance))[:, None]).T @ summaries + 0.1 * np.eye(3)
        model.scale = model.scale + np.clip(np.linalg.solve(curve, summaries.T @ (toxic - chance) - 0.1 * model.scale), -2, 2)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1_500) -> SpanModel:
    """Fits the model on at most ``per_class`` toxic and as many clean documents.

    ``labels`` has ``doc_id`` and ``label``, 1 for toxic. Nothing but the texts is an input.
    """
    texts, toxic = labelled_sample(docs, labels, [0, 1], per_class)
    return fit_spans(texts, toxic)


def toxicity(text: Column, model: SpanModel, min_chance: float = 0.5) -> Column:
    """A struct of a text's ``score`` from 0 to 1 and its toxic ``spans``, as character offsets.

    A span covers neighbouring words whose chance of being toxic is at least ``min_chance``. A null text counts as
    empty; a text without words has no spans and the score of one without toxic words.
    """

    @F.pandas_udf("score double, spans array<struct<begin: int, end: int>>")
    def score(texts: pd.Series) -> pd.DataFrame:
        scores, spans = [], []
        for begin in range(0, len(texts), 1_000):
            part = [t or "" for t in texts.iloc[begin : begin + 1_000]]
            for text, chances in zip(part, model.word_probabilities([t.split() for t in part])):
                scores.append(model.document_score(chances))
                spans.append(_spans(text, chances >= min_chance))
        return pd.DataFrame({"score": scores, "spans": spans})

    return score(text)


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    if not toxic.any():
        return []
    edges = np.flatnonzero(np.diff(toxic, prepend=False, append=False))
    words = [m.span() for m in _WORD.finditer(text)]
    return [{"begin": words[a][0], "end": words[b - 1][1]} for a, b in zip(edges[0::2], edges[1::2])]
