"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration.

Insults are learned from labelled documents as word beginnings, so unseen
endings of a known stem count too. The features say how densely a text uses
them, how near they stand to words for "you", and how much of the text is
capitals, exclamation marks or letters disguised by digits and signs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.labels import held_out, labelled_sample

#: Words for "you" and "your" in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos usted ustedes ti tus vosotros".split())
STEM_LENGTHS = range(3, 9)
NEAR = 4  # words between an insult and a word for "you"
CACHED_WORDS = 300_000

_WORD = re.compile(r"\w+")
_DISGUISED = re.compile(r"[A-Za-z][@$*0-9]+[A-Za-z]")
_CAPITALS = re.compile(r"[A-Z]{2,}")


def _stems(word: str) -> Iterator[str]:
    return (word[:n] for n in STEM_LENGTHS if len(word) >= n)


def _stems_of(text: str) -> set[str]:
    return {stem for word in set(_WORD.findall(text.lower())) for stem in _stems(word)}


def learn_lexicon(texts: list[str], y: np.ndarray) -> dict[str, float]:
    """Word beginnings that mark toxic documents, with their log odds.

    A beginning counts if its share of toxic documents could not arise by
    chance among all beginnings seen.
    """
    seen, clean = Counter[str](), Counter[str]()
    for text, toxic in zip(texts, y, strict=True):
        if toxic:
            seen.update(_stems_of(text))
    share, n_toxic, n_clean = min(max(y.mean(), 1e-6), 1 - 1e-6) if len(y) else 0.5, y.sum(), (1 - y).sum()
    limit, lexicon = np.log(len(seen) + 1) + 1, {}
    seen = {stem: t for stem, t in seen.items() if -t * np.log(share) > limit}  # others are too rare to tell
    for text, toxic in zip(texts, y, strict=True):
        if not toxic:
            clean.update(_stems_of(text) & seen.keys())
    for stem, t in seen.items():
        c = clean[stem]
        p = t / (t + c)
        evidence = t * np.log(p / share) + (c * np.log((1 - p) / (1 - share)) if c else 0)
        odds = np.log((t + 0.1) / (n_toxic + 1)) - np.log((c + 0.1) / (n_clean + 1))
        if p > share and evidence > limit and odds > 2:
            lexicon[stem] = float(odds)
    return lexicon


class Features:
    """Turns a text into its dense features."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon, self.weight = lexicon, {}

    def _weights(self, words: list[str]) -> list[float]:
        known = self.weight
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in set(words) - known.keys() if len(known) < len(words) else [w for w in set(words) if w not in known]:
            known[word] = max((self.lexicon.get(stem, 0.0) for stem in _stems(word)), default=0.0)
        return [known[word] for word in words]

    def of(self, text: str) -> list[float]:
        words = _WORD.findall(text.lower())
        weights = np.array(self._weights(words))
        hits = np.flatnonzero(weights > 0)
        near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits.tolist())
        n, size = max(1, len(words)), max(1, len(text))
        return [float(weights.max(initial=0)), float(weights.sum()), float(weights.sum()) / n, len(hits), len(hits) / n, near, near / n,
                sum(map(len, _CAPITALS.findall(text))) / size, text.count("!") / size, len(_DISGUISED.findall(text)) / n]


class BoostedTrees:
    """Gradient-boosted trees of fixed depth for logistic loss, split at quantiles."""

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins

    def fit(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned, margin, self.trees = self._bin(x), np.zeros(len(x)), []
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-margin))
            gradient, curve = weight * (y - p), weight * p * (1 - p)
            node, splits = np.zeros(len(x), np.int64), []
            for level in range(self.depth):
                splits.append(self._best_splits(binned, node, 1 << level, gradient, curve))
                feature, cut = splits[-1]
                node = 2 * node + (binned[np.arange(len(x)), feature[node]] > cut[node])
            leaves = 1 << self.depth
            value = self.rate * np.bincount(node, gradient, leaves) / (np.bincount(node, curve, leaves) + 1)
            self.trees.append((splits, value))
            margin += value[node]
        return self

    def _bin(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, column, "left") for cuts, column in zip(self.cuts, x.T, strict=True)], axis=1)

    def _best_splits(self, binned: np.ndarray, node: np.ndarray, nodes: int, gradient: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, feature, cut = np.full(nodes, -1.0), np.zeros(nodes, np.int64), np.full(nodes, self.bins)
        for f in range(binned.shape[1]):
            cell = node * self.bins + binned[:, f]
            g, h = (np.bincount(cell, v, nodes * self.bins).reshape(nodes, -1).cumsum(axis=1) for v in (gradient, curve))
            gain = g**2 / (h + 1) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + 1)
            at = gain.argmax(axis=1)
            top = gain[np.arange(nodes), at]
            better = top > best
            best[better], feature[better], cut[better] = top[better], f, at[better]
        return feature, cut

    def margin(self, x: np.ndarray) -> np.ndarray:
        binned, out, rows = self._bin(x), np.zeros(len(x)), np.arange(len(x))
        for splits, value in self.trees:
            node = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                node = 2 * node + (binned[rows, feature[node]] > cut[node])
            out += value[node]
        return out


def isotonic(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing step curve that fits the labels best, by pooling adjacent violators."""
    blocks: list[list[float]] = []
    order = np.argsort(margin, kind="stable")
    for m, label, w in zip(margin[order].tolist(), y[order].tolist(), weight[order].tolist(), strict=True):
        blocks.append([m, m, label * w, w])
        while len(blocks) > 1 and (blocks[-2][2] / blocks[-2][3] >= blocks[-1][2] / blocks[-1][3] or blocks[-2][1] == blocks[-1][0]):
            _, end, total, mass = blocks.pop()
            blocks[-1] = [blocks[-1][0], end, blocks[-1][2] + total, blocks[-1][3] + mass]
    return np.array([x for b in blocks for x in b[:2]]), np.array([b[2] / b[3] for b in blocks for _ in (0, 1)])


@dataclass
class ToxicityModel:
    lexicon: dict[str, float]
    trees: BoostedTrees | None
    curve: tuple[np.ndarray, np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        if self.trees is None:
            return np.zeros(len(features))
        return np.interp(self.trees.margin(features), *self.curve)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> ToxicityModel:
    """Fit on a sample of at most ``rows_per_class`` toxic and as many clean labelled documents.

    Trees are fitted on two thirds of the sample and calibrated on the rest.
    With labels of one class only, or none, every score is 0.
    """
    texts, y, weight = labelled_sample(documents, labels, "toxic", rows_per_class)
    if len(set(y.tolist())) < 2:
        return ToxicityModel({}, None, (np.zeros(1), np.zeros(1)))
    lexicon = learn_lexicon(texts, y)
    features = Features(lexicon)
    x, third = np.array([features.of(text) for text in texts]), np.arange(len(texts)) % 3 == 0
    trees = BoostedTrees().fit(x[~third], y[~third], weight[~third])
    return ToxicityModel(lexicon, trees, isotonic(trees.margin(x[third]), y[third], weight[third]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts from 0 to 1.

    Returns the id column, ``held_out`` and ``score``. Null texts are scored as
    empty ones. Other columns are ignored, whatever their names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few hundred stems and small trees

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(shared.value.lexicon)
        for batch in batches:
            x = np.array([features.of(text.as_py() or "") for text in batch.column(2)]).reshape(batch.num_rows, -1)
            yield pa.record_batch([*batch.columns[:2], pa.array(shared.value.scores(x) if len(x) else [], pa.float64())], names=["id", "held_out", "score"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), held_out(id_column).alias("held_out"), F.col(text_column).cast("string").alias("text"))
            .mapInArrow(run, f"id {id_type}, held_out boolean, score double").withColumnRenamed("id", id_column))
