"""Toxicity scores from averaged subword embeddings.

Each word is a bag of character n-grams, each n-gram a small vector. A text's
vectors are averaged and go into a linear softmax; vectors and softmax are trained
together. Misspelt or inflected words share most n-grams with those seen in
training, and so most of their vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.hashed_text import Adagrad, Counts, Grams, labelled_sample, passes, sample_counts, scored


@dataclass(frozen=True)
class ToxicityRule:
    """per_label: labelled documents of each label to learn from at most; threshold: least score to predict 1."""

    per_label: int = 2500
    grams: Grams = Grams((3, 4, 5), 16, subwords=True)
    dims: int = 4
    epochs: int = 40
    rate: float = 2.0
    threshold: float = 0.3
    seed: int = 5


@dataclass
class ToxicityModel:
    """The trained net, reduced to one weight per n-gram bucket: both of its layers are linear."""

    weights: np.ndarray
    bias: float
    grams: Grams

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.grams.means(texts, self.weights) + self.bias, -30, 30)))


def train(counts: Counts, labels: np.ndarray, share: float, rule: ToxicityRule = ToxicityRule()) -> ToxicityModel:
    """Embeddings and softmax for labels 0 and 1; `share` is that of label 1 among all labelled documents."""
    n = 1 << rule.grams.bits
    odds = np.log((share + 1e-6) / (1 - share + 1e-6))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(n), float(odds), rule.grams)
    rng = np.random.default_rng(rule.seed)
    vectors = rng.normal(0, 0.1, (n, rule.dims))
    softmax = rng.normal(0, 0.1, (rule.dims, 2))
    bias = np.zeros(2)
    steps = Adagrad(rule.rate)
    weight = 0.5 / np.bincount(labels, minlength=2)[labels]  # both labels count alike
    for rows in passes(len(labels), rule.epochs, 256, rule.seed):
        part = counts.take(rows)
        mean = part.times(vectors)
        logits = mean @ softmax + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(rows)), labels[rows]] -= 1
        p *= (weight[rows] * len(labels))[:, None] / len(rows)
        to_vectors = part.back(p @ softmax.T, n)
        steps.step("softmax", softmax, mean.T @ p)
        steps.step("bias", bias, p.sum(axis=0))
        steps.step("vectors", vectors, to_vectors, floor=1e-6)  # what many texts share counts first
    weights = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0] + odds), rule.grams)


def toxicity(docs: DataFrame, labels: DataFrame, rule: ToxicityRule = ToxicityRule()) -> DataFrame:
    """One row per document: doc_id, score (0 to 1) and predicted (0 or 1).

    `labels` has doc_id and toxic; only a bounded sample of it is learnt from, and
    rows with a NULL are left out. A missing text counts as empty and gets the
    score of a text without words. Equal texts get equal scores. Without labels of
    both kinds, all scores are the share of label 1. Other columns are ignored.
    """
    known = labels.select("doc_id", "toxic").dropna()
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    counts, found = sample_counts(docs, labelled_sample(known, "toxic", rule.per_label), rule.grams)
    model = train(counts, found, share, rule)

    def score(texts):
        p = model.scores(texts)
        return {"score": p, "predicted": (p >= rule.threshold).astype(np.int32)}

    return scored(docs, score, "score double, predicted int")
