"""Quality grades by ordinal regression on hashed text.

One weight per hashed n-gram gives each text a place on a line; ordered thresholds
cut the line into grades (cumulative-link model). All thresholds share the weights,
so every graded text teaches all of them. The result is the expected grade and the
chance of reaching each grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.hashed_text import Adagrad, Counts, Grams, labelled_sample, passes, sample_counts, scored
from cuadra.llm.words import encoded


@dataclass(frozen=True)
class QualityRule:
    """per_grade: graded documents of each grade to learn from at most.

    A document is accepted if its chance of at least `accepted_grade` is `least_chance` or more.
    """

    per_grade: int = 2500
    grams: Grams = Grams((4,), 16)
    epochs: int = 30
    rate: float = 1.0
    accepted_grade: int = 1
    least_chance: float = 0.5
    seed: int = 3


@dataclass
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray
    grams: Grams

    def tails(self, texts: list[bytes]) -> np.ndarray:
        """Chance of at least grade 1, 2, ... for each text."""
        place = self.grams.means(texts, self.weights)
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - place[:, None], -30, 30)))


def train(counts: Counts, grades: np.ndarray, n_grades: int, rule: QualityRule = QualityRule()) -> QualityModel:
    """Weights and ordered thresholds for grades 0 to n_grades - 1, by likelihood."""
    n = 1 << rule.grams.bits
    weights = np.zeros((n, 1))
    first, gaps = np.zeros(1), np.zeros(n_grades - 2)  # thresholds rise by exp(gap)
    steps, slow = Adagrad(rule.rate), Adagrad(0.1)
    for rows in passes(len(grades), rule.epochs, 256, rule.seed):
        part, grade = counts.take(rows), grades[rows]
        place = part.times(weights)[:, 0]
        cuts = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(np.exp(gaps))]), [np.inf]])
        upper, lower = _logistic(cuts[grade + 1] - place), _logistic(cuts[grade] - place)
        chance = np.maximum(upper - lower, 1e-9)
        rise, fall = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        to_cuts = np.bincount(grade, -rise, n_grades)[:-1] + np.bincount(grade, fall, n_grades)[1:]
        steps.step("weights", weights, part.back(((rise - fall) / len(rows))[:, None], n))
        slow.step("first", first, np.array([to_cuts.sum() / len(rows)]))
        if len(gaps):
            slow.step("gaps", gaps, np.exp(gaps) * np.cumsum(to_cuts[::-1])[::-1][1:] / len(rows))
    return QualityModel(weights[:, 0], (first + np.concatenate([[0], np.cumsum(np.exp(gaps))])), rule.grams)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def grade_of_labels() -> Column:
    """Grades from two yes-or-no ratings: 0 for poor text, 1 for good but toxic text, 2 for good clean text."""
    return F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)


def fitted(docs: DataFrame, ratings: DataFrame, rule: QualityRule = QualityRule()) -> QualityModel | None:
    """A model of `ratings` (doc_id, grade from 0); None if fewer than two grades are rated."""
    counts, grades = sample_counts(docs, labelled_sample(ratings, "grade", rule.per_grade), rule.grams)
    if len(set(grades.tolist())) < 2:
        return None
    return train(counts, grades, max(2, int(grades.max()) + 1), rule)


def graded(docs: DataFrame, ratings: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """One row per document: doc_id, expected_grade, tails (chance of at least grade 1, 2, ...), accepted.

    A missing text counts as empty; one without n-grams stands at 0 on the line.
    Equal texts get equal results. If fewer than two grades are rated there is
    nothing to tell texts apart: all are accepted and the grades are NULL.
    Other columns are ignored.
    """
    model = fitted(docs, ratings, rule)
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("array<double>").alias("tails"), F.lit(True).alias("accepted"))

    def score(texts):
        tails = model.tails(texts)
        return {"expected_grade": tails.sum(axis=1), "tails": list(tails), "accepted": _accepted(tails, rule)}

    return scored(docs, score, "expected_grade double, tails array<double>, accepted boolean")


def _accepted(tails: np.ndarray, rule: QualityRule) -> np.ndarray:
    return tails[:, min(rule.accepted_grade, tails.shape[1]) - 1] >= rule.least_chance


def accepted_only(docs: DataFrame, ratings: DataFrame, rule: QualityRule = QualityRule()) -> DataFrame:
    """`docs` without the documents that the model rejects; all columns stay as they are."""
    model = fitted(docs, ratings, rule)
    if model is None:
        return docs
    place = docs.columns.index("text")

    def select(batches):
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(_accepted(model.tails(encoded(batch.column(place).to_pylist())), rule)))

    return docs.mapInArrow(select, docs.schema)
