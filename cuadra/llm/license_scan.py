"""License notices in documents: exact phrases, and passages that hold most of a license template.

The second part is an exact set-similarity join between passages and templates.
Passages are all lines, and all runs of about a template's length, which also find
notices that are wrapped over several lines. All
template words are counted over the whole corpus and ordered from rare to
frequent. Words that tell licenses apart must be there, or mustn't. A passage that holds enough of a template must contain one of the
template's rarest words (prefix filter), have enough template words at all
(length filter) and, for lines, still be able to reach the threshold from the place
where the two first meet (position filter); what remains is counted exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.tables import whole_text
from cuadra.llm.words import PUNCTUATION, Words, chunks, encoded, words

# Phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Template:
    """A license's label, the words without which a passage can't mean it, and those with which it means another."""

    label: str
    needs: str
    never: str = ""


# Notices as they stand in files and on pages, and the license each belongs to.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": Template("apache-2", "apache 2"),
    "Released under the MIT License": Template("mit", "mit"),
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": Template("mit", "hereby granted"),
    "Licensed under CC BY 4.0": Template("cc-by", "cc by", "nc nd sa"),
    "Licensed under CC BY-SA 4.0": Template("cc-by-sa", "cc by sa", "nc"),
    "Licensed under CC BY-NC 4.0": Template("cc-by-nc", "cc by nc"),
    "Creative Commons Attribution NonCommercial 4.0 International License": Template("cc-by-nc", "commons noncommercial"),
    "Released under the GPL License": Template("gpl", "gpl"),
    "This work is licensed under the GNU General Public License, version 3": Template("gpl", "general public", "lesser affero"),
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License":
        Template("gpl", "general public", "lesser affero"),
    "Licensed under the Mozilla Public License, Version 2.0": Template("mpl-2", "mozilla public"),
    "Redistribution and use in source and binary forms, with or without modification, are permitted": Template("bsd", "redistribution binary"),
}


@dataclass(frozen=True)
class Notices:
    """phrases: text to label; templates: text to what it means; containment: least share of a template's words within a passage."""

    phrases: Mapping[str, str]
    templates: Mapping[str, Template]
    containment: float = 0.8


NOTICES = Notices(PHRASES, TEMPLATES)


def _hashes(texts) -> list[np.ndarray]:
    w = words(encoded(list(texts)), PUNCTUATION)
    return [w.hashes[a:b] for a, b in zip(w.bounds[:-1], w.bounds[1:])]


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of `vocabulary` (sorted hashes) stands in the whole corpus."""

    def count(batches):
        for batch in batches:
            raw = encoded(batch["text"])
            total = np.zeros(len(vocabulary), dtype=np.int64)
            for first, last in chunks(raw):
                place, known = _known(words(raw[first:last], PUNCTUATION).hashes, vocabulary)
                total += np.bincount(place[known], minlength=len(vocabulary))
            yield pd.DataFrame({"word": np.arange(len(vocabulary)), "n": total})

    rows = (docs.select(whole_text().alias("text")).mapInPandas(count, "word int, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(len(vocabulary), dtype=np.int64)
    out[rows["word"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return out


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return place, vocabulary[place] == hashes


class TemplateJoin:
    """Templates as sets of word ranks, rare words first."""

    def __init__(self, templates: list[np.ndarray], needs: list[np.ndarray], never: list[np.ndarray], vocabulary: np.ndarray,
                 counts: np.ndarray, containment: float):
        self.vocabulary = vocabulary
        self.rank = np.empty(len(vocabulary), dtype=np.int64)
        self.rank[np.lexsort((vocabulary, counts))] = np.arange(len(vocabulary))
        self.sets = [np.unique(self.rank[np.searchsorted(vocabulary, t)]) for t in templates]
        self.needs, self.never = ([self.rank[np.searchsorted(vocabulary, t)] for t in side] for side in (needs, never))
        self.needed = [max(1, int(np.ceil(containment * len(s) - 1e-9))) for s in self.sets]
        # A run may hold as many other words as the template may lack.
        self.runs = [int(np.ceil(len(t) / containment - 1e-9)) for t in templates]

    def matches(self, w: Words) -> list[tuple[int, int, float]]:
        """Text, template and containment of every line and every run that holds enough of a template."""
        place, known = _known(w.hashes, self.vocabulary)
        at = np.flatnonzero(known)
        return self._lines(w, place, at) + self._runs(w, self.rank[place[at]], at)

    def _runs(self, w: Words, ranks: np.ndarray, at: np.ndarray) -> list[tuple[int, int, float]]:
        found = []
        for k, (tokens, needed, length) in enumerate(zip(self.sets, self.needed, self.runs)):
            own = np.isin(ranks, tokens)
            starts, held = at[own], ranks[own]
            text = np.searchsorted(w.bounds, starts, side="right") - 1
            ends = np.minimum(starts + length, w.bounds[text + 1])
            last = np.searchsorted(starts, ends)
            rare = np.concatenate([[0], np.cumsum(np.isin(held, tokens[:len(tokens) - needed + 1]))])
            maybe = np.flatnonzero((last - np.arange(len(starts)) >= needed) & (rare[last] > rare[:-1]))
            common = np.zeros(len(maybe), dtype=np.int64)
            for token in tokens if len(maybe) else ():
                places = starts[held == token]
                common += np.searchsorted(places, ends[maybe]) > np.searchsorted(places, starts[maybe])
            enough = common >= needed
            for token in (*self.needs[k], *self.never[k]) if enough.any() else ():
                places = at[ranks == token]
                stands = np.searchsorted(places, ends[maybe]) > np.searchsorted(places, starts[maybe])
                enough &= stands == (token in self.needs[k])
            found += [(t, k, c / len(tokens)) for t, c in set(zip(text[maybe[enough]].tolist(), common[enough].tolist()))]
        return found

    def _lines(self, w: Words, place: np.ndarray, at: np.ndarray) -> list[tuple[int, int, float]]:
        line = np.searchsorted(np.flatnonzero(w.buffer == 10), w.starts[at])
        text = np.searchsorted(w.bounds, at, side="right") - 1
        # A line is told apart by its text and number; its template words are distinct and in order.
        rows = np.unique(np.stack([text, line, self.rank[place[at]]], axis=1), axis=0)
        if not len(rows):
            return []
        new = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        sizes = np.diff(np.append(starts, len(rows)))
        line_of = np.repeat(np.arange(len(starts)), sizes)
        found = []
        for k, (tokens, needed) in enumerate(zip(self.sets, self.needed)):
            prefix = np.isin(rows[:, 2], tokens[:len(tokens) - needed + 1])
            lines, first = np.unique(line_of[prefix], return_index=True)
            meets = np.flatnonzero(prefix)[first]
            after_here = sizes[lines] - (meets - starts[lines])
            after_there = len(tokens) - np.searchsorted(tokens, rows[meets, 2])
            for i in lines[(sizes[lines] >= needed) & (np.minimum(after_here, after_there) >= needed)].tolist():
                own = rows[starts[i]:starts[i] + sizes[i], 2]
                common = np.isin(own, tokens, assume_unique=True).sum()
                if common >= needed and np.isin(self.needs[k], own).all() and not np.isin(self.never[k], own).any():
                    found.append((int(rows[starts[i], 0]), k, float(common / len(tokens))))
        return found


def phrase_starts(w: Words, phrase: np.ndarray) -> np.ndarray:
    """Places where the words of `phrase` stand in a row within one text."""
    n = len(w.hashes) - len(phrase) + 1
    if n <= 0 or not len(phrase):
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(w.hashes[:n] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[w.hashes[at + k] == phrase[k]]
    text = np.searchsorted(w.bounds, at, side="right")
    return at[at + len(phrase) <= w.bounds[text]]


def license_scan(docs: DataFrame, notices: Notices = NOTICES) -> DataFrame:
    """One row per document with the licenses that it names.

    n_words; n_base, first_word and last_word (number, smallest and largest start
    of phrases, words from 0; NULL without any); base_labels (of phrases) and
    labels (of phrases and templates), sorted and joined by commas; score, the
    highest containment of a template, 1 where a phrase stands. A missing text
    counts as empty; repeated rows give repeated results; other columns are ignored.
    """
    phrases, templates, meant = _hashes(notices.phrases), _hashes(notices.templates), list(notices.templates.values())
    phrase_labels, template_labels = list(notices.phrases.values()), [t.label for t in meant]
    telling = [_hashes(t.needs for t in meant), _hashes(t.never for t in meant)]
    vocabulary = np.unique(np.concatenate([*templates, *telling[0], *telling[1]])) if templates else np.zeros(0, dtype=np.uint64)
    join = TemplateJoin(templates, *telling, vocabulary, word_counts(docs, vocabulary), notices.containment) if len(vocabulary) else None

    def scan(batches):
        for batch in batches:
            raw = encoded(batch["text"])
            for first, last in chunks(raw):
                w = words(raw[first:last], PUNCTUATION)
                n = last - first
                starts: list[list[int]] = [[] for _ in range(n)]
                base: list[set[str]] = [set() for _ in range(n)]
                for phrase, label in zip(phrases, phrase_labels):
                    at = phrase_starts(w, phrase)
                    for text, place in zip((np.searchsorted(w.bounds, at, side="right") - 1).tolist(), at.tolist()):
                        starts[text].append(place - int(w.bounds[text]))
                        base[text].add(label)
                labels, score = [set(b) for b in base], [1.0 if b else 0.0 for b in base]
                for text, k, held in join.matches(w) if join else []:
                    labels[text].add(template_labels[k])
                    score[text] = max(score[text], held)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[first:last].astype("Int64").array, "n_words": w.counts,
                    "n_base": [len(s) for s in starts],
                    "first_word": pd.array([min(s) if s else None for s in starts], dtype="Int64"),
                    "last_word": pd.array([max(s) if s else None for s in starts], dtype="Int64"),
                    "base_labels": [",".join(sorted(b)) for b in base], "labels": [",".join(sorted(b)) for b in labels],
                    "score": score})

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInPandas(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
