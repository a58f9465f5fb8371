"""Hashed character n-grams of whole texts, as counts for training and as looked-up weights for scoring."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.tables import whole_text
from cuadra.llm.words import PUNCTUATION, chunks, encoded

# Texts are hashed in portions whose arrays fit a processor's cache.
PORTION_BYTES = 1 << 17


@dataclass(frozen=True)
class Grams:
    """sizes: bytes in an n-gram; bits: of a bucket number; subwords: only within lower-cased words and their ends."""

    sizes: tuple[int, ...]
    bits: int
    subwords: bool = False

    def buckets(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Bucket of every n-gram, and the text it belongs to."""
        # White space at both ends lets the shortest text have an n-gram; line feeds and spaces are alike.
        buffer = np.frombuffer(b"".join(b" " + t + b" " for t in texts), dtype=np.uint8)
        text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + 2 for t in texts])
        table = np.arange(256, dtype=np.uint8)
        if self.subwords:
            table[65:91] += 32
            table[np.frombuffer(PUNCTUATION, dtype=np.uint8)] = 32
        table[9:14] = 32
        buffer = table[buffer]
        if self.subwords:
            # One space between words.
            keep = buffer != 32
            keep[1:] |= keep[:-1]
            keep[0] = True
            buffer, text = buffer[keep], text[keep]
        space = buffer == 32
        found, owner = [], []
        codes = buffer.astype(np.uint64)
        value, inner = codes, np.zeros(len(buffer), dtype=bool)
        for size in range(2, max(self.sizes) + 1):
            n = len(buffer) - size + 1
            if n <= 0:
                break
            value = (value[:n] << np.uint64(8)) | codes[size - 1:]
            # A space may open or close a subword but not part it.
            inner = inner[:n] | (space[size - 2:size - 2 + n] if size > 2 else False)
            if size in self.sizes:
                keep = text[:n] == text[size - 1:]
                if self.subwords:
                    keep &= ~inner
                hashed = (value[keep] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
                found.append((hashed >> np.uint64(64 - self.bits)).astype(np.int32))
                owner.append(text[:n][keep])
        if not found:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
        return np.concatenate(found), np.concatenate(owner)

    def means(self, texts: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Mean weight of each text's n-grams; 0 for a text without any."""
        out = np.zeros(len(texts))
        for first, last in chunks(texts, PORTION_BYTES):
            bucket, text = self.buckets(texts[first:last])
            n = np.bincount(text, minlength=last - first)
            out[first:last] = np.bincount(text, weights[bucket], minlength=last - first) / np.maximum(n, 1)
        return out


@dataclass
class Counts:
    """Share of each bucket in each text: text i has the entries bounds[i]:bounds[i + 1].

    Two bytes hold a bucket, and two its share in thousandths.
    """

    bucket: np.ndarray
    share: np.ndarray
    bounds: np.ndarray

    def take(self, texts: np.ndarray) -> Counts:
        sizes = np.diff(self.bounds)[texts]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[texts] - bounds[:-1], sizes)
        return Counts(self.bucket[at], self.share[at].astype(np.float32) / 1000, bounds)

    def times(self, table: np.ndarray) -> np.ndarray:
        """Weighted mean of the table's rows for each text."""
        rows = table[self.bucket] * self.share[:, None]
        return np.add.reduceat(rows, self.bounds[:-1], axis=0)

    def back(self, per_text: np.ndarray, n_buckets: int) -> np.ndarray:
        """The transpose of `times`: gradients of the table's rows."""
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        return np.stack([np.bincount(self.bucket, self.share * g[text], minlength=n_buckets) for g in per_text.T], axis=1)


def labelled_sample(labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """Up to `per_label` rows (doc_id, label) of each value of `label`, in an order set by a hash of doc_id."""
    rows = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).dropna()
    values = [r.label for r in rows.select("label").distinct().orderBy("label").collect()]
    parts = [rows.filter(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for v in values]
    out = rows.limit(0)
    for part in parts:
        out = out.union(part)
    return out


def sample_counts(docs: DataFrame, sample: DataFrame, grams: Grams) -> tuple[Counts, np.ndarray]:
    """N-gram shares and labels of the sampled documents, on the driver; `sample` is small by its own bound."""
    if grams.bits > 16:
        raise ValueError("up to 16 bits are supported")

    def count(batches):
        for batch in batches:
            rows = []
            for text, label in zip(encoded(batch["text"]), batch["label"]):
                bucket, n = np.unique(grams.buckets([text])[0], return_counts=True)
                if len(bucket):
                    rows.append((label, bucket.astype("<u2").tobytes(), (1000 * n / n.sum()).astype("<f2").tobytes()))
            yield pd.DataFrame(rows, columns=["label", "bucket", "share"])

    rows = (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).join(F.broadcast(sample), "doc_id")
            .select("text", "label").mapInPandas(count, "label int, bucket binary, share binary")
            .toPandas().sort_values(["label", "bucket", "share"]))
    if rows.empty:
        return Counts(np.zeros(0, np.uint16), np.zeros(0, np.float16), np.zeros(1, np.int64)), np.zeros(0, np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(b) // 2 for b in rows["bucket"]])])
    bucket = np.frombuffer(b"".join(rows.pop("bucket")), dtype="<u2")
    share = np.frombuffer(b"".join(rows.pop("share")), dtype="<f2")
    return Counts(bucket, share, bounds), rows["label"].to_numpy(dtype=np.int64)


class Adagrad:
    """Steps that shrink with the gradients seen so far, for each parameter.

    A higher `floor` damps parameters that few texts have touched.
    """

    def __init__(self, rate: float):
        self.rate, self.seen = rate, {}

    def step(self, name: str, value: np.ndarray, gradient: np.ndarray, floor: float = 1e-12) -> None:
        seen = self.seen.setdefault(name, np.full_like(value, floor))
        seen += gradient * gradient
        value -= self.rate * gradient / np.sqrt(seen)


def passes(n: int, epochs: int, size: int, seed: int) -> list[np.ndarray]:
    """Batches of row numbers for some shuffled passes over n rows."""
    rng = np.random.default_rng(seed)
    return [p[i:i + size] for p in (rng.permutation(n) for _ in range(epochs)) for i in range(0, n, size)]


def scored(docs: DataFrame, score: Callable[[list[bytes]], dict[str, np.ndarray]], schema: str) -> DataFrame:
    """doc_id and the columns that `score` gives for whole texts."""

    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array, **score(encoded(batch["text"]))})

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInPandas(run, f"doc_id long, {schema}")
