"""Document fingerprints from improbable byte windows, kept in chained Bloom filters.

Every window of a text, of 64 and of 8 bytes, has an entropy. Windows whose entropy is
rare in the corpus say most about a text; of each stretch of neighbouring windows the
rarest wins, and windows that win often become features. Long windows hardly occur in
unrelated texts, short ones are still found where little of a text is left unchanged.
Features are put into a chain of small Bloom filters, each with a bounded number of
them. Two texts are as alike as the bits of their filters overlap beyond what chance gives.

Texts of all lengths are treated alike; one too short for any stretch is a feature as a
whole. Very long texts have longer chains. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm.tables import whole_text
from cuadra.llm.words import chunks, coefficients, encoded, mix

LEVELS = 1024
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 160, 5
# Texts are scanned in portions whose arrays fit a processor's cache.
PORTION_BYTES = 1 << 17


@dataclass(frozen=True)
class FeatureRule:
    """size: bytes in a window, a multiple of 8; stretch: neighbouring windows of which the rarest wins; wins: victories that make a feature."""

    size: int
    stretch: int
    wins: int


RULES = (FeatureRule(64, 64, 16), FeatureRule(8, 16, 4))


def entropy_levels(buffer: np.ndarray, size: int) -> np.ndarray:
    """Entropy of every window of `buffer`, from 0 (one byte repeated) to LEVELS - 1 (all bytes differ)."""
    n = len(buffer) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    before, after = np.zeros(len(buffer), dtype=np.uint8), np.zeros(len(buffer), dtype=np.uint8)
    for d in range(1, size):  # equal bytes among the next ones on either side
        same = (buffer[d:] == buffer[:-d]).view(np.uint8)
        before[d:] += same
        after[:-d] += same
    # The sum of c * log2(c) over the byte counts c changes by one step for each byte that leaves or enters.
    c = np.arange(size + 1, dtype=np.float64)
    term = np.round(c * np.log2(np.maximum(c, 1)) * (1 << 20)).astype(np.int64)
    step = np.diff(term)
    total = np.empty(n, dtype=np.int64)
    total[0] = term[np.bincount(buffer[:size])].sum()
    total[1:] = step[before[size:]] - step[after[:n - 1]]
    np.cumsum(total, out=total)
    return (LEVELS - 1) - total * (LEVELS - 1) // term[size]


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), dtype=np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def level_ranks(docs: DataFrame, rules: tuple[FeatureRule, ...] = RULES) -> np.ndarray:
    """Per window size, the rank of every entropy level by its count over all windows of all documents, the rarest first."""

    def count(batches):
        for batch in batches:
            raw = encoded(batch["text"])
            total = np.zeros((len(rules), LEVELS), dtype=np.int64)
            for first, last in chunks(raw, PORTION_BYTES):
                buffer, bounds = _joined(raw[first:last])
                for own, rule in zip(total, rules):
                    levels = entropy_levels(buffer, rule.size)
                    crosses = np.zeros(len(levels) + rule.size, dtype=np.int8)
                    for end in bounds[1:-1].tolist():
                        crosses[max(0, end - rule.size + 1):end] = 1
                    own += np.bincount(levels[crosses[:len(levels)] == 0], minlength=LEVELS)
            yield pd.DataFrame({"level": np.arange(total.size), "n": total.ravel()})

    rows = docs.select(whole_text().alias("text")).mapInPandas(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(rules) * LEVELS, dtype=np.int64)
    counts[rows["level"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    ranks = np.empty((len(rules), LEVELS), dtype=np.int64)
    for own, n in zip(ranks, counts.reshape(ranks.shape)):
        own[np.lexsort((np.arange(LEVELS), n))] = np.arange(LEVELS)
    ranks[:, :LEVELS // 4] += LEVELS  # monotonous windows are alike in unrelated texts and come last
    return ranks


def rare_windows(buffer: np.ndarray, bounds: np.ndarray, ranks: np.ndarray, rule: FeatureRule) -> tuple[np.ndarray, np.ndarray]:
    """Where the features of the joined texts begin, and their hashes."""
    levels = entropy_levels(buffer, rule.size)
    n = len(levels) - rule.stretch + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        starts = mix(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(buffer, 8)).view(np.uint64)[:len(levels), 0])
    # Equal ranks are told apart by a hash of the window's first bytes, then by place.
    winner = (ranks[levels] << 52) | (starts >> np.uint64(43)).astype(np.int64) << 31 | np.arange(len(levels))
    width = 1
    while width < rule.stretch:  # smallest of ever longer stretches
        move = min(width, rule.stretch - width)
        winner = np.minimum(winner[:-move], winner[move:])
        width += move
    text = np.searchsorted(bounds, np.arange(n), side="right") - 1
    whole = np.arange(n) + rule.stretch + rule.size - 1 <= bounds[text + 1]
    places = np.flatnonzero(np.bincount(winner[whole] & 0x7FFFFFFF, minlength=len(levels)) >= rule.wins)
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(buffer, rule.size)[places]).view(np.uint64)
    with np.errstate(over="ignore"):
        return places, mix((mix(windows) * coefficients(rule.size // 8, 4)).sum(axis=1, dtype=np.uint64))


def fingerprints(texts: list[bytes], ranks: np.ndarray, rules: tuple[FeatureRule, ...] = RULES) -> list[np.ndarray]:
    """Bloom filters of each text, shape (filters, bytes). A text too short for a feature is one as a whole."""
    out: list[np.ndarray] = []
    for first, last in chunks(texts, PORTION_BYTES):
        buffer, bounds = _joined(texts[first:last])
        found = [rare_windows(buffer, bounds, own, rule) for own, rule in zip(ranks, rules)]
        cuts = [np.searchsorted(places, bounds) for places, _ in found]
        for i, text in enumerate(texts[first:last]):
            own = np.concatenate([hashes[cut[i]:cut[i + 1]] for (_, hashes), cut in zip(found, cuts)])
            if not len(own):
                own = np.frombuffer(hashlib.sha1(text).digest()[:8], dtype=np.uint64)
            bits = np.zeros((-(-len(own) // FILTER_FEATURES), FILTER_BITS), dtype=np.uint8)
            for k in range(HASHES):
                bits[np.arange(len(own)) // FILTER_FEATURES, ((own >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = 1
            out.append(np.packbits(bits, axis=1))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Overlap of two chains of filters, 0 (no more than chance) to 1 (the same).

    Each filter of the shorter chain counts with its best partner in the other.
    """
    if len(a) > len(b):
        a, b = b, a
    set_a, set_b = np.bitwise_count(a).sum(axis=1, dtype=np.int64), np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    common = np.array([np.bitwise_count(one & b).sum(axis=1, dtype=np.int64) for one in a])
    chance = np.outer(set_a, set_b) / FILTER_BITS
    most = np.minimum(set_a[:, None], set_b[None, :])
    return float(np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1).mean())


def as_text(print_: np.ndarray) -> str:
    return base64.b64encode(print_.tobytes()).decode()


def edited(text: str, following: str) -> str:
    """`text` with its last third replaced by the beginning of `following`."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def with_following(docs: DataFrame) -> DataFrame:
    """Documents sorted by falling doc_id within ranges of ids, each range closed by the document after it.

    Rows (doc_id, text, closing, range): closing rows repeat the next range's first
    document; the last range is closed by the very first document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)], 100 * n)).first()[0] or []
    below = F.expr(f"array({','.join(f'{c}L' for c in sorted(set(cuts)))})") if cuts else F.array().cast("array<long>")
    ranged = texts.withColumn("range", F.coalesce(F.size(F.filter(below, lambda c: c < F.col("doc_id"))), F.lit(0)))
    ranged = ranged.withColumn("range", F.when(F.col("doc_id").isNull(), 0).otherwise(F.col("range")))
    heads = ranged.groupBy("range").agg(F.max(F.struct("doc_id", "text")).alias("head"))  # one row per range
    order = Window.orderBy(F.desc("range"))
    first = F.first("head").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    closing = heads.select("range", F.coalesce(F.lead("head").over(order), first).alias("head"))
    return (ranged.select("doc_id", "text", F.lit(False).alias("closing"), "range")
            .union(closing.select("head.doc_id", "head.text", F.lit(True), "range"))
            .repartition("range").sortWithinPartitions("range", "closing", F.desc_nulls_last("doc_id"), F.desc("text")))


def fingerprint_edits(docs: DataFrame, rules: tuple[FeatureRule, ...] = RULES) -> DataFrame:
    """One row per document: its fingerprint, that of an edited copy, and how alike they are.

    The edited copy ends with the beginning of the next document by falling
    doc_id; after the last comes the first. near_edited compares with the copy,
    near_next with the next document. A missing text counts as empty; rows without
    a doc_id come last; equal ids are ordered by their texts. Other columns are
    ignored.
    """
    ranks = level_ranks(docs, rules)

    def compare(batches):
        waiting = None
        for batch in batches:
            rows = list(zip(batch["doc_id"].astype("Int64"), batch["text"], batch["closing"]))
            if waiting is not None:
                rows.insert(0, waiting)
            waiting = rows[-1] if rows else None
            for first in range(0, len(rows) - 1, 500):
                yield report(rows[first:first + 501])

    def report(rows):
        texts = [text for _, text, _ in rows]
        own = fingerprints(encoded(texts), ranks, rules)
        at = [i for i in range(len(rows) - 1) if not rows[i][2]]
        changed = encoded([edited(texts[i], texts[i + 1]) for i in at])
        changed_prints = fingerprints(changed, ranks, rules)
        return pd.DataFrame({
            "doc_id": pd.array([rows[i][0] for i in at], dtype="Int64"), "n_chars": [len(texts[i]) for i in at],
            "edited_sha256": [hashlib.sha256(t).hexdigest() for t in changed],
            "fingerprint": [as_text(own[i]) for i in at], "edited_fingerprint": [as_text(p) for p in changed_prints],
            "near_edited": [likeness(own[i], p) for i, p in zip(at, changed_prints)],
            "near_next": [likeness(own[i], own[i + 1]) for i in at]})

    return with_following(docs).select("doc_id", "text", "closing").mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")
