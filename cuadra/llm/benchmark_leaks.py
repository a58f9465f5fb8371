"""Documents that repeat benchmark items, found by fingerprints of item-sized windows.

A window is as long as the shortest passage that is still similar enough to an item.
Every window of a document gets a 64-bit SimHash of its neighbouring words, and so do the opening,
the middle and the closing window of each item: wherever a passage was changed, one
of them is little touched. Items are indexed by the four 16-bit blocks of their
fingerprints and all codes up to two bits away. Two fingerprints up to eleven bits
apart agree in some block up to two bits, so every window within that radius is
found. Each find is then checked exactly: the shingles of the item and of the
document's passage of the same length are compared with their counts as weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.tables import kept, whole_text
from cuadra.llm.words import PUNCTUATION, Words, chunks, coefficients, encoded, mix, shingles, words

# A count of up to 127 fits beside a carry bit in a byte.
LONGEST_WINDOW = 127
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
# Texts are searched in portions whose running counts fit a processor's cache.
PORTION_BYTES = 1 << 17


@dataclass(frozen=True)
class LeakRule:
    """similarity: least weighted Jaccard similarity of passages; size: words in a shingle.

    items_at_once: benchmark items held in memory; more take further passes over the documents.
    """

    similarity: float = 0.8
    size: int = 5
    items_at_once: int = 20_000


def neighbours(hashes: np.ndarray) -> np.ndarray:
    """Hashes of each word with the next one. Frequent words would make single words alike everywhere."""
    first, second = coefficients(2, 3)
    with np.errstate(over="ignore"):
        return mix(hashes[:-1] * first + hashes[1:] * second)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Running counts of each hash bit, eight bits of a hash in the bytes of one number; shape (8, n + 1)."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    spread = np.ascontiguousarray(bits).view(np.uint64)[:, 0]
    out = np.zeros((8, len(hashes) + 1), dtype=np.uint64)
    octets = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)
    for k in range(8):
        np.cumsum(spread[octets[:, k]], out=out[k, 1:])
    return out


def window_fingerprints(counts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every run of `length` hashes: a bit is set where most of them have it set."""
    out = np.zeros(max(0, counts.shape[1] - length), dtype=np.uint64)
    octets = out.view(np.uint8).reshape(-1, 8)
    for k in range(8):
        total = counts[k, length:] - counts[k, :-length]  # byte-wise exact: no count exceeds the length
        total += np.uint64(0x0101010101010101 * (128 - (length // 2 + 1)))
        total &= np.uint64(0x8080808080808080)
        total >>= np.uint64(7)
        total *= np.uint64(0x0102040810204080)  # gathers the eight flags in the top byte
        octets[:, k] = total.view(np.uint8)[7::8]
    return out


def codes_nearby() -> np.ndarray:
    """Masks that turn a block into every code up to BLOCK_RADIUS bits away."""
    codes = np.arange(1 << BLOCK_BITS, dtype=np.uint64)
    return codes[np.bitwise_count(codes) <= BLOCK_RADIUS]


class FingerprintIndex:
    """Finds all of some fingerprints within RADIUS bits of others."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        near = codes_nearby()
        self.blocks = []
        for k in range(BLOCKS):
            own = (prints >> np.uint64(BLOCK_BITS * k)) & np.uint64((1 << BLOCK_BITS) - 1)
            codes = (own[:, None] ^ near).ravel().astype(np.uint16)
            order = np.argsort(codes, kind="stable")
            sizes = np.bincount(codes, minlength=1 << BLOCK_BITS)
            self.blocks.append((sizes, np.cumsum(sizes) - sizes, (order // len(near)).astype(np.int32)))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, print) by position, within RADIUS bits; one found by several blocks comes as often."""
        found = []
        codes = queries.astype("<u8").view("<u2").reshape(-1, BLOCKS)
        for k, (sizes, firsts, members) in enumerate(self.blocks):
            n = sizes[codes[:, k]]
            hit = np.flatnonzero(n)
            n = n[hit]
            query = np.repeat(hit, n)
            entry = np.arange(len(query)) + np.repeat(firsts[codes[hit, k]] - np.cumsum(n) + n, n)
            own = members[entry]
            close = np.bitwise_count(queries[query] ^ self.prints[own]) <= RADIUS
            found.append((query[close], own[close]))
        return np.concatenate([q for q, _ in found]), np.concatenate([p for _, p in found])


class Benchmark:
    """Fingerprints and shingles of benchmark items; those of about the same length share a window length."""

    def __init__(self, ids: list, texts: list[str], rule: LeakRule):
        self.rule, self.ids = rule, ids
        w = words(encoded(texts), PUNCTUATION)
        self.lengths = w.counts
        self.words = [w.hashes[a:b] for a, b in zip(w.bounds[:-1], w.bounds[1:])]
        hashes, item = shingles(w, rule.size)
        bounds = np.searchsorted(item, np.arange(len(texts) + 1))
        self.shingles = [Counter(hashes[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
        total = np.diff(bounds)
        shortest = self.lengths - (total - np.ceil(rule.similarity * total - 1e-9).astype(np.int64))
        self.groups = []
        waiting = [i for i in np.argsort(shortest, kind="stable").tolist() if self.lengths[i]]
        while waiting:
            window = min(int(shortest[waiting[0]]), LONGEST_WINDOW)
            members = [i for i in waiting if window == LONGEST_WINDOW or shortest[i] <= 1.25 * window]
            waiting = waiting[len(members):]
            self.groups.append((window, *self._indexed(members, window)))

    def _indexed(self, members: list[int], window: int) -> tuple[np.ndarray, np.ndarray, FingerprintIndex]:
        """Item, first word within it and fingerprint of the windows that stand for each item."""
        items, offsets, prints = [], [], []
        for i in members:
            spare = int(self.lengths[i]) - window
            # Long items have as many windows as cover them twice.
            places = np.unique(np.linspace(0, spare, max(3, 2 * int(self.lengths[i]) // window)).astype(np.int64))
            own = self._fingerprints(self.words[i], window)
            items.append(np.full(len(places), i))
            offsets.append(places)
            prints.append(own[places])
        return np.concatenate(items), np.concatenate(offsets), FingerprintIndex(np.concatenate(prints))

    @staticmethod
    def _fingerprints(hashes: np.ndarray, window: int) -> np.ndarray:
        """SimHash of every window of so many words, by their pairs of neighbours."""
        return window_fingerprints(bit_counts(neighbours(hashes)), window - 1) if window > 1 else hashes

    def candidates(self, w: Words) -> np.ndarray:
        """Distinct rows (text, item, first word) of the passages that similar windows point to."""
        counts = bit_counts(neighbours(w.hashes))
        rows = [np.zeros((0, 3), dtype=np.int64)]
        for window, items, offsets, index in self.groups:
            start, own = index.search(window_fingerprints(counts, window - 1) if window > 1 else w.hashes)
            text = np.searchsorted(w.bounds, start, side="right") - 1
            inside = start + window <= w.bounds[text + 1]
            rows.append(np.stack([text, items[own], start - offsets[own]], axis=1)[inside])
        return np.unique(np.concatenate(rows), axis=0)

    def finds(self, w: Words) -> list[tuple[int, int, int, float]]:
        """Text, item, first word and similarity of each item's best passage in each text.

        Of the passages that are similar enough, the one with most words in their places counts, then the most similar.
        """
        best: dict[tuple[int, int], tuple[int, float, int]] = {}
        for t, i, s in self.candidates(w).tolist():
            if best.get((t, i), (0,))[0] == self.lengths[i]:
                continue
            start, end = max(s, int(w.bounds[t])), min(s + int(self.lengths[i]), int(w.bounds[t + 1]))
            alike = weighted_jaccard(Counter(_passage(w.hashes[start:end], self.rule.size)), self.shingles[i])
            if alike >= self.rule.similarity:
                in_place = int(np.count_nonzero(w.hashes[start:end] == self.words[i][start - s:end - s]))
                best[t, i] = max(best.get((t, i), (-1, 0.0, 0)), (in_place, alike, -start))
        return [(t, i, -s - int(w.bounds[t]), alike) for (t, i), (_, alike, s) in best.items()]


def _passage(hashes: np.ndarray, size: int) -> list[int]:
    return shingles(Words(hashes, np.array([0, len(hashes)]), hashes, hashes), size)[0].tolist()


def weighted_jaccard(a: Counter, b: Counter) -> float:
    """Shared over all weight, with each shingle's count as its weight."""
    union = (a | b).total()
    return (a & b).total() / union if union else 0.0


def _parts(items: DataFrame, rule: LeakRule) -> tuple[int, Iterator[Benchmark]]:
    """The number of memory-sized parts of the items, and the parts, each loaded when its turn comes."""
    items = items.select("item_id", whole_text().alias("text"))
    n = -(-items.count() // rule.items_at_once)
    rows = (items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).toPandas() for k in range(n))
    return n, (Benchmark(r["item_id"].tolist(), r["text"].tolist(), rule) for r in rows)


def leaks(docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """Rows (doc_id, item_id, first_word, similarity): the best passage of each item that a document repeats.

    Case and punctuation don't matter. A missing text counts as empty; texts and
    items without words match nothing, nor does an empty table. Texts of any length
    are searched whole. Repeated documents and items are all reported. Other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    schema = "doc_id long, item_id long, first_word long, similarity double"
    found = None
    n, parts = _parts(items, rule)
    for part in parts:
        def search(batches, part=part):
            for batch in batches:
                ids, raw = batch.column(0).to_pylist(), encoded(batch.column(1).to_pylist())
                rows = [(ids[first + t], part.ids[i], s, alike) for first, last in chunks(raw, PORTION_BYTES)
                        for t, i, s, alike in part.finds(words(raw[first:last], PUNCTUATION))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                    names=["doc_id", "item_id", "first_word", "similarity"])

        one = texts.mapInArrow(search, schema)
        if n > 1:  # stored before the next part is loaded, so the driver holds one part at a time
            one = kept(one, "benchmark-leaks")
        found = one if found is None else found.union(one)
    return found if found is not None else docs.sparkSession.createDataFrame([], schema)


def without_leaks(docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()) -> DataFrame:
    """`docs` without those that repeat a benchmark item; all columns stay as they are."""
    place = docs.columns.index("text")
    n, parts = _parts(items, rule)
    for part in parts:
        def clean(batches, part=part):
            for batch in batches:
                raw = encoded(batch.column(place).to_pylist())
                keep = np.ones(len(raw), dtype=bool)
                for first, last in chunks(raw, PORTION_BYTES):
                    keep[[first + t for t, *_ in part.finds(words(raw[first:last], PUNCTUATION))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
        if n > 1:
            docs = kept(docs, "without-leaks")
    return docs
