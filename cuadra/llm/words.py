"""Hashes of the words and word shingles of many texts at once, with numpy.

Texts are joined into one byte buffer, so the cost of a numpy call is shared by
all texts of a chunk. Hashes have 64 bits: two different words or shingles are
taken for one with a chance of about 5e-20 per compared pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
# Bytes that part words of letters and digits: every ASCII byte that is neither.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

CHUNK_BYTES = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finalizer: spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def coefficients(n: int, seed: int) -> np.ndarray:
    """n odd pseudo-random 64-bit factors."""
    with np.errstate(over="ignore"):
        steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return mix(steps + np.uint64(seed)) | np.uint64(1)


def encoded(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 bytes of each text; a missing text is empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def chunks(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about `limit` bytes each; a longer text gets a range of its own."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        if i > first and size + len(t) > limit:
            yield first, i
            first, size = i, 0
        size += len(t)
    if first < len(texts):
        yield first, len(texts)


@dataclass
class Words:
    """Words of consecutive texts: hashes, and text i's words at bounds[i]:bounds[i + 1].

    starts: each word's first byte in `buffer`, which holds the texts with one byte after each.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    buffer: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words(texts: Sequence[bytes], separators: bytes = SPACES) -> Words:
    """Hashes of all words of `texts`, with A-Z lower-cased."""
    buffer = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    is_word = np.ones(256, dtype=bool)
    is_word[np.frombuffer(separators, dtype=np.uint8)] = False
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += 32
    inside = is_word[buffer]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text_starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    bounds = np.searchsorted(starts, text_starts)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), bounds, starts, buffer)
    at = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(lengths.sum()) - np.repeat(at, lengths)
    with np.errstate(over="ignore"):
        terms = (lower[buffer[inside]] + np.uint64(1)) * coefficients(int(lengths.max()), 1)[place]
        return Words(mix(np.add.reduceat(terms, at)), bounds, starts, buffer)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of `size` words, and the text that each belongs to.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none. Repeated shingles are kept.
    """
    factors = coefficients(size, 2)
    counts = w.counts
    text_of = np.repeat(np.arange(len(counts)), counts)
    padded = np.concatenate([w.hashes, np.zeros(size, dtype=np.uint64)])
    left = np.repeat(w.bounds[1:], counts) - np.arange(len(w.hashes))
    total = np.zeros(len(w.hashes), dtype=np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            total += np.where(left > k, padded[k:k + len(total)], np.uint64(0)) * factors[k]
        short = (counts[text_of] < size) & (left == counts[text_of])
        keep = (left >= size) | short
        return mix(total[keep]), text_of[keep]


def shingle_sets(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by hash within the text, and each text's bounds."""
    hashes, text_of = shingles(w, size)
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return hashes[first], np.searchsorted(text_of[first], np.arange(len(w.counts) + 1))
