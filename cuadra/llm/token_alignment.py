"""How two tokenizers cut the same texts: groups of tokens that cover the same bytes, and how steady each pairing is.

Both tokenizers start anew wherever a space follows another character, so a text falls
into segments, mostly words, that are aligned on their own. Each task aligns a segment
when it first meets it. Within all new segments at once, every token points to the
token that overlaps it and reaches farthest right; each pointer then jumps to what its
target points to, until all point to the last token of their group.

The links of every document are written once. From them Spark counts how often each pair
of tokens overlaps in the whole corpus, and the counts are added up per document.
Frequent pairs go to every task: at most `FREQUENT` pairs can make up a share of
1 / FREQUENT of all links each. Rarer pairs are joined to their counts, and none of them
is frequent enough to crowd a task.

Missing and empty texts, and texts that a tokenizer doesn't give back byte by byte,
have no tokens: their numbers are zero and their digest is empty. Long texts, even
without any space, are aligned whole. Repeated rows and repeated or missing ids return
row by row, and every row counts. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadra.llm.tables import kept

FREQUENT = 2 ** 19
REMEMBERED = 300_000  # segments that a task remembers before it starts afresh
AT_ONCE = 2 ** 20  # bytes of text that a task cuts at once, unless a single text is longer
SPACE = "▁"
# White space belongs to what follows it if it starts with a space, else to what comes before it; at the end of a text,
# always to what comes before it.
SEGMENT = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?: \s*\Z)?")
MORE_THAN_SPACES = re.compile(r"\A | \Z|\s ")  # elsewhere, segments are what stands between single spaces


@dataclass
class Aligned:
    """Numbers per segment; the links of segment i are `links[ends[i - 1]:ends[i]]`, each a pair of token ids in one number."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array  # like 'a1,a2|b1;a3|b2,b3;'
    links: np.ndarray
    ends: np.ndarray

    def __add__(self, more: Aligned) -> Aligned:
        def both(name: str) -> np.ndarray:
            return np.concatenate([getattr(self, name), getattr(more, name)])
        return Aligned(both("n_a"), both("n_b"), both("n_groups"), pa.concat_arrays([self.groups, more.groups]), both("links"),
                       np.concatenate([self.ends, more.ends + len(self.links)]))


def last_of_group(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the position of the B token that ends its group.

    Both cover the same bytes; the arrays hold where their tokens end.
    """
    a_next = len(a_ends) + np.searchsorted(b_ends, a_ends)
    b_next = np.searchsorted(a_ends, b_ends)
    own = np.arange(len(a_ends), len(a_ends) + len(b_ends))
    pointer = np.concatenate([a_next, np.where(a_ends[b_next] == b_ends, own, b_next)]) if len(own) else own
    while True:
        jumped = pointer[pointer]
        if np.array_equal(jumped, pointer):
            return tuple(np.split(pointer - len(a_ends), [len(a_ends)]))
        pointer = jumped


def ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first[0], first[0] + 1, ... of all ranges, one range after another."""
    return np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)


class Aligner:
    """Aligns segments, given without the space that each starts with, by the files of a byte-level and a piece tokenizer."""

    def __init__(self, byte_bpe: bytes, piece_bpe: bytes):
        self.a = Tokenizer.from_str(byte_bpe.decode())
        self.a.encode_special_tokens = True  # their names in a text are ordinary text
        self.b = SentencePieceProcessor(model_proto=piece_bpe)
        # Printable Latin-1 characters stand for their own byte in the vocabulary, characters from 256 on for the others in turn.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte_of[c] for c in token if c in byte_of)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("pieces reach over the start of a word, so words can't be aligned on their own")

    def tokens(self, segments: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of A and B per segment, without any where a side doesn't give the segment back."""
        spaced = [" " + s for s in segments]
        a_ids = [e.ids for e in self.a.encode_batch(spaced, add_special_tokens=False)]
        b_ids = self.b.encode(segments, num_threads=1)  # it adds the space itself
        wanted = pc.binary_length(pa.array(spaced, pa.string())).to_numpy()
        whole = "".join(spaced).encode()
        for ids, tokens, sizes in ((a_ids, self.a_bytes, self.a_sizes), (b_ids, self.b_bytes, self.b_sizes)):
            flat = np.fromiter(chain.from_iterable(ids), np.int64)
            if not np.array_equal(sums(sizes[flat], np.cumsum(list(map(len, ids)))), wanted) or b"".join(map(tokens.__getitem__, flat.tolist())) != whole:
                break
        else:
            return a_ids, b_ids
        for i, text in enumerate(spaced):
            if not b"".join(map(self.a_bytes.__getitem__, a_ids[i])) == b"".join(map(self.b_bytes.__getitem__, b_ids[i])) == text.encode():
                a_ids[i], b_ids[i] = [], []
        return a_ids, b_ids

    def align(self, segments: list[str]) -> Aligned:
        a_ids, b_ids = [], []
        for some in batched(segments, 10_000):
            for ids, more in zip((a_ids, b_ids), self.tokens(list(some))):
                ids += more
        n_a, n_b = (np.fromiter(map(len, ids), np.int64) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])

        a_last, b_last = last_of_group(a_ends, b_ends)
        cuts = np.flatnonzero(np.diff(a_last, append=-1)) + 1
        n_groups = np.diff(np.searchsorted(cuts, np.cumsum(n_a), side="right"), prepend=0)
        # A group's tokens of A come before those of B; the last of either side has a mark of its own.
        side = np.repeat([0, 1], [len(a), len(b)])
        place = np.concatenate([a_last, b_last]) * 2 + side
        order = np.argsort(place, kind="stable")
        is_last = np.diff(place[order], append=-1) != 0
        marks = pa.array([",", "|", ";"]).take(pa.array(np.where(is_last, 1 + side[order], 0)))
        tokens = pc.binary_join_element_wise(pc.cast(pa.array(np.concatenate([a, b])[order]), pa.string()), marks, "")
        groups = pc.binary_join(lists(tokens, np.cumsum(n_a + n_b)), "")

        # Each A token is linked with all B tokens from the one that holds its first byte to the one that holds its last.
        first = np.searchsorted(b_ends, a_ends - self.a_sizes[a], side="right")
        size = np.searchsorted(b_ends, a_ends) - first + 1
        links = np.repeat(a, size) << 32 | b[ranges(first, size)]
        return Aligned(n_a, n_b, n_groups, groups, links, np.concatenate([[0], np.cumsum(size)])[np.cumsum(n_a)])


class Numbered(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def segments(text: str | None) -> Iterator[str]:
    """The parts of a text, with a space before it, that tokenizers cut on their own; each without its first space."""
    if not text:
        return iter(())
    if not MORE_THAN_SPACES.search(text):
        return iter(text.split(" "))
    return iter([text]) if text.isspace() else (m[0][1:] for m in SEGMENT.finditer(" " + text))


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about AT_ONCE bytes of text, or of one row."""
    part = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // AT_ONCE
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    return (batch.slice(start, end - start) for start, end in zip(starts, starts[1:]) if end > start)


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of the values up to each end, from the end before it."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0)


def lists(values: np.ndarray | pa.Array, ends: np.ndarray) -> pa.ListArray:
    """The values up to each end, from the end before it, as one list each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


def aligned_documents(docs: DataFrame, byte_bpe: bytes, piece_bpe: bytes) -> DataFrame:
    """n_a, n_b, n_groups, n_links, groups_sha256 and all links of each text, beside its id."""
    id_column = docs.columns[0]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        aligner = Aligner(byte_bpe, piece_bpe)
        numbers, known = Numbered(), aligner.align([])
        for batch in chain.from_iterable(map(in_parts, batches)):
            rows = [np.fromiter(map(numbers.__getitem__, segments(t)), np.int64) for t in batch.column("text").to_pylist()]
            known += aligner.align(list(numbers)[len(known.n_a):])
            rows = [r if known.n_a[r].all() else r[:0] for r in rows]
            found, ends = np.concatenate(rows), np.cumsum([len(r) for r in rows])
            n_links = np.diff(known.ends, prepend=0)
            groups = pc.binary_join(lists(known.groups.take(pa.array(found)), ends), "").to_pylist()
            digests = [sha256(g[:-1].encode()).hexdigest() if g else "" for g in groups]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(sums(v[found], ends)) for v in (known.n_a, known.n_b, known.n_groups, n_links)), pa.array(digests),
                 lists(known.links[ranges((known.ends - n_links)[found], n_links[found])], np.cumsum(sums(n_links[found], ends)))],
                [id_column, "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
            if len(numbers) > REMEMBERED:
                numbers, known = Numbered(), aligner.align([])
        # The worker stays for later tasks; what Arrow keeps for itself would add to their memory.
        del numbers, known, aligner
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(align, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                  "n_links long, groups_sha256 string, links array<long>")


def link_counts(links: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked, and whether no other pair of its B token is linked more often."""
    counts = links.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = kept(counts.withColumn("b", F.col("pair").bitwiseAND(2 ** 32 - 1)), "token-pairs")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return kept(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "token-pair-counts")


def aligned_tokens(docs: DataFrame, byte_bpe: bytes, piece_bpe: bytes, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its tokens, groups and links, how steady the links are, and a digest of the groups.

    `n_best` counts the links whose pair is the commonest of its B token in the whole
    corpus, ties included; `count_sum` adds up how often each link's pair occurs there.
    """
    rows = kept(aligned_documents(docs.select(id_column, "text"), byte_bpe, piece_bpe).withColumn("row", F.monotonically_increasing_id()),
                "aligned-documents")
    counts = link_counts(rows)
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * FREQUENT >= total
    frequent = F.broadcast(counts.filter(is_frequent))
    links = rows.select("row", F.explode("links").alias("pair"))
    rare = links.join(frequent, "pair", "left_anti").join(counts.filter(~is_frequent), "pair")
    per_row = (links.join(frequent, "pair").select("row", "n", "best").union(rare.select("row", "n", "best"))
               .groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum")))
    return rows.join(per_row, "row", "left").select(
        id_column, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
