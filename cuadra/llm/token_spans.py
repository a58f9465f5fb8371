"""Token counts of sections, from one encoding of each whole document.

A tokenizer works across section ends, so the tokens of the parts don't add up to
those of the whole. Here every document is encoded once; each token keeps the range
of characters it covers, and the ranges are joined with those of the sections. A
token that lies in several sections is allotted by a stated rule, so that sections
always add up to the document.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.llm.tables import whole_text

# How the given rank files split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What closes a section by default: a full stop with the white space after it, or line feeds.
SENTENCE_END = re.compile(r"[.!?]\s+|\n+")
RULES = ("first", "most")
# The encoder's pattern fails on runs of some hundred thousand white-space characters; such runs are cut out before it.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encoder(ranks: bytes):
    """A byte-pair encoder from the contents of a rank file, and the bytes in each of its tokens."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def tokens_of(text: str, encoding) -> list[int]:
    """The text's tokens by the pattern's rules: white space is one piece, but its last character goes with what follows."""
    tokens, start = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += encoding.encode_ordinary(text[start:run.start()]) + encoding._encode_single_piece(text[run.start():end])
        start = end
    return tokens + encoding.encode_ordinary(text[start:])


def token_ranges(text: str, encoding, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token, and the character after its last; a split character counts for each part."""
    raw = text.encode("utf-8", "replace")
    ends = np.cumsum(sizes[np.asarray(tokens_of(text, encoding), dtype=np.int64)])
    character = np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)
    starts = np.concatenate([[0], ends[:-1]])[:len(ends)]
    return character[starts] - 1, character[ends - 1]


def allotted(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each section, and how many tokens lie in more than one.

    Section i covers the characters cuts[i] to cuts[i + 1]. "first" gives a token to
    the section of its first character, "most" to the one with most of its
    characters, the earlier on a tie.
    """
    section = np.searchsorted(cuts, starts, side="right") - 1
    final = np.searchsorted(cuts, ends - 1, side="right") - 1
    across = np.flatnonzero(final > section)
    if rule == "most":
        cut = cuts[section[across] + 1]
        later = (final[across] == section[across] + 1) & (ends[across] - cut > cut - starts[across])
        wide = across[final[across] > section[across] + 1]
        section[across[later]] += 1
        for t in wide.tolist():
            inside = np.arange(section[t], final[t] + 1)
            held = np.minimum(cuts[inside + 1], ends[t]) - np.maximum(cuts[inside], starts[t])
            section[t] = inside[np.argmax(held)]
    return np.bincount(section, minlength=len(cuts) - 1), len(across)


def sentences_of(text: str) -> np.ndarray:
    """Where sentences and lines begin, and the end of the text; white space belongs to what it follows."""
    return np.unique(np.array([0, *(m.end() for m in SENTENCE_END.finditer(text)), len(text)]))


def section_tokens(docs: DataFrame, ranks: bytes, sections: Callable[[str], np.ndarray] = sentences_of,
                   rule: str = "first") -> DataFrame:
    """One row per document: doc_id, n_tokens, n_across, and for each section its end and its tokens.

    `ranks` is the content of a tokenizer's rank file. `sections` gives the rising
    cuts of a text, from 0 to its length; sentences by default. n_across counts the
    tokens in more than one section. A missing text counts as empty and has no
    tokens or sections. Repeated rows give repeated results; other columns are
    ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches):
        encoding, sizes = encoder(ranks)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                if not text:
                    rows.append((0, 0, [], []))
                    continue
                cuts = sections(text)
                tokens, across = allotted(*token_ranges(text, encoding, sizes), cuts, rule)
                rows.append((int(tokens.sum()), across, cuts[1:], tokens))
            out = pd.DataFrame(rows, columns=["n_tokens", "n_across", "section_ends", "section_tokens"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInPandas(
        count, "doc_id long, n_tokens long, n_across long, section_ends array<long>, section_tokens array<long>")
