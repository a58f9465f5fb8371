"""Alignment of two tokenizers against a plain comparison of whole texts."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cuadra.llm import token_alignment, token_spans
from cuadra.llm.jobs import tokenizer_ranks

TEXTS = ["The quick brown fox", "the  quick \n\n brown\tfox  ", "naïve 日本語 text, don't!", "<s> </s> <|endoftext|> x", "The quick brown fox", "   ", " \n",
         "no tokens ▁ here", "", None, "a" * 3000, "x" + " " * 20_000 + "y", "zero\x00 and \x1c signs", "co-operate unbelievably 12345 https://example.com/a?b=c"]


def plain(texts):
    """Groups and links found by comparing every token with its neighbours, text by text."""
    folder = os.environ["TOKENIZER_DIR"]
    a_tokens, b_tokens = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a_tokens.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        a = a_tokens.encode(" " + text, add_special_tokens=False) if text and "▁" not in text else None
        if a is None:
            rows.append(None)
            continue
        a, b = [(i, len(a_tokens.id_to_token(i))) for i in a.ids], [
            (i, 1 if b_tokens.is_byte(i) else len(b_tokens.id_to_piece(i).replace("▁", " ").encode())) for i in b_tokens.encode(text)]
        groups, links, i, j, a_at, b_at = [[[], []]], [], 0, 0, 0, 0
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            a_end, b_end = a_at + a[i][1], b_at + b[j][1]
            if a_end <= b_end:
                groups[-1][0].append(a[i][0])
                i, a_at = i + 1, a_end
            if b_end <= a_end:
                groups[-1][1].append(b[j][0])
                j, b_at = j + 1, b_end
            if a_end == b_end:
                groups.append([[], []])
        counts.update(links)
        rows.append((len(a), len(b), groups[:-1], links))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0,) * 6 + ("",) if r is None else (
        r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]), sum(counts[x] for x in r[3]),
        sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in r[2]).encode()).hexdigest()) for r in rows]


@pytest.mark.parametrize("frequent, remembered", [(2 ** 19, 300_000), (8, 3)])
def test_alignment_equals_a_plain_comparison(spark, monkeypatch, frequent, remembered):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    monkeypatch.setattr(token_alignment, "REMEMBERED", remembered)
    files = tokenizer_ranks(name="byte_bpe_50k.json"), tokenizer_ranks(name="piece_bpe_32k.model")
    rows = [(i if i % 5 else None, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    got = token_alignment.aligned_tokens(docs, *files).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *want)) for (i, _, _), want in zip(rows, plain(TEXTS)))


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.aligned_tokens(docs, tokenizer_ranks(name="byte_bpe_50k.json"), tokenizer_ranks(name="piece_bpe_32k.model")).count() == 0


def test_long_white_space_gives_the_tokens_of_the_pattern():
    encoding, _ = token_spans.encoder(tokenizer_ranks())
    for space in (" ", "\n", " \n"):
        for text in (space * 15_000, f"a{space * 15_000}b", f"{space * 15_000}b c{space * 15_000}"):
            assert token_spans.tokens_of(text, encoding) == encoding.encode_ordinary(text)
    assert len(token_spans.tokens_of("a" + " " * 1_000_000 + "b", encoding)) > 1_000
