"""Corpus operators on small made-up documents, compared with plain recomputations."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuadra.llm import benchmark_leaks, curve_shards, hashed_text, license_scan, mixture, ngram_join, quality, rare_features, token_spans, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, entry string, shard string, tokens string, _n int"


def table(spark, texts, ids=None):
    """Documents with columns whose names clash with those the operators use."""
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(i, t, "en", f"src{k % 3}", len(t or ""), "x", "x", "x", 1) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def family(seed, n, changes):
    base, out = prose(seed, n), []
    for k in range(changes):
        words = list(base)
        words[(k * 7) % n] = f"new{k}"
        out.append(" ".join(words))
    return out


ODD = [None, "", " \n ", "one", "One", "x" * 100_000, "é ü 漢字", "a b c d", "a b c d"]


def brute_components(texts, ids):
    sets = {}
    for i, text in zip(ids, texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and label[b] > label[a]:
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in ids}


def test_only_shared_tokens_are_indexed(spark):
    lone, alike = [" ".join(prose(500 + k, 200)) for k in range(40)], family(9, 200, 3)
    found = ngram_join.sets_with_shared_tokens(ngram_join.profiles(table(spark, lone + alike + alike))).collect()
    sets = {r.set_id: set(r.prefix) for r in found}
    assert len(found) == len(sets) == 3
    assert len(set.union(*sets.values())) < 1.2 * len(set.intersection(*sets.values()))


def test_id_filter_holds_all_ids_and_few_others(spark):
    ids = np.array([-(1 << 63), -5, 0, 31, 32, (1 << 63) - 1])
    found = ngram_join.id_filter(spark.createDataFrame([(i,) for i in ids.tolist()], "id long"))
    assert ngram_join.may_hold(found, ids).all()
    assert not ngram_join.may_hold(found, np.arange(100, 10_000)).any()


@pytest.mark.parametrize("rule", [ngram_join.JoinRule(), ngram_join.JoinRule(frequent=1, block=2)])
def test_near_duplicates_equal_brute_force(spark, rule):
    short = [text for n in range(8, 32) for text in family(100 + n, n, 4) + [" ".join(prose(100 + n, n))]]
    texts = ODD + short + family(1, 60, 8) + family(2, 150, 6) + [" ".join(prose(9, 60)) + " " + " ".join(prose(k, 40)) for k in range(20, 26)]
    ids = random.Random(3).sample(range(1000), len(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(table(spark, texts, ids), rule).collect()}
    want = brute_components(texts, ids)
    assert got == want and len({c for _, c in want.values()}) < len(ids) - 5
    left = ngram_join.one_per_component(table(spark, texts, ids), rule)
    assert {r.doc_id for r in left.collect()} == {c for _, c in want.values()} and left.columns[0] == "doc_id"


def test_leaks_find_whole_and_edited_items(spark):
    items = {1: " ".join(prose(1, 20)), 2: " ".join(prose(2, 60)), 3: " ".join(prose(3, 200)), 4: None}
    edited = items[2].split()
    edited[30] = "other"
    texts = ODD + [" ".join(prose(50, 300)), f"before {items[1].upper()}, after", " ".join(prose(51, 90) + edited + prose(52, 9)),
                   "x " + items[3], " ".join(items[2].split()[:30])]
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    docs = table(spark, texts)
    got = {(r.doc_id, r.item_id): r.first_word for r in benchmark_leaks.leaks(docs, benchmark).collect()}
    n = len(ODD)
    assert got == {(n + 1, 1): 1, (n + 2, 2): 90, (n + 3, 3): 1}
    clean = benchmark_leaks.without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in got}


def test_leaks_find_every_similar_passage(spark):
    items = {n: prose(n, n) for n in [3, *range(15, 130, 3), 400]}
    texts, want = [], {}
    for n, item in items.items():
        few = (n - 4) // 9  # so many shingles may differ on either side at a similarity of 0.8
        for kind in range(4):
            changed, new = list(item), [f"new{k}" for k in range(few)]
            if few > 0 and kind == 0:
                changed[:few] = new
            elif few > 0 and kind == 1:
                changed[-few:] = new
            elif few >= 5 and kind == 2:
                changed[n // 2] = "new"
            elif few >= 5 and kind == 3:
                del changed[n // 3]
            want[len(texts), n] = 20
            texts.append(" ".join(prose(1000 + n, 20) + changed + prose(2000 + n, 30)))
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.first_word for r in benchmark_leaks.leaks(table(spark, texts), benchmark).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 1 for k in want)


def shingle_counts(words):
    return collections.Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else collections.Counter()


def test_leaks_equal_a_search_at_every_word(spark):
    rng = random.Random(7)
    items = [prose(k, rng.randrange(1, 90)) for k in range(40)]
    texts = []
    for k in range(160):
        passage = list(items[k % 40])
        for _ in range(rng.randrange(0, 3)):
            passage[rng.randrange(len(passage))] = f"new{k}"
        texts.append(prose(500 + k, rng.randrange(0, 40)) + passage[rng.randrange(0, 3):] + prose(900 + k, rng.randrange(0, 40)))
    want = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            own = shingle_counts(item)
            for s in range(-len(item) // 4, len(text)):
                other = shingle_counts(text[max(s, 0):max(s + len(item), 0)])
                both = (own & other).total()
                if both and both >= 0.8 * (own | other).total():
                    want.add((d, i))
                    break
    docs = table(spark, [" ".join(t) for t in texts])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    for rule in [benchmark_leaks.LeakRule(), benchmark_leaks.LeakRule(items_at_once=25)]:
        got = {(r.doc_id, r.item_id) for r in benchmark_leaks.leaks(docs, benchmark, rule).collect()}
        assert got <= want and len(got) >= 0.95 * len(want) > 45
        left = {r.doc_id for r in benchmark_leaks.without_leaks(docs, benchmark, rule).collect()}
        assert left == set(range(len(texts))) - {d for d, _ in got}
    assert benchmark_leaks.leaks(docs, benchmark.limit(0)).count() == benchmark_leaks.leaks(docs.limit(0), benchmark).count() == 0
    twice = benchmark.union(benchmark)
    assert benchmark_leaks.leaks(docs, twice).count() == 2 * benchmark_leaks.leaks(docs, benchmark).count()


def test_fingerprints_within_the_radius_are_all_found():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 50).astype(np.uint64)
    queries = []
    for k in range(3000):
        flips = rng.choice(64, benchmark_leaks.RADIUS, replace=False)
        queries.append(int(prints[k % 50]) ^ sum(1 << int(b) for b in flips))
    query, own = benchmark_leaks.FingerprintIndex(prints).search(np.array(queries, dtype=np.uint64))
    assert {(k, k % 50) for k in range(3000)} <= set(zip(query.tolist(), own.tolist()))


def test_license_scan_counts_phrases_and_templates(spark):
    texts = ODD + ["Under the MIT-License; under the mit license", "CC BY-NC", "apache license\nversion 2",
                   "a\nThis work is licensed under the GNU General Public License, version 3.\nb"]
    rows = {r.doc_id: r for r in license_scan.license_scan(table(spark, texts)).collect()}
    found = [(rows[i].n_base, rows[i].first_word, rows[i].last_word, rows[i].base_labels, rows[i].labels) for i in range(len(ODD), len(texts))]
    assert found == [(2, 0, 4, "mit", "mit"), (1, 0, 0, "cc-by-nc", "cc-by-nc"), (1, 0, 0, "apache-2", "apache-2"), (0, None, None, "", "gpl")]
    assert [rows[i].n_words for i in range(len(ODD))] == [0, 0, 0, 1, 1, 1, 3, 4, 4]


def test_license_scan_finds_wrapped_notices(spark):
    texts = ["# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License",
             "x\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided",
             "Redistribution and use in source and binary forms\n" + "\n".join(prose(1, 40)) + "\nwith or without modification, are permitted"]
    rows = {r.doc_id: (r.labels, r.score) for r in license_scan.license_scan(table(spark, texts)).collect()}
    assert rows == {0: ("gpl", 1), 1: ("bsd", 1), 2: ("", 0)}


def test_shards_are_even_runs_and_prune(spark):
    docs = table(spark, ODD + [" ".join(prose(k, 5 + k)) for k in range(200)])
    rows = curve_shards.curve_shards(docs, ["source", "lang", "n_chars"], 7).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == 209 and set(slots) == set(range(7)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.n_chars < 40}) < 7
    assert curve_shards.curve_shards(docs.limit(0), ["source"], 7).count() == 0


def test_mixture_passes_shortages_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000)], "domain string, source string, tokens long")
    mix = mixture.Mixture(("domain", "source"), budget=400)
    got = {(r.domain, r.source): r.quota for r in mixture.leaf_quotas(leaves, mix).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 200}
    scarce = mixture.Mixture(("domain", "source"), {("a", "y"): 0}, budget=400)
    assert {(r.domain, r.source): r.quota for r in mixture.leaf_quotas(leaves, scarce).collect()} == {("a", "x"): 10, ("a", "y"): 0, ("b", "x"): 390}


def test_mixture_repeats_short_sources(spark):
    docs = table(spark, [" ".join(prose(k, 10)) for k in range(90)] + [None, ""])
    rows = mixture.mixed(docs, mixture.Mixture(("source",), {("src0",): 4.0}, budget=900, epochs=3), mixture.word_tokens()).collect()
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r.tokens
    assert taken == {"src0": 600, "src1": 150, "src2": 150}
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    assert mixture.mixed(docs.limit(0), mixture.Mixture(("source",)), mixture.word_tokens()).count() == 0


def test_fingerprints_recognise_edits(spark):
    texts = ODD + [" ".join(prose(k, 400)) for k in range(6)] + [" ".join(prose(5, 400))]
    rows = {r.doc_id: r for r in rare_features.fingerprint_edits(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        third = len(text) // 3
        assert rows[i].edited_sha256 == hashlib.sha256((text[:len(text) - third] + following[:third]).encode()).hexdigest()
    n = len(ODD)
    assert rows[n + 5].fingerprint == rows[n + 6].fingerprint and rows[n + 6].near_next == 1
    assert all(rows[i].near_edited > 0.4 > 0.2 > rows[i].near_next for i in range(n + 1, n + 6))


def test_fingerprints_recognise_edits_of_short_texts(spark):
    texts = [" ".join(prose(k, 5 + k)) for k in range(100)]
    rows = rare_features.fingerprint_edits(table(spark, texts)).filter("doc_id > 0").collect()
    assert {r.n_chars // 100 for r in rows} >= set(range(6)) and all(r.near_edited > 0.25 for r in rows)
    assert sum(r.near_next for r in rows) < 0.1 * len(rows)


def test_section_tokens_add_up(spark):
    # A made-up rank file: all single bytes and a few merges.
    import base64
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate([bytes([b]) for b in range(256)] + [b" t", b"he", b" the"]))
    text = "The end. the é start\nthe last"
    for rule in token_spans.RULES:
        r = token_spans.section_tokens(table(spark, [text, None, ""]), ranks, rule=rule).orderBy("doc_id").collect()
        assert r[0].n_tokens == sum(r[0].section_tokens) and r[0].section_ends == [9, 21, 29]
        assert [(x.n_tokens, x.section_tokens) for x in r[1:]] == [(0, []), (0, [])]
        assert r[0].n_across == 1 and r[0].section_tokens[0] == (7 if rule == "most" else 8)  # T he _ e n d . and perhaps _the


def test_models_learn_from_labels(spark):
    # Made-up insults stand for toxic text, runs of symbols for poor text.
    texts = [" ".join(prose(k, 40) + (["blorkish", "blorkest"][k // 3 % 2:][:1] if k % 3 == 0 else []) + (["$$$%%%"] * 20 if k % 5 == 0 else [])) for k in range(300)]
    docs = table(spark, texts + ODD, list(range(300 + len(ODD))))
    labels = spark.createDataFrame([(k, int(k % 5 != 0), int(k % 3 == 0)) for k in range(200)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, labels).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    held = range(200, 300)
    pairs = [(scores[a], scores[b]) for a in held if a % 3 == 0 for b in held if b % 3]
    assert sum(a > b for a, b in pairs) > 0.9 * len(pairs)
    ratings = labels.select("doc_id", quality.grade_of_labels().alias("grade"))
    kept = {r.doc_id for r in quality.accepted_only(docs, ratings).collect()}
    assert all((k in kept) == (k % 5 != 0) for k in held)
    assert quality.graded(docs, ratings.limit(0)).filter("accepted").count() == docs.count()
    assert docs.select(F.count("*")).first()[0] == toxicity.toxicity(docs, labels.limit(0)).count()


def test_every_grade_is_learnt_from(spark):
    labels = spark.createDataFrame([(k, k % 20) for k in range(100)], "doc_id long, grade int")
    sample = hashed_text.labelled_sample(labels, "grade", 3)
    assert collections.Counter(r.label for r in sample.collect()) == {grade: 3 for grade in range(20)}
