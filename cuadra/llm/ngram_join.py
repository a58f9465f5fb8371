"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

A document's set holds its distinct five-word shingles. Candidates come from
token-combination prefixes:

1. Of each set, in hash order, an extended prefix is kept. Two different sets that
   are similar enough share at least `least_shared` tokens (shingles) in it, always
   two or more.
2. Tokens of a single text can't match, so a document with too few shared tokens has
   no partner and drops out. Most tokens are of this kind: a filter of fixed size, made
   from a few bytes per token, removes them before the rest are counted exactly.
3. The rest are ordered from rare to frequent. Rare tokens are indexed singly,
   as far as the prefix reaches; frequent ones only as pairs that stand close
   together, which two similar documents with no rare token in common must share.

Documents under one index entry are compared exactly, in blocks of bounded size,
and only enough links to connect them are kept. Equal sets count as one all along.
Nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadra.llm.tables import components, kept, whole_text
from cuadra.llm.words import chunks, encoded, mix, shingle_sets, words

# Bits of the fixed-size filter that spares comparing documents without candidates.
FILTER_BITS = 1 << 23
# Tokens fall into slots, and the slots into slices that are searched for repeats one by one. Of each
# slice, a filter keeps the repeated slots; several slots have one of its bits in common.
SLICES, SLICE_SLOTS, SLICE_BITS = 1 << 10, 1 << 22, 1 << 18


@dataclass(frozen=True)
class JoinRule:
    """percent: the least Jaccard similarity, 80 or more; size: words in a shingle.

    frequent: documents from which on a token is indexed in pairs; block: documents compared at once.
    """

    percent: int = 80
    size: int = 5
    frequent: int = 5000
    block: int = 512


def prefix_length(n: np.ndarray, rule: JoinRule) -> np.ndarray:
    """Tokens of a set of n to keep: similar sets share a tenth of the smaller one within them, and two at least."""
    return np.minimum(n, n - (n * rule.percent + 99) // 100 + np.maximum(2, n // 10))


def least_shared(n: Column, rule: JoinRule) -> Column:
    """Kept tokens that a set of n shares with any similar one, which may be smaller."""
    return F.greatest(F.lit(2), F.floor(F.ceil(n * rule.percent / 100) / 10)).cast("int")


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set; equal sets have equal ids."""
    with np.errstate(over="ignore"):
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes))])
        return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sets(texts: pd.Series, rule: JoinRule) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    raw = encoded(texts)
    for first, last in chunks(raw):
        hashes, bounds = shingle_sets(words(raw[first:last]), rule.size)
        yield first, last, hashes.view(np.int64), bounds, set_ids(hashes, bounds)


def profiles(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Per document: doc_id, text_id, n_shingles, set_id, and the extended prefix of its set."""

    def profile(batches):
        for batch in batches:
            for first, last, hashes, bounds, ids in _sets(batch["text"], rule):
                n = np.diff(bounds)
                ends = bounds[:-1] + prefix_length(n, rule)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:last].array, "text_id": batch["text_id"].iloc[first:last].array,
                                    "n_shingles": n, "set_id": ids,
                                    "prefix": [hashes[a:b] for a, b in zip(bounds[:-1], ends)]})

    return (docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), F.xxhash64(whole_text()).alias("text_id"))
            .mapInPandas(_nullable(profile), "doc_id long, text_id long, n_shingles long, set_id long, prefix array<long>"))


def _nullable(function):
    """Keeps a nullable integer id exact: pandas would turn it into a float."""

    def wrapped(batches):
        return function(b.assign(doc_id=b["doc_id"].astype("Int64")) if "doc_id" in b else b for b in batches)

    return wrapped


def _slots(tokens: np.ndarray) -> np.ndarray:
    """Place of each token among all slots: slice * SLICE_SLOTS + slot within it."""
    return (tokens & (SLICES * SLICE_SLOTS - 1)).astype(np.uint32)


def _flat(lists: pd.Series) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.int64), *lists])


def repeated_slots(profile: DataFrame) -> np.ndarray:
    """Filter of the slots that tokens of more than one document fall into, shape (SLICES, SLICE_BITS / 8)."""

    def deal(batches):
        for batch in batches:
            slots = np.sort(_slots(_flat(batch.drop_duplicates("set_id")["prefix"])))
            more = np.ones(len(slots), dtype=bool)
            more[2:] = slots[2:] != slots[:-2]  # two of a kind tell as much as many
            slots = slots[more]
            cuts = np.searchsorted(slots, np.arange(SLICES + 1, dtype=np.int64) * SLICE_SLOTS)
            used = np.flatnonzero(np.diff(cuts))
            yield pd.DataFrame({"slice": used, "slots": [slots[cuts[i]:cuts[i + 1]].tobytes() for i in used]})

    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        slots = np.sort(np.frombuffer(b"".join(rows["slots"]), dtype=np.uint32))
        bits = np.zeros(SLICE_BITS, dtype=np.uint8)
        bits[slots[1:][slots[1:] == slots[:-1]] % SLICE_BITS] = 1
        return pd.DataFrame({"slice": rows["slice"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    dealt = profile.select("set_id", "prefix").mapInPandas(deal, "slice int, slots binary")
    found = dealt.groupBy("slice").applyInPandas(repeats, "slice int, bits binary").toPandas()
    packed = np.zeros((SLICES, SLICE_BITS // 8), dtype=np.uint8)
    for i, bits in zip(found["slice"], found["bits"]):
        packed[i] = np.frombuffer(bits, dtype=np.uint8)
    return packed


def sets_with_shared_tokens(profile: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Distinct sets (set_id, n_shingles, prefix) that may have a partner, without most tokens that no other set has."""
    shared = profile.sparkSession.sparkContext.broadcast(repeated_slots(profile))

    def select(batches):
        for batch in batches:
            batch = batch.drop_duplicates("set_id")
            tokens, ends = _flat(batch["prefix"]), np.cumsum(batch["prefix"].map(len).to_numpy(dtype=np.int64))
            slots = _slots(tokens)
            bit = slots % SLICE_BITS
            stays = (shared.value[slots // SLICE_SLOTS, bit // 8] >> (7 - bit % 8).astype(np.uint8) & 1).astype(bool)
            last = np.concatenate([[0], np.cumsum(stays)])[np.concatenate([[0], ends])]
            tokens = tokens[stays]
            yield batch.assign(prefix=[tokens[a:b] for a, b in zip(last[:-1], last[1:])])

    return (profile.filter("n_shingles > 0").select("set_id", "n_shingles", "prefix")
            .mapInPandas(select, "set_id long, n_shingles long, prefix array<long>")
            .filter(F.size("prefix") >= least_shared(F.col("n_shingles"), rule)).dropDuplicates(["set_id"]))


def index_entries(profile: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Rows (entry, n_sets, set_id): all sets under each index entry that holds more than one.

    Entries with the same smallest set are merged, as near copies have most of their entries in common.
    """
    sets = kept(sets_with_shared_tokens(profile, rule), "sets-with-shared-tokens")
    tokens = sets.select("set_id", F.explode("prefix").alias("token"))
    sizes = sets.select("set_id", "n_shingles")
    shared = (tokens.groupBy("token").agg(F.count("*").alias("n_docs"), F.min("set_id").alias("lo"), F.max("set_id").alias("hi"))
              .filter("lo < hi").select("token", "n_docs"))
    # One document's own prefix bounds each list.
    per_set = (tokens.join(shared, "token").groupBy("set_id")
               .agg(F.array_sort(F.collect_set(F.struct("n_docs", "token"))).alias("tokens")).join(sizes, "set_id")
               .withColumn("reach", F.size("tokens") - least_shared(F.col("n_shingles"), rule) + 1)
               .filter("reach > 0"))
    often = F.filter("tokens", lambda t: t["n_docs"] > rule.frequent)
    rare = F.filter(F.slice("tokens", F.lit(1), F.col("reach")), lambda t: t["n_docs"] <= rule.frequent)
    # Similar sets share so many of their kept tokens that two of those stand within nine places of each
    # other in both; small sets take all pairs.
    span = F.when(F.col("n_shingles") >= 80, 9).otherwise(F.size("often"))
    pairs = F.flatten(F.transform("often", lambda t, i: F.transform(
        F.slice("often", i + 2, F.col("span")), lambda u: F.xxhash64(t["token"], u["token"]))))
    entries = (per_set.withColumn("often", often).withColumn("span", span)
               .select("set_id", F.explode(F.array_distinct(F.concat(
                   F.transform(rare, lambda t: t["token"]), pairs))).alias("entry")))
    entries = kept(entries, "index-entries")
    groups = entries.groupBy("entry").agg(F.min("set_id").alias("lo"), F.max("set_id").alias("hi")).filter("lo < hi")
    merged = entries.join(groups, "entry").select(F.col("lo").alias("entry"), "set_id").distinct()
    return merged.join(merged.groupBy("entry").agg(F.count("*").alias("n_sets")), "entry")


def id_filter(ids: DataFrame) -> np.ndarray:
    """Filter of FILTER_BITS bits over one column of 64-bit ids."""
    slots = ids.select(F.pmod(ids.columns[0], F.lit(FILTER_BITS)).alias("slot")).distinct()
    # At most FILTER_BITS / 32 rows, whatever the size of the corpus.
    packed = (slots.groupBy(F.floor(F.col("slot") / 32).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toPandas())
    words_ = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    words_[packed["word"].to_numpy(dtype=np.int64)] = packed["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    return words_


def may_hold(words_: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """False for ids that the filter was certainly made without."""
    slot = np.mod(ids, FILTER_BITS)
    return ((words_[slot // 32] >> (slot % 32).astype(np.uint32)) & 1).astype(bool)


def candidate_sets(docs: DataFrame, entries: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Whole sets (set_id, tokens) of the documents that have an index entry in common with another."""
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(entries.select("set_id")))

    def select(batches):
        seen: set[int] = set()
        for batch in batches:
            for _, _, hashes, bounds, ids in _sets(batch["text"], rule):
                rows = []
                for i in np.flatnonzero(may_hold(shared.value, ids) & (np.diff(bounds) > 0)):
                    if ids[i] not in seen:
                        seen.add(ids[i])
                        rows.append((ids[i], hashes[bounds[i]:bounds[i + 1]]))
                yield pd.DataFrame(rows, columns=["set_id", "tokens"])

    found = docs.select(whole_text().alias("text")).mapInPandas(select, "set_id long, tokens array<long>")
    return found.join(entries.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"])


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect all that similarity connects.

    Every set still unreached is compared with each reached one, so none is missed.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    vocabulary, at = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(vocabulary), dtype=np.int32)
    unreached = np.ones(len(sets), dtype=bool)
    links = []
    for root in range(len(sets)):
        if not unreached[root]:
            continue
        unreached[root] = False
        waiting = [root]
        while waiting and unreached.any():
            one = waiting.pop()
            own = at[starts[one]:starts[one] + sizes[one]]
            marked[own] = 1
            common = np.add.reduceat(marked[at], starts)
            marked[own] = 0
            near = np.flatnonzero(unreached & (100 * common >= percent * (sizes + sizes[one] - common)))
            unreached[near] = False
            waiting.extend(near.tolist())
            links.extend((one, int(other)) for other in near)
    return links


def similar_links(docs: DataFrame, entries: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """Links (a, b) between set ids that connect all sets within the similarity."""
    blocks = F.ceil(F.col("n_sets") / rule.block).cast("int")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    placed = (entries.withColumn("blocks", blocks).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("set_id", "entry", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        ids = batch["set_id"].to_numpy()
        found = connecting_links(batch["tokens"].tolist(), rule.percent)
        return pd.DataFrame([(ids[a], ids[b]) for a, b in found], columns=["a", "b"])

    return (placed.join(candidate_sets(docs, entries, rule), "set_id").groupBy("entry", "i", "j")
            .applyInPandas(compare, "a long, b long"))


def labelled(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """doc_id, text_id, n_shingles, component and component_id of every document that has words, and without the last two of any other."""
    profile = kept(profiles(docs, rule), "shingle-profiles")
    entries = kept(index_entries(profile, rule), "shared-entries")
    linked = components(similar_links(docs, entries, rule), "near-duplicate-links")
    docs_of = profile.select("doc_id", "text_id", "n_shingles", "set_id")
    smallest = (docs_of.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
                .join(linked, F.col("set_id") == F.col("node"), "left")
                .select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component")))
    names = smallest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = smallest.join(names, "component").select("set_id", "component", "component_id")
    full = docs_of.filter("n_shingles > 0").join(labels, "set_id").drop("set_id")
    return full.unionByName(docs_of.filter("n_shingles = 0").drop("set_id"), allowMissingColumns=True)


def near_duplicates(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id reachable over links of at least
    `rule.percent` similarity. A missing text counts as empty; a document
    without words links with none and stands for itself. Documents with the
    same text are linked, also when their doc_id repeats or is NULL (a group
    whose every doc_id is NULL has a NULL component). Other columns are ignored.
    """
    return labelled(docs, rule).select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                                       .otherwise(F.col("doc_id")).alias("component_id"))


def one_per_component(docs: DataFrame, rule: JoinRule = JoinRule()) -> DataFrame:
    """`docs` without near duplicates: of each component one row stays, with the smallest id.

    Rows are told apart by id and text, so repeated and missing ids lose no text. Of
    rows equal in both, one stays. Documents without words all stay.
    """
    rows = labelled(docs, rule).filter("n_shingles > 0").groupBy("component", "doc_id", "text_id").agg(F.count("*").alias("n"))
    rows = kept(rows, "rows-of-components")
    # A missing id sorts last.
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("first"))
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_id") == F.col("first.text_id"))
    extra = rows.join(first, "component").filter(~stays).select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"))
    equal = rows.filter("n > 1").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"))

    text_id = F.xxhash64(F.coalesce(docs["text"], F.lit("")))

    def same(keys: DataFrame) -> Column:
        return docs["doc_id"].cast("long").eqNullSafe(keys["_id"]) & (text_id == keys["_text"])

    # Texts are long, so only those of documents that may have to go are shuffled.
    listed = docs.sparkSession.sparkContext.broadcast(id_filter(extra.select("_text").union(equal.select("_text"))))
    doubtful = F.pandas_udf(lambda ids: pd.Series(may_hold(listed.value, ids.to_numpy())), "boolean")(text_id)
    chosen = docs.filter(doubtful).join(extra, same(extra), "left_anti")
    once = chosen.join(equal, same(equal), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.filter(~doubtful).unionByName(chosen.join(equal, same(equal), "left_anti")).unionByName(once)
