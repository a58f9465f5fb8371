"""Mix sources to target weights: budgets flow down a tree, then each leaf gives a prefix of its rows.

Weights belong to the nodes of a tree such as domain, language, source. A node's
budget is shared among its children by weight. A child with too little text keeps
what it has, and its siblings take up the rest by their weights; only when all of
them are exhausted does the shortage reach the parent's siblings.

A leaf may repeat its documents for some epochs. Full epochs take every document;
the last one takes documents in a seeded order while their tokens fit the rest of
the quota.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Documents of one leaf are spread over so many groups by their place in the seeded order.
SALTS = 256


@dataclass(frozen=True)
class Mixture:
    """levels: columns from the root down; weights: by path of a node, 1 where missing, 0 to leave it out.

    budget: tokens to select, or a share of the tokens there are; epochs: how often a document may appear.
    """

    levels: tuple[str, ...]
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    budget: int | None = None
    budget_share: float = 1.0
    epochs: int = 1
    seed: int = 17


def word_tokens(text: str = "text") -> Column:
    """Words of a text, parted by white space; 0 for an empty or missing one."""
    trimmed = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\s+", " "))
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "), F.lit(""))) + 1).cast("long")


def _weight(path: list[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    given = [(p, w) for p, w in weights.items() if len(p) == len(path)]
    match = [(reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(path, p)]), float(w)) for p, w in given]
    return reduce(lambda rest, m: F.when(m[0], m[1]).otherwise(rest), match, F.lit(1.0))


def leaf_quotas(leaves: DataFrame, mix: Mixture) -> DataFrame:
    """Tokens to take from each leaf: `leaves` has the levels and `tokens`; adds `quota`."""
    levels = list(mix.levels)
    # Weights and capacities from the leaves up: a node can give what its weighted children can.
    nodes = {len(levels): leaves.withColumn("weight", _weight(levels, mix.weights)).withColumn(
        "capacity", F.when(F.col("weight") > 0, F.col("tokens") * float(mix.epochs)).otherwise(0.0))}
    for depth in range(len(levels) - 1, 0, -1):
        path = levels[:depth]
        up = nodes[depth + 1].groupBy(*path).agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
        nodes[depth] = up.withColumn("weight", _weight(path, mix.weights)).withColumn(
            "capacity", F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0.0))
    budget = F.lit(float(mix.budget)) if mix.budget is not None else F.col("all_tokens") * mix.budget_share
    total = nodes[1].agg(F.sum("tokens").alias("all_tokens")).select(budget.alias("budget"), F.lit(1).alias("_root"))
    parents = total
    for depth in range(1, len(levels) + 1):
        key = levels[:depth - 1] or ["_root"]
        children = nodes[depth].withColumn("_root", F.lit(1))
        joined = children.join(parents.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(key)], "budget"),
                               reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_p{i}")) for i, k in enumerate(key)]))
        parents = shared_budget(joined, key)
    return parents.select(*levels, "tokens", F.floor("budget").cast("long").alias("quota"))


def shared_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Replaces each row's `budget`, its parent's, by its own share, at most its `capacity`.

    In order of capacity per weight, the first child that its share doesn't
    exhaust sets the rate for itself and all after it.
    """
    able = F.col("capacity") > 0
    order = Window.partitionBy(*parent, able).orderBy(F.try_divide("capacity", "weight"), *[c for c in children.columns if c[0] != "_" and c not in ("budget", "capacity", "weight", "tokens")])
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = F.try_divide(F.col("budget") - before, left)
    open_rate = F.first(F.when(F.col("capacity") > F.col("weight") * F.col("_rate"), F.col("_rate")), ignorenulls=True)
    return (children.withColumn("_rate", rate)
            .withColumn("_open", open_rate.over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("budget", F.when(~able, 0.0).otherwise(F.least("capacity", F.coalesce(F.col("weight") * F.col("_open"), F.col("capacity"))))))


def mixed(docs: DataFrame, mix: Mixture, tokens: Column, id_col: str = "doc_id") -> DataFrame:
    """The selected rows of `docs`, once per epoch, with `tokens` and `epoch` (from 0).

    A NULL in a level is a node of its own, with weight 1. Rows with equal ids
    and texts keep their order undefined but count alike. Documents without
    tokens are taken where they stand. An empty table gives an empty result.
    Columns of `docs` named tokens or epoch are replaced.
    """
    levels = list(mix.levels)
    docs = docs.drop("tokens", "epoch")
    order = F.xxhash64(F.lit(mix.seed), F.col(id_col))
    counted = docs.withColumn("tokens", tokens).withColumn("_order", order).withColumn("_salt", F.shiftrightunsigned("_order", 56).cast("int"))
    salted = counted.groupBy(*levels, "_salt").agg(F.sum("tokens").alias("_tokens"))
    leaves = salted.groupBy(*levels).agg(F.sum("_tokens").alias("tokens"))
    quotas = leaf_quotas(leaves, mix).select(*[F.col(c).alias(f"_q{i}") for i, c in enumerate(levels)], "quota", F.col("tokens").alias("_supply"))
    earlier = Window.partitionBy(*levels).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = (salted.withColumn("_start", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)))
              .join(quotas, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_q{i}")) for i, c in enumerate(levels)]))
              .select(*[F.col(c).alias(f"_l{i}") for i, c in enumerate(levels)], F.col("_salt").alias("_group"), "_start", "quota", "_supply"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_l{i}")) for i, c in enumerate(levels)])
    running = F.col("_start") + F.sum("tokens").over(
        Window.partitionBy(*levels, "_salt").orderBy("_order", id_col).rowsBetween(Window.unboundedPreceding, 0))
    full = F.when(F.col("_supply") > 0, F.expr("quota div _supply")).otherwise(0)
    times = F.col("_full") + (F.col("_running") <= F.col("quota") - F.col("_full") * F.col("_supply")).cast("long")
    return (counted.join(starts, same & (F.col("_salt") == F.col("_group")))
            .withColumn("_running", running).withColumn("_full", full).withColumn("_times", F.least(times, F.lit(mix.epochs)))
            .filter("_times > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times").cast("int") - 1)))
            .select(*docs.columns, "tokens", "epoch"))
