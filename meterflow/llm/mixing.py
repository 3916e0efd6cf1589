"""Mixing sources to target weights by a budget that is passed down a tree.

Documents lie in a tree, for example domain, language, source. The token budget is
divided among the children of each node by weight. A child that has too few tokens gets
all it has, and what it leaves goes to its siblings by weight; only what all of them
together cannot use stays with the parent's siblings. Each leaf then gives its documents
in a seeded random order, a new one for every epoch, up to its budget.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import carried, given, stored

#: Each leaf's random order is cut into 2**ORDER_BITS parts; only one of them is sorted.
ORDER_BITS = 10


def word_count(text: str | Column = "text") -> Column:
    """The words of a text between ASCII white space, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _path(levels: Sequence[str]) -> Column:
    """A node's place in the tree as text, nulls told apart from empty names."""
    return F.to_json(F.array(*[F.col(name).cast("string") for name in levels])) if levels else F.lit("[]")


def _weight(path: Column, weights: Mapping[tuple, float]) -> Column:
    """The weight of a node, 1 when none is given."""
    known = [
        x
        for names, weight in weights.items()
        for x in (F.lit(json.dumps(list(names), separators=(",", ":"), ensure_ascii=False)), F.lit(float(weight)))
    ]
    return F.coalesce(F.create_map(*known)[path], F.lit(1.0)) if known else F.lit(1.0)


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], total: float, max_epochs: int) -> DataFrame:
    """The token budget of every leaf: (leaf, tokens, budget).

    ``leaves`` has the level columns and ``tokens``. ``weights`` maps paths such as
    ``("web", "en")`` to weights among siblings; a weight of 0 leaves a node out. No leaf
    gets more than ``max_epochs`` times its tokens, and all together get ``total``, or
    less if there is not enough.
    """
    paths = [_path(levels[:depth]) for depth in range(len(levels) + 1)]
    wanted = F.lit(True)
    for path in paths[1:]:
        wanted = wanted & (_weight(path, weights) > 0)
    nodes = leaves.select(
        *[path.alias(f"at{depth}") for depth, path in enumerate(paths)],
        "tokens",
        F.when(wanted, F.col("tokens") * max_epochs).otherwise(0).cast("double").alias("room"),
    )
    nodes = stored(nodes, "mixing-leaves")
    budgets = nodes.groupBy("at0").agg(F.least(F.sum("room"), F.lit(float(total))).alias("budget"))
    for depth in range(1, len(paths)):
        parent, node = f"at{depth - 1}", f"at{depth}"
        siblings = Window.partitionBy(parent)
        sooner_full = siblings.orderBy(F.col("room") / F.col("weight"), node)
        until = sooner_full.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        shares = nodes.groupBy(parent, node).agg(F.sum("room").alias("room"))
        shares = (
            shares.withColumn("weight", _weight(F.col(node), weights))
            .where("room > 0")
            .join(budgets, parent)
            .withColumn("taken", F.sum("room").over(until))
            .withColumn("others", F.sum("weight").over(siblings) - F.sum("weight").over(until))
            # A node is full if, at the level that fills it, its siblings fit in the budget too.
            .withColumn("full", F.col("taken") + F.col("room") / F.col("weight") * F.col("others") <= F.col("budget") * (1 + 1e-12))
            .withColumn("by_full", F.coalesce(F.max(F.when(F.col("full"), F.col("taken"))).over(siblings), F.lit(0.0)))
            .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings))
        )
        share = (F.col("budget") - F.col("by_full")) * F.col("weight") / F.col("open_weight")
        budgets = shares.select(node, F.when(F.col("full"), F.col("room")).otherwise(share).alias("budget"))
    leaf = f"at{len(levels)}"
    return nodes.groupBy(leaf).agg(F.sum("tokens").alias("tokens")).join(budgets, leaf).withColumnRenamed(leaf, "leaf")


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[tuple, float],
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """``docs`` mixed to target weights, with the columns ``epoch`` (from 1) and ``tokens``.

    ``levels`` are the columns of the tree from the top down; null is a name of its own.
    The budget is ``budget_share`` of all tokens, which are words unless ``tokens`` says
    otherwise. A document comes once for each epoch that takes it. Within an epoch a leaf
    gives the longest run of its random order that stays within the budget; repeated rows
    (equal doc_id and text) are taken or left together. An empty table gives an empty one.
    If ``docs`` has a column called ``epoch`` or ``tokens``, it stays and none is added.

    Only numbers are shuffled, not texts. A leaf with a third of all documents is summed
    by parts of its random order, and the budget is settled inside one part.
    """
    measured = docs.select(
        *carried(docs),
        *levels,
        _path(levels).alias("_leaf"),
        (word_count() if tokens is None else tokens).alias("_tokens"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("_key"),
    )
    narrow = stored(measured.select("_leaf", *levels, "_tokens", "_key"), "mixing-documents")
    total = (narrow.agg(F.sum("_tokens")).first()[0] or 0) * budget_share
    leaves = narrow.groupBy(*levels).agg(F.sum("_tokens").alias("tokens"))
    order = F.xxhash64("_key", "epochs")
    part = F.shiftright(order, 64 - ORDER_BITS)
    plan = leaf_budgets(leaves, levels, weights, total, max_epochs).select(
        F.col("leaf").alias("_leaf"),
        F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("epochs"),
        "tokens",
        "budget",
    )
    plan = stored(
        plan.select("_leaf", "epochs", F.greatest(F.col("budget") - F.col("epochs") * F.col("tokens"), F.lit(0.0)).alias("rest")),
        "mixing-plan",
    )
    placed = narrow.join(plan, "_leaf").select("_leaf", "rest", "_tokens", order.alias("order"), part.alias("part"))
    parts = placed.groupBy("_leaf", "rest", "part").agg(F.sum("_tokens").alias("tokens"))
    up_to = F.sum("tokens").over(Window.partitionBy("_leaf").orderBy("part"))
    crossing = (
        parts.withColumn("before", up_to - F.col("tokens"))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
        .select("_leaf", "part", "before")
    )
    within = F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy("order"))
    last = (
        placed.join(crossing, ["_leaf", "part"])
        .withColumn("fits", F.col("before") + within <= F.col("rest"))
        .groupBy("_leaf", "part")
        .agg(F.max(F.when(F.col("fits"), F.col("order"))).alias("last"))
    )
    limits = stored(plan.join(last.withColumnRenamed("part", "last_part"), "_leaf", "left"), "mixing-limits")
    once_more = (part < F.col("last_part")) | F.coalesce(order <= F.col("last"), F.lit(False))
    times = F.col("epochs") + F.when(once_more, 1).otherwise(0)
    chosen = measured.join(limits, "_leaf").withColumn("_times", times.cast("int")).where("_times > 0")
    repeated = chosen.select("*", F.explode(F.sequence(F.lit(1), "_times")).alias("epoch"))
    new = {"epoch": F.col("epoch"), "tokens": F.col("_tokens").alias("tokens")}
    return repeated.select(*given(docs.columns), *[column for name, column in new.items() if name not in docs.columns])
