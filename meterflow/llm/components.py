"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, root).

    ``links`` has two long columns ``a`` and ``b``; loops and repeated links are
    allowed. ``root`` is one node of the component, the same for all its nodes; nodes
    without a link to another node are not returned.

    Each round sends every node to its smallest neighbour (or itself) and replaces the
    links by links between those targets. Components stay connected and lose at least
    their largest node, about half of the nodes when node numbers are random, so few
    rounds are needed. A node with very many links is reduced by a partial minimum
    before the shuffle. The hops of all rounds are then joined into one.
    """
    hops = []
    links = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    while True:
        links = stored(links, "component-links")
        if links.isEmpty():
            break
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(links.select("b", "a"))
        hop = stored(
            ends.groupBy("node").agg(F.least("node", F.min("other")).alias("root")),
            "component-hops",
        )
        hops.append(hop)
        links = (
            links.join(hop.select(F.col("node").alias("a"), F.col("root").alias("to_a")), "a")
            .join(hop.select(F.col("node").alias("b"), F.col("root").alias("to_b")), "b")
            .where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
    if not hops:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = hops[0]
    for hop in hops[1:]:
        following = hop.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(following, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found
