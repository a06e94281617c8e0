"""Graph queries as iterative DataFrame jobs: team PageRank and player components.

Both iterate joins and aggregates over an edge table. The state is
checkpointed into the session's checkpoint folder every round, which cuts the
growing lineage and bounds the cost of recomputing a lost partition.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.llm.inputs import stored
from scorebook.operators import documents as D
from scorebook.operators import reports as R


def defeat_edges(docs: DataFrame, teams: DataFrame) -> DataFrame:
    """``src`` (loser) -> ``dst`` (winner) with the number of such results as ``w``."""
    r = R.match_results_base(docs, teams).where(
        F.col("team_01").isNotNull() & F.col("team_02").isNotNull() & (F.col("team_01") != F.col("team_02"))
        & F.col("winner").isin(F.col("team_01"), F.col("team_02"))
    )
    loser = F.when(F.col("winner") == F.col("team_01"), F.col("team_02")).otherwise(F.col("team_01"))
    return r.groupBy(loser.alias("src"), F.col("winner").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, check_every: int = 5) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    ``edges``: ``src, dst, w``. Returns ``node, rank``; without edges, no rows. The ranks' distance to their
    limit shrinks by ``damping`` a round, so the loop ends.
    """
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_total"))
    share = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_total")).alias("p")).checkpoint(eager=True)
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_out")).checkpoint(eager=True)
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    for round_no in itertools.count(1):
        flow = share.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("p") * F.col("rank")).alias("_in")
        )
        # Rank held by teams without out-edges is spread over every team: a
        # one-row total, joined on a constant key.
        dangling = (
            ranks.join(has_out, "node", "left")
            .where(F.col("_out").isNull())
            .agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_d"))
            .withColumn("_k", F.lit(1))
        )
        new = (
            nodes.join(flow, "node", "left")
            .withColumn("_k", F.lit(1))
            .join(F.broadcast(dangling), "_k")
            .select("node", (base + damping * (F.coalesce("_in", F.lit(0.0)) + F.col("_d") / n)).alias("rank"))
        )
        # Each round reads the previous ranks twice, so the ranks are stored
        # every round; otherwise the plan would double in size per round.
        new = new.checkpoint(eager=True)
        if round_no % check_every == 0:
            delta = new.join(ranks.withColumnRenamed("rank", "_old"), "node").agg(
                F.sum(F.abs(F.col("rank") - F.col("_old")))
            ).first()[0]
            ranks = new
            if delta < tol:
                break
        else:
            ranks = new
    return ranks


def team_pagerank(docs: DataFrame, teams: DataFrame) -> DataFrame:
    ranks = pagerank(defeat_edges(docs, teams))
    return ranks.select(F.col("node").alias("team"), "rank")


def player_edges(docs: DataFrame) -> DataFrame:
    """Undirected batter-bowler and batter-non-striker links between resolved ids, both directions."""
    dl = D.deliveries(docs, people=True, innings_carry=())
    pairs = dl.select(
        F.explode(
            F.array(
                F.struct(F.col("batter_id").alias("a"), F.col("bowler_id").alias("b")),
                F.struct(F.col("batter_id").alias("a"), F.col("non_striker_id").alias("b")),
            )
        ).alias("e")
    ).select("e.a", "e.b").where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    undirected = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return undirected.union(undirected.select(F.col("b").alias("a"), F.col("a").alias("b")))


def player_nodes(docs: DataFrame) -> DataFrame:
    dl = D.deliveries(docs, people=True, innings_carry=())
    ids = dl.select(F.explode(F.array("batter_id", "non_striker_id", "bowler_id")).alias("node"))
    return ids.where(F.col("node").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's component, by alternating large-star and small-star steps.

    ``nodes``: ``node``; ``edges``: ``a, b`` in either direction, repeats allowed. A large-star step links every
    greater neighbour of a node to its smallest neighbour, a small-star step does so for the smaller ones. Both
    keep components as they are and at least halve long chains, so the rounds grow with the logarithm of the
    longest path. The loop ends when each component is a star around its smallest node: every other node has one
    edge, and none leads to it.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = stored(links, "component-links")

    def unfinished(links: DataFrame) -> bool:
        ends = links.select("a", F.lit(1).alias("_out"), F.lit(0).alias("_in")).union(links.select("b", F.lit(0), F.lit(1)))
        ends = ends.groupBy("a").agg(F.sum("_out").alias("_out"), F.max("_in").alias("_in"))
        return ends.agg(F.coalesce(F.max(F.when(F.col("_out") > 0, F.col("_out") + F.col("_in"))), F.lit(0))).first()[0] > 1

    while unfinished(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("_low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        large = stored(large, "component-links")
        least = large.groupBy("a").agg(F.min("b").alias("_low"))
        small = large.join(least, "a").where("b != _low").select(F.col("b").alias("a"), F.col("_low").alias("b"))
        links = stored(small.union(least.select("a", F.col("_low").alias("b"))).distinct(), "component-links")
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("_root")), "node", "left").select(
        "node", F.coalesce("_root", "node").alias("label"))


def player_components(docs: DataFrame) -> DataFrame:
    labels = connected_components(player_nodes(docs), player_edges(docs))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("person_id"), F.col("label").alias("component"), "size"
    )
