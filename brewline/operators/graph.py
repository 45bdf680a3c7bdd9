"""Iterative join-based graph algorithms. Each iteration is materialized to shared storage, replacing the last."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    posexplode,
    when,
)

from brewline.sources.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node reachable over undirected ``source``-``target`` edges.

    Large-star and small-star steps (Kiveris et al., SoCC 2014) alternate until every component is a star.
    Unlike label propagation, this converges in few iterations even for a long chain.
    """
    non_loop_edges = edges.filter(col("source") != col("target"))
    links = materialize(
        non_loop_edges.select(
            greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        ).distinct()
    )
    while not _is_forest_of_stars(links):
        for step in (_large_star, _small_star):
            # Materialize the aggregate so it is a plain join input, which lets AQE split skewed partitions.
            least = materialize(
                links.groupBy(col("high").alias("via")).agg(F.min("low").alias("least"))
            )
            previous = links
            links = materialize(step(links, least))
            release_materialized(previous, least)
    return links.select(
        explode(array("high", "low")).alias("node"), col("low").alias("component")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Scores start uniform and sum to 1. Dangling nodes, which have no outgoing edges, distribute their score evenly
    to all nodes. Their total mass is a scalar, collected as a metric while the scores are materialized.
    """
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    nodes, counts = materialize_with_metrics(
        nodes.join(out_weights, "node", "left"),
        nodes=count("*"),
        dead_ends=count_if(col("outflow").isNull()),
    )
    node_count = max(counts["nodes"], 1)
    scores = nodes.withColumn("score", lit(1 / node_count))
    dangling_mass = counts["dead_ends"] / node_count

    # Skip iterating when there are no edges: every node is dangling, so the scores stay uniform.
    for _ in range(iterations if counts["dead_ends"] < counts["nodes"] else 0):
        edge_contributions = edges.join(scores, col("source") == col("node")).select(
            col("target").alias("node"),
            (damping * col("score") * col("weight") / col("outflow")).alias("score"),
        )
        base_scores = nodes.withColumn(
            "score", lit((1 - damping + damping * dangling_mass) / node_count)
        )
        contributions = base_scores.unionByName(
            edge_contributions, allowMissingColumns=True
        )
        previous = scores
        scores, metrics = materialize_with_metrics(
            contributions.groupBy("node").agg(
                F.max("outflow").alias("outflow"), F.sum("score").alias("score")
            ),
            stranded=F.sum(when(col("outflow").isNull(), col("score"))),
        )
        release_materialized(previous)
        dangling_mass = metrics["stranded"] or 0.0
    return scores.select("node", "score")


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = links.join(least, col("low") == col("via"), "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = links.join(least, col("high") == col("via"))
    leaf = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(leaf.alias("high"), col("least").alias("low")).distinct()


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("neighbours")
    )
    return degrees.filter("is_high = 1 AND neighbours > 1").isEmpty()
