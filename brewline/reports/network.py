"""Graph reports on stores, which are connected by the known customers they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from brewline.functions.keys import has_known_customer
from brewline.operators.graph import connected_components, page_rank
from brewline.operators.joins import prepare_lookup_table
from brewline.operators.overlap import find_cooccurring_pairs
from brewline.operators.sequences import count_transitions
from brewline.sources.workspace import materialize


def store_trade_areas(orders: DataFrame, min_order_days: int = 3) -> DataFrame:
    """Assign each store to a trade area: its connected component, identified by the smallest store ID.

    Two stores have an edge if they share at least two regular customers. A customer is a regular at a store
    after ordering there on at least ``min_order_days`` distinct dates.
    """
    regular_customers = (
        orders.filter(has_known_customer())
        .groupBy(col("customer_id").alias("group"), col("store_id").alias("item"))
        .agg(count_distinct(col("order_ts").cast("date")).alias("days"))
        .filter(col("days") >= min_order_days)
        .withColumn("copies", lit(1))
    )
    edges = materialize(
        find_cooccurring_pairs(regular_customers).select(
            col("item").alias("source"), col("other").alias("target")
        )
    )
    components = connected_components(edges).toDF("store_id", "area_id")
    component_sizes = prepare_lookup_table(
        components.groupBy("area_id").agg(count("*").alias("area_stores"))
    )
    endpoints = edges.select(explode(array("source", "target")).alias("store_id"))
    return (
        orders.select("store_id")
        .distinct()
        .join(components.join(component_sizes, "area_id"), "store_id", "left")
        .join(
            endpoints.groupBy("store_id").agg(count("*").alias("linked_stores")),
            "store_id",
            "left",
        )
        .withColumn("area_id", coalesce("area_id", "store_id"))
        .fillna({"area_stores": 1, "linked_stores": 0})
    )


def store_flow_rank(orders: DataFrame, iterations: int = 20) -> DataFrame:
    """Score stores with PageRank, weighting edges by known customers' store-to-store transitions."""
    edges = materialize(
        count_transitions(
            orders.filter(has_known_customer()), "customer_id", "order_ts", "store_id"
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(F.sum("moves").alias("weight"))
    )
    scores = page_rank(
        orders.select(col("store_id").alias("node")).distinct(), edges, iterations
    )
    inbound_counts = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    outbound_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    return (
        scores.join(inbound_counts, "node", "left")
        .join(outbound_counts, "node", "left")
        .fillna({"moves_in": 0, "moves_out": 0})
        .select(col("node").alias("store_id"), "moves_in", "moves_out", "score")
    )
