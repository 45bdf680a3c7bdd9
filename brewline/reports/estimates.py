"""Approximate reports that use bounded-size sketches to avoid shuffling every customer or order."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    length,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    substr,
)

from brewline.functions.clock import week_start
from brewline.functions.keys import has_customer

# HyperLogLog with 2**14 registers: at most 16 KB and a standard error below 1%. Nearly exact at low cardinality.
SKETCH_PRECISION = 14
# Quantile summaries have a relative rank error of 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2500

# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_PARTITIONS = 256


def approx_store_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers per store, plus a chain-wide rollup row with a null ``store_id``."""
    store_sketches = (
        orders.filter(has_customer())
        .groupBy("store_id")
        .agg(count("*").alias("orders"), _customer_sketch())
    )
    return store_sketches.rollup("store_id").agg(
        F.sum("orders").alias("orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("est_customers"),
    )


def daily_drink_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable ``customers`` sketch per drink and date, so that new days can be added incrementally."""
    eligible_orders = orders.filter(has_customer() & col("drink").isNotNull())
    return eligible_orders.groupBy(
        "drink", col("order_ts").cast("date").alias("order_date")
    ).agg(_customer_sketch())


def approx_weekly_drink_reach(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct customers per drink using only ``daily_drink_sketches`` output."""
    weekly_sketches = sketches.groupBy(
        "drink", week_start(col("order_date")).alias("week_start")
    ).agg(
        count("*").cast("int").alias("days_sold"),
        hll_union_agg("customers").alias("customers"),
    )
    cumulative_window = (
        Window.partitionBy("drink")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weekly_sketches.select(
        "drink",
        "week_start",
        "days_sold",
        hll_sketch_estimate("customers").alias("est_week_customers"),
        hll_sketch_estimate(hll_union_agg("customers").over(cumulative_window)).alias(
            "est_total_customers"
        ),
    )


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each store's positive order values."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "revenue", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return (
        orders.filter(col("revenue") > 0)
        .groupBy("store_id")
        .agg(
            count("*").alias("orders"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def approx_best_sellers(
    orders: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find the (store, drink) pairs that account for at least ``min_share`` of all orders.

    The result may include false positives within the error margin of that threshold. Each task keeps one
    frequent-items sketch regardless of the number of pairs. Sketches are merged in two stages so that no
    single task receives all of them.
    """
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    share_threshold = min_share - max_error
    top_k = math.ceil(1 / (share_threshold - max_error))
    sketches = (
        orders.filter(col("drink").isNotNull())
        .select(
            pmod(spark_partition_id(), lit(_MERGE_PARTITIONS)).alias("merger"),
            concat(length("store_id"), lit(":"), "store_id", "drink").alias("pair"),
        )
        .groupBy("merger")
        .agg(
            count("*").alias("orders"),
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows, as there would be no sketches to combine.
    merged = sketches.groupBy(lit("chain")).agg(
        F.sum("orders").alias("total_orders"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("pairs"),
    )
    parts = split("item", ":", 2)
    store_id_length = parts[0].cast("int")
    store_and_drink = parts[1]
    return (
        merged.select("total_orders", inline("pairs"))
        .filter(col("count") >= share_threshold * col("total_orders"))
        .select(
            left(store_and_drink, store_id_length).alias("store_id"),
            substr(store_and_drink, store_id_length + 1).alias("drink"),
            col("count").alias("est_orders"),
            "total_orders",
        )
    )


def _customer_sketch() -> Column:
    return hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers")
