"""Market basket analysis. A basket is the set of drinks a known customer ordered in one store on one date."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from brewline.functions.keys import has_known_customer
from brewline.operators.joins import prepare_lookup_table
from brewline.operators.overlap import find_cooccurring_pairs
from brewline.sources.workspace import materialize_with_metrics


def build_drink_baskets(orders: DataFrame) -> DataFrame:
    """Return one row per basket with a sorted ``drinks`` array.

    Drinks ordered only once, such as those with free-text customizations, cannot reach minimum support and
    are excluded from the array. This bounds basket size by the menu size, regardless of the number of orders.
    """
    eligible_orders = orders.filter(has_known_customer() & col("drink").isNotNull())
    menu_drinks = (
        eligible_orders.groupBy("drink")
        .agg((count("*") > 1).alias("is_on_menu"))
        .filter("is_on_menu")
    )
    return (
        eligible_orders.join(prepare_lookup_table(menu_drinks), "drink", "left")
        .groupBy("customer_id", "store_id", col("order_ts").cast("date"))
        .agg(
            sort_array(collect_set(when(col("is_on_menu"), col("drink")))).alias(
                "drinks"
            )
        )
        .select("drinks")
    )


def drink_pair_affinity(orders: DataFrame) -> DataFrame:
    """Compute basket count, confidence and lift for drink pairs that co-occur in at least two baskets."""
    basket_counts = (
        build_drink_baskets(orders).groupBy("drinks").agg(count("*").alias("copies"))
    )
    basket_counts, metrics = materialize_with_metrics(
        basket_counts, baskets=F.sum("copies")
    )
    basket_items = basket_counts.select(
        sha2(to_json("drinks"), 256).alias("group"),
        "copies",
        explode("drinks").alias("item"),
    )

    directed_pairs = array(
        struct(col("item").alias("drink"), col("other").alias("other_drink")),
        struct(col("other").alias("drink"), col("item").alias("other_drink")),
    )
    pairs = find_cooccurring_pairs(basket_items).select(
        inline(directed_pairs), col("shared").alias("baskets")
    )
    item_counts = basket_items.groupBy("item").agg(F.sum("copies"))
    confidence = col("baskets") / col("with_drink")
    return (
        pairs.join(item_counts.toDF("drink", "with_drink"), "drink")
        .join(item_counts.toDF("other_drink", "with_other"), "other_drink")
        .select(
            "drink",
            "other_drink",
            "baskets",
            confidence.alias("confidence"),
            (confidence * (metrics["baskets"] or 0) / col("with_other")).alias("lift"),
        )
    )


def frequent_drink_sets(
    orders: DataFrame, support_denominator: int = 2000
) -> DataFrame:
    """Find frequent itemsets of two or more drinks.

    An itemset must appear in at least two baskets and have support of at least ``1 / support_denominator``.
    Parallel FP-growth finds itemsets of any size without enumerating the subsets of each basket.
    """
    baskets, metrics = materialize_with_metrics(
        build_drink_baskets(orders),
        baskets=count("*"),
        mixed=count_if(size("drinks") > 1),
    )
    min_count = max(2, math.ceil(metrics["baskets"] / support_denominator))
    # FP-growth rounds fractional support up to a whole count, so subtract 0.5 to avoid floating-point errors.
    min_support = (min_count - 0.5) / max(metrics["mixed"], min_count)
    multi_drink_baskets = baskets.filter(size("drinks") > 1)
    num_partitions = orders.sparkSession.sparkContext.defaultParallelism
    itemsets = (
        FPGrowth(
            itemsCol="drinks", minSupport=min_support, numPartitions=num_partitions
        )
        .fit(multi_drink_baskets)
        .freqItemsets
    )
    return itemsets.filter((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), "|").alias("drinks"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        try_divide("freq", lit(metrics["baskets"])).alias("support"),
    )
