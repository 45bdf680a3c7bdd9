"""Pricing and refund reports derived from orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    struct,
)

from brewline.functions.clock import DAY
from brewline.operators.joins import as_of_join, prepare_lookup_table
from brewline.operators.ranking import exact_median
from brewline.sources.workspace import materialize

_MENU_ITEM_KEYS = ["store_id", "drink"]


def price_outliers(orders: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below the exact median for their store and drink."""
    priced_orders = _filter_priced_orders(orders)
    upper_bound = col("median") * factor
    lower_bound = col("median") / factor
    medians = exact_median(priced_orders, _MENU_ITEM_KEYS, "price")
    items_with_outliers = medians.filter(
        (col("greatest") > upper_bound) | (col("least") < lower_bound)
    ).select(*_MENU_ITEM_KEYS, "median")
    return (
        priced_orders.join(prepare_lookup_table(items_with_outliers), _MENU_ITEM_KEYS)
        .filter((col("price") > upper_bound) | (col("price") < lower_bound))
        .select(
            "order_id",
            *_MENU_ITEM_KEYS,
            "order_ts",
            "price",
            col("median").alias("median_price"),
        )
    )


def menu_price_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each store and drink.

    The daily price is the most frequently charged one, with ties broken by the lowest price.
    """
    daily_prices = (
        _filter_priced_orders(orders)
        .groupBy(
            *_MENU_ITEM_KEYS, col("order_ts").cast("date").alias("valid_from"), "price"
        )
        .count()
        .groupBy(*_MENU_ITEM_KEYS, "valid_from")
        .agg(
            F.min(struct((-col("count")).alias("rank"), "price"))["price"].alias(
                "price"
            )
        )
    )
    date_window = Window.partitionBy(*_MENU_ITEM_KEYS).orderBy("valid_from")
    price_changes = daily_prices.withColumns(
        {
            "day": row_number().over(date_window).cast("long"),
            "days": count("*").over(Window.partitionBy(*_MENU_ITEM_KEYS)),
            "is_change": ~col("price").eqNullSafe(lag("price").over(date_window)),
        }
    ).filter("is_change")
    next_change_day = coalesce(lead("day").over(date_window), col("days") + 1)
    return price_changes.select(
        *_MENU_ITEM_KEYS,
        "valid_from",
        lead("valid_from").over(date_window).alias("valid_until"),
        "price",
        (next_change_day - col("day")).alias("days_seen"),
    )


def price_elasticity(orders: DataFrame, min_orders: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price for each drink, in a single aggregation."""
    log_quantity = log("quantity")
    log_price = log("price")
    has_variance = (F.min("price") < F.max("price")) & (
        F.min("quantity") < F.max("quantity")
    )
    regressions = (
        _filter_priced_orders(orders)
        .filter(col("quantity") > 0)
        .groupBy("drink")
        .agg(
            count("*").alias("orders"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            regr_r2(log_quantity, log_price).alias("r_squared"),
            has_variance.alias("varies"),
        )
    )
    return regressions.filter((col("orders") >= min_orders) & col("varies")).drop(
        "varies"
    )


def refund_matching(orders: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Match each refund to the latest sale with the same store, drink and customer within ``lookback_days``."""
    join_keys = [*_MENU_ITEM_KEYS, "customer_id"]
    refunds = materialize(
        orders.filter(col("quantity") < 0).select(
            "order_id", *join_keys, "order_ts", "revenue"
        )
    )
    # Refunds are rare, so a semi join drops most sales before the as-of join sorts them by time.
    sales = (
        orders.filter(col("quantity") > 0)
        .join(
            prepare_lookup_table(refunds.select(*join_keys).distinct()),
            join_keys,
            "left_semi",
        )
        .select(
            *join_keys,
            col("order_ts").alias("sale_ts"),
            col("order_id").alias("sale_order_id"),
        )
    )
    matched = as_of_join(
        refunds, sales, join_keys, "order_ts", "sale_ts", lookback_days * DAY
    )
    return matched.select(
        "order_id", "store_id", "order_ts", "revenue", "sale_order_id", "sale_ts"
    )


def _filter_priced_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(col("drink").isNotNull() & (col("price") > 0))
