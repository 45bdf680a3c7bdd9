"""Anomaly scoring to detect fraud and point-of-sale errors in orders.

Aggregations build baseline profiles of each store's prices, hours and quantities, and of each customer's behaviour.
Each component score is the log-likelihood ratio of a typical order to the scored one, so the components
share a scale and can be summed. Profiles with few observations fall back on, or shrink toward, a broader profile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    hour,
    lit,
    log,
    log1p,
    map_from_entries,
    nvl,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from brewline.functions.keys import has_known_customer
from brewline.operators.joins import prepare_lookup_table
from brewline.sources.workspace import materialize

# An order is flagged when it is about 400 times less likely than a typical one.
ANOMALY_THRESHOLD = 6.0

# Prior strength: a profile with this many orders has the same weight as the broader profile.
_PRIOR_ORDERS = 5
# Lower bounds on the spread of log price and log quantity, so a discount on a fixed-price drink is not flagged.
_MIN_PRICE_SPREAD = 0.2
_MIN_QUANTITY_SPREAD = 0.4
_IQR_PER_STDDEV = 1.349
_HOURS_PER_DAY = 24
_MENU_ITEM_KEYS = ["store_id", "drink"]
_CUSTOMER_STORE_KEYS = ["customer_id", "store_id"]


def order_anomaly_scores(
    orders: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add component scores, their sum ``anomaly_score``, ``is_anomaly`` and, for anomalies, the main ``reason``.

    Baselines are computed from ``history``, which defaults to the orders being scored.
    """
    history = orders if history is None else history
    customer_stores = materialize(
        history.filter(has_known_customer())
        .groupBy("customer_id", "store_id")
        .agg(
            count("*").alias("orders_here"),
            count(_log_quantity()).alias("counted"),
            F.sum(_log_quantity()).alias("log_cups"),
            count_if(col("quantity") < 0).alias("refunds"),
        )
    )
    # Walk-in and anonymous orders never match a customer and would skew these joins by landing in one partition.
    known_customer_orders = (
        orders.filter(has_known_customer())
        .join(
            prepare_lookup_table(_customer_profiles(customer_stores)),
            "customer_id",
            "left",
        )
        .join(
            prepare_lookup_table(
                customer_stores.select(*_CUSTOMER_STORE_KEYS, "orders_here")
            ),
            _CUSTOMER_STORE_KEYS,
            "left",
        )
    )
    enriched = (
        known_customer_orders.unionByName(
            orders.filter(~has_known_customer().eqNullSafe(True)),
            allowMissingColumns=True,
        )
        .join(
            prepare_lookup_table(_price_profiles(history, ["drink"], "chain_price")),
            "drink",
            "left",
        )
        .join(
            prepare_lookup_table(
                _price_profiles(history, _MENU_ITEM_KEYS, "store_price")
            ),
            _MENU_ITEM_KEYS,
            "left",
        )
        .join(prepare_lookup_table(_store_profiles(history)), "store_id", "left")
    )

    components = {
        "price": _price_score(),
        "quantity": _quantity_score(),
        "hour": _hour_score(),
        "store": _store_score(),
        "refund": _refund_score(),
    }
    scored = enriched.select(
        *orders.columns,
        *(
            greatest(value, lit(0.0)).alias(f"{name}_surprise")
            for name, value in components.items()
        ),
    )
    score = sum(col(f"{name}_surprise") for name in components)
    top_component = greatest(
        *(
            struct(col(f"{n}_surprise").alias("size"), lit(n).alias("name"))
            for n in components
        )
    )
    is_anomaly = score >= ANOMALY_THRESHOLD
    reason = when(is_anomaly, top_component["name"])
    return scored.withColumns(
        {"anomaly_score": score, "is_anomaly": is_anomaly, "reason": reason}
    )


def _price_profiles(history: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Compute the median and IQR-based spread of the log price per key. Both are robust to outliers."""
    quartiles = percentile_approx(log1p("price"), [0.25, 0.5, 0.75], 200)
    spread = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(_MIN_PRICE_SPREAD)
    )
    profile = struct(quartiles[1].alias("centre"), spread.alias("spread"))
    return (
        history.groupBy(*keys)
        .agg(when(count("*") >= _PRIOR_ORDERS, profile).alias(output_col))
        .dropna()
    )


def _store_profiles(history: DataFrame) -> DataFrame:
    hourly_stats = history.groupBy("store_id", hour("order_ts").alias("hour")).agg(
        count("*").alias("orders"),
        count(_log_quantity()).alias("counted"),
        F.sum(_log_quantity()).alias("log_cups"),
        F.sum(_log_quantity() ** 2).alias("squares"),
        F.sum(log1p("price")).alias("log_price"),
        count_if(col("quantity") < 0).alias("refunds"),
    )
    mean_log_quantity = try_divide(F.sum("log_cups"), F.sum("counted"))
    variance = try_divide(F.sum("squares"), F.sum("counted")) - mean_log_quantity**2
    profile = struct(
        map_from_entries(collect_list(struct("hour", "orders"))).alias("orders_at"),
        F.sum("orders").alias("orders"),
        mean_log_quantity.alias("cups"),
        sqrt(greatest(variance, lit(_MIN_QUANTITY_SPREAD**2))).alias("cups_spread"),
        (F.sum("log_price") / F.sum("orders")).alias("price"),
        ((F.sum("refunds") + 1) / (F.sum("orders") + 2)).alias("refund_rate"),
    )
    return hourly_stats.groupBy("store_id").agg(profile.alias("store"))


def _customer_profiles(customer_stores: DataFrame) -> DataFrame:
    profile = struct(
        F.sum("orders_here").alias("orders"),
        count("*").alias("stores"),
        *(F.sum(name).alias(name) for name in ("counted", "log_cups", "refunds")),
    )
    return customer_stores.groupBy("customer_id").agg(profile.alias("customer"))


def _price_score() -> Column:
    """Score the price against the first available baseline: store and drink, drink, or store with a wide spread."""
    store_fallback = struct(
        col("store.price").alias("centre"), lit(2 * _MIN_PRICE_SPREAD).alias("spread")
    )
    baseline = coalesce("store_price", "chain_price", store_fallback)
    return _student_t_score((log1p("price") - baseline["centre"]) / baseline["spread"])


def _quantity_score() -> Column:
    """Score quantities above the customer's smoothed mean. A zero quantity is always a point-of-sale error."""
    prior = _PRIOR_ORDERS * col("store.cups")
    customer_mean = (col("customer.log_cups") + prior) / (
        col("customer.counted") + _PRIOR_ORDERS
    )
    excess = greatest(_log_quantity() - coalesce(customer_mean, "store.cups"), lit(0.0))
    return when(col("quantity") == 0, ANOMALY_THRESHOLD).otherwise(
        _student_t_score(excess / col("store.cups_spread"))
    )


def _hour_score() -> Column:
    """Score how rare the order's hour is for the store, relative to a uniform distribution over the day."""
    orders_in_hour = nvl(col("store.orders_at")[hour("order_ts")], lit(0))
    return log((col("store.orders") / _HOURS_PER_DAY + 1) / (orders_in_hour + 1))


def _store_score() -> Column:
    """Score how rarely the customer uses this store, relative to their mean order count per store."""
    return log(
        (col("customer.orders") / col("customer.stores") + 1)
        / (nvl("orders_here", lit(0)) + 1)
    )


def _refund_score() -> Column:
    """Score a refund by Poisson deviance if the customer has more refunds than the store's rate predicts."""
    refunds = col("customer.refunds")
    expected = col("customer.orders") * col("store.refund_rate")
    deviance = refunds * log(refunds / expected) - (refunds - expected)
    return when((col("quantity") < 0) & (refunds > expected), deviance)


def _student_t_score(z_score: Column) -> Column:
    """Score using Student's t with four degrees of freedom, whose heavy tails fit orders better than a Gaussian."""
    return 2.5 * log1p(z_score**2 / 4)


def _log_quantity() -> Column:
    return log(F.abs(col("quantity").cast("long")))
