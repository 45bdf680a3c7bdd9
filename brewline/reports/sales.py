"""Revenue and popularity by store, drink, channel and hour.

All rows are included, even duplicates and refunds, and counts are row counts rather than quantities. Each report
uses map-side partial aggregation, so data skew from a high-volume store adds no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    grouping_id,
    row_number,
    when,
)

from brewline.functions.clock import hour_of_day, order_date
from brewline.functions.money import from_cents, money_sum, price_sum, to_cents

DIMENSIONS = ("store_id", "drink", "system")

_OVERVIEW_GROUPING_SETS = {
    "store": ["store_id"],
    "drink": ["drink"],
    "store_drink": ["store_id", "drink"],
    "channel": ["system"],
    "hour": ["hour_of_day"],
    "partition": ["store_id", "order_date"],
}


def sort_report(report: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort a report by ``measure`` descending, nulls last. ``keys`` break ties to make the order deterministic."""
    return report.orderBy(
        desc_nulls_last(measure), *(asc_nulls_last(key) for key in keys)
    )


def preview(df: DataFrame, n: int = 5, order_by: str | None = None) -> DataFrame:
    """Return ``n`` arbitrary rows, or the top ``n`` by ``order_by`` for a deterministic preview."""
    if order_by is not None:
        df = sort_report(
            df, order_by, [name for name in df.columns if name != order_by]
        )
    return df.limit(n)


def total_revenue() -> Column:
    """Return the ``total_revenue`` aggregate expression, exact to the cent."""
    return money_sum(col("revenue")).alias("total_revenue")


def order_totals(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``orders`` count and ``total_revenue``, grouped by ``keys``."""
    return orders.groupBy(*keys).agg(count("*").alias("orders"), total_revenue())


def batch_revenue_by_store(curated: DataFrame) -> DataFrame:
    """Return revenue per store, unsorted."""
    return curated.groupBy("store_id").agg(total_revenue())


def batch_revenue_by_drink(curated: DataFrame) -> DataFrame:
    """Return revenue per drink, unsorted."""
    return curated.groupBy("drink").agg(total_revenue())


def batch_revenue_by_system(curated: DataFrame) -> DataFrame:
    """Return revenue per sales channel, unsorted."""
    return curated.groupBy("system").agg(total_revenue())


def batch_revenue_summaries(curated: DataFrame) -> DataFrame:
    """Compute revenue by store, by drink and by channel in one scan, keyed by ``dimension`` and ``member``."""
    unpivoted = curated.unpivot(["revenue"], list(DIMENSIONS), "dimension", "member")
    return unpivoted.groupBy("dimension", "member").agg(total_revenue())


def loaded_row_count(orders: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return orders.agg(count("*").alias("row_count"))


def revenue_by_store(orders: DataFrame) -> DataFrame:
    """Return revenue per store, highest first."""
    return sort_report(batch_revenue_by_store(orders), "total_revenue", ["store_id"])


def store_performance(orders: DataFrame) -> DataFrame:
    """Return order count and revenue per store, highest revenue first."""
    return sort_report(
        order_totals(orders, ["store_id"]), "total_revenue", ["store_id"]
    )


def popular_drinks(orders: DataFrame) -> DataFrame:
    """Return order count and sum of unit prices (ignoring quantity) per drink, highest count first."""
    drink_totals = orders.groupBy("drink").agg(
        count("order_id").alias("no_of_orders"),
        price_sum(col("price")).alias("total_price"),
    )
    return sort_report(drink_totals, "no_of_orders", ["drink"])


def drink_revenue_by_store(orders: DataFrame) -> DataFrame:
    """Return order count and revenue per drink and store, highest revenue first."""
    totals = orders.groupBy("drink", "store_id").agg(
        count("store_id").alias("no_of_orders"), total_revenue()
    )
    return sort_report(totals, "total_revenue", ["drink", "store_id"])


def popular_drinks_by_store(orders: DataFrame) -> DataFrame:
    """Return order count per store and drink, highest first."""
    return sort_report(
        _count_orders_by_store_and_drink(orders), "times_ordered", ["store_id", "drink"]
    )


def orders_by_channel(orders: DataFrame) -> DataFrame:
    """Return order count and revenue per sales channel, highest revenue first."""
    channel_totals = orders.groupBy("system").agg(
        count("order_id").alias("no_of_orders"), total_revenue()
    )
    return sort_report(channel_totals, "total_revenue", ["system"])


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Return order count per hour of day across all dates, highest first."""
    grouped_by_hour = orders.groupBy(hour_of_day(col("order_ts")).alias("hour_of_day"))
    return sort_report(
        grouped_by_hour.agg(count("order_id").alias("no_of_orders")),
        "no_of_orders",
        ["hour_of_day"],
    )


def peak_hours(orders: DataFrame) -> DataFrame:
    """Return row count per ``hour`` of day across all dates, highest first."""
    grouped_by_hour = orders.groupBy(hour_of_day(col("order_ts")).alias("hour"))
    return sort_report(
        grouped_by_hour.agg(count("*").alias("orders")), "orders", ["hour"]
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate order count, cups and revenue over every combination of store, drink and channel.

    ``level`` is the grouping ID (store = 4, drink = 2, channel = 1 when rolled up), which distinguishes subtotals
    from real nulls. Orders are pre-aggregated so the cube's 8x row expansion applies only to the finest-grain totals.
    """
    base_totals = orders.groupBy(*DIMENSIONS).agg(
        count("*").alias("orders"),
        F.sum("quantity").alias("cups"),
        F.sum(to_cents(col("revenue"))).alias("cents"),
    )
    cube = base_totals.cube(*DIMENSIONS).agg(
        grouping_id().cast("int").alias("level"),
        F.sum("orders").alias("orders"),
        F.sum("cups").alias("cups"),
        from_cents(F.sum("cents")).alias("total_revenue"),
    )
    return cube.select("level", *DIMENSIONS, "orders", "cups", "total_revenue")


def sales_overview(orders: DataFrame) -> DataFrame:
    """Compute order count, sum of unit prices and revenue for several grouping sets in one scan.

    The grouping sets are store, drink, (store, drink), channel, hour and (store, date).
    """
    keys = [*DIMENSIONS, "hour_of_day", "order_date"]
    order_ts = col("order_ts")
    report_labels = [
        when(
            grouping_id()
            == sum(
                2**bit
                for bit, key in enumerate(reversed(keys))
                if key not in grouping_set
            ),
            name,
        )
        for name, grouping_set in _OVERVIEW_GROUPING_SETS.items()
    ]
    measures = (
        count("*").alias("orders"),
        price_sum(col("price")).alias("total_price"),
        total_revenue(),
    )
    enriched_orders = orders.withColumns(
        {"hour_of_day": hour_of_day(order_ts), "order_date": order_date(order_ts)}
    )
    totals = enriched_orders.groupingSets(
        list(_OVERVIEW_GROUPING_SETS.values()), *keys
    ).agg(coalesce(*report_labels).alias("report"), *measures)
    return totals.select("report", *keys, "orders", "total_price", "total_revenue")


def top_drinks_per_store(orders: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each store's ``top_n`` most ordered drinks and their share of its orders with a non-null drink.

    Store totals are aggregated separately, which lets Spark apply the per-store limit before
    the shuffle.
    """
    counts = _count_orders_by_store_and_drink(
        orders.dropna(subset=["store_id", "drink"])
    )
    rank_window = Window.partitionBy("store_id").orderBy(desc("times_ordered"), "drink")
    top_drinks = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    store_totals = counts.groupBy("store_id").agg(
        F.sum("times_ordered").alias("store_orders")
    )
    share = col("times_ordered") / col("store_orders")
    return top_drinks.join(store_totals, "store_id").select(
        "store_id", "place", "drink", "times_ordered", share.alias("share")
    )


def _count_orders_by_store_and_drink(orders: DataFrame) -> DataFrame:
    return orders.groupBy("store_id", "drink").agg(count("*").alias("times_ordered"))
