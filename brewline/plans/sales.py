"""Sales queries for revenue and order volume."""

from pyspark.sql import DataFrame, SparkSession

from brewline.operators.curation import curate_orders
from brewline.plans.sql_terms import CURATED_CTE, TOTAL_REVENUE
from brewline.reports import sales
from brewline.sources.dataset import read_table, served_orders


def loaded_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the serving table as a post-load check."""
    return sales.loaded_row_count(served_orders(spark, data_dir))


LOADED_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM served_orders"


def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store, highest first."""
    return sales.revenue_by_store(served_orders(spark, data_dir))


REVENUE_BY_STORE_SQL = (
    f"SELECT store_id, {TOTAL_REVENUE} FROM served_orders GROUP BY ALL"
)


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per store."""
    return sales.store_performance(served_orders(spark, data_dir))


STORE_PERFORMANCE_SQL = f"SELECT store_id, count(*) AS orders, {TOTAL_REVENUE} FROM served_orders GROUP BY ALL"


def popular_drinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and summed unit price per drink, most ordered first."""
    return sales.popular_drinks(served_orders(spark, data_dir))


POPULAR_DRINKS_SQL = """
SELECT drink, count(order_id) AS no_of_orders, fsum(price) AS total_price FROM served_orders GROUP BY ALL"""


def drink_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by drink and store, highest revenue first."""
    return sales.drink_revenue_by_store(served_orders(spark, data_dir))


DRINK_REVENUE_BY_STORE_SQL = f"""
SELECT drink, store_id, count(*) AS no_of_orders, {TOTAL_REVENUE} FROM served_orders GROUP BY ALL"""


def popular_drinks_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by store and drink, most ordered first."""
    return sales.popular_drinks_by_store(served_orders(spark, data_dir))


POPULAR_DRINKS_BY_STORE_SQL = (
    "SELECT store_id, drink, count(*) AS times_ordered FROM served_orders GROUP BY ALL"
)


def orders_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per sales channel (POS and each app)."""
    return sales.orders_by_channel(served_orders(spark, data_dir))


ORDERS_BY_CHANNEL_SQL = f"""
SELECT system, count(order_id) AS no_of_orders, {TOTAL_REVENUE} FROM served_orders GROUP BY ALL"""


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by hour of day. ``peak_hours`` returns the same rows with different column names."""
    return sales.orders_by_hour(served_orders(spark, data_dir))


ORDERS_BY_HOUR_SQL = """
SELECT hour(order_ts)::INT AS hour_of_day, count(order_id) AS no_of_orders FROM served_orders GROUP BY ALL"""


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by hour of day, busiest first."""
    return sales.peak_hours(served_orders(spark, data_dir))


PEAK_HOURS_SQL = "SELECT hour(order_ts)::INT AS hour, count(*) AS orders FROM served_orders GROUP BY ALL"


def preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the latest ``n`` serving table rows. The ``preview`` and ``query`` commands also show the schema."""
    return sales.preview(served_orders(spark, data_dir), n, order_by="order_ts")


PREVIEW_SQL = """
SELECT * FROM served_orders
ORDER BY order_ts DESC, order_id, store_id, system, drink, quantity, price, revenue, customer_id LIMIT 10"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over store, drink and channel, including all subtotals and the grand total."""
    return sales.revenue_cube(served_orders(spark, data_dir))


REVENUE_CUBE_SQL = f"""
SELECT grouping(store_id, drink, system)::INT AS level, store_id, drink, system,
       count(*) AS orders, sum(quantity)::BIGINT AS cups, {TOTAL_REVENUE}
FROM served_orders GROUP BY CUBE (store_id, drink, system) HAVING count(*) > 0"""


def top_drinks_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's three most ordered drinks and their share of its orders."""
    return sales.top_drinks_per_store(served_orders(spark, data_dir))


TOP_DRINKS_PER_STORE_SQL = """
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, drink)::INT AS place, drink,
       count(*) AS times_ordered, count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM served_orders WHERE drink IS NOT NULL GROUP BY store_id, drink QUALIFY place <= 3"""


def batch_revenue_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw orders and return revenue by store, by drink and by sales channel in one DataFrame."""
    return sales.batch_revenue_summaries(_curate_raw_orders(spark, data_dir))


BATCH_REVENUE_SUMMARIES_SQL = f"""
WITH {CURATED_CTE}
SELECT 'store_id' AS dimension, store_id AS member, {TOTAL_REVENUE} FROM curated GROUP BY store_id
UNION ALL SELECT 'drink', drink, {TOTAL_REVENUE} FROM curated GROUP BY drink
UNION ALL SELECT 'system', system, {TOTAL_REVENUE} FROM curated GROUP BY system"""


def batch_revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw orders and return revenue by store."""
    return sales.batch_revenue_by_store(_curate_raw_orders(spark, data_dir))


BATCH_REVENUE_BY_STORE_SQL = (
    f"WITH {CURATED_CTE} SELECT store_id, {TOTAL_REVENUE} FROM curated GROUP BY ALL"
)


def batch_revenue_by_drink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw orders and return revenue by drink."""
    return sales.batch_revenue_by_drink(_curate_raw_orders(spark, data_dir))


BATCH_REVENUE_BY_DRINK_SQL = (
    f"WITH {CURATED_CTE} SELECT drink, {TOTAL_REVENUE} FROM curated GROUP BY ALL"
)


def batch_revenue_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw orders and return revenue by sales channel."""
    return sales.batch_revenue_by_system(_curate_raw_orders(spark, data_dir))


BATCH_REVENUE_BY_SYSTEM_SQL = (
    f"WITH {CURATED_CTE} SELECT system, {TOTAL_REVENUE} FROM curated GROUP BY ALL"
)


def _curate_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate_orders(read_table(spark, data_dir, "raw_orders"))
