"""Low-cost approximate aggregates and samples, each with a documented error bound."""

from pyspark.sql import DataFrame, SparkSession

from brewline.jobs import reach
from brewline.operators.sampling import systematic_sample
from brewline.reports import estimates
from brewline.sources.dataset import served_orders
from brewline.sources.workspace import work_folder


def approx_store_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer counts per store and for the whole chain, within 5%."""
    return estimates.approx_store_customers(served_orders(spark, data_dir))


def approx_weekly_drink_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each drink's weekly and cumulative distinct customers, within 5%, from its saved daily sketches."""
    sketch_dir = work_folder(spark, "drink-sketches")
    reach.save_drink_sketches(served_orders(spark, data_dir), sketch_dir)
    return reach.weekly_drink_reach(spark, sketch_dir)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order values per store, within a rank error of 0.002."""
    return estimates.approx_order_value_quantiles(served_orders(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (store, drink) pairs with at least 0.1% of all orders. Count error is within 0.02% of all orders."""
    return estimates.approx_best_sellers(served_orders(spark, data_dir))


def store_order_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible audit sample of each store's orders (2% by default), with sampling weights."""
    return systematic_sample(
        served_orders(spark, data_dir), ["store_id"], "order_ts", one_in, seed
    )
