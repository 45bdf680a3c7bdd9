"""Model queries. Predictive models train only on rows before a cutoff date and report the actual outcomes after it."""

from pyspark.sql import DataFrame, SparkSession

from brewline.models import anomalies, churn, forecast, tastes
from brewline.sources.dataset import served_orders


def store_demand_forecast(
    spark: SparkSession, data_dir: str, start_date: str = "2026-03-19"
) -> DataFrame:
    """Forecast one week of orders per store, alongside the actual and previous week's order counts."""
    return forecast.store_demand_forecast(served_orders(spark, data_dir), start_date)


def customer_churn_scores(
    spark: SparkSession, data_dir: str, as_of: str = "2026-03-12"
) -> DataFrame:
    """Predict each customer's probability of not ordering for two weeks, alongside the actual outcome."""
    return churn.customer_churn_scores(served_orders(spark, data_dir), as_of)


def customer_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by the drinks they order."""
    return tastes.customer_taste_segments(served_orders(spark, data_dir))


def drink_recommendations(
    spark: SparkSession, data_dir: str, as_of: str = "2026-03-12"
) -> DataFrame:
    """Recommend three drinks each customer has not ordered, based on customers with similar preferences."""
    return tastes.drink_recommendations(served_orders(spark, data_dir), as_of)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order for fraud and POS errors against its store and customer baselines."""
    return anomalies.order_anomaly_scores(served_orders(spark, data_dir))
