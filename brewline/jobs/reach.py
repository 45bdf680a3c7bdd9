"""Daily customer sketches per drink, used to estimate reach without rescanning orders."""

from pyspark.sql import DataFrame, SparkSession

from brewline.reports.estimates import approx_weekly_drink_reach, daily_drink_sketches
from brewline.schemas import BINARY, DATE, STRING, build_schema
from brewline.sources.partitioned import PartitionedTable

_SKETCH_SCHEMA = build_schema(drink=STRING, customers=BINARY, order_date=DATE)


def save_drink_sketches(orders: DataFrame, path: str) -> None:
    """Save one sketch per drink and date. The orders must cover complete days; other dates are preserved."""
    _sketch_table(orders.sparkSession, path).replace_partitions(
        daily_drink_sketches(orders)
    )


def weekly_drink_reach(spark: SparkSession, path: str) -> DataFrame:
    """Estimate weekly and cumulative distinct customers per drink, using only the saved sketches."""
    return approx_weekly_drink_reach(_sketch_table(spark, path).read())


def _sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, _SKETCH_SCHEMA, ("order_date",))
