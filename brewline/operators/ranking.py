"""Exact ranks, medians and running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from brewline.sources.workspace import materialize

# Values in the same bucket differ by less than 0.5%.
_BUCKETS_PER_LOG_UNIT = 256


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank each group's distinct values, returning their count (``copies``), ``rows_before`` and ``group_rows``.

    To avoid sorting a whole group, values are bucketed on a log scale, which requires no knowledge of their
    range. Each bucket is sorted independently, and a cumulative sum of the bucket counts gives its starting
    offset. Keys and values must not be null.
    """
    bucket = (signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT).cast(
        "long"
    )
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumn("_bucket", bucket)
    )
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        value_counts.groupBy(*keys, "_bucket")
        .agg(F.sum("copies").alias("_rows"))
        .select(
            *keys,
            "_bucket",
            (F.sum("_rows").over(group_window.orderBy("_bucket")) - col("_rows")).alias(
                "_start"
            ),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    rows_before = col("_start") + F.sum("copies").over(bucket_window) - col("copies")
    return value_counts.join(bucket_offsets, [*keys, "_bucket"]).select(
        *keys, value_col, "copies", rows_before.alias("rows_before"), "group_rows"
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``least``, ``median`` and ``greatest`` value.

    Unlike Spark's ``median``, this does not hold a whole group in memory.
    """

    def value_at(position: Column) -> Column:
        covers_position = (col("rows_before") <= position) & (
            position < col("rows_before") + col("copies")
        )
        return F.max(when(covers_position, col(value_col)))

    median = (
        value_at(expr("(group_rows - 1) div 2")) + value_at(expr("group_rows div 2"))
    ) / 2
    return (
        rank_distinct_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.min(value_col).alias("least"),
            median.alias("median"),
            F.max(value_col).alias("greatest"),
        )
    )


def running_total(
    df: DataFrame, order_by: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows, without sorting the table in a single task.

    Rows are range-partitioned by ``order_by``, which must have no ties. Each partition is summed independently,
    and a cumulative sum of the partition totals gives its starting offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        "_range",
        (F.sum("_total").over(Window.orderBy("_range")) - col("_total")).alias(
            "_start"
        ),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_sum = (
        col("_start") + F.sum(value_col).over(running_window) - col(value_col)
    )
    # Safe to broadcast: at most one row per shuffle partition.
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, preceding_sum.alias(output_col)
    )
