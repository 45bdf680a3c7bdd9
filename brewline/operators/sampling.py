"""Exact-size sampling from groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from brewline.functions.clock import SECONDS_PER_MINUTE, time_bucket
from brewline.operators.joins import prepare_lookup_table

_COPIES_PER_CHUNK = 100_000


def systematic_sample(
    df: DataFrame, keys: Sequence[str], time_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample one in every ``one_in`` rows per group, rounded up, with a ``weight`` to scale results back up.

    Rows are selected at a fixed stride in time order, starting from a seeded offset. Every row, including each
    duplicate, is equally likely to be selected, and every period is represented proportionally. Per-minute counts
    identify the minutes that contain sampled rows, and only those are sorted, each independently. Keys and
    timestamps must not be null.
    """
    minute = time_bucket(col(time_col), SECONDS_PER_MINUTE).alias("_minute")
    group_window = Window.partitionBy(*keys)
    minute_counts = (
        df.groupBy(*keys, minute)
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_end": F.sum("_rows").over(group_window.orderBy("_minute")),
                "_total": F.sum("_rows").over(group_window),
            }
        )
    )

    sample_size = expr(f"(_total + {one_in - 1:d}) div {one_in:d}")
    start_offset = pmod(xxhash64(*keys, lit(seed)), col("_total"))

    def count_samples_up_to(position: Column) -> Column:
        return call_function(
            "div",
            position.cast("decimal(18,0)") * sample_size + start_offset,
            col("_total"),
        )

    # Number of samples among the ``_rows`` consecutive rows ending at position ``_end`` of the group.
    sample_count = count_samples_up_to(col("_end")) - count_samples_up_to(
        col("_end") - col("_rows")
    )
    minute_window = (
        Window.partitionBy(*keys, minute)
        .orderBy(time_col, *df.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_sample_counts = (
        df.select("*", minute)
        .join(
            prepare_lookup_table(minute_counts.filter(sample_count > 0)),
            [*keys, "_minute"],
        )
        .groupBy(*df.columns, "_total", (col("_end") - col("_rows")).alias("_before"))
        .agg(count("*").alias("_rows"))
        .withColumn("_end", col("_before") + F.sum("_rows").over(minute_window))
        .select(
            *df.columns,
            (col("_total") / sample_size).alias("weight"),
            sample_count.alias("_picks"),
        )
    )
    return _replicate_rows(with_sample_counts.filter("_picks > 0"), "_picks")


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times. Chunking keeps the exploded arrays small when the count is large."""
    chunk_start = explode(sequence(lit(1), col(count_col), lit(_COPIES_PER_CHUNK)))
    copy_index = explode(
        sequence("_chunk", least(col(count_col), col("_chunk") + _COPIES_PER_CHUNK - 1))
    )
    return (
        df.withColumn("_chunk", chunk_start)
        .withColumn("_copy", copy_index)
        .drop(count_col, "_chunk", "_copy")
    )
