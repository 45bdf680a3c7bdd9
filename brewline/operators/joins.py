"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    lead,
    lit,
    nvl,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import AtomicType, StructField

from brewline.functions.clock import SECONDS_PER_MINUTE, interval, time_bucket
from brewline.schemas import BINARY, STRING
from brewline.sources.workspace import materialize, materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.brewline.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_FIELD_BYTES = 16


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a lookup table and choose a strategy for joining it to a much larger table.

    If its estimated size is within the broadcast limit, it is broadcast and the large table is not
    shuffled. Otherwise a sort-merge join is forced, regardless of the compressed file size, and
    adaptive query execution (AQE) splits skewed partitions across tasks.
    """
    materialized, metrics = materialize_with_metrics(
        df, size=F.sum(sum(map(_estimate_field_bytes, df.schema)))
    )
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return (
        broadcast(materialized)
        if (metrics["size"] or 0) <= limit
        else materialized.hint("merge")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance_seconds: int,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the nearest preceding right row with the same join keys.

    With ``forward``, match the nearest following row instead. Equal timestamps match, and rows more than
    ``tolerance_seconds`` away do not. Unmatched rows get null right columns. Ties are broken by the greatest
    values of the remaining right columns, or the least if ``forward``. Null keys never match.

    To avoid a many-to-many join, both sides are unioned into one timeline of distinct timestamps per key. One window
    fills matches within each minute, and a second, over one row per minute, carries them across minutes.
    """
    value_cols = [name for name in right.columns if name not in (*keys, right_time)]
    nearest, sort_order = (F.min, desc) if forward else (F.max, asc)

    right_events = right.select(
        *keys,
        col(right_time).alias(left_time),
        struct(right_time, *value_cols).alias("_offer")
    )
    left_events = left.select(*keys, left_time, lit(True).alias("_is_asked"))
    timeline = (
        right_events.unionByName(left_events, allowMissingColumns=True)
        .dropna(subset=[*keys, left_time])
        .groupBy(*keys, left_time)
        .agg(nearest("_offer").alias("_offer"), F.max("_is_asked").alias("_is_asked"))
        .withColumn("_minute", time_bucket(col(left_time), SECONDS_PER_MINUTE))
    )

    minute_window = Window.partitionBy(*keys, "_minute").orderBy(sort_order(left_time))
    window_cols = {
        "_offer": nearest("_offer").over(minute_window),
        "_is_last": lead(left_time).over(minute_window).isNull(),
    }
    filled = materialize(
        timeline.withColumns(window_cols).filter("_is_asked OR _is_last")
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("_minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = nearest("_offer").over(carry_window).alias("_carry")
    carry_by_minute = filled.filter("_is_last").select(*keys, "_minute", carry)

    match = coalesce("_offer", "_carry")
    matches = (
        filled.filter("_is_asked")
        .join(carry_by_minute, [*keys, "_minute"])
        .filter(
            F.abs(match[right_time] - col(left_time)) <= interval(tolerance_seconds)
        )
        .select(
            *keys,
            left_time,
            *(match[name].alias(name) for name in (right_time, *value_cols))
        )
    )
    return left.join(prepare_lookup_table(matches), [*keys, left_time], "left").select(
        *left.columns, right_time, *value_cols
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's size in bytes in a broadcast table. Nested values are sized by their JSON encoding."""
    if isinstance(field.dataType, AtomicType) and field.dataType not in (
        STRING,
        BINARY,
    ):
        return lit(_FIELD_BYTES)
    content = (
        col(field.name)
        if isinstance(field.dataType, AtomicType)
        else to_json(field.name)
    )
    return _FIELD_BYTES + nvl(octet_length(content), lit(0))
