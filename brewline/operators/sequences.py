"""Time-ordered operators: sessionization, state transitions and date gap filling.

A window partitioned only by customer would send a hot key, such as the walk-in account, to a single task. These
operators pre-aggregate rows into time buckets, so each key's sort is bounded by its time range, regardless of skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    inline,
    lag,
    last,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from brewline.functions.clock import SECONDS_PER_MINUTE, interval, time_bucket


def build_partial_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into partial sessions from ``first_ts`` to ``last_ts``, with additive measures.

    Events in a bucket of ``gap_seconds`` are always less than the session gap apart, so a plain aggregation suffices.
    """
    return (
        events.groupBy(*keys, time_bucket(col(time_col), gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("first_ts"),
            F.max(time_col).alias("last_ts"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .drop("_slot")
    )


def merge_sessions(
    partial_sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge each key's partial sessions that overlap or are less than the gap apart, summing their other columns.

    ``session_number`` starts at 1 for each key.
    """
    measure_cols = [
        name
        for name in partial_sessions.columns
        if name not in (*keys, "first_ts", "last_ts")
    ]
    key_window = Window.partitionBy(*keys).orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        col("first_ts") - previous_end >= interval(gap_seconds)
    )
    return (
        partial_sessions.withColumn("_opens", is_new_session.cast("long"))
        .withColumn("session_number", F.sum("_opens").over(key_window))
        .groupBy(*keys, "session_number")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per session. A session ends after at least ``gap_seconds`` of inactivity."""
    return merge_sessions(
        build_partial_sessions(events, keys, time_col, gap_seconds, measures),
        keys,
        gap_seconds,
    )


def count_transitions(
    events: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Count state transitions between each key's consecutive events, ordered by time and then state.

    Returns partial counts for the caller to sum, with the key, ``source``, ``target`` and ``moves``.
    Duplicate events are counted rather than sorted. Transitions are computed within each minute, and
    only the first event of each minute needs a window across minutes.
    """
    event_counts = events.groupBy(key, time_col, col(state_col).alias("target")).agg(
        count("*").alias("copies")
    )
    minute_window = Window.partitionBy(
        key, time_bucket(col(time_col), SECONDS_PER_MINUTE)
    ).orderBy(time_col, "target")
    full_minute_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_events = event_counts.withColumns(
        {
            "source": lag("target").over(minute_window),
            "closing": last("target").over(full_minute_window),
        }
    )

    previous_end_state = lag("closing").over(Window.partitionBy(key).orderBy(time_col))
    first_events = lagged_events.filter(col("source").isNull()).withColumn(
        "source", previous_end_state
    )
    incoming_transition = struct("source", lit(1).cast("long").alias("moves"))
    self_transitions = struct(
        col("target").alias("source"), (col("copies") - 1).alias("moves")
    )
    return (
        lagged_events.filter(col("source").isNotNull())
        .unionByName(first_events)
        .select(key, "target", inline(array(incoming_transition, self_transitions)))
        .filter(col("source").isNotNull() & (col("moves") > 0))
        .select(key, "source", "target", "moves")
    )


def fill_missing_dates(
    daily: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add zero-filled rows for the missing dates between each key's first and last date."""
    measure_cols = [name for name in daily.columns if name not in (*keys, date_col)]
    days_to_next = datediff(
        lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), date_col
    )
    day_offset = col("_step")
    return (
        daily.withColumn("_days", coalesce(days_to_next, lit(1)))
        .withColumn("_step", explode(sequence(lit(0), col("_days") - 1)))
        .select(
            *keys,
            date_add(date_col, day_offset).alias(date_col),
            *(
                when(day_offset == 0, col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ),
        )
    )
