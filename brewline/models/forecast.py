"""Seven-day forecast of daily order counts per store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    nvl,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from brewline.functions.money import sum_or_zero

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.85

_DAYS_PER_WEEK = 7


def store_demand_forecast(orders: DataFrame, start_date: str) -> DataFrame:
    """Forecast seven days of orders per store, alongside actuals and a naive baseline from the previous week.

    The forecast is an exponentially weighted mean of the same weekday in all weeks before ``start_date``.
    Daily counts are first winsorized around that weekday's median to limit the effect of closures and one-off
    events. Only rows before ``start_date`` feed the forecast, and stores without any are omitted.
    """
    day_offset = datediff(col("order_ts").cast("date"), lit(start_date).cast("date"))
    store_days = (
        orders.filter(day_offset < _DAYS_PER_WEEK)
        .groupBy("store_id", day_offset.alias("day"))
        .count()
        .groupBy("store_id")
        .agg(
            map_from_entries(collect_list(struct("day", "count"))).alias("orders_on"),
            F.min("day").alias("opened"),
            sum_or_zero(when(col("day") < 0, col("count"))).alias("past_orders"),
        )
        .filter(col("opened") < 0)
        .withColumn("day", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1))))
    )

    def get_order_count(day: Column) -> Column:
        return nvl(col("orders_on")[day], lit(0))

    target_day = col("day")
    same_weekdays = F.filter(
        sequence(target_day, "opened", lit(-_DAYS_PER_WEEK)), lambda day: day < 0
    )
    # Fall back to the daily mean for new stores with no history for this weekday.
    forecast = coalesce(
        _winsorized_mean(col("history"), col("median")),
        col("past_orders") / -col("opened"),
    )
    return (
        store_days.withColumn("history", transform(same_weekdays, get_order_count))
        .withColumn("history", _with_decay_weights(col("history")))
        .withColumn("median", _weighted_median(col("history")))
        .select(
            "store_id",
            date_add(lit(start_date).cast("date"), target_day).alias("order_date"),
            get_order_count(target_day).alias("actual_orders"),
            get_order_count(target_day - _DAYS_PER_WEEK).alias("naive_orders"),
            forecast.alias("forecast_orders"),
        )
    )


def _with_decay_weights(counts: Column) -> Column:
    """Pair counts, ordered latest first, with exponentially decaying weights that sum to 1."""
    weight_sum = (1 - F.pow(WEEKLY_DECAY, size(counts))) / (1 - WEEKLY_DECAY)
    return transform(
        counts,
        lambda count, age: struct(
            count.alias("count"),
            (F.pow(WEEKLY_DECAY, age) / weight_sum).alias("weight"),
        ),
    )


def _weighted_median(history: Column) -> Column:
    """Return the smallest count at which the cumulative weight reaches 0.5."""

    def accumulate_weight(acc: Column, day: Column) -> Column:
        updated = struct(
            day["count"].alias("count"), (acc["weight"] + day["weight"]).alias("weight")
        )
        return when(acc["weight"] < 0.5, updated).otherwise(acc)

    initial = struct(lit(None).cast("long").alias("count"), lit(0.0).alias("weight"))
    return aggregate(sort_array(history), initial, accumulate_weight)["count"]


def _winsorized_mean(history: Column, median: Column) -> Column:
    """Return the weighted mean of counts clipped around the median, or null if the history is empty.

    The maximum deviation is two Poisson standard deviations plus a quarter of the median.
    """
    max_deviation = 2 * sqrt(median + 1) + median / 4

    def add_clipped_count(acc: Column, day: Column) -> Column:
        return (
            acc
            + least(
                greatest(day["count"], median - max_deviation), median + max_deviation
            )
            * day["weight"]
        )

    return when(size(history) > 0, aggregate(history, lit(0.0), add_clipped_count))
