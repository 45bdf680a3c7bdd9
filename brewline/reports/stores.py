"""Time series reports on store performance.

Orders are pre-aggregated per store by day, hour or minute. The size of each window partition is therefore
bounded by the number of time buckets, regardless of the store's order volume.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    datediff,
    floor,
    inline,
    lag,
    lit,
    nvl,
    pmod,
    sqrt,
    struct,
    translate,
    trim,
    try_divide,
    unix_date,
    weekday,
    when,
)

from brewline.functions.clock import (
    HOUR,
    SECONDS_PER_MINUTE,
    hour_of_day,
    interval,
    seconds_between,
    time_bucket,
    week_start,
)
from brewline.functions.keys import has_customer
from brewline.functions.money import from_cents, sum_or_zero, to_cents
from brewline.operators.joins import prepare_lookup_table
from brewline.operators.ranking import rank_distinct_values
from brewline.operators.sequences import fill_missing_dates
from brewline.sources.workspace import materialize


def daily_revenue(orders: DataFrame) -> DataFrame:
    """The daily sales sheet of every store: orders, cups, customers, takings, refunds and order value."""
    cents = to_cents(col("revenue"))
    sale_cents = when(cents > 0, cents)
    refund_cents = when(cents < 0, -cents)
    return orders.groupBy("store_id", _order_date()).agg(
        F.count("*").alias("orders"),
        sum_or_zero(col("quantity")).alias("cups"),
        count_distinct(when(has_customer(), col("customer_id"))).alias("customers"),
        from_cents(sum_or_zero(sale_cents)).alias("gross_revenue"),
        from_cents(sum_or_zero(refund_cents)).alias("refunded"),
        from_cents(sum_or_zero(cents)).alias("net_revenue"),
        from_cents(try_divide(F.sum(sale_cents), F.count(sale_cents))).alias(
            "avg_order_value"
        ),
    )


def store_revenue_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per store, with running total, 7-day moving average and week-over-week change."""
    daily_totals = orders.groupBy("store_id", _order_date()).agg(
        sum_or_zero(to_cents(col("revenue"))).alias("cents")
    )
    date_window = Window.partitionBy("store_id").orderBy("order_date")
    trailing_7d_window = date_window.rowsBetween(-6, 0)
    return fill_missing_dates(daily_totals, ["store_id"], "order_date").select(
        "store_id",
        "order_date",
        from_cents(col("cents")).alias("revenue"),
        from_cents(F.sum("cents").over(date_window)).alias("running_revenue"),
        from_cents(
            F.sum("cents").over(trailing_7d_window)
            / F.count("*").over(trailing_7d_window)
        ).alias("avg_7d"),
        from_cents(col("cents") - lag("cents", 7).over(date_window)).alias("change_7d"),
    )


def weekday_hour_demand(orders: DataFrame) -> DataFrame:
    """Return the average and maximum order count per store, weekday (Monday is 1) and hour.

    The average covers every occurrence of the weekday from the store's first to its last order, including those
    with no orders.
    """
    hourly_counts = orders.groupBy(
        "store_id", _order_date(), hour_of_day(col("order_ts")).alias("hour_of_day")
    ).count()
    weekday_hour_stats = hourly_counts.groupBy(
        "store_id", (weekday("order_date") + 1).alias("weekday"), "hour_of_day"
    ).agg(
        F.sum("count").alias("orders"),
        F.max("count").alias("max_orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    store_window = Window.partitionBy("store_id")
    first_date = F.min("first_date").over(store_window)
    last_date = F.max("last_date").over(store_window)
    weekday_offset = pmod(col("weekday") - 1 - weekday(first_date), lit(7))
    weekday_count = floor((datediff(last_date, first_date) - weekday_offset) / 7) + 1
    return weekday_hour_stats.select(
        "store_id",
        "weekday",
        "hour_of_day",
        "orders",
        (col("orders") / weekday_count).alias("avg_orders"),
        "max_orders",
    )


def store_rush_window(orders: DataFrame, window_minutes: int = 15) -> DataFrame:
    """Find each store's sliding window of ``window_minutes`` with the most orders. Any order can start a window.

    Per-minute totals give an upper bound for windows starting in each minute, which prunes nearly all candidates.
    For the rest, the exact count is the whole-minute total, minus the first minute's orders before the window start,
    plus the last minute's orders before the window end. Only these two boundary minutes are read again.
    """
    orders = orders.select(
        "store_id",
        "order_ts",
        nvl("quantity", lit(0)).cast("long").alias("cups"),
        time_bucket(col("order_ts"), SECONDS_PER_MINUTE).alias("minute"),
    )
    boundary_minutes = array(
        struct(col("start_minute").alias("minute"), lit(-1).alias("sign")),
        struct(
            (col("start_minute") + window_minutes).alias("minute"), lit(1).alias("sign")
        ),
    )
    candidates = prepare_lookup_table(
        _peak_window_candidates(orders, window_minutes).select(
            "*", inline(boundary_minutes)
        )
    )

    sign, order_ts = col("sign"), col("order_ts")
    window_start = when(sign < 0, order_ts).otherwise(
        order_ts - interval(window_minutes * SECONDS_PER_MINUTE)
    )
    deltas = (
        orders.join(candidates, ["store_id", "minute"])
        .groupBy(
            "store_id",
            "start_minute",
            "whole_orders",
            "whole_cups",
            window_start.alias("window_start"),
        )
        .agg(
            F.sum(sign).alias("orders"),
            F.sum(sign * col("cups")).alias("cups"),
            F.max(sign < 0).alias("is_start"),
        )
    )
    cumulative_window = Window.partitionBy("store_id", "start_minute").orderBy(
        "window_start"
    )
    window_totals = deltas.withColumns(
        {
            name: col(f"whole_{name}") + F.sum(name).over(cumulative_window) - col(name)
            for name in ("orders", "cups")
        }
    )
    busiest = F.min(
        struct((-col("orders")).alias("rank"), "window_start", "orders", "cups")
    )
    return (
        window_totals.filter("is_start")
        .groupBy("store_id")
        .agg(busiest.alias("best"))
        .select("store_id", "best.window_start", "best.orders", "best.cups")
    )


def channel_mix_by_store(orders: DataFrame) -> DataFrame:
    """Return each store's weekly order count by sales channel, and the share placed through the mobile apps.

    Channel names are matched ignoring ASCII case and surrounding spaces.
    """
    raw_channel_counts = orders.groupBy("store_id", _week_start(), "system").count()
    # Unlike upper(), translate() leaves non-ASCII letters such as the dotless i unchanged.
    channel = translate(trim("system"), string.ascii_lowercase, string.ascii_uppercase)
    pos, android, ios = (
        sum_or_zero(when(channel == name, col("count")))
        for name in ("POS", "ANDROID", "IOS")
    )
    return raw_channel_counts.groupBy("store_id", "week_start").agg(
        pos.alias("pos_orders"),
        android.alias("android_orders"),
        ios.alias("ios_orders"),
        (F.sum("count") - pos - android - ios).alias("other_orders"),
        ((android + ios) / F.sum("count")).alias("app_share"),
    )


def weekly_store_ranking(orders: DataFrame) -> DataFrame:
    """Rank stores by weekly revenue, including the previous week's rank and week-over-week growth."""
    weekly_totals = materialize(
        orders.groupBy(_week_start(), "store_id").agg(
            sum_or_zero(to_cents(col("revenue"))).alias("cents")
        )
    )
    higher_ranked_count = col("group_rows") - col("rows_before") - col("copies")
    ranks = rank_distinct_values(weekly_totals, ["week_start"], "cents").select(
        "week_start", "cents", (higher_ranked_count + 1).cast("int").alias("place")
    )
    previous_week_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_cents = F.max("cents").over(previous_week_window)
    return weekly_totals.join(
        prepare_lookup_table(ranks), ["week_start", "cents"]
    ).select(
        "week_start",
        "store_id",
        from_cents(col("cents")).alias("revenue"),
        "place",
        F.max("place").over(previous_week_window).alias("previous_place"),
        when(
            previous_cents > 0, (col("cents") - previous_cents) / previous_cents
        ).alias("growth"),
    )


def store_silent_periods(orders: DataFrame, gap_hours: int = 12) -> DataFrame:
    """Find gaps longer than ``gap_hours`` between a store's consecutive orders, such as closures and POS outages.

    Such a gap cannot fit inside a time bucket of ``gap_hours``, so only each bucket's first and last order are needed.
    """
    buckets = orders.groupBy(
        "store_id", time_bucket(col("order_ts"), gap_hours * HOUR).alias("slot")
    ).agg(F.min("order_ts").alias("silent_until"), F.max("order_ts").alias("last_ts"))
    gap_start = col("silent_from")
    gap_end = col("silent_until")
    return (
        buckets.withColumn(
            "silent_from",
            lag("last_ts").over(Window.partitionBy("store_id").orderBy("slot")),
        )
        .filter(gap_end - gap_start > interval(gap_hours * HOUR))
        .select(
            "store_id",
            gap_start,
            gap_end,
            seconds_between(gap_start, gap_end).alias("silent_seconds"),
        )
    )


def daily_order_anomalies(
    orders: DataFrame, baseline_days: int = 28, z_threshold: int = 3
) -> DataFrame:
    """Find days on which a store's order count is more than ``z_threshold`` standard deviations from its trailing mean.

    The comparison uses exact integer arithmetic, so rounding errors never flag a day exactly on the threshold.
    """
    daily_counts = orders.groupBy("store_id", _order_date()).agg(
        F.count("*").alias("orders")
    )
    baseline_window = (
        Window.partitionBy("store_id")
        .orderBy("order_date")
        .rowsBetween(-baseline_days, -1)
    )
    count = col("orders").cast("decimal(13,0)")
    total = F.sum(count).over(baseline_window)
    sum_of_squares = F.sum(count * count).over(baseline_window)
    daily_stats = fill_missing_dates(
        daily_counts, ["store_id"], "order_date"
    ).withColumns(
        {
            "days": F.count("*").over(baseline_window),
            "baseline_mean": total.cast("double") / baseline_days,
            "spread": baseline_days * sum_of_squares - total * total,
            "excess": baseline_days * count - total,
        }
    )
    scaled_variance = col("spread")
    scaled_residual = col("excess")
    is_anomaly = scaled_residual * scaled_residual * (
        baseline_days - 1
    ) > scaled_variance * (z_threshold**2 * baseline_days)
    stddev = sqrt(
        scaled_variance.cast("double") / (baseline_days * (baseline_days - 1))
    )
    return daily_stats.filter(
        (col("days") == baseline_days) & (scaled_variance > 0) & is_anomaly
    ).select(
        "store_id",
        "order_date",
        "orders",
        "baseline_mean",
        stddev.alias("baseline_sd"),
        ((col("orders") - col("baseline_mean")) / stddev).alias("z_score"),
    )


def _peak_window_candidates(orders: DataFrame, window_minutes: int) -> DataFrame:
    """Return the candidate start minutes for each store's busiest window, with their minute-aligned window totals."""
    minute_totals = orders.groupBy("store_id", col("minute").alias("start_minute")).agg(
        F.count("*").alias("orders"), F.sum("cups").alias("cups")
    )
    time_window = Window.partitionBy("store_id").orderBy("start_minute")
    bounds = minute_totals.select(
        "store_id",
        "start_minute",
        F.sum("orders")
        .over(time_window.rangeBetween(0, window_minutes - 1))
        .alias("whole_orders"),
        F.sum("cups")
        .over(time_window.rangeBetween(0, window_minutes - 1))
        .alias("whole_cups"),
        F.sum("orders")
        .over(time_window.rangeBetween(0, window_minutes))
        .alias("at_most"),
    )
    peak_lower_bound = F.max("whole_orders").over(Window.partitionBy("store_id"))
    return (
        bounds.withColumn("reached", peak_lower_bound)
        .filter("at_most >= reached")
        .drop("at_most", "reached")
    )


def _order_date() -> Column:
    return col("order_ts").cast("date").alias("order_date")


def _week_start() -> Column:
    return week_start(col("order_ts")).alias("week_start")
