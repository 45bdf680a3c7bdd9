"""Customer behaviour reports.

Orders without a customer are excluded. The walk-in account is treated as a regular customer. Because it can
be a heavily skewed key, every report pre-aggregates a customer's orders before sorting or collecting them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from brewline.functions.clock import SECONDS_PER_MINUTE, week_start
from brewline.functions.keys import has_customer
from brewline.functions.money import from_cents, sum_or_zero, to_cents
from brewline.operators.ranking import rank_distinct_values
from brewline.operators.sequences import count_transitions, sessionize
from brewline.sources.workspace import materialize

VISIT_GAP_SECONDS = 30 * SECONDS_PER_MINUTE
ACTIVITY_WINDOWS = (1, 7, 28)

_MAX_RFM_SCORE = 5


def customer_summary(orders: DataFrame) -> DataFrame:
    """Return one profile row per customer with spend, first and last order time, favourite drink and home store."""
    orders = orders.filter(has_customer()).withColumn(
        "order_date", col("order_ts").cast("date")
    )
    dimensions = ("store_id", "drink", "order_date")
    # Grouping sets compute customer totals by store, drink and date in one scan; each row has one dimension set.
    totals = orders.groupingSets(
        [["customer_id", dim] for dim in dimensions], "customer_id", *dimensions
    ).agg(
        count("*").alias("orders"),
        F.sum(to_cents(col("revenue"))).alias("cents"),
        F.min("order_ts").alias("first_ts"),
        F.max("order_ts").alias("last_ts"),
    )

    def sum_across_stores(measure: str) -> Column:
        return F.sum(when(col("store_id").isNotNull(), col(measure)))

    def get_most_frequent(dim: str) -> Column:
        return F.min(
            when(col(dim).isNotNull(), struct((-col("orders")).alias("rank"), dim))
        )[dim]

    return totals.groupBy("customer_id").agg(
        sum_across_stores("orders").alias("orders"),
        count("order_date").alias("active_days"),
        count("store_id").alias("stores"),
        from_cents(sum_across_stores("cents")).alias("total_revenue"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        get_most_frequent("drink").alias("favourite_drink"),
        get_most_frequent("store_id").alias("home_store"),
    )


def customer_rfm_scores(orders: DataFrame) -> DataFrame:
    """Assign each customer quintile scores from 1 to 5 for recency, frequency and monetary value (RFM).

    Ties get the same score. Distinct values are ranked to find four thresholds per measure, and each customer
    is compared against those thresholds, which avoids sorting the customers.
    """
    customer_key = when(has_customer(), col("customer_id")).alias("customer_id")
    totals = materialize(
        orders.groupBy(customer_key).agg(
            unix_date(F.max("order_ts").cast("date")).cast("long").alias("r"),
            count("*").alias("f"),
            sum_or_zero(to_cents(col("revenue"))).alias("m"),
        )
    )
    customers = totals.filter(has_customer())
    measures = ["r", "f", "m"]
    scores_above_min = range(2, _MAX_RFM_SCORE + 1)
    ranked = rank_distinct_values(
        customers.unpivot([], measures, "measure", "value"), ["measure"], "value"
    )
    score = 1 + expr(f"{_MAX_RFM_SCORE} * rows_before div group_rows")

    def compute_thresholds(measure: str) -> Column:
        thresholds = (
            F.min(when((col("measure") == measure) & (score >= s), col("value")))
            for s in scores_above_min
        )
        return array(*thresholds).alias(measure)

    def compute_score(measure: str) -> Column:
        thresholds_met = F.filter(
            col("starts")[measure], lambda threshold: threshold <= col(measure)
        )
        return (1 + size(thresholds_met)).alias(f"{measure}_score")

    score_thresholds = ranked.agg(
        struct(*(compute_thresholds(measure) for measure in measures))
    ).scalar()
    last_day = totals.agg(F.max("r")).scalar()
    return customers.withColumns(
        {"starts": score_thresholds, "last_day": last_day}
    ).select(
        "customer_id",
        (col("last_day") - col("r")).cast("int").alias("recency_days"),
        col("f").alias("orders"),
        from_cents(col("m")).alias("spend"),
        *(compute_score(measure) for measure in measures),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    active_weeks = (
        orders.filter(has_customer())
        .select("customer_id", week_start(col("order_ts")).alias("week"))
        .distinct()
    )
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohorts_with_size = cohorts.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort_week"))
    )
    return cohorts_with_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def customer_visits(
    orders: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize orders into visits per customer and store, with revenue and days since the previous visit."""
    keys = ["customer_id", "store_id"]
    measures = {"orders": count("*"), "cents": F.sum(to_cents(col("revenue")))}
    visits = sessionize(
        orders.filter(has_customer()), keys, "order_ts", gap_seconds, measures
    )
    visit_date = col("first_ts").cast("date")
    previous_date = lag(visit_date).over(
        Window.partitionBy(*keys).orderBy("session_number")
    )
    return visits.select(
        *keys,
        col("session_number").alias("visit_number"),
        "first_ts",
        "last_ts",
        "orders",
        from_cents(col("cents")).alias("total_revenue"),
        datediff(visit_date, previous_date).alias("days_since_previous"),
    )


def channel_switching(orders: DataFrame) -> DataFrame:
    """Count sales channel transitions between each customer's consecutive orders, including self-transitions."""
    orders = orders.filter(has_customer() & col("system").isNotNull())
    transitions = count_transitions(orders, "customer_id", "order_ts", "system")
    totals = transitions.groupBy(
        col("source").alias("from_system"), col("target").alias("to_system")
    ).agg(
        F.sum("moves").alias("moves"), count_distinct("customer_id").alias("customers")
    )
    return totals.withColumn(
        "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_system"))
    )


def active_customers(orders: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 28-day active customer counts and the new customer count for every date.

    Each order date marks a customer as active until the window ends or their next order date, which prevents
    double counting. Activity is first aggregated by order date and days to the next order, so only the
    aggregated counts are exploded across subsequent dates.
    """
    dated_orders = orders.withColumn("order_date", col("order_ts").cast("date"))
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    days_to_next = datediff(lead("order_date").over(customer_window), "order_date")
    activity_intervals = (
        dated_orders.filter(has_customer())
        .select("customer_id", "order_date")
        .distinct()
        .select(
            "order_date",
            least(days_to_next, lit(max(ACTIVITY_WINDOWS))).alias("days"),
            lag("order_date").over(customer_window).isNull().alias("is_new"),
        )
        .groupBy("order_date", "days", "is_new")
        .count()
    )
    days_since_order = col("age")
    customer_count = col("count")
    daily_counts = (
        activity_intervals.withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("order_date", days_since_order).alias("order_date"))
        .agg(
            *(
                F.sum(when(days_since_order < days, customer_count)).alias(
                    f"active_{days}d"
                )
                for days in ACTIVITY_WINDOWS
            ),
            F.sum(when((days_since_order == 0) & col("is_new"), customer_count)).alias(
                "new_customers"
            ),
        )
    )
    date_range = dated_orders.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    epoch_days = date_range.select(
        explode(sequence(unix_date("first"), unix_date("last"))).alias("day")
    )
    date_spine = epoch_days.select(date_from_unix_date("day").alias("order_date"))
    return date_spine.join(daily_counts, "order_date", "left").fillna(0)
