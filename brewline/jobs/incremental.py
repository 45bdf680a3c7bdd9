"""Incremental updates to the curated zone from newly arrived orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from brewline.functions.clock import HOUR, order_date, order_hour, time_bucket_start
from brewline.operators.curation import (
    curate_orders,
    passes_quality_checks,
    with_order_time,
)
from brewline.operators.joins import prepare_lookup_table
from brewline.schemas import (
    CURATED_ORDER_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from brewline.sources.curated_zone import HOURLY_PARTITION_COLUMNS, curated_table
from brewline.sources.journal import Journal
from brewline.sources.partitioned import create_empty_df
from brewline.sources.workspace import materialize, materialize_with_metrics

# Raw row counts by arrival hour and target partition. The partition is null for rows that fail quality checks.
_LEDGER_SCHEMA = build_schema(
    arrival_hour=TIMESTAMP_NTZ, order_date=STRING, order_hour=STRING, count=LONG
)


def curate_incrementally(
    raw_orders: DataFrame, curated_path: str, state_path: str
) -> DataFrame:
    """Add the orders that have arrived since the last run to the curated zone, and return them.

    The state directory holds a ledger of row counts per arrival hour. Each run recomputes the counts, reading only
    the arrival timestamps, so rows are detected however late or out of order they appear. Affected partitions are
    rebuilt from the arrival hours that contribute to them, and match the result of a full rebuild. The ledger is
    written last, so an interrupted run is safe to retry.
    """
    spark = raw_orders.sparkSession
    keys = list(HOURLY_PARTITION_COLUMNS)
    ledger = Journal(spark, state_path, _LEDGER_SCHEMA)
    target_table = curated_table(spark, curated_path)
    ledger_entries = ledger.entries()
    previous_counts = ledger.read()
    arrivals = raw_orders.withColumn(
        "arrival_hour", time_bucket_start(col("arrived_at"), HOUR)
    )

    previous_totals = previous_counts.groupBy("arrival_hour").agg(
        F.sum("count").alias("count")
    )
    changed_hours = materialize(
        arrivals.groupBy("arrival_hour").count().subtract(previous_totals)
    )
    if changed_hours.isEmpty():
        return create_empty_df(spark, CURATED_ORDER_SCHEMA)
    updated_counts = materialize(
        _count_by_partition(_filter_arrival_hours(arrivals, changed_hours))
    )
    current_counts = previous_counts.join(
        changed_hours, "arrival_hour", "left_anti"
    ).unionByName(updated_counts)

    affected_partitions = prepare_lookup_table(
        updated_counts.subtract(previous_counts).select(keys).distinct()
    )
    source_orders = _filter_arrival_hours(
        arrivals, current_counts.join(affected_partitions, keys, "left_semi")
    )
    rebuilt_df = materialize(
        curate_orders(source_orders).join(affected_partitions, keys, "left_semi")
    )
    new_orders = materialize(
        rebuilt_df.exceptAll(
            target_table.read_partitions(affected_partitions).select(rebuilt_df.columns)
        )
    )
    target_table.replace_partitions(rebuilt_df)
    if ledger_entries:
        ledger.replace(ledger_entries, current_counts)
    else:
        ledger.append(current_counts, 0)
    return new_orders.select(CURATED_ORDER_SCHEMA.names)


def _filter_arrival_hours(arrivals: DataFrame, hours: DataFrame) -> DataFrame:
    """Filter to the given arrival hours, using the earliest as a lower bound on the scan."""
    # Cast to string to avoid time zone conversion when the timestamp passes through Python.
    earliest = F.min("arrival_hour").cast("string")
    distinct_hours, metrics = materialize_with_metrics(
        hours.select("arrival_hour").distinct(), earliest=earliest
    )
    recent_arrivals = arrivals.filter(
        col("arrived_at") >= lit(metrics["earliest"]).cast(TIMESTAMP_NTZ)
    )
    return recent_arrivals.join(
        prepare_lookup_table(distinct_hours), "arrival_hour", "left_semi"
    )


def _count_by_partition(arrivals: DataFrame) -> DataFrame:
    valid_ts = when(passes_quality_checks(), col("order_ts"))
    partition_columns = order_date(valid_ts).alias("order_date"), order_hour(
        valid_ts
    ).alias("order_hour")
    return with_order_time(arrivals).groupBy("arrival_hour", *partition_columns).count()
