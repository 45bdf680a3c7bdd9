"""Queries that create, reload, upsert into and refresh the serving table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from brewline.jobs import refresh as runs
from brewline.operators.curation import curate_orders
from brewline.operators.duplicates import deduplicate_orders
from brewline.plans.sql_terms import (
    CURATED_CTE,
    CURATED_FILES_CTE,
    CURATED_MESSAGES_CTE,
    CURRENT_ORDERS_CTE,
    DECIMAL_REVENUE,
    SERVED_COLUMNS,
    TOTAL_REVENUE,
)
from brewline.reports import health
from brewline.reports.sales import order_totals, sales_overview
from brewline.sources import serving
from brewline.sources.curated_zone import HOURLY_PARTITION_COLUMNS, curated_table
from brewline.sources.dataset import read_table, served_orders, topic_address
from brewline.sources.topic import read_order_stream
from brewline.sources.workspace import work_folder


def scratch_table_name(spark: SparkSession) -> str:
    """Create a namespace in the work folder, isolated from live tables, and return an orders table name in it."""
    table = f"brewline_{uuid.uuid4().hex}.orders"
    serving.create_namespace(spark, table, work_folder(spark, "warehouse"))
    return table


def reload_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the served orders with the current curated orders and compare daily row counts before and after."""
    table = scratch_table_name(spark)
    orders_before = serving.create_orders_table(
        served_orders(spark, data_dir), table
    ).rows
    serving.reload_orders_table(
        curate_orders(read_table(spark, data_dir, "raw_orders")), table
    )

    def aggregate_by_date(orders: DataFrame) -> DataFrame:
        return order_totals(
            orders.withColumn("order_date", col("order_ts").cast("date")),
            ["order_date"],
        )

    return (
        aggregate_by_date(orders_before)
        .select("order_date", col("orders").alias("rows_before"))
        .join(
            aggregate_by_date(spark.table(table)).toDF(
                "order_date", "rows_after", "revenue_after"
            ),
            "order_date",
            "full",
        )
        .fillna({"rows_before": 0, "rows_after": 0})
    )


RELOAD_ORDERS_TABLE_SQL = f"""
WITH {CURATED_CTE},
old AS (SELECT order_ts::DATE AS order_date, count(*) AS n FROM served_orders GROUP BY 1),
new AS (SELECT order_ts::DATE AS order_date, count(*) AS n, {TOTAL_REVENUE} FROM curated GROUP BY 1)
SELECT order_date, coalesce(old.n, 0) AS rows_before, coalesce(new.n, 0) AS rows_after, total_revenue AS revenue_after
FROM old FULL JOIN new USING (order_date)"""


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly curated orders into the serving table by order ID and return each row with its merge action."""
    table = scratch_table_name(spark)
    serving.create_orders_table(served_orders(spark, data_dir), table)
    return serving.upsert_orders(
        deduplicate_orders(read_table(spark, data_dir, "raw_orders")), table
    ).rows


UPSERT_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT {SERVED_COLUMNS}, 'kept' AS action FROM served_orders ANTI JOIN current_orders USING (order_id)
UNION ALL
SELECT {SERVED_COLUMNS}, if(order_id IN (SELECT order_id FROM served_orders), 'replaced', 'inserted')
FROM current_orders"""


def duplicate_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate records inflate each store's order count and revenue in the serving table."""
    return health.duplicate_revenue_impact(served_orders(spark, data_dir))


DUPLICATE_REVENUE_IMPACT_SQL = f"""
WITH copies AS (SELECT *, row_number() OVER (PARTITION BY {SERVED_COLUMNS}) > 1 AS is_surplus FROM served_orders),
ids AS (SELECT *, count(*) FILTER (NOT is_surplus) OVER (PARTITION BY store_id, order_id) AS versions FROM copies)
SELECT store_id, count(*) AS orders, count(*) FILTER (is_surplus) AS surplus_orders,
       coalesce(sum({DECIMAL_REVENUE}), 0)::DOUBLE AS total_revenue,
       coalesce(sum({DECIMAL_REVENUE}) FILTER (is_surplus), 0)::DOUBLE AS surplus_revenue,
       count(DISTINCT order_id) FILTER (versions > 1) AS conflicting_ids
FROM ids GROUP BY ALL"""


def register_curated(
    spark: SparkSession, data_dir: str, cutoff_date: str = "2026-03-30"
) -> DataFrame:
    """Register curated files as an external table, append later dates, and return totals per partition."""
    curated = curate_orders(read_table(spark, data_dir, "raw_orders"))
    table = scratch_table_name(spark)
    curated_zone = curated_table(spark, work_folder(spark, "curated"))
    for date_filter in (
        col("order_date") < cutoff_date,
        col("order_date") >= cutoff_date,
    ):
        curated_zone.append(curated.filter(date_filter))
        serving.register_curated(spark, curated_zone.path, table)
    return order_totals(spark.table(table), HOURLY_PARTITION_COLUMNS)


REGISTER_CURATED_SQL = f"""
WITH {CURATED_CTE} SELECT order_date, order_hour, count(*) AS orders, {TOTAL_REVENUE} FROM curated GROUP BY ALL"""


def serve_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and publish orders partitioned by store and date, then run sales reports directly on those files."""
    work_dir = work_folder(spark, "in-place")
    files = read_table(spark, data_dir, "raw_files")
    return sales_overview(
        runs.serve_in_place(
            spark,
            files,
            f"{work_dir}/curated",
            f"{work_dir}/serving",
            scratch_table_name(spark),
        )
    )


SERVE_IN_PLACE_SQL = f"""
WITH {CURATED_FILES_CTE}
SELECT CASE WHEN grouping(order_date) = 0 THEN 'partition' WHEN grouping(hour_of_day) = 0 THEN 'hour'
            WHEN grouping(system) = 0 THEN 'channel'
            ELSE ['store_drink', 'store', 'drink'][grouping(store_id, drink) + 1] END AS report,
       store_id, drink, system, hour_of_day, order_date, count(*) AS orders, fsum(price) AS total_price, {TOTAL_REVENUE}
FROM (SELECT *, hour(order_ts)::INT AS hour_of_day FROM curated)
GROUP BY GROUPING SETS (store_id, drink, (store_id, drink), system, hour_of_day, (store_id, order_date))"""


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly refresh: check for raw files, curate and publish them, then reload and read the serving table."""
    table = scratch_table_name(spark)
    work_dir = work_folder(spark, "refresh")
    runs.refresh(
        spark,
        read_table(spark, data_dir, "raw_files"),
        f"{work_dir}/curated",
        table,
        f"{work_dir}/serving",
    )
    return spark.table(table)


HOURLY_REFRESH_SQL = f"WITH {CURATED_FILES_CTE} SELECT {SERVED_COLUMNS} FROM curated"


def refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the serving table directly from the curated zone and return one row of reconciliation counts."""
    table = scratch_table_name(spark)
    stats = runs.refresh(
        spark,
        read_table(spark, data_dir, "raw_files"),
        work_folder(spark, "curated"),
        table,
    ).curation
    return spark.table(table).agg(
        lit(stats.raw_files).cast("long").alias("raw_files"),
        lit(stats.corrupt_records).cast("long").alias("corrupt_records"),
        lit(stats.dropped_records).cast("long").alias("dropped_records"),
        count("*").alias("loaded_rows"),
    )


REFRESH_SQL = f"""
WITH {CURATED_FILES_CTE}
SELECT (SELECT count(*) FROM raw_files WHERE ends_with(path, '.json') AND content <> '') AS raw_files,
       (SELECT count(*) FROM records WHERE is_corrupt) AS corrupt_records,
       (SELECT count(*) FROM records WHERE NOT is_corrupt) - count(*) AS dropped_records, count(*) AS loaded_rows
FROM curated"""


def topic_to_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: ingest the topic, curate orders, load the serving table and report store performance."""
    messages = read_order_stream(spark, topic_address(data_dir))
    return runs.topic_to_store_report(
        messages, work_folder(spark, "lake"), scratch_table_name(spark)
    )


TOPIC_TO_STORE_REPORT_SQL = f"""
WITH {CURATED_MESSAGES_CTE} SELECT store_id, count(*) AS orders, {TOTAL_REVENUE} FROM curated GROUP BY ALL"""
