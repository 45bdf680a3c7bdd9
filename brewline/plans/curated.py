"""Queries that build, update and publish the curated zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nvl

from brewline.jobs import archiving, audits, curation, incremental, syncing
from brewline.operators import duplicates
from brewline.operators.curation import curate_orders as curate
from brewline.plans.sql_terms import (
    CURATED_CTE,
    CURATED_COLUMNS,
    CURATED_FILES_CTE,
    CURRENT_ORDERS_CTE,
    TOTAL_REVENUE,
    parse_timestamp_sql,
)
from brewline.reports.sales import order_totals
from brewline.schemas import TIMESTAMP_NTZ
from brewline.sources import curated_zone
from brewline.sources.curated_zone import (
    HOURLY_PARTITION_COLUMNS,
    STORE_PARTITION_COLUMNS,
    read_curated,
)
from brewline.sources.dataset import read_table
from brewline.sources.raw_zone import read_raw
from brewline.sources.workspace import work_folder


def curate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders that pass the quality filter, with parsed timestamp, revenue, date and hour."""
    return curate(read_table(spark, data_dir, "raw_orders"))


CURATE_ORDERS_SQL = f"WITH {CURATED_CTE} SELECT {CURATED_COLUMNS} FROM curated"


def curate_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job that rebuilds the curated zone from raw files, and read back the result."""
    result = curation.curate_raw_zone(
        spark, read_table(spark, data_dir, "raw_files"), work_folder(spark, "curated")
    )
    result.show()
    return result.zone


CURATE_RAW_ZONE_SQL = f"WITH {CURATED_FILES_CTE} SELECT {CURATED_COLUMNS} FROM curated"


def retire_and_reprocess(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-03-28"
) -> DataFrame:
    """Archive old raw files, rebuild from both zones, and return totals and archived order counts per partition."""
    work_dir = work_folder(spark, "retirement")
    files = read_table(spark, data_dir, "raw_files")
    archive_dir = f"{work_dir}/archive"
    result = archiving.retire_and_reprocess(
        spark,
        files,
        archive_dir,
        f"{work_dir}/quarantine",
        f"{work_dir}/curated",
        cutoff,
    )
    return (
        order_totals(result.zone, HOURLY_PARTITION_COLUMNS)
        .join(
            curate(read_raw(spark, archive_dir))
            .groupBy(*HOURLY_PARTITION_COLUMNS)
            .count(),
            list(HOURLY_PARTITION_COLUMNS),
            "left",
        )
        .select(
            *HOURLY_PARTITION_COLUMNS,
            "orders",
            nvl("count", lit(0)).alias("archived_orders"),
            "total_revenue",
        )
    )


RETIRE_AND_REPROCESS_SQL = f"""
WITH {CURATED_FILES_CTE}
SELECT order_date, order_hour, count(*) AS orders, count(*) FILTER (modified_at < '2026-03-28') AS archived_orders,
       {TOTAL_REVENUE}
FROM curated JOIN raw_files USING (path) GROUP BY ALL"""


def write_curated(
    spark: SparkSession,
    data_dir: str,
    partition_by: tuple[str, ...] = HOURLY_PARTITION_COLUMNS,
) -> DataFrame:
    """Write curated orders, partitioned by date and hour by default, then read them back and total each partition."""
    curated_dir = work_folder(spark, "curated")
    curated_zone.write_curated(
        curate_orders(spark, data_dir), curated_dir, partition_by
    )
    return order_totals(read_curated(spark, curated_dir, partition_by), partition_by)


WRITE_CURATED_SQL = f"""
WITH {CURATED_CTE} SELECT order_date, order_hour, count(*) AS orders, {TOTAL_REVENUE} FROM curated GROUP BY ALL"""


def write_curated_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated orders partitioned by store and date to allow pruning by store, and return partition totals."""
    return write_curated(spark, data_dir, STORE_PARTITION_COLUMNS)


WRITE_CURATED_BY_STORE_SQL = f"""
WITH {CURATED_CTE} SELECT store_id, order_date, count(*) AS orders, {TOTAL_REVENUE} FROM curated GROUP BY ALL"""


def quality_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw orders that fail the quality filter, and return them with all rejection reasons."""
    return audits.quarantine_quality_rejects(
        read_table(spark, data_dir, "raw_orders"), work_folder(spark, "rejects")
    )


QUALITY_REJECTS_SQL = f"""
SELECT *, concat_ws(',', CASE WHEN order_id IS NULL THEN 'no_order_id' END,
    CASE WHEN store_id IS NULL THEN 'no_store_id' END,
    CASE WHEN price IS NULL THEN 'no_price' WHEN price < 0 THEN 'negative_price' END,
    CASE WHEN timestamp IS NULL THEN 'no_timestamp' WHEN {parse_timestamp_sql("timestamp")} IS NULL THEN 'bad_timestamp' END
    ) AS reasons
FROM raw_orders WHERE reasons <> ''"""


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retried, replayed and corrected orders, keeping the current record for each order ID."""
    return duplicates.deduplicate_orders(read_table(spark, data_dir, "raw_orders"))


DEDUPLICATE_ORDERS_SQL = f"WITH {CURRENT_ORDERS_CTE} SELECT * FROM current_orders"


def incremental_curation(
    spark: SparkSession, data_dir: str, first_run_at: str = "2026-03-30"
) -> DataFrame:
    """Run an initial load, then an incremental load, and return totals and new order counts per partition."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    work_dir = work_folder(spark, "incremental")
    curated_dir = f"{work_dir}/curated"
    state_dir = f"{work_dir}/state"
    incremental.curate_incrementally(
        raw_orders.filter(_arrived_before(first_run_at)), curated_dir, state_dir
    )
    new_orders = incremental.curate_incrementally(raw_orders, curated_dir, state_dir)
    return (
        order_totals(read_curated(spark, curated_dir), HOURLY_PARTITION_COLUMNS)
        .join(
            new_orders.groupBy(*HOURLY_PARTITION_COLUMNS).count(),
            list(HOURLY_PARTITION_COLUMNS),
            "left",
        )
        .select(
            *HOURLY_PARTITION_COLUMNS,
            "orders",
            nvl("count", lit(0)).alias("new_orders"),
            "total_revenue",
        )
    )


INCREMENTAL_CURATION_SQL = f"""
WITH {CURATED_CTE}
SELECT order_date, order_hour, count(*) AS orders, count(*) FILTER (arrived_at >= '2026-03-30') AS new_orders,
       {TOTAL_REVENUE}
FROM curated GROUP BY ALL"""


def publish_curated(
    spark: SparkSession,
    data_dir: str,
    first_run_at: str = "2026-03-30",
    retained_from: str = "2026-03-27",
) -> DataFrame:
    """Publish an earlier curated snapshot, then the current one without expired dates, and report partition changes."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    work_dir = work_folder(spark, "publication")
    previous_dir = f"{work_dir}/earlier"
    current_dir = f"{work_dir}/current"
    serving_dir = f"{work_dir}/serving"
    curated_zone.write_curated(
        curate(raw_orders.filter(_arrived_before(first_run_at))), previous_dir
    )
    syncing.publish_curated(spark, previous_dir, serving_dir)
    curated_zone.write_curated(
        curate(raw_orders).filter(col("order_date") >= retained_from), current_dir
    )
    actions = syncing.publish_curated(spark, current_dir, serving_dir)
    return actions.join(
        order_totals(read_curated(spark, serving_dir), HOURLY_PARTITION_COLUMNS),
        list(HOURLY_PARTITION_COLUMNS),
    )


PUBLISH_CURATED_SQL = f"""
WITH {CURATED_CTE},
sources AS (SELECT *, arrived_at < '2026-03-30' AS in_first, order_date >= '2026-03-27' AS in_second FROM curated)
SELECT order_date, order_hour,
       CASE WHEN NOT bool_or(in_second) THEN 'kept' WHEN NOT bool_or(in_first) THEN 'added'
            WHEN bool_and(in_first) THEN 'unchanged' ELSE 'replaced' END AS action,
       count(*) AS orders, {TOTAL_REVENUE}
FROM sources WHERE in_first OR in_second GROUP BY order_date, order_hour"""


def _arrived_before(cutoff: str) -> Column:
    return col("arrived_at") < lit(cutoff).cast(TIMESTAMP_NTZ)
