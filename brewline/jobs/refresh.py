"""End-to-end pipelines that refresh the serving table. A scheduler can safely retry them after any failure."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from brewline.jobs.curation import CurationResult, curate_raw_zone
from brewline.jobs.syncing import publish_curated
from brewline.operators.curation import select_serving_columns
from brewline.reports.sales import preview, store_performance
from brewline.schemas import SERVED_ORDER_SCHEMA
from brewline.sources.curated_zone import (
    HOURLY_PARTITION_COLUMNS,
    STORE_PARTITION_COLUMNS,
    read_curated,
)
from brewline.sources.partitioned import create_empty_df, coalesce_small_files
from brewline.sources.raw_zone import EmptyZoneError
from brewline.sources.serving import (
    LoadResult,
    create_orders_table,
    load_orders_table,
    register_curated,
)
from brewline.sources.stage import (
    PARQUET_FILE_PATTERN,
    Location,
    list_stage,
    read_stage,
)
from brewline.streaming.ingest import ingest_stream
from brewline.streaming.runner import monitor_queries

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The curation result and the serving table's row count after a refresh."""

    curation: CurationResult
    loaded_rows: int


def create_table_from_stage(
    spark: SparkSession,
    stage: str,
    table: str,
    pattern: str = PARQUET_FILE_PATTERN,
    namespace_location: str | None = None,
) -> LoadResult:
    """Create the namespace and the serving table from the staged files whose full path matches the pattern."""
    listing = list_stage(spark, stage, pattern, with_empty=False)
    file_count, matched_count = listing.agg(count("*"), count_if("is_selected")).first()
    log.info(
        "The stage %s has %d files, of which %d match %s",
        stage,
        file_count,
        matched_count,
        pattern,
    )
    return create_orders_table(
        read_stage(spark, stage, pattern), table, namespace_location
    )


def refresh(
    spark: SparkSession,
    raw_location: Location,
    curated_path: str,
    table: str,
    publish_to: str | None = None,
    namespace_location: str | None = None,
    partition_by: tuple[str, ...] = HOURLY_PARTITION_COLUMNS,
) -> RefreshResult:
    """Run the hourly refresh: validate and curate the raw zone, optionally publish the result, and reload the table.

    The job is idempotent. Every step rebuilds its output from its input, so a retry produces the same table
    regardless of where the previous run stopped.
    """
    curation = curate_raw_zone(spark, raw_location, curated_path, partition_by)
    if publish_to is not None:
        publish_curated(spark, curated_path, publish_to, partition_by)
    load_result = load_orders_table(
        read_curated(spark, publish_to or curated_path, partition_by),
        table,
        namespace_location,
    )
    log.info(
        "Refreshed %s from %d raw files: %d rows",
        table,
        curation.raw_files,
        load_result.row_count,
    )
    return RefreshResult(curation, load_result.row_count)


def serve_in_place(
    spark: SparkSession,
    raw_location: Location,
    curated_path: str,
    serving_path: str,
    table: str,
    partition_by: tuple[str, ...] = STORE_PARTITION_COLUMNS,
) -> DataFrame:
    """Curate and publish orders, register the published files as an external table, and show ten rows.

    Returns the table's serving columns, so reports can query the files directly without a load step.
    """
    curate_raw_zone(spark, raw_location, curated_path, partition_by)
    publish_curated(spark, curated_path, serving_path, partition_by)
    register_curated(spark, serving_path, table, partition_by=partition_by)
    orders = select_serving_columns(coalesce_small_files(spark.table(table)))
    preview(orders, 10).show()
    return orders


def topic_to_store_report(
    messages: DataFrame,
    lake_path: str,
    table: str,
    namespace_location: str | None = None,
) -> DataFrame:
    """Ingest new messages from the topic, refresh the serving table, and return the store performance report.

    ``lake_path`` holds the raw zone, the curated zone and the checkpointed topic offsets, so a rerun never ingests
    a message twice. If the topic has not received any orders yet, the report is empty and no table is modified.
    """
    spark = messages.sparkSession
    monitor_queries(
        ingest_stream(
            messages,
            f"{lake_path}/raw",
            f"{lake_path}/checkpoints/ingest",
            seconds=None,
        )
    )
    try:
        refresh(
            spark,
            f"{lake_path}/raw",
            f"{lake_path}/curated",
            table,
            namespace_location=namespace_location,
        )
    except EmptyZoneError:
        return store_performance(create_empty_df(spark, SERVED_ORDER_SCHEMA))
    return store_performance(spark.table(table))
