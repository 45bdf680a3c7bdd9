"""Full rebuild of the curated zone from the raw files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from brewline.operators.curation import (
    select_curated_columns,
    passes_quality_checks,
    with_order_time,
)
from brewline.reports.sales import (
    DIMENSIONS,
    batch_revenue_summaries,
    sort_report,
    preview,
)
from brewline.sources import storage
from brewline.sources.curated_zone import (
    HOURLY_PARTITION_COLUMNS,
    read_curated,
    write_curated,
)
from brewline.sources.raw_zone import read_raw, require_raw_files
from brewline.sources.stage import Folder, Location, open_location
from brewline.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationResult:
    """File and record counts from a rebuild, and the resulting curated zone."""

    raw_files: int
    corrupt_records: int
    dropped_records: int
    curated_orders: int
    zone: DataFrame

    def show(self, summary_rows: int = 20) -> DataFrame:
        """Print the schema, five orders, and the top stores, drinks and channels by revenue. Return all summaries."""
        self.zone.printSchema()
        preview(self.zone).show(truncate=False)
        summaries = materialize(batch_revenue_summaries(self.zone))
        for dimension in DIMENSIONS:
            dimension_summary = summaries.filter(col("dimension") == dimension)
            sort_report(dimension_summary, "total_revenue", ["member"]).show(
                summary_rows
            )
        return summaries


def curate_raw_zone(
    spark: SparkSession,
    raw_location: Location,
    curated_path: str,
    partition_by: tuple[str, ...] = HOURLY_PARTITION_COLUMNS,
) -> CurationResult:
    """Overwrite the curated zone with all valid orders in the raw zone, so late arrivals are always included.

    Raises ``EmptyZoneError`` before any write if the raw zone has no data.
    """
    raw_location = open_location(spark, raw_location)
    if isinstance(raw_location, Folder):
        storage.require_disjoint_paths(spark, raw_location.path, curated_path)
    raw_file_count = (
        require_raw_files(spark, raw_location, with_empty=False).first().data_files
    )
    return curate_records(
        read_raw(spark, raw_location), raw_file_count, curated_path, partition_by
    )


def curate_records(
    raw_df: DataFrame,
    raw_file_count: int,
    curated_path: str,
    partition_by: tuple[str, ...] = HOURLY_PARTITION_COLUMNS,
) -> CurationResult:
    """Overwrite the curated zone with the valid orders that ``read_raw`` loaded from ``raw_file_count`` files.

    Metrics are collected in the same pass that writes the zone. If tasks are rerun after an executor is lost, the
    metrics double-count their rows, but the written data is unaffected.
    """
    observation = Observation()
    records = with_order_time(raw_df).observe(
        observation,
        count("*").alias("records"),
        count_if("is_corrupt").alias("corrupt"),
        count_if(passes_quality_checks()).alias("kept"),
    )
    write_curated(
        select_curated_columns(records.filter(passes_quality_checks())),
        curated_path,
        partition_by,
    )

    corrupt_count = observation.get["corrupt"]
    valid_count = observation.get["kept"]
    dropped_count = observation.get["records"] - corrupt_count - valid_count
    log.info(
        "Curated %d orders from %d files; %d records were corrupt, %d dropped",
        valid_count,
        raw_file_count,
        corrupt_count,
        dropped_count,
    )
    return CurationResult(
        raw_file_count,
        corrupt_count,
        dropped_count,
        valid_count,
        read_curated(raw_df.sparkSession, curated_path, partition_by),
    )
