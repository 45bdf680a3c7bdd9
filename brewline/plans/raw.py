"""Queries that ingest, read, profile and archive raw zone data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple, lit

from brewline.jobs import archiving
from brewline.operators import records
from brewline.plans.sql_terms import (
    ARRIVAL_PARTITION_COLUMNS,
    ORDER_FIELDS,
    RECORDS_CTE,
    parse_timestamp_sql,
)
from brewline.reports import health
from brewline.schemas import ORDER_SCHEMA, STRING, TIMESTAMP_NTZ
from brewline.sources import raw_zone, stage
from brewline.sources.dataset import read_table, served_orders
from brewline.sources.workspace import work_folder


def land_raw(
    spark: SparkSession, data_dir: str, second_load_start: str = "2026-03-28 12:30"
) -> DataFrame:
    """Backfill a raw zone from the raw orders table in two loads, then read it back."""
    orders = read_table(spark, data_dir, "raw_orders")
    raw_path = work_folder(spark, "raw")
    arrived_at = col("arrived_at")
    is_first_load = arrived_at < lit(second_load_start).cast(TIMESTAMP_NTZ)
    raw_zone.write_raw_orders(orders.filter(is_first_load), raw_path, arrived_at)
    raw_zone.write_raw_orders(orders.filter(~is_first_load), raw_path, arrived_at)
    return raw_zone.read_raw_orders(spark, raw_path)


LAND_RAW_SQL = f"SELECT {ORDER_FIELDS}, {ARRIVAL_PARTITION_COLUMNS} FROM raw_orders"


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw files into typed rows with arrival partition columns and a corrupt record flag."""
    return raw_zone.read_raw(spark, read_table(spark, data_dir, "raw_files"))


READ_RAW_SQL = f"""
WITH {RECORDS_CTE}
SELECT path, {ORDER_FIELDS}, TRY_CAST(regexp_extract(path, '(^|/)YEAR=([0-9]+)/', 2) AS INT) AS year,
       TRY_CAST(regexp_extract(path, '(^|/)MONTH=([0-9]+)/', 2) AS INT) AS month,
       TRY_CAST(regexp_extract(path, '(^|/)DAY=([0-9]+)/', 2) AS INT) AS day,
       TRY_CAST(regexp_extract(path, '(^|/)HOUR=([0-9]+)/', 2) AS INT) AS hour, is_corrupt
FROM records"""


def read_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the raw files that store a batch as a single JSON array."""
    return raw_zone.read_raw_batches(spark, read_table(spark, data_dir, "raw_files"))


READ_RAW_BATCHES_SQL = rf"""{READ_RAW_SQL}
WHERE path IN (SELECT path FROM raw_files WHERE regexp_matches(content, '^\s*\['))"""


def infer_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the raw JSON schema to reveal schema drift: new fields, renamed fields and type mismatches."""
    return records.infer_raw_schema(
        raw_zone.read_records(spark, read_table(spark, data_dir, "raw_files"))
    )


INFER_RAW_SCHEMA_SQL = f"""
WITH {RECORDS_CTE},
fields AS (
    SELECT path, modified_at, unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS kind
    FROM objects)
SELECT field_name, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind LIKE '%BIGINT' THEN 'integer'
                        WHEN kind = 'DOUBLE' THEN 'float' ELSE lower(kind) END AS json_type,
       count(*) AS records, count(DISTINCT path) AS files, min(modified_at) AS first_seen
FROM fields GROUP BY ALL"""


def list_stage(
    spark: SparkSession, data_dir: str, pattern: str = stage.JSON_FILE_PATTERN
) -> DataFrame:
    """List the raw zone files, flagging those whose path matches ``pattern``."""
    return stage.list_stage(spark, read_table(spark, data_dir, "raw_files"), pattern)


LIST_STAGE_SQL = """
SELECT path, strlen(content) AS size_bytes, modified_at, regexp_full_match(path, '.*[.]json') AS is_selected
FROM raw_files WHERE NOT ends_with(path, '/')"""


def require_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw zone before a run: return its data volume, or raise an error if it has no data."""
    return raw_zone.require_raw_files(spark, read_table(spark, data_dir, "raw_files"))


REQUIRE_RAW_FILES_SQL = """
SELECT count(*) AS data_files, sum(strlen(content))::BIGINT AS data_bytes, max(modified_at) AS newest_at,
       (SELECT count(*) FROM raw_files) - count(*) AS ignored_objects
FROM raw_files WHERE ends_with(path, '.json') AND content <> ''"""


def repeated_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate batches written by the sink, identified as raw files with identical content."""
    return health.repeated_raw_files(read_table(spark, data_dir, "raw_files"))


REPEATED_RAW_FILES_SQL = """
SELECT sha256(content) AS sha256, strlen(content) AS size_bytes, count(*) AS files,
       first(path ORDER BY modified_at, path) AS first_path, last(path ORDER BY modified_at, path) AS last_path
FROM raw_files WHERE ends_with(path, '.json') AND content <> '' GROUP BY content HAVING count(*) > 1"""


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small raw files into an archive by arrival hour and return statistics for each folder."""
    work_dir = work_folder(spark, "compaction")
    files = read_table(spark, data_dir, "raw_files")
    return archiving.compact_raw_zone(
        spark, files, f"{work_dir}/archive", f"{work_dir}/quarantine"
    )


COMPACT_RAW_ZONE_SQL = f"""
WITH {RECORDS_CTE},
by_file AS (SELECT path, count_if(NOT is_corrupt) AS sound, count_if(is_corrupt) AS corrupt FROM records GROUP BY ALL)
SELECT regexp_extract(path, '^(.*)/', 1) AS folder, count(*) AS files_in, sum(strlen(content))::BIGINT AS bytes_in,
       coalesce(sum(sound), 0)::BIGINT AS archived_records, coalesce(sum(corrupt), 0)::BIGINT AS corrupt_records
FROM raw_files LEFT JOIN by_file USING (path) WHERE ends_with(path, '.json') AND content <> '' GROUP BY ALL"""


def export_order_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the served orders as raw-format JSON lines for replay, then read them back."""
    export_path = work_folder(spark, "export")
    archiving.export_order_json(served_orders(spark, data_dir), export_path)
    fields = json_tuple("value", "order_id", "timestamp").alias("order_id", "wire_time")
    return spark.read.text(export_path).select(fields, col("value").alias("order_json"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw zone ingestion latency by arrival date and sales channel."""
    return health.late_arrival_profile(read_table(spark, data_dir, "raw_orders"))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH delays AS (SELECT *, epoch_us(arrived_at) - epoch_us({parse_timestamp_sql("timestamp")}) AS micros FROM raw_orders)
SELECT arrived_at::DATE AS arrival_date, system,
       CASE WHEN micros IS NULL THEN 'unknown' WHEN micros < 0 THEN 'early' WHEN micros <= 120e6 THEN 'within_2m'
            WHEN micros <= 3600e6 THEN 'within_1h' WHEN micros <= 86400e6 THEN 'within_1d' ELSE 'over_1d' END AS band,
       count(*) AS orders, floor(max(micros) / 1e6)::BIGINT AS max_delay_seconds
FROM delays GROUP BY ALL"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data quality metrics per raw field: null, blank and distinct counts, and min/max statistics."""
    return health.raw_column_profile(read_table(spark, data_dir, "raw_orders"))


_TEXT_PROFILE_SQL = """count(*) FILTER (cell SIMILAR TO ' *') AS blank_count, max(length(cell))::INT AS max_length,
    NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value"""
_NUMERIC_PROFILE_SQL = "NULL, NULL, min(cell), max(cell)"

RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT arrival_date, '{field.name}' AS field_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, {_TEXT_PROFILE_SQL if field.dataType == STRING else _NUMERIC_PROFILE_SQL}
FROM (SELECT arrived_at::DATE AS arrival_date, {field.name} AS cell FROM raw_orders) GROUP BY arrival_date"""
    for field in ORDER_SCHEMA
)
