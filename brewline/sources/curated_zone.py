"""The curated zone: valid orders stored as Snappy Parquet, partitioned by order date and hour by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brewline.functions.keys import folder_key
from brewline.schemas import CURATED_ORDER_SCHEMA, STRING, build_schema
from brewline.sources import storage
from brewline.sources.partitioned import PartitionedTable

HOURLY_PARTITION_COLUMNS = ("order_date", "order_hour")
STORE_PARTITION_COLUMNS = ("store_id", "order_date")

_PARTITION_DIR_PREFIXES = tuple(
    f"{name}{suffix}=" for name in CURATED_ORDER_SCHEMA.names for suffix in ("", "_key")
)


def curated_table(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str] = HOURLY_PARTITION_COLUMNS,
) -> PartitionedTable:
    """Return the curated table at ``path`` with the given partition columns.

    Date and hour are used directly as partition values. Any other column stays in the data files and is partitioned
    by a derived ``<column>_key`` (its ``folder_key``), so that every value round-trips exactly.
    """
    unknown_columns = [
        name for name in partition_by if name not in CURATED_ORDER_SCHEMA.names
    ]
    if unknown_columns or not partition_by:
        raise ValueError(
            f"Partition the curated zone by some of {CURATED_ORDER_SCHEMA.names}, not by {list(partition_by)}"
        )
    key_columns = _partition_key_columns(partition_by)
    schema = build_schema(
        *CURATED_ORDER_SCHEMA, **dict.fromkeys(key_columns.values(), STRING)
    )
    return PartitionedTable(
        spark, path, schema, tuple(key_columns.get(name, name) for name in partition_by)
    )


def write_curated(
    curated: DataFrame,
    path: str,
    partition_by: Sequence[str] = HOURLY_PARTITION_COLUMNS,
) -> None:
    """Overwrite the entire curated zone. Raise ``ValueError`` if ``path`` has files but no curated partitions."""
    existing_names = [
        name
        for name in storage.list_children(curated.sparkSession, path)
        if not name.startswith(("_", "."))
    ]
    if existing_names and not any(
        name.startswith(_PARTITION_DIR_PREFIXES) for name in existing_names
    ):
        raise ValueError(
            f"{path} holds files but no curated zone, and will not be replaced"
        )
    table = curated_table(curated.sparkSession, path, partition_by)
    key_exprs = {
        key: folder_key(col(name))
        for name, key in _partition_key_columns(partition_by).items()
    }
    table.replace(curated.withColumns(key_exprs))


def read_curated(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str] = HOURLY_PARTITION_COLUMNS,
) -> DataFrame:
    """Read all orders in the zone, returning only the ``CURATED_ORDER_SCHEMA`` columns."""
    return (
        curated_table(spark, path, partition_by)
        .read()
        .select(*CURATED_ORDER_SCHEMA.names)
    )


def read_store_orders(spark: SparkSession, path: str, store_id: str) -> DataFrame:
    """Read one store's orders from a zone partitioned by ``STORE_PARTITION_COLUMNS``, pruning all other stores."""
    store_filter = (col("store_id_key") == folder_key(lit(store_id))) & (
        col("store_id") == store_id
    )
    return (
        curated_table(spark, path, STORE_PARTITION_COLUMNS)
        .read()
        .filter(store_filter)
        .select(*CURATED_ORDER_SCHEMA.names)
    )


def _partition_key_columns(partition_by: Sequence[str]) -> dict[str, str]:
    return {
        name: f"{name}_key"
        for name in partition_by
        if name not in HOURLY_PARTITION_COLUMNS
    }
