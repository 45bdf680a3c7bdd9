"""Publishing the curated zone to the serving location."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, shiftright, when, xxhash64

from brewline.operators.joins import prepare_lookup_table
from brewline.schemas import CURATED_ORDER_SCHEMA
from brewline.sources import storage
from brewline.sources.curated_zone import HOURLY_PARTITION_COLUMNS, curated_table
from brewline.sources.partitioned import filter_by_partitions, list_partitions
from brewline.sources.workspace import materialize

# Row hashes are summed in slices of this many bits, so the sums cannot overflow below 2**47 rows.
_HASH_SLICE_BITS = 16


def publish_curated(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    partition_by: tuple[str, ...] = HOURLY_PARTITION_COLUMNS,
) -> DataFrame:
    """Sync new and changed partitions to the target, and return each partition with its ``action``.

    The action is ``added``, ``replaced``, ``unchanged`` or, if only the target has the partition, ``kept``.
    File names change on every rebuild, so partitions are compared by content and overwritten in full; copying
    files would accumulate stale duplicates. Publishing the same source again writes nothing.
    """
    storage.require_disjoint_paths(spark, source_path, target_path)
    if not storage.exists(spark, source_path):
        raise ValueError(f"There is no curated zone at {source_path}")
    source_table = curated_table(spark, source_path, partition_by)
    target_table = curated_table(spark, target_path, partition_by)
    keys = list(target_table.partition_by)
    source_df = source_table.read()
    target_df = target_table.read()

    # Run the cheapest check first: listing opens no files, counting reads no columns, and hashing reads all columns.
    # Each check only covers the partitions that matched in the previous one.
    actions = materialize(
        _compare_partitions(_partition_presence, source_df, target_df, keys)
    )
    for metric_fn in (_partition_row_counts, _partition_fingerprints):
        matching_partitions = actions.filter("action IS NULL").select(*keys)
        if matching_partitions.isEmpty():
            break
        matching_partitions = prepare_lookup_table(matching_partitions)
        new_actions = _compare_partitions(
            metric_fn,
            filter_by_partitions(source_df, matching_partitions),
            filter_by_partitions(target_df, matching_partitions),
            keys,
        )
        actions = materialize(actions.dropna().union(new_actions))

    changed_partitions = actions.filter(col("action").isin("added", "replaced")).select(
        *keys
    )
    if not changed_partitions.isEmpty():
        target_table.replace_partitions(
            filter_by_partitions(source_df, prepare_lookup_table(changed_partitions))
        )
    return actions.fillna({"action": "unchanged"})


def _compare_partitions(
    metric_fn: Callable[[DataFrame, list[str]], DataFrame],
    source_df: DataFrame,
    target_df: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Return each partition's ``action`` based on ``metric_fn``, or null where the source and target metrics match."""
    new, old = col("offered"), col("served")
    action = (
        when(new.isNull(), "kept")
        .when(old.isNull(), "added")
        .when(new != old, "replaced")
    )
    source_metrics = metric_fn(source_df, keys).toDF(*keys, "offered")
    target_metrics = metric_fn(target_df, keys).toDF(*keys, "served")
    return source_metrics.join(target_metrics, keys, "full").select(
        *keys, action.alias("action")
    )


def _partition_presence(rows: DataFrame, keys: list[str]) -> DataFrame:
    return list_partitions(rows, keys).withColumn("is_present", lit(True))


def _partition_row_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).count()


def _partition_fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Compute an order-independent fingerprint per partition from its row count and summed 64-bit row hashes."""
    # xxhash64 skips nulls, so null flags are needed to detect a value moving into an adjacent null column.
    fields = [col(column) for column in CURATED_ORDER_SCHEMA.names]
    hashed_df = rows.withColumn(
        "hash", xxhash64(*fields, *(field.isNull() for field in fields))
    )
    hash_slices = (
        shiftright("hash", shift).bitwiseAND(2**_HASH_SLICE_BITS - 1)
        for shift in range(0, 64, _HASH_SLICE_BITS)
    )
    return hashed_df.groupBy(*keys).agg(array(count("*"), *map(F.sum, hash_slices)))
