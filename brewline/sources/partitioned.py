"""Utilities for reading and writing partitioned Parquet tables."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, regexp_extract, url_decode
from pyspark.sql.types import StructType

from brewline.sources import storage

# A file counts as small if this many files of its size fit in one scan partition (maxPartitionBytes).
_SMALL_FILES_PER_TASK = 64

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str,
    mode: str,
    **options: str,
) -> None:
    """Write rows to ``name=value`` partition directories as a small number of evenly sized files.

    Unlike a repartition, a rebalance splits skewed partitions across tasks and coalesces small ones.
    """
    if storage.exists(rows.sparkSession, f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} belongs to a stream, whose log would hide other files from readers"
        )
    rows.hint("rebalance", *partition_by).write.save(
        path, file_format, mode, list(partition_by), **options
    )


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Coalesce the small files of a file scan into fewer tasks.

    Spark assigns each file an open cost of several megabytes, so a zone with many small partitions produces tasks
    dominated by startup overhead. Only small files are coalesced: Spark sorts files by size, so coalescing the whole
    scan would put a high-volume store's large files in a single task.
    """
    spark = scan.sparkSession
    num_files = len(scan._jdf.inputFiles())
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_files / _SMALL_FILES_PER_TASK),
    )
    if num_files <= num_tasks:
        return scan
    # Spark pushes the file size predicate down to the file listing, so each file is still opened only once.
    is_small = (
        col("_metadata.file_size")
        < spark._jconf.filesMaxPartitionBytes() // _SMALL_FILES_PER_TASK
    )
    return scan.filter(~is_small).union(scan.filter(is_small).coalesce(num_tasks))


def list_partitions(scan: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return a scan's distinct partition values, parsed from its file paths.

    Falls back to reading the files only if some use a different layout whose paths lack a partition column.
    """
    files = storage.list_file_uris(scan)
    patterns = {name: rf"(?i)\A.*/{name}=([^/]*)/" for name in partition_by}
    if any(
        not files.filter(~col("uri").rlike(pattern)).isEmpty()
        for pattern in patterns.values()
    ):
        return scan.select(*partition_by).distinct()

    def parse_partition_value(name: str) -> Column:
        # Values are escaped twice: once in the directory name and again in the URI.
        escaped_value = _unescape_partition_value(
            regexp_extract("uri", patterns[name], 1)
        )
        return (
            nullif(
                _unescape_partition_value(escaped_value), lit(_HIVE_DEFAULT_PARTITION)
            )
            .cast(scan.schema[name].dataType)
            .alias(name)
        )

    return files.select(*map(parse_partition_value, partition_by)).distinct()


def filter_by_partitions(rows: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the rows whose partition values appear in the ``partitions`` lookup table.

    The predicate on the lookup side enables dynamic partition pruning, so files in other partitions are not opened.
    A semi join would be pushed below ``coalesce_small_files`` and reinitialized for every split in a coalesced task.
    """
    join_keys = partitions.columns
    return rows.join(
        partitions.filter(col(join_keys[0]).cast("string") >= "").distinct(), join_keys
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with Hive-style ``name=value`` partitions, readable by any engine.

    Partition values must be non-null and safe to use in a directory name: dates, numbers or a ``folder_key``.
    Reading with the declared schema prevents partition type inference, so the hour ``07`` stays a string.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...]

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "pathGlobFilter", "*.parquet"
        )
        return coalesce_small_files(reader.parquet(self.path)).select(
            *self.schema.names
        )

    def read_partitions(self, partitions: DataFrame) -> DataFrame:
        """Read only the partitions listed in the ``partitions`` lookup table."""
        return filter_by_partitions(self.read(), partitions)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "append")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        write_partitioned(
            rows,
            self.path,
            self.partition_by,
            "parquet",
            mode,
            compression="snappy",
            **options,
        )


def _unescape_partition_value(value: Column) -> Column:
    return url_decode(F.replace(value, lit("+"), lit("%2B")))
