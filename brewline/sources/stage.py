"""Stages: storage locations whose files are listed and queried in place."""

import re
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace, url_decode
from pyspark.sql.types import StructType

from brewline.functions.clock import to_utc_timestamp_ntz
from brewline.schemas import (
    CURATED_ORDER_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from brewline.sources import storage
from brewline.sources.curated_zone import HOURLY_PARTITION_COLUMNS
from brewline.sources.partitioned import create_empty_df

PARQUET_FILE_PATTERN = ".*[.]parquet"
JSON_FILE_PATTERN = ".*[.]json"

LISTING_SCHEMA = build_schema(path=STRING, size_bytes=LONG, modified_at=TIMESTAMP_NTZ)

# Names of the metadata files and folders written by Hadoop, Spark and this library.
_METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_brewline|\.spark-staging-.*|\..*\.crc"
)


class Folder:
    """A folder tree that is listed once and reused across job steps. A missing folder is treated as empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        self._scan = reader.load(path) if storage.exists(spark, path) else None

    def files(self) -> DataFrame:
        """Return the ``path``, ``size_bytes``, ``modified_at`` and ``content`` of each file that a Spark scan reads."""
        if self._scan is None:
            return create_empty_df(
                self.spark, build_schema(*LISTING_SCHEMA, content=STRING)
            )
        return self._scan.select(
            file_path().alias("path"),
            col("length").alias("size_bytes"),
            to_utc_timestamp_ntz(col("modificationTime")).alias("modified_at"),
            col("content").cast("string"),
        )

    def indexed_paths(self) -> DataFrame:
        """Return every indexed ``path``, including empty files that a scan skips. The listing stays in the JVM."""
        return storage.list_file_uris(self.files()).select(
            _normalize_uri(col("uri")).alias("path")
        )

    @cached_property
    def hidden_files(self) -> pa.Table:
        """The files that Spark cannot read because a path component starts with ``_`` or ``.``.

        Metadata files are excluded. The tree is only walked if the file system's count shows unindexed files.
        """
        statuses = []
        if self._scan is not None and not storage.exists(
            self.spark, f"{self.path}/_spark_metadata"
        ):
            file_system, root = storage.resolve_path(self.spark, self.path)
            metadata_names = filter(
                _METADATA_FILE_PATTERN.fullmatch,
                storage.list_children(self.spark, self.path, "[_.]*"),
            )
            metadata_file_count = sum(
                storage.count_files(self.spark, f"{self.path}/{name}")
                for name in metadata_names
            )
            if storage.count_files(self.spark, self.path) > metadata_file_count + len(
                self._scan._jdf.inputFiles()
            ):
                statuses = list(_list_hidden_files(file_system, root, is_hidden=False))
        return pa.table(
            {
                "path": pa.array(
                    [status.getPath().toString() for status in statuses], pa.string()
                ),
                "size_bytes": pa.array(
                    [status.getLen() for status in statuses], pa.int64()
                ),
                "modified_at": pa.array(
                    [1000 * status.getModificationTime() for status in statuses],
                    pa.timestamp("us"),
                ),
            }
        )


# A folder tree, or a DataFrame with the ``path``, ``modified_at`` and ``content`` of each stored object.
Location = str | Folder | DataFrame


def open_location(spark: SparkSession, location: Location) -> Folder | DataFrame:
    """Wrap a path in a ``Folder`` so that job steps can share one listing. Other locations are returned unchanged."""
    return Folder(spark, location) if isinstance(location, str) else location


def list_objects(
    spark: SparkSession, location: Location, with_empty: bool = True
) -> DataFrame:
    """Recursively list each object's path, size and UTC modification time, without opening a folder's files.

    For a folder, metadata files are excluded and empty files have no modification time. Finding empty files requires
    a join over all paths, so jobs that only need data files disable ``with_empty``.
    """
    location = open_location(spark, location)
    if isinstance(location, DataFrame):
        return location.select(
            "path",
            octet_length("content").cast("long").alias("size_bytes"),
            "modified_at",
        )
    listing = location.files().drop("content")
    if with_empty:
        listing = (
            location.indexed_paths()
            .join(listing, "path", "left")
            .fillna({"size_bytes": 0})
        )
    return (
        listing.union(spark.createDataFrame(location.hidden_files, LISTING_SCHEMA))
        if location.hidden_files
        else listing
    )


def list_stage(
    spark: SparkSession,
    location: Location,
    pattern: str = PARQUET_FILE_PATTERN,
    with_empty: bool = True,
) -> DataFrame:
    """List a location's files, with ``is_selected`` indicating whether the full path matches the pattern."""
    files = list_objects(spark, location, with_empty).filter(~col("path").endswith("/"))
    return files.withColumn("is_selected", _matches_pattern(col("path"), pattern))


def read_stage(
    spark: SparkSession, path: str, pattern: str = PARQUET_FILE_PATTERN
) -> DataFrame:
    """Read the Parquet files whose full path matches the pattern, preserving their stored column types.

    Spark pushes the path filter down to the file listing, so other files are not scanned.
    """
    schema = _infer_stage_schema(spark, path)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .filter(_matches_pattern(file_path(), pattern))
        .select(*schema.names)
    )


def file_path() -> Column:
    """Return the source file path of each row in a file scan."""
    return _normalize_uri(col("_metadata.file_path"))


def _infer_stage_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema from one staged file, with date and hour as strings. Use the curated schema if none exists."""
    try:
        inferred_schema = (
            spark.read.option("pathGlobFilter", "*.parquet").parquet(path).schema
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return CURATED_ORDER_SCHEMA
    return StructType(
        [
            (
                CURATED_ORDER_SCHEMA[field.name]
                if field.name in HOURLY_PARTITION_COLUMNS
                else field
            )
            for field in inferred_schema
        ]
    )


def _normalize_uri(uri: Column) -> Column:
    """Percent-decode a URI and remove its authority component if empty."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return replace(decoded, lit(":///"), lit(":/"))


def _matches_pattern(path: Column, pattern: str) -> Column:
    return path.rlike(rf"\A(?:{pattern})\z")


def _list_hidden_files(
    file_system: JavaObject, folder: JavaObject, is_hidden: bool
) -> Iterator[JavaObject]:
    for entry in file_system.listStatus(folder):
        name = entry.getPath().getName()
        if _METADATA_FILE_PATTERN.fullmatch(name):
            continue
        is_entry_hidden = (
            is_hidden
            or name.startswith(".")
            or (name.startswith("_") and "=" not in name)
        )
        if entry.isDirectory():
            yield from _list_hidden_files(file_system, entry.getPath(), is_entry_hidden)
        elif is_entry_hidden:
            yield entry
