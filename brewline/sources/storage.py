"""File system helpers for any URI that Hadoop supports."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_children(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List the names of a folder's direct children that match a glob. A missing folder yields an empty list."""
    file_system, folder = resolve_path(spark, path)
    if not file_system.exists(folder):
        return []
    entries = file_system.listStatus(
        folder, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return [entry.getPath().getName() for entry in entries]


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files at a path."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getFileCount()


def list_file_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame. The listing stays in the JVM, and no file is opened."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris_jdf, spark).toDF("uri")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, creating parent folders as needed. The target must not exist."""
    file_system, destination = resolve_path(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(
        resolve_path(spark, source)[1], destination
    ):
        raise OSError(f"Could not move {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in the current run."""
    file_system, folder = resolve_path(spark, path)
    file_system.delete(folder, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file."""
    file_system, temp_path = resolve_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    move(spark, f"{path}.draft", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def to_sql_location(spark: SparkSession, path: str) -> str:
    """Format a path as a SQL literal, qualified so that the catalog does not resolve it against its own folder."""
    return (
        "'" + qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths overlap, since writing to one could overwrite another."""
    for outer, inner in pairwise(
        sorted(f"{qualify_path(spark, path).rstrip('/')}/" for path in paths)
    ):
        if inner.startswith(outer):
            raise ValueError(f"The locations {outer} and {inner} must not overlap")


def write_bucketed(
    rows: DataFrame, path: str, key: str, buckets: int, options: Mapping[str, str]
) -> DataFrame:
    """Write rows to a new folder, bucketed by ``key``, and read them back with the bucketing known to the planner."""
    spark = rows.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    with _temporary_table(spark) as table_name:
        rows.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=qualify_path(spark, path), **options
        )
        return spark.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read the output of ``write_bucketed``. The key and bucket count must match those used to write it."""
    bucket_clause = f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause} LOCATION {to_sql_location(spark, path)}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit while keeping its files.

    A table is needed because only the catalog can store bucketing metadata.
    """
    table_name = f"brewline_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
