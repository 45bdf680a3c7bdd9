"""Exactly-once appends of JSON Lines files to arbitrary directories in a zone.

Spark only writes ``name=value`` partition directories, and retrying an append duplicates its rows. Each batch is
therefore written to a staging directory first. The job then commits the batch name together with its own progress,
and finally publishes the files. Publishing can be retried until it completes and never overwrites existing files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import md5, regexp_replace

from brewline.sources import storage
from brewline.sources.partitioned import write_partitioned
from brewline.sources.raw_zone import RECORDS_PER_FILE


def stage_lines(lines: DataFrame, zone_path: str, batch_name: str) -> None:
    """Stage each ``line`` for publishing to its target ``folder`` in the zone. The input is evaluated twice."""
    if storage.exists(lines.sparkSession, f"{zone_path}/_spark_metadata"):
        raise ValueError(
            f"{zone_path} belongs to a stream, whose log would hide other files from readers"
        )
    keyed_lines = lines.select("line", "folder", md5("folder").alias("key"))
    staging_dir = _batch_staging_dir(zone_path, batch_name)
    write_partitioned(
        keyed_lines.drop("folder"),
        f"{staging_dir}/lines",
        ["key"],
        "text",
        "error",
        **RECORDS_PER_FILE,
    )
    keyed_lines.drop("line").distinct().write.parquet(f"{staging_dir}/folders")


def publish_staged_files(spark: SparkSession, zone_path: str, batch_name: str) -> None:
    """Move a committed batch's remaining staged files to their target directories."""
    staging_dir = _batch_staging_dir(zone_path, batch_name)
    for target_dir, key in (
        spark.read.schema("folder string, key string")
        .parquet(f"{staging_dir}/folders")
        .toLocalIterator()
    ):
        for file_name in storage.list_children(
            spark, f"{staging_dir}/lines/key={key}", "part-*"
        ):
            storage.move(
                spark,
                f"{staging_dir}/lines/key={key}/{file_name}",
                f"{zone_path}/{target_dir}/{file_name.removesuffix('.txt')}.json",
            )


def escape_relative_dir(relative_dir: Column) -> Column:
    """Percent-encode characters that would make a relative path point outside the zone, be hidden or fail to resolve."""
    escapes = {
        "%": "%25",
        ":": "%3A",
        r"(?<![^/])\.": "%2E",
        "(?<![^/])_": "%5F",
        r"(?<![^/])/|/\z": "%2F",
    }
    for pattern, replacement in escapes.items():
        relative_dir = regexp_replace(relative_dir, pattern, replacement)
    return relative_dir


def _batch_staging_dir(zone_path: str, batch_name: str) -> str:
    return f"{zone_path}/_brewline/consignments/{batch_name}"
