"""Raw zone archiving and JSON export of the serving table.

The archive is an append-only raw zone, so curation can rebuild from it. Its manifest lists the raw files that have
been archived. Those files are considered retired and can be deleted from the raw zone at any time, in any order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    substr,
    translate,
    when,
)

from brewline.jobs.curation import CurationResult, curate_records
from brewline.operators.curation import select_wire_columns
from brewline.operators.joins import prepare_lookup_table
from brewline.operators.records import is_data_file, parse_records
from brewline.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from brewline.sources import storage
from brewline.sources.consignments import (
    publish_staged_files,
    escape_relative_dir,
    stage_lines,
)
from brewline.sources.findings import add_to_quarantine
from brewline.sources.journal import Journal
from brewline.sources.raw_zone import (
    JSON_WRITE_OPTIONS,
    EmptyZoneError,
    read_raw,
    read_records,
)
from brewline.sources.stage import Folder, Location, list_objects, open_location
from brewline.sources.workspace import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

_REGISTER = build_schema(path=STRING, size_bytes=LONG, corrupt_records=LONG)


def export_order_json(orders: DataFrame, path: str) -> None:
    """Export serving table orders to a new directory as JSON Lines, in the raw format that curation reads."""
    select_wire_columns(orders).write.options(**JSON_WRITE_OPTIONS).json(path)


def archive_raw_files(
    spark: SparkSession,
    raw: Location,
    archive: str,
    quarantine: str,
    modified_before: str | None = None,
) -> None:
    """Archive new raw files, compacting them into a few JSON Lines files per directory.

    Records keep their fields, values and relative directory. Corrupt records are quarantined with their source path.
    The raw zone is not modified. Reruns are idempotent, wherever the previous run stopped. Raises ``ValueError`` if a
    file's size has changed since it was archived.
    """
    raw = open_location(spark, raw)
    manifest = _archive_journal(spark, archive)
    storage.require_disjoint_paths(
        spark, archive, quarantine, *([raw.path] if isinstance(raw, Folder) else [])
    )
    entries = manifest.entries()
    if entries:
        publish_staged_files(spark, archive, entries[-1].name)

    eligible_files = _list_data_files(spark, raw)
    if modified_before is not None:
        eligible_files = eligible_files.filter(
            col("modified_at") < lit(modified_before).cast(TIMESTAMP_NTZ)
        )
    archived_files = manifest.read().select(
        "path", col("size_bytes").alias("archived_bytes")
    )
    new_or_changed = eligible_files.join(archived_files, "path", "left").filter(
        "NOT size_bytes <=> archived_bytes"
    )
    changed_path = F.min(when(col("archived_bytes").isNotNull(), col("path")))
    new_files, metrics = materialize_with_metrics(
        new_or_changed, files=count("*"), changed=changed_path
    )
    if metrics["changed"]:
        raise ValueError(
            f"The raw file {metrics['changed']} has changed since it was archived"
        )
    if metrics["files"]:
        parsed = parse_records(
            read_records(
                spark, raw, only=prepare_lookup_table(new_files.select("path"))
            )
        )
        records = materialize(
            parsed.select(
                _relative_folder(raw).alias("folder"), "path", "record", "is_corrupt"
            )
        )
        corrupt = records.filter("is_corrupt").drop("is_corrupt")
        add_to_quarantine(corrupt, quarantine)

        # Valid JSON only has line breaks between tokens, so replacing them with spaces is safe.
        line = translate("record", "\r\n", "  ").alias("line")
        lines = records.filter("NOT is_corrupt").select(
            line, escape_relative_dir(col("folder")).alias("folder")
        )
        file_stats = new_files.join(
            corrupt.groupBy("path").agg(count("*").alias("corrupt_records")),
            "path",
            "left",
        )
        entry = manifest.append(
            file_stats,
            len(entries),
            prepare=lambda name: stage_lines(lines, archive, name),
        )
        publish_staged_files(spark, archive, entry.name)
        release_materialized(records)


def compact_raw_zone(
    spark: SparkSession, raw: Location, archive: str, quarantine: str
) -> DataFrame:
    """Archive the entire raw zone and return per-directory statistics, with record counts read from the archive."""
    raw = open_location(spark, raw)
    archive_raw_files(spark, raw, archive, quarantine)
    files = _list_data_files(spark, raw).join(
        find_deletable_files(spark, archive), ["path", "size_bytes"]
    )
    input_stats = files.groupBy(_relative_folder(raw).alias("folder")).agg(
        count("*").alias("files_in"),
        F.sum("size_bytes").alias("bytes_in"),
        F.sum("corrupt_records").alias("corrupt_records"),
    )
    archive_zone = Folder(spark, archive)
    archived_counts = (
        read_records(spark, archive_zone)
        .groupBy(_relative_folder(archive_zone))
        .count()
        .toDF("place", "archived_records")
    )
    summary = input_stats.join(
        archived_counts, escape_relative_dir(col("folder")) == col("place"), "left"
    ).fillna(0)
    return summary.select(
        "folder", "files_in", "bytes_in", "archived_records", "corrupt_records"
    )


def retire_and_reprocess(
    spark: SparkSession,
    raw: Location,
    archive: str,
    quarantine: str,
    curated: str,
    cutoff: str,
) -> CurationResult:
    """Archive raw files older than ``cutoff``, then rebuild the curated zone from the archive and remaining raw files.

    Raises ``EmptyZoneError`` without modifying the curated zone if neither source has any data files.
    """
    raw = open_location(spark, raw)
    storage.require_disjoint_paths(
        spark,
        curated,
        archive,
        quarantine,
        *([raw.path] if isinstance(raw, Folder) else []),
    )
    archive_raw_files(spark, raw, archive, quarantine, modified_before=cutoff)
    archive_zone = Folder(spark, archive)
    active_files = prepare_lookup_table(
        _list_data_files(spark, raw)
        .join(find_deletable_files(spark, archive), "path", "anti")
        .select("path")
    )
    file_count = active_files.count() + _list_data_files(spark, archive_zone).count()
    if not file_count:
        raise EmptyZoneError("The raw zone and its archive hold no data file")
    return curate_records(
        read_raw(spark, archive_zone).union(read_raw(spark, raw, only=active_files)),
        file_count,
        curated,
    )


def find_deletable_files(spark: SparkSession, archive: str) -> DataFrame:
    """Return the raw files that are safe to delete because all their records are archived or quarantined."""
    return _archive_journal(spark, archive).read()


def _archive_journal(spark: SparkSession, archive: str) -> Journal:
    return Journal(spark, f"{archive}/_brewline/register", _REGISTER)


def _list_data_files(spark: SparkSession, zone: Folder | DataFrame) -> DataFrame:
    return list_objects(spark, zone, with_empty=False).filter(is_data_file())


def _relative_folder(zone: Folder | DataFrame) -> Column:
    """Return the parent directory of the ``path`` column, relative to the zone root."""
    prefix_length = (
        len(storage.qualify_path(zone.spark, zone.path)) + 1
        if isinstance(zone, Folder)
        else 0
    )
    return regexp_extract(substr("path", lit(prefix_length + 1)), r"(?s)\A(.*)/", 1)
