"""Raw zone I/O: unvalidated JSON orders, partitioned as ``YEAR=/MONTH=/DAY=/HOUR=`` by UTC arrival time.

Orders are written as JSON Lines, which Spark can split across tasks. Files containing a single JSON array, as
written by other sinks, can also be read. Spark reads a streaming sink's folder through its metadata log and
ignores any other files there, so write backfills to a separate zone.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    current_timestamp,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from brewline.functions.clock import (
    ARRIVAL_PARTITIONS,
    arrival_partitions,
    to_utc_timestamp_ntz,
)
from brewline.operators.joins import prepare_lookup_table
from brewline.operators.records import (
    DATA_SUFFIX,
    parse_arrival_partitions,
    is_blank,
    is_data_file,
    starts_json_array,
    parse_files,
    parse_records,
    split_records,
    strip_bom,
)
from brewline.schemas import (
    ORDER_SCHEMA,
    RAW_FILE_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from brewline.sources.partitioned import create_empty_df, write_partitioned
from brewline.sources.stage import (
    Folder,
    Location,
    file_path,
    list_objects,
    open_location,
)
from brewline.sources.workspace import materialize_with_metrics

# Files up to this size are read whole; larger JSON Lines files are split across tasks.
MAX_WHOLE_FILE_BYTES = 64 * 2**20

# At about 220 bytes per line, this keeps output files below MAX_WHOLE_FILE_BYTES.
RECORDS_PER_FILE = {"maxRecordsPerFile": "200000"}
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", **RECORDS_PER_FILE}

_DATA_FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": f"*{DATA_SUFFIX}",
}
_RECORD_SCHEMA = build_schema(path=STRING, modified_at=TIMESTAMP_NTZ, record=STRING)


class EmptyZoneError(ValueError):
    """Raised when a zone has no data files to rebuild from."""


def with_arrival_partitions(
    orders: DataFrame, arrival_ts: Column | None = None
) -> DataFrame:
    """Select the eight order fields and add partition columns for the arrival time, which defaults to now."""
    now = to_utc_timestamp_ntz(current_timestamp())
    partitions = arrival_partitions(
        now if arrival_ts is None else coalesce(arrival_ts, now)
    )
    return orders.select(
        *ORDER_SCHEMA.names,
        *(column.alias(name) for name, column in partitions.items()),
    )


def write_raw_orders(
    orders: DataFrame, path: str, arrival_ts: Column | None = None
) -> None:
    """Append orders to the raw zone. An empty DataFrame writes no data files."""
    output_df = with_arrival_partitions(orders, arrival_ts)
    write_partitioned(
        output_df, path, ARRIVAL_PARTITIONS, "json", "append", **JSON_WRITE_OPTIONS
    )


def read_raw_orders(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw zone written by this library in a single JSON scan, with partition values as strings."""
    schema = build_schema(*ORDER_SCHEMA, **dict.fromkeys(ARRIVAL_PARTITIONS, STRING))
    raw_df = (
        spark.read.schema(schema)
        .option("pathGlobFilter", f"*{DATA_SUFFIX}")
        .json(path, mode="FAILFAST")
    )
    return raw_df.select(
        *ORDER_SCHEMA.names,
        *(col(name).alias(name.lower()) for name in ARRIVAL_PARTITIONS),
    )


def read_records(
    spark: SparkSession,
    raw: Location,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return the ``path``, ``modified_at`` and unparsed ``record`` text of every record in the zone's data files.

    ``only`` is an optional lookup table that filters the files by ``path``.
    """
    files, lines = _read_files_and_lines(
        open_location(spark, raw), whole_file_bytes, only
    )
    return split_records(files).unionByName(lines)


def read_raw(
    spark: SparkSession,
    raw: Location,
    infer: bool = False,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    only: DataFrame | None = None,
) -> DataFrame:
    """Parse every record in the zone into a typed row with its path, arrival partitions and ``is_corrupt`` flag.

    Identical content yields identical rows regardless of file name or size. Raises ``ValueError`` if a data file has
    a hidden path that Spark cannot read. With ``infer``, Spark infers the schema instead, which takes an extra pass
    and requires a folder of single-line JSON documents.
    """
    if infer:
        if not isinstance(raw, str):
            raise ValueError("Only a folder can be read with an inferred schema")
        return spark.read.option("pathGlobFilter", f"*{DATA_SUFFIX}").json(raw)
    files, lines = map(
        _with_partition_columns,
        _read_files_and_lines(open_location(spark, raw), whole_file_bytes, only),
    )
    parsed_df = parse_files(files).unionByName(parse_records(lines).drop("record"))
    return parsed_df.select(
        "path",
        *ORDER_SCHEMA.names,
        *(name.lower() for name in ARRIVAL_PARTITIONS),
        "is_corrupt",
    )


def read_raw_batches(spark: SparkSession, raw: Location) -> DataFrame:
    """Apply ``read_raw`` to only the files that contain a whole batch as a single JSON array."""
    files, _ = _read_files_and_lines(
        open_location(spark, raw), MAX_WHOLE_FILE_BYTES, None
    )
    return read_raw(spark, files.filter(starts_json_array(strip_bom(col("content")))))


def read_raw_file_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path``, ``modified_at`` and ``content`` of each data file that lands in a folder."""
    # By default Spark skips files more than a week older than the newest one, such as restored files.
    reader = spark.readStream.options(**_DATA_FILE_OPTIONS, maxFileAge="36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _with_file_metadata(reader.text(path, wholetext=True), "content")


def require_raw_files(
    spark: SparkSession, raw: Location, with_empty: bool = True
) -> DataFrame:
    """Return one row of file statistics for the zone. Raises ``EmptyZoneError`` if it has no data files.

    Rebuilding from an empty zone would erase the outputs, so every rebuild calls this first. If ``with_empty``
    is false, a folder's empty files are not listed and so are not counted as ignored objects.
    """
    raw = open_location(spark, raw)
    stats_df = list_objects(spark, raw, with_empty).agg(
        count_if(is_data_file()).alias("data_files"),
        F.sum(when(is_data_file(), col("size_bytes"))).alias("data_bytes"),
        F.max(when(is_data_file(), col("modified_at"))).alias("newest_at"),
        count_if(~is_data_file()).alias("ignored_objects"),
    )
    stats_df, metrics = materialize_with_metrics(
        stats_df, data_files=F.sum("data_files")
    )
    if not metrics["data_files"]:
        raise EmptyZoneError(
            "The raw zone holds no data file"
            + (f": {raw.path}" if isinstance(raw, Folder) else "")
        )
    return stats_df


def _read_files_and_lines(
    raw: Folder | DataFrame, whole_file_bytes: int, only: DataFrame | None
) -> list[DataFrame]:
    """Read small files and JSON arrays as whole ``content``, and large JSON Lines files as one ``record`` per line."""
    dfs = (
        (raw, create_empty_df(raw.sparkSession, _RECORD_SCHEMA))
        if isinstance(raw, DataFrame)
        else _read_by_layout(raw, whole_file_bytes)
    )
    files, lines = (
        df if only is None else df.join(only, "path", "left_semi") for df in dfs
    )
    return [files.select(*RAW_FILE_SCHEMA.names), lines.select(*_RECORD_SCHEMA.names)]


def _read_by_layout(raw: Folder, whole_file_bytes: int) -> tuple[DataFrame, DataFrame]:
    for hidden_file in raw.hidden_files.to_pylist():
        if hidden_file["path"].endswith(DATA_SUFFIX) and hidden_file["size_bytes"]:
            raise ValueError(
                f"Spark cannot read {hidden_file['path']}: no name on its path may start with _ or ."
            )
    files = raw.files().filter(is_data_file())
    is_large = col("size_bytes") > whole_file_bytes
    if not files.filter(is_large).count():
        return files, create_empty_df(raw.spark, _RECORD_SCHEMA)

    text_df = raw.spark.read.options(**_DATA_FILE_OPTIONS).text(raw.path, lineSep="\n")
    text_df = text_df.filter(
        (col("_metadata.file_size") > whole_file_bytes) & ~is_blank(col("value"))
    )
    line_position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    flagged_lines = text_df.select(
        file_path().alias("path"),
        line_position,
        starts_json_array(col("value")).alias("opens"),
    )
    file_formats = flagged_lines.groupBy("path").agg(
        min_by("opens", "place").alias("is_array")
    )
    array_paths = prepare_lookup_table(file_formats.filter("is_array").select("path"))

    # JSON arrays are not splittable, so reassemble their lines. Large JSON Lines files are never loaded whole.
    lines = _with_file_metadata(text_df, "record", line_position)
    content = array_join(
        sort_array(collect_list(struct("place", "record")))["record"], "\n"
    )
    array_files = (
        lines.join(array_paths, "path", "left_semi")
        .groupBy("path", "modified_at")
        .agg(content.alias("content"))
    )
    records = lines.join(array_paths, "path", "left_anti").withColumn(
        "record", regexp_replace("record", r"\r\z", "")
    )
    return files.filter(~is_large).drop("size_bytes").unionByName(array_files), records


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(parse_arrival_partitions(col("path")))


def _with_file_metadata(
    text_df: DataFrame, value_alias: str, *extra_columns: Column
) -> DataFrame:
    modified_at = to_utc_timestamp_ntz(col("_metadata.file_modification_time")).alias(
        "modified_at"
    )
    return text_df.select(
        file_path().alias("path"),
        modified_at,
        col("value").alias(value_alias),
        *extra_columns,
    )
