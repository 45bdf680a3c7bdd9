"""CLI commands. Each command reads its input locations into DataFrames and calls one job.

A topic is either ``kafka://<brokers>/<topic>`` or a Parquet directory. Streaming commands trigger every ``--seconds``
until stopped by Ctrl-C or SIGTERM. With ``--drain``, they process all available data and exit.
"""

from collections.abc import Callable
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from brewline.jobs import archiving, audits, curation, incremental, publishing, syncing
from brewline.jobs import refresh as runs
from brewline.jobs.reach import save_drink_sketches, weekly_drink_reach
from brewline.operators.curation import select_serving_columns
from brewline.operators.duplicates import deduplicate_orders
from brewline.operators.evolution import SchemaVersions, parse_schema_versions
from brewline.operators.messages import order_avro_schema, resolve_schema_ids
from brewline.operators.records import infer_raw_schema
from brewline.plans.catalog import dataset_queries, table_reports
from brewline.reports import health, sales
from brewline.schemas import COMMIT_SCHEMA, RAW_ORDER_SCHEMA, SUBMISSION_SCHEMA
from brewline.sources import raw_zone, serving, storage
from brewline.sources.stage import PARQUET_FILE_PATTERN, Folder, list_stage, read_stage
from brewline.sources.topic import (
    read_messages,
    read_order_stream,
    get_small_batch_limit,
)
from brewline.streaming import (
    customers,
    dashboards,
    landing,
    recovery,
    retries,
    subscriptions,
)
from brewline.streaming.ingest import (
    consume_versioned_orders,
    ingest_stream,
    stream_curate_orders,
    tail_orders,
)
from brewline.streaming.runner import FLUSH_SECONDS, monitor_queries, stop_on_signal

COMMANDS: list[Callable[..., None]] = []

_DEFAULT_SHOW_ROWS = 50
_DEFAULT_PARTITION_BY = "order_date,order_hour"


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command."""
    COMMANDS.append(function)
    return function


@command
def avro_schema(_: SparkSession) -> None:
    """Print the order Avro schema for use with a schema registry or non-Spark producers."""
    print(order_avro_schema())


@command
def validate(spark: SparkSession, source: str, valid: str, rejects: str) -> None:
    """Split submissions into valid orders and rejects without publishing them."""
    publishing.validate_submissions(
        spark.read.schema(SUBMISSION_SCHEMA).parquet(source), valid, rejects
    )


@command
def publish_orders(
    spark: SparkSession,
    source: str,
    topic: str,
    rejects: str,
    key: str = "order_id",
    checkpoint: str | None = None,
    seconds: float = FLUSH_SECONDS,
    drain: bool = False,
    schemas: str | None = None,
) -> None:
    """Validate submissions and publish the valid orders. With --checkpoint, read the source directory as a stream."""
    submissions = (
        (spark.readStream if checkpoint else spark.read)
        .schema(SUBMISSION_SCHEMA)
        .parquet(source)
    )
    interval = _trigger_interval(seconds, drain)
    versions = schemas and _read_schema_versions(spark, schemas)
    with stop_on_signal() if checkpoint else nullcontext() as stop:
        publishing.publish_orders(
            submissions,
            topic,
            rejects,
            key,
            checkpoint,
            interval,
            stop,
            versions=versions,
        )


@command
def tail(
    spark: SparkSession,
    topic: str,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    drain: bool = False,
    max_per_batch: int | None = None,
) -> None:
    """Stream orders from the topic to the console or another sink."""
    options = {} if path is None else {"path": path}
    messages = read_order_stream(
        spark,
        topic,
        max_per_batch or (get_small_batch_limit(topic) if sink == "console" else None),
    )
    _await_streams(
        tail_orders(messages, checkpoint, _trigger_interval(1, drain), sink, **options)
    )


@command
def ingest(
    spark: SparkSession,
    topic: str,
    raw: str,
    checkpoint: str,
    seconds: float = FLUSH_SECONDS,
    drain: bool = False,
    max_per_batch: int | None = None,
    quarantine: str | None = None,
) -> None:
    """Ingest orders from the topic into the raw zone exactly once. With --quarantine, save undecodable messages."""
    messages = read_order_stream(spark, topic, max_per_batch)
    interval = _trigger_interval(seconds, drain)
    if quarantine is None:
        _await_streams(ingest_stream(messages, raw, checkpoint, interval))
    else:
        _await_streams(
            recovery.ingest_with_quarantine(
                messages, raw, quarantine, checkpoint, interval
            )
        )


@command
def replay(
    spark: SparkSession, quarantine: str, raw: str, output: str | None = None
) -> None:
    """Replay messages quarantined by ingest into the raw zone if they decode with the given --schema-id values."""
    _show_or_write(recovery.replay_dead_letters(spark, quarantine, raw), output)


@command
def land(spark: SparkSession, raw_orders: str, raw: str) -> None:
    """Backfill a raw zone from a Parquet table of orders with arrival timestamps."""
    raw_zone.write_raw_orders(
        spark.read.schema(RAW_ORDER_SCHEMA).parquet(raw_orders), raw, col("arrived_at")
    )


@command
def check_raw(
    spark: SparkSession, raw: str, fields: bool = False, output: str | None = None
) -> None:
    """Report the size of the raw zone and fail if it is empty. With --fields, also list the inferred JSON fields."""
    zone = Folder(spark, raw)
    raw_zone.require_raw_files(spark, zone).show(truncate=False)
    if fields:
        _show_or_write(
            infer_raw_schema(raw_zone.read_records(spark, zone)).orderBy(
                "field_name", "json_type"
            ),
            output,
        )


@command
def curate(
    spark: SparkSession,
    raw: str,
    curated: str,
    partition_by: str = _DEFAULT_PARTITION_BY,
    output: str | None = None,
) -> None:
    """Rebuild the curated zone from the raw zone, then show its schema, five sample orders and revenue summaries."""
    summaries = curation.curate_raw_zone(
        spark, raw, curated, _split_names(partition_by)
    ).show()
    if output is not None:
        _show_or_write(summaries, output)


@command
def curate_new(spark: SparkSession, raw_orders: str, curated: str, state: str) -> None:
    """Incrementally curate the raw orders that arrived since the last run."""
    incremental.curate_incrementally(
        spark.read.schema(RAW_ORDER_SCHEMA).parquet(raw_orders), curated, state
    )


@command
def curate_stream(
    spark: SparkSession,
    raw: str,
    curated: str,
    checkpoint: str,
    seconds: float = FLUSH_SECONDS,
    drain: bool = False,
) -> None:
    """Append valid orders from each new raw file to the curated zone."""
    files = raw_zone.read_raw_file_stream(spark, raw)
    _await_streams(
        stream_curate_orders(
            files, curated, checkpoint, _trigger_interval(seconds, drain)
        )
    )


@command
def publish_curated(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: str = _DEFAULT_PARTITION_BY,
) -> None:
    """Sync new and changed curated partitions to the serving location."""
    syncing.publish_curated(spark, source, target, _split_names(partition_by)).groupBy(
        "action"
    ).count().show()


@command
def list_files(
    spark: SparkSession,
    location: str,
    pattern: str = PARQUET_FILE_PATTERN,
    output: str | None = None,
) -> None:
    """List the files in a location and flag those whose full path matches the pattern."""
    _show_or_write(list_stage(spark, location, pattern).orderBy("path"), output)


@command
def create_table(
    spark: SparkSession, stage: str, table: str, pattern: str = PARQUET_FILE_PATTERN
) -> None:
    """Create the namespace and the serving table from staged Parquet files."""
    runs.create_table_from_stage(spark, stage, table, pattern)


@command
def reload_table(
    spark: SparkSession, stage: str, table: str, pattern: str = PARQUET_FILE_PATTERN
) -> None:
    """Overwrite the serving table with the rows from a stage."""
    serving.reload_orders_table(read_stage(spark, stage, pattern), table)


@command
def upsert_table(spark: SparkSession, raw_orders: str, table: str) -> None:
    """Deduplicate raw orders and upsert them into the serving table by order ID."""
    serving.upsert_orders(
        deduplicate_orders(spark.read.schema(RAW_ORDER_SCHEMA).parquet(raw_orders)),
        table,
    )


@command
def register_table(
    spark: SparkSession,
    curated: str,
    table: str,
    partition_by: str = _DEFAULT_PARTITION_BY,
) -> None:
    """Register the curated zone as an external table, or add new partitions to the existing table."""
    serving.register_curated(
        spark, curated, table, partition_by=_split_names(partition_by)
    )


@command
def superseded_loads(spark: SparkSession, table: str) -> None:
    """List directories from previous loads that the serving table no longer references and that can be deleted."""
    print(*serving.list_superseded_folders(spark, table), sep="\n")


@command
def refresh(
    spark: SparkSession,
    raw: str,
    curated: str,
    table: str,
    publish_to: str | None = None,
    partition_by: str = _DEFAULT_PARTITION_BY,
) -> None:
    """Run the hourly pipeline: check the input, curate, publish, reload the table and count its rows."""
    runs.refresh(
        spark, raw, curated, table, publish_to, partition_by=_split_names(partition_by)
    )


@command
def serve(
    spark: SparkSession,
    raw: str,
    curated: str,
    publish_to: str,
    table: str,
    partition_by: str = "store_id,order_date",
) -> None:
    """Curate and publish the raw zone, then register the published files as an external table."""
    runs.serve_in_place(
        spark, raw, curated, publish_to, table, _split_names(partition_by)
    )


@command
def flow(
    spark: SparkSession, topic: str, lake: str, table: str, output: str | None = None
) -> None:
    """Ingest, curate and load the topic's available orders, then report the top stores by revenue."""
    _show_or_write(
        runs.topic_to_store_report(read_order_stream(spark, topic), lake, table), output
    )


@command
def compact(
    spark: SparkSession,
    raw: str,
    archive: str,
    quarantine: str,
    output: str | None = None,
) -> None:
    """Compact the raw zone's small files into larger files in an archive."""
    _show_or_write(
        archiving.compact_raw_zone(spark, raw, archive, quarantine).orderBy("folder"),
        output,
    )


@command
def retire(
    spark: SparkSession,
    raw: str,
    archive: str,
    quarantine: str,
    curated: str,
    cutoff: str,
    output: str | None = None,
) -> None:
    """Archive raw files older than the cutoff, reprocess the raw zone and archive, and list the deletable files."""
    archiving.retire_and_reprocess(spark, raw, archive, quarantine, curated, cutoff)
    _show_or_write(archiving.find_deletable_files(spark, archive), output)


@command
def export(spark: SparkSession, table: str, output: str) -> None:
    """Export the serving table as JSON Lines in the raw order format."""
    archiving.export_order_json(_read_orders(spark, table), output)


@command
def dead_letters(spark: SparkSession, topic: str, quarantine: str) -> None:
    """Quarantine topic messages that cannot be decoded."""
    quarantined = audits.quarantine_dead_letters(
        read_messages(spark, topic), quarantine
    )
    quarantined.groupBy("reason").count().show()


@command
def quality_rejects(spark: SparkSession, raw_orders: str, quarantine: str) -> None:
    """Quarantine raw orders that fail the data quality checks."""
    quarantined = audits.quarantine_quality_rejects(
        spark.read.schema(RAW_ORDER_SCHEMA).parquet(raw_orders), quarantine
    )
    quarantined.groupBy("reasons").count().show(_DEFAULT_SHOW_ROWS, truncate=False)


@command
def reconcile(
    spark: SparkSession,
    topic: str,
    raw_orders: str,
    faults: str,
    output: str | None = None,
) -> None:
    """Reconcile the topic with the raw orders to find missing or duplicated orders."""
    messages = read_messages(spark, topic)
    raw_df = spark.read.schema(RAW_ORDER_SCHEMA).parquet(raw_orders)
    _show_or_write(
        audits.reconcile_topic_to_raw(messages, raw_df, faults).orderBy(
            "first_date", "status"
        ),
        output,
    )


@command
def lag(
    spark: SparkSession, topic: str, commits: str, output: str | None = None
) -> None:
    """Report consumer lag for each subscriber and topic partition."""
    lag_df = health.consumer_lag(
        read_messages(spark, topic), spark.read.schema(COMMIT_SCHEMA).parquet(commits)
    )
    _show_or_write(lag_df.orderBy(desc("pending")), output)


@command
def resume(
    spark: SparkSession,
    topic: str,
    commits: str,
    output: str,
    checkpoint: str,
    seconds: float = FLUSH_SECONDS,
    drain: bool = False,
    joining: str = "",
) -> None:
    """Resume order delivery from each subscriber's committed offsets, and add any subscribers listed in --joining."""
    messages = read_order_stream(spark, topic)
    commit_log = spark.read.schema(COMMIT_SCHEMA).parquet(commits)
    interval = _trigger_interval(seconds, drain)
    _await_streams(
        *subscriptions.resume_subscription(
            messages, commit_log, output, checkpoint, interval, _split_names(joining)
        )
    )


@command
def consume(
    spark: SparkSession,
    topic: str,
    schemas: str,
    output: str,
    checkpoint: str,
    drain: bool = False,
) -> None:
    """Consume orders from a topic with mixed schema versions, using --schema-id as the reader schema."""
    messages = read_order_stream(spark, topic)
    versions = _read_schema_versions(spark, schemas)
    _await_streams(
        consume_versioned_orders(
            messages,
            versions,
            resolve_schema_ids(spark)[0],
            output,
            checkpoint,
            _trigger_interval(1, drain),
        )
    )


@command
def live(
    spark: SparkSession,
    name: str,
    source: str,
    output: str,
    checkpoint: str,
    seconds: float = FLUSH_SECONDS,
    drain: bool = False,
) -> None:
    """Run a streaming job that continuously updates a table.

    Topic source: metrics, hourly-revenue or distinct-orders. Raw order directory source: drink-demand or sessions.
    """
    topic_jobs = {
        "metrics": dashboards.batch_metrics,
        "hourly-revenue": dashboards.stream_hourly_store_revenue,
        "distinct-orders": retries.stream_deduplicate_orders,
    }
    raw_order_jobs = {
        "drink-demand": dashboards.stream_sliding_drink_demand,
        "sessions": customers.stream_customer_sessions,
    }
    job = _get_choice(topic_jobs | raw_order_jobs, name)
    stream = (
        read_order_stream(spark, source)
        if name in topic_jobs
        else _read_raw_order_stream(spark, source)
    )
    _await_streams(job(stream, output, checkpoint, _trigger_interval(seconds, drain)))


@command
def live_totals(
    spark: SparkSession,
    raw_orders: str,
    table: str,
    output: str,
    checkpoint: str,
    seconds: float = FLUSH_SECONDS,
    drain: bool = False,
) -> None:
    """Maintain running totals per customer, initialized from the serving table."""
    stream = _read_raw_order_stream(spark, raw_orders)
    history = _read_orders(spark, table)
    _await_streams(
        customers.stream_upsert_customer_totals(
            stream, history, output, checkpoint, _trigger_interval(seconds, drain)
        )
    )


@command
def live_landings(
    spark: SparkSession,
    topic: str,
    raw_orders: str,
    output: str,
    checkpoint: str,
    seconds: float = FLUSH_SECONDS,
    drain: bool = False,
) -> None:
    """Maintain a table of ingestion latency for each order on the topic."""
    messages = read_order_stream(spark, topic)
    raw_stream = _read_raw_order_stream(spark, raw_orders)
    _await_streams(
        landing.stream_landing_delays(
            messages, raw_stream, output, checkpoint, _trigger_interval(seconds, drain)
        )
    )


@command
def preview(
    spark: SparkSession, table: str, rows: int = 10, output: str | None = None
) -> None:
    """Show the schema and latest rows of a table or of staged Parquet files."""
    _show_or_write(
        sales.preview(_read_orders(spark, table), rows, order_by="order_ts"),
        output,
        rows,
    )


@command
def reach(
    spark: SparkSession,
    table: str,
    sketches: str,
    since: str = "0001-01-01",
    output: str | None = None,
) -> None:
    """Save distinct-customer sketches per drink from --since onward, and report weekly reach from all saved sketches."""
    start_ts = lit(since).cast("date").cast("timestamp_ntz")
    save_drink_sketches(
        _read_orders(spark, table).filter(col("order_ts") >= start_ts), sketches
    )
    _show_or_write(weekly_drink_reach(spark, sketches), output)


@command
def report(
    spark: SparkSession,
    name: str,
    table: str,
    output: str | None = None,
    rows: int = _DEFAULT_SHOW_ROWS,
) -> None:
    """Run a report on a table or staged Parquet files, and show the result or save it as Parquet."""
    _show_or_write(
        _get_choice(table_reports(), name)(_read_orders(spark, table)), output, rows
    )


@command
def list_queries(_: SparkSession) -> None:
    """List the built-in queries and their descriptions. Those marked * also run as reports on a serving table."""
    reports = table_reports()
    for name, function in sorted(dataset_queries().items()):
        print(f"{name}{'*' if name in reports else ''}: {function.__doc__}")


@command
def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    rows: int = _DEFAULT_SHOW_ROWS,
) -> None:
    """Run a built-in query on a dataset directory, and show the result or save it as Parquet."""
    _show_or_write(_get_choice(dataset_queries(), name)(spark, data_dir), output, rows)


def is_stage_path(table: str) -> bool:
    """Return whether ``table`` is a path rather than a table name. Only paths contain a slash."""
    return "/" in table


def _read_orders(spark: SparkSession, table: str) -> DataFrame:
    return select_serving_columns(
        read_stage(spark, table) if is_stage_path(table) else spark.table(table)
    )


def _read_schema_versions(spark: SparkSession, schemas: str) -> SchemaVersions:
    return parse_schema_versions(storage.read_text(spark, schemas))


def _split_names(names: str) -> tuple[str, ...]:
    return tuple(filter(None, names.split(",")))


def _await_streams(*queries: StreamingQuery) -> None:
    with stop_on_signal() as stop:
        monitor_queries(*queries, stop=stop)


def _show_or_write(
    df: DataFrame, output: str | None, rows: int = _DEFAULT_SHOW_ROWS
) -> None:
    if output is None:
        df.printSchema()
        df.show(rows, truncate=False)
    else:
        df.write.parquet(output)


def _get_choice(choices: dict[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise SystemExit(
            f"Unknown name {name!r}. Choose from: {', '.join(sorted(choices))}"
        )
    return choices[name]


def _trigger_interval(seconds: float, drain: bool) -> float | None:
    return None if drain else seconds


def _read_raw_order_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(RAW_ORDER_SCHEMA).parquet(path)
