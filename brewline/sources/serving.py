"""Catalog tables for orders: the serving table, and an external table over the curated zone.

Overwriting a Parquet table deletes its rows before the new ones are written. Each load of the serving table therefore
writes to a new folder under ``<namespace>/<table>_loads``, then switches the table location in one catalog update.
Readers see either the old rows or the new ones, and a failed load leaves the table unchanged. Loads are partitioned by
order week. An upsert rewrites only the affected partitions, and the table location becomes a glob that also covers the
unchanged ones in earlier loads. Nothing is deleted; ``list_superseded_folders`` lists what retention may expire.
"""

import json
import logging
from collections import defaultdict
from dataclasses import dataclass
from types import SimpleNamespace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, count, lit

from brewline.functions.clock import DAY, time_bucket
from brewline.operators.curation import select_serving_columns
from brewline.operators.duplicates import find_superseded_orders, merge_orders
from brewline.schemas import SERVED_ORDER_SCHEMA
from brewline.sources import storage
from brewline.sources.curated_zone import HOURLY_PARTITION_COLUMNS, curated_table
from brewline.sources.partitioned import create_empty_df
from brewline.sources.workspace import materialize_with_metrics, generate_unique_name

log = logging.getLogger(__name__)

# Marks a load or registration as complete. Stores the table location, partition columns and each week's load ID.
_TABLE_DEFINITION_FILE = "_table.json"


@dataclass(frozen=True)
class LoadResult:
    """The result of a serving table load: the row count and the rows as written."""

    row_count: int
    rows: DataFrame


def create_namespace(
    spark: SparkSession, table: str, location: str | None = None
) -> None:
    """Create the table's namespace if it does not exist, at ``location`` or in the session's warehouse folder."""
    location_clause = (
        ""
        if location is None
        else f" LOCATION {storage.to_sql_location(spark, location)}"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(_get_namespace(spark, table))}{location_clause}"
    )


def create_orders_table(
    orders: DataFrame, name: str, namespace_location: str | None = None
) -> LoadResult:
    """Create the serving table from curated or served orders. Raises ``ValueError`` if it already exists."""
    spark = orders.sparkSession
    create_namespace(spark, name, namespace_location)
    if spark.catalog.tableExists(_quote_identifier(name)):
        raise ValueError(f"The table {name} exists already; reload it instead")
    location, result = _write_load(select_serving_columns(orders), name, {})
    _create_table(spark, name, location)
    return result


def reload_orders_table(orders: DataFrame, name: str) -> LoadResult:
    """Replace all rows of the serving table with curated or served orders."""
    return _overwrite_table(select_serving_columns(orders), name, {})


def load_orders_table(
    orders: DataFrame, name: str, namespace_location: str | None = None
) -> LoadResult:
    """Reload the serving table, or create it on the first run."""
    if orders.sparkSession.catalog.tableExists(_quote_identifier(name)):
        return reload_orders_table(orders, name)
    return create_orders_table(orders, name, namespace_location)


def upsert_orders(current: DataFrame, name: str) -> LoadResult:
    """Upsert orders, already deduplicated by ID, into the serving table. Returned rows include an ``action`` column."""
    spark = current.sparkSession
    target_df = spark.table(_quote_identifier(name))
    distinct_weeks = collect_set(_week_partition())
    current, current_metrics = materialize_with_metrics(
        current.select(*SERVED_ORDER_SCHEMA.names), weeks=distinct_weeks
    )
    superseded_df = find_superseded_orders(
        target_df.select("order_id", "order_ts"), current
    )
    superseded_df, superseded_metrics = materialize_with_metrics(
        superseded_df, weeks=distinct_weeks
    )
    affected_weeks = {
        f"week={week}"
        for week in (*current_metrics["weeks"], *superseded_metrics["weeks"])
    }

    definition = _read_latest_definition(spark, name)
    if (
        not definition
        or definition.partition_by
        or definition.location != _get_table_location(spark, name)
    ):
        raise ValueError(
            f"The table {name} does not show its latest load; reload it first"
        )
    weeks_to_rewrite = {
        week: load_id
        for week, load_id in definition.weeks.items()
        if week in affected_weeks
    }
    reused_weeks = {
        week: load_id
        for week, load_id in definition.weeks.items()
        if week not in affected_weeks
    }
    result = _overwrite_table(
        merge_orders(
            _read_weeks(spark, name, weeks_to_rewrite), current, superseded_df
        ),
        name,
        reused_weeks,
    )
    unchanged_df = _read_weeks(spark, name, reused_weeks).withColumn(
        "action", lit("kept")
    )
    return LoadResult(
        result.row_count + unchanged_df.count(), result.rows.unionByName(unchanged_df)
    )


def list_superseded_folders(spark: SparkSession, name: str) -> list[str]:
    """List the week partition folders from earlier or failed loads that the serving table no longer references."""
    loads_folder = _get_loads_folder(spark, name)
    definition = _read_latest_definition(spark, name)
    if not definition or definition.location != _get_table_location(spark, name):
        return []
    latest_load_id = max(definition.weeks.values(), default="")
    earlier_load_ids = [
        load_id
        for load_id in sorted(storage.list_children(spark, loads_folder))
        if load_id < latest_load_id
    ]
    partitions = [
        (week, load_id)
        for load_id in earlier_load_ids
        for week in storage.list_children(spark, f"{loads_folder}/{load_id}", "week=*")
    ]
    return [
        f"{loads_folder}/{load_id}/{week}"
        for week, load_id in partitions
        if definition.weeks.get(week) != load_id
    ]


def restore_orders_table(spark: SparkSession, name: str) -> None:
    """Restore a table loaded or registered by an earlier session into an in-memory catalog, which starts empty."""
    if spark.conf.get(
        "spark.sql.catalogImplementation"
    ) != "in-memory" or spark.catalog.tableExists(_quote_identifier(name)):
        return
    create_namespace(spark, name)
    if definition := _read_latest_definition(spark, name):
        _create_table(spark, name, definition.location, tuple(definition.partition_by))


def register_curated(
    spark: SparkSession,
    path: str,
    name: str,
    namespace_location: str | None = None,
    partition_by: tuple[str, ...] = HOURLY_PARTITION_COLUMNS,
) -> None:
    """Register the curated zone as an external table without copying it. Dropping the table keeps the files.

    Calling this again picks up newly added partitions. Raises ``ValueError`` if the table already exists with a
    different location or partitioning.
    """
    create_namespace(spark, name, namespace_location)
    location = storage.qualify_path(spark, path)
    if not spark.catalog.tableExists(_quote_identifier(name)):
        _create_table(spark, name, location, partition_by)
        _save_definition(
            spark,
            f"{_get_loads_folder(spark, name)}/{generate_unique_name()}",
            location,
            partition_by,
            {},
        )
        return
    partition_columns = tuple(
        column.name
        for column in spark.catalog.listColumns(_quote_identifier(name))
        if column.isPartition
    )
    if (_get_table_location(spark, name), partition_columns) != (
        location,
        curated_table(spark, path, partition_by).partition_by,
    ):
        raise ValueError(
            f"The table {name} already serves {_get_table_location(spark, name)} by {partition_columns}; drop it first"
        )
    spark.sql(f"REPAIR TABLE {_quote_identifier(name)} SYNC PARTITIONS")


def _overwrite_table(
    rows: DataFrame, name: str, reused_weeks: dict[str, str]
) -> LoadResult:
    spark = rows.sparkSession
    if not spark.catalog.tableExists(_quote_identifier(name)):
        raise ValueError(f"There is no table {name}; create it first")
    location, result = _write_load(rows, name, reused_weeks)
    spark.sql(
        f"ALTER TABLE {_quote_identifier(name)} SET LOCATION {storage.to_sql_location(spark, location)}"
    )
    spark.catalog.refreshTable(_quote_identifier(name))
    return result


def _write_load(
    rows: DataFrame, name: str, reused_weeks: dict[str, str]
) -> tuple[str, LoadResult]:
    """Write a new load. Return the table location covering both new and reused partitions, and the load result."""
    spark = rows.sparkSession
    load_id = generate_unique_name()
    observation = Observation()
    loads_folder = _get_loads_folder(spark, name)
    folder = f"{loads_folder}/{load_id}"
    rows.observe(observation, count("*").alias("rows")).withColumn(
        "week", _week_partition()
    ).write.parquet(folder, None, "week")
    log.info("Loaded %d rows for %s", observation.get["rows"], name)

    load_by_week = reused_weeks | dict.fromkeys(
        storage.list_children(spark, folder, "week=*"), load_id
    )
    weeks_by_load = defaultdict(list)
    for week, source_load_id in sorted(load_by_week.items()):
        weeks_by_load[source_load_id].append(week)
    globs = (
        f"{source_load_id}/{{{'week=*' if source_load_id == load_id else ','.join(weeks)}}}"
        for source_load_id, weeks in weeks_by_load.items()
    )
    location = storage.qualify_path(
        spark, f"{loads_folder}/{{{','.join(globs)}}}" if load_by_week else folder
    )
    _save_definition(spark, folder, location, (), load_by_week)
    return location, LoadResult(
        observation.get["rows"],
        spark.read.schema(rows.schema).parquet(folder).select(*rows.columns),
    )


def _read_weeks(
    spark: SparkSession, name: str, load_by_week: dict[str, str]
) -> DataFrame:
    """Read the given week partitions from their respective loads, without opening files in other partitions."""
    if not load_by_week:
        return create_empty_df(spark, SERVED_ORDER_SCHEMA)
    loads_folder = _get_loads_folder(spark, name)
    return spark.read.schema(SERVED_ORDER_SCHEMA).parquet(
        *(f"{loads_folder}/{load_id}/{week}" for week, load_id in load_by_week.items())
    )


def _week_partition() -> Column:
    return coalesce(time_bucket(col("order_ts"), 7 * DAY), lit(-1))


def _save_definition(
    spark: SparkSession,
    folder: str,
    location: str,
    partition_by: tuple[str, ...],
    load_by_week: dict,
) -> None:
    definition = {
        "location": location,
        "partition_by": partition_by,
        "weeks": load_by_week,
    }
    storage.write_text(
        spark, f"{folder}/{_TABLE_DEFINITION_FILE}", json.dumps(definition)
    )


def _read_latest_definition(spark: SparkSession, name: str) -> SimpleNamespace | None:
    loads_folder = _get_loads_folder(spark, name)
    paths = (
        f"{loads_folder}/{load_id}/{_TABLE_DEFINITION_FILE}"
        for load_id in sorted(storage.list_children(spark, loads_folder), reverse=True)
    )
    latest_path = next((path for path in paths if storage.exists(spark, path)), None)
    return latest_path and SimpleNamespace(
        **json.loads(storage.read_text(spark, latest_path))
    )


def _get_table_location(spark: SparkSession, name: str) -> str:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {_quote_identifier(name)} AS JSON").first()[0]
    ).get("location", "")


def _get_loads_folder(spark: SparkSession, name: str) -> str:
    namespace_location = unquote(
        spark.catalog.getDatabase(
            _quote_identifier(_get_namespace(spark, name))
        ).locationUri
    )
    return f"{namespace_location}/{name.rpartition('.')[2].lower()}_loads"


def _create_table(
    spark: SparkSession, name: str, location: str, partition_by: tuple[str, ...] = ()
) -> None:
    """Create the serving table or, if ``partition_by`` is given, a partitioned table over the curated zone."""
    location_clause = f"LOCATION {storage.to_sql_location(spark, location)}"
    if not partition_by:
        spark.sql(
            f"CREATE TABLE {_quote_identifier(name)} ({SERVED_ORDER_SCHEMA.toDDL()}) USING parquet {location_clause}"
        )
        return
    table = curated_table(spark, location, partition_by)
    partition_clause = f"PARTITIONED BY ({', '.join(table.partition_by)})"
    spark.sql(
        f"CREATE TABLE {_quote_identifier(name)} ({table.schema.toDDL()}) USING parquet {partition_clause} {location_clause}"
    )
    if storage.exists(spark, location):
        spark.sql(f"REPAIR TABLE {_quote_identifier(name)}")


def _get_namespace(spark: SparkSession, table: str) -> str:
    return table.rpartition(".")[0] or spark.catalog.currentDatabase()


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
