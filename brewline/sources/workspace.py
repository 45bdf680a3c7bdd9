"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import gc
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from brewline.sources import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WORK_DIR_VARIABLE = "BREWLINE_WORK_DIR"

_active_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "open_blocks", default=()
)
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def generate_unique_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a path for a new working folder accessible to all executors.

    On a cluster, a checkpoint folder must be configured. A local session without one falls back to the
    ``BREWLINE_WORK_DIR`` environment variable, then to its warehouse folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = os.environ.get(WORK_DIR_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{root.rstrip('/')}/brewline/{purpose}-{generate_unique_name()}"


def materialize(
    rows: DataFrame,
    options: Mapping[str, str] | None = None,
    bucket_by: str | None = None,
) -> DataFrame:
    """Write rows to shared storage once and read them back. ``options`` are passed to the Parquet writer.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate size statistics.
    With ``bucket_by``, later joins and aggregations on that column do not shuffle the materialized rows.
    """
    spark = rows.sparkSession
    path = work_folder(spark, "rows")
    if bucket_by:
        materialized_df = storage.write_bucketed(
            rows, path, bucket_by, get_shuffle_partitions(spark), options or {}
        )
    else:
        rows.write.mode("errorifexists").options(**(options or {})).parquet(path)
        materialized_df = spark.read.schema(rows.schema).parquet(path)
    for scope_paths in _active_scopes.get():
        scope_paths.append(path)
    _folders[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, options: Mapping[str, str] | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize rows and return them with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        options,
    )
    return materialized_df, observation.get


def release_materialized(*tables: DataFrame) -> None:
    """Delete the folders backing ``materialize`` results, which must not be read again. Ignore other DataFrames."""
    for table in tables:
        if path := _folders.pop(table, None):
            storage.remove(table.sparkSession, path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed writes before a job's next large step.

    Spark's cleaner only removes them after their plans are garbage collected, which can otherwise take half an hour.
    """
    # The most recent query stays referenced until another one runs.
    spark.sql("VALUES 1").collect()
    gc.collect()
    spark._jvm.System.gc()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created inside the block.

    DataFrames built inside the block must not be used after it. Folders created outside such a block are
    retained, since the caller may still read them.
    """
    scope_paths: list[str] = []
    token = _active_scopes.set((*_active_scopes.get(), scope_paths))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for path in scope_paths:
            storage.remove(spark, path)


def retain_materialized(table: DataFrame) -> DataFrame:
    """Exclude a result materialized in the innermost ``temporary_results`` block from that block's cleanup."""
    _active_scopes.get()[-1].remove(_folders[table])
    return table
