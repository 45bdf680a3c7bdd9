"""Append-only storage for quarantined rows and per-run findings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from brewline.sources import storage
from brewline.sources.workspace import generate_unique_name


def add_to_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Append rows that are not already quarantined and return the full quarantine table.

    Reruns are idempotent, and rows are retained after their source data expires.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if storage.exists(df.sparkSession, path):
        existing_rows = (
            reader.parquet(path).select(struct(*df.columns).alias("_held")).distinct()
        )
        df = df.join(existing_rows, struct(*df.columns) == col("_held"), "left_anti")
    _append_parquet(df, path)
    return reader.parquet(path)


def save_run_findings(df: DataFrame, path: str) -> None:
    """Write a run's findings to a new ``run=`` partition, preserving those of earlier runs."""
    _append_parquet(df, f"{path}/run={generate_unique_name()}")


def _append_parquet(df: DataFrame, path: str) -> None:
    # Each input split yields only a few rows, so rebalance to avoid writing one small file per split.
    df.hint("rebalance").write.mode("append").parquet(path)
