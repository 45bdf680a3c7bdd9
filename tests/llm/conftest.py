"""Spark settings that make small inputs exercise the same code paths as large ones."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import overridden


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Force multiple shuffle partitions, disable automatic broadcast joins and use small Arrow batches."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with overridden(spark, settings):
        yield
