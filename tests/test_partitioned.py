"""Tests for reading and writing partitioned tables."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when, xxhash64

from brewline.operators.joins import prepare_lookup_table
from brewline.schemas import LONG, STRING, build_schema
from brewline.sources.partitioned import PartitionedTable, list_partitions
from tests.support import (
    assert_rows_equal,
    data_files,
    make_df,
    overridden,
    write_files,
)


@pytest.fixture
def totals(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "totals"), build_schema(total=LONG, part=LONG), ("part",)
    )


def test_read_partitions_prunes_unrequested_partitions(spark, totals, tmp_path):
    totals.append(spark.range(3).selectExpr("1 AS total", "id AS part"))
    for file in (tmp_path / "totals" / "part=2").glob("part-*"):
        file.write_text("damaged for the test")
    assert_rows_equal(
        totals.read_partitions(prepare_lookup_table(spark.range(2).toDF("part"))),
        [(0, 1), (1, 1)],
    )


def test_replace_writes_multiple_files_for_skewed_partition_and_one_for_small_partition(
    spark, totals
):
    partition_col = when(col("id") % 1000 > 2, 9).otherwise(col("id") % 1000)
    skewed_df = spark.range(200_000, numPartitions=8).select(
        xxhash64("id").alias("total"), partition_col.alias("part")
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        totals.replace(skewed_df)
    partition_dirs = [file.parent.name for file in data_files(totals.path)]
    assert partition_dirs.count("part=9") >= 4
    assert min(partition_dirs.count(f"part={value}") for value in range(3)) == 1


def test_read_coalesces_small_files_and_keeps_large_files_in_separate_tasks(
    spark, totals, many_files
):
    totals.append(
        spark.range(many_files).selectExpr("nullif(id % 3, 0) AS total", "id AS part")
    )
    large_df = spark.range(40_000).select(
        xxhash64("id").alias("total"), lit(-1).alias("part")
    )
    for _ in range(3):
        totals.append(large_df)
    task_row_counts = totals.read().groupBy(spark_partition_id()).count().collect()
    assert len(task_row_counts) <= spark.sparkContext.defaultParallelism + 3
    assert max(row["count"] for row in task_row_counts) == 40_000
    assert totals.read().exceptAll(spark.read.parquet(totals.path)).isEmpty()
    assert totals.read().count() == many_files + 120_000


def test_coalesced_read_preserves_partition_pruning(
    spark, totals, tmp_path, many_files
):
    totals.append(spark.range(many_files).selectExpr("1 AS total", "id AS part"))
    for file in (tmp_path / "totals" / "part=2").glob("part-*"):
        file.write_text("damaged for the test")
    assert_rows_equal(
        totals.read_partitions(prepare_lookup_table(spark.range(2).toDF("part"))),
        [(0, 1), (1, 1)],
    )
    assert_rows_equal(totals.read().filter("part = 1"), [(1, 1)])


def test_coalesced_read_filters_partitions_with_single_join(
    spark, totals, many_files, capsys
):
    totals.append(spark.range(many_files).selectExpr("1 AS total", "id AS part"))
    df = totals.read_partitions(
        prepare_lookup_table(spark.sql("VALUES 1L, 1L, NULL").toDF("part"))
    )
    df.explain()
    plan_above_coalesce, _, plan_below_coalesce = capsys.readouterr().out.partition(
        "Coalesce"
    )
    assert (plan_above_coalesce.count("Join"), plan_below_coalesce.count("Join")) == (
        1,
        0,
    )
    assert_rows_equal(df, [(1, 1)])


def test_list_partitions_matches_scanned_partition_values(spark, tmp_path):
    schema = build_schema(total=LONG, part=STRING)
    partition_values = ["07", "a b", "a+b", "7:30", "a/b=c", "100%", "%41", "", None]
    table = PartitionedTable(
        spark, str(tmp_path / "part=outer" / "the zone"), schema, ("part",)
    )
    table.append(
        make_df(
            spark, [{"total": 1, "part": value} for value in partition_values], schema
        )
    )
    assert_rows_equal(
        list_partitions(table.read(), ["part"]), table.read().select("part").distinct()
    )


def test_append_raises_when_streaming_metadata_log_would_hide_rows(
    spark, totals, tmp_path
):
    write_files(tmp_path / "totals", {"_spark_metadata/0": "v1"})
    with pytest.raises(ValueError, match="stream"):
        totals.append(spark.range(3).selectExpr("1 AS total", "id AS part"))
