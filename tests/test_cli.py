"""End-to-end CLI tests that chain commands as an operator would."""

import json

import pytest

from brewline.cli import build_parser, run
from brewline.commands import COMMANDS
from brewline.operators.messages import SCHEMA_IDS_SETTING
from brewline.schemas import ORDER_SCHEMA
from brewline.sources.dataset import TABLE_SCHEMAS, read_table, served_orders
from brewline.sources.raw_zone import read_raw
from brewline.sources.serving import create_orders_table
from tests.support import assert_rows_equal, data_files, overridden


@pytest.fixture(scope="module")
def folders(spark, awkward_dir, tmp_path_factory):
    """Write each table to a Parquet directory and return the paths by table name."""
    input_dir = tmp_path_factory.mktemp("inputs")
    for name in TABLE_SCHEMAS:
        read_table(spark, awkward_dir, name).write.parquet(str(input_dir / name))
    return {name: input_dir / name for name in TABLE_SCHEMAS}


@pytest.fixture
def brewline(spark, folders, table, tmp_path, capsys):
    """Return a CLI runner that expands ``{...}`` placeholders to an input directory, the table name or ``tmp_path``."""

    def run_command(line):
        capsys.readouterr()
        run([arg.format(**folders, table=table, here=tmp_path) for arg in line.split()])
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_submissions_to_report(spark, brewline, table, tmp_path):
    brewline(
        "publish-orders {order_submissions} {here}/topic {here}/rejects --key store_id"
    )
    brewline("tail {here}/topic {here}/tail --sink json --path {here}/seen --drain")
    brewline("ingest {here}/topic {here}/raw {here}/sink --drain")
    assert "customer_id" in brewline("check-raw {here}/raw --fields")
    assert "total_revenue" in brewline("curate {here}/raw {here}/curated")
    assert "added" in brewline("publish-curated {here}/curated {here}/serving")
    assert "snappy.parquet" in brewline("list-files {here}/serving")
    brewline("create-table {here}/serving {table}")
    initial_rows = spark.table(table).collect()
    assert initial_rows

    brewline("reload-table {here}/serving {table}")
    brewline("refresh {here}/raw {here}/curated {table} --publish-to {here}/serving")
    assert "north" in brewline("flow {here}/topic {here}/lake {table}")
    assert_rows_equal(spark.table(table), initial_rows)
    assert "order_ts: timestamp_ntz" in brewline("preview {table} --rows 2")
    brewline("report loaded_row_count {table} --output {here}/count")
    assert spark.read.parquet(str(tmp_path / "count")).first().row_count == len(
        initial_rows
    )


def test_pipeline_from_backfill_to_archive(spark, brewline, table, tmp_path):
    brewline("land {raw_orders} {here}/raw")
    brewline("curate-stream {here}/raw {here}/streamed {here}/checkpoint --drain")
    brewline("curate-new {raw_orders} {here}/curated {here}/state")
    brewline("register-table {here}/curated {table}")
    assert (
        spark.table(table).count()
        == spark.read.parquet(str(tmp_path / "streamed")).count()
        > 0
    )
    assert "HOUR=23" in brewline("compact {here}/raw {here}/archive {here}/quarantine")
    assert "HOUR=23" in brewline(
        "retire {here}/raw {here}/archive {here}/quarantine {here}/rebuilt 2100-01-01"
    )


@pytest.mark.parametrize(
    "line",
    [
        "publish-orders {order_submissions} {here}/out {here}/rejects --checkpoint {here}/checkpoint --drain",
        "validate {order_submissions} {here}/out {here}/rejects",
        "reach {table} {here}/out --since 2026-03-08",
        "export {table} {here}/out",
        "dead-letters {order_messages} {here}/out",
        "quality-rejects {raw_orders} {here}/out",
        "reconcile {order_messages} {raw_orders} {here}/faults --output {here}/out",
        "lag {order_messages} {consumer_commits} --output {here}/out",
        "resume {order_messages} {consumer_commits} {here}/out {here}/checkpoint --drain",
        "live metrics {order_messages} {here}/out {here}/checkpoint --drain",
        "live sessions {raw_orders} {here}/out {here}/checkpoint --drain",
        "live-totals {raw_orders} {table} {here}/out {here}/checkpoint --drain",
        "live-landings {order_messages} {raw_orders} {here}/out {here}/checkpoint --drain",
    ],
    ids=lambda line: line.split(" {")[0],
)
def test_command_writes_output(spark, awkward_dir, brewline, table, tmp_path, line):
    create_orders_table(served_orders(spark, awkward_dir), table)
    brewline(line)
    assert data_files(tmp_path / "out")


def test_schema_id_option_applies_to_producers_and_consumers(spark, brewline, tmp_path):
    (tmp_path / "schemas.json").write_text(f'{{"7": {brewline("avro-schema")}}}')
    with overridden(spark, {SCHEMA_IDS_SETTING: "1"}):
        brewline(
            "publish-orders {order_submissions} {here}/topic {here}/rejects --schema-id 7"
        )
        brewline(
            "consume {here}/topic {here}/schemas.json {here}/seen {here}/position --drain --schema-id 7"
        )
        brewline(
            "ingest {here}/topic {here}/raw {here}/sink --drain --quarantine {here}/dead --schema-id 1"
        )
        assert read_raw(spark, str(tmp_path / "raw")).count() == 0
        assert "recovered" in brewline(
            "replay {here}/dead {here}/raw --schema-id 1 --schema-id 7"
        )
    published_count, consumed_count = (
        spark.read.parquet(str(tmp_path / name)).count() for name in ("topic", "seen")
    )
    assert (
        published_count
        == consumed_count
        == read_raw(spark, str(tmp_path / "raw")).count()
        > 0
    )


def test_store_partitioned_zone_is_queryable_in_place_and_keeps_its_layout(
    spark, brewline, table
):
    brewline("land {raw_orders} {here}/raw")
    assert "order_ts" in brewline(
        "serve {here}/raw {here}/curated {here}/serving {table}"
    )
    spark.sql(f"DROP TABLE {table}")
    assert brewline("report store_performance {table}") == brewline(
        "report store_performance {here}/serving"
    )
    assert brewline("preview {table}") == brewline("preview {here}/serving")
    actions = brewline(
        "publish-curated {here}/curated {here}/serving --partition-by store_id,order_date"
    )
    assert "unchanged" in actions and "replaced" not in actions


def test_upsert_table_writes_one_row_per_order_id(spark, awkward_dir, brewline, table):
    create_orders_table(served_orders(spark, awkward_dir).limit(0), table)
    brewline("upsert-table {raw_orders} {table}")
    assert (
        spark.table(table).count()
        == spark.table(table).select("order_id").distinct().count()
        > 0
    )


def test_unknown_query_error_lists_available_queries(brewline, small_dir):
    assert "Store_central" in brewline(f"query store_performance {small_dir}")
    with pytest.raises(SystemExit, match="store_performance"):
        brewline(f"query nonsense {small_dir}")


def test_prints_query_descriptions_and_avro_schema(brewline):
    listing = brewline("list-queries")
    assert (
        "daily_revenue*: The daily sales sheet" in listing and ": None" not in listing
    )
    assert [
        field["name"] for field in json.loads(brewline("avro-schema"))["fields"]
    ] == ORDER_SCHEMA.names


def test_help_lists_all_commands():
    help_text = build_parser().format_help()
    assert all(command.__name__.replace("_", "-") in help_text for command in COMMANDS)
