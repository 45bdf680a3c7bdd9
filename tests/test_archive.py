"""The archive of the raw zone. The broken files are made up for the tests."""

import json

import pytest

from brewline.jobs import archiving
from brewline.operators.curation import curate_orders
from brewline.schemas import RAW_FILE_SCHEMA
from brewline.sources import storage
from brewline.sources.journal import Journal
from brewline.sources.raw_zone import read_raw
from tests.support import (
    assert_rows_equal,
    at,
    crash_after,
    data_files,
    make_df,
    order,
    write_files,
)

HOUR = "YEAR=2026/MONTH=03/DAY=26/HOUR=07"
ORDER_JSON = json.dumps(order())


@pytest.fixture
def archive(tmp_path):
    return tmp_path / "archive"


@pytest.fixture
def compact(spark, tmp_path, archive):
    """Return a function that adds files to a raw zone and compacts it."""
    output_dirs = str(archive), str(tmp_path / "quarantine")
    return lambda files: archiving.compact_raw_zone(
        spark, write_files(tmp_path / "raw", files), *output_dirs
    )


def read_archived_lines(archive):
    files = archive.rglob("*.json")
    return sorted(
        (str(file.parent.relative_to(archive)), line)
        for file in files
        for line in file.open()
    )


def test_compaction_preserves_layout_and_fields_and_is_idempotent(
    spark, tmp_path, archive, compact
):
    nested_order = order(till={"number": 6}, drink="two\nlines")
    raw_dir = tmp_path / "raw"
    files = {
        f"orders/{HOUR}/{i}.json": json.dumps(
            [nested_order, json.dumps(nested_order, indent=1)]
        )
        for i in range(20)
    }
    files |= {
        f"orders/{HOUR}/cut.json": ORDER_JSON[:30],
        "loose/a.json": ORDER_JSON,
        "top.json": ORDER_JSON,
    }
    for _ in range(2):
        assert_rows_equal(
            compact(files).drop("bytes_in"),
            [(f"orders/{HOUR}", 21, 40, 1), ("loose", 1, 1, 0), ("", 1, 1, 0)],
        )

    assert len(list((archive / "orders" / HOUR).glob("part-*"))) == 1
    archived = [
        (directory, json.loads(line))
        for directory, line in read_archived_lines(archive)
    ]
    assert archived == [
        (".", order()),
        ("loose", order()),
        *[(f"orders/{HOUR}", nested_order)] * 40,
    ]
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "path", "record"
    )
    assert_rows_equal(
        quarantined, [(f"file:{raw_dir}/orders/{HOUR}/cut.json", ORDER_JSON[:30])]
    )
    assert {
        str(path.relative_to(raw_dir)): path.read_text()
        for path in raw_dir.rglob("*.*")
    } == files
    assert_rows_equal(
        *(
            curate_orders(read_raw(spark, str(directory)))
            for directory in (archive, raw_dir)
        )
    )


def test_compaction_preserves_numeric_literals(archive, compact):
    record = '{"price":1.50,"till":{"serial":12345678901234567890.5,"1":[1e400,-0,"2.0 \\" 3"]}}'
    compact({"a.json": f"[{record}, 17]"})
    assert read_archived_lines(archive) == [(".", f"{record}\n")]


def test_compaction_writes_no_duplicates_when_largest_directory_changes(
    archive, compact
):
    compact({f"first/{HOUR}/a.json": ORDER_JSON})
    directories = [f"second/{HOUR[:-1]}{hour}" for hour in range(3)]
    compact({f"{directory}/a.json": ORDER_JSON for directory in directories})
    assert [directory for directory, _ in read_archived_lines(archive)] == [
        f"first/{HOUR}",
        *directories,
    ]
    with pytest.raises(ValueError, match="has changed"):
        compact({f"first/{HOUR}/a.json": f"{ORDER_JSON}\n{ORDER_JSON}"})


def test_compaction_prevents_path_traversal_and_hidden_paths(spark, tmp_path, archive):
    paths = ["../out/a.json", "/top/a.json", "_hidden/a.json", "s3://bucket//a.json"]
    files = make_df(
        spark,
        [{"path": path, "content": ORDER_JSON} for path in paths],
        RAW_FILE_SCHEMA,
    )
    summary = archiving.compact_raw_zone(
        spark, files, str(archive), str(tmp_path / "quarantine")
    )
    assert [row.archived_records for row in summary.collect()] == [1] * 4
    assert sorted(path.name for path in tmp_path.iterdir()) == ["archive", "quarantine"]


def test_compaction_rejects_archive_inside_raw_zone(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"a.json": ORDER_JSON})
    with pytest.raises(ValueError, match="overlap"):
        archiving.compact_raw_zone(
            spark, raw_dir, f"{raw_dir}/archive", str(tmp_path / "quarantine")
        )


@pytest.mark.parametrize(
    ("owner", "step"),
    [(archiving, "stage_lines"), (Journal, "append"), (storage, "move")],
)
def test_retire_recovers_from_crash_without_loss_or_duplicates(
    spark, tmp_path, owner, step
):
    files = [
        {
            "path": f"{n}/a.json",
            "modified_at": at(f"2026-03-0{n}"),
            "content": f"{ORDER_JSON}\n{{",
        }
        for n in (1, 2, 3)
    ]
    archive_dir, quarantine_dir, curated_dir = (
        str(tmp_path / name) for name in ("archive", "quarantine", "curated")
    )

    def retire(raw_files):
        raw_df = make_df(spark, raw_files, RAW_FILE_SCHEMA)
        return archiving.retire_and_reprocess(
            spark, raw_df, archive_dir, quarantine_dir, curated_dir, "2026-03-03"
        ).zone.count()

    with crash_after(step, owner):
        retire(files)
    assert not data_files(curated_dir)
    assert retire(files) == retire(files[2:]) == 3
    assert_rows_equal(
        archiving.find_deletable_files(spark, archive_dir).select("path"),
        [("1/a.json",), ("2/a.json",)],
    )
    assert spark.read.parquet(quarantine_dir).count() == 2
