"""Tests for idempotent journal appends and compaction without double counting."""

import pytest

from brewline.schemas import LONG, build_schema
from brewline.sources import journal
from brewline.sources.journal import Journal

AMOUNT_SCHEMA = build_schema(amount=LONG)


def make_amount_df(spark, amount):
    return spark.range(amount, amount + 1, numPartitions=1).toDF("amount")


def test_append_is_idempotent_and_uncommitted_entries_are_ignored(spark, tmp_path):
    amount_journal = Journal(spark, str(tmp_path), AMOUNT_SCHEMA)
    with pytest.raises(ZeroDivisionError):
        amount_journal.append(make_amount_df(spark, 5), 0, prepare=lambda _: 1 / 0)
    assert amount_journal.read().collect() == []
    assert amount_journal.append(make_amount_df(spark, 7), 0) == amount_journal.append(
        make_amount_df(spark, 9), 0
    )
    assert amount_journal.read().collect() == [(7,)]


def test_compaction_merges_entries_and_deletes_only_current_run_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "ENTRIES_PER_MERGE", 2)
    previous_run_entry = Journal(spark, str(tmp_path), AMOUNT_SCHEMA).append(
        make_amount_df(spark, 0), 0
    )
    amount_journal = Journal(spark, str(tmp_path), AMOUNT_SCHEMA)
    current_run_entries = []
    for step in range(1, 7):
        current_run_entries.append(
            amount_journal.append(make_amount_df(spark, step), step)
        )
        amount_journal.compact(lambda df: df.selectExpr("sum(amount) AS amount"))
    assert [entry[:2] for entry in amount_journal.entries()] == [(0, 3), (4, 5), (6, 6)]
    assert sorted(amount_journal.read().collect()) == [(6,), (6,), (9,)]
    assert (tmp_path / previous_run_entry.name).exists() and not (
        tmp_path / current_run_entries[0].name
    ).exists()
    assert not (tmp_path / "_commits" / "1_1").exists()
