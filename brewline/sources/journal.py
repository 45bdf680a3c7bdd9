"""A log-structured table with atomic, idempotent appends keyed by batch ID.

Each entry is written to its own directory and then committed with a marker file, so the cost of an append depends
on the batch size and not on the length of the history. Readers only see committed entries. Consecutive small entries
can be compacted into one, which keeps both the entry count and the write amplification logarithmic.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from brewline.sources import storage
from brewline.sources.partitioned import create_empty_df
from brewline.sources.workspace import generate_unique_name

DataFrameTransform = Callable[[DataFrame], DataFrame]

ENTRIES_PER_MERGE = 8


class JournalEntry(NamedTuple):
    """An entry covering batch IDs ``first`` through ``last``, stored in the directory ``name``."""

    first: int
    last: int
    name: str


class Journal:
    """A journal stored in a directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._own_folders: set[str] = set()
        self._superseded: set[str] = set()

    def entries(self) -> list[JournalEntry]:
        """Return the committed entries that have not been superseded, oldest first."""
        batch_ranges = [
            tuple(map(int, dir_name.split("_")))
            for dir_name in storage.list_children(self.spark, f"{self.path}/_commits")
        ]
        active_entries: list[JournalEntry] = []
        for first, last in sorted(
            batch_ranges, key=lambda batch_range: (batch_range[0], -batch_range[1])
        ):
            if (not active_entries or first > active_entries[-1].last) and (
                entry := self._committed(first, last)
            ):
                active_entries.append(entry)
        return active_entries

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been committed yet."""
        return read_journals(self.spark, [self], self.schema)

    def append(
        self,
        rows: DataFrame,
        batch_id: int,
        prepare: Callable[[str], None] = lambda _: None,
    ) -> JournalEntry:
        """Append a batch unless ``batch_id`` is already committed.

        ``prepare`` is a pre-commit hook that receives the entry name and writes any other output the commit covers.
        """
        return self._committed(batch_id, batch_id) or self._write(
            rows, batch_id, batch_id, prepare
        )

    def replace(
        self,
        entries: list[JournalEntry],
        rows: DataFrame,
        prepare: Callable[[str], None] = lambda _: None,
    ) -> JournalEntry:
        """Replace consecutive entries with a single entry.

        Superseded directories written by this instance are deleted on its next ``replace`` call, by which time
        in-flight reads should have finished. All others are left to the storage retention policy.
        """
        entry = self._write(rows, entries[0].first, entries[-1].last, prepare)
        for directory in self._superseded & self._own_folders:
            storage.remove(self.spark, directory)
            self._own_folders.remove(directory)
        self._superseded = {
            directory for old_entry in entries for directory in self._folders(old_entry)
        } - set(self._folders(entry))
        return entry

    def compact(self, merge: DataFrameTransform) -> None:
        """Run size-tiered compaction, merging the latest entries once enough of them cover the same number of batches."""
        candidates = [entry for entry in self.entries() if entry.first >= 0][
            -ENTRIES_PER_MERGE:
        ]
        if (
            len(candidates) == ENTRIES_PER_MERGE
            and candidates[0].last - candidates[0].first
            <= candidates[-1].last - candidates[-1].first
        ):
            data_dirs = (f"{self.path}/{entry.name}" for entry in candidates)
            self.replace(
                candidates,
                merge(self.spark.read.schema(self.schema).parquet(*data_dirs)),
            )
            self.compact(merge)

    def _committed(self, first: int, last: int) -> JournalEntry | None:
        marker_names = storage.list_children(
            self.spark, f"{self.path}/_commits/{first}_{last}"
        )
        return (
            JournalEntry(first, last, max(marker_names).partition("_")[2])
            if marker_names
            else None
        )

    def _write(
        self, rows: DataFrame, first: int, last: int, prepare: Callable[[str], None]
    ) -> JournalEntry:
        entry = JournalEntry(first, last, generate_unique_name())
        data_dir, marker_dir = self._folders(entry)
        self._own_folders |= (
            {data_dir}
            if storage.exists(self.spark, marker_dir)
            else {data_dir, marker_dir}
        )
        rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        ).write.parquet(data_dir)
        prepare(entry.name)
        storage.touch(
            self.spark,
            f"{marker_dir}/{len(storage.list_children(self.spark, marker_dir)):09}_{entry.name}",
        )
        return entry

    def _folders(self, entry: JournalEntry) -> tuple[str, str]:
        """Return an entry's data directory and commit marker directory.

        Entries with the same batch range share a marker directory, in which the latest marker takes precedence.
        """
        return (
            f"{self.path}/{entry.name}",
            f"{self.path}/_commits/{entry.first}_{entry.last}",
        )


def read_journals(
    spark: SparkSession, journals: Iterable[Journal], schema: StructType
) -> DataFrame:
    """Read all rows from any number of journals that share a schema."""
    data_dirs = [
        f"{journal.path}/{entry.name}"
        for journal in journals
        for entry in journal.entries()
    ]
    return (
        spark.read.schema(schema).parquet(*data_dirs)
        if data_dirs
        else create_empty_df(spark, schema)
    )
