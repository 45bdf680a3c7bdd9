"""Synthetic text samples and shared helpers for the LLM tests."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcode café 漢字 🙂 no-break 　 wide  é ΟΔΟΣ. İ \x00 \x01 \x1c end\x85 next",
    "it's  two   spaces,\n\n\nthey'll say.\r\nTabs\tand ▁marks▁ <s> </s> <|endoftext|> a<|endoftext|>, 12.5, �",
    " " * 41 + "lead and trail" + " " * 19,
    "x" * 30_000,
]

# Input column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = [
    "count",
    "kept",
    "score",
    "found",
    "row",
    "component",
    "n_words",
    "start",
    "ids",
    "target",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeghilmnoprstué", k=rng.randint(1, 10)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, n_sentences: int) -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(6, 14))).capitalize() + "."
        for _ in range(n_sentences)
    )


def table(
    spark: SparkSession, rows: Iterable[Sequence], **types: pa.DataType
) -> DataFrame:
    """Create a DataFrame with three partitions from rows and Arrow column types."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents from (doc_id, text) rows, with three sources (one null) and conflicting extra columns."""
    source = when(col("doc_id") % 4 == 1, "books").when(col("doc_id") % 2 == 0, "web")
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")) | {
        "source": source
    }
    return table(spark, rows, doc_id=pa.int64(), text=pa.string()).withColumns(
        extra_columns
    )


def with_edge_case_ids(
    texts: dict[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Return the rows plus three that must be ignored: a null ID, an exact duplicate and a duplicate ID with null text."""
    doc_id, text = next(row for row in texts.items() if row[1])
    return [*texts.items(), (None, text), (doc_id, text), (doc_id, None)]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
