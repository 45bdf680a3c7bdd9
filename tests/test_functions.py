"""Tests for the timestamp, money and key column functions."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, lit

from brewline.functions import clock, keys, money
from brewline.schemas import BINARY, DOUBLE, INT, STRING, TIMESTAMP_NTZ, build_schema
from tests.awkward import INVALID_TIMES
from tests.support import at, make_df

# This timestamp does not exist in the session time zone, where DST skips from 02:00 to 03:00 on this date.
DST_GAP_TIMESTAMP = at("2026-03-08 02:30:15.25")


def apply_column_function(spark, function, data_type, values):
    df = make_df(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_parse_timestamp_preserves_wall_clock_time(spark):
    expected = {
        "2026-03-08T02:30:15.25": DST_GAP_TIMESTAMP,
        "2026-03-27": at("2026-03-27 00:00"),
        "  2026-03-27 09:41 ": at("2026-03-27 09:41"),
        "2024-02-29T23:59:59.9999999": at("2024-02-29 23:59:59.999999"),
        "2026-03-27T01:00:00+05:30": at("2026-03-27 01:00"),
        "2026-03-27T01:00:00.5Z": at("2026-03-27 01:00:00.5"),
    }
    assert apply_column_function(
        spark, clock.parse_timestamp, STRING, expected
    ) == list(expected.values())


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    assert set(
        apply_column_function(
            spark,
            clock.parse_timestamp,
            STRING,
            [*INVALID_TIMES, "２０２６-03-27", None],
        )
    ) == {None}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (clock.order_date, "2026-03-08"),
        (clock.order_hour, "02"),
        (clock.hour_of_day, 2),
        (clock.week_start, date(2026, 3, 2)),
        (clock.iso_timestamp, "2026-03-08T02:30:15.250000"),
        (lambda ts: clock.time_bucket_start(ts, clock.HOUR), at("2026-03-08 02:00")),
        (
            lambda ts: array(*clock.arrival_partitions(ts).values()),
            ["2026", "03", "08", "02"],
        ),
    ],
)
def test_time_functions_ignore_session_time_zone(spark, function, expected):
    assert apply_column_function(
        spark, function, TIMESTAMP_NTZ, [DST_GAP_TIMESTAMP]
    ) == [expected]


def test_iso_timestamp_includes_fractional_seconds_only_when_nonzero(spark):
    timestamps = [
        at("2026-03-27 09:41"),
        at("2026-03-27 09:41:00.000001"),
        at("0099-01-01 00:00:00.5"),
    ]
    assert apply_column_function(
        spark, clock.iso_timestamp, TIMESTAMP_NTZ, timestamps
    ) == [ts.isoformat() for ts in timestamps]


def test_time_buckets_and_differences_round_down_before_and_after_epoch(spark):
    timestamps = [at("1969-12-31 23:59:59.5"), at("1970-01-01 00:00:01.5")]
    epoch = lit("1970-01-01").cast(TIMESTAMP_NTZ)
    assert apply_column_function(
        spark, lambda ts: clock.seconds_between(epoch, ts), TIMESTAMP_NTZ, timestamps
    ) == [-1, 1]
    minute_buckets = apply_column_function(
        spark,
        lambda ts: clock.time_bucket_start(ts, clock.SECONDS_PER_MINUTE),
        TIMESTAMP_NTZ,
        timestamps,
    )
    assert minute_buckets == [at("1969-12-31 23:59"), at("1970-01-01 00:00")]


def test_to_utc_timestamp_ntz_returns_utc_wall_clock_time(spark):
    instant = lit(datetime(2026, 3, 8, 2, 30, 15, 250000, UTC))
    assert (
        spark.range(1).select(clock.to_utc_timestamp_ntz(instant)).first()[0]
        == DST_GAP_TIMESTAMP
    )


def test_revenue_rounds_decimal_repr_half_away_from_zero(spark):
    prices = [0.0, 0.004, 0.005, 0.335, 1.005, 19.99, 221.3333, 226.6667, 79127.0, 1e15]
    quantities = [-150, -7, -1, 0, 3, 7, 50, 2**31 - 1]
    rows = [
        {"quantity": quantity, "price": price}
        for price in prices
        for quantity in quantities
    ]
    orders = make_df(spark, rows, build_schema(quantity=INT, price=DOUBLE))
    for quantity, price, revenue in orders.select(
        "*", money.revenue(orders.quantity, orders.price)
    ).collect():
        assert revenue == float(
            Decimal(repr(quantity * price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert str(revenue) != "-0.0"


def test_money_sum_is_independent_of_partitioning(spark):
    amounts = spark.range(30_000).select((col("id") * 7 / 100).alias("amount"))
    totals = {
        amounts.repartition(num_partitions)
        .agg(money.money_sum(col("amount")))
        .first()[0]
        for num_partitions in (1, 3, 8)
    }
    assert totals == {sum(range(30_000)) * 7 / 100}


def test_price_sum_preserves_fractional_cents(spark):
    assert apply_column_function(
        spark, money.price_sum, DOUBLE, [0.3333, 0.3333, 10.0]
    ) == [pytest.approx(10.6666, abs=1e-12)]


def test_keys_are_utf8_text_or_null(spark):
    assert apply_column_function(spark, keys.message_key, STRING, ["é", ""]) == [
        "é".encode(),
        b"",
    ]
    assert apply_column_function(
        spark, keys.key_text, BINARY, ["é".encode(), b"", b"\xff", None]
    ) == ["é", None, None, None]


def test_folder_keys_are_short_path_safe_and_unique_ignoring_case(spark):
    values = ["hub", "Hub", "hub ", "", None, "../up", "é", "x" * 500, "x" * 501]
    names = apply_column_function(spark, keys.folder_key, STRING, values)
    assert len({name.lower() for name in names}) == len(values)
    assert all(
        len(name) < 80
        and name.replace("_", "").replace("-", "").isalnum()
        and name.isascii()
        for name in names
    )


def test_folder_labels_keep_only_ascii_letters_digits_and_underscores(spark):
    characters = [
        chr(code)
        for code in (*range(0x700), 0x203F, 0x212A, 0x5E97, 0xFF11, 0x1D400, 0x1F375)
    ]
    labels = [
        character if character.isascii() and character.isalnum() else "_"
        for character in characters
    ]
    names = apply_column_function(
        spark, keys.folder_key, STRING, [*characters, "", "a b" * 20, None]
    )
    assert [name.rpartition("-")[0] for name in names] == [*labels, "", "a_b" * 16, ""]


def test_folder_labels_are_sanitized_with_predefined_regex_class(spark, capsys):
    spark.range(1).select(keys.folder_key(col("id")).alias("key")).explain()
    assert r", \W, _" in capsys.readouterr().out
