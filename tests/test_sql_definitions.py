"""Test every catalog query against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from brewline.plans.catalog import dataset_queries, sql_definition
from tests.support import assert_matches_sql

QUERIES = dataset_queries()
GUARDED_QUERIES = [
    "curate_raw_zone",
    "hourly_refresh",
    "refresh",
    "require_raw_files",
    "retire_and_reprocess",
    "serve_in_place",
]
JOIN_QUERIES = [
    "consumer_lag",
    "drink_pair_affinity",
    "price_outliers",
    "refund_matching",
    "store_rush_window",
    "upsert_orders",
    "weekly_store_ranking",
]

CASES = [
    *(
        (name, dir_fixture)
        for name in QUERIES
        if sql_definition(QUERIES[name])
        for dir_fixture in ("medium_dir", "awkward_dir")
    ),
    *(
        (name, "empty_dir")
        for name in QUERIES
        if name not in (*GUARDED_QUERIES, "loaded_row_count")
    ),
]


@pytest.fixture(scope="module")
def checks(spark, request):
    """Yield a future per selected case. Cases run concurrently because queries on small tables are latency-bound."""

    def check_query(name, dir_fixture, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        if dir_fixture == "empty_dir":
            assert result_df.collect() == []
        else:
            assert_matches_sql(result_df, sql_definition(QUERIES[name]), data_dir)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(check_query, *case, request.getfixturevalue(case[1]))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_query_matches_sql_with_broadcast_joins_disabled(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), sql_definition(QUERIES[name]), awkward_dir
    )


def test_row_count_is_zero_for_empty_serving_table(spark, empty_dir):
    assert QUERIES["loaded_row_count"](spark, empty_dir).collect() == [(0,)]


@pytest.mark.parametrize("name", GUARDED_QUERIES)
def test_rebuilds_reject_empty_raw_zone(spark, empty_dir, name):
    with pytest.raises(ValueError, match="no data file"):
        QUERIES[name](spark, empty_dir)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_returns_expected_rows(checks, case):
    checks[case].result()
