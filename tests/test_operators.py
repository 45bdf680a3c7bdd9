"""Tests comparing the skew-resistant operators with brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from brewline.operators.graph import connected_components
from brewline.operators.joins import as_of_join
from brewline.operators.overlap import find_cooccurring_pairs
from brewline.operators.ranking import exact_median, rank_distinct_values
from brewline.operators.sequences import count_transitions, sessionize
from brewline.plans.stores import store_flow_rank
from brewline.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from tests.support import assert_rows_equal, at, make_df, read_stored_rows

EVENT_SCHEMA = build_schema(key=STRING, time=TIMESTAMP_NTZ, tag=STRING)
MEMBER_SCHEMA = build_schema(group=STRING, item=LONG, copies=LONG)


def events(seed, count, keys=("hot", "hot", "a", "b")):
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(keys),
            "time": at("2026-03-08 01:50")
            + timedelta(seconds=10 * rng.randrange(300) + rng.choice([0, 0, 1e-6])),
            "tag": rng.choice("xyz"),
        }
        for _ in range(count)
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_row_within_tolerance(spark, forward):
    left_rows = events(1, 300, ("hot", "a", "lonely", None))
    right_rows = events(2, 200, ("hot", "hot", "hot", "a", None))
    expected = []
    for left_row in left_rows:
        candidates = [
            (right_row["time"], right_row["tag"])
            for right_row in right_rows
            if left_row["key"] is not None
            and right_row["key"] == left_row["key"]
            and 0
            <= (right_row["time"] - left_row["time"]).total_seconds()
            * (1 if forward else -1)
            <= 130
        ]
        expected.append(
            (
                *left_row.values(),
                *(min if forward else max)(candidates, default=(None, None)),
            )
        )
    right_df = make_df(spark, right_rows, EVENT_SCHEMA).toDF(
        "key", "offer_time", "offer"
    )
    assert_rows_equal(
        as_of_join(
            make_df(spark, left_rows, EVENT_SCHEMA),
            right_df,
            ["key"],
            "time",
            "offer_time",
            130,
            forward,
        ),
        expected,
    )


def test_sessionize_starts_new_session_when_gap_reaches_threshold(spark):
    rows, expected = events(3, 300), []
    for key in ("hot", "a", "b"):
        sessions = []
        for ts in sorted(row["time"] for row in rows if row["key"] == key):
            if not sessions or ts - sessions[-1][-1] >= timedelta(seconds=40):
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (key, session_number, timestamps[0], timestamps[-1], len(timestamps))
            for session_number, timestamps in enumerate(sessions, 1)
        ]
    assert_rows_equal(
        sessionize(
            make_df(spark, rows, EVENT_SCHEMA),
            ["key"],
            "time",
            40,
            {"events": F.count("*")},
        ),
        expected,
    )


def test_counts_transitions_between_consecutive_events(spark):
    rows = events(4, 900)
    sorted_events = sorted(tuple(row.values()) for row in rows)
    expected = Counter(
        (prev[0], prev[2], curr[2])
        for prev, curr in pairwise(sorted_events)
        if prev[0] == curr[0]
    )
    actual = (
        count_transitions(make_df(spark, rows, EVENT_SCHEMA), "key", "time", "tag")
        .groupBy("key", "source", "target")
        .sum("moves")
    )
    assert_rows_equal(
        actual, [(*transition, count) for transition, count in expected.items()]
    )


def test_ranks_and_medians_are_exact_across_magnitudes(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-30, 30) for _ in range(200)],
        "narrow": [round(rng.gauss(300, 1), 1) for _ in range(301)],
        "tied": [0.0] * 5 + [1.0] * 5,
        "single": [7.0],
    }
    rows = [
        {"key": key, "number": value}
        for key, values in groups.items()
        for value in values
    ]
    df = make_df(spark, rows, build_schema(key=STRING, number=DOUBLE))
    assert_rows_equal(
        rank_distinct_values(df, ["key"], "number").select(
            "key", "rows_before", "number", "copies", "group_rows"
        ),
        [
            (key, sorted(values).index(value), value, values.count(value), len(values))
            for key, values in groups.items()
            for value in set(values)
        ],
    )
    assert_rows_equal(
        exact_median(df, ["key"], "number"),
        [
            (key, min(values), statistics.median(values), max(values))
            for key, values in groups.items()
        ],
    )


@pytest.mark.parametrize("seed", [6, 7])
def test_finds_all_cooccurring_pairs_with_exact_counts(spark, seed):
    rng = random.Random(seed)
    groups = [
        (rng.sample(range(30), rng.randint(1, 6)), rng.choice([1, 1, 1, 3]))
        for _ in range(60)
    ]
    groups += [(range(600), 1), (range(320, 620), 1), (range(1000, 1003), 2)]
    expected = Counter()
    for items, copies in groups:
        expected.update(dict.fromkeys(combinations(sorted(items), 2), copies))
    members = [
        {"group": str(group_id), "item": item, "copies": copies}
        for group_id, (items, copies) in enumerate(groups)
        for item in items
    ]
    assert_rows_equal(
        find_cooccurring_pairs(make_df(spark, members, MEMBER_SCHEMA)),
        [(*pair, n) for pair, n in expected.items() if n >= 2],
    )


def test_cooccurrence_avoids_pair_explosion_for_single_large_group(spark):
    large_group = spark.range(200_000).selectExpr(
        "'all' AS `group`", "id AS item", "1 AS copies"
    )
    small_group = make_df(
        spark,
        [{"group": "small", "item": item, "copies": 1} for item in (5, 9)],
        MEMBER_SCHEMA,
    )
    assert find_cooccurring_pairs(large_group.unionByName(small_group)).collect() == [
        (5, 9, 2)
    ]


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = random.Random(8).sample(range(150), 150)
    star = [(299, leaf) for leaf in range(200, 260)]
    cycle = [(301, 302), (302, 300), (300, 301), (302, 301)]
    edges = [*pairwise(chain), *star, *cycle]
    edges_df = make_df(
        spark,
        [{"source": a, "target": b} for a, b in edges],
        build_schema(source=LONG, target=LONG),
    )
    expected = {
        node: 0 if node < 200 else node // 100 * 100 for edge in edges for node in edge
    }
    assert_rows_equal(connected_components(edges_df), expected.items())


def test_store_flow_rank_matches_reference_pagerank(spark, data_dir):
    orders = read_stored_rows(data_dir, "served_orders")
    stores = {row["store_id"] for row in orders}
    known_customer_orders = [
        row for row in orders if row["customer_id"] not in (None, "", "customer_0")
    ]
    visits = sorted(
        (row["customer_id"], row["order_ts"], row["store_id"])
        for row in known_customer_orders
    )
    transitions = [
        (prev[2], curr[2])
        for prev, curr in pairwise(visits)
        if prev[0] == curr[0] and prev[2] != curr[2]
    ]
    out_degree = Counter(source for source, _ in transitions)
    in_degree = Counter(target for _, target in transitions)

    scores = dict.fromkeys(stores, 1 / len(stores))
    for _ in range(20):
        contributions = defaultdict(float)
        for source, target in transitions:
            contributions[target] += scores[source] / out_degree[source]
        dangling_mass = sum(scores[store] for store in stores if not out_degree[store])
        scores = {
            store: 0.15 / len(stores)
            + 0.85 * (contributions[store] + dangling_mass / len(stores))
            for store in stores
        }

    assert sum(scores.values()) == pytest.approx(1)
    assert_rows_equal(
        store_flow_rank(spark, data_dir),
        [(s, in_degree[s], out_degree[s], scores[s]) for s in stores],
    )
