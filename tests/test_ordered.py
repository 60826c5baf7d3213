"""Test sliced window functions and graph algorithms against brute force on skewed data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.support import make_df, rows
from tonewatch.operators import ordered
from tonewatch.operators.graphs import connected_components, page_rank


@pytest.fixture(scope="module")
def events():
    """Return skewed events: about half share one key and a third share one position."""
    rng = random.Random(1)
    return [
        {
            "key": (
                "hot"
                if rng.random() < 0.5
                else rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"])
            ),
            "position": 500 if rng.random() < 0.33 else rng.randrange(1000),
            "number": number,
            "value": rng.choice([None, *range(-20, 20)]),
        }
        for number in range(1500)
    ]


@pytest.fixture(scope="module")
def table(spark, events):
    return make_df(
        spark, "key string, position bigint, number bigint, value bigint", *events
    )


def group_sorted_events(events) -> list[list[dict]]:
    groups = defaultdict(list)
    for event in sorted(events, key=lambda event: (event["position"], event["number"])):
        groups[event["key"]].append(event)
    return list(groups.values())


def slice_by_position(df):
    return ordered.balanced_slice_id(df, col("position"), tie_break=col("number"))


def test_slices_stay_balanced_with_skewed_key_and_position(table, events):
    slice_sizes = table.groupBy("key", slice_by_position(table)).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < len(events) / 15


def test_lag_lead_matches_brute_force(table, events):
    offsets = {
        "before": ("value", -1),
        "far_before": ("number", -3),
        "after": ("value", 2),
    }
    result_df = ordered.with_lag_lead(
        table, ["key"], ["position", "number"], slice_by_position(table), offsets
    )
    assert rows(result_df, "number", *offsets) == sorted(
        (
            event["number"],
            *[
                group[i + offset][source_col] if 0 <= i + offset < len(group) else None
                for source_col, offset in offsets.values()
            ],
        )
        for group in group_sorted_events(events)
        for i, event in enumerate(group)
    )


def test_running_sum_matches_brute_force(table, events):
    order_by = ["position", "number"]
    result_df = ordered.with_running_sum(
        table, ["key"], order_by, slice_by_position(table), col("number")
    )
    assert rows(result_df, "number", "running", "total") == sorted(
        (number, sum(numbers[: i + 1]), sum(numbers))
        for numbers in [
            [event["number"] for event in group]
            for group in group_sorted_events(events)
        ]
        for i, number in enumerate(numbers)
    )


def test_value_at_rank_returns_exact_median(table, events):
    medians_df = (
        ordered.value_distribution(table, ["key"], "value")
        .groupBy("key")
        .agg(ordered.value_at_rank("value", expr("(total + 1) div 2")), F.sum("copies"))
    )
    expected = {}
    for group in group_sorted_events(events):
        values = sorted(event["value"] for event in group if event["value"] is not None)
        expected[group[0]["key"]] = (values[(len(values) - 1) // 2], len(group))
    assert {key: tuple(rest) for key, *rest in rows(medians_df)} == expected


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, 1000 + n) for n in range(1, 100)]
    edges = [{"a": a, "b": b} for a, b in [*chain, *star, *star, (2001, 2000)]]
    components = defaultdict(set)
    for node, component in rows(
        connected_components(make_df(spark, "a long, b long", *edges))
    ):
        components[component].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(151)),
        set(range(1000, 1100)),
        {2000, 2001},
    ]


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "shuffled"])
def test_page_rank_matches_power_iteration(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(
        "tonewatch.operators.relational.MAX_BROADCAST_ROWS", broadcast_rows
    )
    edges = [
        ("a", "hub"),
        ("b", "hub"),
        ("c", "hub"),
        ("hub", "a"),
        ("a", "end"),
        ("", "b"),
    ]
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(src for src, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        base = (
            0.15 + 0.85 * sum(ranks[node] for node in nodes if not out_degree[node])
        ) / len(nodes)
        ranks = {
            node: base
            + 0.85
            * sum(ranks[src] / out_degree[src] for src, dst in edges if dst == node)
            for node in nodes
        }
    edges_df = make_df(
        spark, "src string, dst string", *[{"src": a, "dst": b} for a, b in edges]
    )
    assert dict(rows(page_rank(edges_df, iterations=3))) == pytest.approx(ranks)


def test_split_into_ranges_is_ordered_disjoint_and_complete(spark):
    def count_by_range(values: list) -> list[Counter]:
        df = spark.createDataFrame([(value,) for value in values], "n long")
        range_dfs = ordered.split_into_ranges(df, "n", 3)
        return [Counter(row.n for row in range_df.collect()) for range_df in range_dfs]

    assert count_by_range([9, 3, None, 0, 4, 6, 4]) == [
        {None: 1, 0: 1, 3: 1},
        {4: 2, 6: 1},
        {9: 1},
    ]
    assert count_by_range([-(2**63), 0, 2**63 - 1]) == [
        {-(2**63): 1},
        {0: 1},
        {2**63 - 1: 1},
    ]
    assert count_by_range([5, 5]) == [{5: 2}, {}, {}]
    assert count_by_range([None]) == [{None: 1}, {}, {}]
    assert count_by_range([]) == [{}, {}, {}]
