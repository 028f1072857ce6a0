"""Test the generic operators against pure-Python references on skewed data."""

import random
from collections import Counter
from itertools import combinations
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from fitrank.operators import balanced_join, components, greedy_matching, ordered
from fitrank.operators.itemsets import frequent_itemsets
from fitrank.operators.top_k import MAP_SIDE_LIMIT_SETTING, top_k
from fitrank.workspace import run_concurrently
from tests.brute_force.reports import connected_components
from tests.comparing import assert_same_rows

RANDOM = random.Random(3)


def generate_skewed_rows(num_rows, keys):
    """Return (key, unique number) pairs, a third of which use the hot key 0."""
    return [
        (0 if n % 3 == 0 else RANDOM.choice(keys), n)
        for n in RANDOM.sample(range(num_rows), num_rows)
    ]


LEFT = generate_skewed_rows(300, [None, *range(30)])
RIGHT = generate_skewed_rows(90, [None, *range(15, 45)])
SKEWED_ROWS = generate_skewed_rows(400, range(40))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(("limit", "layout_keys"), [(1 << 20, 100), (0, 100), (0, 2)])
def test_balanced_join(spark, setting, monkeypatch, how, limit, layout_keys):
    setting(balanced_join.BROADCAST_CONFIG_KEY, str(limit))
    monkeypatch.setattr(balanced_join, "CELL_ROWS", 7)
    monkeypatch.setattr(balanced_join, "LAYOUT_KEYS", layout_keys)
    left_df = spark.createDataFrame(LEFT + LEFT[:9], "key int, a int")
    right_df = spark.createDataFrame(RIGHT, "key int, b int")
    joined_df = balanced_join.balanced_join(left_df, right_df, ["key"], how)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how).collect())


@pytest.mark.parametrize(
    ("master", "heaps", "mebibytes"),
    [
        ("local[8]", {"spark.driver.memory": "4g"}, 128),
        ("local", {"spark.driver.memory": "64G"}, 256),
        ("yarn", {"spark.driver.memory": "4g"}, 32),
        ("yarn", {"spark.driver.memory": "2048", "spark.executor.memory": "16gb"}, 64),
    ],
)
def test_broadcast_limit_uses_smallest_heap(master, heaps, mebibytes):
    session = SimpleNamespace(conf=heaps, sparkContext=SimpleNamespace(master=master))
    assert balanced_join.get_broadcast_limit(session) == mebibytes << 20


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def step():
        barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    try:
        assert run_concurrently(spark, step, step) == ["caller", "caller"]
    finally:
        sc.setLocalProperty("owner", None)


def test_hot_key_is_spread_across_partitions(spark, setting, monkeypatch):
    setting(balanced_join.BROADCAST_CONFIG_KEY, "0")
    setting("spark.sql.shuffle.partitions", "8")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(balanced_join, "CELL_ROWS", 20)
    left_df, right_df = (
        spark.range(200).selectExpr("1 AS key", f"id AS {name}") for name in "ab"
    )
    joined_df = balanced_join.balanced_join(left_df, right_df, ["key"])
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 200
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("map_side_limit", ["1000", "2"])
def test_top_k(spark, setting, map_side_limit):
    setting(MAP_SIDE_LIMIT_SETTING, map_side_limit)
    ranked_rows = [
        (key, n, sum(k == key and m <= n for k, m in SKEWED_ROWS))
        for key, n in SKEWED_ROWS
    ]
    df = spark.createDataFrame(SKEWED_ROWS, "key int, n int")
    assert_same_rows(
        top_k(df, ["key"], ["n"], 5), [row for row in ranked_rows if row[2] <= 5]
    )


@pytest.fixture
def many_ranges(setting):
    setting("spark.sql.shuffle.partitions", "11")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_add_row_numbers(spark, many_ranges):
    numbered_df, row_count = ordered.add_row_numbers(
        spark.createDataFrame(SKEWED_ROWS, "key int, n int"), ["key", "n"], "no"
    )
    assert row_count == len(SKEWED_ROWS)
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted(SKEWED_ROWS), 1)],
    )


def test_running_aggregates_span_range_partitions(spark, many_ranges):
    def build_expected_row(key, n):
        preceding = [m for k, m in SKEWED_ROWS if k == key and m < n]
        following = [m for k, m in SKEWED_ROWS if k == key and m > n]
        running_max = max((m * 37 % 101 for m in preceding if m % 4), default=None)
        return (
            key,
            n,
            len(preceding),
            len(following),
            running_max,
            min(following, default=None),
        )

    aggregates = {
        "before": ordered.count_before(),
        "after": ordered.count_after(),
        "highest": ordered.max_before(expr("if(n % 4 > 0, n * 37 % 101, NULL)")),
        "next": ordered.min_after(col("n")),
    }
    df = spark.createDataFrame(SKEWED_ROWS, "key int, n int")
    result_df = ordered.with_running_aggregates(df, ["key"], ["n"], aggregates)
    assert_same_rows(result_df, [build_expected_row(*row) for row in SKEWED_ROWS])


@pytest.mark.parametrize("chunk_edges", [8, 10_000])
def test_connected_components_of_chain_and_star(
    spark, setting, monkeypatch, chunk_edges
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    monkeypatch.setattr(components, "CHUNK_EDGES", chunk_edges)
    chain = random.Random(1).sample(range(-100, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(2**63 - 1, n) for n in range(200, 260)],
        (7000, 7000),
    ]
    expected_components = connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = spark.createDataFrame(edges + edges[:5], "a bigint, b bigint")
    result_df = components.connected_components(edges_df, "a", "b")
    assert_same_rows(
        result_df,
        [
            (node, component[0])
            for component in expected_components
            for node in component[1:]
        ],
    )


@pytest.mark.parametrize("step_pairs", [12, 10_000])
def test_greedy_matching(spark, monkeypatch, step_pairs):
    monkeypatch.setattr(greedy_matching, "STEP_PAIRS", step_pairs)
    rng = random.Random(2)
    pairs = [(a, b) for a in range(60) for b in {0, a, a + 1, rng.randrange(60)}]
    rng.shuffle(pairs)
    expected = {}
    for a, b in pairs:
        if a not in expected and b not in expected.values():
            expected[a] = b
    pairs_df = spark.createDataFrame(
        [(*p, n) for n, p in enumerate(pairs)], "a long, b long, n int"
    )
    matches_df = greedy_matching.greedy_matching(pairs_df, "a", "b", ["n"])
    assert_same_rows(matches_df.select("a", "b"), expected.items())


def test_giant_component_is_matched_in_few_steps(spark, monkeypatch):
    monkeypatch.setattr(greedy_matching, "STEP_PAIRS", 100)
    pairs_df = spark.range(6000).selectExpr(
        "id div 3 AS a", "id div 3 + id % 3 AS b", "hash(id) AS n"
    )
    matches_df = greedy_matching.greedy_matching(pairs_df, "a", "b", ["n", "a", "b"])
    step_dirs = {file.rpartition("/")[0] for file in matches_df.inputFiles()}
    assert len(step_dirs) <= 6 and matches_df.count() > 1500


def test_frequent_itemsets_respect_max_size_for_large_baskets(spark):
    rng = random.Random(4)
    baskets = [(sorted(rng.sample("abcdefgh", n % 6)), 1 + n % 2) for n in range(60)]
    baskets.append(([f"long {n:02}" for n in range(30)], 5))
    support = Counter()
    for items, copies in baskets:
        support.update(
            {subset: copies for n in (1, 2, 3) for subset in combinations(items, n)}
        )
    rows = [(n, *basket) for n, basket in enumerate(baskets)]
    schema = "basket_id bigint, items array<string>, copies bigint"
    itemsets_df = frequent_itemsets(spark.createDataFrame(rows, schema), 5, 3)
    assert_same_rows(itemsets_df, [item for item in support.items() if item[1] >= 5])
