"""Test set similarity joins against an all-pairs reference, including large-table code paths."""

import random
from collections import Counter
from itertools import permutations

import pytest

from fitrank.operators import balanced_join, block_search, census, minhash, nearest
from fitrank.operators.census import Census
from fitrank.operators.minhash import MinHash
from fitrank.operators.nearest import NearestSets
from fitrank.operators.set_join import similar_pairs
from fitrank.operators.similarity_graph import similarity_graph
from fitrank.workspace import materialize
from tests.brute_force.reports import connected_components, jaccard
from tests.comparing import assert_same_rows

RANDOM = random.Random(5)
TOKEN_HASHES = [RANDOM.getrandbits(64) - 2**63 for _ in range(200)]


def _random_set():
    weights = [1 / (rank + 1) for rank in range(len(TOKEN_HASHES))]
    return frozenset(
        RANDOM.choices(
            TOKEN_HASHES, weights, k=RANDOM.choice([0, 1, 2, 3, 5, 9, 14, 150])
        )
    )


# A third of the targets are duplicates of the same set.
TARGETS = [
    frozenset(TOKEN_HASHES[:4]) if n % 3 == 0 else _random_set() for n in range(900)
]
THRESHOLDS = [-1.0, 0.0, 0.05, 0.2, 1 / 3, 0.5, 0.7, 1.0]
PROBES = [
    (TARGETS[n] ^ set(RANDOM.sample(TOKEN_HASHES, n % 2)), RANDOM.choice(THRESHOLDS))
    for n in range(99)
]


def brute_force_pairs(pair_filter=lambda probe, target: True):
    """Yield each probe's matching pairs, sorted by descending Jaccard similarity."""
    for probe, (probe_tokens, min_similarity) in enumerate(PROBES):
        candidates = [
            (
                probe,
                target,
                len(probe_tokens & target_tokens) / len(probe_tokens | target_tokens),
            )
            for target, target_tokens in enumerate(TARGETS)
            if probe_tokens & target_tokens and pair_filter(probe, target)
        ]
        yield sorted(
            (pair for pair in candidates if pair[2] >= min_similarity),
            key=lambda pair: -pair[2],
        )


def brute_force_top_k(k, *filter_args):
    return [
        (*pair, rank)
        for pairs in brute_force_pairs(*filter_args)
        for rank, pair in enumerate(pairs[:k], 1)
    ]


@pytest.fixture(scope="module")
def targets(spark):
    rows = [(n, sorted(tokens)) for n, tokens in enumerate(TARGETS)]
    return materialize(
        spark.createDataFrame(rows, "target bigint, tokens array<bigint>")
    )


@pytest.fixture(scope="module")
def probes(spark):
    rows = [
        (n, sorted(tokens), min_similarity)
        for n, (tokens, min_similarity) in enumerate(PROBES)
    ]
    schema = "probe bigint, tokens array<bigint>, min_similarity double"
    return materialize(spark.createDataFrame(rows, schema))


@pytest.fixture
def as_if_large(setting, monkeypatch):
    """Disable broadcasts, force hot-key splitting and exceed the token statistics limit."""
    setting(balanced_join.BROADCAST_CONFIG_KEY, "0")
    monkeypatch.setattr(balanced_join, "CELL_ROWS", 16)
    monkeypatch.setattr(census, "NOTED", 6)


def test_exact_join(probes, targets):
    pairs_df = similar_pairs(probes, targets).select("probe", "target", "similarity")
    assert_same_rows(
        pairs_df, [pair for pairs in brute_force_pairs() for pair in pairs]
    )


def test_exact_join_of_large_tables(probes, targets, as_if_large):
    test_exact_join(probes, targets)


def test_similar_pairs_requires_threshold(targets):
    with pytest.raises(ValueError, match="threshold"):
        similar_pairs(targets.select("tokens"), targets)


@pytest.mark.parametrize("k", [1, 40])
def test_nearest(probes, targets, k):
    nearest_df = NearestSets(targets, Census(targets), "target", k).nearest(
        probes, "probe"
    )
    assert_same_rows(
        nearest_df.select("probe", "target", "similarity", "rank"), brute_force_top_k(k)
    )


@pytest.fixture
def piloted(monkeypatch):
    """Enable pilot searches on small tables and record the k of each search that uses one."""
    monkeypatch.setattr(nearest, "PILOT_STEP", 2)
    monkeypatch.setattr(nearest, "PILOT_REACH", 0)
    monkeypatch.setattr(nearest, "PILOT_PAIRS", 0)
    original_with_pilot = NearestSets._with_pilot
    k_values = []

    def record_pilot_call(self, *args):
        k_values.append(self.k)
        return original_with_pilot(self, *args)

    monkeypatch.setattr(NearestSets, "_with_pilot", record_pilot_call)
    return k_values


def test_nearest_with_nested_pilot_searches(probes, targets, piloted):
    test_nearest(probes, targets, 60)
    assert len(piloted) > 1


def test_nearest_when_pilot_search_stops_early(
    probes, targets, monkeypatch, piloted, as_if_large
):
    monkeypatch.setattr(nearest, "PILOT_REACH", 300)
    monkeypatch.setattr(nearest, "PILOT_MARGIN", -1)
    test_nearest(probes, targets, 40)
    assert piloted == [40]


def test_filtered_duplicates_do_not_displace_valid_neighbors(probes, targets):
    token_stats = Census(targets, "target >= 300")
    condition = "target >= 300 OR target % 9 = probe % 9"
    nearest_df = NearestSets(
        targets, token_stats, "target", 60, where=condition
    ).nearest(probes, "probe")
    expected = brute_force_top_k(
        60, lambda probe, target: target >= 300 or target % 9 == probe % 9
    )
    assert_same_rows(
        nearest_df.select("probe", "target", "similarity", "rank"), expected
    )


@pytest.mark.parametrize("least", [0.5, 0.7])
def test_graph_components_and_degrees_match_brute_force(spark, least):
    # Add a unique token to every second set, turning half of the duplicates into near-duplicates.
    token_sets = {
        n: tokens | ({n} if n % 2 else set())
        for n, tokens in enumerate(TARGETS)
        if tokens
    }
    all_edges = [
        (a, b)
        for a, b in permutations(token_sets, 2)
        if jaccard(token_sets[a], token_sets[b]) >= least
    ]
    degrees = Counter()
    for src, dst in all_edges:
        degrees[src] += 1 + dst % 3

    rows = [(n, sorted(tokens), 1 + n % 3) for n, tokens in token_sets.items()]
    sets_df = spark.createDataFrame(
        rows, "id bigint, tokens array<bigint>, copies bigint"
    )
    graph = similarity_graph(materialize(sets_df), least)
    edges = graph.edges.collect()
    assert list(connected_components(token_sets, edges)) == list(
        connected_components(token_sets, all_edges)
    )
    assert len(edges) < len(all_edges) / 20
    assert_same_rows(graph.degrees, degrees.items())


def make_shared_bucket_filter(probes, targets):
    probe_signatures, target_signatures = (
        dict(MinHash().signed(df).select(key, "signature").collect())
        for df, key in ((probes, "probe"), (targets, "target"))
    )
    return lambda probe, target: any(
        a == b for a, b in zip(probe_signatures[probe], target_signatures[target])
    )


@pytest.mark.parametrize("costly_holders", [200, 10_000])
def test_lsh_join_finds_pairs_in_all_buckets(
    probes, targets, monkeypatch, costly_holders
):
    monkeypatch.setattr(minhash, "COSTLY_HOLDERS", costly_holders)
    pairs_df = (
        MinHash().similar_pairs(probes, targets).select("probe", "target", "similarity")
    )
    expected = [
        pair
        for pairs in brute_force_pairs(make_shared_bucket_filter(probes, targets))
        for pair in pairs
    ]
    assert_same_rows(pairs_df, expected)
    high_similarity_pairs = {
        pair for pairs in brute_force_pairs() for pair in pairs if pair[2] >= 0.5
    }
    assert {pair for pair in high_similarity_pairs if pair[2] == 1} <= set(expected)
    assert len(high_similarity_pairs & set(expected)) >= 0.99 * len(
        high_similarity_pairs
    )


def test_pilot_search_does_not_change_lsh_results(probes, targets, piloted):
    search = NearestSets(targets, Census(targets), "target", 150, MinHash())
    nearest_df = search.nearest(probes, "probe").select(
        "probe", "target", "similarity", "rank"
    )
    assert_same_rows(
        nearest_df, brute_force_top_k(150, make_shared_bucket_filter(probes, targets))
    )
    assert piloted


def _collect_nearest_pairs(search, probes):
    return [
        (probe, *entry, rank)
        for probe, ids, similarities in search.nearest_lists(probes, "probe").collect()
        for rank, entry in enumerate(zip(ids, similarities), 1)
    ]


@pytest.mark.parametrize(
    ("k", "block_tokens", "margin"),
    [(1, 10**6, 5), (40, 10**6, 5), (150, 2000, 5), (40, 2000, -1)],
)
def test_large_buckets_are_searched_without_enumerating_pairs(
    probes, targets, monkeypatch, k, block_tokens, margin
):
    monkeypatch.setattr(nearest, "COSTLY_HOLDERS", 200)
    monkeypatch.setattr(block_search, "BLOCK_TOKENS", block_tokens)
    monkeypatch.setattr(block_search, "BLOCK_MARGIN", margin)
    monkeypatch.delattr(MinHash, "similar_pairs")
    actual = _collect_nearest_pairs(
        NearestSets(targets, Census(targets), "target", k, MinHash()), probes
    )
    assert sorted(actual) == sorted(
        brute_force_top_k(k, make_shared_bucket_filter(probes, targets))
    )


def test_block_search_handles_null_ids_duplicate_ids_and_large_sets(spark, monkeypatch):
    tokens = list(range(300))
    rows = [
        (7, tokens),
        (None, tokens),
        (7, tokens),
        (3, tokens[:290]),
        (1, tokens[:280]),
    ]
    targets_df = materialize(
        spark.createDataFrame(rows, "target bigint, tokens array<bigint>")
    )
    probes_df = spark.createDataFrame(
        [(0, tokens), (1, [-1])], "probe bigint, tokens array<bigint>"
    )
    monkeypatch.setattr(nearest, "COSTLY_HOLDERS", 0)
    monkeypatch.setattr(block_search, "BLOCK_TOKENS", 500)
    search = NearestSets(
        targets_df, Census(targets_df), "target", 4, MinHash(), min_similarity=0.0
    )
    expected = [(0, None, 1.0, 1), (0, 7, 1.0, 2), (0, 7, 1.0, 3), (0, 3, 290 / 300, 4)]
    assert _collect_nearest_pairs(search, probes_df) == expected
