"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fitrank.llm import hyperminhash, near_duplicates, shingles
from fitrank.llm.comparisons import SimilarityConfig
from fitrank.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.brute_force.reports import connected_components
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, words


def shingle_set(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def brute_force_duplicate_groups(texts):
    shingle_sets = dict(enumerate(map(shingle_set, texts)))

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 4 * overlap >= 3 * (len(left) + len(right) - overlap)

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    for group in connected_components(shingle_sets, edges):
        yield from (
            (doc_id, len(shingle_sets[doc_id]), group[0], doc_id == group[0])
            for doc_id in group
        )


def build_edge_case_corpus():
    rng = random.Random(7)

    def mutate_words(original, num_changes):
        positions = rng.sample(range(len(original)), num_changes)
        return [
            str(rng.random()) if i in positions else w for i, w in enumerate(original)
        ]

    base = words("base", 150)
    shared_prefix = words("passage", 90)
    sequence = words("tape", 400)
    word_lists = [mutate_words(base, n % 7) for n in range(120)]
    word_lists += [shared_prefix + words(n, n % 60 + 8) for n in range(150)]
    word_lists += [sequence[start : start + 100] for start in range(0, 300, 10)]
    # A Jaccard similarity of 3/4 is exactly at the threshold; 5/7 is just below it.
    word_lists += [words(f"at {n}", 8)[:size] for n in range(30) for size in (7, 8)]
    word_lists += [
        words(f"below {n}", 11)[:size] for n in range(30) for size in (9, 11)
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
    ]
    texts += [
        "Ab  c",
        "ab\nC",
        "ab c d",
        "É",
        "é",
        "a a a a",
        "a a a a a",
        "a a a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(crowd=6, block_weight=4000)]
)
def test_groups_match_brute_force_on_edge_case_corpus(spark, similarity, monkeypatch):
    pruned_flags = []
    original_within_reach = near_duplicates._within_reach

    def spy_within_reach(candidates_df, *args):
        remaining_df = original_within_reach(candidates_df, *args)
        pruned_flags.append(remaining_df.count() < candidates_df.count())
        return remaining_df

    monkeypatch.setattr(near_duplicates, "_within_reach", spy_within_reach)
    texts = build_edge_case_corpus()
    actual_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), similarity
    )
    assert_same_rows(actual_df, brute_force_duplicate_groups(texts))
    assert pruned_flags == ([True] if similarity.crowd == 6 else [])


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    texts = ["a b", "a b", "A b", "c", "c", "d", "c", None]
    docs_df = create_documents_df(spark, texts, ids=[5, 5, 7, None, 8, 8, 9, 3])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, "a b"), (8, "d"), (9, "c"), (3, None)],
    )


@pytest.mark.parametrize("size", [8, 200, 20_000])
def test_sketches_estimate_similarity_and_share_a_band(size):
    texts = []
    for pair in range(20):
        tokens = [f"{pair}.{n}" for n in range(size + 4)]
        texts += [" ".join(tokens), " ".join(tokens[: size * 3 // 4 + 4])]
    shingle_sets = shingles.hash_shingles(pa.array(texts), 5)
    registers = hyperminhash.compute_sketches(shingle_sets)
    band_keys = hyperminhash.compute_band_keys(
        registers, hyperminhash.choose_band_width(0.75)
    )
    sketches_with_sizes = zip(registers, shingle_sets.sizes)
    estimates = np.array(
        [
            hyperminhash.estimate_similarities(*item, registers, shingle_sets.sizes)
            for item in sketches_with_sizes
        ]
    )
    assert estimates[::2, 1::2].diagonal().mean() == pytest.approx(0.75, abs=0.02)
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert not (band_keys[:-2] == band_keys[2:]).any()


def test_expected_collisions_match_observed_for_disjoint_sets():
    hashes = np.sort(
        np.random.default_rng(4).integers(0, 2**64, (300, 2000), np.uint64)
    )
    registers = hyperminhash.compute_sketches(
        shingles.ShingleSets(hashes.ravel(), np.arange(301) * 2000)
    )
    collisions = (registers[:, None] == registers).sum(axis=2)[np.triu_indices(300, 1)]
    expected = hyperminhash.expected_collisions(2000, np.array([2000]))[0]
    assert collisions.mean() == pytest.approx(expected, rel=0.1)
