"""Tests for batch splitting, the direct-mapped cache and bounded sampling."""

from collections import Counter

import pyarrow as pa
import pytest

from fitrank.llm import arrays
from fitrank.llm.sampling import bounded_sample


def test_split_batches_preserves_rows_and_order():
    texts = ["a" * 5000, "", "b", "c" * 300, "d" * 300, "e"]
    batches = list(
        arrays.split_batches([pa.record_batch({"text": texts})], "text", 500)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert batches[0].num_rows == 1 < len(batches)


def test_cache_returns_correct_values_after_eviction():
    cache_misses = []

    def encode_bytes(strings):
        cache_misses.extend(strings.to_pylist())
        return pa.array(
            [list(text.encode()) for text in strings.to_pylist()], pa.list_(pa.int32())
        )

    cache = arrays.DirectMappedCache(encode_bytes, entries=20)
    filler_words = [f"word {n}" for n in range(15)]
    for words in (
        ["a", "", "a"],
        ["a"],
        filler_words,
        filler_words[::-1],
        ["x" * 400],
        [],
        ["a", ""],
    ):
        actual = cache(pa.array(words, pa.string()))
        assert actual.to_pylist() == [list(word.encode()) for word in words]
    assert (
        cache_misses.count("a") == 2 and sum(map(cache_misses.count, filler_words)) < 25
    )


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr("id", "if(id < 20, 'rare', 'common') AS kind")
    sample = sorted(bounded_sample(df, "id", 500, "kind").collect())
    class_counts = Counter(row.kind for row in sample)
    assert class_counts["rare"] == 20 and 470 <= class_counts["common"] <= 500
    assert (
        sorted(bounded_sample(df.repartition(5), "id", 500, "kind").collect()) == sample
    )
    with pytest.raises(ValueError, match="more than 256"):
        bounded_sample(df, "id", 500, "id")
