"""Test incremental token counts against a full re-encoding of the edited text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fitrank.llm import token_counts
from fitrank.llm.byte_bpe import PRE_TOKEN_PATTERN
from fitrank.llm.token_counts import SegmentTree, apply_edits, count_tokens, with_edits
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

EDITS_SCHEMA = "doc_id long, start long, end long, replacement string"


@pytest.mark.parametrize("leaf", [1, 3])
def test_counts_stay_correct_across_many_random_edits(
    vocabulary, true_ids, monkeypatch, leaf
):
    monkeypatch.setattr(token_counts, "LEAF_PRE_TOKENS", leaf)
    rng, texts = random.Random(leaf), [""] * 150
    empty_tree = SegmentTree.over(np.empty((0, 2), int))
    batch = pa.record_batch(
        {"doc_id": [0] * 150, "text": texts}
        | {
            "char_sums": [empty_tree.chars] * 150,
            "token_sums": [empty_tree.tokens] * 150,
        }
    )
    for _ in range(25):
        edits_by_row = []
        for i, text in enumerate(texts):
            starts = sorted(rng.sample(range(len(text) + 1), min(3, len(text) + 1)))
            edits = []
            for start, limit in reversed(list(zip(starts, [*starts[1:], len(text)]))):
                end = min(start + rng.choice([0, 0, 1, 2, 30]), limit)
                replacement = "".join(
                    rng.choices("ab'lre1 \n 😀.", k=rng.choice([0, 1, 2, 20]))
                )
                texts[i] = texts[i][:start] + replacement + texts[i][end:]
                edits.append({"start": start, "end": end, "replacement": replacement})
            edits_by_row.append(edits)
        batch = token_counts._edit_block(
            batch.append_column("edits", pa.array(edits_by_row)), vocabulary
        )
        assert batch["text"].to_pylist() == texts
        assert batch["n_tokens"].to_pylist() == [len(true_ids(text)) for text in texts]
        for text, sums in zip(texts, batch["char_sums"].to_pylist()):
            boundaries = {
                0,
                *(match.end() for match in PRE_TOKEN_PATTERN.finditer(text)),
            }
            assert set(np.cumsum(sums[len(sums) // 2 :])) <= boundaries


def test_counts_tokens_for_edge_case_and_duplicate_rows(spark, vocabulary, true_ids):
    texts = [*EDGE_CASE_TEXTS, "x", "y"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    counts_df = count_tokens(create_documents_df(spark, texts, ids), vocabulary)
    expected = [(doc_id, len(true_ids(text))) for doc_id, text in zip(ids, texts)]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    empty_df = count_tokens(create_documents_df(spark, []), vocabulary)
    assert apply_edits(
        with_edits(empty_df, spark.createDataFrame([], EDITS_SCHEMA)), vocabulary
    ).isEmpty()


def test_recounts_rows_with_null_text_or_segment_tree(spark, vocabulary, true_ids):
    counts_df = count_tokens(
        create_documents_df(spark, ["one", "two", "three"]), vocabulary
    ).selectExpr(
        "doc_id",
        "if(doc_id = 0, NULL, text) AS text",
        "if(doc_id = 1, NULL, char_sums) AS char_sums",
        "if(doc_id = 2, NULL, token_sums) AS token_sums",
        "array(struct(0 AS start, 0 AS end, 'x' AS replacement), NULL) AS edits",
    )
    edited_df = apply_edits(counts_df, vocabulary).select("text", "n_tokens")
    assert_same_rows(
        edited_df, [(text, len(true_ids(text))) for text in ("x", "xtwo", "xthree")]
    )


def test_persisted_tree_applies_edge_case_edits_incrementally(
    spark, vocabulary, true_ids, tmp_path
):
    long_text = generate_text(1, 20_000)
    docs = create_documents_df(
        spark, [long_text, None, "one two three", "untouched", "abcdef"]
    )
    count_tokens(docs, vocabulary).write.parquet(str(tmp_path / "counted"))
    edits = [
        (0, 50_000, 50_004, "new"),
        (1, 7, None, "from nothing"),
        *[(2, -5, 3, "1")] * 2,
        (2, 7, 99, None),
        (2, None, 1, "skipped"),
        (4, 1, 4, "X"),
        (4, 2, 5, "Y"),
        (99, 0, 0, "unknown"),
    ]
    counts_df = spark.read.parquet(str(tmp_path / "counted"))
    edited_df = apply_edits(
        with_edits(counts_df, spark.createDataFrame(edits, EDITS_SCHEMA)), vocabulary
    )
    rows = sorted(edited_df.collect())
    texts = [
        long_text[:50_000] + "new" + long_text[50_004:],
        "from nothing",
        "1 two",
        "untouched",
        "aXYf",
    ]
    assert [(row.text, row.n_tokens) for row in rows] == [
        (t, len(true_ids(t))) for t in texts
    ]
    assert rows[0].token_change == len(true_ids(texts[0])) - len(true_ids(long_text))
    assert rows[0].encoded_chars < 300 and rows[3].encoded_chars == 0
