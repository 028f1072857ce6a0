"""Tests for language identification on synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from fitrank.llm import language_id
from fitrank.llm.language_id import fit_languages, identify_languages
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)

# The language "two" is written in two scripts.
LABEL_LANGUAGE_PAIRS = [("one", "aa"), ("two", "bb"), ("two", "cc")]


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (generate_text(n, 5 + 3 * n, SYLLABLES[script]), lang)
        for lang, script in LABEL_LANGUAGE_PAIRS
        for n in range(41)
    ]
    texts, langs = zip(*rows, (None, "void"), ("123", "void"), ("unlabelled", None))
    return fit_languages(create_documents_df(spark, texts, lang=langs))


def test_classifies_unseen_texts_and_rejects_unknown_languages(spark, languages):
    texts = [
        generate_text("new", size, SYLLABLES[script])
        for _, script in LABEL_LANGUAGE_PAIRS
        for size in (4, 200)
    ]
    texts.append(generate_text("foreign", 200, "ξε φω βδ wy xq".split()))
    rows = sorted(
        identify_languages(create_documents_df(spark, texts), languages).collect()
    )
    assert [row.lang_pred for row in rows[:-1]] == ["one"] * 2 + ["two"] * 4
    assert [row.rejected for row in rows] == [False] * 6 + [True]
    assert min(row.score for row in rows[1:6:2]) > 0.8


def test_fits_separate_centroid_per_script(languages):
    assert set(languages.languages) == {"one", "two"}
    centroids = languages.centroids[:, languages.languages == "two"]
    assert (centroids.T @ centroids).min() < 0.1


def test_handles_edge_case_and_duplicate_rows(spark, languages):
    docs_df = create_documents_df(
        spark,
        [*EDGE_CASE_TEXTS, "x", "\u0301"],
        [*range(len(EDGE_CASE_TEXTS)), 3, None],
    )
    rows = identify_languages(docs_df, languages).collect()
    expected_undetermined = [
        (doc_id, "und", 0.0, True) for doc_id in (0, 1, 2, 4, None)
    ]
    assert_same_rows(
        [row for row in rows if row.lang_pred == "und"], expected_undetermined
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert identify_languages(create_documents_df(spark, []), languages).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(create_documents_df(spark, [], lang=[]))
    actual_df = identify_languages(
        create_documents_df(spark, ["some text", None]), model
    )
    assert_same_rows(actual_df, [(0, "und", 0.0, True), (1, "und", 0.0, True)])


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    texts = pa.array(["ab", generate_text(1, 300), "", "cd, ef"])
    baseline = language_id.count_ngrams(texts)
    monkeypatch.setattr(language_id, "BLOCK_BYTES", 37)
    windowed = language_id.count_ngrams(texts)
    assert all(map(np.array_equal, vars(baseline).values(), vars(windowed).values()))
    # " ab " has two letter unigrams, three bigrams, two trigrams and one 4-gram.
    assert baseline.values[: baseline.offsets[1]].sum() == 8
