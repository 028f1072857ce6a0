"""Test toxicity scoring on held-out texts. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fitrank.llm import boosting
from fitrank.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from fitrank.llm.toxicity_features import FEATURES, Lexicon, EncodedWords
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    words,
)

INSULTS = ["blorgish", "snivelwart", "dunderoaf"]


def text(n, insults=INSULTS):
    """Generate a text seeded by `n`, inserting insults when `n` is a multiple of four."""
    rng = random.Random(n)
    tokens = words(n, 40 + n % 90)
    for _ in range(0 if n % 4 else rng.randint(1, 4)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def toxicity(spark):
    docs = create_documents_df(
        spark, [*map(text, range(300)), None, "", text(0)], [*range(302), 0]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    labels += [(300, 0), (301, 0), (0, 0), (1, None), (None, 1)]
    return fit_toxicity(docs, create_labels_df(spark, "toxic", labels))


@pytest.mark.parametrize("insults", [INSULTS, ["BL0RG1SH!!", "s.n.i.v.e.l.w.a.r.t"]])
def test_classifies_unseen_texts_including_obfuscated_insults(spark, toxicity, insults):
    ids = range(1000, 1200)
    docs = create_documents_df(spark, [text(n, insults) for n in ids], ids)
    predictions_df = score_toxicity(docs, toxicity).select("doc_id", "predicted")
    assert_same_rows(predictions_df, [(n, int(n % 4 == 0)) for n in ids])
    assert_same_rows(
        drop_toxic(docs, toxicity), docs.filter("doc_id % 4 > 0").collect()
    )
    assert set(INSULTS) <= set(toxicity.lexicon.sure)


def test_edge_case_and_duplicate_rows_score_as_non_toxic(spark, toxicity):
    ids = [*range(len(EDGE_CASE_TEXTS)), 3, None]
    rows = score_toxicity(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, "x", "y"], ids), toxicity
    ).collect()
    assert_same_rows(
        [(row.doc_id, 0 <= row.score < 0.3) for row in rows], [(n, True) for n in ids]
    )
    assert score_toxicity(create_documents_df(spark, []), toxicity).isEmpty()


def test_model_trained_without_labels_scores_zero(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_labels_df(spark, "toxic", [])
    )
    assert_same_rows(
        score_toxicity(create_documents_df(spark, [text(0)]), model), [(0, 0.0, 0)]
    )


def test_features_match_hand_computed_values():
    texts = pa.array(
        ["You utter bl0rgish OAF! a b c blorgishness,", "so you", "blorgish", ""]
    )
    features = EncodedWords(texts).features(
        Lexicon(sure=("blorgish", "blorg*"), likely=("oaf",))
    )
    first, _, third, empty = (dict(zip(FEATURES, row)) for row in features)
    assert [first[name] for name in FEATURES if name.endswith("count")] == [1, 2, 2, 2]
    assert [8 * first[name] for name in FEATURES[-6:]] == [2, 1, 1, 1, 2, 1]
    assert third["aimed_density"] == 0 and not any(empty.values())


def test_punctuation_padding_does_not_change_density():
    texts = pa.array(["an utter oaf", "an | | utter ### oaf - -", "| |"])
    features = EncodedWords(texts).features(Lexicon(sure=("oaf",)))
    assert features[:, FEATURES.index("sure_word_density")].tolist() == [
        1 / 3,
        1 / 3,
        0,
    ]


def test_term_weight_depends_on_distinct_neighbours():
    texts = ["a oaf b oaf c oaf d oaf e", "a oaf b\n" * 50, "", "oaf " * 50, "oaf"]
    terms_by_text = EncodedWords(pa.array(texts)).terms().to_pylist()
    weights_by_text = [
        {entry["term"]: entry["weight"] for entry in terms} for terms in terms_by_text
    ]
    assert [weights.get("oaf") for weights in weights_by_text] == [3, 1, None, 1, 1]
    assert EncodedWords(pa.array(["", " "])).terms().to_pylist() == [[], []]


def test_lexicon_learns_term_from_two_texts_but_not_one_long_text(spark):
    def interleave_word(n, word, length):
        return " ".join(f"{token} {word}" for token in words(n, length))

    rare_term_texts = [
        interleave_word(1, "grumblefop", 12),
        interleave_word(2, "grumblefop", 12),
    ]
    texts = [
        *map(text, range(120)),
        *rare_term_texts,
        interleave_word(3, "zeppelin", 3000),
    ]
    labels = [(n, int(n % 4 == 0 or n >= 120)) for n in range(len(texts))]
    lexicon = fit_toxicity(
        create_documents_df(spark, texts), create_labels_df(spark, "toxic", labels)
    ).lexicon
    assert "grumblefop" in lexicon.sure + lexicon.likely
    assert "zeppelin" not in lexicon.sure + lexicon.likely


def test_trees_learn_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(5)
    features = rng.random((6000, 3))
    probabilities = np.where((features[:, 0] > 0.4) & (features[:, 1] > 0.5), 0.8, 0.1)
    labels = rng.random(6000) < probabilities
    folds = np.arange(4000) % 5
    model = boosting.fit_classifier(
        features[:4000], labels[:4000], folds, boosting.BoostingParams()
    )
    assert np.abs(model.predict(features[4000:]) - probabilities[4000:]).mean() < 0.04


def test_boosted_trees_respect_monotonic_constraint():
    features = np.arange(200.0)[:, None]
    trees = boosting.fit_boosted_trees(
        features, features[:, 0] < 20, boosting.BoostingParams()
    )
    assert all(np.ptp(tree.predict(features)) == 0 for tree in trees)


def test_isotonic_pools_violators_and_ties():
    knots = boosting.fit_isotonic(
        np.array([1.0, 2, 3, 4, 4]), np.array([0, 1, 0, 1, 1])
    )
    assert np.interp([1, 2, 3, 4], *knots).tolist() == [0, 0.5, 0.5, 1]


def test_isotonic_shrinks_small_samples_toward_prior():
    def fit_probability(copies):
        margins = np.full(3 * copies, -3.0)
        labels = np.tile([1, 0, 0], copies)
        return boosting.fit_isotonic(margins, labels, prior_examples=10)[1][0]

    assert fit_probability(1) < 0.15 and fit_probability(300) == pytest.approx(
        1 / 3, abs=0.01
    )
