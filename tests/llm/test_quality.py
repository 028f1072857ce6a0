"""Test text quality metrics against a pure Python reference, and rule learning on those metrics."""

import random
import re
from collections import Counter

import numpy as np

from fitrank.llm import quality
from fitrank.llm.decision_list import learn_rules
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    words,
)


def compute_expected_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    symbols, duplicate_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        duplicate_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def test_metrics_for_edge_case_and_duplicate_rows(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab#\n\r  ", k=n)) for n in range(120)]
    half_repeated = " ".join([f"w{n}" for n in range(25)] + ["a"] * 25)
    texts += [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated + " a",
        "a a a a",
        "ab c d x a bc d",
        "a a a a",
        "no id",
    ]
    ids = [*range(len(texts) - 2), len(texts) - 4, None]
    quality_df = quality.evaluate_quality(create_documents_df(spark, texts, ids), [])
    expected = [
        (doc_id, *compute_expected_metrics(text or ""), None)
        for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(quality_df, expected)
    assert not re.search(
        "Python|Arrow|Exchange", quality_df._jdf.queryExecution().simpleString()
    )


def test_learns_one_rule_per_low_quality_pattern(spark):
    def build_text(n):
        tokens = words(n, 60 + n)
        return " ".join(
            [tokens, tokens, [f"{w} |" for w in tokens], map(str.upper, tokens)][n % 4]
        )

    docs = create_documents_df(spark, [*map(build_text, range(160)), None])
    labels = [(n, int(n % 4 < 2)) for n in range(80)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (160, 0),
    ]
    rules = quality.learn_quality_rules(
        docs, create_labels_df(spark, "quality", labels)
    )
    assert len(rules) == 2
    quality_df = quality.evaluate_quality(docs, rules).filter("doc_id < 160")
    assert {
        (row.doc_id % 4 < 2, row.kept, row.rule) for row in quality_df.collect()
    } == {
        (True, True, None),
        *((False, False, str(rule)) for rule in rules),
    }
    assert_same_rows(
        quality.drop_low_quality(docs, rules), docs.filter("doc_id % 4 < 2").head(80)
    )


def test_empty_input_yields_no_rules_or_rows(spark):
    assert (
        quality.learn_quality_rules(
            create_documents_df(spark, []), create_labels_df(spark, "quality", [])
        )
        == []
    )
    assert quality.evaluate_quality(create_documents_df(spark, []), []).isEmpty()


def test_sequential_covering_recovers_noisy_conjunction_and_prunes_spurious_rules():
    rng = np.random.default_rng(3)
    statistics = dict(zip("abcd", rng.random((4, 4000))))
    true_labels = (statistics["a"] > 0.6) & (statistics["b"] <= 0.5) | (
        statistics["c"] > 0.9
    )
    rules = learn_rules(statistics, true_labels ^ (rng.random(4000) < 0.02))
    covered = np.any([rule.covers(statistics) for rule in rules], axis=0)
    assert (covered == true_labels).mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 12
    assert learn_rules(statistics, rng.random(4000) < 0.2) == []
