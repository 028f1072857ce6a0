"""Test URL rules on hand-written cases and the language model against pure Python. Hosts are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from fitrank.llm import url_filter
from fitrank.llm.queries import URL_RULES
from fitrank.llm.url_filter import (
    apply_rules,
    filter_urls,
    fit_url_model,
    assign_weak_labels,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_pages_df, words

URL_RULE_CASES = {
    "http://A.Example.NET/en/x?y=/z": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://example.com/de/#://org/fr/": (
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "http://example.net?/": ("example.net", "", None, None),
    "http://É.net:80/\n": ("É.net:80", "/\n", None, None),
    "example.net/de/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def url(n):
    """Generate a URL seeded by `n`, using a gambling host when `n` is a multiple of five."""
    name, topic = words(n, 2)
    return f"https://{name}{'.news' if n % 5 else '-casino'}.example/{topic}/{n}"


@pytest.fixture(scope="module")
def examples(spark):
    urls = [*map(url, range(400)), url(0), None]
    return assign_weak_labels(apply_rules(create_pages_df(spark, urls), []))


@pytest.fixture(scope="module")
def url_model(examples):
    return fit_url_model(examples)


def test_longest_matching_rule_takes_precedence(spark):
    verdicts_df = apply_rules(
        create_pages_df(spark, list(URL_RULE_CASES)), URL_RULES
    ).drop("page_id")
    assert_same_rows(
        verdicts_df,
        [(page_url, *expected) for page_url, expected in URL_RULE_CASES.items()],
    )


def test_model_classifies_urls_without_matching_rule(spark, url_model):
    urls = [
        *map(url, range(1000, 1100)),
        url(1000),
        "http://lo-casino.example.net/en/",
        *URL_RULE_CASES,
    ]
    urls.append("http://" + "ka" * 200_000)
    ids = [*range(100), 0, None, *range(200, 201 + len(URL_RULE_CASES))]
    verdicts_df = filter_urls(
        create_pages_df(spark, urls, ids=ids), URL_RULES, url_model
    )
    rows = verdicts_df.collect()
    assert_same_rows([row[:2] for row in rows], zip(ids, urls))
    verdicts = {row.url: row.verdict for row in rows}
    assert [verdicts[u] for u in urls[:102]] == [
        "allow" if n % 5 else "block" for n in range(102)
    ]
    assert all(row.verdict and 0 <= row.probability <= 1 for row in rows)
    assert not re.search(
        "Python|Arrow", verdicts_df._jdf.queryExecution().simpleString()
    )


def test_log_ratios_match_witten_bell_reference(spark, examples, url_model):
    def extract_ngrams(page_url):
        padded = "\x02" * 4 + re.sub(r"\d", "0", page_url) + "\x03"
        return [padded[i : i + 5] for i in range(len(padded) - 4)]

    next_char_counts = defaultdict(Counter)
    train_df = examples.filter(pmod(xxhash64("url"), lit(5)) > 0).select(
        "url", "verdict"
    )
    for page_url, verdict in set(train_df.dropna().collect()):
        for ngram in extract_ngrams(page_url):
            for start in range(5):
                next_char_counts[verdict, ngram[start:4]][ngram[4]] += 1

    def estimate_probability(verdict, ngram):
        probability = 1 / url_filter.ALPHABET_SIZE
        for start in reversed(range(5)):
            counts = next_char_counts[verdict, ngram[start:4]]
            if counts.total() >= 3:
                probability = (counts[ngram[4]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return probability

    urls_df = create_pages_df(spark, [url(2000), url(2001), "", "zzz"]).select("url")
    ratios_df = url_filter.compute_log_ratios(
        urls_df.selectExpr("url", "url AS given"), url_model.contexts, 5
    )
    for page_url, _, ratio in ratios_df.collect():
        log_ratios = [
            math.log(
                estimate_probability("block", ngram)
                / estimate_probability("allow", ngram)
            )
            for ngram in extract_ngrams(page_url)
        ]
        assert ratio == pytest.approx(sum(log_ratios) / len(log_ratios), abs=1e-5)


def test_only_rules_block_without_training_examples(spark, examples):
    model = fit_url_model(examples.limit(0))
    verdicts_df = filter_urls(
        create_pages_df(spark, [url(0), "x://net/"]), URL_RULES, model
    )
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"), [(0, "allow"), (1, "block")]
    )
