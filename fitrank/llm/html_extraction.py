"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Labelled pages are used to estimate the probability p that each type of token is main content. A
word scores -log(1 - p), which is positive, and a tag scores log(p), which is negative. A single
linear scan then finds the contiguous region with the highest sum (Pasternack and Roth, 2009).
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from html import unescape
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, lit, regexp_count, regexp_extract

from fitrank.llm import html_tokens as page
from fitrank.llm.html_tokens import TAG, WORDS, Token
from fitrank.llm.sampling import bounded_sample
from fitrank.llm.text import sanitize_text

# Score of a single tag or word, keyed by (zone, kind, name).
Weights = Mapping[tuple[str, str, str], float]

# Prior probability of being main content, as (word prior, tag prior).
# Unmarked pages use the priors by tag name instead.
ZONE_PRIORS = {
    page.MARKED: (0.99, 0.999),
    page.INSET: (0.001, 0.999),
    page.BESIDE: (0.001, 0.05),
    page.FURNITURE: (0.001, 0.2),
}
NAME_PRIORS = {
    **dict.fromkeys(page.PROSE_TAGS | {"inline"}, (0.9, 0.9)),
    **dict.fromkeys(page.ITEM_TAGS, (0.5, 0.6)),
    **dict.fromkeys(page.CONTAINER_TAGS, (0.2, 0.02)),
    "a": (0.1, 0.5),
}

# Pseudo-count of each prior, and the clipping margin that keeps probabilities away from 0 and 1.
PRIOR_TOKENS = 10
PROBABILITY_EPSILON = 1e-4

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Select pages with exactly one `article` element and label them with its content offsets."""
    html = sanitize_text("html")
    start, end = (
        length(regexp_extract(html, rf"(?is)\A.*?{tag}", 0))
        for tag in (r"<article\b[^<>]*+>", "(?=</article)")
    )
    article_pages = pages.filter(regexp_count(html, lit(r"(?i)<article\b")) == 1)
    return article_pages.select(
        "page_id", "html", start.alias("content_start"), end.alias("content_end")
    )


def fit_weights(labelled: DataFrame, sample_size: int = 5000) -> Weights:
    """Fit token weights on at most `sample_size` pages, sampled by `page_id`.

    `content_start` and `content_end` are the code point offsets of the content in `html`. Pages
    without a valid range are skipped. Every page is also counted as unmarked, to train the weights
    for unmarked pages. With no training pages, the weights come from the priors alone.
    """
    sample = bounded_sample(labelled, "page_id", sample_size).filter(
        "content_start < content_end"
    )
    counts = sample.select(
        sanitize_text("html"), "content_start", "content_end"
    ).mapInArrow(
        _count_tokens,
        "zone string, kind string, name string, inside bigint, seen bigint",
    )
    totals = counts.groupBy("zone", "kind", "name").sum().collect()
    feature_counts = {
        (zone, kind, name): (content_count, total_count)
        for zone, kind, name, content_count, total_count in totals
    }

    weights = {}
    for zone, name in product([*ZONE_PRIORS, page.UNMARKED], NAME_PRIORS):
        for kind, prior in zip((WORDS, TAG), ZONE_PRIORS.get(zone, NAME_PRIORS[name])):
            content_count, total_count = feature_counts.get((zone, kind, name), (0, 0))
            prob = (content_count + PRIOR_TOKENS * prior) / (total_count + PRIOR_TOKENS)
            prob = min(max(prob, PROBABILITY_EPSILON), 1 - PROBABILITY_EPSILON)
            weights[zone, kind, name] = (
                math.log(prob) if kind == TAG else -math.log(1 - prob)
            )
    return weights


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the main text from the full `html` of each page.

    Returns `page_id`, `url`, `text` and `n_chars` for each input row. Character references are
    decoded. ASCII whitespace within a block is collapsed to one space, and blocks are trimmed and
    joined with newlines. Boilerplate inside the region, such as an ad between two paragraphs, is
    dropped. Ties between regions go to the first. Null pages and pages without content produce an
    empty string. Other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py(), weights) for html in html_batch),
            pa.string(),
        )

    texts = pages.select(
        "page_id", "url", extract_text_udf(sanitize_text("html")).alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def extract_page_text(html: str, weights: Weights) -> str:
    tokens, zones = page.tokenize(html)
    scores = [t.count * weights[zone, t.kind, t.name] for t, zone in zip(tokens, zones)]
    return _render_text(html, tokens[find_best_region(scores)])


def find_best_region(scores: Sequence[float]) -> slice:
    """Return the slice of the first maximum-sum subarray, which is empty if no sum is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = current_sum
    return best_region


def _render_text(html: str, tokens: list[Token]) -> str:
    blocks = [[]]
    for token in tokens:
        if token.kind == WORDS and not token.furniture:
            fragment = _OVERLONG_CHAR_REF_PATTERN.sub(
                "\ufffd", html[token.start : token.end]
            )
            blocks[-1].append(unescape(fragment))
        elif token.kind == TAG and token.name in page.BLOCK_TAGS and blocks[-1]:
            blocks.append([])
    lines = (
        _WHITESPACE_PATTERN.sub(" ", "".join(fragments)).strip(" ")
        for fragments in blocks
    )
    return "\n".join(filter(None, lines))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    content_counts = Counter()
    total_counts = Counter()
    for batch in batches:
        for html, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            for token, zone in zip(*page.tokenize(html)):
                is_boilerplate = token.furniture and token.kind == WORDS
                is_content = start <= token.start < end and not is_boilerplate
                for feature_zone in {
                    zone,
                    page.FURNITURE if token.furniture else page.UNMARKED,
                }:
                    total_counts[feature_zone, token.kind, token.name] += token.count
                    content_counts[feature_zone, token.kind, token.name] += (
                        token.count * is_content
                    )
    if total_counts:
        rows = [
            (*feature, content_counts[feature], count)
            for feature, count in total_counts.items()
        ]
        yield pa.record_batch(
            list(zip(*rows)), ["zone", "kind", "name", "inside", "seen"]
        )
