"""Allow or block URLs using explicit rules, falling back to a character-level language model.

One Markov model is trained on accepted URLs and one on rejected URLs. Both interpolate contexts of
every length with Witten-Bell smoothing, and use a long context only if it is frequent enough. The
mean per-character log-likelihood ratio is calibrated to a rejection probability by Platt scaling
on held-out URLs. Counting and scoring are implemented as joins and aggregations.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    map_from_entries,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

from fitrank.functions.tokens import text_digest
from fitrank.llm.text import sanitize_text
from fitrank.operators.balanced_join import balanced_join
from fitrank.workspace import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
CLASS_LABELS = ("accepted", "rejected")

# The alphabet is lowercase printable ASCII with all digits mapped to 0, plus OTHER for any other
# character and END for the end of the URL. START pads the context before the first character.
OTHER, START, END = "\x01", "\x02", "\x03"
ALPHABET_SIZE = 62

# Log ratios are summed as integer multiples of this, so the result is independent of row order.
RATIO_UNIT = 1e-6

# Bin width of the log ratio histogram used to fit the calibration curve.
CALIBRATION_STEP = 0.005

# Keywords commonly found in the hostnames of gambling, adult, drug and advertising sites.
BLOCKED_HOST_KEYWORDS = """
    bet bets betting casino jackpot lottery poker slots
    adult escort porn sex xxx
    cialis pills viagra
    ads adserver spam tracker
""".split()

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL model. `contexts` holds a map of next-character counts per context and class."""

    contexts: DataFrame
    order: int
    slope: float
    intercept: float


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the longest matching `rule` and its `verdict`.

    The host follows the first `://` and has ASCII letters lowercased; the path ends before `?` or
    `#`. Both are empty if the URL is null or has no `://`. Ties go to the earlier rule. `rule` and
    `verdict` are null if no rule matches.
    """
    url = sanitize_text("url")
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    parsed = pages.select(
        "page_id",
        "url",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rule_name = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        is_match = rule.fits(col("host"), col("path"))
        rule_name = rule_name.when(is_match, str(rule))
        verdict = verdict.when(is_match, rule.verdict)
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def assign_weak_labels(
    rule_results: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_KEYWORDS
) -> DataFrame:
    """Fill each null `verdict` from `apply_rules`, for training without reviewed labels.

    An unmatched URL is rejected if a word in its host is one of `keywords`, and accepted otherwise.
    A model trained on the rules alone would reject anything merely resembling a blocked section.
    """
    has_keyword = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    return rule_results.withColumn(
        "verdict", coalesce("verdict", when(has_keyword, BLOCK).otherwise(ALLOW))
    )


def fit_url_model(examples: DataFrame, order: int = 5, min_count: int = 3) -> UrlModel:
    """Fit a model on the distinct pairs of non-null `url` and `verdict`.

    Contexts have fewer than `order` characters and must occur at least `min_count` times. A fifth
    of the URLs is held out for calibration. Unless the holdout contains both verdicts, every URL
    gets a probability near 0.
    """
    urls = examples.select("url", (col("verdict") == BLOCK).alias("rejected")).dropna()
    urls = materialize_as_parquet(urls.distinct())
    is_held_out = pmod(xxhash64("url"), lit(5)) == 0
    contexts = materialize_as_parquet(
        _count_contexts(urls.filter(~is_held_out), order, min_count)
    )

    ratios = compute_log_ratios(urls.filter(is_held_out), contexts, order)
    ratio_bin = F.round(col("log_ratio") / CALIBRATION_STEP) * CALIBRATION_STEP
    histogram = sorted(ratios.groupBy(ratio_bin, "rejected").count().collect())
    return UrlModel(
        contexts,
        order,
        *_fit_platt_scaling(*np.array(histogram, float).reshape(-1, 3).T),
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return the `apply_rules` columns with every `verdict` filled, plus the model's `probability`.

    A URL that matches no rule is blocked if its rejection probability is at least `threshold`. A
    null URL is treated as empty. Each distinct URL is scored once, however many rows share it.
    Other columns are ignored; empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules).withColumn("url_id", url_id())
    urls = materialize_as_parquet(
        pages.select(sanitize_text("url").alias("url")).distinct()
    )
    logit = model.slope * col("log_ratio") + model.intercept
    scores = compute_log_ratios(urls, model.contexts, model.order).select(
        "url_id", (1 / (1 + exp(-logit))).alias("probability")
    )
    model_verdict = when(col("probability") >= threshold, BLOCK).otherwise(ALLOW)
    scored = balanced_join(rule_results, scores, ["url_id"]).drop("url_id")
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def url_id() -> Column:
    """Return a digest of `url`, used as a key to avoid copying the full URL into every n-gram row."""
    return unhex(text_digest(sanitize_text("url")))


def compute_log_ratios(urls: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """Return each distinct row with `url` replaced by `url_id` and `log_ratio`.

    `log_ratio` is the mean per-character log-likelihood ratio of rejected to accepted. Each
    distinct n-gram is looked up in the models once.
    """
    ngrams = _with_ngrams(urls.withColumn("url_id", url_id()), order).drop("url")
    ngram_contexts = _with_contexts(ngrams.select("gram").distinct(), order)
    context_stats = struct(
        F.length("context"),
        *(
            struct(
                coalesce(col(label)[col("next")], lit(0)).alias("count"),
                col(f"{label}_total").alias("total"),
                size(label).alias("kinds"),
            ).alias(label)
            for label in CLASS_LABELS
        ),
    )
    ngram_stats = balanced_join(ngram_contexts, contexts, ["context"], "left").groupBy(
        "gram"
    )
    ngram_stats = ngram_stats.agg(
        sort_array(collect_list(context_stats)).alias("levels")
    )
    p_accepted, p_rejected = (
        _smoothed_probability(col("levels")[label]) for label in CLASS_LABELS
    )
    scaled_log_ratio = F.round(log(p_rejected / p_accepted) / RATIO_UNIT).cast("bigint")
    scored = balanced_join(
        ngrams, ngram_stats.select("gram", scaled_log_ratio.alias("units")), ["gram"]
    )
    mean_log_ratio = F.sum("units") * RATIO_UNIT / count("*")
    return scored.groupBy(*ngrams.drop("gram").columns).agg(
        mean_log_ratio.alias("log_ratio")
    )


def _smoothed_probability(levels: Column) -> Column:
    """Compute a character's Witten-Bell probability from counts ordered by context length."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        interpolated = (level["count"] + level["kinds"] * lower_order_prob) / (
            level["total"] + level["kinds"]
        )
        return coalesce(interpolated, lower_order_prob)

    return aggregate(levels, lit(1 / ALPHABET_SIZE), interpolate)


def _with_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode `url` into n-grams: one `gram` ending at each character and one at the end marker."""
    normalized = lower(regexp_replace(sanitize_text("url"), r"[^\x20-\x7E]", OTHER))
    padded = concat(
        lit(START * (order - 1)), regexp_replace(normalized, "[1-9]", "0"), lit(END)
    )
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{order}}}))"), 1)
    return urls.withColumn("gram", explode(ngrams))


def _with_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per `context` length, with its last character as `next`."""
    contexts = array(
        *(substring("gram", order - length, length) for length in range(order))
    )
    return ngrams.withColumns(
        {"context": explode(contexts), "next": substring("gram", -1, 1)}
    )


def _count_contexts(urls: DataFrame, order: int, min_count: int) -> DataFrame:
    """Count next characters per context and class. Class totals below `min_count` are null."""
    ngrams = _with_ngrams(urls.withColumn("accepted", ~col("rejected")), order)
    ngrams = ngrams.groupBy("gram").agg(
        *(count_if(label).alias(label) for label in CLASS_LABELS)
    )
    counts = _with_contexts(ngrams, order).groupBy("context", "next")
    counts = counts.agg(*(F.sum(label).alias(label) for label in CLASS_LABELS))

    def build_aggregates(label: str) -> tuple[Column, Column]:
        entries = collect_list(when(col(label) > 0, struct("next", label)))
        total = when(F.sum(label) >= min_count, F.sum(label))
        return map_from_entries(entries).alias(label), total.alias(f"{label}_total")

    contexts = counts.groupBy("context").agg(
        *build_aggregates("accepted"), *build_aggregates("rejected")
    )
    return contexts.dropna(
        how="all", subset=[f"{label}_total" for label in CLASS_LABELS]
    )


def _fit_platt_scaling(
    ratios: np.ndarray, is_rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method. Platt's smoothed targets keep them finite."""
    num_rejected = counts @ is_rejected
    num_accepted = counts @ (1 - is_rejected)
    if not (num_rejected and num_accepted):
        return 0.0, -30.0
    targets = np.where(
        is_rejected, (num_rejected + 1) / (num_rejected + 2), 1 / (num_accepted + 2)
    )
    inputs = np.column_stack([ratios, np.ones(len(ratios))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - probs)))
        coefficients += step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefficients[0]), float(coefficients[1])
