"""Interpretable quality rules learned from labelled documents.

Statistics and rules are row-level Spark expressions, so evaluation is a scan with no shuffle and
no Python on the executors.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fitrank.llm.decision_list import Rule, first_matching_rule, learn_rules
from fitrank.llm.sampling import labelled_sample
from fitrank.llm.text import WORD_PATTERN, let, sanitize_text, extract_words
from fitrank.operators.columns import with_column_once

# Thresholds for the base checks, which apply regardless of the labels.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOL_PATTERN = "[#*$%&|<>]"

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Features available to rules, as (numerator, denominator). A zero denominator is treated as 1.
STATISTICS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> list[Rule]:
    """Learn rejection rules from the `text` of at most `sample_rows` ids with a `quality` label.

    A `quality` of 0 means low quality, and null means unlabelled. Training uses only documents that
    pass the base checks, since the rest are rejected anyway. Returns no rules unless both classes
    are present.
    """
    sample = _with_counts(
        labelled_sample(docs, labels, "quality", sample_rows), "counts"
    )
    counts = col("counts")
    examples = (
        sample.filter(~_fails_base_checks(counts))
        .groupBy(xxhash64("doc_id").alias("draw"), "label")
        .agg(F.min(_compute_statistics(counts)))
    )
    examples = sorted(examples.collect())
    features = np.array([statistics for _, _, statistics in examples]).reshape(
        -1, len(STATISTICS)
    )
    is_low_quality = np.array([not label for _, label, _ in examples], bool)
    return learn_rules(dict(zip(STATISTICS, features.T)), is_low_quality)


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, the `BASE_COUNTS` of `text`, `base_failed`, `kept` and `rule` for each row.

    `rule` is the first learned rule that rejects the text, or null. A null or empty text has no
    words, so it fails the base checks. Texts are never truncated. Other columns are ignored, and
    empty input returns no rows.
    """
    counts = col("counts")
    return _with_counts(docs.select("doc_id", "text"), "counts").select(
        "doc_id",
        *(counts[name].alias(name) for name in BASE_COUNTS),
        _fails_base_checks(counts).alias("base_failed"),
        _passes_quality_checks(counts, rules).alias("kept"),
        first_matching_rule(rules, _compute_statistics(counts)).alias("rule"),
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to the rows that `evaluate_quality` marks as kept, preserving all columns."""
    return docs.filter(
        let(
            text_counts(sanitize_text("text")),
            lambda counts: _passes_quality_checks(counts, rules),
        )
    )


def text_counts(text: Column) -> Column:
    """Return a struct of word, line and character counts for the full text.

    `word_chars` counts code points in words. Lines are split on line feeds and counted only if they
    contain a word; `n_dup_lines` counts duplicates of an earlier line. `n_repeat_words` counts
    words covered by a word trigram that occurs more than once.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        count_exprs = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(marks, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
            "n_capitals": regexp_count(marks, lit(r"\p{Lu}")),
            "n_digits": regexp_count(marks, lit(r"\p{N}")),
            "n_non_letters": regexp_count(marks, lit(r"[^\p{L}\p{M}]")),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in count_exprs.items())
        )

    def split_text(full_text: Column) -> Column:
        return struct(
            extract_words(full_text).alias("words"),
            F.filter(
                split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ).alias("lines"),
            # Strip lowercase and whitespace so character-class counts don't rescan the full text.
            regexp_replace(full_text, r"[\p{Ll}\x20\x09-\x0D]+", "").alias("marks"),
        )

    return let(let(text, split_text), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams by sorting and comparing neighbours by value, not hash."""
    num_trigrams = size(words) - 2
    trigrams = arrays_zip(
        *(
            F.slice(words, start, num_trigrams).alias(name)
            for start, name in enumerate("abc", 1)
        ),
        sequence(lit(1), num_trigrams).alias("at"),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            left = sorted_trigrams[index]
            right = sorted_trigrams[index + 1]
            return (
                (left["c"] == right["c"])
                & (left["b"] == right["b"])
                & (left["a"] == right["a"])
            )

        def get_word_positions(index: Column) -> Column:
            return array(
                *(
                    sorted_trigrams[index + i]["at"] + j
                    for i in range(2)
                    for j in range(3)
                )
            )

        duplicate_indices = F.filter(sequence(lit(0), num_trigrams - 2), equals_next)
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(
        num_trigrams >= 2, let(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _with_counts(docs: DataFrame, output_col: str) -> DataFrame:
    return with_column_once(docs, output_col, text_counts(sanitize_text("text")))


def _compute_statistics(counts: Column) -> Column:
    return struct(
        *(
            (counts[numerator] / greatest(counts[denominator], lit(1))).alias(name)
            for name, (numerator, denominator) in STATISTICS.items()
        )
    )


def _fails_base_checks(counts: Column) -> Column:
    num_words = counts["n_words"]
    num_repeated = counts["n_repeat_words"]
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEATED_PERCENT * num_words
    )


def _passes_quality_checks(counts: Column, rules: Sequence[Rule]) -> Column:
    return (
        ~_fails_base_checks(counts)
        & first_matching_rule(rules, _compute_statistics(counts)).isNull()
    )
