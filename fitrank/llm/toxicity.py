"""Toxicity scoring with gradient-boosted trees over dense features.

The lexicon behind the main features is also learned from the labels, so it adapts to the corpus
and its languages. Training features are computed out of fold, using a lexicon learned without the
text in question, so the trees see how the lexicon performs on unseen texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    col,
    count_if,
    greatest,
    inline,
    lit,
    log,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from fitrank.llm import arrays
from fitrank.llm.boosting import BoostingParams, Classifier, fit_classifier
from fitrank.llm.sampling import labelled_sample
from fitrank.llm.text import let, sanitize_text, extract_words
from fitrank.llm.toxicity_features import FEATURES, Lexicon, EncodedWords
from fitrank.operators.top_k import first_per_key
from fitrank.workspace import materialize_as_parquet, temporary_tables

TOXICITY_THRESHOLD = 0.3

NUM_FOLDS = 5

# A lexicon term must occur in at least MIN_DOC_FREQUENCY toxic texts, be at least MIN_LIFT times as
# frequent in toxic texts as in clean ones, and reach the G statistic threshold of its tier.
MIN_DOC_FREQUENCY = 2
MIN_LIFT = 6
LIKELY, SURE = 12, 24

BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    classifier: Classifier


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    max_terms: int = 20_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> ToxicityModel:
    """Fit a model on the `text` of at most `sample_rows` ids with a `toxic` label of 0 or 1.

    Null labels are ignored. Exact duplicates and most near duplicates count once. The lexicon is
    limited to the top `max_terms` terms by G statistic. Without toxic examples, all texts score 0.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    sample = sample.withColumn("text", sanitize_text("text")).withColumn(
        "family", _near_duplicate_key()
    )
    sample = first_per_key(sample, ["family", "label"], ["doc_id", "text"])
    sample = sample.select(
        "doc_id", pmod("family", lit(NUM_FOLDS)).alias("fold"), "label", "text"
    )
    with temporary_tables(docs.sparkSession):
        sample = materialize_as_parquet(sample)
        *fold_lexicons, lexicon = _learn_lexicons(sample, max_terms)
        examples = (
            _with_out_of_fold_features(sample, fold_lexicons)
            .toArrow()
            .sort_by("doc_id")
        )
    features = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    targets = examples["label"].to_numpy()
    folds = examples["fold"].to_numpy()
    return ToxicityModel(
        lexicon, fit_classifier(features, targets, folds, boosting_params)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` for each row's full `text`, without a shuffle.

    `score` is the probability that the text is toxic, and `predicted` is 1 if it is at least
    `threshold`. Null text is scored as empty text, with all features 0. Duplicate rows are scored
    separately. Other columns are ignored; empty input returns no rows.
    """
    scored = docs.select("doc_id", _score(model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts to be toxic, preserving all columns."""
    return docs.filter(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        blocks = arrays.split_batches(
            [pa.record_batch({"text": texts})], "text", BLOCK_BYTES
        )
        features = np.concatenate(
            [EncodedWords(block["text"]).features(model.lexicon) for block in blocks]
        )
        return pa.array(model.classifier.predict(features))

    return predict_toxicity(sanitize_text("text"))


def _near_duplicate_key() -> Column:
    """Return a MinHash of the text's five-word shingles, which near duplicates usually share."""

    def compute_minhash(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - 4, lit(1)))
        return array_min(
            transform(starts, lambda start: xxhash64(F.slice(words, start, 5)))
        )

    return let(extract_words(col("text")), compute_minhash)


def _with_out_of_fold_features(
    sample: DataFrame, fold_lexicons: list[Lexicon]
) -> DataFrame:
    """Return one row per id, with `features` computed from the lexicon that excludes its fold."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_batches(batches, "text", BLOCK_BYTES):
            for fold, lexicon in enumerate(fold_lexicons):
                fold_rows = block.filter(pc.equal(block["fold"], fold))
                features = EncodedWords(fold_rows["text"]).features(lexicon)
                feature_array = pa.array(list(features), pa.list_(pa.float64()))
                yield fold_rows.drop_columns("text").append_column(
                    "features", feature_array
                )

    schema = sample.drop("text").schema.toDDL() + ", features array<double>"
    return first_per_key(
        sample.mapInArrow(extract_features, schema), ["doc_id"], ["fold", "features"]
    )


def _learn_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, followed by one from the full sample."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_batches(batches, "text", BLOCK_BYTES):
            yield block.drop_columns("text").append_column(
                "terms", EncodedWords(block["text"]).terms()
            )

    def build_aggregates(fold: int) -> Iterator[Column]:
        is_toxic, is_clean = (
            in_class & (col("fold") != fold) for in_class in (label, ~label)
        )
        yield F.sum(when(is_toxic, col("weight")).otherwise(0)).alias(f"toxic_{fold}")
        yield F.sum(when(is_clean, col("weight")).otherwise(0)).alias(f"clean_{fold}")
        yield count_if(is_toxic).alias(f"texts_{fold}")

    label = col("label")
    held_out_folds = range(NUM_FOLDS + 1)
    terms = sample.select("fold", "label", "text").mapInArrow(
        extract_terms,
        "fold bigint, label boolean, terms array<struct<term string, weight int>>",
    )
    term_stats = terms.select("fold", "label", inline("terms")).groupBy("term")
    term_stats = materialize_as_parquet(
        term_stats.agg(*chain.from_iterable(map(build_aggregates, held_out_folds)))
    )
    totals = term_stats.agg(
        *(F.sum(name).alias(name) for name in term_stats.columns[1:])
    ).first()
    g_statistics = array(*(_g_statistic(fold, totals) for fold in held_out_folds))
    top_terms = (
        term_stats.select("term", g_statistics.alias("evidence"))
        .filter(array_max("evidence") >= LIKELY)
        .orderBy(array_max("evidence").desc(), "term")
        .take(max_terms)
    )
    return [
        Lexicon(
            tuple(term for term, scores in top_terms if scores[fold] >= SURE),
            tuple(term for term, scores in top_terms if LIKELY <= scores[fold] < SURE),
        )
        for fold in held_out_folds
    ]


def _g_statistic(fold: int, totals: Row) -> Column:
    """Return the G statistic of a term's out-of-fold weights, or 0 if the term is ineligible."""
    toxic_col = f"toxic_{fold}"
    clean_col = f"clean_{fold}"
    if not (totals[toxic_col] and totals[clean_col]):
        return lit(0.0)
    pooled_rate = (col(toxic_col) + col(clean_col)) / (
        totals[toxic_col] + totals[clean_col]
    )

    def compute_contribution(class_col: str) -> Column:
        observed = col(class_col)
        return when(
            observed > 0, observed * log(observed / totals[class_col] / pooled_rate)
        ).otherwise(0.0)

    has_min_lift = (
        col(toxic_col) / totals[toxic_col]
        >= MIN_LIFT * col(clean_col) / totals[clean_col]
    )
    is_frequent = col(f"texts_{fold}") >= MIN_DOC_FREQUENCY
    return when(
        has_min_lift & is_frequent,
        2 * (compute_contribution(toxic_col) + compute_contribution(clean_col)),
    ).otherwise(0.0)
