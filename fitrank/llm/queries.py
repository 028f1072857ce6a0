"""Corpus operators with production settings, each taking a Spark session and a data folder.

The folder contains the tables `documents`, `labels`, `embeddings` and `pages`. Vocabulary files are
read from the folder set in the `TOKENIZER_DIR` environment variable. Models are never trained on
`held_out` documents, so their accuracy can be measured from the results.
"""

import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitrank.llm import (
    arrays,
    byte_bpe,
    html_extraction,
    language_id,
    near_duplicates,
    packing,
    quality,
    toxicity,
    url_filter,
    vector_search,
)
from fitrank.llm.decision_list import Rule
from fitrank.llm.sampling import held_out
from fitrank.llm.text import select_texts
from fitrank.llm.url_filter import ALLOW, BLOCK, UrlRule
from fitrank.operators.columns import repartition_scan

# By default Spark sends Python batches of up to 64 MiB of text, and both sides hold copies.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests to verify both steps."""
    vocabulary = load_multilingual_vocabulary()
    encode = byte_bpe.encoder(spark, vocabulary)
    decode = byte_bpe.make_decoder(vocabulary)
    return select_texts(read_repartitioned_documents(spark, folder)).mapInArrow(
        lambda batches: map(_compute_digests, decode(encode(batches))),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five matches by inner product for each embedding whose id is divisible by 50."""
    vector = vector_search.quantize(col("embedding")).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    return vector_search.top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the `lang` column."""
    docs = read_repartitioned_documents(spark, folder)
    model = language_id.fit_languages(docs.filter(~held_out()))
    return _with_holdout_flag(language_id.identify_languages(docs, model))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the base checks and learned rules."""
    docs = read_table(spark, folder, "documents")
    return quality.evaluate_quality(docs, train_quality_rules(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its group of exact and near duplicates."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, folder, "documents")
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, folder, "documents")
    return _with_holdout_flag(
        toxicity.score_toxicity(docs, train_toxicity_model(spark, folder))
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages with article markup."""
    pages = read_table(spark, folder, "pages")
    weights = html_extraction.fit_weights(html_extraction.label_by_markup(pages))
    return html_extraction.extract_main_text(pages, weights)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page. The model is trained on weak labels from rules and host names."""
    pages = read_table(spark, folder, "pages")
    examples = url_filter.assign_weak_labels(url_filter.apply_rules(pages, URL_RULES))
    model = url_filter.fit_url_model(examples)
    verdicts = url_filter.filter_urls(pages, URL_RULES, model)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "probability")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return pack_training_documents(
        read_repartitioned_documents(spark, folder), with_ids=False
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, and lower the session's Arrow batch size unless it is already set."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read `documents`, repartitioning if the table has too few files.

    Intended for operators that cost far more than a shuffle.
    """
    return repartition_scan(read_table(spark, folder, "documents"), "doc_id")


def load_multilingual_vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.load(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    return toxicity.fit_toxicity(*_read_training_tables(spark, folder))


def train_quality_rules(spark: SparkSession, folder: str) -> list[Rule]:
    return quality.learn_quality_rules(*_read_training_tables(spark, folder))


def pack_training_documents(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per piece."""
    encoding = packing.Encoding.load(
        get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )
    return packing.pack_documents(docs, encoding, with_ids=with_ids)


def _read_training_tables(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return read_table(spark, folder, "documents"), labels


def _with_holdout_flag(results: DataFrame) -> DataFrame:
    return results.select("doc_id", held_out().alias("held_out"), *results.columns[1:])


def _compute_digests(block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute SHA-256 digests of `ids` (as little-endian 32-bit integers) and `decoded` bytes."""
    ids = block["ids"].flatten().to_numpy().astype("<u4")
    offsets = arrays.get_offsets(block["ids"])
    payloads = {
        "ids_sha256": (ids[start:end] for start, end in pairwise(offsets.tolist())),
        "decoded_sha256": arrays.as_list(block["decoded"]),
    }
    digests = {
        name: [sha256(row).hexdigest() for row in rows]
        for name, rows in payloads.items()
    }
    return pa.record_batch(
        {"doc_id": block["doc_id"], "n_tokens": np.diff(offsets), **digests}
    )
