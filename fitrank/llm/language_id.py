"""Language identification with a nearest-centroid classifier.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means
fits several centroids per language to cover multiple scripts or writing styles.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from fitrank.llm import arrays
from fitrank.llm.sampling import bounded_sample
from fitrank.llm.text import select_texts, sanitize_text
from fitrank.workspace import materialize_as_parquet

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
SLOT_BITS = 16
NUM_SLOTS = 1 << SLOT_BITS

# Reject texts below this fraction of the median cosine similarity for their language and size class.
REJECTION_SHARE = 0.5

# Allow a language one additional centroid for every this many training examples.
EXAMPLES_PER_CENTROID = 25

BLOCK_BYTES = 1 << 20

_SPACE = ord(" ")
_SCATTER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Vectors:
    """Sparse CSR matrix: row i has `values` at column indices `slots`, between offsets i and i + 1."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized TF-IDF vectors. The square root dampens frequent n-grams."""
        rows = arrays.offsets_to_parent_indices(self.offsets)
        values = np.sqrt(self.values) * idf[self.slots]
        values /= np.sqrt(np.bincount(rows, values**2))[rows]
        return Vectors(self.offsets, self.slots, values.astype(np.float32))

    def times(self, matrix: np.ndarray) -> np.ndarray:
        row_bounds = pairwise(self.offsets.tolist())
        return np.array(
            [
                self.values[start:end] @ matrix.take(self.slots[start:end], 0)
                for start, end in row_bounds
            ]
        )

    def size_classes(self) -> np.ndarray:
        """Bin rows by log2 of their slot count, since short texts score low against every centroid."""
        return np.log2(np.maximum(np.diff(self.offsets), 1)).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid model.

    Each centroid has a label in `languages`, a column in `centroids`, and a row in `reach` with the
    maximum accepted cosine distance per size class.
    """

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    reach: np.ndarray


def fit_languages(
    examples_df: DataFrame,
    sample_rows: int = 1000,
    max_centroids: int = 4,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `sample_rows` rows per language by `doc_id`.

    Rows with no language or no letters are ignored. If no rows remain, the model labels every text
    as undetermined. Raises an error if there are more than `max_languages` distinct labels.
    """
    examples_df = examples_df.selectExpr(
        "CAST(doc_id AS bigint)", "CAST(lang AS string)", "text"
    )
    sample_df = bounded_sample(
        examples_df, "doc_id", sample_rows, "lang", max_languages
    )
    features_df = sample_df.withColumn("text", sanitize_text("text")).mapInArrow(
        _count_examples,
        "doc_id bigint, lang string, slots array<int>, counts array<int>",
    )
    features_df = materialize_as_parquet(features_df.filter(F.size("slots") > 0))

    doc_freq = np.zeros(NUM_SLOTS)
    slot_counts = (
        features_df.select(explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    doc_freq[slot_counts["slot"].to_numpy()] = slot_counts["count"].to_numpy()
    idf = np.log((1 + features_df.count()) / (1 + doc_freq)) + 1

    clusters = features_df.groupBy("lang").applyInArrow(
        lambda sample: _cluster_language(sample, idf, max_centroids),
        "lang string, place int, centroid array<float>, reach array<double>",
    )
    clusters = clusters.toArrow().sort_by(
        [("lang", "ascending"), ("place", "ascending")]
    )
    if clusters.num_rows == 0:
        zero_centroid = np.zeros((NUM_SLOTS, 1), np.float32)
        return LanguageModel(
            idf, np.array([UNDETERMINED]), zero_centroid, np.zeros((1, SLOT_BITS + 1))
        )
    centroids, max_distances = (
        np.stack(clusters[name].to_numpy()) for name in ("centroid", "reach")
    )
    return LanguageModel(
        idf, clusters["lang"].to_numpy(), centroids.T.copy(), max_distances
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's full `text`, without a shuffle.

    Returns `doc_id`, `lang_pred`, `score` and `rejected`. `lang_pred` is the language of the nearest
    centroid, with ties broken alphabetically, and `score` is the cosine similarity to it. `rejected`
    flags texts that are too far from that centroid, such as those in a language not seen in training.

    Texts that are null or have no letters are labeled `und`, score 0 and are rejected. Duplicate
    rows are preserved, other columns are ignored, and empty input returns no rows.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", BLOCK_BYTES):
            vectors = count_ngrams(batch["text"]).weighted(model.idf)
            cosines = vectors.times(model.centroids).astype(np.float64).clip(0, 1)
            nearest = cosines.argmax(axis=1)
            score = cosines.max(axis=1)
            is_empty = np.diff(vectors.offsets) == 0
            languages = np.where(is_empty, UNDETERMINED, model.languages[nearest])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(languages, pa.string()),
                    "score": score,
                    "rejected": is_empty
                    | (1 - score > model.reach[nearest, vectors.size_classes()]),
                }
            )

    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return select_texts(docs_df).mapInArrow(predict_batches, schema)


def count_ngrams(texts: pa.Array) -> Vectors:
    """Count each text's n-grams per hash slot. Texts with no letters produce empty vectors."""
    codes, rows = _normalize_code_points(texts)
    window_starts = range(0, max(len(codes), 1), 2 * BLOCK_BYTES)
    window_counts = [
        _count_window(codes[start:], rows[start:], window_starts.step)
        for start in window_starts
    ]
    keys, counts = map(np.concatenate, zip(*window_counts))
    if len(window_starts) > 1:
        keys, inverse_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    offsets = np.searchsorted(keys >> SLOT_BITS, np.arange(len(texts) + 1))
    return Vectors(
        offsets, (keys % NUM_SLOTS).astype(np.int32), counts.astype(np.int32)
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points, with a single space around each word, and their row indices."""
    padded = [f" {text.lower()} " for text in arrays.as_list(texts)]
    offsets = arrays.lengths_to_offsets([len(text) for text in padded])
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    categories = np.zeros(codes.max() + 1, np.uint8)
    categories[codes] = 1
    for code in np.flatnonzero(categories):
        categories[code] = ord(unicodedata.category(chr(code))[0])
    categories = categories[codes]
    rows = arrays.offsets_to_parent_indices(offsets)
    in_word = (categories == ord("L")) | (categories == ord("M"))
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(categories == ord("L"), offsets[:-1]), np.diff(offsets)
    )
    return np.where(in_word, codes, _SPACE)[keep_mask], rows[keep_mask].view(np.uint32)


def _count_window(
    codes: np.ndarray, rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return packed (row, slot) keys and counts for n-grams starting in the first `size` positions."""
    hashes = np.zeros(min(size, len(codes)), np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        last_codes = codes[offset : offset + size]
        count = len(last_codes)
        hashes = (hashes[:count] ^ hashes[:count] >> 15 ^ last_codes) * _SCATTER
        is_valid = (
            rows[:count] == rows[offset : offset + size]
            if offset
            else last_codes != _SPACE
        )
        keys.append((rows[:count] << SLOT_BITS | hashes >> 32 - SLOT_BITS)[is_valid])
    return np.unique(np.concatenate(keys), return_counts=True)


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", BLOCK_BYTES):
        vectors = count_ngrams(batch["text"])
        yield (
            batch.drop_columns("text")
            .append_column(
                "slots", arrays.build_list_array(vectors.offsets, vectors.slots)
            )
            .append_column(
                "counts", arrays.build_list_array(vectors.offsets, vectors.values)
            )
        )


def _cluster_language(
    sample: pa.Table, idf: np.ndarray, max_centroids: int
) -> pa.Table:
    """Cluster one language's sample and return its centroids with their maximum accepted distances."""
    sample = sample.sort_by("doc_id")
    slots, counts = (sample[name].combine_chunks() for name in ("slots", "counts"))
    vectors = Vectors(
        arrays.get_offsets(slots),
        slots.flatten().to_numpy(),
        counts.flatten().to_numpy(),
    ).weighted(idf)
    centroids = _spherical_k_means(
        vectors, min(max_centroids, len(slots) // EXAMPLES_PER_CENTROID + 1)
    )

    cosines = vectors.times(centroids).max(axis=1)
    size_classes = vectors.size_classes()
    seen_classes = np.unique(size_classes[size_classes > 0])
    median_cosines = [
        0,
        *(np.median(cosines[size_classes == size]) for size in seen_classes),
    ]
    max_distances = 1 - REJECTION_SHARE * np.interp(
        np.arange(SLOT_BITS + 1), [0, *seen_classes], median_cosines
    )
    centroid_indices = np.arange(centroids.shape[1], dtype=np.int32)
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], len(centroid_indices)),
            "place": centroid_indices,
            "centroid": list(centroids.T),
            "reach": [max_distances] * len(centroid_indices),
        }
    )


def _spherical_k_means(vectors: Vectors, k: int, tolerance: float = 1e-3) -> np.ndarray:
    """Return up to `k` unit-norm centroids as matrix columns.

    Stops when the mean cosine similarity improves by less than `tolerance`.
    """
    rows = arrays.offsets_to_parent_indices(vectors.offsets)
    labels = np.arange(len(vectors.offsets) - 1) % k
    score = 0.0
    while True:
        sums = np.bincount(
            vectors.slots * k + labels[rows], vectors.values, NUM_SLOTS * k
        )
        sums = sums.reshape(NUM_SLOTS, k)[:, np.unique(labels)]
        centroids = np.ascontiguousarray(
            sums / np.linalg.norm(sums, axis=0), np.float32
        )
        cosines = vectors.times(centroids)
        labels = cosines.argmax(axis=1)
        prev_score = score
        score = cosines.max(axis=1).mean()
        if score - prev_score < tolerance:
            return centroids
