"""Build sets of word shingles for one batch of texts at a time.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle
width yields a single shingle of all its words, and a text with no words yields none.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitrank.llm import arrays

# Maximum size of each matrix chunk used to count intersections.
MAX_MATRIX_ENTRIES = 1 << 22


class ShingleSets(NamedTuple):
    """Flattened sets: set i is `members[offsets[i]:offsets[i + 1]]`, in ascending order."""

    members: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def hash_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Return shingles as 64-bit hashes that are stable across batches."""
    vocabulary, word_ids, starts, offsets = _build_word_windows(texts, width)
    word_hashes = np.append(arrays.hash_strings(vocabulary), np.uint64(1))[word_ids]
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        hashes = mix64(hashes ^ word_hashes[i : i + len(hashes)])
    return _deduplicate_members(hashes[starts], offsets)


def encode_shingles(texts: pa.Array, width: int) -> ShingleSets:
    """Dictionary-encode shingles as collision-free ids, valid only within this batch."""
    _, word_ids, starts, offsets = _build_word_windows(texts, width)
    rows = word_ids[starts[:, None] + np.arange(width)]
    shingle_keys = pa.Array.from_buffers(
        pa.binary(4 * width), len(rows), [None, pa.py_buffer(rows)]
    )
    return _deduplicate_members(
        pc.dictionary_encode(shingle_keys).indices.to_numpy().copy(), offsets
    )


def count_intersections(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise intersection sizes of dictionary-encoded sets in masks `left` and `right`."""
    set_indices = arrays.offsets_to_parent_indices(sets.offsets)
    is_shared = np.bincount(sets.members) > 1
    rows = set_indices[is_shared[sets.members]]
    columns = sets.members[is_shared[sets.members]]
    columns = (np.cumsum(is_shared) - 1)[columns]
    intersections = np.zeros((left.sum(), right.sum()), np.int64)
    chunk_size = max(MAX_MATRIX_ENTRIES // len(left), 1)
    for start in range(0, is_shared.sum(), chunk_size):
        membership = np.zeros(
            (len(left), min(chunk_size, is_shared.sum() - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        membership[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += (membership[left] @ membership[right].T).astype(np.int64)
    is_self_pair = np.flatnonzero(left)[:, None] == np.flatnonzero(right)
    return np.where(is_self_pair, sets.sizes[right], intersections)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ values >> np.uint64(32)


def _build_word_windows(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, word ids, shingle start indices and per-text shingle offsets.

    Each text is padded with an id one past the last vocabulary index to complete short shingles.
    """
    words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words)
    pad_positions = np.repeat(word_offsets[1:], width - 1)
    word_ids = np.insert(
        encoded.indices.to_numpy(), pad_positions, len(encoded.dictionary)
    )
    counts = np.diff(word_offsets)
    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    offsets = arrays.lengths_to_offsets(counts)
    text_starts = word_offsets[:-1] + (width - 1) * np.arange(len(texts))
    starts = np.arange(offsets[-1]) + np.repeat(text_starts - offsets[:-1], counts)
    return encoded.dictionary, word_ids, starts, offsets


def _deduplicate_members(members: np.ndarray, offsets: np.ndarray) -> ShingleSets:
    for start, end in pairwise(offsets.tolist()):
        members[start:end].sort()
    is_first = np.ones(len(members) + 1, bool)
    is_first[1:-1] = members[1:] != members[:-1]
    is_first[offsets] = True
    return ShingleSets(
        members[is_first[:-1]],
        offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
    )
