"""Byte-level byte-pair encoding (BPE) using the ranks from a `.tiktoken` file.

Text is split into pre-tokens, and the bytes of each are merged independently. A task processes
uncached pre-tokens in bulk: they are bucketed by length into padded matrices, one per row, and each
step merges the leftmost lowest-rank pair in every row.
"""

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitrank.llm import arrays
from fitrank.llm.text import select_texts

# The pre-tokenization pattern used to build the rank files.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix width for each pre-token length bucket, in bytes.
PADDED_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)

# Sentinel used both as the padding ID and as the rank of a pair that can't be merged.
NO_RANK = np.iinfo(np.int32).max

BLOCK_BYTES = 2 << 20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def encode(docs: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Tokenize `text` without a shuffle, returning `doc_id` and token `ids` for each input row.

    Null or empty text produces an empty list. Special tokens are treated as ordinary text. Texts
    and pre-tokens are never truncated, and ties between pairs go to the leftmost. Other columns are
    ignored, and empty input returns no rows.
    """
    encode_batches = encoder(docs.sparkSession, vocabulary)
    return select_texts(docs).mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode token IDs to bytes, returning `doc_id`, `ids` and `decoded` for each input row.

    A null list decodes to empty bytes. `decoded` is null if any ID is null or out of vocabulary.
    """
    ids = encoded.select(col("doc_id").cast("bigint"), col("ids").cast("array<int>"))
    return ids.mapInArrow(
        make_decoder(vocabulary), "doc_id bigint, ids array<int>, decoded binary"
    )


def encoder(spark: SparkSession, vocabulary: "Vocabulary") -> BatchTransform:
    """Build the batch transform for `encode`.

    Transforms chained in a single `mapInArrow` share one Python worker.
    """
    get_cache = arrays.cache_per_worker(
        spark, lambda: arrays.DirectMappedCache(vocabulary.encode)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", BLOCK_BYTES):
            segments, offsets = split_at_spaces(batch["text"])
            ids = arrays.concat_lists(get_cache()(segments), offsets)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_batches


def make_decoder(vocabulary: "Vocabulary") -> BatchTransform:
    """Build the batch transform for `decode`."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "ids", BLOCK_BYTES // 2):
            yield batch.append_column("decoded", vocabulary.decode(batch["ids"]))

    return decode_batches


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return segments that can be pre-tokenized independently, along with per-text offsets.

    Every space adjacent to a visible ASCII character starts a pre-token. Most segments are thus
    single words, which repeat often enough that the regex only needs to run on a few of them.
    """
    data = arrays.get_string_bytes(texts)
    text_offsets = arrays.get_offsets(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.build_string_array(boundaries, data, pa.string()), np.searchsorted(
        boundaries, text_offsets
    )


def pre_tokenize(texts: pa.Array) -> pa.ListArray:
    pre_tokens = [PRE_TOKEN_PATTERN.findall(text) for text in arrays.as_list(texts)]
    return pa.array(pre_tokens, pa.list_(pa.string()))


class Vocabulary:
    """A BPE vocabulary where each token's rank is its ID. Must include all single-byte tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = PairRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file. Executors don't need it, as the tables are serialized with tasks."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens = pre_tokenize(texts)
        return arrays.concat_lists(
            self.merge(pre_tokens.flatten()), arrays.get_offsets(pre_tokens)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = arrays.get_offsets(ids)
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        return pc.binary_join(arrays.build_list_array(offsets, tokens), b"")

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token IDs of each pre-token. Pre-tokens in the vocabulary are not split."""
        data = arrays.get_string_bytes(pre_tokens)
        offsets = arrays.get_offsets(pre_tokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        vocab_ids = (
            pc.index_in(pre_tokens.cast(pa.binary()), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )

        # Each pre-token's IDs are stored at the start of its byte range.
        ids = np.full(len(data), NO_RANK, np.int32)
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(PADDED_WIDTHS, lengths))
        for bucket, width in enumerate(PADDED_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            mask = np.arange(width) < lengths[rows, None]
            positions = (starts[rows, None] + np.arange(width))[mask]
            matrix = np.full((len(rows), width + 2), NO_RANK, np.int32)
            matrix[:, 1:-1][mask] = self._byte_ids[data[positions]]
            ids[positions] = _merge_rows(matrix, self._pairs)[:, 1:-1][mask]
        for row in np.flatnonzero(buckets == len(PADDED_WIDTHS)):
            positions = slice(offsets[row], offsets[row + 1])
            ids[positions] = _merge_long_row(
                self._byte_ids[data[positions]], self._pairs
            )
        is_token = ids != NO_RANK
        return arrays.build_list_array(
            arrays.lengths_to_offsets(is_token)[offsets], ids[is_token]
        )


class PairRankTable:
    """A linear-probing hash table that maps a pair of token IDs to the merged token's rank."""

    _SCATTER = 0x9E3779B97F4A7C15

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = (4 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, NO_RANK, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hashed(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def rank(self, left: int, right: int) -> int:
        key = left << 32 | right
        slot = key * self._SCATTER % (1 << 64) >> 64 - self._bits
        while self._keys.item(slot) not in (key, -1):
            slot = (slot + 1) % len(self._keys)
        return self._ranks.item(slot)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        slots = keys.view(np.uint64) * np.uint64(self._SCATTER) >> np.uint64(
            64 - self._bits
        )
        return keys, slots.view(np.int64)


def _merge_rows(ids: np.ndarray, rank_table: PairRankTable) -> np.ndarray:
    """Apply BPE merges to every row until none remain. Rows must be padded on both sides.

    Each step compacts the matrix by one column and drops finished rows.
    """
    merged = np.full_like(ids, NO_RANK)
    rows = np.arange(len(ids))
    ranks = rank_table.ranks(ids[:, :-1], ids[:, 1:])
    while len(rows):
        pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(rows)), pos]
        done = min_ranks == NO_RANK
        merged[rows[done], : ids.shape[1]] = ids[done]
        rows, ids, ranks, pos, min_ranks = (
            arr[~done] for arr in (rows, ids, ranks, pos, min_ranks)
        )

        in_prefix = np.arange(ids.shape[1] - 1) < pos[:, None]
        ids = np.where(in_prefix, ids[:, :-1], ids[:, 1:])
        ranks = np.where(in_prefix[:, :-1], ranks[:, :-1], ranks[:, 1:])
        active = np.arange(len(rows))
        ids[active, pos] = min_ranks
        ranks[active, pos - 1] = rank_table.ranks(ids[active, pos - 1], min_ranks)
        ranks[active, pos] = rank_table.ranks(min_ranks, ids[active, pos + 1])
    return merged


def _merge_long_row(row: np.ndarray, rank_table: PairRankTable) -> list[int]:
    """Apply BPE merges to a row that is too long to rescan at every step.

    A min-heap yields the leftmost lowest-rank pair. Positions freed by a merge hold `NO_RANK`.
    """
    ids = [NO_RANK, *row.tolist(), NO_RANK]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))
    ranks = [NO_RANK, *rank_table.ranks(row[:-1], row[1:]).tolist(), NO_RANK, NO_RANK]
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_RANK)
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        removed = next_pos[pos]
        ids[pos], ids[removed], ranks[removed] = rank, NO_RANK, NO_RANK
        next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
        for left in (prev_pos[pos], pos):
            ranks[left] = rank_table.rank(ids[left], ids[next_pos[left]])
            if ranks[left] != NO_RANK:
                heapq.heappush(heap, (ranks[left], left))
    return ids[1:-1]
