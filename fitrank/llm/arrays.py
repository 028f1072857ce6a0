"""Executor-side helpers for Arrow arrays of strings and token lists."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

State = TypeVar("State")

# Fixed overhead added to each row's length, so empty rows also count towards the batch size.
ROW_COST = 128


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about `target_size` bytes or items of `column` each."""
    for batch in batches:
        row_offsets = get_offsets(batch[column])[:-1] + ROW_COST * np.arange(
            batch.num_rows
        )
        slice_starts = np.flatnonzero(np.diff(row_offsets // target_size, prepend=-1))
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def get_offsets(array: pa.Array) -> np.ndarray:
    """Return zero-based item offsets for a list array, or byte offsets for a string array."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return lengths_to_offsets(length_fn(array).fill_null(0).to_numpy())


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the `offsets` range that contains each item."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def get_string_bytes(strings: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    strings = strings.cast(pa.binary())
    if len(strings) == 0:
        return np.empty(0, np.uint8)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]


def build_string_array(
    offsets: np.ndarray, data: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from byte offsets into `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each `offsets` range into a single list."""
    return build_list_array(get_offsets(lists)[offsets], lists.flatten())


def as_list(strings: pa.Array) -> list:
    """Convert strings to a Python list, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = as_list(strings.cast(pa.binary()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = get_offsets(word_lists)
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), offsets - np.searchsorted(
        np.flatnonzero(~non_empty), offsets
    )


class DirectMappedCache:
    """Memoize an expensive function from strings to lists, computing only cache misses.

    Each string hashes to exactly one slot. Entries are stored in fixed-size buffers, and the whole
    cache is cleared when they fill up.
    """

    # Maximum number of strings per call to the function, regardless of text length.
    STEP = 1 << 17

    def __init__(
        self, compute: Callable[[pa.Array], pa.ListArray], entries: int = 1 << 21
    ):
        self._compute = compute
        self._slots = np.zeros(2 * entries, np.int32)
        dtype = compute(pa.array([], pa.string())).type.value_type.to_pandas_dtype()
        self._keys = _ListBuffer(entries, np.uint8)
        self._results = _ListBuffer(entries, dtype)

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        encoded = pc.dictionary_encode(strings)
        slots = hash_strings(encoded.dictionary) % len(self._slots)
        entries = self._slots[slots]
        key_matches = pc.equal(
            build_string_array(*self._keys.held(), pa.string()).take(entries),
            encoded.dictionary,
        )
        is_hit = key_matches.to_numpy(zero_copy_only=False) & (entries > 0)
        misses = encoded.dictionary.filter(~is_hit)
        batch_starts = range(0, max(len(misses), 1), self.STEP)
        computed = pa.concat_arrays(
            [self._compute(misses.slice(start, self.STEP)) for start in batch_starts]
        )
        results = pa.concat_arrays(
            [computed, build_list_array(*self._results.held()).take(entries[is_hit])]
        )
        self._remember(misses, computed, slots[~is_hit])
        result_indices = (
            np.where(is_hit, len(misses) + np.cumsum(is_hit), np.cumsum(~is_hit)) - 1
        )
        return results.take(result_indices.astype(np.int32)[encoded.indices.to_numpy()])

    def _remember(
        self, strings: pa.Array, results: pa.ListArray, slots: np.ndarray
    ) -> None:
        self._slots[slots] = self._keys.count + np.arange(len(slots))
        if not (
            self._keys.add(get_offsets(strings), get_string_bytes(strings))
            and self._results.add(get_offsets(results), results.flatten().to_numpy())
        ):
            self._slots[:] = 0
            self._keys.count = self._results.count = 1


class _ListBuffer:
    """Fixed-capacity list storage, sized for 16 items per list. List 0 is an empty sentinel."""

    def __init__(self, capacity: int, dtype: type):
        self.count = 1
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._items = np.empty(16 * capacity, dtype)

    def held(self) -> tuple[np.ndarray, np.ndarray]:
        return self._offsets[: self.count + 1], self._items

    def add(self, offsets: np.ndarray, items: np.ndarray) -> bool:
        """Append the lists, or return False if they don't fit."""
        start = self._offsets[self.count]
        end = self.count + len(offsets)
        if end > len(self._offsets) or start + len(items) > len(self._items):
            return False
        self._offsets[self.count : end] = start + offsets
        self._items[start : start + len(items)] = items
        self.count = end - 1
        return True


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], State]
) -> Callable[[], State]:
    """Return a getter for use in tasks that lazily calls `factory()` once per Python worker.

    A worker retains a broadcast value for as long as its tasks use it, so the state is reused
    across tasks in a stage. Results must not depend on this reuse.
    """
    cache = spark.sparkContext.broadcast([])

    def get_state() -> State:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_state
