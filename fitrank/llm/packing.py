"""Pack tokenized documents into training sequences with little padding.

Each document is split into pieces: full-window chunks and one shorter remainder. The packing plan
is built from the histogram of piece lengths and assigns a position to the n-th piece of each
length. Texts are tokenized once, and their pieces are shuffled once for ranking.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from fitrank.llm import arrays
from fitrank.llm.packing_plan import Slot, plan_slots
from fitrank.llm.text import select_texts
from fitrank.workspace import materialize_as_parquet

# Pieces of the same length are ranked in shards of about this size. The shard count is capped at
# `MAX_SHARDS` because a single task sums the shard sizes.
PIECES_PER_SHARD = 64
MAX_SHARDS = 1 << 18

MAX_PADDING_RATIO = 0.01

BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class Encoding:
    """A `tokenizers` definition and the end-of-document token id.

    Set `by_word` if the tokenizer drops whitespace and encodes each word independently. Each worker
    then encodes a distinct word only once. Special token strings are treated as plain text.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(cls, path: str | Path, end_id: int, by_word: bool = False) -> "Encoding":
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest dtype that fits all token ids, used for storage and shuffles."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return np.min_scalar_type(max_id).newbyteorder("<")

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token ids, without appending `end_id`."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self.by_word:
            return lambda texts: _encode_each(tokenizer, arrays.as_list(texts))
        list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        word_cache = arrays.DirectMappedCache(
            lambda misses: _encode_words(tokenizer, arrays.as_list(misses)).cast(
                list_type
            )
        )

        def encode(texts: pa.Array) -> pa.ListArray:
            words, offsets = arrays.split_words(texts)
            return arrays.concat_lists(word_cache(words), offsets)

        return encode


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    window: int = 2048,
    depth: int = 3,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize and pack `text`, returning one row per piece. Each token is in exactly one piece.

    A piece holds `length` token `ids` of `doc_id`, beginning at `start`. `doc_tokens` is the
    document's total token count, and `ids_crc32` is the checksum of the piece's ids as
    little-endian 32-bit integers. The piece is placed at `offset` in `sequence_id`; sequences are
    numbered from 0 and have no gaps. If `with_ids` is false, the ids never leave the task that
    produces them, which suits a data loader that does its own tokenization.

    Up to `depth` pieces are combined to fill a window exactly, using O(window^(depth - 1)) memory.
    If keeping remainders intact would need over 1% padding, some are split again.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed once per
    occurrence, and placement is deterministic. Other columns are ignored, and empty input returns
    no rows.
    """
    pieces = materialize_as_parquet(
        _tokenize_and_split(select_texts(docs), encoding, window, with_ids)
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = plan_slots(histogram, depth, MAX_PADDING_RATIO)
    needs_split = any(slot.crosses(window) for slot in slots)
    if needs_split and not with_ids:
        return pack_documents(docs, encoding, window, depth).drop("ids")

    positioned = _with_positions(_ranked(pieces, histogram), slots, window)
    if needs_split:
        positioned = _split_at_sequence_boundaries(positioned, encoding.id_type, window)
    return positioned.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        expr(f"position DIV {window}").alias("sequence_id"),
        (col("position") % window).alias("offset"),
        *([_unpack_ids(encoding.id_type).alias("ids")] if with_ids else []),
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Aggregate `pack_documents` output into `sequence_id`, `ids` and `pieces` (metadata only).

    Each sequence is padded to the window size unless its length is a power of two.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"), F.sum("length").alias("filled")
    )
    padding = when(bit_count("filled") == 1, 0).otherwise(window - col("filled"))
    ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), padding.cast("int")))
    piece_metadata = transform("pieces", lambda piece: piece.dropFields("ids"))
    return grouped.select(
        "sequence_id", ids.alias("ids"), piece_metadata.alias("pieces")
    )


def _tokenize_and_split(
    texts: DataFrame, encoding: Encoding, window: int, with_ids: bool
) -> DataFrame:
    """Tokenize each document and split it into full windows and a remainder."""
    get_encoder = arrays.cache_per_worker(texts.sparkSession, encoding.encoder)
    id_type = encoding.id_type

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_batches(batches, "text", BLOCK_BYTES):
            encoded = get_encoder()(block["text"])
            token_offsets = arrays.get_offsets(encoded)
            ids = np.insert(
                encoded.flatten().to_numpy().astype(id_type),
                token_offsets[1:],
                encoding.end_id,
            )
            token_counts = np.diff(token_offsets) + 1
            piece_offsets = arrays.lengths_to_offsets(-(-token_counts // window))
            doc_indices = arrays.offsets_to_parent_indices(piece_offsets)
            starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            boundaries = arrays.lengths_to_offsets(lengths)
            columns = {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids_crc32": _compute_checksums(ids, boundaries),
            }
            if with_ids:
                columns["ids"] = arrays.build_string_array(
                    boundaries * id_type.itemsize, ids, pa.binary()
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint"
    return texts.mapInArrow(
        tokenize_batches, f"{schema}, ids binary" if with_ids else schema
    )


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    ids_uint32 = ids.astype("<u4")
    return pa.array(
        [
            zlib.crc32(ids_uint32[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        pa.int64(),
    )


def _ranked(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add each piece's zero-based `rank` among pieces of the same length.

    Frequent lengths are hashed into many shards. Each shard is ranked independently, then offset
    by the number of pieces in the preceding shards.
    """
    num_shards = np.clip(-(-histogram // PIECES_PER_SHARD), 1, MAX_SHARDS)
    num_shards = from_json(lit(str(num_shards.tolist())), "array<int>")[
        col("length").cast("int")
    ]
    sharded = pieces.withColumn("share", pmod(xxhash64("doc_id", "start"), num_shards))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    shard_sizes = sharded.groupBy("length", "share").count()
    shard_offsets = shard_sizes.select(
        "length", "share", preceding_count.alias("earlier")
    )
    sort_keys = "doc_id", "start", "doc_tokens", "ids_crc32"
    shard_window = Window.partitionBy("length", "share").orderBy(*sort_keys)
    joined = sharded.join(shard_offsets.hint("shuffle_hash"), ["length", "share"])
    return joined.withColumn(
        "rank", col("earlier") + row_number().over(shard_window) - 1
    )


def _with_positions(ranked: DataFrame, slots: list[Slot], window: int) -> DataFrame:
    """Add each piece's global `position` across sequences. The window size bounds the slot count."""
    slot_table = np.array(slots, np.int64).reshape(-1, len(Slot._fields))
    slot_table = ranked.sparkSession.createDataFrame(
        pa.table(list(slot_table.T), names=Slot._fields)
    )
    joined = ranked.join(broadcast(slot_table), "length")
    matched = joined.selectExpr("*", "rank - first_rank AS place")
    matched = matched.filter("place >= 0 AND place < pieces")
    offset_in_slot = expr(
        f"place DIV per_sequence * {window} + place % per_sequence * length"
    )
    return matched.withColumn("position", col("position") + offset_in_slot)


def _split_at_sequence_boundaries(
    pieces: DataFrame, id_type: np.dtype, window: int
) -> DataFrame:
    """Split each piece that crosses a sequence boundary."""
    skipped = col("skipped")
    size = col("size")
    bytes_per_id = id_type.itemsize

    @arrow_udf("bigint")
    def checksum_udf(packed_ids: pa.Array) -> pa.Array:
        return _compute_checksums(
            arrays.get_string_bytes(packed_ids).view(id_type),
            arrays.get_offsets(packed_ids) // bytes_per_id,
        )

    def make_part(offset: Column, length: Column) -> Column:
        return struct(offset.alias("skipped"), length.alias("size"))

    head_length = least("length", window - col("position") % window)
    parts = array(
        make_part(lit(0), head_length),
        make_part(head_length, col("length") - head_length),
    )
    updated_columns = {
        "start": col("start") + skipped,
        "position": col("position") + skipped,
        "length": size,
        "ids": substring("ids", skipped * bytes_per_id + 1, size * bytes_per_id),
    }
    split_pieces = (
        pieces.select("*", inline(parts)).filter(size > 0).withColumns(updated_columns)
    )
    return split_pieces.withColumn("ids_crc32", checksum_udf("ids"))


def _unpack_ids(id_type: np.dtype) -> Column:
    @arrow_udf("array<int>")
    def unpack_udf(packed_ids: pa.Array) -> pa.Array:
        ids = arrays.get_string_bytes(packed_ids).view(id_type).astype(np.int32)
        return arrays.build_list_array(
            arrays.get_offsets(packed_ids) // id_type.itemsize, ids
        )

    return unpack_udf("ids")


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    """Encode one text per tokenizer call, since Spark already runs a task on every core."""
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    offsets = arrays.lengths_to_offsets([len(row) for row in ids])
    return arrays.build_list_array(
        offsets, np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
    )


def _encode_words(
    tokenizer: Tokenizer, words: list[str], batch_size: int = 512
) -> pa.ListArray:
    """Like `_encode_each`, but encode a batch of words per call, each followed by a separator.

    Falls back to word-by-word encoding if the separator's id appears elsewhere in the batch.
    """
    separator_ids = _encode_each(tokenizer, ["~"]).flatten().to_numpy()
    encoded_batches = [_encode_each(tokenizer, [])]
    for start in range(0, len(words), batch_size):
        batch = words[start : start + batch_size]
        ids = _encode_each(tokenizer, [" ~ ".join([*batch, ""])]).flatten().to_numpy()
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(word_ends) == len(batch):
            offsets = np.append(0, word_ends - np.arange(len(word_ends)))
            encoded_batches.append(
                arrays.build_list_array(offsets, np.delete(ids, word_ends))
            )
        else:
            encoded_batches.append(_encode_each(tokenizer, batch))
    return pa.concat_arrays(encoded_batches)
