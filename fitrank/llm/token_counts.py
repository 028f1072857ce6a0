"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree. Leaves are runs of pre-tokens, and each node stores the character
and token counts of its subtree. An edit is located using the character sums. The text is then
pre-tokenized again from just before the edit until a split aligns with an existing leaf boundary,
after which the splits cannot differ. Only those leaves are re-encoded and their ancestors updated.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from fitrank.llm import arrays
from fitrank.llm.byte_bpe import (
    PRE_TOKEN_PATTERN,
    Vocabulary,
    split_at_spaces,
    pre_tokenize,
)
from fitrank.llm.text import select_texts, sanitize_text

LEAF_PRE_TOKENS = 16

# The pre-token pattern looks ahead at most this many characters past a match and has no lookbehind.
CONTEXT_SIZE = 2

BLOCK_BYTES = 2 << 20

TOKEN_COUNT_SCHEMA = (
    "doc_id bigint, text string, n_tokens bigint, token_change bigint, encoded_chars bigint, "
    "char_sums array<int>, token_sums array<int>"
)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens for each row's `doc_id` and `text`, returning `TOKEN_COUNT_SCHEMA` columns.

    Keep the result to apply edits later. `char_sums` and `token_sums` store the segment tree.
    `token_change` is the token delta of the latest operation, and `encoded_chars` is the number of
    characters it encoded (here, the full text). Null text is treated as empty and has no tokens.
    Duplicate rows are counted separately. Other columns are ignored; empty input returns no rows.
    """
    compute_sizes = partial(_pre_token_sizes, vocabulary)
    get_cache = arrays.cache_per_worker(
        docs.sparkSession, lambda: arrays.DirectMappedCache(compute_sizes)
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_batches(batches, "text", BLOCK_BYTES):
            parts, offsets = split_at_spaces(block["text"])
            sizes = _rows(arrays.concat_lists(get_cache()(parts), offsets))
            trees = [
                SegmentTree.over(_build_leaves(row.reshape(-1, 2))) for row in sizes
            ]
            encoded_chars = [tree.chars[1] for tree in trees]
            yield _build_count_batch(
                block["doc_id"], block["text"], trees, [0] * len(trees), encoded_chars
            )

    return select_texts(docs).mapInArrow(count_batches, TOKEN_COUNT_SCHEMA)


def with_edits(counts: DataFrame, edits: DataFrame) -> DataFrame:
    """Collect `start`, `end` and `replacement` by `doc_id` and join them as the `edits` column.

    Edits are deduplicated before aggregation, so a document's list is no larger than the change
    to its text. Edits with no matching document are ignored.
    """
    edit = struct("start", "end", "replacement").alias("edit")
    distinct_edits = edits.select("doc_id", edit).distinct()
    edits_by_doc = distinct_edits.groupBy("doc_id").agg(
        collect_list("edit").alias("edits")
    )
    return counts.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply each row's `edits` and return the updated `TOKEN_COUNT_SCHEMA` columns.

    An edit replaces the code points in [`start`, `end`) with `replacement`. Offsets are zero-based,
    refer to the text before any edit in the list, and are clamped to its bounds. An `end` that is
    null or less than `start` is an insertion, and a null `replacement` is a deletion. Edits with a
    null `start` are skipped, and duplicates apply once. Edits are ordered by start, end and
    replacement; one that overlaps an earlier edit starts where that edit ends. A row is recounted
    from scratch if its tree is null or does not match the length of its text.
    """

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.split_batches(batches, "text", BLOCK_BYTES):
            yield _edit_block(block, vocabulary)

    text = sanitize_text("text").alias("text")
    inputs = counts.select("doc_id", text, "char_sums", "token_sums", "edits")
    return inputs.mapInArrow(edit_batches, TOKEN_COUNT_SCHEMA)


class SegmentTree:
    """Character and token sums. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from (character count, token count) rows, padded with empty leaves."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * width, 2), np.int64)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            children = nodes[width : 2 * width]
            width //= 2
            nodes[width : 2 * width] = children[::2] + children[1::2]
        return cls(*nodes.T.tolist())

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `position`."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node] and self.chars[node + 1]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def replaced(self, changes: list[tuple[range, np.ndarray]]) -> "SegmentTree":
        """Replace ascending leaf ranges with new pre-token sizes and return the updated tree.

        Sums are updated in place unless a leaf would exceed twice `LEAF_PRE_TOKENS`, in which
        case a new tree is built from the unchanged and new leaves.
        """
        if all(
            len(sizes) <= 2 * LEAF_PRE_TOKENS * len(leaves) for leaves, sizes in changes
        ):
            for leaves, sizes in changes:
                chars, tokens = sizes.T.tolist()
                chunk_size = -(-len(chars) // len(leaves))
                for i, leaf in enumerate(leaves):
                    chunk = slice(i * chunk_size, (i + 1) * chunk_size)
                    self._set(leaf, sum(chars[chunk]), sum(tokens[chunk]))
            return self
        nodes = np.array([self.chars, self.tokens]).T
        parts = []
        cursor = len(self.chars) // 2
        for leaves, sizes in changes:
            parts += [nodes[cursor : leaves.start], _build_leaves(sizes)]
            cursor = leaves.stop
        merged_leaves = np.concatenate([*parts, nodes[cursor:]])
        return SegmentTree.over(merged_leaves[merged_leaves[:, 0] > 0])

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


class StaleRegion(NamedTuple):
    """A range of leaves invalidated by edits, and the pre-tokens that replace them."""

    leaves: range
    pieces: list[str]


def _edit_block(block: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Find the stale regions of all rows, encode them in one batch, and update the trees."""
    texts, trees, stale_regions = [], [], []
    sums = zip(_rows(block["char_sums"]), _rows(block["token_sums"]))
    for text, tree, raw_edits in zip(
        arrays.as_list(block["text"]), sums, block["edits"].to_pylist()
    ):
        tree, edits = SegmentTree(*map(np.ndarray.tolist, tree)), _normalize_edits(
            raw_edits or [], len(text)
        )
        texts.append(_apply_text_edits(text, edits))
        if tree.chars[1:2] != [len(text)] or len(tree.tokens) != len(tree.chars):
            tree, edits = SegmentTree([0, 0], [0, 0]), [Edit(0, 0, texts[-1])]
        trees.append(tree)
        stale_regions.append(list(_find_stale_regions(tree, edits, texts[-1])))
    previous_counts = [tree.tokens[1] for tree in trees]

    pre_tokens = pa.array(
        [r.pieces for regions in stale_regions for r in regions], pa.list_(pa.string())
    )
    dict_encoded = pc.dictionary_encode(pre_tokens.flatten())
    sizes = _measure_pre_tokens(vocabulary, dict_encoded.dictionary)[
        dict_encoded.indices.to_numpy()
    ]
    region_sizes = (
        sizes[start:end] for start, end in pairwise(arrays.get_offsets(pre_tokens))
    )
    trees = [
        tree.replaced([(region.leaves, next(region_sizes)) for region in regions])
        for tree, regions in zip(trees, stale_regions)
    ]
    encoded_chars = [
        sum(sum(map(len, region.pieces)) for region in regions)
        for regions in stale_regions
    ]
    return _build_count_batch(
        block["doc_id"],
        pa.array(texts, pa.string()),
        trees,
        previous_counts,
        encoded_chars,
    )


def _normalize_edits(raw_edits: Iterable[dict | None], length: int) -> list[Edit]:
    """Deduplicate and sort edits, clamp them to the text bounds, and trim overlaps."""
    distinct_edits = {
        Edit(
            edit["start"],
            max(edit["start"], edit["end"] or 0),
            edit["replacement"] or "",
        )
        for edit in raw_edits
        if edit and edit["start"] is not None
    }
    edits, last_end = [], 0
    for start, end, replacement in sorted(distinct_edits):
        start, last_end = (
            min(max(offset, last_end), length) for offset in (start, end)
        )
        edits.append(Edit(start, last_end, replacement))
    return edits


def _apply_text_edits(text: str, edits: list[Edit]) -> str:
    parts, cursor = [], 0
    for start, end, replacement in edits:
        parts += [text[cursor:start], replacement]
        cursor = end
    return "".join([*parts, text[cursor:]])


def _find_stale_regions(
    tree: SegmentTree, edits: list[Edit], edited_text: str
) -> Iterator[StaleRegion]:
    """Yield stale regions, extending each until a new split aligns with an old leaf boundary.

    `boundary` and `edit_end` are offsets in the old text; adding `shift` maps them to the new text.
    """
    pending, shift = deque(edits), 0
    while pending:
        start_leaf, boundary = tree.locate(max(pending[0].start - CONTEXT_SIZE, 0))
        end_leaf = start_leaf
        edit_end = pending[0].end
        split_end = boundary + shift
        pre_tokens = []
        matches = PRE_TOKEN_PATTERN.finditer(edited_text, split_end)
        while (
            end_leaf == start_leaf
            or boundary < edit_end
            or split_end != boundary + shift
        ):
            boundary += tree.chars[end_leaf]
            end_leaf += 1
            while pending and pending[0].start < boundary + CONTEXT_SIZE:
                edit_start, edit_end, replacement = pending.popleft()
                shift += len(replacement) - (edit_end - edit_start)
            while boundary >= edit_end and split_end < boundary + shift:
                pre_tokens.append(next(matches).group())
                split_end += len(pre_tokens[-1])
        yield StaleRegion(range(start_leaf, end_leaf), pre_tokens)


def _measure_pre_tokens(vocabulary: Vocabulary, pre_tokens: pa.Array) -> np.ndarray:
    """Return a (character count, token count) row for each pre-token."""
    token_counts = pc.list_value_length(vocabulary.merge(pre_tokens))
    return np.column_stack(
        [pc.utf8_length(pre_tokens).to_numpy(), token_counts.to_numpy()]
    )


def _pre_token_sizes(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Return the `_measure_pre_tokens` output as one flat list per text."""
    pre_tokens = pre_tokenize(texts)
    sizes = _measure_pre_tokens(vocabulary, pre_tokens.flatten())
    return arrays.build_list_array(2 * arrays.get_offsets(pre_tokens), sizes.ravel())


def _build_leaves(sizes: np.ndarray) -> np.ndarray:
    return np.add.reduceat(sizes, np.arange(0, len(sizes), LEAF_PRE_TOKENS))


def _rows(lists: pa.ListArray) -> Iterator[np.ndarray]:
    values = lists.flatten().to_numpy()
    return (values[start:end] for start, end in pairwise(arrays.get_offsets(lists)))


def _build_count_batch(
    ids: pa.Array,
    texts: pa.Array,
    trees: list[SegmentTree],
    before: list[int],
    encoded_chars: list[int],
) -> pa.RecordBatch:
    token_counts = np.array([tree.tokens[1] for tree in trees], np.int64)
    return pa.record_batch(
        {
            "doc_id": ids,
            "text": texts,
            "n_tokens": token_counts,
            "token_change": token_counts - before,
            "encoded_chars": pa.array(encoded_chars, pa.int64()),
            "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
            "token_sums": pa.array(
                [tree.tokens for tree in trees], pa.list_(pa.int32())
            ),
        }
    )
