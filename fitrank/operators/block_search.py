"""Top-k similarity search over sets that share a bucket with a probe, when no threshold prunes it.

Such a probe collides with a fixed fraction of all targets, and a join would emit a row per pair.
Instead, both sides are split into bounded-size blocks, each pair of blocks is shuffled to one task,
and token overlap is counted in arrays. A task emits only each probe's top targets in its block.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit, size

from fitrank.workspace import materialize, materialize_with_metrics

# Approximate number of tokens per task from each side.
BLOCK_TOKENS = 5_000_000

# The first pass fetches a block's expected share of the top k plus this many standard deviations.
BLOCK_MARGIN = 5

# A token found in more than this fraction of a block's targets is counted with one full scan.
FULL_SCAN_FRACTION = 1 / 32

PROBES_PER_BATCH = 256


def nearest_in_blocks(probes: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return the `ids` and `similarities` of the top k targets for each `probe` with a match.

    Both sides must be materialized, with non-empty `tokens` and a `signature` of the same length.
    Targets also need an `id`, which breaks ties, and probes a `min_similarity` and `min_shared`.
    If a block may hold further top-k matches, the probe is retried at depth k in every block.
    """
    num_blocks = _compute_num_blocks(targets)
    depth = min(
        k, math.ceil(k / num_blocks + BLOCK_MARGIN * math.sqrt(k / num_blocks)) + 1
    )
    matches = _top_k_per_block(probes, targets, num_blocks, depth)
    if num_blocks > 1:
        matches, metrics = materialize_with_metrics(
            _merge_top_k(matches, k, depth), short=count_if("short")
        )
        if metrics["short"]:
            retry_probes = materialize(
                probes.join(matches.filter("short"), "probe", "semi")
            )
            retry_matches = _merge_top_k(
                _top_k_per_block(retry_probes, targets, num_blocks, k), k, k
            )
            matches = matches.filter("NOT short").union(retry_matches)
    return matches.selectExpr(
        "probe", "ids", "transform(negated, value -> -value) AS similarities"
    )


def _compute_num_blocks(sets: DataFrame) -> int:
    return math.ceil((sets.agg(F.sum(size("tokens"))).first()[0] or 1) / BLOCK_TOKENS)


def _top_k_per_block(
    probes: DataFrame, targets: DataFrame, num_blocks: int, depth: int
) -> DataFrame:
    """Return the top `depth` `ids` and their `negated` similarities per probe and target block."""
    num_cores = probes.sparkSession.sparkContext.defaultParallelism
    num_parts = max(
        _compute_num_blocks(probes), min(num_cores, 2 * num_cores // num_blocks)
    )
    replicated_targets = targets.selectExpr(
        "*",
        f"pmod(xxhash64(id), {num_blocks}) AS block",
        f"explode(sequence(0, {num_parts - 1})) AS part",
    )
    replicated_probes = probes.selectExpr(
        "*",
        f"pmod(xxhash64(probe), {num_parts}) AS part",
        f"explode(sequence(0, {num_blocks - 1})) AS block",
    )
    combined = replicated_targets.unionByName(
        replicated_probes.withColumn("asks", lit(True)), allowMissingColumns=True
    )
    cells = combined.repartitionById(
        num_blocks * num_parts, expr(f"int(block * {num_parts} + part)")
    )
    probe_type, id_type = (
        combined.schema[name].dataType.simpleString() for name in ("probe", "id")
    )
    output_schema = f"probe {probe_type}, ids array<{id_type}>, negated array<double>"
    block_matches = cells.mapInArrow(
        lambda batches: _search_cell(batches, depth), output_schema
    )
    return block_matches.filter("size(ids) > 0")


def _merge_top_k(block_matches: DataFrame, k: int, depth: int) -> DataFrame:
    """Merge per-block matches into each probe's top k.

    `short` flags probes for which a block was truncated at `depth` before the overall k-th match.
    """
    entries_sql = "flatten(collect_list(arrays_zip(negated, ids)))"
    last_entry_sql = (
        "struct(element_at(negated, -1) AS negated, element_at(ids, -1) AS ids)"
    )
    incomplete_sql = f"cut IS NOT NULL AND coalesce(cut < get(best, {k - 1}), true)"
    return (
        # Each task emits one list per probe, so map-side aggregation would gain nothing.
        block_matches.repartition("probe")
        .groupBy("probe")
        .agg(
            expr(f"slice(sort_array({entries_sql}), 1, {k}) AS best"),
            expr(f"min(if(size(ids) = {depth}, {last_entry_sql}, NULL)) AS cut"),
        )
        .selectExpr(
            "probe",
            "best.ids AS ids",
            "best.negated AS negated",
            f"{incomplete_sql} AS short",
        )
    )


def _search_cell(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    probe_batches, target_batches = [], []
    for batch in batches:
        probe_batches.append(batch.filter(batch["asks"].is_valid()))
        target_batches.append(
            batch.select(["id", "tokens", "signature"]).filter(batch["asks"].is_null())
        )
    if not any(map(len, probe_batches)) or not any(map(len, target_batches)):
        return
    block = _TargetBlock(pa.Table.from_batches(target_batches))
    target_batches.clear()
    for batch in filter(
        len, pa.Table.from_batches(probe_batches).to_batches(PROBES_PER_BATCH)
    ):
        probes = batch.select(
            ["tokens", "signature", "min_similarity", "min_shared"]
        ).to_pylist()
        id_ranks, neg_similarities = zip(
            *(block.first(depth, **probe) for probe in probes)
        )
        offsets = pa.array(np.cumsum([0, *map(len, id_ranks)]), pa.int32())
        flat_arrays = block.ids.take(np.concatenate(id_ranks)), np.concatenate(
            neg_similarities
        )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        ]
        yield pa.record_batch(
            [batch["probe"], *list_arrays], names=["probe", "ids", "negated"]
        )


class _TargetBlock:
    """Inverted index of targets sorted by size, then id, which is their rank at equal overlap."""

    def __init__(self, targets: pa.Table):
        id_order = pc.array_sort_indices(
            targets["id"], null_placement="at_start"
        ).to_numpy()
        sizes = (
            pc.list_value_length(targets["tokens"])
            .to_numpy()[id_order]
            .astype(np.int64)
        )
        self.ids = targets["id"].take(id_order).combine_chunks()
        self.id_ranks = np.argsort(sizes, kind="stable")
        self.sizes = sizes[self.id_ranks]
        row_order = id_order[self.id_ranks]
        signatures = pc.list_flatten(targets["signature"]).to_numpy()
        self.signatures = signatures.reshape(len(row_order), -1)[row_order]

        encoded = (
            pc.list_flatten(targets["tokens"].take(row_order))
            .combine_chunks()
            .dictionary_encode()
        )
        token_ids = encoded.indices.to_numpy()
        token_counts = np.bincount(token_ids)
        self.numbers = {
            token: token_id
            for token_id, token in enumerate(encoded.dictionary.to_pylist())
        }
        self.starts = np.concatenate([[0], np.cumsum(token_counts)])
        self.places = np.arange(len(row_order)).repeat(self.sizes)[
            np.argsort(token_ids, kind="stable")
        ]
        self.swept = {
            token_id: np.bincount(
                self._holders(token_id), minlength=len(row_order)
            ).astype(np.uint8)
            for token_id in np.flatnonzero(
                token_counts > FULL_SCAN_FRACTION * len(row_order)
            ).tolist()
        }

    def first(
        self,
        depth: int,
        tokens: list,
        signature: list,
        min_similarity: float,
        min_shared: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a probe's top targets as indices into `ids`, with their negated similarities.

        Few targets share at least half of the probe's tokens, so those are scored together. Each
        lower overlap is then checked only among targets small enough to still make the top `depth`.
        """
        probe_size = len(tokens)
        overlaps = self._shared(tokens)
        buckets = np.array(signature)
        min_overlap = max((probe_size + 1) // 2, min_shared)
        initial_positions = _sparse_flatnonzero(overlaps >= min_overlap)
        initial_overlaps = overlaps[initial_positions]
        candidates = [initial_positions[:0]]
        for overlap in np.flatnonzero(np.bincount(initial_overlaps)).tolist():
            candidates.append(
                self._in_bucket(
                    initial_positions[initial_overlaps == overlap], buckets, depth
                )
            )
        while True:
            positions = np.concatenate(candidates)
            overlap = overlaps[positions]
            neg_similarities = overlap / (overlap - self.sizes[positions] - probe_size)
            top = np.lexsort((self.id_ranks[positions], neg_similarities))[:depth]
            top = top[neg_similarities[top] <= -min_similarity]
            threshold = (
                -neg_similarities[top[-1]] if len(top) == depth else min_similarity
            )
            min_overlap -= 1
            # The epsilon keeps floating-point error from pruning a valid target.
            max_size = int(
                min_overlap / max(threshold, 1e-9) + min_overlap - probe_size + 1e-6
            )
            if min_overlap < max(min_shared, 1) or max_size < min_overlap:
                return self.id_ranks[positions[top]], neg_similarities[top]
            eligible_overlaps = overlaps[: self.sizes.searchsorted(max_size, "right")]
            candidates = [
                positions[top],
                self._in_bucket(
                    _sparse_flatnonzero(eligible_overlaps == min_overlap),
                    buckets,
                    depth,
                ),
            ]

    def _holders(self, token_id: int) -> np.ndarray:
        return self.places[self.starts[token_id] : self.starts[token_id + 1]]

    def _shared(self, tokens: list) -> np.ndarray:
        """Count how many of `tokens` each target contains."""
        overlaps = np.zeros(len(self.sizes), np.min_scalar_type(len(tokens)))
        for token_id in map(self.numbers.get, tokens):
            if token_id in self.swept:
                overlaps += self.swept[token_id]
            elif token_id is not None:
                np.add.at(overlaps, self._holders(token_id), overlaps.dtype.type(1))
        return overlaps

    def _in_bucket(
        self, positions: np.ndarray, buckets: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the first `depth` positions whose targets fall in any of `buckets`."""
        scan_limit = depth + depth // 4
        while True:
            candidates = positions[:scan_limit]
            matches = candidates[
                (self.signatures.take(candidates, axis=0) == buckets).any(axis=1)
            ]
            if len(matches) >= depth or scan_limit >= len(positions):
                return matches[:depth]
            scan_limit *= 4


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse mask, bit-packing it to scan eight values at a time."""
    packed = np.packbits(mask)
    (byte_indices,) = (packed != 0).nonzero()
    (bit_indices,) = np.unpackbits(packed[byte_indices]).view(bool).nonzero()
    return byte_indices[bit_indices >> 3] << 3 | bit_indices & 7
