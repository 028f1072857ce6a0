"""Compare documents within blocks without materializing candidate pairs as rows.

In each block, every query document (`visits`) is compared with all reference documents (`resides`).
Queries are split into partitions of bounded size. One partition plus the block's references forms
a cell, the group processed by a single `applyInArrow` call. Sketches are shuffled first, so full
text is shuffled only for documents that still have a candidate match.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, pmod, xxhash64

from fitrank.llm import hyperminhash, shingles
from fitrank.operators.balanced_join import balanced_join
from fitrank.workspace import materialize_as_parquet

# Fixed overhead added to each document's shingle count, to limit short documents per block.
DOCUMENT_WEIGHT = 256

LINK_SCHEMA = "node bigint, component bigint"

_CANDIDATE_SCHEMA = "block bigint, part bigint, doc_id bigint, component bigint, visits boolean, resides boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have Jaccard similarity >= `threshold`.

    `crowd` and `block_weight` affect only how work is distributed, never which pairs must be
    compared. Buckets with more than `crowd` groups are pruned before their members are compared,
    and `block_weight` is the approximate maximum weight of each side of a cell.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    crowd: int = 512
    block_weight: int = 1 << 18


def partition_by_weight(docs: DataFrame, key: str, target_weight: int) -> DataFrame:
    """Add a `part` salt column that splits each key into partitions of about `target_weight`."""
    num_parts = ceil(F.sum(col("n_shingles") + DOCUMENT_WEIGHT) / target_weight)
    skewed_keys = docs.groupBy(key).agg(num_parts.alias("parts")).filter("parts > 1")
    salt = pmod(xxhash64("doc_id", key), coalesce("parts", lit(1)))
    return (
        balanced_join(docs, skewed_keys, [key], "left")
        .withColumn("part", salt)
        .drop("parts")
    )


def find_links_in_blocks(
    references: DataFrame,
    queries: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return `LINK_SCHEMA` edges connecting the components of similar queries and references.

    Both inputs need `block`, `doc_id` and `component`, and `queries` also needs `n_shingles`.
    `contents` provides `n_shingles`, `sketch` and `text` for each `doc_id`.
    """
    queries = partition_by_weight(
        materialize_as_parquet(queries), "block", similarity.block_weight
    )
    references = balanced_join(
        references, queries.select("block", "part").distinct(), ["block"]
    )
    member_cols = ["block", "part", "doc_id", "component"]
    members = queries.select(
        *member_cols, lit(True).alias("visits"), lit(False).alias("resides")
    )
    members = members.union(references.select(*member_cols, lit(False), lit(True)))

    def apply_per_cell(
        df: DataFrame, content_cols: list[str], compare_fn, schema: str
    ) -> DataFrame:
        joined = balanced_join(contents.select("doc_id", *content_cols), df, ["doc_id"])
        cells = joined.groupBy("block", "part")
        return cells.applyInArrow(lambda cell: compare_fn(cell, similarity), schema)

    candidates = apply_per_cell(
        members, ["n_shingles", "sketch"], _filter_candidates, _CANDIDATE_SCHEMA
    )
    return materialize_as_parquet(
        apply_per_cell(candidates, ["text"], _verify_candidates, LINK_SCHEMA)
    )


def _filter_candidates(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return one row per document whose sketch has a candidate match on the cell's other side."""
    registers = hyperminhash.from_binary(cell["sketch"].combine_chunks())
    ids, components, sizes, is_query = (
        cell[name].to_numpy()
        for name in ("doc_id", "component", "n_shingles", "visits")
    )
    min_estimates = hyperminhash.min_similarity_estimates(
        similarity.threshold, registers
    )
    ref_rows = np.flatnonzero(~is_query)
    is_candidate = np.zeros(len(ids), bool)
    ref_registers = registers[ref_rows]
    for row in np.flatnonzero(is_query):
        estimates = hyperminhash.estimate_similarities(
            registers[row], sizes[row], ref_registers, sizes[ref_rows]
        )
        matches = ref_rows[
            (estimates >= min_estimates[row])
            & (components[ref_rows] != components[row])
        ]
        is_candidate[matches], is_candidate[row] = True, len(matches) > 0

    candidate_ids, first_indices = np.unique(ids[is_candidate], return_index=True)
    return (
        cell.select(["block", "part", "doc_id", "component"])
        .take(np.flatnonzero(is_candidate)[first_indices])
        .append_column(
            "visits", pa.array(np.isin(candidate_ids, ids[is_candidate & is_query]))
        )
        .append_column(
            "resides", pa.array(np.isin(candidate_ids, ids[is_candidate & ~is_query]))
        )
    )


def _verify_candidates(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Check exact Jaccard similarity and link each component to the lowest connected ID."""
    shingle_sets = shingles.encode_shingles(
        cell["text"].combine_chunks(), similarity.shingle_words
    )
    is_query = cell["visits"].to_numpy()
    is_reference = cell["resides"].to_numpy()
    intersection_sizes = shingles.count_intersections(
        shingle_sets, is_query, is_reference
    )
    union_sizes = (
        shingle_sets.sizes[is_query, None]
        + shingle_sets.sizes[is_reference]
        - intersection_sizes
    )
    threshold = Fraction(similarity.threshold).limit_denominator()
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )

    original = cell["component"].to_numpy()
    merged = original.copy()
    ref_rows = np.flatnonzero(is_reference)
    for row, match_mask in zip(np.flatnonzero(is_query), is_similar):
        connected = np.unique(np.append(merged[ref_rows[match_mask]], merged[row]))
        if len(connected) > 1:
            merged[np.isin(merged, connected)] = connected[0]
    return pa.table(
        {"node": original[merged != original], "component": merged[merged != original]}
    )
