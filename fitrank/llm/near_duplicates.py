"""Exact and near-duplicate detection with HyperMinHash, verified against full shingle sets.

1. Deduplicate identical texts, keeping the lowest id as the canonical document.
2. Assign canonical documents to LSH buckets by band key. Only those sharing a bucket are compared.
3. In hot buckets, first compare each member with two leaders. This resolves a large group of
   near-duplicates in linear time.
4. Members of buckets that stay hot mostly share a passage without being similar. Prune those with
   too many unique shingles to reach the threshold, then retry with new leaders for as long as each
   attempt makes enough progress.
5. Compare all members of a bucket that are still in different groups, in blocks of bounded size.

No step caps the bucket size or the number of candidates per document.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    mode,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from fitrank.llm import arrays, hyperminhash, shingles
from fitrank.llm.comparisons import (
    SimilarityConfig,
    partition_by_weight,
    find_links_in_blocks,
)
from fitrank.llm.text import select_texts
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.components import connected_components
from fitrank.operators.top_k import first_per_key
from fitrank.workspace import materialize_as_parquet, temporary_tables

# Retry with new leaders if an attempt leaves at most this fraction of the groups in hot buckets.
RETRY_PROGRESS_RATIO = 0.8

BLOCK_BYTES = 4 << 20

_MEMBER_COLUMNS = ["doc_id", "component", "n_shingles"]


def find_near_duplicate_groups(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per id.

    `component_id` is the lowest id in the connected component, and that document is marked `kept`.
    Every match is verified against the actual words. The false negative rate is about 1 in 100,000
    for pairs exactly at the default threshold, and far lower for more similar pairs.

    A `text` that is null or has no words matches nothing. Rows with a null id are dropped, and
    duplicate ids keep the row whose text sorts last. Texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    return _groups(_deduplicate_by_id(select_texts(docs_df)), similarity)


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each id that `find_near_duplicate_groups` keeps."""
    rows = docs_df.select(
        col("doc_id").cast("bigint"), "text", struct("*").alias("row")
    )
    rows = _deduplicate_by_id(rows)
    duplicates_df = (
        _groups(select_texts(rows), similarity)
        .filter("NOT kept")
        .select("doc_id", "kept")
    )
    flagged_df = balanced_join(rows.drop("text"), duplicates_df, ["doc_id"], "left")
    return flagged_df.filter("kept IS NULL").select("row.*")


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep one row per non-null `doc_id`, shuffling only the ids and the rows with duplicate ids."""
    rows = rows.filter("doc_id IS NOT NULL")
    duplicate_ids_df = materialize_as_parquet(
        rows.groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids_df.isEmpty():
        return rows
    flagged_df = balanced_join(rows, duplicate_ids_df, ["doc_id"], "left")
    deduplicated_df = first_per_key(
        flagged_df.filter("count > 1"), ["doc_id"], [desc("text")]
    )
    return flagged_df.filter("count IS NULL").union(deduplicated_df).drop("count")


def _groups(texts_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    hashed_df = texts_df.withColumn("digest", unhex(sha2("text", 256)))
    sketches_df = materialize_as_parquet(
        _with_sketches(hashed_df, ["doc_id", "digest"], similarity)
    )
    with temporary_tables(texts_df.sparkSession) as retained_tables:
        components_df = materialize_as_parquet(
            _components_by_digest(sketches_df, texts_df, similarity)
        )
        retained_tables.append(components_df)
    joined_df = balanced_join(
        sketches_df.drop("sketch"), components_df, ["digest"], "left"
    )
    component = coalesce("component", "doc_id")
    is_kept = (component == col("doc_id")).alias("kept")
    return joined_df.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept
    )


def _components_by_digest(
    sketches_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `digest` and `component` of each distinct text with at least one word."""
    canonical_df = first_per_key(
        sketches_df.filter("n_shingles > 0"), ["digest"], ["doc_id"]
    )
    canonical_df = materialize_as_parquet(
        canonical_df.withColumn("component", col("doc_id"))
    )

    members_df = _filter_shared_buckets(
        _explode_bands(canonical_df, similarity), all_apart=True
    )
    candidates_df = balanced_join(
        texts_df, members_df.select("doc_id").distinct(), ["doc_id"]
    )
    contents = materialize_as_parquet(
        _with_sketches(candidates_df, ["doc_id", "text"], similarity)
    )
    return _update_components(
        canonical_df, _find_components(members_df, contents, similarity)
    ).select("digest", "component")


def _find_components(
    members_df: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node` and `component` for each canonical document except the lowest id in its group."""
    components_df, deferred_dfs = None, []

    def merge_components(index_df: DataFrame, probe_df: DataFrame) -> DataFrame:
        links_df = find_links_in_blocks(index_df, probe_df, contents, similarity)
        edges_df = (
            links_df if components_df is None else links_df.unionByName(components_df)
        )
        return connected_components(edges_df, "node", "component")

    def split_hot_buckets(buckets_df: DataFrame) -> tuple[DataFrame, int]:
        """Defer the small buckets; return the hot buckets and their approximate group count."""
        deferred_dfs.append(buckets_df.filter(col("groups") <= similarity.crowd))
        hot_buckets_df = buckets_df.filter(col("groups") > similarity.crowd)
        return (
            hot_buckets_df,
            hot_buckets_df.agg(approx_count_distinct("component")).first()[0],
        )

    hot_df, num_groups = split_hot_buckets(members_df)
    prev_num_groups, attempt = math.inf, 0
    while 0 < num_groups <= RETRY_PROGRESS_RATIO * prev_num_groups:
        prev_num_groups, attempt = num_groups, attempt + 1
        components_df = merge_components(*_build_leader_blocks(hot_df, attempt))
        hot_df, num_groups = split_hot_buckets(
            _filter_shared_buckets(_update_components(hot_df, components_df))
        )
        if num_groups and attempt == 1:
            candidates_df = _within_reach(hot_df, contents, similarity)
            hot_df, num_groups = split_hot_buckets(
                _filter_shared_buckets(candidates_df)
            )
    deferred_dfs.append(hot_df)
    return merge_components(
        *_build_all_pairs_blocks(
            reduce(DataFrame.unionByName, deferred_dfs), components_df, similarity
        )
    )


def _with_sketches(
    texts_df: DataFrame, keep_cols: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Return `keep_cols` plus the `n_shingles` and `sketch` columns computed from `text`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", BLOCK_BYTES):
            shingle_sets = shingles.hash_shingles(
                batch["text"], similarity.shingle_words
            )
            yield (
                batch.select(keep_cols)
                .append_column("n_shingles", pa.array(shingle_sets.sizes))
                .append_column(
                    "sketch",
                    hyperminhash.to_binary(hyperminhash.compute_sketches(shingle_sets)),
                )
            )

    schema = (
        texts_df.select(*keep_cols).schema.toDDL()
        + ", n_shingles bigint, sketch binary"
    )
    return texts_df.mapInArrow(sketch_batches, schema)


def _explode_bands(canonical_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and LSH band, with the band key as `bucket`."""
    band_width = hyperminhash.choose_band_width(similarity.threshold)

    @arrow_udf("array<bigint>")
    def band_keys_udf(sketches: pa.Array) -> pa.Array:
        keys = hyperminhash.compute_band_keys(
            hyperminhash.from_binary(sketches), band_width
        )
        return arrays.build_list_array(
            keys.shape[1] * np.arange(len(keys) + 1), keys.ravel()
        )

    return canonical_df.select(
        *_MEMBER_COLUMNS, explode_outer(band_keys_udf("sketch")).alias("bucket")
    )


def _filter_shared_buckets(members_df: DataFrame, all_apart: bool = False) -> DataFrame:
    """Keep buckets with multiple components, adding their count (`groups`) and minimum (`lowest`)."""
    num_groups = count("*") if all_apart else count_distinct("component")
    members_df = members_df.select("bucket", *_MEMBER_COLUMNS)
    bucket_stats_df = members_df.groupBy("bucket").agg(
        num_groups.alias("groups"), F.min("component").alias("lowest")
    )
    return materialize_as_parquet(
        balanced_join(members_df, bucket_stats_df.filter("groups > 1"), ["bucket"])
    )


def _update_components(
    docs_df: DataFrame, components_df: DataFrame | None
) -> DataFrame:
    """Update `component` from `components_df`, leaving unmatched rows unchanged."""
    if components_df is None:
        return docs_df
    components_df = components_df.selectExpr("node AS doc_id", "component AS moved")
    joined_df = balanced_join(docs_df, components_df, ["doc_id"], "left")
    return joined_df.withColumn("component", coalesce("moved", "component")).drop(
        "moved"
    )


def _build_leader_blocks(crowd: DataFrame, attempt: int) -> tuple[DataFrame, DataFrame]:
    """Return the index and probe sides of comparison blocks that each index a single leader.

    Each bucket has two leaders: a random member, which is representative of the bucket, and the
    shortest, which is closest to all documents that extend a common passage. For each leader type,
    a document probes the leader from another group with which it shares the most buckets.
    """
    ranks = xxhash64("doc_id", lit(attempt)), col("n_shingles")
    leader_exprs = (
        F.min(struct(rank.alias("rank"), "doc_id", "component")) for rank in ranks
    )
    leaders_df = crowd.groupBy("bucket").agg(array(*leader_exprs).alias("leaders"))
    leaders_by_doc = balanced_join(crowd, leaders_df, ["bucket"]).groupBy(
        *_MEMBER_COLUMNS
    )
    leaders_by_doc = leaders_by_doc.agg(
        *(
            mode(when(leader["component"] != col("component"), leader), True).alias(
                kind
            )
            for kind, leader in zip(
                ("typical", "shortest"), map(col("leaders").getItem, (0, 1))
            )
        )
    )
    selected_leaders = array(
        *(col(kind).dropFields("rank") for kind in ("typical", "shortest"))
    )
    leader = explode(array_distinct(array_compact(selected_leaders))).alias("leader")
    probe_df = leaders_by_doc.select(*_MEMBER_COLUMNS, leader).withColumn(
        "block", col("leader.doc_id")
    )
    probe_df = materialize_as_parquet(probe_df)
    return probe_df.select("block", "leader.*").distinct(), probe_df.drop("leader")


def _within_reach(
    crowd: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose similarity to a bucket member from another group could meet the threshold.

    A shingle found in no other group in `crowd` adds to the pair's union but not its intersection.
    The upper bound assumes the candidate with the fewest such shingles, so no true match is lost.
    """

    @arrow_udf("array<bigint>")
    def shingle_hashes_udf(texts: pa.Array) -> pa.Array:
        batches = arrays.split_batches(
            [pa.record_batch({"text": texts})], "text", BLOCK_BYTES
        )
        batch_shingles = (
            shingles.hash_shingles(batch["text"], similarity.shingle_words)
            for batch in batches
        )
        list_arrays = [
            arrays.build_list_array(sets.offsets, sets.members.view(np.int64))
            for sets in batch_shingles
        ]
        return pa.concat_arrays(list_arrays)

    docs_df = crowd.select("doc_id", "component").distinct().join(contents, "doc_id")
    shingles_df = docs_df.select(
        "doc_id",
        "component",
        explode_outer(shingle_hashes_udf("text")).alias("shingle"),
    )
    flagged_df = shingles_df.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    shared_df = balanced_join(
        shingles_df, flagged_df.filter("spans").select("shingle"), ["shingle"]
    )
    shared_df = shared_df.groupBy("doc_id").agg(count("*").alias("shared"))

    counts_df = materialize_as_parquet(balanced_join(crowd, shared_df, ["doc_id"]))
    min_unique_df = counts_df.groupBy("bucket").agg(
        F.min(expr("n_shingles - shared")).alias("fewest_own")
    )
    max_similarity = col("shared") / (col("n_shingles") + col("fewest_own"))
    joined_df = balanced_join(counts_df, min_unique_df, ["bucket"])
    return joined_df.filter(max_similarity >= similarity.threshold).select(
        *crowd.columns
    )


def _build_all_pairs_blocks(
    members_df: DataFrame, components_df: DataFrame | None, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the index and probe sides of blocks that cover every cross-group pair in each bucket.

    Each document is indexed in one block, and probes the blocks that index a member of the same
    bucket with a lower component id. Documents whose largest buckets have the same minimum component
    are co-located, so blocks are full and most texts are shuffled only once. Documents already
    merged into a group are indexed separately, so they are rarely shuffled at all.
    """
    min_component = F.max(struct("groups", "bucket", "lowest"))["lowest"].alias(
        "lowest"
    )
    index_df = members_df.groupBy("doc_id", "n_shingles").agg(min_component)
    index_df = _update_components(
        index_df.withColumn("component", col("doc_id")), components_df
    )
    index_df = index_df.withColumn(
        "anchor", expr("xxhash64(lowest, component = doc_id)")
    )
    index_df = partition_by_weight(
        materialize_as_parquet(index_df), "anchor", similarity.block_weight
    )
    index_df = index_df.select(
        *_MEMBER_COLUMNS, xxhash64("anchor", "part").alias("block")
    )

    assigned_df = balanced_join(
        members_df.select("bucket", "doc_id"), index_df, ["doc_id"]
    )
    bucket_blocks_df = assigned_df.groupBy("bucket", "block").agg(
        F.min("component").alias("lowest")
    )
    probe_df = balanced_join(
        assigned_df.drop("block"), bucket_blocks_df, ["bucket"], costly_left=True
    )
    return (
        index_df,
        probe_df.filter("component > lowest")
        .select("block", *_MEMBER_COLUMNS)
        .distinct(),
    )
