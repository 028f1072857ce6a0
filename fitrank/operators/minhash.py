"""Approximate similarity join of token sets using MinHash LSH (Broder 1997).

Two sets have the same MinHash value with probability equal to their Jaccard similarity. Each hash
table buckets sets by these values, and only sets that share a bucket in some table are compared.
False negatives are possible, but every returned pair has its exact similarity. Whether a pair is
found depends only on its two sets: every table is probed, regardless of bucket size.

MLlib's `approxSimilarityJoin` uses one threshold for all rows, and shuffles every candidate pair
with both its rows to deduplicate them. Here a pair is kept only in the first table that finds it.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fitrank.operators import set_join
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.census import Census
from fitrank.operators.columns import repartition_across_cores
from fitrank.workspace import materialize

TARGET_RECALL = 0.998
MAX_BAND_WIDTH = 4

# Once a token occurs in this many sets, scanning its bucket costs more than the prefix filter.
COSTLY_HOLDERS = 20_000


@dataclass(frozen=True)
class MinHash:
    """LSH with `tables` hash tables, each keyed by `width` MinHash values. Requires no fitting."""

    tables: int = 10
    width: int = 1
    seed: int = 42

    @classmethod
    def for_similarity(cls, similarity: float, tables: int = 10) -> "MinHash":
        """Return the most selective configuration that meets `TARGET_RECALL` at `similarity`."""
        widths = range(1, MAX_BAND_WIDTH + 1)
        valid_widths = [
            w for w in widths if 1 - (1 - similarity**w) ** tables >= TARGET_RECALL
        ]
        return cls(tables, max(valid_widths, default=1))

    def signature(self) -> Column:
        """Return each table's bucket key for non-empty `tokens` (the MinHash value at width 1)."""
        bucket_keys = [
            " ^ ".join(self._least(table, position) for position in range(self.width))
            for table in range(self.tables)
        ]
        return expr(f"array({', '.join(bucket_keys)})")

    def signed(self, sets: DataFrame) -> DataFrame:
        """Drop empty sets and add a `signature` column."""
        return sets.filter("size(tokens) > 0").withColumn("signature", self.signature())

    def share_a_bucket(self, left_col: str, right_col: str) -> Column:
        """Check whether two signatures collide in any of these tables, ignoring extra entries."""
        return expr(
            " OR ".join(
                f"{left_col}[{n}] = {right_col}[{n}]" for n in range(self.tables)
            )
        )

    def similar_pairs(
        self,
        probes: DataFrame,
        targets: DataFrame,
        min_similarity: float | None = None,
        *,
        on: Sequence[str] = (),
        where: Column | None = None,
        census: Census | None = None,
    ) -> DataFrame:
        """Return the `set_join.similar_pairs` that share a bucket, as identical sets always do.

        Targets that already have a `signature` are not rehashed, and should be materialized.

        A frequent token's bucket holds a fixed fraction of all targets. If `census` indicates a
        large bucket, probes that need several shared tokens find the same pairs by running the
        prefix filter first and then keeping the pairs whose signatures collide.
        """
        if "signature" not in targets.columns:
            targets = materialize(self.signed(targets))
        targets = targets.withColumnRenamed("signature", "target_buckets")
        probes = self.signed(set_join.with_thresholds(probes, min_similarity))
        probes = probes.withColumnRenamed("signature", "probe_buckets")
        census = census or Census(targets)
        if census.most_holders() >= set_join.REPARTITION_THRESHOLD:
            targets = repartition_across_cores(targets)
        if census.most_holders() < COSTLY_HOLDERS:
            return self._in_buckets(probes, targets, on, where)

        is_selective = expr("min_similarity * size(tokens) > 1")
        collides = self.share_a_bucket("probe_buckets", "target_buckets")
        join_kwargs = {
            "on": on,
            "where": collides if where is None else collides & where,
            "census": census,
        }
        prefix_pairs = set_join.similar_pairs(
            probes.filter(is_selective), targets, **join_kwargs
        )
        bucket_pairs = self._in_buckets(
            probes.filter(~is_selective), targets, on, where
        )
        return bucket_pairs.unionByName(
            prefix_pairs.drop("probe_buckets", "target_buckets")
        )

    def _in_buckets(
        self,
        probes: DataFrame,
        targets: DataFrame,
        on: Sequence[str],
        where: Column | None,
    ) -> DataFrame:
        def explode_buckets(sets: DataFrame, side: str) -> DataFrame:
            buckets_sql = f"slice({side}_buckets, 1, {self.tables})"
            sets = sets.selectExpr(
                "* EXCEPT (tokens)", *set_join.join_side_columns(side, "tokens")
            )
            return sets.selectExpr(
                "*", f"posexplode_outer({buckets_sql}) AS (table, bucket)"
            )

        # Each table has its own hash functions, so equal bucket keys imply the same table.
        exploded_targets = explode_buckets(targets, "target").drop("table")
        candidates = balanced_join(
            exploded_targets, explode_buckets(probes, "probe"), [*on, "bucket"]
        )
        earlier_collision_sql = " OR ".join(
            f"(table > {table} AND probe_buckets[{table}] = target_buckets[{table}])"
            for table in range(self.tables)
        )
        pairs = set_join.verify_candidates(candidates, where, earlier_collision_sql)
        return pairs.drop("bucket", "table", "probe_buckets", "target_buckets")

    def _least(self, table: int, place: int) -> str:
        """Return SQL for the minimum value of one hash function over the row's tokens."""
        hash_id = f"{self.seed} {table} {place}".encode()
        salt = int.from_bytes(hashlib.sha256(hash_id).digest()[:8], "big", signed=True)
        return f"array_min(transform(tokens, token -> xxhash64(token ^ {salt}L)))"
