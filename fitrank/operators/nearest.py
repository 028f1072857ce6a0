"""Top-k similarity search: the k most similar token sets for each probe.

A probe with a low threshold can match a third of all targets. Three optimizations avoid generating
those pairs, and none of them changes the result:

* only the first k duplicates of each set are kept;
* the threshold is raised to a similarity that k targets are known to reach;
* if many pairs remain, a pilot search on a sample of the targets estimates a similarity cutoff for
  each probe. The few probes whose cutoff proves too high are retried with a full search.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.block_search import nearest_in_blocks
from fitrank.operators.census import Census
from fitrank.operators.minhash import COSTLY_HOLDERS, MinHash
from fitrank.operators.set_join import (
    similarity_upper_bound,
    similar_pairs,
    with_thresholds,
)
from fitrank.operators.top_k import collect_by_rank, top_k
from fitrank.workspace import (
    materialize,
    materialize_as_parquet,
    materialize_with_metrics,
)

# The pilot search samples one in this many targets.
PILOT_STEP = 16

# Safety margin, in standard deviations, added to the sample's expected share of the top k.
PILOT_MARGIN = 5

# The pilot runs for probes with more than PILOT_REACH candidate targets, and only if those probes
# have more than PILOT_PAIRS candidate pairs in total.
PILOT_REACH = 250
PILOT_PAIRS = 25_000_000

# A value between a probe's `_floor` and the next possible similarity for a set of its size.
SIMILARITY_ABOVE_FLOOR = "_floor + pow(_floor / size(tokens), 2) / 2"

THRESHOLD_COLUMNS = ("min_similarity", "min_shared")


@dataclass(frozen=True)
class NearestSets:
    """Target sets, prepared once and reused across top-k searches.

    targets: materialized DataFrame with `tokens` and the tie-breaking `id_column`.
    census: token statistics for the targets. Its `always` must select targets that satisfy `on`
        and `where` for every probe.
    hashing: if set, run an approximate search with these hash tables instead of an exact one.
    min_similarity, on, where: see `similar_pairs`.
    dropped: target columns needed only by `on` and `where`. They are dropped before ranking.
    """

    targets: DataFrame
    census: Census
    id_column: str
    k: int
    hashing: MinHash | None = None
    min_similarity: float | None = None
    on: Sequence[str] = ()
    where: str = "true"
    dropped: Sequence[str] = ()

    def nearest(self, probes: DataFrame, probe_id: str) -> DataFrame:
        """Return each probe's k most similar targets with their `rank`, breaking ties by lower id.

        A probe may have several rows, which differ only in the `on` columns.
        """
        probes = with_thresholds(probes, self.min_similarity)
        # Exact search only: MinHash may miss the k targets behind this bound and return others.
        if self.hashing is None:
            is_broad = expr("min_similarity * size(tokens) < 1 AND size(tokens) > 0")
            probes = _raise_min_similarity(
                probes, when(is_broad, self.census.assured_similarity(self.k))
            )

        fanout_threshold = max(PILOT_REACH, PILOT_STEP * self.k)
        if self.census.most_holders() > fanout_threshold:
            with_fanout, metrics = materialize_with_metrics(
                probes.withColumn("_reach", self.census.reach()),
                pairs=expr(f"sum(if(_reach > {fanout_threshold}, _reach, 0))"),
            )
            probes = with_fanout.drop("_reach")
            if (metrics["pairs"] or 0) > PILOT_PAIRS:
                pilot_probes = with_fanout.filter(
                    col("_reach") > fanout_threshold
                ).drop("_reach")
                return self._with_pilot(probes, pilot_probes, probe_id)
        return self._ranked(self._pairs(probes, self._contenders), probe_id)

    def nearest_lists(self, probes: DataFrame, probe_id: str) -> DataFrame:
        """Return `nearest` as one row per probe, with `ids` and `similarities` in rank order.

        Intended for probes without a threshold, which all get k results. Hash tables with large
        buckets are then searched block by block, to avoid producing a row per pair.
        """
        buckets_only = self.hashing is not None and not self.on and self.where == "true"
        if buckets_only and self.census.most_holders() >= COSTLY_HOLDERS:
            return self._in_blocks(probes, probe_id)
        neighbors = self.nearest(probes, probe_id)
        return neighbors.groupBy(probe_id).agg(
            collect_by_rank("rank", self.id_column).alias("ids"),
            collect_by_rank("rank", "similarity").alias("similarities"),
        )

    def _in_blocks(self, probes: DataFrame, probe_id: str) -> DataFrame:
        targets = self._contenders
        if "signature" not in targets.columns:
            targets = self.hashing.signed(targets)
        set_columns = (
            "tokens",
            f"slice(signature, 1, {self.hashing.tables}) AS signature",
        )
        hashed_probes = self.hashing.signed(
            with_thresholds(probes, self.min_similarity)
        )
        hashed_probes = hashed_probes.filter(
            "min_similarity <= 1 AND min_shared <= size(tokens)"
        )
        neighbors = nearest_in_blocks(
            materialize(
                hashed_probes.selectExpr(
                    f"{probe_id} AS probe", *set_columns, *THRESHOLD_COLUMNS
                )
            ),
            targets.selectExpr(f"{self.id_column} AS id", *set_columns),
            self.k,
        )
        return neighbors.withColumnRenamed("probe", probe_id)

    def _with_pilot(
        self, probes: DataFrame, pilot_probes: DataFrame, probe_id: str
    ) -> DataFrame:
        """Search with the pilot's cutoffs, then retry in full any probe left with under k results."""
        kth_neighbors = self._pilot.nearest(pilot_probes, probe_id).filter(
            col("rank") == self._pilot.k
        )
        cutoffs = materialize_as_parquet(
            kth_neighbors.selectExpr(
                probe_id, "similarity AS _floor", f"{self.id_column} AS _last_id"
            )
        )
        # Shuffle a numeric surrogate key instead of the columns that depend only on the probe.
        probe_attrs = probes.drop("tokens", "min_shared", *self.on).dropDuplicates(
            [probe_id]
        )
        probe_attrs = materialize(
            probe_attrs.withColumn("_probe", monotonically_increasing_id())
        )
        surrogate_keys = probe_attrs.selectExpr(f"{probe_id} AS _id", "_probe")
        keyed_cutoffs = surrogate_keys.join(
            cutoffs.withColumnRenamed(probe_id, "_id"), "_id", "left"
        )
        keyed_probes = probes.join(keyed_cutoffs, expr(f"{probe_id} <=> _id")).drop(
            "_id"
        )
        pairs = self._down_to(keyed_probes, self._early_id(cutoffs))
        neighbors = materialize_as_parquet(self._ranked_by_number(pairs, probe_attrs))

        complete = neighbors.filter(col("rank") == self.k)
        incomplete = materialize_as_parquet(cutoffs.join(complete, probe_id, "anti"))
        if incomplete.isEmpty():
            return neighbors
        retry_pairs = self._pairs(
            probes.join(incomplete, probe_id, "semi"), self._contenders
        )
        return neighbors.join(incomplete, probe_id, "anti").unionByName(
            self._ranked(retry_pairs, probe_id)
        )

    def _down_to(self, probes: DataFrame, max_tie_id: int | None) -> DataFrame:
        """Return each probe's pairs above its `_floor`, plus ties at the floor up to `_last_id`.

        A very low `_last_id` means that many targets tie at the floor. Such a probe searches for
        ties only among ids up to `max_tie_id`, which avoids joining the remaining tied targets.
        """

        def within_cutoff(similarity: str) -> str:
            return f"_floor IS NULL OR {self.id_column} <= _last_id OR {similarity} > _floor"

        has_many_ties = col("_last_id") <= lit(max_tie_id)
        floor = when(has_many_ties, expr(SIMILARITY_ABOVE_FLOOR)).otherwise(
            col("_floor")
        )
        prefilter = within_cutoff(similarity_upper_bound())
        pairs = self._pairs(
            _raise_min_similarity(probes, floor), self._contenders, prefilter
        )
        if max_tie_id is not None:
            tie_targets = self._contenders.filter(col(self.id_column) <= max_tie_id)
            ties = self._pairs(
                _raise_min_similarity(probes.filter(has_many_ties), col("_floor")),
                tie_targets,
                within_cutoff("0"),
            )
            pairs = pairs.unionByName(ties.filter("similarity = _floor"))
        return pairs.filter(within_cutoff("similarity")).drop("_floor", "_last_id")

    def _early_id(self, cutoffs: DataFrame) -> int | None:
        """Return the 90th percentile of `_last_id` within the lowest target ids, or None if empty."""
        id_quantile = self._pilot.targets.select(
            percentile_approx(self.id_column, 1 / PILOT_STEP)
        )
        low_id_cutoffs = cutoffs.filter(col("_last_id") <= lit(id_quantile.first()[0]))
        return low_id_cutoffs.select(percentile_approx("_last_id", 0.9)).first()[0]

    def _pairs(
        self, probes: DataFrame, targets: DataFrame, extra_filter: str = "true"
    ) -> DataFrame:
        join = similar_pairs if self.hashing is None else self.hashing.similar_pairs
        conditions = {
            "on": self.on,
            "where": expr(f"({self.where}) AND ({extra_filter})"),
        }
        pairs = join(
            probes, targets, self.min_similarity, census=self.census, **conditions
        )
        return pairs.drop(*self.dropped)

    def _ranked(self, pairs: DataFrame, probe_id: str) -> DataFrame:
        return top_k(pairs, [probe_id], [desc("similarity"), self.id_column], self.k)

    def _ranked_by_number(self, pairs: DataFrame, probe_attrs: DataFrame) -> DataFrame:
        """Rank pairs per surrogate key `_probe`, then join the probe attributes back."""
        projected = pairs.drop("similarity", *probe_attrs.drop("_probe").columns)
        # No probe has far more than k pairs now, so sorting before the shuffle would gain nothing.
        shuffled = projected.repartition("_probe").selectExpr(
            "*", "shared / union_size AS similarity"
        )
        return (
            self._ranked(shuffled, "_probe")
            .join(probe_attrs.hint("merge"), "_probe")
            .drop("_probe")
        )

    @cached_property
    def _contenders(self) -> DataFrame:
        """The targets that can rank in the top k: the k lowest ids of each distinct token set."""
        duplicate_filter = self.census.copied_more_than(self.k)
        if duplicate_filter is None:
            return self.targets
        duplicates = self.targets.filter(duplicate_filter).select(
            "tokens", self.id_column
        )
        kth_ids = (
            top_k(duplicates, ["tokens"], [self.id_column], self.k)
            .filter(col("rank") == self.k)
            .selectExpr("tokens", f"{self.id_column} AS _last")
        )
        joined = balanced_join(self.targets, kth_ids, ["tokens"], "left")
        return materialize(
            joined.filter(f"coalesce({self.id_column} <= _last, true)").drop("_last")
        )

    @cached_property
    def _pilot(self) -> "NearestSets":
        # Seed the hash with a count so that a nested pilot samples independently of its parent.
        sample_hash = xxhash64(*self.targets.columns, lit(self.census.most_holders()))
        sample = materialize(
            self._contenders.filter(pmod(sample_hash, PILOT_STEP) == 0)
        )
        expected = self.k / PILOT_STEP
        pilot_k = min(
            self.k, math.ceil(expected + PILOT_MARGIN * math.sqrt(expected)) + 1
        )
        return replace(
            self, targets=sample, census=Census(sample, self.census.always), k=pilot_k
        )


def _raise_min_similarity(probes: DataFrame, floor: Column) -> DataFrame:
    return probes.withColumn("min_similarity", greatest("min_similarity", floor))
