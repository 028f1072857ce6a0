"""Deduplicate students with identical tokens, GPA and hours, and thus identical eligibility."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from fitrank.functions.tokens import digest
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.census import Census
from fitrank.operators.top_k import top_k
from fitrank.workspace import materialize

# Profiles are deduplicated if their token set's frequency exceeds both this count and this fraction
# of the most common token's frequency. Below that, deduplication costs more than it saves.
DUPLICATE_COUNT_THRESHOLD = 1000
DUPLICATE_SHARE_THRESHOLD = 0.01

DEDUP_COLUMNS = ("tokens", "gpa_d", "studying_hours")


class ProfileDeduplicator:
    """Collapses each large duplicate group to one profile for searches without a candidate limit.

    `profiles` must be the materialized output of `matchable_profiles`, and `census` must hold the
    token statistics of those profiles.
    """

    def __init__(self, profiles: DataFrame, census: Census):
        threshold = max(
            DUPLICATE_COUNT_THRESHOLD,
            int(DUPLICATE_SHARE_THRESHOLD * census.most_holders()),
        )
        needs_dedup = census.copied_more_than(threshold)
        self._copies = None if needs_dedup is None else profiles.filter(needs_dedup)
        self._others = (
            profiles if needs_dedup is None else profiles.filter(~needs_dedup)
        )

    @cached_property
    def leaders(self) -> DataFrame:
        """The representative profiles to search, each with its group size in `students`."""
        ungrouped = self._others.withColumn("students", lit(1).cast("bigint"))
        return (
            ungrouped if self._copies is None else ungrouped.unionByName(self._groups)
        )

    def to_students(self, results: DataFrame) -> DataFrame:
        """Expand results to all group members, given a few rows per representative `student_id`."""
        if self._copies is None:
            return results
        results = materialize(results)
        group_key = digest(*DEDUP_COLUMNS).alias("_group")
        group_results = results.join(
            self._groups.select("student_id", group_key), "student_id"
        )
        members = self._copies.select("student_id", group_key)
        expanded = balanced_join(members, group_results.drop("student_id"), ["_group"])
        ungrouped = results.join(self._groups, "student_id", "anti")
        return ungrouped.unionByName(expanded.drop("_group")).select(*results.columns)

    def first(self, k: int) -> DataFrame:
        """Return the profiles that can rank in the top k; duplicates tie and are ordered by id."""
        if self._copies is None:
            return self._others
        top_duplicates = top_k(self._copies, DEDUP_COLUMNS, ["student_id"], k).drop(
            "rank"
        )
        return self._others.unionByName(_repartition_across_cores(top_duplicates))

    @cached_property
    def _groups(self) -> DataFrame:
        min_id = F.min("student_id").alias("student_id")
        group_size = count("*").alias("students")
        return _repartition_across_cores(
            self._copies.groupBy(*DEDUP_COLUMNS).agg(min_id, group_size)
        )


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition across all cores: the input is small, but each row joins to many requirements."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.repartition(num_partitions, "student_id"))
