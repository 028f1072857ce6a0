"""Approximate similarity search with MinHash tables, and recall evaluation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fitrank.operators.columns import aggregate_rows, repartition_across_cores
from fitrank.operators.minhash import MinHash
from fitrank.operators.set_join import similar_pairs
from fitrank.plans.asks import (
    distinct_asks,
    prepare,
    expand_to_requirements,
    join_ask_results,
)
from fitrank.plans.matching import RECALL_SIMILARITY_THRESHOLD, Matcher
from fitrank.plans.profiles import distinct_token_sets, matchable_profiles
from fitrank.plans.scoring import MatchRules
from fitrank.workspace import materialize

HASH_TABLES = 10


def _override_thresholds(opportunities: DataFrame, min_similarity: float) -> DataFrame:
    return opportunities.withColumns(
        {
            "min_similarity": lit(float(min_similarity)),
            "min_gpa": lit(None).cast("double"),
            "studying_hours": lit(None).cast("int"),
        }
    )


def nearest_candidates(
    opportunities: DataFrame, students: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the most similar students found by MinHash, ignoring eligibility thresholds."""
    matcher = Matcher(
        students, replace(rules, hash_tables=rules.hash_tables or HASH_TABLES)
    )
    prepared = matcher.prepare(_override_thresholds(opportunities, 0))
    candidate_lists = matcher.candidate_lists(distinct_asks(prepared))
    # Each opportunity explodes into hundreds of rows, so even a few are worth repartitioning.
    ask_mapping = repartition_across_cores(prepared.select("ask_id", "opportunity_id"))
    exploded = join_ask_results(ask_mapping, candidate_lists, "inner").selectExpr(
        "opportunity_id", "posexplode(arrays_zip(ids, similarities)) AS (place, entry)"
    )
    return exploded.selectExpr(
        "opportunity_id",
        "entry.ids AS student_id",
        "place + 1 AS candidate_rank",
        "entry.similarities AS similarity",
    )


def approx_similar_pairs(
    opportunities: DataFrame,
    students: DataFrame,
    min_similarity: float = MatchRules.min_similarity,
    num_tables: int = HASH_TABLES,
) -> DataFrame:
    """Return opportunity-student pairs that meet `min_similarity`. MinHash may miss a few."""
    prepared = materialize(
        prepare(_override_thresholds(opportunities, min_similarity), MatchRules())
    )
    pairs = MinHash.for_similarity(min_similarity, num_tables).similar_pairs(
        distinct_asks(prepared).select("ask_id", "tokens"),
        matchable_profiles(students).select("student_id", "tokens"),
        min_similarity,
    )
    ask_matches = pairs.selectExpr(
        "ask_id", "student_id", "shared AS matching_count", "similarity"
    )
    expanded = expand_to_requirements(ask_matches, prepared, "opportunity_id")
    return expanded.select(
        "opportunity_id", "student_id", "matching_count", "similarity"
    )


def table_recall(
    opportunities: DataFrame,
    students: DataFrame,
    table_counts: Sequence[int] = (1, 3, 5, HASH_TABLES),
    min_similarity: float = RECALL_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Compute recall per table count: the fraction of truly similar pairs with a hash collision."""
    minhash = MinHash(max(table_counts))
    opportunity_sets, student_sets = (
        distinct_token_sets(df, f"{name}_copies").withColumn(name, minhash.signature())
        for name, df in (("asked", opportunities), ("held", students))
    )
    collision_cases = " ".join(
        f"WHEN asked[{i}] = held[{i}] THEN {i + 1}" for i in range(minhash.tables)
    )
    pairs = similar_pairs(
        opportunity_sets, materialize(student_sets), min_similarity
    ).selectExpr(
        "asked_copies * held_copies AS pairs",
        "similarity",
        f"CASE {collision_cases} END AS found_at",
    )
    return aggregate_rows(
        pairs,
        [
            {
                "hash_tables": str(num_tables),
                "true_pairs": "coalesce(sum(pairs), 0)",
                "found_pairs": f"coalesce(sum(if(found_at <= {num_tables}, pairs, 0)), 0)",
                "recall": f"sum(if(found_at <= {num_tables}, pairs, 0)) / sum(pairs)",
                "expected_recall": f"sum(pairs * (1 - pow(1 - similarity, {num_tables}))) / sum(pairs)",
            }
            for num_tables in table_counts
        ],
    )
