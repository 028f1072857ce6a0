"""Resolve overlapping shortlists into a one-to-one assignment of students to opportunities."""

from pyspark.sql import DataFrame

from fitrank.operators.greedy_matching import greedy_matching
from fitrank.operators.top_k import top_k
from fitrank.plans.asks import distinct_asks, join_ask_results
from fitrank.plans.matching import Matcher


def stable_placement(matcher: Matcher, opportunities: DataFrame) -> DataFrame:
    """Greedily assign shortlisted pairs by descending score, skipping any with a side already assigned.

    Both sides rank by the same score, so the matching is stable (it has no blocking pairs).
    """
    rules = matcher.rules
    prepared = matcher.prepare(opportunities)
    score_cols = ["match_rank", "similarity", "final_score"]
    shortlisted = matcher.ranked(distinct_asks(prepared)).select(
        "ask_id", "student_id", *score_cols, "shared", "union_size", "total_tokens"
    )
    # Duplicate opportunities share a shortlist and fill in id order, so at most `shortlist_size` can match.
    opportunity_asks = prepared.select("ask_id", "opportunity_id")
    assignable = top_k(
        opportunity_asks, ["ask_id"], ["opportunity_id"], rules.shortlist_size
    )
    pairs = join_ask_results(assignable, shortlisted, "inner").drop("ask_id", "rank")
    sort_order = rules.best_first("opportunity_id", "student_id")
    placements = greedy_matching(pairs, "opportunity_id", "student_id", sort_order)
    return placements.select("opportunity_id", "student_id", *score_cols)
