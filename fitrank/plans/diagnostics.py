"""Diagnostics that explain shortlists and measure their sensitivity to the matching rules.

All reports run on asks (deduplicated requirements) weighted by `copies`, so reposts need no extra
search. Where no candidate limit applies, identical or near-identical students are likewise searched
through a single representative.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    row_number,
    size,
    sort_array,
    struct,
    to_date,
    transform,
)

from fitrank.functions.tokens import digest, token_code, token_list, token_set
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.columns import aggregate_rows
from fitrank.operators.set_join import similar_pairs
from fitrank.operators.shapes import mask_listed_tokens
from fitrank.operators.top_k import top_k
from fitrank.plans.asks import distinct_asks, join_ask_results
from fitrank.plans.matching import Matcher
from fitrank.plans.scoring import MatchRules, meets_gpa, meets_minimums
from fitrank.workspace import materialize, materialize_as_parquet

THRESHOLDS_PCT = (30, 40, 50, 60, 70, 80, 90, 100)
WEIGHTS_PCT = (0, 30, 50, 70, 100)


def eligibility_funnel(matcher: Matcher, opportunities: DataFrame) -> DataFrame:
    """Count the students remaining per opportunity after each rule, in evaluation order."""
    rules = matcher.rules
    matcher, prepared = matcher.by_shape(opportunities)
    asks = materialize(distinct_asks(prepared))
    capped_counts = materialize(
        matcher.candidates(asks)
        .groupBy("ask_id")
        .agg(
            count("*").alias("after_cap"),
            count_if(meets_gpa()).alias("after_gpa"),
            count_if(meets_minimums()).alias("after_hours"),
            count_if(meets_minimums() & rules.covers()).alias("after_ratio"),
        )
    )
    asks_at_limit = asks.join(
        capped_counts.filter(col("after_cap") == rules.candidate_limit),
        "ask_id",
        "semi",
    )
    counts = capped_counts.join(
        _count_similar_students(matcher, asks_at_limit), "ask_id", "left"
    )
    stages = [
        "after_similarity",
        "after_cap",
        "after_gpa",
        "after_hours",
        "after_ratio",
    ]
    return (
        join_ask_results(
            prepared.select("opportunity_id", "ask_id", "total_tokens"), counts
        )
        .withColumn("after_similarity", coalesce("after_similarity", "after_cap"))
        .fillna(0, stages)
        .selectExpr(
            "opportunity_id",
            *stages,
            f"least(after_ratio, {rules.shortlist_size}) AS returned",
            """CASE WHEN total_tokens = 0 THEN 'no_tokens' WHEN after_cap = 0 THEN 'similarity'
                    WHEN after_gpa = 0 THEN 'gpa' WHEN after_hours = 0 THEN 'hours'
                    WHEN after_ratio = 0 THEN 'ratio' END AS emptied_by""",
        )
    )


def _count_similar_students(matcher: Matcher, asks: DataFrame) -> DataFrame:
    """Count the students meeting each ask's similarity threshold, ignoring the candidate limit."""
    search_keys = ["tokens", "min_similarity"]
    probes = materialize(
        asks.groupBy(*search_keys).agg(F.min("ask_id").alias("probe_id"))
    )
    token_sets = materialize(
        matcher.profiles.groupBy("tokens").agg(count("*").alias("students"))
    )
    matches = similar_pairs(probes, token_sets, census=matcher.census).groupBy(
        "probe_id"
    )
    counts = probes.join(
        matches.agg(F.sum("students").alias("after_similarity")), "probe_id"
    )
    joined = balanced_join(asks.select("ask_id", *search_keys), counts, search_keys)
    return joined.select("ask_id", "after_similarity")


def exposure(matcher: Matcher, opportunities: DataFrame) -> DataFrame:
    """Count how often each student is eligible, shortlisted and ranked first.

    An exact search that stays below the candidate limit already finds every eligible student, so
    only asks that reach the limit are joined to the students again. With hashing, all asks are.
    """
    matcher, prepared = matcher.by_shape(opportunities)
    rules = matcher.rules
    asks = materialize(distinct_asks(prepared))
    is_at_limit = col("candidate_rank") == rules.candidate_limit
    candidate_filter = is_at_limit | (meets_minimums() & rules.covers())
    candidates = materialize_as_parquet(
        matcher.candidates(asks).filter(candidate_filter)
    )
    scored = rules.scored(candidates)
    recount_ids = (asks if matcher.hashing else candidates.filter(is_at_limit)).select(
        "ask_id"
    )

    matches = scored.select("ask_id", "student_id", "copies")
    flagged = balanced_join(
        matches, recount_ids.withColumn("is_cut", lit(True)), ["ask_id"], "left"
    )
    pairs = matcher.eligible(
        asks.join(recount_ids, "ask_id", "semi"), matcher.twins.leaders
    )
    below_limit_counts, recounts = (
        df.groupBy("student_id").agg(F.sum("copies").alias(name))
        for name, df in (
            ("within", flagged.filter("is_cut IS NULL")),
            ("beyond", pairs),
        )
    )
    shortlisted = rules.shortlisted(scored).groupBy("student_id")
    return (
        matcher.students.select("student_id")
        .join(below_limit_counts, "student_id", "left")
        .join(matcher.twins.to_students(recounts), "student_id", "left")
        .selectExpr(
            "student_id",
            "coalesce(`within`, 0) + coalesce(beyond, 0) AS eligible_count",
        )
        .join(
            shortlisted.agg(
                F.sum("copies").alias("shortlist_count"),
                expr("sum(if(match_rank = 1, copies, 0)) AS first_places"),
                F.min("match_rank").alias("best_rank"),
                F.max("final_score").alias("best_score"),
            ),
            "student_id",
            "left",
        )
        .fillna(0, ["shortlist_count", "first_places"])
    )


def token_gains(
    matcher: Matcher, opportunities: DataFrame, per_student: int = 3
) -> DataFrame:
    """Rank each student's missing skills and courses by the opportunities each alone would unlock.

    Adding a required token grows the intersection by one and leaves the union unchanged. Only pairs
    that are one token short can become eligible, so the search is relaxed by exactly one token.
    """
    rules = matcher.rules

    def is_learnable(token: Column) -> Column:
        return token.startswith("skill:") | token.startswith("course:")

    with_learnable = opportunities.withColumn(
        "learnable", F.filter(token_set(), is_learnable)
    )
    prepared = matcher.prepare(with_learnable)
    matcher = matcher.students_by_shape(prepared)
    similarity_overlap = expr("ceil(greatest(min_similarity, 0) * size(tokens) - 1e-9)")
    relaxed_overlap = greatest(
        rules.fewest_shared() - 1, similarity_overlap - 1, lit(1)
    )
    relaxed_threshold = expr("min_similarity * min_shared / (min_shared + 1) - 1e-9")
    probes = (
        distinct_asks(prepared, "learnable")
        .filter("size(learnable) > 0 AND min_similarity <= 1")
        .withColumn("min_shared", relaxed_overlap)
    )
    gains = (
        _near_misses(matcher, probes, relaxed_threshold)
        .filter(_would_be_eligible(rules, shared="shared + 1"))
        .withColumn("token", explode("learnable"))
        .filter(~array_contains("held", token_code("token")))
        .groupBy("student_id", "token")
        .agg(F.sum("copies").alias("gained_opportunities"))
    )
    order = [desc("gained_opportunities"), "token"]
    top_gains = top_k(gains, ["student_id"], order, per_student, "gain_rank")
    result = top_gains.select(
        "student_id", "gain_rank", "token", "gained_opportunities"
    )
    return matcher.twins.to_students(result)


def blocking_tokens(
    matcher: Matcher, opportunities: DataFrame, per_opportunity: int = 3
) -> DataFrame:
    """Rank each opportunity's tokens by how many students would qualify if that one were dropped.

    Only students who lack the token are counted. Dropping it shrinks the union by one and leaves the
    intersection unchanged, so the search is relaxed by one token of the union.
    """
    rules = matcher.rules
    with_names = opportunities.withColumn("names", sort_array(token_list()))
    with_codes = with_names.withColumn("asked", transform("names", token_code))
    matcher, prepared = matcher.by_shape(with_codes)
    # Asks with the same shape can still differ in which tokens are duplicated.
    multiset_id = digest("ask_id", "sort_array(asked)")
    prepared = materialize(
        mask_listed_tokens(prepared, "asked").withColumn("ask_id", multiset_id)
    )
    probes = (
        distinct_asks(prepared.withColumn("asked", sort_array("asked")), "asked")
        .filter("size(tokens) > 1")
        .withColumn("min_shared", rules.fewest_shared("size(tokens) - 1"))
    )
    relaxed_threshold = expr(
        "min_similarity * (size(tokens) - 1) / size(tokens) - 1e-9"
    )
    blocked_counts = (
        _near_misses(matcher, probes, relaxed_threshold)
        .withColumn("code", explode(array_except("asked", "held")))
        .filter(
            _would_be_eligible(
                rules, union="union_size - 1", total="size(array_remove(asked, code))"
            )
        )
        .groupBy("ask_id", "code")
        .agg(F.sum("students").alias("students"))
        .groupBy("ask_id")
        .agg(
            map_from_entries(collect_list(struct("code", "students"))).alias("blocked")
        )
    )
    counts_sql = "zip_with(names, asked, (token, code) -> struct(-blocked[code] AS fewer, token))"
    ranked_sql = f"sort_array(array_distinct(filter({counts_sql}, entry -> entry.fewer IS NOT NULL)))"
    return (
        join_ask_results(prepared, blocked_counts, "inner")
        .selectExpr(
            "opportunity_id", f"posexplode(slice({ranked_sql}, 1, {per_opportunity}))"
        )
        .selectExpr(
            "opportunity_id",
            "pos + 1 AS block_rank",
            "col.token",
            "-col.fewer AS blocked_students",
        )
    )


def _near_misses(
    matcher: Matcher, asks: DataFrame, relaxed_threshold: Column
) -> DataFrame:
    """Return ineligible pairs that meet the GPA, hours and relaxed similarity thresholds.

    Each row has the ask's original threshold in `needed_similarity` and the student's tokens in `held`.
    """
    probes = asks.withColumns(
        {
            "needed_similarity": col("min_similarity"),
            "min_similarity": relaxed_threshold,
        }
    )
    representatives = matcher.twins.leaders.withColumn("held", col("tokens"))
    pairs = similar_pairs(
        probes, representatives, where=meets_minimums(), census=matcher.census
    )
    return pairs.filter(~_would_be_eligible(matcher.rules))


def _would_be_eligible(
    rules: MatchRules,
    shared: str = "shared",
    union: str = "union_size",
    total: str = "total_tokens",
) -> Column:
    """Check whether a near miss would be eligible with the given SQL token-count expressions."""
    return rules.covers(shared, total) & expr(
        f"({shared}) / ({union}) >= needed_similarity"
    )


def threshold_sweep(
    matcher: Matcher,
    opportunities: DataFrame,
    thresholds_pct: Sequence[int] = THRESHOLDS_PCT,
) -> DataFrame:
    """Count eligible pairs, matched opportunities and matched students per similarity threshold.

    Each threshold applies to all opportunities. The search runs once at the lowest threshold and is
    aggregated by ask and by student in a single pass.
    """
    relaxed = opportunities.withColumn("min_similarity", lit(min(thresholds_pct) / 100))
    matcher, prepared = matcher.by_shape(relaxed)
    pairs = matcher.eligible(distinct_asks(prepared), matcher.twins.leaders)
    count_exprs = [
        f"sum(if(100L * shared >= {pct}L * union_size, students, 0)) AS n{pct}"
        for pct in thresholds_pct
    ]
    by_ask = ["ask_id", "copies"]
    by_student = ["student_id", "students"]
    counts = pairs.groupingSets([by_ask, by_student], *by_ask, *by_student).agg(
        *map(expr, count_exprs)
    )
    # `copies` is non-null only in the ask grouping set, and `students` only in the student one.
    return aggregate_rows(
        counts,
        [
            {
                "threshold_pct": str(pct),
                "pair_count": _weighted_sum_sql(f"n{pct}"),
                "served_opportunities": _weighted_sum_sql(f"int(n{pct} > 0)"),
                "full_opportunities": _weighted_sum_sql(
                    f"int(n{pct} >= {matcher.rules.shortlist_size})"
                ),
                "reached_students": _weighted_sum_sql(f"int(n{pct} > 0)", "students"),
            }
            for pct in thresholds_pct
        ],
    )


def weight_sweep(
    matcher: Matcher, opportunities: DataFrame, weights_pct: Sequence[int] = WEIGHTS_PCT
) -> DataFrame:
    """Compare the shortlists under each similarity weight with the baseline shortlists."""
    rules = matcher.rules
    shortlist_size = rules.shortlist_size
    baseline_pct = rules.similarity_weight_pct
    scored = rules.scored(
        matcher.candidates(distinct_asks(matcher.prepare(opportunities)))
    )

    def rank_with_weight(pct: int) -> Column:
        # The candidate limit bounds the size of each window partition.
        order = replace(rules, similarity_weight_pct=pct).best_first("student_id")
        return row_number().over(Window.partitionBy("ask_id").orderBy(*order))

    ranked = scored.withColumns(
        {f"rank{pct}": rank_with_weight(pct) for pct in {*weights_pct, baseline_pct}}
    )
    shortlist_stats = (
        ranked.filter(f"rank{baseline_pct} <= {shortlist_size}")
        .groupBy("ask_id", "copies")
        .agg(
            count("*").alias("listed"),
            *[
                expr(f"count_if(rank{pct} <= {shortlist_size}) AS kept{pct}")
                for pct in weights_pct
            ],
            *[
                expr(f"min_by(rank{pct}, rank{baseline_pct}) AS first{pct}")
                for pct in weights_pct
            ],
        )
    )
    return aggregate_rows(
        shortlist_stats,
        [
            {
                "similarity_weight_pct": str(pct),
                "shortlisted_pairs": _weighted_sum_sql("listed"),
                "kept_pairs": _weighted_sum_sql(f"kept{pct}"),
                "changed_lists": _weighted_sum_sql(f"int(kept{pct} < listed)"),
                "changed_first": _weighted_sum_sql(f"int(first{pct} > 1)"),
            }
            for pct in weights_pct
        ],
    )


def daily_outcomes(matcher: Matcher, requests: DataFrame) -> DataFrame:
    """Count requests and returned students per day, channel and status."""
    day_and_channel = [to_date("received_at").alias("request_day"), "channel"]
    counts = (
        matcher.shortlists(requests)
        .groupBy(*day_and_channel, "status")
        .agg(
            count("*").alias("requests"),
            F.sum(size("shortlist")).alias("students_returned"),
        )
    )
    daily_total = F.sum("requests").over(Window.partitionBy("request_day", "channel"))
    return counts.withColumn("day_share", col("requests") / daily_total)


def _weighted_sum_sql(value: str, weight: str = "copies") -> str:
    return f"coalesce(sum({weight} * {value}), 0)"
