"""Match tables of requirements against student profiles."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    try_divide,
)

from fitrank.functions.text import WHITESPACE, coalesce_array
from fitrank.functions.tokens import token_code_set, digest, token_set
from fitrank.functions.values import grade
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.census import Census
from fitrank.operators.columns import with_column_once
from fitrank.operators.minhash import MinHash
from fitrank.operators.nearest import NearestSets
from fitrank.operators.set_join import similar_pairs
from fitrank.operators.shapes import mask_unshared_tokens, intersect_tokens
from fitrank.operators.top_k import collect_by_rank, top_k
from fitrank.plans.asks import (
    ASK_SCHEMA,
    distinct_asks,
    assign_ask_ids,
    prepare,
    expand_to_requirements,
    join_ask_results,
)
from fitrank.plans.profiles import loaded_columns, matchable_profiles
from fitrank.plans.requests import ERROR_MESSAGES
from fitrank.plans.scoring import MEETS_MINIMUMS, MatchRules, meets_minimums
from fitrank.plans.twins import ProfileDeduplicator
from fitrank.schemas import REQUIREMENT_SCHEMA, SHORTLIST_ENTRY_SCHEMA
from fitrank.workspace import materialize, materialize_with_metrics, run_concurrently

# Approximate search is tuned for near-complete recall at or above this similarity.
RECALL_SIMILARITY_THRESHOLD = 0.5

SCORES = ["similarity", "match_ratio", "final_score"]

# Collapse near-duplicates once a token occurs in this many profiles. Below that, groups stay small.
CROWD_HOLDERS = 20_000


class SignatureIndex(NamedTuple):
    """The output of `matchable_profiles`, with the MinHash that produced its signatures, if any."""

    profiles: DataFrame
    hashing: MinHash | None = None
    census: Census | None = None


def build_minhash(rules: MatchRules) -> MinHash | None:
    num_tables = rules.hash_tables
    return (
        None
        if num_tables is None
        else MinHash.for_similarity(RECALL_SIMILARITY_THRESHOLD, num_tables)
    )


class Matcher:
    """Matches requirements against student profiles that are prepared once and reused.

    With a saved `index`, candidates come from the index and `students` only supplies their details.
    `candidates`, `candidate_lists`, `ranked` and `eligible` operate on asks (deduplicated
    requirements); the other methods take tables of requirements.
    """

    def __init__(
        self,
        students: DataFrame,
        rules: MatchRules = MatchRules(),
        index: SignatureIndex | None = None,
    ):
        self.students = students
        self.rules = rules
        self.index = index

    @cached_property
    def hashing(self) -> MinHash | None:
        """The MinHash configuration, if any. The rules may use a subset of a saved index's tables."""
        if self.index is None:
            return build_minhash(self.rules)
        saved_minhash = self.index.hashing
        num_tables = self.rules.hash_tables
        if num_tables is not None and num_tables > (
            saved_minhash.tables if saved_minhash else 0
        ):
            raise ValueError(f"The saved index has fewer than {num_tables} hash tables")
        return (
            saved_minhash
            if num_tables is None
            else replace(saved_minhash, tables=num_tables)
        )

    @cached_property
    def profiles(self) -> DataFrame:
        if self.index is not None:
            return self.index.profiles
        profiles = matchable_profiles(self.students)
        return materialize(
            profiles if self.hashing is None else self.hashing.signed(profiles)
        )

    @cached_property
    def census(self) -> Census:
        return self.index and self.index.census or Census(self.profiles)

    @cached_property
    def twins(self) -> ProfileDeduplicator:
        return ProfileDeduplicator(self.profiles, self.census)

    @cached_property
    def _nearest(self) -> NearestSets:
        limit = self.rules.candidate_limit
        return NearestSets(
            self.profiles, self.census, "student_id", limit, self.hashing
        )

    def prepare(self, requirements: DataFrame) -> DataFrame:
        """Add the ask columns to the requirements and materialize them, unless already prepared.

        The student profiles are prepared concurrently, unless an earlier call has done so.
        """
        if "ask_id" in requirements.columns:
            return requirements
        prepared, _ = run_concurrently(
            requirements.sparkSession,
            lambda: materialize(prepare(requirements, self.rules)),
            lambda: self.census,
        )
        return prepared

    def by_shape(self, opportunities: DataFrame) -> tuple["Matcher", DataFrame]:
        """Return a matcher and prepared opportunities with near-duplicates made identical.

        Scores are unchanged, and uncapped searches process each duplicate group once. Tokens that
        occur on only one side are masked, so the two results must only be used together.
        """
        prepared = self.prepare(opportunities)
        if not self._has_crowds():
            return self, prepared
        shared_tokens = intersect_tokens(self.profiles, prepared)
        asks = mask_unshared_tokens(prepared, "opportunity_id", shared_tokens, "ask")
        asks = asks.withColumn(
            "ask_id", digest(*(name for name in ASK_SCHEMA if name != "ask_id"))
        )
        return self._knowing_only(shared_tokens), materialize(asks)

    def students_by_shape(self, prepared: DataFrame) -> "Matcher":
        """Return the `by_shape` matcher for prepared opportunities whose tokens stay unmasked."""
        if not self._has_crowds():
            return self
        return self._knowing_only(intersect_tokens(self.profiles, prepared))

    def candidates(self, asks: DataFrame) -> DataFrame:
        """Return the nearest students that meet each ask's similarity threshold, by `candidate_rank`."""
        return self._nearest.nearest(asks, "ask_id").withColumnRenamed(
            "rank", "candidate_rank"
        )

    def candidate_lists(self, asks: DataFrame) -> DataFrame:
        """Return the `candidates` as one row per ask, with `ids` and `similarities` in rank order."""
        return self._nearest.nearest_lists(asks, "ask_id")

    def ranked(self, asks: DataFrame) -> DataFrame:
        """Return the top candidates that meet each ask's minimums, by `match_rank`."""
        return self.rules.shortlisted(self.rules.scored(self.candidates(asks)))

    def eligible(self, asks: DataFrame, profiles: DataFrame) -> DataFrame:
        """Score all eligible students per ask, from `self.profiles` or a subset chosen by `twins`."""
        return eligible(asks, profiles, self.rules, self.census)

    def shortlists(
        self, requirements: DataFrame, detail_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per requirement, with its `status` and its `shortlist` as an array.

        The status `ok` becomes `matched` or `no_match`. Each entry holds the rank, the scores and
        the student columns listed in `detail_cols`.
        """
        prepared = self.prepare(requirements)
        entry_cols = [*SHORTLIST_ENTRY_SCHEMA, "shared", "union_size"]
        ranked = self.ranked(distinct_asks(prepared)).select("ask_id", *entry_cols)
        if detail_cols:
            student_details = self.students.select("student_id", *detail_cols)
            ranked = balanced_join(student_details, ranked, ["student_id"])
        ask_shortlists = ranked.groupBy("ask_id").agg(
            collect_by_rank("match_rank", struct(*entry_cols, *detail_cols)).alias(
                "shortlist"
            )
        )
        status_expr = (
            "if(status != 'ok', status, if(shortlist IS NULL, 'no_match', 'matched'))"
        )
        return join_ask_results(prepared, ask_shortlists).withColumns(
            {"status": expr(status_expr), "shortlist": coalesce_array("shortlist")}
        )

    def eligible_pairs(self, opportunities: DataFrame) -> DataFrame:
        """Return every eligible (opportunity, student) pair, without any limit."""
        prepared = self.prepare(opportunities)
        result_cols = ["student_id", "matching_count", "total_tokens", *SCORES]
        pairs = self.eligible(distinct_asks(prepared), self.profiles)
        pairs = pairs.withColumnRenamed("shared", "matching_count")
        expanded = expand_to_requirements(
            pairs.select("ask_id", *result_cols), prepared, "opportunity_id"
        )
        return expanded.select("opportunity_id", *result_cols)

    def _has_crowds(self) -> bool:
        return self.hashing is None and self.census.most_holders() >= CROWD_HOLDERS

    def _knowing_only(self, shared_tokens: DataFrame) -> "Matcher":
        profiles = materialize(
            mask_unshared_tokens(self.profiles, "student_id", shared_tokens, "student")
        )
        return Matcher(self.students, self.rules, SignatureIndex(profiles))


def eligible(
    asks: DataFrame,
    profiles: DataFrame,
    rules: MatchRules,
    census: Census | None = None,
    where: str = "true",
    placed: bool = False,
) -> DataFrame:
    """Score the pairs of asks and materialized `matchable_profiles` that satisfy all rules.

    `where` is an additional predicate on their columns, evaluated before tokens are compared.
    `placed` is passed through to `similar_pairs`.
    """
    probes = asks.withColumn("min_shared", rules.fewest_shared())
    predicate = meets_minimums() & expr(where)
    pairs = similar_pairs(
        probes, profiles, where=predicate, census=census, placed=placed
    )
    return rules.scored(pairs)


def entries(shortlists: DataFrame, *ids: str) -> DataFrame:
    """Explode each shortlist into one row per student, with rank and scores."""
    return shortlists.select(*ids, inline("shortlist")).select(
        *ids, *SHORTLIST_ENTRY_SCHEMA
    )


@dataclass(frozen=True)
class Requirement:
    """A single requirement. It must specify at least one skill, course, major or training level."""

    skills: Sequence[str] = ()
    courses: Sequence[str] = ()
    major: str | None = None
    min_gpa: float | None = None
    min_similarity: float | None = None
    training: int | None = None
    studying_hours: int | None = None

    def __post_init__(self):
        texts = [*self.skills, *self.courses, self.major]
        if self.training is None and not any(
            (text or "").strip(WHITESPACE) for text in texts
        ):
            raise ValueError(
                ERROR_MESSAGES[
                    "no_input" if self.studying_hours is None else "no_tokens"
                ]
            )

    def as_row(self, spark: SparkSession) -> DataFrame:
        values = asdict(self) | {
            "skills": list(self.skills),
            "courses": list(self.courses),
        }
        fields = [
            lit(values[name]).cast(dtype).alias(name)
            for name, dtype in REQUIREMENT_SCHEMA.items()
        ]
        return spark.range(1, numPartitions=1).select(*fields)


def match_one(
    students: DataFrame, requirement: Requirement, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the full profiles and scores of the top students for one requirement.

    Uses a single scan and no join: each task keeps its local top-k, and only those are merged.
    If the rules set `hash_tables`, candidates must share an LSH bucket with the requirement.
    """
    requirement_df = requirement.as_row(students.sparkSession)
    ask = prepare(requirement_df.withColumn("spelled", token_set()), rules)
    minhash = build_minhash(rules)
    ask = (ask if minhash is None else minhash.signed(ask)).first()
    ask_literals = {
        "ask_id": lit(ask.ask_id),
        "total_tokens": lit(ask.total_tokens),
        "min_gpa": lit(ask.min_gpa).cast("double"),
        "min_hours": lit(ask.min_hours).cast("int"),
    }
    profiles = with_column_once(
        students.withColumn("gpa_d", grade("gpa")), "spelled", token_set()
    )
    shared_count = size(array_intersect("spelled", lit(ask.spelled)))
    similar = (
        with_column_once(profiles, "shared", shared_count)
        .withColumn("union_size", expr(f"size(spelled) + {len(ask.spelled)} - shared"))
        .withColumn("similarity", expr("shared / union_size"))
        .filter((col("shared") > 0) & (col("similarity") >= ask.min_similarity))
    )
    if minhash is not None:
        encoded = with_column_once(similar, "tokens", token_code_set("spelled"))
        with_signatures = with_column_once(encoded, "held", minhash.signature())
        with_signatures = with_signatures.withColumn("asked", lit(ask.signature))
        similar = with_signatures.filter(minhash.share_a_bucket("asked", "held"))
    candidates = similar.orderBy(desc("similarity"), "student_id").limit(
        rules.candidate_limit
    )
    shortlist = rules.shortlisted(rules.scored(candidates.withColumns(ask_literals)))
    return shortlist.select("match_rank", *loaded_columns(), *SCORES)


def match_without_cap(matcher: Matcher, opportunities: DataFrame) -> DataFrame:
    """Shortlist from all eligible students; `lost_to_cap` flags those beyond the candidate limit."""
    matcher, prepared = matcher.by_shape(opportunities)
    asks, opportunity_asks = assign_ask_ids(prepared, "opportunity_id")
    shortlisted = materialize(
        _uncapped_shortlists(matcher, asks).select("ask_id", *SHORTLIST_ENTRY_SCHEMA)
    )
    # Students below a shortlist's minimum similarity can't displace its members from the candidates.
    thresholds = shortlisted.groupBy("ask_id").agg(
        F.min("similarity").alias("min_similarity")
    )
    candidates = matcher.candidates(
        asks.select("ask_id", "tokens").join(thresholds, "ask_id")
    )
    # Collect one array per ask, so its hundreds of candidates don't each need a join key.
    candidate_lists = candidates.groupBy("ask_id").agg(
        collect_list("student_id").alias("candidates")
    )
    lost_expr = (
        "NOT coalesce(array_contains(candidates, student_id), false) AS lost_to_cap"
    )
    flagged = shortlisted.join(candidate_lists, "ask_id", "left").selectExpr(
        "ask_id", *SHORTLIST_ENTRY_SCHEMA, lost_expr
    )
    results = join_ask_results(opportunity_asks, flagged, "inner")
    return results.select("opportunity_id", *SHORTLIST_ENTRY_SCHEMA, "lost_to_cap")


def _uncapped_shortlists(matcher: Matcher, asks: DataFrame) -> DataFrame:
    """Build each ask's uncapped shortlist from top-k searches filtered by its minimums.

    A student with higher similarity and at least as many shared tokens scores higher, so every
    shortlisted student is in the top-k by similarity at their own shared-token count. The first
    search sets a score threshold, and further searches probe each higher count that could beat it.
    """
    rules = matcher.rules
    shortlist_size = matcher.rules.shortlist_size
    census = matcher.census.under_any_condition()
    search = NearestSets(
        matcher.twins.first(shortlist_size),
        census,
        "student_id",
        shortlist_size,
        where=MEETS_MINIMUMS,
    )

    def score_nearest(probes: DataFrame, id_col: str) -> DataFrame:
        scored = rules.scored(search.nearest(probes, id_col))
        return scored.select(
            "ask_id", "student_id", "shared", "union_size", "total_tokens", *SCORES
        )

    initial_probes = asks.withColumn("min_shared", rules.fewest_shared())
    initial_matches = materialize(score_nearest(initial_probes, "ask_id"))
    ask_stats = initial_matches.groupBy("ask_id").agg(
        count("*").alias("listed"),
        F.min("shared").alias("fewest"),
        F.min("final_score").alias("to_beat"),
    )
    extra_probes, metrics = materialize_with_metrics(
        asks.join(ask_stats.filter(col("listed") == shortlist_size), "ask_id")
        .filter("fewest < size(tokens)")
        .withColumn("min_shared", expr("explode(sequence(fewest + 1, size(tokens)))"))
        .withColumn(
            "min_similarity", greatest("min_similarity", _required_similarity(rules))
        )
        .filter("min_similarity <= min_shared / size(tokens)")
        .select(
            *ASK_SCHEMA, "min_shared", monotonically_increasing_id().alias("probe_id")
        ),
        probes=count("*"),
    )
    if not metrics["probes"]:
        return rules.shortlisted(initial_matches)
    # Each ask has only a few rows per probe, so one shuffle covers both deduplication and ranking.
    all_matches = initial_matches.union(
        score_nearest(extra_probes, "probe_id")
    ).repartition("ask_id")
    return rules.shortlisted(all_matches.distinct())


def _required_similarity(rules: MatchRules) -> Column:
    """Return the similarity needed to score `to_beat` with `min_shared` tokens; null if its weight is 0."""
    weight = rules.similarity_weight_pct / 100
    score_gap = col("to_beat") - (1 - weight) * col("min_shared") / col("total_tokens")
    return try_divide(score_gap, lit(weight)) - 1e-9


def opportunities_for_students(matcher: Matcher, opportunities: DataFrame) -> DataFrame:
    """Return each student's top opportunities and the total number they are eligible for.

    Pairs are ranked and counted in the tasks that produce them, and are never materialized.
    """
    shortlist_size = matcher.rules.shortlist_size
    matcher, prepared = matcher.by_shape(opportunities)
    # Duplicate opportunities tie on score, so only the lowest ids per ask can be recommended.
    first_ids = (
        top_k(
            prepared.select("ask_id", "opportunity_id"),
            ["ask_id"],
            ["opportunity_id"],
            shortlist_size,
        )
        .groupBy("ask_id")
        .agg(collect_by_rank("rank", "opportunity_id").alias("first_ids"))
    )
    asks_with_ids = distinct_asks(prepared).join(first_ids, "ask_id")
    pairs = matcher.eligible(asks_with_ids, matcher.twins.leaders)
    sort_order = matcher.rules.best_first("opportunity_id")
    # Likewise, an ask makes the top-k only if its first opportunity does, so rank before exploding.
    ask_pairs = pairs.withColumn("opportunity_id", get("first_ids", 0))
    top_asks = top_k(ask_pairs, ["student_id"], sort_order, shortlist_size)
    opportunity_pairs = top_asks.withColumn("opportunity_id", explode("first_ids"))
    top_opportunities = top_k(
        opportunity_pairs, ["student_id"], sort_order, shortlist_size, "match_rank"
    )
    eligible_counts = pairs.groupBy("student_id").agg(
        F.sum("copies").alias("eligible_count")
    )
    recommendations = top_opportunities.join(eligible_counts, "student_id").select(
        "student_id", "opportunity_id", "match_rank", *SCORES, "eligible_count"
    )
    return matcher.twins.to_students(recommendations)
