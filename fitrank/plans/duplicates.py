"""Detect exact and near duplicates among students, opportunities and requests.

Identical token sets are always deduplicated before comparison, so a large group of duplicates is a
single row in the similarity search.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    isnotnull,
    size,
    struct,
    when,
)

from fitrank.functions.text import email_key
from fitrank.functions.tokens import digest, normalized
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.census import Census
from fitrank.operators.components import connected_components
from fitrank.operators.nearest import NearestSets
from fitrank.operators.set_join import similar_pairs
from fitrank.operators.similarity_graph import similarity_graph
from fitrank.operators.top_k import collect_by_rank
from fitrank.plans.asks import prepare
from fitrank.plans.profiles import matchable_profiles, with_token_codes
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import REQUIREMENT_SCHEMA
from fitrank.workspace import materialize


def similar_students(
    students: DataFrame, min_similarity: float = 0.7, per_student: int = 10
) -> DataFrame:
    """Return each student's nearest neighbors by token similarity."""
    profiles = materialize(
        matchable_profiles(students).select(
            "student_id", "tokens", digest("tokens").alias("set_id")
        )
    )
    peers = profiles.selectExpr("student_id AS peer_id", "tokens")
    # Fetch one extra neighbor to allow for the self-match.
    index = NearestSets(
        peers, Census(peers), "peer_id", per_student + 1, min_similarity=min_similarity
    )
    token_sets = profiles.select("set_id", "tokens").distinct()
    entry = struct("peer_id", col("shared").alias("matching_count"), "similarity")
    peer_lists = (
        index.nearest(token_sets, "set_id")
        .groupBy("set_id")
        .agg(collect_by_rank("rank", entry).alias("peers"))
    )
    top_peers_sql = (
        f"slice(filter(peers, peer -> peer.peer_id != student_id), 1, {per_student})"
    )
    return (
        balanced_join(profiles.drop("tokens"), peer_lists, ["set_id"])
        .selectExpr("student_id", f"posexplode({top_peers_sql}) AS (place, peer)")
        .selectExpr(
            "student_id",
            "peer.peer_id",
            "place + 1 AS peer_rank",
            "peer.matching_count",
            "peer.similarity",
        )
    )


def near_duplicates(students: DataFrame, min_similarity: float = 0.9) -> DataFrame:
    """Return the unique pairs of students with near-identical token sets.

    At such a high threshold, each set is looked up by only one or two of its tokens. This is cheaper
    than LSH with ten hash tables and has no false negatives.
    """
    profiles = materialize(
        matchable_profiles(students, "email").select(
            "student_id",
            "tokens",
            digest("tokens").alias("set_id"),
            email_key("email").alias("email"),
        )
    )
    token_sets = materialize(profiles.groupBy("set_id", "tokens").count())
    set_pairs = similar_pairs(
        token_sets.withColumnRenamed("set_id", "one_set"),
        token_sets.selectExpr("set_id AS other_set", "tokens"),
        min_similarity,
        where=expr("one_set < other_set OR (one_set = other_set AND count > 1)"),
    )

    def select_with_prefix(prefix: str) -> DataFrame:
        return profiles.selectExpr(
            f"set_id AS {prefix}_set",
            f"student_id AS {prefix}_id",
            f"email AS {prefix}_email",
        )

    set_pairs = set_pairs.select("one_set", "other_set", "similarity")
    student_set_pairs = balanced_join(select_with_prefix("one"), set_pairs, ["one_set"])
    return (
        balanced_join(select_with_prefix("other"), student_set_pairs, ["other_set"])
        .filter("one_set != other_set OR one_id < other_id")
        .selectExpr(
            "least(one_id, other_id) AS first_id",
            "greatest(one_id, other_id) AS second_id",
            "similarity",
            "coalesce(one_email = other_email, false) AS same_email",
        )
    )


def group_duplicate_profiles(
    students: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Group profiles transitively linked by the same email, or the same name and similar tokens.

    `keep_id` identifies the group's most recently updated profile.
    """
    profiles = materialize(
        with_token_codes(students).select(
            "student_id",
            "updated_at",
            "tokens",
            email_key("email").alias("email"),
            when(size("tokens") > 0, normalized("full_name")).alias("name"),
        )
    )
    edges = _exact_match_edges(profiles).union(
        _fuzzy_match_edges(profiles, min_similarity)
    )
    components = connected_components(edges, "one_id", "other_id").toDF(
        "student_id", "lowest_id"
    )
    members = materialize(
        profiles.join(components, "student_id", "left").selectExpr(
            "student_id", "updated_at", "coalesce(lowest_id, student_id) AS group_id"
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        F.max(struct("updated_at", "student_id"))
        .getField("student_id")
        .alias("keep_id"),
    )
    duplicate_groups = groups.filter("group_size > 1")
    return balanced_join(members, duplicate_groups, ["group_id"], "left").selectExpr(
        "student_id",
        "group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, student_id) AS keep_id",
    )


def _exact_match_edges(profiles: DataFrame) -> DataFrame:
    """Link profiles sharing an email, or a name and token set, to the lowest id with that key."""
    match_keys = array(
        when(isnotnull("email"), digest("email")),
        when(isnotnull("name"), digest("name", "tokens")),
    )
    profile_keys = profiles.select(
        col("student_id").alias("one_id"),
        explode(array_compact(match_keys)).alias("identity"),
    )
    min_ids = profile_keys.groupBy("identity").agg(
        F.min("one_id").alias("other_id"), count("*").alias("n")
    )
    joined = balanced_join(profile_keys, min_ids.filter("n > 1"), ["identity"])
    return joined.select("one_id", "other_id")


def _fuzzy_match_edges(profiles: DataFrame, min_similarity: float) -> DataFrame:
    named_profiles = profiles.filter("name IS NOT NULL")
    duplicate_names = (
        named_profiles.groupBy("name").count().filter("count > 1").select("name")
    )
    candidates = balanced_join(named_profiles, duplicate_names, ["name"])
    distinct_profiles = candidates.groupBy("name", "tokens").agg(
        F.min("student_id").alias("id"), count("*").alias("copies")
    )
    return similarity_graph(
        materialize(distinct_profiles), min_similarity, on=["name"]
    ).edges


def opportunity_families(
    opportunities: DataFrame, min_similarity: float = 0.8
) -> DataFrame:
    """Group reposts and successive edits into connected components of the similarity graph."""
    postings = materialize(
        with_token_codes(opportunities).select("opportunity_id", "posted_at", "tokens")
    )
    token_sets = materialize(
        postings.filter("size(tokens) > 0")
        .groupBy("tokens")
        .agg(
            F.min("opportunity_id").alias("id"),
            count("*").alias("copies"),
            F.min("posted_at").alias("first_posted_at"),
        )
    )
    graph = similarity_graph(token_sets, min_similarity)
    components = connected_components(graph.edges, "one_id", "other_id").toDF(
        "id", "lowest_id"
    )
    members = materialize(
        token_sets.join(components, "id", "left")
        .join(graph.degrees, "id", "left")
        .selectExpr(
            "tokens",
            "copies",
            "first_posted_at",
            "coalesce(lowest_id, id) AS family_id",
            "coalesce(linked, 0) + copies - 1 AS link_count",
        )
    )
    families = members.groupBy("family_id").agg(
        F.sum("copies").alias("family_size"),
        F.min("first_posted_at").alias("first_posted_at"),
    )
    family_lookup = balanced_join(
        members.select("tokens", "family_id", "link_count"), families, ["family_id"]
    )
    return balanced_join(postings, family_lookup, ["tokens"], "left").selectExpr(
        "opportunity_id",
        "coalesce(family_id, opportunity_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
        "coalesce(first_posted_at, posted_at) AS first_posted_at",
        "coalesce(link_count, 0) AS link_count",
    )


def repeated_requirements(
    opportunities: DataFrame, requests: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return the first occurrence and occurrence count for each requirement that has tokens.

    `requests` holds the non-opportunity channels, keyed by `channel` and `source_id`.
    """
    postings = opportunities.selectExpr(
        "'opportunity' AS channel",
        "opportunity_id AS source_id",
        "posted_at AS received_at",
        *REQUIREMENT_SCHEMA,
    )
    prepared = prepare(postings.unionByName(requests.drop("status")), rules).filter(
        "total_tokens > 0"
    )
    requirements = materialize(
        prepared.select("channel", "source_id", "received_at", "ask_id")
    )
    groups = requirements.groupBy("ask_id").agg(
        F.min(struct("received_at", "channel", "source_id")).alias("first"),
        count("*").alias("group_size"),
    )
    first_occurrences = groups.selectExpr(
        "ask_id",
        "first.channel AS first_channel",
        "first.source_id AS first_id",
        "group_size",
    )
    joined = balanced_join(requirements, first_occurrences, ["ask_id"])
    return joined.drop("ask_id", "received_at")
