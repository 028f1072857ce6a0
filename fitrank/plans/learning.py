"""Models that impute missing profile fields and cluster the student pool.

Weights are summed as integers, so results are independent of row order.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    isnotnull,
    lit,
    size,
    sort_array,
    when,
)

from fitrank.functions.text import coalesce_array
from fitrank.functions.tokens import sorted_distinct, digest, list_tokens, normalized
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.top_k import collect_by_rank, top_k
from fitrank.plans.pool import major_key
from fitrank.plans.profiles import with_feature_slots, with_tokens
from fitrank.workspace import materialize, materialize_with_metrics

# Students whose id is a multiple of this are held out for model evaluation.
HOLDOUT_MODULUS = 5

# Fixed-point scale: the integer weight that represents a share of 1.0.
FULL_WEIGHT = 1_000_000

# Minimum weight of a strong vote. A token has at most 20, however many majors it occurs with.
STRONG_WEIGHT = FULL_WEIGHT // 20

# Pseudocount added to each peer group's size to down-weight very small groups.
PEER_SMOOTHING = 10

SETS_PER_PARTITION = 250_000

# K-means converges when no centroid moves further than this; a one-token difference is distance 1.
CONVERGENCE_TOLERANCE = 0.01


def _is_holdout() -> Column:
    return col("student_id") % HOLDOUT_MODULUS == 0


def predict_majors(students: DataFrame) -> DataFrame:
    """Predict every student's major from their skills and courses.

    Each token votes for the majors it occurs with, weighted by their relative frequency, so a
    specialist course is a strong signal and a skill common to all majors is a weak one.
    """
    features = sorted_distinct(
        concat(list_tokens("skill", "skills"), list_tokens("course", "courses"))
    )
    labelled = materialize(
        students.withColumns({"known_major": normalized("major"), "features": features})
        .withColumn("held_out", isnotnull("known_major") & _is_holdout())
        .select("student_id", "known_major", "features", "held_out")
    )
    training = labelled.filter("known_major IS NOT NULL AND NOT held_out").selectExpr(
        "known_major AS label", "features"
    )
    majority_class = (
        training.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    votes = _compute_label_votes(
        training.select(explode("features").alias("token"), "label")
    )
    predictions = _predict_labels(
        labelled.select("student_id", "features"), materialize(votes)
    )
    fallback = lit(majority_class and majority_class.label).cast("string")
    return labelled.join(predictions, "student_id", "left").select(
        "student_id",
        "known_major",
        "held_out",
        coalesce("winner", fallback).alias("predicted_major"),
    )


def _compute_label_votes(token_labels: DataFrame) -> DataFrame:
    """Weight each (`token`, `label`) pair by the label's smoothed share of the token's rows."""
    counts = materialize(token_labels.groupBy("token", "label").count())
    totals = counts.groupBy("token").agg(F.sum("count").alias("total"))
    return counts.join(totals, "token").selectExpr(
        "token", "label", f"({FULL_WEIGHT} * count) div (total + 1) AS weight"
    )


def _predict_labels(student_features: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each student's highest-scoring label as `winner`, breaking ties by label order.

    A common skill occurs a few times in nearly every major. These weak votes are summed only for
    the students and labels where they can change the prediction.
    """
    candidate_labels = materialize(_contenders(student_features, votes))
    is_decided = array_size("contenders").eqNullSafe(1)
    undecided = balanced_join(
        student_features, candidate_labels.filter(~is_decided), ["student_id"]
    )
    tokens = undecided.selectExpr(
        "student_id", "contenders", "explode(features) AS token"
    )
    rescored = (
        balanced_join(tokens, votes, ["token"], costly_left=True)
        .filter("contenders IS NULL OR array_contains(contenders, label)")
        .groupBy("student_id", "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy("student_id")
        .agg(expr("min(struct(-score, label)).label AS winner"))
    )
    return (
        candidate_labels.filter(is_decided)
        .selectExpr("student_id", "contenders[0] AS winner")
        .union(rescored)
    )


def _contenders(student_features: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each student's candidate labels after the strong votes, or null if any label can win.

    Each token's weak votes are collapsed into one null-label row with their maximum weight. These
    rows sum to `slack`, an upper bound on what any label can gain from weak votes.
    """
    strong_label = when(col("weight") >= STRONG_WEIGHT, col("label")).alias("label")
    collapsed_votes = votes.groupBy("token", strong_label).agg(
        F.max("weight").alias("weight")
    )
    tokens = student_features.selectExpr("student_id", "explode(features) AS token")
    candidates_expr = "filter(scores, entry -> entry.score + slack >= best).label"
    return (
        balanced_join(tokens, collapsed_votes, ["token"])
        .groupBy("student_id", "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy("student_id")
        .agg(
            expr(
                "collect_list(if(label IS NULL, NULL, struct(label, score))) AS scores"
            ),
            expr("max(if(label IS NULL, 0, score)) AS best"),
            expr("max(if(label IS NULL, score, 0)) AS slack"),
        )
        .selectExpr(
            "student_id", f"if(best > slack, {candidates_expr}, NULL) AS contenders"
        )
    )


def suggest_skills(
    students: DataFrame, max_suggestions: int = 5, hide: bool = False
) -> DataFrame:
    """Suggest the most common skills among a student's peers that their own profile lacks.

    Peer groups are the student's courses, their major and the whole pool. A skill is scored by its
    highest share in any of these groups. With `hide`, one skill of each held-out student with at
    least three skills is masked from the model and returned as `hidden_skill`.
    """
    tokenized = with_tokens(students).filter("size(tokens) > 0")
    skills_and_groups = tokenized.select(
        "student_id",
        expr("filter(tokens, token -> startswith(token, 'skill:')) AS skills"),
        _peer_groups().alias("groups"),
    )
    hidden_skill = when(
        lit(hide) & _is_holdout() & (size("skills") >= 3), array_max("skills")
    )
    profiles = materialize(
        skills_and_groups.withColumn("hidden_skill", hidden_skill).withColumn(
            "skills", array_except("skills", array("hidden_skill"))
        )
    )
    memberships = profiles.selectExpr(
        "student_id", "skills", "explode(groups) AS group"
    )
    top_skills = F.slice("ranking", 1, size("skills") + max_suggestions)
    missing_skills = F.filter(
        top_skills, lambda entry: ~array_contains("skills", entry["skill"])
    )
    ranked = balanced_join(
        memberships, _rank_skills_by_group(memberships, max_suggestions), ["group"]
    )
    # The collect_list aggregation sorts its input rows, so drop the large ranking arrays first.
    group_candidates = ranked.select(
        "student_id", F.slice(missing_skills, 1, max_suggestions).alias("offer")
    )
    all_candidates = flatten(collect_list("offer"))
    top_candidates = F.slice(
        array_distinct(sort_array(all_candidates)["skill"]), 1, max_suggestions
    )
    suggestions = group_candidates.groupBy("student_id").agg(
        top_candidates.alias("suggestions")
    )
    return profiles.join(suggestions, "student_id", "left").select(
        "student_id", "hidden_skill", coalesce_array("suggestions").alias("suggestions")
    )


def _rank_skills_by_group(memberships: DataFrame, max_suggestions: int) -> DataFrame:
    """Return each group's `ranking` of skills, with their negated shares.

    Each ranking is truncated to the largest skill count of any member plus `max_suggestions`,
    since lower-ranked skills can never be suggested.
    """
    depth = F.max(size("skills") + max_suggestions).alias("depth")
    groups, metrics = materialize_with_metrics(
        memberships.groupBy("group").agg(count("*").alias("members"), depth),
        depth=F.max("depth"),
    )
    grouped_skills = memberships.selectExpr(
        "group", "explode(skills) AS skill"
    ).groupBy("group", "skill")
    top_skills = top_k(
        grouped_skills.count(),
        ["group"],
        [desc("count"), "skill"],
        metrics["depth"] or 1,
    )
    entry = expr(f"struct(-count / (members + {PEER_SMOOTHING}) AS rarity, skill)")
    truncated = top_skills.join(groups, "group").filter("rank <= depth")
    return truncated.groupBy("group").agg(
        collect_by_rank("rank", entry).alias("ranking")
    )


def _peer_groups() -> Column:
    """Return a student's peer group keys: the whole pool, their major and each of their courses."""
    courses = F.filter("tokens", lambda token: token.startswith("course:"))
    return concat(array(lit(""), concat(lit("major:"), major_key())), courses)


def cluster_students(
    students: DataFrame, num_clusters: int = 20, seed: int = 42, max_iter: int = 100
) -> DataFrame:
    """Cluster the students with k-means over their hashed features.

    Identical feature sets are deduplicated into one weighted point, and unused hash slots are
    dropped from the vectors.
    """
    hashed = with_feature_slots(
        with_tokens(students).filter("size(tokens) > 0"), "tokens"
    )
    slots = col("slots").cast("array<string>").alias("tokens")
    student_sets = materialize(
        hashed.select("student_id", slots, digest("slots").alias("set_id"))
    )
    distinct_sets, metrics = materialize_with_metrics(
        student_sets.groupBy("set_id", "tokens").count(), sets=count("*")
    )
    if metrics["sets"] == 0:
        return student_sets.selectExpr(
            "student_id", "0 AS cluster_id", "0L AS cluster_size"
        )
    # Initial centroids are sampled by position, so partitioning and order must depend only on the data.
    num_partitions = max(8, metrics["sets"] // SETS_PER_PARTITION)
    partitioned = distinct_sets.repartition(
        num_partitions, "set_id"
    ).sortWithinPartitions("set_id")
    # Collects at most `NUM_FEATURES` values to the driver.
    used_slots = sorted(
        row[0] for row in distinct_sets.select(explode("tokens")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        used_slots, "tokens", "features", binary=True
    )
    points = materialize(vectorizer.transform(partitioned).drop("tokens"))
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iter,
        tol=CONVERGENCE_TOLERANCE,
        weightCol="count",
    )
    kmeans.setPredictionCol("cluster_id")
    assignments = materialize(kmeans.fit(points).transform(points).drop("features"))
    # One row per cluster, so it is small enough to broadcast.
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.sum("count").alias("cluster_size")
    )
    set_clusters = assignments.join(broadcast(cluster_sizes), "cluster_id").drop(
        "count"
    )
    joined = balanced_join(student_sets.drop("tokens"), set_clusters, ["set_id"])
    return joined.select("student_id", "cluster_id", "cluster_size")
