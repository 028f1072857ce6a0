"""Summary statistics for the student pool, and how its supply compares with demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    instr,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    overlay,
    percentile_approx,
    regexp_replace,
    sequence,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fitrank.functions.text import coalesce_array
from fitrank.functions.tokens import (
    sorted_distinct,
    folded,
    list_tokens,
    text_digest,
    token,
    token_kind,
    token_set,
)
from fitrank.functions.values import grade
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.columns import repartition_across_cores, with_column_once
from fitrank.operators.itemsets import frequent_itemsets
from fitrank.operators.ordered import (
    count_before,
    add_row_numbers,
    with_running_aggregates,
)
from fitrank.operators.top_k import collect_by_rank, top_k
from fitrank.plans.profiles import with_feature_slots
from fitrank.workspace import materialize, materialize_with_metrics

PERCENTILES = (10, 25, 50, 75, 90)

# Values shorter than this, such as "C" and "C#", can differ by one character without being typos.
MIN_CORRECTION_LENGTH = 5


def major_key() -> Column:
    """Return the normalized major, or an empty string for students without one."""
    return folded("major").alias("major_key")


def skill_set() -> Column:
    return sorted_distinct(list_tokens("skill", "skills"))


def vocabulary(students: DataFrame) -> DataFrame:
    """Return each token's student count, raw spelling stats, hash slot and token count in that slot."""
    raw_values = expr("""array_distinct(concat(
            transform(coalesce(skills, array()), text -> struct('skill' AS kind, text)),
            transform(coalesce(courses, array()), text -> struct('course' AS kind, text)),
            array(struct('major' AS kind, major AS text),
                  struct('training' AS kind, string(training) AS text))))""")
    # Spellings are counted before they are normalized, so each is normalized only once.
    spellings = (
        students.select(inline(raw_values))
        .groupBy("kind", "text")
        .count()
        .groupBy(token(col("kind"), "text").alias("token"))
        .agg(
            count("*").alias("spelling_count"),
            expr("min(struct(-count, text)).text AS top_spelling"),
        )
    )
    tokens = (
        _holder_counts(students)
        .join(spellings, "token")
        .withColumn("alone", array("token"))
    )
    hashed = with_feature_slots(tokens, "alone")
    return hashed.withColumn("slot", get("slots", 0)).select(
        "token",
        token_kind("token").alias("kind"),
        "student_count",
        "spelling_count",
        "top_spelling",
        "slot",
        count("*").over(Window.partitionBy("slot")).alias("slot_tokens"),
    )


def find_misspellings(students: DataFrame, min_frequency_ratio: int = 10) -> DataFrame:
    """Find tokens that are one typo away from a much more frequent token, and return both.

    Uses symmetric delete matching: tokens match if deleting at most one character from each makes
    them equal, so deletion variants are the join key. Digits must match, as they distinguish courses.
    """
    is_frequent = col("student_count") >= min_frequency_ratio
    counts, metrics = materialize_with_metrics(
        _holder_counts(students).withColumn("token_id", text_digest("token")),
        longest=F.max(when(is_frequent, F.length("token"))),
    )
    frequent_tokens = counts.filter(is_frequent).withColumn(
        "fewer", -col("student_count")
    )
    ranked_tokens, _ = add_row_numbers(frequent_tokens, ["fewer", "token"], "place")
    best_rank = F.min("place").alias("place")
    candidates = repartition_across_cores(counts).filter(
        F.length("token") <= (metrics["longest"] or 0) + 1
    )
    matches = balanced_join(
        _deletion_variants(candidates, "token_id"),
        _deletion_variants(ranked_tokens, "place").groupBy("form").agg(best_rank),
        ["form"],
    )
    corrections = ranked_tokens.selectExpr(
        "place", "token AS meant_token", "student_count AS meant_count"
    )
    return (
        counts.join(matches.groupBy("token_id").agg(best_rank), "token_id")
        .join(corrections, "place")
        .filter(
            f"token != meant_token AND meant_count >= {min_frequency_ratio} * student_count"
        )
        .select("token", "student_count", "meant_token", "meant_count")
    )


def _deletion_variants(tokens: DataFrame, key_col: str) -> DataFrame:
    """Return a hashed `form` for each token and for each single-character deletion of its value."""
    start = instr("token", ":") + 1
    length = F.length("token")
    variants = transform(
        sequence(start, length + 1),
        lambda pos: xxhash64(overlay("token", lit(""), pos, 1), "digits"),
    )
    return (
        tokens.filter(length - start + 1 >= MIN_CORRECTION_LENGTH)
        .withColumn("digits", regexp_replace("token", r"\D", ""))
        .select(key_col, explode(variants).alias("form"))
    )


def _holder_counts(students: DataFrame) -> DataFrame:
    return _holders(students).groupBy("token").agg(count("*").alias("student_count"))


def _holders(df: DataFrame) -> DataFrame:
    return df.select(explode(token_set()).alias("token"))


def supply_and_demand(students: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Count students and opportunities per token, and rank the tokens of each kind scarcest first."""
    occurrences = (
        _holders(students)
        .withColumn("asked", lit(False))
        .union(_holders(opportunities).withColumn("asked", lit(True)))
    )
    counts = materialize(
        occurrences.groupBy("token")
        .agg(expr("count_if(NOT asked) AS supply"), expr("count_if(asked) AS demand"))
        .select(
            "token",
            token_kind("token").alias("kind"),
            "supply",
            "demand",
            try_divide("supply", "demand").alias("students_per_opportunity"),
        )
    )
    ranked = with_running_aggregates(
        counts.filter("demand > 0").withColumn("less_demand", -col("demand")),
        ["kind"],
        ["students_per_opportunity", "less_demand", "token"],
        {"scarcer": count_before()},
    ).selectExpr(*counts.columns, "scarcer + 1 AS scarcity_rank")
    return ranked.unionByName(counts.filter("demand = 0"), allowMissingColumns=True)


def major_summary(students: DataFrame, num_top_skills: int = 5) -> DataFrame:
    """Summarize each major: size, missing values that block matching, mean GPA and hours, top skills."""
    pool = with_column_once(students, "held", skill_set()).select(
        major_key(), grade("gpa").alias("gpa_d"), "studying_hours", "held"
    )
    major_stats = pool.groupBy("major_key").agg(
        count("*").alias("student_count"),
        count_if(isnull("gpa_d")).alias("without_gpa"),
        count_if(isnull("studying_hours")).alias("without_hours"),
        count_if(size("held") == 0).alias("without_skills"),
        avg("gpa_d").alias("mean_gpa"),
        avg("studying_hours").alias("mean_hours"),
    )
    skill_counts = (
        pool.withColumn("skill", explode("held")).groupBy("major_key", "skill").count()
    )
    top_skills = (
        top_k(skill_counts, ["major_key"], [desc("count"), "skill"], num_top_skills)
        .groupBy("major_key")
        .agg(collect_by_rank("rank", "skill").alias("top_skills"))
    )
    summary = major_stats.join(top_skills, "major_key", "left")
    return summary.withColumn("top_skills", coalesce_array("top_skills"))


def gpa_and_hours_percentiles(
    students: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate GPA and hours percentiles per major, with a relative rank error of 0.01%."""
    measures = students.select(
        major_key(),
        grade("gpa").alias("gpa"),
        col("studying_hours").cast("double").alias("studying_hours"),
    )
    estimates = (
        measures.unpivot("major_key", None, "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("major_key", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", [p / 100 for p in percentiles], 10_000).alias(
                "estimates"
            ),
        )
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    exploded = estimates.select(
        "*", explode(percentile_map).alias("percentile_no", "estimate")
    )
    return exploded.select(
        "major_key", "measure", "percentile_no", "value_count", "estimate"
    )


def frequent_skill_sets(
    students: DataFrame,
    min_students: int = 10,
    support_divisor: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Find sets of 2+ skills held by at least `min_students` and 1/`support_divisor` of all students."""
    baskets, metrics = materialize_with_metrics(
        students.groupBy(skill_set().alias("items"))
        .agg(count("*").alias("copies"))
        .withColumn("basket_id", monotonically_increasing_id()),
        students=F.sum("copies"),
    )
    total = metrics["students"] or 0
    itemsets = frequent_itemsets(
        baskets, max(min_students, -(-total // support_divisor)), max_size
    )
    return itemsets.filter("size(itemset) > 1").selectExpr(
        "itemset AS skill_set",
        "size(itemset) AS set_size",
        "support AS student_count",
        f"try_divide(support, {total}) AS share",
    )
