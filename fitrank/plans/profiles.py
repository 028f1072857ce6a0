"""Projections and derived columns for stored student profiles."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, struct, unwrap_udt

from fitrank.functions.tokens import token_code_set, token_list, token_set
from fitrank.functions.values import grade
from fitrank.operators.columns import with_column_once
from fitrank.schemas import STORED_FIELDS

NUM_FEATURES = 1 << 18

# The stored fields that are tokenized, and the full set of fields that affect matching.
TOKEN_FIELDS = ("skills", "courses", "major", "training")
MATCHING_FIELDS = (*TOKEN_FIELDS, "gpa", "studying_hours")


def stored_fields() -> Column:
    return struct(*STORED_FIELDS)


def changed_fields(old_col: str, new_col: str) -> Column:
    """Return the names of fields that differ in two `stored_fields` structs; empty if either is null."""
    both_present = f"{old_col} IS NOT NULL AND {new_col} IS NOT NULL"
    diff_exprs = [
        f"if({both_present} AND NOT {old_col}.{f} <=> {new_col}.{f}, '{f}', NULL)"
        for f in STORED_FIELDS
    ]
    return expr(f"array_compact(array({', '.join(diff_exprs)}))")


def loaded_columns() -> list[Column]:
    """Return the profile columns reported in match results, with a string id and a numeric GPA."""
    return [
        col("student_id").cast("string").alias("id"),
        *map(col, ("full_name", "email", "major")),
        grade("gpa").alias("gpa_d"),
        col("skills").alias("skills_arr"),
        col("courses").alias("courses_arr"),
        *map(col, ("training", "studying_hours")),
    ]


def with_tokens(df: DataFrame) -> DataFrame:
    """Add the sorted, distinct `tokens` of each student or requirement."""
    return with_column_once(df, "tokens", token_set())


def with_token_codes(df: DataFrame) -> DataFrame:
    """Add `tokens` in the encoded form that the similarity joins expect."""
    return with_column_once(df, "tokens", token_code_set(token_list()))


def to_match_profiles(students: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the student columns needed for matching, plus `extra_cols`."""
    gpa = grade("gpa").alias("gpa_d")
    return with_token_codes(students).select(
        "student_id", "tokens", gpa, "studying_hours", *extra_cols
    )


def matchable_profiles(students: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the match profiles of students who have at least one token."""
    return to_match_profiles(students, *extra_cols).filter("size(tokens) > 0")


def distinct_token_sets(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct non-empty token set with its row count."""
    token_sets = with_token_codes(df).filter("size(tokens) > 0")
    return token_sets.groupBy("tokens").agg(count("*").alias(count_col))


def with_feature_slots(df: DataFrame, tokens_col: str) -> DataFrame:
    """Add `slots`, the ascending non-zero indices of the tokens' binary hashed feature vector."""
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol=tokens_col, outputCol="slots"
    )
    return hashing_tf.transform(df).withColumn(
        "slots", unwrap_udt("slots").getField("indices")
    )


def hashed_features(students: DataFrame) -> DataFrame:
    return with_feature_slots(with_tokens(students), "tokens").selectExpr(
        "student_id",
        "slots",
        "size(tokens) AS token_count",
        "size(slots) AS slot_count",
    )
