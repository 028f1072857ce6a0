"""Format shortlists for clients, the dashboard and advisers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)

from fitrank.functions.text import null_if_empty, coalesce_array, coalesce_text
from fitrank.functions.tokens import token_set
from fitrank.functions.values import grade
from fitrank.plans.matching import Matcher

# Student columns that a shortlist must include for the output formats below.
DETAIL_COLUMNS = (
    "full_name",
    "email",
    "major",
    "gpa",
    "skills",
    "courses",
    "training",
    "studying_hours",
)


def student_record(entry: Column) -> Column:
    """Convert a shortlist entry to a client-facing record. Only training and hours can be null."""
    return struct(
        entry.student_id.cast("string").alias("id"),
        *[
            coalesce_text(entry[name]).alias(name)
            for name in ("full_name", "email", "major")
        ],
        coalesce(grade(entry.gpa), lit(0.0)).alias("gpa_d"),
        coalesce_array(array_compact(entry.skills)).alias("skills_arr"),
        coalesce_array(array_compact(entry.courses)).alias("courses_arr"),
        *[
            entry[name].alias(name)
            for name in ("training", "studying_hours", "similarity")
        ],
    )


def build_responses(shortlists: DataFrame, *id_cols: str) -> DataFrame:
    """Build the `students` array for each accepted requirement, empty if there are no matches."""
    accepted = shortlists.filter("status IN ('matched', 'no_match')")
    return accepted.select(
        *id_cols, transform("shortlist", student_record).alias("students")
    )


def build_response_rows(shortlists: DataFrame, *id_cols: str) -> DataFrame:
    """Explode shortlists into one client-facing student record per row, with its rank."""
    exploded = shortlists.select(*id_cols, explode("shortlist").alias("entry"))
    records = exploded.withColumn("record", student_record(col("entry")))
    return records.select(*id_cols, "entry.match_rank", "record.*")


def answer_rows(
    shortlists: DataFrame, id_col: str, *passthrough_cols: str
) -> DataFrame:
    """Return one row per shortlisted student, and a rank 0 row for each request without any."""
    exploded = shortlists.select(
        id_col, *passthrough_cols, "status", inline_outer("shortlist")
    )
    return exploded.selectExpr(
        id_col,
        "coalesce(match_rank, 0) AS match_rank",
        *passthrough_cols,
        "status",
        "student_id",
        "if(status = 'matched', coalesce(full_name, ''), NULL) AS full_name",
        "if(status = 'matched', coalesce(email, ''), NULL) AS email",
        "similarity",
        "final_score",
    )


def build_cards(matcher: Matcher, opportunities: DataFrame) -> DataFrame:
    """Build the dashboard's result cards, with an empty rank 0 card where there are no matches."""
    detail_cols = [name for name in DETAIL_COLUMNS if name not in ("skills", "courses")]
    exploded = (
        matcher.shortlists(opportunities, detail_cols)
        .filter("total_tokens > 0")
        .selectExpr(
            "opportunity_id",
            "size(shortlist) AS result_count",
            "inline_outer(shortlist)",
        )
    )

    def format_or_dash(name: str) -> Column:
        return coalesce(null_if_empty(col(name).cast("string")), lit("-"))

    # Round half up to tenths of a percent in integer arithmetic: a double could fall just below a
    # midpoint such as 28.75.
    tenths = "((2000L * shared + union_size) div (2L * union_size))"
    card_fields = {
        "title": concat("match_rank", lit(". "), coalesce_text("full_name")),
        "email": coalesce_text("email"),
        "major_text": format_or_dash("major"),
        "gpa_d": coalesce(grade("gpa"), lit(0.0)),
        "training_text": format_or_dash("training"),
        "hours_text": format_or_dash("studying_hours"),
        "similarity_text": expr(f"concat({tenths} div 10, '.', {tenths} % 10, '%')"),
    }
    return exploded.select(
        "opportunity_id",
        coalesce("match_rank", lit(0)).alias("match_rank"),
        "result_count",
        *[
            when(col("result_count") > 0, value).alias(name)
            for name, value in card_fields.items()
        ],
    )


def build_explanations(matcher: Matcher, opportunities: DataFrame) -> DataFrame:
    """List each shortlisted student's shared, missing and extra tokens, and GPA/hours margins."""
    detail_cols = [
        name for name in DETAIL_COLUMNS if name not in ("full_name", "email")
    ]
    exploded = matcher.shortlists(
        opportunities.withColumn("asked", token_set()), detail_cols
    ).selectExpr("opportunity_id", "asked", "min_gpa", "min_hours", "inline(shortlist)")
    return exploded.withColumns(
        {"held": token_set(), "gpa_d": grade("gpa")}
    ).selectExpr(
        "opportunity_id",
        "student_id",
        "match_rank",
        "similarity",
        "array_intersect(asked, held) AS shared_tokens",
        "array_except(asked, held) AS missing_tokens",
        "array_except(held, asked) AS extra_tokens",
        "gpa_d - min_gpa AS gpa_margin",
        "bigint(studying_hours) - min_hours AS hours_margin",
    )
