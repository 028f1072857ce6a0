"""Normalize and deduplicate requirements for matching.

Requirements with the same tokens and thresholds have the same results. Each such group is one
*ask*, which is searched once no matter how often it was posted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)

from fitrank.functions.tokens import token_code_set, digest, token_list
from fitrank.operators.balanced_join import balanced_join
from fitrank.operators.columns import with_column_once
from fitrank.plans.requests import requirement_status
from fitrank.plans.scoring import MatchRules
from fitrank.schemas import REQUIREMENT_SCHEMA
from fitrank.workspace import materialize

ASK_SCHEMA = {
    "ask_id": "string",
    "tokens": "array<bigint>",
    "total_tokens": "int",
    "min_similarity": "double",
    "min_gpa": "double",
    "min_hours": "int",
}


def with_listed_tokens(requirements: DataFrame, rules: MatchRules) -> DataFrame:
    """Add `listed` (tokens including duplicates) and fill in missing `min_similarity` and `status`."""
    tokenized = with_column_once(requirements, "listed", token_list()).withColumn(
        "min_similarity", coalesce("min_similarity", lit(float(rules.min_similarity)))
    )
    if "status" in requirements.columns:
        return tokenized
    return tokenized.withColumn("status", requirement_status(expr("size(listed) > 0")))


def prepare(requirements: DataFrame, rules: MatchRules) -> DataFrame:
    """Replace the requirement fields with the `ASK_SCHEMA` columns, and add `status` if missing."""
    tokenized = with_listed_tokens(requirements, rules)
    # Adding zero normalizes -0.0 to 0.0.
    thresholds = ["min_similarity + 0", "min_gpa + 0", "studying_hours"]
    return tokenized.select(
        *[
            name
            for name in tokenized.columns
            if name not in (*REQUIREMENT_SCHEMA, "listed")
        ],
        digest("sort_array(listed)", *thresholds).alias("ask_id"),
        token_code_set("listed").alias("tokens"),
        size("listed").alias("total_tokens"),
        "min_similarity",
        "min_gpa",
        col("studying_hours").alias("min_hours"),
    )


def distinct_asks(
    prepared: DataFrame, *extra_keys: str, **aggregates: Column
) -> DataFrame:
    """Return one row per ask that has tokens, with a `copies` count and the named aggregates."""
    non_empty = prepared.filter("total_tokens > 0")
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return non_empty.groupBy(*ASK_SCHEMA, *extra_keys).agg(
        count("*").alias("copies"), *agg_columns
    )


def assign_ask_ids(
    prepared: DataFrame, id_column: str, *extra_keys: str
) -> tuple[DataFrame, DataFrame]:
    """Return `distinct_asks` with a numeric surrogate `ask_id`, and its mapping to `id_column`.

    A search copies the id into every probe and pair, where the digest takes five times the space.
    `prepared` should be materialized; both results are.
    """
    distinct = distinct_asks(prepared, *extra_keys).select(*ASK_SCHEMA, *extra_keys)
    asks = materialize(distinct.withColumn("number", monotonically_increasing_id()))
    surrogate_keys = asks.select("ask_id", "number")
    ask_mapping = join_ask_results(
        prepared.select("ask_id", id_column), surrogate_keys, "inner"
    )
    return (
        asks.drop("ask_id").withColumnRenamed("number", "ask_id"),
        materialize(ask_mapping.selectExpr("number AS ask_id", id_column)),
    )


def expand_to_requirements(
    ask_results: DataFrame, prepared: DataFrame, *columns: str
) -> DataFrame:
    """Fan out any number of result rows per ask to every requirement with that `ask_id`."""
    ask_mapping = prepared.select("ask_id", *columns)
    return balanced_join(ask_results, ask_mapping, ["ask_id"], costly_left=True)


def join_ask_results(
    prepared: DataFrame, ask_results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a few result rows per ask onto each requirement. `prepared` should be materialized."""
    return balanced_join(prepared, ask_results, ["ask_id"], how)
