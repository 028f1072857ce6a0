"""Rules for scoring and shortlisting students against a requirement."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, expr

from fitrank.operators.top_k import top_k

# A null minimum accepts every student; a non-null minimum rejects students with a null value.
MEETS_GPA = "(min_gpa IS NULL OR gpa_d >= min_gpa)"
MEETS_MINIMUMS = f"{MEETS_GPA} AND (min_hours IS NULL OR studying_hours >= min_hours)"


@dataclass(frozen=True)
class MatchRules:
    """Matching configuration. The expressions below apply to requirement-student pairs.

    min_similarity: the default Jaccard similarity threshold, for requirements without their own.
    min_match_ratio: the minimum fraction of a requirement's tokens that a student must have.
    candidate_limit: how many of the most similar students are considered, before any filtering.
    shortlist_size: the maximum number of eligible candidates to return.
    similarity_weight_pct: the weight of similarity in the score; the match ratio gets the rest.
    hash_tables: if set, use approximate candidate search with this many MinHash tables.
    """

    min_similarity: float = 0.7
    min_match_ratio: float = 0.5
    candidate_limit: int = 500
    shortlist_size: int = 10
    similarity_weight_pct: int = 70
    hash_tables: int | None = None

    def __post_init__(self):
        sizes = (self.candidate_limit, self.shortlist_size, self.hash_tables)
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError(
                "The candidate limit, list size and table count must be positive"
            )
        if not 0 <= self.similarity_weight_pct <= 100:
            raise ValueError("The similarity weight must be between 0 and 100 percent")

    def fewest_shared(self, total_expr: str = "total_tokens") -> Column:
        """Return a lower bound on the token overlap needed to reach `min_match_ratio`."""
        return expr(
            f"greatest(1, ceil(({total_expr}) * {self.min_match_ratio}D - 1e-9))"
        )

    def covers(
        self, overlap_expr: str = "shared", total_expr: str = "total_tokens"
    ) -> Column:
        """Return whether the token overlap reaches `min_match_ratio`."""
        return expr(f"({overlap_expr}) / ({total_expr})") >= self.min_match_ratio

    def scored(self, pairs: DataFrame) -> DataFrame:
        """Filter pairs by GPA, hours and match ratio, then add `match_ratio` and `final_score`."""
        similarity_weight = self.similarity_weight_pct / 100
        ratio_weight = (100 - self.similarity_weight_pct) / 100
        return pairs.filter(meets_minimums() & self.covers()).selectExpr(
            "*",
            "shared / total_tokens AS match_ratio",
            f"{similarity_weight}D * similarity + {ratio_weight}D * (shared / total_tokens) AS final_score",
        )

    def best_first(self, *tie_breakers: str) -> list[Column]:
        """Return the shortlist sort order: descending score and similarity, then tie-breakers.

        The score is computed as a single division of integers here, so that scores which are equal
        as fractions tie instead of being ordered by floating-point error.
        """
        weight_pct = self.similarity_weight_pct
        score = expr(
            f"shared * ({weight_pct}L * total_tokens + {100 - weight_pct}L * union_size)"
            " / (100L * total_tokens * union_size)"
        )
        return [score.desc(), desc("similarity"), *map(asc, tie_breakers)]

    def shortlisted(self, scored_pairs: DataFrame) -> DataFrame:
        """Return the top students for each `ask_id`, ranked in `match_rank`."""
        sort_order = self.best_first("student_id")
        return top_k(
            scored_pairs, ["ask_id"], sort_order, self.shortlist_size, "match_rank"
        )


def meets_gpa() -> Column:
    return expr(MEETS_GPA)


def meets_minimums() -> Column:
    return expr(MEETS_MINIMUMS)
