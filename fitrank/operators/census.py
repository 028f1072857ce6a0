"""Fixed-size frequency statistics for a table of token sets, however large the table is.

Joins use them only as an optimization. Missing statistics affect run time, never results.
"""

import math
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

# Tokens and duplicate sets that occur fewer times than this are not worth tracking.
MIN_TRACKED_COUNT = 64

# Maximum number of frequent tokens and duplicate sets to track. Only these rows are collected.
NOTED = 4096

# A token's frequency level is one ASCII byte in a table of this many slots. Each level is
# LEVEL_STEP times as frequent as the one below.
FREQUENCY_SLOTS = 1 << 14
LEVEL_STEP = 1.2
MAX_LEVEL = 127

# The most frequent tokens also get a cumulative histogram of set sizes, with these upper bounds.
SIZES = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 16, 32, 64)
SIZED_TOKENS = 256


class Census:
    """Frequency statistics for the `tokens` column of `sets`, computed in one aggregation.

    If a search has an extra predicate, `always` must select sets that satisfy it for every probe.
    """

    def __init__(self, sets: DataFrame, always: str = "true"):
        self.always = always
        exploded = sets.selectExpr(
            f"if({always}, size(tokens), NULL) AS size", "explode(tokens) AS t"
        )
        tokens = exploded.selectExpr("true AS is_token", "t AS key", "size")
        set_hashes = sets.filter(always).selectExpr("false", "xxhash64(tokens)", "NULL")
        size_histogram = expr(
            f"array({', '.join(f'count_if(size <= {n})' for n in SIZES)})"
        )
        heavy_hitters = (
            tokens.union(set_hashes)
            .groupBy("is_token", "key")
            .agg(F.count("*").alias("rows"), size_histogram.alias("up_to_size"))
            .filter(f"rows >= {MIN_TRACKED_COUNT}")
            .orderBy(desc("rows"), "key")
            .limit(NOTED)
            .collect()
        )
        self._tokens = [entry for entry in heavy_hitters if entry.is_token]
        self._copies = [entry for entry in heavy_hitters if not entry.is_token]
        self._doubtful = 0

    def after_changes(self, sets: int) -> "Census":
        """Return a copy that stays valid after the given number of sets are added or replaced."""
        adjusted = copy(self)
        adjusted._doubtful += sets
        return adjusted

    def under_any_condition(self) -> "Census":
        """Return a copy for a search predicate that no set is known to satisfy for every probe."""
        conservative = copy(self)
        conservative.always, conservative._copies, conservative._doubtful = (
            "false",
            [],
            math.inf,
        )
        return conservative

    def most_holders(self) -> int:
        """Return how many sets contain the most frequent token, or 0 if all tokens are rare."""
        return self._tokens[0].rows if self._tokens else 0

    def level(self, token: str) -> str:
        """Return SQL for a token's log-scaled frequency level, which is zero for rare tokens.

        It is read from two small lookup tables indexed by different bits of the token, so sorting a
        set needs no join. A rare token that collides with frequent ones in both counts as frequent.
        """

        def build_lookup_sql(shift: int) -> str:
            levels = bytearray(FREQUENCY_SLOTS)
            for entry in reversed(self._tokens):
                level = min(int(math.log(entry.rows, LEVEL_STEP)), MAX_LEVEL)
                levels[(entry.key >> shift) % FREQUENCY_SLOTS] = level
            slot_sql = f"int(shiftright({token}, {shift}) & {FREQUENCY_SLOTS - 1})"
            return f"ascii(substring(X'{levels.hex()}', {slot_sql} + 1, 1))"

        return f"least({build_lookup_sql(16)}, {build_lookup_sql(32)})"

    def reach(self) -> Column:
        """Roughly estimate how many sets meet the probe's `min_similarity`.

        A matching set can miss at most m of the probe's `tokens`, so it contains one of the m + 1
        rarest. The more frequent that token is, the more of its sets also contain the others.
        """
        levels_sql = f"sort_array(transform(tokens, token -> {self.level('token')}))"
        max_missing_sql = (
            "int(size(tokens) * (1 - least(greatest(min_similarity, 1e-6), 1)) + 1e-9)"
        )
        frequency = expr(f"pow({LEVEL_STEP}, get({levels_sql}, {max_missing_sql}))")
        return frequency**2 / max(self.most_holders(), 1)

    def assured_similarity(self, k: int) -> Column:
        """Return a lower bound on the k-th best similarity to the row's `tokens`; null if unknown.

        If k sets of at most c tokens contain one of the row's n tokens, each of them has a
        similarity of at least 1 / (n + c - 1).
        """
        k += self._doubtful
        size_bounds = {
            entry.key: next(
                size for size, count in zip(SIZES, entry.up_to_size) if count >= k
            )
            for entry in self._tokens[:SIZED_TOKENS]
            if entry.up_to_size[-1] >= k
        }
        if not size_bounds:
            return lit(None).cast("double")
        size_map_sql = (
            f"map({', '.join(f'{key}L, {size}' for key, size in size_bounds.items())})"
        )
        min_size_sql = f"array_min(transform(tokens, token -> try_element_at({size_map_sql}, token)))"
        return expr(f"1 / (size(tokens) + {min_size_sql} - 1)")

    def copied_more_than(self, k: int) -> Column | None:
        """Return a filter for `always` sets known to occur over k times, or None if none do."""
        keys = ", ".join(f"{entry.key}L" for entry in self._copies if entry.rows > k)
        return (
            expr(f"({self.always}) AND xxhash64(tokens) IN ({keys})") if keys else None
        )
