"""An exact join of token sets on Jaccard similarity.

With each set's tokens sorted from rare to common, the first shared token of two sufficiently
similar sets must be near the start of both (prefix and position filters, Xiao et al. 2008). Sets
are therefore joined on a token and its depth (its capped position), so very frequent tokens rarely
produce a candidate pair. A 64-bit sketch of each set (Sandes et al. 2020) prunes most remaining
candidates before their tokens are compared. Each pair is emitted once, at its first shared token,
so no shuffle is needed to deduplicate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from fitrank.operators.balanced_join import balanced_join, estimate_row_bytes
from fitrank.operators.census import Census
from fitrank.operators.columns import repartition_across_cores

# Depths at or above this value share a join key. Rare tokens are joined regardless of depth.
MAX_DEPTH = 7

# The whole set is replicated for each token that matches in the join. Targets with more tokens than
# this get a sentinel instead of a depth, so they join only probes that could be similar to them.
LONG_SET_THRESHOLD = 48
LONG_SET_SENTINEL = 0x9E3779B97F4A7C

# Targets can fit in one task and still match millions of probes. If any token occurs in this many
# targets, they are repartitioned across all cores.
REPARTITION_THRESHOLD = 1000

# A token's frequency level replaces the high bits of its code, starting at this bit. A plain
# numeric sort then orders a set from rare to common.
LEVEL_SHIFT = 56
IS_COMMON_TOKEN = f"(token >= {1 << LEVEL_SHIFT})"

# Each side's suffix length, starting at the matched token. Only these tokens can still overlap.
PROBE_REST = "(probe_size - probe_place)"
TARGET_REST = "(target_size - target_place)"

# The maximum target depth at which this can be the first shared token of a qualifying pair. Earlier
# target tokens are not shared, so the similarity is at most suffix length / (size + depth). The
# epsilon keeps floating-point error from dropping valid pairs.
MAX_CANDIDATE_DEPTH = f"""
    CASE WHEN NOT {IS_COMMON_TOKEN} THEN 0
         WHEN {PROBE_REST} / (probe_size + {MAX_DEPTH}) >= min_similarity THEN {MAX_DEPTH}
         ELSE int({PROBE_REST} / min_similarity - probe_size + 1e-6) END"""

# Length filter: a probe too long to be similar to a short target joins only long targets.
CANDIDATE_DEPTHS = f"""concat(
    if({LONG_SET_THRESHOLD} / probe_size >= min_similarity, sequence(0L, {MAX_CANDIDATE_DEPTH}), array()),
    if({PROBE_REST} >= min_similarity * {LONG_SET_THRESHOLD}, array({LONG_SET_SENTINEL}L), array()))"""

TARGET_DEPTH = f"""
    CASE WHEN target_size > {LONG_SET_THRESHOLD} THEN {LONG_SET_SENTINEL}L
         WHEN {IS_COMMON_TOKEN} THEN least(target_place, {MAX_DEPTH})
         ELSE 0 END"""

PREFIXES_OVERLAP = """
    probe_place > 0 AND target_place > 0 AND
    arrays_overlap(slice(probe_tokens, 1, probe_place), slice(target_tokens, 1, target_place))"""

# A sketch bit set on only one side implies a token that the other side lacks.
SKETCH_BOUNDS = (
    "probe_size - bit_count(probe_bits & ~target_bits)",
    "target_size - bit_count(target_bits & ~probe_bits)",
)

OVERLAP_SIZE = "size(array_intersect(probe_tokens, target_tokens))"


def similar_pairs(
    probes: DataFrame,
    targets: DataFrame,
    min_similarity: float | None = None,
    *,
    on: Sequence[str] = (),
    where: Column | None = None,
    census: Census | None = None,
    placed: bool = False,
) -> DataFrame:
    """Return all probe-target pairs that share a token and meet the probe's threshold.

    Both sides have `tokens`, an array of distinct 64-bit codes. Their other columns pass through
    and must have different names, except for the equi-join keys in `on`.

    The threshold is `min_similarity`, or a probe column of that name, which must not be lower than
    the argument. An optional `min_shared` column also requires a minimum overlap. `where` is a
    cheap extra predicate evaluated before tokens are compared. `targets` is read more than once
    and should be materialized; its token statistics are computed unless passed as `census`. With
    `placed`, the targets keep their existing partitioning, provided the probes can be broadcast.

    In the result, `shared`, `union_size` and `similarity` replace the tokens.
    """
    census = census or Census(targets)
    if not placed and census.most_holders() >= REPARTITION_THRESHOLD:
        targets = repartition_across_cores(targets)
    frequency_level = census.level("token")
    probe_keys = (
        _explode_tokens(
            with_thresholds(probes, min_similarity), "probe", frequency_level
        )
        .filter(
            f"{PROBE_REST} >= min_shared AND {PROBE_REST} / probe_size >= min_similarity"
        )
        .selectExpr("*", f"explode({CANDIDATE_DEPTHS}) AS depth")
    )
    target_keys = (
        _explode_tokens(targets, "target", frequency_level)
        .filter(f"{TARGET_REST} / target_size >= {min_similarity or 0}D")
        .selectExpr("*", f"{TARGET_DEPTH} AS depth")
    )
    candidates = balanced_join(
        _with_join_key(target_keys), _with_join_key(probe_keys), [*on, "key"]
    )
    suffix_lengths = PROBE_REST, TARGET_REST
    # The join token is always shared, so an upper bound of one is the exact overlap.
    shared = f"if({overlap_upper_bound(*suffix_lengths)} = 1, 1, {OVERLAP_SIZE})"
    pairs = verify_candidates(
        candidates, where, PREFIXES_OVERLAP, suffix_lengths, shared
    )
    return pairs.drop("key", "probe_place", "target_place")


def with_thresholds(probes: DataFrame, min_similarity: float | None) -> DataFrame:
    """Add default `min_similarity` and `min_shared` columns if the probes lack them."""
    if min_similarity is None and "min_similarity" not in probes.columns:
        raise ValueError("Give a similarity threshold, as an argument or as a column")
    defaults = {"min_similarity": f"{min_similarity}D", "min_shared": "1"}
    missing = [
        f"{defaults[name]} AS {name}" for name in defaults if name not in probes.columns
    ]
    return probes.selectExpr("*", *missing) if missing else probes


def max_probe_bytes(probes: DataFrame) -> Column:
    """Return an upper bound on a probe's size in bytes after `similar_pairs` explodes it."""
    threshold = "least(greatest(min_similarity, 1e-6), 1)"
    prefix_length = (
        f"least(size(tokens), floor(size(tokens) * (1 - {threshold}) + 1e-6) + 1)"
    )
    depth_keys = f"least(floor(size(tokens) / {threshold} - size(tokens) + 1e-6), {MAX_DEPTH}) + 1"
    sentinel_keys = f"int(size(tokens) >= {threshold} * {LONG_SET_THRESHOLD})"
    # Each row gains up to five numeric columns: `min_shared`, size, sketch, position and join key.
    return expr(f"({prefix_length}) * ({depth_keys} + {sentinel_keys})") * (
        estimate_row_bytes(probes.schema) + 5 * 8
    )


def join_side_columns(side: str, tokens: str) -> list[str]:
    """Return SQL expressions for the tokens, token count and bit sketch, prefixed with `side`."""
    sketch = f"aggregate({tokens}, 0L, (bits, token) -> bits | shiftleft(1L, int(token & 63)))"
    return [
        f"{tokens} AS {side}_tokens",
        f"size({tokens}) AS {side}_size",
        # Make the sketch non-nullable so that Spark does not recompute it for a null check.
        f"coalesce({sketch}, 0L) AS {side}_bits",
    ]


def overlap_upper_bound(*extra_bounds: str) -> str:
    """Return SQL for an upper bound on a pair's overlap that does not read the token arrays."""
    return f"least({', '.join([*SKETCH_BOUNDS, *extra_bounds])})"


def similarity_upper_bound() -> str:
    """Return SQL for a sketch-based upper bound on similarity, usable in a `where` predicate."""
    return f"{overlap_upper_bound()} / (probe_size + target_size - {overlap_upper_bound()})"


def verify_candidates(
    candidates: DataFrame,
    where: Column | None,
    is_duplicate: str,
    extra_bounds: Sequence[str] = (),
    shared: str = OVERLAP_SIZE,
) -> DataFrame:
    """Keep the first occurrence of each candidate pair whose exact overlap meets the thresholds.

    `extra_bounds` are upper bounds on the overlap, applied in addition to the sketch bounds.
    """

    def meets_threshold(bound: str) -> str:
        return f"({bound}) + 1e-6 >= min_similarity * (probe_size + target_size - ({bound}))"

    # The join evaluates these for every candidate pair, and most pairs fail the first one.
    predicates = [
        *map(meets_threshold, [*SKETCH_BOUNDS, *extra_bounds]),
        f"{overlap_upper_bound(*extra_bounds)} >= min_shared",
    ]
    prefilter = expr(" AND ".join(predicates))
    union_size = "probe_size + target_size - shared"
    return (
        candidates.filter(prefilter if where is None else prefilter & where)
        # A generator keeps Catalyst from inlining the token comparison into downstream filters.
        .selectExpr("*", f"explode(array(if({is_duplicate}, 0, {shared}))) AS shared")
        .selectExpr(
            "*", f"{union_size} AS union_size", f"shared / ({union_size}) AS similarity"
        )
        .filter("shared >= min_shared AND similarity >= min_similarity")
        .drop("probe_tokens", "probe_size", "probe_bits", "min_shared")
        .drop("target_tokens", "target_size", "target_bits")
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    """Combine token and depth into one numeric join key, for which Spark has a faster hash table."""
    return df.selectExpr("* EXCEPT (token, depth)", "token ^ depth AS key")


def _explode_tokens(sets: DataFrame, side: str, frequency_level: str) -> DataFrame:
    """Explode each set into one row per token, with its position in rare-to-common order."""
    encoded_token = f"shiftleft(bigint({frequency_level}), {LEVEL_SHIFT}) | (token & {(1 << LEVEL_SHIFT) - 1})"
    sorted_tokens = f"sort_array(transform(tokens, token -> {encoded_token}))"
    return (
        sets.selectExpr("* EXCEPT (tokens)", f"{sorted_tokens} AS ranked")
        .selectExpr("* EXCEPT (ranked)", *join_side_columns(side, "ranked"))
        # The outer variant keeps Catalyst from adding a filter that would sort each set twice more.
        .selectExpr("*", f"posexplode_outer({side}_tokens) AS ({side}_place, token)")
        .filter("token IS NOT NULL")
    )
