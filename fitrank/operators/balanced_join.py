"""A skew-aware equi-join for inputs where one key accounts for much of either side.

Adaptive query execution splits a join partition only if its input is large, and never when one side
comes directly from an aggregate. Joins on tokens and on duplicate groups have skewed output and
nearly always have such a side, so their hot keys are salted here.
"""

import math
import re
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructType,
)

from fitrank.workspace import materialize, materialize_with_metrics

BROADCAST_CONFIG_KEY = "spark.fitrank.broadcastBytes"

# If that key is unset, the broadcast limit is this fraction of the smallest heap, up to a cap.
BROADCAST_MEMORY_FRACTION = 1 / 32
MAX_BROADCAST_BYTES = 256 << 20

# If the right side exceeds the limit, keys with this left-to-right row ratio are worth broadcasting.
SKEW_FACTOR = 2

# Skewed keys are joined separately only if they account for at least this fraction of all rows.
SKEW_FRACTION = 0.1

# An unmatched key with at least this many rows counts as skewed, so its rows skip the shuffle.
UNMATCHED_ROWS = 256

# A key with at most this many rows on one side is never split on that side.
CELL_ROWS = 2048

# Grid cells scale with the join, so its output pairs fill at most this many cells per partition.
CELLS_PER_PARTITION = 4

# Maximum number of keys in the broadcast grid layout, at 16 bytes of data each.
LAYOUT_KEYS = 1_000_000

# Larger key sets are broadcast as a Bloom filter, in which each key sets three bits of one word.
BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_key, {shift}) & 63))" for shift in (0, 6, 12)
)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a join side that can be broadcast."""
    configured_limit = spark.conf.get(BROADCAST_CONFIG_KEY, None)
    if configured_limit is not None:
        return int(configured_limit)
    is_local = re.fullmatch(r"local(\[.*])?", spark.sparkContext.master)
    memory_keys = ["spark.driver.memory"] + (
        [] if is_local else ["spark.executor.memory"]
    )
    min_heap_bytes = min(
        _parse_memory_bytes(spark.conf.get(key, "1g")) for key in memory_keys
    )
    return min(int(min_heap_bytes * BROADCAST_MEMORY_FRACTION), MAX_BROADCAST_BYTES)


def _parse_memory_bytes(size: str) -> int:
    """Parse a memory setting such as `8g` into bytes. The default unit is mebibytes."""
    number, unit = re.match(r"\s*(\d+)([bkmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "m")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    costly_left: bool = False,
) -> DataFrame:
    """Run `left.join(right, keys, how)` with skew handling. `how` must be `inner` or `left`.

    `right` is materialized and its size estimated. If it fits within `get_broadcast_limit`, it is
    broadcast and `left` is not shuffled. Otherwise the broadcast budget goes to the keys that avoid
    shuffling the most `left` rows. The remaining rows are shuffled, with each hot key salted across
    a grid of cells. This reads `left` up to three times, so set `costly_left` if it is cheaper to
    materialize than to recompute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"Unsupported join type: {how}")
    # Sorting keeps each key's rows contiguous in the hash table, which makes reads much faster.
    right, metrics = materialize_with_metrics(
        right.sortWithinPartitions(*keys), size=F.sum(estimate_row_bytes(right.schema))
    )
    if (metrics["size"] or 0) <= get_broadcast_limit(right.sparkSession):
        return left.join(broadcast(right), list(keys), how)
    return _skew_join(materialize(left) if costly_left else left, right, keys, how)


def estimate_row_bytes(schema: StructType) -> Column:
    """Return an expression that estimates a row's in-memory size in bytes."""
    terms = [f"{8 * (len(schema) + 2)}L"]
    for field in schema:
        name = f"`{field.name}`"
        data_type = field.dataType
        element_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else None
        )
        if isinstance(data_type, (StringType, BinaryType)):
            terms.append(f"octet_length({name})")
        elif isinstance(element_type, StringType):
            terms.append(
                f"octet_length(array_join({name}, '')) + 12L * array_size({name})"
            )
        elif isinstance(element_type, NumericType):
            terms.append(f"8L * array_size({name})")
        elif not isinstance(data_type, AtomicType):
            terms.append(f"octet_length(to_json({name}))")
    return expr(" + ".join(f"coalesce({term}, 0)" for term in terms))


def _skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Use a broadcast join for the most skewed keys and a salted grid join for the rest."""
    right_bytes = estimate_row_bytes(right.schema)
    left, right = (side.withColumn("_key", xxhash64(*keys)) for side in (left, right))
    counts = materialize(_count_keys(left, right, right_bytes, how))
    # Gains are log-scaled, so there are at most a few hundred groups to collect.
    gain_stats = counts.groupBy("gain").agg(
        count("*").alias("keys"),
        F.sum("bytes").alias("bytes"),
        expr("sum(left_rows + right_rows) AS rows"),
        expr("sum(double(left_rows) * right_rows) AS pairs"),
    )
    to_broadcast, to_shuffle = _split_by_join_strategy(
        gain_stats.collect(), get_broadcast_limit(left.sparkSession)
    )
    is_complete = sum(group["keys"] for group in to_shuffle) <= LAYOUT_KEYS
    pairs = sum(group.pairs for group in to_shuffle)
    is_broadcast = expr(
        f"coalesce(gain >= {to_broadcast[-1].gain}, false)" if to_broadcast else "false"
    )
    layout = _plan_grid_layout(counts.filter(~is_broadcast), pairs, how, is_complete)
    # A left join must preserve unmatched rows, so it cannot use the Bloom filter.
    bloom_filter = (
        None
        if is_complete or how == "left"
        else _build_bloom_filter(counts.filter(~is_broadcast))
    )
    if not to_broadcast:
        return _grid_join(left, right, keys, how, layout, is_complete, bloom_filter)

    broadcast_keys = broadcast(counts.filter(is_broadcast).select("_key"))
    skewed_left, skewed_right = (
        side.join(broadcast_keys, "_key", "semi").drop("_key") for side in (left, right)
    )
    remaining = (side.join(broadcast_keys, "_key", "anti") for side in (left, right))
    broadcast_joined = skewed_left.join(broadcast(skewed_right), list(keys), how)
    return broadcast_joined.union(
        _grid_join(*remaining, keys, how, layout, is_complete, bloom_filter)
    )


def _count_keys(
    left: DataFrame, right: DataFrame, right_bytes: Column, how: str
) -> DataFrame:
    """Count the rows on each side of every relevant key, and estimate its broadcast `bytes`.

    A skewed key also gets a `gain`, which grows with the logarithm of its left rows per byte.
    """
    left_counts = left.selectExpr(
        "_key", "1 AS left_rows", "0 AS right_rows", "0L AS bytes"
    )
    min_unmatched_rows = 1 if how == "left" else UNMATCHED_ROWS
    gain_sql = "floor(8 * log2(left_rows / bytes))"
    return (
        left_counts.union(right.select("_key", lit(0), lit(1), right_bytes))
        .groupBy("_key")
        .agg(
            *[F.sum(name).alias(name) for name in ("left_rows", "right_rows", "bytes")]
        )
        .filter(f"left_rows >= if(right_rows > 0, 1, {min_unmatched_rows})")
        .withColumn(
            "bytes", col("bytes") + estimate_row_bytes(left.select("_key").schema)
        )
        .selectExpr(
            "*",
            f"if(left_rows >= {SKEW_FACTOR} * right_rows, {gain_sql}, NULL) AS gain",
        )
    )


def _split_by_join_strategy(
    gain_stats: list[Row], max_bytes: int
) -> tuple[list[Row], list[Row]]:
    """Split key groups into those to broadcast, in descending gain order, and those to shuffle."""
    skewed = sorted(
        (g for g in gain_stats if g.gain is not None), key=lambda group: -group.gain
    )
    cumulative_bytes = accumulate(group.bytes for group in skewed)
    to_broadcast = [
        group for group, size in zip(skewed, cumulative_bytes) if size <= max_bytes
    ]
    if sum(group.rows for group in to_broadcast) < SKEW_FRACTION * sum(
        group.rows for group in gain_stats
    ):
        return [], gain_stats
    return to_broadcast, [group for group in gain_stats if group not in to_broadcast]


def _bloom_word_index_sql() -> str:
    return f"pmod(shiftright(_key, 18), {LAYOUT_KEYS})"


def _build_bloom_filter(counts: DataFrame) -> DataFrame:
    """Build a Bloom filter of the matched keys, with one row of `_bits` per `_word`."""
    words = counts.filter("right_rows > 0").groupBy(
        expr(_bloom_word_index_sql()).alias("_word")
    )
    return materialize(words.agg(expr(f"bit_or({BLOOM_MASK_SQL}) AS _bits")))


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    layout: DataFrame,
    is_complete: bool,
    bloom_filter: DataFrame | None,
) -> DataFrame:
    """Join with both sides salted: each row gets one salt and is replicated per opposite salt.

    A layout that covers every key (`is_complete`) also lets the join drop unmatched rows before
    the shuffle. Otherwise `bloom_filter`, if given, drops nearly all of them.
    """

    def add_salts(side: DataFrame, side_name: str, other_name: str) -> DataFrame:
        if bloom_filter is not None:
            might_match = expr(
                f"_word = {_bloom_word_index_sql()} AND (({BLOOM_MASK_SQL}) & ~_bits) = 0"
            )
            side = side.join(broadcast(bloom_filter), might_match, "semi")
        # Derive the salt from the row's content so that it is deterministic across task retries.
        scalar_cols = [
            f"`{f.name}`" for f in side.schema if isinstance(f.dataType, AtomicType)
        ]
        return side.join(
            broadcast(layout), "_key", "inner" if is_complete else "left"
        ).selectExpr(
            "* EXCEPT (_left_parts, _right_parts)",
            f"""if(_{side_name}_parts > 1, pmod(xxhash64({", ".join(scalar_cols)}), _{side_name}_parts), 0)
                AS _{side_name}_part""",
            f"explode(sequence(0L, coalesce(_{other_name}_parts, 1) - 1)) AS _{other_name}_part",
        )

    cell_cols = ["_key", "_left_part", "_right_part"]
    salted_right = add_salts(right, "right", "left").hint("merge")
    joined = add_salts(left, "left", "right").join(
        salted_right, [*cell_cols, *keys], how
    )
    return joined.drop(*cell_cols)


def _plan_grid_layout(
    counts: DataFrame, pairs: float, how: str, is_complete: bool
) -> DataFrame:
    """Compute the number of salts per side for the hottest keys, or all keys if `is_complete`.

    A row is replicated once per salt of the other side. With fixed-size cells, replication would
    grow linearly with the number of `pairs`; here it grows with the square root.
    """
    max_salts = max(
        64, int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    cell_rows = max(
        CELL_ROWS, int(math.sqrt(pairs / (CELLS_PER_PARTITION * max_salts)))
    )
    if how == "inner":
        counts = counts.filter("right_rows > 0")
    if not is_complete:
        max_side_rows = greatest("left_rows", "right_rows")
        hot_keys = counts.filter(max_side_rows > cell_rows).orderBy(
            max_side_rows.desc(), "_key"
        )
        counts = materialize(hot_keys.limit(LAYOUT_KEYS))

    def compute_num_salts(count_col: str) -> Column:
        return least(ceil(col(count_col) / cell_rows), lit(max_salts)).cast("int")

    # In a left join, a left row replicated to several cells would be emitted unmatched by some.
    num_right_salts = lit(1) if how == "left" else compute_num_salts("right_rows")
    return counts.select(
        "_key",
        compute_num_salts("left_rows").alias("_left_parts"),
        num_right_salts.alias("_right_parts"),
    )
