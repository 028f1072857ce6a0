"""Build the tagged tokens used to compare students and requirements.

Both sides have the columns `skills`, `courses`, `major` and `training`, and use the same
expressions, so a value produces the same token regardless of its source.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat,
    conv,
    left,
    lit,
    lower,
    regexp_replace,
    sha2,
    sort_array,
    substring_index,
    transform,
)

from fitrank.functions.text import (
    ColumnOrName,
    null_if_empty,
    coalesce_array,
    coalesce_text,
    trimmed,
)


def folded(text: ColumnOrName) -> Column:
    """Trim, lowercase and replace each whitespace run with `_`; empty if null or blank."""
    return coalesce_text(regexp_replace(lower(trimmed(text)), r"\s+", "_"))


def normalized(text: ColumnOrName) -> Column:
    """Like `folded`, but null if the text is null or blank."""
    return null_if_empty(folded(text))


def token(kind: Column, text: ColumnOrName) -> Column:
    """Build a `kind:text` token from the normalized text; null if the text is null or blank."""
    return concat(kind, lit(":"), normalized(text))


def token_kind(tagged: ColumnOrName) -> Column:
    return substring_index(tagged, ":", 1)


def list_tokens(kind: str, items: ColumnOrName) -> Column:
    """Convert an array's items to tokens, preserving order and duplicates."""
    prefix = f"{kind}:"
    tokens = transform(items, lambda item: concat(lit(prefix), folded(item)))
    return coalesce_array(array_remove(tokens, prefix))


def token_list() -> Column:
    """Return a row's tokens, including duplicates: skills, courses, major, then training."""
    return concat(
        list_tokens("skill", "skills"),
        list_tokens("course", "courses"),
        list_tokens("major", array("major")),
        F.expr("if(training IS NULL, array(), array(concat('training:', training)))"),
    )


def sorted_distinct(tokens: ColumnOrName) -> Column:
    """Deduplicate and sort the tokens in ascending order, so that equal sets are equal arrays."""
    return sort_array(array_distinct(tokens))


def token_set() -> Column:
    """Return a row's distinct tokens in code point order; empty if it has none."""
    return sorted_distinct(token_list())


def token_code(tagged: ColumnOrName) -> Column:
    """Hash a token to a 60-bit join key, which halves the shuffle size.

    Hashing needs no shared vocabulary. The bits come from SHA-256, so crafting a collision with a
    given token is impractical, and the probability of a collision between two sets of ten tokens
    is below 1e-14. Similarity between hash sets is therefore treated as token similarity.
    """
    return conv(left(sha2(tagged, 256), lit(15)), 16, 10).cast("bigint")


def token_code_set(tokens: ColumnOrName) -> Column:
    """Return the distinct token hashes in ascending order."""
    return sorted_distinct(transform(tokens, token_code))


def digest(*expressions: str) -> Column:
    """Hash the results of SQL expressions into a compact join key, for joins on wide values."""
    struct_args = ", ".join(
        f"'{position}', {expr}" for position, expr in enumerate(expressions)
    )
    json_options = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
    return text_digest(F.expr(f"to_json(named_struct({struct_args}), {json_options})"))


def text_digest(text: ColumnOrName) -> Column:
    """Return 128 bits of the text's SHA-256. Collision risk is negligible for a trillion texts."""
    return left(sha2(text, 256), lit(32))
