"""DuckDB reference SQL for the profile queries, run against the tables in a data folder."""

WHITESPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def trimmed(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE})"


def number(expr: str, pattern: str, kind: str) -> str:
    return f"try_cast(regexp_extract({trimmed(expr)}, '^{pattern}$', 1) AS {kind})"


def decimal(expr: str) -> str:
    return number(expr, r"([+-]?(\d+\.?\d*|\.\d+))", "DOUBLE")


def _tokens(kind: str, list_expr: str) -> str:
    # DuckDB lowercases per character, so apply Unicode's dotted I and final sigma rules explicitly.
    dotted_i_replaced = f"replace({trimmed('x')}, 'İ', 'i' || chr(775))"
    lowercased = (
        rf"lower(regexp_replace({dotted_i_replaced}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"
    )
    normalized = rf"regexp_replace({lowercased}, '[\s\v]+', '_', 'g')"
    return f"['{kind}:' || {normalized} FOR x IN coalesce({list_expr}, []) IF {trimmed('x')} != '']"


TOKEN_LIST = f"""({_tokens("skill", "skills")} || {_tokens("course", "courses")}
    || {_tokens("major", "[major]")} || ['training:' || x FOR x IN [training] IF x IS NOT NULL])"""

PROFILES = f"""
SELECT *, list_sort(list_distinct({TOKEN_LIST})) AS tokens,
       {decimal("replace(gpa, ',', '.')")} AS gpa_d
FROM students"""

LOADED_PROFILES = f"""
SELECT student_id::VARCHAR AS id, full_name, email, major, gpa_d, skills AS skills_arr,
       courses AS courses_arr, training, studying_hours
FROM ({PROFILES})"""

PROFILE_TOKENS = (
    f"SELECT student_id, tokens, len(tokens)::INT AS token_count FROM ({PROFILES})"
)

_EXPORTED_ID = number("id", r"([+-]?\d+)(\.\d*)?", "BIGINT")

BATCH_WATERMARKS = f"""
WITH ids AS (SELECT {_EXPORTED_ID} AS id FROM cv_export),
batched AS (
    SELECT id, (row_number() OVER (ORDER BY id) - 1) // 500 + 1 AS batch_no FROM ids WHERE id > 0)
SELECT batch_no, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, min(id) AS first_id,
       max(id) AS mark_after,
       coalesce(lead(min(id)) OVER (ORDER BY batch_no) = max(id), false) AS splits_id,
       20 * (batch_no - 1) AS start_second
FROM batched GROUP BY batch_no"""
