"""DuckDB reference SQL for the requirement queries, run against the tables in a data folder."""

from fitrank.queries.profiles_sql import TOKEN_LIST, decimal, number, trimmed


def _items(expr: str) -> str:
    parts = rf"regexp_split_to_array(coalesce({expr}, ''), '[,;\n]')"
    return f"[{trimmed('x')} FOR x IN {parts} IF {trimmed('x')} != '']"


def _integer(expr: str) -> str:
    return number(expr, r"([+-]?\d+)", "INT")


OPPORTUNITY_TOKENS = f"""
SELECT opportunity_id, tokens, len(tokens)::INT AS total_tokens,
       len(list_distinct(tokens))::INT AS distinct_tokens,
       coalesce(min_similarity, 0.7) AS min_similarity,
       CASE WHEN len(tokens) > 0 THEN 'ok' WHEN studying_hours IS NOT NULL THEN 'no_tokens'
            ELSE 'no_input' END AS status
FROM (SELECT *, {TOKEN_LIST} AS tokens FROM opportunities)"""

FORM_FIELDS = f"""
WITH forms AS (
    SELECT upload_id, {_items("form_skills")} AS skills, {_items("form_courses")} AS courses,
           coalesce({trimmed("form_major")}, '') AS major, {decimal("form_min_gpa")} AS min_gpa,
           {decimal("form_min_similarity")} AS min_similarity,
           {_integer("form_training")} AS training,
           {_integer("form_studying_hours")} AS studying_hours
    FROM uploads)
SELECT *, len(skills) + len(courses) > 0 OR major != ''
          OR coalesce(training, studying_hours) IS NOT NULL AS has_input
FROM forms"""
