"""DuckDB reference SQL for the matching queries, scoring every pair that shares a token."""

from fitrank.queries.profiles_sql import PROFILES, TOKEN_LIST


def best_first(weight: str = "70") -> str:
    score = f"shared * ({weight} * total + (100 - {weight}) * together) / (total * together)"
    return f"{score} DESC, similarity DESC"


def _matching_ctes(requirements: str) -> str:
    return f"""
WITH profiles AS ({PROFILES}),
wishes AS (
    SELECT opportunity_id, list_sort(list_distinct(listed)) AS asked, len(listed) AS total,
           coalesce(min_similarity, 0.7) AS min_similarity, min_gpa, studying_hours AS min_hours
    FROM (SELECT *, {TOKEN_LIST} AS listed FROM {requirements})),
common AS (
    SELECT opportunity_id, student_id, count(*) AS shared
    FROM (SELECT opportunity_id, unnest(asked) AS token FROM wishes)
    JOIN (SELECT student_id, unnest(tokens) AS token FROM profiles) USING (token)
    GROUP BY ALL),
pairs AS (
    SELECT opportunity_id, student_id, shared, total, min_similarity,
           len(asked) + len(tokens) - shared AS together,
           shared / together AS similarity, shared / total AS match_ratio,
           0.7::DOUBLE * similarity + 0.3::DOUBLE * match_ratio AS final_score,
           coalesce(min_gpa IS NULL OR gpa_d >= min_gpa, false) AS has_gpa,
           coalesce(min_hours IS NULL OR studying_hours >= min_hours, false) AS has_hours,
           has_gpa AND has_hours AND match_ratio >= 0.5 AS passes
    FROM common JOIN wishes USING (opportunity_id) JOIN profiles USING (student_id)),
near AS (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY similarity DESC, student_id)
              <= 500 AS is_candidate
    FROM pairs WHERE similarity >= min_similarity),
shortlists AS (
    SELECT *, row_number() OVER (PARTITION BY opportunity_id ORDER BY {best_first()}, student_id)
              ::INT AS match_rank
    FROM near WHERE is_candidate AND passes QUALIFY match_rank <= 10)"""


MATCHING_CTES = _matching_ctes("opportunities")

SHORTLISTS = f"""{MATCHING_CTES}
SELECT opportunity_id, student_id, match_rank, similarity, match_ratio, final_score
FROM shortlists"""

_EXAMPLE = """(
    SELECT 1 AS opportunity_id, ['Teamwork', ' database DESIGN '] AS skills,
           []::VARCHAR[] AS courses, 'Computer Science' AS major, 1 AS training, 2.5 AS min_gpa,
           90 AS studying_hours, 0.15::DOUBLE AS min_similarity)"""

EXAMPLE_SHORTLIST = f"""{_matching_ctes(_EXAMPLE)}
SELECT match_rank, student_id::VARCHAR AS id, full_name, email, major, gpa_d, skills AS skills_arr,
       courses AS courses_arr, training, studying_hours, similarity, match_ratio, final_score
FROM shortlists JOIN profiles USING (student_id)"""

ELIGIBLE_PAIRS = f"""{MATCHING_CTES}
SELECT opportunity_id, student_id, shared::INT AS matching_count, total::INT AS total_tokens,
       similarity, match_ratio, final_score
FROM near WHERE passes"""

RESPONSES = f"""{MATCHING_CTES}
SELECT opportunity_id, match_rank, student_id::VARCHAR AS id, coalesce(full_name, '') AS full_name,
       coalesce(email, '') AS email, coalesce(major, '') AS major, coalesce(gpa_d, 0) AS gpa_d,
       [x FOR x IN coalesce(skills, []) IF x IS NOT NULL] AS skills_arr,
       [x FOR x IN coalesce(courses, []) IF x IS NOT NULL] AS courses_arr,
       training, studying_hours, similarity
FROM shortlists JOIN profiles USING (student_id)"""

CARDS = f"""{MATCHING_CTES},
cards AS (
    SELECT opportunity_id, match_rank, count(*) OVER (PARTITION BY opportunity_id) AS result_count,
           match_rank || '. ' || coalesce(full_name, '') AS title, coalesce(email, '') AS email,
           coalesce(nullif(major, ''), '-') AS major_text, coalesce(gpa_d, 0) AS gpa_d,
           coalesce(training::VARCHAR, '-') AS training_text,
           coalesce(studying_hours::VARCHAR, '-') AS hours_text,
           printf('%.1f%%', ((2000 * shared + together) // (2 * together)) / 10) AS similarity_text
    FROM shortlists JOIN profiles USING (student_id))
SELECT * REPLACE (coalesce(match_rank, 0) AS match_rank,
                  coalesce(result_count, 0)::INT AS result_count)
FROM (SELECT opportunity_id FROM wishes WHERE total > 0) LEFT JOIN cards USING (opportunity_id)"""

EXPLANATIONS = f"""{MATCHING_CTES}
SELECT opportunity_id, student_id, match_rank, similarity,
       [x FOR x IN asked IF list_contains(tokens, x)] AS shared_tokens,
       [x FOR x IN asked IF NOT list_contains(tokens, x)] AS missing_tokens,
       [x FOR x IN tokens IF NOT list_contains(asked, x)] AS extra_tokens,
       gpa_d - min_gpa AS gpa_margin, studying_hours::BIGINT - min_hours AS hours_margin
FROM shortlists JOIN wishes USING (opportunity_id) JOIN profiles USING (student_id)"""

UNCAPPED_SHORTLISTS = f"""{MATCHING_CTES}
SELECT opportunity_id, student_id,
       row_number() OVER (PARTITION BY opportunity_id ORDER BY {best_first()}, student_id)::INT
           AS match_rank,
       similarity, match_ratio, final_score, NOT is_candidate AS lost_to_cap
FROM near WHERE passes QUALIFY match_rank <= 10"""

RECOMMENDATIONS = f"""{MATCHING_CTES}
SELECT student_id, opportunity_id,
       row_number() OVER (PARTITION BY student_id ORDER BY {best_first()}, opportunity_id)::INT
           AS match_rank,
       similarity, match_ratio, final_score,
       count(*) OVER (PARTITION BY student_id) AS eligible_count
FROM near WHERE passes QUALIFY match_rank <= 10"""
