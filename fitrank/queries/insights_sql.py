"""DuckDB reference SQL for the reports, run against the tables in a data folder."""

from fitrank.queries.matching_sql import MATCHING_CTES, best_first

FUNNEL = f"""{MATCHING_CTES},
counts AS (
    SELECT opportunity_id, count(student_id) AS after_similarity,
           count(*) FILTER (is_candidate) AS after_cap,
           count(*) FILTER (is_candidate AND has_gpa) AS after_gpa,
           count(*) FILTER (is_candidate AND has_gpa AND has_hours) AS after_hours,
           count(*) FILTER (is_candidate AND passes) AS after_ratio
    FROM wishes LEFT JOIN near USING (opportunity_id) GROUP BY ALL)
SELECT counts.*, least(after_ratio, 10) AS returned,
       CASE WHEN total = 0 THEN 'no_tokens' WHEN after_similarity = 0 THEN 'similarity'
            WHEN after_gpa = 0 THEN 'gpa' WHEN after_hours = 0 THEN 'hours'
            WHEN after_ratio = 0 THEN 'ratio' END AS emptied_by
FROM counts JOIN wishes USING (opportunity_id)"""

EXPOSURE = f"""{MATCHING_CTES},
eligible AS (SELECT opportunity_id, student_id FROM near WHERE passes)
SELECT student_id, count(opportunity_id) AS eligible_count, count(match_rank) AS shortlist_count,
       count(*) FILTER (match_rank = 1) AS first_places, min(match_rank) AS best_rank,
       max(final_score) AS best_score
FROM students LEFT JOIN eligible USING (student_id)
LEFT JOIN shortlists USING (opportunity_id, student_id)
GROUP BY student_id"""

TOKEN_GAINS = f"""{MATCHING_CTES},
one_short AS (
    SELECT opportunity_id, student_id FROM pairs
    WHERE has_gpa AND has_hours AND NOT (passes AND similarity >= min_similarity)
      AND (shared + 1) / total >= 0.5 AND (shared + 1) / together >= min_similarity),
lacking AS (
    SELECT student_id, unnest([x FOR x IN asked IF NOT list_contains(tokens, x)]) AS token
    FROM one_short JOIN wishes USING (opportunity_id) JOIN profiles USING (student_id))
SELECT student_id,
       row_number() OVER (PARTITION BY student_id ORDER BY count(*) DESC, token)::INT AS gain_rank,
       token, count(*) AS gained_opportunities
FROM lacking WHERE split_part(token, ':', 1) IN ('skill', 'course')
GROUP BY student_id, token QUALIFY gain_rank <= 3"""

THRESHOLD_SWEEP = f"""{MATCHING_CTES},
thresholds AS (SELECT range::INT AS threshold_pct FROM range(30, 101, 10)),
passing AS (
    SELECT threshold_pct, opportunity_id, student_id,
           count(*) OVER (PARTITION BY threshold_pct, opportunity_id) AS rivals
    FROM (FROM pairs WHERE passes) JOIN thresholds ON 100 * shared >= threshold_pct * together)
SELECT threshold_pct, count(student_id) AS pair_count,
       count(DISTINCT opportunity_id) AS served_opportunities,
       count(DISTINCT opportunity_id) FILTER (rivals >= 10) AS full_opportunities,
       count(DISTINCT student_id) AS reached_students
FROM thresholds LEFT JOIN passing USING (threshold_pct) GROUP BY threshold_pct"""

WEIGHT_SWEEP = f"""{MATCHING_CTES},
weights AS (SELECT unnest([0, 30, 50, 70, 100]) AS weight),
reweighted AS (
    SELECT weight, opportunity_id, student_id, row_number() OVER (
        PARTITION BY weight, opportunity_id ORDER BY {best_first("weight")}, student_id) AS place
    FROM (SELECT *, unnest([0, 30, 50, 70, 100]) AS weight FROM near WHERE is_candidate AND passes)
    QUALIFY place <= 10)
SELECT weight AS similarity_weight_pct, count(place) AS shortlisted_pairs,
       count(match_rank) AS kept_pairs,
       count(DISTINCT opportunity_id) FILTER (match_rank IS NULL) AS changed_lists,
       count(*) FILTER (place = 1 AND match_rank IS DISTINCT FROM 1) AS changed_first
FROM weights LEFT JOIN reweighted USING (weight)
LEFT JOIN shortlists USING (opportunity_id, student_id)
GROUP BY weight"""

SIMILAR_STUDENTS = f"""{MATCHING_CTES},
held AS (SELECT student_id, len(tokens) AS size, unnest(tokens) AS token FROM profiles),
peers AS (
    SELECT own.student_id, peer.student_id AS peer_id, count(*)::INT AS matching_count,
           count(*) / (min(own.size + peer.size) - count(*)) AS similarity
    FROM held own JOIN held peer USING (token) WHERE own.student_id != peer.student_id
    GROUP BY own.student_id, peer.student_id)
SELECT student_id, peer_id,
       row_number() OVER (PARTITION BY student_id ORDER BY similarity DESC, peer_id)::INT
           AS peer_rank,
       matching_count, similarity
FROM peers WHERE similarity >= 0.7 QUALIFY peer_rank <= 10"""

SUPPLY_AND_DEMAND = f"""{MATCHING_CTES},
mentions AS (
    SELECT unnest(tokens) AS token, false AS is_asked FROM profiles
    UNION ALL SELECT unnest(asked), true FROM wishes),
counts AS (
    SELECT token, split_part(token, ':', 1) AS kind, count(*) FILTER (NOT is_asked) AS supply,
           count(*) FILTER (is_asked) AS demand,
           supply / nullif(demand, 0) AS students_per_opportunity
    FROM mentions GROUP BY token)
SELECT *, CASE WHEN demand > 0 THEN row_number() OVER (
    PARTITION BY kind ORDER BY students_per_opportunity NULLS LAST, demand DESC, token)
    END AS scarcity_rank
FROM counts"""
