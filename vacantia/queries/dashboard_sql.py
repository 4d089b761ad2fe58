"""DuckDB SQL reference queries for the dashboard tables."""

from vacantia.operators.advice import PRIORITY_REASONS
from vacantia.queries.enrichment_sql import CANDIDATE_SKILLS_CANONICAL
from vacantia.queries.shared_sql import MENTIONS, STORED_POSTINGS, rounded, trim
from vacantia.queries.trends_sql import compute_unrounded_trends

_SCOPES = "(VALUES ('all'), ('real'), ('market_dump'), ('live_api'), ('synthetic_sample')) AS scopes(scope)"

_SCOPED_POSTINGS = f"""
SELECT * FROM (
    SELECT *, CASE WHEN name IN ('', 'nan', 'none') THEN 'unknown' WHEN contains(name, 'live') THEN 'live_api'
                   WHEN regexp_matches(name, 'market|portal') THEN 'market_dump'
                   WHEN regexp_matches(name, 'synthetic|sample') THEN 'synthetic_sample'
                   WHEN contains(name, 'board') THEN 'board_feed' ELSE name END AS kind
    FROM (SELECT *, lower(coalesce({trim("source")}, '')) AS name FROM ({STORED_POSTINGS})))
JOIN {_SCOPES} ON scope IN ('all', kind) OR (scope = 'real' AND kind NOT IN ('synthetic_sample', 'unknown'))
"""

SCOPE_OVERVIEW = f"""
SELECT scope, count(row_no) AS postings, count(DISTINCT role_label) AS roles, count(DISTINCT location) AS locations,
    count(DISTINCT company) AS companies, avg(mid) AS avg_salary_lpa
FROM {_SCOPES} LEFT JOIN ({_SCOPED_POSTINGS}) USING (scope) GROUP BY scope
"""

SCOPED_VIEWS_PUBLISH = f"""
WITH ads AS MATERIALIZED ({_SCOPED_POSTINGS}), tags AS (SELECT *, unnest(skills) AS skill FROM ads)
SELECT scope, 'location_demand' AS view_name, location AS key_1, NULL::VARCHAR AS key_2, count(*) AS n,
    count(DISTINCT company) AS variety, avg(mid) AS avg_salary_lpa FROM ads GROUP BY ALL
UNION ALL SELECT scope, 'source_mix', source, NULL, count(*), count(DISTINCT company), avg(mid) FROM ads GROUP BY ALL
UNION ALL SELECT scope, 'role_demand', role_label, NULL, count(*), NULL, NULL FROM ads GROUP BY ALL
UNION ALL SELECT scope, 'top_companies', company, NULL, count(*), count(DISTINCT role_label), NULL
    FROM ads GROUP BY ALL
UNION ALL SELECT scope, 'monthly_role_demand', month, role_label, count(*), NULL, NULL
    FROM ads WHERE month IS NOT NULL GROUP BY ALL
UNION ALL SELECT scope, 'salary_by_role_experience', role_label, experience_level, count(*), NULL, avg(mid)
    FROM ads WHERE mid IS NOT NULL GROUP BY ALL
UNION ALL SELECT scope, 'top_skills', skill, NULL, count(*), NULL, NULL FROM tags GROUP BY ALL
UNION ALL SELECT scope, 'skills_by_role', role_label, skill, count(*), NULL, NULL FROM tags GROUP BY ALL
UNION ALL SELECT scope, 'skills_by_location', location, skill, count(*), NULL, NULL FROM tags GROUP BY ALL
"""

FIELD_COVERAGE = f"""
SELECT source, count(*) AS postings, count(mid) AS salary_rows, count(*) - salary_rows AS salary_missing_rows,
    {rounded("100 * salary_rows / count(*)")} AS salary_pct,
    count(*) FILTER (lower({trim("experience_level")}) NOT IN ('', 'none', 'nan', 'unknown', 'missing'))
        AS experience_known_rows,
    count(*) - experience_known_rows AS experience_unknown_rows,
    {rounded("100 * experience_known_rows / count(*)")} AS experience_pct
FROM ({STORED_POSTINGS}) GROUP BY source
"""

FACET_VALUE_COUNTS = """
SELECT facet, coalesce(value, 'N/A') AS facet_value, count(*) AS postings,
    row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, facet_value)::INT AS rank_no
FROM postings UNPIVOT INCLUDE NULLS (
    value FOR facet IN (company, job_title, location, employment_type, experience_level, source, role_label))
GROUP BY facet, facet_value QUALIFY rank_no <= 50
"""

POSTING_SEARCH = """
SELECT row_no, job_id, job_title, company, location FROM postings
WHERE contains(lower(concat(job_title, ' ', company, ' ', job_description, ' ', location)), 'z++')
"""

EXPLORER_EXPORT = f"""
SELECT row_no, job_id, posted_date, company, job_title, location, role_label, experience_level,
    mid AS salary_mid_lpa, count(*) OVER () AS matching_postings,
    count(DISTINCT company) OVER () AS matching_companies, avg(mid) OVER () AS avg_salary_lpa
FROM ({STORED_POSTINGS})
WHERE role_label IN ('Insight Scientist', 'Metrics Analyst', 'Dataflow Engineer')
    AND location IN ('Velmapur', 'Korvanagar', 'Émbaru')
ORDER BY row_no LIMIT 500
"""

SALARY_LANDSCAPE = f"""
SELECT role_label, experience_level, count(*) AS postings, avg(mid) AS avg_mid_lpa,
    if(role_label IS NULL, NULL, avg(avg(mid)) OVER (PARTITION BY role_label)) AS role_avg_lpa,
    coalesce(list_position(['Entry', 'Junior', 'Mid', 'Senior', 'Lead', 'Principal', 'Unknown'],
                           experience_level) - 1, 2)::INT AS level_ordinal,
    7 + 16 * count(*) / max(count(*)) OVER () AS marker_size
FROM ({STORED_POSTINGS}) WHERE mid IS NOT NULL GROUP BY role_label, experience_level
"""

TOP_PAYING_SEGMENTS = f"""
WITH salaried AS (SELECT * FROM ({STORED_POSTINGS}) WHERE mid IS NOT NULL)
SELECT segment_type,
    row_number() OVER (PARTITION BY segment_type
                       ORDER BY round(avg(mid), 6) DESC, segment NULLS LAST, experience_level NULLS LAST)::INT
        AS rank_no,
    segment, experience_level, count(*) AS salaried_postings, avg(mid) AS avg_salary_lpa
FROM (SELECT 'role_level' AS segment_type, role_label AS segment, experience_level, mid FROM salaried
      UNION ALL SELECT 'location', location, NULL, mid FROM salaried)
GROUP BY segment_type, segment, experience_level QUALIFY rank_no <= 10
"""

SKILL_LOCATION_MATRIX = f"""
WITH placed AS (SELECT location, skill, row_no FROM ({MENTIONS}) WHERE location IS NOT NULL),
shown AS (SELECT DISTINCT location FROM placed ORDER BY location LIMIT 12)
SELECT location, skill, count(row_no) AS mentions
FROM (SELECT location, unnest((SELECT list(DISTINCT skill) FROM placed)) AS skill FROM shown)
LEFT JOIN placed USING (location, skill) GROUP BY ALL
"""

ROLE_SKILL_CLOUD = f"""
SELECT *, dense_rank() OVER (ORDER BY role_mentions DESC, role_label)::INT AS role_rank,
    row_number() OVER (PARTITION BY role_label ORDER BY mentions DESC, skill)::INT AS skill_rank
FROM (SELECT role_label, skill, count(*) AS mentions,
          sum(count(*)) OVER (PARTITION BY role_label)::BIGINT AS role_mentions
      FROM ({MENTIONS}) WHERE role_label IS NOT NULL GROUP BY role_label, skill)
QUALIFY role_rank <= 7 AND skill_rank <= 6
"""

SKILL_GAP_ADVICE = f"""
WITH listed AS (
    SELECT lower(role_label) AS role, skill, count(*) AS mentions FROM ({MENTIONS}) GROUP BY role, skill
    QUALIFY row_number() OVER (PARTITION BY role ORDER BY count(*) DESC, skill) <= 20),
trending AS (
    SELECT role, skill, mentions, median(mentions) OVER (PARTITION BY role) AS middle,
        coalesce(trend_label, 'Stable') AS trend_label, coalesce(round(growth, 11), 1) AS growth
    FROM listed LEFT JOIN ({compute_unrounded_trends(MENTIONS)}) USING (skill))
SELECT candidate_id, skill, mentions, trend_label, {rounded("growth", 3)} AS growth_score,
    CASE WHEN list_contains(list_transform(skills, lambda owned: lower(owned)), lower(skill)) THEN 'Already Strong'
         WHEN trend_label = 'Emerging' OR growth >= 1.5 THEN 'High'
         WHEN mentions >= middle THEN 'Medium' ELSE 'Low' END AS priority,
    row_number() OVER (PARTITION BY candidate_id ORDER BY
        list_position(['High', 'Medium', 'Low', 'Already Strong'], priority), mentions DESC, skill)::INT AS advice_rank,
    CASE priority {" ".join(f"WHEN '{priority}' THEN '{reason}'" for priority, reason in PRIORITY_REASONS.items())} END AS reason
FROM candidates JOIN ({CANDIDATE_SKILLS_CANONICAL}) USING (candidate_id) JOIN trending ON role = lower(target_role)
"""

SKILL_GAP_SUMMARY = f"""
SELECT candidate_id, count(*) FILTER (priority = 'High')::INT AS high_gaps,
    count(*) FILTER (priority = 'Medium')::INT AS medium_gaps, count(*) FILTER (priority = 'Low')::INT AS low_gaps,
    count(*) FILTER (priority = 'Already Strong')::INT AS already_strong,
    coalesce(list(skill ORDER BY mentions DESC, skill) FILTER (priority = 'High'), [])[1:3] AS learn_first
FROM candidates LEFT JOIN ({SKILL_GAP_ADVICE}) USING (candidate_id) GROUP BY candidate_id
"""
