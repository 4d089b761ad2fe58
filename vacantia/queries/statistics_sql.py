"""DuckDB reference SQL for role similarity. Hypothesis tests are omitted because DuckDB lacks tail probabilities."""

from vacantia.queries.shared_sql import MENTIONS

ROLE_SKILL_SIMILARITY = f"""
WITH counts AS (
    SELECT role_label AS role, skill, count(*) AS n FROM ({MENTIONS}) WHERE role_label IS NOT NULL GROUP BY ALL),
roles AS (SELECT role, sqrt(sum(n * n)) AS norm FROM counts GROUP BY role),
shared AS (
    SELECT a.role AS role_a, b.role AS role_b, sum(a.n * b.n) AS dot, list(skill ORDER BY skill)[1:8] AS skills
    FROM counts AS a JOIN counts AS b USING (skill) GROUP BY ALL)
SELECT a.role AS role_a, b.role AS role_b, round(coalesce(dot, 0) / (a.norm * b.norm), 4) AS cosine_similarity,
    coalesce(array_to_string(skills, ' | '), '') AS shared_top_skills,
    row_number() OVER (ORDER BY cosine_similarity DESC, a.role, b.role)::INT AS rank_no
FROM roles AS a JOIN roles AS b ON a.role < b.role
LEFT JOIN shared ON shared.role_a = a.role AND shared.role_b = b.role
"""
