"""DuckDB reference SQL for the core reports."""

from vacantia.queries.shared_sql import MENTIONS, STORED_POSTINGS, rounded

SKILL_FACT_TABLE = f"""
SELECT row_no, mention_no, job_id, posted_date, location, job_title, role_label, skill, month FROM ({MENTIONS})
"""

ROLE_DEMAND = f"""
SELECT role_label, count(*) AS postings, {rounded("avg(mid)")} AS avg_salary_lpa,
    {rounded("avg(len(skills))")} AS avg_skill_count
FROM ({STORED_POSTINGS}) GROUP BY ALL
"""

LOCATION_DEMAND = f"""
SELECT location, count(*) AS postings, count(DISTINCT company) AS companies,
    {rounded("avg(mid)")} AS avg_salary_lpa
FROM ({STORED_POSTINGS}) GROUP BY ALL
"""

TOP_LOCATIONS = f"""
SELECT *, row_number() OVER (ORDER BY postings DESC, location NULLS LAST)::INT AS rank_no
FROM ({LOCATION_DEMAND}) QUALIFY rank_no <= 20
"""

TOP_COMPANIES = """
SELECT company, count(*) AS postings, count(DISTINCT role_label) AS role_variety,
    row_number() OVER (ORDER BY count(*) DESC, company NULLS LAST)::INT AS rank_no
FROM postings GROUP BY company QUALIFY rank_no <= 25
"""

SALARY_BY_ROLE_EXPERIENCE = f"""
SELECT role_label, experience_level, count(*) AS postings, {rounded("avg(low)")} AS avg_min_lpa,
    {rounded("avg(high)")} AS avg_max_lpa, {rounded("avg(mid)")} AS avg_mid_lpa
FROM ({STORED_POSTINGS}) GROUP BY ALL
"""

MONTHLY_ROLE_DEMAND = f"""
SELECT month, role_label, count(*) AS postings FROM ({STORED_POSTINGS}) WHERE month IS NOT NULL GROUP BY ALL
"""

SOURCE_MIX = f"""
SELECT source, count(*) AS postings, count(DISTINCT company) AS companies,
    count(DISTINCT location) AS locations, {rounded("avg(mid)")} AS avg_salary_lpa
FROM ({STORED_POSTINGS}) GROUP BY ALL
"""

TOP_SKILLS = f"""
SELECT skill, count(*) AS mentions, count(DISTINCT job_id) AS unique_postings,
    row_number() OVER (ORDER BY count(*) DESC, skill)::INT AS rank_no
FROM ({MENTIONS}) GROUP BY skill QUALIFY rank_no <= 100
"""

SKILLS_BY_ROLE = f"""
SELECT role_label, skill, count(*) AS mentions,
    row_number() OVER (PARTITION BY role_label ORDER BY count(*) DESC, skill)::INT AS rank_no
FROM ({MENTIONS}) GROUP BY role_label, skill QUALIFY rank_no <= 15
"""

SKILLS_BY_LOCATION = f"""
SELECT location, skill, count(*) AS mentions,
    row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, skill)::INT AS rank_no
FROM ({MENTIONS}) GROUP BY location, skill QUALIFY rank_no <= 10
"""

MONTHLY_SKILL_DEMAND = f"""
SELECT month, skill, count(*) AS mentions, count(DISTINCT job_id) AS postings FROM ({MENTIONS}) GROUP BY ALL
"""
