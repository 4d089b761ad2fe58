"""DuckDB reference SQL for the streaming jobs' output after all input is processed."""

from vacantia.queries.feeds_sql import FRESH_LIVE_ADS
from vacantia.queries.reports_sql import MONTHLY_ROLE_DEMAND, MONTHLY_SKILL_DEMAND

STREAM_MONTHLY_ROLE_DEMAND = MONTHLY_ROLE_DEMAND

STREAM_MONTHLY_SKILL_DEMAND = MONTHLY_SKILL_DEMAND

STREAM_API_INGEST = f"""
SELECT job_id, page_id, item_no, posted_date, company, job_title, location, employment_type, experience_level,
    salary_min_lpa, salary_max_lpa, salary_source
FROM ({FRESH_LIVE_ADS})
"""
