"""DuckDB SQL reference queries for cleaning and profiling."""

from vacantia.queries.shared_sql import (
    clean,
    non_blank,
    number,
    rounded,
    timestamp,
    title,
    trim,
)

_TIDY_ROWS = rf"""
WITH texts AS (
    SELECT *, {clean("title")} AS job_title, {clean("description")} AS job_description,
        {number("salary_min")} AS salary_min_lpa, {number("salary_max")} AS salary_max_lpa,
        {non_blank("experience_level")} IS NULL AS experience_inferred
    FROM raw_postings),
joined AS (SELECT *, trim(job_title || ' ' || job_description) AS full_text FROM texts)
SELECT row_no, loaded_at, job_id, {timestamp("posted")} AS posted_date,
    {trim("coalesce(company_name, 'Unknown')")} AS company, job_title,
    {title(trim("coalesce(city, 'Unknown')"))} AS location,
    {title("coalesce(employment_type, 'Unknown')")} AS employment_type,
    CASE WHEN NOT experience_inferred THEN {title("experience_level")}
         WHEN regexp_matches(lower(full_text), 'intern|trainee|fresher|entry') THEN 'Entry'
         WHEN regexp_matches(lower(full_text), 'senior|lead|principal|staff') THEN 'Senior'
         WHEN regexp_matches(lower(full_text), 'associate|2\+|2 years|3 years') THEN 'Associate'
         ELSE 'Mid' END AS experience_level,
    salary_min_lpa, salary_max_lpa, job_description, source,
    coalesce((salary_min_lpa + salary_max_lpa) / 2, salary_min_lpa, salary_max_lpa) AS salary_mid_lpa,
    full_text, experience_inferred
FROM joined
"""

AD_DEDUP_WINDOW = "PARTITION BY company, job_title, location, job_description"

CLEAN_POSTING_TEXT = (
    f"SELECT row_no, job_title, job_description, full_text FROM ({_TIDY_ROWS})"
)

NORMALIZE_POSTING_LABELS = f"""
SELECT row_no, company, location, employment_type, experience_level, experience_inferred FROM ({_TIDY_ROWS})
"""

PARSE_DATES_AND_SALARIES = f"""
SELECT row_no, posted_date, salary_min_lpa, salary_max_lpa, salary_mid_lpa FROM ({_TIDY_ROWS})
"""

DEDUP_POSTINGS = f"""
SELECT row_no, min(row_no) OVER ({AD_DEDUP_WINDOW}) AS first_row_no, count(*) OVER ({AD_DEDUP_WINDOW}) AS copies,
    CASE WHEN row_no <> first_row_no THEN 'duplicate'
         WHEN length(job_description) <= 20 THEN 'too_short' ELSE 'kept' END AS verdict
FROM ({_TIDY_ROWS})
"""

CLEAN_POSTINGS = f"""
WITH kept AS (
    SELECT * EXCLUDE (loaded_at, experience_inferred) FROM ({_TIDY_ROWS})
    WHERE length(job_description) > 20 QUALIFY row_no = min(row_no) OVER ({AD_DEDUP_WINDOW}))
SELECT * REPLACE (
    CASE WHEN bool_or(job_id IS NULL) OVER () THEN printf('LOCAL%06d', row_number() OVER (ORDER BY row_no))
         ELSE job_id END AS job_id)
FROM kept
"""

INCREMENTAL_POSTING_MERGE = f"""
SELECT row_no, job_id, company, job_title, location, salary_mid_lpa,
    min(loaded_at) OVER ({AD_DEDUP_WINDOW}) AS first_loaded_at, max(loaded_at) OVER ({AD_DEDUP_WINDOW}) AS last_loaded_at
FROM ({_TIDY_ROWS}) WHERE length(job_description) > 20 QUALIFY row_no = min(row_no) OVER ({AD_DEDUP_WINDOW})
"""

_POSTING_TYPES = {
    "bigint": "row_no",
    "timestamp": "loaded_at posted_date",
    "double": "salary_min_lpa salary_max_lpa",
    "string": "job_id company job_title location employment_type experience_level job_description source "
    "role_label skill_tags",
}


def _column_profile(name: str, data_type: str) -> str:
    value = (
        f"CASE WHEN NOT isnan({name}) THEN {name} END"
        if data_type == "double"
        else name
    )
    return f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) - count({value}) AS missing_count,
        {rounded("100 * missing_count / nullif(count(*), 0)")} AS missing_pct,
        count(DISTINCT {value}) AS unique_values
    FROM postings"""


DATA_QUALITY_REPORT = " UNION ALL ".join(
    _column_profile(name, data_type)
    for data_type, names in _POSTING_TYPES.items()
    for name in names.split()
)
