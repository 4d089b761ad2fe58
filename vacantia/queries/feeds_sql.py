"""DuckDB SQL queries for the live feed, job board export and market dump."""

from vacantia.queries.cleaning_sql import AD_DEDUP_WINDOW
from vacantia.queries.shared_sql import (
    NUMBER,
    SPACE,
    clean,
    collapse_whitespace,
    hyphenate_date,
    non_blank,
    number,
    rounded,
    timestamp,
    title,
    trim,
    contains_whole_word,
)

_CANONICAL_COLUMNS = (
    "job_id, posted_date, company, job_title, location, employment_type, experience_level, "
    "salary_min_lpa, salary_max_lpa, job_description, source"
)


def _strip_html_tags(text: str) -> str:
    return f"regexp_replace(coalesce({text}, ''), '<.*?>', ' ', 'g')"


def _extract_amounts(text: str, pattern: str, group: int = 1) -> str:
    matches = f"regexp_extract_all({text}, '{pattern}', {group})"
    return f"list_transform({matches}, lambda digits: try_cast(replace(digits, ',', '') AS DOUBLE))"


def _to_lpa(amount: str) -> str:
    return f"CASE WHEN {amount} >= 100000 THEN {amount} / 100000 ELSE {amount} END"


def _filter_salary_range(values: str, min_lpa: float) -> str:
    return f"list_filter({values}, lambda value: value BETWEEN {min_lpa} AND 300)"


def _deduplicate_postings(postings_sql: str, order_by: str) -> str:
    return f"""
    SELECT * FROM (SELECT * FROM ({postings_sql}) QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {order_by}) = 1)
    QUALIFY row_number() OVER (PARTITION BY job_title, company, location ORDER BY {order_by}) = 1"""


def distinct_clean_ads(ads_sql: str, order_by: str) -> str:
    return f"""
    SELECT *, trim(job_title || ' ' || job_description) AS full_text FROM (
        SELECT * REPLACE ({clean("job_title")} AS job_title, {clean("job_description")} AS job_description,
                          {trim("company")} AS company, {title(trim("location"))} AS location)
        FROM ({ads_sql}))
    WHERE length(job_description) > 20 QUALIFY row_number() OVER ({AD_DEDUP_WINDOW} ORDER BY {order_by}) = 1"""


def _display_name(field: str) -> str:
    return non_blank(
        f"if(json_type(ad, '$.{field}') = 'OBJECT', ad ->> '$.{field}.display_name', ad ->> '$.{field}')"
    )


_USABLE_PAGES = f"""
SELECT * FROM (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload::JSON -> '$.results' END AS results
    FROM api_pages WHERE {non_blank("search_query")} IS NOT NULL)
WHERE json_type(results) = 'ARRAY'
"""

API_UNREADABLE_PAGES = f"""
SELECT DISTINCT page_id,
    CASE WHEN {non_blank("search_query")} IS NULL THEN 'blank_query'
         WHEN json_valid(payload) THEN 'no_results_array' ELSE 'malformed_json' END AS reason
FROM api_pages ANTI JOIN ({_USABLE_PAGES}) USING (page_id)
"""

_FLAT_ADS = f"""
WITH items AS (
    SELECT *, unnest(ads) AS ad, generate_subscripts(ads, 1)::INT AS item_no
    FROM (SELECT * EXCLUDE (payload, results), json_extract(results, '$[*]') AS ads FROM ({_USABLE_PAGES}))),
fields AS (
    SELECT page_id, item_no, fetched_at, max_days_old, ad,
        trim({collapse_whitespace(_strip_html_tags("ad ->> '$.title'"))}) AS title,
        trim({collapse_whitespace(_strip_html_tags("ad ->> '$.description'"))}) AS description,
        coalesce({_display_name("company")}, 'Unknown Company') AS company,
        coalesce({_display_name("location")}, {non_blank("search_location")}, 'Unknown Location') AS location,
        coalesce({_display_name("category")}, '') AS category,
        {trim("search_query")} AS source_query, coalesce({trim("search_location")}, '') AS source_location,
        coalesce({trim("ad ->> '$.redirect_url'")}, '') AS redirect_url,
        {timestamp(hyphenate_date("ad ->> '$.created'"))} AS posted_date,
        {number("ad ->> '$.salary_min'")} AS api_salary_min_raw,
        {number("ad ->> '$.salary_max'")} AS api_salary_max_raw,
        {number("ad ->> '$.salary_is_predicted'")} AS salary_is_predicted
    FROM items WHERE json_type(ad) = 'OBJECT')
SELECT *, coalesce(nullif(title, ''), 'Unknown Role') AS job_title,
    coalesce(nullif(description, ''), title) AS job_description, lower(title || '. ' || description) AS text,
    'API_' || coalesce({non_blank("ad ->> '$.id'")},
                       md5(concat_ws('|', title, company, location, description[1:120]))[1:12]) AS job_id
FROM fields
"""

_SALARY_UNIT_PATTERN = "(?:lpa|lakhs|lakh|lacs|lac)"
_YEARS_PATTERN = "(?:years|year|yrs|yr)"


def _extract_first_salary(pattern: str) -> str:
    values = _extract_amounts(f"regexp_extract(text, '{pattern}')", NUMBER, 0)
    return f"CASE WHEN list_min({values}) >= 0.5 AND list_max({values}) <= 300 THEN {values} END"


def _extract_years(pattern: str) -> str:
    return f"try_cast(regexp_extract(text, '{pattern}', 1) AS DOUBLE)"


def _years_to_experience_level(years: str) -> str:
    return f"""CASE WHEN {years} <= 1 THEN 'Entry' WHEN {years} <= 3 THEN 'Associate' WHEN {years} <= 6 THEN 'Mid'
        WHEN {years} <= 10 THEN 'Senior' WHEN {years} > 10 THEN 'Lead' ELSE 'Unknown' END"""


_LIVE_ADS = rf"""
WITH found AS (
    SELECT *,
        {_extract_amounts("text", r"(?:₹|rs\.?|inr) *([0-9,]+)")}
            || {_extract_amounts("text", "([0-9,]+) *(?:pa|per annum|per year)")} AS rupees,
        CASE WHEN NOT regexp_matches(text, 'not disclosed|undisclosed|confidential|as per industry standards')
        THEN coalesce({_extract_first_salary(f"{NUMBER} *(?:-|to) *{NUMBER} *{_SALARY_UNIT_PATTERN}")},
                      {_extract_first_salary(f"{NUMBER} *{_SALARY_UNIT_PATTERN} *(?:-|to) *{NUMBER}")},
                      {_extract_first_salary(f"{NUMBER} *{_SALARY_UNIT_PATTERN}")},
                      {_filter_salary_range("list_transform(rupees, lambda amount: amount / 100000)", 1)}) END AS stated,
        {_filter_salary_range(f"[{_to_lpa('api_salary_min_raw')}]", 0.5)}[1] AS api_low,
        {_filter_salary_range(f"[{_to_lpa('api_salary_max_raw')}]", 0.5)}[1] AS api_high,
        coalesce({_extract_years(rf"([0-9]+) *\+ *{_YEARS_PATTERN}")}, {_extract_years(f"([0-9]+) *(?:-|to) *[0-9]+ *{_YEARS_PATTERN}")},
                 {_extract_years(rf"(?:minimum|min\.?|at least) *([0-9]+) *{_YEARS_PATTERN}")},
                 {_extract_years(f"([0-9]+) *{_YEARS_PATTERN} *(?:of)? *exp")}) AS years,
        lower(coalesce({trim("ad ->> '$.contract_time'")}, '')) AS hours,
        concat_ws(' ', hours, lower(coalesce({trim("ad ->> '$.contract_type'")}, '')), text) AS whole
    FROM ({_FLAT_ADS}))
SELECT *, 'live_api' AS source,
    {rounded("list_min(stated)")} AS text_low, {rounded("list_max(stated)")} AS text_high,
    if(text_low IS NULL, 'missing', 'text_derived') AS text_source,
    coalesce({rounded("coalesce(api_low, api_high)")}, text_low) AS salary_min_lpa,
    coalesce({rounded("coalesce(api_high, api_low)")}, text_high) AS salary_max_lpa,
    if(coalesce(api_low, api_high) IS NULL, text_source, 'api') AS salary_source,
    CASE WHEN regexp_matches(text, 'fresher|graduate trainee|intern|entry level') THEN 'Entry'
         WHEN regexp_matches(text, 'lead|principal|architect|manager|head of') THEN 'Lead'
         WHEN regexp_matches(text, 'senior|sr[. ]') THEN 'Senior'
         WHEN regexp_matches(text, 'associate|junior|jr[. ]') THEN 'Associate'
         ELSE {_years_to_experience_level("years")} END AS experience_level,
    if(experience_level = 'Unknown', 'missing', 'text_derived') AS experience_source,
    CASE WHEN contains(hours, 'full_time') OR regexp_matches(whole, 'full[ -]time') THEN 'full_time'
         WHEN contains(hours, 'part_time') OR regexp_matches(whole, 'part[ -]time') THEN 'part_time'
         WHEN contains(whole, 'contract') THEN 'contract' WHEN contains(whole, 'permanent') THEN 'permanent'
         WHEN contains(whole, 'remote') THEN 'remote' WHEN contains(whole, 'hybrid') THEN 'hybrid'
         ELSE 'Unknown' END AS employment_type
FROM found
"""

API_PAGE_ITEMS = f"""
SELECT page_id, item_no, job_id, posted_date, company, job_title, location, job_description, category,
    source_query, source_location, redirect_url
FROM ({_FLAT_ADS})
"""

API_SALARY_FROM_TEXT = f"""
SELECT page_id, item_no, text_low AS salary_min_lpa, text_high AS salary_max_lpa, text_source AS salary_source
FROM ({_LIVE_ADS})
"""

API_SALARY_RESOLVE = f"""
SELECT page_id, item_no, salary_min_lpa, salary_max_lpa, salary_source, salary_is_predicted,
    api_salary_min_raw, api_salary_max_raw
FROM ({_LIVE_ADS})
"""

API_EXPERIENCE_LEVEL = (
    f"SELECT page_id, item_no, experience_level, experience_source FROM ({_LIVE_ADS})"
)

API_EMPLOYMENT_TYPE = f"SELECT page_id, item_no, employment_type FROM ({_LIVE_ADS})"

API_FEED_INGEST = f"""
SELECT {_CANONICAL_COLUMNS}, page_id, item_no, experience_source, salary_source, salary_is_predicted,
    api_salary_min_raw, api_salary_max_raw, category, source_query, source_location, redirect_url
FROM ({_deduplicate_postings(_LIVE_ADS, "page_id, item_no")})
"""

FRESH_LIVE_ADS = _deduplicate_postings(
    f"""SELECT * FROM ({_LIVE_ADS})
    WHERE posted_date IS NULL OR epoch(fetched_at) - epoch(posted_date) <= max_days_old * 86400.0""",
    "page_id, item_no",
)

LIVE_FEED_EXPLORER = f"""
SELECT job_id, job_title, company, location, experience_level, salary_min_lpa, salary_max_lpa, salary_source,
    source_query
FROM ({API_FEED_INGEST})
WHERE salary_source = 'text_derived' AND experience_level IN ('Senior', 'Lead')
    AND concat_ws(' ', job_title, company, job_description, location, source_query) ILIKE '%engineer%'
"""

API_INGEST_COVERAGE = f"""
SELECT source_query, any_value(fetched) AS fetched, count(job_id) AS kept,
    count(DISTINCT company) AS companies, count(DISTINCT location) AS locations,
    count(*) FILTER (salary_source = 'api') AS salary_api,
    count(*) FILTER (salary_source = 'text_derived') AS salary_text,
    count(*) FILTER (salary_source = 'missing') AS salary_missing,
    count(*) FILTER (experience_level <> 'Unknown') AS experience_known,
    {rounded("100 * (salary_api + salary_text) / greatest(kept, 1)")} AS salary_pct,
    {rounded("100 * experience_known / greatest(kept, 1)")} AS experience_pct
FROM (SELECT source_query, count(*) AS fetched FROM ({_FLAT_ADS}) GROUP BY ALL)
LEFT JOIN ({API_FEED_INGEST}) USING (source_query) GROUP BY source_query
"""

API_PAGE_STORE_UPSERT = f"""
SELECT md5(concat_ws('|', country, {trim("search_query")}, coalesce({trim("search_location")}, ''),
                     page_no, results_per_page, max_days_old)) AS request_key,
    page_id, fetched_at, json_array_length(results)::INT AS ads
FROM ({_USABLE_PAGES})
QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, page_id DESC) = 1
"""


def _parse_relative_dates(table: str, date_column: str) -> str:
    return f"""
    WITH aged AS (
        SELECT row_no, {date_column} AS text, TIMESTAMP '2026-05-31' AS today,
            least(coalesce(try_cast(regexp_extract({date_column}, '[0-9]+') AS DOUBLE), 1), 99999)::INT AS age,
            CASE WHEN contains(lower({date_column}), 'day') THEN 'days' WHEN contains(lower({date_column}), 'month') THEN 'months'
                 WHEN contains(lower({date_column}), 'year') THEN 'years' ELSE 'absolute' END AS unit
        FROM {table}),
    dated AS (
        SELECT *, CASE unit WHEN 'days' THEN timezone('UTC', today - to_days(age))
                            WHEN 'months' THEN timezone('UTC', today - to_months(age))
                            WHEN 'years' THEN timezone('UTC', today - to_years(age))
                            ELSE {timestamp("text")} END AS moment,
            moment >= TIMESTAMPTZ '1900-01-01 00:00:00+00' AS usable
        FROM aged)
    SELECT row_no, if(usable, moment, timezone('UTC', today)) AS posted_date,
        if(usable, unit, 'default') AS date_rule
    FROM dated"""


FEED_RELATIVE_DATES = _parse_relative_dates("board_feed", "post_date")

_CURRENCY_AMOUNT_PATTERN = rf"([€£$₹])[{SPACE}]*([0-9,]+(?:\.[0-9]+)?)"

FEED_SALARY_PARSE = rf"""
WITH found AS (
    SELECT row_no, {_extract_amounts("lower(salary)", f"({NUMBER})[{SPACE}]*(?:lpa|lakh)")} AS lakhs,
        list_transform(regexp_extract_all(salary, '{_CURRENCY_AMOUNT_PATTERN}', 1),
                       lambda sign: CASE sign WHEN '€' THEN 90 WHEN '£' THEN 105 WHEN '$' THEN 83 ELSE 1 END)
            AS rates,
        list_transform({_extract_amounts("salary", _CURRENCY_AMOUNT_PATTERN, 2)},
                       lambda amount, place: {rounded("amount * rates[place] / 100000")}) AS signed,
        list_transform({_extract_amounts("salary", r"[0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?", 0)},
                       lambda amount: {_to_lpa("amount")}) AS plain
    FROM board_feed),
ruled AS (
    SELECT row_no, list_filter([{{'rule': 'lakh', 'lpa': lakhs}}, {{'rule': 'currency', 'lpa': {_filter_salary_range("signed", 1)}}},
                                {{'rule': 'plain', 'lpa': {_filter_salary_range("plain", 1)}}}],
                               lambda way: len(way.lpa) > 0)[1] AS way
    FROM found)
SELECT row_no, {rounded("list_min(way.lpa)")} AS salary_min_lpa, {rounded("list_max(way.lpa)")} AS salary_max_lpa,
    coalesce(way.rule, 'missing') AS salary_rule
FROM ruled
"""

FEED_LABEL_NORMALIZE = f"""
SELECT row_no,
    CASE WHEN lower(level) IN ('', 'nan', 'none', 'unknown') THEN 'Unknown'
         WHEN regexp_matches(lower(level), 'intern|entry|junior') THEN 'Entry'
         WHEN level ILIKE '%associate%' THEN 'Associate' WHEN level ILIKE '%mid%' THEN 'Mid'
         WHEN level ILIKE '%senior%' THEN 'Senior'
         WHEN regexp_matches(lower(level), 'lead|principal|manager') THEN 'Lead'
         ELSE {title("level")} END AS experience_level,
    CASE WHEN lower(mode) IN ('', 'nan', 'none', 'unknown') THEN 'Unknown'
         WHEN mode ILIKE '%remote%' THEN 'remote' WHEN mode ILIKE '%hybrid%' THEN 'hybrid'
         WHEN regexp_matches(lower(mode), 'on-?site') THEN 'on-site' WHEN mode ILIKE '%full%' THEN 'full_time'
         WHEN mode ILIKE '%part%' THEN 'part_time' WHEN mode ILIKE '%contract%' THEN 'contract'
         ELSE mode END AS employment_type
FROM (SELECT row_no, coalesce({trim("seniority_level")}, '') AS level, coalesce({trim("status")}, '') AS mode
      FROM board_feed)
"""

BOARD_FEED_NORMALIZE = f"""
WITH named AS (
    SELECT row_no, printf('BOARD_%06d', row_number() OVER (ORDER BY row_no)) AS job_id, 'board_feed' AS source,
        coalesce({non_blank("company")}, 'Unknown Company') AS company,
        coalesce({non_blank("job_title")}, 'Unknown Role') AS job_title,
        coalesce({non_blank("location")}, 'Unknown Location') AS location,
        {non_blank("skills")} AS skills, {non_blank("industry")} AS industry
    FROM board_feed)
SELECT row_no, {_CANONICAL_COLUMNS} FROM (
    SELECT *, concat_ws('. ', job_title || ' role', 'requiring skills: ' || skills,
        'seniority level: ' || experience_level, 'work mode/status: ' || employment_type, 'company: ' || company,
        'location: ' || location, 'industry: ' || industry) || '.' AS job_description
    FROM named JOIN ({FEED_RELATIVE_DATES}) USING (row_no) JOIN ({FEED_SALARY_PARSE}) USING (row_no)
    JOIN ({FEED_LABEL_NORMALIZE}) USING (row_no))
"""

_DUMP_SEARCH_COLUMNS = (
    "title",
    "tags_and_skills",
    "job_description",
    "experience",
    "location",
)

DUMP_RELEVANCE_FILTER = f"""
SELECT DISTINCT row_no, job_id, title, company_name
FROM (SELECT *, lower(concat_ws(' ', {", ".join(trim(f"coalesce({name}, '')") for name in _DUMP_SEARCH_COLUMNS)})) AS text
      FROM market_dump)
JOIN (SELECT term FROM term_lists WHERE list_name = 'dump_relevance' AND {non_blank("term")} IS NOT NULL)
    ON {contains_whole_word("text", "term")}
"""


def _parse_salary_cell(column: str, list_slice: str = "") -> str:
    amounts = _extract_amounts(column, r"[0-9][0-9,]*(?:\.[0-9]+)?", 0)
    amounts_lpa = _filter_salary_range(
        f"list_transform({amounts}{list_slice}, lambda amount: {_to_lpa('amount * rate')})",
        0.5,
    )
    return f"if(regexp_matches(lower({column}), 'lpa|lakh|lac'), {_extract_amounts(column, NUMBER, 0)}, {amounts_lpa})"


DUMP_SALARY_RESOLVE = f"""
SELECT row_no, {rounded("coalesce(low, list_min(in_text))")} AS salary_min_lpa,
    {rounded("coalesce(high, list_max(in_text))")} AS salary_max_lpa
FROM (
    SELECT row_no, {_parse_salary_cell("salary")} AS in_text,
        list_max({_parse_salary_cell("minimum_salary", "[1:1]")}) AS low,
        list_max({_parse_salary_cell("maximum_salary", "[1:1]")}) AS high
    FROM (SELECT *, CASE upper({trim("currency")}) WHEN 'USD' THEN 83 WHEN 'EUR' THEN 90 WHEN 'GBP' THEN 105
                    ELSE 1 END AS rate FROM market_dump))
"""

DUMP_EXPERIENCE_LEVEL = f"""
SELECT row_no, coalesce(CASE WHEN NOT isnan(minimum_experience) THEN minimum_experience END,
                        try_cast(regexp_extract(experience, '[0-9]+') AS DOUBLE)) AS min_years,
    if(lower({trim("experience")}) IN ('fresher', 'freshers', 'entry level'), 'Entry',
       {_years_to_experience_level("min_years")}) AS experience_level
FROM market_dump
"""

_DUMP_DESCRIPTION = f"""job_title || ' role. Required skills: ' || tags || '. Experience level: ' || experience_level
    || '. Employment type: full_time. Company: ' || company || '. Location: ' || location
    || '. Job description: ' || {_strip_html_tags("description")}"""

_DUMP_POSTINGS = f"""
SELECT *, 'full_time' AS employment_type, 'market_dump' AS source,
    trim({collapse_whitespace(_DUMP_DESCRIPTION)}) AS job_description
FROM (
    SELECT row_no, 'DUMP_' || coalesce(job_id::VARCHAR, 'UNKNOWN') AS job_id,
        coalesce({non_blank("company_name")}, 'Unknown Company') AS company,
        coalesce({non_blank("title")}, 'Unknown Role') AS job_title,
        coalesce({non_blank("location")}, 'Unknown Location') AS location,
        coalesce({trim("tags_and_skills")}, '') AS tags, job_description AS description
    FROM market_dump WHERE row_no IN (SELECT row_no FROM ({DUMP_RELEVANCE_FILTER})))
JOIN ({_parse_relative_dates("market_dump", "job_uploaded")}) USING (row_no)
JOIN ({DUMP_SALARY_RESOLVE}) USING (row_no) JOIN ({DUMP_EXPERIENCE_LEVEL}) USING (row_no)
"""

MARKET_DUMP_NORMALIZE = f"SELECT row_no, {_CANONICAL_COLUMNS} FROM ({_deduplicate_postings(_DUMP_POSTINGS, 'row_no')})"

_COMBINED = f"""
SELECT * FROM (
    SELECT 1 AS feed_no, * FROM ({MARKET_DUMP_NORMALIZE})
    UNION ALL BY NAME SELECT 2 AS feed_no, * FROM ({BOARD_FEED_NORMALIZE})
    UNION ALL BY NAME SELECT 3 AS feed_no, * FROM ({API_FEED_INGEST}))
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY feed_no, row_no, page_id, item_no) = 1
"""

COMBINE_EXTERNAL_SOURCES = f"SELECT {_CANONICAL_COLUMNS}, salary_source, experience_source, source_query FROM ({_COMBINED})"

ALL_FEEDS_SOURCE_MIX = f"""
SELECT source, count(*) AS postings, count(DISTINCT company) AS companies, count(DISTINCT location) AS locations,
    count(mid) AS salaried_postings, {rounded("avg(mid)")} AS avg_salary_lpa
FROM (SELECT *, coalesce((salary_min_lpa + salary_max_lpa) / 2, salary_min_lpa, salary_max_lpa) AS mid
      FROM ({distinct_clean_ads(_COMBINED, "feed_no, row_no, page_id, item_no")}))
GROUP BY ALL
"""
