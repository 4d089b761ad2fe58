"""Skill extraction and role assignment in DuckDB SQL, using brute-force matching of every phrase to every text."""

from vacantia.queries.cleaning_sql import CLEAN_POSTING_TEXT, CLEAN_POSTINGS
from vacantia.queries.feeds_sql import API_FEED_INGEST, distinct_clean_ads
from vacantia.queries.shared_sql import (
    clean,
    non_blank,
    rounded,
    terms,
    trim,
    contains_whole_word,
)

_SKILL_NAME_CHARS = "A-Za-z0-9+#"

_ALIASES = f"""
SELECT * FROM (
    SELECT skill_no, canonical_skill, category, generate_subscripts(listed, 1) AS alias_no,
        {trim("unnest(listed)")} AS alias
    FROM (SELECT *, [canonical_skill] || string_split(coalesce(aliases, ''), '|') AS listed FROM skill_taxonomy))
WHERE alias <> ''
"""


def _matches(ads_sql: str, text_column: str) -> str:
    return f"""
    SELECT row_no, canonical_skill AS skill, category, alias, text
    FROM (SELECT row_no, lower({text_column}) AS text FROM ({ads_sql})) JOIN ({_ALIASES}) ON {contains_whole_word("text", "alias", _SKILL_NAME_CHARS)}
    QUALIFY row_number() OVER (PARTITION BY row_no, canonical_skill ORDER BY skill_no, alias_no) = 1"""


def _extract_skills(ads_sql: str) -> str:
    return f"""
    SELECT row_no, coalesce(string_agg(skill, '|' ORDER BY category, skill), '') AS extracted_skills,
        count(skill)::INT AS skill_count
    FROM (SELECT row_no FROM ({ads_sql})) LEFT JOIN ({_matches(ads_sql, "full_text")}) USING (row_no) GROUP BY row_no"""


def _roles_by_keywords(ads_sql: str) -> str:
    return f"""
    SELECT row_no, role_no, count(*)::INT AS hits,
        least(0.55 + 0.1 * count(*), 0.95)::DOUBLE AS occupation_confidence
    FROM (SELECT row_no, lower(full_text) AS text FROM ({ads_sql}))
    JOIN (SELECT role_no, {non_blank("unnest(string_split(role_keywords, '|'))")} AS keyword FROM occupation_taxonomy)
        ON {contains_whole_word("text", "keyword")}
    GROUP BY row_no, role_no QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY count(*) DESC, role_no) = 1"""


def _roles_by_similarity(ads_sql: str) -> str:
    return f"""
    WITH profiles AS (
        SELECT role_no, concat_ws(' ', role_label, occupation_family, role_keywords, core_skills) AS text
        FROM occupation_taxonomy),
    unmatched AS (
        SELECT row_no, full_text AS text FROM ({ads_sql}) ANTI JOIN ({_roles_by_keywords(ads_sql)}) USING (row_no)),
    profile_terms AS ({terms("profiles", "role_no")}),
    idfs AS (
        SELECT term, 1 + ln((1 + (SELECT count(*) FROM profiles)) / (1 + count(DISTINCT role_no))) AS idf
        FROM profile_terms GROUP BY term),
    role_vectors AS (
        SELECT role_no, term, sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY role_no)) AS role_weight
        FROM profile_terms JOIN idfs USING (term) GROUP BY role_no, term),
    ad_vectors AS (
        SELECT row_no, term, sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY row_no)) AS ad_weight
        FROM ({terms("unmatched", "row_no")}) JOIN idfs USING (term) GROUP BY row_no, term),
    cosines AS (
        SELECT row_no, role_no, sum(ad_weight * role_weight) AS cosine
        FROM ad_vectors JOIN role_vectors USING (term) GROUP BY ALL
        UNION ALL SELECT row_no, (SELECT min(role_no) FROM profiles), 0 FROM unmatched)
    SELECT row_no, min(role_no) AS role_no, round(max(cosine), 4) AS occupation_confidence
    FROM (SELECT * FROM cosines QUALIFY cosine >= max(cosine) OVER (PARTITION BY row_no) - 1e-12) GROUP BY row_no"""


def _enrich_ads(ads_sql: str) -> str:
    clean_ads_sql = "SELECT * FROM clean_ads"
    return f"""
    WITH clean_ads AS MATERIALIZED ({ads_sql})
    SELECT * FROM clean_ads JOIN ({_extract_skills(clean_ads_sql)}) USING (row_no)
    JOIN (SELECT * EXCLUDE (hits), 'keyword_rules' AS mapping_method FROM ({_roles_by_keywords(clean_ads_sql)})
          UNION ALL SELECT *, 'tfidf_similarity' FROM ({_roles_by_similarity(clean_ads_sql)})) USING (row_no)
    JOIN occupation_taxonomy USING (role_no)"""


SKILL_MATCH_EVIDENCE = f"""
SELECT row_no, skill, category, alias AS matched_alias,
    length(regexp_extract(text, '(?s)^(|.*?[^{_SKILL_NAME_CHARS}])' || regexp_escape(lower(alias)) || '($|[^{_SKILL_NAME_CHARS}])', 1))::INT
        AS start_pos,
    (start_pos + length(alias))::INT AS end_pos
FROM ({_matches("SELECT * FROM raw_postings", "description")})
"""

EXTRACT_POSTING_SKILLS = _extract_skills(CLEAN_POSTING_TEXT)

SKILL_CATEGORY_COUNTS = f"""
SELECT row_no, category,
    'skillcat_' || trim(regexp_replace(lower(category), '[^a-z0-9]+', '_', 'g'), '_') AS feature_name,
    count(skill)::INT AS skills
FROM (SELECT row_no, unnest((SELECT list(DISTINCT category) FROM skill_taxonomy)) AS category FROM raw_postings)
LEFT JOIN ({_matches(CLEAN_POSTING_TEXT, "full_text")}) USING (row_no, category) GROUP BY ALL
"""

OCCUPATION_BY_RULES = f"""
SELECT row_no, role_label, occupation_family, hits, occupation_confidence
FROM ({_roles_by_keywords(CLEAN_POSTING_TEXT)}) JOIN occupation_taxonomy USING (role_no)
"""

OCCUPATION_BY_SIMILARITY = f"""
SELECT row_no, role_label, occupation_family, occupation_confidence
FROM ({_roles_by_similarity(CLEAN_POSTING_TEXT)}) JOIN occupation_taxonomy USING (role_no)
"""

ENRICH_POSTINGS = f"""
SELECT row_no, job_id, posted_date, company, job_title, location, experience_level, salary_mid_lpa,
    extracted_skills, skill_count, role_label, occupation_family, occupation_confidence, mapping_method,
    core_skills AS core_skills_for_role,
    job_title || ' ' || job_description || ' ' || replace(extracted_skills, '|', ' ') AS text_for_model
FROM ({_enrich_ads(CLEAN_POSTINGS)})
"""

OCCUPATION_MAPPING_REVIEW = f"""
SELECT min(row_no) AS first_row_no, job_title, role_label, occupation_family, occupation_confidence,
    mapping_method, count(*) AS postings
FROM ({ENRICH_POSTINGS}) GROUP BY ALL ORDER BY first_row_no LIMIT 40
"""

_LABELLED_ADS = f"""
SELECT row_no, role_label AS chosen, trim({clean("job_title")} || ' ' || {clean("job_description")}) AS full_text
FROM postings WHERE role_label IS NOT NULL
"""

OCCUPATION_MAPPING_ACCURACY = f"""
SELECT *, {rounded("100 * agreed / postings")} AS agreed_pct FROM (
    SELECT role_label, mapping_method, count(*) AS postings, count(*) FILTER (role_label = chosen) AS agreed
    FROM ({_enrich_ads(_LABELLED_ADS)}) GROUP BY ALL)
"""

_CLEAN_LIVE_ADS = f"""
SELECT row_number() OVER (ORDER BY page_id, item_no) AS row_no, full_text
FROM ({distinct_clean_ads(API_FEED_INGEST, "page_id, item_no")})
"""

LIVE_SKILLS_BY_ROLE = f"""
SELECT role_label, skill, count(*) AS mentions, role_postings,
    row_number() OVER (PARTITION BY role_label ORDER BY count(*) DESC, skill)::INT AS rank_no
FROM (SELECT *, unnest(string_split(extracted_skills, '|')) AS skill
      FROM (SELECT *, count(*) OVER (PARTITION BY role_label) AS role_postings FROM ({_enrich_ads(_CLEAN_LIVE_ADS)})))
WHERE skill <> '' GROUP BY role_label, skill, role_postings QUALIFY rank_no <= 15
"""


def _normalize_token(text: str) -> str:
    return rf"lower(regexp_replace({text}, '[^\pL\pN]', '', 'g'))"


CANDIDATE_SKILLS_CANONICAL = f"""
WITH known AS (
    SELECT {_normalize_token("alias")} AS token, arg_max({trim("canonical_skill")}, skill_no) AS skill FROM ({_ALIASES})
    WHERE {non_blank("canonical_skill")} IS NOT NULL AND (alias_no = 1 OR lower(alias) NOT IN ('nan', 'none', 'null'))
    GROUP BY ALL),
short_forms AS (
    SELECT term AS token, min(maps_to) AS short_for FROM term_lists WHERE list_name = 'skill_fallback' GROUP BY ALL),
entries AS (
    SELECT *, {_normalize_token("entry")} AS token FROM (
        SELECT candidate_id, {non_blank("unnest(regexp_split_to_array(coalesce(current_skills, ''), '[|,]'))")} AS entry
        FROM candidates))
SELECT candidate_id, count(entry)::INT AS entered,
    list_sort(list_distinct(list(coalesce(skill, short_for, entry)))) AS skills
FROM entries LEFT JOIN known USING (token) LEFT JOIN short_forms USING (token) GROUP BY candidate_id
"""
