"""Explicit schemas for the input tables, to avoid schema inference on read."""

POSTINGS = (
    "row_no bigint, loaded_at timestamp, job_id string, posted_date timestamp, company string, "
    "job_title string, location string, employment_type string, experience_level string, "
    "salary_min_lpa double, salary_max_lpa double, job_description string, source string, "
    "role_label string, skill_tags string"
)
RAW_POSTINGS = (
    "row_no bigint, loaded_at timestamp, job_id string, posted string, company_name string, title string, "
    "city string, employment_type string, experience_level string, salary_min string, salary_max string, "
    "description string, source string"
)
CSV_UPLOADS = "upload_id bigint, landed_at timestamp, file_name string, csv_text string"
API_PAGES = (
    "page_id bigint, fetched_at timestamp, country string, search_query string, search_location string, "
    "page_no int, results_per_page int, max_days_old int, payload string"
)
BOARD_FEED = (
    "row_no bigint, job_title string, seniority_level string, status string, company string, "
    "location string, post_date string, industry string, salary string, skills string"
)
MARKET_DUMP = (
    "row_no bigint, title string, job_id bigint, currency string, job_uploaded string, company_name string, "
    "tags_and_skills string, experience string, salary string, location string, company_id bigint, "
    "reviews_count int, aggregate_rating double, job_description string, minimum_salary string, "
    "maximum_salary string, minimum_experience double, maximum_experience double"
)
CANDIDATES = "candidate_id bigint, candidate_name string, target_role string, current_skills string"
SCORE_REQUESTS = (
    "request_id bigint, received_at timestamp, endpoint string, job_text string, role_label string, "
    "location string, experience_level string, skill_count int"
)
SKILL_TAXONOMY = (
    "skill_no bigint, canonical_skill string, category string, aliases string, skill_type string, "
    "is_emerging_ai_skill boolean"
)
OCCUPATION_TAXONOMY = "role_no bigint, occupation_family string, role_label string, role_keywords string, core_skills string"
TERM_LISTS = "list_name string, term string, maps_to string"

# For exports with varying headers. Only the sort key is declared; the consuming job resolves and casts the rest.
ORDERED_ROWS = "row_no bigint"

BY_TABLE = {
    "postings": POSTINGS,
    "raw_postings": RAW_POSTINGS,
    "csv_uploads": CSV_UPLOADS,
    "api_pages": API_PAGES,
    "board_feed": BOARD_FEED,
    "market_dump": MARKET_DUMP,
    "candidates": CANDIDATES,
    "score_requests": SCORE_REQUESTS,
    "skill_taxonomy": SKILL_TAXONOMY,
    "occupation_taxonomy": OCCUPATION_TAXONOMY,
    "term_lists": TERM_LISTS,
}

# The canonical columns that every feed is normalized to.
POSTING_COLUMNS = (
    "job_id",
    "posted_date",
    "company",
    "job_title",
    "location",
    "employment_type",
    "experience_level",
    "salary_min_lpa",
    "salary_max_lpa",
    "job_description",
    "source",
)
