"""Test reports against hand-computed results on a small dataset that includes ties, null groups and NaN."""

import json
from math import nan

import pytest

from tests.support import collect_sorted_tuples, utc, write_table
from vacantia.queries import dashboard, enrichment, feeds, reports, trends

COLUMNS = "job_id posted_date company location role_label experience_level salary_min_lpa salary_max_lpa source"
JANUARY = utc("2024-01-31 23:59")
MARCH = utc("2024-03-01")
POSTINGS = [
    (
        "J1",
        JANUARY,
        "Acme",
        "Pune",
        "Dev",
        "Mid",
        4.0,
        8.0,
        "live",
        "SQL| Go |SQL",
        "Coder",
    ),
    (
        "J1",
        JANUARY,
        "Z++ Ltd",
        "Pune",
        "Dev",
        "Mid",
        nan,
        10.0,
        "live",
        "SQL|nan",
        "Coder",
    ),
    ("J2", MARCH, "Acme", None, "Dev", "Lead", 20.0, None, "sample", "Go", "Cook"),
    ("J3", None, None, "Agra", None, None, None, nan, None, "Go|R", None),
]
ADS = [
    {
        "id": 1,
        "title": "Senior coder",
        "description": "Full-time work with SQL for 9 LPA",
        "company": "Acme",
    },
    {"id": 1, "title": "Copy", "contract_type": "Permanent"},
    {
        "id": 2,
        "title": "Cook",
        "description": "A remote kitchen run on SQL and Go",
        "salary_min": 500000,
    },
]

EXPECTED = {
    reports.role_demand: [(None, 1, None, 2.0), ("Dev", 3, 12.0, 1.67)],
    reports.location_demand: [
        (None, 1, 1, 20.0),
        ("Agra", 1, 0, None),
        ("Pune", 2, 2, 8.0),
    ],
    reports.top_locations: [
        (None, 1, 1, 20.0, 3),
        ("Agra", 1, 0, None, 2),
        ("Pune", 2, 2, 8.0, 1),
    ],
    reports.top_companies: [(None, 1, 0, 3), ("Acme", 2, 1, 1), ("Z++ Ltd", 1, 1, 2)],
    reports.salary_by_role_experience: [
        (None, None, 1, None, None, None),
        ("Dev", "Lead", 1, 20.0, None, 20.0),
        ("Dev", "Mid", 2, 4.0, 9.0, 8.0),
    ],
    reports.monthly_role_demand: [("2024-01", "Dev", 2), ("2024-03", "Dev", 1)],
    reports.source_mix: [
        (None, 1, 0, 1, None),
        ("live", 2, 2, 1, 8.0),
        ("sample", 1, 1, 0, 20.0),
    ],
    reports.top_skills: [("Go", 3, 3, 1), ("R", 1, 1, 3), ("SQL", 3, 1, 2)],
    reports.skills_by_role: [
        (None, "Go", 1, 1),
        (None, "R", 1, 2),
        ("Dev", "Go", 2, 2),
        ("Dev", "SQL", 3, 1),
    ],
    reports.skills_by_location: [
        (None, "Go", 1, 1),
        ("Agra", "Go", 1, 1),
        ("Agra", "R", 1, 2),
        ("Pune", "Go", 1, 2),
        ("Pune", "SQL", 3, 1),
    ],
    reports.monthly_skill_demand: [
        (None, "Go", 1, 1),
        (None, "R", 1, 1),
        ("2024-01", "Go", 1, 1),
        ("2024-01", "SQL", 3, 1),
        ("2024-03", "Go", 1, 1),
    ],
    reports.skill_fact_table: [
        (1, 1, "J1", JANUARY, "Pune", "Coder", "Dev", "SQL", "2024-01"),
        (1, 2, "J1", JANUARY, "Pune", "Coder", "Dev", "Go", "2024-01"),
        (1, 3, "J1", JANUARY, "Pune", "Coder", "Dev", "SQL", "2024-01"),
        (2, 1, "J1", JANUARY, "Pune", "Coder", "Dev", "SQL", "2024-01"),
        (3, 1, "J2", MARCH, None, "Cook", "Dev", "Go", "2024-03"),
        (4, 1, "J3", None, "Agra", None, None, "Go", None),
        (4, 2, "J3", None, "Agra", None, None, "R", None),
    ],
    dashboard.scope_overview: [
        ("all", 4, 1, 2, 2, 12.0),
        ("live_api", 2, 1, 1, 2, 8.0),
        ("market_dump", 0, 0, 0, 0, None),
        ("real", 2, 1, 1, 2, 8.0),
        ("synthetic_sample", 1, 1, 0, 1, 20.0),
    ],
    dashboard.field_coverage: [
        (None, 1, 0, 1, 0.0, 0, 1, 0.0),
        ("live", 2, 2, 0, 100.0, 2, 0, 100.0),
        ("sample", 1, 1, 0, 100.0, 1, 0, 100.0),
    ],
    dashboard.posting_search: [(2, "J1", "Coder", "Z++ Ltd", "Pune")],
    dashboard.salary_landscape: [
        ("Dev", "Lead", 1, 20.0, 14.0, 4, 15.0),
        ("Dev", "Mid", 2, 8.0, 14.0, 2, 23.0),
    ],
    dashboard.top_paying_segments: [
        ("location", 1, None, None, 1, 20.0),
        ("location", 2, "Pune", None, 2, 8.0),
        ("role_level", 1, "Dev", "Lead", 1, 20.0),
        ("role_level", 2, "Dev", "Mid", 2, 8.0),
    ],
    dashboard.skill_location_matrix: [
        *[("Agra", "Go", 1), ("Agra", "R", 1), ("Agra", "SQL", 0)],
        *[("Pune", "Go", 1), ("Pune", "R", 0), ("Pune", "SQL", 3)],
    ],
    dashboard.role_skill_cloud: [("Dev", "Go", 2, 5, 1, 2), ("Dev", "SQL", 3, 5, 1, 1)],
    feeds.api_employment_type: [
        (1, 1, "full_time"),
        (2, 1, "permanent"),
        (3, 1, "remote"),
    ],
    feeds.api_ingest_coverage: [
        ("a", 2, 2, 2, 1, 1, 1, 0, 1, 100.0, 50.0),
        ("b", 1, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    ],
    enrichment.live_skills_by_role: [
        ("Chef", "Go", 1, 1, 1),
        ("Chef", "SQL", 1, 1, 2),
        ("Dev", "SQL", 1, 1, 1),
    ],
    enrichment.occupation_mapping_accuracy: [
        ("Chef", "keyword_rules", 1, 0, 0),
        ("Dev", "keyword_rules", 2, 2, 100),
    ],
    enrichment.occupation_mapping_review: [
        (1, "Cook and coder", "Dev", "Work", 0.65, "keyword_rules", 2)
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("by_hand")
    columns = [*COLUMNS.split(), "skill_tags", "job_title"]
    write_table(data_dir, "postings", [dict(zip(columns, row)) for row in POSTINGS])
    request = {
        "country": "in",
        "fetched_at": MARCH,
        "page_no": 1,
        "results_per_page": 1,
        "max_days_old": 9,
    }
    pages = [
        request | {"search_query": term, "payload": json.dumps({"results": [ad]})}
        for term, ad in zip("aba", ADS)
    ]
    write_table(data_dir, "api_pages", pages)
    write_table(
        data_dir,
        "raw_postings",
        [{"title": "Cook and coder", "description": letter * 30} for letter in "aab"],
    )
    write_table(
        data_dir,
        "skill_taxonomy",
        [{"canonical_skill": name, "category": "Code"} for name in ("SQL", "Go")],
    )
    roles = [
        {"role_label": "Dev", "role_keywords": "coder"},
        {"role_label": "Chef", "role_keywords": "cook"},
    ]
    write_table(
        data_dir,
        "occupation_taxonomy",
        [role | {"occupation_family": "Work"} for role in roles],
    )
    write_table(data_dir, "term_lists", [])
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, folder, query):
    assert collect_sorted_tuples(query(spark, folder)) == EXPECTED[query]


def test_facets_include_nulls_and_break_ties_by_name(spark, folder):
    locations_df = dashboard.facet_value_counts(spark, folder).filter(
        "facet = 'location'"
    )
    assert collect_sorted_tuples(
        locations_df, "rank_no", "facet_value", "postings"
    ) == [(1, "Pune", 2), (2, "Agra", 1), (3, "N/A", 1)]


def test_monthly_panel_fills_gaps_and_includes_undated_skills(spark, folder):
    panel = collect_sorted_tuples(
        trends.skill_monthly_panel(spark, folder),
        "skill",
        "month",
        "mentions",
        "rolling_3m",
        "lag_2",
    )
    assert panel[3:] == [
        *[
            ("R", "2024-01", 0, 0.0, 0),
            ("R", "2024-02", 0, 0.0, 0),
            ("R", "2024-03", 0, 0.0, 0),
        ],
        *[
            ("SQL", "2024-01", 3, 3.0, 0),
            ("SQL", "2024-02", 0, 1.5, 0),
            ("SQL", "2024-03", 0, 1.0, 3),
        ],
    ]


def test_page_upsert_keeps_last_page_when_fetch_times_tie(spark, folder):
    assert collect_sorted_tuples(
        feeds.api_page_store_upsert(spark, folder), "page_id", "ads"
    ) == [(2, 1), (3, 1)]
