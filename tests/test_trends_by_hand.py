"""Check trend, skill gap and feed reports against hand-computed results, covering ties, nulls and boundary cases."""

import json
import math

import pytest

from tests.support import collect_sorted_tuples, utc, write_table
from vacantia.queries import dashboard, feeds, trends

# Mentions from January to June. Go and Rust tie, R is one below the leader threshold, and C is too rare for a trend.
MENTIONS = {
    "Go": [0, 0, 0, 10, 10, 10],
    "Rust": [0, 0, 0, 10, 10, 10],
    "Perl": [15, 15, 0, 0, 0, 0],
    "SQL": [6, 6, 6, 6, 6, 6],
    "R": [0, 0, 0, 0, 0, 29],
    "C": [1, 0, 0, 0, 0, 0],
}
CANDIDATES = [("DEV", "rust"), ("Dev", None), (None, "Go"), (" Dev", "Go")]

# The last three ads are excluded from all counts: a duplicate, one with no date, and one that is too short.
RAW_ADS = [
    ("2024-01-31", "The first ad that asks for SQL"),
    *(
        ("2024-03-01", f"Ad number {index} that asks for SQL and Go")
        for index in range(4)
    ),
    ("2024-01-31", "The first ad that asks for SQL"),
    (None, "An undated ad that asks for SQL and Go"),
    ("2024-05-01", "SQL and Go"),
]
LIVE_ADS = [
    {
        "id": 1,
        "title": "Senior engineer",
        "description": "This work pays 10-12 LPA in all",
    },
    {
        "id": 2,
        "title": "Lead engineer",
        "description": "This work has a stated pay",
        "salary_min": 5,
        "salary_max": 7,
    },
    {
        "id": 3,
        "title": "Junior engineer",
        "description": "This work pays 3-5 LPA in all",
    },
    {"id": 4, "title": "Senior cook", "description": "This work pays 6-8 LPA in all"},
]

EXPECTED = {
    trends.trend_leaders: [
        ("Declining", 1, "Perl", 30, 0.0625, 1, 4),
        ("Emerging", 1, "Go", 30, 11.0, 2, 4),
        ("Emerging", 2, "Rust", 30, 11.0, 2, 4),
    ],
    trends.trend_label_counts: [("Declining", 1), ("Emerging", 2), ("Stable", 1)],
    trends.raw_text_to_skill_trends: [
        ("SQL", 5, 1.0, 1.667, 1.5, 1.3333, "Stable", "2024-03")
    ],
    dashboard.skill_gap_summary: [
        (1, 2, 2, 1, 1, ["Go", "R"]),
        (2, 3, 2, 1, 0, ["Go", "Rust", "R"]),
        (3, 0, 0, 0, 0, []),
        (4, 0, 0, 0, 0, []),
    ],
    feeds.live_feed_explorer: [
        (
            "API_1",
            "Senior engineer",
            "Acme",
            "Pune",
            "Senior",
            10.0,
            12.0,
            "text_derived",
            "q",
        )
    ],
    feeds.all_feeds_source_mix: [
        ("board_feed", 1, 1, 1, 0, None),
        ("live_api", 4, 1, 1, 4, 7.0),
        ("market_dump", 1, 1, 1, 1, 4.0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    def make_posting(month: int) -> dict:
        tags = "|".join(
            skill
            for skill, counts in MENTIONS.items()
            for _ in range(counts[month - 1])
        )
        return {
            "job_id": f"J{month}",
            "posted_date": utc(f"2024-0{month}-15"),
            "role_label": "Dev",
            "skill_tags": tags,
        }

    payload = json.dumps(
        {"results": [ad | {"company": "Acme", "location": "Pune"} for ad in LIVE_ADS]}
    )
    salary = {"currency": "INR", "minimum_salary": "300000", "maximum_salary": "500000"}
    tables = {
        "postings": [make_posting(month) for month in range(1, 7)],
        "candidates": [
            {"target_role": role, "current_skills": skills}
            for role, skills in CANDIDATES
        ],
        "raw_postings": [
            {"title": "Coder", "posted": day, "description": text}
            for day, text in RAW_ADS
        ],
        "skill_taxonomy": [
            {"canonical_skill": skill, "category": "Code"} for skill in MENTIONS
        ],
        "term_lists": [{"list_name": "dump_relevance", "term": "data"}],
        "api_pages": [{"search_query": "q", "payload": payload}],
        "board_feed": [{"job_title": "Analyst", "company": "Acme"}] * 2,
        "market_dump": [{"job_id": 1, "title": "Data clerk"} | salary] * 2
        + [{"job_id": 2, "title": "Cook"} | salary],
    }
    data_dir = tmp_path_factory.mktemp("trends_by_hand")
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, folder, query):
    assert collect_sorted_tuples(query(spark, folder)) == EXPECTED[query]


def test_forecast_fits_each_skill_independently_with_year_9999_outlier(spark, tmp_path):
    ads = [("2024-01-01", "A|B|C|D|E"), ("2024-02-01", "B|B|E|E"), ("9999-12-30", "C")]
    write_table(
        tmp_path,
        "postings",
        [
            {"job_id": day, "posted_date": utc(day), "skill_tags": tags}
            for day, tags in ads
        ],
    )
    fits = {
        skill: fit
        for skill, *fit in collect_sorted_tuples(
            trends.forecast_model_fit(spark, str(tmp_path))
        )
    }
    assert sorted(fits) == list("ABCDE") and all(
        math.isfinite(value) for fit in fits.values() for value in fit
    )
    assert fits["A"] == fits["D"] != fits["B"] == fits["E"]
