"""Verify that reports built from shared summaries match those built directly from postings, with fewer scans."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, postings, utc
from vacantia.operators.summaries import Summaries, summarize
from vacantia.plans import market
from vacantia.sources.tables import read_table

SUMMARY_REPORTS = (
    "role_demand",
    "salary_by_role_experience",
    "monthly_role_demand",
    "skills_by_role",
    "role_skill_similarity",
    "statistical_tests_report",
)


def make_edge_case_ad(index: int) -> dict:
    def one_of(*values):
        return values[index % len(values)]

    return {
        "job_id": f"J{index // 2}" if index % 13 else None,
        "role_label": one_of(None, "", "Analyst", "Engineer"),
        "experience_level": one_of(None, "Entry", "Senior"),
        "posted_date": one_of(
            None,
            *map(utc, ("2025-01-01", "2025-01-31T23:59", "2025-02-01", "1969-12-31")),
        ),
        "salary_min_lpa": one_of(None, math.nan, -0.0, 0.0, 4.005, 9.0, 12.5),
        "salary_max_lpa": one_of(None, math.nan, 14.0, None, 20.01, 3.0),
        "skill_tags": one_of(
            None,
            "",
            "nan",
            "SQL",
            "SQL|SQL",
            " R |SQL",
            "R||Go",
            "Go",
            "Go|R|SQL",
            "|",
            "R",
        ),
    }


@pytest.mark.parametrize("ads", [0, 300])
def test_reports_from_summaries_match_reports_from_postings(spark, configure, ads):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    postings_df = postings(spark, [make_edge_case_ad(index) for index in range(ads)])
    postings_df = postings_df.union(postings_df.filter("row_no % 5 = 0"))
    aggregated = summarize(postings_df)
    unaggregated = Summaries(postings_df, postings_df, postings_df)
    for name in SUMMARY_REPORTS:
        build_report = market.POSTING_REPORTS[name]
        actual_df = build_report(postings_df, aggregated)
        expected_df = build_report(postings_df, unaggregated)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)


def test_write_reports_scans_postings_at_most_eleven_times(spark, small_data, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read(_row_no):
        rows_read.add(1)
        return True

    postings_df = read_table(spark, small_data, "postings")
    market.write_reports(postings_df.filter(count_read("row_no")), str(tmp_path))
    assert 0 < rows_read.value <= 11 * postings_df.count()
