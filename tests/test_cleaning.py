"""Tests for schema alignment, job ID assignment and data profiling."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_input_rows,
    table,
    collect_sorted_tuples,
    utc,
)
from vacantia.errors import SchemaError
from vacantia.operators import cleaning, quality
from vacantia.queries.cleaning import data_quality_approx

VALID_DESCRIPTION = "a description of enough length"
RAW_SCHEMA = "row_no bigint, job_id string, title string, description string"


def test_renames_column_aliases_and_fills_missing_columns_with_defaults(spark):
    raw_df = spark.createDataFrame(
        [(1, "Dev", VALID_DESCRIPTION, "Acme", "x")],
        ["row_no", " Job Title", "job-description", "Company Name", "Source"],
    )
    (row,) = collect_dicts(cleaning.clean_postings(raw_df))
    assert (row["job_title"], row["job_description"], row["job_id"]) == (
        "Dev",
        VALID_DESCRIPTION,
        "LOCAL000001",
    )
    assert (row["company"], row["location"], row["source"], row["posted_date"]) == (
        "Unknown",
        "Unknown",
        "local_csv",
        None,
    )
    assert (row["Company Name"], row["Source_raw"]) == ("Acme", "x")


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ("row_no bigint, title string", "job_description"),
        (f"{RAW_SCHEMA}, city string, location string", "location"),
    ],
)
def test_rejects_missing_or_ambiguous_columns(spark, schema, message):
    with pytest.raises(SchemaError, match=message):
        cleaning.clean_postings(table(spark, schema, []))


def test_cleaning_preserves_typed_columns_in_non_utc_session(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    posted_at = utc("2024-05-31 23:59:59.123456")
    raw_df = table(
        spark,
        f"{RAW_SCHEMA}, posted_date timestamp, salary_min_lpa double",
        [{"posted_date": posted_at, "salary_min_lpa": 1e7}],
    )
    assert collect_sorted_tuples(
        cleaning.clean_rows(raw_df), "posted_date", "salary_mid_lpa"
    ) == [(posted_at, 1e7)]


def test_regenerates_ids_only_when_null_id_remains_after_cleaning(spark):
    rows = [
        {"row_no": 5, "job_id": "A", "title": "one", "description": VALID_DESCRIPTION},
        {
            "row_no": 7,
            "job_id": None,
            "title": "<b>one</b>",
            "description": VALID_DESCRIPTION,
        },
        {"row_no": 8, "job_id": None, "title": "short", "description": "too short"},
        {
            "row_no": 2**40,
            "job_id": "A",
            "title": "two",
            "description": VALID_DESCRIPTION,
        },
    ]

    def get_job_ids(raw_rows, **options):
        return [
            job_id
            for _, job_id in collect_sorted_tuples(
                cleaning.clean_postings(table(spark, RAW_SCHEMA, raw_rows), **options),
                "row_no",
                "job_id",
            )
        ]

    assert get_job_ids(rows) == ["A", "A"]
    rows.append(
        {
            "row_no": 9,
            "job_id": None,
            "title": "three",
            "description": VALID_DESCRIPTION,
        }
    )
    assert get_job_ids(rows) == ["LOCAL000001", "LOCAL000002", "LOCAL000003"]
    assert get_job_ids(rows, keep_given_ids=True) == ["A", "LOCAL000002", "A"]


def test_deduplication_key_respects_column_boundaries(spark):
    rows = [
        {"company": company, "title": title, "description": VALID_DESCRIPTION}
        for company, title in (("ab", "c"), ("a", "bc"))
    ]
    assert (
        cleaning.clean_postings(
            table(spark, f"{RAW_SCHEMA}, company string", rows)
        ).count()
        == 2
    )


def test_profile_handles_any_column_name_and_type(spark):
    df = spark.createDataFrame(
        [(["a, b"], True, "x" * 99), (["a", "b"], None, "x" * 100)],
        ["a.list", "fl`ag", "text"],
    )
    assert collect_sorted_tuples(quality.profile_columns(df)) == [
        ("a.list", "array<string>", 0, 0.0, 2),
        ("fl`ag", "boolean", 1, 50.0, 1),
        ("text", "string", 0, 0.0, 2),
    ]


def test_approximate_profile_is_exact_on_small_input(spark, data):
    rows = read_input_rows(data, "raw_postings")
    report = collect_dicts(data_quality_approx(spark, data))
    assert len(report) == 13 * len({row["source"] for row in rows})
    for stats in report:
        values = [
            row[stats["column_name"]]
            for row in rows
            if row["source"] == stats["source"]
        ]
        expected = (len(values), values.count(None), len(set(values) - {None}))
        assert (
            stats["row_count"],
            stats["missing_count"],
            stats["unique_values"],
        ) == expected


def test_approximate_profile_is_within_tolerance_and_independent_of_partitioning(spark):
    df = spark.range(300_000).withColumn("source", F.lit("only"))
    profile_df = quality.estimate_profile(df.repartition(7))
    assert_same_rows(profile_df, quality.estimate_profile(df.coalesce(1)))
    assert dict(collect_sorted_tuples(profile_df, "column_name", "unique_values")) == {
        "id": pytest.approx(300_000, rel=0.03),
        "source": 1,
    }
