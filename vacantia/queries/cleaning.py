"""Queries that load, clean and profile posting files."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.operators import cleaning, quality, uploads
from vacantia.operators.ordering import ARRIVAL
from vacantia.plans import feeds, incremental
from vacantia.sources.schemas import POSTING_COLUMNS
from vacantia.sources.scratch import materialize, scratch_path
from vacantia.sources.tables import read_repartitioned, read_table, table_path

# Raw postings arrive in yearly loads; these are the start timestamps of the second and third loads.
LOAD_STARTS = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2026, 1, 1, tzinfo=UTC))


def tidy_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast every raw row, without removing duplicates or short ads."""
    return cleaning.clean_rows(read_repartitioned(spark, data_dir, "raw_postings"))


def csv_upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed CSV file, reporting its aligned header, its records and whether it can be loaded."""
    return uploads.validate_uploads(read_repartitioned(spark, data_dir, "csv_uploads"))


def csv_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all valid CSV files into the canonical columns, as strings."""
    return feeds.load_uploads(
        spark, table_path(data_dir, "csv_uploads"), scratch_path(spark, "uploads")
    ).table


def csv_upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected CSV files and records, each with its rejection reason."""
    return uploads.rejected_records(
        uploads.read_records(read_repartitioned(spark, data_dir, "csv_uploads"))
    )


def append_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uploaded postings to the base postings, unchanged, and number the rows in that order."""
    uploaded_df = materialize(
        uploads.filter_valid_records(
            uploads.read_records(read_repartitioned(spark, data_dir, "csv_uploads"))
        )
    )
    union_df = cleaning.union_sources(
        read_table(spark, data_dir, "raw_postings"), [uploaded_df]
    )
    return union_df.join(cleaning.arrival_row_numbers(union_df, "seq"), ARRIVAL).select(
        "seq", "origin", *POSTING_COLUMNS
    )


def clean_posting_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup, links and unwanted characters from every raw title and description."""
    return tidy_postings(spark, data_dir).select(
        "row_no", "job_title", "job_description", "full_text"
    )


def normalize_posting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every raw row's labels, inferring a blank experience level from the ad text."""
    label_columns = (
        "company",
        "location",
        "employment_type",
        "experience_level",
        "experience_inferred",
    )
    return tidy_postings(spark, data_dir).select("row_no", *label_columns)


def parse_dates_and_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw row's date and salaries. Unparseable values become null."""
    salary_columns = ("salary_min_lpa", "salary_max_lpa", "salary_mid_lpa")
    return tidy_postings(spark, data_dir).select(
        "row_no", "posted_date", *salary_columns
    )


def dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw row as kept, duplicate or too short, and identify its first occurrence."""
    return cleaning.judge_copies(tidy_postings(spark, data_dir))


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw postings, returning one typed row with an ID per ad."""
    cleaned = cleaning.clean_postings(
        read_repartitioned(spark, data_dir, "raw_postings")
    )
    return cleaned.select("row_no", *POSTING_COLUMNS, "salary_mid_lpa", "full_text")


def incremental_posting_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw postings one yearly load at a time and return the resulting table of cleaned ads."""
    loads = incremental.split_into_loads(
        read_repartitioned(spark, data_dir, "raw_postings"),
        F.col("loaded_at"),
        LOAD_STARTS,
    )
    ads = incremental.merge_posting_loads(
        spark, loads, scratch_path(spark, "clean-ads")
    )
    ad_columns = ("job_id", "company", "job_title", "location", "salary_mid_lpa")
    return ads.select("row_no", *ad_columns, "first_loaded_at", "last_loaded_at")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the stored postings: data type, missing count and exact distinct count."""
    return quality.profile_columns(read_repartitioned(spark, data_dir, "postings"))


def data_quality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw postings by source: missing count and approximate distinct count."""
    return quality.estimate_profile(read_table(spark, data_dir, "raw_postings"))
