"""Streaming jobs, each backfilled from a stored table in arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.plans.incremental import split_into_equal_loads
from vacantia.queries.folder import NUM_LOADS
from vacantia.queries.models import train_and_save_role_classifier
from vacantia.sources.scratch import scratch_path
from vacantia.sources.tables import read_repartitioned
from vacantia.streaming.demand import MonthlyRoleDemand, MonthlySkillDemand
from vacantia.streaming.live_ads import LiveAds
from vacantia.streaming.role_answers import RoleScoringStream


def _create_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "landing"), scratch_path(spark, "stream")


def _read_as_loads(
    spark: SparkSession, data_dir: str, table_name: str, arrival_col: str
) -> list[DataFrame]:
    return split_into_equal_loads(
        read_repartitioned(spark, data_dir, table_name),
        F.unix_micros(arrival_col),
        NUM_LOADS,
    )


def stream_monthly_role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all postings and return the stored posting counts per month and role."""
    return MonthlyRoleDemand(spark, *_create_stream_paths(spark)).backfill(
        _read_as_loads(spark, data_dir, "postings", "loaded_at")
    )


def stream_monthly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all postings and return the stored mention and distinct job counts per month and skill."""
    return MonthlySkillDemand(spark, *_create_stream_paths(spark)).backfill(
        _read_as_loads(spark, data_dir, "postings", "loaded_at")
    )


def stream_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all API search pages and return the stored fresh, deduplicated live ads."""
    ads = LiveAds(spark, *_create_stream_paths(spark)).backfill(
        _read_as_loads(spark, data_dir, "api_pages", "fetched_at")
    )
    return ads.select(
        "job_id",
        "page_id",
        "item_no",
        "posted_date",
        "company",
        "job_title",
        "location",
        "employment_type",
        "experience_level",
        "salary_min_lpa",
        "salary_max_lpa",
        "salary_source",
    )


def stream_role_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all scoring requests through the saved classifier and return the stored predictions."""
    scoring_stream = RoleScoringStream(
        spark,
        *_create_stream_paths(spark),
        train_and_save_role_classifier(spark, data_dir)
    )
    return scoring_stream.backfill(
        _read_as_loads(spark, data_dir, "score_requests", "received_at")
    )
