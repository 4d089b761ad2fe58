"""Individual transformations and end-to-end jobs for the live feed, job board export and market dump."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.functions.dates import resolve_posting_age
from vacantia.functions.labels import normalize_board_employment, normalize_board_level
from vacantia.functions.salary import salary_in_any_currency
from vacantia.operators import (
    cleaning,
    explorer,
    live_feed,
    merging,
    reports,
    static_feeds,
)
from vacantia.operators.phrases import terms_of
from vacantia.plans import feeds, incremental, refresh
from vacantia.queries.folder import FEEDS_SNAPSHOT_DATE, NUM_LOADS, feed_paths
from vacantia.session import run_concurrently
from vacantia.sources.schemas import POSTING_COLUMNS
from vacantia.sources.scratch import materialize, scratch_path
from vacantia.sources.tables import read_repartitioned, read_table, table_path

# Saved facet filters and search phrase for the live feed explorer.
LIVE_FACETS = {
    "source_query": (),
    "salary_source": ("text_derived",),
    "experience_level": ("Senior", "Lead"),
}
LIVE_PHRASE = "engineer"

_SALARY_COLUMNS = ("salary_min_lpa", "salary_max_lpa", "salary_source")


def _ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_feed.flatten_pages(read_repartitioned(spark, data_dir, "api_pages"))


def _deduplicate_ads(ads: DataFrame, *columns: str) -> DataFrame:
    """Select the ad key and the given columns, dropping duplicates from redelivered pages."""
    return ads.select("page_id", "item_no", *columns).distinct()


def _read_relevant_dump_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    keywords = terms_of(read_table(spark, data_dir, "term_lists"), "dump_relevance")
    return static_feeds.filter_relevant_ads(
        read_repartitioned(spark, data_dir, "market_dump"), keywords
    )


def live_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized, deduplicated live postings without writing them."""
    return merging.without_repeats(live_feed.normalize_ads(_ads(spark, data_dir)))


def api_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw API pages into one row per ad."""
    ad_columns = (
        "job_id",
        "posted_date",
        "company",
        "job_title",
        "location",
        "job_description",
        "category",
    )
    return _deduplicate_ads(
        _ads(spark, data_dir),
        *ad_columns,
        "source_query",
        "source_location",
        "redirect_url"
    )


def api_unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API pages rejected during ingestion, with the rejection reason."""
    return live_feed.unreadable_pages(read_repartitioned(spark, data_dir, "api_pages"))


def api_salary_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the salary range from each live ad's text."""
    return _deduplicate_ads(
        live_feed.with_salary_from_text(_ads(spark, data_dir)), *_SALARY_COLUMNS
    )


def api_salary_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each live ad's salary from the API fields, falling back to its text, and keep the raw amounts."""
    raw_salary_columns = (
        "salary_is_predicted",
        "api_salary_min_raw",
        "api_salary_max_raw",
    )
    return _deduplicate_ads(
        live_feed.with_salary(_ads(spark, data_dir)),
        *_SALARY_COLUMNS,
        *raw_salary_columns
    )


def api_experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each live ad's experience level from seniority keywords, falling back to required years."""
    return _deduplicate_ads(
        live_feed.with_experience(_ads(spark, data_dir)),
        "experience_level",
        "experience_source",
    )


def api_employment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each live ad's employment type from its contract fields and text."""
    return _deduplicate_ads(
        live_feed.with_employment_type(_ads(spark, data_dir)), "employment_type"
    )


def api_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the normalized, deduplicated live postings."""
    return feeds.ingest_live_feed(
        spark, table_path(data_dir, "api_pages"), scratch_path(spark, "live-feed")
    ).table


def api_ingest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ad counts, salary coverage and experience coverage per search query."""
    coverage_columns = (
        "job_id",
        "job_title",
        "company",
        "location",
        "source_query",
        "salary_source",
        "experience_level",
    )
    fetched = materialize(
        _deduplicate_ads(
            live_feed.normalize_ads(_ads(spark, data_dir)), *coverage_columns
        )
    )
    return live_feed.query_coverage(fetched, merging.without_repeats(fetched))


def live_feed_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter live postings by the saved facets and phrase: senior or lead engineers with text-derived salaries."""
    filtered = explorer.search(
        explorer.filter_by_facets(live_postings(spark, data_dir), LIVE_FACETS),
        LIVE_PHRASE,
    )
    return filtered.select(
        "job_id",
        "job_title",
        "company",
        "location",
        "experience_level",
        *_SALARY_COLUMNS,
        "source_query"
    )


def api_page_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert API pages in incremental loads and return the latest valid response per search request."""
    loads = incremental.split_into_equal_loads(
        read_table(spark, data_dir, "api_pages"), F.col("page_id"), NUM_LOADS
    )
    latest_responses = incremental.merge_page_loads(
        spark, loads, scratch_path(spark, "page-store")
    )
    return latest_responses.select("request_key", "page_id", "fetched_at", "ads")


def feed_relative_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the board feed's relative dates, such as "17 days ago", against the snapshot date."""
    resolved_date = resolve_posting_age("post_date", FEEDS_SNAPSHOT_DATE)
    return (
        read_repartitioned(spark, data_dir, "board_feed")
        .withColumn("dated", resolved_date)
        .select("row_no", "dated.*")
    )


def feed_salary_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the board feed's salary strings into ranges in LPA."""
    parsed = read_repartitioned(spark, data_dir, "board_feed").withColumn(
        "salary", salary_in_any_currency("salary")
    )
    return parsed.select("row_no", "salary.*").withColumnRenamed("rule", "salary_rule")


def feed_label_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the board feed's seniority and work mode values to canonical labels."""
    level = normalize_board_level("seniority_level")
    employment = normalize_board_employment("status")
    board = read_table(spark, data_dir, "board_feed")
    return board.select(
        "row_no", level.alias("experience_level"), employment.alias("employment_type")
    )


def board_feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the normalized board feed postings."""
    export_path = table_path(data_dir, "board_feed")
    return feeds.normalize_board_export(
        spark, export_path, FEEDS_SNAPSHOT_DATE, scratch_path(spark, "board")
    ).table


def dump_relevance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market dump ads with a whole-word match on a relevance keyword."""
    return _read_relevant_dump_ads(spark, data_dir).select(
        "row_no", "job_id", "title", "company_name"
    )


def dump_salary_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each market dump ad's salary bounds in LPA."""
    resolved = static_feeds.with_dump_salary(
        read_repartitioned(spark, data_dir, "market_dump")
    )
    return resolved.select("row_no", "salary_min_lpa", "salary_max_lpa")


def dump_experience_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each market dump ad's minimum required years and experience level."""
    with_experience = static_feeds.with_dump_experience(
        read_table(spark, data_dir, "market_dump")
    )
    return with_experience.select("row_no", "min_years", "experience_level")


def market_dump_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the relevant market dump postings, normalized and deduplicated."""
    dump_path = table_path(data_dir, "market_dump")
    term_lists_path = table_path(data_dir, "term_lists")
    return feeds.normalize_market_dump(
        spark,
        dump_path,
        term_lists_path,
        FEEDS_SNAPSHOT_DATE,
        scratch_path(spark, "dump"),
    ).table


def combine_external_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the union of all three normalized feeds, deduplicated by job ID."""
    output_dir = scratch_path(spark, "external")
    normalized = refresh.normalize_feeds(
        spark, feed_paths(data_dir), table_path(data_dir, "term_lists"), output_dir
    )
    combined = feeds.combine_sources(
        spark, [feed.path for feed in normalized], output_dir
    )
    return combined.table.select(
        *POSTING_COLUMNS, "salary_source", "experience_source", "source_query"
    )


def all_feeds_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize postings, companies, locations and salaries per feed after normalizing, combining and cleaning."""
    dump, board, live = run_concurrently(
        spark,
        lambda: static_feeds.normalize_dump_rows(
            _read_relevant_dump_ads(spark, data_dir), FEEDS_SNAPSHOT_DATE
        ),
        lambda: static_feeds.normalize_board_feed(
            read_repartitioned(spark, data_dir, "board_feed"), FEEDS_SNAPSHOT_DATE
        ),
        lambda: live_postings(spark, data_dir),
    )
    combined = merging.combine_feeds([merging.without_repeats(dump), board, live])
    return reports.source_profile(cleaning.distinct_ads(cleaning.clean_rows(combined)))


def working_set_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the working set: all live ads plus a sample of 1000 relevant static ads."""
    postings_path = table_path(data_dir, "postings")
    term_lists_path = table_path(data_dir, "term_lists")
    sample = feeds.sample_working_set(
        spark, postings_path, term_lists_path, scratch_path(spark, "working-set")
    ).table
    return sample.select(
        "row_no",
        "job_id",
        "origin",
        "source",
        "job_title",
        "salary_min_lpa",
        "job_description",
    )
