"""Dashboard queries: scopes, filter facets, search, charts and skill-gap advice."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import advice, charts, explorer, quality, scopes
from vacantia.plans import dashboard
from vacantia.sources.scratch import scratch_path
from vacantia.sources.tables import read_repartitioned, read_table, table_path

# Saved search phrase and facet filters for the explorer page.
SEARCH_PHRASE = "Z++"
EXPLORER_FACETS = {
    "role_label": ("Insight Scientist", "Metrics Analyst", "Dataflow Engineer"),
    "location": ("Velmapur", "Korvanagar", "Émbaru"),
    "experience_level": (),
}


def scope_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each of the five source scopes."""
    return scopes.scope_overview(read_repartitioned(spark, data_dir, "postings"))


def scoped_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine views for all five scopes and return them as one table."""
    return dashboard.publish_views(
        spark, table_path(data_dir, "postings"), scratch_path(spark, "reports")
    )


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of salary and experience level for each source."""
    return quality.field_coverage(read_table(spark, data_dir, "postings"), "source")


def facet_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent values of each facet column."""
    return explorer.facet_values(read_table(spark, data_dir, "postings"))


def posting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings that contain the saved search phrase."""
    matches = explorer.search(read_table(spark, data_dir, "postings"), SEARCH_PHRASE)
    return matches.select("row_no", "job_id", "job_title", "company", "location")


def explorer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all postings that match the saved filters to CSV, and return the first 500 with overall totals."""
    postings_path = table_path(data_dir, "postings")
    return dashboard.export_matches(
        spark, postings_path, EXPLORER_FACETS, scratch_path(spark, "explorer")
    ).select(
        "row_no",
        "job_id",
        "posted_date",
        "company",
        "job_title",
        "location",
        "role_label",
        "experience_level",
        "salary_mid_lpa",
        "matching_postings",
        "matching_companies",
        "avg_salary_lpa",
    )


def salary_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate salaries by role and experience level for the overview charts."""
    return charts.salary_landscape(read_table(spark, data_dir, "postings"))


def top_paying_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (role, experience level) pairs and the top ten locations by average salary."""
    return charts.top_paying_segments(read_table(spark, data_dir, "postings"))


def skill_location_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-filled heat map of skill mentions for the first twelve locations by name."""
    return charts.skill_location_matrix(read_repartitioned(spark, data_dir, "postings"))


def role_skill_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven roles by skill mentions, each with its top six skills."""
    return charts.role_skill_cloud(read_repartitioned(spark, data_dir, "postings"))


_ADVICE_INPUTS = ("candidates", "postings", "skill_taxonomy", "term_lists")


def skill_gap_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top 20 skills for each candidate's target role, with trend and priority."""
    input_paths = (table_path(data_dir, name) for name in _ADVICE_INPUTS)
    return dashboard.write_skill_gap_advice(
        spark, *input_paths, scratch_path(spark, "advice")
    )


def skill_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's skill-gap counts by priority and the three skills to learn first."""
    input_dfs = (read_table(spark, data_dir, name) for name in _ADVICE_INPUTS)
    return advice.gap_summary(
        dashboard.build_learning_plans(*input_dfs, advice.MAX_RECOMMENDED_SKILLS)
    )
