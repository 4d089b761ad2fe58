"""Hypothesis tests and role similarity on the postings table."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import similarity, statistics
from vacantia.sources.tables import read_repartitioned, read_table


def skill_count_salary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between a posting's skill count and its salary."""
    return statistics.skill_count_correlation(
        read_repartitioned(spark, data_dir, "postings")
    )


def role_salary_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether salaries differ between roles."""
    return statistics.role_salary_difference(read_table(spark, data_dir, "postings"))


def role_experience_independence_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether experience level is independent of role."""
    return statistics.role_experience_independence(
        read_table(spark, data_dir, "postings")
    )


def skill_salary_premium_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether salaries differ between jobs with and without each of the top 10 skills."""
    return statistics.skill_salary_premiums(
        read_repartitioned(spark, data_dir, "postings")
    )


def statistical_tests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hypothesis test results in one human-readable table."""
    return statistics.tests_report(read_table(spark, data_dir, "postings"))


def role_skill_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of skill mention counts for each pair of roles."""
    return similarity.role_similarity(read_repartitioned(spark, data_dir, "postings"))
