"""Core demand and salary reports on the postings table."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import reports
from vacantia.sources.tables import read_repartitioned, read_table


def skill_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per skill mention, with the posting's month, location and role."""
    return reports.skill_facts(read_repartitioned(spark, data_dir, "postings"))


def role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count, mean salary and mean skill count per role."""
    return reports.role_demand(read_repartitioned(spark, data_dir, "postings"))


def location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count, distinct company count and mean salary per location."""
    return reports.location_demand(read_table(spark, data_dir, "postings"))


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 locations by posting count."""
    return reports.top_locations(read_table(spark, data_dir, "postings"))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 companies by posting count, with the distinct role count for each."""
    return reports.top_companies(read_table(spark, data_dir, "postings"))


def salary_by_role_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean minimum, maximum and midpoint salary per role and experience level."""
    return reports.salary_by_role_experience(read_table(spark, data_dir, "postings"))


def monthly_role_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per month and role, excluding those without a date."""
    return reports.monthly_role_demand(read_table(spark, data_dir, "postings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting, company and location counts and the mean salary per source."""
    return reports.source_mix(read_table(spark, data_dir, "postings"))


def top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 skills by mention count, with the distinct job count for each."""
    return reports.top_skills(read_repartitioned(spark, data_dir, "postings"))


def skills_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 skills by mention count for each role."""
    return reports.skills_by_role(read_repartitioned(spark, data_dir, "postings"))


def skills_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 skills by mention count for each location."""
    return reports.skills_by_location(read_repartitioned(spark, data_dir, "postings"))


def monthly_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions and distinct jobs per month and skill."""
    return reports.monthly_skill_demand(read_repartitioned(spark, data_dir, "postings"))
