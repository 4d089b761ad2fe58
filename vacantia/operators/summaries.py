"""Materialized aggregates shared by reports and hypothesis tests to avoid rescanning the postings.

Each takes one scan, and its size scales with the number of roles, months, skills or distinct salaries. Distinct job
and company counts are not additive across groups, so reports that need them read the postings directly.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.operators.reports import (
    MEASURES,
    ROW_WEIGHT,
    measure_column,
    is_summary,
    mention_counts,
    posted_month,
)
from vacantia.session import run_concurrently
from vacantia.sources.scratch import materialize


@dataclass(frozen=True)
class Summaries:
    """The ``role_summary``, ``mention_summary`` and ``salary_summary`` of the same postings."""

    roles: DataFrame
    mentions: DataFrame
    salaries: DataFrame


def role_summary(postings: DataFrame) -> DataFrame:
    """Count postings by role, level and month, with the earliest ``posted_date`` and each measure's sum and count."""
    totals = postings.groupBy("role_label", "experience_level", posted_month()).agg(
        F.count("*").alias(ROW_WEIGHT),
        F.min("posted_date").alias("posted_date"),
        *(
            F.sum(measure_column(postings, name)).alias(f"sum_{name}")
            for name in MEASURES
        ),
        *(
            F.count(measure_column(postings, name)).alias(f"stated_{name}")
            for name in MEASURES
        ),
    )
    return materialize(totals.drop("month"))


def mention_summary(postings: DataFrame) -> DataFrame:
    """Count mentions by role and skill. Input that is already a summary is returned unchanged."""
    if is_summary(postings):
        return postings
    return materialize(
        mention_counts(postings, "role_label").withColumnRenamed("mentions", ROW_WEIGHT)
    )


def salary_summary(postings: DataFrame) -> DataFrame:
    """Count postings with a non-null salary by role, ``skill_count`` and ``mid_lpa``."""
    measures = (
        measure_column(postings, name).alias(name)
        for name in ("skill_count", "mid_lpa")
    )
    with_salary = postings.select("role_label", *measures).filter(
        F.col("mid_lpa").isNotNull()
    )
    return materialize(
        with_salary.groupBy(*with_salary.columns).agg(F.count("*").alias(ROW_WEIGHT))
    )


def summarize(postings: DataFrame) -> Summaries:
    """Build all three summaries concurrently."""
    tasks = (
        partial(build, postings)
        for build in (role_summary, mention_summary, salary_summary)
    )
    return Summaries(*run_concurrently(postings.sparkSession, *tasks))
