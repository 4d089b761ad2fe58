"""Demand and salary reports over stored postings.

Every report uses map-side aggregation, and distinct counts shuffle on the value as well as the
grouping key, so a skewed group with a third of all rows costs no more than any other.
Null keys form their own group. ``by`` lists additional grouping columns, and ``decimals=None`` leaves
averages unrounded. Where noted, a report also accepts one of the ``summaries`` in place of the postings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vacantia.functions.dates import month_of
from vacantia.functions.expressions import ColumnOrName
from vacantia.functions.numbers import nan_to_null, stable_round
from vacantia.functions.salary import mid_salary
from vacantia.functions.text import tag_list
from vacantia.operators.ordering import rank_top_k, top_per_group

TOP_LOCATIONS = 20
TOP_COMPANIES = 25
TOP_SKILLS = 100
SKILLS_PER_ROLE = 15
SKILLS_PER_LOCATION = 10

# Number of postings or mentions aggregated into a summary row. This column name is reserved for summaries.
ROW_WEIGHT = "_stands_for"

# Per-posting measures that are averaged or ranked.
MEASURES: dict[str, Callable[[DataFrame], Column]] = {
    "min_lpa": lambda _: nan_to_null("salary_min_lpa"),
    "max_lpa": lambda _: nan_to_null("salary_max_lpa"),
    "mid_lpa": lambda _: mid_salary(),
    "skill_count": lambda postings: skill_count(postings),
}


def is_summary(df: DataFrame) -> bool:
    return ROW_WEIGHT in df.columns


def group_size(df: DataFrame) -> Column:
    """Count the rows in a group, or sum their weights if the input is a summary."""
    return F.zeroifnull(F.sum(ROW_WEIGHT)) if is_summary(df) else F.count("*")


def measure_column(postings: DataFrame, name: str) -> Column:
    """Return the column for one of the ``MEASURES``, from postings or from a summary grouped by that measure."""
    return F.col(name) if is_summary(postings) else MEASURES[name](postings)


def _posting_count(postings: DataFrame) -> Column:
    return group_size(postings).alias("postings")


def _mean(
    postings: DataFrame, measure: str, alias: str, decimals: int | None
) -> Column:
    if is_summary(postings):
        mean = F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"stated_{measure}"))
    else:
        mean = F.avg(measure_column(postings, measure))
    return (mean if decimals is None else stable_round(mean, decimals)).alias(alias)


def mention_sort_order() -> list[Column]:
    """Return the sort order for all skill rankings: most mentions first, then by name."""
    return [F.desc("mentions"), F.asc("skill")]


def skills_of(postings: DataFrame) -> Column:
    """Return a posting's skills as an array. ``skill_tags`` may be an array or a ``|``-delimited string."""
    is_array = isinstance(postings.schema["skill_tags"].dataType, ArrayType)
    return F.coalesce("skill_tags", F.array()) if is_array else tag_list("skill_tags")


def skill_count(postings: DataFrame) -> Column:
    return F.size(skills_of(postings))


def posted_month() -> Column:
    return month_of("posted_date").alias("month")


def mentions(postings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Explode postings into one row per skill mention, keeping ``columns``."""
    projected = postings.select(*columns, "skill_tags")
    return projected.withColumn("skill", F.explode(skills_of(postings))).drop(
        "skill_tags"
    )


def mention_counts(postings: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Count ``mentions`` per skill, overall or per group. Also accepts a ``mention_summary``."""
    if is_summary(postings):
        return postings.groupBy(*by, "skill").agg(
            group_size(postings).alias("mentions")
        )
    skill_mentions = mentions(postings, *by)
    return skill_mentions.groupBy(*skill_mentions.columns).agg(
        F.count("*").alias("mentions")
    )


def skill_facts(postings: DataFrame) -> DataFrame:
    """Build the skill fact table: one numbered row per mention, with the posting's ID, month, location and role."""
    posting_columns = ("job_id", "posted_date", "location", "job_title", "role_label")
    with_month = postings.select(
        "row_no", *posting_columns, posted_month(), "skill_tags"
    )
    exploded = with_month.select(
        "*", F.posexplode(skills_of(postings)).alias("index", "skill")
    )
    return exploded.select(
        "row_no",
        (F.col("index") + 1).alias("mention_no"),
        *posting_columns,
        "skill",
        "month",
    )


def role_demand(postings: DataFrame) -> DataFrame:
    """Return the posting count, mean salary and mean skill count per role. Also accepts a ``role_summary``."""
    return postings.groupBy("role_label").agg(
        _posting_count(postings),
        _mean(postings, "mid_lpa", "avg_salary_lpa", 2),
        _mean(postings, "skill_count", "avg_skill_count", 2),
    )


def location_demand(
    postings: DataFrame, *by: str, decimals: int | None = 2
) -> DataFrame:
    """Return the posting count, distinct company count and mean salary per location."""
    return postings.groupBy(*by, "location").agg(
        _posting_count(postings),
        F.count_distinct("company").alias("companies"),
        _mean(postings, "mid_lpa", "avg_salary_lpa", decimals),
    )


def top_locations(postings: DataFrame, limit: int = TOP_LOCATIONS) -> DataFrame:
    """Return the top locations by posting count."""
    return rank_top_k(
        location_demand(postings),
        [F.desc("postings"), F.asc_nulls_last("location")],
        limit,
    )


def company_demand(postings: DataFrame, *by: str) -> DataFrame:
    """Count postings and distinct roles per company."""
    by_company = postings.groupBy(*by, "company")
    return by_company.agg(
        _posting_count(postings), F.count_distinct("role_label").alias("role_variety")
    )


def top_companies(postings: DataFrame, limit: int = TOP_COMPANIES) -> DataFrame:
    """Return the top companies by posting count."""
    return rank_top_k(
        company_demand(postings),
        [F.desc("postings"), F.asc_nulls_last("company")],
        limit,
    )


def salary_by_role_experience(
    postings: DataFrame, *by: str, decimals: int | None = 2
) -> DataFrame:
    """Average the non-null min, max and mid salaries per role and experience level. Also accepts a ``role_summary``."""
    return postings.groupBy(*by, "role_label", "experience_level").agg(
        _posting_count(postings),
        _mean(postings, "min_lpa", "avg_min_lpa", decimals),
        _mean(postings, "max_lpa", "avg_max_lpa", decimals),
        _mean(postings, "mid_lpa", "avg_mid_lpa", decimals),
    )


def monthly_role_demand(postings: DataFrame, *by: str) -> DataFrame:
    """Count dated postings per month and role. Also accepts a streaming DataFrame or a ``role_summary``."""
    dated_postings = postings.filter(F.col("posted_date").isNotNull())
    return dated_postings.groupBy(*by, posted_month(), "role_label").agg(
        _posting_count(postings)
    )


def source_profile(
    postings: DataFrame, *by: str, decimals: int | None = 2
) -> DataFrame:
    """Return the posting count, distinct company and location counts, and salary statistics per source."""
    return postings.groupBy(*by, "source").agg(
        _posting_count(postings),
        F.count_distinct("company").alias("companies"),
        F.count_distinct("location").alias("locations"),
        F.count(mid_salary()).alias("salaried_postings"),
        _mean(postings, "mid_lpa", "avg_salary_lpa", decimals),
    )


def source_mix(postings: DataFrame, *by: str, decimals: int | None = 2) -> DataFrame:
    """Return the posting count, distinct company and location counts, and mean salary per source."""
    return source_profile(postings, *by, decimals=decimals).drop("salaried_postings")


def top_skills(postings: DataFrame, limit: int = TOP_SKILLS) -> DataFrame:
    """Return the most mentioned skills, with the distinct job count for each."""
    by_skill = mentions(postings, "job_id").groupBy("skill")
    counts = by_skill.agg(
        F.count("*").alias("mentions"),
        F.count_distinct("job_id").alias("unique_postings"),
    )
    return rank_top_k(counts, mention_sort_order(), limit)


def skills_by_role(postings: DataFrame, limit: int = SKILLS_PER_ROLE) -> DataFrame:
    """Return the most mentioned skills per role. Also accepts a ``mention_summary``."""
    return top_per_group(
        mention_counts(postings, "role_label"),
        ["role_label"],
        mention_sort_order(),
        limit,
    )


def skills_by_location(
    postings: DataFrame, limit: int = SKILLS_PER_LOCATION
) -> DataFrame:
    """Return the most mentioned skills per location."""
    return top_per_group(
        mention_counts(postings, "location"), ["location"], mention_sort_order(), limit
    )


def skills_by_role_with_size(
    postings: DataFrame, limit: int = SKILLS_PER_ROLE
) -> DataFrame:
    """Compute ``skills_by_role`` and each role's posting count (``role_postings``) in a single pass.

    A null sentinel skill is appended to every posting. It ranks first, and its count gives the role's total.
    """
    skills = F.array_append(skills_of(postings), F.lit(None).cast("string"))
    grouped = postings.select("role_label", F.explode(skills).alias("skill")).groupBy(
        "role_label", "skill"
    )
    order = [F.col("skill").isNotNull(), *mention_sort_order()]
    ranked = top_per_group(
        grouped.agg(F.count("*").alias("mentions")),
        ["role_label"],
        order,
        limit + 1,
        "place",
    )
    role_total = F.first("mentions").over(
        Window.partitionBy("role_label").orderBy("place")
    )
    with_totals = ranked.withColumns(
        {"role_postings": role_total, "rank_no": F.col("place") - 1}
    )
    return with_totals.filter(F.col("skill").isNotNull()).drop("place")


def monthly_skill_demand(postings: DataFrame) -> DataFrame:
    """Count mentions and distinct jobs per month and skill. Undated mentions are grouped under a null month."""
    by_month = mentions(postings, posted_month(), "job_id").groupBy("month", "skill")
    return by_month.agg(
        F.count("*").alias("mentions"), F.count_distinct("job_id").alias("postings")
    )
