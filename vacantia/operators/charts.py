"""Aggregations for the dashboard's salary and skill charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.expressions import nested_literal
from vacantia.functions.salary import mid_salary
from vacantia.operators.ordering import rank_top_k, top_per_group
from vacantia.operators.reports import (
    mention_sort_order,
    mention_counts,
    salary_by_role_experience,
)
from vacantia.sources.scratch import materialize

# Axis position of each experience level. Unlisted levels default to Mid.
LEVEL_ORDINALS = {
    "Entry": 0,
    "Junior": 1,
    "Mid": 2,
    "Senior": 3,
    "Lead": 4,
    "Principal": 5,
    "Unknown": 6,
}

# Minimum marker size, and the extra size given to the largest group.
SMALLEST_MARKER, MARKER_RANGE = 7, 16


def salary_landscape(postings: DataFrame) -> DataFrame:
    """Compute mean salary per role and level, with each role's unweighted mean across levels and a marker size."""
    salaried_df = postings.filter(mid_salary().isNotNull())
    salary_stats = salary_by_role_experience(salaried_df, decimals=None).drop(
        "avg_min_lpa", "avg_max_lpa"
    )
    role_mean = F.avg("avg_mid_lpa").over(Window.partitionBy("role_label"))
    ordinal = F.try_element_at(
        nested_literal(LEVEL_ORDINALS, "map<string,int>"), "experience_level"
    )
    # Referencing the same aggregates as salary_stats lets Spark reuse its shuffle instead of rescanning the input.
    max_postings = salary_stats.agg(
        F.max(F.struct("postings", "avg_mid_lpa"))["postings"]
    ).scalar()
    return salary_stats.withColumns(
        {
            "role_avg_lpa": F.when(F.col("role_label").isNotNull(), role_mean),
            "level_ordinal": F.coalesce(ordinal, F.lit(LEVEL_ORDINALS["Mid"])),
            "marker_size": SMALLEST_MARKER
            + MARKER_RANGE * F.col("postings") / max_postings,
        }
    )


def top_paying_segments(postings: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top (role, level) pairs and top locations by mean salary, computed in a single pass."""
    segments = F.stack(
        F.lit(2),
        F.lit("role_level"),
        "role_label",
        "experience_level",
        F.lit("location"),
        "location",
        F.lit(None),
    ).alias("segment_type", "segment", "experience_level")
    means = (
        postings.filter(mid_salary().isNotNull())
        .select(mid_salary().alias("salary"), segments)
        .groupBy("segment_type", "segment", "experience_level")
        .agg(
            F.count("*").alias("salaried_postings"),
            F.avg("salary").alias("avg_salary_lpa"),
        )
    )
    # Compare means at 6 decimals so that floating-point summation order does not affect tie-breaking.
    order = [
        F.round("avg_salary_lpa", 6).desc(),
        F.asc_nulls_last("segment"),
        F.asc_nulls_last("experience_level"),
    ]
    return top_per_group(means, ["segment_type"], order, limit).select(
        "segment_type", "rank_no", *means.columns[1:]
    )


def skill_location_matrix(postings: DataFrame, max_locations: int = 12) -> DataFrame:
    """Build a zero-filled heat map of mentions for all skills across the first ``max_locations`` locations by name."""
    counts = materialize(
        mention_counts(postings.filter(F.col("location").isNotNull()), "location")
    )
    locations = [
        row.location
        for row in counts.select("location")
        .distinct()
        .orderBy("location")
        .take(max_locations)
    ]
    cell = F.when(F.col("location").isin(locations), F.struct("location", "mentions"))
    by_skill = counts.groupBy("skill").agg(
        F.map_from_entries(F.collect_list(cell)).alias("cells")
    )
    grid = by_skill.withColumn(
        "location", F.explode(nested_literal(locations, "array<string>"))
    )
    mentions = F.coalesce(F.try_element_at("cells", "location"), F.lit(0))
    return grid.select("location", "skill", mentions.alias("mentions"))


def role_skill_cloud(
    postings: DataFrame, max_roles: int = 7, max_skills: int = 6
) -> DataFrame:
    """Return the top roles by total skill mentions, each with its top skills."""
    counts = mention_counts(
        postings.filter(F.col("role_label").isNotNull()), "role_label"
    )
    totals = counts.groupBy("role_label").agg(F.sum("mentions").alias("role_mentions"))
    top_roles = rank_top_k(
        totals, [F.desc("role_mentions"), "role_label"], max_roles, "role_rank"
    )
    top_skills = top_per_group(
        counts, ["role_label"], mention_sort_order(), max_skills, "skill_rank"
    )
    joined_df = top_skills.join(top_roles, "role_label")
    return joined_df.select(
        "role_label", "skill", "mentions", "role_mentions", "role_rank", "skill_rank"
    )
