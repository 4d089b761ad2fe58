"""Batch skill-gap recommendations for candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.expressions import let
from vacantia.functions.numbers import stable_round
from vacantia.operators.ordering import top_per_group
from vacantia.operators.reports import mention_sort_order, mention_counts, posted_month
from vacantia.operators.trends import (
    EMERGING_GROWTH_THRESHOLD,
    compute_unrounded_trends,
    build_monthly_series,
)
from vacantia.sources.scratch import materialize

MAX_RECOMMENDED_SKILLS = 20
TOP_PRIORITY_SKILLS = 3

# The reason shown for each priority, in display order.
PRIORITY_REASONS = {
    "High": "The role asks for this skill and demand for it is growing fast.",
    "Medium": "This is among the skills that the role asks for most.",
    "Low": "The role asks for this skill less often than for its others.",
    "Already Strong": "Your profile covers this skill.",
}
HIGH, MEDIUM, LOW, ALREADY_STRONG = range(len(PRIORITY_REASONS))


def role_curricula(
    postings: DataFrame, max_skills: int = MAX_RECOMMENDED_SKILLS
) -> DataFrame:
    """Return one row per lower-cased ``role`` with a ``curriculum`` of its top skills, their trends and urgency."""
    counts = materialize(
        mention_counts(postings, F.lower("role_label").alias("role"), posted_month())
    )

    def sum_mentions_by(group_col: str) -> DataFrame:
        return (
            counts.dropna(subset=group_col)
            .groupBy(group_col, "skill")
            .agg(F.sum("mentions").alias("mentions"))
        )

    trends = compute_unrounded_trends(
        build_monthly_series(sum_mentions_by("month"))
    ).select("skill", "trend_label", "growth_score")
    top_skills = top_per_group(
        sum_mentions_by("role"),
        ["role"],
        mention_sort_order(),
        max_skills,
        "demand_rank",
    )
    skill_trends = top_skills.join(trends, "skill", "left").fillna(
        {"trend_label": "Stable", "growth_score": 1.0}
    )
    urgency = (
        F.when(F.col("growth_score") >= EMERGING_GROWTH_THRESHOLD, HIGH)
        .when(
            F.col("mentions") >= F.median("mentions").over(Window.partitionBy("role")),
            MEDIUM,
        )
        .otherwise(LOW)
    )
    growth = stable_round(F.col("growth_score"), 3).alias("growth_score")
    entry = F.struct(
        "urgency", "demand_rank", "skill", "mentions", "trend_label", growth
    )
    by_role = skill_trends.withColumn("urgency", urgency).groupBy("role")
    return by_role.agg(F.sort_array(F.collect_list(entry)).alias("curriculum"))


def learning_plans(candidates: DataFrame, curricula: DataFrame) -> DataFrame:
    """Build each candidate's ``plan``: the target role's curriculum, with their existing skills sorted last.

    ``candidates`` must have ``target_role`` and a ``skills`` array. Each plan is sorted within its row, so
    the candidates are not shuffled unless the curricula are too large to broadcast.
    """

    def build_plan(candidate_skills: Column) -> Column:
        def adjust_urgency(entry: Column) -> Column:
            has_skill = F.array_contains(candidate_skills, F.lower(entry["skill"]))
            return entry.withField(
                "urgency", F.when(has_skill, ALREADY_STRONG).otherwise(entry["urgency"])
            )

        return F.sort_array(
            F.transform(F.coalesce("curriculum", F.array()), adjust_urgency)
        )

    joined_df = candidates.join(
        materialize(curricula), F.lower("target_role") == F.col("role"), "left"
    )
    return joined_df.select(
        "candidate_id", let(F.transform("skills", F.lower), build_plan).alias("plan")
    )


def skill_gap_recommendations(plans: DataFrame) -> DataFrame:
    """Explode plans into one row per candidate and recommended skill, ranked in learning order."""
    steps = plans.select(
        "candidate_id", F.posexplode_outer("plan").alias("index", "step")
    ).dropna(subset="index")
    urgency = F.col("step.urgency")
    return steps.select(
        "candidate_id",
        "step.skill",
        "step.mentions",
        "step.trend_label",
        "step.growth_score",
        F.lit(list(PRIORITY_REASONS))[urgency].alias("priority"),
        (F.col("index") + 1).alias("advice_rank"),
        F.lit(list(PRIORITY_REASONS.values()))[urgency].alias("reason"),
    )


def gap_summary(plans: DataFrame) -> DataFrame:
    """Return one row per candidate with skill counts by priority and the top high-priority skills."""

    def filter_steps(urgency: int) -> Column:
        return F.filter("plan", lambda step: step["urgency"] == urgency)

    urgency_by_column = {
        "high_gaps": HIGH,
        "medium_gaps": MEDIUM,
        "low_gaps": LOW,
        "already_strong": ALREADY_STRONG,
    }
    return plans.select(
        "candidate_id",
        *(
            F.size(filter_steps(urgency)).alias(name)
            for name, urgency in urgency_by_column.items()
        ),
        F.slice(filter_steps(HIGH)["skill"], 1, TOP_PRIORITY_SKILLS).alias(
            "learn_first"
        ),
    )
