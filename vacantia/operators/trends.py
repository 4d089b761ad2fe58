"""Monthly time series and trend classification for skill demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.dates import month_label, month_number
from vacantia.functions.expressions import nested_literal
from vacantia.functions.numbers import stable_round
from vacantia.operators.ordering import top_per_group
from vacantia.operators.reports import mention_counts, posted_month
from vacantia.sources.scratch import materialize

# Minimum mentions required to compute a skill's trend and to list it as a trend leader, respectively.
TREND_MIN_SUPPORT = 5
LEADER_MIN_SUPPORT = 30

# Inclusive growth thresholds for labelling a rising skill Emerging and a falling skill Declining.
EMERGING_GROWTH_THRESHOLD = 1.5
DECLINING_GROWTH_THRESHOLD = 0.75


def build_monthly_series(monthly_demand: DataFrame) -> DataFrame:
    """Aggregate a (month, skill, mentions) table into one zero-filled ``series`` of mentions per skill.

    Every series spans the table's first month (numbered ``first_month``) to its last, so row size is
    bounded by the date range. Undated mentions are ignored. The input is scanned twice, so it should
    be materialized.
    """
    counts = monthly_demand.select(
        "skill", month_number("month").alias("month"), "mentions"
    )
    min_month, max_month = counts.agg(F.min("month"), F.max("month")).first()
    has_month = F.col("month").isNotNull()
    by_skill = counts.groupBy("skill").agg(
        F.map_from_entries(
            F.collect_list(F.when(has_month, F.struct("month", "mentions")))
        ).alias("by_month"),
        F.sum(F.when(has_month, F.col("mentions")).otherwise(0)).alias(
            "total_mentions"
        ),
    )
    first_month = F.lit(min_month).cast("int")
    last_month = F.lit(max_month).cast("int")
    series = F.transform(
        F.sequence(first_month, last_month),
        lambda month: F.coalesce(F.try_element_at("by_month", month), F.lit(0)),
    )
    return by_skill.filter(first_month.isNotNull()).select(
        "skill",
        "total_mentions",
        first_month.alias("first_month"),
        series.cast("array<bigint>").alias("series"),
    )


def build_skill_series(postings: DataFrame) -> DataFrame:
    """Build each skill's monthly mention series from stored postings. See ``build_monthly_series``."""
    return build_monthly_series(materialize(mention_counts(postings, posted_month())))


def build_monthly_panel(series: DataFrame) -> DataFrame:
    """Explode the series to one row per skill and month, with rolling means, three-month change and two lags."""
    months = series.select(
        "skill",
        "first_month",
        F.posexplode_outer("series").alias("month_index", "mentions"),
    )
    skill_window = Window.partitionBy("skill").orderBy("month_index")
    smoothed = months.select(
        "skill",
        month_label(F.col("first_month") + F.col("month_index")).alias("month"),
        "month_index",
        "mentions",
        *(
            F.avg("mentions")
            .over(skill_window.rowsBetween(1 - span, 0))
            .alias(f"rolling_{span}m")
            for span in (3, 6)
        ),
    )
    pct_change = (
        F.try_divide("rolling_3m", F.lag("rolling_3m", 3).over(skill_window)) - 1
    )
    return smoothed.select(
        "*",
        F.coalesce(pct_change, F.lit(0.0)).alias("pct_change_3m"),
        *(
            F.lag("mentions", offset, 0).over(skill_window).alias(f"lag_{offset}")
            for offset in (1, 2)
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def compute_unrounded_trends(
    series: DataFrame, min_support: int = TREND_MIN_SUPPORT
) -> DataFrame:
    """Compute unrounded early and recent means, slope, growth and trend label for skills meeting ``min_support``.

    Growth compares the last 25% of the months (at least three) with the first third. Growth and slope
    each use a single division of two integers, so rounding error cannot change a label.
    """
    n = F.size("series").cast("long")
    early_months = F.greatest(F.floor(n / 3), F.lit(1)).cast("int")
    recent_months = F.least(F.greatest(F.floor(n / 4), F.lit(3)), n).cast("int")
    sums = series.filter(F.col("total_mentions") >= min_support).withColumns(
        {
            "early": _array_sum(F.slice("series", 1, early_months)),
            "recent": _array_sum(F.slice("series", -recent_months, recent_months)),
            "tilt": _array_sum(
                F.transform(
                    "series", lambda mentions, index: (2 * index - (n - 1)) * mentions
                )
            ),
        }
    )
    early_sum = F.col("early")
    recent_sum = F.col("recent")
    slope_numerator = F.col("tilt")
    growth = ((recent_sum + recent_months) * early_months) / (
        (early_sum + early_months) * recent_months
    )
    label = (
        F.when(
            (growth >= EMERGING_GROWTH_THRESHOLD) & (slope_numerator > 0), "Emerging"
        )
        .when(
            (growth <= DECLINING_GROWTH_THRESHOLD) & (slope_numerator < 0), "Declining"
        )
        .otherwise("Stable")
    )
    return sums.select(
        "skill",
        "total_mentions",
        (early_sum / early_months).alias("early_avg_mentions"),
        (recent_sum / recent_months).alias("recent_avg_mentions"),
        F.coalesce(
            F.try_divide(6 * slope_numerator, n * (n * n - 1)), F.lit(0.0)
        ).alias("linear_slope"),
        growth.alias("growth_score"),
        label.alias("trend_label"),
        month_label(F.col("first_month") + n - 1).alias("last_observed_month"),
    )


def skill_trends(series: DataFrame, min_support: int = TREND_MIN_SUPPORT) -> DataFrame:
    """Round the output of ``compute_unrounded_trends`` for reporting."""
    decimals = {
        "early_avg_mentions": 3,
        "recent_avg_mentions": 3,
        "linear_slope": 4,
        "growth_score": 4,
    }
    rounded_columns = {
        name: stable_round(F.col(name), places) for name, places in decimals.items()
    }
    return compute_unrounded_trends(series, min_support).withColumns(rounded_columns)


def count_trend_labels(
    series: DataFrame, min_support: int = LEADER_MIN_SUPPORT
) -> DataFrame:
    """Count skills with at least ``min_support`` mentions by trend label."""
    return (
        compute_unrounded_trends(series, min_support)
        .groupBy("trend_label")
        .agg(F.count("*").alias("skills"))
    )


def select_trend_leaders(
    series: DataFrame,
    n_emerging: int = 10,
    n_declining: int = 8,
    min_support: int = LEADER_MIN_SUPPORT,
) -> DataFrame:
    """Return the fastest-rising Emerging and fastest-falling Declining skills, with skill counts per label."""
    trends = materialize(compute_unrounded_trends(series, min_support))
    label = F.col("trend_label")
    growth = F.col("growth_score")
    label_counts = dict(trends.groupBy(label).count().collect())
    is_emerging = label == "Emerging"
    sort_keys = [F.when(is_emerging, -growth).otherwise(growth), "skill"]
    ranked = top_per_group(
        trends.filter(label != "Stable"),
        [label],
        sort_keys,
        max(n_emerging, n_declining),
    )
    return ranked.filter(
        F.col("rank_no") <= F.when(is_emerging, n_emerging).otherwise(n_declining)
    ).select(
        label,
        "rank_no",
        "skill",
        "total_mentions",
        stable_round(growth, 4).alias("growth_score"),
        nested_literal(label_counts, "map<string,bigint>")[label].alias("label_skills"),
        F.lit(sum(label_counts.values())).cast("long").alias("supported_skills"),
    )
