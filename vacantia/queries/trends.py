"""Skill demand over time: the monthly panel, trends and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.operators import forecasts, trends
from vacantia.operators.cleaning import distinct_ads
from vacantia.operators.enrichment import as_tagged_postings
from vacantia.queries.enrichment import tagged_postings
from vacantia.sources.tables import read_repartitioned


def _load_skill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.build_skill_series(read_repartitioned(spark, data_dir, "postings"))


def skill_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly time series per skill, with rolling means, percent change and lags."""
    return trends.build_monthly_panel(_load_skill_series(spark, data_dir))


def skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each skill with at least five dated mentions as Emerging, Declining or Stable."""
    return trends.skill_trends(_load_skill_series(spark, data_dir))


def raw_text_to_skill_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``skill_trends`` for skills extracted from the free text of the raw postings."""
    ads = distinct_ads(tagged_postings(spark, data_dir))
    return trends.skill_trends(trends.build_skill_series(as_tagged_postings(ads)))


def trend_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Emerging, Declining and Stable skills among those with at least 30 mentions."""
    return trends.count_trend_labels(_load_skill_series(spark, data_dir))


def trend_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 fastest-growing and 8 fastest-declining skills with at least 30 mentions."""
    return trends.select_trend_leaders(_load_skill_series(spark, data_dir))


def forecast_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and fit metrics of each skill's demand model."""
    fitted_models = forecasts.fit_demand_models(_load_skill_series(spark, data_dir))
    return fitted_models.select(
        "skill", *forecasts.COEFFICIENTS, *forecasts.FIT_METRICS
    )


def skill_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of mentions for the top 20 skills."""
    return forecasts.forecast_demand(_load_skill_series(spark, data_dir))


def forecast_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts for the top 14 skills by forecast demand, pivoted to one column per month."""
    return forecasts.pivot_top_forecasts(skill_forecasts(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill's forecast error over the last six months for both models and a last-value baseline."""
    return forecasts.backtest(_load_skill_series(spark, data_dir))
