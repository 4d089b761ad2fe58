"""Batch validation and scoring of role and salary prediction requests."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.expressions import case_when
from vacantia.functions.text import or_empty
from vacantia.models import roles, salary


def _missing_value_check(column: str) -> tuple[Column, str]:
    return or_empty(column) == "", f"{column} is missing"


def _requests_for_endpoint(
    requests: DataFrame, endpoint: str, validation_error: Column
) -> DataFrame:
    """Deduplicate an endpoint's requests and add ``model_text`` and ``problem`` (null for valid requests)."""
    deduplicated_df = requests.filter(F.col("endpoint") == endpoint).dropDuplicates(
        ["request_id"]
    )
    return deduplicated_df.withColumns(
        {"model_text": F.col("job_text"), "problem": validation_error}
    )


def role_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated role requests, with ``problem`` set if ``job_text`` is missing."""
    return _requests_for_endpoint(
        requests, "role", case_when([_missing_value_check("job_text")])
    )


def salary_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated salary requests, with ``problem`` set if any of the five inputs is missing or invalid."""
    skill_count = F.col("skill_count")
    checks = [
        _missing_value_check(column) for column in ("job_text", *salary.LABEL_COLUMNS)
    ]
    checks += [
        (skill_count.isNull(), "skill_count is missing"),
        (skill_count < 0, "skill_count is negative"),
    ]
    return _requests_for_endpoint(requests, "salary", case_when(checks))


def _answers(scored_df: DataFrame, *columns: str) -> DataFrame:
    is_valid = F.col("problem").isNull()
    status = F.when(is_valid, "ok").otherwise("invalid").alias("status")
    return scored_df.select(
        "request_id",
        status,
        *(F.when(is_valid, F.col(name)).alias(name) for name in columns),
    )


def score_role_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Return the top three predicted roles for each role request, or the status ``invalid``."""
    scored_df = roles.predict(model, role_requests(requests))
    return _answers(
        scored_df, *(name for pair in roles.ANSWER_COLUMNS for name in pair)
    )


def score_salary_requests(
    model: PipelineModel, requests: DataFrame, model_mae: float
) -> DataFrame:
    """Return the predicted salary and model MAE for each salary request, or the status ``invalid``."""
    scored_df = salary.predict(
        model, salary_requests(requests).fillna({"skill_count": 0})
    )
    with_mae_df = scored_df.withColumn("model_mae", F.round(F.lit(float(model_mae)), 2))
    return _answers(with_mae_df, "predicted_salary_lpa", "model_mae")
