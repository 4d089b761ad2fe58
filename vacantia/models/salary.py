"""Salary model: ridge regression on a posting's text, role, location, experience level and skill count."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.errors import NoUsableRowsError
from vacantia.functions.salary import mid_salary
from vacantia.models import features, splits
from vacantia.operators.reports import skill_count

NAME = "salary_model"
TERMS = 4000
PENALTY = 1.0
MAX_ITERATIONS = 2000
TOLERANCE = 1e-4
LABEL_COLUMNS = ("role_label", "location", "experience_level")

PARAMETERS = {
    "model_type": "TF-IDF + indicators + ridge regression",
    "terms": TERMS,
    "indicators": list(LABEL_COLUMNS),
    "penalty": PENALTY,
    "max_iterations": MAX_ITERATIONS,
    "tolerance": TOLERANCE,
    "test_share": splits.TEST_FRACTION,
    "seed": splits.SEED,
}


class SalaryStats(NamedTuple):
    """Row count and sample standard deviation of salary for a set of examples."""

    rows: int
    deviation: float | None


def examples(postings: DataFrame) -> DataFrame:
    """Return the model inputs, ``salary_mid_lpa`` and ``split_name`` for postings that have a salary."""
    salaried_df = postings.filter(mid_salary().isNotNull())
    input_cols = (
        *features.text_columns(postings),
        *LABEL_COLUMNS,
        skill_count(postings).alias("skill_count"),
    )
    return splits.random_split(
        salaried_df.select("row_no", *input_cols, mid_salary().alias("salary_mid_lpa"))
    )


def _compute_salary_stats(df: DataFrame) -> SalaryStats:
    row_count, stddev = df.agg(F.count("*"), F.stddev_samp("salary_mid_lpa")).first()
    if not row_count:
        raise NoUsableRowsError("no posting has a salary to learn from")
    return SalaryStats(row_count, stddev)


def training_totals(split_df: DataFrame) -> SalaryStats:
    """Compute training set statistics. Pass them to ``train`` and ``measure`` to avoid recomputing them."""
    return _compute_salary_stats(splits.training_rows(split_df))


def _fit(vectorized: features.VectorizedTexts, totals: SalaryStats) -> PipelineModel:
    """Fit the pipeline, minimising the summed squared error plus ``PENALTY`` times the squared coefficients.

    Spark averages the error and scales its penalty by the label's standard deviation, so ``regParam`` is rescaled.
    """
    train_df = splits.training_rows(vectorized.rows)
    row_count, stddev = totals
    indicators = features.indicator_stages(train_df, LABEL_COLUMNS, "_indicators")
    assembler = VectorAssembler(
        inputCols=[features.TEXT_VECTOR, "_indicators", "skill_count"],
        outputCol="features",
    )
    stages = [*indicators, assembler]
    regression = LinearRegression(
        labelCol="salary_mid_lpa",
        solver="l-bfgs",
        regParam=PENALTY * (stddev or 0.0) / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return PipelineModel(
        [
            *vectorized.stages,
            *stages,
            regression.fit(
                features.build_training_vectors(stages, train_df, row_count)
            ),
        ]
    )


def train(
    split_df: DataFrame, stop_words: Sequence[str], totals: SalaryStats | None = None
) -> PipelineModel:
    """Fit the vocabulary, indicators and coefficients on the training set only."""
    train_df = splits.training_rows(split_df)
    totals = totals or training_totals(split_df)
    return _fit(
        features.count_terms(train_df, train_df, stop_words, TERMS, totals.rows), totals
    )


def train_and_predict(split_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Train a model and score both the training and test sets, vectorising each text only once."""
    totals = training_totals(split_df)
    vectorized = features.count_terms(
        split_df, splits.training_rows(split_df), stop_words, TERMS, totals.rows
    )
    return predict(_fit(vectorized, totals), vectorized.rows)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted_salary_lpa``, rounded to 2 decimals. ``skill_count`` must not be null."""
    prediction = F.round("prediction", 2).alias("predicted_salary_lpa")
    return features.apply_model(model, df).select(*df.columns, prediction)


def measure(
    model: PipelineModel, split_df: DataFrame, totals: SalaryStats | None = None
) -> dict:
    """Evaluate the model on the test set and return its ``metrics``."""
    error = F.col("predicted_salary_lpa") - F.col("salary_mid_lpa")
    metrics_df = predict(model, splits.held_out_rows(split_df)).agg(
        F.round(F.avg(F.abs(error)), 4).alias("mae_lpa"),
        F.round(
            1 - F.try_divide(F.avg(error * error), F.var_pop("salary_mid_lpa")), 4
        ).alias("r2"),
        F.lit(totals.rows if totals else splits.training_rows(split_df).count()).alias(
            "train_rows"
        ),
        F.count("*").alias("test_rows"),
    )
    return {"metrics": metrics_df.first().asDict()}
