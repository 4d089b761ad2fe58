"""Jobs that train and save the role and salary models, and score requests with the saved models."""

import logging
from collections.abc import Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from vacantia.errors import NoUsableRowsError
from vacantia.models import features, roles, salary, scoring
from vacantia.models.registry import SavedModel
from vacantia.operators.enrichment import as_tagged_postings
from vacantia.operators.phrases import stop_words_of
from vacantia.session import run_concurrently
from vacantia.sources import schemas
from vacantia.sources.files import read_input
from vacantia.sources.scratch import scratch_scope
from vacantia.sources.stored import create_literal_table, store
from vacantia.sources.tables import repartition_for_parallelism
from vacantia.sources.term_lists import read_term_lists

log = logging.getLogger(__name__)

ROLE_ANSWERS = "role_answers"
SALARY_ANSWERS = "salary_answers"

# Fallback mean absolute error, in LPA, reported for a salary model saved without metrics.
DEFAULT_SALARY_MAE = 4.54

# Posting columns that the models need in addition to the text.
_MODEL_INPUT_COLUMNS = (
    "row_no",
    *salary.LABEL_COLUMNS,
    "skill_tags",
    "salary_min_lpa",
    "salary_max_lpa",
)


@scratch_scope()
def train_and_save(
    kind: ModuleType, postings: DataFrame, stop_words: Sequence[str], model_dir: str
) -> dict:
    """Train and save the model defined by ``kind`` (``roles`` or ``salary``), then evaluate the reloaded model."""
    split = kind.examples(postings)
    totals = kind.training_totals(split)
    trained_model = kind.train(split, stop_words, totals=totals)
    saved_model = SavedModel(postings.sparkSession, model_dir, kind.NAME)
    metadata = saved_model.save(
        trained_model, kind.PARAMETERS, lambda model: kind.measure(model, split, totals)
    )
    log.info("trained %s: %s", kind.NAME, metadata["metrics"])
    return metadata


@scratch_scope()
def train_both(
    postings: DataFrame, stop_words: Sequence[str], model_dir: str
) -> dict[str, dict]:
    """Tokenize the postings once, train both models concurrently, and return the metrics of each.

    A model with no training examples is skipped and has empty metrics. Its previous version is retired from scoring.
    """
    postings = features.tokenize_postings(postings, stop_words, *_MODEL_INPUT_COLUMNS)

    def train_or_retire(kind: ModuleType) -> dict:
        try:
            return train_and_save(kind, postings, stop_words, model_dir)["metrics"]
        except NoUsableRowsError as error:
            log.warning("skipping %s: %s", kind.NAME, error)
            SavedModel(postings.sparkSession, model_dir, kind.NAME).retire(str(error))
            return {}

    metrics = run_concurrently(
        postings.sparkSession,
        partial(train_or_retire, roles),
        partial(train_or_retire, salary),
    )
    return dict(zip((roles.NAME, salary.NAME), metrics, strict=True))


def train_models(
    spark: SparkSession, postings_path: str, term_lists_path: str | None, model_dir: str
) -> DataFrame:
    """Train and save both models, and return one row per model and test metric.

    Raises NoUsableRowsError if either model has no training examples.
    """
    postings = as_tagged_postings(
        repartition_for_parallelism(read_input(spark, postings_path, schemas.POSTINGS))
    )
    stop_words = stop_words_of(read_term_lists(spark, term_lists_path))
    metrics_by_model = train_both(postings, stop_words, model_dir)
    if skipped_models := [
        model for model, metrics in metrics_by_model.items() if not metrics
    ]:
        raise NoUsableRowsError(
            f"{postings_path} has no examples for: {', '.join(skipped_models)}"
        )
    rows = [
        (model, *metric)
        for model, metrics in metrics_by_model.items()
        for metric in metrics.items()
    ]
    return create_literal_table(
        spark, "model string, metric string, metric_value double", rows
    )


def check_model_readiness(spark: SparkSession, model_dir: str) -> DataFrame:
    """Return one row per ``model`` indicating whether it is ``ready`` for scoring."""
    rows = [
        (name, SavedModel(spark, model_dir, name).is_ready())
        for name in (roles.NAME, salary.NAME)
    ]
    return create_literal_table(spark, "model string, ready boolean", rows)


def score_roles(
    spark: SparkSession, requests_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score all role requests with the saved classifier and write the predictions."""
    model = SavedModel(spark, model_dir, roles.NAME).load()
    requests = read_input(spark, requests_path, schemas.SCORE_REQUESTS)
    return store(
        scoring.score_role_requests(model, requests), f"{output_dir}/{ROLE_ANSWERS}"
    )


def score_salaries(
    spark: SparkSession, requests_path: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score all salary requests with the saved salary model and write the predictions."""
    saved_model = SavedModel(spark, model_dir, salary.NAME)
    mae = saved_model.metrics().get("mae_lpa")
    requests = read_input(spark, requests_path, schemas.SCORE_REQUESTS)
    predictions = scoring.score_salary_requests(
        saved_model.load(), requests, DEFAULT_SALARY_MAE if mae is None else mae
    )
    return store(predictions, f"{output_dir}/{SALARY_ANSWERS}")
