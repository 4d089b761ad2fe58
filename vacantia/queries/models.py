"""Training, evaluation and batch scoring for the role classifier and the salary model."""

from pyspark.sql import DataFrame, SparkSession

from vacantia.models import features, roles, salary, splits
from vacantia.models.registry import SavedModel
from vacantia.plans import modelling
from vacantia.queries.folder import stop_words
from vacantia.sources.scratch import scratch_path
from vacantia.sources.tables import read_repartitioned, read_table, table_path


def train_and_save_role_classifier(spark: SparkSession, data_dir: str) -> str:
    """Train the role classifier on the stored postings, save it, and return the model directory."""
    model_dir = scratch_path(spark, "models")
    model = roles.train(
        roles.examples(read_repartitioned(spark, data_dir, "postings")),
        stop_words(spark, data_dir),
    )
    SavedModel(spark, model_dir, roles.NAME).save(model, roles.PARAMETERS)
    return model_dir


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled postings deterministically into train and test sets, holding out 25% of each role."""
    return splits.stratified_split(read_table(spark, data_dir, "postings")).select(
        "row_no", "role_label", "split_name"
    )


def text_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's TF-IDF weights over the 6000 most frequent unigrams and bigrams."""
    return features.term_weights(
        read_repartitioned(spark, data_dir, "postings"),
        stop_words(spark, data_dir),
        roles.TERMS,
    )


def role_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the role classifier and return its predictions for the train and test sets."""
    examples = roles.examples(read_repartitioned(spark, data_dir, "postings"))
    predictions = roles.train_and_predict(examples, stop_words(spark, data_dir))
    return predictions.select(
        "row_no", "role_label", "split_name", "predicted_role", "confidence"
    )


def role_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the role classifier's per-role and average precision, recall and F1 on the test set."""
    return roles.classification_report(
        splits.held_out_rows(role_classifier(spark, data_dir))
    )


def salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the salary model and return its predictions for the train and test sets."""
    examples = salary.examples(read_repartitioned(spark, data_dir, "postings"))
    predictions = salary.train_and_predict(examples, stop_words(spark, data_dir))
    return predictions.select(
        "row_no", "salary_mid_lpa", "split_name", "predicted_salary_lpa"
    )


def train_and_save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then reload them and return their test metrics."""
    postings_path = table_path(data_dir, "postings")
    term_lists_path = table_path(data_dir, "term_lists")
    return modelling.train_models(
        spark, postings_path, term_lists_path, scratch_path(spark, "models")
    )


def score_role_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the role classifier, then write and return its predictions for all role requests."""
    requests_path = table_path(data_dir, "score_requests")
    model_dir = train_and_save_role_classifier(spark, data_dir)
    return modelling.score_roles(
        spark, requests_path, model_dir, scratch_path(spark, "answers")
    )


def score_salary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the salary model, then write and return its predictions for all salary requests."""
    requests_path = table_path(data_dir, "score_requests")
    model_dir = scratch_path(spark, "models")
    modelling.train_and_save(
        salary,
        read_repartitioned(spark, data_dir, "postings"),
        stop_words(spark, data_dir),
        model_dir,
    )
    return modelling.score_salaries(
        spark, requests_path, model_dir, scratch_path(spark, "answers")
    )
