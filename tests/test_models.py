"""Tests for train/test splits, features and both models, using exact single-node fits and held-out data."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_input_rows,
    postings,
    table,
    collect_sorted_tuples,
    write_table,
)
from vacantia.errors import MissingInputError, NoUsableRowsError
from vacantia.models import features, roles, salary, splits
from vacantia.models.registry import SavedModel
from vacantia.plans import modelling
from vacantia.queries import models as queries
from vacantia.sources.tables import read_table, table_path


def join_postings(result_df, data_dir: str) -> pd.DataFrame:
    """Collect the result to pandas and join the remaining posting columns on row_no."""
    result_pdf = result_df.toPandas().set_index("row_no")
    postings_pdf = brute_force.collect_postings(read_input_rows(data_dir, "postings"))
    return result_pdf.join(
        postings_pdf.drop(columns=result_pdf.columns, errors="ignore")
    )


def text_vectors(pdf: pd.DataFrame, data_dir: str, vocab_size: int) -> np.ndarray:
    """Fit TF-IDF on the training rows and return the vectors for all rows."""
    tfidf = brute_force.TfIdf(
        list(pdf.model_text[pdf.split_name == "train"]),
        brute_force.stop_words(data_dir),
        vocab_size,
    )
    return tfidf.matrix(list(pdf.model_text))


def test_stratified_split_holds_out_quarter_of_each_role(spark, data):
    split_pdf = queries.stratified_split(spark, data).toPandas()
    assert sorted(split_pdf.row_no) == sorted(
        row["row_no"]
        for row in read_input_rows(data, "postings")
        if row["role_label"] is not None
    )
    for _, split_names in split_pdf.groupby("role_label").split_name:
        assert abs((split_names == "test").sum() - len(split_names) / 4) <= 1


def test_stratified_split_keeps_training_row_for_rare_roles(spark):
    split_df = splits.stratified_split(
        postings(spark, [{"role_label": role} for role in ("A", "B", "B", None)])
    )
    assert collect_sorted_tuples(split_df, "role_label", "split_name") == [
        ("A", "train"),
        ("B", "test"),
        ("B", "train"),
    ]


def test_large_splits_are_exact_random_and_independent_of_partitioning(spark):
    df = spark.range(100_001).select(
        F.col("id").alias("row_no"),
        F.when(F.col("id") % 3 == 0, "hot").otherwise("cold").alias("role_label"),
    )
    split_df = splits.stratified_split(df.repartition(7))
    assert_same_rows(split_df, splits.stratified_split(df.coalesce(1)))
    test_df = splits.held_out_rows(split_df)
    assert collect_sorted_tuples(test_df.groupBy("role_label").count()) == [
        ("cold", 16_667),
        ("hot", 8_334),
    ]
    assert test_df.where("row_no < 50000").count() == pytest.approx(
        12_500, abs=5 * math.sqrt(50_000 * 3 / 16)
    )
    assert splits.held_out_rows(splits.random_split(df)).count() == 25_001


@pytest.mark.parametrize("size", [40, 6000])
def test_term_weights_match_reference_tfidf(spark, data, size):
    texts = brute_force.collect_postings(read_input_rows(data, "postings")).model_text
    stop_words = brute_force.stop_words(data)
    reference = brute_force.TfIdf(list(texts), stop_words, size)
    expected = []
    for row_no, text in texts.items():
        counts = reference.counts(text)
        expected += [
            (row_no, term, counts[term], pytest.approx(weight))
            for term, weight in sorted(reference.weights(text).items())
        ]
    assert (
        collect_sorted_tuples(
            features.term_weights(
                read_table(spark, data, "postings"), sorted(stop_words), size
            )
        )
        == expected
    )


def test_precomputed_tokens_give_same_weights_without_retokenizing(spark, data):
    postings_df = read_table(spark, data, "postings")
    stop_words = sorted(brute_force.stop_words(data))
    tokenized_df = features.tokenize_postings(postings_df, stop_words, "row_no")
    assert_same_rows(
        features.term_weights(tokenized_df, stop_words, 500),
        features.term_weights(postings_df, stop_words, 500),
    )
    unreadable_text_df = tokenized_df.withColumn(
        "model_text", F.raise_error("the text was read again").cast("string")
    )
    assert (
        features.count_terms(
            unreadable_text_df, unreadable_text_df, stop_words, 500
        ).rows.count()
        == postings_df.count()
    )


def test_term_weights_are_empty_for_empty_input(spark, empty_data):
    assert queries.text_term_weights(spark, empty_data).isEmpty()


def test_role_classifier_is_close_to_reference_fit(spark, data):
    pdf = join_postings(queries.role_classifier(spark, data), data)
    train_mask, test_mask = (pdf.split_name == name for name in ("train", "test"))
    labels = np.array(sorted(set(pdf.role_label)))
    vectors = text_vectors(pdf, data, 6000)
    reference_probs = brute_force.softmax_probabilities(
        vectors[train_mask],
        np.searchsorted(labels, pdf.role_label[train_mask]),
        vectors,
    )

    assert np.abs(pdf.confidence - reference_probs.max(axis=1)).max() < 0.02
    accuracy, reference_accuracy = (
        (preds == pdf.role_label)[test_mask].mean()
        for preds in (pdf.predicted_role, labels[reference_probs.argmax(axis=1)])
    )
    assert accuracy >= reference_accuracy - 0.03


@pytest.mark.parametrize(
    "data", ["small_data", "awkward_data", "medium_data"], indirect=True
)
def test_salary_model_is_close_to_reference_fit(spark, data):
    pdf = join_postings(queries.salary_model(spark, data), data)
    train_mask, test_mask = (pdf.split_name == name for name in ("train", "test"))
    assert test_mask.sum() == math.ceil(len(pdf) / 4)
    assert list(pdf.salary_mid_lpa) == pytest.approx(list(pdf.salary))

    text_features = text_vectors(pdf, data, 4000)
    one_hot_features = [
        [value == category for value in pdf[column]]
        for column in salary.LABEL_COLUMNS
        for category in set(pdf[column][train_mask])
    ]
    vectors = np.column_stack([text_features, *one_hot_features, pdf.skills.map(len)])
    reference_preds = brute_force.ridge_predictions(
        vectors[train_mask], pdf.salary[train_mask].to_numpy(), vectors
    )

    assert (
        np.abs(pdf.predicted_salary_lpa - reference_preds).mean()
        < 0.02 * pdf.salary.std()
    )
    mae, reference_mae = (
        np.abs(preds - pdf.salary)[test_mask].mean()
        for preds in (pdf.predicted_salary_lpa, reference_preds)
    )
    assert mae <= 1.05 * reference_mae


def test_held_out_rows_do_not_leak_into_vocabulary(spark):
    rows = [
        {
            "role_label": role,
            "model_text": f"{role}{role} common",
            "split_name": "train",
        }
        for role in "ab"
    ]
    rows.append({"role_label": "a", "model_text": "leaked", "split_name": "test"})
    model = roles.train(
        table(
            spark,
            "row_no bigint, role_label string, model_text string, split_name string",
            rows,
        ),
        [],
    )
    assert sorted(model.stages[1].vocabulary) == [
        "aa",
        "aa common",
        "bb",
        "bb common",
        "common",
    ]


def test_models_train_on_single_role_without_text(spark):
    postings_df = postings(spark, [{"role_label": "Only", "salary_min_lpa": 5.0}] * 4)
    split_df = roles.examples(postings_df)
    assert set(
        collect_sorted_tuples(
            roles.predict(roles.train(split_df, []), split_df),
            "predicted_role",
            "confidence",
            "role_2",
        )
    ) == {("Only", 1.0, None)}
    split_df = salary.examples(postings_df)
    assert set(
        collect_sorted_tuples(
            salary.predict(salary.train(split_df, []), split_df), "predicted_salary_lpa"
        )
    ) == {(5.0,)}


def test_classification_report_includes_actual_and_predicted_roles(spark):
    pairs = [("A", "A"), ("A", "A"), ("A", "B"), ("B", "C")]
    predictions_df = spark.createDataFrame(
        pairs, "role_label string, predicted_role string"
    )
    assert collect_sorted_tuples(roles.classification_report(predictions_df)) == [
        ("macro avg", None, 4, 4, 2, 0.333, 0.222, 0.267),
        ("role", "A", 3, 2, 2, 1.0, 0.667, 0.8),
        ("role", "B", 1, 1, 0, 0.0, 0.0, 0.0),
        ("role", "C", 0, 1, 0, 0.0, 0.0, 0.0),
        ("weighted avg", None, 4, 4, 2, 0.75, 0.5, 0.6),
    ]


@pytest.fixture(scope="module")
def trained(spark, medium_data, tmp_path_factory) -> tuple[str, dict]:
    model_dir = str(tmp_path_factory.mktemp("models"))
    input_paths = (table_path(medium_data, name) for name in ("postings", "term_lists"))
    metric_rows = collect_sorted_tuples(
        modelling.train_models(spark, *input_paths, model_dir)
    )
    return model_dir, {(model, metric): value for model, metric, value in metric_rows}


def test_saved_models_are_accurate_on_held_out_rows(spark, medium_data, trained):
    model_dir, metrics = trained
    postings_pdf = brute_force.collect_postings(
        read_input_rows(medium_data, "postings")
    )
    assert len(metrics) == 9
    assert (
        min(
            metrics[roles.NAME, metric]
            for metric in ("accuracy", "macro_f1", "weighted_f1")
        )
        >= 0.7
    )
    assert metrics[salary.NAME, "r2"] >= 0.4
    for model_name, targets in (
        (roles.NAME, postings_pdf.role_label),
        (salary.NAME, postings_pdf.salary),
    ):
        assert (
            metrics[model_name, "train_rows"] + metrics[model_name, "test_rows"]
            == targets.count()
        )

    (run,) = SavedModel(spark, model_dir, roles.NAME).runs()
    assert (
        run["parameters"]["seed"] == 42
        and run["metrics"]["accuracy"] == metrics[roles.NAME, "accuracy"]
    )
    assert len(run["report"]) == postings_pdf.role_label.nunique()


def test_score_roles_predicts_role_mentioned_in_request(
    spark, medium_data, trained, tmp_path
):
    responses = collect_dicts(
        modelling.score_roles(
            spark, table_path(medium_data, "score_requests"), trained[0], str(tmp_path)
        )
    )
    text_by_request_id = {
        row["request_id"]: row["job_text"]
        for row in read_input_rows(medium_data, "score_requests")
        if row["endpoint"] == "role"
    }
    labels = {row["role_label"] for row in read_input_rows(medium_data, "postings")} - {
        None
    }
    assert sorted(response["request_id"] for response in responses) == sorted(
        text_by_request_id
    )

    match_counts = Counter()
    for response in responses:
        text = text_by_request_id[response["request_id"]]
        predicted_roles, probabilities = zip(
            *(
                (response[role_col], response[prob_col])
                for role_col, prob_col in roles.ANSWER_COLUMNS
            )
        )
        assert response["status"] == ("ok" if text else "invalid")
        if not text:
            assert set(predicted_roles + probabilities) == {None}
            continue
        assert len(set(predicted_roles)) == 3 and sorted(
            probabilities, reverse=True
        ) == list(probabilities)
        mentioned_roles = [label for label in labels if label in text]
        match_counts.update(
            [mentioned_roles[0] == predicted_roles[0]]
            if len(mentioned_roles) == 1
            else []
        )
    assert match_counts[True] / match_counts.total() >= 0.85


def test_score_salaries_validates_requests_and_ignores_unseen_categories(
    spark, trained, tmp_path
):
    base_request = {
        "endpoint": "salary",
        "job_text": " ",
        "role_label": "?",
        "location": "?",
        "experience_level": "Mid",
        "skill_count": 3,
    }
    overrides = [
        {"experience_level": "Entry"},
        {},
        {"experience_level": "Lead"},
        {"role_label": "??", "location": "??"},
    ]
    overrides += [
        {"job_text": ""},
        {"location": None},
        {"skill_count": None},
        {"skill_count": -1},
        {"endpoint": "role"},
    ]
    requests_path = write_table(
        tmp_path, "score_requests", [base_request | override for override in overrides]
    )

    responses = collect_sorted_tuples(
        modelling.score_salaries(spark, requests_path, trained[0], str(tmp_path))
    )
    entry_salary, mid_salary, lead_salary, unseen_salary = (
        prediction for _, _, prediction, _ in responses[:4]
    )
    assert entry_salary < mid_salary == unseen_salary < lead_salary
    assert {mae for *_, mae in responses[:4]} == {
        round(trained[1][salary.NAME, "mae_lpa"], 2)
    }
    assert responses[4:] == [
        (request_id, "invalid", None, None) for request_id in (5, 6, 7, 8)
    ]

    SavedModel(spark, str(tmp_path), salary.NAME).save(
        SavedModel(spark, trained[0], salary.NAME).load(), {}
    )
    assert collect_sorted_tuples(
        modelling.score_salaries(spark, requests_path, str(tmp_path), str(tmp_path))
    )[1] == (2, "ok", mid_salary, 4.54)


def test_scoring_raises_without_saved_model(spark, small_data, tmp_path):
    for score_fn in (modelling.score_roles, modelling.score_salaries):
        with pytest.raises(MissingInputError, match="no saved model"):
            score_fn(
                spark,
                table_path(small_data, "score_requests"),
                str(tmp_path),
                str(tmp_path),
            )


def test_training_without_examples_raises_and_invalidates_saved_model(
    spark, trained, tmp_path
):
    model_dir = str(tmp_path / "models")
    SavedModel(spark, model_dir, salary.NAME).save(
        SavedModel(spark, trained[0], salary.NAME).load(), {}
    )
    assert collect_sorted_tuples(modelling.check_model_readiness(spark, model_dir)) == [
        (roles.NAME, False),
        (salary.NAME, True),
    ]
    with pytest.raises(NoUsableRowsError, match=salary.NAME):
        modelling.train_models(
            spark, write_table(tmp_path, "postings", [{"job_id": "A"}]), None, model_dir
        )
    assert not SavedModel(spark, model_dir, salary.NAME).is_ready()
    with pytest.raises(MissingInputError):
        SavedModel(spark, model_dir, salary.NAME).load()


def test_one_hot_encoding_handles_high_cardinality_locations(spark):
    df = spark.range(300_000).select(F.hex("id").alias("location"))
    labelling_stage, indexing_stage = features.indicator_stages(
        df, ["location"], "indicators"
    )
    vector = indexing_stage.transform(labelling_stage.transform(df)).first().indicators
    assert (vector.size, vector.numNonzeros()) == (300_000, 1)


@pytest.mark.parametrize("kind", [roles, salary])
def test_training_row_count_is_reused_for_idf_fit_and_metrics(
    spark, tmp_path, monkeypatch, kind
):
    ads = [
        {
            "row_no": i // 2 or None,
            "role_label": (None, "Analyst", "Engineer")[i % 3],
            "job_description": (None, "", "sql reports", "spark pipelines")[i % 4],
            "salary_min_lpa": (None, math.nan, 4.0, 9.0, 11.0)[i % 5],
        }
        for i in range(60)
    ]
    postings_df = postings(spark, ads)
    train_df = splits.training_rows(kind.examples(postings_df))
    train_count = train_df.count()
    weighting = features.count_terms(train_df, train_df, [], kind.TERMS).weighting

    count_calls = []
    original_count = type(postings_df).count
    monkeypatch.setattr(
        type(postings_df),
        "count",
        lambda df: count_calls.append(df.columns) or original_count(df),
    )
    run = modelling.train_and_save(kind, postings_df, [], str(tmp_path))

    assert not [columns for columns in count_calls if "split_name" in columns]
    assert run["metrics"]["train_rows"] == train_count
    idf_stage = SavedModel(spark, str(tmp_path), kind.NAME).load().stages[2]
    assert list(idf_stage.getScalingVec()) == list(weighting.idf)
