"""Tests for training the role classifier on packed term counts: model correctness and number of text scans."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.support import postings, collect_sorted_tuples, utc, write_table
from vacantia.functions.terms import word_text
from vacantia.models import features, roles, softmax, splits, term_batches, term_blocks
from vacantia.plans import modelling
from vacantia.queries import streams


def ads(count: int) -> list[dict]:
    """Generate synthetic ads for three imbalanced roles with overlapping vocabularies. Some texts are empty."""
    rng = np.random.default_rng(1)
    return [
        {
            "job_id": f"J{index}",
            "role_label": str(role),
            "job_description": " ".join(
                f"w{word}" for word in rng.integers(role, role + 4, index % 9)
            ),
        }
        for index, role in enumerate(rng.choice(3, count, p=[0.6, 0.3, 0.1]))
    ]


@pytest.fixture(autouse=True)
def packed_at_any_size(monkeypatch):
    monkeypatch.setattr(roles, "MIN_PACKED_ROWS", 1)


@pytest.fixture
def texts_read(spark, monkeypatch):
    """Return an accumulator that increments each time a text is preprocessed for term counting."""
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def count_read(text: str) -> str:
        read_count.add(1)
        return text

    monkeypatch.setattr(features, "word_text", lambda name: count_read(word_text(name)))
    return read_count


def test_training_reads_each_text_once_for_vocabulary_and_once_for_fit(
    spark, texts_read
):
    examples_df = roles.examples(postings(spark, ads(200)))
    roles.train(examples_df, [])
    assert texts_read.value == 2 * splits.training_rows(examples_df).count()


@pytest.mark.parametrize(
    ("precision", "error"), [(np.float64, 1e-8), (np.float32, 1e-3)]
)
def test_packed_fit_matches_mllib_logistic_regression(
    spark, monkeypatch, precision, error
):
    monkeypatch.setattr(softmax, "_PRECISION", precision)
    monkeypatch.setattr(softmax, "_BLOCK_SCORES", 100)
    monkeypatch.setattr(features, "_MIN_ROWS_PER_TASK", 300)
    train_df = splits.training_rows(roles.examples(postings(spark, ads(1000))))
    packed_model = roles.train(train_df, []).stages[-2]

    class_counts = np.array(
        [count for _, count in sorted(train_df.groupBy("role_label").count().collect())]
    )
    label = F.col("role_label").cast("int")
    weight = F.lit((class_counts.mean() / class_counts).tolist())[label]
    features_df = features.count_terms(
        train_df, train_df, [], roles.TERMS
    ).rows.withColumns({"label": label, "weight": weight})
    mllib_model = LogisticRegression(
        family="multinomial",
        featuresCol=features.TEXT_VECTOR,
        weightCol="weight",
        regParam=2 * roles.PENALTY / class_counts.sum(),
        standardization=False,
        maxIter=roles.MAX_ITERATIONS,
        tol=roles.TOLERANCE,
    ).fit(features_df.coalesce(1))
    assert packed_model.coefficientMatrix.toArray() == pytest.approx(
        mllib_model.coefficientMatrix.toArray(), abs=error
    )
    assert packed_model.interceptVector.toArray() == pytest.approx(
        mllib_model.interceptVector.toArray(), abs=error
    )


def test_packed_block_handles_large_counts_and_texts_without_terms():
    counts = np.array([[70_000, 1, 0], [0, 0, 0], [300, 0, 0]])
    idf = np.array([1.0, 5000.0, 2.0])
    block = term_blocks.pack_block(
        *counts.nonzero(), counts[counts > 0], np.array([0, 1, 1]), idf
    )
    vectors = np.array([[70_000, 5000, 0] / np.hypot(70_000, 5000), [1, 0, 0]])
    weights = np.array([2.0, 3.0])
    expected = np.array([weights @ vectors, weights @ vectors**2])
    assert term_blocks.moments([block], idf, weights) == pytest.approx(expected)


def test_rebatch_preserves_rows_and_order():
    batches = [
        pa.record_batch({"number": numbers})
        for numbers in ([1], [2, 3, 4, 5, 6, 7], [8])
    ]
    rebatched = term_batches.rebatch(iter(batches), 3, 1000)
    assert [batch["number"].to_pylist() for batch in rebatched] == [
        [1, 2, 3],
        [4, 5, 6],
        [7, 8],
    ]


def test_saved_packed_model_metrics_match_mllib(
    spark, monkeypatch, texts_read, tmp_path
):
    postings_df = postings(spark, ads(200))
    packed_result = modelling.train_and_save(roles, postings_df, [], str(tmp_path))
    assert texts_read.value == 2 * packed_result["metrics"]["train_rows"]
    monkeypatch.setattr(roles, "MIN_PACKED_ROWS", 200)
    monkeypatch.setattr(softmax, "fit", None)
    assert (
        modelling.train_and_save(roles, postings_df, [], str(tmp_path)) == packed_result
    )


def test_stream_scoring_uses_packed_model(spark, texts_read, tmp_path):
    # Synthetic ads and scoring requests.
    texts = {
        "Analyst": "weekly report",
        "Cook": "hot soup",
        "Engineer": "fast compiler",
    }
    base_request = {"endpoint": "role", "received_at": utc("2024-01-01")}
    write_table(
        tmp_path,
        "postings",
        [{"role_label": role, "job_title": text} for role, text in texts.items()] * 4,
    )
    write_table(
        tmp_path,
        "score_requests",
        [base_request | {"job_text": text} for text in texts.values()],
    )
    write_table(tmp_path, "term_lists", [])
    predictions_df = streams.stream_role_scoring(spark, str(tmp_path))
    assert collect_sorted_tuples(
        predictions_df, "request_id", "predicted_role"
    ) == list(enumerate(texts, 1))
    assert texts_read.value == 2 * 9


def test_packing_omits_unigram_entries_implied_by_bigram_counts():
    vocabulary = ["aa", "aa bb", "aa cc", "bb", "bb aa", "cc"]
    idf = np.arange(1.0, 7.0)
    entries = term_batches.term_counts(
        pa.array(["aa bb aa cc", "", "aa dd aa bb aa bb"]), [], vocabulary
    )
    labels = np.array([0, 1, 1])
    weights = np.array([2.0, 3.0])
    model = np.random.default_rng(1).random((7, 2))
    full = term_blocks.pack_block(*entries, labels, idf)
    compact = term_blocks.pack_block(
        *entries, labels, idf, term_batches.Weighting([], vocabulary, idf).first_words()
    )
    assert (len(full.by_text.places), len(compact.by_text.places)) == (10, 8)
    assert term_blocks.moments([compact], idf, weights) == pytest.approx(
        term_blocks.moments([full], idf, weights)
    )
    expected, actual = (
        term_blocks.log_loss([block], idf, block.first_words, weights, model)
        for block in (full, compact)
    )
    assert actual == pytest.approx(expected, abs=1e-12)


def test_term_counts_and_totals_are_correct_across_small_slices(monkeypatch):
    monkeypatch.setattr(term_batches, "_BYTES_PER_SLICE", 8)
    texts = pa.array(["AA, bb", None, "aa " * 50 + "Bb", "", "bb bb bb"])
    entries = term_batches.term_counts(texts, [], ["aa", "aa bb", "bb"])
    assert list(zip(*entries)) == [
        (0, 0, 1),
        (0, 1, 1),
        (0, 2, 1),
        (2, 0, 50),
        (2, 1, 1),
        (2, 2, 1),
        (4, 2, 3),
    ]
    (totals,) = term_batches.term_totals(iter([pa.record_batch({"words": texts})]), [])
    actual = sorted(tuple(row.values()) for row in totals.to_pylist())
    assert actual == [
        ("aa", 51, 2),
        ("aa aa", 49, 1),
        ("aa bb", 2, 2),
        ("bb", 5, 3),
        ("bb bb", 2, 1),
    ]
