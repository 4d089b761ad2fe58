"""Tests for the label model and the toxicity classifier trained on its output. All abusive texts are synthetic."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, read_input_rows, table, collect_sorted_tuples
from vacantia.llm import queries
from vacantia.llm.label_model import fit_label_model
from vacantia.llm.lexicons import tokenize_normalized, term_hits
from vacantia.llm.toxicity import train_toxicity_model


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(200_000) < 0.2
    vote_probs = np.where(
        y_true[:, None],
        [0.9, 0.7, 0.8, 0.6, 0.75, 0.3],
        [0.02, 0.01, 0.05, 0.03, 0.02, 0.1],
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        [votes, votes[:, 5] ^ (rng.random(len(y_true)) < 0.01)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.full(len(counts), np.nan), counts)

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [y_true[column == 1].mean() for column in votes.T], abs=0.05
    )
    assert model.correlations[5, 6] > 0.9 and abs(model.correlations[0, 1]) < 0.15
    best_voting_accuracy = max(
        np.mean((votes.sum(axis=1) > threshold) == y_true) for threshold in range(7)
    )
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > best_voting_accuracy


def test_weakly_supervised_model_scores_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    insults = ["idiots", "“Stupid”", "scum", "moron", "worthless", "vermin"]
    rows = [(doc_id, generate_prose(doc_id, 60)) for doc_id in range(200)]
    rows += [
        (doc_id, " ".join([generate_prose(doc_id, 60), *rng.sample(insults, 3)]))
        for doc_id in range(200, 240)
    ]
    model = train_toxicity_model(
        documents(spark, rows + [(None, text) for text in EDGE_CASE_TEXTS])
    )
    report = {row["voter"]: row for row in model.voter_report()}
    assert report["insults"]["accuracy"] > 0.9 and report["threat"]["recall"] < 0.1

    long_text = generate_prose(1, 90_000)
    toxic_texts = [
        f"{long_text} {'stupid idiot scum ' * 1500}",
        *["What a stupid, worthless moron."] * 2,
    ]
    non_toxic_texts = [*EDGE_CASE_TEXTS, f"{long_text} Take out the trash."]
    docs_df = documents(
        spark,
        [(1, text) for text in toxic_texts]
        + [(None, text) for text in non_toxic_texts],
    )
    actual = collect_dicts(
        model.score(add_conflicting_columns(docs_df, "score", "predicted", "features"))
    )
    assert len(actual) == len(toxic_texts) + len(non_toxic_texts)
    for row in actual:
        assert 0 < row["score"] < 1 and (row["predicted"], row["features"]) == (
            row["doc_id"] or 0,
            "mine",
        )


@pytest.mark.parametrize("broadcast", [1000, 10])
def test_learns_new_language_from_labels_without_overfitting_to_duplicates(
    spark, monkeypatch, broadcast
):
    monkeypatch.setattr("vacantia.llm.lexicons.MAX_BROADCAST_LABELS", broadcast)

    def generate_toxic_text(seed: int) -> str:
        return f"{generate_prose(seed, 50)} grunk{seed} Örpel{seed}"

    rows = [(doc_id, generate_prose(doc_id, 50)) for doc_id in range(300)]
    rows += [(doc_id, generate_toxic_text(doc_id)) for doc_id in range(300, 330)]
    rows += [(doc_id, generate_toxic_text(300)) for doc_id in range(330, 370)] + [
        rows[0],
        (None, None),
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 300)} for doc_id in range(0, 370, 2)
    ]
    labels += [
        {"doc_id": None, "toxic": 1},
        {"doc_id": 1, "toxic": None},
        {"doc_id": 300, "toxic": 0},
    ]
    labels_df = add_conflicting_columns(
        table(spark, queries.SCHEMAS["labels"], labels), "text"
    )
    model = train_toxicity_model(
        add_conflicting_columns(documents(spark, rows), "toxic", "votes", "label"),
        labels_df,
    )
    unseen_df = documents(
        spark,
        [
            (1, generate_toxic_text(999)),
            (2, generate_prose(300, 50)),
            (3, generate_prose(999, 50)),
        ],
    )
    assert collect_sorted_tuples(model.score(unseen_df), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_root_term_matches_only_short_suffixes():
    texts = ["Fools!", "foolish", "foolproof", "fool", "ÖRPÉ", "örpenzeit", "ö", ""]
    text_indices, term_indices = term_hits(
        tokenize_normalized(pa.array(texts)), pa.array(["fool~", "örp~"])
    )
    assert (text_indices.tolist(), term_indices.tolist()) == ([0, 1, 4], [0, 0, 1])


def test_flags_unseen_inflection_when_non_toxic_words_share_its_stem(spark):
    rows = [
        (doc_id, f"{generate_prose(doc_id, 50)} grunkelhausen{doc_id}")
        for doc_id in range(100, 300)
    ]
    rows += [
        (doc_id, f"{generate_prose(doc_id, 50)} grunkel{doc_id}")
        for doc_id in range(40)
    ]
    labels = [{"doc_id": doc_id, "toxic": int(doc_id < 100)} for doc_id, _ in rows]
    model = train_toxicity_model(
        documents(spark, rows), table(spark, queries.SCHEMAS["labels"], labels)
    )
    unseen_df = documents(
        spark,
        [
            (1, f"{generate_prose(998, 50)} grunkelos"),
            (2, f"{generate_prose(999, 50)} grunkelhausens"),
        ],
    )
    assert collect_sorted_tuples(model.score(unseen_df), "doc_id", "predicted") == [
        (1, 1),
        (2, 0),
    ]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(documents(spark, []))
    assert collect_dicts(model.score(documents(spark, []))) == []
    assert collect_sorted_tuples(
        model.score(documents(spark, [(1, "idiot")])), "predicted"
    ) == [(0,)]


def test_query_has_high_held_out_f1_without_label_leakage(spark, monkeypatch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    training_ids = []

    def train_spy(docs, labels):
        training_ids.extend(
            doc_id for (doc_id,) in collect_sorted_tuples(labels, "doc_id")
        )
        return train_toxicity_model(docs, labels)

    monkeypatch.setattr(queries, "train_toxicity_model", train_spy)
    actual_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.toxicity_scores(spark, data_dir))
    }
    assert training_ids and not any(map(is_held_out, training_ids))
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in actual_by_id.items()
    )
    held_out_labels = [
        label
        for label in read_input_rows(data_dir, "labels")
        if is_held_out(label["doc_id"])
    ]
    y_true, y_pred = np.array(
        [
            (label["toxic"], actual_by_id[label["doc_id"]]["predicted"])
            for label in held_out_labels
        ]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) > 0.92
