"""Single-machine reference implementations for Spark job results that cannot be expressed in SQL."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd

from tests.support import read_input_rows


def collect_postings(rows: list[dict]) -> pd.DataFrame:
    """Return postings sorted by ``row_no``, with derived ``salary``, ``skills`` and ``model_text`` columns."""
    pdf = pd.DataFrame(rows).sort_values("row_no")
    pdf["salary"] = pdf[["salary_min_lpa", "salary_max_lpa"]].astype(float).mean(axis=1)
    tag_lists = [
        [tag.strip() for tag in (raw_tags or "").split("|")]
        for raw_tags in pdf.skill_tags
    ]
    pdf["skills"] = [
        [tag for tag in tags if tag.lower() not in ("", "nan", "none", "<na>")]
        for tags in tag_lists
    ]
    pdf["model_text"] = (
        pdf[["job_title", "job_description", "skill_tags"]]
        .fillna("")
        .agg(" ".join, axis=1)
    )
    return pdf.set_index("row_no", drop=False).rename_axis(None)


def stop_words(data_dir: str) -> set[str]:
    return {
        row["term"]
        for row in read_input_rows(data_dir, "term_lists")
        if row["list_name"] == "stop_words"
    }


class TfIdf:
    def __init__(self, texts: list[str], stop_word_set: set[str], size: int):
        self.stopped = stop_word_set
        doc_term_counts = [self.counts(text) for text in texts]
        corpus_freq = Counter()
        doc_freq = Counter(term for counts in doc_term_counts for term in counts)
        for counts in doc_term_counts:
            corpus_freq.update(counts)
        vocabulary = sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[
            :size
        ]
        self.idf = {
            term: 1 + math.log((1 + len(texts)) / (1 + doc_freq[term]))
            for term in vocabulary
        }

    def counts(self, text: str) -> Counter:
        words = [
            word
            for word in re.findall(r"\w{2,}", text.lower())
            if word not in self.stopped
        ]
        return Counter(
            words + [f"{first} {second}" for first, second in zip(words, words[1:])]
        )

    def weights(self, text: str) -> dict[str, float]:
        raw_weights = {
            term: count * self.idf[term]
            for term, count in self.counts(text).items()
            if term in self.idf
        }
        return {
            term: weight / math.hypot(*raw_weights.values())
            for term, weight in raw_weights.items()
        }

    def matrix(self, texts: list[str]) -> np.ndarray:
        term_to_index = {term: index for index, term in enumerate(self.idf)}
        matrix = np.zeros((len(texts), len(term_to_index)))
        for row, text in enumerate(texts):
            for term, weight in self.weights(text).items():
                matrix[row, term_to_index[term]] = weight
        return matrix


def ridge_predictions(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Predict with ridge regression (L2 penalty 1, unpenalised intercept), solved exactly in its dual form."""
    x_centred = x_train - x_train.mean(axis=0)
    coef = x_centred.T @ np.linalg.solve(
        x_centred @ x_centred.T + np.eye(len(x_train)), y_train - y_train.mean()
    )
    return (x_test - x_train.mean(axis=0)) @ coef + y_train.mean()


def softmax_probabilities(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Predict probabilities with class-balanced multinomial logistic regression (L2 penalty 1/2).

    The model is fitted by accelerated gradient descent in the row space of the training matrix.
    """
    _, _, basis = np.linalg.svd(x_train, full_matrices=False)
    train_design, test_design = (
        np.column_stack([np.ones(len(x)), x @ basis.T]) for x in (x_train, x_test)
    )
    y_one_hot = np.eye(y_train.max() + 1)[y_train]
    sample_weight = (len(y_one_hot) / (y_one_hot.shape[1] * y_one_hot.sum(axis=0)))[
        y_train, None
    ]
    penalty_mask = np.arange(train_design.shape[1])[:, None] > 0

    def softmax(logits: np.ndarray) -> np.ndarray:
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    step_size = 1 / (
        1 + np.linalg.norm(train_design * np.sqrt(sample_weight), 2) ** 2 / 2
    )
    coef = lookahead = np.zeros((train_design.shape[1], y_one_hot.shape[1]))
    for _ in range(1500):
        gradient = (
            train_design.T
            @ (sample_weight * (softmax(train_design @ lookahead) - y_one_hot))
            + penalty_mask * lookahead
        )
        prev_coef = coef
        coef = lookahead - step_size * gradient
        lookahead = coef + 0.9 * (coef - prev_coef)
    assert np.abs(gradient).max() < 1e-6
    return softmax(test_design @ coef)
