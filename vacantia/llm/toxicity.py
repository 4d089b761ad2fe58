"""A toxicity classifier trained with weak supervision.

Noisy labeling functions vote on every document. A generative label model estimates their accuracies and
correlations from the vote patterns and produces a posterior label for each document. A logistic regression on
text features is trained on these soft labels and is the only model used for scoring.

No step samples the corpus. The label model only needs a count per vote pattern, and documents with identical
features collapse into one weighted example, so duplicates are aggregated map-side before any shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.expressions import nested_literal
from vacantia.llm.label_model import LabelModel, fit_label_model
from vacantia.llm.lexicons import mine_terms
from vacantia.llm.rows import with_struct_fields
from vacantia.llm.voters import LEXICONS, PATTERNS, LabelingFunctions
from vacantia.llm.words import map_texts
from vacantia.sources.scratch import materialize, release

MINED_LEXICONS = 4
MAX_ITERATIONS = 50

# The optimizer runs one job per iteration, so each task needs enough examples to amortize its startup overhead.
_EXAMPLES_PER_TASK = 100_000


def _extract_votes_and_features(labeling_fns: LabelingFunctions) -> Column:
    return map_texts(labeling_fns.read, "votes int, features array<int>")


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier ``weights`` and ``intercept``, with the labeling functions and label model used in training."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: list[float]
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted`` (1 if >= 0.5, else 0).

        Scores depend only on the text, so duplicates score identically. Null or empty text scores the same as any
        text with no features. Empty input produces empty output. Other columns pass through unless an output
        column of the same name overwrites them.
        """
        weights = nested_literal(self.weights, "array<double>")
        features = _extract_votes_and_features(self.voters)["features"]
        margin = F.aggregate(
            features, F.lit(self.intercept), lambda acc, feature: acc + weights[feature]
        )
        scored = with_struct_fields(
            docs, F.struct((1 / (1 + F.exp(-margin))).alias("score"))
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def voter_report(self) -> list[dict]:
        """Report each labeling function's estimated accuracy, recall, dependency parent and correlation with it."""
        model, names = self.label_model, self.voters.names
        return [
            {
                "voter": name,
                "accuracy": float(model.accuracies[i]),
                "recall": float(model.recalls[i]),
                "depends_on": names[parent] if i else None,
                "correlation": float(model.correlations[i, parent]) if i else None,
            }
            for i, (name, parent) in enumerate(zip(names, model.parents))
        ]


def _posterior_labels(
    featurized: DataFrame, n_labeling_fns: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and add the soft label ``chance``: the known label if present, otherwise the posterior."""
    vote_counts = (
        featurized.groupBy("votes", "label")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values(["votes", "label"])
    )
    vote_matrix = (
        vote_counts["votes"].to_numpy()[:, None] >> np.arange(n_labeling_fns) & 1
    )
    model = fit_label_model(
        vote_matrix, vote_counts["label"].to_numpy(), vote_counts["count"].to_numpy()
    )
    unique_votes, first_indices = np.unique(vote_counts["votes"], return_index=True)
    posteriors = pa.table(
        {
            "votes": unique_votes,
            "posterior": model.posterior(vote_matrix[first_indices]),
        }
    )
    # Small enough to broadcast: at most one row per vote pattern.
    joined = featurized.join(
        F.broadcast(featurized.sparkSession.createDataFrame(posteriors)), "votes"
    )
    return model, joined.withColumn("chance", F.coalesce("label", "posterior"))


def _fit_classifier(
    labeled: DataFrame, feature_count: int
) -> tuple[list[float], float]:
    """Fit a logistic regression on soft labels with a unit Gaussian weight prior; return its weights and intercept."""
    # Add one featureless, low-toxicity example so that both classes are present for any corpus.
    dummy_example = labeled.sparkSession.range(0, 1, 1, 1).select(
        F.array().cast("array<int>"), F.lit(0.01)
    )
    grouped = (
        labeled.select("features", "chance").union(dummy_example).groupBy("features")
    )
    sample_weights = grouped.agg(
        F.array(F.sum(1 - F.col("chance")), F.sum("chance")).alias("weights")
    )
    examples = materialize(
        sample_weights.select(
            "features", F.posexplode("weights").alias("label", "weight")
        )
    )
    n_examples, total_weight = examples.agg(F.count("*"), F.sum("weight")).first()

    vocabulary = [str(i) for i in range(feature_count)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="numbers", outputCol="vector"
    )
    vectors = vectorizer.transform(
        examples.withColumn("numbers", F.col("features").cast("array<string>"))
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        weightCol="weight",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(vectors.coalesce(1 + n_examples // _EXAMPLES_PER_TASK))
    release(examples)
    return model.coefficients.toArray().tolist(), model.intercept


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Train a toxicity model on all ``docs``, using labeling functions built from ``lexicons`` and ``patterns``.

    Optional ``labels`` (``doc_id``, and ``toxic`` as 0 or 1) may cover any subset of the documents. They are used to
    mine additional lexicons, in whichever languages they cover, and serve as ground truth in the label model.

    Labels containing nulls are ignored, and conflicting labels for an id resolve to toxic. Duplicate documents are
    each counted, and null or empty texts receive no votes. With no documents or no votes, the model classifies
    every text as non-toxic. Other columns are ignored.
    """
    if labels is None:
        labels = docs.sparkSession.range(0).select(
            F.col("id").alias("doc_id"), F.lit(0).alias("toxic")
        )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    gold_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )

    lexicon_terms, supporting_terms = mine_terms(docs, gold_labels)
    mined_lexicons = {
        f"mined_{i + 1}": lexicon_terms[i::MINED_LEXICONS]
        for i in range(MINED_LEXICONS)
    }
    labeling_fns = LabelingFunctions(
        {**lexicons, **mined_lexicons}, patterns, supporting_terms
    )

    featurized = (
        with_struct_fields(
            docs.select("doc_id", "text"), _extract_votes_and_features(labeling_fns)
        )
        .drop("text")
        .join(gold_labels, "doc_id", "left")
    )
    featurized = materialize(
        featurized.select(
            "votes", "features", F.col("toxic").cast("double").alias("label")
        )
    )
    label_model, labeled = _posterior_labels(featurized, len(labeling_fns.names))
    weights, intercept = _fit_classifier(labeled, labeling_fns.feature_count)
    release(gold_labels, featurized)
    return ToxicityModel(labeling_fns, label_model, weights, intercept)
