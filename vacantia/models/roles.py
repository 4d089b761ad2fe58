"""The role classifier: multinomial logistic regression on a posting's TF-IDF vector."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.errors import NoUsableRowsError, TooLargeError
from vacantia.functions.expressions import nested_literal
from vacantia.models import features, softmax, splits
from vacantia.sources.scratch import materialize

NAME = "role_classifier"
TERMS = 6000
PENALTY = 0.5
MAX_ITERATIONS = 2000
TOLERANCE = 1e-4

# The optimiser keeps about 20 copies of the roles x terms coefficient matrix in one process: 2 GB at this limit.
MAX_ROLES = 2000

# Training on packed term counts has more overhead per iteration than Spark ML's estimator, but costs less per row.
MIN_PACKED_ROWS = 250_000

PARAMETERS = {
    "model_type": "TF-IDF + multinomial logistic regression",
    "terms": TERMS,
    "penalty": PENALTY,
    "class_weight": "balanced",
    "max_iterations": MAX_ITERATIONS,
    "tolerance": TOLERANCE,
    "test_share": splits.TEST_FRACTION,
    "seed": splits.SEED,
}

# Output (role, probability) columns for the top three predictions.
ANSWER_COLUMNS = (
    ("predicted_role", "confidence"),
    ("role_2", "probability_2"),
    ("role_3", "probability_3"),
)
_SCORES = ("precision_score", "recall_score", "f1_score")


def examples(postings: DataFrame) -> DataFrame:
    """Return the postings that have a role label, with their ``model_text`` and ``split_name``."""
    return splits.stratified_split(
        postings.select("row_no", "role_label", *features.text_columns(postings))
    )


def _count_by_role(df: DataFrame, max_roles: int) -> dict[str, int]:
    sizes = dict(sorted(df.groupBy("role_label").count().take(max_roles + 1)))
    if not sizes:
        raise NoUsableRowsError("no posting has a role to learn from")
    if len(sizes) > max_roles:
        raise TooLargeError(f"the postings have more than {max_roles} roles")
    return sizes


def training_totals(split_df: DataFrame, max_roles: int = MAX_ROLES) -> dict[str, int]:
    """Count training rows per role. Pass the result to ``train`` and ``measure`` to avoid recounting."""
    return _count_by_role(splits.training_rows(split_df), max_roles)


def _label_index(sizes: dict[str, int]) -> Column:
    return (
        F.array_position(
            nested_literal(list(sizes), "array<string>"), F.col("role_label")
        )
        - 1
    )


def _fit_vectors(
    counted: features.VectorizedTexts, sizes: dict[str, int]
) -> LogisticRegressionModel:
    """Fit with Spark ML. ``regParam`` is rescaled because Spark averages the loss and halves the penalty."""
    train_df = splits.training_rows(counted.rows)
    row_count = sum(sizes.values())
    class_weights = nested_literal(
        [row_count / (len(sizes) * size) for size in sizes.values()], "array<double>"
    )
    labeled_df = train_df.withColumn("label", _label_index(sizes)).withColumn(
        "weight", class_weights[F.col("label")]
    )
    estimator = LogisticRegression(
        family="multinomial",
        featuresCol=features.TEXT_VECTOR,
        weightCol="weight",
        regParam=2 * PENALTY / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    return estimator.fit(features.build_training_vectors([], labeled_df, row_count))


def _fit_packed(
    counted: features.VectorizedTexts, sizes: dict[str, int]
) -> LogisticRegressionModel:
    train_df = splits.training_rows(counted.texts)
    labeled_df = train_df.select(
        features.term_input_column(train_df).alias("words"),
        _label_index(sizes).alias("label"),
    )
    num_tasks = features.training_tasks(train_df, sum(sizes.values()))
    model = softmax.fit(
        labeled_df,
        counted.weighting,
        list(sizes.values()),
        num_tasks,
        PENALTY,
        MAX_ITERATIONS,
        TOLERANCE,
    )
    return model.setFeaturesCol(features.TEXT_VECTOR)


def _fit(counted: features.VectorizedTexts, sizes: dict[str, int]) -> PipelineModel:
    """Fit the classifier pipeline with balanced class weights.

    Minimises the weighted sum of log losses plus ``PENALTY`` times the squared coefficients.
    """
    fit_classifier = (
        _fit_packed if sum(sizes.values()) >= MIN_PACKED_ROWS else _fit_vectors
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_role", labels=list(sizes)
    )
    return PipelineModel(
        [*counted.stages, fit_classifier(counted, sizes), label_converter]
    )


def train(
    split_df: DataFrame,
    stop_words: Sequence[str],
    max_roles: int = MAX_ROLES,
    totals: dict[str, int] | None = None,
) -> PipelineModel:
    """Fit the vocabulary and coefficients on the training rows only."""
    train_df = splits.training_rows(split_df)
    sizes = totals or training_totals(split_df, max_roles)
    return _fit(
        features.count_terms(
            train_df, train_df, stop_words, TERMS, sum(sizes.values())
        ),
        sizes,
    )


def train_and_predict(
    split_df: DataFrame, stop_words: Sequence[str], max_roles: int = MAX_ROLES
) -> DataFrame:
    """Train a model and run ``predict`` on both training and test rows. Each text is vectorized once."""
    sizes = training_totals(split_df, max_roles)
    vectorized = features.count_terms(
        split_df, splits.training_rows(split_df), stop_words, TERMS, sum(sizes.values())
    )
    return predict(_fit(vectorized, sizes), vectorized.rows)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the top three roles for ``model_text``, with probabilities rounded to 4 decimals. Break ties by name."""
    roles = nested_literal(model.stages[-1].getLabels(), "array<string>")

    def build_candidate(probability: Column, role: Column) -> Column:
        return F.struct(
            (-probability).alias("order"),
            role.alias("role"),
            probability.alias("probability"),
        )

    ranked_df = features.apply_model(model, df).withColumn(
        "_ranking",
        F.sort_array(
            F.zip_with(vector_to_array(F.col("probability")), roles, build_candidate)
        ),
    )
    output_cols = []
    for rank, (role_col, probability_col) in enumerate(ANSWER_COLUMNS):
        candidate = F.get("_ranking", rank)
        output_cols += [
            candidate["role"].alias(role_col),
            F.round(candidate["probability"], 4).alias(probability_col),
        ]
    return ranked_df.select(*df.columns, *output_cols)


def classification_report(predictions: DataFrame, decimals: int = 3) -> DataFrame:
    """Compute precision, recall and F1 for every actual or predicted role, plus macro and weighted averages."""
    confusion_df = predictions.groupBy("role_label", "predicted_role").count()
    row_count = F.col("count")
    zero = F.lit(0).cast("long")
    true_positives = F.when(
        F.col("role_label") == F.col("predicted_role"), row_count
    ).otherwise(zero)
    actual_row = ("role_label", row_count, zero, true_positives)
    predicted_row = ("predicted_role", zero, row_count, zero)
    unpivoted = F.stack(F.lit(2), *actual_row, *predicted_row)
    count_cols = ("support", "predicted", "correct")
    sums = [F.sum(name).alias(name) for name in count_cols]

    correct = F.col("correct")
    divisors = (
        F.col("predicted"),
        F.col("support"),
        (F.col("predicted") + F.col("support")) / 2,
    )
    scores = {
        name: F.zeroifnull(F.try_divide(correct, divisor))
        for name, divisor in zip(_SCORES, divisors, strict=True)
    }
    by_role = confusion_df.select(unpivoted.alias("role_label", *count_cols)).groupBy(
        "role_label"
    )
    role_metrics_df = materialize(by_role.agg(*sums).withColumns(scores))

    def average_scores(row_type: str, weight: Column) -> DataFrame:
        means = (
            (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)
            for name in _SCORES
        )
        return role_metrics_df.groupBy(F.lit(row_type).alias("row_type")).agg(
            *sums, *means
        )

    report_df = role_metrics_df.select(F.lit("role").alias("row_type"), "*")
    for average_df in (
        average_scores("macro avg", F.lit(1)),
        average_scores("weighted avg", F.col("support")),
    ):
        report_df = report_df.unionByName(average_df, allowMissingColumns=True)
    return report_df.withColumns({name: F.round(name, decimals) for name in _SCORES})


def measure(
    model: PipelineModel, split_df: DataFrame, totals: dict[str, int] | None = None
) -> dict:
    """Evaluate the model on the test rows, returning overall ``metrics`` and a per-role ``report``."""
    report_df = classification_report(
        predict(model, splits.held_out_rows(split_df)), decimals=4
    )
    rows = [row.asDict() for row in report_df.collect()]
    macro, weighted = (
        next((r for r in rows if r["row_type"] == kind), {})
        for kind in ("macro avg", "weighted avg")
    )
    metrics = {
        "accuracy": round(macro["correct"] / macro["support"], 4) if macro else None,
        "macro_f1": macro.get("f1_score"),
        "weighted_f1": weighted.get("f1_score"),
        "train_rows": (
            sum(totals.values()) if totals else splits.training_rows(split_df).count()
        ),
        "test_rows": macro.get("support", 0),
    }
    per_role = sorted(
        (row for row in rows if row["row_type"] == "role"),
        key=lambda row: row["role_label"],
    )
    return {"metrics": metrics, "report": per_role}
