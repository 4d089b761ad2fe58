"""TF-IDF and indicator features, implemented as built-in Spark ML stages that are saved with a model.

The vocabulary and document frequencies are computed in one pass over the text. During training, the vectors that
the saved stages would produce are computed from batches of texts, which is cheaper than writing and reading them.
Models trained on the same postings share one ``tokenize_postings`` table, so the text is tokenized only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    SQLTransformer,
)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.expressions import ColumnOrName, nested_literal
from vacantia.functions.terms import terms_sql, word_text
from vacantia.functions.text import join_fields
from vacantia.models import term_batches
from vacantia.session import run_concurrently
from vacantia.sources.scratch import materialize
from vacantia.sources.stored import create_empty_table

# Column holding the L2-normalized TF-IDF vector.
TEXT_VECTOR = "_text_features"

# The maximum vector length, so a vocabulary of this size is never truncated.
_ALL_VALUES = 2**31 - 1

# The optimiser runs one job per iteration, so each task needs enough rows to amortise its startup cost.
_MIN_ROWS_PER_TASK = 8000

# Placeholder term for an empty vocabulary, which Spark ML rejects. Tokenization never produces it.
_NO_TERM = ""

_WORDS, _COUNTS = "_words", "_counts"


@dataclass(frozen=True)
class VectorizedTexts:
    """Input ``texts``, their ``rows`` with term counts and ``TEXT_VECTOR``, and ``stages`` to vectorize new texts."""

    texts: DataFrame
    weighting: term_batches.Weighting
    stages: list[Transformer]
    rows: DataFrame


def text_columns(postings: DataFrame) -> list[ColumnOrName]:
    """``model_text``, what both models read: title, description and skills. With its words, if they are known."""
    if _WORDS in postings.columns:
        return ["model_text", _WORDS]
    return [
        join_fields("job_title", "job_description", "skill_tags").alias("model_text")
    ]


def tokenize_postings(
    postings: DataFrame, stop_words: Sequence[str], *columns: str
) -> DataFrame:
    """Materialize ``columns`` and the tokenized text, for reuse by any model with the same stop words.

    Tokens are joined into a single string, which is smaller than an array and gives a saved model the same
    features as the original text.
    """

    @F.arrow_udf("string")
    def tokenize_and_join(texts: pa.Array) -> pa.Array:
        return term_batches.tokenize_and_join(texts, stop_words)

    tokenized_text = tokenize_and_join(word_text("model_text")).alias("model_text")
    tokenized_df = materialize(
        postings.select(*columns, *text_columns(postings)).select(
            *columns, tokenized_text
        )
    )
    return tokenized_df.withColumn(_WORDS, F.col("model_text"))


def term_input_column(texts: DataFrame) -> Column:
    """Return ``model_text`` in the format that ``term_batches`` expects."""
    return F.col(_WORDS) if _WORDS in texts.columns else word_text("model_text")


def commonest_terms(
    texts: DataFrame, stop_words: Sequence[str], size: int
) -> dict[str, int]:
    """Map the ``size`` most frequent terms in ``model_text`` to document frequencies, breaking ties by term."""
    aggregate_terms = partial(term_batches.term_totals, stop_words=stop_words)
    subtotals_df = texts.select(term_input_column(texts).alias(_WORDS)).mapInArrow(
        aggregate_terms, term_batches.TOTALS_SCHEMA
    )
    totals_df = subtotals_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "documents"))
    )
    top_terms_df = totals_df.orderBy(F.desc("occurrences"), "term").limit(size)
    return dict(
        sorted(
            top_terms_df.agg(F.collect_list(F.struct("term", "documents"))).first()[0]
        )
    )


def count_terms(
    texts: DataFrame,
    train_df: DataFrame,
    stop_words: Sequence[str],
    size: int,
    documents: int | None = None,
) -> VectorizedTexts:
    """Compute term counts and TF-IDF for ``model_text`` in ``texts``, using the top ``size`` terms of ``train_df``.

    One is added to the IDF so that a term found in every document keeps a non-zero weight. If the row count of
    ``train_df`` is already known, pass it as ``documents`` to save a scan.
    """
    get_top_terms = partial(commonest_terms, train_df, stop_words, size)
    documents, doc_freqs = run_concurrently(
        texts.sparkSession, lambda: documents or train_df.count(), get_top_terms
    )
    vocabulary = list(doc_freqs) or [_NO_TERM]
    idf = 1 + np.log(
        [(1 + documents) / (1 + doc_freqs.get(term, 0)) for term in vocabulary]
    )

    def vectorize(name: str, weights: np.ndarray | None) -> Column:
        @F.arrow_udf(VectorUDT())
        def term_vectors(batch: pa.Array) -> pa.Array:
            return term_batches.term_vectors(batch, stop_words, vocabulary, weights)

        return term_vectors(_WORDS).alias(
            name, metadata={"ml_attr": {"num_attrs": len(vocabulary)}}
        )

    tokenizer = SQLTransformer(
        statement=f"SELECT *, {terms_sql('model_text', stop_words)} AS _terms FROM __THIS__"
    )
    count_vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="_terms", outputCol=_COUNTS
    )
    vectors_df = texts.withColumn(_WORDS, term_input_column(texts)).select(
        "*", vectorize(_COUNTS, None), vectorize(TEXT_VECTOR, idf)
    )
    weighting = term_batches.Weighting(stop_words, vocabulary, idf)
    stages = weighting_stages(idf)
    return VectorizedTexts(
        texts,
        weighting,
        [tokenizer, count_vectorizer, *stages],
        vectors_df.drop("model_text", _WORDS),
    )


def weighting_stages(idf: np.ndarray) -> list[Transformer]:
    """Return the stages that convert term counts to ``TEXT_VECTOR``."""
    return [
        ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol=_COUNTS, outputCol="_weights"
        ),
        Normalizer(inputCol="_weights", outputCol=TEXT_VECTOR),
    ]


def indicator_stages(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> list[Transformer]:
    """Fit stages that one-hot encode ``columns``, treating null as a category.

    Values not seen in ``df`` set no indicator.
    """
    labels_sql = ", ".join(
        f"concat_ws('=', '{column}', {column})" for column in columns
    )
    labeler = SQLTransformer(
        statement=f"SELECT *, array({labels_sql}) AS _labels FROM __THIS__"
    )
    encoder = CountVectorizer(
        inputCol="_labels", outputCol=output_col, vocabSize=_ALL_VALUES
    )
    return [labeler, encoder.fit(labeler.transform(df))]


def training_tasks(df: DataFrame, row_count: int) -> int:
    """Return the task count per optimiser iteration. More than one per core would only add gradients to transfer."""
    return min(
        1 + row_count // _MIN_ROWS_PER_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )


def build_training_vectors(
    stages: list[Transformer], vectors_df: DataFrame, row_count: int
) -> DataFrame:
    """Apply ``stages`` and coalesce into partitions large enough for efficient training."""
    return (
        PipelineModel(stages)
        .transform(vectors_df)
        .coalesce(1 + row_count // _MIN_ROWS_PER_TASK)
    )


def apply_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a model to rows with ``model_text``, or to the ``VectorizedTexts.rows`` it was built from."""
    if _COUNTS not in df.columns:
        return model.transform(df)
    _tokenizer, _count_vectorizer, _idf_scaler, _normalizer, *remaining_stages = (
        model.stages
    )
    return PipelineModel(remaining_stages).transform(df)


def term_weights(
    postings: DataFrame, stop_words: Sequence[str], size: int
) -> DataFrame:
    """Return one row per vocabulary term in each posting, with its ``occurrences`` and TF-IDF ``weight``."""
    texts = postings.select("row_no", *text_columns(postings))
    vectorized = count_terms(texts, texts, stop_words, size)
    if vectorized.weighting.vocabulary == [_NO_TERM]:
        return create_empty_table(
            postings.sparkSession,
            "row_no bigint, term string, occurrences int, weight double",
        )
    counts = F.unwrap_udt(_COUNTS)
    weights = F.unwrap_udt(TEXT_VECTOR)
    entries = F.inline(
        F.arrays_zip(counts["indices"], counts["values"], weights["values"])
    )
    return vectorized.rows.select(
        "row_no", entries.alias("index", "occurrences", "weight")
    ).select(
        "row_no",
        nested_literal(vectorized.weighting.vocabulary, "array<string>")[
            F.col("index")
        ].alias("term"),
        F.col("occurrences").cast("int"),
        "weight",
    )
