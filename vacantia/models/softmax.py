"""Multinomial logistic regression on TF-IDF vectors, fitted on packed term counts.

Spark ML's estimator builds the vectors twice and reads each nonzero entry twice per class in every iteration. Here
term counts are computed once and cached on the executors, and an iteration reads each entry twice in total.
Every iteration uses the full-batch gradient, and the result matches Spark ML's model up to floating-point error.
"""

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from operator import add
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame

from vacantia.models import descent, term_batches, term_blocks

# Block size limits: the number of scores (rows x classes) and the approximate text size in bytes.
_BLOCK_SCORES, _BLOCK_BYTES = 3 << 16, 16 << 20

# Single precision halves the time of per-block matrix products. Aggregation and the optimiser use double precision.
_PRECISION = np.float32

# Approximate size of the partial results merged by one reducer. Determines the treeReduce depth.
_MERGED_BYTES = 64 << 20

# A variance below this fraction of the mean square is treated as floating-point noise.
_NO_VARIANCE = 1e-12


def _pack_examples(
    examples: DataFrame,
    weighting: term_batches.Weighting,
    num_classes: int,
    num_partitions: int,
) -> RDD:
    """Pack the examples into blocks and partition them round-robin, so uneven input files do not cause skew."""
    block_rows = 1 + _BLOCK_SCORES // num_classes
    block_bytes = _BLOCK_BYTES
    first_words = weighting.first_words()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resized_batches = term_batches.rebatch(batches, block_rows, block_bytes)
        for block_index, batch in enumerate(
            resized_batches, TaskContext.get().partitionId()
        ):
            texts, labels = batch.columns
            coo_counts = term_batches.term_counts(
                texts, weighting.stop_words, weighting.vocabulary
            )
            block = cloudpickle.dumps(
                term_blocks.pack_block(
                    *coo_counts, labels.to_numpy(), weighting.idf, first_words
                )
            )
            yield pa.record_batch(
                {
                    "task": pa.array([block_index % num_partitions], pa.int32()),
                    "block": [block],
                }
            )

    blocks_df = examples.mapInArrow(
        pack_partition, "task int, block binary"
    ).repartitionById(num_partitions, "task")
    return blocks_df.rdd.map(lambda row: bytes(row.block))


def _sum_over_blocks(
    blocks: RDD, partition_func: Callable[..., np.ndarray], *args: np.ndarray
) -> np.ndarray:
    """Sum ``partition_func`` over all partitions. Each result is assumed to be about the size of ``args``."""
    fan_in = max(2, _MERGED_BYTES // sum(arg.nbytes for arg in args))
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), fan_in)))
    broadcast_args = blocks.context.broadcast(args)
    try:
        partial_sums = blocks.mapPartitions(
            lambda part: [
                partition_func(map(pickle.loads, part), *broadcast_args.value)
            ]
        )
        return partial_sums.treeReduce(add, depth)
    finally:
        broadcast_args.destroy()


def _to_spark_model(model: np.ndarray) -> LogisticRegressionModel:
    num_terms, num_classes = model[:-1].shape
    coefficients = DenseMatrix(
        num_classes, num_terms, model[:-1].T.ravel(), isTransposed=True
    )
    java_args = (
        f"LogisticRegression_{uuid4().hex[:12]}",
        coefficients,
        Vectors.dense(model[-1] - model[-1].mean()),
    )
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    return LogisticRegressionModel._create_from_java_class(
        java_class, *java_args, num_classes, True
    )


def fit(
    examples: DataFrame,
    weighting: term_batches.Weighting,
    class_sizes: Sequence[int],
    num_partitions: int,
    penalty: float,
    max_iterations: int,
    tolerance: float,
) -> LogisticRegressionModel:
    """Fit a model with balanced class weights on ``examples``, which holds (text, class index) rows.

    Minimises the summed, weighted log loss plus ``penalty`` times the squared coefficients. The optimiser works on
    standardised features to converge faster. Zero-variance terms get a zero coefficient.
    """
    sizes = np.array(class_sizes)
    num_rows = sum(class_sizes)
    class_weights = num_rows / (len(sizes) * sizes)
    first_words = weighting.first_words()
    blocks = _pack_examples(examples, weighting, len(sizes), num_partitions).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )
    try:
        mean, mean_square = (
            _sum_over_blocks(blocks, term_blocks.moments, weighting.idf, class_weights)[
                :, :, None
            ]
            / num_rows
        )
        variance = mean_square - mean * mean
        bias_correction = 1 - np.sum(sizes * (class_weights / num_rows) ** 2)
        inv_std = np.sqrt(
            bias_correction
            / np.where(variance > _NO_VARIANCE * mean_square, variance, np.inf)
        )

        def to_original_scale(params: np.ndarray) -> np.ndarray:
            coefficients = params[:-1] * inv_std
            return np.vstack(
                [coefficients, params[-1] - np.sum(coefficients * mean, axis=0)]
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = to_original_scale(params)
            sums = _sum_over_blocks(
                blocks,
                term_blocks.log_loss,
                weighting.idf,
                first_words,
                class_weights,
                model.astype(_PRECISION),
            )
            gradient = sums[:-1].reshape(model.shape)
            gradient[:-1] = (
                gradient[:-1] - mean * gradient[-1] + 2 * penalty * model[:-1]
            ) * inv_std
            return (
                sums[-1] + penalty * np.sum(model[:-1] ** 2)
            ) / num_rows, gradient / num_rows

        initial_params = np.zeros((len(mean) + 1, len(sizes)))
        return _to_spark_model(
            to_original_scale(
                descent.minimize(objective, initial_params, max_iterations, tolerance)
            )
        )
    finally:
        blocks.unpersist()
