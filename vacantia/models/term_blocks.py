"""Sparse blocks of term counts, packed for repeated passes over the training data within a task."""

import sys
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gather this many elements at a time, so that they are still in the CPU cache when they are summed.
_MAX_GATHER_ELEMENTS = 1 << 16


class SparseCounts(NamedTuple):
    """Sparse matrix with rows sorted by length into positions ``ranks``. Equal-length rows form a dense 2-D array."""

    ranks: np.ndarray
    lengths: np.ndarray
    lines_per_length: np.ndarray
    places: np.ndarray
    values: np.ndarray


class Block(NamedTuple):
    """Term counts and class labels for a block of texts. L2-normalised TF-IDF is ``counts * idf * scale``.

    A bigram's entry also counts towards its first word, whose own entry stores only the remaining occurrences and
    is omitted if zero. ``first_words`` holds that word's vocabulary index for each bigram, and -1 for other terms.
    """

    by_text: SparseCounts
    by_term: SparseCounts
    scale: np.ndarray
    labels: np.ndarray
    first_words: np.ndarray


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _counts(
    rows: np.ndarray, cols: np.ndarray, values: np.ndarray, num_rows: int
) -> SparseCounts:
    lengths = np.bincount(rows, minlength=num_rows)
    ranks = _downcast(np.argsort(np.argsort(lengths, kind="stable")))
    order = np.argsort(ranks[rows], kind="stable")
    return SparseCounts(
        ranks,
        *np.unique(lengths, return_counts=True),
        _downcast(cols)[order],
        _downcast(values)[order]
    )


def _matmul(sparse: SparseCounts, dense: np.ndarray) -> np.ndarray:
    """Compute ``sparse @ dense`` in the dtype of ``dense``, reading each sparse entry once for all output columns."""
    sorted_result = np.empty((len(sparse.ranks), 1, dense.shape[1]), dense.dtype)
    row = offset = 0
    for length, num_rows in zip(
        sparse.lengths.tolist(), sparse.lines_per_length.tolist(), strict=True
    ):
        cols = sparse.places[offset : offset + num_rows * length].reshape(
            num_rows, length
        )
        values = (
            sparse.values[offset : offset + num_rows * length]
            .reshape(num_rows, 1, length)
            .astype(dense.dtype)
        )
        out = sorted_result[row : row + num_rows]
        chunk_size = 1 + _MAX_GATHER_ELEMENTS // (1 + length * dense.shape[1])
        for start in range(0, num_rows, chunk_size):
            chunk = slice(start, start + chunk_size)
            np.matmul(
                values[chunk],
                dense.take(cols[chunk], axis=0, mode="clip"),
                out=out[chunk],
            )
        row = row + num_rows
        offset = offset + num_rows * length
    return sorted_result[:, 0].take(sparse.ranks, axis=0)


def pack_block(
    rows: np.ndarray,
    cols: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    idf: np.ndarray,
    first_words: np.ndarray | None = None,
) -> Block:
    """Pack a sorted COO document-term matrix and its ``labels`` into a block, using about six bytes per entry."""
    first_words = np.full(len(idf), -1) if first_words is None else first_words
    norms = np.sqrt(np.bincount(rows, (counts * idf[cols]) ** 2, len(labels)))
    bigrams = np.flatnonzero(first_words[cols] >= 0)
    first_word_entries = np.searchsorted(
        rows << 32 | cols, rows[bigrams] << 32 | first_words[cols[bigrams]]
    )
    remaining = counts - np.bincount(
        first_word_entries, counts[bigrams], len(counts)
    ).astype(counts.dtype)
    nonzero = np.flatnonzero(remaining)
    rows = rows[nonzero]
    cols = cols[nonzero]
    counts = remaining[nonzero]
    by_text = _counts(rows, cols, counts, len(labels))
    by_term = _counts(cols, rows, counts, len(idf))
    return Block(
        by_text,
        by_term,
        1 / np.where(norms > 0, norms, 1.0),
        _downcast(labels),
        first_words,
    )


def _unpack_block(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Reconstruct the block's original COO rows, columns and counts."""
    ranks, lengths, rows_per_length, cols, values = block.by_text
    rows = np.argsort(ranks).repeat(lengths.repeat(rows_per_length)).repeat(values)
    cols = cols.repeat(values)
    first_word_cols = block.first_words[cols]
    occurrences = np.concatenate(
        [rows << 32 | cols, (rows << 32 | first_word_cols)[first_word_cols >= 0]]
    )
    packed_keys, counts = np.unique(occurrences, return_counts=True)
    return packed_keys >> 32, packed_keys.astype(np.int32), counts


def moments(
    blocks: Iterable[Block], idf: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Compute the weighted sum and weighted sum of squares of each term's TF-IDF values."""
    sums = np.zeros((2, len(idf)))
    for block in blocks:
        rows, cols, counts = _unpack_block(block)
        values = counts * block.scale[rows]
        weights = class_weights[block.labels][rows]
        for power in (1, 2):
            sums[power - 1] += (
                np.bincount(cols, weights * values**power, len(idf)) * idf**power
            )
    return sums


def log_loss(
    blocks: Iterable[Block],
    idf: np.ndarray,
    first_words: np.ndarray,
    class_weights: np.ndarray,
    model: np.ndarray,
) -> np.ndarray:
    """Return the flattened gradient of the summed, weighted log loss, with the loss appended.

    ``model`` has a column per class, a row per term, and the intercepts as its last row. Each block is computed in
    the model's dtype, and the results are accumulated in double precision.
    """
    bigrams = np.flatnonzero(first_words >= 0)
    count_coefs = model[:-1] * idf[:, None]
    count_coefs[bigrams] += count_coefs[first_words[bigrams]]
    count_coefs = count_coefs.astype(model.dtype)
    gradient = np.zeros(model.shape)
    loss = 0.0
    for block in blocks:
        label_indices = (block.labels, np.arange(len(block.labels)))
        weights = class_weights[block.labels]
        scale = block.scale.astype(model.dtype)
        logits = np.multiply(_matmul(block.by_text, count_coefs).T, scale, order="C")
        logits += model[-1][:, None]
        logits -= logits.max(axis=0)
        label_logits = logits[label_indices]
        sum_exp = np.exp(logits, out=logits).sum(axis=0)
        loss += np.sum(weights * (np.log(sum_exp) - label_logits))
        errors = np.multiply(
            logits, (weights / sum_exp).astype(model.dtype), out=logits
        )
        errors[label_indices] -= weights
        gradient[-1] += errors.sum(axis=1)
        errors *= scale
        gradient[:-1] += _matmul(block.by_term, np.ascontiguousarray(errors.T))
    np.add.at(gradient, first_words[bigrams], gradient[bigrams])
    gradient[:-1] *= idf[:, None]
    return np.append(gradient, loss)
