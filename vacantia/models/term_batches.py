"""Vectorised unigram and bigram counting on Arrow batches within a task, without a Python object per token.

Texts must come from ``terms.word_text``: every non-ASCII character is already lower case and part of a word.
"""

import string
import sys
from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOTALS_SCHEMA = "term string, occurrences bigint, documents bigint"

# Approximate amount of text processed at a time. Keeps arrays small enough for their memory to be reused.
_BYTES_PER_SLICE = 1 << 20

# Pre-aggregate over this many slices to reduce the rows returned to Spark for frequent terms.
_SLICES_PER_TOTAL = 32

_SEPARATORS = bytes(
    code for code in range(128) if not chr(code).isalnum() and chr(code) != "_"
)
_TO_LOWER_CASE_AND_SPACES = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# Dictionary-encoded terms: the distinct terms, then the term ID and row index of each occurrence.
Occurrences = tuple[pa.Array, np.ndarray, np.ndarray]


class Weighting(NamedTuple):
    """Parameters for converting a text to a TF-IDF vector."""

    stop_words: Sequence[str]
    vocabulary: list[str]
    idf: np.ndarray

    def first_words(self) -> np.ndarray:
        """Return the vocabulary index of each bigram's first word, or -1 for other terms."""
        term_to_index = {
            term: index for index, term in enumerate(self.vocabulary) if term
        }
        return np.array(
            [
                term_to_index.get(term.rpartition(" ")[0], -1)
                for term in self.vocabulary
            ],
            np.int32,
        )


def _slice_texts(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield one or more (start row, slice) pairs. Each slice holds whole texts, copied into its own buffer."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _BYTES_PER_SLICE
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield start, pa.concat_arrays([texts[start:end]])


def _words(texts: pa.Array, stop_words: Sequence[str]) -> Occurrences:
    validity, offsets, data = texts.buffers()
    normalized_data = pa.py_buffer(
        bytes(data or b"").translate(_TO_LOWER_CASE_AND_SPACES)
    )
    normalized = pa.Array.from_buffers(
        texts.type,
        len(texts),
        [validity, offsets, normalized_data],
        offset=texts.offset,
    )
    tokens = pc.ascii_split_whitespace(normalized)
    encoded = tokens.flatten().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    is_stop_word = pc.is_in(words, pa.array(stop_words, words.type))
    keep_mask = pc.and_not(pc.greater(pc.utf8_length(words), 1), is_stop_word).to_numpy(
        zero_copy_only=False
    )[word_ids]
    return (
        words,
        word_ids[keep_mask],
        tokens.value_parent_indices().to_numpy()[keep_mask],
    )


def _terms(texts: pa.Array, stop_words: Sequence[str]) -> Occurrences:
    words, word_ids, rows = _words(texts, stop_words)
    is_same_row = rows[:-1] == rows[1:]
    pairs = pa.array(
        (word_ids[:-1].astype(np.int64) * len(words) + word_ids[1:])[is_same_row]
    ).dictionary_encode()
    first_ids, second_ids = np.divmod(pairs.dictionary.to_numpy(), len(words))
    bigrams = pc.binary_join_element_wise(
        words.take(first_ids), words.take(second_ids), pa.scalar(" ", words.type)
    )
    return (
        pa.concat_arrays([words, bigrams]),
        np.concatenate([word_ids, len(words) + pairs.indices.to_numpy()]),
        np.concatenate([rows, rows[1:][is_same_row]]),
    )


def _cells(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct (row, column) pair and return sorted COO arrays of rows, columns and counts."""
    packed_keys, counts = np.unique(rows << 32 | columns, return_counts=True)
    return packed_keys >> 32, packed_keys.astype(np.int32), counts


def _group_by_row(
    values: pa.Array | np.ndarray, rows: np.ndarray, row_count: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def tokenize_and_join(texts: pa.Array, stop_words: Sequence[str]) -> pa.Array:
    """Tokenise each text, drop stop words and single characters, and join the tokens with spaces."""
    words, word_ids, rows = _words(texts, stop_words)
    return pc.binary_join(
        _group_by_row(words.take(word_ids), rows, len(texts)),
        pa.scalar(" ", words.type),
    )


def rebatch(
    batches: Iterator[pa.RecordBatch], max_rows: int, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, flushing each as soon as it reaches ``max_rows`` or ``target_bytes``."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            chunk = batch[: max_rows - num_rows]
            batch = batch[max_rows - num_rows :]
            buffer.append(chunk)
            num_rows = num_rows + len(chunk)
            num_bytes = num_bytes + chunk.nbytes
            if num_rows == max_rows or num_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, num_rows, num_bytes = [], 0, 0
    if buffer:
        yield pa.concat_batches(buffer)


def _slice_term_stats(texts: pa.Array, stop_words: Sequence[str]) -> pa.RecordBatch:
    terms, term_ids, rows = _terms(texts, stop_words)
    _, doc_term_ids, _ = _cells(rows, term_ids)
    term_freq, doc_freq = (
        np.bincount(ids, minlength=len(terms)) for ids in (term_ids, doc_term_ids)
    )
    return pa.record_batch(
        {"term": terms, "occurrences": term_freq, "documents": doc_freq}
    ).filter(term_freq > 0)


def term_totals(
    batches: Iterator[pa.RecordBatch], stop_words: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partially aggregated term and document frequencies matching ``TOTALS_SCHEMA``."""
    stats = (
        _slice_term_stats(texts, stop_words)
        for batch in batches
        for _, texts in _slice_texts(batch.column(0))
    )
    for group in batched(stats, _SLICES_PER_TOTAL):
        by_term = pa.Table.from_batches(group).group_by("term", use_threads=False)
        totals = by_term.aggregate([("occurrences", "sum"), ("documents", "sum")])
        yield from totals.rename_columns(
            ["term", "occurrences", "documents"]
        ).to_batches()


def term_counts(
    texts: pa.Array, stop_words: Sequence[str], vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document-term matrix in COO format: row indices, vocabulary indices and counts."""
    vocab_array = pa.array(vocabulary, texts.type)
    slice_counts = []
    for start, text_slice in _slice_texts(texts):
        terms, term_ids, rows = _terms(text_slice, stop_words)
        vocab_indices = (
            pc.index_in(terms, vocab_array).fill_null(-1).to_numpy()[term_ids]
        )
        in_vocab = vocab_indices >= 0
        slice_counts.append(_cells(start + rows[in_vocab], vocab_indices[in_vocab]))
    return tuple(map(np.concatenate, zip(*slice_counts, strict=True)))


def term_vectors(
    texts: pa.Array,
    stop_words: Sequence[str],
    vocabulary: Sequence[str],
    idf: np.ndarray | None = None,
) -> pa.Array:
    """Return a sparse Spark ML vector per text: term counts, or L2-normalised TF-IDF if ``idf`` is given."""
    rows, vocab_indices, counts = term_counts(texts, stop_words, vocabulary)
    values = counts.astype(np.float64)
    if idf is not None:
        values *= idf[vocab_indices]
        values /= np.sqrt(np.bincount(rows, values * values))[rows]
    fields = {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), len(vocabulary), np.int32),
        "indices": _group_by_row(vocab_indices, rows, len(texts)),
        "values": _group_by_row(values, rows, len(texts)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
