"""Vectorized text processing inside Spark tasks, applied to size-limited chunks of whole texts."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Sized so that a chunk's intermediate arrays fit in the CPU cache. A longer text gets its own chunk.
CHUNK_BYTES = 1 << 19

# Byte translation tables, applied before splitting a text on ASCII whitespace.
PRESERVE_CASE = bytes(range(256))
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in LOWER_CASE
)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + chunk_bytes, "right")),
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array], data_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one value per text."""
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk]).cast(arrow_type)
            for chunk in _chunk_slices(texts, CHUNK_BYTES)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(evaluate, spark_type)(sanitize_utf8(column))


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[dict]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over chunks of rows with a ``text`` column. It must yield dicts of column name to values."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(batch["text"], chunk_bytes):
                for columns in func(batch[chunk]):
                    yield pa.record_batch(columns).cast(arrow_schema)

    return df.withColumn("text", sanitize_utf8("text")).mapInArrow(
        evaluate, spark_schema
    )


def to_struct_array(fields: dict) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the pairs from two arrays of non-negative 31-bit integers."""
    packed = np.sort(left.astype(np.int64) << 32 | right)
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


def matching(pattern: str, strings: pa.Array) -> np.ndarray:
    """Return a boolean mask of the strings that contain a match for an RE2 pattern."""
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is missing."""
    return (
        pc.index_in(values, value_set.cast(values.type))
        .fill_null(len(value_set))
        .to_numpy()
    )


def to_bytes_and_offsets(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of ``strings``, which must not contain nulls."""
    if not len(strings):
        return b"", np.zeros(1, np.int64)
    strings = strings.cast(pa.large_string())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return bytes(memoryview(data)[offsets[0] : offsets[-1]]), offsets - offsets[0]


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit value."""
    values = (values ^ values >> 32) * _ODD_MULTIPLIER
    return values ^ values >> 29


class TokenizedTexts:
    """Tokens of several texts in one flat array. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, values: pa.Array, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds
        self.counts = np.diff(bounds)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _hashes(self) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(self.values)
        uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
        lengths = np.diff(offsets).astype(np.uint64)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        prefixes = uint64_windows[offsets[:-1]] << excess_bits
        suffixes = (
            uint64_windows[np.maximum(offsets[1:] - 8, offsets[:-1])] << excess_bits
        )
        return hash_uint64(hash_uint64(prefixes) + suffixes + lengths)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every shingle of ``size`` tokens within a single text.

        The hash covers only a token's length and its first and last eight bytes. Matching hashes are candidates
        that the caller must verify token by token.
        """
        num_windows = max(len(self.values) - size + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in range(size):
            hashes = (
                hashes * _ODD_MULTIPLIER + self._hashes[offset : offset + num_windows]
            )
        starts = np.flatnonzero(self.text_no[:num_windows] == self.text_no[size - 1 :])
        return starts, hash_uint64(hashes[starts])

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Join the tokens in each ``[start, stop)`` range with spaces."""
        lengths = stops - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        token_lists = pa.LargeListArray.from_arrays(
            offsets, self.values.take(concat_ranges(starts, lengths))
        )
        return pc.binary_join(token_lists, pa.scalar(" ", self.values.type))


def split_words(texts: pa.Array, table: bytes) -> TokenizedTexts:
    """Apply the byte translation ``table`` to each text and split it on ASCII whitespace."""
    data, offsets = to_bytes_and_offsets(texts)
    translated = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data.translate(table))
    )
    trimmed = pc.ascii_trim_whitespace(translated)
    # Replace empty strings with null, or each would split into one empty token.
    token_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    )
    return TokenizedTexts(
        token_lists.flatten(), token_lists.offsets.to_numpy().astype(np.int64)
    )
