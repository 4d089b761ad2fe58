"""Near-duplicate detection using SimHash.

Each text is read once to compute its fingerprint. Fingerprints are deduplicated before the similarity search,
so heavily duplicated texts add no search cost.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm.components import connected_components
from vacantia.llm.rows import document_key, unused_column_name
from vacantia.llm.vantage_tree import build_hamming_edges
from vacantia.llm.words import (
    LOWER_CASE,
    TokenizedTexts,
    to_bytes_and_offsets,
    map_texts,
    concat_ranges,
    split_words,
)
from vacantia.operators.ordering import top_per_group
from vacantia.sources.scratch import materialize, release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def _shingle_hashes(
    words: TokenizedTexts, size: int, shingle_counts: np.ndarray
) -> np.ndarray:
    """Compute the XXH64 hash of each space-joined shingle, given the number of shingles per text."""
    data, offsets = to_bytes_and_offsets(words.values)
    buffer = np.insert(np.frombuffer(data, np.uint8), offsets[1:], ord(" ")).tobytes()
    word_offsets = offsets + np.arange(len(offsets))
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = starts + np.repeat(np.minimum(words.counts, size), shingle_counts)
    shingles = (
        buffer[start:stop]
        for start, stop in zip(
            memoryview(word_offsets[starts]), memoryview(word_offsets[stops] - 1)
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> pa.Array:
    words = split_words(texts, LOWER_CASE)
    shingle_counts = np.maximum(words.counts - size + 1, words.counts > 0)
    hash_bytes = (
        _shingle_hashes(words, size, shingle_counts).view(np.uint8).reshape(-1, 8)
    )
    histogram_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(histogram_offsets + column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for column in hash_bytes.T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: a bit is set if it is set in more than half of the shingle hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle is counted.
    Text shorter than a shingle is treated as a single shingle. Null text or text with no words hashes to zero.
    """
    return map_texts(partial(_compute_fingerprints, size=shingle_words), "bigint")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's canonical document as ``first``."""
    hashed_docs = materialize(
        docs.select(
            document_key().alias("key"), fingerprint(shingle_words).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnumbered"), "key")
    unique_hashes = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("place"))
    )
    components = connected_components(build_hamming_edges(unique_hashes, max_distance))

    members = components.withColumnRenamed("node", "fingerprint")
    min_keys = (
        members.join(unique_hashes, "fingerprint")
        .groupBy("component")
        .agg(F.min("place").alias("leading"))
    )
    clustered = materialize(members.join(materialize(min_keys), "component"))
    canonical_key = F.coalesce("leading.key", "place.key").alias("first")
    assignments = materialize(
        unique_hashes.join(clustered, "fingerprint", "left").select(
            "fingerprint", canonical_key
        )
    )
    release(unique_hashes, components, clustered)
    return hashed_docs.join(assignments, "fingerprint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each input row.

    Groups are the connected components formed by linking fingerprints with a Hamming distance of at most
    ``max_distance``. The search is exact and texts are not truncated. Null and empty texts share fingerprint zero
    and are linked normally. Duplicate rows get identical results, and different texts that share an id are grouped
    independently. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    Empty input produces empty output, and other columns are ignored.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per ``near_duplicate_groups`` group, choosing one with the smallest id."""
    key_col = unused_column_name(docs, "key")
    rank_col = unused_column_name(docs, "copy_no")
    groups = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = materialize(
        groups.filter(F.col("key") == F.col("first"))
        .groupBy(F.col("key").alias(key_col))
        .count()
    )
    deduplicated = docs.withColumn(key_col, document_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    # The tie-breaking sort is only needed when multiple rows share both id and text.
    if not canonical_keys.filter(F.col("count") > 1).isEmpty():
        deduplicated = top_per_group(deduplicated, [key_col], [key_col], 1, rank_col)
    return deduplicated.drop(key_col, rank_col)
