"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A passage that contains ``needed`` of a
window's ``n`` shingles must contain at least one of any ``n - needed + 1`` of them. Only that prefix, made up of the
shingles that are rarest in the corpus, is joined to the documents, so common phrases do not become hot join keys.
Length and position filters prune the candidate pairs, and the rest are verified by exact word comparison.

The corpus is scanned twice and never shuffled: a Bloom filter keeps only shingles that may be in the benchmark.
The benchmark stays distributed, so it can be any size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacantia.functions.expressions import let
from vacantia.llm.bloom import BloomFilter, build_bloom_filter
from vacantia.llm.rows import document_key, unused_column_name, with_struct_fields
from vacantia.llm.words import (
    LOWER_CASE_WITHOUT_PUNCTUATION,
    to_list_array,
    to_struct_array,
    flat_map_texts,
    map_texts,
    split_words,
)
from vacantia.sources.scratch import materialize, release

WINDOW_WORDS = 10
SHINGLE_WORDS = 3

_PROBES_PER_BATCH = 1 << 14
_PROBE_COLUMNS = {
    "shingle": "bigint",
    "position": "int",
    "context_start": "int",
    "context": "string",
}


def _tokenize_and_shingle(texts: pa.Array) -> pa.StructArray:
    """Return each item's words and shingle hashes. An item shorter than the shingle size forms a single shingle."""
    words = split_words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
    sizes = np.minimum(words.counts, SHINGLE_WORDS)[words.text_no]
    hashes = np.zeros(len(sizes), np.uint64)
    is_start = np.zeros(len(sizes), bool)
    for size in range(1, SHINGLE_WORDS + 1):
        starts, shingle_hashes = words.shingles(size)
        size_mask = sizes[starts] == size
        hashes[starts[size_mask]], is_start[starts[size_mask]] = (
            shingle_hashes[size_mask],
            True,
        )
    shingles = to_list_array(
        hashes[is_start].view(np.int64), words.text_no[is_start], len(texts)
    )
    return to_struct_array(
        {
            "words": to_list_array(words.values, words.text_no, len(texts)),
            "shingles": shingles,
        }
    )


def _shingle_size() -> Column:
    return F.least(F.size("words"), F.lit(SHINGLE_WORDS))


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows as ``item_id``, ``words`` and ``shingles``."""
    tokenized = map_texts(
        _tokenize_and_shingle, "words array<string>, shingles array<bigint>"
    )
    items = with_struct_fields(benchmark.select("item_id", "text"), tokenized).filter(
        F.size("words") > 0
    )
    size = F.least(F.size("words"), F.lit(window_words))

    def slice_window(start: Column) -> Column:
        shingles = F.slice("shingles", start, size - _shingle_size() + 1)
        return F.struct(
            F.slice("words", start, size).alias("words"), shingles.alias("shingles")
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), slice_window
    )
    return items.select("item_id", F.inline(windows)).distinct()


def _count_shingles(
    docs: pa.RecordBatch, sizes: list[int], wanted: BloomFilter
) -> Iterator[dict]:
    words = split_words(docs["text"], LOWER_CASE_WITHOUT_PUNCTUATION)
    for size in sizes:
        _, hashes = words.shingles(size)
        shingles, counts = np.unique(
            hashes[wanted.may_hold(hashes)].view(np.int64), return_counts=True
        )
        yield {"shingle": shingles, "occurrences": counts}


def _select_prefix_shingles(
    docs: DataFrame, windows: DataFrame, sizes: list[int], containment: float
) -> DataFrame:
    """Select each distinct window's rarest shingles, at least one of which must appear in any matching passage."""
    min_overlap = F.ceil(F.lit(containment).cast("decimal(10, 9)") * F.size("shingles"))
    distinct_windows = windows.select("words", "shingles").distinct()
    shingles = distinct_windows.select(
        "words",
        min_overlap.alias("needed"),
        (F.size("shingles") - min_overlap + 1).alias("prefix_length"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    bloom_filter = build_bloom_filter(
        windows.select(F.explode("shingles").alias("shingle")), F.col("shingle")
    )
    count_batch = partial(_count_shingles, sizes=sizes, wanted=bloom_filter)
    batch_counts = flat_map_texts(
        docs.select("text"), count_batch, "shingle bigint, occurrences bigint"
    )
    totals = batch_counts.groupBy("shingle").agg(
        F.sum("occurrences").alias("occurrences")
    )
    rarest_first = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("occurrences"), "shingle", "offset"
    )
    ranked = shingles.join(totals, "shingle", "left").withColumn(
        "rarity", F.row_number().over(rarest_first)
    )
    return ranked.filter(F.col("rarity") <= F.col("prefix_length")).select(
        "shingle", "offset", "words", "needed"
    )


def _probe(
    docs: pa.RecordBatch, sizes: list[int], window_words: int, wanted: BloomFilter
) -> Iterator[dict]:
    """Emit one row per document, plus one per candidate prefix shingle match with its surrounding words."""
    words = split_words(docs["text"], LOWER_CASE_WITHOUT_PUNCTUATION)
    yield {"key": docs["key"], "n_words": words.counts} | dict.fromkeys(
        _PROBE_COLUMNS, pa.nulls(len(docs))
    )
    for size in sizes:
        margin = window_words - size if size == SHINGLE_WORDS else 0
        starts, hashes = words.shingles(size)
        candidate_indices = np.flatnonzero(wanted.may_hold(hashes))
        for batch_start in range(0, len(candidate_indices), _PROBES_PER_BATCH):
            batch_indices = candidate_indices[
                batch_start : batch_start + _PROBES_PER_BATCH
            ]
            positions = starts[batch_indices]
            text_no = words.text_no[positions]
            doc_start = words.bounds[text_no]
            doc_end = words.bounds[text_no + 1]
            context_start = np.maximum(positions - margin, doc_start)
            yield {
                "key": docs["key"].take(text_no),
                "n_words": doc_end - doc_start,
                "shingle": hashes[batch_indices].view(np.int64),
                "position": positions - doc_start,
                "context_start": context_start - doc_start,
                "context": words.joined(
                    context_start, np.minimum(positions + size + margin, doc_end)
                ),
            }


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates and return the document ``key``, window ``words`` and passage ``start`` of each match."""
    start = F.col("position") - F.col("offset")
    size = F.size("words")
    shingle_size = _shingle_size()
    long_enough = F.col("n_words") >= size
    in_bounds = (start >= 0) & (start + size <= F.col("n_words"))

    def count_overlap(passage: Column) -> Column:
        offsets = F.sequence(F.lit(1), size - shingle_size + 1)
        return F.size(
            F.filter(
                offsets,
                lambda i: F.slice(passage, i, shingle_size)
                == F.slice("words", i, shingle_size),
            )
        )

    overlap = let(
        F.slice(F.split("context", " "), start - F.col("context_start") + 1, size),
        count_overlap,
    )
    verified = probes.join(prefixes, "shingle").filter(
        F.when(long_enough & in_bounds, overlap >= F.col("needed"))
    )
    return verified.select("key", "words", start.alias("start"))


def _merge_into_spans(hit: Column) -> Column:
    """Merge consecutive word positions in a sorted array into inclusive spans."""
    starts = F.filter(
        hit, lambda position, i: ~F.get(hit, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        hit, lambda position, i: ~F.get(hit, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(
            first.alias("first_word"), last.alias("last_word")
        ),
    )


def _matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, containment: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row word counts (``key``, ``n_words``), the verified matches and the benchmark windows."""
    if window_words < SHINGLE_WORDS or not 0 < containment <= 1:
        raise ValueError(
            f"a window has {SHINGLE_WORDS} words or more, and containment is above 0 and at most 1"
        )
    windows = materialize(_item_windows(benchmark, window_words))
    sizes = sorted(windows.agg(F.collect_set(_shingle_size())).first()[0])
    prefixes = materialize(_select_prefix_shingles(docs, windows, sizes, containment))

    probe = partial(
        _probe,
        sizes=sizes,
        window_words=window_words,
        wanted=build_bloom_filter(prefixes, F.col("shingle")),
    )
    columns = ", ".join(f"{name} {dtype}" for name, dtype in _PROBE_COLUMNS.items())
    schema = f"key struct<doc_id: bigint, text_hash: bigint>, n_words bigint, {columns}"
    probes = materialize(
        flat_map_texts(docs.select(document_key().alias("key"), "text"), probe, schema)
    )
    matches = materialize(_verify_matches(probes, prefixes))
    release(prefixes)
    return probes.filter(F.isnull("shingle")).select("key", "n_words"), matches, windows


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Return one row per row of ``docs``, with the passages that overlap benchmark items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a passage of the
    same length that has at least the fraction ``containment`` of its three-word shingles at the same offsets.
    A containment of 1 requires an exact match.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), ``spans`` (runs of matched words, as
    zero-based ``first_word`` and ``last_word``), the sorted ``item_ids`` and ``contaminated``.

    Texts are never truncated. Null or empty text has no words and matches nothing. Duplicate rows get identical
    results, duplicate items count once, and an item with a null ID matches words but is omitted from ``item_ids``.
    An empty benchmark flags no documents, empty ``docs`` returns no rows, and other columns are ignored.
    """
    word_counts, matches, windows = _matches(docs, benchmark, window_words, containment)
    matched_items = (
        matches.select("key", "words")
        .distinct()
        .join(windows, "words")
        .select("key", "item_id")
    )
    positions = F.explode(
        F.sequence("start", F.col("start") + F.size("words") - 1)
    ).alias("word_no")
    match_details = matches.select("key", positions).unionByName(
        matched_items, allowMissingColumns=True
    )
    hits = match_details.groupBy("key").agg(
        F.sort_array(F.collect_set("word_no")).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    hits = hits.select(
        "key",
        F.size("hit").alias("n_hit"),
        let(F.col("hit"), _merge_into_spans).alias("spans"),
        "item_ids",
    )
    return word_counts.join(hits, "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated and return the rest unchanged."""
    join_key = unused_column_name(docs, "key")
    _, matches, _ = _matches(docs, benchmark, window_words, containment)
    contaminated = materialize(matches.select(F.col("key").alias(join_key)).distinct())
    return (
        docs.withColumn(join_key, document_key())
        .join(contaminated, join_key, "left_anti")
        .drop(join_key)
    )
