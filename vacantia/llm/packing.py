"""Length-bucketed sequence batching, with bucket boundaries chosen to minimize padding.

Texts are tokenized once and only their lengths are passed downstream. Boundaries are computed from a histogram
with at most one row per possible length, regardless of corpus size.
"""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.expressions import nested_literal
from vacantia.llm.rows import document_key, with_struct_fields
from vacantia.llm.tokens import Tokenizer
from vacantia.operators.ordering import with_row_numbers
from vacantia.sources.scratch import materialize, release

MAX_LENGTH = 4096
BUCKETS = 16
BATCH_TOKENS = 65_536

_BUCKETS_TYPE = "array<struct<length: int, capacity: int, sequences_before: bigint, batches_before: bigint>>"


def optimal_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Return up to ``buckets`` padded lengths, in ascending order, that minimize the total token count.

    ``histogram`` maps each length to its sequence count. An optimal boundary is always an observed length, so
    dynamic programming applies: ``min_tokens[k, j]``, the minimum cost of the ``j`` shortest lengths in ``k`` buckets,
    is derived from the costs for ``k - 1`` by trying every start of the last bucket. Ties go to the lowest start.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=float
    )
    min_tokens = np.full((buckets + 1, len(lengths) + 1), np.inf)
    min_tokens[0, 0] = 0
    best_start = np.zeros(min_tokens.shape, int)
    for end, length in enumerate(lengths, 1):
        costs = min_tokens[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_start[1:, end] = costs.argmin(axis=1)
        min_tokens[1:, end] = costs[np.arange(buckets), best_start[1:, end]]

    boundaries, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_start[bucket, end]
    return boundaries[::-1]


def _build_bucket_table(
    histogram: dict[int, int], boundaries: list[int], batch_tokens: int
) -> list[dict]:
    """Return each bucket's padded length, sequences per batch, and cumulative sequence and batch offsets."""
    offsets = [
        sum(count for length, count in histogram.items() if length <= limit)
        for limit in [0, *boundaries]
    ]
    capacities = [batch_tokens // length for length in boundaries]
    batch_counts = (
        -((start - end) // capacity)
        for start, end, capacity in zip(offsets, offsets[1:], capacities)
    )
    rows = zip(boundaries, capacities, offsets, accumulate(batch_counts, initial=0))
    return [
        dict(zip(("length", "capacity", "sequences_before", "batches_before"), row))
        for row in rows
    ]


def _sequence_offsets(total_tokens: Column, max_length: int) -> Column:
    return F.sequence(F.lit(0), total_tokens - 1, F.lit(max_length))


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Split documents into sequences and assign each to a batch slot, returning one row per sequence.

    A document plus its end-of-text token forms one sequence, or several if it exceeds ``max_length``; nothing is
    truncated. Each sequence goes to the smallest bucket that fits it. A batch holds as many padded sequences from
    one bucket as fit in ``batch_tokens``, and only a bucket's last batch may be partial. Batches are filled in hash
    order, which mixes sources, breaks ties, and is independent of partitioning. Row numbers are assigned by hash
    range, so each bucket is spread across many tasks.

    Returns ``doc_id``, ``text_hash``, ``first_token`` (zero-based), ``n_tokens``, ``bucket_length``, ``n_padding``,
    and ``batch_id`` and ``slot``, both zero-based and contiguous.

    Null or empty text yields only the end-of-text token. Rows with null or duplicate ids are packed normally, each
    into its own slots. Empty input produces empty output, and other columns are ignored.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "packing needs a bucket, and a batch that holds a sequence of the greatest length"
        )
    token_counts = docs.select(
        document_key().alias("key"), tokenizer.count().alias("total")
    )
    chunks = token_counts.select(
        "key.*",
        "total",
        F.explode(_sequence_offsets(F.col("total"), max_length)).alias("first_token"),
    )
    length = F.least(F.col("total") - F.col("first_token"), F.lit(max_length))
    sequences = materialize(
        chunks.withColumns(
            {"n_tokens": length, "copy": F.monotonically_increasing_id()}
        )
    )

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bucket_table = nested_literal(
        _build_bucket_table(
            histogram, optimal_boundaries(histogram, buckets), batch_tokens
        ),
        _BUCKETS_TYPE,
    )
    bucket_idx = F.size(
        F.filter(bucket_table["length"], lambda limit: limit < F.col("n_tokens"))
    )
    key_cols = ("doc_id", "text_hash", "first_token")
    bucketed = sequences.withColumns(
        {"bucket_no": bucket_idx, "draw": F.xxhash64(*key_cols)}
    )
    numbered = with_row_numbers(
        bucketed, ["bucket_no", "draw", *key_cols, "copy"], "number"
    )
    release(sequences)

    bucket = bucket_table[F.col("bucket_no")]
    position = F.col("number") - 1 - bucket["sequences_before"]
    return numbered.select(
        *key_cols,
        "n_tokens",
        bucket["length"].alias("bucket_length"),
        (bucket["length"] - F.col("n_tokens")).alias("n_padding"),
        (
            bucket["batches_before"]
            + F.call_function("div", position, bucket["capacity"])
        ).alias("batch_id"),
        (position % bucket["capacity"]).cast("int").alias("slot"),
    )


def build_padded_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Build one row per training batch from a ``plan_batches`` result created with the same ``max_length``.

    Returns ``batch_id`` and the arrays ``doc_ids``, ``lengths`` and ``input_ids``, ordered by slot. ``input_ids``
    are padded with the end-of-text token. The token count per row never exceeds the plan's ``batch_tokens``.
    """
    unique_docs = docs.select(document_key().alias("key"), "text").dropDuplicates(
        ["key"]
    )
    encoded = with_struct_fields(unique_docs, F.struct(tokenizer.ids().alias("ids")))

    def slice_chunk(offset: Column) -> Column:
        return F.struct(
            offset.alias("first_token"),
            F.slice("ids", offset + 1, max_length).alias("ids"),
        )

    chunks = encoded.select(
        "key",
        F.inline(
            F.transform(_sequence_offsets(F.size("ids"), max_length), slice_chunk)
        ),
    )
    joined = plan.withColumn("key", F.struct("doc_id", "text_hash")).join(
        chunks, ["key", "first_token"]
    )
    padded_ids = F.concat(
        "ids", F.array_repeat(F.lit(tokenizer.end_of_text), F.col("n_padding"))
    ).alias("ids")
    slots = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded_ids))
    ).alias("slots")
    batches = (
        joined.groupBy("batch_id")
        .agg(slots)
        .select("batch_id", "slots.doc_id", "slots.n_tokens", "slots.ids")
    )
    return batches.toDF("batch_id", "doc_ids", "lengths", "input_ids")
