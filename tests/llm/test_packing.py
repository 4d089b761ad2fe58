"""Tests for length bucket boundaries, batch packing and decoding batches back to text."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, read_input_rows, collect_sorted_tuples
from vacantia.llm import packing
from vacantia.llm.queries import length_bucket_packing
from vacantia.llm.tokens import Tokenizer


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(limit for limit in boundaries if limit >= length)
        for length, count in histogram.items()
    )


def assert_valid_batches(plan_rows: list[dict], batch_tokens: int) -> None:
    boundaries = {row["bucket_length"] for row in plan_rows}
    slots_by_batch = defaultdict(list)
    for row in plan_rows:
        assert row["bucket_length"] == min(
            limit for limit in boundaries if limit >= row["n_tokens"]
        )
        assert row["n_padding"] == row["bucket_length"] - row["n_tokens"]
        slots_by_batch[row["batch_id"], row["bucket_length"]].append(row["slot"])
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= batch_tokens
        )
        assert (
            len(slots) == batch_tokens // length
            or (batch_id + 1, length) not in slots_by_batch
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 1000), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    boundaries = packing.optimal_boundaries(histogram, num_buckets)
    candidates = combinations(histogram, min(num_buckets, len(histogram)) - 1)
    assert len(boundaries) <= num_buckets and boundaries == sorted(set(boundaries))
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, (*candidate, max(histogram))) for candidate in candidates
    )


def test_batches_round_trip_edge_case_long_and_duplicate_texts(spark, tokenizer):
    rows = [
        (1, generate_prose(1, 3000)),
        (1, "another text"),
        (None, "x" * 9000 + " " * 9000),
        (2, "<|endoftext|>"),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 10), *[(3, "the same row")] * 40]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "key", "n_tokens", "batch_id", "ids"
    )
    plan_df = packing.plan_batches(
        docs_df, tokenizer, max_length=64, buckets=3, batch_tokens=130
    )
    plan_rows = collect_dicts(plan_df)
    assert_valid_batches(plan_rows, 130)
    assert collect_sorted_tuples(
        packing.plan_batches(docs_df.repartition(3), tokenizer, 64, 3, 130)
    ) == collect_sorted_tuples(plan_df)

    batches = {
        batch["batch_id"]: batch
        for batch in collect_dicts(
            packing.build_padded_batches(docs_df, plan_df, tokenizer, 64)
        )
    }
    decoded = Counter()
    tokens_by_doc = defaultdict(list)
    for row in sorted(plan_rows, key=lambda row: row["first_token"]):
        batch, key = batches[row["batch_id"]], (row["doc_id"], row["text_hash"])
        doc_id, length, input_ids = (
            batch[name][row["slot"]] for name in ("doc_ids", "lengths", "input_ids")
        )
        assert (doc_id, len(input_ids)) == (row["doc_id"], row["bucket_length"])
        tokens_by_doc[key] += input_ids[:length]
        if tokens_by_doc[key][-1] == tokenizer.end_of_text:
            decoded[doc_id, tokenizer.encoding.decode(tokens_by_doc.pop(key)[:-1])] += 1
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)


def test_plan_batches_handles_empty_input_and_rejects_invalid_sizes(spark, tokenizer):
    assert collect_dicts(packing.plan_batches(documents(spark, []), tokenizer)) == []
    with pytest.raises(ValueError):
        packing.plan_batches(
            documents(spark, []), tokenizer, max_length=10, batch_tokens=9
        )


def test_query_packs_all_tokens_with_less_padding_than_equal_width_buckets(
    spark, medium_data, tokenizer
):
    plan_rows = collect_dicts(length_bucket_packing(spark, medium_data))
    token_counts = Counter()
    assert_valid_batches(plan_rows, packing.BATCH_TOKENS)
    for row in plan_rows:
        token_counts[row["doc_id"]] += row["n_tokens"]
    input_rows = read_input_rows(medium_data, "documents")
    assert token_counts == {
        row["doc_id"]: len(tokenizer.encoding.encode_ordinary(row["text"])) + 1
        for row in input_rows
    }
    equal_width_size = padded_size(
        Counter(row["n_tokens"] for row in plan_rows), range(256, 4097, 256)
    )
    assert sum(row["bucket_length"] for row in plan_rows) < equal_width_size
