"""Tests for keep-first deduplication, row numbering and ranking across many partitions."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import table, collect_sorted_tuples
from vacantia.errors import SchemaError
from vacantia.operators import ordering


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_row_numbers_are_consecutive_for_arbitrary_ids(spark):
    ids = [
        -(2**63),
        2**63 - 1,
        *random.Random(0).sample(range(-(2**40), 2**40), 500),
        *range(100),
    ]
    df = table(spark, "id bigint", [{"id": row_id} for row_id in ids]).repartition(5)
    expected = [
        (row_id, row_number) for row_number, row_id in enumerate(sorted(ids), 1)
    ]
    assert (
        collect_sorted_tuples(ordering.with_row_numbers(df, ["id"], "place"))
        == expected
    )
    assert (
        collect_sorted_tuples(ordering.with_row_numbers(df.limit(0), ["id"], "place"))
        == []
    )


def test_centred_ranks_match_pandas_ranks_of_expanded_observations(spark):
    rng = random.Random(0)
    frequency_rows = [
        {"value": float(rng.randrange(-40, 40)), "size": rng.choice((1, 2, 500))}
        for _ in range(200)
    ]
    observations = pd.Series(
        [row["value"] for row in frequency_rows for _ in range(row["size"])]
    )
    ranks = dict(zip(observations, observations.rank() - observations.rank().mean()))
    tie_counts = observations.value_counts()

    ranked_df = ordering.centred_ranks(
        table(spark, "value double, size bigint", frequency_rows), "value", "size"
    )
    assert collect_sorted_tuples(ranked_df, "value", "rank", "tied") == sorted(
        (row["value"], ranks[row["value"]], tie_counts[row["value"]])
        for row in frequency_rows
    )


def test_nested_unions_preserve_input_order(spark):
    first_df = table(
        spark,
        "row_no bigint, name string",
        [{"row_no": 9, "name": "b"}, {"row_no": 2, "name": "a"}],
    )
    paged_df = table(
        spark,
        "page_id bigint, item_no int, name string",
        [{"page_id": 1, "item_no": 10, "name": "d"}],
    )
    paged_df = paged_df.union(
        table(
            spark,
            "page_id bigint, item_no int, name string",
            [{"item_no": 9, "name": "c"}],
        )
    )
    last_df = table(spark, "row_no bigint, name string", [{"row_no": -5, "name": "e"}])
    union_df = ordering.union_in_order(
        [ordering.union_in_order([first_df, paged_df]), last_df]
    )
    assert (
        "".join(name for _, name in collect_sorted_tuples(union_df, "_arrival", "name"))
        == "abcde"
    )


def test_keep_first_treats_null_as_regular_key(spark):
    df = table(
        spark,
        "row_no bigint, key string",
        [{"key": None}, {"key": ""}, {"key": None}, {"key": ""}],
    )
    assert collect_sorted_tuples(ordering.keep_first(df, ["key"])) == [
        (1, None),
        (2, ""),
    ]
    assert collect_sorted_tuples(
        ordering.keep_first(df, ["key"], [F.desc("row_no")])
    ) == [(3, None), (4, "")]


def test_keep_first_raises_without_ordering_column(spark):
    with pytest.raises(SchemaError, match="row_no"):
        ordering.keep_first(table(spark, "key string", []), ["key"])


def test_take_ordered_merges_many_partitions_in_groups(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_MERGE_GROUPS", 3)
    df = spark.range(0, 2000, 1, 20).select(F.xxhash64("id").alias("lot"))
    assert (
        collect_sorted_tuples(ordering.take_ordered(df, ["lot"], 150))
        == collect_sorted_tuples(df)[:150]
    )
