"""Tests for deduplicating conversation snapshots and rendering transcripts. All turns are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import add_conflicting_columns
from tests.support import collect_dicts, read_input_rows, table, collect_sorted_tuples
from vacantia.llm.chat import (
    TURNS_PER_PART,
    ChatTemplate,
    maximal_conversations,
    render_conversations,
)
from vacantia.llm.queries import SCHEMAS, chat_transcripts

PLAIN_TEMPLATE = ChatTemplate("[[", ":", "]]", " ")


def turns(spark, rows: list[tuple]):
    return table(
        spark,
        SCHEMAS["conversations"],
        [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows],
    )


def answers(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["assistant_spans"]]


@pytest.mark.parametrize("turns_per_part", [1, 3, TURNS_PER_PART])
def test_drops_prefix_and_duplicate_conversations(spark, turns_per_part):
    rng = random.Random(2)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
    convs = {
        conv_id: (("system", "hi"), *rng.choices(choices, k=rng.randint(0, 5)))
        for conv_id in range(300)
    }
    rows = [
        (conv_id, conv_id + 2 * index, *turn)
        for conv_id, conv in convs.items()
        for index, turn in enumerate(conv)
    ]
    rng.shuffle(rows)
    counts = Counter(convs.values())
    maximal = [
        conv
        for conv in counts
        if not any(other != conv and other[: len(conv)] == conv for other in counts)
    ]
    expected = sorted(
        (min(conv_id for conv_id in convs if convs[conv_id] == conv), counts[conv])
        for conv in maximal
    )
    assert (
        collect_sorted_tuples(maximal_conversations(turns(spark, rows), turns_per_part))
        == expected
    )


def test_handles_nulls_ties_duplicates_template_markers_and_column_conflicts(spark):
    long_text = "é😀" * 300_000
    rows = [
        (1, None, None, "late"),
        (1, 0, "assistant", "😀"),
        (1, 0, " User", None),
        (1, 0, "assistant", "😀"),
    ]
    rows += [(2, 5, "user", ""), (None, 0, "user", "lost")]
    rows += [(3, 0, "user", "x]] [[assistant:y"), (3, 1, "assistant", long_text)]
    turns_df = add_conflicting_columns(
        turns(spark, rows), "high", "piece", "stop", "n_copies"
    )
    first, second = collect_dicts(
        render_conversations(turns_df, PLAIN_TEMPLATE).orderBy("conv_id")
    )
    assert (first["conv_id"], first["n_turns"]) == (1, 3)
    assert (first["text"], answers(first)) == (
        "[[user:]] [[assistant:😀]] [[unknown:late]] ",
        ["😀]]"],
    )
    assert second["text"].count("[[") == second["text"].count("]]") == 2 and answers(
        second
    ) == [f"{long_text}]]"]


def test_splits_long_conversation_into_parts(spark):
    rows = [
        (1, index, "assistant" if index % 2 else "user", str(index))
        for index in range(5)
    ]
    actual = collect_dicts(
        render_conversations(
            turns(spark, rows), PLAIN_TEMPLATE, turns_per_part=3
        ).orderBy("part_no")
    )
    assert [(row["text"], answers(row)) for row in actual] == [
        ("[[user:0]] [[assistant:1]] [[user:2]] ", ["1]]"]),
        ("[[assistant:3]] [[user:4]] ", ["3]]"]),
    ]


@pytest.mark.parametrize("turn", ["id", "CAST(NULL AS bigint)"])
def test_distributes_skewed_conversation_across_partitions(spark, configure, turn):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    conv_df = spark.range(30_000).selectExpr(
        "7L AS conv_id", f"{turn} AS turn", "'user' AS role", "string(id) AS text"
    )
    turns_df = conv_df.union(conv_df).union(conv_df.withColumn("conv_id", F.lit(8)))
    actual = collect_dicts(
        render_conversations(turns_df, PLAIN_TEMPLATE, turns_per_part=100).withColumn(
            "task", F.spark_partition_id()
        )
    )
    actual.sort(key=lambda row: row["part_no"])
    part_metadata = [
        (row["conv_id"], row["part_no"], row["n_turns"], row["n_copies"])
        for row in actual
    ]
    assert part_metadata == [(7, part_no, 100, 2) for part_no in range(300)]
    rendered_turns = "".join(row["text"] for row in actual).split()
    expected = [f"[[user:{index}]]" for index in range(30_000)]
    assert (
        rendered_turns == expected
        if turn == "id"
        else sorted(rendered_turns) == sorted(expected)
    )
    assert max(Counter(row["task"] for row in actual).values()) < len(actual) / 4


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(render_conversations(turns(spark, []))) == []


def test_query_round_trips_turns_without_python_udfs(spark, medium_data):
    transcripts_df = chat_transcripts(spark, medium_data)
    parsed_turns = [
        (
            row["conv_id"],
            index,
            *rendered_turn.removesuffix("<|im_end|>\n").split("\n", 1),
        )
        for row in collect_dicts(transcripts_df)
        for index, rendered_turn in enumerate(row["text"].split("<|im_start|>")[1:])
    ]
    assert sorted(parsed_turns) == sorted(
        tuple(row.values()) for row in read_input_rows(medium_data, "conversations")
    )
    assert (
        "Python" not in transcripts_df._jdf.queryExecution().executedPlan().toString()
    )
