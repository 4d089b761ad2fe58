"""Tests for cross-document line deduplication, both single-table and incremental."""

import random
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    ascii_lower,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, table, collect_sorted_tuples
from vacantia.llm import queries, queries_sql
from vacantia.llm.line_dedup import LineHashIndex, dedup_lines
from vacantia.sources.filesystem import Location
from vacantia.sources.scratch import scratch_path


def expected_deduplicated_rows(rows: list[tuple]) -> Counter:
    first_doc_by_key, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(" \t\n\x0b\x0c\r")) for line in lines]
        kept_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        results[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return results


def test_matches_reference_on_edge_cases_hot_keys_and_long_documents(spark):
    rng = random.Random(3)
    line_pool = [
        "A shared line",
        " a SHARED line\t\r",
        "ÉCOLE ouverte",
        "École ouverte",
        "école ouverte",
        "nine char",
        "",
    ]
    line_pool += [
        "😀" * 9,
        "😀" * 10,
        "\xa0a shared line",
        *(f"line number {i}" for i in range(40)),
    ]
    doc_ids = [*range(-5, 60), 7, 7, None, None, 2**62 + 1, 2**62]
    rows = [
        (doc_id, "\n".join(["On every page", *rng.choices(line_pool, k=4)]))
        for doc_id in doc_ids
    ]
    long_text = "\n".join(f"long line {i % 20_000}" for i in range(30_000))
    rows += [
        rows[20],
        (100, long_text),
        (101, long_text),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    result_df = dedup_lines(
        add_conflicting_columns(
            documents(spark, rows), "n_lines", "_key", "_dropped", "high", "col"
        )
    )
    actual = row_multiset(
        result_df, "doc_id", "text", "n_lines", "n_dropped", "_key", "_dropped"
    )
    assert actual == Counter(
        {
            (*row, "mine", "mine"): count
            for row, count in expected_deduplicated_rows(rows).items()
        }
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(dedup_lines(documents(spark, []))) == []


def test_index_compacts_runs_persists_and_replays_idempotently(spark, tmp_path):
    def process_batch(doc_id: int, text: str) -> tuple[str, list[int]]:
        index = LineHashIndex(
            spark, str(tmp_path / "seen lines"), buckets=2, runs_per_level=2
        )
        [(deduped_text,)] = collect_sorted_tuples(
            index.dedup_batch(documents(spark, [(doc_id, text)])), "text"
        )
        return deduped_text, [len(level) for level in index.levels]

    assert process_batch(9, "the first line") == ("the first line", [1])
    assert process_batch(1, "the first line\nthe second line") == (
        "the second line",
        [0, 1],
    )
    assert process_batch(1, "the first line\nthe second line") == (
        "the second line",
        [1, 1],
    )
    assert process_batch(5, "the second line\nthe third line\nThe First Line") == (
        "the third line",
        [0, 0, 1],
    )

    batch_df = table(
        spark, "doc_id bigint, high bigint, low bigint", [{"high": 1, "low": 2}]
    )
    index = LineHashIndex(spark, str(tmp_path / "seen lines"))
    plan = index.unseen(batch_df)._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "isnull(earlier" in plan
        and "Bucketed: true" in plan
    )


def test_query_matches_sql_and_uses_no_python_udfs(spark, medium_data):
    result_df = queries.line_dedup(spark, medium_data)
    assert_same_rows(result_df, run_corpus_sql(medium_data, queries_sql.LINE_DEDUP))
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_single_batch_deletes_scratch_runs_before_result_is_read(spark):
    scratch_dir = Location(spark, scratch_path(spark, "unused").rpartition("/")[0])
    result_df = dedup_lines(
        documents(spark, [(1, "A line of both"), (2, "A line of both\nOwn")]), batches=1
    )
    assert scratch_dir.holds("step-*") and not scratch_dir.holds("line-runs-*")
    assert row_multiset(result_df, "doc_id", "text") == {
        (1, "A line of both"): 1,
        (2, "Own"): 1,
    }
