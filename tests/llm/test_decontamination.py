"""Tests for detecting and removing benchmark contamination in documents."""

import math
import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bare_words,
    documents,
    generate_prose,
    run_corpus_sql,
    runs,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_dicts, table, collect_sorted_tuples
from vacantia.llm import queries, queries_sql
from vacantia.llm.decontamination import benchmark_overlap, drop_contaminated


def benchmark(spark, items: list[tuple]):
    return table(
        spark,
        "item_id bigint, text string",
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


def expected_overlap(
    text: str | None, items: list[tuple], containment: float
) -> tuple[int, list[int], list[int]]:
    words = bare_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        window_size = min(len(bare_words(item_text)), 10)
        for window in (
            set(runs(bare_words(item_text), window_size)) if window_size else ()
        ):
            item_shingles = runs(window, min(window_size, 3))
            doc_shingles = runs(words, min(window_size, 3))
            for start in range(len(words) - window_size + 1):
                n_shared = sum(
                    left == right
                    for left, right in zip(
                        item_shingles, doc_shingles[start : start + window_size]
                    )
                )
                if n_shared >= math.ceil(containment * len(item_shingles)):
                    hit_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_item_ids - {None})


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_overlap_matches_brute_force_on_small_vocabulary(spark, containment):
    rng = random.Random(11)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice([" ", "-", ".\n"])
            for _ in range(n_words)
        )

    near_match_template = "abcdefgh{}stuvwxyz"
    items = [
        (item_id, generate_text(n_words))
        for item_id, n_words in enumerate([7, 9, 10, 11, 14, 25])
    ]
    items += [
        items[2],
        (30, items[3][1]),
        (None, "two words"),
        (31, "ONE"),
        (32, None),
        (33, "?!"),
        (34, "x y z"),
    ]
    items += [(35, near_match_template.format(1))]
    rows = [(doc_id, generate_text(rng.randint(5, 60))) for doc_id in range(60)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    rows += [
        rows[0],
        (1, "x y z"),
        (None, "w x y z"),
        (70, "x y"),
        (71, "z"),
        (72, near_match_template.format(2)),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "key", "words", "shingle", "n_hit", "item_id"
    )

    actual = []
    for row in collect_dicts(
        benchmark_overlap(
            docs,
            add_conflicting_columns(benchmark(spark, items), "words"),
            containment=containment,
        )
    ):
        hit_positions = [
            position
            for span in row["spans"]
            for position in range(span["first_word"], span["last_word"] + 1)
        ]
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
        actual.append((row["doc_id"], row["n_words"], hit_positions, row["item_ids"]))
    expected = [
        (doc_id, *expected_overlap(text, items, containment)) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_drops_long_document_with_trailing_match_and_keeps_nine_word_overlap(spark):
    item_words = bare_words(generate_prose(1, 30))
    rows = [
        (1, f"{generate_prose(2, 100_000)} {' '.join(item_words[5:15])}"),
        (1, " ".join(item_words[5:14])),
        (None, " ".join(item_words)),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (3, None), (3, None)]), "_key"
    )
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, " ".join(item_words))]))
    assert collect_sorted_tuples(clean_df) == [
        (*row, "mine", "mine") for row in (rows[1], (3, None), (3, None))
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    overlap_df = benchmark_overlap(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_tuples(overlap_df) == [(1, 2, 0, [], [], False)]
    assert (
        collect_dicts(
            benchmark_overlap(documents(spark, []), benchmark(spark, [(1, "a b")]))
        )
        == []
    )


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_corpus_sql(medium_data, queries_sql.BENCHMARK_CONTAMINATION)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, medium_data), expected)
