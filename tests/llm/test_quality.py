"""Tests for line-level quality rules and document-level filtering."""

from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    runs,
    spaced_words,
    add_conflicting_columns,
)
from tests.support import collect_dicts, read_input_rows
from vacantia.llm.quality import clean_lines
from vacantia.llm.queries import quality_verdicts

FAILING_LINES = {
    "a heading without any end": "punctuation",
    "win$$$ big### now&&& friend.": "punctuation",
    "wow!! this!! deal!!": "punctuation",
    "THIS WHOLE SENTENCE IS WRITTEN IN CAPITALS.": "punctuation",
    "Home » Products » Garden chairs.": "navigation",
    "Read more...": "navigation",
    "This site uses cookies to improve your visit.": "boilerplate",
    "© 2020 Some Company. All rights reserved.": "boilerplate",
}
PASSING_LINES = [
    "Yes.",
    "",
    "Stop!",
    "The EU and NATO met.",
    "It costs $5 or 5%.",
    "“Fine.” she said",
    "これは文です。",
]


def base_counts(text: str | None) -> dict:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = runs(words, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_each_rule_removes_only_matching_lines(spark):
    valid_lines = [generate_prose(1, 80), *PASSING_LINES]
    texts = [
        "\n".join([*valid_lines[:2], line, *valid_lines[2:]]) for line in FAILING_LINES
    ]
    actual = collect_dicts(
        clean_lines(documents(spark, list(enumerate(texts)))).orderBy("doc_id")
    )
    for row, (line, rule) in zip(actual, FAILING_LINES.items(), strict=True):
        assert (row["clean_text"], row["kept"], row[f"n_{rule}_lines"]) == (
            "\n".join(valid_lines),
            True,
            1,
        ), line
        assert (row["n_removed_lines"], row["removed_chars"]) == (
            1,
            len(line.replace(" ", "")),
        )


def test_rejects_document_only_when_removed_text_exceeds_threshold(spark):
    valid_text = " ".join(f"words{digit}." for digit in range(10))
    rows = [
        (1, f"{valid_text}\n{'x' * 30}"),
        (2, f"{valid_text}\n{'x' * 31}"),
        (3, valid_text.replace(".", "")),
    ]
    actual = collect_dicts(clean_lines(documents(spark, rows)).orderBy("doc_id"))
    assert [(row["base_failed"], row["kept"], row["clean_text"]) for row in actual] == [
        (False, True, valid_text),
        (False, False, valid_text),
        (False, False, ""),
    ]


def test_handles_edge_case_long_and_duplicate_rows_with_conflicting_columns(spark):
    same_affix_text = " ".join(
        f"{'a' * 8}{middle}{'z' * 8}" for middle in "12345" + "67890"
    )
    long_text = "\n".join(generate_prose(seed % 900, 100) for seed in range(1000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a a",
        "a b c d e\n \na b c d e\n \n",
        same_affix_text,
        long_text,
        *[generate_prose(1, 20)] * 2,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "KEPT", "n_words", "_fields"
    )
    actual = collect_dicts(clean_lines(docs_df))
    assert Counter(row["text"] for row in actual) == Counter(texts)
    for row in actual:
        assert base_counts(row["text"]).items() <= row.items()
        assert row["kept"] == (row["text"] in (long_text, generate_prose(1, 20)))
        assert row["_fields"] == row["odd.name"] == "mine"
        assert row["text"] or row["clean_text"] == row["text"]
    assert collect_dicts(clean_lines(documents(spark, []))) == []


def test_query_matches_reference_counts_and_quality_labels(spark, medium_data):
    actual_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(quality_verdicts(spark, medium_data))
    }
    for document in read_input_rows(medium_data, "documents"):
        assert (
            base_counts(document["text"]).items()
            <= actual_by_id[document["doc_id"]].items()
        )
    labeled_rows = [
        (label["quality"], actual_by_id[label["doc_id"]])
        for label in read_input_rows(medium_data, "labels")
    ]
    high_quality_kept = [
        row["kept"]
        for quality, row in labeled_rows
        if quality and not row["base_failed"]
    ]
    low_quality_kept = [row["kept"] for quality, row in labeled_rows if not quality]
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark):
    plan = (
        clean_lines(documents(spark, [(1, "a")]))
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
