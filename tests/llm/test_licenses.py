"""Tests for detecting license names and notices in documents."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    bare_words,
    documents,
    generate_prose,
    runs,
    add_conflicting_columns,
)
from tests.support import collect_dicts, read_input_rows
from vacantia.llm.license_templates import FAMILY_NAMES, TEMPLATES, Template
from vacantia.llm.licenses import scan_licenses
from vacantia.llm.queries import license_findings

PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def find_license_mentions(text: str | None) -> list[tuple[int, str]]:
    words = bare_words(text)
    return sorted(
        (start, PHRASES[ngram])
        for size in (2, 3)
        for start, ngram in enumerate(runs(words, size))
        if ngram in PHRASES
    )


def run_license_scan(spark, texts: list[str], *scan_args) -> list[dict]:
    return collect_dicts(
        scan_licenses(
            documents(spark, list(enumerate(texts))).coalesce(1), *scan_args
        ).orderBy("doc_id")
    )


def test_detects_every_template_embedded_in_text(spark):
    actual = run_license_scan(
        spark,
        [
            f"{generate_prose(1, 16)}\n# {template.text.upper()}\n{generate_prose(2, 16)}"
            for template in TEMPLATES
        ],
    )
    for template_no, (template, row) in enumerate(zip(TEMPLATES, actual, strict=True)):
        full_match = {
            "first_word": 16,
            "last_word": 15 + len(bare_words(template.text)),
            "score": template.certainty,
        }
        assert {
            "label": template.label,
            "template_no": template_no,
        } | full_match in row["matches"]
        assert set(row["labels"]) <= {template.label, *PHRASES.values()}


def test_tolerates_small_edits_but_rejects_missing_key_phrases_and_large_gaps(spark):
    # Synthetic license text for this test.
    text = "you may freely copy this work and share any changed version provided that credit is given"
    template = Template("sample", text, ("freely copy", "credit is given"))
    texts = [
        text.replace("this work", "this very fine piece"),
        text.replace("credit is given", "credit is not given"),
        text.replace("share", "share " + generate_prose(1, 12)),
        "freely copy " + "x " * 9 + "credit is given",
        *text.split(" and "),
    ]
    matched_row, *unmatched_rows = run_license_scan(spark, texts, [template])
    assert matched_row["labels"] == ["sample"] and 0.75 < matched_row["score"] < 1
    assert [(row["labels"], row["score"]) for row in unmatched_rows] == [([], 0.0)] * 5


def test_handles_edge_case_long_and_duplicate_rows_with_column_conflicts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "the MIT",
        "license",
        "submit license",
        "Apache-LICENSE_mit\nlicense",
        *["MIT License"] * 2,
    ]
    texts += [
        f"{generate_prose(1, 90_000)} Lesser General Public License",
        "general public license " * 20_000,
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]).coalesce(1),
        "matches",
        "score",
        "_fields",
    )
    actual = collect_dicts(scan_licenses(docs))
    assert [row["text"] for row in actual] == texts
    for row in actual:
        family_matches = [
            match
            for match in row["matches"]
            if TEMPLATES[match["template_no"]] in FAMILY_NAMES
        ]
        assert [
            (match["first_word"], match["label"]) for match in family_matches
        ] == find_license_mentions(row["text"])
        assert (row["n_words"], row["score"], row["_fields"]) == (
            len(bare_words(row["text"])),
            bool(family_matches) / 2,
            "mine",
        )
    assert run_license_scan(spark, []) == []


def test_raises_when_key_phrase_is_not_in_template(spark):
    with pytest.raises(ValueError, match="key phrases"):
        run_license_scan(
            spark, [], [Template("sample", "some words", ("other words",))]
        )


def test_query_finds_all_license_family_mentions(spark, medium_data):
    findings_by_doc_id = {
        row["doc_id"]: row
        for row in collect_dicts(license_findings(spark, medium_data))
    }
    for document in read_input_rows(medium_data, "documents"):
        row, mentions = findings_by_doc_id[document["doc_id"]], dict(
            find_license_mentions(document["text"])
        )
        expected_stats = (
            len(mentions),
            min(mentions, default=None),
            max(mentions, default=None),
        )
        assert (row["n_base"], row["first_word"], row["last_word"]) == expected_stats
        assert row["base_labels"] == ",".join(sorted(set(mentions.values())))
        assert set(mentions.values()) <= set(row["labels"].split(","))
        assert "CC BY-NC 4.0" not in document["text"] or "cc-by-nc-4.0" in row["labels"]
