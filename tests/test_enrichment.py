"""Tests for skill extraction and role assignment on manually verified ads."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_dicts, evaluate, table, collect_sorted_tuples
from vacantia.errors import SchemaError, TooLargeError
from vacantia.operators import lookup, occupations, phrases, skills
from vacantia.operators.enrichment import as_tagged_postings
from vacantia.queries import enrichment
from vacantia.sources import schemas

SKILLS = [
    {
        "canonical_skill": "SQL",
        "category": "Data",
        "aliases": "structured query language",
    },
    {"canonical_skill": "C", "category": "Code", "aliases": None},
    {"canonical_skill": "C++", "category": "Code", "aliases": "cpp"},
]
ROLES = [
    {
        "occupation_family": "Study",
        "role_label": "Analyst",
        "role_keywords": "dashboard|report",
        "core_skills": "SQL",
    },
    {
        "occupation_family": "Build",
        "role_label": "Engineer",
        "role_keywords": "compiler|report",
        "core_skills": "Linker",
    },
]


def ads(spark, *texts):
    return table(
        spark,
        "row_no bigint, full_text string",
        [{"full_text": text} for text in texts],
    )


def test_skill_extraction_matches_whole_names_and_aliases(spark):
    ads_df = ads(
        spark, "Structured Query Language and c++", "mysql, C+++", "c/sql", None
    )
    tagged_df = skills.extract_skills(
        ads_df, table(spark, schemas.SKILL_TAXONOMY, SKILLS)
    )
    assert collect_sorted_tuples(
        tagged_df, "row_no", "extracted_skills", "skill_count"
    ) == [
        (1, "C++|SQL", 2),
        (2, "", 0),
        (3, "C|SQL", 2),
        (4, "", 0),
    ]


def test_match_evidence_reports_code_point_offsets_at_end_of_long_text(spark):
    text = "🚀İ cpp " + "filler " * 20_000 + "C++"
    evidence_df = skills.match_evidence(
        ads(spark, text), table(spark, schemas.SKILL_TAXONOMY, SKILLS), "full_text"
    )
    assert collect_sorted_tuples(evidence_df) == [
        (1, "C++", "Code", "C++", len(text) - 3, len(text))
    ]


def test_phrase_start_skips_partial_word_matches(spark):
    start = phrases.phrase_start(F.col("text"), F.lit("a a"), "a-z")
    assert evaluate(
        spark, start, ["a a", "🚀a a.", "ba a a", "ba ab", "a  a", None]
    ) == [0, 1, 3, None, None, None]


def test_phrase_index_uses_rarest_word_as_key(spark):
    terms = [
        "Risk Management",
        "Cash Management",
        "management",
        "management",
        ".net",
        "->",
    ]
    index_df = phrases.index_by_rarest_word(
        table(spark, "phrase string", [{"phrase": p} for p in terms]), "[^a-z]+"
    )
    assert [key for (key,) in collect_sorted_tuples(index_df, "key")] == [
        "",
        "cash",
        "management",
        "management",
        "net",
        "risk",
    ]


def test_lookup_keys_support_special_characters(spark):
    keys = ["it's", "back\\slash", "${spark.app.name}", "%_\n", ""]
    lookup_df = table(spark, "value bigint, key string", [{"key": key} for key in keys])
    result_df = lookup.lookup_distinct(
        spark.range(1), ["id"], F.lit([*keys, "unknown", *keys]), lookup_df, "found"
    )
    assert collect_sorted_tuples(result_df, "found") == [([1, 2, 3, 4, 5],)]


def test_missing_role_falls_back_to_ground_truth_label(spark):
    df = spark.createDataFrame(
        [(None, "Analyst"), ("Engineer", "Cook")],
        "role_label string, true_role_label string",
    )
    assert collect_sorted_tuples(as_tagged_postings(df), "role_label") == [
        ("Analyst",),
        ("Engineer",),
    ]
    assert collect_sorted_tuples(
        as_tagged_postings(df.drop("role_label")), "role_label"
    ) == [("Analyst",), ("Cook",)]


def test_empty_taxonomy_matches_no_skills(spark):
    tagged_df = skills.extract_skills(
        ads(spark, "sql"), table(spark, schemas.SKILL_TAXONOMY, [])
    )
    assert collect_sorted_tuples(tagged_df, "extracted_skills", "skill_count") == [
        ("", 0)
    ]


def test_category_counts_match_in_wide_and_long_formats(spark, data):
    long_df = (
        enrichment.skill_category_counts(spark, data)
        .groupBy("row_no", "feature_name")
        .sum("skills")
    )
    wide_rows = {
        row.pop("row_no"): row
        for row in collect_dicts(enrichment.skill_category_features(spark, data))
    }
    assert all(
        wide_rows[row_no][name] == count
        for row_no, name, count in collect_sorted_tuples(long_df)
    )
    assert all(
        row.pop("skill_count") == sum(row.values()) for row in wide_rows.values()
    )


def test_keyword_rules_take_precedence_over_tfidf_similarity(spark):
    ads_df = ads(
        spark, "a Compiler report", "a report", "reports on the linker", "nothing known"
    )
    assigned_df = occupations.assign_roles(
        ads_df, table(spark, schemas.OCCUPATION_TAXONOMY, ROLES), ["the"]
    )
    # The Engineer profile has nine terms. Eight are unique to it, with IDF 1 + ln(3/2); "report" has IDF 1.
    assert collect_sorted_tuples(
        assigned_df, "row_no", "role_label", "occupation_confidence", "mapping_method"
    ) == [
        (1, "Engineer", 0.75, "keyword_rules"),
        (2, "Analyst", 0.65, "keyword_rules"),
        (3, "Engineer", 0.3429, "tfidf_similarity"),
        (4, "Analyst", 0.0, "tfidf_similarity"),
    ]


def test_rejects_taxonomies_with_missing_columns(spark):
    with pytest.raises(SchemaError, match="aliases"):
        skills.extract_skills(
            ads(spark), table(spark, schemas.SKILL_TAXONOMY, SKILLS).drop("aliases")
        )
    with pytest.raises(SchemaError, match="core_skills"):
        occupations.assign_by_keywords(
            ads(spark),
            table(spark, schemas.OCCUPATION_TAXONOMY, ROLES).drop("core_skills"),
        )


def test_collects_only_tables_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 100)
    assert lookup.collect_if_small(spark.range(2)) == [{"id": 0}, {"id": 1}]
    assert lookup.collect_if_small(spark.range(20)) is None
    assert lookup.collect_if_small(spark.range(1).select(F.lit("x" * 100))) is None


@pytest.mark.parametrize("inline_bytes", [1000, 1])
def test_substring_filter_matches_below_and_above_inline_limit(
    spark, monkeypatch, inline_bytes
):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", inline_bytes)
    terms_df = table(
        spark, "term string", [{"term": "RAG"}, {"term": "c++ dev"}, {"term": "a\nb"}]
    )
    matched_df = phrases.filter_by_substring(
        ads(spark, "Storage", "C++ Developer", "c++", "", "xa\nb"),
        F.col("full_text"),
        terms_df,
    )
    assert collect_sorted_tuples(matched_df, "row_no") == [(1,), (2,), (5,)]


def test_rejects_oversized_stop_word_list(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 100)
    stop_words_df = spark.range(20).select(
        F.lit("stop_words").alias("list_name"), F.hex("id").alias("term")
    )
    with pytest.raises(TooLargeError):
        phrases.stop_words_of(stop_words_df)


def test_category_counts_support_over_1000_categories(spark):
    taxonomy_rows = [
        {"canonical_skill": f"s{i}", "category": f"c{i}"} for i in range(1001)
    ]
    taxonomy_df = table(spark, schemas.SKILL_TAXONOMY, taxonomy_rows)
    tagged_df = skills.extract_skills(ads(spark, "s7 and s1000"), taxonomy_df)
    counts = dict(
        collect_sorted_tuples(
            skills.category_counts(tagged_df, skills.category_features(taxonomy_df)),
            "category",
            "skills",
        )
    )
    assert counts == {f"c{i}": int(i in (7, 1000)) for i in range(1001)}


def test_taxonomy_audit_compares_extracted_skills_with_tags(spark):
    samples = [
        ("sql and cpp", "SQL|sql| Cobol "),
        ("sql", "CPP|cobol|nan"),
        (None, None),
    ]
    rows = [{"full_text": text, "skill_tags": tags} for text, tags in samples]
    postings_df = table(
        spark, "row_no bigint, full_text string, skill_tags string", rows
    )
    assert collect_sorted_tuples(
        skills.audit_taxonomy(postings_df, table(spark, schemas.SKILL_TAXONOMY, SKILLS))
    ) == [
        ("C", True, 0, 0, 0, None, None),
        ("C++", True, 1, 1, 0, 0.0, 0.0),
        ("SQL", True, 2, 1, 1, 0.5, 1.0),
        ("cobol", False, 0, 2, 0, None, 0.0),
    ]
