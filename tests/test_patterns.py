"""Tests for matching known phrases and terms without a lookup for every token."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, table, collect_sorted_tuples
from vacantia.functions.labels import level_in_ad_text
from vacantia.functions.terms import terms_in_vocabulary
from vacantia.functions.text import WORD
from vacantia.operators import phrases, static_feeds
from vacantia.sources import schemas


def found(
    spark, texts: list[str | None], search_phrases: list[str | None]
) -> list[list[int]]:
    """Return the 1-based indices of the phrases matched in each text."""
    texts_df = table(
        spark, "row_no bigint, text string", [{"text": text} for text in texts]
    )
    phrases_df = table(
        spark,
        "number bigint, phrase string",
        [{"phrase": phrase} for phrase in search_phrases],
    )
    matched_df = phrases.find_phrases(texts_df, F.col("text"), phrases_df, WORD, "hits")
    return [
        indices
        for _, indices in collect_sorted_tuples(
            matched_df.select("row_no", F.sort_array("hits.number"))
        )
    ]


def test_short_phrase_list_matches_without_word_index(spark, monkeypatch):
    monkeypatch.setattr(phrases, "index_by_rarest_word", None)
    search_phrases = [
        "Data",
        "data lake",
        "lake house",
        "dat",
        "data",
        ".net",
        "->",
        None,
    ]
    texts = ["DATA LAKE house", "data lakes", "asp.net", "a -> .net", None]
    assert found(spark, texts, search_phrases) == [[1, 2, 3, 5], [1, 5], [], [6, 7], []]


def test_matches_long_phrase_and_its_prefixes(spark):
    search_phrases = [" ".join(["a"] * word_count) for word_count in range(1, 400)]
    assert found(spark, [search_phrases[-1]], search_phrases) == [list(range(1, 400))]


@pytest.mark.parametrize("pattern_length", [10_000, 0])
def test_regex_and_word_index_match_brute_force_search(
    spark, monkeypatch, pattern_length
):
    monkeypatch.setattr(phrases, "_PATTERN_LENGTH", pattern_length)
    # Generate synthetic phrases and texts from random characters.
    rng = random.Random(1)
    alphabet = "aaabb    1_é語𝐚🚀.-^]&\\$|\n"
    search_phrases, texts = (
        [
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(300)
        ]
        for max_length in (4, 40)
    )
    patterns = [
        re.compile(rf"(?<!\w){re.escape(phrase)}(?!\w)") for phrase in search_phrases
    ]
    expected = [
        [index for index, pattern in enumerate(patterns, 1) if pattern.search(text)]
        for text in texts
    ]
    assert found(spark, texts, search_phrases) == expected


def test_bigrams_span_stop_words_but_not_out_of_vocabulary_words(spark):
    terms_expr = terms_in_vocabulary("text", ["the"], ["data", "lake"])
    texts = ["Data the lake", "data blue lake", "blue", None]
    assert evaluate(spark, terms_expr, texts) == [
        ["data", "lake", "data lake"],
        ["data", "lake"],
        [],
        [],
    ]
    assert evaluate(spark, terms_in_vocabulary("text", [], []), texts) == [[]] * 4


def test_market_dump_is_filtered_without_word_index(spark, monkeypatch):
    monkeypatch.setattr(phrases, "index_by_rarest_word", None)
    dump_df = table(
        spark,
        schemas.MARKET_DUMP,
        [{"title": "Data Analyst"}, {"title": "Metadata analyst"}, {}],
    )
    keywords_df = table(spark, "term string", [{"term": "data analyst"}])
    assert collect_sorted_tuples(
        static_feeds.filter_relevant_ads(dump_df, keywords_df), "row_no"
    ) == [(1,)]


def test_parses_multi_digit_years_of_experience(spark):
    texts = ["12+ years", "x11 to 13 yrs", "minimum 10 years", "a good year"]
    assert evaluate(spark, level_in_ad_text(F.col("text")), texts) == [
        "Lead",
        "Lead",
        "Senior",
        None,
    ]
