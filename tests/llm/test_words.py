"""Tests for batched word tokenization and the Bloom filter."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import bare_words, runs, spaced_words
from tests.support import collect_sorted_tuples
from vacantia.llm import bloom, words

TEXTS = st.lists(
    st.text("abAZ09 _-\n\t\x0b\x1c\x00éÉ\xa0😀", max_size=40), min_size=2, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_words_and_shingles_of_sliced_array_match_regex_reference(texts, shingle_size):
    for translation_table, reference_split in (
        (words.PRESERVE_CASE, spaced_words),
        (words.LOWER_CASE_WITHOUT_PUNCTUATION, bare_words),
    ):
        tokenized = words.split_words(pa.array(texts)[1:], translation_table)
        assert tokenized.counts.tolist() == [
            len(reference_split(text)) for text in texts[1:]
        ]
        starts, hashes = tokenized.shingles(shingle_size)
        shingle_texts = tokenized.joined(starts, starts + shingle_size).to_pylist()
        assert shingle_texts == [
            " ".join(ngram)
            for text in texts[1:]
            for ngram in runs(reference_split(text), shingle_size)
        ]
        assert len(set(zip(shingle_texts, hashes))) == len(set(shingle_texts))


def test_invalid_utf8_reaches_udf_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    passthrough_col = words.map_texts(
        lambda texts: pa.array(texts.to_pylist()), "string"
    )
    assert collect_sorted_tuples(corrupt_df.select(passthrough_col)) == [
        ("a\N{REPLACEMENT CHARACTER}b",)
    ]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    hashes = spark.range(20_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    might_contain = bloom.build_bloom_filter(
        spark.range(5000), F.xxhash64("id")
    ).may_hold(hashes)
    assert might_contain[:5000].all() and np.mean(might_contain[5000:]) < 0.001
    monkeypatch.setattr(bloom, "MAX_CELLS", 16)
    assert (
        bloom.build_bloom_filter(spark.range(5000), F.xxhash64("id"))
        .may_hold(hashes[:5000])
        .all()
    )
