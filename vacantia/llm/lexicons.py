"""Term matching and toxic term mining from labelled documents.

A term is a word, a stem such as ``idiot*`` that matches any suffix, or a root such as ``fool~`` that matches a short
suffix. A root covers inflections where a stem would also match harmless words: ``fools``, but not ``foolproof``.

Word lists do not transfer between languages, so the remaining terms are mined from the labelled documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.bloom import build_bloom_filter
from vacantia.llm.words import (
    LOWER_CASE_WITHOUT_PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    distinct_pairs,
    flat_map_texts,
    map_texts,
    lookup_indices,
    split_words,
)

STEM_LENGTHS = (4, 5, 6, 7)
ENDING_LENGTHS = (1, 2, 3)

_TERMS_PER_WORD = 1 + len(STEM_LENGTHS) + len(ENDING_LENGTHS)

# Length in bytes of the prefix that a word shares with all of its terms.
_HEAD_BYTES = min(STEM_LENGTHS)

# Model size limits: the number of top-ranked candidates, and the number of terms that may become features.
MAX_CANDIDATES = 1 << 18
MAX_TERMS = 4096

# Each label is an id and a flag, so this caps the broadcast hash table at about 100 MB.
MAX_BROADCAST_LABELS = 1 << 21

_MIN_DOCUMENTS = 2
_STANDARD_ERRORS = 2

# A candidate's precision must close at least this fraction of the gap between the toxic base rate and 1.
_MIN_LIFT = 0.3

# How many of a toxic document's top-ranked terms count as primary, and how many become features.
_PRIMARY_TERM_FACTOR = 2
_SUPPORTING_TERM_FACTOR = 8

# Count terms in larger chunks than usual: more terms repeat within a chunk, which improves pre-aggregation.
_COUNTING_CHUNK_BYTES = 1 << 21

_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts in any script into lowercase words without punctuation."""
    cleaned = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    return split_words(pc.utf8_lower(cleaned), LOWER_CASE_WITHOUT_PUNCTUATION)


def _expand_terms(words: pa.Array) -> pa.Array:
    """Concatenate the words with their stems and roots of each length, using the word itself if it is too short."""

    def append_marker(
        prefixes: pa.Array, marker: str, long_enough: pa.Array
    ) -> pa.Array:
        joined = pc.binary_join_element_wise(
            prefixes, pa.scalar(marker, words.type), pa.scalar("", words.type)
        )
        return pc.if_else(long_enough, joined, words)

    terms, lengths = [words], pc.utf8_length(words)
    for length in STEM_LENGTHS:
        terms.append(
            append_marker(
                pc.utf8_slice_codeunits(words, 0, length),
                "*",
                pc.greater_equal(lengths, length),
            )
        )
    for length in ENDING_LENGTHS:
        roots = pc.utf8_slice_codeunits(words, 0, -length)
        terms.append(
            append_marker(
                roots, "~", pc.greater_equal(pc.binary_length(roots), _HEAD_BYTES)
            )
        )
    return pa.concat_arrays(terms)


def term_hits(words: TokenizedTexts, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the first matching term's index for each word that matches a term."""
    # Filter by prefix first: most words share no prefix with any term and need no expansion.
    prefixes = (
        pc.binary_slice(values.cast(pa.large_binary()), 0, _HEAD_BYTES)
        for values in (words.values, terms)
    )
    candidate_positions = np.flatnonzero(lookup_indices(*prefixes) < len(terms))
    encoded = words.values.take(candidate_positions).dictionary_encode()
    first_term = (
        lookup_indices(_expand_terms(encoded.dictionary), terms)
        .reshape(_TERMS_PER_WORD, -1)
        .min(axis=0)
    )
    term_no = first_term[encoded.indices.to_numpy()]
    is_match = term_no < len(terms)
    return (
        np.searchsorted(words.bounds, candidate_positions[is_match], "right") - 1,
        term_no[is_match],
    )


def _count_terms(docs: pa.RecordBatch) -> Iterator[dict]:
    words = tokenize_normalized(docs["text"])
    encoded = words.values.dictionary_encode()
    terms = _expand_terms(encoded.dictionary).dictionary_encode()
    text_no, word_no = distinct_pairs(words.text_no, encoded.indices.to_numpy())
    term_nos = terms.indices.to_numpy().reshape(_TERMS_PER_WORD, -1)[:, word_no]
    text_no, term_no = distinct_pairs(np.tile(text_no, len(term_nos)), term_nos.ravel())
    is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)[text_no]
    yield {
        "term": terms.dictionary,
        "documents": np.bincount(term_no, minlength=len(terms.dictionary)),
        "toxic": np.bincount(term_no[is_toxic], minlength=len(terms.dictionary)),
    }


def _labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels and return the ``text`` and ``toxic`` columns.

    No text is shuffled if the labels are small enough to broadcast. Otherwise a Bloom filter prunes unlabelled
    documents before the shuffle.
    """
    texts = docs.select("doc_id", "text")
    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    if labels.count() <= MAX_BROADCAST_LABELS:
        labels = F.broadcast(labels)
    else:
        texts = texts.filter(build_bloom_filter(labels, id_hash).condition(id_hash))
    return texts.join(labels, "doc_id").select("text", "toxic")


def _candidates(docs: DataFrame, labels: DataFrame) -> pa.Array:
    """Return terms associated with toxic documents, by descending Wilson lower bound of their precision."""
    schema = "term string, documents int, toxic int"
    partial_counts = flat_map_texts(
        _labelled_texts(docs, labels), _count_terms, schema, _COUNTING_CHUNK_BYTES
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")
    )
    n_docs = F.col("documents")
    n_toxic = F.col("toxic")
    z = _STANDARD_ERRORS
    lower_bound = (
        n_toxic + z**2 / 2 - z * F.sqrt(n_toxic * (1 - n_toxic / n_docs) + z**2 / 4)
    ) / (n_docs + z**2)
    base_rate = labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0
    eligible = totals.filter(
        (n_toxic >= _MIN_DOCUMENTS)
        & (lower_bound >= base_rate + _MIN_LIFT * (1 - base_rate))
    )
    top_terms = eligible.orderBy(lower_bound.desc(), "term").limit(MAX_CANDIDATES)
    return top_terms.toArrow()["term"].combine_chunks()


def mine_terms(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[str]]:
    """Return the primary terms that explain the toxic labels, and additional supporting terms.

    ``labels`` is a materialized table with one boolean ``toxic`` per ``doc_id``. Every rare word in a heavily
    duplicated toxic document looks toxic, but truly toxic words also occur in other toxic documents and rank higher.
    Each toxic document therefore votes for its top-ranked terms, and a primary term needs votes from several.
    """
    candidates = _candidates(docs, labels)
    candidates_broadcast = docs.sparkSession.sparkContext.broadcast(candidates)

    def find_ranked_terms(texts: pa.Array) -> pa.Array:
        text_no, term_no = distinct_pairs(
            *term_hits(tokenize_normalized(texts), candidates_broadcast.value)
        )
        return to_list_array(term_no, text_no, len(texts))

    top_terms = F.slice(
        map_texts(find_ranked_terms, "array<int>"), 1, _SUPPORTING_TERM_FACTOR
    )
    votes = _labelled_texts(docs, labels.filter("toxic")).select(
        F.posexplode(top_terms).alias("place", "term_no")
    )
    support = votes.groupBy("term_no").agg(
        F.count_if(F.col("place") < _PRIMARY_TERM_FACTOR).alias("explained"),
        F.count("*").alias("supported"),
    )
    top_rows = (
        support.orderBy(F.desc("explained"), F.desc("supported"), "term_no")
        .limit(MAX_TERMS)
        .collect()
    )
    primary_terms = [
        candidates[row.term_no].as_py()
        for row in top_rows
        if row.explained >= _MIN_DOCUMENTS
    ]
    return primary_terms, [
        candidates[row.term_no].as_py() for row in top_rows[len(primary_terms) :]
    ]
