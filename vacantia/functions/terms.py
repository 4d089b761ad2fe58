"""Unigram and bigram extraction for TF-IDF. The expressions are SQL so they can be persisted with a saved model."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.expressions import sql_string_literals
from vacantia.functions.text import WORD, or_empty


def _words_sql(text: str, stop_words: Sequence[str]) -> str:
    tokens = f"regexp_extract_all(lower(coalesce({text}, '')), r'[{WORD}]{{2,}}', 0)"
    return (
        f"filter({tokens}, word -> word NOT IN ({sql_string_literals(stop_words)}))"
        if stop_words
        else tokens
    )


def words(text: str, stop_words: Sequence[str]) -> Column:
    """Tokenize the column ``text`` into lowercase words of two or more characters, excluding stop words."""
    return F.expr(_words_sql(text, stop_words))


def word_text(text: str) -> Column:
    """Normalize the column ``text`` so all separators and uppercase letters are ASCII, preserving its ``words``."""
    value = or_empty(text)
    is_ascii = (F.octet_length(value) == F.length(value)) & F.is_valid_utf8(value)
    return F.when(is_ascii, value).otherwise(
        F.regexp_replace(F.lower(value), rf"[^\p{{ASCII}}{WORD}]", " ")
    )


def _with_bigrams_sql(tokens_sql: str) -> str:
    """Build SQL that appends bigrams. The outer ``transform`` binds the token array so it is evaluated only once."""
    bigrams = "transform(slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word))"
    return f"transform(array({tokens_sql}), words -> concat(words, {bigrams}))[0]"


def terms_sql(text: str, stop_words: Sequence[str]) -> str:
    """Return the SQL expression for ``terms``."""
    return _with_bigrams_sql(_words_sql(text, stop_words))


def terms(text: str, stop_words: Sequence[str]) -> Column:
    """Return the ``words`` of the column ``text`` and their bigrams, including duplicates."""
    return F.expr(terms_sql(text, stop_words))


def terms_in_vocabulary(
    text: str, stop_words: Sequence[str], vocabulary: Sequence[str]
) -> Column:
    """Return the ``terms`` whose words are all in ``vocabulary``. Bigrams never span an out-of-vocabulary word."""
    mask_oov = (
        f"word -> if(word IN ({sql_string_literals(vocabulary) or 'NULL'}), word, NULL)"
    )
    return F.array_compact(
        F.expr(
            _with_bigrams_sql(f"transform({_words_sql(text, stop_words)}, {mask_oov})")
        )
    )


def smoothed_idf(n_docs: Column, doc_freq: Column) -> Column:
    """Compute inverse document frequency, smoothed to stay positive for a term found in every document."""
    return 1 + F.ln((1 + n_docs) / (1 + doc_freq))
