"""Phrase matching against term lists, with a cost that is nearly independent of list size."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from vacantia.errors import TooLargeError
from vacantia.functions.expressions import nested_literal, let
from vacantia.functions.patterns import build_trie_pattern
from vacantia.functions.text import fold_case, or_empty, trim
from vacantia.operators.lookup import collect_if_small, lookup_distinct, lookup_inline
from vacantia.operators.ordering import arrival_key
from vacantia.operators.rows import filter_without_pushdown

# Maximum prefix length used to index a large list of substrings.
_INDEXED_CHARACTERS = 4

# Per-phrase and total character limits for a single regex. A long phrase may nest the pattern too deeply for
# the regex engine, and Spark compares the whole pattern with the previous one for every row.
_PATTERN_PHRASE_LENGTH = 100
_PATTERN_LENGTH = 200_000


def terms_of(term_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the rows of the named term list, excluding blank terms."""
    return term_lists.filter((F.col("list_name") == list_name) & (trim("term") != ""))


def stop_words_of(term_lists: DataFrame) -> list[str]:
    """Collect the sorted, distinct stop words. They are embedded in a model, so the list must be small."""
    rows = collect_if_small(terms_of(term_lists, "stop_words").select("term"))
    if rows is None:
        raise TooLargeError("the list stop_words is too long to become part of a model")
    return sorted({row["term"] for row in rows})


def _whole_phrase_pattern(phrase: Column, word_class: str) -> Column:
    """Build a regex matching the literal phrase with no ``word_class`` character directly before or after it.

    The literal precedes the lookbehind so that the regex engine can skip ahead. Java lookbehinds only step by
    code point if the pattern contains a supplementary (non-BMP) character, hence the one repeated zero times.
    """
    escaped = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    return F.concat(
        escaped,
        F.lit(f"(?!{word_class})(?<!{word_class}"),
        escaped,
        F.lit(")\U00010000{0}"),
    )


def phrase_start(text: Column, phrase: Column, word_characters: str) -> Column:
    """Return the 0-based code point offset of the first whole-word match, or null if there is none.

    Checking the characters adjacent to the first occurrence is usually enough. A regex is only compiled as a fallback.
    """
    word_class = f"[{word_characters}]"
    split_text = F.split(text, _whole_phrase_pattern(phrase, word_class), 2)
    regex_offset = let(
        split_text, lambda parts: F.when(F.size(parts) == 2, F.length(parts[0]))
    )

    def resolve_offset(start: Column) -> Column:
        before = F.when(start > 0, text.substr(start, F.lit(1)))
        after = text.substr(start + F.length(phrase) + 1, F.lit(1))
        return F.when(
            F.concat_ws("", before, after).rlike(word_class), regex_offset
        ).otherwise(start)

    return F.when(text.contains(phrase), let(F.instr(text, phrase) - 1, resolve_offset))


def index_by_rarest_word(phrases: DataFrame, separator: str) -> DataFrame:
    """Build an inverted index with each row as ``value`` and its phrase's least common word as ``key``.

    Thousands of skills may end in "management". Indexing them by a rarer word avoids testing all of them
    against every ad that contains it.
    """
    key, phrase = F.col("key"), F.col("value.phrase")
    normalized = phrases.withColumn("phrase", fold_case("phrase")).select(
        F.struct("*").alias("value")
    )
    words = normalized.withColumn(
        "key", F.explode(F.array_distinct(F.split(phrase, separator)))
    )
    with_frequency = words.withColumn(
        "shared_by", F.count("*").over(Window.partitionBy(key))
    )
    rarity_window = Window.partitionBy(phrase).orderBy(
        key == "", "shared_by", F.length(key).desc(), key
    )
    rarest = with_frequency.withColumn("place", F.rank().over(rarity_window)).filter(
        F.col("place") == 1
    )
    return rarest.select(
        key, F.col("value").withField("one_word", key == phrase).alias("value")
    )


def _find_by_regex(
    folded_text: Column, phrases: DataFrame, word_characters: str
) -> Column | None:
    """Return the ``phrases`` rows found in case-folded text, or None if the list is unsuitable for a single regex.

    The regex captures the longest phrase at each offset. Any other match at that offset is one of its prefixes.
    """
    phrases = phrases.dropna(subset="phrase").withColumn("phrase", fold_case("phrase"))
    tokens = F.regexp_extract_all("phrase", F.lit(f"(?s).[{word_characters}]*"), 0)
    entry_columns = {
        "row": F.struct(*phrases.columns),
        "hash": F.hash("phrase"),
        "pieces": tokens,
    }
    entries_by_phrase: dict[str, list[dict]] = {}
    for entry in (
        collect_if_small(phrases.withColumns(entry_columns).select(*entry_columns))
        or []
    ):
        entries_by_phrase.setdefault(entry["row"]["phrase"], []).append(entry)
    lengths = list(map(len, entries_by_phrase))
    if (
        not min(lengths, default=0)
        or max(lengths) > _PATTERN_PHRASE_LENGTH
        or sum(lengths) > _PATTERN_LENGTH
    ):
        return None

    phrase_ids = {
        phrase: phrase_id for phrase_id, phrase in enumerate(entries_by_phrase)
    }
    prefix_entries = [
        {"key": phrase, "hash": entry["hash"], "value": phrase_ids[prefix]}
        for phrase, (entry, *_) in entries_by_phrase.items()
        for prefix in accumulate(entry["pieces"])
        if prefix in phrase_ids
    ]
    pattern = f"[^{word_characters}](?=({build_trie_pattern(entries_by_phrase)})(?![{word_characters}]))"
    longest_matches = F.regexp_extract_all(
        F.concat(F.lit(" "), folded_text), F.lit(pattern), 1
    )
    matched_ids = F.array_distinct(
        F.flatten(lookup_inline(longest_matches, prefix_entries, IntegerType()))
    )
    phrase_rows = [
        [entry["row"] for entry in entries] for entries in entries_by_phrase.values()
    ]
    rows_by_id = nested_literal(phrase_rows, ArrayType(ArrayType(phrases.schema)))
    return F.flatten(F.transform(matched_ids, lambda phrase_id: rows_by_id[phrase_id]))


def find_phrases(
    df: DataFrame,
    text: Column,
    phrases: DataFrame,
    word_characters: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, an array of the ``phrases`` rows whose ``phrase`` occurs in the text as whole words.

    Matching is case-insensitive and matches may overlap. Results have a case-folded ``phrase`` and no guaranteed order.

    Up to several thousand phrases are matched in one pass, without tokenizing the text. Larger lists use an
    inverted index: a phrase can only occur where its rarest word does, so the text's distinct words are looked up,
    and only multi-word candidates are then verified against the text.
    """
    folded_text = fold_case(or_empty(text))
    if (matches := _find_by_regex(folded_text, phrases, word_characters)) is not None:
        return df.withColumn(output_col, matches)

    separator = f"[^{word_characters}]+"
    index = index_by_rarest_word(phrases, separator)

    def is_match(candidate: Column) -> Column:
        return (
            candidate["one_word"]
            | phrase_start(
                F.col("_text"), candidate["phrase"], word_characters
            ).isNotNull()
        )

    # The leading space yields an empty token, which is the index key for phrases with no word characters.
    words = F.split(F.concat(F.lit(" "), "_text"), separator)
    with_text = df.withColumn("_text", folded_text)
    candidates = lookup_distinct(
        with_text, arrival_key(df), words, index, "_candidates"
    )
    return candidates.withColumn(output_col, F.filter("_candidates", is_match)).drop(
        "_text", "_candidates"
    )


def filter_by_phrase(
    df: DataFrame, text: Column, terms: DataFrame, word_characters: str
) -> DataFrame:
    """Keep rows whose text contains any ``term`` as whole words, ignoring case."""
    with_matches = find_phrases(
        df,
        text,
        terms.select(F.col("term").alias("phrase")),
        word_characters,
        "_phrases",
    )
    return filter_without_pushdown(with_matches, F.size("_phrases") > 0).drop(
        "_phrases"
    )


def filter_by_substring(df: DataFrame, text: Column, terms: DataFrame) -> DataFrame:
    """Keep rows whose text contains any ``term`` as a substring, ignoring case and word boundaries."""
    terms = terms.select(fold_case("term").alias("term"))

    def contains_any(candidates: Column) -> Column:
        return let(
            fold_case(text),
            lambda folded_text: F.exists(
                candidates, lambda term: folded_text.contains(term)
            ),
        )

    rows = collect_if_small(terms)
    if rows is not None:
        return filter_without_pushdown(
            df,
            contains_any(
                nested_literal([row["term"] for row in rows], "array<string>")
            ),
        )

    prefix_length = terms.agg(
        F.least(F.min(F.length("term")), F.lit(_INDEXED_CHARACTERS))
    ).first()[0]
    index = terms.select(
        F.substring("term", 1, prefix_length).alias("key"), F.col("term").alias("value")
    )
    ngrams = F.regexp_extract_all(
        fold_case(text), F.lit(f"(?s)(?=(.{{{prefix_length}}}))"), 1
    )
    candidates = lookup_distinct(df, arrival_key(df), ngrams, index, "_candidates")
    return filter_without_pushdown(candidates, contains_any(F.col("_candidates"))).drop(
        "_candidates"
    )
