"""Line-level quality filtering: remove lines that fail a rule and reject documents that lose too much content.

Each document is evaluated within its input partition, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.llm.rows import with_struct_fields
from vacantia.llm.words import (
    PRESERVE_CASE,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    to_bytes_and_offsets,
    distinct_pairs,
    matching,
    map_texts,
    split_words,
    segment_sums,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_MENU_SEPARATOR = r"\||\s[>»›·•]\s"

# Lines consisting only of a web page link or button label.
_LINK_LABEL = (
    r"(?i)^\W*(home|menu|search|(log|sign) ?(in|out|up)|register|(next|previous)( page| post)?|back to top"
    r"|skip to (main )?content|(read|learn|show|load) more|click here|share( this)?|(about|contact) us)\W*$"
)

# Common phrases in site-wide boilerplate notices.
_BOILERPLATE_NOTICE = (
    r"(?i)all rights reserved|privacy policy|cookie (policy|settings)|(uses?|accept( all)?) cookies"
    r"|terms (of use|of service|and conditions)|enable javascript|javascript is (disabled|required)|lorem ipsum"
    r"|(subscribe to|sign up for) our newsletter|follow us on|add to (cart|basket)"
)

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "n_removed_lines",
    "removed_chars",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_symbol_share: float = 0.1
    max_exclamations_per_word: float = 0.5
    max_capital_share: float = 0.8
    max_separators_per_word: float = 0.15
    max_notice_words: int = 30

    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_share: float = 0.3


def _count_characters(characters: str, lines: pa.Array) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each line."""
    data, offsets = to_bytes_and_offsets(lines)
    mask = data.translate(bytes(chr(byte) in characters for byte in range(256)))
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), offsets))


def _find_failing_lines(
    lines: pa.Array,
    n_words: np.ndarray,
    n_chars: np.ndarray,
    n_symbols: np.ndarray,
    rules: QualityRules,
) -> dict:
    """Return a mask of failing lines per rule category. A few symbols or an acronym never fail a short line."""
    n_exclamations = _count_characters("!", lines)
    n_upper = _count_characters(ascii_uppercase, lines)
    excess_caps = n_upper > 20
    n_letters = n_upper[excess_caps] + _count_characters(
        ascii_lowercase, lines.filter(excess_caps)
    )
    excess_caps[excess_caps] = n_upper[
        excess_caps
    ] > rules.max_capital_share * np.maximum(n_letters, n_chars[excess_caps] / 2)
    n_separators = pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy()
    return {
        "punctuation": (n_words > 0) & ~matching(_SENTENCE_END, lines)
        | (n_symbols > np.maximum(rules.max_symbol_share * n_chars, 2))
        | (n_exclamations > np.maximum(rules.max_exclamations_per_word * n_words, 2))
        | excess_caps,
        "navigation": (n_separators > rules.max_separators_per_word * n_words)
        | matching(_LINK_LABEL, lines),
        "boilerplate": (n_words <= rules.max_notice_words)
        & matching(_BOILERPLATE_NOTICE, lines),
    }


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    ordered = np.sort(values)
    return pc.is_in(
        values, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    ).to_numpy(zero_copy_only=False)


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    starts, hashes = words.shingles(REPEAT_WINDOW)
    starts = starts[_is_duplicated(hashes + words.text_no[starts].astype(np.uint64))]
    ngram_ids = (
        words.joined(starts, starts + REPEAT_WINDOW)
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = starts[_is_duplicated(words.text_no[starts] << 32 | ngram_ids)]
    span_lengths = np.minimum(np.diff(starts, append=len(words.values)), REPEAT_WINDOW)
    return segment_sums(span_lengths, np.searchsorted(starts, words.bounds))


def _count_duplicate_lines(
    lines: pa.Array, text_idx: np.ndarray, texts: int
) -> np.ndarray:
    distinct_line_text_idx, _ = distinct_pairs(
        text_idx, lines.dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_idx, minlength=texts) - np.bincount(
        distinct_line_text_idx, minlength=texts
    )


def _compute_quality_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    """Compute quality metrics for each text. ``clean_text`` is null unless a line was removed."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_offsets = line_lists.offsets.to_numpy()
    text_idx = line_lists.value_parent_indices().to_numpy()
    line_words = split_words(lines, PRESERVE_CASE)
    text_words = TokenizedTexts(line_words.values, line_words.bounds[line_offsets])
    n_chars = segment_sums(
        pc.utf8_length(line_words.values).to_numpy(), line_words.bounds
    )
    n_symbols = _count_characters(SYMBOLS, lines)
    has_words = line_words.counts > 0

    failure_masks = _find_failing_lines(
        lines, line_words.counts, n_chars, n_symbols, rules
    )
    failed = np.any(list(failure_masks.values()), axis=0)
    n_removed = segment_sums(failed, line_offsets)
    rebuild_mask = ~failed & (n_removed > 0)[text_idx]
    retained_lines = to_list_array(
        lines.filter(rebuild_mask), text_idx[rebuild_mask], len(texts)
    )
    return to_struct_array(
        {
            "n_words": text_words.counts,
            "word_chars": segment_sums(n_chars, line_offsets),
            "n_symbols": segment_sums(n_symbols, line_offsets),
            "n_dup_lines": _count_duplicate_lines(
                lines.filter(has_words), text_idx[has_words], len(texts)
            ),
            "n_repeat_words": _count_repeated_words(text_words),
            **{
                f"n_{category}_lines": segment_sums(mask, line_offsets)
                for category, mask in failure_masks.items()
            },
            "n_removed_lines": n_removed,
            "removed_chars": segment_sums(n_chars * failed, line_offsets),
            "clean_text": pc.if_else(
                n_removed > 0,
                pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
                None,
            ),
        }
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text`` (``text`` with failing lines removed), the ``kept`` flag, and quality metrics.

    A line fails the *punctuation* check if it has no sentence terminator or too many symbols, exclamation marks or
    uppercase letters; *navigation* if it is a delimited menu or a common link label; and *boilerplate* if it
    is a short site notice. ``n_punctuation_lines``, ``n_navigation_lines`` and ``n_boilerplate_lines`` count these
    failures, and ``n_removed_lines`` and ``removed_chars`` measure the removed content. Blank lines are preserved.

    The other metrics describe the original text, split into words on ASCII whitespace: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated 5-gram). ``base_failed`` flags texts that are too short or
    too repetitive. All others are kept unless too large a fraction of their word characters is removed.

    Rows are evaluated independently and in full, so duplicates get identical results and empty input produces
    empty output. Null or empty text has no words, is returned as is in ``clean_text``, and is not kept. Other
    columns pass through, including nulls, unless an output column of the same name overwrites them.
    """
    metrics_schema = (
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS) + ", clean_text string"
    )
    with_metrics = with_struct_fields(
        docs, map_texts(partial(_compute_quality_metrics, rules=rules), metrics_schema)
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return with_metrics.withColumns(
        {
            "clean_text": F.coalesce("clean_text", "text"),
            "base_failed": base_failed,
            "kept": ~base_failed
            & (F.col("removed_chars") <= rules.max_removed_share * F.col("word_chars")),
        }
    )
