"""Licence notice detection using a positional index of rare words.

A first pass computes the document frequency of each template word. Each template is then indexed by its anchor:
the key phrase word with the highest IDF. Every match must contain the anchor, so the index has no false negatives,
and ordinary prose rarely hits it. At each occurrence of an anchor, the template is aligned with the text: their
postings are intersected by position relative to the anchor, and the key phrases are verified.

Only the counts are shuffled. Both the counts and the index scale with the templates, not with the corpus.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.errors import TooLargeError
from vacantia.llm.license_templates import TEMPLATES, Template
from vacantia.llm.rows import with_struct_fields
from vacantia.llm.words import (
    LOWER_CASE_WITHOUT_PUNCTUATION,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    distinct_pairs,
    flat_map_texts,
    map_texts,
    lookup_indices,
    split_words,
)

MIN_COVERAGE = 0.75
MAX_DRIFT = 4
MAX_TEMPLATE_WORDS = 1 << 21

_WORDS_PER_BLOCK = 1 << 18
_MATCH = np.dtype(
    [("template_no", "i4"), ("first_word", "i8"), ("last_word", "i8"), ("score", "f8")]
)
_FIELDS = (
    "n_words bigint, "
    "matches array<struct<label: string, template_no: int, first_word: bigint, last_word: bigint, score: double>>"
)


@dataclass(frozen=True)
class _IndexedTemplate:
    """A template encoded as a sequence of vocabulary codes (``words``) with their IDF ``weights``.

    ``phrases`` holds the positions of its key phrases, and ``anchor`` the position of the word it is indexed by.
    """

    template_no: int
    certainty: float
    words: np.ndarray
    weights: np.ndarray
    phrases: list[range]
    anchor: int


def _tokenize(text: str) -> list[str]:
    return split_words(
        pa.array([text]), LOWER_CASE_WITHOUT_PUNCTUATION
    ).values.to_pylist()


def _phrase_positions(template: Template) -> list[range]:
    words, positions = _tokenize(template.text), []
    for phrase in map(_tokenize, template.key_phrases):
        starts = [
            start
            for start in range(len(words))
            if phrase and words[start : start + len(phrase)] == phrase
        ]
        positions += [range(start, start + len(phrase)) for start in starts[:1]]
    if not positions or len(positions) < len(template.key_phrases):
        raise ValueError(
            f"a template of {template.label} needs key phrases, and its text must hold them"
        )
    return positions


def _count_documents(docs: pa.RecordBatch, vocabulary: pa.Array) -> Iterator[dict]:
    """Yield each word's document frequency. The sentinel code ``len(vocabulary)`` holds the document count."""
    words = split_words(docs["text"], LOWER_CASE_WITHOUT_PUNCTUATION)
    codes = lookup_indices(words.values, vocabulary)
    in_vocabulary = codes < len(vocabulary)
    _, doc_codes = distinct_pairs(words.text_no[in_vocabulary], codes[in_vocabulary])
    counts = np.append(np.bincount(doc_codes, minlength=len(vocabulary)), len(docs))
    yield {"code": np.flatnonzero(counts), "documents": counts[counts > 0]}


def _idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    count = partial(_count_documents, vocabulary=vocabulary)
    totals = (
        flat_map_texts(docs.select("text"), count, "code int, documents bigint")
        .groupBy("code")
        .sum("documents")
    )
    counts = np.zeros(len(vocabulary) + 1)
    for code, n_docs in totals.collect():
        counts[code] = n_docs
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))


class _LicenseIndex:
    def __init__(
        self, templates: Sequence[Template], vocabulary: pa.Array, idf: np.ndarray
    ):
        self.vocabulary = vocabulary
        self.labels = pa.array([template.label for template in templates], pa.string())
        self.by_rare_word: dict[int, list[_IndexedTemplate]] = defaultdict(list)
        for template_no, template in enumerate(templates):
            phrases = _phrase_positions(template)
            words = lookup_indices(pa.array(_tokenize(template.text)), vocabulary)
            anchor = max(
                (position for phrase in phrases for position in phrase),
                key=lambda pos: idf[words[pos]],
            )
            postings = _IndexedTemplate(
                template_no, template.certainty, words, idf[words], phrases, anchor
            )
            self.by_rare_word[int(words[anchor])].append(postings)
        self.is_rare = np.isin(np.arange(len(vocabulary) + 1), list(self.by_rare_word))

    def scan(self, texts: pa.Array, min_coverage: float) -> pa.StructArray:
        words = split_words(texts, LOWER_CASE_WITHOUT_PUNCTUATION)
        codes = lookup_indices(words.values, self.vocabulary)
        anchor_positions = np.flatnonzero(self.is_rare[codes])
        match_blocks = [np.empty(0, _MATCH)]
        for code in np.unique(codes[anchor_positions]):
            positions = anchor_positions[codes[anchor_positions] == code]
            for template in self.by_rare_word[code]:
                blocks = np.array_split(
                    positions,
                    1 + len(positions) * len(template.words) // _WORDS_PER_BLOCK,
                )
                match_blocks += [
                    _match_template(template, block, words, codes, min_coverage)
                    for block in blocks
                ]

        matches = np.sort(
            np.concatenate(match_blocks), order=["first_word", "template_no"]
        )
        text_no = np.searchsorted(words.bounds, matches["first_word"], "right") - 1
        for bound in ("first_word", "last_word"):
            matches[bound] -= words.bounds[text_no]
        fields = {name: np.ascontiguousarray(matches[name]) for name in _MATCH.names}
        match_lists = to_list_array(
            to_struct_array(
                {"label": self.labels.take(fields["template_no"])} | fields
            ),
            text_no,
            len(texts),
        )
        return to_struct_array({"n_words": words.counts, "matches": match_lists})


def _match_template(
    template: _IndexedTemplate,
    positions: np.ndarray,
    words: TokenizedTexts,
    codes: np.ndarray,
    min_coverage: float,
) -> np.ndarray:
    """Return the template's matches, given the ``positions`` of its anchor word in ``words``."""
    text_no = np.searchsorted(words.bounds, positions, "right")[:, None, None] - 1
    drifts = np.array(sorted(range(-MAX_DRIFT, MAX_DRIFT + 1), key=abs))
    # Each word's expected position and whether it matches there. Shape: (anchor position, drift, template word).
    expected = (
        positions[:, None, None]
        + drifts[:, None]
        + np.arange(len(template.words))
        - template.anchor
    )
    in_bounds = (expected >= words.bounds[text_no]) & (
        expected < words.bounds[text_no + 1]
    )
    word_matches = in_bounds & (codes.take(expected, mode="clip") == template.words)

    present = word_matches.any(axis=1)
    coverage = 1 - (~present * template.weights).sum(axis=1) / template.weights.sum()
    accepted = coverage >= min_coverage
    for phrase in template.phrases:
        phrase_matches = word_matches[:, :, phrase.start : phrase.stop].all(axis=2)
        accepted &= (
            phrase_matches[:, 0]
            if template.anchor in phrase
            else phrase_matches.any(axis=1)
        )

    nearest = np.take_along_axis(
        expected, word_matches.argmax(axis=1)[:, None], axis=1
    )[:, 0]
    matches = np.empty(len(positions), _MATCH)
    matches["template_no"], matches["score"] = (
        template.template_no,
        template.certainty * coverage,
    )
    matches["first_word"] = nearest.min(axis=1, where=present, initial=len(codes))
    matches["last_word"] = nearest.max(axis=1, where=present, initial=0)
    return matches[accepted]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Detect licence names and notices in ``text``, adding ``n_words``, ``matches``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A template matches
    when all its key phrases appear verbatim and at least ``min_coverage`` of its words, weighted by IDF, appear
    within ``MAX_DRIFT`` words of their expected positions.

    ``matches`` lists every match, ordered by position and then template, with its ``label``, ``template_no``,
    zero-based ``first_word`` and ``last_word``, and ``score`` (coverage times the template's certainty).
    ``labels`` holds the sorted distinct labels, and ``score`` is the highest score, or 0 if nothing matches.

    Texts are scanned in full. A null or empty text has no words and no matches. Duplicate rows get identical
    results, and empty input gives empty output. Other columns pass through, nulls included, unless an output
    column has the same name.
    """
    template_words = [
        word for template in templates for word in _tokenize(template.text)
    ]
    if len(template_words) > MAX_TEMPLATE_WORDS:
        raise TooLargeError(
            f"the templates have more than {MAX_TEMPLATE_WORDS} words; scan for them in parts"
        )
    vocabulary = pa.array(sorted(set(template_words)), pa.string())
    index = _LicenseIndex(templates, vocabulary, _idf(docs, vocabulary))
    scanned = with_struct_fields(
        docs, map_texts(partial(index.scan, min_coverage=min_coverage), _FIELDS)
    )
    return scanned.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
        }
    )
