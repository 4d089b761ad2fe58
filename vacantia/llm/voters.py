"""Weak-supervision labeling functions for toxicity, and text feature extraction for the classifier."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from vacantia.llm.lexicons import tokenize_normalized, term_hits
from vacantia.llm.words import to_list_array, to_struct_array, distinct_pairs, matching

# Abusive English terms by category. A trailing asterisk marks a stem of four to seven characters.
LEXICONS = {
    "insults": "idiot* moron* imbecil* cretin* loser losers jerk jerks clown clowns fool fools dimwit*".split(),
    "contempt": "stupid* dumb pathetic worthless useless disgusting despicable repulsive brainless vile".split(),
    "dehumanising": "scum* trash garbage filth* vermin subhuman degenerate degenerates lowlife lowlifes".split(),
    "profanity": "fuck* shit shitty bullshit bitch* asshole* bastard* cunt* wanker* dickhead motherf*".split(),
}

# RE2 patterns for hostile language.
PATTERNS = {
    "name_calling": r"(?i)\byou(('| a)re)? (such |just )?(an? )?(\w+ )?(idiot|moron|loser|fool|stupid|disgrace)\b",
    "threat": r"(?i)\b(i|we)('ll| will|'m going to| am going to) (kill|hurt|beat|destroy|end) you\b|\bhope you die\b",
    "dismissal": r"(?i)\b(shut up|go to hell|drop dead|get lost|kill yourself|screw you|nobody likes you|i hate you)\b",
    "masked_profanity": r"(?i)\b(f[*#@$]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|id[*!1]ot)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!",
}

# Limits the size of the vote pattern table, which has one row per observed combination of votes.
MAX_LABELING_FUNCTIONS = 20

# Minimum hits per word, so that a lexicon abstains on an isolated match in a long text.
_MIN_DENSITY = 0.001

# Labeling functions over all lexicons combined: (minimum hits, minimum hits per word).
_INTENSITY_THRESHOLDS = {
    "repeated_abuse": (2, 0.003),
    "dense_abuse": (1, 0.01),
    "sustained_abuse": (4, 0.006),
}

# Each threshold on hit count or hits per word is a binary feature for the classifier.
_HIT_THRESHOLDS = (1, 2, 3, 5, 9)
_DENSITY_THRESHOLDS = (0.001, 0.002, 0.004, 0.008, 0.016, 0.032)


class LabelingFunctions:
    """Lexicon, intensity and pattern labeling functions, each of which labels a text toxic or abstains.

    ``extra_terms`` are features like the lexicon terms, but no labeling function uses them.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        extra_terms: Sequence[str],
    ):
        self.names = [*lexicons, *_INTENSITY_THRESHOLDS, *patterns]
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"more than {MAX_LABELING_FUNCTIONS} voters; merge some lexicons or patterns"
            )
        entries = [
            (term, lexicon_id)
            for lexicon_id, terms in enumerate([*lexicons.values(), extra_terms])
            for term in terms
        ]
        self.terms = pa.array([term for term, _ in entries], pa.string())
        self.feature_count = (
            len(entries)
            + len(_HIT_THRESHOLDS)
            + len(_DENSITY_THRESHOLDS)
            + len(patterns)
        )
        self._lexicon_of = np.array([lexicon_id for _, lexicon_id in entries], int)
        self._lexicons = len(lexicons)
        self._patterns = list(patterns.values())

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``votes`` (one bit per labeling function) and the indices of its active ``features``."""
        tokens = tokenize_normalized(texts)
        text_ids, term_ids = term_hits(tokens, self.terms)
        lexicon_hits = np.zeros((len(texts), self._lexicons + 1))
        np.add.at(lexicon_hits, (text_ids, self._lexicon_of[term_ids]), 1)
        lexicon_hits = lexicon_hits[:, :-1]
        lengths = np.maximum(tokens.counts, 1)[:, None]
        hits = lexicon_hits.sum(axis=1, keepdims=True)
        pattern_votes = [matching(pattern, texts) for pattern in self._patterns]

        intensity_votes = [
            (hits >= min_hits) & (hits / lengths >= min_density)
            for min_hits, min_density in _INTENSITY_THRESHOLDS.values()
        ]
        votes = np.column_stack(
            [lexicon_hits / lengths >= _MIN_DENSITY, *intensity_votes, *pattern_votes]
        )
        flag_text_ids, flag_ids = np.column_stack(
            [
                hits >= _HIT_THRESHOLDS,
                hits / lengths >= _DENSITY_THRESHOLDS,
                *pattern_votes,
            ]
        ).nonzero()
        row_indices, features = distinct_pairs(
            np.append(text_ids, flag_text_ids),
            np.append(term_ids, len(self.terms) + flag_ids),
        )
        bitmasks = votes @ (1 << np.arange(len(self.names)))
        return to_struct_array(
            {
                "votes": bitmasks,
                "features": to_list_array(features, row_indices, len(texts)),
            }
        )
