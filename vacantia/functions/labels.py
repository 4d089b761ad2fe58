"""Derive experience levels, employment types and source names from free text.

Each rule table lists (label, substrings) pairs in order of precedence. Rules match substrings rather than
whole words, so "international" matches "intern".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.expressions import (
    ColumnOrName,
    SubstringRules,
    contains_any,
    case_when,
    label_by_substring,
    let,
)
from vacantia.functions.numbers import first_integer
from vacantia.functions.text import first_match, or_empty, title_case, trim

UNKNOWN = "Unknown"

# (maximum years of experience, level) pairs. Anything above the last band is Lead.
YEAR_BANDS = ((1, "Entry"), (3, "Associate"), (6, "Mid"), (10, "Senior"))

# Keywords used to infer the level when a posting does not specify one.
POSTING_LEVEL_RULES = (
    ("Entry", ("intern", "trainee", "fresher", "entry")),
    ("Senior", ("senior", "lead", "principal", "staff")),
    ("Associate", ("associate", "2+", "2 years", "3 years")),
)

# Seniority keywords and years-of-experience patterns for live ads.
AD_LEVEL_RULES = (
    ("Entry", ("fresher", "graduate trainee", "intern", "entry level")),
    ("Lead", ("lead", "principal", "architect", "manager", "head of")),
    ("Senior", ("senior", "sr.", "sr ")),
    ("Associate", ("associate", "junior", "jr.", "jr ")),
)
_YEARS = "(?:years|year|yrs|yr)"
_INTEGER_PATTERN = "[0-9](?<![0-9][0-9])[0-9]*+"
AD_YEAR_PATTERNS = (
    rf"{_INTEGER_PATTERN} *+\+ *+{_YEARS}",
    rf"{_INTEGER_PATTERN} *+(?:-|to) *+{_INTEGER_PATTERN} *+{_YEARS}",
    rf"(?:minimum|min\.?|at least) *+{_INTEGER_PATTERN} *+{_YEARS}",
    rf"{_INTEGER_PATTERN} *+{_YEARS} *+(?:of)? *+exp",
)

# Working-hours rules for live ads, and other employment types whose keyword is also the label.
AD_HOURS_RULES = (
    ("full_time", ("full time", "full-time")),
    ("part_time", ("part time", "part-time")),
)
AD_EMPLOYMENT_WORDS = ("contract", "permanent", "remote", "hybrid")

# Job board seniority and work mode mappings, and its placeholders for missing values.
BOARD_LEVEL_RULES = (
    ("Entry", ("intern", "entry", "junior")),
    ("Associate", ("associate",)),
    ("Mid", ("mid",)),
    ("Senior", ("senior",)),
    ("Lead", ("lead", "principal", "manager")),
)
BOARD_MODE_RULES = (
    ("remote", ("remote",)),
    ("hybrid", ("hybrid",)),
    ("on-site", ("on-site", "onsite")),
    ("full_time", ("full",)),
    ("part_time", ("part",)),
    ("contract", ("contract",)),
)
BOARD_MISSING_LABELS = ("", "nan", "none", "unknown")

# Market dump values indicating that no experience is required.
NO_EXPERIENCE_NEEDED = ("fresher", "freshers", "entry level")

# Stored level values that are treated as missing.
MISSING_LEVEL_VALUES = ("", "none", "nan", "unknown", "missing")

# Aliases for each canonical source name, and source values that are treated as missing.
SOURCE_RULES = (
    ("live_api", ("live",)),
    ("market_dump", ("market", "portal")),
    ("synthetic_sample", ("synthetic", "sample")),
    ("board_feed", ("board",)),
)
MISSING_SOURCE_VALUES = ("", "nan", "none")


def _normalize_label(label: ColumnOrName) -> Column:
    return F.lower(trim(or_empty(label)))


def level_for_years(years: Column) -> Column:
    """Map years of experience to a level; return null for null input."""
    return case_when(
        (years <= max_years, level) for max_years, level in YEAR_BANDS
    ).when(years.isNotNull(), "Lead")


def infer_posting_level(text: Column) -> Column:
    """Infer a posting's level from keywords, defaulting to Mid."""
    return let(
        F.lower(text),
        lambda lower_text: label_by_substring(
            lower_text, POSTING_LEVEL_RULES
        ).otherwise("Mid"),
    )


def level_in_ad_text(text: Column) -> Column:
    """Infer the level from lowercase ad text using seniority keywords, then years; return null if neither matches."""
    years = first_integer(
        F.coalesce(*(first_match(text, pattern) for pattern in AD_YEAR_PATTERNS))
    )
    mentions_years = contains_any(text, ("year", "yr"))
    return label_by_substring(text, AD_LEVEL_RULES).when(
        mentions_years, let(years, level_for_years)
    )


def infer_employment_type(
    contract_time: ColumnOrName, contract_type: ColumnOrName, text: Column
) -> Column:
    """Infer the employment type from a live ad's two contract fields and its lowercase text."""
    hours = _normalize_label(contract_time)

    def classify(combined_text: Column) -> Column:
        cases = [
            (hours.contains(label) | contains_any(combined_text, keywords), label)
            for label, keywords in AD_HOURS_RULES
        ]
        cases += [
            (combined_text.contains(label), label) for label in AD_EMPLOYMENT_WORDS
        ]
        return case_when(cases).otherwise(UNKNOWN)

    return let(F.concat_ws(" ", hours, _normalize_label(contract_type), text), classify)


def _normalize_board_label(
    label: ColumnOrName, rules: SubstringRules, fallback: Column
) -> Column:
    canonical_label = let(
        _normalize_label(label),
        lambda text: F.when(text.isin(*BOARD_MISSING_LABELS), UNKNOWN).otherwise(
            label_by_substring(text, rules)
        ),
    )
    return F.coalesce(canonical_label, fallback)


def normalize_board_level(seniority: ColumnOrName) -> Column:
    """Map job board seniority to a canonical level. Unrecognized values are trimmed and title-cased."""
    return _normalize_board_label(
        seniority, BOARD_LEVEL_RULES, title_case(trim(seniority))
    )


def normalize_board_employment(status: ColumnOrName) -> Column:
    """Map a job board work mode to a canonical employment type. Unrecognized values are only trimmed."""
    return _normalize_board_label(status, BOARD_MODE_RULES, trim(status))


def infer_dump_level(experience: ColumnOrName, min_years: Column) -> Column:
    """Infer a market dump row's level: Entry if no experience is required, otherwise based on ``min_years``."""
    entry_level = F.when(
        _normalize_label(experience).isin(*NO_EXPERIENCE_NEEDED), "Entry"
    )
    return F.coalesce(entry_level, level_for_years(min_years), F.lit(UNKNOWN))


def is_known_level(level: ColumnOrName) -> Column:
    return ~_normalize_label(level).isin(*MISSING_LEVEL_VALUES)


def normalize_source(source: ColumnOrName) -> Column:
    """Map a source alias to its canonical name. Unrecognized values are trimmed and lowercased."""
    name = _normalize_label(source)
    alias_cases = (
        (contains_any(name, substrings), canonical_name)
        for canonical_name, substrings in SOURCE_RULES
    )
    return case_when(
        [(name.isin(*MISSING_SOURCE_VALUES), "unknown"), *alias_cases]
    ).otherwise(name)
