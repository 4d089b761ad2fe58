"""Tests for column expressions using manually verified examples."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import evaluate, utc
from vacantia.functions import dates, labels, numbers, salary, text
from vacantia.functions.expressions import deduplicate_by_field, sum_by_key
from vacantia.functions.terms import terms

AS_OF = date(2026, 5, 31)
MISSING = (None, None, "missing")


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, cases: dict) -> None:
        assert dict(zip(cases, evaluate(spark, expression, list(cases)))) == cases

    return assert_evaluates_to


def test_clean_text_keeps_only_searchable_characters(check):
    cases = {
        None: "",
        "<p>C++ &amp; C#</p>": "C++ amp C#",
        "a<b\nc>d <> e": "a d e",
        "see https://x.example/a?b=1\xa0now HTTP://UP": "see now HTTP //UP",
        "Société 🚀 CI/CD": "Soci t CI/CD",
    }
    check(text.clean_text("text"), cases)
    check(text.clean_text(text.clean_text("text")), cases)


def test_strip_markup_preserves_multiline_tags(check):
    check(
        text.strip_markup("text"),
        {"<b>é</b>\xa0 x": "é x", "a <b\nc> d": "a <b c> d", "1 <> 2": "1 2", None: ""},
    )


def test_title_case_matches_python_str_title(check):
    samples = [
        "full_time",
        "d'oravi",
        "NEW-DELHI",
        " two  spaces ",
        "a1b",
        "émbaru",
        "डेटाx",
        "tab\tbed",
        "ßa",
        "ΟΔΟΣ",
        "",
    ]
    check(
        text.title_case("text"),
        {sample: sample.title() for sample in samples} | {None: None},
    )


def test_fold_case_preserves_length(check):
    check(
        text.fold_case("text"),
        {"İzmir": "izmir", "ΟΔΟΣ": "οδοσ", "NÖVRAK 🚀": "növrak 🚀"},
    )


def test_list_parsing_drops_blanks_and_keeps_duplicates(check):
    check(
        text.tag_list("text"),
        {
            " A |\xa0|NaN| none |<NA>|nano|a b|A": ["A", "nano", "a b", "A"],
            None: [],
            "": [],
        },
    )
    check(
        text.split_list("text", "|,"),
        {" A, nan |\t|b c,": ["A", "nan", "b c"], None: []},
    )


def test_serial_id_pads_without_truncating(check):
    check(
        text.serial_id("X", F.col("text").cast("long")),
        {"7": "X000007", "12345678901": "X12345678901"},
    )


def test_terms_builds_bigrams_after_removing_stop_words(check):
    expression = terms("text", ["the", "it's", "${a}", "back\\slash"])
    cases = {
        "Use THE K9 a use": ["use", "k9", "use", "use k9", "k9 use"],
        "één": ["één"],
        "a": [],
        None: [],
    }
    check(expression, cases)


def test_parse_number_accepts_only_plain_finite_numbers(check):
    cases = {"\xa07.5 ": 7.5, "-1": -1.0, ".5e1": 5.0, "5.": 5.0}
    check(
        numbers.parse_number("text"),
        cases | dict.fromkeys(["NaN", "7d", "1e999", "12 LPA", "8,50,000", "", None]),
    )


def test_percent_rounds_half_up(check):
    check(
        numbers.percent(F.lit(1), F.col("text").cast("long")),
        {"800": 0.13, "3": 33.33, "1": 100.0, "0": None},
    )


def test_rounding_ignores_floating_point_noise(check):
    check(
        numbers.stable_round(F.col("text").cast("double"), 2),
        {"18.744999999999997": 18.75, "18.7449": 18.74},
    )


def test_timestamp_parsing_validates_format_per_row(check):
    cases = {
        " 2024-02-29 ": utc("2024-02-29"),
        "2024-03-01T02:00:00+05:30": utc("2024-02-29 20:30"),
        "2024-03-01 02:00:00.25": utc("2024-03-01 02:00:00.25"),
    }
    invalid = dict.fromkeys(
        ["2023-02-29", "2024-3-1", "2024", "0000-01-01", "now", None]
    )
    check(dates.parse_timestamp("text"), cases | invalid | {"2024-03-01 02:00": None})
    short_iso_cases = {
        "2024-03-01T02:00": "02:00",
        "2024-03-01T06:00+0530": "00:30",
        "2024-03-01 02:00:00-03": "05:00",
    }
    check(
        dates.parse_iso_timestamp("text"),
        cases
        | invalid
        | {
            raw: utc(f"2024-03-01 {utc_time}")
            for raw, utc_time in short_iso_cases.items()
        },
    )


def test_month_functions_use_utc_and_handle_year_rollover(check):
    month = dates.month_of(dates.parse_timestamp("text"))
    check(
        month,
        {
            "2024-03-01T02:00:00+05:30": "2024-02",
            "1969-12-31 23:59:59.5": "1969-12",
            None: None,
        },
    )
    check(
        dates.month_label(dates.month_number("text") + 2),
        {"2024-11": "2025-01", "NaT": None, None: None},
    )


def test_posting_age_resolves_relative_to_as_of_date(check):
    default = (utc("2026-05-31"), "default")
    cases = {
        "17 DAYS ago": (utc("2026-05-14"), "days"),
        "last Friday": (utc("2026-05-30"), "days"),
        "3 months ago": (utc("2026-02-28"), "months"),
        "1 year 2 months ago": (utc("2026-04-30"), "months"),
        "a year ago": (utc("2025-05-31"), "years"),
        "2025-01-02 03:04:05": (utc("2025-01-02 03:04:05"), "absolute"),
    }
    invalid = [
        "3 weeks ago",
        "127 years ago",
        "9" * 400 + " days",
        "1899-12-31",
        "",
        None,
    ]
    check(
        dates.resolve_posting_age("text", AS_OF),
        cases | dict.fromkeys(invalid, default),
    )


def test_salary_in_ad_text_applies_patterns_in_priority_order(check):
    ranges = {
        "8-12 lpa": (8.0, 12.0),
        "12 lakhs to 8.125 lakhs": (8.13, 12.0),
        "10 lpa, not 400-500 lpa": (10.0, 10.0),
        "rs. 10,00,000 or 850500 per annum or inr 99,999": (8.51, 10.0),
    }
    cases = {ad_text: (*bounds, "text_derived") for ad_text, bounds in ranges.items()}
    check(
        salary.salary_in_ad_text(F.col("text")),
        cases | dict.fromkeys(["9 lpa, confidential", "400 lpa, 9 lpa", ""], MISSING),
    )


def test_invalid_salary_amount_falls_back_to_other_bound(check):
    expression = salary.salary_from_amounts(
        F.col("text").cast("double"), F.lit(800_000.0)
    )
    check(
        expression,
        {
            "1200000": (12.0, 8.0, "api"),
            "45000": (8.0, 8.0, "api"),
            None: (8.0, 8.0, "api"),
        },
    )


def test_board_salary_parsing_reports_matched_rule(check):
    cases = {
        "8-12 LPA": (12.0, 12.0, "lakh"),
        "€100,472 - £ 150,708": (90.42, 158.24, "currency"),
        "$45 per hour": (45.0, 45.0, "plain"),
        "9,50,500 net": (9.51, 9.51, "plain"),
    }
    check(
        salary.salary_in_any_currency("text"),
        cases | dict.fromkeys(["€,", "Competitive", None], MISSING),
    )


def test_experience_level_keywords_take_precedence_over_years(check):
    cases = {
        "senior team lead": "Lead",
        "international sr. role": "Entry",
        "3-5 years or 8+ yrs": "Senior",
        "min. 11 years": "Lead",
        "4 years of experience": "Mid",
        "4 years": None,
    }
    check(labels.level_in_ad_text(F.col("text")), cases)
    check(
        labels.infer_posting_level(F.col("text")),
        {"Leading firm": "Senior", "12 years": "Associate", "": "Mid"},
    )
    check(
        labels.normalize_board_level("text"),
        {"Senior Manager": "Senior", " vice-chair": "Vice-Chair", "NaN": "Unknown"},
    )


def test_normalize_source_returns_canonical_names(check):
    cases = {
        " LIVE API ": "live_api",
        "live_market": "live_api",
        "board sample": "synthetic_sample",
        "Fair": "fair",
    }
    check(
        labels.normalize_source("text"),
        cases | dict.fromkeys(["nan", " ", None], "unknown"),
    )


def test_sums_and_deduplicates_array_elements_by_key(check):
    items = F.from_json("text", "array<struct<key:string,amount:double>>")
    sample = '[{"key": "b", "amount": 2}, {"key": "a", "amount": 5}, {"key": "b", "amount": 1}]'

    def make_entries(*pairs):
        return [{"key": key, "amount": amount} for key, amount in pairs]

    check(
        sum_by_key(items),
        {sample: make_entries(("a", 5), ("b", 3)), "[]": [], None: None},
    )
    check(
        deduplicate_by_field(items, "key"),
        {sample: make_entries(("a", 5), ("b", 1)), "[]": [], None: None},
    )
