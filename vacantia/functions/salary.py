"""Parse salaries from each feed's format and normalize them to LPA (lakhs per annum, 100,000 rupees a year)."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.expressions import (
    ColumnOrName,
    nested_literal,
    contains_any,
    let,
)
from vacantia.functions.numbers import nan_to_null
from vacantia.functions.text import SPACE, trim

RUPEES_PER_LAKH = 100_000

# Exchange rates in rupees per unit, keyed by currency symbol and by currency code.
INR_RATES_BY_SYMBOL = {"€": 90, "£": 105, "$": 83, "₹": 1}
INR_RATES_BY_CODE = {"USD": 83, "EUR": 90, "GBP": 105}

# Valid annual salary ranges in LPA. The higher minimum applies to numbers that might not be salaries.
VALID_SALARY_RANGE = (0.5, 300)
VALID_INFERRED_SALARY_RANGE = (1, 300)

# Phrases indicating that an ad does not disclose the salary.
UNDISCLOSED = (
    "not disclosed",
    "undisclosed",
    "confidential",
    "as per industry standards",
)

# Keywords and patterns for lakh and rupee amounts, in order of precedence.
LAKH_WORDS = ("lpa", "lakh", "lac")
# The lookbehind and possessive quantifiers prevent rescanning and backtracking, so long digit runs take linear time.
_NUMBER = r"(?<![0-9])[0-9]++(?:\.[0-9]++)?+"
_UNIT = "(?:lpa|lakhs|lakh|lacs|lac)"
_LAKH_PATTERNS = (
    f"{_NUMBER} *+(?:-|to) *+{_NUMBER} *+{_UNIT}",
    f"{_NUMBER} *+{_UNIT} *+(?:-|to) *+{_NUMBER}",
    f"{_NUMBER} *+{_UNIT}",
)
_RUPEE_PATTERNS = (
    r"(?:₹|rs\.?|inr) *+([0-9,]++)",
    "(?<![0-9,])([0-9,]++) *+(?:pa|per annum|per year)",
)


def mid_salary(
    low: ColumnOrName = "salary_min_lpa", high: ColumnOrName = "salary_max_lpa"
) -> Column:
    """Return the mean of the available salary bounds, treating null and NaN as missing."""
    low, high = nan_to_null(low), nan_to_null(high)
    return F.coalesce((low + high) / 2, low, high)


def _parse_amount(digits: Column) -> Column:
    return F.replace(digits, F.lit(",")).try_cast("double")


def _to_lpa(amount: Column) -> Column:
    """Convert rupees to LPA. Amounts below one lakh are assumed to be in LPA already."""
    return F.when(amount >= RUPEES_PER_LAKH, amount / RUPEES_PER_LAKH).otherwise(amount)


def _extract_values(
    text: ColumnOrName, pattern: str, parser: Callable[[Column], Column] = _parse_amount
) -> Column:
    """Apply ``parser`` to the first capture group of every match."""
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 1), parser)


def _filter_in_range(values: Column, bounds: tuple[float, float]) -> Column:
    return F.filter(values, lambda value: value.between(*bounds))


def _range(low: Column, high: Column, rule: str) -> Column:
    return F.struct(
        low.alias("salary_min_lpa"),
        high.alias("salary_max_lpa"),
        F.lit(rule).alias("rule"),
    )


def _missing_range() -> Column:
    null_bound = F.lit(None).cast("double")
    return _range(null_bound, null_bound, "missing")


def _range_from_values(
    values: Column, rule: str, bounds: tuple[float, float] | None = None
) -> Column:
    """Return the min-to-max range of ``values``, or null if there are none or any is outside ``bounds``."""

    def build_range(amounts: Column) -> Column:
        low = F.array_min(amounts)
        high = F.array_max(amounts)
        is_valid = (
            (low >= bounds[0]) & (high <= bounds[1]) if bounds else low.isNotNull()
        )
        return F.when(is_valid, _range(F.round(low, 2), F.round(high, 2), rule))

    return let(values, build_range)


def salary_in_ad_text(text: Column) -> Column:
    """Extract the salary range from lowercase ad text as a struct (salary_min_lpa, salary_max_lpa, rule).

    Only the first match of each lakh pattern is considered; rupee amounts are the fallback. The rule
    is ``text_derived`` or ``missing``.
    """
    lakh_ranges = [
        _range_from_values(
            _extract_values(F.regexp_extract(text, pattern, 0), f"({_NUMBER})"),
            "text_derived",
            VALID_SALARY_RANGE,
        )
        for pattern in _LAKH_PATTERNS
    ]
    rupee_amounts_lpa = [
        _extract_values(
            text, pattern, lambda digits: _parse_amount(digits) / RUPEES_PER_LAKH
        )
        for pattern in _RUPEE_PATTERNS
    ]
    parsed_range = F.coalesce(
        F.when(contains_any(text, LAKH_WORDS), F.coalesce(*lakh_ranges)),
        _range_from_values(
            _filter_in_range(F.concat(*rupee_amounts_lpa), VALID_INFERRED_SALARY_RANGE),
            "text_derived",
        ),
    )
    return F.coalesce(
        F.when(~contains_any(text, UNDISCLOSED), parsed_range), _missing_range()
    )


def salary_from_amounts(low: Column, high: Column) -> Column:
    """Build a salary range with the rule ``api`` from two numeric bounds; return null if neither is valid.

    A missing or out-of-range bound defaults to the other bound. Bounds are never swapped.
    """
    low, high = (
        F.when(lpa.between(*VALID_SALARY_RANGE), F.round(lpa, 2))
        for lpa in map(_to_lpa, (low, high))
    )
    first_valid = F.coalesce(low, high)
    return F.when(
        first_valid.isNotNull(), _range(first_valid, F.coalesce(high, low), "api")
    )


def salary_in_any_currency(text: ColumnOrName) -> Column:
    """Parse a job board salary field into a range, using the first rule that yields a value.

    ``lakh`` matches numbers followed by "lpa" or "lakh", ``currency`` matches amounts after a currency
    symbol, and ``plain`` matches any other number. The rule is ``missing`` if none yields a value.
    """
    rates = nested_literal(INR_RATES_BY_SYMBOL, "map<string,int>")

    def convert_to_lpa(amount_text: Column) -> Column:
        amount = _parse_amount(trim(F.substr(amount_text, F.lit(2))))
        return F.round(amount * rates[amount_text.substr(1, 1)] / RUPEES_PER_LAKH, 2)

    lakh_amounts = _extract_values(text, f"({_NUMBER})[{SPACE}]*+(?i:lpa|lakh)")
    currency_amounts = _extract_values(
        text,
        rf"([{''.join(INR_RATES_BY_SYMBOL)}][{SPACE}]*[0-9,]++(?:\.[0-9]++)?)",
        convert_to_lpa,
    )
    plain_amounts = _extract_values(
        text,
        r"([0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?)",
        lambda digits: _to_lpa(_parse_amount(digits)),
    )
    return F.coalesce(
        _range_from_values(lakh_amounts, "lakh"),
        _range_from_values(
            _filter_in_range(currency_amounts, VALID_INFERRED_SALARY_RANGE), "currency"
        ),
        _range_from_values(
            _filter_in_range(plain_amounts, VALID_INFERRED_SALARY_RANGE), "plain"
        ),
        _missing_range(),
    )


def salary_from_cells(
    low: str, high: str, text: str, currency: str
) -> tuple[Column, Column]:
    """Parse each salary bound of a spreadsheet row from its own column, falling back to the salary text."""
    rate = F.try_element_at(
        nested_literal(INR_RATES_BY_CODE, "map<string,int>"), F.upper(trim(currency))
    )

    def convert_to_lpa(digits: Column) -> Column:
        # Remove floating-point error from the multiplication so that exact ties round correctly.
        return F.round(_to_lpa(_parse_amount(digits) * F.coalesce(rate, F.lit(1))), 10)

    def extract_amounts(column: str, first_amount_only: bool) -> Column:
        amounts = _extract_values(
            column, r"([0-9][0-9,]*+(?:\.[0-9]++)?)", convert_to_lpa
        )
        valid_amounts = _filter_in_range(
            F.slice(amounts, 1, 1) if first_amount_only else amounts, VALID_SALARY_RANGE
        )
        in_lakhs = contains_any(F.lower(column), LAKH_WORDS)
        return F.when(in_lakhs, _extract_values(column, f"({_NUMBER})")).otherwise(
            valid_amounts
        )

    def parse_bound(column: str, fallback: Column) -> Column:
        return F.round(
            F.coalesce(
                F.array_max(extract_amounts(column, first_amount_only=True)), fallback
            ),
            2,
        )

    text_amounts = extract_amounts(text, first_amount_only=False)
    return parse_bound(low, F.array_min(text_amounts)), parse_bound(
        high, F.array_max(text_amounts)
    )
