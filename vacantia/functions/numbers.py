"""Expressions for numeric parsing, rounding and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.functions.expressions import ColumnOrName, as_column
from vacantia.functions.text import first_match, trim

_NOISE_FREE_DECIMALS = 9
_PLAIN_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number, or return null. A plain cast would also accept ``NaN`` and ``7d``."""
    number = first_match(trim(text), _PLAIN_NUMBER).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def first_integer(text: ColumnOrName) -> Column:
    """Extract the first sequence of ASCII digits, as a double to avoid overflow; return null if there is none."""
    return first_match(text, "[0-9]+").try_cast("double")


def nan_to_null(number: ColumnOrName) -> Column:
    return F.nanvl(number, F.lit(None))


def stable_round(number: Column, decimals: int) -> Column:
    """Round a computed value using half-up rounding.

    Floating-point error is rounded off first, so summation order across tasks cannot change how ties round.
    """
    return F.round(F.round(number, _NOISE_FREE_DECIMALS), decimals)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * part / total, rounded half-up to 2 decimals with integer arithmetic, or null if total is 0."""
    part, total = as_column(part), as_column(total)
    return F.when(
        total != 0, F.call_function("div", part * 20_000 + total, total * 2) / 100
    )
